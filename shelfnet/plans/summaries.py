"""Small yearly summaries that answer questions about any span of funding years.

For each state and funding year, sketches stand for the distinct recipients and
for the costs per Mbps. Sketches of several years or states merge into one, so
the extract is read once for each year and never again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfnet.functions.classify import to_mbps
from shelfnet.functions.parse import safe_divide
from shelfnet.plans.base import CATEGORY1, library_rows
from shelfnet.sources.tables import read_table
from shelfnet.streaming.latest_versions import scratch_location

#: 2**13 counters: distinct counts are within 4 % in all but a few of a thousand cases.
COUNTERS = 13
#: Ranks of quantiles are within about half a percent.
RANKS = 800
SUMMARY_SCHEMA = "state string, recipients binary, n long, costs binary, funding_year int"


def yearly_summaries(commitments: DataFrame) -> DataFrame:
    """One row per state and funding year of library rows: sketches of recipients and costs, and the number of costs."""
    rows = library_rows(commitments, ["download_speed", "form_471_download_speed_unit_name", "monthly_recurring_unit_eligible_costs"])
    cost = safe_divide(F.col("monthly_cost"), to_mbps("download_speed", "form_471_download_speed_unit_name"))
    costs = rows.withColumn("cost", F.when(F.col("chosen_category_of_service") == CATEGORY1, cost))
    return costs.groupBy(F.col("ros_physical_state").alias("state"), "funding_year").agg(
        F.hll_sketch_agg("ros_entity_number", COUNTERS).alias("recipients"), F.count("cost").alias("n"),
        F.kll_sketch_agg_double("cost", RANKS).alias("costs"),
    ).select("state", "recipients", "n", "costs", "funding_year")


def write_summaries(commitments: DataFrame, table: str) -> None:
    """Write the summaries of the years in ``commitments``; other years of the table stay as they are."""
    writer = yearly_summaries(commitments).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("funding_year").parquet(table)


def span_answers(summaries: DataFrame) -> DataFrame:
    """Recipients and cost quantiles of every span of years, per state and for the nation; columns as in ``multi_year_summaries``."""
    years = sorted(r[0] for r in summaries.select("funding_year").distinct().collect())
    spans = F.array(*[F.struct(F.lit(a).alias("first_year"), F.lit(b).alias("last_year")) for a in years for b in years if a <= b])
    holding = F.filter(spans, lambda s: F.col("funding_year").between(s["first_year"], s["last_year"]))
    scopes = F.array(F.struct(F.lit("state").alias("scope"), F.col("state")), F.struct(F.lit("nation").alias("scope"), F.lit(None).cast("string").alias("state")))
    if not years:
        return summaries.sparkSession.createDataFrame([], "scope string, state string, first_year int, last_year int, recipients long, n long, p50 double, p90 double")
    spread = summaries.withColumn("span", F.explode(holding)).withColumn("place", F.explode(scopes))
    merged = spread.groupBy("place.scope", "place.state", "span.first_year", "span.last_year").agg(
        F.hll_sketch_estimate(F.hll_union_agg("recipients")).alias("recipients"), F.sum("n").alias("n"), F.kll_merge_agg_double("costs").alias("_costs")
    )
    quantiles = [F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("_costs", F.lit(q))).alias(name) for q, name in ((0.5, "p50"), (0.9, "p90"))]
    return merged.select("scope", "state", "first_year", "last_year", "recipients", "n", *quantiles)


def multi_year_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """How many libraries took part in any span of funding years, and what their connections cost, from stored summaries."""
    table = scratch_location(spark, "yearly-summaries")
    write_summaries(read_table(spark, folder, "commitments"), table)
    return span_answers(spark.read.schema(SUMMARY_SCHEMA).parquet(table))
