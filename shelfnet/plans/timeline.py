"""How each funding year's library commitments grew month by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfnet.operators.rows import latest_rows
from shelfnet.plans.base import (
    CATEGORY1, CATEGORY2, COMMITMENT_KEY, FUNDED, LINE_ITEM_GROUP, RULE_COLUMNS, library_org, library_rule, raw_columns, typed_commitments,
)
from shelfnet.session import written
from shelfnet.sources.ingest import INGESTED_COMMITMENT_COLUMNS, VERSION_ORDER
from shelfnet.sources.tables import read_table

TIMELINE_COLUMNS = [*RULE_COLUMNS, "funding_request_number", "download_speed", "upload_speed", "pre_discount_extended_eligible_line_item_costs"]


def _money(value: Column) -> Column:
    """Whole tenths of a billionth, so that what was added can be taken away again without a rest."""
    return F.coalesce(value, F.lit(0.0)).cast("decimal(28,10)")


def _monthly_changes(commitments: DataFrame) -> DataFrame:
    """One row when a version of a recipient's line item comes into force, and one when the next takes its place.

    Of several versions in a month only the last is ever seen. Removed
    versions carry their values with the opposite sign.
    """
    rows = typed_commitments(commitments.select(*raw_columns(TIMELINE_COLUMNS)))
    rows = rows.select(*INGESTED_COMMITMENT_COLUMNS, "ros_entity_name", "ros_entity_type", "ros_subtype", "organization_entity_type_name")
    rows = rows.withColumn("month", F.trunc("last_modified", "month"))
    versions = latest_rows(rows, [*COMMITMENT_KEY, "month"], VERSION_ORDER)
    funded = F.coalesce(F.col("form_471_frn_status_name") == FUNDED, F.lit(False))
    library, category = funded & library_org() & library_rule(), F.col("chosen_category_of_service")
    versions = versions.select(
        *COMMITMENT_KEY, "billed_entity_number", "month", funded.cast("int").alias("funded"), library.cast("int").alias("library"),
        _money(F.when(library & (category == CATEGORY1), F.col("post_discount"))).alias("shared_cost"),
        _money(F.when(library & (category == CATEGORY2), F.col("original_allocation") * F.col("dis_pct"))).alias("category2"),
    )
    following = F.lead("month").over(Window.partitionBy(*COMMITMENT_KEY).orderBy("month"))
    values = ["funded", "library", "shared_cost", "category2"]
    added = F.struct("month", F.lit(True).alias("added"), *values)
    removed = F.struct(following.alias("month"), F.lit(False).alias("added"), *[(-F.col(c)).cast(versions.schema[c].dataType).alias(c) for c in values])
    changes = versions.select(*LINE_ITEM_GROUP, "ros_entity_number", F.array(added, removed).alias("changes"))
    return changes.select(*LINE_ITEM_GROUP, "ros_entity_number", F.inline("changes")).filter("month is not null")


def monthly_totals(spark: SparkSession, commitments: DataFrame) -> DataFrame:
    """One row a funding year and month: category1, category2, total and recipients as known at the month's end.

    Only changes are followed. The category-1 total of a line item is the cost
    on its library rows divided by its recipients, so it is worked out again
    in months that change the line item, and the years add up the differences.
    """
    changes = written(spark, _monthly_changes(commitments), "monthly-changes")

    def so_far(column: str, keys: list[str]) -> Column:
        return F.sum(column).over(Window.partitionBy(*keys).orderBy("month"))

    def difference(column: str, keys: list[str]) -> Column:
        return F.col(column) - F.coalesce(F.lag(column).over(Window.partitionBy(*keys).orderBy("month")), F.lit(0))

    item, person = list(LINE_ITEM_GROUP), ["funding_year", "ros_entity_number"]
    items = changes.groupBy(*item, "month").agg(*[F.sum(c).alias(c) for c in ("funded", "shared_cost", "category2")])
    items = items.withColumn("rows", so_far("funded", item)).withColumn("cost", so_far("shared_cost", item))
    items = items.withColumn("share", _money(F.when(F.col("rows") > 0, F.col("cost").cast("double") / F.col("rows"))))
    items = items.withColumn("category1", difference("share", item))
    people = changes.groupBy(*person, "month").agg(F.sum("library").alias("library"))
    people = people.withColumn("present", (so_far("library", person) > 0).cast("int")).withColumn("recipients", difference("present", person))

    year = ["funding_year", "month"]
    sums = items.groupBy(*year).agg(F.sum("category1").alias("category1"), F.sum("category2").alias("category2"))
    sums = sums.join(people.groupBy(*year).agg(F.sum("recipients").alias("recipients")), year)
    months = changes.filter("added").groupBy("funding_year").agg(F.min("month").alias("first"), F.max("month").alias("last"))
    months = months.select("funding_year", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    grown = months.join(sums, year, "left").select(*year, *[so_far(c, ["funding_year"]).alias(c) for c in ("category1", "category2", "recipients")])
    return grown.select(
        *year, F.col("category1").cast("double"), F.col("category2").cast("double"),
        (F.col("category1") + F.col("category2")).cast("double").alias("total"), F.col("recipients").cast("long"),
    )


def commitment_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Library commitments of each funding year as they stood at the end of every month."""
    return monthly_totals(spark, read_table(spark, folder, "commitments"))
