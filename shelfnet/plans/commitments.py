"""Commitment reports built on the per-recipient estimates.

Every job takes a session and the folder holding the landed tables and
returns a DataFrame; nothing is collected. The ``*_SQL`` constants state the
same result for DuckDB over the raw tables and are used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfnet.functions.parse import is_missing, is_number, lower_trim, upper_trim
from shelfnet.operators.reshape import pivot_years
from shelfnet.plans.base import (
    CATEGORY1,
    CATEGORY2,
    COMMITMENT_KEY,
    FUNDED,
    FUNDING_YEARS,
    LINE_ITEM_GROUP,
    current_funded,
    current_sql,
    library_estimates,
    library_estimates_sql,
    library_org,
    library_rows,
    library_rows_sql,
    library_rule,
    with_recipient_count,
    LIBRARY_RULE_SQL,
    RULE_COLUMNS,
)
from shelfnet.session import written
from shelfnet.sources.tables import read_table

ESTIMATE_COLUMNS = [
    "funding_year",
    "application_number",
    "form_471_line_item_number",
    "ros_entity_number",
    "billed_entity_number",
    "ros_physical_state",
    "chosen_category_of_service",
    "count_ros",
    "estimate",
]


def _commitments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "commitments")


def _zero_sum(c: str | F.Column) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0.0))


# ---------------------------------------------------------------- estimates


def library_commitments(spark: SparkSession, folder: str) -> DataFrame:
    """Each library recipient's estimated share of funded line items, both categories."""
    return library_estimates(_commitments(spark, folder)).select(*ESTIMATE_COLUMNS)


def write_library_commitments(spark: SparkSession, folder: str, out: str) -> None:
    """Persist the estimates: one folder per funding year, plus the rows kept for reconciliation.

    ``out/library_commitments`` is partitioned by funding_year (one folder
    per year holding both categories); ``out/reconciliation_rows`` keeps the
    current funded rows of Library, Library System and Consortium applicants
    before the library rule, which the disbursement reconciliation needs.
    Overwrite is dynamic per partition, so rewriting a year leaves the
    others in place and a re-run gives the same table.
    """
    from shelfnet.plans.base import allocated_rows

    allocated = allocated_rows(_commitments(spark, folder), ["funding_request_number"])
    kept = allocated.filter(library_org())
    (kept.filter(library_rule()).select(*ESTIMATE_COLUMNS)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("funding_year")
     .parquet(f"{out}/library_commitments"))
    kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("funding_year").parquet(f"{out}/reconciliation_rows")


LIBRARY_COMMITMENTS_SQL = f"SELECT {', '.join(ESTIMATE_COLUMNS)} FROM {library_estimates_sql()} AS e"


def commitments_by_state_year_category(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated library commitments per recipient state, funding year and category."""
    est = library_estimates(_commitments(spark, folder))
    return est.groupBy("ros_physical_state", "funding_year", "chosen_category_of_service").agg(
        F.sum("estimate").alias("total"),
        F.count_distinct("ros_entity_number").alias("recipients"),
        F.count(F.lit(1)).alias("rows"),
    )


COMMITMENTS_BY_STATE_YEAR_CATEGORY_SQL = f"""
SELECT ros_physical_state, funding_year, chosen_category_of_service,
       sum(estimate) AS total, count(DISTINCT ros_entity_number) AS recipients, count(*) AS rows
FROM {library_estimates_sql()} AS e
GROUP BY ALL"""


# ---------------------------------------------------------------- year tables


def commitment_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly totals per category with each category's share of the year, pivoted, plus a Total row."""
    est = library_estimates(_commitments(spark, folder))
    cells = est.groupBy("chosen_category_of_service", "funding_year").agg(_zero_sum("estimate").alias("commitment"))
    cells = written(spark, cells, "category-years")
    year_total = cells.groupBy("funding_year").agg(F.sum("commitment").alias("year_total"))
    per_cat = cells.join(year_total, "funding_year").select(
        F.col("chosen_category_of_service").alias("category"),
        "funding_year",
        "commitment",
        F.bround(F.try_divide(F.col("commitment") * 100, F.col("year_total")), 1).alias("pct"),
    )
    totals = year_total.select(
        F.lit("Total").alias("category"), "funding_year",
        F.col("year_total").alias("commitment"), F.when(F.col("year_total") != 0, 100.0).alias("pct"),
    )
    wide = pivot_years(per_cat.unionByName(totals), ["category"], "funding_year", FUNDING_YEARS, ["commitment", "pct"])
    return wide.fillna(0.0, subset=[f"commitment_{y}" for y in FUNDING_YEARS])


COMMITMENT_TABLES_SQL = f"""
WITH cells AS (
  SELECT chosen_category_of_service AS category, funding_year, coalesce(sum(estimate), 0) AS commitment
  FROM {library_estimates_sql()} AS e GROUP BY ALL),
yt AS (SELECT funding_year, sum(commitment) AS year_total FROM cells GROUP BY ALL),
long AS (
  SELECT category, c.funding_year, commitment,
         CASE WHEN year_total <> 0 THEN round_even(commitment * 100 / year_total, 1) END AS pct
  FROM cells c JOIN yt USING (funding_year)
  UNION ALL SELECT 'Total', funding_year, year_total, CASE WHEN year_total <> 0 THEN 100.0 END FROM yt)
SELECT category,
  {', '.join(f"coalesce(max(CASE WHEN funding_year = {y} THEN commitment END), 0) AS commitment_{y}, "
             f"max(CASE WHEN funding_year = {y} THEN pct END) AS pct_{y}" for y in FUNDING_YEARS)}
FROM long GROUP BY category"""


def state_year_commitment_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Library commitments per state, one column per funding year, plus a national Total row."""
    est = library_estimates(_commitments(spark, folder))
    cells = est.groupBy(F.col("ros_physical_state").alias("state"), "funding_year").agg(
        _zero_sum("estimate").alias("commitment")
    )
    wide = pivot_years(cells, ["state"], "funding_year", FUNDING_YEARS, ["commitment"])
    cols = [f"commitment_{y}" for y in FUNDING_YEARS]
    wide = written(spark, wide.fillna(0.0, subset=cols), "state-years")
    total = wide.agg(*[F.sum(c).alias(c) for c in cols]).select(F.lit("Total").alias("state"), *cols)
    return wide.unionByName(total)


STATE_YEAR_COMMITMENT_PIVOT_SQL = f"""
WITH cells AS (
  SELECT ros_physical_state AS state, funding_year, coalesce(sum(estimate), 0) AS commitment
  FROM {library_estimates_sql()} AS e GROUP BY ALL),
wide AS (
  SELECT state, {', '.join(f"coalesce(sum(CASE WHEN funding_year = {y} THEN commitment END), 0) AS commitment_{y}"
                           for y in FUNDING_YEARS)}
  FROM cells GROUP BY state)
SELECT * FROM wide
UNION ALL
SELECT 'Total', {', '.join(f"sum(commitment_{y})" for y in FUNDING_YEARS)} FROM wide"""


def service_function_year_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Library commitments per category, service type and function, one column per funding year.

    Shows how each kind of service moves over the years within its category
    (and which service types occur under which category at all). A cell sums
    the recipient estimates of its year with nulls as 0; a combination with
    no row in a year stays null. Service type and function are trimmed.
    """
    est = library_estimates(_commitments(spark, folder), ["form_471_service_type_name", "form_471_function_name"])
    ids = ["chosen_category_of_service", "form_471_service_type_name", "form_471_function_name"]
    cells = est.groupBy(
        "chosen_category_of_service",
        F.trim("form_471_service_type_name").alias("form_471_service_type_name"),
        F.trim("form_471_function_name").alias("form_471_function_name"),
        "funding_year",
    ).agg(_zero_sum("estimate").alias("commitment"))
    years = sorted(r[0] for r in read_table(spark, folder, "commitments").select("funding_year").distinct().collect())
    return pivot_years(cells, ids, "funding_year", years, ["commitment"])


SERVICE_FUNCTION_YEAR_PIVOT_SQL = f"""
WITH cells AS (
  SELECT chosen_category_of_service, trim(form_471_service_type_name) AS form_471_service_type_name,
         trim(form_471_function_name) AS form_471_function_name, funding_year,
         coalesce(sum(estimate), 0) AS commitment
  FROM {library_estimates_sql(["form_471_service_type_name", "form_471_function_name"])} AS e GROUP BY ALL)
SELECT chosen_category_of_service, form_471_service_type_name, form_471_function_name,
       {', '.join(f"sum(CASE WHEN funding_year = {y} THEN commitment END) AS commitment_{y}" for y in FUNDING_YEARS)}
FROM cells GROUP BY chosen_category_of_service, form_471_service_type_name, form_471_function_name"""


# ---------------------------------------------------------------- per unit


def commitment_per_capita(spark: SparkSession, folder: str) -> DataFrame:
    """Library commitments per resident, per state and funding year."""
    est = library_estimates(_commitments(spark, folder))
    totals = est.groupBy("ros_physical_state", "funding_year").agg(_zero_sum("estimate").alias("total"))
    # One row per state and year (the table repeats rows); a fixed-size
    # dimension of states and years, so broadcasting it is bounded.
    population = read_table(spark, folder, "state_population").distinct().select(
        F.col("STABR").alias("ros_physical_state"), F.col("year").alias("funding_year"), F.col("value").alias("population")
    )
    joined = totals.join(F.broadcast(population), ["ros_physical_state", "funding_year"], "left")
    return joined.select(
        "ros_physical_state", "funding_year", "total", "population",
        F.bround(F.try_divide(F.col("total"), F.col("population")), 2).alias("per_capita"),
    )


COMMITMENT_PER_CAPITA_SQL = f"""
WITH t AS (SELECT ros_physical_state, funding_year, coalesce(sum(estimate), 0) AS total
           FROM {library_estimates_sql()} AS e GROUP BY ALL),
p AS (SELECT DISTINCT STABR, year, value FROM state_population)
SELECT t.ros_physical_state, t.funding_year, total, value AS population,
       CASE WHEN value <> 0 THEN round_even(total / value, 2) END AS per_capita
FROM t LEFT JOIN p ON p.STABR = t.ros_physical_state AND p.year = t.funding_year"""


def commitment_per_entity(spark: SparkSession, folder: str) -> DataFrame:
    """Average commitment per recipient by state and year, and by applicant type and year."""
    est = library_estimates(_commitments(spark, folder))

    def level(name: str, group: F.Column) -> DataFrame:
        agg = est.groupBy(group.alias("group"), "funding_year").agg(
            _zero_sum("estimate").alias("total"), F.count_distinct("ros_entity_number").alias("entities")
        )
        return agg.select(F.lit(name).alias("level"), "group", "funding_year", "total", "entities",
                          (F.col("total") / F.col("entities")).alias("per_entity"))

    return level("state", F.col("ros_physical_state")).unionByName(
        level("org_type", lower_trim("organization_entity_type_name"))
    )


COMMITMENT_PER_ENTITY_SQL = f"""
WITH e AS {library_estimates_sql()}
SELECT 'state' AS level, ros_physical_state AS "group", funding_year, coalesce(sum(estimate), 0) AS total,
       count(DISTINCT ros_entity_number) AS entities, total / entities AS per_entity
FROM e GROUP BY ALL
UNION ALL
SELECT 'org_type', lower(trim(organization_entity_type_name)), funding_year, coalesce(sum(estimate), 0),
       count(DISTINCT ros_entity_number), coalesce(sum(estimate), 0) / count(DISTINCT ros_entity_number)
FROM e GROUP BY ALL"""


ROLLUP_DIMENSIONS = {
    "urban_rural": ["ros_urban_rural_status"],
    "org_type": ["organization_entity_type_name"],
    "service_function": ["form_471_service_type_name", "form_471_function_name"],
    "state": ["ros_physical_state"],
    "year": [],
}
ROLLUP_COLUMNS = [
    "ros_urban_rural_status",
    "organization_entity_type_name",
    "form_471_service_type_name",
    "form_471_function_name",
    "ros_physical_state",
]


def commitment_rollups(spark: SparkSession, folder: str) -> DataFrame:
    """Totals per year by urban/rural status, applicant type, service and function, and state, as grouping sets in one job."""
    est = library_estimates(
        _commitments(spark, folder),
        ["ros_urban_rural_status", "form_471_service_type_name", "form_471_function_name"],
    )
    dims = est.select(
        "funding_year", "ros_entity_number", "estimate",
        *[F.trim(c).alias(c) for c in ROLLUP_COLUMNS[:-1]], "ros_physical_state",
    )
    sets = [["funding_year", *cols] for cols in ROLLUP_DIMENSIONS.values()]
    agg = dims.groupingSets(sets, "funding_year", *ROLLUP_COLUMNS).agg(
        F.grouping_id().alias("_gid"),
        _zero_sum("estimate").alias("total"),
        F.count_distinct("ros_entity_number").alias("entities"),
    )
    label = F.lit(None).cast("string")
    for name, cols in ROLLUP_DIMENSIONS.items():
        gid = sum(1 << (len(ROLLUP_COLUMNS) - 1 - i) for i, c in enumerate(ROLLUP_COLUMNS) if c not in cols)
        label = F.when(F.col("_gid") == gid, F.lit(name)).otherwise(label)
    return agg.select(label.alias("dimension"), "funding_year", *ROLLUP_COLUMNS, "total", "entities")


def _rollup_sql() -> str:
    parts = []
    for name, cols in ROLLUP_DIMENSIONS.items():
        select = ", ".join(
            (f"trim({c}) AS {c}" if c != "ros_physical_state" else c) if c in cols else f"NULL AS {c}"
            for c in ROLLUP_COLUMNS
        )
        group = ", ".join(["funding_year"] + [(f"trim({c})" if c != "ros_physical_state" else c) for c in cols])
        parts.append(
            f"SELECT '{name}' AS dimension, funding_year, {select}, coalesce(sum(estimate), 0) AS total, "
            f"count(DISTINCT ros_entity_number) AS entities FROM e GROUP BY {group}"
        )
    return "\nUNION ALL\n".join(parts)


COMMITMENT_ROLLUPS_SQL = f"""
WITH e AS {library_estimates_sql(["ros_urban_rural_status", "form_471_service_type_name", "form_471_function_name"])}
{_rollup_sql()}"""


def yoy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Year-over-year change of library commitments per state, flagging changes beyond fifty percent."""
    est = library_estimates(_commitments(spark, folder))
    totals = est.groupBy("ros_physical_state", "funding_year").agg(_zero_sum("estimate").alias("total"))
    prev = F.lag("total").over(Window.partitionBy("ros_physical_state").orderBy("funding_year"))
    out = totals.withColumn("previous_total", prev)
    change = F.try_divide(F.col("total") - F.col("previous_total"), F.col("previous_total"))
    out = out.withColumn("change", F.when(F.col("previous_total") != 0, change))
    return out.withColumn("outlier", F.coalesce(F.abs("change") > 0.5, F.lit(False)))


YOY_REPORT_SQL = f"""
WITH t AS (SELECT ros_physical_state, funding_year, coalesce(sum(estimate), 0) AS total
           FROM {library_estimates_sql()} AS e GROUP BY ALL),
l AS (SELECT *, lag(total) OVER (PARTITION BY ros_physical_state ORDER BY funding_year) AS previous_total FROM t)
SELECT ros_physical_state, funding_year, total, previous_total,
       CASE WHEN previous_total <> 0 THEN (total - previous_total) / previous_total END AS change,
       coalesce(abs(CASE WHEN previous_total <> 0 THEN (total - previous_total) / previous_total END) > 0.5, false)
         AS outlier
FROM l"""


def first_commitment_year(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest funding year of each library recipient, and new recipients per year."""
    rows = library_rows(_commitments(spark, folder)).select("ros_entity_number", "funding_year")
    first = rows.groupBy("ros_entity_number").agg(F.min("funding_year").alias("funding_year"))
    new = first.groupBy("funding_year").agg(F.count(F.lit(1)).alias("new_recipients"))
    every = rows.groupBy("funding_year").agg(F.count_distinct("ros_entity_number").alias("all_recipients"))
    return every.join(new, "funding_year", "left").select(
        "funding_year", F.coalesce("new_recipients", F.lit(0)).alias("new_recipients"), "all_recipients"
    )


FIRST_COMMITMENT_YEAR_SQL = f"""
WITH r AS {library_rows_sql()},
f AS (SELECT ros_entity_number, min(funding_year) AS fy FROM r GROUP BY ALL)
SELECT funding_year,
       (SELECT count(*) FROM f WHERE f.fy = a.funding_year) AS new_recipients,
       count(DISTINCT ros_entity_number) AS all_recipients
FROM r AS a GROUP BY funding_year"""


def applicant_commitment_ranking(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Top-k applicants by library commitment per year (ties at the edge kept), with their share of the year."""
    est = library_estimates(_commitments(spark, folder), ["organization_name"])
    per_app = est.groupBy("funding_year", "billed_entity_number").agg(
        F.min("organization_name").alias("organization_name"),
        _zero_sum("estimate").alias("total"),
        F.count_distinct("ros_entity_number").alias("recipients"),
    )
    year_total = per_app.groupBy("funding_year").agg(F.sum("total").alias("_year_total"))
    # dense_rank with a rank filter is planned as a group limit applied
    # before the shuffle, so only k rows per year and partition move.
    rank = F.dense_rank().over(Window.partitionBy("funding_year").orderBy(F.col("total").desc()))
    top = per_app.withColumn("rank", rank).filter(F.col("rank") <= k)
    return top.join(year_total, "funding_year").select(
        "funding_year", "billed_entity_number", "organization_name", "total", "recipients", "rank",
        F.try_divide(F.col("total"), F.col("_year_total")).alias("share"),
    )


APPLICANT_COMMITMENT_RANKING_SQL = f"""
WITH a AS (SELECT funding_year, billed_entity_number, min(organization_name) AS organization_name,
                  coalesce(sum(estimate), 0) AS total, count(DISTINCT ros_entity_number) AS recipients
           FROM {library_estimates_sql(["organization_name"])} AS e GROUP BY funding_year, billed_entity_number),
r AS (SELECT *, dense_rank() OVER (PARTITION BY funding_year ORDER BY total DESC) AS rank,
             sum(total) OVER (PARTITION BY funding_year) AS yt FROM a)
SELECT funding_year, billed_entity_number, organization_name, total, recipients, rank,
       CASE WHEN yt <> 0 THEN total / yt END AS share
FROM r WHERE rank <= 10"""


def provider_share_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Share of category-1 library commitments per service provider in each state and year."""
    est = library_estimates(_commitments(spark, folder), ["spin_name", "spin_number"]).filter(
        F.col("chosen_category_of_service") == CATEGORY1
    )
    per = est.groupBy("ros_physical_state", "funding_year", "spin_number").agg(
        F.min("spin_name").alias("spin_name"),
        _zero_sum("estimate").alias("total"),
        F.count_distinct("ros_entity_number").alias("recipients"),
    )
    state_total = F.sum("total").over(Window.partitionBy("ros_physical_state", "funding_year"))
    return per.withColumn("share", F.try_divide(F.col("total"), state_total)).select(
        "ros_physical_state", "funding_year", "spin_number", "spin_name", "total", "recipients", "share"
    )


PROVIDER_SHARE_BY_STATE_SQL = f"""
WITH a AS (SELECT ros_physical_state, funding_year, spin_number, min(spin_name) AS spin_name,
                  coalesce(sum(estimate), 0) AS total, count(DISTINCT ros_entity_number) AS recipients
           FROM {library_estimates_sql(["spin_name", "spin_number"])} AS e
           WHERE chosen_category_of_service = '{CATEGORY1}' GROUP BY ros_physical_state, funding_year, spin_number)
SELECT *, CASE WHEN sum(total) OVER (PARTITION BY ros_physical_state, funding_year) <> 0
               THEN total / sum(total) OVER (PARTITION BY ros_physical_state, funding_year) END AS share
FROM a"""


# ---------------------------------------------------------------- allocation checks


def recipients_per_line_item(spark: SparkSession, folder: str) -> DataFrame:
    """How many recipients share a line item: line items per (year, category, count_ros)."""
    rows = with_recipient_count(
        current_funded(_commitments(spark, folder), ["billed_entity_number", "chosen_category_of_service"])
    )
    items = rows.select(*LINE_ITEM_GROUP, "chosen_category_of_service", "count_ros").distinct()
    out = items.groupBy("funding_year", "chosen_category_of_service", "count_ros").agg(
        F.count(F.lit(1)).alias("line_items")
    )
    return out.withColumn("rows", F.col("count_ros") * F.col("line_items"))


RECIPIENTS_PER_LINE_ITEM_SQL = f"""
WITH c AS {current_sql(["billed_entity_number", "chosen_category_of_service", "form_471_frn_status_name"])},
n AS (SELECT *, count(*) OVER (PARTITION BY {', '.join(LINE_ITEM_GROUP)}) AS count_ros FROM c),
i AS (SELECT DISTINCT {', '.join(LINE_ITEM_GROUP)}, chosen_category_of_service, count_ros FROM n)
SELECT funding_year, chosen_category_of_service, count_ros, count(*) AS line_items, count_ros * count(*) AS rows
FROM i GROUP BY funding_year, chosen_category_of_service, count_ros"""


def allocation_balance_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Category-1 line items whose recipient estimates do not add back to the post-discount cost."""
    rows = current_funded(
        _commitments(spark, folder),
        ["billed_entity_number", "chosen_category_of_service", "post_discount_extended_eligible_line_item_costs"],
    ).filter(F.col("chosen_category_of_service") == CATEGORY1)
    per = rows.groupBy(*LINE_ITEM_GROUP).agg(
        F.count(F.lit(1)).alias("count_ros"),
        F.count("post_discount").alias("_parsed"),
        F.min("post_discount").alias("_lo"),
        F.max("post_discount").alias("_hi"),
        F.sum("post_discount").alias("_sum"),
    )
    unparsable = F.col("_parsed") < F.col("count_ros")
    line_cost = F.when(~unparsable & (F.col("_lo") == F.col("_hi")), F.col("_lo"))
    out = per.select(
        *LINE_ITEM_GROUP, "count_ros", line_cost.alias("line_cost"),
        (F.col("_sum") / F.col("count_ros")).alias("allocated"),
        F.when(unparsable, F.lit("unparsable")).otherwise(F.lit("mismatch")).alias("reason"),
    )
    return out.filter(F.col("line_cost").isNull() | (F.abs(F.col("allocated") - F.col("line_cost")) > 0.01))


ALLOCATION_BALANCE_AUDIT_SQL = f"""
WITH c AS (SELECT * FROM {current_sql(["billed_entity_number", "chosen_category_of_service",
                                        "post_discount_extended_eligible_line_item_costs",
                                        "form_471_frn_status_name"])} AS _c
           WHERE chosen_category_of_service = '{CATEGORY1}'),
p AS (SELECT {', '.join(LINE_ITEM_GROUP)}, count(*) AS count_ros, count(post_discount) AS parsed,
             min(post_discount) AS lo, max(post_discount) AS hi, sum(post_discount / 1.0) AS s
      FROM c GROUP BY ALL),
o AS (SELECT {', '.join(LINE_ITEM_GROUP)}, count_ros,
             CASE WHEN parsed = count_ros AND lo = hi THEN lo END AS line_cost,
             s / count_ros AS allocated,
             CASE WHEN parsed < count_ros THEN 'unparsable' ELSE 'mismatch' END AS reason FROM p)
SELECT * FROM o WHERE line_cost IS NULL OR abs(allocated - line_cost) > 0.01"""


# ---------------------------------------------------------------- extract audits


def recipient_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Recipients per normalised type and subtype per year, and how many pass the library rule."""
    rows = current_funded(_commitments(spark, folder), RULE_COLUMNS)
    passing = library_org() & library_rule()
    return rows.groupBy(
        "funding_year",
        lower_trim("ros_entity_type").alias("entity_type"),
        lower_trim("ros_subtype").alias("subtype"),
    ).agg(
        F.count_distinct("ros_entity_number").alias("recipients"),
        F.count_distinct(F.when(passing, F.col("ros_entity_number"))).alias("library"),
    )


RECIPIENT_TYPE_COUNTS_SQL = f"""
SELECT funding_year, lower(trim(ros_entity_type)) AS entity_type, lower(trim(ros_subtype)) AS subtype,
       count(DISTINCT ros_entity_number) AS recipients,
       count(DISTINCT CASE WHEN coalesce({LIBRARY_RULE_SQL}, false) THEN ros_entity_number END) AS library
FROM {current_sql(RULE_COLUMNS)} AS c
GROUP BY ALL"""


def late_revision_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per funding year: keys, keys revised, revised after the year ended, and revisions that changed status."""
    raw = _commitments(spark, folder).select(*COMMITMENT_KEY, "last_modified", "form_471_frn_status_name")
    per_key = raw.groupBy(*COMMITMENT_KEY).agg(
        F.min("last_modified").alias("_first"),
        F.max("last_modified").alias("_last"),
        F.min(F.struct("last_modified", "form_471_frn_status_name")).alias("_earliest"),
        F.max(F.struct("last_modified", "form_471_frn_status_name")).alias("_latest"),
    )
    revised = F.col("_first") != F.col("_last")
    year_end = F.make_timestamp(F.col("funding_year") + 1, F.lit(7), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    late = revised & (F.col("_last") >= year_end)
    changed = revised & ~F.col("_latest.form_471_frn_status_name").eqNullSafe(
        F.col("_earliest.form_471_frn_status_name")
    )
    return per_key.groupBy("funding_year").agg(
        F.count(F.lit(1)).alias("keys"),
        F.count_if(revised).alias("revised"),
        F.count_if(late).alias("late"),
        F.count_if(changed).alias("status_changed"),
    )


LATE_REVISION_REPORT_SQL = f"""
WITH d AS (SELECT DISTINCT {', '.join(COMMITMENT_KEY)}, last_modified, form_471_frn_status_name FROM commitments),
r AS (SELECT *,
        row_number() OVER (PARTITION BY {', '.join(COMMITMENT_KEY)}
                           ORDER BY last_modified, form_471_frn_status_name NULLS FIRST) AS first_rn,
        row_number() OVER (PARTITION BY {', '.join(COMMITMENT_KEY)}
                           ORDER BY last_modified DESC, form_471_frn_status_name DESC NULLS LAST) AS last_rn
      FROM d),
k AS (
  SELECT funding_year, min(last_modified) AS f, max(last_modified) AS l,
         max(CASE WHEN first_rn = 1 THEN form_471_frn_status_name END) AS s_first,
         max(CASE WHEN last_rn = 1 THEN form_471_frn_status_name END) AS s_last
  FROM r GROUP BY {', '.join(COMMITMENT_KEY)})
SELECT funding_year, count(*) AS keys, count(*) FILTER (WHERE f <> l) AS revised,
       count(*) FILTER (WHERE f <> l AND l >= make_timestamp(funding_year + 1, 7, 1, 0, 0, 0)) AS late,
       count(*) FILTER (WHERE f <> l AND s_first IS DISTINCT FROM s_last) AS status_changed
FROM k GROUP BY funding_year"""

AUDITED_COLUMNS = [
    "ros_latitude",
    "ros_longitude",
    "download_speed",
    "upload_speed",
    "pre_discount_extended_eligible_line_item_costs",
    "post_discount_extended_eligible_line_item_costs",
    "dis_pct",
    "original_allocation",
]


def commitment_null_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per funding year and raw number column: rows, missing values and unparsable values (one pass)."""
    raw = _commitments(spark, folder).select("funding_year", *AUDITED_COLUMNS)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in AUDITED_COLUMNS:
        missing = is_missing(c)
        aggs.append(F.count_if(missing).alias(f"{c}__missing"))
        aggs.append(F.count_if(~missing & ~F.coalesce(is_number(c), F.lit(False))).alias(f"{c}__unparsable"))
    per_year = raw.groupBy("funding_year").agg(*aggs)
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__missing").alias("missing"),
                 F.col(f"{c}__unparsable").alias("unparsable"))
        for c in AUDITED_COLUMNS
    ])).alias("cell")
    return per_year.select("funding_year", "rows", cells).select(
        "funding_year", "cell.column_name", "rows", "cell.missing", "cell.unparsable"
    )


COMMITMENT_NULL_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT funding_year, '{c}' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE {c} IS NULL OR trim({c}) IN ('', 'N/A', 'n/a')) AS missing,
       count(*) FILTER (WHERE NOT ({c} IS NULL OR trim({c}) IN ('', 'N/A', 'n/a'))
                        AND NOT regexp_full_match(trim({c}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'))
         AS unparsable
FROM commitments GROUP BY funding_year"""
    for c in AUDITED_COLUMNS
)


def approx_distinct_recipients(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct recipients per state, year and category over all funded rows (HyperLogLog++)."""
    raw = _commitments(spark, folder).filter(F.col("form_471_frn_status_name") == FUNDED)
    return raw.groupBy(
        upper_trim("ros_physical_state").alias("ros_physical_state"), "funding_year", "chosen_category_of_service"
    ).agg(
        F.approx_count_distinct("ros_entity_number", rsd).alias("recipients"),
        F.count(F.lit(1)).alias("rows"),
    )


APPROX_DISTINCT_RECIPIENTS_SQL = f"""
SELECT upper(trim(ros_physical_state)) AS ros_physical_state, funding_year, chosen_category_of_service,
       count(DISTINCT ros_entity_number) AS recipients, count(*) AS rows
FROM commitments WHERE form_471_frn_status_name = '{FUNDED}' GROUP BY ALL"""


def c2_requested_prediscount(spark: SparkSession, folder: str) -> DataFrame:
    """Category-2 pre-discount request per library recipient and year, each line item split evenly."""
    commitments = _commitments(spark, folder)
    category2 = F.col("chosen_category_of_service") == CATEGORY2
    rows = current_funded(commitments, [*RULE_COLUMNS, "pre_discount_extended_eligible_line_item_costs"]).filter(
        category2
    )
    narrow = current_funded(commitments, ["billed_entity_number", "chosen_category_of_service"]).filter(category2)
    counted = with_recipient_count(rows, "entity_count", counted=narrow)
    kept = counted.filter(library_org() & library_rule())
    return kept.groupBy("funding_year", "ros_entity_number").agg(
        _zero_sum(F.col("pre_discount") / F.col("entity_count")).alias("requested")
    )


C2_REQUESTED_PREDISCOUNT_SQL = f"""
WITH c AS (SELECT * FROM {current_sql(["ros_entity_name", "ros_entity_type", "ros_subtype", "ros_physical_state",
                                        "billed_entity_number", "organization_entity_type_name",
                                        "form_471_frn_status_name", "chosen_category_of_service",
                                        "pre_discount_extended_eligible_line_item_costs",
                                        "post_discount_extended_eligible_line_item_costs", "dis_pct",
                                        "original_allocation"])} AS _c
           WHERE chosen_category_of_service = '{CATEGORY2}'),
n AS (SELECT *, count(*) OVER (PARTITION BY {', '.join(LINE_ITEM_GROUP)}) AS entity_count FROM c)
SELECT funding_year, ros_entity_number, coalesce(sum(pre_discount / entity_count), 0) AS requested
FROM n WHERE {LIBRARY_RULE_SQL} GROUP BY ALL"""

