"""Connection speeds, speed tiers, one best connection per library, and cost per Mbps.

Speeds arrive as text with a unit; they are parsed and normalised to Mbps
(Gbps x 1000, Mbps as is, any other unit unknown).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfnet.functions.classify import (
    connection_rank,
    gigabit_request,
    locale_code,
    locale_label,
    locale_top_level,
    population_two,
    speed_benchmark,
    speed_tier,
    symmetric_gigabit,
    to_mbps,
    upgrade_class,
)
from shelfnet.functions.parse import lower_trim, safe_divide
from shelfnet.operators.joins import null_safe_join
from shelfnet.operators.order_stats import exact_median, trimmed_mean
from shelfnet.operators.reshape import pivot_years
from shelfnet.operators.rows import latest_rows
from shelfnet.plans.base import (
    CATEGORY1,
    FUNDING_YEARS,
    MATCH_KEY,
    MERGED_MATCHES_SQL,
    LATEST_OUTLETS_SQL,
    NIF_TYPE,
    OUTLET_KEY,
    current_commitments,
    current_sql,
    latest_outlets,
    library_rows,
    library_rows_sql,
    merged_matches,
)
from shelfnet.plans.survey import ENTITY_BY_YEAR_SQL, OUTLET_LOCALE_LABELS_SQL, entity_by_year, outlet_locale_labels
from shelfnet.sources.ingest import INGEST_LINE_PURPOSES_SQL, ingest_line_purposes
from shelfnet.session import written
from shelfnet.sources.tables import read_table

SPEED_COLUMNS = ["download_speed", "form_471_download_speed_unit_name", "upload_speed",
                 "form_471_upload_speed_unit_name"]
INTERNET_ACCESS = "Internet access"
DATA_CONNECTION = "Data connection(s)"
EXCLUDED_COST_PRODUCTS = ("Data plan for portable device", "Maintenance and Technical Support")


def _mbps(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "download_mbps", to_mbps("download_speed", "form_471_download_speed_unit_name")
    ).withColumn("upload_mbps", to_mbps("upload_speed", "form_471_upload_speed_unit_name"))


def _cat1_library_rows(spark: SparkSession, folder: str, columns=()) -> DataFrame:
    rows = library_rows(read_table(spark, folder, "commitments"), [*SPEED_COLUMNS, *columns])
    return _mbps(rows.filter(F.col("chosen_category_of_service") == CATEGORY1))


def _speed_sql(speed: str, unit: str) -> str:
    return f"CASE WHEN {unit} = 'Gbps' THEN {speed} * 1000 WHEN {unit} = 'Mbps' THEN {speed} END"


DOWNLOAD_SQL = _speed_sql("download_speed", "form_471_download_speed_unit_name")
UPLOAD_SQL = _speed_sql("upload_speed", "form_471_upload_speed_unit_name")


def _cat1_library_sql(columns=()) -> str:
    return (f"(SELECT *, {DOWNLOAD_SQL} AS download_mbps, {UPLOAD_SQL} AS upload_mbps "
            f"FROM {library_rows_sql([*SPEED_COLUMNS, *columns])} AS _l "
            f"WHERE chosen_category_of_service = '{CATEGORY1}')")


# ---------------------------------------------------------------- speeds


def connection_speeds(spark: SparkSession, folder: str) -> DataFrame:
    """Every category-1 line item's download and upload in Mbps with its speed tier."""
    rows = current_commitments(
        read_table(spark, folder, "commitments"), ["chosen_category_of_service", *SPEED_COLUMNS]
    ).filter(F.col("chosen_category_of_service") == CATEGORY1)
    key = ["funding_year", "application_number", "form_471_line_item_number"]
    # The speeds repeat on every recipient row of a line item; take the smallest recipient's row.
    items = latest_rows(rows.select(*key, "ros_entity_number", *SPEED_COLUMNS), key, ["ros_entity_number"],
                        smallest=True)
    items = _mbps(items)
    return items.select(
        *key, "download_mbps", "upload_mbps",
        speed_tier("download_mbps", "upload_mbps").alias("tier"),
        symmetric_gigabit("download_mbps", "upload_mbps").alias("symmetric_gig"),
    )


def _tier_sql(unknown_upload: str) -> str:
    return (f"CASE WHEN d < 25 THEN 'unserved' WHEN d < 100 THEN 'underserved' WHEN d < 1000 THEN 'served_not_gigabit' "
            f"WHEN d >= 1000 AND u < 1000 THEN 'served_not_gigabit' WHEN d >= 1000 AND u >= 1000 THEN 'gigabit' "
            f"WHEN d >= 1000 AND u IS NULL THEN {unknown_upload} END")


CONNECTION_SPEEDS_SQL = f"""
WITH c AS (SELECT * FROM {current_sql(["chosen_category_of_service", *SPEED_COLUMNS], funded=False)} AS _c
           WHERE chosen_category_of_service = '{CATEGORY1}'),
i AS (SELECT *, {DOWNLOAD_SQL} AS d, {UPLOAD_SQL} AS u FROM (
        SELECT *, row_number() OVER (PARTITION BY funding_year, application_number, form_471_line_item_number
                                     ORDER BY ros_entity_number) AS _rn FROM c) WHERE _rn = 1)
SELECT funding_year, application_number, form_471_line_item_number, d AS download_mbps, u AS upload_mbps,
       {_tier_sql("NULL")} AS tier, coalesce(d >= 1000 AND u >= 1000, false) AS symmetric_gig
FROM i"""


def speed_tier_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Library recipients per speed tier and year (fastest line item of each), with each tier's share."""
    rows = _cat1_library_rows(spark, folder)
    fastest = rows.groupBy("ros_entity_number", "funding_year").agg(
        F.max(F.struct("download_mbps", "upload_mbps")).alias("_best")
    )
    tiered = fastest.select(
        "funding_year",
        speed_tier("_best.download_mbps", "_best.upload_mbps", unknown_upload="gigabit").alias("tier"),
    )
    counts = tiered.groupBy("funding_year", "tier").agg(F.count(F.lit(1)).alias("recipients"))
    year_total = F.sum("recipients").over(Window.partitionBy("funding_year"))
    return counts.withColumn("share", F.bround(F.col("recipients") / year_total * 100, 1))


SPEED_TIER_SHARES_SQL = f"""
WITH r AS {_cat1_library_sql()},
b AS (SELECT ros_entity_number, funding_year, download_mbps AS d, upload_mbps AS u FROM (
        SELECT *, row_number() OVER (PARTITION BY ros_entity_number, funding_year
                                     ORDER BY download_mbps DESC NULLS LAST, upload_mbps DESC NULLS LAST) AS _rn
        FROM r) WHERE _rn = 1),
t AS (SELECT funding_year, {_tier_sql("'gigabit'")} AS tier, count(*) AS recipients FROM b GROUP BY ALL)
SELECT *, round_even(recipients / sum(recipients) OVER (PARTITION BY funding_year) * 100, 1) AS share FROM t"""


#: State of the rows that count the whole country.
NATIONAL = "US"


def gigabit_requests_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Library recipients requesting at least 1 Gbps down and up, per year and state and per year."""
    rows = _cat1_library_rows(spark, folder).select(
        "funding_year", "ros_physical_state", "ros_entity_number",
        gigabit_request("download_speed", "form_471_download_speed_unit_name").alias("_down"),
        gigabit_request("upload_speed", "form_471_upload_speed_unit_name").alias("_up"),
    )
    return rows.rollup("funding_year", "ros_physical_state").agg(
        F.count_distinct(F.when(F.col("_down"), F.col("ros_entity_number"))).alias("download_gig"),
        F.count_distinct(F.when(F.col("_up"), F.col("ros_entity_number"))).alias("upload_gig"),
        F.count_distinct("ros_entity_number").alias("recipients"),
        F.grouping("ros_physical_state").alias("_national"), F.grouping("funding_year").alias("_all_years"),
    ).filter("_all_years = 0").withColumn(
        "ros_physical_state", F.when(F.col("_national") == 1, NATIONAL).otherwise(F.col("ros_physical_state"))
    ).drop("_national", "_all_years")


def _gig_sql(speed: str, unit: str) -> str:
    return f"coalesce(({unit} = 'Gbps' AND {speed} >= 1) OR ({unit} = 'Mbps' AND {speed} >= 1000), false)"


GIGABIT_REQUESTS_BY_YEAR_SQL = f"""
WITH r AS (SELECT *, {_gig_sql("download_speed", "form_471_download_speed_unit_name")} AS dg,
                     {_gig_sql("upload_speed", "form_471_upload_speed_unit_name")} AS ug FROM {_cat1_library_sql()} AS x)
SELECT funding_year, CASE WHEN grouping(ros_physical_state) = 1 THEN '{NATIONAL}' ELSE ros_physical_state END AS ros_physical_state,
       count(DISTINCT CASE WHEN dg THEN ros_entity_number END) AS download_gig,
       count(DISTINCT CASE WHEN ug THEN ros_entity_number END) AS upload_gig,
       count(DISTINCT ros_entity_number) AS recipients
FROM r GROUP BY GROUPING SETS ((funding_year, ros_physical_state), (funding_year))"""


def fiber_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Share of category-1 library recipients served by fiber each year."""
    rows = _cat1_library_rows(spark, folder, ["form_471_function_name"])
    out = rows.groupBy("funding_year").agg(
        F.count_distinct("ros_entity_number").alias("recipients"),
        F.count_distinct(F.when(F.trim("form_471_function_name") == "Fiber", F.col("ros_entity_number"))).alias("fiber"),
    )
    return out.withColumn("share", F.col("fiber") / F.col("recipients"))


FIBER_SHARE_BY_YEAR_SQL = f"""
SELECT funding_year, count(DISTINCT ros_entity_number) AS recipients,
       count(DISTINCT CASE WHEN trim(form_471_function_name) = 'Fiber' THEN ros_entity_number END) AS fiber,
       count(DISTINCT CASE WHEN trim(form_471_function_name) = 'Fiber' THEN ros_entity_number END)
         / count(DISTINCT ros_entity_number) AS share
FROM {_cat1_library_sql(["form_471_function_name"])} AS r GROUP BY funding_year"""


def max_speed_by_year_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Each library recipient's fastest category-1 download per funding year, one column per year."""
    rows = _cat1_library_rows(spark, folder)
    best = rows.groupBy("ros_entity_number", "funding_year").agg(F.max("download_mbps").alias("mbps"))
    return pivot_years(best, ["ros_entity_number"], "funding_year", FUNDING_YEARS, ["mbps"])


MAX_SPEED_BY_YEAR_PIVOT_SQL = f"""
SELECT ros_entity_number, {', '.join(f"max(CASE WHEN funding_year = {y} THEN download_mbps END) AS mbps_{y}"
                                    for y in FUNDING_YEARS)}
FROM {_cat1_library_sql()} AS r GROUP BY ros_entity_number"""


def state_speed_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per state and year (and nationally as 'US'), library recipients by best download: <25, 25-100, >100 Mbps."""
    rows = _cat1_library_rows(spark, folder)
    best = rows.groupBy("ros_entity_number", "funding_year").agg(
        F.max("download_mbps").alias("best"), F.min("ros_physical_state").alias("state")
    ).filter(F.col("best").isNotNull())
    bucket = (F.when(F.col("best") < 25, "below_25").when(F.col("best") <= 100, "from_25_to_100")
              .otherwise("over_100"))
    tagged = best.withColumn("_b", bucket)
    agg = tagged.rollup("funding_year", "state").agg(
        F.count_if(F.col("_b") == "below_25").alias("below_25"),
        F.count_if(F.col("_b") == "from_25_to_100").alias("from_25_to_100"),
        F.count_if(F.col("_b") == "over_100").alias("over_100"),
        F.count(F.lit(1)).alias("total"),
        F.grouping_id().alias("_gid"),
    ).filter(F.col("funding_year").isNotNull())
    state = F.when(F.col("_gid") == 1, F.lit("US")).otherwise(F.col("state"))
    return agg.select(
        "funding_year", state.alias("state"), "below_25", "from_25_to_100", "over_100", "total",
        F.bround(F.col("over_100") / F.col("total") * 100, 1).alias("pct_over_100"),
    )


STATE_SPEED_REPORT_SQL = f"""
WITH b AS (SELECT ros_entity_number, funding_year, max(download_mbps) AS best, min(ros_physical_state) AS state
           FROM {_cat1_library_sql()} AS r GROUP BY ALL HAVING max(download_mbps) IS NOT NULL),
t AS (SELECT *, CASE WHEN best < 25 THEN 'below_25' WHEN best <= 100 THEN 'from_25_to_100' ELSE 'over_100' END AS k FROM b),
g AS (SELECT funding_year, CASE WHEN grouping(state) = 1 THEN 'US' ELSE state END AS state,
             count(*) FILTER (WHERE k = 'below_25') AS below_25, count(*) FILTER (WHERE k = 'from_25_to_100') AS from_25_to_100,
             count(*) FILTER (WHERE k = 'over_100') AS over_100, count(*) AS total
      FROM t GROUP BY GROUPING SETS ((funding_year, state), (funding_year)))
SELECT *, round_even(over_100 / total * 100, 1) AS pct_over_100 FROM g"""


# ---------------------------------------------------------------- one connection per library

CONNECTION_COLUMNS = ["form_471_function_name", "form_471_product_name", "monthly_recurring_unit_eligible_costs"]


def library_connections(spark: SparkSession, folder: str, year: int | None, extra: Sequence[str] = ()) -> DataFrame:
    """Current funded category-1 rows of library recipients in a year (every year for None) with a matched central or branch outlet.

    With purpose and speeds. Keeps internet-access and data-connection
    purposes, drops miscellaneous functions, portable data plans, rows
    without a download unit and non-instructional facilities. ``extra``
    names further columns of the extract to carry.
    """
    commitments, outlets, hand, prior = (read_table(spark, folder, n) for n in
                                         ("commitments", "pls_outlets", "hand_matches", "prior_matches"))
    rows = library_rows(commitments, [*SPEED_COLUMNS, *CONNECTION_COLUMNS, *extra]).filter(F.col("chosen_category_of_service") == CATEGORY1)
    purposes = ingest_line_purposes(spark, folder).select(
        "funding_year", "application_number", "form_471_line_item_number", "form_471_purpose_name"
    )
    if year is not None:
        rows = rows.filter(F.col("funding_year") == year)
        purposes = purposes.filter(F.col("funding_year") == year)
    kinds = latest_outlets(outlets).filter(F.col("C_OUT_TY").isin("CE", "BR")).select(*OUTLET_KEY)
    joined = (
        rows.join(merged_matches(hand, prior).drop("source"), list(MATCH_KEY), "inner")
        .join(purposes, ["funding_year", "application_number", "form_471_line_item_number"], "inner")
        .join(kinds, list(OUTLET_KEY), "left_semi")
    )
    purpose = F.col("form_471_purpose_name")
    kept = joined.filter(
        (purpose.startswith(INTERNET_ACCESS) | purpose.startswith(DATA_CONNECTION))
        & (F.col("form_471_function_name") != "Miscellaneous")
        & (F.col("form_471_product_name") != "Data plan for portable device")
        & F.col("form_471_download_speed_unit_name").isNotNull()
        & F.coalesce(lower_trim("ros_entity_type") != NIF_TYPE, F.lit(False))
    )
    return _mbps(kept)


def best_per_outlet(rows: DataFrame, keys: tuple[str, ...] = OUTLET_KEY) -> DataFrame:
    """One connection per outlet (per ``keys``): fastest download, then upload, then connection rank, then monthly cost.

    Remaining ties go to the smallest line item number, then the smallest
    recipient; unknown values rank last. One minimum over a struct (numbers
    negated for the descending keys), so an outlet with very many rows
    combines map-side.
    """
    ranked = rows.withColumn("_rank", connection_rank("form_471_function_name", "form_471_product_name"))
    order = F.struct(
        F.col("download_mbps").isNull(), -F.col("download_mbps"),
        F.col("upload_mbps").isNull(), -F.col("upload_mbps"),
        F.col("_rank"),
        F.col("monthly_cost").isNull(), -F.col("monthly_cost"),
        F.col("form_471_line_item_number"), F.col("ros_entity_number"),
        F.struct(*[F.col(c) for c in rows.columns if c not in keys]).alias("row"),
    )
    best = ranked.groupBy(*keys).agg(F.min(order).alias("_b"))
    return best.select(*keys, "_b.row.*")


def classified_connections(spark: SparkSession, folder: str, year: int, purpose_prefix: str | None = None,
                           rows: DataFrame | None = None) -> DataFrame:
    """Best connection per outlet with benchmark and upgrade class (population of the entity two years before)."""
    rows = rows if rows is not None else library_connections(spark, folder, year)
    if purpose_prefix:
        rows = rows.filter(F.col("form_471_purpose_name").startswith(purpose_prefix))
    best = best_per_outlet(rows)
    population = entity_by_year(read_table(spark, folder, "pls_entities")).filter(
        F.col("PLS_YEAR") == year - 2
    ).select("FSCSKEY", "POPU_LSA")
    out = best.join(population, "FSCSKEY", "left")
    return out.withColumn("benchmark", speed_benchmark("download_mbps", "POPU_LSA")).withColumn(
        "upgrade_class",
        upgrade_class("download_mbps", "upload_mbps", "form_471_function_name", "form_471_product_name"),
    )


# Speed tiers from slowest to fastest, to tell an upgrade from a downgrade.
TIER_ORDER = ("unserved", "underserved", "served_not_gigabit", "gigabit")


def tier_changes(best: DataFrame) -> DataFrame:
    """Per state and year, outlets whose tier rose, fell or stayed since the previous funding year.

    ``best`` holds one connection per (outlet, funding_year) with ``tier``
    and ``ros_physical_state``. An outlet counts in year Y only when it has a
    known tier in both Y and Y - 1; the state is that of year Y. The window
    runs over one outlet's years only, so it stays small at any scale.
    """
    level = F.array_position(F.array(*[F.lit(t) for t in TIER_ORDER]), F.col("tier"))
    years = Window.partitionBy(*OUTLET_KEY).orderBy("funding_year")
    steps = (
        best.filter(F.col("tier").isNotNull())
        .withColumn("_level", level)
        .withColumn("_prev_level", F.lag("_level").over(years))
        .withColumn("_prev_year", F.lag("funding_year").over(years))
        .filter(F.col("_prev_year") == F.col("funding_year") - 1)
    )
    return steps.groupBy("ros_physical_state", "funding_year").agg(
        F.count_if(F.col("_level") > F.col("_prev_level")).alias("upgraded"),
        F.count_if(F.col("_level") < F.col("_prev_level")).alias("downgraded"),
        F.count_if(F.col("_level") == F.col("_prev_level")).alias("unchanged"),
    )


def speed_tier_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Matched library outlets whose best connection moved up or down a speed tier from one funding year to the next.

    The best connection per outlet and year follows the same rules as
    ``best_connection``, for every year in one aggregation; a gigabit
    download with an unknown upload has no tier and is not compared.
    """
    best = best_per_outlet(library_connections(spark, folder, None), (*OUTLET_KEY, "funding_year"))
    tiered = best.withColumn("tier", speed_tier("download_mbps", "upload_mbps"))
    return tier_changes(tiered)


BEST_CONNECTION_COLUMNS = ["FSCSKEY", "FSCS_SEQ", "ros_entity_number", "form_471_line_item_number", "download_mbps",
                           "upload_mbps", "form_471_function_name", "form_471_product_name", "benchmark",
                           "upgrade_class"]


def best_connection(spark: SparkSession, folder: str, year: int = 2022) -> DataFrame:
    """One internet connection per matched library outlet of the year, classified by benchmark and upgrade class.

    Stops with an error unless there are as many rows as outlets with a connection.
    """
    rows = written(spark, library_connections(spark, folder, year), "library-connections")
    best = written(spark, classified_connections(spark, folder, year, rows=rows).select(*BEST_CONNECTION_COLUMNS), "best-connections")
    libraries, found = rows.select(*OUTLET_KEY).distinct().count(), best.count()
    if libraries != found:
        raise ValueError(f"best connection: {found} rows for {libraries} libraries")
    return best


def _library_connections_sql(year: int) -> str:
    return f"""(SELECT c.*, m.FSCSKEY, m.FSCS_SEQ, p.form_471_purpose_name, {DOWNLOAD_SQL} AS download_mbps,
          {UPLOAD_SQL} AS upload_mbps
   FROM {library_rows_sql([*SPEED_COLUMNS, *CONNECTION_COLUMNS])} AS c
   JOIN {MERGED_MATCHES_SQL} AS m USING (ros_entity_number, ros_physical_state)
   JOIN ({INGEST_LINE_PURPOSES_SQL}) AS p USING (funding_year, application_number, form_471_line_item_number)
   WHERE c.chosen_category_of_service = '{CATEGORY1}' AND c.funding_year = {year}
     AND (m.FSCSKEY, m.FSCS_SEQ) IN (SELECT (FSCSKEY, FSCS_SEQ) FROM {LATEST_OUTLETS_SQL} AS o WHERE C_OUT_TY IN ('CE', 'BR'))
     AND (starts_with(p.form_471_purpose_name, '{INTERNET_ACCESS}') OR starts_with(p.form_471_purpose_name, '{DATA_CONNECTION}'))
     AND form_471_function_name <> 'Miscellaneous' AND form_471_product_name <> 'Data plan for portable device'
     AND form_471_download_speed_unit_name IS NOT NULL AND lower(trim(ros_entity_type)) <> '{NIF_TYPE}')"""


BEST_CONNECTION_SQL = f"""
WITH r AS {_library_connections_sql(2022)},
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY FSCSKEY, FSCS_SEQ ORDER BY
        download_mbps DESC NULLS LAST, upload_mbps DESC NULLS LAST,
        CASE WHEN form_471_function_name = 'Fiber' THEN 1
             WHEN form_471_function_name = 'Copper' AND form_471_product_name = 'Cable Modem' THEN 2 ELSE 9 END,
        monthly_cost DESC NULLS LAST, form_471_line_item_number, ros_entity_number) AS _rn FROM r) WHERE _rn = 1),
e AS (SELECT FSCSKEY, POPU_LSA FROM {ENTITY_BY_YEAR_SQL} AS x WHERE PLS_YEAR = 2020)
SELECT b.FSCSKEY, FSCS_SEQ, ros_entity_number, form_471_line_item_number, download_mbps, upload_mbps,
       form_471_function_name, form_471_product_name,
       CASE WHEN POPU_LSA IS NULL OR POPU_LSA IN (-3, -9) THEN 'computation error'
            WHEN (download_mbps >= 100 AND POPU_LSA < 50000) OR download_mbps >= 1000 THEN 'met' ELSE 'not met' END
         AS benchmark,
       CASE WHEN coalesce(download_mbps >= 1000 AND upload_mbps >= 1000, false) THEN 'class1'
            WHEN form_471_function_name = 'Fiber'
              OR (form_471_function_name, form_471_product_name) IN (('Copper', 'Cable Modem'),
                 ('Copper', 'Switched Multimegabit Data System'), ('Other', 'Other'),
                 ('Other', 'Broadband Over Power Lines'), ('Other', 'Radio Loop'), ('Wireless', 'Microwave'))
            THEN 'class2' ELSE 'class3' END AS upgrade_class
FROM b LEFT JOIN e USING (FSCSKEY)"""


def best_connection_counts(spark: SparkSession, folder: str, year: int = 2022) -> DataFrame:
    """Libraries of the one-connection table counted by benchmark, population category, locale, function and class."""
    best = classified_connections(spark, folder, year)
    outlets, entities = read_table(spark, folder, "pls_outlets"), read_table(spark, folder, "pls_entities")
    locale = latest_outlets(outlets).select(*OUTLET_KEY, "PLS_YEAR", "LOCALE").join(
        entity_by_year(entities).select("FSCSKEY", "PLS_YEAR", "LOCALE_ADD"), ["FSCSKEY", "PLS_YEAR"], "left"
    ).select(*OUTLET_KEY, locale_top_level(locale_code("LOCALE_ADD", "LOCALE")).alias("_locale"))
    tagged = best.join(locale, list(OUTLET_KEY), "left")
    dims = F.explode(F.array(
        F.struct(F.lit("benchmark").alias("dimension"), F.col("benchmark").alias("category")),
        F.struct(F.lit("population").alias("dimension"), population_two("POPU_LSA").alias("category")),
        F.struct(F.lit("locale").alias("dimension"), F.col("_locale").alias("category")),
        F.struct(F.lit("function").alias("dimension"), F.col("form_471_function_name").alias("category")),
        F.struct(F.lit("upgrade_class").alias("dimension"), F.col("upgrade_class").alias("category")),
    )).alias("d")
    counts = tagged.select(dims).groupBy("d.dimension", "d.category").agg(F.count(F.lit(1)).alias("libraries"))
    total = F.sum("libraries").over(Window.partitionBy("dimension"))
    return counts.withColumn("share", F.col("libraries") / total)


def second_purpose_only(spark: SparkSession, folder: str, year: int = 2022) -> DataFrame:
    """Libraries with no internet-access connection in the year but a data connection, with their best one."""
    rows = library_connections(spark, folder, year)
    with_internet = rows.filter(F.col("form_471_purpose_name").startswith(INTERNET_ACCESS)).select(*OUTLET_KEY)
    data_rows = rows.filter(F.col("form_471_purpose_name").startswith(DATA_CONNECTION)).join(
        with_internet.distinct(), list(OUTLET_KEY), "left_anti"
    )
    return classified_connections(spark, folder, year, rows=data_rows).select(*BEST_CONNECTION_COLUMNS)


def libraries_without_symmetric_gigabit(spark: SparkSession, folder: str, year: int = 2022) -> DataFrame:
    """Matched library outlets whose chosen connection is below 1 Gbps symmetric, with the service they buy."""
    best = classified_connections(spark, folder, year)
    outlets = latest_outlets(read_table(spark, folder, "pls_outlets")).select(*OUTLET_KEY, "STABR", "LIBNAME")
    slow = best.filter(~symmetric_gigabit("download_mbps", "upload_mbps"))
    return slow.join(outlets, list(OUTLET_KEY), "left").select(
        *OUTLET_KEY, "STABR", "LIBNAME", "ros_entity_number", "form_471_line_item_number", "download_mbps",
        "upload_mbps", "form_471_function_name", "form_471_product_name", "upgrade_class",
    )


# ---------------------------------------------------------------- purposes and export


def purpose_slug() -> F.Column:
    """Purpose without blanks, cut to 30 characters (null purpose gives null)."""
    return F.substring(F.regexp_replace("form_471_purpose_name", " ", ""), 1, 30)


def purpose_rows(spark: SparkSession, folder: str, year: int) -> DataFrame:
    rows = _cat1_library_rows(spark, folder).filter(F.col("funding_year") == year)
    purposes = ingest_line_purposes(spark, folder).select(
        "funding_year", "application_number", "form_471_line_item_number", "form_471_purpose_name"
    )
    joined = rows.join(purposes, ["funding_year", "application_number", "form_471_line_item_number"], "left")
    return joined.withColumn("slug", purpose_slug())


def purpose_files(spark: SparkSession, folder: str, year: int = 2022) -> DataFrame:
    """Library line items of the year grouped by purpose folder name, with rows and recipients per folder."""
    return purpose_rows(spark, folder, year).groupBy("slug").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("ros_entity_number").alias("recipients")
    )


def write_purpose_files(spark: SparkSession, folder: str, out: str, year: int = 2022) -> None:
    """One folder per purpose (``slug=<name>``) holding that purpose's library line items as CSV."""
    rows = purpose_rows(spark, folder, year).drop("download_mbps", "upload_mbps")
    rows.write.mode("overwrite").partitionBy("slug").option("header", True).csv(out)


PURPOSE_FILES_SQL = f"""
WITH r AS (SELECT * FROM {_cat1_library_sql()} AS x WHERE funding_year = 2022)
SELECT substring(replace(p.form_471_purpose_name, ' ', ''), 1, 30) AS slug, count(*) AS rows,
       count(DISTINCT ros_entity_number) AS recipients
FROM r LEFT JOIN ({INGEST_LINE_PURPOSES_SQL}) AS p USING (funding_year, application_number, form_471_line_item_number)
GROUP BY ALL"""

# Published column titles of the wide export, in order, with their source columns.
WIDE_EXPORT_TITLES = [
    ("FSCSKEY", "FSCSKEY"),
    ("FSCS_SEQ", "FSCS_SEQ"),
    ("Library Name", "LIBNAME"),
    ("Outlet Address", "ADDRESS"),
    ("Outlet City", "CITY"),
    ("State", "STABR"),
    ("Outlet Zip", "ZIP"),
    ("Outlet Type", "C_OUT_TY"),
    ("Recipient Number", "ros_entity_number"),
    ("Recipient Name", "ros_entity_name"),
    ("Recipient Type", "ros_entity_type"),
    ("Recipient Address", "ros_physical_address"),
    ("Recipient City", "ros_physical_city"),
    ("Recipient State", "ros_physical_state"),
    ("Recipient Zip", "ros_physical_zipcode"),
    ("Recipient Latitude", "latitude"),
    ("Recipient Longitude", "longitude"),
    ("Urban or Rural", "ros_urban_rural_status"),
    ("Applicant Number", "billed_entity_number"),
    ("Applicant Name", "organization_name"),
    ("Applicant Type", "organization_entity_type_name"),
    ("Applicant State", "org_state"),
    ("Funding Year", "funding_year"),
    ("Application", "application_number"),
    ("Funding Request", "funding_request_number"),
    ("Line Item", "form_471_line_item_number"),
    ("Provider Name", "spin_name"),
    ("Provider Number", "spin_number"),
    ("Service Type", "form_471_service_type_name"),
    ("Purpose", "form_471_purpose_name"),
    ("Function", "form_471_function_name"),
    ("Product", "form_471_product_name"),
    ("Fiber Type", "form_471_frn_fiber_type_name"),
    ("Download Mbps", "download_mbps"),
    ("Upload Mbps", "upload_mbps"),
    ("Speed Tier", "tier"),
    ("Symmetric Gigabit", "symmetric_gig"),
    ("Benchmark", "benchmark"),
    ("Population", "POPU_LSA"),
    ("Population Category", "population_category"),
    ("Locale", "locale_label"),
    ("Upgrade Class", "upgrade_class"),
    ("Monthly Cost", "monthly_cost"),
    ("Discount", "dis_pct"),
    ("Cost After Discount", "post_discount"),
    ("SOURCE OF DATA", "source_of_data"),
]
#: Columns of the extract that only the wide export carries.
WIDE_EXPORT_EXTRA = [
    "ros_entity_name", "ros_physical_address", "ros_physical_city", "ros_physical_zipcode", "ros_latitude", "ros_longitude",
    "ros_urban_rural_status", "billed_entity_number", "organization_name", "organization_entity_type_name", "org_state",
    "funding_request_number", "spin_name", "spin_number", "form_471_service_type_name", "form_471_frn_fiber_type_name",
    "dis_pct", "post_discount_extended_eligible_line_item_costs",
]
SOURCE_OF_DATA = "Funding commitments and public library survey"


def wide_export(spark: SparkSession, folder: str, year: int = 2022) -> DataFrame:
    """Every kept library connection of the year in one wide table under the published column titles."""
    rows = library_connections(spark, folder, year, WIDE_EXPORT_EXTRA)
    outlets, entities = read_table(spark, folder, "pls_outlets"), read_table(spark, folder, "pls_entities")
    place = ["LIBNAME", "ADDRESS", "CITY", "STABR", "ZIP", "C_OUT_TY"]
    survey = latest_outlets(outlets).select(*OUTLET_KEY, "PLS_YEAR", *place, "LOCALE").join(
        entity_by_year(entities).select("FSCSKEY", "PLS_YEAR", "LOCALE_ADD"), ["FSCSKEY", "PLS_YEAR"], "left"
    ).select(*OUTLET_KEY, *place, locale_label(locale_code("LOCALE_ADD", "LOCALE")).alias("locale_label"))
    population = entity_by_year(entities).filter(F.col("PLS_YEAR") == year - 2).select("FSCSKEY", "POPU_LSA")
    wide = (
        rows.join(survey, list(OUTLET_KEY), "left").join(population, "FSCSKEY", "left")
        .withColumn("tier", speed_tier("download_mbps", "upload_mbps"))
        .withColumn("symmetric_gig", symmetric_gigabit("download_mbps", "upload_mbps"))
        .withColumn("benchmark", speed_benchmark("download_mbps", "POPU_LSA"))
        .withColumn("population_category", population_two("POPU_LSA"))
        .withColumn("upgrade_class",
                    upgrade_class("download_mbps", "upload_mbps", "form_471_function_name", "form_471_product_name"))
        .withColumn("source_of_data", F.lit(SOURCE_OF_DATA))
    )
    return wide.select(*[F.col(src).alias(title) for title, src in WIDE_EXPORT_TITLES])


def write_wide_export(spark: SparkSession, folder: str, out: str, year: int = 2022) -> None:
    """Write the wide export as CSV with a header row (column titles contain blanks, so not Parquet)."""
    wide_export(spark, folder, year).write.mode("overwrite").option("header", True).csv(out)


# ---------------------------------------------------------------- cost per Mbps


def cost_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Library category-1 rows with monthly cost per Mbps (null where the download is unknown or zero)."""
    rows = _cat1_library_rows(spark, folder, ["monthly_recurring_unit_eligible_costs", "ros_urban_rural_status"])
    return rows.withColumn("cost", safe_divide(F.col("monthly_cost"), F.col("download_mbps")))


def trimmed_mean_cost_per_mbps(spark: SparkSession, folder: str, proportion: float = 0.05) -> DataFrame:
    """Five-percent trimmed mean of monthly cost per Mbps per funding year and urban/rural status."""
    rows = cost_rows(spark, folder).filter(F.col("cost").isNotNull())
    return trimmed_mean(rows, ["funding_year", "ros_urban_rural_status"], "cost", proportion)


def _cost_sql() -> str:
    return (f"(SELECT *, CASE WHEN download_mbps <> 0 THEN monthly_cost / download_mbps END AS cost "
            f"FROM {_cat1_library_sql(['monthly_recurring_unit_eligible_costs', 'ros_urban_rural_status'])} AS _x)")


TRIMMED_MEAN_COST_PER_MBPS_SQL = f"""
WITH v AS (SELECT funding_year, ros_urban_rural_status, cost,
                  row_number() OVER (PARTITION BY funding_year, ros_urban_rural_status ORDER BY cost) AS rn,
                  count(*) OVER (PARTITION BY funding_year, ros_urban_rural_status) AS n
           FROM {_cost_sql()} AS c WHERE cost IS NOT NULL)
SELECT funding_year, ros_urban_rural_status, max(n) AS n,
       avg(cost) FILTER (WHERE rn > floor(n * 0.05) AND rn <= n - floor(n * 0.05)) AS trimmed_mean
FROM v GROUP BY ALL"""


def approx_cost_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of cost per Mbps per state and year (rank error under 1 %)."""
    rows = cost_rows(spark, folder).filter(F.col("cost").isNotNull())
    q = F.percentile_approx("cost", [0.25, 0.5, 0.75, 0.9], accuracy)
    out = rows.groupBy("funding_year", "ros_physical_state").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("funding_year", "ros_physical_state", "n",
                      *[F.col("_q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p90"])])


APPROX_COST_QUANTILES_VALUES_SQL = f"""
SELECT funding_year, ros_physical_state, cost FROM {_cost_sql()} AS c WHERE cost IS NOT NULL"""


COST_DIMENSIONS = {
    "year": None,
    "purpose": "form_471_purpose_name",
    "locale": "_locale",
    "function": "form_471_function_name",
    "org_type": "organization_entity_type_name",
}


def weighted_cost_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Matched category-1 library connections with monthly cost per Mbps, weight and purpose.

    One row per (recipient, outlet, year, application, line item) with a
    known download speed and product, products for portable devices and
    maintenance left out. ``w`` = 1 / rows of the same (recipient, function,
    product, year), so the copies of a connection weigh as one in the weighted
    mean.
    """
    commitments, hand, prior = (read_table(spark, folder, n) for n in ("commitments", "hand_matches", "prior_matches"))
    rows = library_rows(commitments, [*SPEED_COLUMNS, "form_471_function_name", "form_471_product_name",
                                      "monthly_recurring_unit_eligible_costs", "ros_urban_rural_status"])
    rows = _mbps(rows.filter(F.col("chosen_category_of_service") == CATEGORY1))
    matched = rows.join(merged_matches(hand, prior).drop("source"), list(MATCH_KEY), "inner")
    key = ["ros_entity_number", *OUTLET_KEY, "funding_year", "application_number", "form_471_line_item_number"]
    matched = latest_rows(matched, key, [], smallest=True)
    product = F.col("form_471_product_name")
    kept = matched.filter(
        F.col("download_mbps").isNotNull() & ~product.isin(*EXCLUDED_COST_PRODUCTS)
    )
    purposes = ingest_line_purposes(spark, folder).select(
        "funding_year", "application_number", "form_471_line_item_number", "form_471_purpose_name"
    )
    kept = kept.join(purposes, ["funding_year", "application_number", "form_471_line_item_number"], "left")
    same = ["ros_entity_number", "form_471_function_name", "form_471_product_name", "funding_year"]
    copies = kept.groupBy(*same).agg(F.count(F.lit(1)).alias("_copies"))
    weighted = null_safe_join(kept, copies, same)
    return weighted.withColumn("cost", safe_divide(F.col("monthly_cost"), F.col("download_mbps"))).withColumn(
        "w", 1.0 / F.col("_copies")
    )


def cost_summary(long: DataFrame, groups: list[str]) -> DataFrame:
    """min, max, mean, weighted mean, exact median, sample sd, rows and distinct recipients of ``cost`` per group."""
    stats = long.groupBy(*groups).agg(
        F.min("cost").alias("min"),
        F.max("cost").alias("max"),
        F.avg("cost").alias("mean"),
        (F.sum(F.col("cost") * F.col("w")) / F.sum(F.when(F.col("cost").isNotNull(), F.col("w")))).alias("wtd_mean"),
        F.stddev_samp("cost").alias("sd"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ros_entity_number").alias("entities"),
    )
    medians = exact_median(long, groups, "cost")
    return null_safe_join(stats, medians, groups, "left").select(
        *groups, "min", "max", "mean", "wtd_mean", "median", "sd", "rows", "entities"
    )


def _by_dimension(dimensions: dict[str, str | None]) -> Column:
    """One (dimension, group) struct per dimension, to explode each row into every grouping."""
    return F.explode(F.array(*[
        F.struct(F.lit(name).alias("dimension"), (F.col(c) if c else F.lit(None).cast("string")).alias("group"))
        for name, c in dimensions.items()
    ])).alias("d")


def cost_per_mbps_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cost per Mbps of matched library connections per year, and per purpose, locale, function and applicant type.

    The locale class is that of the outlet's latest survey row.
    """
    latest = latest_outlets(read_table(spark, folder, "pls_outlets"))
    locales = latest.select(*OUTLET_KEY, locale_top_level("LOCALE").alias("_locale"))
    weighted = _written(spark, weighted_cost_rows(spark, folder).join(locales, list(OUTLET_KEY), "left"), COST_DIMENSIONS)
    long = weighted.select("funding_year", "ros_entity_number", "cost", "w", _by_dimension(COST_DIMENSIONS)).select(
        "d.dimension", "funding_year", "d.group", "ros_entity_number", "cost", "w"
    )
    return cost_summary(long, ["dimension", "funding_year", "group"])


def _written(spark: SparkSession, weighted: DataFrame, dimensions: dict[str, str | None],
             extra: tuple[str, ...] = ()) -> DataFrame:
    """The columns the cost summaries need, written once to the checkpoint folder.

    The summary reads its rows several times (statistics, quantile cuts,
    bucket offsets); writing the narrow rows once keeps the commitment
    de-duplication behind them from running again for every branch.
    """
    columns = ["funding_year", "ros_entity_number", "cost", "w", *extra, *[c for c in dimensions.values() if c]]
    return written(spark, weighted.select(*dict.fromkeys(columns)), "cost_rows")


COST_PER_MBPS_STATS_SQL = f"""
WITH r AS (SELECT x.*, m.FSCSKEY, m.FSCS_SEQ FROM {_cat1_library_sql(["form_471_function_name", "form_471_product_name",
                                                                      "monthly_recurring_unit_eligible_costs"])} AS x
           JOIN {MERGED_MATCHES_SQL} AS m USING (ros_entity_number, ros_physical_state)
           WHERE download_mbps IS NOT NULL
             AND form_471_product_name NOT IN ('Data plan for portable device', 'Maintenance and Technical Support')),
k AS (SELECT r.*, p.form_471_purpose_name,
             CASE WHEN download_mbps <> 0 THEN monthly_cost / download_mbps END AS cost,
             1.0 / count(*) OVER (PARTITION BY ros_entity_number, form_471_function_name, form_471_product_name, funding_year) AS w,
             CASE o.LOCALE // 10 WHEN 1 THEN 'City' WHEN 2 THEN 'Suburban' WHEN 3 THEN 'Town' WHEN 4 THEN 'Rural' END AS locale
      FROM r LEFT JOIN ({INGEST_LINE_PURPOSES_SQL}) AS p USING (funding_year, application_number, form_471_line_item_number)
      LEFT JOIN {LATEST_OUTLETS_SQL} AS o USING (FSCSKEY, FSCS_SEQ)),
l AS (SELECT 'year' AS dimension, funding_year, NULL::VARCHAR AS "group", ros_entity_number, cost, w FROM k
      UNION ALL SELECT 'purpose', funding_year, form_471_purpose_name, ros_entity_number, cost, w FROM k
      UNION ALL SELECT 'locale', funding_year, locale, ros_entity_number, cost, w FROM k
      UNION ALL SELECT 'function', funding_year, form_471_function_name, ros_entity_number, cost, w FROM k
      UNION ALL SELECT 'org_type', funding_year, organization_entity_type_name, ros_entity_number, cost, w FROM k)
SELECT dimension, funding_year, "group", min(cost) AS min, max(cost) AS max, avg(cost) AS mean,
       sum(cost * w) / sum(CASE WHEN cost IS NOT NULL THEN w END) AS wtd_mean, median(cost) AS median,
       stddev_samp(cost) AS sd, count(*) AS rows, count(DISTINCT ros_entity_number) AS entities
FROM l GROUP BY ALL"""


# Purpose label of fiber networks owned by the applicant (their cost is
# construction and upkeep, not a price of service), and the function label
# the second set of affordability tables leaves out.
APPLICANT_OWNED_FIBER = "Applicant owned fiber network, eligible fiber electronics, or maintenance & operations"
MISCELLANEOUS_FUNCTION = "Miscellaneous"

AFFORDABILITY_DIMENSIONS = {
    "year": None,
    "purpose": "form_471_purpose_name",
    "locale": "_locale",
    "urban_rural": "ros_urban_rural_status",
    "org_type": "organization_entity_type_name",
    "function": "form_471_function_name",
}


def affordability_summary(weighted: DataFrame, excluded_purposes: tuple[str, ...] = (APPLICANT_OWNED_FIBER,)) -> DataFrame:
    """Cost statistics of ``weighted`` rows per variant, dimension, year and group.

    Rows need a known purpose outside ``excluded_purposes``; ``_locale`` is
    the top-level locale class of the row's outlet. Variant
    ``all_functions`` summarises them all, ``without_miscellaneous`` only
    those whose function is known and not Miscellaneous. Each row is
    exploded to its variants and dimensions, so every statistic comes from
    one aggregation per group key.
    """
    purpose = F.col("form_471_purpose_name")
    rows = weighted.filter(purpose.isNotNull() & ~purpose.isin(*excluded_purposes))
    variants = F.explode(F.array_compact(F.array(
        F.lit("all_functions"),
        F.when(F.col("form_471_function_name") != MISCELLANEOUS_FUNCTION, F.lit("without_miscellaneous")),
    ))).alias("variant")
    long = (
        rows.select("funding_year", "ros_entity_number", "cost", "w", *[c for c in AFFORDABILITY_DIMENSIONS.values() if c],
                    variants)
        .select("variant", "funding_year", "ros_entity_number", "cost", "w", _by_dimension(AFFORDABILITY_DIMENSIONS))
        .select("variant", "d.dimension", "funding_year", "d.group", "ros_entity_number", "cost", "w")
    )
    return cost_summary(long, ["variant", "dimension", "funding_year", "group"])


def affordability_cost_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Cost per Mbps of library service connections per year and per purpose, locale, urban/rural status,
    applicant type and function.

    The rows of ``weighted_cost_rows`` whose current purpose is not an applicant-owned fiber network, with the
    top-level locale class of the matched outlet; see ``affordability_summary``.
    """
    locales = outlet_locale_labels(spark, folder).select(*OUTLET_KEY, F.col("top_level").alias("_locale"))
    weighted = weighted_cost_rows(spark, folder).join(locales, list(OUTLET_KEY), "left")
    return affordability_summary(_written(spark, weighted, AFFORDABILITY_DIMENSIONS))


AFFORDABILITY_COST_STATS_SQL = f"""
WITH r AS (SELECT x.*, m.FSCSKEY, m.FSCS_SEQ FROM {_cat1_library_sql(["form_471_function_name", "form_471_product_name",
                                                                      "monthly_recurring_unit_eligible_costs",
                                                                      "ros_urban_rural_status"])} AS x
           JOIN {MERGED_MATCHES_SQL} AS m USING (ros_entity_number, ros_physical_state)
           WHERE download_mbps IS NOT NULL
             AND form_471_product_name NOT IN ('Data plan for portable device', 'Maintenance and Technical Support')),
k AS (SELECT r.*, p.form_471_purpose_name, loc.top_level AS locale,
             CASE WHEN download_mbps <> 0 THEN monthly_cost / download_mbps END AS cost,
             1.0 / count(*) OVER (PARTITION BY ros_entity_number, form_471_function_name, form_471_product_name,
                                  funding_year) AS w
      FROM r LEFT JOIN ({INGEST_LINE_PURPOSES_SQL}) AS p USING (funding_year, application_number, form_471_line_item_number)
      LEFT JOIN ({OUTLET_LOCALE_LABELS_SQL}) AS loc USING (FSCSKEY, FSCS_SEQ)),
v AS (SELECT 'all_functions' AS variant, * FROM k WHERE form_471_purpose_name <> '{APPLICANT_OWNED_FIBER}'
      UNION ALL
      SELECT 'without_miscellaneous', * FROM k WHERE form_471_purpose_name <> '{APPLICANT_OWNED_FIBER}'
                                                 AND form_471_function_name <> '{MISCELLANEOUS_FUNCTION}'),
l AS (SELECT variant, 'year' AS dimension, funding_year, NULL::VARCHAR AS "group", ros_entity_number, cost, w FROM v
      UNION ALL SELECT variant, 'purpose', funding_year, form_471_purpose_name, ros_entity_number, cost, w FROM v
      UNION ALL SELECT variant, 'locale', funding_year, locale, ros_entity_number, cost, w FROM v
      UNION ALL SELECT variant, 'urban_rural', funding_year, ros_urban_rural_status, ros_entity_number, cost, w FROM v
      UNION ALL SELECT variant, 'org_type', funding_year, organization_entity_type_name, ros_entity_number, cost, w FROM v
      UNION ALL SELECT variant, 'function', funding_year, form_471_function_name, ros_entity_number, cost, w FROM v)
SELECT variant, dimension, funding_year, "group", min(cost) AS min, max(cost) AS max, avg(cost) AS mean,
       sum(cost * w) / sum(CASE WHEN cost IS NOT NULL THEN w END) AS wtd_mean, median(cost) AS median,
       stddev_samp(cost) AS sd, count(*) AS rows, count(DISTINCT ros_entity_number) AS entities
FROM l GROUP BY ALL"""


