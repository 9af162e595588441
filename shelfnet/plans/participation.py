"""Match table and the participation, coverage and match-rate reports built on it.

A recipient is matched to a survey outlet through the merged match table
(hand matches win over earlier automatic matches, one outlet per recipient
and state). Library rows join it on (ros_entity_number, state).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfnet.functions.classify import locale_code, locale_top_level, population_five
from shelfnet.functions.parse import lower_trim
from shelfnet.operators.joins import null_safe_join
from shelfnet.operators.rows import latest_rows
from shelfnet.plans.base import (
    CATEGORY1,
    CATEGORY2,
    LATEST_OUTLETS_SQL,
    MATCH_KEY,
    MERGED_MATCHES_SQL,
    NIF_TYPE,
    OUTLET_KEY,
    all_match_pairs,
    current_commitments,
    current_sql,
    latest_outlets,
    latest_per_recipient,
    library_estimates,
    library_estimates_sql,
    library_rows,
    library_rows_sql,
    merged_matches,
)
from shelfnet.plans.survey import ENTITY_BY_YEAR_SQL, LOCALE_CODE_SQL, POPULATION_FIVE_SQL, entity_by_year
from shelfnet.sources.tables import read_table

OUTLET_TYPES = ("CE", "BR")
PARTICIPATION_SURVEY_YEAR = 2021


def _read(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def _matches(spark: SparkSession, folder: str) -> DataFrame:
    hand, prior = _read(spark, folder, "hand_matches", "prior_matches")
    return merged_matches(hand, prior)


# ---------------------------------------------------------------- match table


def match_priority_merge(spark: SparkSession, folder: str) -> DataFrame:
    """One outlet per (recipient, state): hand-checked matches win over earlier automatic ones."""
    return _matches(spark, folder)


def write_match_table(spark: SparkSession, folder: str, out: str) -> None:
    """Persist the merged match table."""
    match_priority_merge(spark, folder).write.mode("overwrite").parquet(out)


MATCH_PRIORITY_MERGE_SQL = f"SELECT * FROM {MERGED_MATCHES_SQL} AS m"


def duplicate_match_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Recipients matched to several outlets and outlets matched by several recipients."""
    pairs = all_match_pairs(*_read(spark, folder, "hand_matches", "prior_matches"))
    by_recipient = pairs.groupBy("ros_entity_number").agg(
        F.count_distinct("FSCSKEY", "FSCS_SEQ").alias("n")
    ).select(F.lit("recipient").alias("kind"), F.col("ros_entity_number").cast("string").alias("id"), "n")
    by_outlet = pairs.groupBy(*OUTLET_KEY).agg(F.count_distinct("ros_entity_number").alias("n")).select(
        F.lit("outlet").alias("kind"), F.concat_ws("_", "FSCSKEY", F.col("FSCS_SEQ").cast("string")).alias("id"), "n"
    )
    return by_recipient.unionByName(by_outlet).filter(F.col("n") > 1)


DUPLICATE_MATCH_AUDIT_SQL = """
WITH p AS (SELECT DISTINCT ros_entity_number, upper(trim(ros_physical_state)) AS s, FSCSKEY, FSCS_SEQ
           FROM (SELECT * FROM hand_matches UNION ALL SELECT * FROM prior_matches))
SELECT 'recipient' AS kind, CAST(ros_entity_number AS VARCHAR) AS id, count(DISTINCT (FSCSKEY, FSCS_SEQ)) AS n
FROM p GROUP BY ros_entity_number HAVING n > 1
UNION ALL
SELECT 'outlet', FSCSKEY || '_' || CAST(FSCS_SEQ AS VARCHAR), count(DISTINCT ros_entity_number) AS n
FROM p GROUP BY FSCSKEY, FSCS_SEQ HAVING n > 1"""


def stale_matches(matches: DataFrame, outlets: DataFrame) -> DataFrame:
    """Matches whose outlet no longer stands in the survey, with the reason.

    Per outlet the latest survey row gives ``last_seen_year`` and its status;
    per state the largest survey year gives ``latest_survey_year``. Reasons,
    first that applies: ``unknown_outlet`` (the outlet is in no survey year),
    ``closed`` (closed in its last survey year), ``vanished`` (missing from
    its state's latest survey year). Matches of outlets that are open in the
    latest year are not returned. Both lookups are aggregations joined on
    their keys, so no table is gathered in one place.
    """
    last = latest_outlets(outlets).select(
        *OUTLET_KEY, F.upper(F.trim("STABR")).alias("_state"), F.col("PLS_YEAR").alias("last_seen_year"),
        F.coalesce(F.col("STATSTRU") == 3, F.lit(False)).alias("_closed"),
    )
    newest = outlets.groupBy(F.upper(F.trim("STABR")).alias("_state")).agg(
        F.max("PLS_YEAR").alias("latest_survey_year")
    )
    seen = last.join(newest, "_state", "left").drop("_state")
    reason = (
        F.when(F.col("last_seen_year").isNull(), F.lit("unknown_outlet"))
        .when(F.col("_closed"), F.lit("closed"))
        .when(F.col("last_seen_year") < F.col("latest_survey_year"), F.lit("vanished"))
    )
    return (
        matches.join(seen, list(OUTLET_KEY), "left")
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(*MATCH_KEY, *OUTLET_KEY, "source", "last_seen_year", "latest_survey_year", "reason")
    )


def stale_prior_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Matches in force whose outlet closed or dropped out of the latest survey, to queue for re-matching."""
    (outlets,) = _read(spark, folder, "pls_outlets")
    return stale_matches(_matches(spark, folder), outlets)


STALE_PRIOR_MATCHES_SQL = f"""
WITH o AS (SELECT FSCSKEY, FSCS_SEQ, PLS_YEAR AS last_seen_year, coalesce(STATSTRU = 3, false) AS closed,
                  upper(trim(STABR)) AS s FROM {LATEST_OUTLETS_SQL} AS l),
n AS (SELECT upper(trim(STABR)) AS s, max(PLS_YEAR) AS latest_survey_year FROM pls_outlets GROUP BY ALL),
r AS (SELECT m.*, o.last_seen_year, n.latest_survey_year,
             CASE WHEN o.last_seen_year IS NULL THEN 'unknown_outlet' WHEN o.closed THEN 'closed'
                  WHEN o.last_seen_year < n.latest_survey_year THEN 'vanished' END AS reason
      FROM {MERGED_MATCHES_SQL} AS m LEFT JOIN o USING (FSCSKEY, FSCS_SEQ) LEFT JOIN n ON n.s = o.s)
SELECT ros_entity_number, ros_physical_state, FSCSKEY, FSCS_SEQ, source, last_seen_year, latest_survey_year, reason
FROM r WHERE reason IS NOT NULL"""


def match_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Each match with the recipient's latest name and address and the outlet's latest survey row."""
    commitments, outlets = _read(spark, folder, "commitments", "pls_outlets")
    recipients = latest_per_recipient(
        current_commitments(commitments, ["ros_entity_name", "ros_physical_address"])
    ).select("ros_entity_number", "ros_entity_name", "ros_physical_address")
    survey = latest_outlets(outlets).select(
        *OUTLET_KEY, "STABR", "LIBNAME", "ADDRESS", F.col("PLS_YEAR").alias("most_recent_pls")
    )
    return (
        _matches(spark, folder)
        .join(recipients, "ros_entity_number", "left")
        .join(survey, list(OUTLET_KEY), "left")
        .select(*MATCH_KEY, *OUTLET_KEY, "ros_entity_name", "ros_physical_address", "STABR", "LIBNAME", "ADDRESS",
                "most_recent_pls")
    )


def _latest_recipient_sql(columns: list[str], funded: bool) -> str:
    return f"""(SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY ros_entity_number
            ORDER BY funding_year DESC, last_modified DESC, form_471_line_item_number,
                     {', '.join(c + ' NULLS FIRST' for c in ['application_number'] + columns)}) AS _rn
  FROM {current_sql(columns, funded=funded)} AS _c) WHERE _rn = 1)"""


MATCH_ENRICHMENT_SQL = f"""
SELECT m.ros_entity_number, m.ros_physical_state, m.FSCSKEY, m.FSCS_SEQ, r.ros_entity_name, r.ros_physical_address,
       o.STABR, o.LIBNAME, o.ADDRESS, o.PLS_YEAR AS most_recent_pls
FROM {MERGED_MATCHES_SQL} AS m
LEFT JOIN {_latest_recipient_sql(["ros_entity_name", "ros_physical_address"], False)} AS r USING (ros_entity_number)
LEFT JOIN {LATEST_OUTLETS_SQL} AS o USING (FSCSKEY, FSCS_SEQ)"""


def match_rate_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Share of library recipients per state and year that already have an outlet match."""
    commitments, hand, prior = _read(spark, folder, "commitments", "hand_matches", "prior_matches")
    rows = library_rows(commitments).select("ros_entity_number", "ros_physical_state", "funding_year")
    known = all_match_pairs(hand, prior).select(*MATCH_KEY).distinct().withColumn("_matched", F.lit(True))
    flagged = rows.join(known, list(MATCH_KEY), "left")
    out = flagged.groupBy("ros_physical_state", "funding_year").agg(
        F.count_distinct("ros_entity_number").alias("recipients"),
        F.count_distinct(F.when(F.col("_matched"), F.col("ros_entity_number"))).alias("matched"),
    )
    return out.withColumn("rate", F.col("matched") / F.col("recipients"))


MATCH_RATE_BY_STATE_SQL = f"""
WITH r AS {library_rows_sql()},
k AS (SELECT DISTINCT ros_entity_number, upper(trim(ros_physical_state)) AS ros_physical_state
      FROM (SELECT * FROM hand_matches UNION ALL SELECT * FROM prior_matches))
SELECT r.ros_physical_state, funding_year, count(DISTINCT r.ros_entity_number) AS recipients,
       count(DISTINCT CASE WHEN k.ros_entity_number IS NOT NULL THEN r.ros_entity_number END) AS matched,
       count(DISTINCT CASE WHEN k.ros_entity_number IS NOT NULL THEN r.ros_entity_number END)
         / count(DISTINCT r.ros_entity_number) AS rate
FROM r LEFT JOIN k USING (ros_entity_number, ros_physical_state) GROUP BY ALL"""


UNMATCHED_COLUMNS = ["ros_entity_name", "ros_physical_address", "ros_physical_city", "ros_physical_zipcode",
                     "ros_latitude", "ros_longitude"]


def unmatched_library_recipients(commitments: DataFrame, hand: DataFrame, prior: DataFrame) -> DataFrame:
    """Library recipients without a hand or earlier match, one row each from their latest year."""
    rows = library_rows(commitments, UNMATCHED_COLUMNS)
    known = all_match_pairs(hand, prior).select(*MATCH_KEY).distinct()
    remaining = rows.join(known, list(MATCH_KEY), "left_anti")
    return latest_per_recipient(remaining).select(
        "ros_entity_number", "ros_physical_state", "ros_entity_name", "ros_physical_address", "ros_physical_city",
        "ros_physical_zipcode", "latitude", "longitude",
    )


def unmatched_recipients(spark: SparkSession, folder: str) -> DataFrame:
    """Library recipients that no existing match covers, one row each, ready for matching."""
    return unmatched_library_recipients(*_read(spark, folder, "commitments", "hand_matches", "prior_matches"))


UNMATCHED_RECIPIENTS_SQL_CTE = f"""(SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY ros_entity_number
            ORDER BY funding_year DESC, last_modified DESC, form_471_line_item_number,
                     application_number NULLS FIRST) AS _rn
  FROM {library_rows_sql(UNMATCHED_COLUMNS)} AS r
  WHERE NOT EXISTS (SELECT 1 FROM (SELECT * FROM hand_matches UNION ALL SELECT * FROM prior_matches) AS m
                    WHERE m.ros_entity_number = r.ros_entity_number
                      AND upper(trim(m.ros_physical_state)) = r.ros_physical_state)) WHERE _rn = 1)"""

UNMATCHED_RECIPIENTS_SQL = f"""
SELECT ros_entity_number, ros_physical_state, ros_entity_name, ros_physical_address, ros_physical_city,
       ros_physical_zipcode, latitude, longitude
FROM {UNMATCHED_RECIPIENTS_SQL_CTE} AS u"""


# ---------------------------------------------------------------- participation


def matched_library_rows(spark: SparkSession, folder: str, columns=(), estimates: bool = False) -> DataFrame:
    """Current funded library rows joined to their merged match (inner)."""
    commitments = read_table(spark, folder, "commitments")
    rows = library_estimates(commitments, columns) if estimates else library_rows(commitments, columns)
    return rows.join(_matches(spark, folder).drop("source"), list(MATCH_KEY), "inner")


def _matched_rows_sql(columns=(), estimates: bool = False) -> str:
    source = library_estimates_sql(columns) if estimates else library_rows_sql(columns)
    return f"(SELECT r.*, m.FSCSKEY, m.FSCS_SEQ FROM {source} AS r JOIN {MERGED_MATCHES_SQL} AS m " \
           f"USING (ros_entity_number, ros_physical_state))"


def matched_commitment_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Category-1 and category-2 library commitments of matched recipients, nationally per year and by urban/rural status.

    Only recipients with a survey-outlet match count, so the totals describe
    the libraries the survey knows. A category total is null when the group
    has no estimate of that category; ``total`` adds the two with nulls as
    0. Both breakdowns come from one grouping-sets aggregation (combined
    map-side), ``breakdown`` says which one a row belongs to.
    """
    rows = matched_library_rows(spark, folder, ["ros_urban_rural_status"], estimates=True)
    return category_totals(rows)


def category_totals(rows: DataFrame) -> DataFrame:
    """Per year, and per year and urban/rural status: null-preserving category sums and their null-as-zero total."""
    category = F.col("chosen_category_of_service")
    parts = rows.select(
        "funding_year", F.trim("ros_urban_rural_status").alias("ros_urban_rural_status"),
        F.when(category == CATEGORY1, F.col("estimate")).alias("_c1"),
        F.when(category == CATEGORY2, F.col("estimate")).alias("_c2"),
    )
    sets = [["funding_year"], ["funding_year", "ros_urban_rural_status"]]
    agg = parts.groupingSets(sets, "funding_year", "ros_urban_rural_status").agg(
        F.grouping_id().alias("_gid"), F.sum("_c1").alias("category1_commitment"),
        F.sum("_c2").alias("category2_commitment"),
    )
    total = F.coalesce(F.col("category1_commitment"), F.lit(0.0)) + F.coalesce(F.col("category2_commitment"), F.lit(0.0))
    return agg.select(
        F.when(F.col("_gid") == 0, F.lit("urban_rural")).otherwise(F.lit("national")).alias("breakdown"),
        "funding_year", "ros_urban_rural_status", "category1_commitment", "category2_commitment", total.alias("total"),
    )


MATCHED_COMMITMENT_TOTALS_SQL = f"""
WITH r AS (SELECT funding_year, trim(ros_urban_rural_status) AS u,
                  CASE WHEN chosen_category_of_service = '{CATEGORY1}' THEN estimate END AS c1,
                  CASE WHEN chosen_category_of_service = '{CATEGORY2}' THEN estimate END AS c2
           FROM {_matched_rows_sql(["ros_urban_rural_status"], estimates=True)} AS x)
SELECT 'national' AS breakdown, funding_year, NULL::VARCHAR AS ros_urban_rural_status,
       sum(c1) AS category1_commitment, sum(c2) AS category2_commitment,
       coalesce(sum(c1), 0) + coalesce(sum(c2), 0) AS total
FROM r GROUP BY funding_year
UNION ALL
SELECT 'urban_rural', funding_year, u, sum(c1), sum(c2), coalesce(sum(c1), 0) + coalesce(sum(c2), 0)
FROM r GROUP BY funding_year, u"""


def participation_rates_by_state(spark: SparkSession, folder: str,
                                 survey_year: int = PARTICIPATION_SURVEY_YEAR) -> DataFrame:
    """Per state and year, library recipients with commitments per category over the state's survey outlets."""
    outlets = read_table(spark, folder, "pls_outlets")
    branch_or_central = latest_outlets(outlets).filter(F.col("C_OUT_TY").isin(*OUTLET_TYPES)).select(*OUTLET_KEY)
    rows = matched_library_rows(spark, folder).filter(
        F.coalesce(lower_trim("ros_entity_type") != NIF_TYPE, F.lit(False))
    ).join(branch_or_central, list(OUTLET_KEY), "left_semi")
    counts = rows.groupBy("ros_physical_state", "funding_year").agg(
        F.count_distinct(F.when(F.col("chosen_category_of_service") == CATEGORY1, F.col("ros_entity_number"))).alias("c1"),
        F.count_distinct(F.when(F.col("chosen_category_of_service") == CATEGORY2, F.col("ros_entity_number"))).alias("c2"),
    )
    denominators = outlets.filter((F.col("PLS_YEAR") == survey_year) & F.col("C_OUT_TY").isin(*OUTLET_TYPES)).groupBy(
        F.col("STABR").alias("ros_physical_state")
    ).agg(F.count(F.lit(1)).alias("_outlets"))
    joined = counts.join(denominators, "ros_physical_state", "left")

    def rate(c: str) -> F.Column:
        return F.when((F.col(c) > 0) & (F.col("_outlets") > 0), F.bround(F.col(c) / F.col("_outlets"), 3))

    return joined.select("ros_physical_state", "funding_year", rate("c1").alias("Category1"),
                         rate("c2").alias("Category2"))


def write_participation_rates(spark: SparkSession, folder: str, out: str) -> None:
    participation_rates_by_state(spark, folder).write.mode("overwrite").parquet(out)


PARTICIPATION_RATES_BY_STATE_SQL = f"""
WITH r AS (SELECT * FROM {_matched_rows_sql()} AS x
           WHERE lower(trim(ros_entity_type)) <> '{NIF_TYPE}'
             AND (FSCSKEY, FSCS_SEQ) IN (SELECT (FSCSKEY, FSCS_SEQ) FROM {LATEST_OUTLETS_SQL} AS o
                                         WHERE C_OUT_TY IN ('CE', 'BR'))),
c AS (SELECT ros_physical_state, funding_year,
             count(DISTINCT CASE WHEN chosen_category_of_service = '{CATEGORY1}' THEN ros_entity_number END) AS c1,
             count(DISTINCT CASE WHEN chosen_category_of_service = '{CATEGORY2}' THEN ros_entity_number END) AS c2
      FROM r GROUP BY ALL),
d AS (SELECT STABR, count(*) AS n FROM pls_outlets
      WHERE PLS_YEAR = {PARTICIPATION_SURVEY_YEAR} AND C_OUT_TY IN ('CE', 'BR') GROUP BY STABR)
SELECT ros_physical_state, funding_year,
       CASE WHEN c1 > 0 AND n > 0 THEN round_even(c1 / n, 3) END AS Category1,
       CASE WHEN c2 > 0 AND n > 0 THEN round_even(c2 / n, 3) END AS Category2
FROM c LEFT JOIN d ON d.STABR = c.ros_physical_state"""


def participation_by_population_band(spark: SparkSession, folder: str, year: int = 2023,
                                     survey_year: int = 2022) -> DataFrame:
    """Share of survey entities per population band with a matched, funded outlet in the year."""
    entities = read_table(spark, folder, "pls_entities").filter(F.col("PLS_YEAR") == survey_year)
    funded = matched_library_rows(spark, folder).filter(F.col("funding_year") == year).select("FSCSKEY").distinct()
    flagged = entities.select("FSCSKEY", population_five("POPU_LSA").alias("band")).join(
        funded.withColumn("_p", F.lit(True)), "FSCSKEY", "left"
    )
    out = flagged.groupBy("band").agg(
        F.count_distinct("FSCSKEY").alias("entities"),
        F.count_distinct(F.when(F.col("_p"), F.col("FSCSKEY"))).alias("participating"),
    )
    return out.withColumn("share", F.col("participating") / F.col("entities"))


PARTICIPATION_BY_POPULATION_BAND_SQL = f"""
WITH f AS (SELECT DISTINCT FSCSKEY FROM {_matched_rows_sql()} AS x WHERE funding_year = 2023),
e AS (SELECT FSCSKEY, {POPULATION_FIVE_SQL} AS band FROM pls_entities WHERE PLS_YEAR = 2022)
SELECT band, count(DISTINCT e.FSCSKEY) AS entities, count(DISTINCT f.FSCSKEY) AS participating,
       count(DISTINCT f.FSCSKEY) / count(DISTINCT e.FSCSKEY) AS share
FROM e LEFT JOIN f USING (FSCSKEY) GROUP BY band"""


def _outlet_state(outlets: DataFrame) -> DataFrame:
    return latest_outlets(outlets).select(*OUTLET_KEY, "STABR")


def category_exclusive_split(spark: SparkSession, folder: str, year: int = 2019) -> DataFrame:
    """Per state, outlets funded only in category 1, only in category 2, or both, with their share."""
    outlets = read_table(spark, folder, "pls_outlets")
    rows = matched_library_rows(spark, folder).filter(F.col("funding_year") == year)
    per_outlet = rows.groupBy(*OUTLET_KEY).agg(
        F.max(F.col("chosen_category_of_service") == CATEGORY1).alias("_c1"),
        F.max(F.col("chosen_category_of_service") == CATEGORY2).alias("_c2"),
    )
    label = (F.when(F.col("_c1") & F.col("_c2"), F.lit("Category1AND2"))
             .when(F.col("_c1"), F.lit("Category1")).when(F.col("_c2"), F.lit("Category2")))
    labelled = per_outlet.select(*OUTLET_KEY, label.alias("label")).filter(F.col("label").isNotNull())
    with_state = labelled.join(_outlet_state(outlets), list(OUTLET_KEY), "left")
    counts = with_state.groupBy("STABR", "label").agg(F.count(F.lit(1)).alias("outlets"))
    denominators = outlets.groupBy("STABR").agg(F.count_distinct(*OUTLET_KEY).alias("_all"))
    return null_safe_join(counts, denominators, ["STABR"], "left").select(
        "STABR", "label", "outlets", F.bround(F.col("outlets") / F.col("_all") * 100, 2).alias("pct")
    )


CATEGORY_EXCLUSIVE_SPLIT_SQL = f"""
WITH r AS (SELECT * FROM {_matched_rows_sql()} AS x WHERE funding_year = 2019),
p AS (SELECT FSCSKEY, FSCS_SEQ,
             CASE WHEN bool_or(chosen_category_of_service = '{CATEGORY1}') AND bool_or(chosen_category_of_service = '{CATEGORY2}')
                  THEN 'Category1AND2'
                  WHEN bool_or(chosen_category_of_service = '{CATEGORY1}') THEN 'Category1'
                  WHEN bool_or(chosen_category_of_service = '{CATEGORY2}') THEN 'Category2' END AS label
      FROM r GROUP BY FSCSKEY, FSCS_SEQ),
s AS (SELECT o.STABR, label, count(*) AS outlets FROM p LEFT JOIN {LATEST_OUTLETS_SQL} AS o USING (FSCSKEY, FSCS_SEQ)
      WHERE label IS NOT NULL GROUP BY ALL),
d AS (SELECT STABR, count(DISTINCT (FSCSKEY, FSCS_SEQ)) AS n FROM pls_outlets GROUP BY STABR)
SELECT s.STABR, label, outlets, round_even(outlets / n * 100, 2) AS pct
FROM s LEFT JOIN d ON s.STABR IS NOT DISTINCT FROM d.STABR"""


def applying_as_share(spark: SparkSession, folder: str, year: int = 2019) -> DataFrame:
    """Within state and category, the share of funded matched recipients applying through each organisation type."""
    outlets = read_table(spark, folder, "pls_outlets")
    rows = matched_library_rows(spark, folder).filter(F.col("funding_year") == year).join(
        _outlet_state(outlets), list(OUTLET_KEY), "left"
    ).withColumn("organization_entity_type_name", F.trim("organization_entity_type_name"))
    by_cat = rows.groupBy("STABR", "chosen_category_of_service").agg(
        F.count_distinct("ros_entity_number").alias("by_cat")
    )
    by_org = rows.groupBy("STABR", "chosen_category_of_service", "organization_entity_type_name").agg(
        F.count_distinct("ros_entity_number").alias("by_org")
    )
    joined = null_safe_join(by_org, by_cat, ["STABR", "chosen_category_of_service"], "left")
    return joined.select(
        "STABR", "chosen_category_of_service", "organization_entity_type_name", "by_cat", "by_org",
        F.bround(F.col("by_org") / F.col("by_cat") * 100, 2).alias("pct"),
    )


APPLYING_AS_SHARE_SQL = f"""
WITH r AS (SELECT x.*, o.STABR, trim(x.organization_entity_type_name) AS org
           FROM {_matched_rows_sql()} AS x LEFT JOIN {LATEST_OUTLETS_SQL} AS o USING (FSCSKEY, FSCS_SEQ)
           WHERE funding_year = 2019),
c AS (SELECT STABR, chosen_category_of_service, count(DISTINCT ros_entity_number) AS by_cat FROM r GROUP BY ALL),
g AS (SELECT STABR, chosen_category_of_service, org, count(DISTINCT ros_entity_number) AS by_org FROM r GROUP BY ALL)
SELECT g.STABR, g.chosen_category_of_service, org AS organization_entity_type_name, by_cat, by_org,
       round_even(by_org / by_cat * 100, 2) AS pct
FROM g JOIN c ON g.STABR IS NOT DISTINCT FROM c.STABR AND g.chosen_category_of_service = c.chosen_category_of_service"""


def outlet_participation_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per survey year and state: outlets, outlets without a funded match that year, and the participating portion."""
    outlets = read_table(spark, folder, "pls_outlets")
    funded = matched_library_rows(spark, folder).select(
        *OUTLET_KEY, F.col("funding_year").alias("PLS_YEAR")
    ).distinct().withColumn("_p", F.lit(True))
    flagged = outlets.select(*OUTLET_KEY, "PLS_YEAR", "STABR").join(funded, [*OUTLET_KEY, "PLS_YEAR"], "left")
    out = flagged.groupBy("PLS_YEAR", "STABR").agg(
        F.count(F.lit(1)).alias("outlets"),
        F.count_if(F.col("_p").isNull()).alias("no_funding"),
    )
    return out.withColumn("portion", (F.col("outlets") - F.col("no_funding")) / F.col("outlets"))


OUTLET_PARTICIPATION_GAPS_SQL = f"""
WITH f AS (SELECT DISTINCT FSCSKEY, FSCS_SEQ, funding_year AS PLS_YEAR FROM {_matched_rows_sql()} AS x)
SELECT PLS_YEAR, STABR, count(*) AS outlets, count(*) FILTER (WHERE f.FSCSKEY IS NULL) AS no_funding,
       (count(*) - count(*) FILTER (WHERE f.FSCSKEY IS NULL)) / count(*) AS portion
FROM pls_outlets AS o LEFT JOIN f USING (FSCSKEY, FSCS_SEQ, PLS_YEAR) GROUP BY ALL"""


# ---------------------------------------------------------------- coverage


def _open_survey_outlets(outlets: DataFrame, survey_year: int) -> DataFrame:
    closed = F.coalesce(F.col("STATSTRU") == 3, F.lit(False))
    return outlets.filter((F.col("PLS_YEAR") == survey_year) & ~closed & F.col("C_OUT_TY").isin(*OUTLET_TYPES))


def coverage_by_state(spark: SparkSession, folder: str, year: int = 2022) -> DataFrame:
    """Per state: funded library recipients of the year, the outlets they match, and all open survey outlets."""
    commitments, outlets = _read(spark, folder, "commitments", "pls_outlets")
    recipients = library_rows(commitments).filter(F.col("funding_year") == year).select(*MATCH_KEY).distinct()
    matched = recipients.join(_matches(spark, folder), list(MATCH_KEY), "left")
    left = matched.groupBy(F.col("ros_physical_state").alias("state")).agg(
        F.count_distinct("ros_entity_number").alias("num_funded_libs"),
        F.count_distinct("FSCSKEY", "FSCS_SEQ").alias("num_matched_outlets"),
    )
    right = _open_survey_outlets(outlets, year - 2).groupBy(F.col("STABR").alias("state")).agg(
        F.count_distinct(*OUTLET_KEY).alias("num_survey_outlets")
    )
    return null_safe_join(left, right, ["state"], "full")


COVERAGE_BY_STATE_SQL = f"""
WITH r AS (SELECT DISTINCT ros_entity_number, ros_physical_state FROM {library_rows_sql()} AS x WHERE funding_year = 2022),
l AS (SELECT r.ros_physical_state AS state, count(DISTINCT r.ros_entity_number) AS num_funded_libs,
             count(DISTINCT (m.FSCSKEY, m.FSCS_SEQ)) FILTER (WHERE m.FSCSKEY IS NOT NULL) AS num_matched_outlets
      FROM r LEFT JOIN {MERGED_MATCHES_SQL} AS m USING (ros_entity_number, ros_physical_state) GROUP BY ALL),
s AS (SELECT STABR AS state, count(DISTINCT (FSCSKEY, FSCS_SEQ)) AS num_survey_outlets FROM pls_outlets
      WHERE PLS_YEAR = 2020 AND coalesce(STATSTRU <> 3, true) AND C_OUT_TY IN ('CE', 'BR') GROUP BY ALL)
SELECT coalesce(l.state, s.state) AS state, num_funded_libs, num_matched_outlets, num_survey_outlets
FROM l FULL JOIN s ON l.state IS NOT DISTINCT FROM s.state"""


def _outlet_locale_in_year(outlets: DataFrame, entities: DataFrame, survey_year: int) -> DataFrame:
    """Top-level locale of every outlet in a survey year (entity's locale first, else the outlet's)."""
    rows = outlets.filter(F.col("PLS_YEAR") == survey_year).select(*OUTLET_KEY, "LOCALE")
    rows = latest_rows(rows, OUTLET_KEY, [])
    ents = entity_by_year(entities).filter(F.col("PLS_YEAR") == survey_year).select("FSCSKEY", "LOCALE_ADD")
    return rows.join(ents, "FSCSKEY", "left").select(
        *OUTLET_KEY, locale_top_level(locale_code("LOCALE_ADD", "LOCALE")).alias("locale_top_level")
    )


def coverage_by_state_locale(spark: SparkSession, folder: str, year: int = 2022) -> DataFrame:
    """Coverage counts per state and top-level locale."""
    commitments, outlets, entities = _read(spark, folder, "commitments", "pls_outlets", "pls_entities")
    survey_year = year - 2
    locales = _outlet_locale_in_year(outlets, entities, survey_year)
    recipients = library_rows(commitments).filter(F.col("funding_year") == year).select(*MATCH_KEY).distinct()
    matched = recipients.join(_matches(spark, folder), list(MATCH_KEY), "left").join(
        locales, list(OUTLET_KEY), "left"
    )
    left = matched.groupBy(F.col("ros_physical_state").alias("state"), "locale_top_level").agg(
        F.count_distinct("ros_entity_number").alias("num_funded_libs"),
        F.count_distinct("FSCSKEY", "FSCS_SEQ").alias("num_matched_outlets"),
    )
    survey = _open_survey_outlets(outlets, survey_year).select(*OUTLET_KEY, "STABR").join(
        locales, list(OUTLET_KEY), "left"
    )
    right = survey.groupBy(F.col("STABR").alias("state"), "locale_top_level").agg(
        F.count_distinct(*OUTLET_KEY).alias("num_survey_outlets")
    )
    return null_safe_join(left, right, ["state", "locale_top_level"], "full")


def _top_level_sql(code: str) -> str:
    return (f"CASE WHEN {code} BETWEEN 11 AND 13 THEN 'City' WHEN {code} BETWEEN 21 AND 23 THEN 'Suburban' "
            f"WHEN {code} BETWEEN 31 AND 33 THEN 'Town' WHEN {code} BETWEEN 41 AND 43 THEN 'Rural' END")


COVERAGE_BY_STATE_LOCALE_SQL = f"""
WITH o AS (SELECT DISTINCT ON (FSCSKEY, FSCS_SEQ) FSCSKEY, FSCS_SEQ, LOCALE FROM pls_outlets WHERE PLS_YEAR = 2020
           ORDER BY FSCSKEY, FSCS_SEQ, LOCALE DESC NULLS LAST),
loc AS (SELECT o.FSCSKEY, o.FSCS_SEQ, {_top_level_sql(LOCALE_CODE_SQL)} AS locale_top_level
        FROM o LEFT JOIN (SELECT * FROM {ENTITY_BY_YEAR_SQL} AS x WHERE PLS_YEAR = 2020) AS e USING (FSCSKEY)),
r AS (SELECT DISTINCT ros_entity_number, ros_physical_state FROM {library_rows_sql()} AS x WHERE funding_year = 2022),
l AS (SELECT r.ros_physical_state AS state, loc.locale_top_level, count(DISTINCT r.ros_entity_number) AS num_funded_libs,
             count(DISTINCT (m.FSCSKEY, m.FSCS_SEQ)) FILTER (WHERE m.FSCSKEY IS NOT NULL) AS num_matched_outlets
      FROM r LEFT JOIN {MERGED_MATCHES_SQL} AS m USING (ros_entity_number, ros_physical_state)
             LEFT JOIN loc ON loc.FSCSKEY = m.FSCSKEY AND loc.FSCS_SEQ = m.FSCS_SEQ GROUP BY ALL),
s AS (SELECT STABR AS state, loc.locale_top_level, count(DISTINCT (p.FSCSKEY, p.FSCS_SEQ)) AS num_survey_outlets
      FROM pls_outlets AS p LEFT JOIN loc USING (FSCSKEY, FSCS_SEQ)
      WHERE PLS_YEAR = 2020 AND coalesce(STATSTRU <> 3, true) AND C_OUT_TY IN ('CE', 'BR') GROUP BY ALL)
SELECT coalesce(l.state, s.state) AS state, coalesce(l.locale_top_level, s.locale_top_level) AS locale_top_level,
       num_funded_libs, num_matched_outlets, num_survey_outlets
FROM l FULL JOIN s ON l.state IS NOT DISTINCT FROM s.state AND l.locale_top_level IS NOT DISTINCT FROM s.locale_top_level"""


def open_outlets(outlets: DataFrame) -> DataFrame:
    """Latest rows of the central and branch outlets that haven't closed."""
    closed = F.coalesce(F.col("STATSTRU") == 3, F.lit(False))
    return latest_outlets(outlets).filter(~closed & F.col("C_OUT_TY").isin(*OUTLET_TYPES))


def funded_outlets(spark: SparkSession, folder: str, year: int) -> DataFrame:
    """Keys of the outlets with a matched library recipient committed in the year."""
    return matched_library_rows(spark, folder).filter(F.col("funding_year") == year).select(*OUTLET_KEY).distinct()


def non_participants(spark: SparkSession, folder: str, year: int = 2022) -> DataFrame:
    """Open central and branch outlets with no matched library recipient committed in the year."""
    outlets, entities = _read(spark, folder, "pls_outlets", "pls_entities")
    remaining = null_safe_join(open_outlets(outlets), funded_outlets(spark, folder, year), list(OUTLET_KEY), "left_anti")
    population = latest_rows(entities.select("FSCSKEY", "PLS_YEAR", "POPU_LSA"), ["FSCSKEY"], ["PLS_YEAR"])
    return remaining.join(population.drop("PLS_YEAR"), "FSCSKEY", "left").select(
        *OUTLET_KEY, "STABR", "LIBNAME", "LOCALE", "POPU_LSA"
    )


NON_PARTICIPANTS_SQL = f"""
WITH f AS (SELECT DISTINCT FSCSKEY, FSCS_SEQ FROM {_matched_rows_sql()} AS x WHERE funding_year = 2022),
c AS (SELECT * FROM {LATEST_OUTLETS_SQL} AS o WHERE coalesce(STATSTRU <> 3, true) AND C_OUT_TY IN ('CE', 'BR')),
p AS (SELECT DISTINCT ON (FSCSKEY) FSCSKEY, POPU_LSA FROM pls_entities ORDER BY FSCSKEY, PLS_YEAR DESC,
      POPU_LSA DESC NULLS LAST)
SELECT c.FSCSKEY, c.FSCS_SEQ, STABR, LIBNAME, LOCALE, p.POPU_LSA
FROM c LEFT JOIN p USING (FSCSKEY)
WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.FSCSKEY IS NOT DISTINCT FROM c.FSCSKEY
                                    AND f.FSCS_SEQ IS NOT DISTINCT FROM c.FSCS_SEQ)"""


def libraries_by_discount(spark: SparkSession, folder: str, year: int = 2022) -> DataFrame:
    """Matched central and branch outlets with category-1 funding at each discount rate, and their portion."""
    outlets = read_table(spark, folder, "pls_outlets")
    kinds = latest_outlets(outlets).filter(F.col("C_OUT_TY").isin(*OUTLET_TYPES)).select(*OUTLET_KEY)
    rows = matched_library_rows(spark, folder).filter(
        (F.col("funding_year") == year) & (F.col("chosen_category_of_service") == CATEGORY1)
    ).join(kinds, list(OUTLET_KEY), "left_semi")
    pairs = rows.select(*OUTLET_KEY, "dis_pct").distinct()
    counts = pairs.groupBy("dis_pct").agg(F.count(F.lit(1)).alias("num_libs"))
    # One row per discount rate (at most a hundred or so), so the grand
    # total over a single window partition stays small.
    total = F.sum("num_libs").over(Window.partitionBy())
    return counts.select("dis_pct", "num_libs", F.bround(F.col("num_libs") / total, 2).alias("portion_of_total"))


LIBRARIES_BY_DISCOUNT_SQL = f"""
WITH p AS (SELECT DISTINCT FSCSKEY, FSCS_SEQ, dis_pct FROM {_matched_rows_sql()} AS x
           WHERE funding_year = 2022 AND chosen_category_of_service = '{CATEGORY1}'
             AND (FSCSKEY, FSCS_SEQ) IN (SELECT (FSCSKEY, FSCS_SEQ) FROM {LATEST_OUTLETS_SQL} AS o
                                         WHERE C_OUT_TY IN ('CE', 'BR'))),
c AS (SELECT dis_pct, count(*) AS num_libs FROM p GROUP BY dis_pct)
SELECT dis_pct, num_libs, round_even(num_libs / (SELECT sum(num_libs) FROM c), 2) AS portion_of_total FROM c"""


def square_footage_compare(spark: SparkSession, folder: str, year: int = 2022) -> DataFrame:
    """Recipients' floor area against the survey's, and commitments per square foot, per state."""
    outlets = read_table(spark, folder, "pls_outlets")
    rows = matched_library_rows(spark, folder, ["ros_square_footage"], estimates=True).filter(
        F.col("funding_year") == year
    )
    per_recipient = rows.groupBy(*OUTLET_KEY, "ros_entity_number").agg(
        F.coalesce(F.sum("estimate"), F.lit(0.0)).alias("_commitment"),
        F.max("ros_square_footage").alias("_area"),
    )
    per_outlet = per_recipient.groupBy(*OUTLET_KEY).agg(
        F.sum("_commitment").alias("commitment"), F.max("_area").alias("recipient_sqft")
    )
    survey = latest_outlets(outlets).select(
        *OUTLET_KEY, "STABR", F.when(F.col("SQ_FEET") != -1, F.col("SQ_FEET")).alias("survey_sqft")
    )
    joined = per_outlet.join(survey, list(OUTLET_KEY), "left")
    out = joined.groupBy("STABR").agg(
        F.count(F.lit(1)).alias("outlets"),
        F.sum("commitment").alias("commitment"),
        F.sum("recipient_sqft").alias("recipient_sqft"),
        F.sum("survey_sqft").alias("survey_sqft"),
    )
    return out.withColumn("per_sqft", F.when(F.col("survey_sqft") != 0, F.col("commitment") / F.col("survey_sqft")))


SQUARE_FOOTAGE_COMPARE_SQL = f"""
WITH r AS (SELECT * FROM {_matched_rows_sql(["ros_square_footage"], estimates=True)} AS x WHERE funding_year = 2022),
pr AS (SELECT FSCSKEY, FSCS_SEQ, ros_entity_number, coalesce(sum(estimate), 0) AS c, max(ros_square_footage) AS a
       FROM r GROUP BY ALL),
po AS (SELECT FSCSKEY, FSCS_SEQ, sum(c) AS commitment, max(a) AS recipient_sqft FROM pr GROUP BY ALL),
j AS (SELECT po.*, o.STABR, CASE WHEN o.SQ_FEET <> -1 THEN o.SQ_FEET END AS survey_sqft
      FROM po LEFT JOIN {LATEST_OUTLETS_SQL} AS o USING (FSCSKEY, FSCS_SEQ))
SELECT STABR, count(*) AS outlets, sum(commitment) AS commitment, sum(recipient_sqft) AS recipient_sqft,
       sum(survey_sqft) AS survey_sqft,
       CASE WHEN sum(survey_sqft) <> 0 THEN sum(commitment) / sum(survey_sqft) END AS per_sqft
FROM j GROUP BY STABR"""

