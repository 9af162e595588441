"""Ingest jobs: landed extracts to typed, de-duplicated, partitioned tables.

Each ``ingest_*`` function returns the typed table as a DataFrame; each
``write_*`` function persists it partitioned by year with dynamic partition
overwrite, so re-running a job rewrites only the years it produces and gives
the same table. Text is trimmed and the null tokens become null; numbers are
validated before they are cast, so no bad value stops a load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfnet.functions.parse import clean_text, is_missing, is_number, parse_number
from shelfnet.operators.rows import latest_rows
from shelfnet.plans.base import COMMITMENT_KEY, _sql_parse
from shelfnet.plans.reconcile import CURRENT_DISBURSEMENTS_SQL, CURRENT_VERSION, current_disbursements
from shelfnet.sources.tables import read_table

COMMITMENT_NUMBER_COLUMNS = {
    "download_speed": "download_speed",
    "upload_speed": "upload_speed",
    "post_discount_extended_eligible_line_item_costs": "post_discount",
    "pre_discount_extended_eligible_line_item_costs": "pre_discount",
    "dis_pct": "dis_pct",
    "original_allocation": "original_allocation",
}
INGESTED_COMMITMENT_COLUMNS = [
    *COMMITMENT_KEY,
    "billed_entity_number",
    "funding_request_number",
    "ros_physical_state",
    "chosen_category_of_service",
    "form_471_frn_status_name",
    "download_speed",
    "upload_speed",
    "post_discount",
    "pre_discount",
    "dis_pct",
    "original_allocation",
    "last_modified",
]


#: Of several versions of a row the largest stays, by these columns and then the others in order.
VERSION_ORDER = ["last_modified", "post_discount", "form_471_frn_status_name"]


def _blank_to_null(c: str) -> Column:
    t = F.trim(F.col(c))
    return F.when(t != "", t)


# ---------------------------------------------------------------- commitments


def ingest_commitments(spark: SparkSession, folder: str) -> DataFrame:
    """Typed commitment table, one current row per (year, application, line item, recipient)."""
    raw = read_table(spark, folder, "commitments")
    typed = raw.select(
        "funding_year",
        "application_number",
        clean_text("form_471_line_item_number").alias("form_471_line_item_number"),
        "ros_entity_number",
        "billed_entity_number",
        "funding_request_number",
        F.upper(clean_text("ros_physical_state")).alias("ros_physical_state"),
        clean_text("chosen_category_of_service").alias("chosen_category_of_service"),
        clean_text("form_471_frn_status_name").alias("form_471_frn_status_name"),
        *[parse_number(src).alias(dst) for src, dst in COMMITMENT_NUMBER_COLUMNS.items()],
        "last_modified",
    )
    return latest_rows(typed.select(*INGESTED_COMMITMENT_COLUMNS), COMMITMENT_KEY, VERSION_ORDER)


def commitment_quarantine_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw number column: values that are present but not decimal numbers (quarantined as null)."""
    raw = read_table(spark, folder, "commitments")
    return raw.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"),
                     (~is_missing(c) & ~F.coalesce(is_number(c), F.lit(False))).cast("int").alias("bad"))
            for c in (*COMMITMENT_NUMBER_COLUMNS, "ros_latitude", "ros_longitude")
        ])).alias("v")
    ).groupBy("v.column_name").agg(F.sum("v.bad").alias("unparsable"))


def write_commitments(spark: SparkSession, folder: str, out: str) -> None:
    """Write the typed table partitioned by funding_year and the quarantine counts beside it."""
    ingest_commitments(spark, folder).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("funding_year").parquet(f"{out}/commitments")
    commitment_quarantine_counts(spark, folder).write.mode("overwrite").parquet(f"{out}/commitments_quarantine")


INGEST_COMMITMENTS_SQL = f"""
WITH t AS (
  SELECT funding_year, application_number,
         CASE WHEN trim(form_471_line_item_number) IN ('', 'N/A', 'n/a') THEN NULL
              ELSE trim(form_471_line_item_number) END AS form_471_line_item_number,
         ros_entity_number, billed_entity_number, funding_request_number,
         upper(CASE WHEN trim(ros_physical_state) IN ('', 'N/A', 'n/a') THEN NULL
                    ELSE trim(ros_physical_state) END) AS ros_physical_state,
         CASE WHEN trim(chosen_category_of_service) IN ('', 'N/A', 'n/a') THEN NULL
              ELSE trim(chosen_category_of_service) END AS chosen_category_of_service,
         CASE WHEN trim(form_471_frn_status_name) IN ('', 'N/A', 'n/a') THEN NULL
              ELSE trim(form_471_frn_status_name) END AS form_471_frn_status_name,
         {', '.join(f"{_sql_parse(src)} AS {dst}" for src, dst in COMMITMENT_NUMBER_COLUMNS.items())},
         last_modified
  FROM commitments)
SELECT {', '.join(INGESTED_COMMITMENT_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY {', '.join(COMMITMENT_KEY)} ORDER BY
    {', '.join(f"{c} DESC NULLS LAST" for c in dict.fromkeys([*VERSION_ORDER, *INGESTED_COMMITMENT_COLUMNS])
               if c not in COMMITMENT_KEY)}) AS _rn
  FROM t) WHERE _rn = 1"""


# ---------------------------------------------------------------- disbursements


def ingest_disbursements(spark: SparkSession, folder: str) -> DataFrame:
    """One current, funded, typed row per funding request."""
    return current_disbursements(read_table(spark, folder, "disbursements"))


def assert_one_row_per_frn(df: DataFrame) -> DataFrame:
    """Fail the job when an FRN has more than one row (checked as a distributed aggregate)."""
    dup = df.groupBy("funding_request_number").count().filter(F.col("count") > 1).limit(1).count()
    if dup:
        raise ValueError("disbursements: more than one current row for a funding request")
    return df


def write_disbursements(spark: SparkSession, folder: str, out: str) -> None:
    table = assert_one_row_per_frn(ingest_disbursements(spark, folder))
    table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("funding_year").parquet(out)


INGEST_DISBURSEMENTS_SQL = f"SELECT * FROM {CURRENT_DISBURSEMENTS_SQL} AS d"


# ---------------------------------------------------------------- line purposes

PURPOSE_KEY = ("funding_year", "application_number", "form_471_line_item_number")


def ingest_line_purposes(spark: SparkSession, folder: str) -> DataFrame:
    """Current purpose per category-1 line item; of two current purposes the one sorting first."""
    raw = read_table(spark, folder, "line_purposes").filter(F.trim("form_version") == CURRENT_VERSION)
    typed = raw.select(
        *PURPOSE_KEY,
        _blank_to_null("form_471_purpose_name").alias("form_471_purpose_name"),
        _blank_to_null("connection_used_by").alias("connection_used_by"),
    ).withColumn("_no_purpose", F.col("form_471_purpose_name").isNull()).withColumn("_no_use", F.col("connection_used_by").isNull())
    first = latest_rows(typed, PURPOSE_KEY, ["_no_purpose", "form_471_purpose_name", "_no_use"], smallest=True)
    return first.select(*PURPOSE_KEY, "form_471_purpose_name", "connection_used_by")


def write_line_purposes(spark: SparkSession, folder: str, out: str) -> None:
    ingest_line_purposes(spark, folder).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("funding_year").parquet(out)


INGEST_LINE_PURPOSES_SQL = f"""
SELECT {', '.join(PURPOSE_KEY)}, form_471_purpose_name, connection_used_by FROM (
  SELECT *, row_number() OVER (PARTITION BY {', '.join(PURPOSE_KEY)}
            ORDER BY form_471_purpose_name NULLS LAST, connection_used_by NULLS LAST) AS _rn
  FROM (SELECT {', '.join(PURPOSE_KEY)},
               nullif(trim(form_471_purpose_name), '') AS form_471_purpose_name,
               nullif(trim(connection_used_by), '') AS connection_used_by
        FROM line_purposes WHERE trim(form_version) = '{CURRENT_VERSION}') AS _p) AS _q
WHERE _rn = 1"""


# ---------------------------------------------------------------- survey

OUTLET_COLUMNS = [
    "FSCSKEY", "FSCS_SEQ", "PLS_YEAR", "LIBNAME", "ADDRESS", "CITY", "STABR", "ZIP", "C_OUT_TY",
    "LATITUDE", "LONGITUD", "LOCALE", "GEOSCORE", "SQ_FEET", "STATSTRU",
]
ENTITY_COLUMNS = ["FSCSKEY", "PLS_YEAR", "LIBNAME", "STABR", "ZIP", "C_ADMIN", "LOCALE_ADD", "POPU_LSA"]


def zip5(c: str) -> Column:
    """Five-character zip: first five characters, left-padded with zeros when shorter."""
    t = _blank_to_null(c)
    return F.lpad(F.substring(t, 1, 5), 5, "0")


def typed_outlets(outlets: DataFrame) -> DataFrame:
    """Survey outlet rows with text normalised (no row is dropped)."""
    return outlets.select(
        _blank_to_null("FSCSKEY").alias("FSCSKEY"),
        "FSCS_SEQ",
        "PLS_YEAR",
        *[F.upper(_blank_to_null(c)).alias(c) for c in ("LIBNAME", "ADDRESS", "CITY", "STABR")],
        zip5("ZIP").alias("ZIP"),
        _blank_to_null("C_OUT_TY").alias("C_OUT_TY"),
        "LATITUDE", "LONGITUD", "LOCALE", "GEOSCORE", "SQ_FEET", "STATSTRU",
    )


def ingest_survey_outlets(spark: SparkSession, folder: str) -> DataFrame:
    """All yearly outlet files in one typed table; a column absent in a year reads as null."""
    return typed_outlets(read_table(spark, folder, "pls_outlets"))


def write_survey_outlets(spark: SparkSession, folder: str, out: str) -> None:
    ingest_survey_outlets(spark, folder).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("PLS_YEAR").parquet(out)


INGEST_SURVEY_OUTLETS_SQL = """
SELECT nullif(trim(FSCSKEY), '') AS FSCSKEY, FSCS_SEQ, PLS_YEAR,
       upper(nullif(trim(LIBNAME), '')) AS LIBNAME, upper(nullif(trim(ADDRESS), '')) AS ADDRESS,
       upper(nullif(trim(CITY), '')) AS CITY, upper(nullif(trim(STABR), '')) AS STABR,
       lpad(substring(nullif(trim(ZIP), ''), 1, 5), 5, '0') AS ZIP, nullif(trim(C_OUT_TY), '') AS C_OUT_TY,
       LATITUDE, LONGITUD, LOCALE, GEOSCORE, SQ_FEET, STATSTRU
FROM pls_outlets"""


def ingest_survey_entities(spark: SparkSession, folder: str) -> DataFrame:
    """All yearly administrative-entity files in one typed table; sentinels kept raw."""
    raw = read_table(spark, folder, "pls_entities")
    return raw.select(
        _blank_to_null("FSCSKEY").alias("FSCSKEY"),
        "PLS_YEAR",
        _blank_to_null("LIBNAME").alias("LIBNAME"),
        F.upper(_blank_to_null("STABR")).alias("STABR"),
        _blank_to_null("ZIP").alias("ZIP"),
        _blank_to_null("C_ADMIN").alias("C_ADMIN"),
        "LOCALE_ADD",
        "POPU_LSA",
    )


def write_survey_entities(spark: SparkSession, folder: str, out: str) -> None:
    ingest_survey_entities(spark, folder).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("PLS_YEAR").parquet(out)


INGEST_SURVEY_ENTITIES_SQL = """
SELECT nullif(trim(FSCSKEY), '') AS FSCSKEY, PLS_YEAR, nullif(trim(LIBNAME), '') AS LIBNAME,
       upper(nullif(trim(STABR), '')) AS STABR, nullif(trim(ZIP), '') AS ZIP,
       nullif(trim(C_ADMIN), '') AS C_ADMIN, LOCALE_ADD, POPU_LSA
FROM pls_entities"""


# ---------------------------------------------------------------- category-2 budgets

BUDGET_AMOUNTS = ["c2_budget", "funded_c2_budget_amount", "pending_c2_budget_amount", "available_c2_budget_amount"]


def library_budgets(budgets: DataFrame) -> DataFrame:
    """Budgets of applicants whose type starts with 'Library', amounts parsed."""
    kept = budgets.withColumn("applicant_type", F.trim("applicant_type")).filter(
        F.col("applicant_type").startswith("Library")
    )
    return kept.select(
        "billed_entity_number", "applicant_type", "state", "c2_budget_cycle",
        *[parse_number(c).alias(c) for c in BUDGET_AMOUNTS],
    )


def ingest_c2_budgets(spark: SparkSession, folder: str) -> DataFrame:
    """Category-2 budgets of library applicants with parsed amounts, one row per applicant."""
    return library_budgets(read_table(spark, folder, "c2_budgets"))


def write_c2_budgets(spark: SparkSession, folder: str, out: str) -> None:
    ingest_c2_budgets(spark, folder).write.mode("overwrite").parquet(out)


INGEST_C2_BUDGETS_SQL = f"""
SELECT billed_entity_number, trim(applicant_type) AS applicant_type, state, c2_budget_cycle,
       {', '.join(f"{_sql_parse(c)} AS {c}" for c in BUDGET_AMOUNTS)}
FROM c2_budgets WHERE starts_with(trim(applicant_type), 'Library')"""
