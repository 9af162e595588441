"""Merges landed pages of the disbursement extract into a table with the newest state of every funding request.

A page is a text file with one JSON object a line. Pages overlap, repeat, and
may hold lines that were cut off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfnet.functions.parse import parse_number
from shelfnet.session import written
from shelfnet.sources.merged_table import merge_newest, read_merged
from shelfnet.sources.schemas import DISBURSEMENTS
from shelfnet.sources.tables import read_table, table_path
from shelfnet.streaming.latest_versions import scratch_location

PAYMENT_PAGE = r"^payments_.*\.json$"
WHOLE_NUMBER = r"^[+-]?\d+$"
ISO_TIME = r"^\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?$"
#: Every value as text; a line that can't be parsed fills the last field.
PAGE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in (*DISBURSEMENTS.names, "_unparsed")])
#: Decides between versions of a request, in this order.
NEWEST = ["last_modified", "funding_commitment_request", "total_authorized_disbursement", "form_471_frn_status_name", "funding_year"]
#: Parts of the merged table; a merge rewrites only those it touches.
PARTS = 64
TABLE_SCHEMA = T.StructType([
    T.StructField("funding_request_number", T.LongType()), T.StructField("funding_year", T.IntegerType()),
    T.StructField("form_471_frn_status_name", T.StringType()), T.StructField("funding_commitment_request", T.DoubleType()),
    T.StructField("total_authorized_disbursement", T.DoubleType()), T.StructField("last_modified", T.TimestampType()),
    T.StructField("part", T.LongType()),
])


def page_records(landed: DataFrame) -> DataFrame:
    """Records of all payment pages with ``file_name``, ``line_number``, ``line`` and ``rejected``.

    ``rejected`` says why a line can't be used: it is no complete object, or
    it has no usable request number, year or time of change.
    """
    lines = landed.select("file_name", "line_number", "line").filter(F.col("file_name").rlike(PAYMENT_PAGE))
    record = F.from_json("line", PAGE_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_unparsed"})
    rows = lines.withColumn("r", record)

    def text(name: str):
        return F.trim(F.col(f"r.{name}"))

    def whole(name: str, kind: str):
        return F.when(text(name).rlike(WHOLE_NUMBER), text(name).try_cast(kind))

    complete = F.col("line").rlike(r"^\s*\{.*\}\s*$") & F.col("r._unparsed").isNull()
    rows = rows.select(
        whole("funding_request_number", "long").alias("funding_request_number"), whole("funding_year", "int").alias("funding_year"),
        *(text(c).alias(c) for c in ("form_471_frn_status_name", "form_version", "funding_commitment_request", "total_authorized_disbursement")),
        F.when(text("last_modified").rlike(ISO_TIME), text("last_modified").try_cast("timestamp")).alias("last_modified"),
        "file_name", "line_number", "line", F.when(~F.coalesce(complete, F.lit(False)), "no complete object").alias("_form"),
    )
    missing = [F.when(F.col(c).isNull(), f"no {c}") for c in ("funding_request_number", "funding_year", "last_modified")]
    return rows.withColumn("rejected", F.coalesce("_form", *missing)).drop("_form")


def payment_versions(disbursements: DataFrame) -> DataFrame:
    """Current versions of funding requests as the merged table keeps them."""
    kept = disbursements.filter(F.trim("form_version") == "Current")
    return kept.select(
        "funding_request_number", "funding_year", F.trim("form_471_frn_status_name").alias("form_471_frn_status_name"),
        *(parse_number(c).alias(c) for c in ("funding_commitment_request", "total_authorized_disbursement")),
        "last_modified", F.pmod("funding_request_number", F.lit(PARTS)).cast("long").alias("part"),
    )


def merge_payments(table: str, disbursements: DataFrame) -> int | None:
    """Merge rows of the extract into the table; returns its version. Order and repetition of merges make no difference."""
    return merge_newest(table, payment_versions(disbursements), ["funding_request_number"], NEWEST, "part")


def read_payments(spark: SparkSession, table: str) -> DataFrame:
    """The newest state of every funding request."""
    return read_merged(spark, table, "part", TABLE_SCHEMA).drop("part")


def refresh_disbursements(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the landed payment pages into the disbursements, so that every funding request shows its newest state.

    Lines that can't be used are written beside the table, with their file
    and line number.
    """
    records = written(spark, page_records(spark.read.parquet(table_path(folder, "landed_lines"))), "payment-records")
    written(spark, records.filter("rejected IS NOT NULL").select("file_name", "line_number", "line", "rejected"), "rejected-payment-lines")
    table = scratch_location(spark, "disbursements-table")
    merge_payments(table, read_table(spark, folder, "disbursements"))
    merge_payments(table, records.filter("rejected IS NULL"))
    return read_payments(spark, table)


_AMOUNT = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
REFRESH_DISBURSEMENTS_SQL = f"""
WITH j AS (SELECT CASE WHEN json_valid(line) AND line LIKE '{{%' THEN line END AS line FROM landed_lines
           WHERE regexp_matches(file_name, '{PAYMENT_PAGE}')),
r AS (SELECT {', '.join(f"trim(line ->> '$.{c}') AS {c}" for c in DISBURSEMENTS.names)} FROM j WHERE line IS NOT NULL),
v AS (
  SELECT TRY_CAST(funding_request_number AS BIGINT) AS funding_request_number, TRY_CAST(funding_year AS INT) AS funding_year,
         form_471_frn_status_name, form_version, funding_commitment_request, total_authorized_disbursement,
         TRY_CAST(last_modified AS TIMESTAMP) AS last_modified
  FROM r WHERE regexp_full_match(funding_request_number, '[+-]?[0-9]+') AND regexp_full_match(funding_year, '[+-]?[0-9]+')
  UNION ALL BY NAME SELECT * FROM disbursements),
t AS (SELECT funding_request_number, funding_year, trim(form_471_frn_status_name) AS form_471_frn_status_name,
             {', '.join(f"CASE WHEN regexp_full_match(trim({c}), '{_AMOUNT}') THEN CAST(trim({c}) AS DOUBLE) END AS {c}"
                        for c in ("funding_commitment_request", "total_authorized_disbursement"))}, last_modified
      FROM v WHERE trim(form_version) = 'Current' AND last_modified IS NOT NULL AND funding_request_number IS NOT NULL AND funding_year IS NOT NULL)
SELECT * FROM t
QUALIFY row_number() OVER (PARTITION BY funding_request_number ORDER BY {', '.join(f"{c} DESC NULLS LAST" for c in NEWEST)}) = 1"""
