"""Running committed and disbursed totals per funding year from a stream of disbursement rows.

Only current, funded versions count. Per funding request the table keeps
the version with the latest ``last_modified``; a newer version replaces the
request's earlier contribution, whatever order the rows arrive in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfnet.functions.parse import parse_number
from shelfnet.plans.base import FUNDED
from shelfnet.plans.reconcile import CURRENT_DISBURSEMENTS_SQL, CURRENT_VERSION
from shelfnet.sources.merged_table import merge_newest, read_merged
from shelfnet.sources.schemas import DISBURSEMENTS
from shelfnet.sources.tables import table_path
from shelfnet.streaming.latest_versions import run_to_table, scratch_location, stream_reader

#: Parts of the table; a merge rewrites those of its funding requests.
PARTS = 16


def disbursement_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Current, funded disbursement rows with parsed amounts, as a stream."""
    raw = stream_reader(spark, source, DISBURSEMENTS, max_files_per_trigger).filter(
        (F.trim("form_version") == CURRENT_VERSION) & (F.col("form_471_frn_status_name") == FUNDED)
    )
    return raw.select(
        "funding_request_number", "last_modified", "funding_year",
        parse_number("funding_commitment_request").alias("funding_commitment_request"),
        parse_number("total_authorized_disbursement").alias("total_authorized_disbursement"),
        F.pmod("funding_request_number", F.lit(PARTS)).cast("int").alias("part"),
    )


def year_totals(latest: DataFrame) -> DataFrame:
    """Per funding year: requests, committed and disbursed sums (nulls skipped, null when all null)."""
    return latest.groupBy("funding_year").agg(
        F.count(F.lit(1)).alias("frns"),
        F.sum("funding_commitment_request").alias("committed"),
        F.sum("total_authorized_disbursement").alias("disbursed"),
    )


def apply_disbursements(spark: SparkSession, source: str, target: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the disbursement stream into ``target`` (restartable) and return the per-year totals."""
    rows = disbursement_stream(spark, source, max_files_per_trigger)
    run_to_table(
        rows, lambda batch: merge_newest(target, batch, ["funding_request_number"], ["last_modified"], "part"), checkpoint
    )
    return year_totals(read_merged(spark, target, "part", rows.schema))


def stream_disbursement_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed disbursements through the totals job and return the totals per funding year."""
    base = scratch_location(spark, "disbursement_totals")
    return apply_disbursements(spark, table_path(folder, "disbursements"), f"{base}/table", f"{base}/checkpoint")


STREAM_DISBURSEMENT_TOTALS_SQL = f"""
SELECT funding_year, count(*) AS frns, sum(funding_commitment_request) AS committed,
       sum(total_authorized_disbursement) AS disbursed
FROM {CURRENT_DISBURSEMENTS_SQL} AS d GROUP BY funding_year"""
