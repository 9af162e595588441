"""Current version of every recipient line item from a stream of commitment change rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfnet.sources.schemas import COMMITMENTS
from shelfnet.sources.tables import table_path
from shelfnet.sources.upsert import UPSERT_COMMITMENT_EXTRACT_SQL, merge_extract, read_current
from shelfnet.streaming.latest_versions import run_to_table, scratch_location, stream_reader


def apply_commitment_changes(spark: SparkSession, source: str, target: str, checkpoint: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge landed extracts into the table ``target`` (restartable from ``checkpoint``) and return its current rows."""
    changes = stream_reader(spark, source, COMMITMENTS, max_files_per_trigger)
    run_to_table(changes, lambda batch: merge_extract(target, batch), checkpoint)
    return read_current(spark, target)


def stream_commitment_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed commitments through the change job into a fresh table and return its current rows."""
    base = scratch_location(spark, "commitment_changes")
    return apply_commitment_changes(spark, table_path(folder, "commitments"), f"{base}/table", f"{base}/checkpoint")


# Whatever the arrival order, the table equals a batch load of the same rows.
STREAM_COMMITMENT_CHANGES_SQL = UPSERT_COMMITMENT_EXTRACT_SQL
