"""Merge newly landed commitment extracts into the commitments table, keeping the newest row per key.

Only the funding years that an extract touches are rewritten (see ``merged_table``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfnet.functions.parse import parse_number
from shelfnet.plans.base import COMMITMENT_KEY
from shelfnet.sources.merged_table import merge_newest, read_merged
from shelfnet.sources.schemas import COMMITMENTS
from shelfnet.sources.tables import read_table
from shelfnet.streaming.latest_versions import scratch_location

TABLE_COLUMNS = [*COMMITMENT_KEY, "post_discount", "form_471_frn_status_name", "last_modified"]
TABLE_SCHEMA = T.StructType([
    T.StructField(c, T.DoubleType() if c == "post_discount" else COMMITMENTS[c].dataType) for c in TABLE_COLUMNS
])
DEFAULT_CUT = dt.datetime(2022, 1, 1)


def extract_rows(commitments: DataFrame) -> DataFrame:
    """The columns the table keeps, with the post-discount cost parsed."""
    return commitments.select(
        *COMMITMENT_KEY,
        parse_number("post_discount_extended_eligible_line_item_costs").alias("post_discount"),
        "form_471_frn_status_name",
        "last_modified",
    )


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The current row of every key."""
    return read_merged(spark, table, "funding_year", TABLE_SCHEMA)


def merge_extract(table: str, delta: DataFrame) -> int | None:
    """Merge a raw extract into the table; returns the new version.

    Rows of the delta replace a base row only when newer; new keys are
    inserted; nothing is deleted.
    """
    return merge_newest(table, extract_rows(delta), COMMITMENT_KEY, ["last_modified"], "funding_year")


def upsert_commitment_extract(spark: SparkSession, folder: str, cut: dt.datetime = DEFAULT_CUT) -> DataFrame:
    """Load the rows before ``cut`` as the base, merge the rest as a newly landed extract, return the table."""
    commitments = read_table(spark, folder, "commitments")
    table = scratch_location(spark, "commitments_table")
    base = commitments.filter(F.col("last_modified") < F.lit(cut))
    delta = commitments.filter(~(F.col("last_modified") < F.lit(cut)))
    merge_extract(table, base)
    merge_extract(table, delta)
    return read_current(spark, table)


# The merged table equals the newest row per key over the whole extract.
UPSERT_COMMITMENT_EXTRACT_SQL = f"""
SELECT {', '.join(COMMITMENT_KEY)},
       CASE WHEN regexp_full_match(trim(post_discount_extended_eligible_line_item_costs),
                                   '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(post_discount_extended_eligible_line_item_costs) AS DOUBLE) END AS post_discount,
       form_471_frn_status_name, last_modified
FROM (SELECT *, row_number() OVER (PARTITION BY {', '.join(COMMITMENT_KEY)}
        ORDER BY last_modified DESC,
                 CASE WHEN regexp_full_match(trim(post_discount_extended_eligible_line_item_costs),
                                             '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                      THEN CAST(trim(post_discount_extended_eligible_line_item_costs) AS DOUBLE) END DESC NULLS LAST,
                 form_471_frn_status_name DESC NULLS LAST) AS _rn
      FROM commitments) WHERE _rn = 1"""
