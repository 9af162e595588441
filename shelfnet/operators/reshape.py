"""Reshaping: wide pivots with a fixed value list, totals rows, long unpivots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_years(
    df: DataFrame,
    ids: Sequence[str],
    pivot_col: str,
    values: Sequence[int | str],
    measures: Sequence[str],
) -> DataFrame:
    """Pivot ``measures`` of one row per (ids, pivot value) into ``{measure}_{value}`` columns.

    The value list is passed explicitly, so the columns and their order do
    not depend on the data and Spark skips the extra job that would find the
    distinct values. Column order is value by value, measure by measure.
    Cells without a row are null.
    """
    aggs = [F.max(m).alias(m) for m in measures]
    wide = df.groupBy(*ids).pivot(pivot_col, list(values)).agg(*aggs)
    out = [F.col(c) for c in ids]
    for v in values:
        for m in measures:
            source = f"{v}" if len(measures) == 1 else f"{v}_{m}"
            out.append(F.col(f"`{source}`").alias(f"{m}_{v}"))
    return wide.select(*out)


def with_total_row(df: DataFrame, label_col: str, label: str, sum_cols: Sequence[str]) -> DataFrame:
    """Append one row labelled ``label`` holding the sums of ``sum_cols``.

    Meant for already aggregated, small report frames (one row per state or
    category); the sum is a single global aggregation.
    """
    other = [c for c in df.columns if c != label_col and c not in sum_cols]
    total = df.agg(*[F.sum(c).alias(c) for c in sum_cols]).select(
        F.lit(label).alias(label_col), *[F.lit(None).alias(c) for c in other], *sum_cols
    )
    return df.unionByName(total.select(*df.columns))


def unpivot_long(df: DataFrame, ids: Sequence[str], columns: Sequence[str], name: str, value: str) -> DataFrame:
    """Wide to long: one row per id and column."""
    return df.unpivot(list(ids), list(columns), name, value)
