"""Row selection per group: latest version, best row, rows tied for best.

Two families with different scaling behaviour:

* ``latest_rows`` and ``rows_with_max`` are aggregations. Spark combines
  map-side before the shuffle, so a key holding a large share of the rows (for
  example a block of exact copies) collapses early instead of landing in one
  task.
* ``top_rows`` is a ranking window. It needs all rows of a group in one task,
  so it is used only where groups are bounded (one row per survey year, or a
  handful of connections per library).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OrderSpec = Sequence[str | Column]


def latest_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    smallest: bool = False,
) -> DataFrame:
    """One row per key: the row whose ``order`` columns are largest.

    Ties on ``order`` are broken by the remaining columns in their schema
    order (a null counts as smaller than any value), so the result is one
    real input row and the same on every run. With ``smallest`` the row with
    the smallest ``order`` tuple is kept instead. Exact repeated rows collapse
    in the map-side partial aggregation.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    pick = F.min(packed) if smallest else F.max(packed)
    return df.groupBy(*keys).agg(pick.alias("_row")).select(
        *keys, *[F.col(f"_row.{c}").alias(c) for c in df.columns if c not in keys]
    )


def rows_with_max(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """All rows whose ``value`` equals the group's maximum (ties kept).

    The maximum is a partial aggregation and the rows are matched back by an
    equi-join (null keys match each other), which adaptive execution splits
    when one key is skewed. Groups whose values are all null keep every row,
    as a rank over nulls would.
    """
    from shelfnet.operators.joins import null_safe_join

    keys = list(keys)
    best = df.groupBy(*keys).agg(F.max(value).alias("_best"))
    joined = null_safe_join(df, best, keys, "inner")
    return joined.filter(F.col(value).eqNullSafe(F.col("_best"))).drop("_best")


def top_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: OrderSpec,
    ties: bool = False,
    n: int = 1,
) -> DataFrame:
    """Best ``n`` rows per group by ``order`` (ranking window).

    ``ties=True`` keeps every row ranked within ``n`` (rank), otherwise
    exactly ``n`` rows (row_number); pass a full key in ``order`` for a
    deterministic choice.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    rank = F.rank() if ties else F.row_number()
    return df.withColumn("_rank", rank.over(w)).filter(F.col("_rank") <= n).drop("_rank")
