"""Join forms the reports need beyond plain equi-joins.

* ``null_safe_join``: keys compare null to null as equal (``<=>``);
* ``coalesce_join``: a natural join on the keys where each common non-key
  column is filled from the right side when the left is null;
* ``flag_join``: a boolean column telling whether the key occurs on the
  right (a semi join that keeps every left row);
* ``spread_join``: an inner equi-join that splits keys with many rows on
  both sides over a grid of tasks.

Which physical join runs is left to Spark and adaptive execution: a side is
broadcast only when its measured size is under the threshold, otherwise
both sides shuffle on the key and skewed partitions are split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfnet.session import written


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with null-safe equality; key columns appear once (left, else right value)."""
    keys = list(keys)
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(r, cond, how)
    if how in ("left_anti", "left_semi", "anti", "semi", "leftanti", "leftsemi"):
        return joined
    out = [F.coalesce(left[k], r[f"_r_{k}"]).alias(k) for k in keys]
    out += [left[c] for c in left.columns if c not in keys]
    out += [r[c] for c in r.columns if not c.startswith("_r_") and c not in left.columns]
    return joined.select(*out)


def coalesce_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Natural join on ``keys``; common non-key columns take the left value, else the right one."""
    keys = list(keys)
    common = [c for c in left.columns if c in right.columns and c not in keys]
    r = right.select(*keys, *[F.col(c).alias(f"_r_{c}") for c in right.columns if c not in keys])
    joined = null_safe_join(left, r, keys, how)
    out = [F.col(k) for k in keys]
    for c in left.columns:
        if c in keys:
            continue
        out.append(F.coalesce(F.col(c), F.col(f"_r_{c}")).alias(c) if c in common else F.col(c))
    out += [F.col(f"_r_{c}").alias(c) for c in right.columns if c not in keys and c not in left.columns]
    return joined.select(*out)


def flag_join(left: DataFrame, right: DataFrame, keys: Sequence[str], flag: str) -> DataFrame:
    """Add ``flag``: true when the left row's key occurs in ``right``, else false."""
    marks = right.select(*keys).distinct().withColumn(flag, F.lit(True))
    return left.join(marks, list(keys), "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def spread_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_spread: Sequence[str],
    right_spread: Sequence[str],
    cap: int,
) -> DataFrame:
    """Inner equi-join on ``keys`` in which no task meets more than about ``cap`` rows of each side of a key.

    A key with ``nl`` left and ``nr`` right rows, more than ``cap`` on a
    side, gets a grid of ceil(nl / cap) x ceil(nr / cap) cells. Each left row
    goes to one grid row (by a hash of ``left_spread``) and is copied to
    every column; each right row goes to one grid column (hash of
    ``right_spread``) and is copied to every row. Every pair of the key
    meets in exactly one cell, so the result equals the plain join, while a
    key holding a large share of both sides is spread over many tasks.

    Both sides' keys are counted in one aggregation (combined map-side); only
    the keys over the cap are joined back, a table that is usually empty or
    tiny. It is written first, so that Spark knows its size and broadcasts it
    instead of shuffling both sides to meet it; the other keys pass as one
    cell without copies.
    """
    keys = list(keys)
    sides = left.select(*keys, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(*keys, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    sizes = sides.groupBy(*keys).agg(F.sum("_l").alias("_nl"), F.sum("_r").alias("_nr"))
    hot = sizes.filter(((F.col("_nl") > cap) | (F.col("_nr") > cap)) & (F.col("_nl") > 0) & (F.col("_nr") > 0)).select(
        *keys,
        F.ceil(F.col("_nl") / cap).cast("int").alias("_rows"),
        F.ceil(F.col("_nr") / cap).cast("int").alias("_cols"),
    )
    hot = written(left.sparkSession, hot, "dense-keys")

    def cells(side: DataFrame, spread: Sequence[str], own: str, other: str, own_n: str, other_n: str) -> DataFrame:
        grid = side.join(hot, keys, "left")
        n_own, n_other = F.coalesce(F.col(own_n), F.lit(1)), F.coalesce(F.col(other_n), F.lit(1))
        return (
            grid.withColumn(own, F.pmod(F.xxhash64(*spread), n_own).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), n_other - 1)))
            .drop("_rows", "_cols")
        )

    lhs = cells(left, left_spread, "_gr", "_gc", "_rows", "_cols")
    rhs = cells(right, right_spread, "_gc", "_gr", "_cols", "_rows")
    return lhs.join(rhs, [*keys, "_gr", "_gc"]).drop("_gr", "_gc")
