"""Exact order statistics per group without holding a group in one task.

Spark's exact ``percentile``/``median`` aggregates buffer every value of a
group, and a ranking window sorts a whole group in one task; both break
down when one group holds a large share of the rows. Here:

1. equal values collapse into blocks ``(group, value, c)`` in a map-side
   partial aggregation, so ties cost nothing;
2. approximate quantile cuts per group (a small array per group) split each
   group's distinct values into buckets of similar size;
3. the blocks are written once with their bucket: the cuts are approximate
   and come out differently when Spark computes them again, and blocks
   counted in one bucket but placed in another would have wrong ranks;
4. cumulative counts come from a tiny per-(group, bucket) table plus a
   window over one bucket, so every task holds at most a bucket.

Each block then knows ``start``, the number of values below it, which gives
exact ranks: the k-th smallest value lies in the block with
``start < k <= start + c``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfnet.operators.joins import null_safe_join
from shelfnet.session import written

DEFAULT_BUCKETS = 1024


def _count_below(df: DataFrame, cuts: str, value: str, out: str, length: int) -> DataFrame:
    """Add ``out``: how many of the ascending ``cuts`` (``length`` of them) are below ``value``.

    A binary search in log2(length) steps, each a projection, instead of
    comparing every cut with every value.
    """
    df = df.withColumn(out, F.lit(0))
    step = 1 << max(length.bit_length() - 1, 0)
    while step >= 1:
        ahead = F.col(out) + step
        below = F.coalesce(F.try_element_at(cuts, ahead) < F.col(value), F.lit(False))
        df = df.withColumn(out, F.when(below, ahead).otherwise(F.col(out)))
        step //= 2
    return df


def value_blocks(df: DataFrame, groups: Sequence[str], value: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Distinct non-null values per group with their count ``c``, ``start`` and the group size ``n``."""
    groups = list(groups)
    blocks = (
        df.select(*groups, value)
        .filter(F.col(value).isNotNull() & ~F.isnan(value))
        .groupBy(*groups, value)
        .agg(F.count(F.lit(1)).alias("c"))
    )
    fractions = [i / buckets for i in range(1, buckets)]
    cuts = blocks.groupBy(*groups).agg(
        F.percentile_approx(value, fractions, 10000).alias("_cuts"),
        F.sum("c").alias("n"),
    )
    bucketed = _count_below(null_safe_join(blocks, cuts, groups, "inner"), "_cuts", value, "_bucket", buckets - 1)
    bucketed = written(df.sparkSession, bucketed.drop("_cuts"), "value-buckets")
    per_bucket = bucketed.groupBy(*groups, "_bucket").agg(F.sum("c").alias("_bc"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.withColumn("_offset", F.coalesce(F.sum("_bc").over(before), F.lit(0))).drop("_bc")
    inside = Window.partitionBy(*groups, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return (
        null_safe_join(bucketed, offsets, [*groups, "_bucket"], "inner")
        .withColumn("start", F.col("_offset") + F.coalesce(F.sum("c").over(inside), F.lit(0)))
        .drop("_bucket", "_offset")
    )


def trimmed_mean(df: DataFrame, groups: Sequence[str], value: str, proportion: float = 0.05) -> DataFrame:
    """Mean after dropping floor(proportion x n) values at each end; columns ``n`` and ``trimmed_mean``."""
    b = value_blocks(df, groups, value)
    k = F.floor(F.col("n") * proportion)
    lo, hi = k, F.col("n") - k
    overlap = F.greatest(F.lit(0), F.least(F.col("start") + F.col("c"), hi) - F.greatest(F.col("start"), lo))
    out = b.groupBy(*groups).agg(
        F.first("n").alias("n"),
        F.sum(F.col(value) * overlap).alias("_s"),
        F.first(hi - lo).alias("_kept"),
    )
    return out.select(*groups, "n", F.when(F.col("_kept") > 0, F.col("_s") / F.col("_kept")).alias("trimmed_mean"))


def exact_median(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Median per group (average of the two middle values for an even count); column ``median``."""
    return median_of_blocks(value_blocks(df, groups, value), groups, value)


def median_of_blocks(b: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """``exact_median`` from the blocks of ``value_blocks``."""
    m1 = F.floor((F.col("n") + 1) / 2)
    m2 = F.ceil((F.col("n") + 1) / 2)

    def holds(rank: F.Column) -> F.Column:
        return (F.col("start") < rank) & (rank <= F.col("start") + F.col("c"))

    picked = F.when(holds(m1), F.col(value)).otherwise(0.0) + F.when(holds(m2), F.col(value)).otherwise(0.0)
    return b.groupBy(*groups).agg((F.sum(picked) / 2).alias("median"))
