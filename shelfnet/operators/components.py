"""Connected components of an edge table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfnet.session import written


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    lower = down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return lower.union(least.select("a", F.col("least").alias("b"))).filter("a <> b").distinct()


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Rows (id, component): every node of ``edges`` (a, b) with the smallest id that it reaches.

    Large-star and small-star steps alternate until every component is a star
    around its smallest node, after a number of rounds that grows with the
    logarithm of the node count. A node's smallest neighbour is a map-side
    minimum, so a hub with very many edges never gathers in one task. Each
    round is written to the shared folder, which cuts the lineage. Loops and
    repeated edges have no effect; rows with a null end are ignored. Ids may be
    of any type that has an order.
    """
    edges = edges.select("a", "b").filter("a <> b").distinct()
    edges = written(spark, edges, "components")
    seen = None
    while True:
        edges = written(spark, _small_star(_large_star(edges)), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    stars = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
