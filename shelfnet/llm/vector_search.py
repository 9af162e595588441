"""Exact nearest vectors by inner product.

Queries are taken in blocks. A block is multiplied with tiles of the other
vectors (matrix products); each task keeps the best candidates of every query
over the tiles it sees, and these short lists are merged per query.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfnet.sources.tables import table_path

TILE = 2048


def _whole_numbers(vectors: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Positions and floor(256 * x) components of the usable vectors, by number of components."""
    out: dict[int, tuple[list[int], list[np.ndarray]]] = {}
    for i, vector in enumerate(vectors):
        if vector.is_valid:
            values = vector.values
            row = values.to_numpy(zero_copy_only=False).astype(np.float64)
            if not values.null_count and np.isfinite(row).all():
                at, rows = out.setdefault(len(row), ([], []))
                at.append(i)
                rows.append(np.floor(256 * row))
    return {k: (np.array(at), np.stack(rows)) for k, (at, rows) in out.items()}


def _products(queries: np.ndarray, tile: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers; floating point is exact below 2**53, beyond it Python's integers are used."""
    if queries.size == 0 or np.abs(queries).max() * np.abs(tile).max() * queries.shape[1] < 2.0**53:
        return (queries @ tile.T).astype(np.int64)
    whole = [np.array([[int(x) for x in row] for row in m], dtype=object) for m in (queries, tile)]
    return whole[0] @ whole[1].T


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Columns of the ``k`` highest scores of each row, ties to the smaller id."""
    if scores.shape[1] > 4 * k and scores.dtype != object:
        limit = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k]
        columns = [np.flatnonzero(row >= least) for row, least in zip(scores, limit)]
    else:
        columns = [np.arange(scores.shape[1])] * len(scores)
    return [c[np.lexsort((ids[c], -row[c]))[:k]] for row, c in zip(scores, columns)]


def _search(vectors: DataFrame, queries: list[tuple[int, list[float]]], k: int) -> DataFrame:
    shared = vectors.sparkSession.sparkContext.broadcast(queries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        asked = np.array([q[0] for q in shared.value], dtype=np.int64)
        blocks = _whole_numbers(pa.array([q[1] for q in shared.value], pa.list_(pa.float64())))
        kept: dict[int, list[tuple[int, int]]] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, TILE):
                part = batch.slice(start, TILE)
                ids = part.column("vec_id").to_numpy(zero_copy_only=False)
                for size, (at, tile) in _whole_numbers(part.column("vector")).items():
                    if size not in blocks:
                        continue
                    rows, block = blocks[size]
                    scores, own = _products(block, tile), ids[at]
                    for row, query in enumerate(asked[rows]):
                        kept.setdefault(query, [])
                    for query, row, columns in zip(asked[rows], scores, _best(scores, own, k + 1)):
                        new = [(-int(row[c]), int(own[c])) for c in columns if own[c] != query]
                        kept[query] = sorted(kept[query] + new)[:k]
        rows = [(q, i, -s) for q, best in kept.items() for s, i in best]
        columns = list(zip(*rows)) or [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return vectors.mapInArrow(run, "query_id long, vec_id long, score long")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, block: int = 4096) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: query_id, rank, vec_id, score.

    Both tables have ``vec_id`` and ``embedding``; components count as
    floor(256 * x), so scores are whole numbers. Ties go to the smaller
    vec_id, a query is no candidate of its own, and fewer candidates give
    fewer rows. Null vectors, vectors with null or non-finite components and
    rows without an id take no part; vectors meet only vectors of the same
    number of components.

    Queries go to the tasks in blocks of at most ``block`` vectors, and every
    block reads the vectors once.
    """
    rows = [t.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector")).dropna() for t in (vectors, queries)]
    total = rows[1].count()
    blocks = max(1, -(-total // (block // 2)))
    number = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    parts = [_search(rows[0], [(r[0], r[1]) for r in rows[1].filter(number == b).collect()], k) for b in range(blocks)]
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = reduce(DataFrame.union, parts).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth embedding."""
    vectors = spark.read.parquet(table_path(folder, "embeddings"))
    return nearest_vectors(vectors, vectors.filter("vec_id % 50 = 0"))
