"""Whitening of embeddings: centred, projected on principal components and scaled to unit variance.

Entries become whole numbers, so sums over any number of machines are exact.
Distinct vectors add up to an integer scatter matrix; its characteristic
polynomial gives the eigenvalues (``integer_spectrum``), one task a prime.
Nothing but that matrix, whose size is the square of a vector's length,
reaches the driver; vectors of up to a few hundred entries are practical.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfnet.llm.integer_spectrum import joined_remainders, polynomial_bound, polynomial_modulo, primes_below, principal_components
from shelfnet.sources.tables import table_path

#: Whole numbers from here on are not exact as floating point.
EXACT = 2.0**53
#: Sums travel as high * HALF + low, so that neither part outgrows a decimal.
HALF = 1 << 62


class Whitening(NamedTuple):
    """What vectors of one length are whitened with: the fit's size, the mean as whole part and rest, and the components."""

    n: int
    whole_mean: np.ndarray
    rest: list[int]
    projection: np.ndarray
    explained: list[float]
    identity_error: float


def whole_vectors(vectors: pa.ListArray, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and floor(scale * entry) of the usable vectors, one pair for each length.

    Null vectors and those with a null, non-finite or (beyond 2**62) too large entry are left out.
    """
    flat = np.floor(vectors.values.to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    sizes = vectors.value_lengths().fill_null(0).to_numpy()
    starts = vectors.offsets.to_numpy()[:-1]
    for size in np.unique(sizes[sizes > 0]):
        at = np.flatnonzero(sizes == size)
        rows = flat[starts[at, None] + np.arange(size)]
        usable = (np.abs(rows) < HALF).all(axis=1)
        if usable.any():
            yield at[usable], rows[usable].astype(np.int64)


def _products(rows: np.ndarray) -> np.ndarray:
    """Exact sums of the products of all pairs of columns."""
    if float(np.abs(rows).max()) ** 2 * len(rows) < EXACT:
        rows = rows.astype(np.float64)
        return (rows.T @ rows).astype(np.int64).astype(object)
    rows = rows.astype(object)
    return rows.T @ rows


def _scatter(vectors: DataFrame, scale: int) -> dict[int, np.ndarray]:
    """For each vector length the sums of products over the distinct vectors, each led by an entry 1."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, rows in whole_vectors(batch.column("embedding"), scale):
                yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows], pa.binary())], ["entries"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            entries = batch.column("entries")
            sizes = np.array([len(e.as_buffer()) // 8 for e in entries], dtype=np.int64)
            for size in np.unique(sizes).tolist():
                data = b"".join(entries.take(pa.array(np.flatnonzero(sizes == size))).to_pylist())
                rows = np.frombuffer(data, dtype=np.int64).reshape(-1, size)
                sums[size] = sums.get(size, 0) + _products(np.insert(rows, 0, 1, axis=1))
        for size, total in sums.items():
            at = np.triu_indices(size + 1)
            parts = [divmod(int(v), HALF) for v in total[at]]
            columns = [pa.array([size] * len(parts)), *map(pa.array, at), *(pa.array([Decimal(p[k]) for p in parts], pa.decimal128(38, 0)) for k in (0, 1))]
            yield pa.RecordBatch.from_arrays(columns, ["size", "i", "j", "high", "low"])

    distinct = vectors.select("embedding").mapInArrow(encode, "entries binary").distinct()
    sums = distinct.mapInArrow(add, "size long, i long, j long, high decimal(38,0), low decimal(38,0)")
    out: dict[int, np.ndarray] = {}
    for size, i, j, high, low in sums.groupBy("size", "i", "j").agg(F.sum("high"), F.sum("low")).collect():
        matrix = out.setdefault(size, np.zeros((size + 1, size + 1), dtype=object))
        matrix[i, j] = matrix[j, i] = int(high) * HALF + int(low)
    return out


def _polynomials(spark: SparkSession, matrices: dict[int, list[list[int]]]) -> dict[int, list[int]]:
    """Characteristic polynomials of whole-number matrices; the primes are spread over the cluster."""
    tasks = []
    for size, matrix in matrices.items():
        missing = 2 * polynomial_bound(matrix) + 1
        for prime in primes_below():
            tasks.append((size, prime))
            missing //= prime
            if not missing:
                break
    shared = spark.sparkContext.broadcast(matrices)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest = [polynomial_modulo(shared.value[t["size"]], t["prime"]) for t in batch.to_pylist()]
            columns = [batch.column("size"), batch.column("prime"), pa.array(rest, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["size", "prime", "remainders"])

    parts: dict[int, list[tuple[int, list[int]]]] = {size: [] for size in matrices}
    if tasks:
        rows = spark.createDataFrame(tasks, "size long, prime long").repartition(min(len(tasks), spark.sparkContext.defaultParallelism))
        for size, prime, remainders in rows.mapInArrow(run, "size long, prime long, remainders array<long>").collect():
            parts[size].append((prime, remainders))
    return {size: joined_remainders(p) for size, p in parts.items()}


def _identity_error(matrix: np.ndarray, n: int, projection: np.ndarray) -> float:
    """Largest entry of (covariance of the projected vectors - identity), from exact products of the rounded projection."""
    places = 256
    whole = np.array([[int(Fraction(x) * (1 << places)) for x in row] for row in projection.tolist()], dtype=object)
    one = n * n << 2 * places
    off = whole.T @ matrix @ whole - one * np.eye(whole.shape[1], dtype=int).astype(object)
    return max(float(Fraction(abs(int(x)), one)) for x in off.flat)


def learn_whitening(vectors: DataFrame, components: int = 16, scale: int = 64) -> dict[int, Whitening]:
    """Fit on the distinct vectors of ``embedding``, separately for each vector length.

    A length with fewer varying directions than ``components`` has as many
    components as directions; without any it isn't in the result.
    """
    sums = _scatter(vectors, scale)
    matrices = {size: s[0, 0] * s[1:, 1:] - np.outer(s[0, 1:], s[0, 1:]) for size, s in sums.items()}  # n * n * covariance
    polynomials = _polynomials(vectors.sparkSession, {size: m.tolist() for size, m in matrices.items()})
    out = {}
    for size, matrix in matrices.items():
        n, totals = sums[size][0, 0], sums[size][0, 1:]
        values, directions = principal_components(matrix.tolist(), polynomials[size], components)
        if values:
            projection = directions * [n / math.sqrt(v) for v in values]
            mean = [(2 * t + n) // (2 * n) for t in totals]
            rest = [t - n * m for t, m in zip(totals, mean)]
            trace = int(np.trace(matrix))
            explained = [float(v / trace) for v in values]
            out[size] = Whitening(n, np.array(mean, dtype=np.int64), rest, projection, explained, _identity_error(matrix, n, projection))
    return out


def _deviations(centred: np.ndarray, model: Whitening) -> list[int]:
    """Exact sum over the entries of (n * entry - sum of the entry over the fit) squared."""
    reach = model.n * (int(np.abs(centred).max()) + 1)
    kind = np.int64 if reach * reach * centred.shape[1] < 2**63 else object
    scaled = centred.astype(kind) * model.n - np.array(model.rest, dtype=kind)
    return (scaled * scaled).sum(axis=1).tolist()


def whitened_vectors(vectors: DataFrame, components: int = 16, scale: int = 64) -> DataFrame:
    """One row for each vector and component: vec_id, component, n, deviation, whitened, explained, identity_error.

    Entries count as floor(``scale`` * entry). The fit takes each distinct
    vector once (``n`` of them); every row with a usable vector is whitened,
    repeated ids and null ids too. Components are numbered from 1 by falling
    variance. ``deviation`` is the squared distance to the mean times n * n,
    ``explained`` the component's part of the variance, and
    ``identity_error`` how far the covariance of the whitened fit is from the
    identity. Null vectors and vectors with null, non-finite or too large
    entries have no rows, nor have vectors of a length that has no variance.
    Vectors of different lengths are whitened apart.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(learn_whitening(vectors, components, scale))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, rows in whole_vectors(batch.column("embedding"), scale):
                model = shared.value.get(rows.shape[1])
                if model is None:
                    continue
                centred = rows - model.whole_mean
                whitened = (centred - np.array([r / model.n for r in model.rest])) @ model.projection
                count, k = whitened.shape
                repeated = pa.array(np.repeat(np.arange(count), k))
                deviation = pa.array([Decimal(d) for d in _deviations(centred, model)], pa.decimal128(38, 0))
                columns = {
                    "vec_id": batch.column("vec_id").take(pa.array(at)).take(repeated),
                    "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), count)),
                    "n": pa.array(np.full(count * k, model.n, dtype=np.int64)),
                    "deviation": deviation.take(repeated),
                    "whitened": pa.array(whitened.ravel()),
                    "explained": pa.array(np.tile(model.explained, count)),
                    "identity_error": pa.array(np.full(count * k, model.identity_error)),
                }
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    return vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All landed embeddings on their 16 principal components; a deviation beyond a long's range is null."""
    rows = whitened_vectors(spark.read.parquet(table_path(folder, "embeddings")))
    return rows.withColumn("deviation", F.expr("try_cast(deviation AS long)"))
