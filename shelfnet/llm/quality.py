"""Quality of texts by a regularised quadratic discriminant.

A text becomes a few statistics, transformed so that they spread evenly. For
each label, their mean and covariance are taken over all labelled documents;
the covariance is drawn towards its own diagonal. The score of a text is the
chance of the good label by the two normal densities, from Mahalanobis
distances with each covariance's Cholesky factor.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfnet.session import written
from shelfnet.sources.tables import table_path

#: Part of a covariance's off-diagonal entries that is given up.
SHRINKAGE = 0.1
#: Added to every variance, so that statistics that never vary in a class don't decide alone.
LEAST_VARIANCE = 0.001
#: A document counts as good from this score on.
GOOD = 0.7
_BYTES = np.arange(256)
#: Bytes of letters and digits, white space, A-Z, 0-9, the usual marks of prose, and all other ASCII marks.
_WORDLIKE = ((_BYTES | 32 >= 97) & (_BYTES | 32 <= 122) & (_BYTES < 128)) | ((_BYTES >= 48) & (_BYTES <= 57)) | (_BYTES >= 128)
_BLANK = np.isin(_BYTES, list(b" \t\n\r\x0b\x0c"))
_CAPITAL, _DIGIT = (_BYTES >= 65) & (_BYTES <= 90), (_BYTES >= 48) & (_BYTES <= 57)
_PROSE = np.isin(_BYTES, list(b".,;:'\"?-()"))
_ODD = ~(_WORDLIKE | _BLANK | _PROSE)
_CLASSES = np.stack([_WORDLIKE, _CAPITAL, _DIGIT, _PROSE, _ODD, _BYTES == 10]).astype(np.int64)
STATISTICS = ["length", "word_length", "capitals", "digits", "prose_marks", "odd_marks", "repeated_words", "variety", "line_length"]


class NormalDensity(NamedTuple):
    """Mean, inverse Cholesky factor of the covariance, and the logarithm of the class's weight over the factor's determinant."""

    mean: np.ndarray
    whitener: np.ndarray
    log_weight: float


def _root_share(part: int, whole: int) -> float:
    return (part / whole) ** 0.5 if whole else 0.0


def text_statistics(text: bytes | None) -> list[float]:
    """Transformed statistics of a whole UTF-8 text, named by STATISTICS; all zero without words."""
    words = (text or b"").lower().split()
    if not words:
        return [0.0] * len(STATISTICS)
    wordlike, capitals, digits, prose, odd, ends = (_CLASSES @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)).tolist()
    n, repeated = len(words), sum(map(bytes.__eq__, words, words[1:]))
    shares = [(capitals, wordlike), (digits, wordlike), (prose, n), (odd, n), (repeated, n)]
    sizes = [np.log1p(n) / 3, np.log1p(wordlike / n)]
    return [*sizes, *(_root_share(*s) for s in shares), np.log1p(len(set(words))) / np.log1p(n), np.log1p(n / (ends + 1)) / 3]


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the quarter that is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def with_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_statistics(t.as_py()) for t in batch.column("text")]
            columns = np.array(rows, dtype=np.float64).reshape(-1, len(STATISTICS)).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], ["doc_id", *STATISTICS])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(run, ", ".join(["doc_id long", *(f"{s} double" for s in STATISTICS)]))


def learn_densities(labelled: DataFrame) -> dict[int, NormalDensity]:
    """Density of the statistics for each ``label``, from all rows; a label without rows is missing."""
    pairs = [(i, j) for i in range(len(STATISTICS)) for j in range(i + 1)]
    sums = labelled.groupBy("label").agg(
        F.count("*"), *(F.avg(s) for s in STATISTICS), *(F.covar_pop(STATISTICS[i], STATISTICS[j]) for i, j in pairs)
    )
    out = {}
    for label, count, *values in sums.collect():
        mean, covariance = np.array(values[: len(STATISTICS)]), np.zeros((len(STATISTICS),) * 2)
        for (i, j), v in zip(pairs, values[len(STATISTICS) :]):
            covariance[i, j] = covariance[j, i] = v
        own = np.diag(np.diag(covariance))
        factor = np.linalg.cholesky((1 - SHRINKAGE) * covariance + SHRINKAGE * own + LEAST_VARIANCE * np.eye(len(mean)))
        out[label] = NormalDensity(mean, np.linalg.inv(factor), np.log(count) - np.log(np.diag(factor)).sum())
    return out


def _log_density(density: NormalDensity) -> Column:
    centred = [F.col(s) - float(m) for s, m in zip(STATISTICS, density.mean)]
    parts = (sum(centred[j] * float(row[j]) for j in range(i + 1)) for i, row in enumerate(density.whitener))
    return F.lit(density.log_weight) - sum(F.pow(p, F.lit(2)) for p in parts) / 2


def scored_documents(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row a document: doc_id, held_out, score (0 to 1, higher is better), predicted (1 from a score of GOOD on).

    Learns from the documents that are not held out and have a ``quality`` of
    0 or 1 in ``labels``; several labels of one document all count. Scores
    depend on the text alone; null, empty and blank texts are scored like any
    other, by statistics of zero. While one of the two labels has no document,
    every score is the good label's part of the labels, with one more of each.
    """
    rows = written(spark, with_statistics(docs), "statistics")
    marked = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int").alias("label")).filter("label IN (0, 1)")
    labelled = rows.filter(~held_out(F.col("doc_id"))).join(marked, "doc_id")
    densities = learn_densities(labelled)
    if len(densities) == 2:
        score = 1 / (1 + F.exp(_log_density(densities[0]) - _log_density(densities[1])))
    else:
        good, total = labelled.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
        score = F.lit((good + 1) / (total + 2))
    scored = rows.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all landed documents."""
    docs, labels = (spark.read.parquet(table_path(folder, name)) for name in ("documents", "labels"))
    return scored_documents(spark, docs, labels)
