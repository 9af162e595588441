"""Language of a text, read as a mixture of languages.

Learning counts short letter sequences per language. A text is then explained
by a mixture: expectation maximisation estimates how much of it each language
contributes, and a language enters the mixture only if the likelihood gains
more than a penalty. The main language is the answer, its part the score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfnet.sources.tables import table_path

#: Number of hashed letter sequences; bounds the model to this many numbers a language.
BINS = 1 << 14
#: A-Z become a-z, other ASCII characters blanks; bytes beyond ASCII belong to letters.
LETTER_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))
UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")


def sequence_bins(text: bytes) -> np.ndarray:
    """Bins of all runs of four bytes, words parted by one blank."""
    data = np.frombuffer(b"  " + b" ".join(text.translate(LETTER_BYTES).split()) + b"  ", dtype=np.uint8).astype(np.uint32)
    mixed = data[:-3] + (data[1:-2] << np.uint32(8)) + (data[2:-1] << np.uint32(16)) + (data[3:] << np.uint32(24))
    return (mixed * np.uint32(0x9E3779B1)) >> np.uint32(18)


def mixture(bins: np.ndarray, counts: np.ndarray, chances: np.ndarray, penalty: float = 8.0) -> np.ndarray:
    """Part of each language in a text with ``counts`` of ``bins``; ``chances`` has a column a language.

    Starts with the single most likely language. The language that would
    raise the likelihood fastest joins as long as the likelihood of the
    refitted mixture grows by more than ``penalty`` times the logarithm of the
    text's length.
    """
    p, total = chances[bins], counts.sum()
    single = counts @ np.log(p)
    used = [int(single.argmax())]
    parts, likelihood = np.ones(1), single.max()
    while len(used) < p.shape[1]:
        gain = (counts / (p[:, used] @ parts)) @ p / total
        gain[used] = 0
        new = int(gain.argmax())
        if gain[new] <= 1:
            break
        own = p[:, [*used, new]]
        fitted = np.append(parts * 0.8, 0.2)
        for _ in range(30):
            last, fitted = fitted, fitted * ((counts / (own @ fitted)) @ own) / total
            if np.abs(fitted - last).max() < 1e-3:
                break
        better = counts @ np.log(own @ fitted)
        if better - likelihood <= penalty * np.log(total + 1):
            break
        used, parts, likelihood = [*used, new], fitted, better
    out = np.zeros(p.shape[1])
    out[used] = parts / parts.sum()
    return out


def learn_languages(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their chances of each sequence, from all rows of ``docs`` with ``text`` and ``lang``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                own = counts.setdefault(lang, np.zeros(BINS, dtype=np.int64))
                own += np.bincount(sequence_bins(text.as_py()), minlength=BINS)
        for lang, own in counts.items():
            at = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(own[at])], ["lang", "bin", "n"])

    labelled = docs.select("lang", F.col("text").cast("binary")).dropna()
    counted = labelled.mapInArrow(run, "lang string, bin long, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(counted["lang"].unique())
    table = np.full((BINS, len(names)), 0.5)
    np.add.at(table, (counted["bin"].to_numpy(dtype=int), np.searchsorted(names, counted["lang"]) if names else []), counted["n"].to_numpy(dtype=float))
    return names, table / table.sum(axis=0)


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the third that is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def predicted_languages(docs: DataFrame) -> DataFrame:
    """One row a document: doc_id, held_out, lang_pred, score.

    Learns from ``text`` and ``lang`` of the rows that are not held out, and
    predicts from ``text`` alone. A null text, a text without letters, and
    every text when nothing is labelled, gets ``und`` with score 0.
    """
    names, chances = learn_languages(docs.filter(~held_out(F.col("doc_id"))))
    model = docs.sparkSession.sparkContext.broadcast((names, chances))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, chances = model.value
        for batch in batches:
            found = []
            for text in batch.column("text"):
                text = text.as_py()
                if not names or not text or not _LETTER.search(text):
                    found.append((UNKNOWN, 0.0))
                    continue
                counts = np.bincount(sequence_bins(text.encode()), minlength=BINS)
                bins = np.flatnonzero(counts)
                parts = mixture(bins, counts[bins], chances)
                found.append((names[int(parts.argmax())], float(parts.max())))
            columns = [batch.column("doc_id"), batch.column("held_out"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "lang_pred", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), held_out(F.col("doc_id")).alias("held_out"), "text")
    return rows.mapInArrow(run, "doc_id long, held_out boolean, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all landed documents."""
    return predicted_languages(spark.read.parquet(table_path(folder, "documents")))
