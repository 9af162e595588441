"""Near-duplicate groups of documents by their word shingles.

Documents are linked when the Jaccard similarity of their sets of distinct
word shingles reaches a limit; groups are the connected components of the
links.

1. Every text becomes a set sketch (``setsketch``) and a fingerprint of its
   whole set. Equal sets collapse to one representative before anything is
   compared, so exact copies never meet.
2. Runs of registers are bucket keys. Within a bucket the sketches are
   compared by likelihood; what may be similar forms families.
3. The texts of a family are compared exactly, on their full sets.

Groups of any size are dealt to bounded cells (``cells``), and only spanning
links leave a cell. Work inside one family of different near copies grows
with the square of the part that stays unlinked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfnet.llm.cells import deal, links_in_cells
from shelfnet.llm.membership import possible_members
from shelfnet.llm.setsketch import SetSketch, plausible
from shelfnet.llm.shingles import WordHasher, mix, shingle_sets
from shelfnet.operators.components import connected_components
from shelfnet.session import written
from shelfnet.sources.tables import table_path

#: 26 buckets of 5 registers: two sets of similarity 0.8 share no bucket in 2 of 100,000 cases.
BANDS, BAND_WIDTH = 26, 5
#: Texts hashed at once; bounds a task's memory whatever the batch size.
CHUNK_BYTES = 4_000_000
SKETCH_SCHEMA = "doc_id long, n_shingles long, set_a long, set_b long, registers binary"


def text_chunks(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Slices of a batch with the UTF-8 bytes of their ``text`` column, of bounded size but for single long texts."""
    texts = batch.column("text").to_pylist()
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text or b"") > CHUNK_BYTES:
            yield batch.slice(start, i - start), texts[start:i]
            start, size = i, 0
        size += len(text or b"")
    if start < len(texts):
        yield batch.slice(start), texts[start:]


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """Set size, set fingerprint and registers of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, sketch = WordHasher(), SetSketch(BANDS * BAND_WIDTH)
        for batch in batches:
            for part, texts in text_chunks(batch):
                sets = shingle_sets(texts, width, hasher)
                total = [np.zeros(len(v) + 1, dtype=np.uint64) for v in (sets.values, sets.values)]
                np.cumsum(sets.values, out=total[0][1:])
                np.cumsum(mix(sets.values ^ np.uint64(0x5BD1E995)), out=total[1][1:])
                prints = [(t[sets.offset[1:]] - t[sets.offset[:-1]]).view(np.int64) for t in total]
                registers = [row.tobytes() for row in sketch.sketch(sets)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sets.sizes), *map(pa.array, prints), pa.array(registers, pa.binary())],
                    ["doc_id", "n_shingles", "set_a", "set_b", "registers"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, SKETCH_SCHEMA)


def _families(spark: SparkSession, sets: DataFrame, similarity: float, block: int) -> DataFrame:
    """Rows (id, component): sets that may be linked, directly or through others."""
    keys = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda b: F.xxhash64(b, F.substring("registers", b * BAND_WIDTH + 1, F.lit(BAND_WIDTH))),
    )
    buckets = sets.select("id", F.explode(keys).alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    members = buckets.join(shared, "bucket").join(sets.select("id", "n_shingles", "registers"), "id")

    def prepare(cell: pd.DataFrame):
        registers = np.frombuffer(b"".join(cell["registers"]), dtype=np.uint8).reshape(len(cell), -1)
        sizes = cell["n_shingles"].to_numpy()
        return lambda one, others: plausible(registers[one], registers[others], sizes[one], sizes[others], similarity)

    links = links_in_cells(deal(members, "bucket", "size", block), ["n_shingles", "registers"], prepare)
    return connected_components(spark, links)


def _links(families: DataFrame, docs: DataFrame, width: int, percent: int, block: int) -> DataFrame:
    """Links (a, b) between the documents of each family, found on their full shingle sets."""
    sizes = families.groupBy("component").agg(F.count("*").alias("size"))
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("binary").alias("text"))
    texts = possible_members(texts, "id", families.select("id"))  # most texts have no family and needn't travel
    members = texts.join(families.join(sizes, "component"), "id")

    def prepare(cell: pd.DataFrame):
        sets = shingle_sets(list(cell["text"]), width, WordHasher())
        _, code = np.unique(sets.values, return_inverse=True)
        sizes, marked, upto = sets.sizes, np.zeros(len(code), dtype=np.int64), np.zeros(len(code) + 1, dtype=np.int64)

        def linked(one: int, others: np.ndarray) -> np.ndarray:
            own = code[sets.offset[one] : sets.offset[one + 1]]
            marked[own] = 1
            np.cumsum(marked[code], out=upto[1:])
            common = upto[sets.offset[others + 1]] - upto[sets.offset[others]]
            marked[own] = 0
            return 100 * common >= percent * (sizes[one] + sizes[others] - common)

        return linked

    return links_in_cells(deal(members, "component", "size", block), ["text"], prepare)


def near_duplicate_groups(
    spark: SparkSession, docs: DataFrame, width: int = 5, percent: int = 80, block: int = 512
) -> DataFrame:
    """One row a document: doc_id, n_shingles, component_id and kept.

    Words are runs of characters other than ASCII white space, with A-Z
    lowered. Two documents are linked when 100 * common shingles >=
    ``percent`` * shingles of both; ``component_id`` is the smallest doc_id
    that a document reaches over links, and ``kept`` marks that document. A
    text of fewer than ``width`` words counts as one shingle; a null or blank
    text has no shingle and is linked with nothing. Rows that repeat a doc_id
    are returned as often as they occur.
    """
    every = written(spark, sketches(docs, width), "sketches")
    fingerprint = ["n_shingles", "set_a", "set_b"]
    same = every.filter("n_shingles > 0").groupBy(*fingerprint).agg(F.min("doc_id").alias("id"))
    same = written(spark, same, "sets")
    sets = every.join(same.select("id"), every.doc_id == same.id, "left_semi")
    sets = sets.select(F.col("doc_id").alias("id"), "n_shingles", "registers")
    families = written(spark, _families(spark, sets, percent / 100, 4 * block), "families")
    links = _links(families, docs, width, percent, block)
    groups = written(spark, same.join(connected_components(spark, links), "id"), "groups")
    component = F.coalesce("component", "first_copy", "doc_id")
    return (
        every.drop("registers")
        .join(same.withColumnRenamed("id", "first_copy"), fingerprint, "left")
        .join(groups.select(F.col("id").alias("first_copy"), "component"), "first_copy", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all landed documents, on four-word shingles."""
    return near_duplicate_groups(spark, spark.read.parquet(table_path(folder, "documents")), width=4)
