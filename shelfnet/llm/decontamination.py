"""Finds passages of benchmark items in documents.

Every run of ``width`` consecutive words of an item is a test string. Each
text is searched for all of them at once (Wu-Manber): the last two words of
the current position say how far the search can jump without missing a test
string; where it can't jump, the test strings that end with these two words
are compared with the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfnet.llm.near_duplicates import text_chunks
from shelfnet.sources.tables import table_path

#: Word characters are digits, letters and everything beyond ASCII; A-Z become a-z, the rest blanks.
WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256)
)
HITS_SCHEMA = "doc_id long, text_key long, n_words long, starts array<long>, ends array<long>, items array<string>"


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


class PassageSearch:
    """Jump and bucket tables over the test strings of some items."""

    def __init__(self, items: Iterable[tuple[str | None, bytes | None]], width: int) -> None:
        by_length: dict[int, dict[tuple[bytes, ...], set[str]]] = {}
        for item, text in items:
            words = words_of(text)
            length = min(width, len(words))
            for i in range(len(words) - length + 1 if words else 0):
                by_length.setdefault(length, {}).setdefault(tuple(words[i : i + length]), set()).add(item)
        self._tables = [self._table(length, strings) for length, strings in sorted(by_length.items())]

    @staticmethod
    def _table(length: int, strings: dict[tuple[bytes, ...], set[str]]):
        block = min(2, length)
        jumps: dict[tuple[bytes, ...], int] = {}
        buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str]]] = {}
        for string, items in strings.items():
            for end in range(block, length + 1):
                pair = string[end - block : end]
                jumps[pair] = min(jumps.get(pair, length), length - end)
            buckets.setdefault(string[-block:], {})[string] = items
        return length, block, jumps, buckets

    def find(self, words: list[bytes]) -> tuple[list[int], list[int], set[str | None]]:
        """Starts and ends of the hit word ranges, and the items found."""
        starts, ends, found = [], [], set()
        for length, block, jumps, buckets in self._tables:
            free, at, last = length - block + 1, length, len(words)
            while at <= last:
                pair = tuple(words[at - block : at])
                jump = jumps.get(pair, free)
                if jump:
                    at += jump
                    continue
                items = buckets[pair].get(tuple(words[at - length : at]))
                if items:
                    found |= items
                    if ends and at - length <= ends[-1] and starts[-1] <= at - length:
                        ends[-1] = max(ends[-1], at)  # a longer string may have been found here before
                    else:
                        starts.append(at - length)
                        ends.append(at)
                at += 1
        return starts, ends, found


def _scan(docs: DataFrame, items: list[tuple[str | None, bytes | None]], width: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = PassageSearch(shared.value, width)
        for batch in batches:
            for part, texts in text_chunks(batch):
                sizes, found = [], []
                for text in texts:
                    words = words_of(text)
                    sizes.append(len(words))
                    found.append(search.find(words))
                columns = [
                    part.column("doc_id"), part.column("text_key"), pa.array(sizes, pa.int64()),
                    pa.array([f[0] for f in found], pa.list_(pa.int64())), pa.array([f[1] for f in found], pa.list_(pa.int64())),
                    pa.array([[i for i in f[2] if i is not None] for f in found], pa.list_(pa.string())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "n_words", "starts", "ends", "items"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), F.col("text").cast("binary"))
    return rows.mapInArrow(run, HITS_SCHEMA)


def contaminated_documents(docs: DataFrame, items: DataFrame, width: int = 10, block_bytes: int = 2_000_000) -> DataFrame:
    """One row a document: doc_id, n_words, n_hit, n_items, items_sha256, contaminated.

    ``n_hit`` counts the words that lie inside an occurrence of ``width``
    consecutive words of an item (``item_id``, ``text``); an item of fewer
    words, but not none, must occur whole. ``items_sha256`` is the digest of
    the found item ids, sorted as strings and joined by commas; an item
    without an id marks words but is not listed. Null texts have no words.

    Items are searched in blocks of about ``block_bytes`` of text, which
    bounds what is sent to the tasks; each further block reads the documents
    once more, and only documents with hits are combined.
    """
    items = items.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text"))
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-total // block_bytes))
    block = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    scans = [_scan(docs, [tuple(r) for r in items.filter(block == b).collect()], width) for b in range(blocks)]
    hits = scans[0]
    if blocks > 1:
        more = reduce(DataFrame.unionByName, scans[1:]).filter(F.size("starts") > 0).distinct()
        joined = [F.flatten(F.collect_list(c)).alias(f"more_{c}") for c in ("starts", "ends", "items")]
        more = more.groupBy(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key")).agg(*joined)
        hits = hits.join(more, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_key") == F.col("_key")), "left").select(
            "doc_id", "n_words", *[F.concat(c, F.coalesce(f"more_{c}", F.array())).alias(c) for c in ("starts", "ends", "items")]
        )
    covered = F.aggregate(
        F.array_sort(F.arrays_zip("starts", "ends")),
        F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("upto")),
        lambda done, r: F.struct(
            (done["hit"] + F.greatest(F.lit(0), r["ends"] - F.greatest(r["starts"], done["upto"]))).alias("hit"),
            F.greatest(done["upto"], r["ends"]).alias("upto"),
        ),
        lambda done: done["hit"],
    )
    found = F.array_sort(F.array_distinct("items"))
    return hits.select(
        "doc_id", "n_words", covered.alias("n_hit"), F.size(found).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", found), 256).alias("items_sha256"),
    ).withColumn("contaminated", F.col("n_hit") > 0)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in all landed documents."""
    docs, items = (spark.read.parquet(table_path(folder, t)) for t in ("documents", "benchmark"))
    return contaminated_documents(docs, items)
