"""Binary token files: the ids of all documents in ascending document order.

A data set is a folder of shards. A shard is a sequence of segments, and a
segment holds whole documents: their ids, how many tokens each has, and their
tokens in packed blocks (``packed_integers``). The footer lists where the
segments start. Shards are numbered in document order, so the shards one
after the other are the token stream.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfnet.llm.packed_integers import pack, unpack
from shelfnet.llm.tokens import WordEncoder, vocabulary_path
from shelfnet.session import ensure_checkpoint_dir, written
from shelfnet.sources.tables import table_path

MAGIC = b"TOKENS01"
SEGMENT_TOKENS = 1 << 19
_NUMBERS = struct.Struct("<3Q")
SHARD_SCHEMA = "shard long, path string, n_docs long, n_tokens long"
NO_ID = -(1 << 63)


def _segment(ids: list[int | None], tokens: list[bytes]) -> bytes:
    names = np.array([NO_ID if i is None else i for i in ids], dtype="<i8").tobytes()
    sizes = np.array([len(t) // 4 for t in tokens], dtype="<u8").tobytes()
    packed = pack(np.frombuffer(b"".join(tokens), dtype="<u4"))
    return _NUMBERS.pack(len(ids), len(packed), 0) + names + sizes + packed


def read_segments(stream) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    """Document ids, token counts and tokens of each segment of an open shard."""
    size = stream.size()
    stream.seek(size - 16)
    (count,), magic = struct.unpack("<Q", stream.read(8)), stream.read(8)
    if magic != MAGIC:
        raise ValueError("not a token file")
    stream.seek(size - 16 - 8 * count)
    for start in np.frombuffer(stream.read(8 * count), dtype="<u8").tolist():
        stream.seek(start)
        docs, packed, _ = _NUMBERS.unpack(stream.read(_NUMBERS.size))
        names, sizes = np.frombuffer(stream.read(8 * docs), "<i8"), np.frombuffer(stream.read(8 * docs), "<u8")
        yield [None if i == NO_ID else i for i in names.tolist()], sizes.astype(np.int64), unpack(stream.read(packed))


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int) -> DataFrame:
    """Write all texts to shards in ``folder``; rows (shard, path, n_docs, n_tokens).

    ``folder`` must be shared by all executors; any store that Arrow opens by
    its address will do. Documents are ordered by doc_id (a missing one
    first), then by text. Each text ends with ``end_id``; a null text is only
    that. A shard appears under its name when it is complete, and a repeated
    task writes the same shard again.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        shard, encoder = TaskContext.get().partitionId(), WordEncoder(vocabulary)
        path, attempt = f"{base}/shard-{shard:07d}.tokens", f"{base}/attempt-{uuid.uuid4().hex}"
        end = np.array([end_id], dtype="<u4").tobytes()
        ids: list[int | None] = []
        tokens: list[bytes] = []
        starts, waiting, n_docs, n_tokens = [], 0, 0, 0
        with store.open_output_stream(attempt) as out:

            def flush() -> None:
                starts.append(out.tell())
                out.write(_segment(ids, tokens))
                ids.clear()
                tokens.clear()

            for batch in batches:
                for name, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                    ids.append(name)
                    tokens.append(encoder.encode(text.as_py()) + end)
                    waiting += len(tokens[-1]) // 4
                    if waiting >= SEGMENT_TOKENS:
                        n_docs, n_tokens, waiting = n_docs + len(ids), n_tokens + waiting, 0
                        flush()
            if ids:
                n_docs, n_tokens = n_docs + len(ids), n_tokens + waiting
                flush()
            out.write(np.array(starts, dtype="<u8").tobytes() + struct.pack("<Q", len(starts)) + MAGIC)
        store.move(attempt, path)
        columns = [pa.array([v]) for v in (shard, path, n_docs, n_tokens)]
        yield pa.RecordBatch.from_arrays(columns, ["shard", "path", "n_docs", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    ordered = rows.repartitionByRange(F.col("doc_id").asc_nulls_first()).sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text")
    return ordered.mapInArrow(run, SHARD_SCHEMA)


def read_token_files(shards: DataFrame, folder: str) -> DataFrame:
    """One row a document, from the shards alone: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the tokens of all documents before it, ``n_tokens`` has
    the end id, and ``ids_crc32`` is the checksum of the document's ids as
    little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist()):
                with store.open_input_file(path) as stream:
                    for ids, sizes, tokens in read_segments(stream):
                        ends, data = np.cumsum(sizes), memoryview(tokens.astype("<u4").tobytes())
                        sums = [zlib.crc32(data[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), sizes.tolist())]
                        columns = [pa.array(c, pa.int64()) for c in (ids, start + ends - sizes, sizes, sums)]
                        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])
                        start += int(sizes.sum())

    before = F.sum("n_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    placed = shards.select("shard", "path", F.coalesce(before, F.lit(0)).cast("long").alias("before"))
    return placed.repartition(max(1, shards.count())).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_stream(spark: SparkSession, docs: DataFrame, vocabulary: str | None = None, end_id: int = 2) -> DataFrame:
    """Write documents as token files to a new folder under the shared checkpoint folder and read them back."""
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/tokens/{uuid.uuid4().hex}"
    shards = written(spark, write_token_files(docs, folder, vocabulary or vocabulary_path(), end_id), "shards")
    return read_token_files(shards, folder)


def document_token_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of all landed documents."""
    return token_stream(spark, spark.read.parquet(table_path(folder, "documents")))
