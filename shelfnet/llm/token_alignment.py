"""How the tokens of one vocabulary correspond to those of another, over a whole corpus.

Both vocabularies encode every text once, and the ids are kept in the shared
folder. Where tokens of both end at the same byte, the text is cut into groups
(``token_groups``), and the tokens of a group are linked. A pair of ids counts
the documents that hold it linked. Most groups are one token against the same
bytes as one token: a map from ids to ids with equal bytes finds them, and a
vector as long as the vocabulary counts them. Only the other pairs are
shuffled, after each task has added up its own.

Documents then look up the counts of their pairs. The most frequent pairs go to
every task, up to a fixed number of them; the rest are joined. As those are
rare by definition, no join key is hot.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfnet.llm.token_groups import links, tokenizer_pair
from shelfnet.llm.tokens import vocabulary_path
from shelfnet.session import written
from shelfnet.sources.tables import table_path

#: Bytes of texts or ids that are worked on at once, but for single long texts.
CHUNK_BYTES = 1 << 20
#: Pairs that a task counts before it passes them on.
COUNTED_PAIRS = 1 << 20
ENCODED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, first binary, second binary"


def _runs(sizes: list[int]) -> Iterator[slice]:
    start = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > CHUNK_BYTES:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def _per_text(groups_text: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(groups_text, weights=values, minlength=n).astype(np.int64)


def encoded_documents(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Numbers of tokens, groups and links of each document, the checksum of its groups, and the ids of both sides."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(first, second)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in _runs([len(t or "") for t in texts]):
                n = part.stop - part.start
                encoded = pair.encode(texts[part])
                groups = pair.groups(encoded)
                sums = [sha256(w.encode()).hexdigest() if w else "" for w in pair.written(groups, n)]
                columns = [
                    batch.column("doc_id")[part],
                    *(pa.array([len(ids[side]) for ids in encoded], pa.int64()) for side in (0, 1)),
                    pa.array(np.bincount(groups.text, minlength=n)),
                    pa.array(_per_text(groups.text, groups.n_first * groups.n_second, n)),
                    pa.array(sums, pa.string()),
                    *(pa.array([ids[side].astype(pair.id_types[side]).tobytes() for ids in encoded], pa.binary()) for side in (0, 1)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "first", "second"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ENCODED)


def _linked(pair, batch: pa.RecordBatch) -> Iterator[tuple[slice, tuple]]:
    """Links of runs of encoded documents."""
    sides = [batch.column(name).to_pylist() for name in ("first", "second")]
    for part in _runs([len(ids) for ids in sides[0]]):
        ids = [[np.frombuffer(data, dtype=kind).astype(np.int64) for data in side[part]] for side, kind in zip(sides, pair.id_types)]
        yield part, links(pair.groups(list(zip(*ids))))


def pair_counts(encoded: DataFrame, first: str, second: str) -> DataFrame:
    """Documents that hold each pair of ids linked: pair (first id * size of the second vocabulary + second id), n_docs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = tokenizer_pair(first, second)
        ids, size = vocabularies.second_of, len(vocabularies.second.size)
        equal = np.zeros(len(ids), dtype=np.int64)
        pairs = counts = np.zeros(0, dtype=np.int64)

        def rows(pairs: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n_docs"])

        for batch in batches:
            for _, found in _linked(vocabularies, batch):
                same = ids[found.first] == found.second
                seen = np.unique(found.text[same] * len(ids) + found.first[same])
                equal += np.bincount(seen % len(ids), minlength=len(ids))
                other = ~same
                every = len(ids) * size
                seen = np.unique(found.text[other] * every + found.first[other] * size + found.second[other])
                pairs, at = np.unique(np.concatenate([pairs, seen % every]), return_inverse=True)
                counts = np.bincount(at, weights=np.concatenate([counts, np.ones(len(seen))]), minlength=len(pairs)).astype(np.int64)
                if len(pairs) > COUNTED_PAIRS:
                    yield rows(pairs, counts)
                    pairs = counts = pairs[:0]
        held = np.flatnonzero(equal)
        yield rows(np.concatenate([pairs, held * size + ids[held]]), np.concatenate([counts, equal[held]]))

    return encoded.select("first", "second").mapInArrow(run, "pair long, n_docs long").groupBy("pair").agg(F.sum("n_docs").alias("n_docs"))


def _least_shared(pairs: DataFrame, limit: int) -> int:
    """Smallest power of two so that at most ``limit`` pairs occur in so many documents."""
    sizes = dict(pairs.groupBy(F.floor(F.log2("n_docs")).cast("int").alias("power")).count().collect())
    power, total = 64, 0
    while power and total + sizes.get(power - 1, 0) <= limit:
        power -= 1
        total += sizes.get(power, 0)
    return 1 << power


def _scores(encoded: DataFrame, known: pa.Table, first: str, second: str) -> DataFrame:
    """Add n_best and count_sum over the links of known pairs, and the other pairs with their numbers of links."""
    order = np.argsort(known["pair"].to_numpy())
    shared = encoded.sparkSession.sparkContext.broadcast([known[c].to_numpy()[order] for c in ("pair", "n_docs", "best")])
    kept = [c for c in encoded.columns if c not in ("first", "second")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = tokenizer_pair(first, second)
        size = len(vocabularies.second.size)
        pairs, n_docs, best = shared.value
        for batch in batches:
            for part, found in _linked(vocabularies, batch):
                n = part.stop - part.start
                code = found.first * size + found.second
                at = np.minimum(np.searchsorted(pairs, code), max(len(pairs) - 1, 0))
                is_known = pairs[at] == code if len(pairs) else np.zeros(len(code), dtype=bool)
                text, at, times = found.text[is_known], at[is_known], found.times[is_known]
                rare = ~is_known
                order = np.argsort(found.text[rare], kind="stable")
                struct = pa.StructArray.from_arrays([pa.array(v[rare][order]) for v in (code, found.times)], ["pair", "links"])
                ends = np.cumsum(np.bincount(found.text[rare], minlength=n))
                columns = [batch.column(c)[part] for c in kept]
                columns += [pa.array(_per_text(text, times * v[at], n)) for v in (best, n_docs)]
                columns.append(pa.ListArray.from_arrays(pa.array(np.insert(ends, 0, 0), pa.int32()), struct))
                yield pa.RecordBatch.from_arrays(columns, [*kept, "n_best", "count_sum", "rare"])

    added = "n_best long, count_sum long, rare array<struct<pair:long,links:long>>"
    return encoded.mapInArrow(run, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in encoded.schema if f.name in kept) + ", " + added)


def aligned_documents(spark: SparkSession, docs: DataFrame, first: str, second: str, shared_pairs: int = 1 << 21) -> DataFrame:
    """One row a document: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    ``first`` is the path of a byte-level vocabulary (A), ``second`` that of a
    piece vocabulary (B); both encode a blank and the text. ``n_links`` counts
    the linked pairs of tokens, ``count_sum`` adds up the pairs' document
    counts over them, and ``n_best`` counts links whose pair is as frequent as
    any of its A id. ``groups_sha256`` is taken of the groups as
    ``a1,a2|b1;a3|b2,b3``. Null and empty texts, and texts that the tokens of
    one side don't spell byte by byte, have zeros and an empty checksum. Every
    row counts as a document, also where ids repeat or are missing. The
    ``shared_pairs`` most frequent pairs at most go to every task.
    """
    encoded = encoded_documents(docs, first, second).withColumn("row", F.monotonically_increasing_id())
    encoded = written(spark, encoded, "encoded")
    counts = pair_counts(encoded, first, second)
    of_first = Window.partitionBy(F.floor(F.col("pair") / len(tokenizer_pair(first, second).second.size)))
    pairs = written(spark, counts.withColumn("best", F.col("n_docs") == F.max("n_docs").over(of_first)), "pairs")
    least = _least_shared(pairs, shared_pairs)
    scored = _scores(encoded, pairs.filter(F.col("n_docs") >= least).toArrow(), first, second)
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    if least == 1:
        return scored.select(*columns)
    scored = written(spark, scored, "scored")
    links_of = scored.select("row", F.inline("rare")).join(pairs, "pair")
    more = links_of.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("_best"), F.sum(F.col("links") * F.col("n_docs")).alias("_sum")
    )
    both = scored.join(more, "row", "left").withColumns(
        {"n_best": F.col("n_best") + F.coalesce("_best", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("_sum", F.lit(0))}
    )
    return both.select(*columns)


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of a byte-level and a piece vocabulary over all landed documents."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return aligned_documents(spark, docs, vocabulary_path("byte_bpe_50k.json"), vocabulary_path("piece_bpe_32k.model"))
