"""Mixes sources to target weights by repeating and leaving out documents.

Each source gets a target size. Every document of a source is due the same
fraction of copies; dependent rounding turns the fractions into whole copies
(pivotal method): two documents at a time trade words at random until one of
them is settled, so the words taken from a source stay near its target while
each document keeps its chance.

The trades run as a tree. Documents are dealt to small blocks by a hash; each
block settles all of its documents but one, and the ones that are left are
dealt to blocks again until one a source remains. No step needs a whole
source in one place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfnet.session import written
from shelfnet.sources.tables import table_path

#: Words are runs of characters other than ASCII white space.
WORDS = r"[^\x20\x09-\x0D]+"
BLOCK = 64


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Per source its documents, size and target: source, n_docs, source_size, target.

    Sources in order of their names (the missing one last) take the weights
    in turn. They share ``share`` times the size of all; a target stops at
    ``most`` times its source's size, and what is left over is shared again
    by weight.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(named) - 1, F.lit(len(weights))) + 1)
    sources = sizes.groupBy("source").agg(F.count("*").alias("n_docs"), F.sum("size").alias("source_size"))
    sources = sources.withColumn("_weight", weight.cast("double")).withColumn("_most", most * F.col("source_size"))
    # Sources reach their limit in order of limit / weight: the level is right for the first one below its limit.
    filled = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(1))
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("_most").over(before), F.lit(0.0))
    level = left / (F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
    levels = sources.withColumn("_level", level).withColumn("_place", F.row_number().over(filled))
    open_place = F.when(F.col("_level") * F.col("_weight") <= F.col("_most"), F.struct("_place", "_level"))
    target = F.least("_most", F.coalesce(F.min(open_place).over(everything)["_level"] * F.col("_weight"), F.col("_most")))
    return levels.select("source", "n_docs", "source_size", target.alias("target"))


def _let(value: Column, then) -> Column:
    """``then(value)`` with the value computed once."""
    return F.transform(F.array(value), then)[0]


def _settled(doc: Column, up: Column) -> Column:
    return F.struct(doc["doc"].alias("doc"), up.alias("up"))


def _left(doc: Column, chance: Column) -> Column:
    return F.struct(*[doc[c].alias(c) for c in ("largest_first", "order", "doc", "words")], chance.alias("chance"))


def _trade(one: Column, two: Column) -> Column:
    """Let two documents trade words until one is settled: struct (settled, left).

    Either the first gains as many words as the second loses, or the other
    way round, as far as both chances allow. The odds keep both expectations.
    """
    words = F.struct(
        F.least(one["words"] * (1 - one["chance"]), two["words"] * two["chance"]).alias("gain"),
        F.least(one["words"] * one["chance"], two["words"] * (1 - two["chance"])).alias("loss"),
    )
    luck = (F.pmod(F.xxhash64(one["order"], two["order"], F.lit("trade")), F.lit(1 << 30)) + 0.5) / (1 << 30)

    def outcome(w: Column) -> Column:
        def result(first_settles: Column, first_end: float, second: Column, second_end: float, first: Column) -> Column:
            return F.when(
                first_settles,
                F.struct(_settled(one, F.lit(first_end == 1)).alias("settled"), _left(two, second).alias("left")),
            ).otherwise(F.struct(_settled(two, F.lit(second_end == 1)).alias("settled"), _left(one, first).alias("left")))

        gains = luck * (w["gain"] + w["loss"]) < w["loss"]
        up = result(
            one["words"] * (1 - one["chance"]) <= w["gain"], 1, two["chance"] - w["gain"] / two["words"], 0,
            one["chance"] + w["gain"] / one["words"],
        )
        down = result(
            one["words"] * one["chance"] <= w["loss"], 0, two["chance"] + w["loss"] / two["words"], 1,
            one["chance"] - w["loss"] / one["words"],
        )
        return F.when(gains, up).otherwise(down)

    return _let(words, outcome)


def _settle_blocks(docs: DataFrame, level: int) -> DataFrame:
    """Per block of a source: ``settled`` documents and the one that is ``left``.

    Large documents trade first, so that the small ones can even them out.
    """
    blocks = F.greatest(F.lit(1), F.ceil(F.col("n_docs") / float(BLOCK) ** level)).cast("int")
    block = F.pmod(F.xxhash64(F.lit(level), "item.order"), blocks)
    groups = docs.groupBy("source", "n_docs", block.alias("block")).agg(F.array_sort(F.collect_list("item")).alias("items"))
    start = F.struct(F.expr("cast(array() as array<struct<doc:struct<doc_id:bigint,size:bigint,copies:bigint,source_size:bigint,target:double,rows:bigint>,up:boolean>>)").alias("settled"), F.col("items")[0].alias("left"))

    def step(done: Column, doc: Column) -> Column:
        return _let(
            _trade(done["left"], doc),
            lambda t: F.struct(F.concat(done["settled"], F.array(t["settled"])).alias("settled"), t["left"].alias("left")),
        )

    rest = F.slice("items", 2, F.size("items"))
    return groups.select("source", "n_docs", F.aggregate(rest, start, step).alias("done"))


def mixed_documents(
    spark: SparkSession, docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """One row a document: doc_id, size, source_size, target, copies, taken.

    ``docs`` has doc_id, source and text; ``size`` counts words (null text:
    0). ``copies`` says how often the document is taken, at most ``most``
    rounded up, and ``taken`` is copies * size. The words taken from a source
    differ from its ``target`` by less than one document. The choice depends
    only on the rows, so a repeated run agrees. Rows alike in doc_id, source
    and size divide their copies evenly. Documents without words are taken once.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long")
    sizes = written(spark, docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), size.alias("size")), "sizes")
    targets = written(spark, source_targets(sizes, weights, share, most), "targets")
    alike = sizes.groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows"))
    t = targets.withColumnRenamed("source", "_source")
    due = alike.join(t, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "_due", F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    )
    # Rows that are alike have their copies in common; only the part of the last one is left to chance.
    copies = F.floor(F.col("_due") * F.col("rows"))
    doc = F.struct("doc_id", "size", copies.alias("copies"), "source_size", "target", "rows")
    item = F.struct(
        (-F.col("size")).alias("largest_first"), F.xxhash64("doc_id", "size").alias("order"), doc.alias("doc"),
        F.col("size").cast("double").alias("words"), (F.col("_due") * F.col("rows") - copies).alias("chance"),
    )
    due = written(spark, due.select("source", "n_docs", item.alias("item")), "due")
    whole = due.filter("item.chance = 0").select("item.doc", F.lit(False).alias("up"))
    open_docs, level, settled = due.filter("item.chance > 0"), 1, [whole]
    largest = targets.agg(F.coalesce(F.max("n_docs"), F.lit(0))).first()[0]
    while True:
        blocks = written(spark, _settle_blocks(open_docs, level), "blocks")
        settled.append(blocks.select(F.explode("done.settled").alias("s")).select("s.doc", "s.up"))
        open_docs = blocks.select("source", "n_docs", F.col("done.left").alias("item"))
        if BLOCK**level >= largest:
            break
        level += 1
    luck = (F.pmod(F.xxhash64("item.order", F.lit("last")), F.lit(1 << 30)) + 0.5) / (1 << 30)
    settled.append(open_docs.select("item.doc", (luck < F.col("item.chance")).alias("up")))
    rows = reduce(DataFrame.union, settled).withColumn("_row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("doc.rows"))))
    total = F.col("doc.copies") + F.col("up").cast("long")
    number = F.floor(total / F.col("doc.rows")) + (F.col("_row") <= total % F.col("doc.rows")).cast("long")
    return rows.select("doc.doc_id", "doc.size", "doc.source_size", "doc.target", number.alias("copies"), (number * F.col("doc.size")).alias("taken"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix of all landed documents with the weights 3, 1 and 2 in turn."""
    return mixed_documents(spark, spark.read.parquet(table_path(folder, "documents")), [3, 1, 2])
