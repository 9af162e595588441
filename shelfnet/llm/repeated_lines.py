"""Finds lines that repeat across documents, exactly or with a few edits.

If two lines differ by at most k edits and one is cut into k + 1 segments,
then at least one segment occurs in the other line unchanged, shifted by no
more than the edits allow. So each line is indexed by its segments, and looks
up the substrings of itself that could be a segment of a line of its length
or slightly shorter. Lines that meet this way are compared by edit distance,
within a band around the diagonal.

Copies collapse before anything is compared: all later steps see each
different line once, however often it occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfnet.operators.components import connected_components
from shelfnet.session import written
from shelfnet.sources.tables import table_path


#: Frequent letters; their counts tell most lines apart that only share a segment.
COUNTED = "eatnirosdh"


def split_lines(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, line_no, line): the lines of every text without blanks around them; blank lines are left out."""
    lines = docs.select(F.col("doc_id").cast("long"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.withColumn("line", F.btrim("line", F.lit(" \t\r"))).filter("line <> ''")


def _looked_up(edits: int) -> list[tuple[int, int, int]]:
    """Segments that a line looks up, as (characters that the other line is shorter, number of its segment, shift)."""
    return [
        (less, number, shift)
        for less in range(edits + 1)
        for number in range(edits + 1)
        for shift in range(max(-number, less - (edits - number)), min(number, less + edits - number) + 1)
    ]


def _letter_counts(line: Column) -> Column:
    """How often each of ``COUNTED`` occurs, as fields of six bits."""
    counts = [F.length(line) - F.length(F.replace(line, F.lit(letter), F.lit(""))) for letter in COUNTED]
    return sum((F.shiftleft((n % 64).cast("long"), 6 * i) for i, n in enumerate(counts)), F.lit(0).cast("long"))


def _may_be_close(one: Column, two: Column, edits: Column) -> Column:
    """Whether letter counts allow so few edits: each edit changes two counts by one at most."""
    apart = []
    for i in range(len(COUNTED)):
        less = F.pmod(F.shiftright(one, 6 * i) - F.shiftright(two, 6 * i), F.lit(64))
        apart.append(F.least(less, 64 - less))
    return sum(apart, F.lit(0)) <= 2 * edits


def _shortest(edits: int, least_chars: int) -> dict[int, int]:
    """Per number of edits the characters from which on a line allows so many."""
    return {n: -(-least_chars * n // max(edits, 1)) for n in range(min(edits, 1), edits + 1)}


def _entries(lines: DataFrame, shortest: dict[int, int]) -> tuple[DataFrame, dict[str, Column]]:
    """Rows (key, id, place): the segments that each different line looks up; and what a place means.

    A line is indexed by those segments that it looks up in itself (``own``).
    ``shorter`` marks segments of lines with fewer characters.

    Lengths and cuts are columns of their own, so that the keys stay short
    expressions: the JVM never compiles a generated method of over 8000 bytes.
    """
    length, most = F.col("length"), max(shortest)
    sized = lines.select("line", F.length("line").alias("length")).filter(length >= min(shortest.values()))
    # Where a line, or one with fewer characters, is cut into even segments.
    inner = {(edits, less, n): f"cut_{edits}_{less}_{n}" for edits in shortest for less in range(edits + 1) for n in range(1, edits + 1)}
    sized = sized.withColumns({name: F.floor((length - less) * n / (edits + 1)).cast("int") for (edits, less, n), name in inner.items()})
    keys, kinds = {}, []
    for edits, least in shortest.items():
        # The longer line of a pair may reach into the lengths that allow more.
        fits = length >= least if edits == most else length.between(least, shortest[edits + 1] - 1 + edits)
        hashes = []
        for less, number, shift in _looked_up(edits):
            start = F.col(inner[edits, less, number]) if number else F.lit(0)
            end = F.col(inner[edits, less, number + 1]) if number < edits else length - less
            hashes.append(F.xxhash64(F.lit(edits), length - less, F.lit(number), F.substring("line", start + (shift + 1), end - start)))
            kinds.append((less == 0 and shift == 0, less > 0, edits))
        keys[f"keys_{edits}"] = F.when(fits, F.array(*hashes)), F.array_repeat(F.lit(None).cast("long"), len(hashes))
    keyed = sized.select(F.xxhash64("line").alias("id"), *[some.alias(name) for name, (some, _) in keys.items()]).distinct()
    placed = F.concat(*[F.coalesce(name, none) for name, (_, none) in keys.items()])
    entries = keyed.select("id", F.posexplode(placed).alias("place", "key")).filter("key is not null")
    meanings = {name: F.array(*map(F.lit, values))[F.col("place")] for name, values in zip(("own", "shorter", "edits"), zip(*kinds))}
    return entries, meanings


def _linked(pairs: DataFrame, texts: DataFrame, shortest: dict[int, int]) -> DataFrame:
    """The pairs (a, b) of ids whose texts are within the edits that the shorter one allows."""
    both = pairs.join(texts.select(F.col("id").alias("a"), F.col("line").alias("one")), "a").join(
        texts.select(F.col("id").alias("b"), F.col("line").alias("two")), "b"
    )
    shorter = F.least(F.length("one"), F.length("two"))
    allowed = sum(((shorter >= least).cast("int") for edits, least in shortest.items() if edits), F.lit(0))
    return both.filter(F.levenshtein("one", "two", max(shortest)).between(0, allowed)).select(*pairs.columns)


def line_groups(spark: SparkSession, lines: DataFrame, edits: int, least_chars: int) -> DataFrame:
    """Rows (id, component): lines that others are like, with the smallest id that they reach over such links.

    First, all lines that look up a segment are compared with one line that
    has it. Where several lines have the segment, the rest of them are
    compared only if their groups are still apart. So a large group of near
    copies costs a few comparisons a line instead of one for each pair.
    """
    shortest = _shortest(edits, least_chars)
    entries, meanings = _entries(lines, shortest)
    first = entries.filter(meanings["own"]).groupBy("key").agg(F.min("id").alias("first"), (F.min("id") != F.max("id")).alias("several"))
    met = entries.join(first, "key").filter("several or id <> first").withColumns(meanings).drop("place")
    met = written(spark, met, "lines-met")
    ids = met.select("id").union(met.select("first")).distinct()
    texts = lines.select(F.xxhash64("line").alias("id"), "line").join(ids, "id", "left_semi").groupBy("id").agg(F.first("line").alias("line"))
    texts = written(spark, texts.withColumn("letters", _letter_counts(F.col("line"))), "line-texts")
    letters = texts.select("id", "letters")

    pairs = met.filter("id <> first").select(F.least("id", "first").alias("a"), F.greatest("id", "first").alias("b"), "edits").distinct()
    pairs = pairs.join(letters.toDF("a", "letters_a"), "a").join(letters.toDF("b", "letters_b"), "b")
    pairs = pairs.filter(_may_be_close(F.col("letters_a"), F.col("letters_b"), F.col("edits"))).select("a", "b").distinct()
    groups = connected_components(spark, _linked(pairs, texts, shortest))

    left = met.filter("several").drop("first", "several").join(letters, "id")
    left = left.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    left = written(spark, left, "lines-left")
    apart = left.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most")).filter("least < most")
    left = left.join(apart.select("key"), "key", "left_semi")
    one = left.filter("own").select("key", F.col("id").alias("a"), F.col("letters").alias("letters_a"), F.col("component").alias("component_a"))
    two = left.select("key", F.col("id").alias("b"), "letters", "shorter", "edits", F.col("component").alias("component_b"))
    # Lines of one length look each other up, so one direction is enough.
    pairs = one.join(two, "key").filter((F.col("component_a") != F.col("component_b")) & (F.col("shorter") | (F.col("a") < F.col("b"))))
    pairs = pairs.filter(_may_be_close(F.col("letters_a"), F.col("letters"), F.col("edits"))).select("a", "b", "component_a", "component_b")
    links = _linked(written(spark, pairs.distinct(), "line-pairs"), texts, shortest)
    joined = connected_components(spark, links.select(F.col("component_a").alias("a"), F.col("component_b").alias("b")))

    members = groups.union(joined.select("id", "id")).distinct()
    outer = joined.select(F.col("id").alias("component"), F.col("component").alias("outer"))
    return members.join(outer, "component", "left").select("id", F.coalesce("outer", "component").alias("component"))


def repeated_lines(spark: SparkSession, docs: DataFrame, edits: int = 2, least_chars: int = 40) -> DataFrame:
    """One row a line: doc_id, line_no, class_doc, class_line, n_copies, n_texts, kept.

    Two lines are alike if they are equal or at most ``edits`` single-character
    edits apart. Lines shorter than ``least_chars`` characters allow fewer edits
    in proportion: by default one from 20 characters on, and none below.
    A class holds all lines that are alike, directly or through others, and
    is named by its first line (smallest doc_id, then line_no), which is the
    one that is ``kept``. ``n_copies`` counts the lines of the class and
    ``n_texts`` its different texts.

    ``line_no`` counts from 0. Null texts and blank lines give no rows. Lines
    are told apart by 64-bit hashes. Documents that share an id, or have none,
    share their line numbers too, so the first line of a class may be kept in
    each of them.
    """
    lines = split_lines(docs)
    groups = written(spark, line_groups(spark, lines, edits, least_chars), "line-groups")
    places = written(spark, lines.select("doc_id", "line_no", F.xxhash64("line").alias("id")), "line-places")
    texts = places.groupBy("id").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("n"))
    texts = texts.join(groups, "id", "left")
    linked = texts.filter("component is not null").groupBy("component").agg(
        F.min("first").alias("c_first"), F.sum("n").alias("c_n"), F.count("*").alias("c_texts")
    )
    named = texts.join(linked, "component", "left").select(
        "id", F.coalesce("c_first", "first").alias("first"), F.coalesce("c_n", "n").alias("n_copies"), F.coalesce("c_texts", F.lit(1)).alias("n_texts")
    )
    return places.join(named, "id").select(
        "doc_id", "line_no", F.col("first.doc_id").alias("class_doc"), F.col("first.line_no").alias("class_line"), "n_copies", "n_texts",
        F.struct("doc_id", "line_no").eqNullSafe(F.col("first")).alias("kept"),
    )


def without_repeats(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """The documents with only the lines that ``lines`` (of ``repeated_lines``) keeps; blank lines stay."""
    dropped = lines.filter("not kept").groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("line_no").alias("_dropped"))
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.coalesce(F.array_contains("_dropped", i), F.lit(False)))
    joined = docs.join(dropped, F.col("doc_id").eqNullSafe(F.col("_doc")), "left")
    return joined.withColumn("text", F.array_join(kept, "\n")).select(*docs.columns)


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated lines of all landed documents."""
    return repeated_lines(spark, spark.read.parquet(table_path(folder, "documents")))
