"""From landed documents to a tokenised training corpus.

Every stage takes the documents that the one before it kept, written as
Parquet and read again, and returns documents with the same columns; the last
one writes the token files and returns their index.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfnet.llm.decontamination import contaminated_documents
from shelfnet.llm.languages import UNKNOWN, predicted_languages
from shelfnet.llm.mixing import mixed_documents
from shelfnet.llm.near_duplicates import near_duplicate_groups
from shelfnet.llm.token_files import token_stream
from shelfnet.session import written
from shelfnet.sources.tables import table_path

#: Weights of the sources, in turn by name.
SOURCE_WEIGHTS = [3, 1, 2]


def _without(spark: SparkSession, docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose id is not in ``rejected``; written first, so that Spark knows its size and plans the join by it."""
    ids = written(spark, rejected.select(F.col("doc_id").alias("_rejected")), "rejected")
    return docs.join(ids, F.col("doc_id").eqNullSafe(F.col("_rejected")), "left_anti")


def with_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents without text or without letters; texts in several languages stay."""
    return _without(spark, docs, predicted_languages(docs).filter(F.col("lang_pred") == UNKNOWN))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _without(spark, docs, near_duplicate_groups(spark, docs).filter("not kept"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark item."""
    items = spark.read.parquet(table_path(folder, "benchmark"))
    return _without(spark, docs, contaminated_documents(docs, items).filter("contaminated"))


def mixed_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and leave out documents so that the sources have their target sizes."""
    mix = mixed_documents(spark, docs, SOURCE_WEIGHTS).groupBy(F.col("doc_id").alias("_mixed")).agg(
        F.sum("copies").alias("_copies"), F.count("*").alias("_rows")
    )
    mix = written(spark, mix.filter("_copies > 0"), "copies")
    # A row for each document is no table to broadcast, so the plan is the same at every size.
    taken = docs.join(mix.hint("merge"), F.col("doc_id").eqNullSafe(F.col("_mixed")))
    # Rows that share an id divide its copies.
    one_more = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.col("_rows")) < F.col("_copies") % F.col("_rows")
    taken = taken.withColumn("_times", F.floor(F.col("_copies") / F.col("_rows")) + one_more.cast("long"))
    return taken.select(*docs.columns, F.explode(F.array_repeat(F.lit(0), F.col("_times").cast("int"))).alias("_copy")).select(*docs.columns)


def as_token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token files; one row a document with its place in the token stream."""
    return token_stream(spark, docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", with_known_language),
    ("near_duplicates", without_near_copies),
    ("benchmarks", without_benchmarks),
    ("mixing", mixed_to_weights),
    ("token_files", as_token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the landed documents."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES[:-1]:
        docs = written(spark, stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
