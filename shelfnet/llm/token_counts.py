"""How many tokens a corpus has, for every context limit.

Documents are counted by their exact encoded length. Sums over the histogram
from the long end then answer totals, quantiles and truncated totals for
every limit without another look at the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfnet.llm.tokens import WordEncoder, vocabulary_path
from shelfnet.session import written
from shelfnet.sources.tables import table_path

#: Lengths are summed within ranges of this many, then over the ranges.
RANGE = 4096


def encoded_lengths(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Number of token ids of every text (null: 0)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(vocabulary)
        for batch in batches:
            sizes = [len(encoder.encode(text.as_py())) // 4 for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(sizes, pa.int64())], ["n_tokens"])

    return docs.select(F.col("text").cast("binary")).mapInArrow(run, "n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row for each length that occurs in ``n_tokens``, read as a context limit.

    * n_docs: documents of exactly that length; docs_up_to: of at most that
      length; share_up_to: their share, so the first row with at least q is
      the q-quantile;
    * tokens_up_to: all tokens of documents that fit the limit whole;
    * truncated_tokens: tokens that are left when every document is cut at
      the limit.

    Null lengths are ignored; an empty table gives no rows.
    """
    counts = lengths.dropna(subset=["n_tokens"]).groupBy("n_tokens").agg(F.count("*").alias("n_docs"))
    # Read twice below: written once, so that the texts are encoded once.
    counts = written(lengths.sparkSession, counts, "length-counts")
    counts = counts.withColumn("_tokens", F.col("n_tokens") * F.col("n_docs")).withColumn("_range", F.floor(F.col("n_tokens") / RANGE))
    after = Window.orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy("_range").agg(F.sum("n_docs").alias("_d"), F.sum("_tokens").alias("_t"))
    ranges = ranges.select(
        "_range",
        *[F.coalesce(F.sum(c).over(after), F.lit(0)).alias(f"{c}_after") for c in ("_d", "_t")],
        *[F.sum(c).over(Window.partitionBy(F.lit(1))).alias(f"{c}_all") for c in ("_d", "_t")],
    )
    longer = Window.partitionBy("_range").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    docs_longer = F.coalesce(F.sum("n_docs").over(longer), F.lit(0)) + F.col("_d_after")
    tokens_longer = F.coalesce(F.sum("_tokens").over(longer), F.lit(0)) + F.col("_t_after")
    sums = counts.join(ranges, "_range").withColumn("_docs_longer", docs_longer).withColumn("_tokens_longer", tokens_longer)
    docs_up_to, tokens_up_to = F.col("_d_all") - F.col("_docs_longer"), F.col("_t_all") - F.col("_tokens_longer")
    return sums.select(
        "n_tokens",
        "n_docs",
        docs_up_to.alias("docs_up_to"),
        (docs_up_to / F.col("_d_all")).alias("share_up_to"),
        tokens_up_to.alias("tokens_up_to"),
        (tokens_up_to + F.col("n_tokens") * F.col("_docs_longer")).alias("truncated_tokens"),
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Length histogram of all landed documents."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return length_histogram(encoded_lengths(docs, vocabulary_path()))
