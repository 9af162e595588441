"""Merge a stream of change rows into a table of current rows.

Every micro-batch is merged into the target table (``merged_table``), which
keeps the newest row per key. So arrival order and batch split do not matter,
no watermark drops late rows, and no state has to be held between batches. A
batch that is replayed after a failure changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfnet.session import ensure_checkpoint_dir


def scratch_location(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder of the cluster."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}/{uuid.uuid4().hex}"


def stream_reader(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None):
    """A parquet stream reader for a table that is either a folder of files or a single file.

    A file source watches folders; for a single-file table it watches the
    parent folder and keeps only files of that name.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)


def run_to_table(changes: DataFrame, merge: Callable[[DataFrame], object], checkpoint: str) -> None:
    """Run the stream until the available input is consumed, merging each micro-batch."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge(batch)

    writer = changes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge_batch)
    writer.trigger(availableNow=True).start().awaitTermination()
