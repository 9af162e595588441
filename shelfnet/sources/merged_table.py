"""A table that keeps the newest row of every key, merged part by part.

A merge reads only the parts (for example funding years) that its new rows
touch, writes them to a fresh ``merge=<id>`` folder, and then adds a marker
under ``_commits`` that names the current folder of every part. Other parts
keep their files. A run stopped part-way leaves a folder that no marker
names, so readers never see it. Keeping the newest row per key is idempotent:
merging the same rows again changes nothing. One writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfnet.operators.rows import latest_rows


def committed_parts(spark: SparkSession, table: str) -> tuple[int | None, dict[int, str]]:
    """Newest committed version (None for an empty table) and the folder that holds each part.

    Only a missing marker folder means an empty table; any other error is raised,
    so that a merge never replaces a table that it couldn't read.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/_commits")
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return None, {}
    markers = spark.read.schema("version int, part long, folder string").json(f"{table}/_commits")
    newest = markers.agg(F.max("version")).first()[0]
    return newest, {r.part: r.folder for r in markers.filter(F.col("version") == newest).collect()}


def read_parts(spark: SparkSession, table: str, part: str, folders: dict[int, str], schema: StructType) -> DataFrame:
    """Rows of the given parts; an empty frame if there are none."""
    if not folders:
        return spark.createDataFrame([], schema)
    paths = [f"{table}/{folder}/{part}={value}" for value, folder in folders.items()]
    return spark.read.schema(schema).option("basePath", table).parquet(*paths).select(*schema.names)


def read_merged(spark: SparkSession, table: str, part: str, schema: StructType) -> DataFrame:
    """All current rows of the table."""
    return read_parts(spark, table, part, committed_parts(spark, table)[1], schema)


def merge_newest(table: str, rows: DataFrame, key: Sequence[str], order: Sequence[str], part: str) -> int | None:
    """Merge ``rows`` into the table and return its version.

    ``part`` is an integer column without nulls that depends on the key alone,
    so that all versions of a row meet in one part. Ties on ``order`` go to
    the largest remaining values.
    """
    spark = rows.sparkSession
    version, folders = committed_parts(spark, table)
    touched = [r[0] for r in rows.select(part).distinct().collect()]
    if not touched:
        return version
    old = read_parts(spark, table, part, {p: folders[p] for p in touched if p in folders}, rows.schema)
    merged = latest_rows(old.unionByName(rows), key, order).select(*rows.columns)
    folder = f"merge={uuid.uuid4().hex}"
    merged.hint("rebalance", part).write.partitionBy(part).parquet(f"{table}/{folder}")
    version = 0 if version is None else version + 1
    current = folders | dict.fromkeys(touched, folder)
    marker = spark.createDataFrame([(version, *item) for item in current.items()], "version int, part long, folder string")
    marker.coalesce(1).write.mode("append").json(f"{table}/_commits")
    return version
