"""Readers of the landed tables.

A table lives under ``{folder}/{name}.parquet`` (a file or a folder of part
files, possibly partitioned). Readers always pass the declared schema, so
Parquet pushes filters down and prunes columns, and schema drift between
yearly files becomes null columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfnet.sources.schemas import SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a landed CSV extract of a known table (header row, declared schema).

    Only one null token can be given to the CSV reader; the other tokens are
    turned into nulls by ``shelfnet.functions.parse.clean_text`` downstream.
    """
    return spark.read.schema(SCHEMAS[name]).option("header", True).option("nullValue", "").csv(path)


def read_json_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a landed open-data API extract (one JSON object per line)."""
    return spark.read.schema(SCHEMAS[name]).json(path)
