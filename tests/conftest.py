"""Shared fixtures: one local Spark session and DuckDB views of the test tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = (
    "commitments",
    "disbursements",
    "line_purposes",
    "pls_outlets",
    "pls_entities",
    "prior_matches",
    "hand_matches",
    "c2_budgets",
    "state_population",
    "landed_lines",
    "match_exclusions",
)


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="shelfnet-test-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("shelfnet-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="shelfnet-out-")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def dataset(request) -> tuple[str, duckdb.DuckDBPyConnection]:
    folder = os.path.join(data_root(), request.param)
    return folder, duck_for(folder)


@pytest.fixture(scope="session")
def small() -> str:
    return os.path.join(data_root(), "sf0.001")
