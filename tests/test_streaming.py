"""Streaming jobs: equal to the batch result, independent of batch split and order, restartable."""

from __future__ import annotations

import os
import tempfile

from compare import assert_same
from shelfnet.plans.base import COMMITMENT_KEY
from shelfnet.streaming import commitment_changes as cc
from shelfnet.streaming import disbursement_totals as dt


def test_commitment_changes_match_batch(spark, dataset):
    folder, duck = dataset
    actual = cc.stream_commitment_changes(spark, folder).toPandas()
    expected = duck.execute(cc.STREAM_COMMITMENT_CHANGES_SQL).fetchdf()
    assert_same(actual, expected, COMMITMENT_KEY)


def test_disbursement_totals_match_batch(spark, dataset):
    folder, duck = dataset
    actual = dt.stream_disbursement_totals(spark, folder).toPandas()
    expected = duck.execute(dt.STREAM_DISBURSEMENT_TOTALS_SQL).fetchdf()
    assert_same(actual, expected, ["funding_year"])


def _split(folder, table, parts, out):
    """Write the table into ``parts`` files, newest rows first, so arrival order is reversed."""
    import pyarrow.parquet as pq

    data = pq.read_table(f"{folder}/{table}.parquet").sort_by([("last_modified", "descending")])
    os.makedirs(out)
    size = -(-data.num_rows // parts)
    paths = []
    for i in range(parts):
        paths.append(f"{out}/part{i:02d}.parquet")
        pq.write_table(data.slice(i * size, size), paths[-1])
    return paths


def test_restart_without_loss_or_double_counting(spark, dataset):
    folder, duck = dataset
    work = tempfile.mkdtemp(prefix="stream-")
    parts = _split(folder, "disbursements", 4, f"{work}/parts")
    source, target, checkpoint = f"{work}/landing", f"{work}/table", f"{work}/ckpt"
    os.makedirs(source)
    # First two files land, the job runs and stops; then the rest land and the job restarts.
    for p in parts[:2]:
        os.rename(p, f"{source}/{os.path.basename(p)}")
    dt.apply_disbursements(spark, source, target, checkpoint, max_files_per_trigger=1)
    for p in parts[2:]:
        os.rename(p, f"{source}/{os.path.basename(p)}")
    dt.apply_disbursements(spark, source, target, checkpoint, max_files_per_trigger=1)
    again = dt.apply_disbursements(spark, source, target, checkpoint).toPandas()
    expected = duck.execute(dt.STREAM_DISBURSEMENT_TOTALS_SQL).fetchdf()
    assert_same(again, expected, ["funding_year"])


def test_upsert_equals_full_load_and_is_idempotent(spark, dataset):
    from pyspark.sql import functions as F

    from shelfnet.sources import upsert as u

    folder, duck = dataset
    expected = duck.execute(cc.STREAM_COMMITMENT_CHANGES_SQL).fetchdf()
    got = u.upsert_commitment_extract(spark, folder).toPandas()
    assert_same(got[u.TABLE_COLUMNS], expected[u.TABLE_COLUMNS], COMMITMENT_KEY)

    table = tempfile.mkdtemp(prefix="upsert-") + "/t"
    raw = spark.read.parquet(f"{folder}/commitments.parquet")
    base = raw.filter(F.col("last_modified") < F.lit(u.DEFAULT_CUT))
    delta = raw.filter(F.col("last_modified") >= F.lit(u.DEFAULT_CUT))
    assert u.merge_extract(table, base) == 0
    # A run that stopped after writing its folder but before committing is ignored and redone.
    u.extract_rows(delta).write.partitionBy("funding_year").parquet(f"{table}/merge=unfinished")
    assert u.merge_extract(table, delta) == 1
    assert u.merge_extract(table, delta) == 2
    final = u.read_current(spark, table).toPandas()
    assert_same(final[u.TABLE_COLUMNS], expected[u.TABLE_COLUMNS], COMMITMENT_KEY)


def test_merge_rewrites_only_touched_parts(spark):
    from shelfnet.sources.merged_table import committed_parts, merge_newest, read_merged

    table = tempfile.mkdtemp(prefix="merge-") + "/t"
    schema = "year int, id long, v string, at int"

    def merge(*rows):
        return merge_newest(table, spark.createDataFrame(rows, schema), ["year", "id"], ["at"], "year")

    assert merge() is None
    merge((2020, 1, "a", 1), (2021, 1, "b", 5), (2021, 2, None, 1))
    _, before = committed_parts(spark, table)
    merge((2021, 1, "older", 4), (2021, 2, "newer", 2), (2022, 9, "c", 1), (2022, 9, "c", 1))
    _, after = committed_parts(spark, table)
    assert after[2020] == before[2020] and after[2021] != before[2021]
    rows = read_merged(spark, table, "year", spark.createDataFrame([], schema).schema).collect()
    assert sorted(map(tuple, rows)) == [(2020, 1, "a", 1), (2021, 1, "b", 5), (2021, 2, "newer", 2), (2022, 9, "c", 1)]


def test_unreadable_markers_stop_a_merge(spark):
    import pytest

    from shelfnet.sources.merged_table import merge_newest

    table = tempfile.mkdtemp(prefix="merge-") + "/t"
    rows = spark.createDataFrame([(1, 1)], "part int, at int")
    merge_newest(table, rows, ["part"], ["at"], "part")
    # A deliberately broken marker file, made for the test.
    broken = f"{table}/_commits/broken.json.gz"
    with open(broken, "wb") as f:
        f.write(b"not gzip")
    with pytest.raises(Exception):
        merge_newest(table, rows, ["part"], ["at"], "part")
    os.remove(broken)
    assert merge_newest(table, rows, ["part"], ["at"], "part") == 1
