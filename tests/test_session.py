"""Writing a frame once under the checkpoint folder and reading it back."""

from __future__ import annotations

from shelfnet.session import written


def test_written_round_trip(spark):
    # Made-up rows with a null key, a null value and a repeated row.
    rows = [(2016, "a", 1.5), (2016, "a", 1.5), (2017, None, None), (None, "b", 2.0)]
    df = spark.createDataFrame(rows, "funding_year int, name string, value double")
    for partition_by in (None, "funding_year"):
        back = written(spark, df, "round_trip", partition_by=partition_by)
        assert back.schema == df.schema
        key = lambda r: tuple((v is None, v) for v in r)
        assert sorted(map(tuple, back.collect()), key=key) == sorted(rows, key=key)


def test_written_empty_frame(spark):
    df = spark.createDataFrame([], "funding_year int, name string")
    for partition_by in (None, "funding_year"):
        back = written(spark, df, "empty", partition_by=partition_by)
        assert back.schema == df.schema
        assert back.count() == 0
