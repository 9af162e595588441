"""Reports over the years on small made-up rows with known answers, and their sums on the test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfnet.plans import commitments, connections, over_time
from shelfnet.sources import upsert
from shelfnet.sources.schemas import COMMITMENTS, PLS_ENTITIES, PLS_OUTLETS


def frame(spark, schema, rows: list[dict]):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_district_number(spark):
    labels = ["Congressional District 7", " 07", "congressional district AT LARGE", " ", None]
    df = spark.createDataFrame([(x,) for x in labels], "label string").select(over_time.district_number("label"))
    assert [r[0] for r in df.collect()] == [7, 7, 0, None, None]


def test_districts_lose_no_money(spark, dataset):
    folder, _ = dataset
    got = over_time.commitments_by_district(spark, folder).agg(F.sum("total")).first()[0]
    assert got == pytest.approx(commitments.library_commitments(spark, folder).agg(F.sum("estimate")).first()[0])


def test_retention(spark):
    rows = [(1, 2016), (1, 2017), (1, 2019), (2, 2016), (3, 2017), (3, 2017)]
    got = over_time.retention(spark.createDataFrame(rows, "ros_entity_number long, funding_year int")).collect()
    assert sorted(map(tuple, got)) == [
        (2016, 2016, 2, 2, 1.0, 0, 0), (2016, 2017, 2, 1, 0.5, 1, 0), (2016, 2019, 2, 1, 0.5, 0, 1),
        (2017, 2017, 1, 1, 1.0, 0, 0), (2017, 2019, 1, 0, 0.0, 0, 0),
    ]


def test_outlet_runs(spark):
    base = {"FSCSKEY": "A", "FSCS_SEQ": 1, "LIBNAME": "Main  library", "ZIP": "1"}
    rows = [{**base, "PLS_YEAR": 2016}, {**base, "PLS_YEAR": 2017, "LIBNAME": " MAIN LIBRARY "}, {**base, "PLS_YEAR": 2018, "ZIP": None},
            {**base, "PLS_YEAR": 2020, "ZIP": None, "STATSTRU": 3}]
    got = over_time.outlet_runs(frame(spark, PLS_OUTLETS, rows + rows[:1])).orderBy("valid_from").collect()
    assert [(r.valid_from, r.valid_to, r.is_current, r.reason, r.changed) for r in got] == [
        (2016, 2017, False, "new", []), (2018, 2018, False, "changed", ["ZIP"]), (2020, 2020, True, "returned", ["closed"]),
    ]


def test_directory(spark):
    entities = [{"FSCSKEY": k, "C_ADMIN": a, "ZIP": z, "PLS_YEAR": 2020} for k, a, z in (("A", "MO", "1"), ("B", "SO", None), ("C", "MA", "3"), ("D", "MO", "4"))]
    outlets = [{"FSCSKEY": k, "FSCS_SEQ": n, "C_OUT_TY": t, "ZIP": z, "PLS_YEAR": 2020}
               for k, n, t, z in (("A", 2, "CE", "1"), ("A", 1, "BR", "1"), ("B", 3, "CE", "9"), ("B", 4, "BS", "9"), ("C", 1, "CE", "3"), ("D", 1, "CE", "5"))]
    got = over_time.directory(frame(spark, PLS_ENTITIES, entities), frame(spark, PLS_OUTLETS, outlets)).filter("is_entity").collect()
    assert {(r.kind, r.FSCSKEY, r.FSCS_SEQ) for r in got} == {("outlet", "A", 2), ("outlet", "B", 4), ("entity", "C", 999), ("entity", "D", None)}


def test_benchmark_groups_count_every_library(spark, dataset):
    folder, _ = dataset
    libraries = connections.best_connection(spark, folder).count()
    got = over_time.benchmark_by_library_group(spark, folder).groupBy("dimension").agg(F.sum("libraries").alias("n")).collect()
    assert {r.dimension: r.n for r in got} == dict.fromkeys(("population", "locale", "function"), libraries)


def test_a_merge_fails_when_its_markers_cannot_be_read(spark, scratch_dir, monkeypatch):
    rows = frame(spark, COMMITMENTS, [{"funding_year": 2020, "application_number": 1, "form_471_line_item_number": "1.1", "ros_entity_number": 5}])
    table = f"{scratch_dir}/merge-table"
    upsert.merge_extract(table, rows)
    with monkeypatch.context() as patch:
        patch.setattr(type(spark.read), "json", lambda *_: (_ for _ in ()).throw(PermissionError("markers")))
        with pytest.raises(PermissionError):
            upsert.merge_extract(table, rows)
    assert upsert.read_current(spark, table).count() == 1


def test_panel_carries_the_last_funded_year(spark):
    outlet = {"FSCSKEY": "A", "FSCS_SEQ": 1, "STABR": "TX"}
    outlets = frame(spark, PLS_OUTLETS, [{**outlet, "PLS_YEAR": y, "STATSTRU": s} for y, s in ((2016, None), (2017, 1), (2020, 1), (2021, 3))])
    columns = "ros_entity_number long, ros_physical_state string, funding_year int, chosen_category_of_service string, estimate double, download_speed double, form_471_download_speed_unit_name string"
    estimates = spark.createDataFrame(
        [(1, None, 2017, "Category1", 5.0, 2.0, "Gbps"), (1, None, 2017, "Category2", None, None, None), (2, "TX", 2017, "Category1", 1.0, 50.0, "Mbps"),
         (1, None, 2018, "Category1", 9.0, 9.0, "Kbps"), (3, "TX", 2016, "Category1", 1.0, 1.0, "Mbps")], columns)
    matches = spark.createDataFrame([(1, None, "A", 1), (2, "TX", "A", 1)], "ros_entity_number long, ros_physical_state string, FSCSKEY string, FSCS_SEQ int")
    got = over_time.funding_panel(outlets, estimates, matches).orderBy("PLS_YEAR").collect()
    assert [tuple(r)[2:3] + tuple(r)[6:] for r in got] == [
        (2016, 0, 0.0, 0.0, None, None), (2017, 2, 6.0, 0.0, 2000.0, 2017), (2020, 0, 0.0, 0.0, None, 2018),
    ]
