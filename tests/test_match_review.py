"""Lists for hand matching, price comparison and refreshed disbursements: against SQL, and on small made-up rows."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from shelfnet.plans import over_time, prices
from shelfnet.sources import payment_pages
from shelfnet.sources.schemas import DISBURSEMENTS

CASES = [
    (over_time.outlet_funding_panel, over_time.OUTLET_FUNDING_PANEL_SQL, ["FSCSKEY", "FSCS_SEQ", "PLS_YEAR"]),
    (prices.peer_price_comparison, prices.PEER_PRICE_COMPARISON_SQL, prices.CONNECTION_KEY),
    (payment_pages.refresh_disbursements, payment_pages.REFRESH_DISBURSEMENTS_SQL, ["funding_request_number"]),
]
MATCH = "ros_entity_number long, ros_physical_state string, FSCSKEY string, FSCS_SEQ int"


@pytest.mark.parametrize("job,sql,key", CASES, ids=[f.__name__ for f, _, _ in CASES])
def test_matches_sql(spark, dataset, job, sql, key):
    folder, duck = dataset
    assert_same(job(spark, folder).toPandas(), duck.execute(sql).fetchdf(), key)


def test_peers_include_a_group_with_most_connections(spark):
    rows = [(2020, i, "1", 1, 1, "Fiber", None if i % 9 == 0 else "Lit", 100.0, float(i % 37)) for i in range(1, 900)]
    columns = ("funding_year int, application_number long, form_471_line_item_number string, billed_entity_number long, spin_number long, "
               "form_471_function_name string, form_471_product_name string, download_mbps double, monthly_cost double")
    for r in prices.compared_with_peers(spark.createDataFrame(rows, columns)).collect():
        costs = sorted(x[-1] for x in rows if x[6] == r.form_471_product_name)
        middle = (costs[(len(costs) - 1) // 2] + costs[len(costs) // 2]) / 2
        assert (r.peers, r.peer_median) == (len(costs), middle)
        assert r.cheaper_share == pytest.approx(sum(c < r.monthly_cost for c in costs) / len(costs))


def test_payment_pages(spark, scratch_dir):
    """Lines are made up, some of them damaged on purpose."""
    good = {"funding_request_number": "7", "funding_year": 2024, "form_version": "Current", "funding_commitment_request": 5.5, "last_modified": "2024-05-01T10:00:00.000"}
    lines = [json.dumps(good), json.dumps({**good, "last_modified": "2024-06-01T10:00:00.000", "funding_commitment_request": "N/A"}),
             json.dumps(good)[:-9], json.dumps({**good, "funding_request_number": "7.5"}), json.dumps({**good, "last_modified": "May"}),
             json.dumps({**good, "funding_year": None}), "", "[]", "null", json.dumps({**good, "funding_request_number": "8", "form_version": "Original"})]
    landed = spark.createDataFrame([("payments_1.json", i, x) for i, x in enumerate(lines)] + [("other.json", 1, "x")], "file_name string, line_number long, line string")
    records = payment_pages.page_records(landed)
    assert {r.line_number for r in records.filter("rejected IS NOT NULL").collect()} == {2, 3, 4, 5, 6, 7, 8}
    usable, table = records.filter("rejected IS NULL"), f"{scratch_dir}/payments"
    base = spark.createDataFrame([(9, 2020, " Funded ", "Current", "1", "-", None)], DISBURSEMENTS).withColumn("last_modified", F.lit("2020-01-01").cast("timestamp"))
    payment_pages.merge_payments(table, base)
    for part in (usable.filter("line_number = 1"), usable, usable.filter("line_number = 0")):
        payment_pages.merge_payments(table, part)
        got = payment_pages.read_payments(spark, table).orderBy("funding_request_number").collect()
        assert [(r[0], r[1], r[2], r[3], r[4], r[5].month) for r in got] == [(7, 2024, None, None, None, 6), (9, 2020, "Funded", 1.0, None, 1)]
