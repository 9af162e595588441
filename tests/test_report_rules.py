"""Rules of the reports on small made-up extracts with known answers."""

from __future__ import annotations

import datetime as dt

import pytest

from shelfnet.plans import commitments, connections, reconcile
from shelfnet.sources import ingest
from shelfnet.sources.schemas import SCHEMAS

ROW = {
    "ros_entity_number": 1, "ros_entity_name": "Elm", "ros_entity_type": "Public Library", "ros_physical_state": "tx", "billed_entity_number": 9,
    "organization_entity_type_name": "Library", "org_state": "TX", "funding_year": 2022, "application_number": 5, "funding_request_number": 7,
    "form_471_line_item_number": "7.001", "form_471_frn_status_name": "Funded", "chosen_category_of_service": "Category1",
    "form_471_function_name": "Fiber", "form_471_product_name": "Lit Fiber Service", "download_speed": "1", "upload_speed": "1",
    "form_471_download_speed_unit_name": "Gbps", "form_471_upload_speed_unit_name": "Gbps", "monthly_recurring_unit_eligible_costs": "100",
    "post_discount_extended_eligible_line_item_costs": "10", "last_modified": dt.datetime(2022, 1, 1),
}
OUTLET = {"FSCSKEY": "A", "FSCS_SEQ": 1, "PLS_YEAR": 2020, "STABR": "TX", "C_OUT_TY": "CE", "LOCALE": 21}
MATCH = {"ros_entity_number": 1, "ros_physical_state": "TX", "FSCSKEY": "A", "FSCS_SEQ": 1}
PURPOSE = {"application_number": 5, "form_471_line_item_number": "7.001", "funding_year": 2022, "form_471_purpose_name": "Internet access only", "form_version": "Current"}


@pytest.fixture
def landed(spark, tmp_path):
    """Writes made-up tables to a folder; those not given are empty."""

    def write(**tables: list[dict]) -> str:
        for name, schema in SCHEMAS.items():
            rows = [tuple(r.get(f.name) for f in schema.fields) for r in tables.get(name, [])]
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def later(day: int, **values) -> dict:
    return {**ROW, "last_modified": dt.datetime(2022, 1, day), **values}


def test_a_line_item_costs_what_its_newest_row_says(spark, landed):
    cost = "post_discount_extended_eligible_line_item_costs"
    rows = [later(1, **{cost: "99"}), later(3, ros_entity_number=2, **{cost: "20"}), later(3, ros_entity_number=3, **{cost: "30"}), later(3, ros_entity_number=4, **{cost: "-"})]
    payment = {"funding_request_number": 7, "funding_year": 2022, "form_471_frn_status_name": "Funded", "form_version": "Current", "last_modified": dt.datetime(2022, 1, 1)}
    payments = [{**payment, "funding_commitment_request": r, "total_authorized_disbursement": d} for r, d in (("9", "9"), ("10", "2"), ("10", "3"), ("x", "8"))]
    got = reconcile.reconcile_disbursements(spark, landed(commitments=rows, disbursements=payments)).collect()
    assert [tuple(r) for r in got] == [(7, 2022, 30.0, 10.0, 3.0, 20.0, 0.3)]


def test_of_equally_new_versions_the_most_expensive_stays(spark, landed):
    cost = "post_discount_extended_eligible_line_item_costs"
    rows = [later(1, **{cost: "9"}), later(1, billed_entity_number=99, **{cost: "8"}), later(1, form_471_frn_status_name="Denied", **{cost: "9"})]
    (got,) = ingest.ingest_commitments(spark, landed(commitments=rows)).collect()
    assert (got.post_discount, got.form_471_frn_status_name, got.billed_entity_number) == (9.0, "Funded", 9)


def test_national_gigabit_requests_are_apart_from_recipients_without_a_state(spark, landed):
    rows = [ROW, later(1, ros_entity_number=2, ros_physical_state=None, download_speed="999", form_471_download_speed_unit_name="Mbps")]
    got = connections.gigabit_requests_by_year(spark, landed(commitments=rows)).collect()
    assert {tuple(r) for r in got} == {(2022, "TX", 1, 1, 1), (2022, None, 0, 1, 1), (2022, "US", 1, 2, 2)}


def test_a_year_that_sums_to_zero_has_no_shares(spark, landed):
    got = commitments.commitment_tables(spark, landed(commitments=[later(1, post_discount_extended_eligible_line_item_costs="0")])).collect()
    assert {(r.category, r.commitment_2022, r.pct_2022, r.commitment_2021, r.pct_2021) for r in got} == {("Category1", 0.0, None, 0.0, None), ("Total", 0.0, None, 0.0, None)}


def test_best_connections_are_those_of_library_recipients(spark, landed):
    school = later(1, ros_entity_number=2, ros_entity_type="School", download_speed="9")
    outlets = [OUTLET, {**OUTLET, "FSCS_SEQ": 2}]
    matches = [MATCH, {**MATCH, "ros_entity_number": 2, "FSCS_SEQ": 2}]
    folder = landed(commitments=[ROW, school], pls_outlets=outlets, prior_matches=matches, line_purposes=[PURPOSE])
    assert [(r.FSCS_SEQ, r.download_mbps) for r in connections.best_connection(spark, folder).collect()] == [(1, 1000.0)]


def test_cost_statistics_by_locale_weigh_copies_within_a_year(spark, landed):
    """Two line items of one service in 2022 and one in 2021, one row without a product."""
    rows = [ROW, later(1, form_471_line_item_number="7.002", monthly_recurring_unit_eligible_costs="300"), later(1, funding_year=2021, application_number=4),
            later(1, form_471_line_item_number="7.003", form_471_product_name=None),
            later(1, form_471_line_item_number="7.004", form_471_function_name="Copper", monthly_recurring_unit_eligible_costs="800")]
    folder = landed(commitments=rows, pls_outlets=[OUTLET], prior_matches=[MATCH], line_purposes=[PURPOSE])
    got = {(r.dimension, r.funding_year, r.group): r for r in connections.cost_per_mbps_stats(spark, folder).collect()}
    suburb = got["locale", 2022, "Suburban"]
    assert (suburb["rows"], suburb.median, suburb.wtd_mean) == (3, 0.3, pytest.approx((0.1 / 2 + 0.3 / 2 + 0.8) / 2))
    assert got["year", 2021, None].wtd_mean == 0.1
