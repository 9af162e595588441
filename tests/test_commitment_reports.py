"""Commitment reports against their DuckDB statements, on sf0.01 and the odd tables."""

from __future__ import annotations

import pytest

from compare import assert_same
from shelfnet.plans import commitments as c

CASES = [
    (c.library_commitments, c.LIBRARY_COMMITMENTS_SQL,
     ["funding_year", "application_number", "form_471_line_item_number", "ros_entity_number"]),
    (c.commitments_by_state_year_category, c.COMMITMENTS_BY_STATE_YEAR_CATEGORY_SQL,
     ["ros_physical_state", "funding_year", "chosen_category_of_service"]),
    (c.commitment_tables, c.COMMITMENT_TABLES_SQL, ["category"]),
    (c.state_year_commitment_pivot, c.STATE_YEAR_COMMITMENT_PIVOT_SQL, ["state"]),
    (c.service_function_year_pivot, c.SERVICE_FUNCTION_YEAR_PIVOT_SQL,
     ["chosen_category_of_service", "form_471_service_type_name", "form_471_function_name"]),
    (c.commitment_per_capita, c.COMMITMENT_PER_CAPITA_SQL, ["ros_physical_state", "funding_year"]),
    (c.commitment_per_entity, c.COMMITMENT_PER_ENTITY_SQL, ["level", "group", "funding_year"]),
    (c.commitment_rollups, c.COMMITMENT_ROLLUPS_SQL, ["dimension", "funding_year"] + c.ROLLUP_COLUMNS),
    (c.yoy_report, c.YOY_REPORT_SQL, ["ros_physical_state", "funding_year"]),
    (c.first_commitment_year, c.FIRST_COMMITMENT_YEAR_SQL, ["funding_year"]),
    (c.applicant_commitment_ranking, c.APPLICANT_COMMITMENT_RANKING_SQL, ["funding_year", "billed_entity_number"]),
    (c.provider_share_by_state, c.PROVIDER_SHARE_BY_STATE_SQL, ["ros_physical_state", "funding_year", "spin_number"]),
    (c.recipients_per_line_item, c.RECIPIENTS_PER_LINE_ITEM_SQL,
     ["funding_year", "chosen_category_of_service", "count_ros"]),
    (c.allocation_balance_audit, c.ALLOCATION_BALANCE_AUDIT_SQL,
     ["funding_year", "billed_entity_number", "form_471_line_item_number"]),
    (c.recipient_type_counts, c.RECIPIENT_TYPE_COUNTS_SQL, ["funding_year", "entity_type", "subtype"]),
    (c.late_revision_report, c.LATE_REVISION_REPORT_SQL, ["funding_year"]),
    (c.commitment_null_audit, c.COMMITMENT_NULL_AUDIT_SQL, ["funding_year", "column_name"]),
    (c.c2_requested_prediscount, c.C2_REQUESTED_PREDISCOUNT_SQL, ["funding_year", "ros_entity_number"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[f.__name__ for f, _, _ in CASES])
def test_matches_sql(spark, dataset, job, sql, key):
    folder, duck = dataset
    actual = job(spark, folder).toPandas()
    expected = duck.execute(sql).fetchdf()
    assert_same(actual, expected, key)


def test_approx_distinct_within_bound(spark, dataset):
    folder, duck = dataset
    actual = c.approx_distinct_recipients(spark, folder).toPandas()
    exact = duck.execute(c.APPROX_DISTINCT_RECIPIENTS_SQL).fetchdf()
    key = ["ros_physical_state", "funding_year", "chosen_category_of_service"]
    merged = actual.merge(exact, on=key, how="outer", suffixes=("", "_exact"), indicator=True)
    assert (merged["_merge"] == "both").all()
    assert (merged["rows"] == merged["rows_exact"]).all()
    rel = (merged["recipients"] - merged["recipients_exact"]).abs() / merged["recipients_exact"]
    assert rel.max() <= 0.06


def test_worked_allocation_example(spark):
    """15109.20 shared by 7 recipients gives 2158.457143 each."""
    from shelfnet.plans.base import allocated_estimate, with_recipient_count

    rows = [(2022, 1, "9.001", r, 5, "Category1", 15109.20, None, None) for r in range(7)]
    df = spark.createDataFrame(
        rows,
        "funding_year int, application_number long, form_471_line_item_number string, ros_entity_number long, "
        "billed_entity_number long, chosen_category_of_service string, post_discount double, "
        "original_allocation double, dis_pct double",
    )
    out = with_recipient_count(df).withColumn("estimate", allocated_estimate()).collect()
    assert {r.count_ros for r in out} == {7}
    assert all(abs(r.estimate - 2158.457143) < 1e-6 for r in out)
