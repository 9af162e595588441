"""Reconciliation, ingest and budget jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from compare import assert_same
from shelfnet.plans import budgets as b
from shelfnet.plans import reconcile as r
from shelfnet.sources import ingest as i

CASES = [
    (r.recipient_disbursements, r.RECIPIENT_DISBURSEMENTS_SQL, ["ros_entity_number", "funding_year"]),
    (r.reconcile_disbursements, r.RECONCILE_DISBURSEMENTS_SQL, ["funding_request_number"]),
    (r.reconciliation_audit, r.RECONCILIATION_AUDIT_SQL, ["funding_request_number"]),
    (r.corrected_frn_commitments, r.CORRECTED_FRN_COMMITMENTS_SQL, ["funding_request_number"]),
    (r.disbursement_rate_by_state_year, r.DISBURSEMENT_RATE_BY_STATE_YEAR_SQL, ["state", "funding_year"]),
    (i.ingest_commitments, i.INGEST_COMMITMENTS_SQL,
     ["funding_year", "application_number", "form_471_line_item_number", "ros_entity_number"]),
    (i.ingest_disbursements, i.INGEST_DISBURSEMENTS_SQL, ["funding_request_number"]),
    (i.ingest_line_purposes, i.INGEST_LINE_PURPOSES_SQL,
     ["funding_year", "application_number", "form_471_line_item_number"]),
    (i.ingest_survey_outlets, i.INGEST_SURVEY_OUTLETS_SQL, ["FSCSKEY", "FSCS_SEQ", "PLS_YEAR"]),
    (i.ingest_survey_entities, i.INGEST_SURVEY_ENTITIES_SQL, ["FSCSKEY", "PLS_YEAR"]),
    (i.ingest_c2_budgets, i.INGEST_C2_BUDGETS_SQL, ["billed_entity_number"]),
    (b.c2_budget_use, b.C2_BUDGET_USE_SQL, ["billed_entity_number"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[f.__name__ for f, _, _ in CASES])
def test_matches_sql(spark, dataset, job, sql, key):
    folder, duck = dataset
    actual = job(spark, folder).toPandas()
    expected = duck.execute(sql).fetchdf()
    assert_same(actual, expected, key)


def test_ingest_is_idempotent_and_partitioned(spark, small, scratch_dir):
    out = f"{scratch_dir}/ingest"
    i.write_commitments(spark, small, out)
    first = spark.read.parquet(f"{out}/commitments")
    n1 = first.count()
    i.write_commitments(spark, small, out)
    again = spark.read.parquet(f"{out}/commitments")
    assert again.count() == n1 == i.ingest_commitments(spark, small).count()
    assert "funding_year" in again.columns
    q = spark.read.parquet(f"{out}/commitments_quarantine").collect()
    assert {row.column_name for row in q} == {*i.COMMITMENT_NUMBER_COLUMNS, "ros_latitude", "ros_longitude"}


def test_one_disbursement_row_per_frn(spark, dataset):
    folder, _ = dataset
    i.assert_one_row_per_frn(i.ingest_disbursements(spark, folder))
