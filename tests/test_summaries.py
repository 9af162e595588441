"""Sketched answers about spans of years, and automatic matches of known recipients, held against exact ones."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from shelfnet.plans import summaries
from shelfnet.plans.base import library_rows_sql
from shelfnet.plans.connections import APPROX_COST_QUANTILES_VALUES_SQL
from shelfnet.sources.tables import read_table


def inside(answer, state: str | None, year: int) -> bool:
    return (answer.scope == "nation" or state == answer.state) and answer.first_year <= year <= answer.last_year


def test_spans_are_close_to_exact_answers(spark, dataset):
    folder, duck = dataset
    people = duck.execute(f"SELECT ros_physical_state, funding_year, ros_entity_number FROM {library_rows_sql()} AS r").fetchall()
    costs = duck.execute(APPROX_COST_QUANTILES_VALUES_SQL).fetchall()
    got = summaries.multi_year_summaries(spark, folder).collect()
    years = sorted({y for _, y, _ in people})
    spans = {(s, a, b) for s, y, _ in people for a in years for b in years if a <= y <= b}
    assert {(r.state, r.first_year, r.last_year) for r in got if r.scope == "state"} == spans
    assert len(got) == len(spans) + len(years) * (len(years) + 1) // 2
    for r in got:
        exact = len({p for s, y, p in people if inside(r, s, y)})
        assert abs(r.recipients - exact) <= 0.06 * exact
        values = sorted(c for y, s, c in costs if inside(r, s, y))
        assert r.n == len(values)
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            if values:
                low, high = bisect.bisect_left(values, value), bisect.bisect_right(values, value)
                assert low - 0.02 * r.n - 1 <= q * r.n <= high + 0.02 * r.n + 1
            else:
                assert value is None


def test_a_year_is_added_without_the_others(spark, small, scratch_dir):
    table, commitments = f"{scratch_dir}/summaries", read_table(spark, small, "commitments")
    for year in (2020, 2021, 2020):
        summaries.write_summaries(commitments.filter(F.col("funding_year") == year), table)
    rows = spark.read.schema(summaries.SUMMARY_SCHEMA).parquet(table)
    assert {(r.first_year, r.last_year) for r in summaries.span_answers(rows).collect()} == {(2020, 2020), (2020, 2021), (2021, 2021)}
    assert rows.count() == summaries.yearly_summaries(commitments).filter("funding_year IN (2020, 2021)").count()
    assert summaries.span_answers(rows.limit(0)).count() == 0
