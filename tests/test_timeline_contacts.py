"""Monthly commitments against snapshots of the extract, and the nearest participants against all distances."""

from __future__ import annotations

from shelfnet.plans import timeline
from shelfnet.plans.commitments import LIBRARY_COMMITMENTS_SQL
from tests.conftest import duck_for


def test_months_equal_snapshots_of_the_extract(spark, small):
    got = timeline.commitment_timeline(spark, small).orderBy("funding_year", "month").toPandas()
    duck = duck_for(small)
    first, last = duck.execute("SELECT min(last_modified), max(last_modified) FROM commitments WHERE funding_year = 2019").fetchone()
    months = got[got.funding_year == 2019]
    assert (months.month.iloc[0], months.month.iloc[-1]) == (first.date().replace(day=1), last.date().replace(day=1))
    assert len(months) == (last.year - first.year) * 12 + last.month - first.month + 1
    for r in [*months.itertuples(), *got.groupby("funding_year").tail(1).itertuples()]:
        duck.execute(f"CREATE OR REPLACE VIEW commitments AS SELECT * FROM read_parquet('{small}/commitments.parquet') "
                     f"WHERE last_modified < DATE '{r.month}' + INTERVAL 1 MONTH")
        want = duck.execute(
            "SELECT coalesce(sum(estimate) FILTER (WHERE chosen_category_of_service = 'Category1'), 0), "
            "coalesce(sum(estimate) FILTER (WHERE chosen_category_of_service = 'Category2'), 0), count(DISTINCT ros_entity_number) "
            f"FROM ({LIBRARY_COMMITMENTS_SQL}) WHERE funding_year = {r.funding_year}").fetchone()
        assert abs(r.category1 - want[0]) < 1e-3 and abs(r.category2 - want[1]) < 1e-3 and r.recipients == want[2], r
        assert abs(r.total - want[0] - want[1]) < 1e-3
