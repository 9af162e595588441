"""Speed, connection and cost jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from compare import assert_same
from shelfnet.plans import connections as c

CASES = [
    (c.connection_speeds, c.CONNECTION_SPEEDS_SQL, ["funding_year", "application_number", "form_471_line_item_number"]),
    (c.speed_tier_shares, c.SPEED_TIER_SHARES_SQL, ["funding_year", "tier"]),
    (c.gigabit_requests_by_year, c.GIGABIT_REQUESTS_BY_YEAR_SQL, ["funding_year", "ros_physical_state"]),
    (c.fiber_share_by_year, c.FIBER_SHARE_BY_YEAR_SQL, ["funding_year"]),
    (c.max_speed_by_year_pivot, c.MAX_SPEED_BY_YEAR_PIVOT_SQL, ["ros_entity_number"]),
    (c.state_speed_report, c.STATE_SPEED_REPORT_SQL, ["funding_year", "state"]),
    (c.best_connection, c.BEST_CONNECTION_SQL, ["FSCSKEY", "FSCS_SEQ"]),
    (c.purpose_files, c.PURPOSE_FILES_SQL, ["slug"]),
    (c.trimmed_mean_cost_per_mbps, c.TRIMMED_MEAN_COST_PER_MBPS_SQL, ["funding_year", "ros_urban_rural_status"]),
    (c.cost_per_mbps_stats, c.COST_PER_MBPS_STATS_SQL, ["dimension", "funding_year", "group"]),
    (c.affordability_cost_stats, c.AFFORDABILITY_COST_STATS_SQL, ["variant", "dimension", "funding_year", "group"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[f.__name__ for f, _, _ in CASES])
def test_matches_sql(spark, dataset, job, sql, key):
    folder, duck = dataset
    actual = job(spark, folder).toPandas()
    expected = duck.execute(sql).fetchdf()
    assert_same(actual, expected, key)


def test_quantile_rank_error(spark, dataset):
    folder, duck = dataset
    got = c.approx_cost_quantiles(spark, folder).toPandas()
    values = duck.execute(c.APPROX_COST_QUANTILES_VALUES_SQL).fetchdf()
    for (year, state), grp in values.groupby(["funding_year", "ros_physical_state"], dropna=False):
        row = got[(got.funding_year == year) & (got.ros_physical_state.isna() if state != state or state is None
                                                else got.ros_physical_state == state)]
        assert len(row) == 1
        vals = sorted(grp.cost)
        n = len(vals)
        assert int(row.n.iloc[0]) == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            v = row[col].iloc[0]
            lo = sum(x < v for x in vals)
            hi = sum(x <= v for x in vals)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_trimmed_mean_with_ties_and_skew(spark):
    # Made-up values: one group holds most rows, many of them tied.
    import random

    from shelfnet.operators.order_stats import exact_median, trimmed_mean

    rng = random.Random(7)
    rows = [("big", float(rng.choice([1, 2, 2, 2, 3, 50]))) for _ in range(3000)]
    rows += [("small", v) for v in (5.0, 1.0, 3.0, 3.0)] + [("one", 4.0), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r.trimmed_mean) for r in trimmed_mean(df, ["g"], "v").collect()}
    med = {r.g: r.median for r in exact_median(df, ["g"], "v").collect()}
    for g in ("big", "small", "one"):
        vals = sorted(v for k, v in rows if k == g and v is not None)
        n, k = len(vals), int(len(vals) * 0.05)
        kept = vals[k:n - k]
        assert got[g][0] == n
        assert abs(got[g][1] - sum(kept) / len(kept)) < 1e-9
        mid = (vals[(n - 1) // 2] + vals[n // 2]) / 2
        assert abs(med[g] - mid) < 1e-9
    assert "nulls" not in got


def test_value_blocks_keep_their_buckets(spark):
    # Approximate cuts differ from one computation to the next; blocks counted by some and placed by others
    # get wrong ranks, so nothing that is still to be computed may hold the cuts.
    from shelfnet.operators.order_stats import value_blocks

    df = spark.range(0, 50000, 1, 8).selectExpr("'g' AS g", "pmod(id * 7919, 50000) / 4D AS v")
    blocks = value_blocks(df, ["g"], "v")
    assert "percentile_approx" not in blocks._jdf.queryExecution().optimizedPlan().toString()
    assert blocks.filter("start != v * 4 OR c != 1 OR n != 50000").count() == 0
    assert blocks.count() == 50000


def test_affordability_exclusions(spark):
    # Made-up weighted connection rows: one applicant-owned fiber line item, one without a
    # purpose, one Miscellaneous function and one plain service line item.
    from shelfnet.plans.connections import APPLICANT_OWNED_FIBER, affordability_summary

    weighted = spark.createDataFrame(
        [
            (1, 2022, 10.0, 1.0, APPLICANT_OWNED_FIBER, "Fiber", "Library", "Town", "Urban"),
            (2, 2022, 20.0, 1.0, None, "Fiber", "Library", "Town", "Urban"),
            (3, 2022, 30.0, 0.5, "Internet access", "Miscellaneous", "Consortium", None, "Rural"),
            (4, 2022, 40.0, 1.0, "Internet access", "Fiber", "Library", "Rural", "Rural"),
        ],
        "ros_entity_number long, funding_year int, cost double, w double, form_471_purpose_name string, "
        "form_471_function_name string, organization_entity_type_name string, _locale string, "
        "ros_urban_rural_status string",
    )
    got = {(r.variant, r.dimension, r.group): (r.rows, r.min, r.max, r.median, r.wtd_mean)
           for r in affordability_summary(weighted).collect()}
    assert got[("all_functions", "year", None)] == (2, 30.0, 40.0, 35.0, (30.0 * 0.5 + 40.0) / 1.5)
    assert got[("without_miscellaneous", "year", None)] == (1, 40.0, 40.0, 40.0, 40.0)
    assert got[("all_functions", "locale", "Rural")][0] == 1
    assert got[("all_functions", "locale", None)][0] == 1
    assert ("all_functions", "purpose", APPLICANT_OWNED_FIBER) not in got
    assert ("all_functions", "locale", "Town") not in got
    assert got[("all_functions", "urban_rural", "Rural")][:2] == (2, 30.0)
    assert ("all_functions", "urban_rural", "Urban") not in got


def test_tier_changes(spark):
    # Made-up best connections: A rises, B falls, C skips a year, D stays, E has an unknown tier.
    from shelfnet.plans.connections import tier_changes

    best = spark.createDataFrame(
        [
            ("A", 1, 2020, "KS", "underserved"), ("A", 1, 2021, "KS", "gigabit"),
            ("B", 1, 2020, "KS", "gigabit"), ("B", 1, 2021, "KS", "served_not_gigabit"),
            ("C", 1, 2019, "KS", "unserved"), ("C", 1, 2021, "KS", "unserved"),
            ("D", 2, 2020, "MO", "underserved"), ("D", 2, 2021, "MO", "underserved"),
            ("E", 1, 2020, "MO", "unserved"), ("E", 1, 2021, "MO", None),
        ],
        "FSCSKEY string, FSCS_SEQ int, funding_year int, ros_physical_state string, tier string",
    )
    got = {(r.ros_physical_state, r.funding_year): (r.upgraded, r.downgraded, r.unchanged)
           for r in tier_changes(best).collect()}
    assert got == {("KS", 2021): (1, 1, 0), ("MO", 2021): (0, 0, 1)}


def test_speed_tier_transitions_counts_outlets_once(spark, dataset):
    folder, _ = dataset
    out = c.speed_tier_transitions(spark, folder).toPandas()
    assert list(out.columns) == ["ros_physical_state", "funding_year", "upgraded", "downgraded", "unchanged"]
    assert (out[["upgraded", "downgraded", "unchanged"]] >= 0).all().all()
    assert len(out) == len(out.drop_duplicates(["ros_physical_state", "funding_year"]))


def test_wide_export_has_every_kept_connection(spark, dataset):
    folder, _ = dataset
    wide = c.wide_export(spark, folder).toPandas()
    assert list(wide.columns) == [title for title, _ in c.WIDE_EXPORT_TITLES]
    assert len(wide) == c.library_connections(spark, folder, 2022).count() > 0
    assert set(wide["Funding Year"]) == {2022}
    assert set(wide["Outlet Type"]) <= {"CE", "BR"}
    best = c.best_connection(spark, folder).toPandas()
    assert set(zip(wide["FSCSKEY"], wide["FSCS_SEQ"])) == set(zip(best["FSCSKEY"], best["FSCS_SEQ"]))


def test_second_purpose_only_lacks_internet_access(spark, dataset):
    folder, _ = dataset
    wide = c.wide_export(spark, folder).toPandas()
    internet = wide["Purpose"].str.startswith(c.INTERNET_ACCESS)
    outlets = lambda rows: set(zip(rows["FSCSKEY"], rows["FSCS_SEQ"]))
    assert outlets(c.second_purpose_only(spark, folder).toPandas()) == outlets(wide) - outlets(wide[internet])
