"""Survey, match and participation jobs against their DuckDB statements."""

from __future__ import annotations

import pytest
from shelfnet.plans import participation as p


def test_hand_match_wins(spark):
    # Made-up match rows: recipient 1 has a hand match and an earlier one in another outlet.
    from shelfnet.plans.base import merged_matches

    schema = "ros_entity_number long, ros_physical_state string, FSCSKEY string, FSCS_SEQ int"
    hand = spark.createDataFrame([(1, "tx ", "B", 2)], schema)
    prior = spark.createDataFrame([(1, "TX", "A", 1), (1, "TX", "A", 1), (2, None, "C", 3)], schema)
    out = {(r.ros_entity_number, r.ros_physical_state): (r.FSCSKEY, r.FSCS_SEQ, r.source)
           for r in merged_matches(hand, prior).collect()}
    assert out == {(1, "TX"): ("B", 2, "hand"), (2, None): ("C", 3, "prior")}


def test_stale_match_reasons(spark):
    # Made-up survey rows: outlet A/1 open in the latest year, B/1 closed in its last year,
    # C/1 last seen a year before its state's latest survey, D/1 in no survey at all;
    # E/1 sits in a state whose latest survey year is older and is still current there.
    outlets = spark.createDataFrame(
        [
            ("A", 1, "ks", None, 2021), ("A", 1, "KS", None, 2022),
            ("B", 1, "KS", 1, 2021), ("B", 1, "KS", 3, 2022),
            ("C", 1, "KS", None, 2021),
            ("E", 1, "MO", None, 2020),
        ],
        "FSCSKEY string, FSCS_SEQ int, STABR string, STATSTRU int, PLS_YEAR int",
    )
    matches = spark.createDataFrame(
        [(1, "KS", "A", 1, "hand"), (2, "KS", "B", 1, "prior"), (3, "KS", "C", 1, "prior"),
         (4, "KS", "D", 1, "hand"), (5, "MO", "E", 1, "prior")],
        "ros_entity_number long, ros_physical_state string, FSCSKEY string, FSCS_SEQ int, source string",
    )
    got = {r.ros_entity_number: (r.reason, r.last_seen_year, r.latest_survey_year)
           for r in p.stale_matches(matches, outlets).collect()}
    assert got == {2: ("closed", 2022, 2022), 3: ("vanished", 2021, 2022), 4: ("unknown_outlet", None, None)}


def test_category_totals_null_rules(spark):
    # Made-up estimate rows: 2020 has only category-2 rows, one estimate missing;
    # 2021 has a category-1 row whose estimate is missing and nothing else.
    rows = spark.createDataFrame(
        [(2020, "Category2", " Rural", 5.0), (2020, "Category2", "Rural", None),
         (2020, "Category2", "Urban", 2.0), (2021, "Category1", "Urban", None)],
        "funding_year int, chosen_category_of_service string, ros_urban_rural_status string, estimate double",
    )
    got = {(r.breakdown, r.funding_year, r.ros_urban_rural_status):
           (r.category1_commitment, r.category2_commitment, r.total) for r in p.category_totals(rows).collect()}
    assert got == {
        ("national", 2020, None): (None, 7.0, 7.0),
        ("urban_rural", 2020, "Rural"): (None, 5.0, 5.0),
        ("urban_rural", 2020, "Urban"): (None, 2.0, 2.0),
        ("national", 2021, None): (None, None, 0.0),
        ("urban_rural", 2021, "Urban"): (None, None, 0.0),
    }
