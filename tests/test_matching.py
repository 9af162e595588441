"""Entity-resolution jobs against DuckDB statements, plus brute-force checks of the blocked joins."""

from __future__ import annotations

import math
import random

import pytest


def test_spread_join_equals_plain_join(spark):
    # Made-up rows: key "hot" holds most rows on both sides; repeated rows and null keys included.
    from shelfnet.operators.joins import spread_join

    rng = random.Random(7)
    left_rows = [("hot", f"r{i}") for i in range(40)] + [("hot", "r1"), ("a", "x"), ("b", "y"), (None, "z")]
    right_rows = [("hot", f"o{i}") for i in range(25)] + [("a", "p"), ("a", "p"), ("c", "q"), (None, "w")]
    rng.shuffle(left_rows)
    left = spark.createDataFrame(left_rows, "k string, l string")
    right = spark.createDataFrame(right_rows, "k string, r string")
    plain = sorted(tuple(r) for r in left.join(right, "k").select("k", "l", "r").collect())
    for cap in (1, 3, 1000):
        spread = spread_join(left, right, ["k"], ["l"], ["r"], cap).select("k", "l", "r").collect()
        assert sorted(tuple(r) for r in spread) == plain


def test_spread_join_broadcasts_the_dense_keys(spark):
    from shelfnet.operators.joins import spread_join

    left = spark.createDataFrame([(k % 7, k) for k in range(50)], "k long, l long")
    right = spark.createDataFrame([(k % 5, k) for k in range(50)], "k long, r long")
    plan = spread_join(left, right, ["k"], ["l"], ["r"], 1000)._jdf.queryExecution().sparkPlan().toString()
    outer = [line for line in plan.splitlines() if "LeftOuter" in line]
    assert len(outer) == 2 and all("BroadcastHashJoin" in line for line in outer)
