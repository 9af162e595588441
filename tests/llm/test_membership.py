from __future__ import annotations

import pytest

from shelfnet.llm.membership import possible_members


@pytest.mark.parametrize("count", [0, 1, 9000])
def test_all_members_pass_and_few_others(spark, count):
    rows = spark.range(-50_000, 50_000).selectExpr("id AS doc", "'x' AS text")
    members = spark.range(count).selectExpr("id * 7 - 40000 AS id")
    got = {r.doc for r in possible_members(rows, "doc", members).collect()}
    wanted = {i * 7 - 40_000 for i in range(count)}
    assert wanted <= got and len(got) - len(wanted) < 5000
    assert possible_members(rows.limit(0), "doc", members).columns == ["doc", "text"]
