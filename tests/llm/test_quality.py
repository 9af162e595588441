from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

from shelfnet.llm.quality import GOOD, LEAST_VARIANCE, SHRINKAGE, document_quality, scored_documents, text_statistics
from tests.llm.conftest import sentence


def test_scores_equal_the_normal_densities(spark, docs, no_docs):
    rows = [(100 + i, sentence(i, 5 + i % 40).capitalize() + ".") for i in range(120)]
    rows += [(300 + i, f"{sentence(i, 3).split()[0]} ## " * (4 + i % 9)) for i in range(60)]  # made-up junk
    odd = docs.select("doc_id", "text").collect()
    table = spark.createDataFrame(rows + odd, "doc_id long, text string").selectExpr("*", "1 AS label", "0 AS quality").repartition(3)
    labels = spark.createDataFrame([(i, int(i < 300), 0, "x") for i, _ in rows] + [(None, 1, 0, "x"), (101, None, 0, "x")], "doc_id long, quality int, toxic int, text string")
    got = {r.doc_id: r for r in scored_documents(spark, table, labels).collect()}

    learned = {i: zlib.crc32(str(i).encode()) % 4 != 2 for i, _ in rows + odd if i is not None}
    texts = {i: np.array(text_statistics((t or "").encode())) for i, t in rows + odd}
    logs = []
    for good in (False, True):
        own = np.array([texts[i] for i, _ in rows if learned[i] and (i < 300) == good])
        covariance = np.cov(own.T, bias=True)
        covariance = (1 - SHRINKAGE) * covariance + np.diag(SHRINKAGE * np.diag(covariance) + LEAST_VARIANCE)
        sign, size = np.linalg.slogdet(covariance)
        logs.append({i: np.log(len(own)) - size / 2 - (x - own.mean(0)) @ np.linalg.solve(covariance, x - own.mean(0)) / 2 for i, x in texts.items()})
    assert set(got) == set(texts)
    for i, row in got.items():
        assert row.score == pytest.approx(1 / (1 + np.exp(np.clip(logs[0][i] - logs[1][i], -700, 700))), abs=1e-6)
        assert row.held_out == (i is not None and not learned[i]) and row.predicted == (row.score >= GOOD)
    assert scored_documents(spark, no_docs, labels).count() == 0
    assert {r.score for r in scored_documents(spark, table, labels.limit(0)).collect()} == {0.5}
    assert all(0.9 < r.score < 1 for r in scored_documents(spark, table, labels.filter("quality = 1")).collect())


def test_held_out_documents_are_told_apart(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = document_quality(spark, folder).filter("held_out").join(labels, "doc_id").toPandas()
    assert len(rows) > 500 and (rows.predicted == rows.quality).mean() > 0.98
    assert rows[rows.quality == 0].predicted.mean() < 0.05
