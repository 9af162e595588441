"""Small made-up tables with odd rows: nulls, blanks, repeated rows, very long texts and clashing column names."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size long, component string"


def sentence(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeiounrst") for _ in range(rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def doc_rows() -> list[tuple]:
    base = sentence(1, 120)
    near = base.replace(base.split()[50], "changed", 1)
    texts = [base, near, base, base.upper(), sentence(2, 120), None, "", " \n\t ", "one1", "One1", "é ß 1984", sentence(3, 30_000), sentence(4, 12)]
    rows = [(i, t, "en" if i % 2 else None, "b" if i % 3 else None, 0, 7, "x") for i, t in enumerate(texts)]
    return [*rows, (None, "no id here", None, "a", None, None, None)]


@pytest.fixture(scope="session")
def docs(spark, doc_rows):
    return spark.createDataFrame(doc_rows, DOCS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
