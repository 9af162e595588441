from __future__ import annotations

import numpy as np
import pytest

from shelfnet.llm.integer_spectrum import joined_remainders, polynomial_modulo, primes_below, principal_components
from shelfnet.llm.whitening import whitened_vectors

SCHEMA = "vec_id long, embedding array<float>, n long, component string"


def polynomial(matrix):
    return joined_remainders([(p, polynomial_modulo(matrix, p)) for p, _ in zip(primes_below(), range(12))])


def test_polynomial_of_known_matrices():
    assert polynomial([[2, 1], [1, 2]]) == [3, -4, 1]
    assert polynomial([[5]]) == [-5, 1]
    assert polynomial([[0, 0, 1], [0, 3, 0], [1, 0, 0]]) == [3, -1, -3, 1]


@pytest.mark.parametrize("repeats", [1, 3])
def test_components_of_repeated_eigenvalues(repeats):
    turn = np.array([[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1]])
    values = [9, *[5] * repeats, 2, 0][:4]
    matrix = (turn @ np.diag(values) @ turn.T).tolist()
    found, vectors = principal_components(matrix, polynomial(matrix), 4)
    assert [float(v) for v in found] == [4 * v for v in values if v]
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-15)
    assert np.allclose(np.array(matrix) @ vectors, vectors * [float(v) for v in found], atol=1e-12)


def test_whitening_equals_double_precision(spark):
    rng = np.random.default_rng(5)
    spread = rng.normal(size=(400, 6)) * [3, 2, 1.5, 1, 0.7, 0.5] @ np.linalg.qr(rng.normal(size=(6, 6)))[0] + 1000
    data = spread.astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(1000 + i, data[7].tolist()) for i in range(300)]
    odd = [(2000, None), (2001, [None] + [1.0] * 5), (2002, [float("nan")] * 6), (2003, [float("-inf")] * 6), (2004, []), (2005, [1.0] * 3)]
    vectors = spark.createDataFrame([(*r, 1, "x") for r in rows + odd + [(None, rows[3][1]), rows[9]]], SCHEMA).repartition(5)
    got = whitened_vectors(vectors, components=4).toPandas()

    whole = np.floor(64 * data.astype(float)).astype(int)
    fit = np.unique(whole, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    variance, directions = np.linalg.eigh(np.cov((fit - fit.mean(axis=0)).T, bias=True))
    variance, directions = variance[::-1], directions[:, ::-1]
    assert len(got) == 4 * (len(rows) + 2) and (got.n == n).all() and got.identity_error.max() < 1e-12
    for component in range(4):
        own = got[(got.component == component + 1) & got.vec_id.notna()].drop_duplicates("vec_id").set_index("vec_id")
        want = (whole - sums / n) @ directions[:, component] / np.sqrt(variance[component])
        found = own.whitened.loc[range(400)].to_numpy()
        assert np.allclose(found * np.sign(found @ want), want, atol=1e-9)
        assert own.explained.iloc[0] == pytest.approx(variance[component] / variance.sum())
        assert own.deviation.loc[range(400)].tolist() == [sum((n * int(x) - int(s)) ** 2 for x, s in zip(v, sums)) for v in whole]
        assert np.ptp(own.whitened.loc[range(1000, 1300)]) < 1e-12


def test_whitening_of_wide_values_and_of_little(spark):
    far = spark.createDataFrame([(i, [x, 1.0]) for i, x in enumerate([2.0**50, -(2.0**50), 0.0, 1e30])], "vec_id long, embedding array<double>")
    got = whitened_vectors(far).collect()
    assert sorted(round(r.whitened, 12) for r in got) == [round(x, 12) for x in (-(1.5**0.5), 0, 1.5**0.5)]
    assert max(r.deviation for r in got) == 9 * 2**112
    same = spark.createDataFrame([(1, [1.0, 2.0])] * 3, "vec_id long, embedding array<double>")
    assert whitened_vectors(same).count() == whitened_vectors(same.limit(0)).count() == 0
