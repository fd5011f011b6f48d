"""Whitening against numpy's own eigenvectors, on small vectors made up for the tests."""

import numpy as np
import pytest

from panelcast.llm.whitening import leading_eigenvectors, whiten


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1, 0.5], [3, 3, 3, 1, 1, 0], [1e9, 1, 1e-3, 0, 0, 0], [2], [7, 7]])
def test_leading_eigenvectors_are_those_of_the_matrix(values):
    q = np.linalg.qr(np.random.default_rng(3).normal(size=(len(values),) * 2))[0]
    a = q @ np.diag(np.array(values, float)) @ q.T
    got, vectors = leading_eigenvectors((a + a.T) / 2, min(4, len(values)))
    assert np.allclose(got, sorted(values, reverse=True)[:4], atol=1e-13 * max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(got)), atol=1e-12)
    assert np.allclose(a @ vectors, vectors * got, atol=1e-12 * max(values))


def test_zero_and_diagonal_matrices():
    assert np.allclose(leading_eigenvectors(np.zeros((4, 4)), 2)[0], 0)
    values, vectors = leading_eigenvectors(np.diag([1.0, 4, 2, 3]), 4)
    assert np.allclose(values, [4, 3, 2, 1]) and np.allclose(np.abs(vectors), np.eye(4)[:, [1, 3, 2, 0]])


def test_whitened_rows_match_a_plain_computation(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(200, 6)) * [3, 2, 1.5, 1, 0.5, 0.1]
    rows = [(i, [float(c) for c in v], 7) for i, v in enumerate(base)]
    rows += [(1000 + i, rows[0][1], 7) for i in range(50)]  # copies of one vector
    rows += [(2000, None, 7), (2001, [], 7), (2002, [None] + [0.0] * 5, 7), (2003, [float("nan")] * 6, 7), (2004, [float("inf")] * 6, 7),
             (2005, [1.0] * 5, 7), (None, rows[1][1], 7), (3, rows[2][1], 7)]
    got = whiten(spark.createDataFrame(rows, "id long, v array<double>, n int").repartition(5), "id", "v", 4).collect()
    x = np.floor(256 * base).astype(int)
    n, s = len(x), x.sum(0)
    centred = x - s / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == 4 * 252
    own = {i: x[i] for i in range(200)} | {1000 + i: x[0] for i in range(50)} | {None: x[1]}
    for r in got:
        e, v = values[-r.component], vectors[:, -r.component]
        choices = [own[r.id]] + ([x[2]] if r.id == 3 else [])
        assert r.n == n and r.identity_error < 1e-9 and np.isclose(r.explained, e / values.sum())
        assert any(r.deviation == int(((n * o - s) ** 2).sum()) and np.isclose(abs(r.whitened), abs((o - s / n) @ v / np.sqrt(e)), atol=1e-9) for o in choices)


def test_vectors_that_do_not_vary_have_no_components(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "id long, v array<double>")
    assert whiten(same, "id", "v").count() == 0
    assert whiten(same.limit(0), "id", "v").count() == 0
    line = spark.createDataFrame([(i, [float(i), 2.0 * i]) for i in range(5)], "id long, v array<double>")
    assert whiten(line, "id", "v").count() == 5
