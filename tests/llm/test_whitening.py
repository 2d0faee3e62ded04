"""Eigenvalues against numpy's own; whitening against a plain computation with Python integers; odd rows."""

import numpy as np
import pytest

from custodia.llm import spectrum, whitening


@pytest.mark.parametrize("size", [1, 2, 7, 40])
def test_leading_eigenvalues(size):
    x = np.random.default_rng(size).normal(size=(3 * size, size)) * np.arange(1, size + 1)
    matrix = x.T @ x
    values, vectors = spectrum.leading(matrix, 10)
    expected = np.linalg.eigvalsh(matrix)[::-1][:10]
    assert np.allclose(values, expected, rtol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-10)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-11 * values[0])


def test_counts_with_zero_diagonal():
    matrix = np.array([[0.0, 2, 0], [2, 0, 0], [0, 0, -1]])
    assert [spectrum.count_above(matrix, s) for s in (-3, -1.5, 0, 1.9, 2.1)] == [3, 2, 1, 1, 0]


def test_equal_close_and_missing_eigenvalues():
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(9, 9)))[0]
    wanted = np.array([5, 5, 5, 3, 3 - 1e-9, 1, 0, 0, 0])
    matrix = (turn * wanted) @ turn.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = spectrum.leading(matrix, 9)
    assert np.allclose(values, wanted[:6], atol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(6), atol=1e-6)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-12)
    assert len(spectrum.leading(matrix, 2)[0]) == 2
    assert len(spectrum.leading(np.zeros((3, 3)), 2)[0]) == 0


def test_whitened_vectors(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 3
    nan = float("nan")
    odd = [(1000, None), (1001, []), (1002, [nan] * 6), (1003, [None] + [1.0] * 5), (1004, [1e30] * 6), (1005, [1.0, 2.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(None, x[0].tolist()), (0, x[0].tolist())] + odd
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, vector string")
    found, model = whitening.whiten(frame.repartition(7), 4, offset=1_000_000)
    error = whitening.identity_error(found, model)
    found = found.collect()

    used = [(i, [int(np.floor(64 * c)) + 1_000_000 for c in v]) for i, v in rows[:302]]
    n, sums = len(used), [sum(v[j] for _, v in used) for j in range(6)]
    centred = np.array([[c - s / n for c, s in zip(v, sums)] for _, v in used])
    covariance = centred.T @ centred / n
    values, vectors = np.linalg.eigh(covariance)
    assert (model.n, model.sums) == (n, sums) and error < 1e-9
    assert np.allclose(model.variances, values[::-1][:4]) and np.isclose(model.total_variance, covariance.trace())
    expected = centred @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    expected *= np.sign((vectors[:, ::-1][:, :4] * model.components.T).sum(axis=0))
    exact = [sum((n * c - s) ** 2 for c, s in zip(v, sums)) for _, v in used]
    order = lambda r: (r[0] is None, r[0] or 0)
    got = sorted(((r.id, int(r.deviation), r.whitened) for r in found), key=order)
    want = sorted(zip([i for i, _ in used], exact, expected), key=order)
    assert [g[:2] for g in got] == [w[:2] for w in want]
    assert np.allclose([g[2] for g in got], [w[2] for w in want], atol=1e-9)


def test_large_entries_stay_exact(spark):
    rows = [(1, [3e7, 0.0]), (2, [-3e7, 1.0]), (3, [2.9e7, -1.0])]
    found, model = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 2)
    x = {i: [int(np.floor(64 * c)) for c in v] for i, v in rows}
    assert {r.id: int(r.deviation) for r in found.collect()} == {
        i: sum((3 * c - s) ** 2 for c, s in zip(v, model.sums)) for i, v in x.items()
    }


def test_equal_vectors_and_empty_table(spark):
    frame = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(5)], "vec_id long, embedding array<float>")
    for rows, count in ((frame, 5), (frame.limit(0), 0)):
        found, model = whitening.whiten(rows)
        assert whitening.identity_error(found, model) == 0
        assert [list(r.whitened) for r in found.collect()] == [[]] * count
