"""Whitened components against numpy's own eigenvectors."""

from __future__ import annotations

import numpy as np
import pytest

from storeline.llm import whitening

ROWS = "vec_id long, embedding array<double>, whitened string"


def made(n: int, size: int) -> np.ndarray:
    draw = np.random.default_rng(n)
    return np.floor(draw.normal(size=(n, size)) @ np.diag(draw.uniform(20, 300, size))) + 100_000


def test_components_equal_those_of_a_full_decomposition(spark):
    rows = made(300, 12)
    given = [(k, v.tolist(), "x") for k, v in enumerate(rows)] + [(0, rows[0].tolist(), "again")]
    odd = [(900, None, ""), (901, [None] + [1.0] * 11, ""), (902, [float("inf")] + [1.0] * 11, ""), (903, [], "")]
    vectors = spark.createDataFrame([*given, *odd], ROWS)
    model = whitening.fit(vectors, 5)
    white = whitening.whiten(vectors, model)
    got = {r.vec_id: r.whitened for r in white.collect()}
    rows = np.vstack([rows, rows[:1]])
    centred = rows - rows.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(rows))
    want = centred @ axes[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    assert model.n == 301 and model.sums.tolist() == rows.sum(axis=0).tolist() and set(got) == set(range(300))
    assert np.allclose(model.variances, values[::-1][:5], rtol=1e-12) and np.isclose(model.total, values.sum())
    assert np.allclose(np.abs([got[k] for k in range(300)]), np.abs(want[:300]), atol=1e-10)
    assert whitening.identity_error(white) < 1e-10


@pytest.mark.parametrize("rows, components", [
    ([], 0), ([None], 0), ([[3.0, 4.0]] * 4, 0), ([[1.0, 0.0], [0.0, 1.0]], 1), ([[2.0], [5.0], [9.0]], 1)])
def test_few_or_equal_vectors_have_fewer_components(spark, rows, components):
    vectors = spark.createDataFrame([(k, v, "") for k, v in enumerate(rows)], ROWS)
    white = whitening.whiten(vectors, whitening.fit(vectors)).collect()
    assert [len(r.whitened) for r in white] == [components] * sum(v is not None for v in rows)


def test_equal_eigenvalues_and_counts_of_inertia():
    turn = np.linalg.qr(np.random.default_rng(5).normal(size=(9, 9)))[0]
    values = np.array([7.0, 4, 4, 4, 2, 1, 0.5, 0, 0])
    matrix = turn @ np.diag(values) @ turn.T
    for shift in (-1, 0.2, 0.7, 3, 4.5, 8):
        assert whitening.eigenvalues_above(matrix, shift) == (values > shift).sum()
    assert whitening.eigenvalues_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0) == 1
    low, high, count = whitening.interval_of_largest(matrix, 2)
    found, vectors = whitening.eigenpairs(matrix, low, high, count)
    assert count == 4 and np.allclose(found, values[:4]) and np.allclose(matrix @ vectors, vectors * found)


@pytest.mark.parametrize("apart", [1e-2, 1e-4, 1e-9])
@pytest.mark.parametrize("strong", [0, 2])
def test_eigenvalues_of_many_vectors_differ_little(apart, strong):
    draw = np.random.default_rng(3)
    noise, turn = draw.normal(size=(64, 64)), np.linalg.qr(draw.normal(size=(64, strong or 1)))[0]
    matrix = np.eye(64) + apart * (noise + noise.T) + bool(strong) * turn @ turn.T
    low, high, count = whitening.interval_of_largest(matrix, 8)
    found, vectors = whitening.eigenpairs(matrix, low, high, count)
    assert count == 8 and np.allclose(found, np.linalg.eigvalsh(matrix)[::-1][:8], rtol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(8), atol=1e-13) and np.allclose(matrix @ vectors, vectors * found, atol=1e-13)
