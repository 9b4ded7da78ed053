"""Whitening against a dense eigendecomposition and exact whole-number sums."""

from __future__ import annotations

import numpy as np
import pytest

from vigil.llm.whitening import bidiagonalise, fit_whitening, grid_vectors, whiten

SCHEMA = "vec_id long, embedding array<float>, x string, component string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "a", "b") for i, v in enumerate(vectors)], SCHEMA)


@pytest.mark.parametrize("decay", [1.0, 0.6])
def test_values_equal_a_dense_decomposition(spark, decay):
    vectors = (np.random.default_rng(1).normal(size=(700, 24)) * decay ** np.arange(24) + 3).astype(np.float32)
    vectors[500:600] = vectors[0]  # copies count once in the fit
    x = np.floor(64 * vectors.astype(float)).astype(int) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    grid = grid_vectors(table(spark, vectors.tolist()).repartition(5))
    rows = whiten(grid, fit_whitening(grid)).orderBy("vec_id", "component").collect()
    assert len(rows) == 700 * 16 and {r.n for r in rows} == {n} and rows[0].identity_error < 1e-9
    assert [int(r.deviation) for r in rows[::16]] == [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for row in x]
    e, v = np.linalg.eigh(np.cov(distinct.T, bias=True))
    e, v = e[::-1][:16], v[:, ::-1][:, :16]
    assert np.allclose([r.explained for r in rows[:16]], e / np.trace(np.cov(distinct.T, bias=True)), rtol=1e-9)
    found = np.array([r.whitened for r in rows]).reshape(700, 16)
    plain = (x - sums / n) @ v / np.sqrt(e)
    assert np.allclose(found * np.sign((found * plain).sum(0)), plain, atol=1e-7)


def test_equal_variances_are_all_found():
    x = np.repeat(np.concatenate([np.eye(12), -np.eye(12)]) * np.r_[[5.0] * 4, [3.0] * 4, [0.0] * 4], 3, 0)
    values, vectors = bidiagonalise(lambda p: (x.T @ (x @ p), ((x @ p) ** 2).sum()), 12, 10, (x**2).sum())
    assert np.allclose(values**2, [150] * 4 + [54] * 4 + [0] * 2) and np.allclose(vectors @ vectors.T, np.eye(10))


def test_steps_stop_early_when_little_variance_is_left():
    x, passes = np.random.default_rng(2).normal(size=(500, 200)) * 0.3 ** np.arange(200), []
    values, _ = bidiagonalise(lambda p: (passes.append(0), x.T @ (x @ p), ((x @ p) ** 2).sum())[1:], 200, 4, (x**2).sum())
    assert np.allclose(values, np.linalg.svd(x)[1][:4]) and len(passes) < 60


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [[1.0, 2.0], None, [], [nan, 1.0], [inf, 1.0], [None, 1.0], [1.0], [1e30, 0.0], [3.0, 2.0], [1.0, 2.0]]
    grid = grid_vectors(table(spark, vectors))
    rows = whiten(grid, fit_whitening(grid)).orderBy("vec_id").collect()
    assert [(r.vec_id, r.component, r.n, int(r.deviation), round(abs(r.whitened), 9), round(r.explained, 9)) for r in rows] == [(i, 1, 2, 128**2, 1, 1) for i in (0, 8, 9)]
    same = grid.where("vec_id = 0")
    assert whiten(same, fit_whitening(same)).count() == 0  # one vector has no variance
    assert fit_whitening(grid.limit(0)) is None
