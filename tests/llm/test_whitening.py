"""Whitening against a plain eigendecomposition, on made-up vectors."""

import math

import numpy as np
import pytest

from reelscope.llm.whitening import principal_components, whiten

SCHEMA = "vec_id long, embedding array<float>, n int, component string"


@pytest.mark.parametrize("eigenvalues", [
    np.arange(40, 0, -1.0), [5, 3, 3, 3, 1, 0, 0], [2, 1, 0], [1, 1, 1], [0, 0], [7], [1e9, 1, 1e-3], 1.0 + np.arange(30, 0, -1) * 1e-5,
])
def test_components(eigenvalues):
    want = np.sort(np.array(eigenvalues, float))[::-1]
    q, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(len(want), len(want))))
    matrix = q * np.array(eigenvalues, float) @ q.T
    values, axes = principal_components((matrix + matrix.T) / 2, len(want))
    assert np.abs(values - want).max() <= 1e-12 * max(want.max(), 1)
    assert np.abs(axes.T @ axes - np.eye(len(want))).max() < 1e-12
    assert np.linalg.norm(matrix @ axes - axes * values) <= 1e-12 * max(want.max(), 1) * len(want)
    top, first = principal_components(matrix, 1)
    assert abs(top[0] - want[0]) <= 1e-12 * max(want.max(), 1) and first.shape == (len(want), 1)


def test_equals_direct_whitening(spark):
    rng = np.random.default_rng(5)
    vectors = np.float32(rng.normal(size=(900, 12)) * np.linspace(0.05, 0.5, 12) + 3)
    vectors[300:600] = vectors[0]
    rows = [(k, v.tolist(), 1, "x") for k, v in enumerate(vectors)]
    got = whiten(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    x = np.floor(1024 * vectors.astype(float)).astype(np.int64) + 100000
    n, sums = len(x), x.sum(0)
    centred = x - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    white = centred @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    found = np.zeros((n, 8))
    for r in got:
        assert r.n == n and r.deviation == int(((n * x[r.vec_id] - sums) ** 2).sum()) and r.identity_error < 1e-9
        assert math.isclose(r.explained, values[::-1][r.component - 1] / values.sum(), rel_tol=1e-9)
        found[r.vec_id, r.component - 1] = r.whitened
    assert len(got) == 8 * n
    signs = np.sign((found * white).sum(0))
    assert np.abs(found - white * signs).max() < 1e-8


def test_odd_rows(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).collect() == []
    one = whiten(spark.createDataFrame([(1, [1.0, 2.0], 1, "x")], SCHEMA)).collect()
    assert [(r.component, r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in one] == [(1, 1, 0, None, None, 0), (2, 1, 0, None, None, 0)]
    rows = [(1, None, 1, "x"), (2, [], 1, "x"), (3, [1.0, None], 1, "x"), (4, [1.0, float("nan")], 1, "x"), (5, [float("inf"), 1.0], 1, "x"),
            (6, [1e30, 1.0], 1, "x"), (7, [1.0, 2.0, 3.0], 1, "x"), (None, [0.0, 0.0], None, None), (9, [2.0, 0.0], 1, "x"), (9, [2.0, 0.0], 1, "x")]
    got = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.vec_id or 0, r.component) for r in got) == [(0, 1), (0, 2), (9, 1), (9, 1), (9, 2), (9, 2)]
    assert {round(abs(r.whitened), 6) for r in got if r.component == 1} == {round(2 ** 0.5, 6), round(0.5 ** 0.5, 6)}
    assert {(r.whitened, r.explained) for r in got if r.component == 2} == {(None, 0.0)}
    far = whiten(spark.createDataFrame([(1, [1e9], 1, "x"), (2, [-1e9], 1, "x")], SCHEMA)).collect()
    assert [r.deviation for r in far] == [None, None] and [round(abs(r.whitened), 9) for r in far] == [1, 1]
