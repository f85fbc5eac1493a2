"""Whitening against NumPy's eigenvectors of the same covariance, and the contour solver on hard spectra."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sylvan.llm import eigen
from sylvan.llm.whitening import common_length, identity_error, whiten


def _spectra():
    rng = np.random.default_rng(1)
    turn = np.linalg.qr(rng.standard_normal((40, 40)))[0]
    yield (turn * np.logspace(0, -7, 40)) @ turn.T
    yield (turn * np.repeat([3.0, 1.0, 1.0 + 1e-11, 0.2], 10)) @ turn.T  # clusters
    yield (turn[:, :6] * np.arange(1.0, 7.0)) @ turn[:, :6].T  # most eigenvalues are 0
    yield np.eye(40)
    yield np.ones((1, 1))


def test_contour_solver_finds_every_large_eigenvalue():
    for matrix in _spectra():
        least = 1e-14 * np.trace(matrix)
        values, vectors = eigen.largest(matrix, 24, least)
        exact = np.sort(np.linalg.eigvalsh(matrix))[::-1]
        exact = exact[exact > least][:24]
        assert len(values) == len(exact) and np.allclose(values, exact, rtol=0, atol=1e-13 * exact[0])
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
        assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11 * exact[0])


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(2)
    x = rng.standard_normal((300, 12)) * np.linspace(3, 0.2, 12) + 40.0
    x[:, 7] = 2.5  # no variance
    return x


def test_whitening_equals_numpy(spark, vectors):
    odd = [None, [], [1.0, float("nan")] * 6, [None] * 12, [float("inf")] * 12, [1.0, 2.0]]
    rows = [(i // 2, v.tolist(), "x") for i, v in enumerate(vectors)] + [(900 + i, v, "x") for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, deviation string").repartition(7)
    found, model = whiten(df, components=12)
    got = found.collect()
    whole = np.floor(64 * vectors).astype(int)
    n, total = len(whole), whole.sum(0)
    assert (model.n, model.sums) == (n, total.tolist()) and len(got) == n
    values, axes = np.linalg.eigh(np.cov(whole.T, bias=True))
    values, axes = values[::-1][:11], axes[:, ::-1][:, :11]
    want = (whole - total / n) @ axes / np.sqrt(values)
    want = want * np.sign((axes * model.axes).sum(0))
    off = ((n * whole - total) ** 2).sum(1)
    left = {}
    for i in range(n):
        left.setdefault((i // 2, int(off[i])), []).append(want[i])
    for row in got:
        near = left[row["vec_id"], int(row["deviation"])]
        assert row["whitened"][11] is None
        assert min(np.abs(np.array(row["whitened"][:11]) - w).max() for w in near) < 1e-9
    assert identity_error(common_length(df, "embedding"), "embedding", model) < 1e-9
    assert np.isclose(sum(model.explained), 1.0)


def test_large_sums_of_squares_stay_exact(spark):
    x = [[3.0e9, -1.0e9], [-2.0e9, 5.0e9], [1.0, 2.0]]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    got = {r["vec_id"]: int(r["deviation"]) for r in whiten(df)[0].collect()}
    whole = [[int(64 * c) for c in v] for v in x]
    sums = [sum(c) for c in zip(*whole)]
    assert got == {i: sum((3 * c - s) ** 2 for c, s in zip(v, sums)) for i, v in enumerate(whole)}


def test_tables_without_spread_or_rows(spark):
    one = spark.createDataFrame([(1, [1.0, 2.0])] * 3, "vec_id bigint, embedding array<double>")
    rows, model = whiten(one)
    assert [r["whitened"] for r in rows.collect()] == [[None, None]] * 3 and model.explained == [None, None]
    assert whiten(one.where(F.lit(False)))[0].count() == 0
