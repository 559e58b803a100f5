"""Whitening against a direct eigendecomposition, and on odd vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pedalflow.llm import whitening
from pedalflow.llm.whitening import Spectrum


def scatter(rows):
    centred = rows - rows.mean(0)
    return centred.T @ centred


@pytest.mark.parametrize("dims, n", [(1, 5), (3, 2), (6, 200), (30, 90)])
def test_updates_and_merges_follow_the_scatter_matrix(dims, n):
    pick = np.random.default_rng(dims)
    rows = np.floor(pick.normal(size=(n, dims)) @ pick.normal(size=(dims, dims)) * 50) + 100_000
    rows[:, -1] = rows[:, 0]  # a direction without variance
    rows[n // 2 :: 3] = rows[0]  # repeated rows
    one, other = Spectrum(dims), Spectrum(dims)
    for i, row in enumerate(rows):
        (one if i % 3 else other).add(row)
    one.merge(other)
    one.merge(Spectrum(dims))
    want = scatter(rows)
    assert one.n == n and np.allclose(one.mean, rows.mean(0))
    assert np.abs(one.vectors * one.values @ one.vectors.T - want).max() <= 1e-10 * max(want.max(), 1)
    assert np.allclose(one.vectors.T @ one.vectors, np.eye(len(one.values)), atol=1e-11)


def test_equal_eigenvalues_are_deflated():
    spectrum = Spectrum(3)
    spectrum.n, spectrum.values, spectrum.vectors = 2, np.full(3, 4.0), np.eye(3)
    v = np.array([1.0, 2.0, 2.0])
    spectrum.update(v)
    assert np.allclose(spectrum.values, [4, 4, 13])
    assert np.allclose(spectrum.vectors * spectrum.values @ spectrum.vectors.T, 4 * np.eye(3) + np.outer(v, v))


def test_whitened_vectors_have_unit_covariance(spark):
    pick = np.random.default_rng(7)
    vectors = np.floor(pick.normal(size=(300, 5)) * [400, 90, 30, 9, 0] + 100_000).astype(int)
    odd = [None, [], [1, 2], [1, None, 3, 4, 5]]
    rows = [(i, v, "x") for i, v in enumerate([*vectors.tolist(), *odd])]
    df = spark.createDataFrame(rows, "id long, x array<long>, Whitened string").repartition(20)
    fit = whitening.fit_whitening(df, "x", components=5)
    assert (fit.n, fit.sums) == (300, vectors.sum(0).tolist())
    got = {r.id: r.whitened for r in whitening.whiten(df, fit, "x").collect()}
    assert sorted(got) == list(range(300))
    own = np.array([got[i][:4] for i in range(300)])
    assert all(v[4] is None for v in got.values())  # the last component has no variance
    values, turn = np.linalg.eigh(scatter(vectors) / 300)
    want = (vectors - vectors.mean(0)) @ turn[:, :0:-1] / np.sqrt(values[:0:-1])
    assert np.allclose(np.abs(own), np.abs(want), atol=1e-9)
    assert np.allclose(own.T @ own / 300, np.eye(4), atol=1e-9) and fit.identity_error < 1e-9


def test_vectors_that_are_not_finite_go_and_an_empty_table_stays_empty(spark):
    df = spark.createDataFrame([(1, [1.0, float("nan")]), (2, [float("inf"), 1.0]), (3, [2.0, 1.0])], "id int, x array<double>")
    fit = whitening.fit_whitening(df, "x")
    assert [tuple(r) for r in whitening.whiten(df, fit, "x", keep=["id"]).collect()] == [(3, [None, None])]
    none = df.where(F.lit(False))
    assert whitening.fit_whitening(none, "x") is None
    assert whitening.whiten(none, None, "x").columns == ["id", "x", "whitened"] and whitening.whiten(none, None, "x").count() == 0
