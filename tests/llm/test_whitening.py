"""Whitened components against numpy's own eigenvectors and exact sums."""

from __future__ import annotations

import math

import numpy as np
import pytest

from railyard.llm.expressions import whole_numbers
from railyard.llm.whitening import count_above, leading_components, tridiagonal, whiten

SCHEMA = "vec_id long, embedding array<double>, n int, whitened string"


def rows_of(vectors: list, first: int = 0) -> list[tuple]:
    return [(first + i, v, 1, "x") for i, v in enumerate(vectors)]


def test_equals_plain_components(spark):
    random = np.random.default_rng(3)
    values = random.normal(size=(300, 12)) @ random.normal(size=(12, 12)) + 50
    # Made-up odd rows: a repeated id, a null id, and four vectors that don't count.
    rows = rows_of(values.tolist()) + [(1, values[5].tolist(), 1, "x"), (None, values[6].tolist(), 1, "x")]
    rows += rows_of([None, [1.0, None], [math.nan] * 12, [math.inf] * 12], 900)
    got = whiten(whole_numbers(spark.createDataFrame(rows, SCHEMA), 1024, 100_000)).toPandas()

    whole = np.floor(1024 * np.vstack([values, values[5:7]])).astype(int) + 100_000
    n, off = len(whole), len(whole) * whole - whole.sum(axis=0)
    variances, axes = np.linalg.eigh(np.cov(whole.T, bias=True))
    expected = off / n @ axes[:, ::-1][:, :8] / np.sqrt(variances[::-1][:8])
    assert len(got) == 8 * n and set(got.n) == {n} and got.identity_error.max() < 1e-9
    assert np.allclose(got.groupby("component").explained.first(), variances[::-1][:8] / variances.sum(), rtol=1e-9)
    one = got[got.vec_id.between(2, 299)].sort_values(["vec_id", "component"])
    mine = one.whitened.to_numpy().reshape(-1, 8)
    assert np.allclose(mine * np.sign(mine[0]), expected[2:300] * np.sign(expected[2]), atol=1e-8)
    assert [int(d) for d in one.deviation[::8]] == [sum(int(x) ** 2 for x in r) for r in off[2:300]]


def test_deviation_beyond_64_bits(spark):
    vectors = spark.createDataFrame([(i, [(-1) ** i * 2_000_000_000] * 3) for i in range(20)], "vec_id long, vector array<int>")
    assert {int(r.deviation) for r in whiten(vectors).collect()} == {3 * (20 * 2_000_000_000) ** 2}


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]], [[3.0, 3.0]] * 9, [[]]])
def test_without_variance_there_are_no_components(spark, vectors):
    assert whiten(whole_numbers(spark.createDataFrame(rows_of(vectors), SCHEMA), 1024)).count() == 0


def test_counts_tell_the_number_of_an_eigenvalue():
    random = np.random.default_rng(4)
    turned = np.linalg.qr(random.normal(size=(9, 9)))[0]
    values = np.array([9, 7, 7, 7, 3, 2, 1, 0, 0])
    matrix = turned @ np.diag(values) @ turned.T
    parts = tridiagonal(matrix)
    assert [count_above(*parts, s) for s in (9.5, 8, 6, 2.5, 0.5, -1)] == [0, 1, 4, 5, 7, 9]
    found, axes = leading_components(matrix, 8)
    assert np.allclose(found, values[:7]) and np.allclose(axes @ axes.T, np.identity(7)) and np.allclose(matrix @ axes.T, axes.T * found)
