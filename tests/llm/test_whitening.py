"""Whitened vectors against numpy's eigenvectors."""

from __future__ import annotations

import numpy as np
import pytest

from starmart.llm.whitening import orthogonal_columns, pivoted_cholesky, whiten

SCHEMA = "key long, vector array<float>, x string, found string"


def test_factor_and_rotation_give_the_eigenvectors():
    random = np.random.default_rng(1)
    for size, rank in ((1, 1), (6, 6), (12, 5)):
        spread = random.normal(size=(size, rank)) * np.linspace(1, 30, rank)
        matrix = spread @ spread.T
        factor = pivoted_cholesky(matrix)
        assert factor.shape == (size, rank) and np.allclose(factor @ factor.T, matrix)
        columns = orthogonal_columns(factor)
        squares = (columns**2).sum(axis=0)
        assert np.allclose(squares, np.linalg.eigvalsh(matrix)[::-1][:rank])
        assert np.allclose(matrix @ columns, columns * squares)
    assert pivoted_cholesky(np.zeros((3, 3))).shape == (3, 0)


def test_vectors_are_whitened(spark):
    random = np.random.default_rng(2)
    vectors = (random.normal(size=(60, 5)) @ random.normal(size=(5, 5))).astype(np.float32)
    rows = [(i, v.tolist(), "a", "b") for i, v in enumerate(vectors)]
    rows += [(0, vectors[0].tolist(), "a", "b")] * 200 + [(None, vectors[1].tolist(), None, None)]
    odd = [(90, None), (91, []), (92, [1.0, None, 1.0, 1.0, 1.0]), (93, [float("nan")] * 5), (94, [float("inf")] * 5), (95, [1.0])]
    got = whiten(spark.createDataFrame(rows + [(k, v, "a", "b") for k, v in odd], SCHEMA).repartition(4), "vector", components=3).collect()
    steps = np.floor(256 * vectors.astype(float)).astype(int)
    n, sums = len(steps), steps.sum(axis=0)
    values, components = np.linalg.eigh(np.cov(steps.T, bias=True))
    expected = (steps - sums / n) @ components[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    assert len(got) == 3 * len(rows) and {r["n"] for r in got} == {n}
    signs = {}
    for r in got:
        i, k = 1 if r["row"]["key"] is None else r["row"]["key"], r["component"] - 1
        sign = signs.setdefault(k, np.sign(r["whitened"] * expected[i, k]))
        assert r["whitened"] == pytest.approx(sign * expected[i, k], abs=1e-9)
        assert int(r["deviation"]) == ((n * steps[i] - sums) ** 2).sum()
        assert r["explained"] == pytest.approx(values[::-1][k] / values.sum()) and r["identity_error"] < 1e-9


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 3])
def test_vectors_that_do_not_vary_have_no_components(spark, vectors):
    assert whiten(spark.createDataFrame([(1, v, "", "") for v in vectors], SCHEMA), "vector").collect() == []


def test_very_large_entries_do_not_fail(spark):
    rows = [(i, [v, 1.0], "", "") for i, v in enumerate([3e38, -3e38, 0.0])]
    got = whiten(spark.createDataFrame(rows, SCHEMA), "vector").collect()
    assert {r["row"]["key"]: r["deviation"] for r in got}[0] is None
