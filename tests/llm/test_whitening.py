"""Whitening against numpy's eigenvectors, on small made-up vectors with odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerlens.llm import whitening
from ledgerlens.llm.queries import whitened_vectors

SCHEMA = "vec_id long, embedding array<float>, n int, whitened string"


def table(spark, vectors):
    return spark.createDataFrame([(k, v, 1, "extra") for k, v in enumerate(vectors)], SCHEMA)


def test_whitened_values_match_a_full_decomposition(spark):
    random = np.random.default_rng(3)
    vectors = (random.standard_normal((300, 12)) @ random.standard_normal((12, 12)) * 0.2).astype(np.float32).tolist()
    odd = [None, [], [None] + [0.0] * 11, [float("nan")] * 12, [float("inf")] + [0.0] * 11]
    found = whitened_vectors(table(spark, [*vectors, vectors[0], *odd]).repartition(5), "embedding", "vec_id").collect()

    x = np.floor(1024 * np.array([*vectors, vectors[0]])).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - sums / n) @ axes[:, ::-1] / np.sqrt(values[::-1])
    assert len(found) == n * 8
    signs = {r.component: np.sign(r.whitened * want[0, r.component - 1]) for r in found if r.vec_id == 0}
    for r in found:
        assert r.n == n and r.deviation == ((n * x[r.vec_id] - sums) ** 2).sum()
        assert r.whitened == pytest.approx(signs[r.component] * want[r.vec_id, r.component - 1], abs=1e-8)
        assert r.explained == pytest.approx(values[::-1][r.component - 1] / values.sum())
        assert r.identity_error < 1e-9


@pytest.mark.parametrize("vectors", [[], [None], [[0.5, 0.25]], [[0.5, 0.25]] * 4])
def test_rows_without_spread_have_no_components(spark, vectors):
    assert whitened_vectors(table(spark, vectors), "embedding", "vec_id").count() == 0


def test_directions_without_spread_are_left_out(spark):
    rows = whitened_vectors(table(spark, [[k / 8, 1.0, -k / 8] for k in range(9)]), "embedding", "vec_id").collect()
    assert {r.component for r in rows} == {1} and len(rows) == 9


@pytest.mark.parametrize("values", [[5, 5, 5, 4, 4, 3.9999999, 1, 1, 1, 1], [1] * 10, [1, 0, 0, 0], [2], [3, 1], range(40, 0, -1)])
def test_eigenvectors_stay_at_right_angles_in_clusters(values):
    turned, _ = np.linalg.qr(np.random.default_rng(5).standard_normal((len(values), len(values))))
    matrix = turned @ np.diag(np.array(values, float)) @ turned.T
    diagonal, side, reflectors = whitening.tridiagonal((matrix + matrix.T) / 2)
    count = min(8, len(values))
    found = whitening.leading_eigenvalues(diagonal, side, count)
    vectors = whitening.eigenvectors(diagonal, side, found, reflectors)
    np.testing.assert_allclose(found, values[:count], atol=1e-12)
    np.testing.assert_allclose(matrix @ vectors, vectors * found, atol=1e-10)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(count), atol=1e-12)
