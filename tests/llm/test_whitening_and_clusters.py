"""Whitening against numpy's eigenvectors, and clusters against a plain loop."""

from __future__ import annotations

import hashlib
import math
import os

import numpy as np
import pytest

from salesmart.llm import clustering, jobs, whitening

VECTORS = "vec_id long, embedding array<float>, label int, x string"


def made_up(n: int, d: int, seed: int = 1) -> list[list[float]]:
    return (np.random.default_rng(seed).standard_normal((n, d)) * np.linspace(0.1, 2, d)).astype(np.float32).tolist()


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 0, "kept out") for i, v in enumerate(vectors)], VECTORS)


@pytest.mark.parametrize("n,d,components", [(300, 20, 5), (60, 40, 16), (6, 20, 16)])
def test_whitening_equals_eigenvectors(spark, n, d, components):
    own = made_up(n, d)
    odd = [own[0], None, [], [1.0] * (d - 1), [None] + own[0][1:], [math.nan] + own[0][1:], [math.inf] + own[0][1:]]
    rows = whitening.whiten(table(spark, own + odd), components).collect()
    x = np.floor(np.array(own) * 64).astype(np.int64) + 1_000_000
    centred = x - x.sum(0) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    count = min(components, n - 1)
    assert len(rows) == (n + 1) * count and {r.vec_id for r in rows} == {*range(n + 1)}
    assert all(r.n == n and r.identity_error < 1e-9 for r in rows)
    by = {(r.vec_id, r.component): r for r in rows}
    for c in range(count):
        expected = centred @ vectors[:, c] / values[c] ** 0.5
        got = np.array([by[i, c + 1].whitened for i in range(n)])
        assert np.allclose(got, expected, atol=1e-7) or np.allclose(got, -expected, atol=1e-7)
        assert math.isclose(by[0, c + 1].explained, values[c] / values.sum(), rel_tol=1e-9)
        assert math.isclose(by[n, c + 1].whitened, by[0, c + 1].whitened, rel_tol=1e-9)  # the repeated vector
    assert [by[i, 1].deviation for i in range(n)] == ((n * x - x.sum(0)) ** 2).sum(1).tolist()


def test_repeated_variances_are_all_found(spark):
    corners = [[float(s * (i == j)) for j in range(12)] for i in range(12) for s in (1, -1)]
    rows = whitening.whiten(table(spark, corners), 12).collect()
    assert {r.component for r in rows} == {*range(1, 13)}
    assert all(math.isclose(r.explained, 1 / 12, rel_tol=1e-9) and r.identity_error < 1e-9 for r in rows)


@pytest.mark.parametrize("vectors", [[], [None, []], [[1.0, 2.0]] * 3])
def test_nothing_to_whiten(spark, vectors):
    found = whitening.whiten(table(spark, vectors))
    assert found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert found.count() == 0


def clusters(vectors: dict[int, list[float]], rounds: int = 10):
    x = {i: [math.floor(1024 * c) for c in np.float32(v).astype(float)] for i, v in vectors.items()}
    centroids = [x[i] for i in sorted(x, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:8]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for v in x.values():
            members.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(col) // len(members[k]) for col in zip(*members[k])] if k in members else c for k, c in enumerate(centroids)]
    return {i: nearest(v) for i, v in x.items()}, centroids


def test_clusters_equal_a_plain_loop(spark, tmp_path):
    own = dict(enumerate(made_up(80, 64, 3)))
    own |= {i: own[5] for i in range(80, 120)}  # many equal vectors
    odd = [None, [], [1.0] * 63, [None] * 64, [math.nan] * 64]
    table(spark, [*own.values(), *odd]).write.parquet(str(tmp_path / "embeddings.parquet"))
    rows = jobs.vector_clusters(spark, str(tmp_path)).collect()
    found, centroids = clusters(own)
    assert {r.vec_id: (r.distance, r.cluster) for r in rows} == found and len(rows) == len(own)
    for r in rows:
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()
        assert r.cluster_inertia == sum(d for d, k in found.values() if k == r.cluster)
        assert r.inertia == sum(d for d, _ in found.values())


def test_few_or_no_vectors_to_cluster(spark, tmp_path):
    few = clustering.cluster_vectors(table(spark, [[1.0, 2.0], [1.0, 2.0], [5.0, 5.0]]), dimensions=2)
    assert len(few.centroids) == 3 and sorted(r.distance for r in few.rows.collect()) == [0, 0, 0]
    table(spark, []).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert jobs.vector_clusters(spark, os.fspath(tmp_path)).count() == 0
