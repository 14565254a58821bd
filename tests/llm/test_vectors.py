"""Clustering and whitening of vectors against plain numpy versions."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from woeflow.llm import simplex_clusters, whitening

SCHEMA = "vec_id long, vector array<long>, cluster string, whitened string"


def frame(spark, x, ids=None):
    # ``cluster`` and ``whitened`` clash with result names on purpose.
    ids = range(len(x)) if ids is None else ids
    return spark.createDataFrame([(int(i), v.tolist(), "old", "old") for i, v in zip(ids, x, strict=True)], SCHEMA).repartition(3)


def plain_clusters(ids, x, k, rounds, seed):
    order = sorted(range(len(x)), key=lambda i: (hashlib.sha256(f"{seed}:{ids[i]}".encode()).hexdigest(), x[i].tolist()))
    centres = x[order[:k]].copy()
    for last in range(rounds + 1):
        distance = ((x[:, None] - centres[None]) ** 2).sum(axis=2)
        best = distance.argmin(axis=1)
        for c in np.unique(best) if last < rounds else ():
            centres[c] = x[best == c].sum(axis=0) // (best == c).sum()
    return centres, best, distance.min(axis=1)


@pytest.mark.parametrize(("n", "dims", "k"), [(700, 16, 8), (40, 3, 8), (5, 4, 8), (60, 1, 4)])
def test_clusters_equal_plain_rounds(spark, n, dims, k):
    rng = np.random.default_rng(n)
    x = rng.integers(-3, 3, (n, dims)) * 300 + rng.integers(-40, 40, (n, dims))
    x[: n // 3] = x[0]
    ids = np.append(np.arange(n - 1), 0)
    centres, best, distance = plain_clusters(ids, x, k, 10, 3)
    got = simplex_clusters.cluster_vectors(frame(spark, x, ids), k, 10, 3)
    assert (got.centroids == centres).all()
    rows = sorted((r["vec_id"], r["cluster"], r["distance"], r["whitened"]) for r in got.rows.collect())
    assert rows == sorted((i, c, d, "old") for i, c, d in zip(ids.tolist(), best.tolist(), distance.tolist(), strict=True))
    assert got.inertia == {c: distance[best == c].sum() for c in np.unique(best)}
    assert got.measured <= n * k


def test_most_centroids_need_no_exact_distance(spark):
    rng = np.random.default_rng(1)
    x = rng.integers(-400, 400, (8, 32))[rng.integers(0, 8, 2000)] + rng.integers(-30, 30, (2000, 32))
    assert simplex_clusters.cluster_vectors(frame(spark, x), 8, 10, 3).measured < 8 * len(x) / 3


def test_odd_tables_of_vectors(spark):
    empty = frame(spark, np.ones((1, 2), int)).limit(0)
    assert simplex_clusters.cluster_vectors(empty) is None
    mixed = spark.createDataFrame([(1, [1, 2]), (2, [1, 2, 3])], "vec_id long, vector array<long>").coalesce(1)
    with pytest.raises(Exception, match="same length"):
        simplex_clusters.cluster_vectors(mixed)
    for rows in (empty, frame(spark, np.full((4, 3), 7))):
        model = whitening.fit(rows)
        assert not len(model.variances) and whitening.whiten(rows, model).count() == rows.count()
    odd = spark.createDataFrame([(1, [1, 5]), (2, [4, 2]), (3, None), (4, [1]), (5, []), (6, [9, 9])],
                                "vec_id long, vector array<long>")
    found = {r["vec_id"]: r["whitened"] for r in whitening.whiten(odd, whitening.fit(odd)).collect()}
    assert {i for i, v in found.items() if v is None} == {3, 4, 5} and len(found[1]) == 2


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(5)
    x = np.rint(rng.normal(size=(900, 20)) @ rng.normal(size=(20, 20)) * 200).astype(int) + 100_000
    rows = frame(spark, x)
    model = whitening.fit(rows, wanted=8)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert model.total == x.sum(axis=0).tolist() and model.n == 900
    assert model.variances == pytest.approx(values[::-1][:8]) and model.explained == pytest.approx(values[::-1][:8] / values.sum())
    got = whitening.whiten(rows, model)
    w = {r["vec_id"]: r["whitened"] for r in got.collect()}
    want = (x - x.mean(axis=0)) @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    assert np.abs(np.array([w[i] for i in range(900)])) == pytest.approx(np.abs(want), abs=1e-8)
    assert whitening.covariance(got, "whitened", np.zeros(8)) == pytest.approx(np.eye(8), abs=1e-9)


@pytest.mark.parametrize("values", [np.ones(6), np.repeat([1.0, 5.0], 9), np.geomspace(1e-4, 1e8, 50), np.array([3.0]), np.array([0.0, 0.0, 2.0])])
def test_components_equal_eigenvectors(values):
    basis = np.linalg.qr(np.random.default_rng(2).normal(size=(len(values), len(values))))[0]
    a = (basis * values) @ basis.T
    found, vectors = whitening.components((a + a.T) / 2, 8)
    assert found == pytest.approx(np.sort(values)[::-1][:8], abs=1e-12 * values.max())
    assert a @ vectors == pytest.approx(vectors * found, abs=1e-12 * values.max())
    assert vectors.T @ vectors == pytest.approx(np.eye(len(found)), abs=1e-12)
