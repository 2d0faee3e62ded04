"""Clusters against a plain k-means with Python integers; bounds that save distances; odd rows."""

import hashlib

import numpy as np
import pytest

from custodia.llm import clustering


def plain(rows, k, rounds, steps=1024):
    """(cluster, squared distance) of every row and the final centroids, computed one by one."""
    x = [[int(np.floor(steps * c)) for c in v] for _, v in rows]
    order = sorted(range(len(rows)), key=lambda i: (hashlib.sha256(f"3:{rows[i][0]}".encode()).hexdigest(), rows[i][1]))
    centroids = [x[i] for i in order[:k]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))
    for _ in range(rounds):
        found = [nearest(v)[1] for v in x]
        for j in range(len(centroids)):
            members = [v for v, f in zip(x, found) if f == j]
            if members:
                centroids[j] = [sum(column) // len(members) for column in zip(*members)]
    return [nearest(v)[::-1] for v in x], centroids


@pytest.mark.parametrize("scale", [1, 15_000])
def test_same_as_plain(spark, scale):
    rng = np.random.default_rng(2)
    x = (rng.normal(size=(6, 5))[rng.integers(0, 6, 900)] + 0.15 * rng.normal(size=(900, 5))) * scale
    rows = [(i % 890, v.tolist()) for i, v in enumerate(x)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)
    found, centroids, scans = clustering.cluster_vectors(frame, 6, 8, 5)
    expected, final = plain(rows, 6, 8)
    assert centroids.tolist() == final
    assert sorted(tuple(r) for r in found.collect()) == sorted((i, *e) for (i, _), e in zip(rows, expected))
    assert scans[0] == 900 and min(scans) < 300


def test_bounds_use_the_whole_displacement():
    # A centroid that went away and came back has not moved, whatever its moves add up to.
    distances, cluster = np.array([[1.0, 3.0]]), np.array([0])
    assert clustering.certain(distances, np.array([[0.0, 0.0]]), cluster).all()
    assert clustering.certain(distances, np.array([[0.9, 1.0]]), cluster).all()
    assert not clustering.certain(distances, np.array([[1.0, 1.0]]), cluster).any()


def test_ties_odd_rows_and_empty_clusters(spark):
    nan, inf = float("nan"), float("inf")
    odd = [(1, None), (2, []), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, [None, 1.0]), (6, [1.0]), (7, [1e30, 1.0])]
    same = [(i, [1.0, 0.5]) for i in range(10, 20)] + [(10, [1.0, 0.5])]
    frame = spark.createDataFrame([(i, v, "x") for i, v in odd + same], "vec_id long, embedding array<double>, cluster string")
    found, centroids, _ = clustering.cluster_vectors(frame, 3, 2, 2)
    assert centroids.tolist() == [[1024, 512]] * 3
    assert sorted(tuple(r) for r in found.collect()) == sorted((i, 0, 0) for i, _ in same)
    few = clustering.cluster_vectors(frame.where("vec_id in (4, 11)").unionByName(frame.where("vec_id is null")), 3, 2, 2)
    assert [tuple(r) for r in few[0].collect()] == [(11, 0, 0)]
    no_id = spark.createDataFrame([(None, [1.0, 2.0]), (None, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in clustering.cluster_vectors(no_id, 3, 2, 2)[0].collect()] == [(None, 0, 0)] * 2
    assert clustering.cluster_vectors(frame.limit(0), 3, 2, 2)[0].count() == 0
