"""Clusters against plain Lloyd rounds over one matrix."""

from __future__ import annotations

import numpy as np

from txlens.llm import sharded_lloyd

VECTORS = "id long, vector array<long>, cluster string"


def lloyd(x, centroids, rounds):
    centroids = centroids.copy()
    for turn in range(rounds + 1):
        distances = ((x[:, None, :] - centroids[None]) ** 2).sum(axis=2)
        cluster = distances.argmin(axis=1)
        if turn < rounds:
            for k in range(len(centroids)):
                if (cluster == k).any():
                    centroids[k] = x[cluster == k].sum(axis=0) // (cluster == k).sum()
    return cluster, distances.min(axis=1), centroids


def test_equals_plain_rounds(spark):
    rng = np.random.default_rng(1)
    x = rng.integers(-9, 9, size=(700, 21))
    x[100:400] = x[100]
    x[3, 4] = 1 << 24
    # Equal centroids tie, and the last ones attract nobody at first.
    start = np.concatenate([x[:4], x[:1], np.full((2, 21), 1 << 20)])
    df = spark.createDataFrame([(i * 7 - 50, row, None) for i, row in enumerate(x.tolist())], VECTORS).repartition(5)
    for rounds, width in ((0, 4), (4, 8), (4, 50)):
        found, centroids = sharded_lloyd.cluster_vectors(df, start, rounds, width)
        cluster, distance, expected = lloyd(x, start, rounds)
        assert (centroids == expected).all()
        assert sorted(map(tuple, found.collect())) == [(i * 7 - 50, c, d) for i, (c, d) in enumerate(zip(cluster.tolist(), distance.tolist(), strict=True))]


def test_no_vectors_and_fewer_than_clusters(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert sharded_lloyd.cluster_vectors(empty, np.zeros((2, 3)))[0].count() == 0
    assert sharded_lloyd.cluster_vectors(empty, sharded_lloyd.first_by_digest(empty, 8, ""))[0].count() == 0
    two = spark.createDataFrame([(1, [0, 0], None), (2, [5, 5], None)], VECTORS)
    start = sharded_lloyd.first_by_digest(two, 8, "3:")
    assert len(start) == 2
    assert {r.distance for r in sharded_lloyd.cluster_vectors(two, start)[0].collect()} == {0}
