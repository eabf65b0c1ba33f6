"""Centroid clustering against a plain calculation with whole numbers."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from lexridge.llm.clustering import LARGEST, cluster, nearest, transformed


def plain(vectors: dict[int, list[int]], clusters: int, rounds: int) -> dict[int, tuple[int, int]]:
    order = sorted(vectors, key=lambda vec_id: hashlib.sha256(f"2:{vec_id}".encode()).hexdigest())
    centroids = [vectors[vec_id] for vec_id in order[:clusters]]
    for turn in range(rounds + 1):
        found = {}
        for vec_id, vector in vectors.items():
            found[vec_id] = min((sum((x - y) ** 2 for x, y in zip(vector, c)), n) for n, c in enumerate(centroids))
        for n in range(len(centroids) if turn < rounds else 0):
            own = [vectors[vec_id] for vec_id, (_, near) in found.items() if near == n]
            centroids[n] = [sum(column) // len(own) for column in zip(*own)] if own else centroids[n]
    return {vec_id: (n, distance) for vec_id, (distance, n) in found.items()}


def test_nearest_is_exact_at_any_size():
    random = np.random.default_rng(1)
    for largest in (1, 3, 300, LARGEST):
        vectors, centroids = (random.integers(-largest, largest + 1, (n, 64)) for n in (300, 40))
        centroids[7:9], vectors[:20] = centroids[3], centroids[3]  # ties
        vectors[20:40] = random.choice([-largest, largest], (20, 64))
        distances = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        found, distance = nearest(vectors, centroids)
        assert (found == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()
        assert ((transformed(vectors) ** 2).sum(axis=1) == 64 * (vectors**2).sum(axis=1)).all()


def test_clusters_equal_a_plain_calculation(spark):
    random = np.random.default_rng(2)
    vectors = {vec_id: (random.normal(size=64) * 0.1 + vec_id % 5 * 0.05).astype("f4").tolist() for vec_id in range(0, 900, 3)}
    vectors |= {vec_id: vectors[3] for vec_id in range(2000, 2100)}  # a group of copies
    unusable = [(5000, None), (5001, []), (5002, [1.0] * 63), (5003, [math.nan] * 64), (5004, [math.inf] * 64), (5005, [None] * 64), (5006, [1e30] * 64)]
    rows = [(vec_id, vector, 1) for vec_id, vector in [*vectors.items(), *unusable]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster int").repartition(7)
    found = cluster(table, clusters=12, rounds=3)
    expected = plain({vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in vectors.items()}, 12, 3)
    assert {row.vec_id: (row.cluster, row.distance) for row in found.assigned.collect()} == expected
    assert found.inertia == [sum(distance for near, distance in expected.values() if near == n) for n in range(12)]


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5] * 64), (1, [0.5] * 64), (None, [0.0] * 64)], "vec_id long, embedding array<double>")
    assert sorted(row.distance for row in cluster(table).assigned.collect()) == [0, 0, 0]
    empty = cluster(table.limit(0))
    assert empty.assigned.count() == 0 and len(empty.centroids) == 0
