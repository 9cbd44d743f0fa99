"""Clusters against a version that compares all vectors with all centroids in every round."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.errors import PySparkException

from ratewise.llm import centroid_clusters as K


def plainly(rows, k, rounds, size, scale=64):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (hashlib.sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    vectors = np.array([v for _, v in kept])
    centroids = vectors[:k].copy()
    for left in range(rounds, -1, -1):
        distances = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        for c in range(len(centroids) if left else 0):
            if (nearest == c).any():
                centroids[c] = vectors[nearest == c].sum(axis=0) // (nearest == c).sum()
    return [(i, int(c), int(d[c])) for (i, _), c, d in zip(kept, nearest, distances)], centroids.tolist()


def held_against_brute_force(spark, rows, size, **settings):
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, cluster string")
    found, centroids = K.cluster_vectors(table.repartition(3), size=size, **settings)
    expected, places = plainly([r[:2] for r in rows], settings.get("k", 16), settings.get("rounds", 3), size)
    assert centroids == places
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_many_rounds(spark):
    draw = random.Random(1)
    middles = [[draw.uniform(-1, 1) for _ in range(5)] for _ in range(9)]
    rows = [(i, [draw.gauss(x, 0.2) for x in draw.choice(middles)], "mine") for i in range(2000)]
    held_against_brute_force(spark, rows, 5, k=12, rounds=8)


def test_ties_and_repeated_vectors(spark):
    draw = random.Random(2)
    rows = [(i % 150, [draw.randint(-1, 1) / 64, draw.randint(0, 1) / 64], None) for i in range(300)] + [(500 + i, [0.5, 0.5], None) for i in range(300)]
    held_against_brute_force(spark, rows, 2, k=7, rounds=4)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    odd = [(1, None), (2, []), (3, [1.0, None]), (4, [nan, 1.0]), (5, [1.0, -inf]), (6, [1.0, 2.0, 3.0]), (7, [1.0, -2.01]), (None, [0.0, 3.0])]
    held_against_brute_force(spark, [(*r, "x") for r in odd], 2)
    found, centroids = K.cluster_vectors(spark.createDataFrame(odd[:2], "vec_id bigint, embedding array<double>"), size=2)
    assert (found.count(), centroids) == (0, [])


def test_few_vectors_are_compared_again(spark):
    """Once the centroids hardly move, most gaps hold."""
    draw = np.random.default_rng(4)
    vectors = (draw.integers(0, 8, 4000)[:, None] * 1000 + draw.integers(0, 100, (4000, 3))).astype(np.int64)
    centroids = np.array([[i * 1000] * 3 for i in range(8)])
    block = K.Block(vectors, 8)
    block.assign(list(range(4000)), centroids, np.zeros(8))
    assert block.expired(np.full(8, 200.0)) == []
    assert len(block.expired(np.full(8, 1e6))) == 4000


def test_too_large_components(spark):
    with pytest.raises(PySparkException, match="too large"):
        K.cluster_vectors(spark.createDataFrame([(1, [1e12, 0.0])], "vec_id bigint, embedding array<double>"), size=2)
