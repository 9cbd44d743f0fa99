"""The merge tree against a version that looks for the two closest clusters again after every merge."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ratewise.operators.dendrogram import merge_tree
from ratewise.plans import taxonomy_jobs


def plainly(pairs):
    apart = {}
    for a, b, distance in pairs:
        apart[a, b] = distance
    members = {name: {name} for pair in apart for name in pair}
    merges = []
    while len(members) > 1:
        closest = lambda a, b: min(apart[min(x, y), max(x, y)] for x in members[a] for y in members[b])
        distance, left, right = min((closest(a, b), a, b) for a in members for b in members if a < b)
        members[left] |= members.pop(right)
        merges.append((len(merges) + 1, left, right, distance, len(members[left])))
    return merges


@pytest.mark.parametrize("levels", [3, 20, 10_000])
def test_merges_equal_brute_force(spark, levels):
    draw = random.Random(levels)
    names = [f"n{draw.randint(0, 999):03d}{i}" for i in range(28)]
    pairs = [(min(a, b), max(a, b), draw.randint(1, levels) / levels) for i, a in enumerate(names) for b in names[i + 1 :]]
    table = spark.createDataFrame(pairs, "left string, right string, distance double")
    assert [tuple(r) for r in merge_tree(table.repartition(5)).orderBy("step").collect()] == plainly(pairs)


def test_no_pairs(spark):
    assert merge_tree(spark.createDataFrame([], "left string, right string, distance double")).count() == 0


def test_tree_of_common_categories(spark, sf001):
    vectors = {r["token"]: np.array(r["vector"], float) for r in spark.read.parquet(f"{sf001}/token_vectors.parquet").collect()}
    counts = {}
    for r in spark.read.parquet(f"{sf001}/listings.parquet").collect():
        for name in {c.strip() for c in (r["categories"] or "").split(",")} - {""}:
            counts[name] = counts.get(name, 0) + 1
    phrases = {}
    for name in [c for c, n in counts.items() if n > 400]:
        tokens = "".join(x.lower() if x.isalnum() else " " for x in name).split()
        mean = np.mean([vectors.get(t, np.zeros(64)) for t in tokens], axis=0).astype(np.float32).astype(float)
        if mean.any():
            phrases[name] = mean / np.linalg.norm(mean)
    pairs = [(a, b, round(1 - float(phrases[a] @ phrases[b]), 6)) for a in phrases for b in phrases if a < b]
    found = [tuple(r) for r in taxonomy_jobs.category_merge_tree(spark, sf001, min_count=400).orderBy("step").collect()]
    expected = plainly(pairs)
    assert len(found) == len(phrases) - 1 > 5
    assert [r[:3] + r[4:] for r in found] == [r[:3] + r[4:] for r in expected]
    assert [r[3] for r in found] == pytest.approx([r[3] for r in expected], abs=2e-6)
