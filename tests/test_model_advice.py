"""Projections and category maps against NumPy, and advice by a fixed rule against SQL."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise.operators import models as M
from ratewise.plans import model_jobs, taxonomy_jobs


def test_discriminant_ratios_match_numpy(spark, sf001):
    table = model_jobs.onehot_features_frame(spark, sf001)
    found = sorted({round(r["ratio"], 6) for r in M.discriminant_projection(table).select("ratio").distinct().collect()}, reverse=True)
    cols = M.onehot_feature_names()
    rows = table.filter(F.col("rating").isNotNull())
    scaled = M.with_scaled(rows, "rating", "s", 0.0, 2.0, M.train_bounds(rows)).withColumn("cls", F.bround("s", 0).cast("int")).toPandas()
    x, cls = scaled[cols].astype(float).fillna(0).to_numpy(), scaled["cls"].to_numpy()
    x = (x - x.mean(axis=0)) / np.where(x.std(axis=0) > 0, x.std(axis=0), 1)
    within = sum((x[cls == c] - x[cls == c].mean(axis=0)).T @ (x[cls == c] - x[cls == c].mean(axis=0)) for c in set(cls))
    between = sum((cls == c).sum() * np.outer(x[cls == c].mean(axis=0), x[cls == c].mean(axis=0)) for c in set(cls))
    ratios = np.sort(np.linalg.eigvals(np.linalg.pinv(within, rcond=1e-10) @ between).real)[::-1][:2]
    assert found == pytest.approx(ratios.tolist(), rel=1e-4)


def test_category_map_matches_numpy(spark, sf001):
    listings = spark.read.parquet(f"{sf001}/listings.parquet").toPandas()
    lists = [{c.strip() for c in x.split(",")} - {""} if x else set() for x in listings.categories]
    found = taxonomy_jobs.svd_category_map(spark, sf001, k=8, clusters=5).toPandas()
    assert all(sum(r.category in x for x in lists) == r.listings > 100 for r in found.itertuples())
    names = sorted(found.category)
    rated = listings.rating.notna()
    matrix = np.array([[r if c in x else 0.0 for c in names] for x, r, ok in zip(lists, listings.rating, rated) if ok])
    v = np.linalg.svd(matrix, full_matrices=False)[2][:8].T
    v = v / np.linalg.norm(v, axis=1, keepdims=True)
    apart = np.round(1 - v @ v.T, 6)
    clusters = [[i] for i in range(len(names))]
    while len(clusters) > 5:
        _, i, j = min((apart[np.ix_(x, y)].max(), i, j) for i, x in enumerate(clusters) for j, y in enumerate(clusters) if i < j)
        clusters[i] = clusters[i] + clusters.pop(j)
    expected = {names[i]: label for label, members in enumerate(clusters) for i in members}
    assert dict(zip(found.category, found.cluster_label)) == expected
