"""Trees grown to the end: every training row gets the mean or the commonest class of the rows that share its features."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise.functions.constants import CATEGORICALS, FLAGS
from ratewise.operators import exact_trees
from ratewise.operators import models as M
from ratewise.session import cut_lineage


@pytest.fixture(scope="module")
def features(spark):
    """Made-up restaurants, more than 50,000 to learn from. Most have an elevation of their own, a tenth has none."""
    draw = lambda name, n: F.pmod(F.xxhash64(F.lit(name), "id"), F.lit(n))
    rows = spark.range(70_000).select(
        F.concat(F.lit("b"), "id").alias("business_id"), F.when(draw("split", 8) > 0, "train").otherwise("test").alias("split"),
        (draw("rating", 41) / 10).alias("rating"), F.when(draw("none", 10) > 0, draw("elevation", 10**6) / 100).alias("elevation"),
        *[F.when(draw(c, 3) > 0, draw(c, 3) - 1.0).alias(c) for c in FLAGS[:3]], *[F.lit(None).cast("double").alias(c) for c in FLAGS[3:]],
        *[F.concat(F.lit("level "), draw(c, 2)).alias(c) for c in CATEGORICALS],
    )
    return cut_lineage(rows)


def with_alike(features, scored):
    """Predictions of the training rows, with a number for those that share all features."""
    rows = M.tree_rows(features).select("business_id", F.xxhash64(F.struct(*M.TREE_FEATURES)).alias("alike"))
    return scored.filter("part = 'train'").join(rows, "business_id").toPandas()


def test_a_rating_tree_learns_from_all_rows(features):
    scored = cut_lineage(M.tree_regressor(features))
    found = with_alike(features, scored)
    assert scored.count() == 70_000 and len(found) > 60_000
    assert np.allclose(found.prediction, found.groupby("alike").y.transform("mean"))


def test_a_class_tree_learns_from_all_rows(features):
    found = with_alike(features, M.tree_classifier(features))
    counts = found.groupby(["alike", "y_class"]).size().reset_index(name="n").sort_values(["n", "y_class"], ascending=[False, True])
    commonest = counts.drop_duplicates("alike").set_index("alike").y_class
    assert (found.predicted == found.alike.map(commonest)).mean() > 0.9999


def test_points_without_training_rows_follow_the_splits():
    x = np.array([[0.0, 1.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0], [0.2, 0.1], [np.nan, 1.0]])
    rows, totals = np.array([1.0, 1, 2, 1, 0, 1]), np.array([[1.0], [1], [0], [0], [0], [7]])
    # No single split of the first four explains anything, yet all of them are told apart.
    assert exact_trees.grow_to_the_end(x, rows, totals, 30).ravel().tolist() == [1, 1, 0, 0, 0, 7]
