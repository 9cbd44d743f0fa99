"""Compares boosted trees and forests of randomized trees on the same folds.

Both become the same kind of MLlib model, a weighted sum of trees, so whichever wins is
stored and used like any rating model.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
from pyspark import SparkContext
from pyspark.ml.regression import DecisionTreeRegressionModel, GBTRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.boosting import MAX_BINS, Boosting, Tried, cross_validate, in_threads, spread_rows, usable_folds, weighted_trees


@dataclass(frozen=True)
class Forest:
    """Randomized trees. A node needs the share `min_split` of all rows to be split, and a leaf holds `min_leaf` at least."""

    max_depth: int
    min_split: float
    min_leaf: float
    trees: int = 100
    seed: int = 1337


FORESTS = [Forest(*x) for x in product((3, 4, 5), (0.1, 0.2), (0.05, 0.1))]


def without_small_splits(tree: DecisionTreeRegressionModel, least_rows: float) -> DecisionTreeRegressionModel:
    """The tree with every node as a leaf that holds fewer rows than a split needs. MLlib has no such setting."""
    nodes = SparkContext._active_spark_context._jvm.org.apache.spark.ml

    def copy(node):
        if node.subtreeDepth() == 0:
            return node
        stats = node.impurityStats()
        if stats.count() < least_rows:
            return nodes.tree.LeafNode(node.prediction(), node.impurity(), stats)
        return nodes.tree.InternalNode(
            node.prediction(), node.impurity(), node.gain(), copy(node.leftChild()), copy(node.rightChild()), node.split(), stats
        )

    root = copy(tree._java_obj.rootNode())
    return DecisionTreeRegressionModel(nodes.regression.DecisionTreeRegressionModel(tree.uid, root, tree.numFeatures))


def grow_trees(rows: DataFrame, how: Forest) -> list[DecisionTreeRegressionModel]:
    """The trees of a forest before small nodes are undone, so they are the same for every `min_split`."""
    forest = RandomForestRegressor(
        numTrees=how.trees, maxDepth=how.max_depth, minWeightFractionPerNode=how.min_leaf, maxBins=MAX_BINS, bootstrap=False,
        featureSubsetStrategy="onethird", seed=how.seed,
    )
    return forest.fit(rows).trees


def fit_forest(rows: DataFrame, how: Forest, trees: Sequence[DecisionTreeRegressionModel] | None = None) -> GBTRegressionModel:
    """The forest as one model, from trees of `grow_trees` if there are some already."""
    trees = trees or grow_trees(rows, how)
    if how.min_split > 2 * how.min_leaf:  # else two leaves of the least size already ask for as many rows
        least = how.min_split * rows.count()
        trees = [without_small_splits(tree, least) for tree in trees]
    return weighted_trees(trees, [1 / len(trees)] * len(trees))


def cross_validate_forests(rows: DataFrame, settings: Sequence[Forest]) -> list[Tried]:
    """R2 of every setting on the folds in the column `fold`, by the rules of `boosting.cross_validate`."""
    spread = usable_folds(rows)
    if len(spread) < 2:
        return [Tried([0.0]) for _ in settings]
    parts = {f: (spread_rows(rows.filter(F.col("fold") != f)), spread_rows(rows.filter(F.col("fold") == f))) for f in spread}
    alike: dict[Forest, list[Forest]] = {}
    for how in settings:
        alike.setdefault(replace(how, min_split=0.0), []).append(how)

    def score(job: tuple[Forest, int]) -> dict[tuple[Forest, int], float]:
        (train, held_out), fold = parts[job[1]], job[1]
        trees, off = grow_trees(train, job[0]), F.col("prediction") - F.col("label")
        error = lambda how: fit_forest(train, how, trees).transform(held_out).agg(F.avg(off * off)).first()[0]
        return {(how, fold): 1 - error(how) / spread[fold] for how in alike[job[0]]}

    found = {k: v for scores in in_threads(score, [(s, f) for s in alike for f in spread]) for k, v in scores.items()}
    return [Tried([found[how, f] for f in spread]) for how in settings]


def search(rows: DataFrame, boosted: Sequence[Boosting], forests: Sequence[Forest], max_rounds: int = 500) -> tuple[DataFrame, GBTRegressionModel]:
    """The scores of all settings, boosted trees first, and the best one's model, fitted to all rows."""
    settings = [*boosted, *forests]
    tried = [*cross_validate(rows, boosted, max_rounds), *cross_validate_forests(rows, forests)]
    order = sorted(range(len(settings)), key=lambda i: -tried[i].mean_r2)
    table = []
    for i, (how, found) in enumerate(zip(settings, tried)):
        own = ("boosted", how.column_share, how.depth, None, None) if isinstance(how, Boosting) else ("forest", None, how.max_depth, how.min_split, how.min_leaf)
        table.append((i + 1, *own, found.mean_r2, float(np.std(found.r2)), order.index(i) + 1))
    best = settings[order[0]]
    model = tried[order[0]].model() if isinstance(best, Boosting) else fit_forest(rows, best)
    columns = "setting int, model string, column_share double, max_depth int, min_split double, min_leaf double, mean_r2 double, sd_r2 double, rank int"
    return rows.sparkSession.createDataFrame(table, columns), model
