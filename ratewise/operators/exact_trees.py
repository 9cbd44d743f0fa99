"""Trees that are grown until they tell all their training rows apart.

MLlib needs a bin for each value that a split may use, which gets too many for an exact tree
on many rows. Here, MLlib grows the upper part, whose leaves still hold many rows, with a
fixed number of bins. Then each of its leaves is grown to the end by itself, with a split
allowed between any two values. Rows with equal features count as one with a weight.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.session import cut_lineage, join_key_totals

#: Levels of the whole tree and of its upper part.
DEPTH, UPPER_DEPTH = 30, 16
#: Training rows in each leaf of the upper part at least.
UPPER_LEAF_ROWS = 1_000
#: Bins of a feature in the upper part.
UPPER_BINS = 256


def leaf_depths(node, depth: int = 0) -> list[int]:
    """The depth of each leaf of an MLlib tree, from left to right, as MLlib numbers them."""
    if not node.subtreeDepth():
        return [depth]
    return leaf_depths(node.leftChild(), depth + 1) + leaf_depths(node.rightChild(), depth + 1)


def best_cut(x: np.ndarray, rows: np.ndarray, totals: np.ndarray, levels: int) -> tuple[int, float] | None:
    """The column and the greatest value on the left of the split that leaves the least squared error; None if all points are alike.

    The parts must be small enough for the remaining levels to tell all points apart, with two
    levels to spare. If no split does that, the most even one is taken.
    """
    order = x.argsort(axis=0, kind="stable")
    values = np.take_along_axis(x, order, axis=0)
    n_left, left = rows[order].cumsum(axis=0)[:-1], totals[order].cumsum(axis=0)[:-1]
    parts = values[1:] != values[:-1]
    if not parts.any():
        return None
    explained = (left**2).sum(axis=2) / n_left + ((totals.sum(axis=0) - left) ** 2).sum(axis=2) / (rows.sum() - n_left)
    larger = np.maximum(np.arange(1, len(x)), np.arange(len(x) - 1, 0, -1))[:, None]
    fits = parts & (larger <= 2.0 ** (levels - 3))
    worth = np.where(fits, explained, -np.inf) if fits.any() else np.where(parts, -larger, -np.inf)
    place, column = np.unravel_index(worth.argmax(), parts.shape)
    low, high = values[place, column], values[place + 1, column]
    middle = (low + high) / 2
    return int(column), float(middle if low < middle < high else low)


def grow_to_the_end(x: np.ndarray, rows: np.ndarray, totals: np.ndarray, levels: int) -> np.ndarray:
    """The predicted means of every point.

    `rows` says how many training rows a point stands for, and `totals` has the sums of their
    labels. Points without training rows are only predicted.
    """
    x = np.where(np.isnan(x), np.inf, x)
    found = np.zeros(totals.shape)
    waiting = [(np.arange(len(x)), levels)]
    while waiting:
        here, levels = waiting.pop()
        known = here[rows[here] > 0]
        means = totals[known] / rows[known, None]
        cut = best_cut(x[known], rows[known], totals[known], levels) if levels and (means != means[0]).any() else None
        if cut:
            goes_left = x[here, cut[0]] <= cut[1]
            waiting += [(here[goes_left], levels - 1), (here[~goes_left], levels - 1)]
        else:
            found[here] = totals[known].sum(axis=0) / rows[known].sum()
    return found


def predict_exactly(rows: DataFrame, features: Sequence[str], upper, label: str, targets: Sequence[Column]) -> DataFrame:
    """`rows` with `means`, what a tree grown on all rows of part 'train' predicts for each target.

    `upper` is MLlib's estimator for the upper part, which learns the column `label`. The
    lower part has the least squared error over all targets; for targets that are 1 in one
    class and 0 in the others, this is the Gini impurity.
    """
    is_train = F.col("part") == "train"
    rows = cut_lineage(rows.withColumn("point", F.struct(*features)))
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")
    upper = upper.copy().setMaxDepth(UPPER_DEPTH).setMaxBins(UPPER_BINS).setMinInstancesPerNode(UPPER_LEAF_ROWS).setLabelCol(label)
    model = upper.fit(assembler.transform(rows.filter(is_train)))
    depths = leaf_depths(model._java_obj.rootNode())
    points = rows.groupBy("point").agg(
        F.count("*").alias("size"), F.count_if(is_train).cast("double").alias("n"),
        F.array(*[F.coalesce(F.sum(F.when(is_train, t.cast("double"))), F.lit(0.0)) for t in targets]).alias("totals"),
    )
    placed = model.setLeafCol("leaf").transform(assembler.transform(points.select("*", "point.*")))
    placed = placed.select(F.col("leaf").cast("int").alias("leaf"), "size", "n", "totals", F.array(*features).alias("x"))

    def finish(leaf: pd.DataFrame) -> pd.DataFrame:
        levels = DEPTH - depths[leaf["leaf"].iloc[0]]
        means = grow_to_the_end(np.stack(leaf["x"]), leaf["n"].to_numpy(), np.stack(leaf["totals"]), levels)
        return leaf[["x", "size"]].assign(means=list(means))

    grown = placed.groupBy("leaf").applyInPandas(finish, "x array<double>, size bigint, means array<double>")
    point = F.struct(*[F.get("x", F.lit(i)).alias(c) for i, c in enumerate(features)])
    return join_key_totals(rows, grown.select(point.alias("point"), "size", "means"), "point", "size").drop("point")
