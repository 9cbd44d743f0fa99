"""Feed-forward rating networks, trained a few steps at a time.

The networks are MLlib's multilayer perceptrons. These classify, so a rating is predicted as
the expected value over rating classes. Training shows the weights after each epoch, so that
errors can be followed and it can end before the network only learns its rows by heart.

A deep network costs much per row. Tasks therefore keep their rows as matrices, sum up
slopes with NumPy and send on only these sums.

Tables to learn from have a vector `features`, a class `label` from 0 on and the rating y.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import RDD, SparkContext, StorageLevel
from pyspark.ml.classification import MultilayerPerceptronClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of one task at most, and of one matrix product.
TASK_ROWS, PRODUCT_ROWS = 50_000, 1_000


def rating_bin(y: Column, low: float, high: float, bins: int) -> Column:
    """The number of the bin, of equal ones from `low` to `high`, that holds y. Ratings beyond belong to the outermost ones."""
    place = F.floor((y - low) / F.lit((high - low) / bins))
    return F.greatest(F.lit(0), F.least(place, F.lit(bins - 1))).cast("double")


def class_means(train: DataFrame, classes: int) -> list[float]:
    """The mean rating of each class; an empty class has that of all rows."""
    means = {int(r["label"]): r["y"] for r in train.groupBy("label").agg(F.avg("y").alias("y")).collect()}
    overall = train.agg(F.avg("y")).first()[0] or 0.0
    return [float(means.get(i, overall)) for i in range(classes)]


def expected_rating(probability: Column, means: Sequence[float]) -> Column:
    parts = F.zip_with(vector_to_array(probability), F.array(*map(F.lit, means)), lambda p, m: p * m)
    return F.aggregate(parts, F.lit(0.0), lambda total, x: total + x)


def first_weights(layers: Sequence[int], seed: int) -> np.ndarray:
    """Random weights with which signals neither fade nor saturate on their way through many sigmoid layers.

    A layer's weights come by input, then its biases. These cancel the mean of 0.5 that
    the layer before puts out.
    """
    draw, parts = np.random.default_rng(seed), []
    for i, (inputs, outputs) in enumerate(zip(layers, layers[1:])):
        limit = (4 if i + 2 < len(layers) else 1) * (6 / (inputs + outputs)) ** 0.5
        weights = draw.uniform(-limit, limit, (inputs, outputs))
        parts += [weights.ravel(), -0.5 * weights.sum(axis=0) * (i > 0)]
    return np.concatenate(parts)


@dataclass
class Block:
    """The rows of one task."""

    features: np.ndarray
    label: np.ndarray
    y: np.ndarray

    def parts(self) -> Iterator[Block]:
        for i in range(0, len(self.y), PRODUCT_ROWS):
            yield Block(*(x[i : i + PRODUCT_ROWS] for x in (self.features, self.label, self.y)))


def in_blocks(rows: DataFrame) -> RDD:
    """The rows as one `Block` per task, kept by the executors. Even few rows are spread over all cores."""

    def block(part: Iterator) -> Iterator[Block]:
        part = list(part)
        if part:
            yield Block(np.array([r[0] for r in part], np.float32), np.array([int(r[1]) for r in part]), np.array([r[2] for r in part], float))

    narrow = rows.select(vector_to_array("features"), "label", "y")
    cores = rows.sparkSession.sparkContext.defaultParallelism
    tasks = cores * max(1, -(-narrow.count() // (cores * TASK_ROWS)))
    return narrow.repartition(tasks).rdd.mapPartitions(block).persist(StorageLevel.MEMORY_AND_DISK)


def by_layer(weights: np.ndarray, layers: Sequence[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Views of each layer's weights and biases, in MLlib's order."""
    found, start = [], 0
    for inputs, outputs in zip(layers, layers[1:]):
        middle = start + inputs * outputs
        found.append((weights[start:middle].reshape(inputs, outputs), weights[middle : middle + outputs]))
        start = middle + outputs
    return found


def signals(features: np.ndarray, network: Sequence[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """The features and what each layer puts out, at last the probability of each class."""
    found = [features]
    for weights, biases in network[:-1]:
        found.append(0.5 + 0.5 * np.tanh(0.5 * (found[-1] @ weights + biases)))
    last = found[-1] @ network[-1][0] + network[-1][1]
    last = np.exp(last - last.max(axis=1, keepdims=True))
    return [*found, last / last.sum(axis=1, keepdims=True)]


def loss_and_slope(block: Block, weights: np.ndarray, layers: Sequence[int]) -> np.ndarray:
    """Over the rows: their number, the sum of the cross entropy and that of its slope by every weight."""
    network, total = by_layer(weights.astype(np.float32), layers), np.zeros(2 + len(weights))
    slopes = by_layer(total[2:], layers)
    for part in block.parts():
        found, rows = signals(part.features, network), np.arange(len(part.y))
        off = found[-1].copy()
        total[:2] += len(rows), -np.log(np.maximum(off[rows, part.label], 1e-30)).sum(dtype=float)
        off[rows, part.label] -= 1
        for i in reversed(range(len(network))):
            slopes[i][0][:] += found[i].T @ off
            slopes[i][1][:] += off.sum(axis=0)
            if i:
                off = (off @ network[i][0].T) * found[i] * (1 - found[i])
    return total


def descend(weights: np.ndarray, measure: Callable[[np.ndarray], tuple[float, np.ndarray]], memory: int = 10) -> Iterator[np.ndarray]:
    """The weights after each L-BFGS step. `measure` gives the loss and its slope. Where no step helps, the weights stay."""
    (loss, slope), past = measure(weights), deque(maxlen=memory)
    while True:
        direction, shares = slope.copy(), []
        for move, change in reversed(past):
            shares.append(move @ direction / (move @ change))
            direction -= shares[-1] * change
        direction *= past[-1][0] @ past[-1][1] / (past[-1][1] @ past[-1][1]) if past else 1 / max(np.linalg.norm(slope), 1e-12)
        for (move, change), share in zip(past, reversed(shares)):
            direction += (share - change @ direction / (move @ change)) * move
        length, fall = 1.0, direction @ slope
        while length > 1e-6:
            new = weights - length * direction
            new_loss, new_slope = measure(new)
            if new_loss <= loss - 1e-4 * length * fall:
                move, change = new - weights, new_slope - slope
                if move @ change > 1e-10 * (change @ change):
                    past.append((move, change))
                weights, loss, slope = new, new_loss, new_slope
                break
            length /= 4
        else:
            past.clear()
        yield weights


def train_epochs(blocks: RDD, layers: Sequence[int], epochs: int, steps: int = 5, seed: int = 0) -> Iterator[np.ndarray]:
    """The network's weights after each epoch. An epoch takes `steps` L-BFGS steps, each over all rows."""

    def measure(weights: np.ndarray) -> tuple[float, np.ndarray]:
        shared = blocks.context.broadcast(weights)
        total = blocks.map(lambda block: loss_and_slope(block, shared.value, layers)).treeReduce(np.add)
        shared.destroy()
        return total[1] / total[0], total[2:] / total[0]

    path = descend(first_weights(layers, seed), measure)
    for _ in range(epochs):
        for _ in range(steps):
            weights = next(path)
        yield weights


def as_model(weights: np.ndarray, layers: Sequence[int]) -> MultilayerPerceptronClassificationModel:
    """The MLlib model with these weights."""
    context = SparkContext._active_spark_context
    jvm, gateway = context._jvm, context._gateway
    values, sizes = jvm.org.apache.spark.ml.linalg.Vectors, gateway.new_array(jvm.int, len(layers))
    for i, size in enumerate(layers):
        sizes[i] = size
    packed = jvm.java.nio.ByteBuffer.wrap(weights.astype(">f8").tobytes()).asDoubleBuffer()
    numbers = gateway.new_array(jvm.double, len(weights))
    packed.get(numbers)
    model = jvm.org.apache.spark.ml.classification.MultilayerPerceptronClassificationModel("rating_network", values.dense(numbers))
    return MultilayerPerceptronClassificationModel._from_java(model.set(model.layers(), sizes))


def train_until_best(train: DataFrame, check: DataFrame, layers: Sequence[int], error: Column, epochs: int = 40, patience: int = 5,
                     seed: int = 0) -> MultilayerPerceptronClassificationModel:
    """The network after the epoch with the least mean `error` on the rows of `check`, which it never learns from.

    Training ends once the error has not fallen for `patience` epochs. `error` may use the
    columns of `check` and `probability`. Without rows to check, the first epoch counts.
    """
    best, least, since = None, float("inf"), 0
    blocks = in_blocks(train)
    for weights in train_epochs(blocks, layers, epochs, seed=seed):
        model = as_model(weights, layers)
        now = model.transform(check).agg(F.avg(error)).first()[0]
        if best is None or (now is not None and now < least):
            best, least, since = model, float("inf") if now is None else now, 0
        else:
            since += 1
        if since >= patience or now is None:
            break
    blocks.unpersist()
    return best


def squared_error(blocks: RDD, weights: np.ndarray, layers: Sequence[int], means: Sequence[float]) -> float | None:
    """The mean squared error of the expected ratings; None without rows."""

    def total(block: Block) -> np.ndarray:
        network = by_layer(shared.value.astype(np.float32), layers)
        off = np.concatenate([signals(part.features, network)[-1] @ np.array(means) - part.y for part in block.parts()])
        return np.array([off @ off, len(off)])

    shared = blocks.context.broadcast(weights)
    found = blocks.map(total).fold(np.zeros(2), np.add)
    shared.destroy()
    return float(found[0] / found[1]) if found[1] else None


def training_history(rows: DataFrame, layers: Sequence[int], epochs: int = 20, steps: int = 5, seed: int = 0) -> list[tuple[int, float, float, float]]:
    """Epoch, mean squared error on the rows of part 'train' and 'test', and that of always predicting the training mean on the latter."""
    train, test = (rows.filter(F.col("part") == part) for part in ("train", "test"))
    means = class_means(train, layers[-1])
    guess = train.agg(F.avg("y")).first()[0]
    baseline = test.agg(F.avg((F.col("y") - F.lit(guess)) ** 2)).first()[0]
    learned, held_out, history = in_blocks(train), in_blocks(test), []
    for epoch, weights in enumerate(train_epochs(learned, layers, epochs, steps, seed), 1):
        history.append((epoch, *(squared_error(blocks, weights, layers, means) for blocks in (learned, held_out)), baseline))
    learned.unpersist()
    held_out.unpersist()
    return history
