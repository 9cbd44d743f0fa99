"""Clusters integer vectors around centroids and rescans only those that may have moved.

Every vector has an upper bound on the distance to its own centroid and a lower bound
on that to any other. Moving centroids close the gap between both, by the same amount
for all vectors of a cluster. So each cluster keeps a heap of its vectors by gap, and
one number for how far the gaps have closed since. Only vectors at the top of the heap
whose gap is used up are compared with all centroids again.

Vectors stay in blocks of one Arrow batch each, with their heaps and the sums of their
clusters. The sums are added up over all blocks; only one vector per cluster reaches the
driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.session import cut_lineage

#: Relative allowance for the rounding of distances and their sums.
ROUNDING = 1e-9
STATE = "ids array<string>, vectors binary, clusters binary, gaps binary, members binary, sizes array<bigint>, sums array<bigint>"


def integer_vector(vector: Column, scale: float = 64) -> Column:
    """floor(scale * x) of each component; null if the vector is null or has a null, infinite or NaN component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of all vectors to all centroids."""
    squares = lambda a: (a * a).sum(axis=1)
    return squares(vectors)[:, None] - 2 * (vectors @ centroids.T) + squares(centroids)


class Block:
    """Some of the vectors, with a heap of (gap, vector) for each cluster."""

    def __init__(self, vectors: np.ndarray, k: int):
        self.vectors, self.clusters = vectors, np.full(len(vectors), -1)
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in range(k)]
        self.sums = np.zeros((k, vectors.shape[1] + 1), np.int64)

    @classmethod
    def load(cls, row: pd.Series, k: int) -> Block:
        n = len(row["ids"])
        block = cls(np.frombuffer(zstandard.decompress(row["vectors"]), np.int32).reshape(n, -1).astype(np.int64), k)
        block.clusters = np.frombuffer(row["clusters"], np.int32).astype(np.int64)
        entries = list(zip(np.frombuffer(row["gaps"]).tolist(), np.frombuffer(row["members"], np.int32).tolist()))
        ends = np.cumsum(row["sizes"]).tolist()
        block.heaps = [entries[a:b] for a, b in zip([0, *ends], ends)]
        block.sums = np.array(row["sums"], np.int64).reshape(k, -1)
        return block

    def expired(self, closed: np.ndarray) -> list[int]:
        """Takes out the vectors whose gap is no larger than what their cluster's gaps have closed by."""
        found = []
        for heap, limit in zip(self.heaps, closed.tolist()):
            while heap and heap[0][0] <= limit:
                found.append(heappop(heap)[1])
        return found

    def assign(self, which: list[int], centroids: np.ndarray, closed: np.ndarray) -> None:
        """Files the given vectors under their nearest centroids, the first of equally near ones."""
        if not which:
            return
        some, rows = self.vectors[which], np.arange(len(which))
        distances = squared_distances(some, centroids)
        nearest = distances.argmin(axis=1)
        own = np.sqrt(distances[rows, nearest])
        distances[rows, nearest] = np.iinfo(np.int64).max
        gaps = np.sqrt(distances.min(axis=1)) * (1 - ROUNDING) - own * (1 + ROUNDING) + closed[nearest]
        for cluster, gap, i in zip(nearest.tolist(), gaps.tolist(), which):
            heappush(self.heaps[cluster], (gap, i))
        counted = np.c_[some, np.ones(len(which), np.int64)]
        before = self.clusters[which]
        np.subtract.at(self.sums, before[before >= 0], counted[before >= 0])
        np.add.at(self.sums, nearest, counted)
        self.clusters[which] = nearest

    def stored(self) -> dict:
        entries = [entry for heap in self.heaps for entry in heap]
        return {
            "clusters": self.clusters.astype(np.int32).tobytes(), "gaps": np.array([gap for gap, _ in entries], np.float64).tobytes(),
            "members": np.array([i for _, i in entries], np.int32).tobytes(), "sizes": [len(heap) for heap in self.heaps], "sums": self.sums.ravel(),
        }


def packed_vectors(rows: pd.Series) -> np.ndarray:
    """The vectors as a matrix; an error if their distances might not fit in 64 bits."""
    vectors = np.array(rows.tolist(), np.int64)
    if np.abs(vectors).max(initial=0) >= min(1 << 31, int((2.0**61 / vectors.shape[1]) ** 0.5)):
        raise ValueError("components are too large for exact distances")
    return vectors


def first_blocks(centroids: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Makes a block of every batch of vectors, all of them assigned."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                block = Block(packed_vectors(batch["vector"]), len(centroids))
                block.assign(list(range(len(batch))), centroids, np.zeros(len(centroids)))
                data = zstandard.compress(block.vectors.astype(np.int32).tobytes())
                yield pd.DataFrame([{"ids": batch["vec_id"].tolist(), "vectors": data} | block.stored()])

    return pack


def next_blocks(centroids: np.ndarray, closed: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Assigns the vectors again whose gap is used up now that the centroids have moved."""

    def reassign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                block = Block.load(row, len(centroids))
                which = block.expired(closed)
                block.assign(which, centroids, closed)
                yield pd.DataFrame([{"ids": row["ids"], "vectors": row["vectors"]} | block.stored()])

    return reassign


def moved_centroids(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The exact mean of each cluster, rounded down by component; a centroid without vectors stays."""
    sums = blocks.select(F.posexplode("sums").alias("place", "x")).groupBy("place").agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("x"))
    totals = np.array([int(r["x"]) for r in sums.orderBy("place").collect()], object).reshape(len(centroids), -1)
    return np.array([row[:-1] // row[-1] if row[-1] else old for row, old in zip(totals, centroids)], np.int64)


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, seed: int = 1, size: int = 64, scale: float = 64,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, list[list[int]]]:
    """Rows of vec_id, cluster and (squared) distance, and the final centroids.

    Vectors of another size than `size`, or with null, infinite or NaN components, are left
    out; of the others, floor(scale * x) counts. The first centroids are the k vectors with
    the smallest SHA-256 of "seed:vec_id", or all if there are fewer. In each round, vectors
    go to the nearest centroid, and centroids to the mean of their vectors. A last assignment
    follows. Repeated rows count each; where they are the first centroids, all but one of
    these stay without vectors. Null ids count as empty strings in the draw.
    """
    id_type = vectors.schema[id_col].dataType
    sized = F.when(F.size(vector_col) == size, F.col(vector_col))
    kept = vectors.select(F.col(id_col).cast("string").alias("vec_id"), integer_vector(sized, scale).alias("vector")).dropna(subset=["vector"])
    drawn = kept.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce("vec_id", F.lit(""))), 256), "vector").limit(k)
    centroids = np.array([r["vector"] for r in drawn.collect()], np.int64).reshape(-1, size)
    closed = np.zeros(len(centroids))
    blocks = cut_lineage(kept.mapInPandas(first_blocks(centroids), STATE))
    for _ in range(rounds if len(centroids) else 0):
        new = moved_centroids(blocks, centroids)
        moves = np.sqrt(((new - centroids) ** 2).sum(axis=1))
        # A gap closes by its own centroid's move and the largest of the others'.
        others = np.array([np.delete(moves, i).max(initial=0) for i in range(len(moves))])
        centroids, closed = new, closed + (moves + others) * (1 + ROUNDING)
        blocks = cut_lineage(blocks.mapInPandas(next_blocks(centroids, closed), STATE))

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                block = Block.load(row, len(centroids))
                distance = ((block.vectors - centroids[block.clusters]) ** 2).sum(axis=1)
                yield pd.DataFrame({"vec_id": row["ids"], "cluster": block.clusters, "distance": distance})

    found = blocks.mapInPandas(unpack, "vec_id string, cluster int, distance bigint")
    return found.withColumn("vec_id", F.col("vec_id").cast(id_type)), centroids.tolist()
