"""The merge tree of single-linkage clustering.

Two clusters are as far apart as their closest members, so only pairs matter whose ends no
chain of closer pairs connects. Each task drops all others of its share, in bounded memory.
The few that are left of all shares give the order of merges.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR = "left string, right string, distance double"


class Clusters(dict):
    """The cluster of every name, called by its smallest member. Names that were never merged are their own."""

    def find(self, name: str) -> str:
        top = name
        while (above := self.get(top, top)) != top:
            top = above
        while name != top:
            self[name], name = top, self.get(name, name)
        return top

    def merge(self, a: str, b: str) -> None:
        a, b = self.find(a), self.find(b)
        self[max(a, b)] = min(a, b)


def needed_pairs(pairs: pd.DataFrame) -> pd.DataFrame:
    """The pairs whose ends are not connected by closer pairs; equally close ones all stay."""
    clusters, kept = Clusters(), []
    for _, equal in pairs.sort_values("distance").groupby("distance", sort=False):
        new = equal[[clusters.find(a) != clusters.find(b) for a, b in zip(equal["left"], equal["right"])]]
        for a, b in zip(new["left"], new["right"]):
            clusters.merge(a, b)
        kept.append(new)
    return pd.concat(kept) if kept else pairs


def needed_of_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    kept = None
    for batch in batches:
        kept = needed_pairs(batch if kept is None else pd.concat([kept, batch]))
    if kept is not None:
        yield kept


def merges_in_order(pairs: pd.DataFrame) -> Iterator[tuple[int, str, str, float, int]]:
    """step, left, right, distance and size of each merge.

    Among equally close clusters, the pair with the smallest left name comes first, then
    the one with the smallest right name. So the first cluster takes in its neighbours by
    name, and theirs, before the next one gets its turn.
    """
    clusters, sizes, step = Clusters(), defaultdict(lambda: 1), 0
    for distance, equal in pairs.sort_values("distance").groupby("distance", sort=False):
        near = defaultdict(set)
        for a, b in zip(equal["left"], equal["right"]):
            a, b = clusters.find(a), clusters.find(b)
            if a != b:
                near[a].add(b)
                near[b].add(a)
        for first in sorted(near):
            if clusters.find(first) != first:
                continue
            waiting = list(near[first])
            heapify(waiting)
            while waiting:
                other = heappop(waiting)
                if clusters.find(other) == first:
                    continue
                clusters.merge(first, other)
                sizes[first] += sizes[other]
                step += 1
                yield step, first, other, float(distance), sizes[first]
                for more in near[other]:
                    heappush(waiting, more)


def merge_tree(distances: DataFrame) -> DataFrame:
    """step, left, right, distance and size of all merges, from the distances of all pairs (left, right, distance).

    The driver gets about one pair per name, as the tree has one merge fewer than there are
    names; ties add the pairs that tie.
    """
    few = distances.select("left", "right", F.col("distance").cast("double").alias("distance")).mapInPandas(needed_of_task, PAIR)
    pairs = few.coalesce(1).mapInPandas(needed_of_task, PAIR).toPandas()
    return distances.sparkSession.createDataFrame(
        list(merges_in_order(pairs)), "step int, left string, right string, distance double, size bigint"
    )
