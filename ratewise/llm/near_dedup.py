"""Near-duplicate texts by consistent weighted sampling.

A text is its runs of five words, weighted by how often it holds each and, mildly,
by how few texts do. Consistent weighted samples of two texts agree with a
probability equal to their weighted Jaccard similarity. Texts whose samples agree
in a whole band are compared, exactly, with the one that leads the band's group.
In groups that hold more than one kind of text, all pairs that can still be similar
are found by their rarest common shingles and compared as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.llm.columns import fresh_name
from ratewise.llm.words import Words, mix
from ratewise.session import cut_lineage, join_key_totals

SHINGLE = 5
BANDS, ROWS = 10, 3
#: Counters of document frequency. Shingles share them by hash, so their number doesn't grow with the corpus.
SLOTS = 1 << 18
#: How much of a weight depends on document frequency. With more, large groups of copies would look unlike by their few differences.
IDF_SHARE = 0.1
#: Shingles sampled in one go, which bounds the memory for very long texts.
PIECE = 1 << 13
#: Bits, in words of 64, that tell which shingles a text can hold.
BIT_WORDS = 16
#: Allowance for sums of weights that were added in another order.
ROUNDING = 1e-5

_draws = np.random.default_rng(5)
GAMMA_R, GAMMA_C = (_draws.gamma(2.0, 1.0, 1 << 16).astype(np.float32) for _ in range(2))
LOG_C = np.log(GAMMA_C)
UNIFORM = _draws.random(1 << 16, np.float32)
SEEDS = _draws.integers(1, 1 << 63, BANDS * ROWS, np.uint64)


def shingles(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of a text's runs of five words, and how often each occurs; a shorter text is one run."""
    words = Words(text)
    return np.unique(words.hashes(min(SHINGLE, words.n)) if words.n else np.empty(0, np.uint64), return_counts=True)


def rarity_weights(docs: DataFrame, text_col: str) -> np.ndarray:
    """The factor for each counter's shingles: 1 for rare ones, down to 1 - IDF_SHARE for one in every text."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, texts = np.zeros(SLOTS, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                found = shingles(text)[0]
                seen[np.unique(found & np.uint64(SLOTS - 1)).astype(np.int64)] += 1
                texts += len(found) > 0
        slots = np.flatnonzero(seen)
        yield pd.DataFrame({"slot": np.r_[-1, slots], "n": np.r_[texts, seen[slots]]})

    counts = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "slot int, n bigint")
    total = counts.groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    seen = np.ones(SLOTS + 1)
    seen[total["slot"].to_numpy(np.int64)] = total["n"]
    texts = max(seen[-1], 2)
    return (1 - IDF_SHARE + IDF_SHARE * np.log(texts / np.clip(seen[:-1], 1, texts)) / np.log(texts)).astype(np.float32)


def weighted(text: str | None, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, times = shingles(text)
    return found, times * rarity[(found & np.uint64(SLOTS - 1)).astype(np.int64)]


def band_keys(text: str | None, rarity: np.ndarray) -> list[int] | None:
    """A key per band of improved consistent weighted samples; none for a text without words."""
    found, weights = weighted(text, rarity)
    if not len(found):
        return None
    least = np.full(len(SEEDS), np.inf, np.float32)
    samples = np.zeros(len(SEEDS), np.uint64)
    for at in range(0, len(found), PIECE):
        some = found[at : at + PIECE]
        bits = mix(some[None, :] ^ SEEDS[:, None])
        draw = lambda table, shift: table[(bits >> np.uint64(shift)).astype(np.uint16)]
        r, beta = draw(GAMMA_R, 0), draw(UNIFORM, 16)
        level = np.floor(np.log(weights[at : at + PIECE]).astype(np.float32) / r + beta)
        size = draw(LOG_C, 32) - r * (level - beta + 1)
        best = size.argmin(axis=1)
        rows = np.arange(len(SEEDS))
        better = size[rows, best] < least
        least[better] = size[rows, best][better]
        chosen = mix(some[best] ^ mix(level[rows, best].astype(np.int64).view(np.uint64) + np.uint64(1)))
        samples[better] = chosen[better]
    keys = np.zeros(BANDS, np.uint64)
    for row in samples.reshape(BANDS, ROWS).T:
        keys = mix(keys * np.uint64(31) + row)
    return keys.view(np.int64).tolist()


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Sum of the smaller weights by that of the larger ones."""
    _, in_a, in_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][in_a], b[1][in_b]).sum()
    return float(shared / (a[1].sum() + b[1].sum() - shared))


def similarity(leader: Column, leader_text: Column, text: Column, rarity: Broadcast) -> Column:
    """Weighted Jaccard similarity of two texts; the last leader's shingles are kept for the next row."""

    @F.pandas_udf("double")
    def compare(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        last, known = None, None
        for batch in batches:
            found = []
            for key, first, second in zip(*batch):
                if key != last:
                    last, known = key, weighted(first, rarity.value)
                found.append(weighted_jaccard(known, weighted(second, rarity.value)))
            yield pd.Series(found, dtype="float64")

    return compare(leader, leader_text, text)


def group_members(keyed: DataFrame) -> DataFrame:
    """A row per band and text that shares the band's key with others, with the text that leads them.

    Copies of a text differ in places of their own, so the text that most of them
    are like has the most common keys. It leads.
    """
    rows = keyed.select("text_key", F.posexplode("bands").alias("band", "group"))
    sizes = rows.groupBy("band", "group").agg(F.count("*").alias("n")).filter(F.col("n") > 1)
    shared = rows.join(sizes, ["band", "group"])
    # A text has a place in each band at most.
    central = shared.groupBy("text_key").agg(F.sum("n").alias("centrality"), F.collect_list(F.struct("band", "group")).alias("places"))
    shared = cut_lineage(central.select("text_key", "centrality", F.explode("places").alias("place")).select("text_key", "centrality", "place.*"))
    leaders = shared.groupBy("band", "group").agg(F.max(F.struct("centrality", "text_key"))["text_key"].alias("leader"))
    return shared.drop("centrality").join(leaders, ["band", "group"]).filter(F.col("text_key") != F.col("leader"))


def compare_pairs(pairs: DataFrame, texts: DataFrame, rarity: Broadcast) -> DataFrame:
    """`pairs` (leader, text_key) with the similarity of their texts as `alike`."""
    leaders = texts.select(F.col("text_key").alias("leader"), F.col("text").alias("leader_text"))
    both = pairs.join(texts, "text_key").join(leaders, "leader")
    return cut_lineage(both.select("leader", "text_key", similarity(F.col("leader"), F.col("leader_text"), F.col("text"), rarity).alias("alike")))


def undecided_texts(members: DataFrame, compared: DataFrame, threshold: float) -> DataFrame:
    """The text_key of texts that may be similar to one of their group other than its leader, without a link through it.

    One of such two texts is unlike the leader. As distances obey the triangle
    inequality, the other can't be much closer to the leader than the nearest of those.
    """
    after = members.join(compared, ["leader", "text_key"])
    unlike = after.filter(F.col("alike") < threshold).groupBy("band", "group").agg(F.max("alike").alias("nearest"))
    near = cut_lineage(after.join(unlike, ["band", "group"]).filter(F.col("alike") <= F.col("nearest") + 1 - threshold + ROUNDING))
    several = near.groupBy("band", "group").count().filter(F.col("count") > 1)
    return near.join(several, ["band", "group"], "left_semi").select("text_key").distinct()


def weighted_shingles(texts: DataFrame, rarity: Broadcast) -> DataFrame:
    """A row per text and distinct shingle: id, the size of the text, shingle and weight."""

    def explode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text_id, text in zip(batch["id"], batch["text"]):
                found, weights = weighted(text, rarity.value)
                yield pd.DataFrame({"id": text_id, "size": weights.sum(), "shingle": found.view(np.int64), "weight": weights})

    return cut_lineage(texts.select("id", "text").mapInPandas(explode, "id bigint, size double, shingle bigint, weight double"))


def shingle_bits(text: Column) -> Column:
    """Bits as an array of longs; one is set if the text holds a shingle of that bit."""

    def bits(text: str) -> np.ndarray:
        held = np.zeros(64 * BIT_WORDS, bool)
        held[(shingles(text)[0] % np.uint64(len(held))).astype(np.int64)] = True
        return np.packbits(held).view(np.int64)

    @F.pandas_udf("array<bigint>")
    def all_bits(texts: pd.Series) -> pd.Series:
        return texts.map(bits)

    return all_bits(text)


def central_pairs(rows: DataFrame) -> DataFrame:
    """Each text (second) with the central one (first) of all texts that share its commonest shingle.

    The central text differs least from the others on average: its weight lies in
    shingles that most of them have. Where one passage is nearly the whole of many
    texts, all of them are similar to it, so they needn't be compared in pairs.
    """
    counts = rows.groupBy("shingle").agg(F.count("*").alias("n")).filter(F.col("n") > 1).withColumn("rows", F.col("n"))
    texts = join_key_totals(rows, counts, "shingle", "rows").groupBy("id").agg(
        F.max(F.struct("n", "shingle")).alias("top"), F.sum(F.col("weight") * F.col("n")).alias("common"), F.first("size").alias("size")
    )
    placed = cut_lineage(texts.select("id", F.col("top.shingle").alias("place"), (2 * F.col("common") / F.col("top.n") - F.col("size")).alias("centrality")))
    centers = placed.groupBy("place").agg(F.count("*").alias("n"), F.max(F.struct("centrality", "id"))["id"].alias("first"))
    return join_key_totals(placed, centers, "place", "n").filter(F.col("id") != F.col("first")).select("first", F.col("id").alias("second"))


def possible_pairs(rows: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """All pairs (first, second) of texts with different hubs that can reach the threshold.

    `rows` are weighted shingles and `texts` has id, hub and shingle_bits. Texts of
    weights v and w are similar only if they share a weight of
    threshold / (1 + threshold) * (v + w). With the shingles of both in one order,
    the rarest first, such texts share one whose weight, together with that of all
    after it, comes to as much in either text. Only shingles that stand under several
    hubs count. A long passage that many texts share comes last in the order, so it
    brings only those together of which it is nearly the whole. Of these, the bits
    rule out most pairs that differ in too many shingles.
    """
    rows = cut_lineage(rows.join(texts.select("id", "hub"), "id"))
    by_hub = rows.groupBy("shingle", "hub").agg(F.count("*").alias("n"))
    spread = by_hub.groupBy("shingle").agg(F.sum("n").alias("n"), F.count("*").alias("hubs"), F.max_by("hub", "n").alias("main_hub"))
    spread = spread.filter(F.col("hubs") > 1).select("shingle", "n", "main_hub", F.col("n").alias("rows"))
    commonest_first = Window.partitionBy("id").orderBy(F.desc("n"), "shingle").rowsBetween(Window.unboundedPreceding, 0)
    reach = join_key_totals(rows, spread, "shingle", "rows").withColumn("reach", F.sum("weight").over(commonest_first) * (1 + ROUNDING))
    reach = reach.filter(F.col("reach") >= threshold * F.col("size")).select("shingle", "id", "hub", "size", "reach", "main_hub")
    reach = cut_lineage(reach.join(texts.select("id", "bits"), "id"))
    # Of two texts with different hubs, one at least isn't under the shingle's main hub.
    a, b = reach.filter(F.col("hub") != F.col("main_hub")).alias("a"), reach.alias("b")
    least = threshold / (1 + threshold) * (F.col("a.size") + F.col("b.size"))
    only_in_a = reduce(add, (F.bit_count(F.col("a.bits")[i].bitwiseAND(F.bitwise_not(F.col("b.bits")[i]))) for i in range(BIT_WORDS)))
    # No shingle weighs less than 1 - IDF_SHARE.
    can_share = F.col("a.size") * (1 + ROUNDING) - (1 - IDF_SHARE) * only_in_a
    unlinked = (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.hub") != F.col("b.hub"))
    met = a.join(b, unlinked & (F.least("a.reach", "b.reach") >= least) & (can_share >= least))
    return met.select(F.least("a.id", "b.id").alias("first"), F.greatest("a.id", "b.id").alias("second")).distinct()


def similar_pairs(keyed: DataFrame, texts: DataFrame, rarity: Broadcast, threshold: float) -> DataFrame:
    """Links (leader, text_key) between different texts of at least the given similarity.

    `keyed` has text_key and bands, one row per text; `texts` has text_key and text.
    Any two similar texts that share a band are linked, directly or through others.
    """
    members = cut_lineage(group_members(keyed))
    pairs = members.select("leader", "text_key").distinct()
    keys = pairs.select("text_key").union(pairs.select("leader")).distinct()
    wanted = cut_lineage(texts.join(keys, "text_key", "left_semi").dropDuplicates(["text_key"]))
    compared = compare_pairs(pairs, wanted, rarity)
    links = compared.filter(F.col("alike") >= threshold).select("leader", "text_key")
    undecided = cut_lineage(wanted.join(undecided_texts(members, compared, threshold), "text_key").withColumn("id", F.xxhash64("text_key")))
    rows = weighted_shingles(undecided, rarity)

    def similar(found: DataFrame) -> DataFrame:
        named = found.join(undecided.select(F.col("id").alias("first"), F.col("text_key").alias("leader")), "first").join(
            undecided.select(F.col("id").alias("second"), "text_key"), "second"
        )
        alike = compare_pairs(named.select("leader", "text_key"), undecided, rarity)
        return alike.filter(F.col("alike") >= threshold).select("leader", "text_key")

    links = links.union(similar(central_pairs(rows)))
    # Texts that links connect already needn't be compared.
    placed = cut_lineage(undecided.join(connected_classes(links), "text_key", "left").select(
        "id", F.xxhash64(F.coalesce("class", "text_key")).alias("hub"), shingle_bits("text").alias("bits")
    ))
    links = links.union(similar(possible_pairs(rows, placed, threshold)))
    return links.select(F.least("leader", "text_key").alias("leader"), F.greatest("leader", "text_key").alias("text_key")).distinct()


def connected_classes(links: DataFrame) -> DataFrame:
    """The smallest text_key that links lead to, for every linked text.

    Each round passes the smallest name to the neighbours and then on to whoever
    bears the old one; it ends when no name changes.
    """
    edges = cut_lineage(
        links.select(F.col("leader").alias("a"), F.col("text_key").alias("b"))
        .union(links.select(F.col("text_key").alias("a"), F.col("leader").alias("b"))).distinct()
    )
    names = cut_lineage(edges.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("text_key"), F.least("a", "b").alias("class")))
    while True:
        heard = edges.join(names.select(F.col("text_key").alias("b"), F.col("class").alias("near")), "b").groupBy("a").agg(F.min("near").alias("near"))
        nearer = names.join(heard.withColumnRenamed("a", "text_key"), "text_key").select(
            "text_key", F.col("class").alias("old"), F.least("class", "near").alias("class")
        )
        onward = names.select(F.col("text_key").alias("class"), F.col("class").alias("next"))
        new = cut_lineage(nearer.join(onward, "class").select("text_key", "old", F.least("class", "next").alias("class")))
        names = new.drop("old")
        if new.filter(F.col("class") != F.col("old")).isEmpty():
            return names


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: doc_id, text_key, class_id and n_links.

    `class_id` is the smallest doc_id among the texts that links of at least
    `threshold` connect, equal texts included; `n_links` counts the different texts
    that this text was found similar to. Texts without words are alike only if they
    are equal; a null text is alike to none. Null ids never name a class that has
    another.
    """
    rarity = docs.sparkSession.sparkContext.broadcast(rarity_weights(docs, text_col))

    @F.pandas_udf("array<bigint>")
    def sample(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: band_keys(t, rarity.value))

    texts = docs.select(F.md5(text_col).alias("text_key"), F.col(text_col).alias("text"))
    sampled = cut_lineage(docs.select(F.col(id_col).alias("doc_id"), F.md5(text_col).alias("text_key"), sample(text_col).alias("bands")))
    keyed = sampled.filter(F.col("bands").isNotNull()).dropDuplicates(["text_key"]).select("text_key", "bands")
    links = cut_lineage(similar_pairs(keyed, texts, rarity, threshold))
    degrees = links.select("text_key").union(links.select("leader")).groupBy("text_key").agg(F.count("*").alias("n_links"))
    classes = connected_classes(links).join(degrees, "text_key")
    named = cut_lineage(
        sampled.drop("bands").join(classes, "text_key", "left").withColumn("class", F.coalesce("class", "text_key"))
    )
    firsts = named.filter(F.col("class").isNotNull()).groupBy("class").agg(F.min("doc_id").alias("class_id"))
    return named.join(firsts, "class", "left").select(
        "doc_id", "text_key", F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"),
    )


def keep_first_of_class(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs` whose id names their class, so one document of each group stays.

    Of repeated rows with the same id and text one stays. Rows with a null text stay.
    """
    classes = near_duplicate_classes(docs, threshold, id_col, text_col)
    key, id_key = fresh_name(docs, "text_key"), fresh_name(docs, "kept_id")
    firsts = classes.filter(F.col("doc_id").eqNullSafe(F.col("class_id")) & F.col("text_key").isNotNull()).select(
        F.col("doc_id").alias(id_key), F.col("text_key").alias(key)
    ).distinct()
    keyed = docs.withColumn(key, F.md5(text_col))
    kept = keyed.join(firsts, (keyed[key] == firsts[key]) & keyed[id_col].eqNullSafe(firsts[id_key]), "left_semi")
    return kept.dropDuplicates([id_col, key]).unionByName(keyed.filter(F.col(key).isNull())).select(*docs.columns)
