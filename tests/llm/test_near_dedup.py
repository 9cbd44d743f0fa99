"""Near-duplicate classes against all pairs of texts."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from ratewise.llm import near_dedup as N
from tests.llm.conftest import invented_text

EVEN = np.ones(N.SLOTS, np.float32)


def edited(draw, text, changes):
    words = text.split()
    for at in draw.sample(range(len(words)), changes):
        words[at] = invented_text(draw, 1) + "x"
    return " ".join(words)


def test_samples_agree_as_often_as_texts_are_similar():
    draw = random.Random(1)
    agreed = expected = 0
    for _ in range(200):
        a = invented_text(draw, 120)
        b = edited(draw, a, 4)
        same = np.array(N.band_keys(a, EVEN)) == np.array(N.band_keys(b, EVEN))
        agreed += same.mean()
        expected += N.weighted_jaccard(N.weighted(a, EVEN), N.weighted(b, EVEN)) ** N.ROWS
    assert agreed / 200 == pytest.approx(expected / 200, abs=0.03)


def test_weighted_jaccard_by_hand():
    a = (np.array([1, 2, 3], np.uint64), np.array([1.0, 2.0, 1.0]))
    b = (np.array([2, 3, 4], np.uint64), np.array([1.0, 3.0, 1.0]))
    assert N.weighted_jaccard(a, b) == pytest.approx(2 / 7)


def classes(texts, similar):
    name = {t: t for t in texts}

    def root(t):
        while name[t] != t:
            t = name[t]
        return t

    for a, b in similar:
        name[root(a)] = root(b)
    return {t: root(t) for t in texts}


def test_classes_equal_those_of_all_pairs(spark):
    """Groups of copies, groups that only share a long passage, and loners."""
    draw = random.Random(2)
    texts = [invented_text(draw, 100) for _ in range(40)]
    for source in texts[:8]:
        texts += [edited(draw, source, draw.randint(0, 2)) for _ in range(12)]
    shared = invented_text(draw, 70)
    texts += [f"{shared} {invented_text(draw, 25)}" for _ in range(25)]
    texts += [edited(draw, texts[-1], 1), "three short words", "Three short, words!", "three short words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rarity = N.rarity_weights(docs, "text")
    sets = [N.weighted(t, rarity) for t in texts]
    similar = [(i, j) for i, j in combinations(range(len(texts)), 2) if N.weighted_jaccard(sets[i], sets[j]) >= 0.8]
    expected = classes(range(len(texts)), similar)
    smallest = {}
    for i in range(len(texts)):
        smallest.setdefault(expected[i], i)
    rows = N.near_duplicate_classes(docs).collect()
    assert {r["doc_id"]: r["class_id"] for r in rows} == {i: smallest[expected[i]] for i in range(len(texts))}
    kept = sorted(r["doc_id"] for r in N.keep_first_of_class(docs).collect())
    assert kept == sorted(smallest.values())


def test_pairs_are_found_among_thousands_that_share_a_passage(spark):
    """Every text has a twin of little over 0.8 and is unlike all others, though most of its words are theirs too."""
    draw = random.Random(4)
    shared = invented_text(draw, 75)
    texts = []
    for _ in range(1500):
        own = invented_text(draw, 24)
        texts += [f"{shared} {own}", f"{shared} {edited(draw, own, 2)}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rarity = N.rarity_weights(docs, "text")
    sets = [N.weighted(t, rarity) for t in texts]
    keys = [N.band_keys(t, rarity) for t in texts]
    met = [any(x == y for x, y in zip(keys[i], keys[i + 1])) for i in range(0, len(texts), 2)]
    alike = [N.weighted_jaccard(sets[i], sets[i + 1]) >= 0.8 for i in range(0, len(texts), 2)]
    assert sum(alike) > 500
    found = {r["doc_id"]: r["class_id"] for r in N.near_duplicate_classes(docs).collect()}
    united = [found[i + 1] == i for i in range(0, len(texts), 2)]
    assert not [i for i, one in enumerate(united) if alike[i] and met[i] and not one]
    assert not [i for i, one in enumerate(united) if one and not alike[i]]


def test_odd_documents(spark, odd_documents, no_documents):
    rows = N.near_duplicate_classes(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    found = {r["doc_id"]: r["class_id"] for r in rows}
    assert found[0] == 0 and found[1] == 1 and found[4] == 4 and found[14] == 14
    kept = N.keep_first_of_class(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted((r["doc_id"] is None, r["doc_id"]) for r in kept.collect())[:5] == [(False, i) for i in range(5)]
    assert kept.count() == len({r["class_id"] for r in rows})
    assert N.near_duplicate_classes(no_documents).count() == 0
    assert N.keep_first_of_class(no_documents).count() == 0
