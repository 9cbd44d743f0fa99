"""Shared passages against a search over all windows in plain Python."""

from __future__ import annotations

import random
import re

from ratewise.llm import decontamination as D
from tests.llm.conftest import invented_text


def words(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def plain(text, items):
    own, hit, found = words(text), set(), set()
    for item, other in items:
        theirs = words(other)
        size = min(10, len(theirs))
        windows = {tuple(theirs[i : i + size]) for i in range(len(theirs) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i : i + size]) in windows:
                hit |= {*range(i, i + size)}
                if item is not None:
                    found.add(str(item))
    return len(own), len(hit), sorted(found)


def check(spark, texts, items):
    docs = spark.createDataFrame([(i, t, "mine", "mine") for i, t in enumerate(texts)], "doc_id bigint, text string, items string, run string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    rows = D.find_contamination(docs, benchmark).collect()
    assert len(rows) == len(texts)
    items = [(i, t) for i, t in items if i is not None]
    for r in rows:
        expected = plain(texts[r["doc_id"]], items)
        assert (r["n_words"], r["n_hit"], list(r["items"])) == expected
        assert sum(s["end"] - s["start"] for s in r["spans"]) == r["n_hit"]
    return rows


def test_planted_passages(spark):
    draw = random.Random(11)
    items = [(i, invented_text(draw, draw.randint(10, 40))) for i in range(12)]
    items += [(20, "Just four short Words"), (21, ""), (22, None), (None, invented_text(draw, 20)), (23, items[0][1]), (23, items[1][1]), (24, "ö")]
    texts = [None, "", "one"]
    for _ in range(80):
        text = invented_text(draw, draw.randint(0, 60)).split()
        passage = (draw.choice(items[:12])[1]).split()
        cut = draw.randint(5, len(passage))
        text[draw.randint(0, len(text)) :][:0] = []
        at = draw.randint(0, len(text))
        texts.append(" ".join([*text[:at], *passage[:cut], *text[at:]]).replace(" ", draw.choice([" ", ", ", "\n"])).upper())
    texts += [items[3][1] + " " + items[3][1], "x just FOUR short-words", "a ö b", texts[-1], items[0][1][5:]]
    assert any(r["n_hit"] for r in check(spark, texts, items))


def test_repetitive_texts(spark):
    draw = random.Random(5)
    loop = lambda n: " ".join(draw.choices("a b".split(), k=n))
    check(spark, [loop(draw.randint(1, 80)) for _ in range(40)], [(i, loop(draw.randint(3, 30))) for i in range(6)])


def test_empty_tables_and_filtering(spark, odd_documents, no_documents):
    benchmark = spark.createDataFrame([(1, "same line same line")], "item_id bigint, text string")
    assert D.find_contamination(no_documents, benchmark).count() == 0
    assert D.find_contamination(odd_documents, benchmark.limit(0)).filter("n_hit > 0").count() == 0
    kept = D.drop_contaminated(odd_documents, benchmark)
    assert kept.columns == odd_documents.columns
    assert kept.count() == odd_documents.count() - 2
    assert kept.filter("text like 'same line%'").count() == 0
