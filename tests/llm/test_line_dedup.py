"""Widespread lines against exact counts, and what happens to texts that hold them."""

from __future__ import annotations

import random
from collections import defaultdict

from ratewise.llm import line_dedup as L
from tests.llm.conftest import invented_text


def test_spread_is_exact_near_the_limit(spark):
    draw = random.Random(3)
    rows = [(f"line {n}", f"site {s}") for n in range(80, 121) for s in draw.sample(range(1000), n)]
    docs = spark.createDataFrame(rows + rows[:2000], "text string, source string")
    found = {r["line"] for r in L.widespread_lines(docs, 100, "text", "source").collect()}
    expected = spark.createDataFrame([(f"line {n}",) for n in range(100, 121)], "text string")
    assert found == {h for r in expected.select(L.line_hashes(expected["text"]).alias("h")).collect() for h in r["h"]}


def plain(rows, min_sites):
    sites = defaultdict(set)
    for text, site in rows:
        for line in (text or "").split("\n"):
            if site is not None:
                sites[line.strip(" \t\r\x0b\x0c")].add(site)
    out = []
    for text, _ in rows:
        lines = (text or "").split("\n")
        spread = [x.strip(" \t\r\x0b\x0c") != "" and len(sites[x.strip(" \t\r\x0b\x0c")]) >= min_sites for x in lines]
        removed = sum(len(x) for x, bad in zip(lines, spread) if bad)
        out.append(text if text is None or removed > len(text) / 2 else "\n".join(x for x, bad in zip(lines, spread) if not bad))
    return out


def test_lines_leave_and_copies_stay_whole(spark):
    draw = random.Random(9)
    notices = [invented_text(draw, 6) for _ in range(4)]
    copy = "\n".join(invented_text(draw, 12) for _ in range(5))
    rows = []
    for i in range(200):
        lines = [invented_text(draw, 15) for _ in range(draw.randint(1, 6))]
        for notice in draw.sample(notices, draw.randint(0, 2)):
            lines.insert(draw.randint(0, len(lines)), notice + draw.choice(["", " ", "\r"]))
        rows.append(("\n".join(lines), f"s{i % 12}" if i % 17 else None))
    rows += [(copy, f"s{i}") for i in range(12)] + [(None, "s1"), ("", "s2"), ("\n\n", "s3")]
    docs = spark.createDataFrame([(i, *r, "mine", "mine") for i, r in enumerate(rows)], "doc_id bigint, text string, source string, text_key string, TEXT_KEY_ string")
    cleaned = L.remove_widespread_lines(docs, min_sites=10)
    assert cleaned.columns == docs.columns
    assert [r["text"] for r in cleaned.orderBy("doc_id").collect()] == plain(rows, 10)


def test_short_texts_lose_notices_and_edited_copies_stay_whole(spark):
    draw = random.Random(10)
    menu = "\n".join(invented_text(draw, 10) for _ in range(3))
    page = [invented_text(draw, 12) for _ in range(30)]
    own = [invented_text(draw, 8) for _ in range(60)]
    copies = []
    for i in range(20):
        lines = list(page)
        lines[draw.randrange(30)] = invented_text(draw, 12)
        copies.append("\n".join(lines))
    texts = [f"{menu}\n{x}" for x in own] + copies + [menu]
    docs = spark.createDataFrame([(i, t, f"s{i % 15}") for i, t in enumerate(texts)], "doc_id bigint, text string, source string")
    cleaned = [r["text"] for r in L.remove_widespread_lines(docs).orderBy("doc_id").collect()]
    assert cleaned == own + copies + [""]


def test_odd_documents(spark, odd_documents, no_documents):
    assert sorted(map(str, L.remove_widespread_lines(odd_documents).collect())) == sorted(map(str, odd_documents.collect()))
    assert L.remove_widespread_lines(no_documents).count() == 0
