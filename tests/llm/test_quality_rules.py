"""Document counts against a plain Python version, and host verdicts worked out by hand."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ratewise.llm import quality_rules as Q
from tests.llm.conftest import invented_text


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(runs)
    inside = {j for i, r in enumerate(runs) if often[r] > 1 for j in range(i, i + 5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))


def counts(row):
    return (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"])


def test_counts_of_odd_documents(spark, odd_documents, no_documents):
    rows = Q.apply_quality_rules(odd_documents).collect()
    expected = Counter((r["doc_id"], *plain(r["text"])) for r in odd_documents.collect())
    assert Counter((r["doc_id"], *counts(r)) for r in rows) == expected
    for r in rows:
        assert r["base_failed"] == (r["n_words"] < 10 or 100 * r["n_repeat_words"] > 20 * r["n_words"])
        assert not (r["kept"] and r["base_failed"])
    assert Q.apply_quality_rules(no_documents).count() == 0


def test_overlapping_repeats(spark):
    draw = random.Random(7)
    texts = [" ".join(draw.choices("a b c".split(), k=draw.randint(1, 60))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id bigint, text string, source string")
    for r in Q.measure_texts(docs).collect():
        assert counts(r) == plain(texts[r["doc_id"]])


def test_bad_host_takes_its_documents_along(spark):
    draw = random.Random(1)
    good = lambda: invented_text(draw, 40)
    rows = [(f"clean{h}", good()) for h in range(6) for _ in range(40)]
    rows += [("spam", "buy now") for _ in range(90)] + [("spam", good()) for _ in range(10)]
    rows += [("tiny", "short"), ("tiny", good()), (None, good())]
    docs = spark.createDataFrame([(i, t, h) for i, (h, t) in enumerate(rows)], "doc_id bigint, text string, source string")
    found = {r["doc_id"]: r for r in Q.apply_quality_rules(docs).collect()}
    for i, (host, text) in enumerate(rows):
        assert found[i]["kept"] == (host != "spam" and len(text) > 10), (host, text)


def test_prior_pulls_small_hosts_towards_the_average(spark):
    rows = [(f"h{i}", j < 10 + 3 * i) for i in range(10) for j in range(100)] + [("small", True)]
    flags = {r: False for r in Q.RULES}
    judged = spark.createDataFrame([{**flags, "host": h, "too_short": bad} for h, bad in rows])
    share = {r["host"]: r["too_short_share"] for r in Q.judge_hosts(judged).collect()}
    assert share["h0"] < share["h9"] < share["small"] < 0.9
    assert share["h9"] == pytest.approx(0.37, abs=0.03)
