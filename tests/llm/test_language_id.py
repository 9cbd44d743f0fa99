"""Language profiles: held-out accuracy on made-up languages, and texts without a language."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ratewise.llm import language_id as L

LANGUAGES = {"aa": "ta ri mo en sol ke".split(), "bb": "ßch ung ver ein tz ü".split(), "cc": "数 据 分 析 文 本".split()}


def documents(spark, seed, n):
    draw = random.Random(seed)
    word = lambda lang: "".join(draw.choices(LANGUAGES[lang], k=draw.randint(1, 4)))
    rows = [(" ".join(word(lang) for _ in range(30)), lang) for lang in LANGUAGES for _ in range(n)]
    return spark.createDataFrame(rows, "text string, lang string")


def test_held_out_accuracy(spark):
    profiles = L.train_profiles(documents(spark, 1, 60))
    assert sorted(profiles) == sorted(LANGUAGES)
    held_out = documents(spark, 2, 40)
    found = held_out.select("lang", L.identify_language(F.col("text"), profiles).alias("f")).collect()
    assert sum(r["lang"] == r["f"]["lang_pred"] for r in found) >= 0.97 * len(found)
    assert all(0 < r["f"]["score"] <= 1 for r in found)


def test_odd_documents(spark, odd_documents, no_documents):
    profiles = L.train_profiles(odd_documents)
    assert list(profiles) == ["en"]
    rows = odd_documents.select("text", L.identify_language(F.col("text"), profiles).alias("f")).collect()
    for r in rows:
        assert r["f"]["lang_pred"] == ("en" if any(map(str.isalpha, r["text"] or "")) else L.UNKNOWN), r["text"]
    assert L.train_profiles(no_documents) == {}
    assert odd_documents.select(L.identify_language(F.col("text"), {}).alias("f")).filter("f.lang_pred != 'und'").count() == 0


def test_long_texts_are_counted_whole(monkeypatch):
    text = " ".join(random.Random(4).choices(LANGUAGES["aa"], k=5000))
    whole = L.ngram_counts(text)
    monkeypatch.setattr(L, "PIECE", 100)
    pieces = L.ngram_counts(text)
    assert (whole[0] == pieces[0]).all() and (whole[1] == pieces[1]).all()
