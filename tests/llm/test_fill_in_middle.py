"""Cuts at line ends against plain slicing, and texts restored from every form."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from ratewise.llm import fill_in_middle as M


def plainly(doc_id, text, percent=100, spm=50):
    """Form, sizes and output by cutting a list of lines."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or any(m in text for m in M.MARKS) or c % 100 >= percent:
        return len(lines), "plain", None, None, text
    first, last = sorted((a % (len(lines) + 1), b % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:first]), "".join(lines[first:last]), "".join(lines[last:])
    if d % 100 < spm:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def held_against_slicing(docs, **settings):
    texts = [(r["doc_id"], r["text"]) for r in docs.collect()]
    rows = M.fill_in_middle(docs, **{{"percent": "percent", "spm": "suffix_first_percent"}[k]: v for k, v in settings.items()})
    found = rows.withColumn("restored", M.restore_text(F.col("output"), F.col("form"))).collect()
    got = [(r["doc_id"], r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"], r["restored"]) for r in found]
    assert sorted(got, key=str) == sorted(((i, *plainly(i, t, **settings), t or "") for i, t in texts), key=str)
    return {r["form"] for r in found}


def test_odd_documents(spark, odd_documents, no_documents):
    assert held_against_slicing(odd_documents) == {"plain", "psm", "spm"}
    assert M.fill_in_middle(no_documents).count() == 0


def test_shares_and_texts_with_marks(spark):
    draw = random.Random(3)
    pieces = ["a", "ü", "数据", "😀", "\n", "\n\n", "\r\n", " ", "<", "<P", "P>", "S>", "<P>", "<M"]
    texts = ["".join(draw.choices(pieces, k=draw.randint(0, 25))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert held_against_slicing(docs, percent=60, spm=20) == {"plain", "psm", "spm"}


def test_blocks_of_any_size_give_the_same_cuts(monkeypatch):
    text = "".join(random.Random(1).choices(["ab", "é", "数\n", "😀", "\n"], k=3000))
    ends = [0]
    for line in re.findall(r"[^\n]*\n|[^\n]+", text):
        ends.append(ends[-1] + len(line))
    for size in (1, 3, 64, 1 << 20):
        monkeypatch.setattr(M, "BLOCK", size)
        tree = M.LineTree(text)
        assert (tree.n_lines, tree.n_chars) == (len(ends) - 1, len(text))
        assert [tree.end_of(i) for i in range(len(ends))] == ends


def test_other_columns_stay(spark):
    docs = spark.createDataFrame([(1, "a\nb", "mine", 7)], "doc_id bigint, text string, cuts string, N int")
    row = M.fill_in_middle(docs).first().asDict()
    assert row["cuts"] == "mine" and row["n"] == 2 and "N" not in row


def test_marks_must_be_told_apart():
    for marks in (("<P>", "<P>", "<M>"), ("ab", "bc", "x"), ("", "a", "b"), ("aba", "x", "y"), ("<a>x", "<a>", "b")):
        with pytest.raises(ValueError, match="marks"):
            M.check_marks(marks)
    M.check_marks(M.MARKS)
