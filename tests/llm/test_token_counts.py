"""Prefix counts against encoding every prefix with the tokenizers library."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratewise.llm import token_counts as T
from ratewise.llm.pieces import tokenizer_path
from tests.llm.conftest import ODD_TEXTS, invented_text

PATH = tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def counted(text):
    return np.cumsum(np.frombuffer(T.remembered_steps(PATH).of_text(text), np.int8), dtype=np.int64).tolist()


@pytest.mark.parametrize("text", [t[:120] for t in ODD_TEXTS if t])
def test_every_prefix_of_odd_texts(library, text):
    assert counted(text) == [len(library.encode(text[: n + 1], add_special_tokens=False).ids) for n in range(len(text))]


def test_every_prefix_of_random_texts(library):
    draw = random.Random(3)
    for _ in range(150):
        text = "".join(draw.choice(["the", "ing", " ", " ", "\n", "'", "é", "7", "Straße", ".", "ation", "  ", "'ll", "<|", "zq", "你"]) for _ in range(25))
        assert counted(text) == [len(library.encode(text[: n + 1], add_special_tokens=False).ids) for n in range(len(text))], text


def test_rows_and_questions(spark, library, odd_documents, no_documents):
    found = odd_documents.select("text", T.count_prefixes(F.col("text"), PATH).alias("c")).select(
        "text", "c.*", T.tokens_within(F.col("c.prefix_steps"), 5).alias("first"), T.longest_prefix(F.col("c.prefix_steps"), 3).alias("fits")
    ).collect()
    assert len(found) == odd_documents.count()
    size = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    for r in found:
        text = r["text"] or ""
        assert (r["n_tokens"], r["first"]) == (size(text), size(text[:5]))
        assert r["fits"] == max(n for n in range(min(len(text), 200) + 1) if size(text[:n]) <= 3) or len(text) > 200
    assert no_documents.select(T.count_prefixes(F.col("text"), PATH)).count() == 0


def test_long_text(library):
    text = invented_text(random.Random(1), 50_000)
    assert counted(text)[-1] == len(library.encode(text, add_special_tokens=False).ids)
