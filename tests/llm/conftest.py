"""Small documents made up for the tests, odd ones included."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, text_key string, runs string"
#: Texts that are hard to handle; all are made up.
ODD_TEXTS = [
    None, "", " ", "\n\n", "one", "One, two!", "é", "don't  we're 'r I'll 'l", "a\n\n b\t c  ", "<|endoftext|>", "x<|endoftext|>y <|end",
    "数据 データ 한국어", "😀😀 emoji 👩‍👩‍👧", " wide space ", "same line\nsame line\nsame line", "1234 5678,90",
    "     five spaces     ", "a" * 300, "word " * 3000, "\x00\x01control", "'s't're", "tail \n", "((((((((((",
]


def invented_text(draw: random.Random, words: int) -> str:
    syllables = ["ta", "ri", "mo", "en", "sol", "ke", "du", "via", "por", "el"]
    return " ".join("".join(draw.choices(syllables, k=draw.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Rows with nulls, repeats and columns whose names the operators use inside."""
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, None, "mine", None) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[4], rows[14], (None, "no id here", None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
