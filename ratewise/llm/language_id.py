"""Language identification by rank-order profiles of character n-grams.

Each language has a profile: its most frequent n-grams in order. A text gets
the language whose profile is nearest by out-of-place distance, the sum over
the text's own most frequent n-grams of how far each stands from its place in
the profile.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
SIZES = (1, 2, 3)
TOP = 300
#: Characters that are counted in one go, which bounds the memory for very long texts.
PIECE = 1 << 20
NOT_LETTERS = re.compile(r"[\W\d_]+")


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of the n-grams inside words, a space marking each word's start and end."""
    words = NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    if not any(map(str.isalpha, words)):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    letters = np.frombuffer(f" {words} ".encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    parts = []
    for at in range(0, len(letters), PIECE):
        some = letters[at : at + PIECE + max(SIZES) - 1]
        codes = []
        for n in SIZES:
            last = min(PIECE, len(some) - n + 1)
            if last <= 0:
                continue
            code = np.zeros(last, np.int64)
            inside = np.ones(last, bool)
            for j in range(n):
                code = (code << 21) | some[j : j + last]
                if 0 < j < n - 1 or n == 1:
                    inside &= some[j : j + last] != 32
            codes.append(code[inside])
        parts.append(np.unique(np.concatenate(codes), return_counts=True))
    if len(parts) == 1:
        return parts[0]
    codes, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return codes, np.bincount(place, np.concatenate([p[1] for p in parts])).astype(np.int64)


def top_ngrams(text: str | None, top: int = TOP) -> np.ndarray:
    """The text's most frequent n-grams, most frequent first, ties by code."""
    codes, counts = ngram_counts(text)
    return codes[np.argsort(-counts, kind="stable")[:top]]


def train_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_docs: int = 5000,
                   top: int = TOP) -> dict[str, list[int]]:
    """The profile of every language in `lang_col`, from about `sample_docs` different texts of each at most.

    The sample is drawn by a hash of the text, and a repeated text counts once. Rows with a
    null text or language are left out. The driver gets `top` numbers per language.
    """
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    labelled = labelled.withColumn("hash", F.xxhash64("text"))
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.approx_count_distinct("hash").alias("n")).collect()}
    if not sizes:
        return {}
    # A share of all hashes, in steps so fine that it is never rounded to nothing.
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample_docs / max(n, 1)))])
    sample = labelled.filter(F.shiftrightunsigned("hash", 1) / 2.0**63 <= share[F.col("lang")]).dropDuplicates(["lang", "hash"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                seen = [ngram_counts(t) for t in texts]
                codes, place = np.unique(np.concatenate([c for c, _ in seen]), return_inverse=True)
                total = np.bincount(place, np.concatenate([n for _, n in seen]), len(codes)).astype(np.int64)
                yield pd.DataFrame({"lang": lang, "gram": codes, "n": total})

    grams = sample.select("text", "lang").mapInPandas(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    best = grams.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= top)
    profiles: dict[str, list[int]] = {lang: [] for lang in sorted(sizes)}
    for r in best.orderBy("lang", "place").collect():
        profiles[r["lang"]].append(r["gram"])
    return {lang: grams for lang, grams in profiles.items() if grams}


class Profiles:
    """Places of all languages' n-grams in one table, for looking up a text's n-grams at once."""

    def __init__(self, profiles: dict[str, list[int]], top: int = TOP):
        self.langs, self.top = list(profiles), top
        self.grams = np.unique(np.concatenate([np.asarray(g, np.int64) for g in profiles.values()] or [np.empty(0, np.int64)]))
        self.places = np.full((len(self.langs), len(self.grams) + 1), -1, np.int64)
        for i, grams in enumerate(profiles.values()):
            self.places[i, np.searchsorted(self.grams, np.asarray(grams, np.int64))] = np.arange(len(grams))

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The nearest language (the first by name among equals) and its closeness from 0 to 1."""
        own = top_ngrams(text, self.top)
        if not len(own) or not self.langs:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.grams, own)
        at[np.append(self.grams, -1)[at] != own] = len(self.grams)
        places = self.places[:, at]
        distance = np.where(places < 0, self.top, np.minimum(np.abs(places - np.arange(len(own))), self.top)).sum(axis=1)
        best = int(distance.argmin())
        return self.langs[best], float(1 - distance[best] / (self.top * len(own)))


def identify_language(text: Column, profiles: dict[str, list[int]], top: int = TOP) -> Column:
    """A struct of lang_pred and score for each text.

    Texts that are null or hold no letter get "und" and a score of 0, as does
    every text if there are no profiles. Only the text is looked at.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = Profiles(profiles, top)
        for texts in batches:
            yield pd.DataFrame([table.nearest(t) for t in texts], columns=["lang_pred", "score"])

    return predict(text)
