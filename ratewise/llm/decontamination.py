"""Benchmark decontamination by winnowing.

A run of ten words is known by its fingerprint, the smallest hash among its runs
of five, so any shared run of ten words or more has a fingerprint in common.
Fingerprints of documents and benchmark are joined, each match is checked word by
word, and neighbouring matches grow into whole shared passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.columns import fresh_name
from ratewise.llm.words import Words
from ratewise.session import cut_lineage

WINDOW = 10
GRAM = 5
#: Places of the filter that lets pass all benchmark fingerprints and few others; its size is fixed.
FILTER_BITS = 1 << 22


def fingerprints(words: Words, length: int) -> np.ndarray:
    """The fingerprint of each run of `length` words; runs shorter than WINDOW are hashed as a whole."""
    if length < WINDOW:
        return words.hashes(length)
    grams = words.hashes(GRAM)
    n = words.n - WINDOW + 1
    if n <= 0:
        return grams[:0]
    least = grams[:n]
    for j in range(1, WINDOW - GRAM + 1):
        least = np.minimum(least, grams[j : j + n])
    return least


def benchmark_windows(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The distinct runs of words to look for, with their fingerprint and the items that hold them.

    An item of fewer than WINDOW words is one run; one without words, or with a null id, has none.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, text in zip(batch["item"], batch["text"]):
                words = Words(text)
                if length := min(words.n, WINDOW):
                    prints = fingerprints(words, length)
                    yield pd.DataFrame({"item": item, "length": length, "fingerprint": prints.view(np.int64),
                                        "run": [words.run(i, length) for i in range(len(prints))]})

    items = benchmark.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).alias("text")).dropna()
    runs = items.mapInPandas(cut, "item string, length int, fingerprint bigint, run string")
    return runs.groupBy("fingerprint", "run", "length").agg(F.collect_set("item").alias("items"))


def candidate_runs(docs: DataFrame, windows: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per document its number of words and the runs whose fingerprint may be the benchmark's."""
    lengths = [r[0] for r in windows.select("length").distinct().collect()]
    places = windows.select(F.pmod("fingerprint", F.lit(FILTER_BITS)).alias("place")).distinct().toPandas()["place"]
    known = np.zeros(FILTER_BITS, bool)
    known[places.to_numpy(np.int64)] = True
    passing = docs.sparkSession.sparkContext.broadcast(np.packbits(known))

    @F.pandas_udf("n_words bigint, runs array<struct<start:int,length:int,fingerprint:bigint,run:string>>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = np.unpackbits(passing.value).astype(bool)
        for texts in batches:
            found = []
            for text in texts:
                words, runs = Words(text), []
                for length in lengths:
                    prints = fingerprints(words, length)
                    for i in np.flatnonzero(known[prints & np.uint64(FILTER_BITS - 1)]).tolist():
                        runs.append((i, length, int(prints.view(np.int64)[i]), words.run(i, length)))
                found.append((words.n, runs))
            yield pd.DataFrame(found, columns=["n_words", "runs"])

    return docs.select(
        F.col(id_col).alias("doc_id"), F.md5(text_col).alias("text_key"), search(text_col).alias("found")
    ).select("doc_id", "text_key", "found.*")


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, spans and items.

    `spans` are the shared passages as word positions [start, end), `n_hit` the
    words in them, `items` the sorted ids of the benchmark items concerned.
    Equal texts are compared once, whatever their number. Null and empty texts
    have no words and no hits; repeated rows each get their row.
    """
    windows = cut_lineage(benchmark_windows(benchmark, item_id_col, item_text_col))
    searched = cut_lineage(candidate_runs(docs, windows, id_col, text_col))
    runs = (
        searched.filter(F.size("runs") > 0).select("text_key", F.explode("runs").alias("r"))
        .select("text_key", "r.*").distinct()
    )
    hits = runs.join(windows.drop("length"), ["fingerprint", "run"]).groupBy("text_key").agg(
        F.sort_array(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end")))).alias("parts"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    # Parts in order of their start: each is joined to the last span if it begins before that ends.
    spans = F.aggregate(
        "parts",
        F.array().cast("array<struct<start:int,end:int>>"),
        lambda done, p: F.when(
            F.coalesce(p["start"] <= F.try_element_at(done, F.lit(-1))["end"], F.lit(False)),
            F.concat(
                F.slice(done, 1, F.size(done) - 1),
                F.array(F.struct(F.element_at(done, -1)["start"].alias("start"),
                                 F.greatest(F.element_at(done, -1)["end"], p["end"]).alias("end"))),
            ),
        ).otherwise(F.concat(done, F.array(p))),
    )
    passages = hits.select("text_key", spans.alias("spans"), "items")
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return searched.drop("runs").join(passages, "text_key", "left").select(
        "doc_id", "n_words", F.coalesce(n_hit, F.lit(0).cast("bigint")).alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"), F.coalesce("items", F.array()).alias("items"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs` whose text shares no passage with the benchmark; null texts stay."""
    key = fresh_name(docs, "text_key")
    found = find_contamination(docs.withColumn(key, F.md5(text_col)), benchmark, id_col=key, text_col=text_col)
    bad = found.filter(F.col("n_hit") > 0).select(F.col("doc_id").alias(key)).distinct()
    return docs.withColumn(key, F.md5(text_col)).join(bad, key, "left_anti").select(*docs.columns)
