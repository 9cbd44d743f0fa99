"""Text quality rules per document, and a verdict per host from the share of its documents that break them.

A host is judged by each rule separately. The observed share of failing
documents is shrunk towards the average host with a beta prior fitted to all
hosts, so that a host with three documents is not condemned by two of them.
Everything runs as DataFrame expressions over whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.session import cut_lineage

WINDOW = 5
SPACE = r"[\x20\x09-\x0D]+"
RULES = ("too_short", "repetitive", "symbol_heavy", "repeated_lines")


def measure_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """One row per document with the counts that the rules use. A null text counts as an empty one."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    with_words = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(host_col).cast("string").alias("host"),
        text.alias("text"),
        F.array_remove(F.split(text, SPACE), "").alias("words"),
    )
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    run_starts = F.when(F.size("words") >= WINDOW, F.sequence(F.lit(0), F.size("words") - WINDOW))
    gram = lambda i: F.xxhash64(*[F.get(F.col("words"), i + j) for j in range(WINDOW)])
    measured = with_words.select(
        "doc_id",
        "host",
        F.size("words").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        lines.alias("lines"),
        F.coalesce(F.transform(run_starts, gram), F.array().cast("array<bigint>")).alias("grams"),
    )
    # Runs that occur again, if there are any: sorted by hash, equal ones stand next to each other.
    runs = measured.withColumn(
        "runs",
        F.when(
            F.size(F.array_distinct("grams")) < F.size("grams"),
            F.sort_array(F.transform("grams", lambda g, i: F.struct(g.alias("g"), i.alias("i")))),
        ),
    )
    like = lambda x, i: F.coalesce(x["g"] == F.get(F.col("runs"), i)["g"], F.lit(False))
    places = runs.withColumn(
        "places",
        F.sort_array(F.array_compact(F.transform("runs", lambda x, i: F.when(like(x, i - 1) | like(x, i + 1), x["i"])))),
    )
    # In order of place, each run adds the words that the one before it did not cover.
    covered = F.aggregate(
        "places",
        F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(-WINDOW).alias("last")),
        lambda a, p: F.struct((a["n"] + F.least(p - a["last"], F.lit(WINDOW))).alias("n"), p.alias("last")),
        lambda a: a["n"],
    )
    return places.select(
        "doc_id",
        "host",
        "n_words",
        "word_chars",
        "n_symbols",
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0).cast("bigint")).alias("n_repeat_words"),
    )


def broken_rules(measured: DataFrame, min_words: int = 10, repeat_percent: int = 20, symbols_per_word: float = 0.5,
                 dup_line_share: float = 0.5) -> DataFrame:
    """Adds one boolean column per rule."""
    return measured.withColumns(
        {
            "too_short": F.col("n_words") < min_words,
            "repetitive": 100 * F.col("n_repeat_words") > repeat_percent * F.col("n_words"),
            "symbol_heavy": F.col("n_symbols") > symbols_per_word * F.col("n_words"),
            "repeated_lines": F.col("n_dup_lines") > dup_line_share * F.col("n_lines"),
        }
    )


def beta_prior(hosts: DataFrame, rule: str) -> tuple[Column, Column]:
    """Sums and spread that fit Beta(alpha, beta) to the hosts' failure shares by the method of moments."""
    share = F.col(f"n_{rule}") / F.col("n_docs")
    return F.avg(share), F.var_pop(share) - F.avg(share * (1 - share) / F.col("n_docs"))


def judge_hosts(judged: DataFrame, max_share: float = 0.5) -> DataFrame:
    """One row per host: documents, shrunk failure share of each rule, and whether the host passes.

    A host fails if more than `max_share` of its documents are expected to
    break one and the same rule. Where hosts differ no more than chance would
    make them, every host gets the average share.
    """
    hosts = judged.filter(F.col("host").isNotNull()).groupBy("host").agg(
        F.count("*").alias("n_docs"), *[F.count_if(r).alias(f"n_{r}") for r in RULES]
    )
    moments = hosts.agg(*[m.alias(f"{n}_{r}") for r in RULES for n, m in zip(("mean", "spread"), beta_prior(hosts, r))]).first()
    shares = {}
    for r in RULES:
        mean, spread = moments[f"mean_{r}"] or 0.0, moments[f"spread_{r}"] or 0.0
        if spread <= 0:
            shares[f"{r}_share"] = F.lit(float(mean))
        else:
            strength = max(mean * (1 - mean) / spread - 1, 0.0)
            shares[f"{r}_share"] = (F.col(f"n_{r}") + mean * strength) / (F.col("n_docs") + strength)
    hosts = hosts.withColumns(shares)
    return hosts.withColumn("host_kept", F.greatest(*[F.col(f"{r}_share") for r in RULES]) <= max_share)


def apply_quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                        max_share: float = 0.5) -> DataFrame:
    """One row per input row: doc_id, the counts, base_failed, host_kept and kept.

    A document fails on its own if it has fewer than 10 words or if more than a
    fifth of its words lie in repeated runs of five. The others share their
    host's verdict. Null or empty texts fail; a document without a host is
    judged on its own. Repeated rows each get their row, and columns of `docs`
    besides the three named ones are not looked at.
    """
    judged = cut_lineage(broken_rules(measure_texts(docs, id_col, text_col, host_col)))
    verdicts = judge_hosts(judged, max_share).select("host", "host_kept")
    failed = F.col("too_short") | F.col("repetitive")
    return judged.join(verdicts, "host", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        "host",
        F.coalesce("host_kept", F.lit(True)).alias("host_kept"),
        (~failed & F.coalesce("host_kept", F.lit(True))).alias("kept"),
    )
