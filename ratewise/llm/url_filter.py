"""URL filtering: host and path rules first, then a classifier over the words in the URL.

Host names join words without spaces. A Viterbi search splits each one into the
most probable words by their counts in the pages' texts, and multinomial naive Bayes,
trained on the pages that the rules decide, scores host and path words. Domain endings
and the words of the rules themselves don't count: they would only repeat the rules.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.session import cut_lineage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Longest name between two dots of a host; longer ones are no host names and stay whole.
LONGEST_LABEL = 63
#: A rule: verdict, host and start of the path.
Rule = tuple[str, str, str]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without "://"."""
    url = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits, the longer host first among equals; null without one."""
    name = verdict = F.lit(None).cast("string")
    for said, rule_host, rule_path in sorted(rules, key=lambda r: (len(r[1] + r[2]), len(r[1]))):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        name = F.when(fits, F.lit(rule_host + rule_path)).otherwise(name)
        verdict = F.when(fits, F.lit(said)).otherwise(verdict)
    return name, verdict


def visible_words(html: Column) -> Column:
    """The lower-case words that a page shows, without those inside URLs, where names stand unsplit."""
    shown = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>", " ")
    return F.regexp_extract_all(F.lower(F.regexp_replace(shown, r"\S*(://|www\.)\S*", " ")), F.lit(r"([a-z]{2,63})"), 1)


def split_name(name: str, words: dict[str, int], total: int) -> list[str]:
    """The most probable split of `name` into words; unknown pieces cost more the longer they are."""
    best, cut = [0.0] + [-math.inf] * len(name), [0] * (len(name) + 1)
    for end in range(1, len(name) + 1):
        for start in range(end):
            piece = name[start:end]
            n = words.get(piece)
            cost = math.log(n / (total + 1)) if n else -math.log(total + 1) - 3.0 * len(piece)
            if best[start] + cost > best[end]:
                best[end], cut[end] = best[start] + cost, start
    out, end = [], len(name)
    while end:
        out.append(name[cut[end] : end])
        end = cut[end]
    return out[::-1]


def segment_names(names: DataFrame, word_counts: DataFrame) -> DataFrame:
    """One row per distinct `name` with its words.

    The substrings of each name are joined with the counted words, so that the
    search sees just the words that can occur in it and no word list is sent around.
    """
    total = word_counts.agg(F.sum("n")).first()[0] or 0
    n = F.length("name")
    spans = names.filter(n.between(1, LONGEST_LABEL)).distinct().withColumn("start", F.explode(F.sequence(F.lit(1), n)))
    pieces = spans.select(
        "name", F.explode(F.transform(F.sequence(F.lit(1), n - F.col("start") + 1), lambda k: F.col("name").substr(F.col("start"), k))).alias("word")
    )
    known = pieces.distinct().join(word_counts, "word", "left").groupBy("name").agg(
        F.collect_list(F.when(F.col("n").isNotNull(), F.struct("word", "n"))).alias("known")
    )

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [split_name(s, {w["word"]: w["n"] for w in known}, total) for s, known in zip(batch["name"], batch["known"])]
            yield pd.DataFrame({"name": batch["name"], "words": words})

    return known.mapInPandas(split, "name string, words array<string>")


def filter_urls(pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url",
                html_col: str = "html") -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict and block_score.

    The longest fitting rule decides. The other pages are blocked if the
    log-odds of blocking, from the words of their URL, exceed zero. Both verdicts
    count as equally likely beforehand, since how often the rules block says nothing
    about other sites. So a URL without known words is allowed, and every page is as
    long as the rules block no page to learn from. Null URLs have an empty host
    and path. Repeated rows each get their row.
    """
    host, path = host_and_path(F.col(url_col))
    split = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    urls = split.withColumns({"rule": rule, "ruled": verdict})

    ruled_words = F.array(*map(F.lit, sorted({w for _, *parts in rules for part in parts for w in re.findall("[a-z]+", part.lower())} | {""})))
    names = lambda: F.array_except(F.split(F.regexp_replace("host", r"\.?[^.]*$", ""), r"[^a-z]+"), ruled_words)
    path_words = F.filter(F.regexp_extract_all(F.translate("path", UPPER, LOWER), F.lit(r"([a-z]+)"), 1), lambda w: ~F.array_contains(ruled_words, w))
    counts = cut_lineage(pages.select(F.explode(visible_words(F.col(html_col))).alias("word")).groupBy("word").agg(F.count("*").alias("n")))
    segments = segment_names(urls.select("host").distinct().select(F.explode(names()).alias("name")), counts)
    hosts = urls.select("host").distinct().select("host", F.explode(names()).alias("name")).join(segments, "name", "left")
    host_words = hosts.groupBy("host").agg(
        F.flatten(F.collect_list(F.coalesce("words", F.array("name")))).alias("host_words")
    )
    # Pages with one host, path words and verdict score alike, so they are counted and scored as one.
    kinds = cut_lineage(
        urls.groupBy("host", path_words.alias("path_words"), "ruled").agg(F.count("*").alias("pages")).join(host_words, "host", "left")
    )
    tokens = F.concat(
        F.transform(F.coalesce("host_words", F.array().cast("array<string>")), lambda w: F.concat(F.lit("host:"), w)),
        F.transform("path_words", lambda w: F.concat(F.lit("path:"), w)),
    )
    words = kinds.select("host", "path_words", "ruled", "pages", F.explode(tokens).alias("token"))
    of = lambda said: F.coalesce(F.sum(F.when(F.col("ruled") == said, F.col("pages"))), F.lit(0))
    seen = words.groupBy("token").agg(of("block").alias("n_block"), of("allow").alias("n_allow"))
    seen = seen.filter(F.col("n_block") + F.col("n_allow") > 0)
    docs = kinds.agg(of("block").alias("block"), of("allow").alias("allow")).first()
    sums = seen.agg(F.sum("n_block").alias("block"), F.sum("n_allow").alias("allow"), F.count("*").alias("size")).first()
    size = sums["size"] or 1
    odds = seen.select(
        "token",
        (F.log((F.col("n_block") + 1) / ((sums["block"] or 0) + size)) - F.log((F.col("n_allow") + 1) / ((sums["allow"] or 0) + size))).alias("odds"),
    )
    scores = (
        words.select("host", "path_words", "token").join(odds, "token").groupBy("host", "path_words")
        .agg(F.sum("odds").alias("odds"))
    )
    score = F.coalesce("odds", F.lit(0.0))
    learned = F.when((score > 0) & F.lit(docs["block"] > 0), "block").otherwise("allow")
    return urls.withColumn("path_words", path_words).join(scores, ["host", "path_words"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"), score.alias("block_score")
    )
