"""URL rules by hand, name segmentation against all splits, and the classifier on planted words."""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import functions as F

from ratewise.llm import url_filter as U

RULES = [("allow", "com", "/"), ("block", "bad.com", "/x/"), ("allow", "www.bad.com", "/x/")]


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, url string, html string, name string, words string")


def test_hosts_paths_and_rules(spark):
    urls = {
        None: ("", "", None), "no scheme": ("", "", None), "http://A.COM": ("a.com", "", None),
        "http://a.com/": ("a.com", "/", "com/"), "https://sub.BAD.com/x/1?q=/y": ("sub.bad.com", "/x/1", "bad.com/x/"),
        "http://www.bad.com/x/#f": ("www.bad.com", "/x/", "www.bad.com/x/"), "http://notbad.com/x/": ("notbad.com", "/x/", "com/"),
        "://É.com?/x": ("É.com", "", None), "http://bad.com/X/": ("bad.com", "/X/", "com/"), "a://b://c/d": ("b:", "//c/d", None),
    }
    rows = [(i, u, None, None, None) for i, u in enumerate(urls)] * 2
    found = U.filter_urls(pages(spark, rows), RULES).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r["host"], r["path"], r["rule"]) == list(urls.values())[r["page_id"]]
        assert r["verdict"] in ("allow", "block")
    assert U.filter_urls(pages(spark, []), RULES).count() == 0


def test_best_split_of_a_name():
    words, total = {"the": 50, "rapist": 1, "therapist": 9, "pen": 20, "is": 70, "island": 5, "land": 9}, 164

    def cost(parts):
        return sum(math.log(words[p] / (total + 1)) if p in words else -math.log(total + 1) - 3.0 * len(p) for p in parts)

    for name in ("therapist", "penisland", "theland", "xyz", "islandq", "a"):
        cuts = [c for n in range(len(name)) for c in combinations(range(1, len(name)), n)]
        splits = [[name[a:b] for a, b in zip((0, *c), (*c, len(name)))] for c in cuts]
        assert cost(U.split_name(name, words, total)) == max(map(cost, splits))


def test_classifier_knows_words_inside_names(spark):
    title = "<title>cheap pills</title><title>garden books</title>"
    rows = [(i, f"http://{w}{i}.bad.com/x/", title, None, None) for i, w in enumerate(["cheappills", "cheap", "pills"] * 9)]
    rows += [(100 + i, f"http://{w}{i}.com/", "<TITLE>garden books", None, None) for i, w in enumerate(["gardenbooks", "garden", "books"] * 9)]
    rows += [(900, "http://pillscheap.org/", None, None, None), (901, "http://booksgarden.org/", None, None, None)]
    found = {r["page_id"]: r["verdict"] for r in U.filter_urls(pages(spark, rows), RULES).filter(F.col("page_id") >= 900).collect()}
    assert found == {900: "block", 901: "allow"}


def test_words_of_a_page(spark):
    html = "<head><TITLE>Cheap pills</TITLE><style>p {color: red}</style><script>\nvar hidden;</script ></head><p>at www.cheappills.com or http://x.org/buy <b>now</b>"
    row = spark.createDataFrame([(html,)], "html string").select(U.visible_words(F.col("html")).alias("words")).first()
    assert row["words"] == ["cheap", "pills", "at", "or", "now"]


def test_the_rules_own_words_do_not_count(spark):
    """All blocked pages are under .net and /es/, which says nothing about others there."""
    rows = [(i, f"http://site{i % 5}.net/es/{i}", "", None, None) for i in range(20)] + [(50 + i, f"http://home{i % 5}.com/", "", None, None) for i in range(5)]
    rows += [(100, "http://other.net/en/1", "", None, None), (101, "http://site.org/es/", "", None, None)]
    found = U.filter_urls(pages(spark, rows), [("allow", "com", "/"), ("block", "net", "/es/")]).filter(F.col("page_id") >= 100)
    assert {r["page_id"]: r["verdict"] for r in found.collect()} == {100: "allow", 101: "block"}
