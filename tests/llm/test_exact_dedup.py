"""The digest index over several loads, against dictionaries."""

from __future__ import annotations

import hashlib
from collections import Counter

from ratewise.llm import exact_dedup as D
from ratewise.session import work_path


def new_index(spark, **settings):
    path = work_path(spark, "index")
    D.create_index(spark, path, **settings)
    return path


def stored(spark, path):
    return {bytes(r["digest"]): r["keep_id"] for r in spark.table(D.open_index(spark, path)[0]).collect()}


def digest(text):
    return hashlib.sha256((text or "").encode()).digest()


def test_loads_keep_earlier_documents(spark):
    path = new_index(spark, buckets=4)
    loads = [[(i, f"text {i % 7}") for i in range(20, 40)], [(i, f"text {i % 11}") for i in range(60)], [(99, None), (98, "")]]
    expected = {}
    for rows in loads:
        load = D.text_digests(spark.createDataFrame(rows, "doc_id bigint, text string"))
        largest = {}
        for i, text in rows:
            largest[digest(text)] = max(i, largest.get(digest(text), -1))
        expected = largest | expected
        for _ in range(2):  # repeating a load changes nothing
            D.add_texts(load, path)
            assert stored(spark, path) == expected
        sizes = Counter(digest(text) for _, text in rows)
        found = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in D.find_kept(load, path).collect()}
        assert found == {i: (expected[digest(t)], sizes[digest(t)], expected[digest(t)] == i) for i, t in rows}


def test_odd_documents(spark, odd_documents, no_documents):
    path = new_index(spark)
    digests = D.text_digests(odd_documents)
    D.add_texts(digests, path)
    rows = D.find_kept(digests, path).collect()
    texts = {}
    for r in odd_documents.collect():
        texts.setdefault(digest(r["text"]), []).append(r["doc_id"])
    assert len(rows) == odd_documents.count()
    for r in rows:
        same = texts[bytes(r["digest"])]
        keep = max((i for i in same if i is not None), default=None)
        assert (r["keep_id"], r["group_size"], r["kept"]) == (keep, len(same), r["doc_id"] == keep)
    before = stored(spark, path)
    D.add_texts(D.text_digests(no_documents), path)
    assert stored(spark, path) == before and D.find_kept(D.text_digests(no_documents), path).count() == 0


def test_index_is_merged_without_a_shuffle(spark):
    path = new_index(spark, id_type="string", buckets=16)
    load = D.text_digests(spark.createDataFrame([("a", "x"), ("b", "y")], "doc_id string, text string"))
    D.add_texts(load, path)
    name, buckets = D.open_index(spark, path)
    texts = load.groupBy("digest").count().join(spark.table(name).hint("merge"), "digest", "left_anti")
    plan = texts._jdf.queryExecution().executedPlan().toString()
    assert buckets == 16 and "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 1
