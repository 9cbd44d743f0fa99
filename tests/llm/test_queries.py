"""The jobs on whole tables and the pipeline, held against what libraries and plain Python give."""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import zlib

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ratewise.llm import queries as Q
from ratewise.llm.bpe import load_ranks
from ratewise.llm.pieces import SPLIT_PATTERN, tokenizer_path


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, sf0001):
    return sf0001.replace("sf0.001", request.param)


@pytest.fixture(scope="module")
def texts(spark, tables):
    return {r["doc_id"]: r["text"] or "" for r in Q.read(spark, tables, "documents").collect()}


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def ids_as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def test_token_jobs(spark, tables, texts):
    library = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    ids = {i: library.encode(t, add_special_tokens=False).ids for i, t in texts.items()}
    counted = {tuple(r) for r in Q.count_document_tokens(spark, tables).collect()}
    assert counted == {(i, len(t.encode()), len(ids[i]), len(ids[i]) > 512) for i, t in texts.items()}
    start, expected = 0, set()
    for i in sorted(ids):
        whole = [*ids[i], 2]
        expected.add((i, start, len(whole), zlib.crc32(ids_as_bytes(whole))))
        start += len(whole)
    assert {tuple(r) for r in Q.store_document_tokens(spark, tables).collect()} == expected
    plain = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=load_ranks(tokenizer_path("byte_bpe_50k.tiktoken")), special_tokens={})
    ordinary = {i: plain.encode_ordinary(t) for i, t in texts.items()}
    encoded = {tuple(r) for r in Q.encode_and_decode_documents(spark, tables).collect()}
    assert encoded == {(i, len(o), sha256(ids_as_bytes(o)), sha256(texts[i].encode())) for i, o in ordinary.items()}


def test_archived_pages(spark, tables):
    pages = {r["page_id"]: (r["html"] or "").encode() for r in Q.read(spark, tables, "pages").collect()}
    first = {}
    for i in sorted(pages):
        first.setdefault(pages[i], i)
    digest = lambda data: base64.b32encode(hashlib.sha1(data).digest()).decode()
    expected = {(i, len(p), digest(p), "response" if first[p] == i else "revisit", None if first[p] == i else first[p]) for i, p in pages.items()}
    assert {tuple(r) for r in Q.archive_pages(spark, tables).collect()} == expected


def test_benchmark_passages(spark, tables, texts):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m.group().lower(), text or ""))
    windows = {}
    for r in Q.read(spark, tables, "benchmark").collect():
        own = words(r["text"])
        for at in range(max(len(own) - 9, min(len(own), 1))):
            windows.setdefault(tuple(own[at : at + 10]), set()).add(str(r["item_id"]))
    sizes = {len(w) for w in windows}
    for r in Q.find_benchmark_passages(spark, tables).collect():
        own, hit, items = words(texts[r["doc_id"]]), set(), set()
        for size in sizes:
            for at in range(len(own) - size + 1):
                if found := windows.get(tuple(own[at : at + size])):
                    hit.update(range(at, at + size))
                    items |= found
        assert (r["n_words"], r["n_hit"], r["n_items"], r["contaminated"]) == (len(own), len(hit), len(items), bool(hit))
        assert r["items_sha256"] == sha256(",".join(sorted(items)).encode())


def test_languages_quality_and_urls(spark, tables, texts):
    langs = {r["doc_id"]: r["lang"] for r in Q.read(spark, tables, "documents").collect()}
    found = Q.predict_document_language(spark, tables).collect()
    assert {r["doc_id"] for r in found} == set(texts)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) and 0 <= r["score"] <= 1 for r in found)
    tested = [r for r in found if r["held_out"] and langs[r["doc_id"]] and texts[r["doc_id"]].strip()]
    assert sum(r["lang_pred"] == langs[r["doc_id"]] for r in tested) >= 0.95 * len(tested) > 0
    quality = Q.judge_document_quality(spark, tables).collect()
    assert {r["doc_id"]: r["n_words"] for r in quality} == {i: len(re.findall(r"[^\x20\x09-\x0D]+", t)) for i, t in texts.items()}
    assert not any(r["kept"] and r["base_failed"] for r in quality)
    pages = Q.read(spark, tables, "pages")
    verdicts = Q.filter_page_urls(spark, tables)
    assert verdicts.count() == pages.count() and {r["verdict"] for r in verdicts.collect()} <= {"allow", "block"}


def test_copies_and_boilerplate(spark, tables, texts):
    classes = {r["doc_id"]: r["class_id"] for r in Q.group_near_duplicates(spark, tables).collect()}
    kept = {r["doc_id"]: r["keep_id"] for r in Q.deduplicate_documents(spark, tables).collect()}
    assert set(classes) == set(kept) == set(texts)
    null = {r["doc_id"] for r in Q.read(spark, tables, "documents").filter(F.col("text").isNull()).collect()}
    assert all(classes[i] == classes[k] for i, k in kept.items() if i not in null and k not in null)
    cleaned = {r["doc_id"]: r["text"] for r in Q.remove_boilerplate_lines(spark, tables).collect()}
    assert all(set((cleaned[i] or "").split("\n")) <= {*t.split("\n"), ""} for i, t in texts.items())


def test_pipeline(spark, tables):
    found = corpus_pipeline.run(spark, tables)
    docs = Q.read(spark, tables, "documents")
    assert 0.5 * docs.count() < found.count() < docs.count()
    assert found.join(docs, "doc_id", "left_anti").count() == 0


def test_stages_on_odd_documents(spark, odd_documents, no_documents, tables):
    clashing = odd_documents.withColumns({"found": F.lit("mine"), "_found": F.lit("mine")})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        for docs in (clashing, no_documents):
            found = stage(spark, docs, tables)
            assert found.columns == docs.columns and found.count() <= docs.count()
            assert found.filter(F.col("text_key") != "mine").count() == 0


def test_other_languages_are_left_out(spark, sf0001):
    docs = Q.read(spark, sf0001, "documents")
    # Made-up text, and Finnish, which is not among the languages of the table.
    texts = ["Minä asun kaupungissa, missä talvet ovat kylmiä ja pimeitä eikä aurinko juuri näy", "xq zzkw pqrt vvxk jjqz wwkx qqqz pzxk kkjq", "Was."]
    odd = spark.createDataFrame([(-i, t) for i, t in enumerate(texts, 1)], "doc_id bigint, text string")
    kept = corpus_pipeline.keep_known_languages(spark, docs.unionByName(odd, allowMissingColumns=True), sf0001)
    assert [r["doc_id"] for r in kept.filter("doc_id < 0").collect()] == [-3]
    assert kept.count() == docs.filter("text rlike '[\\\\p{L}]'").count() + 1
