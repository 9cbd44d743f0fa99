"""Token files: exact round trips, single frames, ordinary decoders and damage."""

from __future__ import annotations

import io
import random
import struct

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratewise.llm import token_files as W
from ratewise.llm.pieces import tokenizer_path
from ratewise.session import work_path
from tests.llm.conftest import invented_text

PATH = tokenizer_path("byte_bpe_50k.json")


def test_files_hold_what_the_library_gives(spark, odd_documents, no_documents):
    path = work_path(spark, "tokens")
    W.write_token_files(odd_documents, path, PATH, 2)
    rows = sorted(W.read_token_files(spark, path).collect(), key=lambda r: r["start"])
    library = Tokenizer.from_file(PATH)
    docs = odd_documents.orderBy("doc_id").collect()
    assert [r["doc_id"] for r in rows] == [d["doc_id"] for d in docs]
    start = 0
    for row, doc in zip(rows, docs):
        ids = library.encode(doc["text"] or "", add_special_tokens=False).ids + [2]
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == ids
        start += len(ids)
    empty = work_path(spark, "tokens")
    W.write_token_files(no_documents, empty, PATH, 2)
    assert W.read_token_files(spark, empty).count() == 0


def test_many_files_follow_the_order_of_ids(spark):
    draw = random.Random(2)
    docs = spark.createDataFrame([(i * 7 % 1000, invented_text(draw, 20)) for i in range(1000)], "doc_id bigint, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        path = work_path(spark, "tokens")
        W.write_token_files(docs, path, PATH, 2)
        rows = W.read_token_files(spark, path).orderBy("doc_id").collect()
        assert spark.read.parquet(f"{path}/files").count() > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [r["start"] for r in rows] == np.cumsum([0, *[r["n_tokens"] for r in rows]])[:-1].tolist()


def test_long_inputs_are_spread_over_files(spark, monkeypatch):
    documents = [(str(i), struct.pack("<I", i) * (i % 7)) for i in range(50)]
    found = [list(share) for share in W.shares(documents, 40)]
    assert [d for share in found for d in share] == documents
    assert all(sum(len(d) for _, d in share[:-1]) < 40 <= sum(len(d) for _, d in share) for share in found[:-1])
    assert [list(s) for s in W.shares([], 40)] == []


def one_file():
    out = io.BytesIO()
    documents = [(str(i), struct.pack("<I", i) * (i * 1000)) for i in range(40)]
    assert W.write_frames(out, documents) == (40, sum(range(40)) * 1000)
    return out, documents


def test_reader_opens_only_the_frames_it_needs(monkeypatch):
    out, documents = one_file()
    file = W.TokenFile(out)
    opened = []
    frame = W.TokenFile.frame
    monkeypatch.setattr(W.TokenFile, "frame", lambda self, i: opened.append(i) or frame(self, i))
    assert [(n, d) for n, _, d in file.documents([39, 0])] == [documents[0], documents[39]]
    assert len(opened) == 1 < len(file.sizes) - 1


def test_ordinary_decoder_reads_the_file():
    out, documents = one_file()
    whole = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(out.getvalue()), read_across_frames=True).read()
    assert whole == b"".join(d for _, d in documents)


def test_damage_is_noticed():
    out, _ = one_file()
    W.TokenFile(out).checksums[0]
    file = W.TokenFile(out)
    file.checksums[0] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        list(file.documents([1]))
