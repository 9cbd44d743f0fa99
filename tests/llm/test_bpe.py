"""Encoding against the tiktoken library, and exact round trips."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from ratewise.llm import bpe
from ratewise.llm.pieces import tokenizer_path

RANKS = tokenizer_path("byte_bpe_50k.tiktoken")


def test_ids_and_round_trip(spark, odd_documents, no_documents):
    encoded = bpe.encode_texts(odd_documents, RANKS, decoded=True)
    rows = encoded.withColumn("later", bpe.decode_tokens(F.col("token_ids"), RANKS)).collect()
    texts = sorted(((r["doc_id"] is None, r["doc_id"] or 0, r["text"] or "") for r in odd_documents.collect()))
    assert len(rows) == len(texts)
    library = bpe.load_encoding(RANKS)
    for row, (_, doc_id, text) in zip(sorted(rows, key=lambda r: (r["doc_id"] is None, r["doc_id"] or 0)), texts):
        assert (row["doc_id"] or 0) == doc_id
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == bytes(row["later"]) == text.encode()
        assert row["n_tokens"] == len(row["token_ids"]) // 4
    assert bpe.encode_texts(no_documents, RANKS).count() == 0


def test_blocks_bound_their_characters():
    batch = pd.DataFrame({"text": ["x" * 10_000_000, None, "y" * 10_000_000, "z" * 30_000_000, "end"]})
    sizes = [len(b) for b in bpe.blocks([batch])]
    assert sizes == [2, 1, 2]
