"""Byte-level BPE over a corpus, encoding each different word once.

Texts are cut into words, whose places are kept aside. The words of the whole
corpus are dealt out by their hash, so every different word meets in one task and
is encoded there once. Its ids go back to the texts, which are put together again
by place. Texts travel in blocks: a block sends each of its words once, however
often it occurs.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pandas as pd
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.llm.pieces import SPLIT_PATTERN, Remembered, cut

#: Characters of text in a block.
BLOCK_CHARS = 12_000_000


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes with their ids, from lines of base 64 and a number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The encoding whose ranks are at `path`, loaded once per process."""
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=load_ranks(path), special_tokens={})


@lru_cache(maxsize=2)
def token_bytes(path: str) -> dict[int, bytes]:
    return {i: token for token, i in load_ranks(path).items()}


def decode_ids(ids: bytes, table: dict[int, bytes]) -> bytes:
    """The bytes of little-endian unsigned 32-bit token ids."""
    return b"".join(map(table.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def packed(numbers: np.ndarray) -> bytes:
    """Small 32-bit numbers, compressed byte plane by byte plane."""
    planes = np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return zstandard.ZstdCompressor(level=3).compress(planes.tobytes())


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def packed_strings(parts: list[bytes]) -> bytes:
    """Byte strings in a row, compressed together; sorted ones take least room."""
    lengths = packed(np.fromiter(map(len, parts), np.int64, len(parts)))
    return len(lengths).to_bytes(8, "little") + lengths + zstandard.ZstdCompressor(level=3).compress(b"".join(parts))


def unpacked_strings(data: bytes) -> list[bytes]:
    cut_at = 8 + int.from_bytes(data[:8], "little")
    ends = np.cumsum(unpacked(data[8:cut_at]), dtype=np.int64).tolist()
    whole = zstandard.ZstdDecompressor().decompress(data[cut_at:])
    return [whole[a:b] for a, b in zip([0, *ends], ends)]


def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows in groups of at most BLOCK_CHARS characters and one more text."""
    for batch in batches:
        group = batch["text"].str.len().fillna(0).cumsum() // BLOCK_CHARS
        yield from (rows for _, rows in batch.groupby(group, sort=False))


def words_of(text: str | None) -> list[str]:
    """The words of a text; a space in front marks the first, as no other begins with one."""
    first, *rest = cut(text or "")
    return [f" {first}", *rest]


def encode_texts(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text",
                 decoded: bool = False) -> DataFrame:
    """One row per row of `docs`: doc_id, n_tokens and token_ids, for the rank file `ranks`.

    With `decoded`, the bytes that the ids stand for are added at once, which saves
    a second pass through Python.

    `token_ids` are little-endian unsigned 32-bit integers. A null text counts as
    an empty one, which has no tokens. Repeated rows each get their row, and no
    other column is looked at.
    """
    id_type = docs.schema[id_col].dataType
    wanted = docs.select(F.col(id_col).cast("string").alias("doc_id"), F.col(text_col).alias("text"))
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = "block string, bucket int, doc_ids array<string>, sizes binary, places binary, words binary"

    def explode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get().partitionId()
        for number, rows in enumerate(blocks(batches)):
            # Texts are cut twice, since all their words at once would take more memory than the texts.
            words = sorted(set(chain.from_iterable(map(words_of, rows["text"]))))
            index = dict(zip(words, count()))
            texts = [np.fromiter(map(index.__getitem__, words_of(t)), np.int32) for t in rows["text"]]
            sizes, order = np.fromiter(map(len, texts), np.int64, len(texts)), np.concatenate(texts)
            del texts, index
            words = [w.encode("utf-8", "replace") for w in words]
            bucket = np.fromiter((zlib.crc32(w) % buckets for w in words), np.int64, len(words))
            # Numbers go by how often a word occurs, to a power of two, then by bucket: frequent words get small
            # ones, and a bucket's are mostly in a row, which both take little room.
            often = np.log2(np.bincount(order)).astype(np.int64)
            numbers = np.empty(len(words), np.int64)
            numbers[np.lexsort((bucket, -often))] = np.arange(len(words))
            by_bucket = np.lexsort((numbers, bucket))
            shares = np.split(by_bucket, np.flatnonzero(np.diff(bucket[by_bucket])) + 1)
            # The layout of the block, then its words by bucket.
            yield pd.DataFrame({
                "block": f"{task}-{number}",
                "bucket": [task % buckets, *(int(bucket[s[0]]) for s in shares)],
                "doc_ids": [rows["doc_id"].tolist(), *[None] * len(shares)],
                "sizes": [packed(sizes), *[None] * len(shares)],
                "places": [packed(numbers[order]), *(packed(np.diff(numbers[s], prepend=0)) for s in shares)],
                "words": [None, *(packed_strings([words[i] for i in s.tolist()]) for s in shares)],
            })

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(ranks)
        known = Remembered(lambda piece: np.asarray(encoding.encode_ordinary(piece), "<u4").tobytes(), 300_000)

        def ids(data: bytes) -> bytes:
            words = [w.decode() for w in unpacked_strings(data)]
            return packed_strings([known.value(w[1:]) if w[:1] == " " else known[w] for w in words])

        for batch in batches:
            yield batch.assign(words=[None if data is None else ids(data) for data in batch["words"]])

    def assemble(block: pd.DataFrame) -> pd.DataFrame:
        ids: dict[int, bytes] = {}
        for places, words in block.loc[block["words"].notna(), ["places", "words"]].itertuples(index=False):
            ids.update(zip(np.cumsum(unpacked(places), dtype=np.int64).tolist(), unpacked_strings(words)))
        layout = block[block["sizes"].notna()].iloc[0]
        order = unpacked(layout["places"])
        ends = np.cumsum(unpacked(layout["sizes"]), dtype=np.int64)
        texts = [b"".join(map(ids.__getitem__, order[a:b].tolist())) for a, b in zip(np.r_[0, ends[:-1]], ends)]
        rows = pd.DataFrame({"doc_id": list(layout["doc_ids"]), "n_tokens": [len(t) // 4 for t in texts], "token_ids": texts})
        return rows.assign(decoded=[decode_ids(t, token_bytes(ranks)) for t in texts]) if decoded else rows

    encoded = wanted.mapInPandas(explode, parts).repartitionById(buckets, "bucket").mapInPandas(encode, parts)
    whole = encoded.groupBy("block").applyInPandas(
        assemble, "doc_id string, n_tokens bigint, token_ids binary" + ", decoded binary" * decoded
    )
    return whole.withColumn("doc_id", F.col("doc_id").cast(id_type))


def decode_tokens(token_ids: Column, ranks: str) -> Column:
    """The bytes that the tokens stand for; null for null.

    The table of token bytes has the vocabulary's fixed size and is looked up in each task.
    """

    @F.pandas_udf("binary")
    def decode(ids: pd.Series) -> pd.Series:
        table = token_bytes(ranks)
        return ids.map(lambda data: decode_ids(data, table), na_action="ignore")

    return decode(token_ids)
