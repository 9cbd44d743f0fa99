"""Token ids in seekable Zstandard files.

A file holds the ids of many documents in order, cut into frames that can be
decompressed one by one. A table of its documents and a seek table with the size
and checksum of each frame stand at its end, in frames that ordinary decoders
skip, so a reader fetches and decompresses just the frames that it needs.
"""

from __future__ import annotations

import io
import json
import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow.fs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.llm.pieces import Remembered, load_bpe

#: Uncompressed bytes after which a frame ends with the document at hand.
FRAME_BYTES = 1 << 18
#: Uncompressed bytes after which a file ends with the document at hand, so that any file can be read as one value.
FILE_BYTES = 1 << 28
#: Names that Spark gives to file systems which pyarrow knows by another one.
SCHEMES = {"s3a": "s3", "s3n": "s3"}
#: Numbers that the formats of Zstandard and its seek table prescribe.
SKIPPABLE, SEEK_FRAME, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
WITH_CHECKSUMS = 0x80
FILES = "file string, n_docs bigint, n_tokens bigint"


def checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def write_frames(out, documents: Iterable[tuple[str | None, bytes]]) -> tuple[int, int]:
    """Writes (id, little-endian 32-bit token ids) pairs; returns the numbers of documents and tokens."""
    compress = zstandard.ZstdCompressor(level=3).compress
    frames, names, sizes, waiting = [], [], [], []

    def end_frame() -> None:
        data = b"".join(waiting)
        out.write(frame := compress(data))
        frames.append((len(frame), len(data), checksum(data)))
        waiting.clear()

    held = 0
    for name, ids in documents:
        names.append(name)
        sizes.append(len(ids) // 4)
        waiting.append(ids)
        held += len(ids)
        if held >= FRAME_BYTES:
            end_frame()
            held = 0
    if waiting:
        end_frame()
    table = compress(json.dumps([names, sizes]).encode())
    out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
    # The document table counts as a frame without content, so that the frames' sizes add up to places in the file.
    frames.append((8 + len(table), 0, checksum(b"")))
    entries = b"".join(struct.pack("<III", *f) for f in frames)
    out.write(struct.pack("<II", SEEK_FRAME, len(entries) + 9) + entries + struct.pack("<IBI", len(frames), WITH_CHECKSUMS, SEEKABLE))
    return len(names), sum(sizes)


def shares(documents: Iterable[tuple[str | None, bytes]], size: int) -> Iterator[Iterator[tuple[str | None, bytes]]]:
    """The documents in shares that each end with the one that brings them to `size` bytes. Each share must be read before the next."""
    documents = iter(documents)

    def share(document: tuple[str | None, bytes] | None) -> Iterator[tuple[str | None, bytes]]:
        held = 0
        while document is not None:
            yield document
            held += len(document[1])
            document = next(documents, None) if held < size else None

    for first in documents:
        yield share(first)


class TokenFile:
    """Reads documents from a file-like object that can seek."""

    def __init__(self, file):
        self.file = file
        end = file.seek(0, io.SEEK_END)
        count, flags, magic = struct.unpack("<IBI", self._read(end - 9, 9))
        if magic != SEEKABLE or flags != WITH_CHECKSUMS:
            raise ValueError("no seek table with checksums at the end of the file")
        frames = struct.iter_unpack("<III", self._read(end - 9 - 12 * count, 12 * count))
        self.compressed, self.sizes, self.checksums = (np.array(x, np.int64) for x in zip(*frames))
        self.places = np.cumsum(self.compressed) - self.compressed
        table = self._read(int(self.places[-1]) + 8, int(self.compressed[-1]) - 8)
        self.names, lengths = json.loads(zstandard.ZstdDecompressor().decompress(table))
        self.ends = np.cumsum(lengths, dtype=np.int64)

    def _read(self, at: int, size: int) -> bytes:
        self.file.seek(at)
        return self.file.read(size)

    def frame(self, i: int) -> bytes:
        """The content of a frame, held against its checksum."""
        data = zstandard.ZstdDecompressor().decompress(self._read(int(self.places[i]), int(self.compressed[i])), max_output_size=int(self.sizes[i]))
        if checksum(data) != self.checksums[i]:
            raise ValueError(f"frame {i} is damaged")
        return data

    def documents(self, wanted: Iterable[int] | None = None) -> Iterator[tuple[str | None, int, bytes]]:
        """Id, first token's place in the file and token ids of the documents at the places `wanted`, or of all."""
        frame_ends = np.cumsum(self.sizes)
        last, data = -1, b""
        for i in range(len(self.names)) if wanted is None else sorted(wanted):
            end = 4 * int(self.ends[i])
            start = 4 * int(self.ends[i - 1]) if i else 0
            if start == end:
                yield self.names[i], start // 4, b""
                continue
            if (at := int(np.searchsorted(frame_ends, start, side="right"))) != last:
                last, data = at, self.frame(at)
            before = int(frame_ends[at] - self.sizes[at])
            yield self.names[i], start // 4, data[start - before : end - before]


def file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a folder, local or remote, and the folder's path in it."""
    if uri.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    scheme, found, rest = uri.partition("://")
    return pyarrow.fs.FileSystem.from_uri(f"{SCHEMES.get(scheme, scheme)}://{rest}") if found else (pyarrow.fs.LocalFileSystem(), uri)


@lru_cache(maxsize=2)
def remembered_ids(path: str) -> Remembered:
    bpe = load_bpe(path)
    return Remembered(lambda piece: np.asarray(bpe.ids(piece), "<u4").tobytes())


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encodes all texts with a byte-level BPE JSON file and writes them to the new folder `path`, in the order of their ids.

    `end_id` follows each document. A null text counts as an empty one, null ids
    come first, and repeated rows are all written. A table of the files' token
    counts is written beside them last, when all files are whole: a file gets its
    name only once it is complete, so a repeated task replaces it by an equal one.
    """
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = remembered_ids(tokenizer)
        files, folder = file_system(path)
        documents = ((i, known.of_text(t) + end) for batch in batches for i, t in zip(batch["doc_id"], batch["text"]))
        for number, share in enumerate(shares(documents, FILE_BYTES)):
            name = f"{TaskContext.get().partitionId():08d}-{number:08d}.zst"
            draft = f"{folder}/tokens/.{name}.{uuid.uuid4().hex}"
            with files.open_output_stream(draft, compression=None) as out:
                n_docs, n_tokens = write_frames(out, share)
            files.move(draft, f"{folder}/tokens/{name}")
            yield pd.DataFrame({"file": [name], "n_docs": [n_docs], "n_tokens": [n_tokens]})

    files, folder = file_system(path)
    files.create_dir(f"{folder}/tokens", recursive=True)
    ordered = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).repartitionByRange("id").sortWithinPartitions("id")
    texts = ordered.select(F.col("id").cast("string").alias("doc_id"), "text")
    texts.mapInPandas(write, FILES).write.parquet(f"{path}/files")


def read_token_files(spark: SparkSession, path: str, id_type: str = "bigint") -> DataFrame:
    """One row per document: doc_id, start (tokens before it in all files), n_tokens and token_ids."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, first, content in zip(batch["file"], batch["first"], batch["content"]):
                found = [(i, first + at, len(ids) // 4, ids) for i, at, ids in TokenFile(io.BytesIO(content)).documents()]
                yield pd.DataFrame(found, columns=["doc_id", "start", "n_tokens", "token_ids"])

    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    firsts = spark.read.schema(FILES).parquet(f"{path}/files").select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first"))
    files = spark.read.format("binaryFile").load(f"{path}/tokens").select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")
    rows = files.join(firsts, "file").mapInPandas(read, "doc_id string, start bigint, n_tokens bigint, token_ids binary")
    return rows.withColumn("doc_id", F.col("doc_id").cast(id_type))
