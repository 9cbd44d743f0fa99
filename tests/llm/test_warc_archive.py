"""The archive: exact records, one copy of each payload, digests and damage."""

from __future__ import annotations

import base64
import hashlib

import pytest
from pyspark.errors import PySparkException

from ratewise.llm import warc_archive as A
from ratewise.session import work_path

PAYLOADS = ["same", "x", "same", None, "", "ümlaut\r\n\r\n", "x" * 100_000, "same"]


def archive(spark, payloads, **settings):
    rows = [(i + 5, f"http://h/{i}" if i % 3 else None, p, "mine") for i, p in enumerate(payloads)]
    path = work_path(spark, "archive")
    A.write_archive(spark.createDataFrame(rows, "page_id bigint, url string, html string, digest string"), path, **settings)
    return path


def test_records_and_digests(spark):
    path = archive(spark, PAYLOADS)
    found = {r["page_id"]: r for r in A.list_records(spark, path).collect()}
    whole = {r["page_id"]: r for r in A.read_records(spark, path).collect()}
    first = {}
    for i, payload in enumerate(PAYLOADS):
        data = (payload or "").encode()
        owner = first.setdefault(data, i + 5)
        assert tuple(found[i + 5])[1:] == (
            len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if owner == i + 5 else "revisit", None if owner == i + 5 else owner
        )
        assert bytes(whole[i + 5]["payload"]) == data
        head, _, body = bytes(whole[i + 5]["record"]).partition(b"\r\n\r\n")
        assert head.startswith(b"WARC/1.1\r\n") and body == (data if owner == i + 5 else b"") + b"\r\n\r\n"
        assert (f"WARC-Target-URI: http://h/{i}".encode() in head) == bool(i % 3)
    assert A.verified_payloads(spark, path).count() == len(first)


def test_null_and_repeated_ids(spark):
    rows = [(None, "alone"), (None, "alone"), (None, "same"), (3, "same"), (3, "same"), (4, "same"), (3, "other")]
    path = work_path(spark, "archive")
    A.write_archive(spark.createDataFrame([(i, None, p) for i, p in rows], "page_id bigint, url string, html string"), path)
    found = [(r["page_id"], r["payload_bytes"], r["record_type"], r["refers_to"]) for r in A.list_records(spark, path).collect()]
    assert sorted(found, key=str) == sorted([
        (None, 5, "response", None), (None, 5, "response", None), (None, 4, "revisit", 3), (3, 4, "response", None),
        (3, 4, "response", None), (4, 4, "revisit", 3), (3, 5, "response", None),
    ], key=str)
    assert A.verified_payloads(spark, path).count() == 3
    assert all(r["header"].count("WARC-Record-ID: <urn:") == 1 for r in A.read_headers(spark, path).collect())


def test_small_payloads_can_all_be_responses(spark):
    path = archive(spark, PAYLOADS, smallest_shared=50)
    assert {r["record_type"] for r in A.list_records(spark, path).collect()} == {"response"}


def test_empty_archive_and_damage(spark):
    assert A.list_records(spark, archive(spark, [])).count() == 0
    path = archive(spark, ["a"])
    spark.createDataFrame([(hashlib.sha256(b"a").hexdigest(), b"b")], "digest string, payload binary").write.mode("overwrite").parquet(f"{path}/payloads")
    with pytest.raises(PySparkException, match="damaged payload"):
        A.list_records(spark, path).collect()
