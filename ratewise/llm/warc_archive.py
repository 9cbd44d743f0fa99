"""A content-addressed web archive.

Each different payload is stored once, under its SHA-256 digest. Record headers
are stored apart, exactly as they stand in a WARC file. Joining both by digest
gives back every record. Two Parquet tables, `headers` and `payloads`, make up
an archive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BREAK = "\r\n"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of binary data in upper-case base 32: each five hexadecimal digits make four."""

    def digits(sha1: Column) -> Column:
        groups = [F.conv(sha1.substr(i, 5), 16, 10).cast("int") for i in range(1, 41, 5)]
        return F.concat(*[
            F.lit(BASE32).substr(F.shiftright(g, shift).bitwiseAND(31) + 1, F.lit(1)) for g in groups for shift in (15, 10, 5, 0)
        ])

    # The digest is an array's only element, so that it is computed once for all digits.
    return F.get(F.transform(F.array(F.sha1(data)), digits), F.lit(0))


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  smallest_shared: int = 0, date_col: str | None = None) -> None:
    """Writes a record per page to the archive at `path`, a new folder.

    Among pages with equal payloads of `smallest_shared` bytes or more, the one
    with the smallest id holds the response and the others revisit it. A null
    html counts as an empty one and a null url is left out of the header. `date_col`
    names the timestamp of each page's capture; without it, and where it is null, that is
    the time of archiving. Pages
    that repeat an id have a record each, and all that bear the smallest one are
    responses. A page without an id revisits one that has an id, if any has the
    same payload, and is a response otherwise; its record is named by a UUID.
    """
    payload = F.encode(F.coalesce(html_col, F.lit("")), "UTF-8")
    captured = F.coalesce(F.col(date_col) if date_col else F.lit(None).cast("timestamp"), F.current_timestamp())
    date = F.date_format(F.to_utc_timestamp(captured, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    hashed = pages.select(
        date.alias("date"), F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("digest")
    )
    slim = hashed.select("page_id", "url", "date", "digest", base32_sha1(F.col("payload")).alias("sha1"), F.octet_length("payload").alias("size"))
    owners = slim.groupBy("digest").agg(F.min("page_id").alias("owner"))
    records = slim.join(owners, "digest")
    shared = (F.col("size") >= smallest_shared) & ~F.col("page_id").eqNullSafe(F.col("owner"))
    urn = lambda i: F.concat(F.lit("<urn:page:"), i.cast("string"), F.lit(">"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(BREAK))
    header = F.concat(
        F.lit(f"WARC/1.1{BREAK}"),
        line("WARC-Type", F.when(shared, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.coalesce(urn(F.col("page_id")), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))),
        line("WARC-Date", F.col("date")),
        F.coalesce(line("WARC-Target-URI", F.col("url")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(shared, F.concat(
            line("WARC-Refers-To", urn(F.col("owner"))),
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            line("Content-Length", F.lit("0")),
        )).otherwise(line("Content-Length", F.col("size").cast("string"))),
        F.lit(BREAK),
    )
    records.select("page_id", "digest", header.alias("header")).write.parquet(f"{path}/headers")
    hashed.select("digest", "payload").dropDuplicates(["digest"]).write.parquet(f"{path}/payloads")


def verified_payloads(spark: SparkSession, path: str) -> DataFrame:
    """The stored payloads; reading one whose bytes no longer fit its digest raises an error."""
    stored = spark.read.schema("digest string, payload binary").parquet(f"{path}/payloads")
    fits = F.sha2("payload", 256) == F.col("digest")
    return stored.withColumn("payload", F.when(fits, F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("binary")
    ))


def read_headers(spark: SparkSession, path: str) -> DataFrame:
    """The header of every record with the fields that it states, and the digest that leads to its payload."""
    headers = spark.read.parquet(f"{path}/headers")
    field = lambda name, form: F.nullif(F.regexp_extract("header", f"{BREAK}{name}: {form}{BREAK}", 1), F.lit(""))
    return headers.select(
        "page_id",
        "digest",
        "header",
        field("WARC-Type", "([a-z]+)").alias("record_type"),
        field("WARC-Payload-Digest", "sha1:([A-Z2-7]+)").alias("payload_digest"),
        field("WARC-Refers-To", "<urn:page:(.*?)>").cast(headers.schema["page_id"].dataType).alias("refers_to"),
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record as written: page_id, header, payload (the full one, for revisits too) and the record's bytes."""
    whole = read_headers(spark, path).join(verified_payloads(spark, path), "digest")
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return whole.withColumn("record", F.concat(F.encode("header", "UTF-8"), body, F.lit(b"\r\n\r\n")))


def list_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: page_id, payload_bytes, payload_digest, record_type and refers_to.

    Size and digest come from the stored bytes, each payload being read and checked once.
    """
    payloads = verified_payloads(spark, path).select(
        "digest",
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
    )
    return read_headers(spark, path).drop("payload_digest").join(payloads, "digest").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
