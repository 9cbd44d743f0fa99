"""The text operators applied to whole tables, with their production settings.

Each function takes the session and the folder that holds the tables `documents`,
`embeddings`, `pages` and `benchmark`, and returns one row per document, vector or page.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import bpe, centroid_clusters, decontamination, exact_dedup, fill_in_middle, language_id, line_dedup, near_dedup
from ratewise.llm import quality_rules, token_counts, token_files, url_filter, warc_archive
from ratewise.llm.pieces import tokenizer_path
from ratewise.session import cut_lineage, work_path

#: Verdict, host and start of the path.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
TOKEN_LIMIT = 512
END_OF_DOCUMENT = 2


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def judge_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts of every document and whether it is kept, its source counting as its host."""
    return quality_rules.apply_quality_rules(read(spark, tables_dir, "documents"))


def predict_document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by profiles learned from two thirds of them; `held_out` marks the others."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    profiles = language_id.train_profiles(docs.filter(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", language_id.identify_language(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def filter_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to keep every page, by its URL."""
    return url_filter.filter_urls(read(spark, tables_dir, "pages"), URL_RULES)


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and number of tokens of every document, and whether it exceeds the model's input."""
    counted = read(spark, tables_dir, "documents").select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_bytes"),
        token_counts.count_prefixes(F.col("text"), tokenizer_path("byte_bpe_50k.json")).alias("counts"),
    )
    n_tokens = F.col("counts.n_tokens")
    return counted.select("doc_id", "n_bytes", n_tokens, (n_tokens > TOKEN_LIMIT).alias("over_limit"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives every page and lists the records as the archive gives them back."""
    path = work_path(spark, "web_archive")
    warc_archive.write_archive(read(spark, tables_dir, "pages"), path)
    return warc_archive.list_records(spark, path)


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words of every document that stand in passages shared with the benchmark."""
    found = decontamination.find_contamination(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def remove_boilerplate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that stand on many sites."""
    return line_dedup.remove_widespread_lines(read(spark, tables_dir, "documents"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicate texts that each document belongs to."""
    return near_dedup.near_duplicate_classes(read(spark, tables_dir, "documents"))


def encode_and_decode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    ranks = tokenizer_path("byte_bpe_50k.tiktoken")
    encoded = bpe.encode_texts(read(spark, tables_dir, "documents"), ranks, decoded=True)
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def store_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every document's tokens to files and describes them as read back."""
    path = work_path(spark, "token_files")
    token_files.write_token_files(read(spark, tables_dir, "documents"), path, tokenizer_path("byte_bpe_50k.json"), END_OF_DOCUMENT)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def rearrange_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is cut for fill-in-the-middle training, with digests of the result and of the text restored from it."""
    cut = fill_in_middle.fill_in_middle(read(spark, tables_dir, "documents").select("doc_id", "text"))
    restored = fill_in_middle.restore_text(F.col("output"), F.col("form"))
    return cut.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"),
    )


def cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding, with the cluster's inertia and a digest of its centroid."""
    found, centroids = centroid_clusters.cluster_vectors(read(spark, tables_dir, "embeddings"))
    found = cut_lineage(found)
    sums = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    # One row per cluster.
    clusters = spark.createDataFrame(
        [(i, n, sum(sums.values()), digests[i]) for i, n in sums.items()], "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    )
    return found.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def deduplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of all with the same text.

    The upper half of the ids is loaded into the index first, so that the largest id stays.
    """
    digests = cut_lineage(exact_dedup.text_digests(read(spark, tables_dir, "documents")))
    path = work_path(spark, "digest_index")
    exact_dedup.create_index(spark, path)
    middle = digests.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    is_new = F.coalesce(F.col("doc_id") > F.lit(middle), F.lit(False))
    for load in (digests.filter(is_new), digests.filter(~is_new)):
        exact_dedup.add_texts(load, path)
    found = exact_dedup.find_kept(digests, path)
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
