"""Exact deduplication of texts against an index that outlives the job.

The index is a Parquet table of text digests, each with the document that stays. It is
bucketed and sorted by digest. A new load is reduced to one row per text, merged with
the sorted index to find the texts that this lacks, and these are appended. So the index
is never shuffled again, however large it has become. All steps are DataFrame expressions.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.session import join_key_totals


def create_index(spark: SparkSession, path: str, id_type: str = "bigint", buckets: int | None = None) -> None:
    """Starts an index in the new folder `path`. It has a bucket per shuffle partition unless `buckets` says otherwise."""
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.range(1).select(F.lit(buckets).alias("buckets"), F.lit(id_type).alias("id_type")).write.parquet(f"{path}/layout")


def open_index(spark: SparkSession, path: str) -> tuple[str, int]:
    """The name under which the session's catalog knows the index, and its number of buckets."""
    layout = spark.read.parquet(f"{path}/layout").first()
    name = f"digest_index_{hashlib.md5(path.encode()).hexdigest()}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id {layout['id_type']}) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {layout['buckets']} BUCKETS LOCATION '{path}/digests'"
    )
    spark.catalog.refreshTable(name)
    return name, layout["buckets"]


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The doc_id and SHA-256 digest of every text. A null text counts as an empty one."""
    digest = F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))
    return docs.select(F.col(id_col).alias("doc_id"), digest.alias("digest"))


def add_texts(digests: DataFrame, path: str) -> None:
    """Adds the texts that the index lacks, each with the largest doc_id that has it in this load.

    Texts from earlier loads keep their document. A load that was interrupted can be
    repeated: what it has already added stays as it is.
    """
    spark = digests.sparkSession
    name, buckets = open_index(spark, path)
    texts = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
    new = texts.join(spark.table(name).select("digest").hint("merge"), "digest", "left_anti")
    new.repartition(buckets, "digest").sortWithinPartitions("digest").select("digest", "keep_id").write.insertInto(name)


def find_kept(digests: DataFrame, path: str) -> DataFrame:
    """One row per row of `digests`: doc_id, digest, keep_id, group_size and kept.

    `keep_id` is the document that stays of all with the same text, by the index, and
    `group_size` the number of rows in `digests` with that text. Rows that repeat both id
    and text are one document and share their verdict. A text that only rows without an id
    have keeps these. A frequent text's rows are spread over many tasks.
    """
    spark = digests.sparkSession
    sizes = digests.groupBy("digest").agg(F.count("*").alias("group_size"))
    texts = sizes.join(spark.table(open_index(spark, path)[0]).hint("merge"), "digest").withColumn("rows", F.col("group_size"))
    found = join_key_totals(digests, texts, "digest", "rows")
    return found.select("doc_id", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))
