"""Readers and writers for the workload's tables.

Every reader applies an explicit schema and selects only the columns the
caller needs, so Parquet scans prune columns and push filters down.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REVIEWS_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("useful", T.LongType()),
        T.StructField("funny", T.LongType()),
        T.StructField("cool", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("date", T.StringType()),
    ]
)

BUSINESSES_SCHEMA = T.StructType(
    [
        T.StructField("business_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("is_open", T.LongType()),
        T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
        T.StructField("categories", T.StringType()),
        T.StructField("hours", T.MapType(T.StringType(), T.StringType())),
    ]
)

ELEVATIONS_SCHEMA = T.StructType(
    [
        T.StructField("business_id", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation", T.DoubleType()),
    ]
)

TOKEN_VECTORS_SCHEMA = T.StructType(
    [
        T.StructField("token", T.StringType()),
        T.StructField("vector", T.ArrayType(T.FloatType())),
    ]
)

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

LISTINGS_SCHEMA = T.StructType(
    [
        T.StructField("listing_id", T.StringType()),
        T.StructField("categories", T.StringType()),
        T.StructField("rating", T.DoubleType()),
    ]
)

SCHEMAS = {
    "reviews": REVIEWS_SCHEMA,
    "businesses": BUSINESSES_SCHEMA,
    "elevations": ELEVATIONS_SCHEMA,
    "token_vectors": TOKEN_VECTORS_SCHEMA,
    "requests": REQUESTS_SCHEMA,
    "listings": LISTINGS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read one Parquet table with its explicit schema, optionally a column subset."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def read_reviews(spark: SparkSession, tables_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    return read_table(spark, tables_dir, "reviews", columns)


def read_businesses(spark: SparkSession, tables_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    return read_table(spark, tables_dir, "businesses", columns)


def read_elevations(spark: SparkSession, tables_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    return read_table(spark, tables_dir, "elevations", columns)


def read_token_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "token_vectors")


def read_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "requests")


def read_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listings")


def read_json_lines(spark: SparkSession, path: str, name: str) -> tuple[DataFrame, DataFrame]:
    """The rows of table `name` from a file with a JSON object per line, and its broken lines.

    Blank lines are skipped. A line that doesn't fit the table's schema gives no row
    but stands, as it is, in the second frame's only column, `line`.
    """
    schema = T.StructType([*SCHEMAS[name].fields, T.StructField("_broken", T.StringType())])
    lines = spark.read.text(path).filter(F.trim("value") != "")
    parsed = lines.select("value", F.from_json("value", schema, {"columnNameOfCorruptRecord": "_broken"}).alias("row"))
    is_broken = F.col("row").isNull() | F.col("row._broken").isNotNull()
    rows = parsed.filter(~is_broken).select(*[F.col("row")[c].alias(c) for c in SCHEMAS[name].fieldNames()])
    return rows, parsed.filter(is_broken).select(F.col("value").alias("line"))


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] | None = None,
                single_file: bool = False, header: bool = True) -> None:
    """Write a stage output to a new folder. `single_file` funnels through one task: only for small outputs."""
    out = df.repartition(1) if single_file else df
    writer = out.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", str(header).lower()).option("escape", '"').csv(path)
    else:
        writer.format(fmt).save(path)


def write_and_reload(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Write a table as Parquet and return a frame reading it back (cuts lineage)."""
    write_table(df, path, partition_by=partition_by)
    back = df.sparkSession.read.parquet(path)
    return back.select(*df.columns)


def write_splits(df: DataFrame, path: str, split_col: str = "split") -> DataFrame:
    """Write train and test outputs of one table, partitioned by `split_col`."""
    return write_and_reload(df, path, partition_by=[split_col])


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType, header: bool = True,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """CSV stage input. With a header, bind columns by name and cast to the schema."""
    if header:
        raw = spark.read.option("header", "true").option("escape", '"').csv(path)
        cols = columns or schema.fieldNames()
        types = {f.name: f.dataType for f in schema.fields}
        return raw.select(*[F.col(c).cast(types[c]).alias(c) for c in cols])
    df = spark.read.schema(schema).option("escape", '"').csv(path)
    return df.select(*columns) if columns else df
