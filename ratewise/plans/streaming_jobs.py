"""Streaming and incremental jobs: live ratings, daily counts, request intake, batch upserts.

Streams read the tables with Spark's file source and process each
micro-batch with `foreachBatch`. A batch is merged into stored tables by id
and the affected keys are recomputed from the stored rows, never
incremented, so a batch replayed after a restart leaves the tables as they
were. No event-time watermark is used: a review arriving years late still
changes its user's mean and every business that user reviewed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators import ratings as R
from ratewise.operators.requests import REQUEST_COLUMNS, parse_requests
from ratewise.session import shared_dir, work_path
from ratewise.sources.tables import REQUESTS_SCHEMA, REVIEWS_SCHEMA, table_path
from ratewise.streaming.stores import append_new, read_store, replace_keys

REVIEW_STORE_COLUMNS = ["review_id", "user_id", "business_id", "review_date", "stars"]


def stream_source_path(spark: SparkSession, path: str) -> str:
    """The file source watches folders: a table stored as one file is watched through a glob on its name."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return path if fs.getFileStatus(p).isDirectory() else path + "*"


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """New files of a table. All that have arrived make one micro-batch, unless `files_per_trigger` limits it.

    A batch is an ordinary Spark job, so a large one needs no more memory per task. Each batch
    has fixed costs and updates stored tables, so one per file would take ever longer.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_source_path(spark, table_path(tables_dir, name)))


def review_stream(spark: SparkSession, tables_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    return table_stream(spark, tables_dir, "reviews", REVIEWS_SCHEMA, files_per_trigger)


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


# ---------------------------------------------------------------- ratings


def merge_reviews_and_ratings(spark: SparkSession, batch: DataFrame, base: str, horizon: int = 10) -> None:
    """Merge raw review rows into the review store and recompute what they affect.

    A user's mean depends only on that user's reviews, so only the batch's
    users get new means (from their own histories), stored in a user-mean
    table. The businesses those users reviewed are then rated from their
    reviews and the stored means of their reviewers; no other user's history
    is read. Both steps are pure functions of the stored reviews, so a
    replayed batch rewrites the same rows.
    """
    reviews_path = os.path.join(base, "reviews")
    means_path = os.path.join(base, "user_means")
    ratings_path = os.path.join(base, "ratings")
    valid = R.validated_rows(batch, REVIEW_STORE_COLUMNS)
    is_first = read_store(spark, reviews_path) is None
    append_new(spark, reviews_path, valid, ["review_id"])
    stored = read_store(spark, reviews_path)
    if stored is None or valid.isEmpty():
        return
    reviews = R.known_review_totals(stored)
    # The first batch affects all that is stored.
    of_users = reviews if is_first else reviews.join(valid.select("user_id").distinct(), "user_id", "left_semi")
    fresh_means = R.user_means_from_totals(of_users, horizon)
    replace_keys(spark, means_path, fresh_means.select("user_id", "mean"), ["user_id"])
    means = read_store(spark, means_path, ["user_id"]).select("user_id", "mean")
    of_businesses = reviews if is_first else reviews.join(of_users.select("business_id").distinct(), "business_id", "left_semi")
    fresh = R.ratings_from_totals(of_businesses, means, horizon)
    replace_keys(spark, ratings_path, fresh, ["business_id"])


def stream_normalized_ratings(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              horizon: int = 10) -> DataFrame:
    """Ratings kept current over the review stream; returns the ratings table."""
    base = out_dir or work_path(spark, "live_ratings")
    stream = review_stream(spark, tables_dir).select("review_id", "user_id", "business_id", "stars", "date")
    writer = stream.writeStream.foreachBatch(lambda df, _: merge_reviews_and_ratings(spark, df, base, horizon))
    _run(writer, os.path.join(base, "_checkpoint"))
    out = read_store(spark, os.path.join(base, "ratings"), ["business_id"])
    if out is None:
        return spark.createDataFrame([], "business_id string, rating double")
    return out.select("business_id", "rating")


# ---------------------------------------------------------------- daily counts


def stream_daily_review_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per business and review day: reviews, stars_sum, avg_stars, maintained over the review stream.

    Spark keeps the known review ids and the totals as keyed state, so a batch reads only
    the keys that it touches. There is no watermark, as reviews may arrive years late.
    """
    base = out_dir or work_path(spark, "daily_counts")
    path, keys = os.path.join(base, "daily_counts"), ["business_id", "review_date"]
    reviews = R.validated_rows(review_stream(spark, tables_dir), REVIEW_STORE_COLUMNS).dropDuplicates(["review_id"])
    totals = reviews.groupBy(*keys).agg(F.count("*").alias("reviews"), F.sum("stars").alias("stars_sum"))
    totals = totals.withColumn("avg_stars", F.col("stars_sum") / F.col("reviews"))
    # A replayed batch brings the same totals again.
    _run(totals.writeStream.outputMode("update").foreachBatch(lambda df, _: replace_keys(spark, path, df, keys)), os.path.join(base, "_checkpoint"))
    out = read_store(spark, path, keys)
    if out is None:
        return spark.createDataFrame([], "business_id string, review_date date, reviews bigint, stars_sum double, avg_stars double")
    return out.select(*keys, "reviews", "stars_sum", "avg_stars")


# ---------------------------------------------------------------- requests


def store_requests(spark: SparkSession, batch: DataFrame, base: str) -> None:
    """Delivers readable requests and sets the others aside. A replayed batch replaces its own rows."""
    batch = batch.persist()
    delivered = batch.filter(F.col("status") == "ok").select(*REQUEST_COLUMNS)
    replace_keys(spark, os.path.join(base, "delivered"), delivered, ["request_id"])
    unreadable = batch.filter(F.col("status") == "bad_body").select("request_id", "received_at", "body")
    replace_keys(spark, os.path.join(base, "quarantine"), unreadable, ["request_id"])
    batch.unpersist()


def stream_request_advice_intake(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parsed requests delivered once each; bad bodies kept in a quarantine table.

    Spark keeps the ids seen so far as keyed state, so a batch doesn't read stored requests.
    """
    base = out_dir or work_path(spark, "request_intake")
    requests = parse_requests(table_stream(spark, tables_dir, "requests", REQUESTS_SCHEMA)).dropDuplicates(["request_id", "status"])
    _run(requests.writeStream.foreachBatch(lambda df, _: store_requests(spark, df, base)), os.path.join(base, "_checkpoint"))
    out = read_store(spark, os.path.join(base, "delivered"), ["request_id"])
    if out is None:
        return spark.createDataFrame([], "request_id string, received_at timestamp, category string, "
                                         "RestaurantsPriceRange2 int, elevation double")
    return out.select("request_id", "received_at", "category", "RestaurantsPriceRange2", "elevation")


# ---------------------------------------------------------------- batch upsert


def merge_review_batch(spark: SparkSession, batch: DataFrame, store_dir: str, horizon: int = 10) -> DataFrame:
    """Merge one batch of raw reviews into a review store and return the updated ratings table."""
    merge_reviews_and_ratings(spark, batch, store_dir, horizon)
    return read_store(spark, os.path.join(store_dir, "ratings"), ["business_id"]).select("business_id", "rating")


def initialize_review_store(spark: SparkSession, history: DataFrame, store_dir: str, horizon: int = 10) -> None:
    """Create a review store (and its ratings) from a first set of raw reviews."""
    merge_reviews_and_ratings(spark, history, store_dir, horizon)


def shared_store(spark: SparkSession, name: str) -> str:
    shared_dir(spark)
    return work_path(spark, name)


def _stream_sql():
    from ratewise.plans.ratings_jobs import NORMALIZED_RATINGS_SQL, VALID_REVIEWS_SQL
    from ratewise.plans.taxonomy_jobs import PARSE_PROFILE_REQUESTS_SQL

    daily = f"""
WITH {VALID_REVIEWS_SQL}
SELECT business_id, review_date, count(*) AS reviews, sum(stars) AS stars_sum, sum(stars) / count(*) AS avg_stars
FROM valid GROUP BY 1, 2
"""
    intake = f"""
WITH p AS ({PARSE_PROFILE_REQUESTS_SQL})
SELECT request_id, received_at, category, RestaurantsPriceRange2, elevation FROM p WHERE status = 'ok'
"""
    return NORMALIZED_RATINGS_SQL, daily, intake


# Reference SQL: after the whole stream the live ratings equal the batch ratings.
STREAM_NORMALIZED_RATINGS_SQL, STREAM_DAILY_REVIEW_COUNTS_SQL, STREAM_REQUEST_ADVICE_INTAKE_SQL = _stream_sql()
