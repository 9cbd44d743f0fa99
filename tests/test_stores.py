"""Stored tables after interrupted, repeated and many merges, and streams of several files."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from ratewise.operators import ratings as R
from ratewise.plans import ratings_jobs, streaming_jobs
from ratewise.sources.tables import read_reviews


def test_late_and_repeated_rows_over_several_batches(spark, odd, tmp_path):
    reviews = read_reviews(spark, odd)
    latest_first = reviews.filter(F.year(F.to_date(F.substring("date", 1, 10))) >= 2015)
    for rows in (latest_first, reviews, reviews.sample(0.3, seed=1)):
        rows.coalesce(1).write.mode("append").parquet(str(tmp_path / "reviews.parquet"))
    live = {r["business_id"]: r["rating"] for r in streaming_jobs.stream_normalized_ratings(spark, str(tmp_path)).collect()}
    batch = {r["business_id"]: r["rating"] for r in ratings_jobs.normalized_ratings_frame(spark, odd).collect()}
    assert live == pytest.approx(batch, abs=1e-9)


def test_all_arrived_files_are_one_batch(spark, odd, tmp_path):
    reviews, out = read_reviews(spark, odd), str(tmp_path / "out")
    late = F.year(F.to_date(F.substring("date", 1, 10))) < 2015
    batches = lambda: len([f for f in (tmp_path / "out" / "_checkpoint" / "commits").iterdir() if f.name.isdigit()])
    totals = lambda: {(r[0], r[1]): (r[2], r[3]) for r in streaming_jobs.stream_daily_review_counts(spark, str(tmp_path), out).collect()}
    reviews.filter(~late).repartition(4).write.parquet(str(tmp_path / "reviews.parquet"))
    totals()
    assert batches() <= 2  # Spark may add one without rows
    reviews.repartition(3).write.mode("append").parquet(str(tmp_path / "reviews.parquet"))
    found = totals()
    assert batches() <= 4
    days = R.valid_reviews(read_reviews(spark, str(tmp_path))).groupBy("business_id", "review_date").agg(F.count("*"), F.sum("stars"))
    assert found == {(r[0], r[1]): (r[2], r[3]) for r in days.collect()}
