"""Review-side jobs: loading, recency weights, user means and business ratings.

Each job takes the folder holding the input tables and returns a DataFrame.
Jobs that the workload defines as writing a table take an output folder and
return the table read back from it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators import ratings as R
from ratewise.session import work_path
from ratewise.sources.tables import read_reviews, write_and_reload, write_table

# Valid reviews in DuckDB: the reference semantics of review validation.
VALID_REVIEWS_SQL = """
valid AS (
  SELECT review_id, any_value(user_id) AS user_id, any_value(business_id) AS business_id,
         any_value(stars) AS stars,
         any_value(CAST(substr(date, 1, 10) AS DATE)) AS review_date,
         any_value(useful) AS useful, any_value(funny) AS funny, any_value(cool) AS cool,
         any_value(text) AS text
  FROM reviews
  WHERE stars BETWEEN 1 AND 5 AND date IS NOT NULL
    AND regexp_matches(substr(date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
    AND try_strptime(substr(date, 1, 10), '%Y-%m-%d') IS NOT NULL
  GROUP BY review_id
)"""

# Reference SQL for normalized business ratings.
NORMALIZED_RATINGS_SQL = f"""
WITH {VALID_REVIEWS_SQL},
ul AS (SELECT user_id, max(review_date) AS latest FROM valid GROUP BY 1),
uw AS (SELECT v.user_id, v.stars,
              greatest(0, 10 - date_sub('year', v.review_date, ul.latest)) / 10.0 AS w
       FROM valid v JOIN ul USING (user_id)),
um AS (SELECT user_id, sum(w * stars) / sum(w) AS mean_u FROM uw GROUP BY 1),
res AS (SELECT v.business_id, v.review_date, v.stars - um.mean_u AS resid
        FROM valid v JOIN um USING (user_id)),
bl AS (SELECT business_id, max(review_date) AS latest FROM res GROUP BY 1),
bw AS (SELECT r.business_id, r.resid,
              greatest(0, 10 - date_sub('year', r.review_date, bl.latest)) / 10.0 AS w
       FROM res r JOIN bl USING (business_id))
SELECT business_id, sum(w * resid) / sum(w) AS rating FROM bw GROUP BY 1
"""

LOAD_REVIEWS_SQL = f"""
WITH {VALID_REVIEWS_SQL}
SELECT review_id, business_id, user_id, stars, review_date, useful, funny, cool, text FROM valid
"""

USER_RECENCY_MEAN_SQL = f"""
WITH {VALID_REVIEWS_SQL},
ul AS (SELECT user_id, max(review_date) AS latest FROM valid GROUP BY 1),
uw AS (SELECT v.user_id, v.stars, ul.latest,
              greatest(0, 10 - date_sub('year', v.review_date, ul.latest)) / 10.0 AS w
       FROM valid v JOIN ul USING (user_id))
SELECT user_id, sum(w * stars) / sum(w) AS mean_stars, count(*) AS reviews, max(latest) AS latest_date
FROM uw GROUP BY 1
"""

REVIEW_RECENCY_WEIGHTS_SQL = f"""
WITH {VALID_REVIEWS_SQL},
ul AS (SELECT user_id, max(review_date) AS ulatest FROM valid GROUP BY 1),
bl AS (SELECT business_id, max(review_date) AS blatest FROM valid GROUP BY 1)
SELECT review_id, user_id, business_id, review_date,
       CAST(date_sub('year', review_date, ulatest) AS INTEGER) AS user_age,
       CAST(date_sub('year', review_date, blatest) AS INTEGER) AS business_age,
       greatest(0, 10 - date_sub('year', review_date, ulatest)) / 10.0 AS user_weight,
       greatest(0, 10 - date_sub('year', review_date, blatest)) / 10.0 AS business_weight
FROM valid JOIN ul USING (user_id) JOIN bl USING (business_id)
"""

USER_CENTERED_REVIEWS_SQL = f"""
WITH {VALID_REVIEWS_SQL},
ul AS (SELECT user_id, max(review_date) AS latest FROM valid GROUP BY 1),
uw AS (SELECT v.user_id, v.stars,
              greatest(0, 10 - date_sub('year', v.review_date, ul.latest)) / 10.0 AS w
       FROM valid v JOIN ul USING (user_id)),
um AS (SELECT user_id, sum(w * stars) / sum(w) AS user_mean FROM uw GROUP BY 1)
SELECT review_id, business_id, user_id, review_date, stars, user_mean, stars - user_mean AS residual
FROM valid JOIN um USING (user_id)
"""


def load_reviews(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed, de-duplicated review table; invalid rows go to a quarantine table with a reason."""
    out_dir = out_dir or work_path(spark, "reviews_loaded")
    raw = read_reviews(spark, tables_dir)
    write_table(R.quarantined_reviews(raw), os.path.join(out_dir, "quarantine"))
    return write_and_reload(R.valid_reviews(raw), os.path.join(out_dir, "reviews"))


def normalize_review_ratings(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             horizon: int = 10) -> DataFrame:
    """Recency-weighted, reviewer-debiased rating per business, written as the ratings table."""
    out_dir = out_dir or work_path(spark, "ratings")
    ratings = R.normalized_ratings(read_reviews(spark, tables_dir, ["review_id", "user_id", "business_id",
                                                                   "stars", "date"]), horizon)
    return write_and_reload(ratings, out_dir)


def normalized_ratings_frame(spark: SparkSession, tables_dir: str, horizon: int = 10) -> DataFrame:
    """The ratings as a lazy frame, for jobs that build on them."""
    return R.normalized_ratings(
        read_reviews(spark, tables_dir, ["review_id", "user_id", "business_id", "stars", "date"]), horizon
    )


def yearly_rating_snapshots(spark: SparkSession, tables_dir: str, horizon: int = 10) -> DataFrame:
    """Each business's rating as it stood at each year's end, without looking ahead."""
    return R.yearly_ratings(read_reviews(spark, tables_dir, ["review_id", "user_id", "business_id", "stars", "date"]), horizon)


def review_recency_weights(spark: SparkSession, tables_dir: str, horizon: int = 10) -> DataFrame:
    return R.recency_weights(read_reviews(spark, tables_dir, ["review_id", "user_id", "business_id",
                                                               "stars", "date"]), horizon)


def user_recency_mean(spark: SparkSession, tables_dir: str, horizon: int = 10) -> DataFrame:
    return R.user_recency_mean(read_reviews(spark, tables_dir, ["review_id", "user_id", "business_id",
                                                                 "stars", "date"]), horizon)


def user_centered_reviews(spark: SparkSession, tables_dir: str, horizon: int = 10) -> DataFrame:
    return R.user_centered_reviews(read_reviews(spark, tables_dir, ["review_id", "user_id", "business_id",
                                                                     "stars", "date"]), horizon)


def valid_review_frame(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """Valid, de-duplicated reviews with only `columns` (plus what validation needs)."""
    raw = read_reviews(spark, tables_dir)
    return R.valid_reviews(raw, columns)
