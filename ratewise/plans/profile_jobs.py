"""Profiling jobs over businesses, categories, ratings and reviews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.constants import REGIONS
from ratewise.operators import profile as P
from ratewise.operators import ratings as R
from ratewise.plans.business_jobs import KEYWORD_SQL, business_features_frame
from ratewise.plans.ratings_jobs import (
    NORMALIZED_RATINGS_SQL,
    VALID_REVIEWS_SQL,
    normalized_ratings_frame,
    valid_review_frame,
)
from ratewise.session import work_path
from ratewise.sources.tables import read_businesses, write_and_reload

CATS_SQL = "list_distinct(list_filter(list_transform(string_split(categories, ','), lambda x: trim(x)), lambda x: x <> ''))"
KNOWN_ATTRS_SQL = "coalesce(len(list_filter(map_values(attributes), lambda v: v IS DISTINCT FROM 'None')), 0)"

# Reference SQL for attribute coverage.
ATTRIBUTE_COVERAGE_SQL = """
WITH b AS (SELECT * FROM businesses WHERE attributes IS NOT NULL),
kv AS (SELECT unnest(map_keys(attributes)) AS attribute, unnest(map_values(attributes)) AS value FROM b)
SELECT attribute, count(*) AS businesses, count(*) FILTER (WHERE value IS NOT NULL AND value <> 'None') AS with_value,
       count(*) FILTER (WHERE value IS NOT NULL AND value <> 'None') / (SELECT count(*) FROM b) AS share
FROM kv GROUP BY attribute
"""

# Reference SQL for attribute density of restaurant-like businesses.
ATTRIBUTE_DENSITY_SQL = f"""
WITH k AS (SELECT {KNOWN_ATTRS_SQL} AS n FROM businesses
           WHERE attributes IS NOT NULL AND categories IS NOT NULL AND {KEYWORD_SQL})
SELECT count(*) AS businesses, avg(n) AS mean_attributes, count(*) FILTER (WHERE n >= 1) AS at_least_1,
       count(*) FILTER (WHERE n > 1) AS over_1, count(*) FILTER (WHERE n > 3) AS over_3,
       count(*) FILTER (WHERE n > 5) AS over_5, count(*) FILTER (WHERE n > 10) AS over_10
FROM k
"""

# Reference SQL for category density.
CATEGORY_DENSITY_SQL = """
WITH c AS (SELECT list_filter(list_transform(string_split(categories, ','), lambda x: trim(x)), lambda x: x <> '') AS cats
           FROM businesses WHERE categories IS NOT NULL)
SELECT count(*) AS businesses, avg(len(cats)) AS mean_categories,
       count(*) FILTER (WHERE len(cats) >= 1) AS at_least_1, count(*) FILTER (WHERE len(cats) > 1) AS over_1,
       count(*) FILTER (WHERE len(cats) > 2) AS over_2,
       count(*) FILTER (WHERE list_contains(cats, 'Shopping')) AS shopping,
       count(*) FILTER (WHERE list_contains(cats, 'Beauty & Spas')) AS beauty_spas,
       count(*) FILTER (WHERE list_contains(cats, 'Nightlife')) AS nightlife,
       count(*) FILTER (WHERE list_contains(cats, 'Bars')) AS bars,
       count(*) FILTER (WHERE list_contains(cats, 'Coffee & Tea')) AS coffee_tea
FROM c
"""

# Reference SQL for the review-count profile.
REVIEW_COUNT_PROFILE_SQL = f"""
SELECT count(*) AS businesses, avg(review_count) AS mean_reviews, min(review_count) AS min_reviews,
       count(*) FILTER (WHERE review_count >= 10) AS at_least_10, count(*) FILTER (WHERE review_count > 15) AS over_15,
       count(*) FILTER (WHERE review_count > 20) AS over_20, count(*) FILTER (WHERE review_count > 25) AS over_25,
       count(*) FILTER (WHERE review_count > 30) AS over_30
FROM businesses WHERE attributes IS NOT NULL AND categories IS NOT NULL AND {KEYWORD_SQL}
"""


def frequent_categories_sql(min_count: int) -> str:
    return f"""
WITH c AS (SELECT unnest({CATS_SQL}) AS category FROM businesses WHERE categories IS NOT NULL AND {KEYWORD_SQL}),
n AS (SELECT category, count(*) AS businesses FROM c GROUP BY 1 HAVING count(*) > {min_count})
SELECT category, businesses, CAST(row_number() OVER (ORDER BY businesses DESC, category) AS INTEGER) AS rank FROM n
"""


# Reference SQL for the frequent-category vocabulary at the default threshold.
FREQUENT_CATEGORIES_SQL = frequent_categories_sql(100)

# Reference SQL for the normalized-rating histogram.
RATING_HISTOGRAM_SQL = f"""
WITH r AS ({NORMALIZED_RATINGS_SQL}),
m AS (SELECT min(rating) AS lo, max(rating) AS hi FROM r),
s AS (SELECT CASE WHEN hi = lo THEN 1.0 ELSE 1 + 9 * (rating - lo) / (hi - lo) END AS s FROM r, m),
bins AS (SELECT * FROM (VALUES (1, 0.0, 2.0), (2, 2.0, 4.0), (3, 4.0, 6.0), (4, 6.0, 8.0), (5, 8.0, 10.0))
         t(bin, lower, upper))
SELECT bin, lower, upper, (SELECT count(*) FROM s WHERE s.s > lower AND s.s <= upper) AS businesses FROM bins
"""

# Reference SQL for per-business review statistics.
BUSINESS_REVIEW_STATS_SQL = f"""
WITH {VALID_REVIEWS_SQL},
r AS ({NORMALIZED_RATINGS_SQL}),
p AS (SELECT business_id, count(*) AS reviews, count(DISTINCT user_id) AS reviewers, avg(stars) AS avg_stars,
             min(review_date) AS first_date, max(review_date) AS last_date FROM valid GROUP BY 1)
SELECT p.business_id, trim(b.name) AS name, reviews, reviewers, avg_stars, r.rating, first_date, last_date,
       b.review_count AS source_review_count
FROM p LEFT JOIN r USING (business_id) LEFT JOIN businesses b USING (business_id)
"""

# Reference SQL for monthly review volume per city.
MONTHLY_REVIEW_VOLUME_SQL = f"""
WITH {VALID_REVIEWS_SQL}
SELECT b.city, date_trunc('month', v.review_date)::DATE AS month, count(*) AS reviews,
       count(DISTINCT v.user_id) AS reviewers, avg(v.stars) AS avg_stars, count(DISTINCT v.business_id) AS businesses
FROM valid v LEFT JOIN businesses b USING (business_id) GROUP BY 1, 2
"""

# Reference SQL for the top ten businesses of each category.
TOP_RATED_PER_CATEGORY_SQL = f"""
WITH r AS ({NORMALIZED_RATINGS_SQL}),
c AS (SELECT business_id, unnest({CATS_SQL}) AS category FROM businesses WHERE categories IS NOT NULL),
k AS (SELECT category, business_id, rating,
             row_number() OVER (PARTITION BY category ORDER BY round(rating, 6) DESC, business_id) AS rank
      FROM c JOIN r USING (business_id))
SELECT category, CAST(rank AS INTEGER) AS rank, business_id, rating FROM k WHERE rank <= 10
"""

# Reference SQL for the per-business review sample.
SAMPLE_REVIEWS_PER_BUSINESS_SQL = f"""
WITH {VALID_REVIEWS_SQL},
k AS (SELECT business_id, review_id, stars, text,
             row_number() OVER (PARTITION BY business_id
                                ORDER BY CAST(concat('0x', substr(md5(concat('0:', review_id)), 1, 8)) AS BIGINT),
                                         review_id) AS draw
      FROM valid)
SELECT business_id, review_id, CAST(draw AS INTEGER) AS draw, stars, text FROM k WHERE draw <= 20
"""

# Reference SQL for the regional cuisine coverage.
REGIONAL_CUISINE_COVERAGE_SQL = """
WITH regions(region) AS (VALUES {values}),
b AS (SELECT categories FROM businesses WHERE categories IS NOT NULL)
SELECT region, (SELECT count(*) FROM b WHERE contains(b.categories, region)) AS businesses FROM regions
UNION ALL
SELECT 'ANY', (SELECT count(*) FROM b WHERE len(list_filter((SELECT list(region) FROM regions),
                                                             lambda r: contains(b.categories, r))) > 0)
""".replace("{values}", ", ".join("('" + r + "')" for r in REGIONS))


def attribute_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.attribute_coverage(read_businesses(spark, tables_dir, ["business_id", "attributes"]))


def attribute_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.attribute_density(read_businesses(spark, tables_dir, ["name", "categories", "attributes"]))


def category_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.category_density(read_businesses(spark, tables_dir, ["categories"]))


def review_count_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.review_count_profile(read_businesses(spark, tables_dir, ["name", "categories", "attributes",
                                                                      "review_count"]))


def frequent_categories_frame(spark: SparkSession, tables_dir: str, min_count: int = 100) -> DataFrame:
    return P.frequent_categories(read_businesses(spark, tables_dir, ["name", "categories"]), min_count)


def frequent_categories(spark: SparkSession, tables_dir: str, min_count: int = 100,
                        out_dir: str | None = None) -> DataFrame:
    """The category vocabulary, written for the clustering jobs."""
    out_dir = out_dir or work_path(spark, "category_vocabulary")
    return write_and_reload(frequent_categories_frame(spark, tables_dir, min_count), out_dir)


def regional_cuisine_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.regional_cuisine_coverage(read_businesses(spark, tables_dir, ["categories"]))


def category_mean_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.category_mean_rating(business_features_frame(spark, tables_dir))


def businesses_in_frequent_categories(spark: SparkSession, tables_dir: str, min_count: int = 100) -> DataFrame:
    b = read_businesses(spark, tables_dir, ["business_id", "categories"])
    return P.businesses_in_frequent_categories(b, frequent_categories_frame(spark, tables_dir, min_count))


def explode_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = read_businesses(spark, tables_dir, ["business_id", "categories"])
    return P.explode_categories(b, normalized_ratings_frame(spark, tables_dir))


def top_rated_per_category(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    b = read_businesses(spark, tables_dir, ["business_id", "categories"])
    return P.top_rated_per_category(b, normalized_ratings_frame(spark, tables_dir), k)


def minmax_scale_ratings(spark: SparkSession, tables_dir: str, lo: float = 1.0, hi: float = 10.0) -> DataFrame:
    return P.minmax_scale(normalized_ratings_frame(spark, tables_dir), "rating", "scaled", lo, hi)


def rating_classes(spark: SparkSession, tables_dir: str, divisor: float = 2.0, floor: int = 1) -> DataFrame:
    from ratewise.functions import columns as C
    s = P.minmax_scale(normalized_ratings_frame(spark, tables_dir), "rating", "scaled")
    return s.select("business_id", "scaled",
                    C.rating_class_expr(F.col("scaled"), divisor, floor).alias("class_round"),
                    C.truncated_class_expr(F.col("scaled"), divisor).alias("class_trunc"))


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.rating_histogram(normalized_ratings_frame(spark, tables_dir))


def rating_class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.rating_class_distribution(business_features_frame(spark, tables_dir))


def target_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.target_summary(business_features_frame(spark, tables_dir))


REVIEW_COLUMNS = ["review_id", "business_id", "user_id", "stars", "review_date"]


def business_review_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = valid_review_frame(spark, tables_dir, REVIEW_COLUMNS)
    b = read_businesses(spark, tables_dir, ["business_id", "name", "review_count"])
    return P.business_review_stats(valid, b, normalized_ratings_frame(spark, tables_dir))


def reviewer_bias_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ratewise.plans.ratings_jobs import user_recency_mean
    valid = valid_review_frame(spark, tables_dir, REVIEW_COLUMNS)
    return P.reviewer_bias_profile(valid, user_recency_mean(spark, tables_dir))


def monthly_review_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = valid_review_frame(spark, tables_dir, REVIEW_COLUMNS)
    return P.monthly_review_volume(valid, read_businesses(spark, tables_dir, ["business_id", "city"]))


def sample_reviews_per_business(spark: SparkSession, tables_dir: str, n: int = 20, seed: int = 0) -> DataFrame:
    valid = valid_review_frame(spark, tables_dir, ["review_id", "business_id", "stars", "text"])
    return P.sample_reviews_per_business(valid, n, seed)


def business_rating_timeline(spark: SparkSession, tables_dir: str, business_ids: Sequence[str] = ()) -> DataFrame:
    valid = valid_review_frame(spark, tables_dir, REVIEW_COLUMNS)
    chosen = P.busiest_business(valid)
    if business_ids:
        listed = spark.createDataFrame([(b,) for b in business_ids], "business_id string")
        chosen = chosen.unionByName(listed)
    return P.business_rating_timeline(valid, chosen)


def approx_distinct_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.approx_distinct_reviewers(valid_review_frame(spark, tables_dir, ["review_id", "business_id", "user_id"]))


def approx_rating_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.approx_rating_quantiles(normalized_ratings_frame(spark, tables_dir),
                                     read_businesses(spark, tables_dir, ["business_id", "city"]))


def approx_frequent_categories(spark: SparkSession, tables_dir: str, share: float = 0.01,
                               error: float = 0.001) -> DataFrame:
    return P.approx_frequent_categories(read_businesses(spark, tables_dir, ["categories"]), share, error)


# Reference SQL for exploded categories with first positions.
EXPLODE_CATEGORIES_SQL = f"""
WITH r AS ({NORMALIZED_RATINGS_SQL}),
c AS (SELECT business_id, list_filter(list_transform(string_split(categories, ','), lambda x: trim(x)), lambda x: x <> '') AS cats
      FROM businesses WHERE categories IS NOT NULL),
p AS (SELECT business_id, unnest(list_transform(cats, lambda x, i: struct_pack(category := x, pos := i))) AS s FROM c)
SELECT business_id, s.category AS category, CAST(min(s.pos) AS INTEGER) AS position, any_value(r.rating) AS rating
FROM p LEFT JOIN r USING (business_id) GROUP BY business_id, s.category
"""


def _features_sql() -> str:
    from ratewise.plans.business_jobs import BUILD_BUSINESS_FEATURES_SQL
    return BUILD_BUSINESS_FEATURES_SQL


# Reference SQL for the mean rating per category.
CATEGORY_MEAN_RATING_SQL = f"""
WITH f AS ({_features_sql()}),
c AS (SELECT unnest({CATS_SQL}) AS category, rating FROM f WHERE rating IS NOT NULL),
a AS (SELECT category, count(*) AS businesses, avg(rating) AS mean_rating FROM c GROUP BY 1)
SELECT category, businesses, mean_rating,
       CAST(row_number() OVER (ORDER BY round(mean_rating, 6) DESC, category) AS INTEGER) AS rank FROM a
"""

# Reference SQL for businesses listing a frequent category.
BUSINESSES_IN_FREQUENT_CATEGORIES_SQL = f"""
WITH fc AS ({frequent_categories_sql(100)}),
c AS (SELECT business_id, unnest({CATS_SQL}) AS category FROM businesses WHERE categories IS NOT NULL),
h AS (SELECT business_id, list_sort(list_distinct(list(category))) AS frequent FROM c JOIN fc USING (category) GROUP BY 1)
SELECT business_id, frequent, CAST(len(frequent) AS INTEGER) AS n_frequent FROM h
"""

SCALED_RATINGS_SQL = f"""
r AS ({NORMALIZED_RATINGS_SQL}),
m AS (SELECT min(rating) AS lo, max(rating) AS hi FROM r),
s AS (SELECT business_id, rating, CASE WHEN hi = lo THEN 1.0 ELSE 1 + 9 * (rating - lo) / (hi - lo) END AS scaled
      FROM r, m)"""

# Reference SQL for ratings rescaled to 1..10.
MINMAX_SCALE_RATINGS_SQL = f"WITH {SCALED_RATINGS_SQL} SELECT business_id, rating, scaled FROM s"

# Reference SQL for rating classes (half-even rounding of scaled / 2, floor 1; truncation).
RATING_CLASSES_SQL = f"""
WITH {SCALED_RATINGS_SQL}
SELECT business_id, scaled, CAST(greatest(1, round_even(scaled / 2, 0)) AS INTEGER) AS class_round,
       CAST(trunc(scaled / 2) AS INTEGER) AS class_trunc FROM s
"""

FEATURE_SCALED_SQL = f"""
f AS ({_features_sql()}),
fr AS (SELECT * FROM f WHERE rating IS NOT NULL),
m AS (SELECT min(rating) AS lo, max(rating) AS hi FROM fr),
s AS (SELECT fr.*, CASE WHEN hi = lo THEN 1.0 ELSE 1 + 9 * (rating - lo) / (hi - lo) END AS s FROM fr, m)"""

# Reference SQL for restaurants per rating class.
RATING_CLASS_DISTRIBUTION_SQL = f"""
WITH {FEATURE_SCALED_SQL}
SELECT CAST(greatest(1, round_even(s / 2, 0)) AS INTEGER) AS rating_class, count(*) AS businesses FROM s GROUP BY 1
"""

# Reference SQL for the summary of the rescaled target.
TARGET_SUMMARY_SQL = f"""
WITH {FEATURE_SCALED_SQL}
SELECT count(*) AS rows, avg(s) AS mean_target, median(s) AS median_target, min(rating) AS min_rating,
       max(rating) AS max_rating FROM s
"""

# Reference SQL for the reviewer bias profile.
REVIEWER_BIAS_PROFILE_SQL = f"""
WITH {VALID_REVIEWS_SQL},
ba AS (SELECT business_id, avg(stars) AS biz_avg FROM valid GROUP BY 1),
ul AS (SELECT user_id, max(review_date) AS latest FROM valid GROUP BY 1),
um AS (SELECT v.user_id, sum(greatest(0, 10 - date_sub('year', v.review_date, ul.latest)) / 10.0 * v.stars)
              / sum(greatest(0, 10 - date_sub('year', v.review_date, ul.latest)) / 10.0) AS mean_stars
       FROM valid v JOIN ul USING (user_id) GROUP BY 1)
SELECT v.user_id, count(*) AS reviews, count(DISTINCT v.business_id) AS businesses, any_value(um.mean_stars) AS mean_stars,
       avg(ba.biz_avg) AS avg_peer, avg(v.stars - ba.biz_avg) AS bias
FROM valid v JOIN ba USING (business_id) JOIN um USING (user_id) GROUP BY v.user_id
"""


# Reference SQL for the date-ordered star history of the busiest business.
BUSINESS_RATING_TIMELINE_SQL = f"""
WITH {VALID_REVIEWS_SQL},
c AS (SELECT business_id, count(*) AS n FROM valid GROUP BY 1),
b AS (SELECT business_id FROM c ORDER BY n DESC, business_id LIMIT 1),
s AS (SELECT v.business_id, v.review_id, v.review_date, v.stars,
             row_number() OVER (PARTITION BY v.business_id ORDER BY v.review_date, v.review_id) AS seq
      FROM valid v JOIN b USING (business_id))
SELECT business_id, CAST(seq AS INTEGER) AS seq, review_id, review_date, stars,
       avg(stars) OVER (PARTITION BY business_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS running_avg,
       seq AS running_count
FROM s
"""
