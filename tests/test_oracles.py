"""Jobs with an exact SQL statement of their result, checked against DuckDB.

Each job runs on the regular tables and on the odd copy (nulls, repeated
rows and repeated keys).
"""

from __future__ import annotations

import pytest
from ratewise.plans import business_jobs as B
from ratewise.plans import profile_jobs as P
from ratewise.plans import ratings_jobs as R
from ratewise.plans import taxonomy_jobs as T
from ratewise.plans import model_jobs as MJ
from ratewise.plans import streaming_jobs as S
from pyspark.sql import functions as F
from tests.oracle import assert_matches

CASES = [
    ("normalize_review_ratings", R.normalized_ratings_frame, R.NORMALIZED_RATINGS_SQL),
    ("load_reviews", R.load_reviews, R.LOAD_REVIEWS_SQL),
    ("user_recency_mean", R.user_recency_mean, R.USER_RECENCY_MEAN_SQL),
    ("review_recency_weights", R.review_recency_weights, R.REVIEW_RECENCY_WEIGHTS_SQL),
    ("user_centered_reviews", R.user_centered_reviews, R.USER_CENTERED_REVIEWS_SQL),
    ("load_elevations", B.load_elevations, B.LOAD_ELEVATIONS_SQL),
    ("restaurant_businesses", B.restaurant_businesses, B.RESTAURANT_BUSINESSES_SQL),
    ("encode_flags", B.encode_flags, B.ENCODE_FLAGS_SQL),
    ("split_train_test", B.split_train_test, B.SPLIT_TRAIN_TEST_SQL),
    ("build_business_features", B.business_features_frame, B.compact_features_sql(R.NORMALIZED_RATINGS_SQL)),
    ("attribute_coverage", P.attribute_coverage, P.ATTRIBUTE_COVERAGE_SQL),
    ("attribute_density", P.attribute_density, P.ATTRIBUTE_DENSITY_SQL),
    ("category_density", P.category_density, P.CATEGORY_DENSITY_SQL),
    ("review_count_profile", P.review_count_profile, P.REVIEW_COUNT_PROFILE_SQL),
    ("frequent_categories", lambda s, d: P.frequent_categories_frame(s, d, 10), P.frequent_categories_sql(10)),
    ("regional_cuisine_coverage", P.regional_cuisine_coverage, P.REGIONAL_CUISINE_COVERAGE_SQL),
    ("rating_histogram", P.rating_histogram, P.RATING_HISTOGRAM_SQL),
    ("business_review_stats", P.business_review_stats, P.BUSINESS_REVIEW_STATS_SQL),
    ("monthly_review_volume", P.monthly_review_volume, P.MONTHLY_REVIEW_VOLUME_SQL),
    ("top_rated_per_category", P.top_rated_per_category, P.TOP_RATED_PER_CATEGORY_SQL),
    ("sample_reviews_per_business", P.sample_reviews_per_business, P.SAMPLE_REVIEWS_PER_BUSINESS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_matches(job(spark, tables_dir), tables_dir, sql)


MORE_CASES = [
    ("explode_categories", P.explode_categories, P.EXPLODE_CATEGORIES_SQL),
    ("category_mean_rating", P.category_mean_rating, P.CATEGORY_MEAN_RATING_SQL),
    ("businesses_in_frequent_categories", P.businesses_in_frequent_categories, P.BUSINESSES_IN_FREQUENT_CATEGORIES_SQL),
    ("minmax_scale_ratings", P.minmax_scale_ratings, P.MINMAX_SCALE_RATINGS_SQL),
    ("rating_classes", P.rating_classes, P.RATING_CLASSES_SQL),
    ("rating_class_distribution", P.rating_class_distribution, P.RATING_CLASS_DISTRIBUTION_SQL),
    ("target_summary", P.target_summary, P.TARGET_SUMMARY_SQL),
    ("reviewer_bias_profile", P.reviewer_bias_profile, P.REVIEWER_BIAS_PROFILE_SQL),
    ("elevation_bins", B.elevation_bins, B.ELEVATION_BINS_SQL),
    ("load_businesses", B.load_businesses, B.LOAD_BUSINESSES_SQL),
    ("flatten_attributes", B.flatten_attributes, B.FLATTEN_ATTRIBUTES_SQL),
    ("parse_profile_requests", T.parse_profile_requests, T.PARSE_PROFILE_REQUESTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", MORE_CASES, ids=[c[0] for c in MORE_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_more_matches_sql(spark, request, which, name, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_matches(job(spark, tables_dir), tables_dir, sql)


def _upsert(spark, d):
    from ratewise.functions.columns import uniform_draw
    from ratewise.sources.tables import read_reviews
    import tempfile

    raw = read_reviews(spark, d, ["review_id", "user_id", "business_id", "stars", "date"])
    draw = uniform_draw(0, F.col("review_id"))
    store = tempfile.mkdtemp(prefix="store-")
    S.initialize_review_store(spark, raw.filter(draw < 0.9), store)
    return S.merge_review_batch(spark, raw.filter(draw >= 0.9), store)


LAST_CASES = [
    ("pack_attribute_flags", B.pack_attribute_flags, B.PACK_ATTRIBUTE_FLAGS_SQL),
    ("standardize_features", B.standardize_features, B.STANDARDIZE_FEATURES_SQL),
    ("collapse_one_hot", B.collapse_one_hot, B.COLLAPSE_ONE_HOT_SQL),
    ("mask_random_attributes", MJ.mask_random_attributes, MJ.MASK_RANDOM_ATTRIBUTES_SQL),
    ("category_pairwise_distances", T.category_pairwise_distances, T.CATEGORY_PAIRWISE_DISTANCES_SQL),
    ("single_linkage_category_groups", T.single_linkage_category_groups, T.SINGLE_LINKAGE_CATEGORY_GROUPS_SQL),
    ("category_nearest_neighbors", T.category_nearest_neighbors, T.CATEGORY_NEAREST_NEIGHBORS_SQL),
    ("distances_at_low_threshold", lambda s, d: T.category_pairwise_distances(s, d, 5),
     T.CATEGORY_PAIRWISE_DISTANCES_SQL.replace("HAVING count(*) > 100", "HAVING count(*) > 5")),
    ("single_linkage_at_low_threshold", lambda s, d: T.single_linkage_category_groups(s, d, 0.32, 5),
     T.SINGLE_LINKAGE_CATEGORY_GROUPS_SQL.replace("HAVING count(*) > 100", "HAVING count(*) > 5")),
]


@pytest.mark.parametrize("name,job,sql", LAST_CASES, ids=[c[0] for c in LAST_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_last_matches_sql(spark, request, which, name, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_matches(job(spark, tables_dir), tables_dir, sql)
