"""Model jobs: trainers, metrics, projections, segments and model-driven advice."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.functions import columns as C
from ratewise.functions.constants import ADVICE_ATTRIBUTES, CATEGORICALS, FLAGS
from ratewise.operators import advice as A
from ratewise.operators import models as M
from ratewise.operators import profile as P
from ratewise.operators import taxonomy as T
from ratewise.plans.advice_jobs import advise_profiles, profiles_to_advise
from ratewise.plans.business_jobs import (
    business_features_frame,
    onehot_features_frame,
    pack_attribute_flags,
    regional_features_frame,
)
from ratewise.plans.ratings_jobs import valid_review_frame
from ratewise.plans.taxonomy_jobs import svd_category_map
from ratewise.session import cut_lineage, shared_dir, work_path
from ratewise.sources.tables import write_table
from ratewise.streaming.stores import read_store, replace_keys


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The compact feature table, materialized once: trainers run several actions over it."""
    return cut_lineage(business_features_frame(spark, tables_dir))


def _onehot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cut_lineage(onehot_features_frame(spark, tables_dir))


def _report(df: DataFrame, spark: SparkSession, name: str) -> None:
    """Write a small metrics table next to the job's other outputs."""
    write_table(df, work_path(spark, name))


def train_linear_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored, _ = M.linear_regression(_onehot(spark, tables_dir))
    scored = cut_lineage(scored)
    _report(M.regression_metrics(scored, None), spark, "linear_regression_metrics")
    return scored


def train_logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = cut_lineage(M.logistic_regression(_onehot(spark, tables_dir)))
    _report(M.classification_metrics(scored, F.col("y_class"), F.col("predicted")), spark, "logistic_metrics")
    return scored


def train_naive_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.naive_bayes(_onehot(spark, tables_dir))


def train_tree_regressor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.tree_regressor(_features(spark, tables_dir))


def train_tree_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.tree_classifier(_features(spark, tables_dir))


def train_boosted_regressor(spark: SparkSession, tables_dir: str, preset: str = "slow") -> DataFrame:
    scored = cut_lineage(M.boosted_regressor(_features(spark, tables_dir), preset))
    _report(M.tolerance_accuracy(scored, 0.75, None), spark, "boosted_regressor_tolerance")
    return scored


def train_boosted_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = cut_lineage(M.boosted_classifier(_features(spark, tables_dir)))
    _report(M.classification_metrics(scored, F.col("y_class"), F.col("predicted")), spark, "boosted_classifier_metrics")
    return scored


def train_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = cut_lineage(M.random_forest(_features(spark, tables_dir)))
    _report(M.tolerance_accuracy(scored, 0.75, None), spark, "random_forest_tolerance")
    return scored


def train_mlp_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.mlp_classifier(_features(spark, tables_dir))


def train_mlp_regressor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.mlp_regressor(_features(spark, tables_dir))


def neural_training_history(spark: SparkSession, tables_dir: str, epochs: int = 20) -> DataFrame:
    """Training and held-out error of a deep rating network after each epoch, to see when it stops getting better."""
    return M.neural_training_history(_onehot(spark, tables_dir), epochs=epochs)


def stand_in_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact rows with a rating, y on 1..10 over them, and the stand-in prediction from raw average stars."""
    feats = _features(spark, tables_dir).filter(F.col("rating").isNotNull())
    scaled = P.minmax_scale(feats, "rating", "y")
    valid = valid_review_frame(spark, tables_dir, ["review_id", "business_id", "stars"])
    avg = valid.groupBy("business_id").agg(F.avg("stars").alias("avg_stars"))
    j = scaled.join(avg, "business_id", "left")
    return j.select("business_id", "split", "y",
                    (F.lit(1.0) + F.lit(9.0) * (F.col("avg_stars") - 1.0) / F.lit(4.0)).alias("prediction"))


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.regression_metrics(stand_in_scored(spark, tables_dir))


def tolerance_accuracy(spark: SparkSession, tables_dir: str, tol: float = 0.75) -> DataFrame:
    return M.tolerance_accuracy(stand_in_scored(spark, tables_dir), tol)


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = stand_in_scored(spark, tables_dir)
    return M.classification_metrics(s, M.class_of_scaled(F.col("y")), M.class_of_scaled(F.col("prediction")))


def standardized_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.standardized_coefficients(_onehot(spark, tables_dir))


def pca_projection(spark: SparkSession, tables_dir: str, k: int = 2, standardize: bool = True) -> DataFrame:
    return M.pca_projection(_onehot(spark, tables_dir), k, standardize)


def covariance_spectrum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.covariance_spectrum(_features(spark, tables_dir))


def discriminant_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.discriminant_projection(_onehot(spark, tables_dir))


def kmeans_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.kmeans_segments(_onehot(spark, tables_dir))


def kmodes_segments(spark: SparkSession, tables_dir: str, k: int = 7) -> DataFrame:
    return M.kmodes_segments(pack_attribute_flags(spark, tables_dir), k)


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pyspark.ml.regression import GBTRegressor

    rows = M.tree_rows(_features(spark, tables_dir))
    model, _ = M.fit_and_score(rows, GBTRegressor(maxIter=20, maxDepth=4, stepSize=0.1, seed=0), M.TREE_FEATURES)
    return M.feature_importance(spark, model, M.TREE_FEATURES)


def boosting_cv_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.boosting_cv_curve(_features(spark, tables_dir))


def recursive_feature_elimination(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.recursive_feature_elimination(_features(spark, tables_dir))


# ---------------------------------------------------------------- main model


def train_star_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_iter: int = 500) -> DataFrame:
    """Fits and stores the rating model; returns business_id, y and prediction of the held-out businesses.

    The model goes to the new folder `out_dir` with its encoders and its held-out error. From
    then on, the jobs that need a rating model for these tables use it.
    """
    out_dir = out_dir or work_path(spark, "star_model")
    regional = cut_lineage(regional_features_frame(spark, tables_dir))
    scored = cut_lineage(M.train_star_model(regional, out_dir, max_iter=max_iter))
    write_table(M.regression_metrics(scored, None), os.path.join(out_dir, "holdout_metrics"))
    replace_keys(spark, _model_list(spark), spark.createDataFrame([(tables_dir, out_dir)], "tables_dir string, model_dir string"), ["tables_dir"])
    return scored


def _model_list(spark: SparkSession) -> str:
    return os.path.join(shared_dir(spark), "rating_models")


def stored_model_dir(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> str:
    """`model_dir` if given, else the folder of the model trained last on these tables. If there is none, one is trained."""
    if model_dir:
        return model_dir
    for _ in range(2):
        known = read_store(spark, _model_list(spark), ["tables_dir"])
        found = known.filter(F.col("tables_dir") == tables_dir).first() if known else None
        if found:
            return found["model_dir"]
        train_star_model(spark, tables_dir)
    raise RuntimeError("the trained model was not stored")


def grid_search_rating_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_iter: int = 500) -> DataFrame:
    """Every column sampling tried, with its mean R2 over the folds; the best is refit on all training rows and stored."""
    regional = cut_lineage(regional_features_frame(spark, tables_dir))
    return M.search_boosted_settings(regional, out_dir or work_path(spark, "searched_model"), max_iter=max_iter)


def search_rating_models(spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_iter: int = 500) -> DataFrame:
    """Boosted trees and forests over a grid of settings, ranked by their R2 on the same folds; the best is stored."""
    regional = cut_lineage(regional_features_frame(spark, tables_dir))
    return M.search_rating_models(regional, out_dir or work_path(spark, "best_model"), max_iter=max_iter)


def train_star_model_metrics(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Error of the stored rating model on the held-out businesses, beside that of always predicting the training mean."""
    model = M.load_star_model(spark, stored_model_dir(spark, tables_dir, model_dir))
    train, held_out, _ = M.star_model_rows(cut_lineage(regional_features_frame(spark, tables_dir)))
    return M.holdout_error(M.score_with(*model, held_out), train)


def learned_cluster_features(spark: SparkSession, tables_dir: str, catmap: DataFrame) -> DataFrame:
    """The regional feature table with labels from a learned category map instead of the regions."""
    rows = cut_lineage(regional_features_frame(spark, tables_dir).drop("cluster_label"))
    return cut_lineage(T.assign_cluster(rows, catmap, P.category_counts(rows)))


def advise_on_learned_clusters(spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_iter: int = 500) -> DataFrame:
    """Advice from the rating model, with peers and matches by category clusters learned from ratings.

    Stores the category map, the model with its encoders and its held-out error in `out_dir`.
    """
    out_dir = out_dir or work_path(spark, "learned_advice")
    catmap = svd_category_map(spark, tables_dir, out_dir=os.path.join(out_dir, "category_map"))
    rows = learned_cluster_features(spark, tables_dir, catmap)
    scored = cut_lineage(M.train_star_model(rows, out_dir, max_iter=max_iter))
    write_table(M.holdout_error(scored, M.star_model_rows(rows)[0]), os.path.join(out_dir, "holdout_metrics"))
    peers = cut_lineage(A.peer_table(rows))
    names = catmap.join(peers.select("cluster_label").distinct(), "cluster_label", "left_semi").groupBy("cluster_label").agg(F.max("category").alias("name"))
    # One name per cluster.
    profiles = profiles_to_advise(spark, tables_dir, {r["name"]: r["cluster_label"] for r in names.collect()})
    model, shares, order = M.load_star_model(spark, out_dir)
    advice = advise_profiles(profiles, peers, lambda some, name: M.score_with(model, shares, order, some, name))
    found = advice.join(profiles.select("request_id", F.col("matched").alias("representative")), "request_id")
    return found.select("request_id", "status", "representative", *advice.columns[2:])


def stored_scorer(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> Callable[[DataFrame, str], DataFrame]:
    """Adds the stored model's rating under the given name."""
    model = M.load_star_model(spark, stored_model_dir(spark, tables_dir, model_dir))
    return lambda rows, name: M.score_with(*model, rows, name)


def best_single_change(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """For every restaurant, the one attribute change that lifts its predicted rating most."""
    regional = cut_lineage(regional_features_frame(spark, tables_dir))
    known = A.attribute_values(M.star_model_rows(regional)[0], "business_id").dropna().select("attribute", "value").distinct()
    values: dict[str, list[str]] = {}
    # One row per attribute level.
    for r in known.orderBy("attribute", "value").collect():
        values.setdefault(r["attribute"], []).append(r["value"])
    profiles = regional.filter(F.col("cluster_label").isNotNull()).select("business_id", "cluster_label", "elevation", *ADVICE_ATTRIBUTES)
    return A.best_single_changes(profiles, values, stored_scorer(spark, tables_dir, model_dir))


def predict_request_ratings(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """The predicted rating of every readable request. One whose category matches no region has no cluster, but is rated too."""
    profiles = profiles_to_advise(spark, tables_dir)
    rated = stored_scorer(spark, tables_dir, model_dir)(profiles, "prediction")
    status = F.when(F.col("matched").isNull(), "unknown").otherwise("matched")
    return rated.select("request_id", "matched", "cluster_label", status.alias("match_status"), "prediction")


def advise_requests(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Matches, rates, advises and rates again every readable request, whether or not there is advice for it."""
    profiles = profiles_to_advise(spark, tables_dir)
    peers = cut_lineage(A.peer_table(cut_lineage(regional_features_frame(spark, tables_dir))))
    advice = advise_profiles(profiles, peers, stored_scorer(spark, tables_dir, model_dir))
    return advice.join(profiles.select("request_id", "matched"), "request_id")


def sample_businesses_frame(regional: DataFrame, n: int = 1000, seed: int = 0) -> DataFrame:
    rows = regional.filter((F.col("split") == "test") & F.col("cluster_label").isNotNull()).select(
        "business_id", C.seeded_hash(seed, F.col("business_id")).alias("_h"))
    # n is the evaluation sample size: the ordered limit is the feature.
    top = rows.orderBy("_h", "business_id").limit(n)
    # At most n rows remain, so one ordered window over them is cheap.
    return top.select("business_id", F.row_number().over(Window.orderBy("_h", "business_id")).cast("int").alias("draw"))


def sample_businesses(spark: SparkSession, tables_dir: str, n: int = 1000, seed: int = 0) -> DataFrame:
    return sample_businesses_frame(regional_features_frame(spark, tables_dir), n, seed)


def holdout_split_exact(spark: SparkSession, tables_dir: str, test: float = 0.1, seed: int = 42) -> DataFrame:
    """Exact-size holdout: rank every row by its hash with a global sort, first ceil(q n) are test."""
    r = cut_lineage(regional_features_frame(spark, tables_dir)).filter(
        (F.col("split") == "train") & F.col("rating").isNotNull() & F.col("cluster_label").isNotNull()
    ).select("business_id", C.seeded_hash(seed, F.col("business_id")).alias("_h"))
    ranked = rank_by_sort(r, ["_h", "business_id"])
    n = ranked.count()
    cut = -(-int(round(test * n * 1e9)) // int(1e9)) if n else 0
    return ranked.select("business_id", F.when(F.col("_rank") <= F.lit(cut), F.lit("test")).otherwise(F.lit("train"))
                         .alias("part"))


def rank_by_sort(df: DataFrame, order: list[str]) -> DataFrame:
    """1-based global rank by `order` without a single-partition window.

    Rows are range-partitioned and sorted; per-partition counts (one small
    row per partition) give each partition its offset. The sorted rows are stored
    first, so that both read the same partitions.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_pid", F.spark_partition_id())
    sorted_df = cut_lineage(sorted_df.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order))))
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0)))
    return sorted_df.join(F.broadcast(offsets.select("_pid", "_off")), "_pid").withColumn(
        "_rank", F.col("_local") + F.col("_off")).drop("_pid", "_local", "_off")


def mask_attributes(rows: DataFrame, seed: int = 0) -> DataFrame:
    """Per business: 2-4 draws with replacement among its non-null features (alphabetical), distinct picks."""
    feats = sorted(FLAGS + CATEGORICALS + ["elevation"])
    items = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("v")) for f in feats])
    elig = F.filter(items, lambda x: x["v"].isNotNull())
    m = F.lit(2) + F.pmod(C.seeded_hash(seed, F.col("business_id"), "m:"), F.lit(3))
    e = rows.select("business_id", elig.alias("elig"), m.cast("int").alias("m")).filter(F.size("elig") > 0)
    picks = e.select("business_id", "elig", F.explode(F.sequence(F.lit(1), F.col("m"))).alias("j"))
    idx = F.pmod(C.portable_hash(F.concat(F.lit(f"{seed}:"), F.col("j").cast("string"), F.lit(":"), F.col("business_id"))),
                 F.size("elig")) + 1
    chosen = picks.select("business_id", F.element_at("elig", idx.cast("int")).alias("x"))
    return chosen.select("business_id", F.col("x.feature").alias("feature"), F.col("x.v").alias("old_value")).distinct()


def mask_random_attributes(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    regional = cut_lineage(regional_features_frame(spark, tables_dir))
    sample = sample_businesses_frame(regional)
    rows = regional.join(sample, "business_id", "left_semi")
    return mask_attributes(rows, seed)


def held_out_profiles(regional: DataFrame, n: int) -> DataFrame:
    """The sampled held-out businesses in the form of posted profiles, the business being the request."""
    held_out = regional.join(sample_businesses_frame(regional, n), "business_id", "left_semi")
    return cut_lineage(held_out.select(F.col("business_id").alias("request_id"), "cluster_label", "elevation", *ADVICE_ATTRIBUTES))


def summarize_advice(advice: DataFrame) -> DataFrame:
    """How often and how far the predicted rating rises where there is advice."""
    return A.uplift_summary(advice.filter(F.col("status") == "ok").select((F.col("improved") - F.col("predicted")).alias("gain")))


def evaluate_suggestions_offline(spark: SparkSession, tables_dir: str, n: int = 1000, model_dir: str | None = None) -> DataFrame:
    """Share of sampled held-out businesses whose predicted rating improves after the suggestions."""
    regional = cut_lineage(regional_features_frame(spark, tables_dir))
    peers = cut_lineage(A.peer_table(regional))
    return summarize_advice(advise_profiles(held_out_profiles(regional, n), peers, stored_scorer(spark, tables_dir, model_dir)))


def blank_attributes(profiles: DataFrame, seed: int = 0) -> DataFrame:
    """The profiles without the known values that `mask_attributes` picks."""
    picked = mask_attributes(profiles.withColumnRenamed("request_id", "business_id"), seed)
    blank = picked.groupBy(F.col("business_id").alias("request_id")).agg(F.collect_set("feature").alias("_blank"))
    names = {*FLAGS, *CATEGORICALS, "elevation"}
    keep = lambda c: F.when(~F.array_contains(F.coalesce("_blank", F.array().cast("array<string>")), c), F.col(c)).alias(c)
    return profiles.join(blank, "request_id", "left").select(*[keep(c) if c in names else c for c in profiles.columns])


def evaluate_dropout_offline(spark: SparkSession, tables_dir: str, n: int = 1000, seed: int = 0, model_dir: str | None = None) -> DataFrame:
    """Blanks 1 to 4 known values per sampled held-out business and advises those whose predicted rating falls.

    One row: the number of businesses, of those that did not fall, and how advice helped the others.
    """
    regional = cut_lineage(regional_features_frame(spark, tables_dir))
    score = stored_scorer(spark, tables_dir, model_dir)
    profiles = held_out_profiles(regional, n)
    blanked = cut_lineage(score(blank_attributes(profiles, seed), "after"))
    before = score(profiles, "before").select("request_id", "before")
    compared = cut_lineage(blanked.join(before, "request_id"))
    fallen = compared.filter(F.col("after") < F.col("before")).drop("before", "after")
    summary = summarize_advice(advise_profiles(fallen, cut_lineage(A.peer_table(regional)), score))
    counts = compared.agg(F.count("*").alias("sampled"), F.count_if(F.col("after") >= F.col("before")).alias("not_fallen"))
    return counts.crossJoin(summary)


def _stand_in_sql() -> str:
    from ratewise.plans.business_jobs import BUILD_BUSINESS_FEATURES_SQL
    from ratewise.plans.ratings_jobs import VALID_REVIEWS_SQL

    return f"""
f AS ({BUILD_BUSINESS_FEATURES_SQL}),
fr AS (SELECT * FROM f WHERE rating IS NOT NULL),
mm AS (SELECT min(rating) AS lo, max(rating) AS hi FROM fr),
{VALID_REVIEWS_SQL},
av AS (SELECT business_id, avg(stars) AS avg_stars FROM valid GROUP BY 1),
sc AS (SELECT fr.business_id, fr.split, CASE WHEN hi = lo THEN 1.0 ELSE 1 + 9 * (rating - lo) / (hi - lo) END AS y,
              1 + 9 * (av.avg_stars - 1) / 4 AS p
       FROM fr CROSS JOIN mm LEFT JOIN av USING (business_id)),
g AS (SELECT 'all' AS split, y, p FROM sc UNION ALL SELECT split, y, p FROM sc)"""


# Reference SQL for regression metrics of the stand-in scorer.
REGRESSION_METRICS_SQL = f"""WITH {_stand_in_sql()},
m AS (SELECT split, avg(y) AS my FROM g GROUP BY 1)
SELECT g.split, count(*) AS rows, avg((p - y) * (p - y)) AS mse, sqrt(avg((p - y) * (p - y))) AS rmse,
       avg(abs(p - y)) AS mae,
       CASE WHEN sum((y - my) * (y - my)) > 0 THEN 1 - sum((p - y) * (p - y)) / sum((y - my) * (y - my)) END AS r2
FROM g JOIN m USING (split) GROUP BY g.split
"""

# Reference SQL for the share of predictions within 0.75 of the target.
TOLERANCE_ACCURACY_SQL = f"""WITH {_stand_in_sql()}
SELECT split, count(*) AS rows, count(*) FILTER (WHERE abs(p - y) <= 0.75) AS within,
       count(*) FILTER (WHERE abs(p - y) <= 0.75) / count(*) AS share
FROM g GROUP BY split
"""

# Reference SQL for class agreement of the stand-in scorer.
CLASSIFICATION_METRICS_SQL = f"""WITH {_stand_in_sql()},
c AS (SELECT CAST(greatest(1, round_even(y / 2, 0)) AS INTEGER) AS t,
             CAST(greatest(1, round_even(p / 2, 0)) AS INTEGER) AS q FROM sc),
tot AS (SELECT avg(CASE WHEN t = q THEN 1.0 ELSE 0.0 END) AS accuracy, avg(CAST((t - q) * (t - q) AS DOUBLE)) AS class_mse
        FROM c)
SELECT t AS true_class, q AS predicted_class, count(*) AS rows, any_value(accuracy) AS accuracy,
       any_value(class_mse) AS class_mse
FROM c CROSS JOIN tot GROUP BY 1, 2
"""


def _regional_sql() -> str:
    from ratewise.plans.business_jobs import BUILD_REGIONAL_CLUSTER_FEATURES_SQL
    return BUILD_REGIONAL_CLUSTER_FEATURES_SQL


HASH_SQL = "CAST(concat('0x', substr(md5({s}), 1, 8)) AS BIGINT)"

# Reference SQL for the evaluation sample of held-out businesses.
SAMPLE_BUSINESSES_SQL = f"""
WITH f AS ({_regional_sql()}),
t AS (SELECT business_id, {HASH_SQL.format(s="concat('0:', business_id)")} AS h FROM f
      WHERE split = 'test' AND cluster_label IS NOT NULL),
r AS (SELECT business_id, row_number() OVER (ORDER BY h, business_id) AS draw FROM t)
SELECT business_id, CAST(draw AS INTEGER) AS draw FROM r WHERE draw <= 1000
"""

# Reference SQL for the exact-size holdout split.
HOLDOUT_SPLIT_EXACT_SQL = f"""
WITH f AS ({_regional_sql()}),
t AS (SELECT business_id, {HASH_SQL.format(s="concat('42:', business_id)")} AS h FROM f
      WHERE split = 'train' AND rating IS NOT NULL AND cluster_label IS NOT NULL),
r AS (SELECT business_id, row_number() OVER (ORDER BY h, business_id) AS k, count(*) OVER () AS n FROM t)
SELECT business_id, CASE WHEN k <= ceil(0.1 * n) THEN 'test' ELSE 'train' END AS part FROM r
"""


def _mask_sql() -> str:
    feats = sorted(FLAGS + CATEGORICALS + ["elevation"])
    items = ", ".join(f"struct_pack(feature := '{f}', v := CAST({f} AS VARCHAR))" for f in feats)
    return f"""
WITH s AS ({SAMPLE_BUSINESSES_SQL}),
f AS ({_regional_sql()}),
e AS (SELECT business_id, list_filter([{items}], lambda x: x.v IS NOT NULL) AS elig,
             2 + {HASH_SQL.format(s="concat('0:m:', business_id)")} % 3 AS m
      FROM f WHERE business_id IN (SELECT business_id FROM s)),
p AS (SELECT business_id, elig, unnest(range(1, m + 1)) AS j FROM e WHERE len(elig) > 0),
c AS (SELECT business_id,
             elig[{HASH_SQL.format(s="concat('0:', j, ':', business_id)")} % len(elig) + 1] AS x FROM p)
SELECT DISTINCT business_id, x.feature AS feature, x.v AS old_value FROM c
"""


# Reference SQL for the blanked features of sampled businesses.
MASK_RANDOM_ATTRIBUTES_SQL = _mask_sql()
