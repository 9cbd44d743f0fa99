"""Rating models, projections and segmentations on MLlib.

Design matrices are built with column expressions and `VectorAssembler`;
fitting is MLlib's distributed training. Second-moment statistics (covariance,
scatter) are aggregated on the executors as Gramians of centered vectors, so
only d x d matrices (d = number of features) reach the driver, where their
eigenproblems are solved with NumPy.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    NaiveBayes,
    OneVsRest,
)
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    GBTRegressionModel,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions import columns as C
from ratewise.functions.constants import CATEGORICALS, FLAGS
from ratewise.operators import boosting as B
from ratewise.operators import features as FE
from ratewise.operators import networks as N
from ratewise.operators.exact_trees import predict_exactly
from ratewise.operators.model_search import FORESTS, search
from ratewise.session import cut_lineage

MISSING = -1.0


# ---------------------------------------------------------------- targets


def train_bounds(df: DataFrame, col: str = "rating", train: Column | None = None) -> DataFrame:
    """One row (_lo, _hi) of the column over training rows."""
    src = df if train is None else df.filter(train)
    return src.agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))


def with_scaled(df: DataFrame, col: str, out: str, lo: float, hi: float, bounds: DataFrame) -> DataFrame:
    """out = lo + (x - min)(hi - lo)/(max - min) with bounds from `bounds` (one broadcast row)."""
    j = df.crossJoin(F.broadcast(bounds))
    return j.withColumn(out, C.minmax_expr(F.col(col), F.col("_lo"), F.col("_hi"), lo, hi)).drop("_lo", "_hi")


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="keep").transform(df)


# ---------------------------------------------------------------- tree feature rows


def level_indices(features: DataFrame, train: Column) -> dict[str, dict[str, int]]:
    """Sorted levels of each categorical among training rows (vocabulary-sized)."""
    rows = features.filter(train).select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("attribute"), F.col(c).cast("string").alias("level")) for c in CATEGORICALS
    ])).alias("x")).select("x.*").filter(F.col("level").isNotNull()).distinct().collect()
    out: dict[str, dict[str, int]] = {c: {} for c in CATEGORICALS}
    for c in CATEGORICALS:
        levels = sorted(r["level"] for r in rows if r["attribute"] == c)
        out[c] = {lv: i for i, lv in enumerate(levels)}
    return out


TREE_FEATURES = FLAGS + ["elevation"] + CATEGORICALS


def tree_rows(features: DataFrame) -> DataFrame:
    """Compact rows with a rating: flags and elevation (null as -1), categoricals as level indices, y on 1..10."""
    rated = features.filter(F.col("rating").isNotNull())
    train = F.col("split") == "train"
    idx = level_indices(rated, train)
    cols = [F.coalesce(F.col(f).cast("double"), F.lit(MISSING)).alias(f) for f in FLAGS + ["elevation"]]
    for c in CATEGORICALS:
        m = F.create_map(*[x for lv, i in idx[c].items() for x in (F.lit(lv), F.lit(float(i)))]) if idx[c] else None
        val = F.element_at(m, F.col(c).cast("string")) if m is not None else F.lit(None)
        cols.append(F.coalesce(val.cast("double"), F.lit(MISSING)).alias(c))
    base = rated.select("business_id", F.col("split").alias("part"), "rating", *cols)
    return with_scaled(base, "rating", "y", 1.0, 10.0, train_bounds(base, "rating", F.col("part") == "train"))


def fit_and_score(rows: DataFrame, estimator, feature_cols: Sequence[str], label: str = "y") -> DataFrame:
    data = assemble(rows, feature_cols)
    model = estimator.setFeaturesCol("features").setLabelCol(label).fit(data.filter(F.col("part") == "train"))
    return model, model.transform(data)


def tree_regressor(features: DataFrame) -> DataFrame:
    scored = predict_exactly(tree_rows(features), TREE_FEATURES, DecisionTreeRegressor(), "y", [F.col("y")])
    return scored.select("business_id", "part", "y", F.get("means", F.lit(0)).alias("prediction"))


def tree_classifier(features: DataFrame) -> DataFrame:
    rows = tree_rows(features)
    rows = with_scaled(rows, "rating", "s6", 0.0, 6.0, train_bounds(rows, "rating", F.col("part") == "train"))
    rows = rows.withColumn("y_class", F.least(F.greatest(F.col("s6").cast("int"), F.lit(0)), F.lit(6)))
    rows = rows.withColumn("label", F.col("y_class").cast("double"))
    scored = predict_exactly(rows, TREE_FEATURES, DecisionTreeClassifier(impurity="gini"), "label", [F.col("y_class") == c for c in range(7)])
    commonest = F.array_position("means", F.array_max("means")) - 1
    return scored.select("business_id", "part", "y_class", commonest.cast("int").alias("predicted"))


#: Rounds and trees of two ways to learn: 500 shallow trees that count 0.01 each, or 100 deep ones that count 0.25.
#: So light trees hardly change what is left to explain, so ten are fitted at a time, which saves nine passes of ten.
BOOST_PRESETS = {"slow": (50, B.Boosting(1.0, 4, 0.1, trees_per_round=10)), "fast": (100, B.Boosting(1.0, 10, 0.25, trees_per_round=1))}


def boosted_regressor(features: DataFrame, preset: str = "slow") -> DataFrame:
    """Predicted ratings of the test rows."""
    rounds, how = BOOST_PRESETS[preset]
    rows = cut_lineage(assemble(tree_rows(features), TREE_FEATURES).select("business_id", "part", "y", "features"))
    train = rows.filter(F.col("part") == "train").withColumnRenamed("y", "label")
    return B.Booster(train, how).grow(rounds).model().transform(rows.filter(F.col("part") == "test")).select("business_id", "y", "prediction")


def class_of_scaled(s: Column) -> Column:
    return F.greatest(F.bround(s / F.lit(2.0), 0).cast("int"), F.lit(1))


def boosted_classifier(features: DataFrame, seed: int = 0) -> DataFrame:
    rows = tree_rows(features).withColumn("y_class", class_of_scaled(F.col("y")))
    gbt = GBTClassifier(maxIter=10, maxDepth=3, stepSize=0.1, seed=seed, maxBins=B.MAX_BINS)
    est = OneVsRest(classifier=gbt)
    _, scored = fit_and_score(rows.withColumn("label", F.col("y_class").cast("double")), est, TREE_FEATURES, "label")
    return scored.filter(F.col("part") == "test").select("business_id", "y_class",
                                                        F.col("prediction").cast("int").alias("predicted"))


def random_forest(features: DataFrame, seed: int = 0) -> DataFrame:
    rows = tree_rows(features)
    est = RandomForestRegressor(numTrees=100, maxDepth=4, bootstrap=False, subsamplingRate=1.0, maxBins=B.MAX_BINS,
                                featureSubsetStrategy="onethird", minWeightFractionPerNode=0.05, seed=seed)
    _, scored = fit_and_score(rows, est, TREE_FEATURES)
    return scored.filter(F.col("part") == "test").select("business_id", "y", "prediction")


# ---------------------------------------------------------------- one-hot linear family


def onehot_rows(onehot: DataFrame, seed: int = 0) -> DataFrame:
    """One-hot rows with a rating: 49 ints and elevation (null 0), part from the seeded split, y on 0..10."""
    rated = onehot.filter(F.col("rating").isNotNull()).withColumn("elevation", F.coalesce("elevation", F.lit(0.0)))
    rated = rated.withColumn("part", FE.split_column(F.col("business_id"), seed))
    return with_scaled(rated, "rating", "y", 0.0, 10.0, train_bounds(rated, "rating", F.col("part") == "train"))


def onehot_feature_names() -> list[str]:
    return FE.onehot_int_columns() + ["elevation"]


def standardize_on_train(rows: DataFrame, cols: Sequence[str]) -> DataFrame:
    """z-scores with train means and population deviations (z = 0 for a constant column)."""
    stats = rows.filter(F.col("part") == "train").agg(
        *[F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)],
        *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(cols)],
    )
    j = rows.crossJoin(F.broadcast(stats))
    zs = [F.when(F.col(f"s_{i}") == 0, F.lit(0.0)).otherwise((F.col(c) - F.col(f"m_{i}")) / F.col(f"s_{i}")).alias(c)
          for i, c in enumerate(cols)]
    others = [c for c in rows.columns if c not in cols]
    return j.select(*others, *zs)


def linear_regression(onehot: DataFrame) -> tuple[DataFrame, object]:
    cols = onehot_feature_names()
    rows = standardize_on_train(onehot_rows(onehot), cols)
    est = LinearRegression(regParam=0.0, elasticNetParam=0.0, fitIntercept=True, standardization=False,
                           solver="normal", maxIter=1000, tol=1e-10)
    model, scored = fit_and_score(rows, est, cols)
    return scored.filter(F.col("part") == "test").select("business_id", "y", "prediction"), model


def logistic_regression(onehot: DataFrame) -> DataFrame:
    cols = onehot_feature_names()
    rows = standardize_on_train(onehot_rows(onehot), cols).withColumn("y_class", F.bround("y", 0).cast("int"))
    n = rows.filter(F.col("part") == "train").count()
    # Spark minimises mean loss + regParam/2 |w|^2: the summed loss + 0.5 |w|^2 is regParam = 1 / n.
    est = LogisticRegression(family="multinomial", regParam=1.0 / max(n, 1), elasticNetParam=0.0,
                             standardization=False, maxIter=200, tol=1e-7)
    _, scored = fit_and_score(rows.withColumn("label", F.col("y_class").cast("double")), est, cols, "label")
    return scored.filter(F.col("part") == "test").select("business_id", "y_class",
                                                        F.col("prediction").cast("int").alias("predicted"))


def naive_bayes(onehot: DataFrame) -> DataFrame:
    cols = onehot_feature_names()
    rows = onehot_rows(onehot)
    rows = with_scaled(rows, "rating", "s", 1.0, 10.0, train_bounds(rows, "rating", F.col("part") == "train"))
    rows = rows.withColumn("y_class", class_of_scaled(F.col("s")))
    # MLlib predicts the position of a class among 0..k-1: index the classes seen in training (at most 5).
    classes = sorted(r["y_class"] for r in rows.filter(F.col("part") == "train").select("y_class").distinct().collect())
    to_index = F.create_map(*[x for i, c in enumerate(classes) for x in (F.lit(c), F.lit(float(i)))])
    to_class = F.create_map(*[x for i, c in enumerate(classes) for x in (F.lit(float(i)), F.lit(c))])
    rows = rows.withColumn("label", F.coalesce(F.element_at(to_index, F.col("y_class")), F.lit(-1.0)))
    _, scored = fit_and_score(rows, NaiveBayes(modelType="gaussian"), cols, "label")
    return scored.filter(F.col("part") == "test").select("business_id", "y_class",
                                                        F.element_at(to_class, F.col("prediction")).alias("predicted"))


def standardized_coefficients(onehot: DataFrame) -> DataFrame:
    """Least-squares coefficients on raw features times each feature's train population deviation."""
    cols = onehot_feature_names()
    rows = onehot_rows(onehot)
    est = LinearRegression(regParam=0.0, fitIntercept=True, standardization=False, solver="l-bfgs", maxIter=1000,
                           tol=1e-10)
    model, _ = fit_and_score(rows, est, cols)
    sds = rows.filter(F.col("part") == "train").agg(*[F.stddev_pop(c).alias(c) for c in cols]).first()
    spark = onehot.sparkSession
    data = [(c, float(model.coefficients[i]), float(sds[c] or 0.0)) for i, c in enumerate(cols)]
    df = spark.createDataFrame(data, "feature string, coefficient double, sd double")
    df = df.withColumn("effect", F.when(F.col("sd") == 0, F.lit(0.0)).otherwise(F.col("coefficient") * F.col("sd")))
    w = Window.orderBy(F.abs(F.round("effect", 6)).desc(), F.col("feature"))
    return df.withColumn("rank", F.row_number().over(w))


def network_rows(features: DataFrame, label: Column) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Standardized rows with a class label: those to learn from, a tenth of the training rows to check on, and the test rows."""
    rows = standardize_on_train(tree_rows(features), TREE_FEATURES).withColumn("label", label)
    rows = cut_lineage(assemble(rows, TREE_FEATURES).select("business_id", "part", "y", "label", "features"))
    checked = C.uniform_draw("check", F.col("business_id")) < 0.1
    train = rows.filter(F.col("part") == "train")
    return train.filter(~checked), train.filter(checked), rows.filter(F.col("part") == "test")


def mlp_classifier(features: DataFrame, hidden: Sequence[int] = (128, 32, 10), seed: int = 0) -> DataFrame:
    """Predicted rating classes 1 to 5 of the test rows."""
    train, check, test = network_rows(features, (class_of_scaled(F.col("y")) - 1).cast("double"))
    surprise = -F.log(F.greatest(F.get(N.vector_to_array("probability"), F.col("label").cast("int")), F.lit(1e-12)))
    model = N.train_until_best(train, check, [len(TREE_FEATURES), *hidden, 5], surprise, seed=seed)
    return model.transform(test).select(
        "business_id", (F.col("label") + 1).cast("int").alias("y_class"), (F.col("prediction") + 1).cast("int").alias("predicted")
    )


def mlp_regressor(features: DataFrame, hidden: Sequence[int] = (128, 32, 10), bins: int = 10, seed: int = 0) -> DataFrame:
    """Predicted ratings of the test rows, as expected values over equal bins of the rating."""
    train, check, test = network_rows(features, N.rating_bin(F.col("y"), 1.0, 10.0, bins))
    expected = N.expected_rating(F.col("probability"), N.class_means(train, bins))
    model = N.train_until_best(train, check, [len(TREE_FEATURES), *hidden, bins], (expected - F.col("y")) ** 2, seed=seed)
    return model.transform(test).select("business_id", "y", expected.alias("prediction"))


def neural_training_history(onehot: DataFrame, hidden: Sequence[int] = (500, 200, 100, 50, 10), epochs: int = 20, bins: int = 10,
                            seed: int = 0) -> DataFrame:
    """epoch, train_mse, holdout_mse and baseline_mse: how the errors of a deep rating network develop."""
    cols = onehot_feature_names()
    rows = standardize_on_train(onehot_rows(onehot), cols).withColumn("label", N.rating_bin(F.col("y"), 0.0, 10.0, bins))
    rows = cut_lineage(assemble(rows, cols).select("part", "y", "label", "features"))
    history = N.training_history(rows, [len(cols), *hidden, bins], epochs, seed=seed)
    return onehot.sparkSession.createDataFrame(history, "epoch int, train_mse double, holdout_mse double, baseline_mse double")


# ---------------------------------------------------------------- metrics


def regression_metrics(scored: DataFrame, group: str | None = "split", y: str = "y", p: str = "prediction") -> DataFrame:
    """rows, mse, rmse, mae, r2 per group value and for 'all'."""
    def agg(df):
        # One row per split, so the means can go to every task.
        d = df.join(F.broadcast(df.groupBy("_g").agg(F.avg(y).alias("_my"))), "_g")
        return d.groupBy("_g").agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg((F.col(p) - F.col(y)) ** 2).alias("mse"),
            F.avg(F.abs(F.col(p) - F.col(y))).alias("mae"),
            F.sum((F.col(p) - F.col(y)) ** 2).alias("_sse"),
            F.sum((F.col(y) - F.col("_my")) ** 2).alias("_sst"),
        )
    parts = scored.select(F.lit("all").alias("_g"), y, p)
    if group:
        parts = parts.unionByName(scored.select(F.col(group).alias("_g"), y, p))
    a = agg(parts)
    return a.select(F.col("_g").alias("split"), "rows", "mse", F.sqrt("mse").alias("rmse"), "mae",
                    F.when(F.col("_sst") > 0, F.lit(1.0) - F.col("_sse") / F.col("_sst")).alias("r2"))


def tolerance_accuracy(scored: DataFrame, tol: float = 0.75, group: str | None = "split", y: str = "y",
                       p: str = "prediction") -> DataFrame:
    parts = scored.select(F.lit("all").alias("split"), y, p)
    if group:
        parts = parts.unionByName(scored.select(F.col(group).alias("split"), y, p))
    within = F.abs(F.col(p) - F.col(y)) <= F.lit(tol)
    return parts.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.count_if(within).alias("within")).withColumn(
        "share", F.col("within") / F.col("rows")
    )


def classification_metrics(scored: DataFrame, true_class: Column, predicted_class: Column) -> DataFrame:
    c = scored.select(true_class.alias("true_class"), predicted_class.alias("predicted_class"))
    totals = c.agg(F.avg((F.col("true_class") == F.col("predicted_class")).cast("double")).alias("accuracy"),
                   F.avg(((F.col("true_class") - F.col("predicted_class")) ** 2).cast("double")).alias("class_mse"))
    pairs = c.groupBy("true_class", "predicted_class").agg(F.count(F.lit(1)).alias("rows"))
    return pairs.crossJoin(F.broadcast(totals))


# ---------------------------------------------------------------- main rating model


MODEL_FEATURES = FLAGS + ["elevation", "cluster_label"] + CATEGORICALS


def encode_for_model(rows: DataFrame, shares: DataFrame) -> DataFrame:
    """Replace categoricals by their stored shares; missing values get a sentinel plus an indicator.

    The shares table has one row per attribute level, so it is collected and
    applied as literal maps.
    """
    table: dict[str, dict[str, float]] = {}
    for r in shares.collect():
        table.setdefault(r["attribute"], {})[r["level"]] = float(r["share"])
    cols = []
    for c in MODEL_FEATURES:
        if c in CATEGORICALS:
            m = table.get(c, {})
            v = F.element_at(F.create_map(*[x for k, s in m.items() for x in (F.lit(k), F.lit(s))]),
                             F.col(c).cast("string")) if m else F.lit(None).cast("double")
        else:
            v = F.col(c).cast("double")
        cols.append(F.coalesce(v, F.lit(MISSING)).alias(c))
        cols.append(v.isNull().cast("double").alias(f"{c}_missing"))
    keep = [x for x in rows.columns if x not in MODEL_FEATURES]
    return rows.select(*keep, *cols)


def model_input_columns() -> list[str]:
    return [x for c in MODEL_FEATURES for x in (c, f"{c}_missing")]


def star_model_rows(regional: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(train rows with y, test rows with y, fitted shares). y uses the training min and max."""
    lab = regional.filter(F.col("rating").isNotNull() & F.col("cluster_label").isNotNull())
    train = lab.filter(F.col("split") == "train")
    bounds = train_bounds(train)
    shares = FE.frequency_shares(train, CATEGORICALS)
    tr = with_scaled(train, "rating", "y", 1.0, 10.0, bounds)
    te = with_scaled(lab.filter(F.col("split") == "test"), "rating", "y", 1.0, 10.0, bounds)
    return tr, te, shares


def learning_rows(rows: DataFrame, shares: DataFrame, folds: int = 5, seed: int = 1337) -> DataFrame:
    """business_id, label, features and fold of rows with y. The fold follows from the id."""
    encoded = VectorAssembler(inputCols=model_input_columns(), outputCol="features").transform(encode_for_model(rows, shares))
    fold = F.pmod(C.seeded_hash(seed, F.col("business_id")), F.lit(folds)).cast("int")
    return encoded.select("business_id", F.col("y").alias("label"), "features", fold.alias("fold"))


#: Shares of the features that the splits of boosted trees choose among.
COLUMN_SHARES = (0.3, 0.7)


def fit_rating_model(regional: DataFrame, path: str, folds: int = 5, max_iter: int = 500, seed: int = 1337) -> list[tuple[float, B.Tried]]:
    """Compares the column shares by cross-validation and stores the better model, fitted to all training rows, in the new folder `path`.

    Returns each share with its scores. The number of rounds, `max_iter` at most, is the
    one that was best on average over the folds.
    """
    train, _, shares = star_model_rows(regional)
    shares = cut_lineage(shares)
    rows = cut_lineage(learning_rows(train, shares, folds, seed))
    settings = [B.Boosting(column_share=s, seed=seed) for s in COLUMN_SHARES]
    tried = B.cross_validate(rows, settings, max_iter)
    best = max(range(len(settings)), key=lambda i: tried[i].mean_r2)
    save_star_model(tried[best].model(), shares, path)
    return list(zip(COLUMN_SHARES, tried))


def train_star_model(regional: DataFrame, path: str, folds: int = 5, max_iter: int = 500, seed: int = 1337) -> DataFrame:
    """Fits and stores the rating model; returns business_id, y and prediction of the held-out rows."""
    fit_rating_model(regional, path, folds, max_iter, seed)
    return score_with(*load_star_model(regional.sparkSession, path), star_model_rows(regional)[1]).select("business_id", "y", "prediction")


def search_rating_models(regional: DataFrame, path: str, folds: int = 5, max_iter: int = 500, seed: int = 1337) -> DataFrame:
    """Scores boosted trees and forests on the same folds and stores the best one's model in the new folder `path`."""
    train, _, shares = star_model_rows(regional)
    shares = cut_lineage(shares)
    rows = cut_lineage(learning_rows(train, shares, folds, seed))
    scores, model = search(rows, [B.Boosting(column_share=s, seed=seed) for s in COLUMN_SHARES], FORESTS, max_iter)
    save_star_model(model, shares, path)
    return scores


def search_boosted_settings(regional: DataFrame, path: str, folds: int = 5, max_iter: int = 500, seed: int = 1337) -> DataFrame:
    """column_share, mean_r2, rounds and chosen: one row per setting. The chosen one's model is stored in `path`."""
    tried = fit_rating_model(regional, path, folds, max_iter, seed)
    best = max(tried, key=lambda x: x[1].mean_r2)
    rows = [(share, t.mean_r2, t.rounds, share == best[0]) for share, t in tried]
    return regional.sparkSession.createDataFrame(rows, "column_share double, mean_r2 double, rounds int, chosen boolean")


def holdout_error(scored: DataFrame, train: DataFrame) -> DataFrame:
    """One row: rows, rmse, r2 and the error of predicting the training mean of y; null without rows or, for r2, with a constant y."""
    off = F.col("prediction") - F.col("y")
    means = train.agg(F.avg("y").alias("guess"))
    found = scored.select("y", "prediction").crossJoin(F.broadcast(means)).agg(
        F.count("*").alias("rows"), F.sqrt(F.avg(off * off)).alias("rmse"), F.var_pop("y").alias("spread"),
        F.sqrt(F.avg((F.col("guess") - F.col("y")) ** 2)).alias("baseline_rmse"),
    )
    return found.select("rows", "rmse", F.when(F.col("spread") > 0, 1 - F.col("rmse") ** 2 / F.col("spread")).alias("r2"), "baseline_rmse")


def save_star_model(model: GBTRegressionModel, shares: DataFrame, path: str) -> None:
    """Model, fitted shares and feature order together under one folder."""
    spark = shares.sparkSession
    model.save(os.path.join(path, "model"))
    shares.write.parquet(os.path.join(path, "encoders"))
    spark.createDataFrame([(json.dumps(model_input_columns()),)], "features string").write.json(os.path.join(path, "feature_order"))


def load_star_model(spark, path: str) -> tuple[GBTRegressionModel, DataFrame, list[str]]:
    model = GBTRegressionModel.load(os.path.join(path, "model"))
    shares = spark.read.parquet(os.path.join(path, "encoders"))
    order = json.loads(spark.read.json(os.path.join(path, "feature_order")).first()["features"])
    return model, shares, order


def score_with(model: GBTRegressionModel, shares: DataFrame, order: list[str], rows: DataFrame,
               out: str = "prediction") -> DataFrame:
    """Add the prediction to `rows` and leave their own columns as they are.

    Features are encoded and put into the stored order beside them; absent ones count as null.
    """
    own = rows.select(F.struct(*[F.col(c) for c in rows.columns]).alias("_own"))
    aligned = own.select(
        "_own", *[(F.col(f"_own.{c}") if c in rows.columns else F.lit(None).cast("double")).alias(c) for c in MODEL_FEATURES]
    )
    vec = VectorAssembler(inputCols=order, outputCol="_features").transform(encode_for_model(aligned, shares))
    scored = model.setFeaturesCol("_features").setPredictionCol(out).transform(vec)
    return scored.select(*[F.col(f"_own.{c}").alias(c) for c in rows.columns if c != out], out)


# ---------------------------------------------------------------- second moments


def gram_matrix(df: DataFrame, cols: Sequence[str]) -> tuple[np.ndarray, int]:
    """X^T X over rows (executors aggregate; the d x d result returns) and the row count."""
    from pyspark.mllib.linalg.distributed import RowMatrix
    from pyspark.mllib.linalg import Vectors as OldVectors

    rdd = df.select(*cols).rdd.map(lambda r: OldVectors.dense([float(x) for x in r]))
    n = df.count()
    if n == 0:
        return np.zeros((len(cols), len(cols))), 0
    g = RowMatrix(rdd, numCols=len(cols)).computeGramianMatrix().toArray()
    return g, n


def centered(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> tuple[DataFrame, list[float]]:
    means = df.agg(*[F.avg(c).alias(c) for c in cols]).first()
    mu = [float(means[c] or 0.0) for c in cols]
    return df.select(*keep, *[(F.col(c) - F.lit(m)).alias(c) for c, m in zip(cols, mu)]), mu


def pca_projection(onehot: DataFrame, k: int = 2, standardize: bool = True) -> DataFrame:
    cols = onehot_feature_names()
    rows = onehot.withColumn("elevation", F.coalesce("elevation", F.lit(0.0))).select(
        "business_id", *[F.col(c).cast("double").alias(c) for c in cols]
    )
    if standardize:
        stats = rows.agg(*[F.stddev_pop(c).alias(c) for c in cols]).first()
        rows = rows.select("business_id", *[
            (F.col(c) / F.lit(float(stats[c]))).alias(c) if stats[c] else (F.col(c) * 0.0).alias(c) for c in cols
        ])
    cen, _ = centered(rows, cols, ["business_id"])
    g, n = gram_matrix(cen, cols)
    cov = g / max(n, 1)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(-vals)[:k]
    comps = [(j + 1, float(vals[i]), [float(x) for x in vecs[:, i]]) for j, i in enumerate(order)]
    scores = F.array(*[F.struct(F.lit(j).alias("component"), F.lit(v).alias("variance"),
                                sum(F.col(c) * F.lit(w[t]) for t, c in enumerate(cols)).alias("score"))
                       for j, v, w in comps])
    return cen.select("business_id", F.explode(scores).alias("x")).select(
        "business_id", F.col("x.component").cast("int").alias("component"), "x.score", "x.variance"
    )


def covariance_spectrum(features: DataFrame) -> DataFrame:
    cols = ["elevation"] + FLAGS
    filled = FE.impute_wide(features.select(*cols), cols, "mode")
    cen, _ = centered(filled, cols)
    g, n = gram_matrix(cen, cols)
    vals, vecs = np.linalg.eigh(g / max(n, 1))
    order = np.argsort(-vals)
    total = float(vals.sum()) or 1.0
    rows = []
    for j, i in enumerate(order):
        loads = np.abs(vecs[:, i])
        top = sorted(range(len(cols)), key=lambda t: (-round(float(loads[t]), 12), cols[t]))[0]
        rows.append((j + 1, float(vals[i]), float(vals[i]) / total, cols[top]))
    return features.sparkSession.createDataFrame(rows, "component int, eigenvalue double, share double, top_feature string")


def discriminant_projection(onehot: DataFrame, k: int = 2) -> DataFrame:
    cols = onehot_feature_names()
    rows = onehot.filter(F.col("rating").isNotNull()).withColumn("elevation", F.coalesce("elevation", F.lit(0.0)))
    bounds = train_bounds(rows)
    rows = with_scaled(rows, "rating", "s", 0.0, 2.0, bounds).withColumn("cls", F.bround("s", 0).cast("int"))
    rows = rows.select("business_id", "cls", *[F.col(c).cast("double").alias(c) for c in cols]).cache()
    stats = rows.groupBy("cls").agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in cols]).collect()
    n_total = sum(r["n"] for r in stats)
    mu = np.array([sum(r["n"] * r[c] for r in stats) / n_total for c in cols])
    mus = {r["cls"]: np.array([r[c] for c in cols]) for r in stats}
    b = sum(r["n"] * np.outer(mus[r["cls"]] - mu, mus[r["cls"]] - mu) for r in stats)
    means_df = rows.sparkSession.createDataFrame([(c_, *[float(x) for x in m]) for c_, m in mus.items()],
                                                 ["cls"] + [f"m_{i}" for i in range(len(cols))])
    within = rows.join(F.broadcast(means_df), "cls").select(*[(F.col(c) - F.col(f"m_{i}")).alias(c)
                                                             for i, c in enumerate(cols)])
    w, _ = gram_matrix(within, cols)
    dof = max(n_total - len(stats), 1)
    # Features get equal within-class spread, so that elevation in metres doesn't hide the flags; directions
    # in which the classes have no spread are left out.
    spread = np.sqrt(np.diag(w))
    scale_back = np.divide(1.0, spread, out=np.zeros_like(spread), where=spread > 0)
    sizes, axes = np.linalg.eigh(w * np.outer(scale_back, scale_back))
    used = sizes > 1e-10 * sizes.max()
    whiten = scale_back[:, None] * axes[:, used] / np.sqrt(sizes[used])
    vals, u = np.linalg.eigh(whiten.T @ b @ whiten)
    order = np.argsort(-vals)[:k]
    comps = []
    for j, i in enumerate(order):
        v = whiten @ u[:, i]
        scale = np.sqrt(float(v @ w @ v) / dof) or 1.0
        comps.append((j + 1, float(vals[i]), v / scale))
    scores = F.array(*[F.struct(F.lit(j).alias("component"), F.lit(r).alias("ratio"),
                                sum((F.col(c) - F.lit(float(mu[t]))) * F.lit(float(v[t])) for t, c in enumerate(cols))
                                .alias("score")) for j, r, v in comps])
    return rows.select("business_id", F.explode(scores).alias("x")).select(
        "business_id", F.col("x.component").cast("int").alias("component"), "x.score", "x.ratio"
    )


# ---------------------------------------------------------------- segments


def kmeans_segments(onehot: DataFrame, seed: int = 0) -> DataFrame:
    """k = 7 on two principal-component scores and k = 5 on three."""
    out = []
    for comps, k in [(2, 7), (3, 5)]:
        pcs = pca_projection(onehot, comps).groupBy("business_id").pivot("component", list(range(1, comps + 1))).agg(
            F.first("score")
        )
        cols = [str(i) for i in range(1, comps + 1)]
        data = assemble(pcs, cols)
        model = KMeans(k=k, seed=seed, featuresCol="features").fit(data)
        out.append(model.transform(data).select("business_id", F.lit(comps).alias("components"), F.lit(k).alias("k"),
                                                F.col("prediction").alias("segment")))
    return out[0].unionByName(out[1])


def kmodes_segments(packed: DataFrame, k: int = 7, max_rounds: int = 20) -> DataFrame:
    """k-modes with mismatch-count distance; initial modes from value frequencies (Huang).

    Each round assigns rows to the nearest of k literal modes and recomputes
    every mode as the per-column most frequent value (ties to the smallest)
    with one grouped aggregation.
    """
    cols = [c for c in packed.columns if c != "business_id"]
    data = packed.select("business_id", *[F.coalesce(F.col(c), F.lit(-1)).alias(c) for c in cols])
    data = cut_lineage(data)
    freq = []
    for c in cols:
        counts = data.groupBy(c).count().orderBy(F.col("count").desc(), F.col(c)).collect()
        freq.append([r[c] for r in counts] or [0])
    modes = [[freq[t][j % len(freq[t])] for t in range(len(cols))] for j in range(k)]
    assign = None
    for _ in range(max_rounds):
        dists = F.array(*[
            F.struct(sum((F.col(c) != F.lit(m[t])).cast("int") for t, c in enumerate(cols)).alias("d"), F.lit(j).alias("j"))
            for j, m in enumerate(modes)
        ])
        new_assign = cut_lineage(data.select("business_id", *cols, F.array_min(dists)["j"].alias("segment")))
        if assign is not None:
            moved = new_assign.join(assign.select("business_id", F.col("segment").alias("old")), "business_id").filter(
                F.col("segment") != F.col("old")).limit(1).count()
            if moved == 0:
                assign = new_assign
                break
        assign = new_assign
        rows = assign.groupBy("segment").agg(*[F.mode(c, deterministic=True).alias(c) for c in cols]).collect()
        by = {r["segment"]: [r[c] for c in cols] for r in rows}
        modes = [by.get(j, modes[j]) for j in range(k)]
    return assign.select("business_id", "segment", *cols)


# ---------------------------------------------------------------- importance and tuning


def feature_importance(spark, model, names: Sequence[str]) -> DataFrame:
    """Gain share relative to the largest (percent) and split counts per feature."""
    import re

    imp = model.featureImportances.toArray()
    top = float(imp.max()) if len(imp) and imp.max() > 0 else 1.0
    counts = [0] * len(names)
    for m in re.finditer(r"If \(feature (\d+) ", model.toDebugString):
        counts[int(m.group(1))] += 1
    rows = [(n, float(imp[i]) / top * 100.0, counts[i]) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, "feature string, gain_pct double, splits int")
    return df.withColumn("rank", F.row_number().over(Window.orderBy(F.col("gain_pct").desc(), F.col("feature"))))


def boosting_cv_curve(features: DataFrame, rounds: int = 50, folds: int = 5, patience: int = 10, seed: int = 0) -> DataFrame:
    """Train and test RMSE per round, mean and deviation over folds, cut at the best round."""
    rows = tree_rows(features).filter(F.col("part") == "train")
    data = assemble(rows, TREE_FEATURES).withColumn("fold", F.pmod(C.seeded_hash(seed, F.col("business_id")), F.lit(folds)))
    data = data.cache()
    spark = features.sparkSession
    out = []
    for f in range(folds):
        tr = data.filter(F.col("fold") != f)
        te = data.filter(F.col("fold") == f)
        model = GBTRegressor(maxIter=rounds, maxDepth=4, stepSize=0.1, seed=seed, labelCol="y").fit(tr)
        a = model.evaluateEachIteration(tr, "squared")
        b = model.evaluateEachIteration(te, "squared")
        out += [(f, i + 1, float(np.sqrt(x)), float(np.sqrt(y))) for i, (x, y) in enumerate(zip(a, b))]
    per = spark.createDataFrame(out, "fold int, round int, train_rmse double, test_rmse double")
    curve = per.groupBy("round").agg(F.avg("train_rmse").alias("train_rmse_mean"), F.stddev_pop("train_rmse").alias("train_rmse_std"),
                                     F.avg("test_rmse").alias("test_rmse_mean"), F.stddev_pop("test_rmse").alias("test_rmse_std"))
    pts = sorted(curve.collect(), key=lambda r: r["round"])
    best, best_round, since = float("inf"), 0, 0
    for r in pts:
        if r["test_rmse_mean"] < best - 1e-12:
            best, best_round, since = r["test_rmse_mean"], r["round"], 0
        else:
            since += 1
            if since >= patience:
                break
    return curve.filter(F.col("round") <= best_round).withColumn("best_round", F.lit(best_round))


def recursive_feature_elimination(features: DataFrame, keep: int = 10, rounds: int = 20, seed: int = 0) -> DataFrame:
    """Refit and drop the weakest feature until `keep` remain; ranks 1 = kept, higher = dropped earlier."""
    rows = tree_rows(features).filter(F.col("part") == "train").cache()
    active = list(TREE_FEATURES)
    dropped: list[str] = []
    while len(active) > keep:
        data = assemble(rows, active)
        model = GBTRegressor(maxIter=rounds, maxDepth=4, stepSize=0.1, seed=seed, labelCol="y").fit(data)
        imp = model.featureImportances.toArray()
        weakest = sorted(range(len(active)), key=lambda i: (imp[i], active[i]))[0]
        dropped.append(active.pop(weakest))
    spark = features.sparkSession
    data = [(f, True, 1) for f in sorted(active)] + [(f, False, len(dropped) - i + 1) for i, f in enumerate(dropped)]
    return spark.createDataFrame(data, "feature string, support boolean, rank int")
