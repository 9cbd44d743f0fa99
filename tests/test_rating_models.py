"""The stored rating model and what rests on it, on the given tables: better than guessing, and true to itself."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from ratewise.functions.constants import ADVICE_ATTRIBUTES
from ratewise.operators import model_search, networks
from ratewise.operators import models as M
from ratewise.plans import model_jobs as MJ
from ratewise.session import cut_lineage


@pytest.fixture(scope="module")
def sf01(sf0001) -> str:
    return sf0001.replace("sf0.001", "sf0.1")


@pytest.fixture(scope="module")
def held_out(spark, sf01):
    """The model's predictions, which also stores it for the other jobs."""
    return MJ.train_star_model(spark, sf01).toPandas()


def error(rows):
    return float(np.sqrt(((rows.prediction - rows.y) ** 2).mean()))


def test_rating_model_beats_the_mean(spark, sf01, held_out):
    found = MJ.train_star_model_metrics(spark, sf01).first()
    assert found["rows"] == len(held_out) and found["rmse"] == pytest.approx(error(held_out))
    assert found["rmse"] < 0.98 * found["baseline_rmse"] and found["r2"] > 0


def test_every_readable_request_is_rated_and_advised(spark, sf01, held_out):
    readable = MJ.profiles_to_advise(spark, sf01).count()
    rated = {r["request_id"]: r["prediction"] for r in MJ.predict_request_ratings(spark, sf01).collect()}
    advised = MJ.advise_requests(spark, sf01).collect()
    assert len(rated) == len(advised) == readable
    assert {r["status"] for r in advised} >= {"ok", "unknown"}
    assert all(r["predicted"] == pytest.approx(rated[r["request_id"]]) for r in advised)
    assert all(r["improved"] == r["predicted"] for r in advised if r["status"] != "ok")


def test_advice_is_evaluated_on_held_out_businesses(spark, sf01, held_out):
    suggested = MJ.evaluate_suggestions_offline(spark, sf01, n=100).first().asDict()
    assert 0 < suggested["requests"] <= 100 and 0.5 < suggested["improved_share"] <= 1, suggested
    dropped = MJ.evaluate_dropout_offline(spark, sf01, n=100).first().asDict()
    assert dropped["sampled"] == 100 and 0 < dropped["requests"] <= 100 - dropped["not_fallen"], dropped


def test_best_single_change_equals_trying_all(spark, sf01, held_out):
    rows = MJ.best_single_change(spark, sf01).toPandas().set_index("business_id")
    assert np.allclose(rows.predicted[held_out.business_id], held_out.prediction)
    regional = cut_lineage(MJ.regional_features_frame(spark, sf01))
    some = regional.filter(F.col("business_id").isin(*sorted(rows.index)[:4])).collect()
    train = M.star_model_rows(regional)[0].toPandas()
    levels = {a: sorted(train[a].dropna().unique()) for a in ADVICE_ATTRIBUTES}
    levels = {a: [int(v) if a == "RestaurantsPriceRange2" else v if isinstance(v, str) else float(v) for v in x] for a, x in levels.items()}
    tries = [r.asDict() | {a: v, "a": a, "v": str(v)} for r in some for a in sorted(levels) for v in levels[a] if r[a] != v]
    scored = MJ.stored_scorer(spark, sf01)(spark.createDataFrame(tries, regional.schema.add("a", "string").add("v", "string")), "now").toPandas()
    for r in some:
        own, found = scored[scored.business_id == r["business_id"]], rows.loc[r["business_id"]]
        best = max(own.now.max(), found.predicted)
        assert found.improved == pytest.approx(best, abs=2e-6)
        if found.attribute:
            first = own[own.now.round(6) == own.now.max().round(6)].sort_values(["a", "v"]).iloc[0]
            assert (found.attribute, found.proposed) == (first.a, first.v)
            assert found.current == (None if r[found.attribute] is None else str(r[found.attribute]))


def planted(spark, n=600):
    """Ratings that follow from two of three features, with noise, all made up."""
    draw = np.random.default_rng(3)
    x = draw.random((n, 3))
    y = 3 * (x[:, 0] > 0.5) + 2 * x[:, 1] + draw.normal(0, 0.3, n)
    rows = [(Vectors.dense(a), float(b), i % 3) for i, (a, b) in enumerate(zip(x, y))]
    return cut_lineage(spark.createDataFrame(rows, ["features", "label", "fold"]))


def test_small_nodes_are_not_split(spark):
    rows = planted(spark)
    whole = model_search.fit_forest(rows, model_search.Forest(5, 0.1, 0.05, 5))
    coarse = model_search.fit_forest(rows, model_search.Forest(5, 0.5, 0.05, 5))

    def splits(node):
        return [] if node.subtreeDepth() == 0 else [node.impurityStats().count(), *splits(node.leftChild()), *splits(node.rightChild())]

    sizes = lambda model: [n for tree in model.trees for n in splits(tree._java_obj.rootNode())]
    assert min(sizes(whole)) < 300 <= min(sizes(coarse))
    assert sorted(n for n in sizes(whole) if n >= 300) == sorted(sizes(coarse))


def test_training_history(spark, sf01):
    onehot = cut_lineage(MJ.onehot_features_frame(spark, sf01))
    found = M.neural_training_history(onehot, hidden=(30, 10), epochs=6).toPandas()
    spread = M.onehot_rows(onehot).filter("part = 'train'").agg(F.var_pop("y")).first()[0]
    assert found.epoch.tolist() == list(range(1, 7)) and found.baseline_mse.nunique() == 1
    assert found.train_mse.iloc[-1] < min(found.train_mse.iloc[0], spread)


def test_linear_models_equal_numpy(spark, sf01):
    onehot = cut_lineage(MJ.onehot_features_frame(spark, sf01))
    cols = M.onehot_feature_names()
    rows = M.standardize_on_train(M.onehot_rows(onehot), cols).toPandas()
    train, test = rows[rows.part == "train"], rows[rows.part == "test"]
    with_one = lambda r: np.c_[r[cols].to_numpy(float), np.ones(len(r))]
    weights = np.linalg.lstsq(with_one(train), train.y, rcond=1e-10)[0]
    found = M.linear_regression(onehot)[0].toPandas().set_index("business_id")
    assert np.allclose(found.prediction[test.business_id], with_one(test) @ weights, atol=1e-3)


def test_network_weights_have_the_right_size():
    assert len(networks.first_weights([4, 3, 2], 0)) == 4 * 3 + 3 + 3 * 2 + 2


def test_forests_that_differ_in_splits_share_trees(spark, monkeypatch):
    grown, grow = [], model_search.grow_trees
    monkeypatch.setattr(model_search, "grow_trees", lambda rows, how: grown.append(how) or grow(rows, how))
    tried = model_search.cross_validate_forests(planted(spark), [model_search.Forest(4, split, 0.05, 3) for split in (0.1, 0.6)])
    assert len(grown) == 3 and tried[0].mean_r2 > tried[1].mean_r2


def test_network_slopes_and_signals_are_those_of_mllib(spark):
    rows, layers = planted(spark, 60).withColumn("y", F.col("label")).withColumn("label", (F.col("fold") % 3).cast("double")), [3, 5, 4, 3]
    weights, blocks = networks.first_weights(layers, 1), networks.in_blocks(rows).collect()
    model = networks.as_model(weights, layers)
    expected = np.array([r["probability"].toArray() for r in model.transform(rows).collect()])
    found = np.concatenate([networks.signals(b.features, networks.by_layer(weights, layers))[-1] for b in blocks])
    assert np.allclose(np.sort(found, axis=0), np.sort(expected, axis=0), atol=1e-5)
    loss = lambda w: sum(networks.loss_and_slope(b, w, layers)[1] for b in blocks)
    slope = sum(networks.loss_and_slope(b, weights, layers)[2:] for b in blocks)
    for i in (0, 16, 30, len(weights) - 1):
        step = np.eye(len(weights))[i] * 0.01
        assert (loss(weights + step) - loss(weights - step)) / 0.02 == pytest.approx(slope[i], abs=0.02)
