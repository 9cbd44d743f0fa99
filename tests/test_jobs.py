"""Jobs checked against brute-force versions, exact recomputes or NumPy."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise.functions.columns import distinct_categories
from ratewise.operators import profile as P
from ratewise.operators import ratings as R
from ratewise.plans import business_jobs as B
from ratewise.plans import model_jobs as MJ
from ratewise.plans import profile_jobs as PJ
from ratewise.plans import ratings_jobs as RJ
from ratewise.plans import streaming_jobs as S
from ratewise.plans import taxonomy_jobs as TJ
from ratewise.sources.tables import read_reviews


def as_map(df, key, val):
    return {r[key]: r[val] for r in df.collect()}


# ---------------------------------------------------------------- requests


# ---------------------------------------------------------------- streams and merges


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_ratings_equal_batch_and_survive_restart(spark, request, which):
    d = request.getfixturevalue(which)
    out = tempfile.mkdtemp(prefix="live-")
    live = as_map(S.stream_normalized_ratings(spark, d, out), "business_id", "rating")
    again = as_map(S.stream_normalized_ratings(spark, d, out), "business_id", "rating")
    batch = as_map(RJ.normalized_ratings_frame(spark, d), "business_id", "rating")
    assert live.keys() == batch.keys() == again.keys()
    for k in batch:
        assert live[k] == pytest.approx(batch[k], abs=1e-9)
        assert again[k] == live[k]


def test_daily_counts_stream(spark, odd):
    got = {(r["business_id"], r["review_date"]): (r["reviews"], r["stars_sum"])
           for r in S.stream_daily_review_counts(spark, odd).collect()}
    valid = R.valid_reviews(read_reviews(spark, odd), ["review_id", "business_id", "stars", "review_date"])
    exp = {(r["business_id"], r["review_date"]): (r["n"], r["s"]) for r in
           valid.groupBy("business_id", "review_date").agg(F.count("*").alias("n"), F.sum("stars").alias("s")).collect()}
    assert got == exp


def test_batch_merge_matches_full_recompute_and_is_idempotent(spark, odd):
    from ratewise.functions.columns import uniform_draw

    raw = read_reviews(spark, odd, ["review_id", "user_id", "business_id", "stars", "date"])
    draw = uniform_draw(0, F.col("review_id"))
    store = tempfile.mkdtemp(prefix="store-")
    S.initialize_review_store(spark, raw.filter(draw < 0.9), store)
    once = as_map(S.merge_review_batch(spark, raw.filter(draw >= 0.9), store), "business_id", "rating")
    twice = as_map(S.merge_review_batch(spark, raw.filter(draw >= 0.9), store), "business_id", "rating")
    full = as_map(R.normalized_ratings(raw), "business_id", "rating")
    assert once.keys() == full.keys() == twice.keys()
    for k in full:
        assert once[k] == pytest.approx(full[k], abs=1e-9)
        assert twice[k] == once[k]


def test_request_intake_delivers_ok_rows_once(spark, odd):
    out = tempfile.mkdtemp(prefix="intake-")
    first = {r["request_id"] for r in S.stream_request_advice_intake(spark, odd, out).collect()}
    second = S.stream_request_advice_intake(spark, odd, out)
    ok = {r["request_id"] for r in TJ.parse_profile_requests(spark, odd).filter("status = 'ok'").collect()}
    assert first == ok
    assert second.count() == len(ok)
    bad = spark.read.parquet(os.path.join(out, "quarantine")).count() if os.path.exists(os.path.join(out, "quarantine")) else 0
    assert bad == TJ.parse_profile_requests(spark, odd).filter("status = 'bad_body'").count()


# ---------------------------------------------------------------- approximate profiles


def test_approx_distinct_within_error(spark, odd):
    got = as_map(PJ.approx_distinct_reviewers(spark, odd), "business_id", "reviewers")
    valid = RJ.valid_review_frame(spark, odd, ["review_id", "business_id", "user_id"])
    exact = as_map(valid.groupBy("business_id").agg(F.countDistinct("user_id").alias("n")), "business_id", "n")
    exact["*"] = valid.select("user_id").distinct().count()
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= (2 if n < 40 else 0.05 * n), (k, got[k], n)


def test_approx_quantiles_rank_bounds(spark, odd):
    rows = PJ.approx_rating_quantiles(spark, odd).collect()
    ratings = RJ.normalized_ratings_frame(spark, odd).join(
        spark.read.parquet(os.path.join(odd, "businesses.parquet")).select("business_id", "city"), "business_id", "left")
    groups = {}
    for r in ratings.collect():
        groups.setdefault(r["city"], []).append(r["rating"])
    for r in rows:
        vals = sorted(groups[r["city"]])
        n = len(vals)
        assert r["n"] == n
        target = math.ceil(r["q"] * n)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r["value"]]
        assert ranks and min(abs(x - target) for x in ranks) <= max(1, 0.01 * n)


def test_approx_frequent_categories_guarantee(spark, sf001):
    share, err = 0.02, 0.01
    got = as_map(PJ.approx_frequent_categories(spark, sf001, share, err), "category", "count_estimate")
    b = spark.read.parquet(os.path.join(sf001, "businesses.parquet"))
    pairs = b.select(F.explode(distinct_categories(F.col("categories"))).alias("category"))
    exact = as_map(pairs.groupBy("category").count(), "category", "count")
    n = sum(exact.values())
    for c, v in exact.items():
        if v > share * n:
            assert c in got
        if v <= (share - err) * n:
            assert c not in got
    for c, est in got.items():
        assert exact[c] - err * n <= est <= exact[c]


def test_misra_gries_summary_bounds():
    import pandas as pd

    items = ["a"] * 50 + ["b"] * 30 + [f"t{i}" for i in range(40)]
    run = P.misra_gries_partitions(4)
    out = next(run(iter([pd.DataFrame({"category": items[:60]}), pd.DataFrame({"category": items[60:]})])))
    est = dict(zip(out["category"], out["count"]))
    n = est.pop(None)
    assert n == len(items)
    assert est["a"] <= 50 and est["a"] >= 50 - n / 5
    assert est["b"] <= 30 and est["b"] >= 30 - n / 5


# ---------------------------------------------------------------- taxonomy


def test_phrase_vectors_match_numpy(spark, sf001):
    tv = {r["token"]: np.array(r["vector"], dtype=np.float64)
          for r in spark.read.parquet(os.path.join(sf001, "token_vectors.parquet")).collect()}
    got = {r["phrase"]: (np.array(r["vector"]), r["known_tokens"]) for r in TJ.phrase_vectors_frame(spark, sf001).collect()}
    import regex

    for phrase, (vec, known) in list(got.items())[:40]:
        toks = [t.lower() for t in regex.findall(r"[\p{L}\p{N}]+", phrase)]
        mats = [tv.get(t, np.zeros(64)) for t in toks]
        exp = np.mean(mats, axis=0) if mats else np.zeros(64)
        assert np.allclose(vec, exp, atol=1e-5)
        assert known == sum(t in tv for t in toks)


def test_nearest_neighbors_brute_force(spark, sf001):
    vecs = {r["phrase"]: np.array(r["vector"], dtype=np.float64) for r in TJ.phrase_vectors_frame(spark, sf001).collect()}
    vecs = {p: v for p, v in vecs.items() if np.any(v != 0)}
    got = {}
    for r in TJ.category_nearest_neighbors(spark, sf001, 3).collect():
        got.setdefault(r["phrase"], []).append((r["rank"], r["neighbor"]))
    for p in list(vecs)[:25]:
        sims = []
        for q, w in vecs.items():
            if q != p:
                sims.append((-round(float(vecs[p] @ w / np.linalg.norm(vecs[p]) / np.linalg.norm(w)), 6), q))
        exp = [q for _, q in sorted(sims)[:3]]
        assert [n for _, n in sorted(got[p])] == exp


def test_request_matching_brute_force(spark, sf001):
    got = {r["request_id"]: r for r in TJ.match_request_category(spark, sf001).collect()}
    parsed = TJ.parse_profile_requests(spark, sf001).filter("status = 'ok'").collect()
    tv = {r["token"]: np.array(r["vector"], dtype=np.float64)
          for r in spark.read.parquet(os.path.join(sf001, "token_vectors.parquet")).collect()}
    import regex
    from ratewise.functions.constants import REGIONS

    def vec(text):
        toks = [t.lower() for t in regex.findall(r"[\p{L}\p{N}]+", text)]
        return np.mean([tv.get(t, np.zeros(64)) for t in toks], axis=0) if toks else np.zeros(64)

    cands = {r: vec(r) for r in REGIONS}
    for req in parsed:
        pieces = [p.strip() for p in (req["category"] or "").split(",") if p.strip()]
        best = None
        for p in pieces:
            v = vec(p)
            if not np.any(v):
                continue
            for name, c in cands.items():
                if not np.any(c):
                    continue
                s = float(v @ c / np.linalg.norm(v) / np.linalg.norm(c))
                if best is None or round(s, 9) > round(best[0], 9) or (round(s, 9) == round(best[0], 9) and name < best[1]):
                    best = (s, name)
        g = got[req["request_id"]]
        if best is None:
            assert g["status"] == "unknown"
        else:
            assert g["matched"] == best[1] and g["similarity"] == pytest.approx(best[0], abs=1e-6)
            assert g["cluster_label"] == REGIONS.index(best[1])


# ---------------------------------------------------------------- projections and models


def test_pca_matches_numpy(spark, sf001):
    from ratewise.operators.features import onehot_int_columns

    oh = B.onehot_features_frame(spark, sf001).toPandas()
    cols = onehot_int_columns() + ["elevation"]
    x = oh[cols].astype(float).fillna(0.0).to_numpy()
    sd = x.std(axis=0)
    z = np.where(sd > 0, x / np.where(sd > 0, sd, 1), 0.0)
    z = z - z.mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(z, rowvar=False, bias=True))
    order = np.argsort(-vals)[:2]
    got = MJ.pca_projection(spark, sf001, 2).toPandas()
    ids = list(oh["business_id"])
    for j, i in enumerate(order, start=1):
        comp = got[got.component == j].set_index("business_id").loc[ids]
        exp = z @ vecs[:, i]
        sign = 1.0 if np.dot(comp["score"].to_numpy(), exp) >= 0 else -1.0
        assert np.allclose(sign * comp["score"].to_numpy(), exp, atol=1e-6)
        assert comp["variance"].iloc[0] == pytest.approx(vals[i])


def test_covariance_spectrum_matches_numpy(spark, sf001):
    from ratewise.functions.constants import FLAGS

    feats = B.business_features_frame(spark, sf001).toPandas()
    cols = ["elevation"] + FLAGS
    x = feats[cols].astype(float)
    for c in cols:
        if x[c].notna().any():
            counts = x[c].value_counts()
            top = counts[counts == counts.max()].index.min()
            x[c] = x[c].fillna(top)
        else:
            x[c] = x[c].fillna(0.0)
    vals = np.sort(np.linalg.eigvalsh(np.cov(x.to_numpy(), rowvar=False, bias=True)))[::-1]
    got = [r["eigenvalue"] for r in MJ.covariance_spectrum(spark, sf001).orderBy("component").collect()]
    assert np.allclose(got, vals, rtol=1e-6, atol=1e-8)


def test_tree_regressor_fits_train_rows(spark, sf001):
    rows = MJ.train_tree_regressor(spark, sf001).filter("part = 'train'").toPandas()
    assert np.allclose(rows["prediction"], rows["y"], atol=1e-6)


def test_holdout_split_exact_size(spark, sf001):
    parts = MJ.holdout_split_exact(spark, sf001).toPandas()
    n = len(parts)
    assert (parts.part == "test").sum() == math.ceil(0.1 * n)


def test_star_model_beats_mean_on_planted_signal(spark):
    """Planted target 3 + 2*HasTV + 0.5*price with hash noise; model must beat the mean predictor."""
    from ratewise.functions.columns import uniform_draw
    from ratewise.operators import models as M

    rows = []
    for i in range(400):
        has_tv = float(i % 2)
        price = 1 + (i // 2) % 4
        rows.append((f"b{i:04d}", has_tv, price, "full_bar" if i % 3 else "none", i % 32))
    df = spark.createDataFrame(rows, "business_id string, HasTV double, RestaurantsPriceRange2 int, Alcohol string, "
                                     "cluster_label int")
    noise = uniform_draw(5, F.col("business_id"))
    df = df.withColumn("rating", F.lit(3.0) + 2 * F.col("HasTV") + 0.5 * F.col("RestaurantsPriceRange2") + noise)
    df = df.withColumn("split", F.when(uniform_draw(1, F.col("business_id")) <= 0.8, "train").otherwise("test"))
    from ratewise.functions.constants import CATEGORICALS, FLAGS
    for c in FLAGS + ["elevation"] + CATEGORICALS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string" if c in CATEGORICALS else "double"))
    path = tempfile.mkdtemp(prefix="model-")
    scored = M.train_star_model(df, path, folds=2, max_iter=30).toPandas()
    rmse = float(np.sqrt(np.mean((scored.prediction - scored.y) ** 2)))
    train_mean = M.star_model_rows(df)[0].agg(F.avg("y")).first()[0]
    base = float(np.sqrt(np.mean((train_mean - scored.y) ** 2)))
    assert rmse < base
    model, shares, order = M.load_star_model(spark, path)
    _, te, _ = M.star_model_rows(df)
    again = M.score_with(model, shares, order, te).select("business_id", "prediction").toPandas()
    merged = scored.merge(again, on="business_id", suffixes=("", "_loaded"))
    assert np.allclose(merged.prediction, merged.prediction_loaded)


def test_svd_factors_match_numpy(spark, sf001):
    matrix = TJ.category_rating_matrix(spark, sf001, 5).toPandas()
    cats = TJ.clusterable_categories(spark, sf001, 5).toPandas().sort_values("idx")
    assert len(matrix) > 0
    rows = {b: i for i, b in enumerate(sorted(matrix.business_id.unique()))}
    a = np.zeros((len(rows), len(cats)))
    for r in matrix.itertuples():
        a[rows[r.business_id], r.idx] = r.value
    _, s, vt = np.linalg.svd(a, full_matrices=False)
    got = TJ.category_svd_factors(spark, sf001, 32, 5).toPandas()
    k = got.component.max()
    assert np.allclose(sorted(got.groupby("component").singular_value.first(), reverse=True), s[:k], rtol=1e-6)
    name_to_idx = dict(zip(cats.category, cats.idx))
    for j in range(1, k + 1):
        gaps = [abs(s[j - 1] - s[t]) for t in range(len(s)) if t != j - 1]
        if min(gaps) < 1e-6 * s[0]:
            continue
        comp = got[got.component == j]
        v = np.zeros(len(cats))
        for r in comp.itertuples():
            v[name_to_idx[r.category]] = r.value
        ref = vt[j - 1]
        sign = 1.0 if v @ ref >= 0 else -1.0
        assert np.allclose(sign * v, ref, atol=1e-5)


def test_complete_linkage_on_phrase_vectors_brute_force(spark, sf001):
    k = 6
    dist = {(r["left"], r["right"]): r["distance"] for r in TJ.category_pairwise_distances(spark, sf001, 5).collect()}
    names = sorted({x for pair in dist for x in pair})
    assert len(names) > k
    clusters = [frozenset([n]) for n in names]
    while len(clusters) > k:
        best = None
        for i in range(len(clusters)):
            for j in range(i + 1, len(clusters)):
                h = max(dist[tuple(sorted((x, y)))] for x in clusters[i] for y in clusters[j])
                key = (round(h, 12), min(clusters[i] | clusters[j]), max(min(clusters[i]), min(clusters[j])))
                if best is None or key < best[0]:
                    best = (key, i, j)
        _, i, j = best
        clusters = [c for t, c in enumerate(clusters) if t not in (i, j)] + [clusters[i] | clusters[j]]
    got = {}
    for r in TJ.complete_linkage_category_clusters(spark, sf001, k, 5).collect():
        got.setdefault(r["cluster_label"], set()).add(r["category"])
    assert {frozenset(g) for g in got.values()} == set(clusters)


def test_naive_bayes_matches_numpy(spark, sf001):
    from ratewise.operators import models as M

    oh = B.onehot_features_frame(spark, sf001)
    rows = M.onehot_rows(oh)
    rows = M.with_scaled(rows, "rating", "s", 1.0, 10.0, M.train_bounds(rows, "rating", F.col("part") == "train"))
    rows = rows.withColumn("y_class", M.class_of_scaled(F.col("s"))).toPandas()
    cols = M.onehot_feature_names()
    tr, te = rows[rows.part == "train"], rows[rows.part == "test"]
    x = tr[cols].to_numpy(dtype=float)
    eps = 1e-9 * x.var(axis=0).max()
    classes = sorted(tr.y_class.unique())
    stats = {c: (len(tr[tr.y_class == c]) / len(tr), tr[tr.y_class == c][cols].to_numpy(float).mean(axis=0),
                 tr[tr.y_class == c][cols].to_numpy(float).var(axis=0) + eps) for c in classes}

    def predict(v):
        scores = []
        for c in classes:
            prior, mu, var = stats[c]
            scores.append(np.log(prior) - 0.5 * np.sum(np.log(2 * np.pi * var) + (v - mu) ** 2 / var))
        return classes[int(np.argmax(scores))]

    exp = {r.business_id: predict(np.array([getattr(r, c) for c in cols], dtype=float)) for r in te.itertuples()}
    got = {r["business_id"]: r["predicted"] for r in M.naive_bayes(oh).collect()}
    agree = sum(got[b] == exp[b] for b in exp) / max(len(exp), 1)
    assert agree >= 0.95


def test_factors_take_few_passes_over_the_matrix(spark):
    """Many categories don't make the solver read the rows again and again."""
    from ratewise.operators import taxonomy

    categories = spark.range(120).select(F.col("id").cast("int").alias("idx"), F.concat(F.lit("c"), F.col("id")).alias("category"))
    matrix = spark.range(400).select(F.col("id").alias("business_id"), F.explode(F.array(*[(F.col("id") * i % 120).cast("int") for i in (1, 7)])).alias("idx"))
    matrix = matrix.distinct().withColumn("value", 1.0 + F.col("idx") % 5 + F.col("business_id") % 3)
    spark.sparkContext.setJobGroup("factors", "factors")
    found = taxonomy.svd_factors(matrix, categories, 8)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("factors"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert found.count() == 8 * 120 and jobs <= 12
