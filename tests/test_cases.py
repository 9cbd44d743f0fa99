"""Hand-worked cases whose expected values follow from the formulas."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from ratewise.functions import columns as C
from ratewise.functions.constants import ADVICE_ATTRIBUTES, ELEVATION_EDGES, FLAGS
from ratewise.operators import features as FE
from ratewise.operators import profile as P
from ratewise.operators import ratings as R
from ratewise.operators import taxonomy as T
from ratewise.session import join_key_totals

REVIEW_SCHEMA = "review_id string, business_id string, user_id string, stars double, date string"


def reviews_frame(spark, rows):
    return spark.createDataFrame(rows, REVIEW_SCHEMA)


CASE_REVIEWS = [
    ("r1", "b1", "u1", 5.0, "2018-06-01"),
    ("r2", "b2", "u1", 3.0, "2016-06-02"),
    ("r3", "b3", "u1", 1.0, "2008-06-01"),
    ("r4", "b1", "u2", 2.0, "2016-02-29"),
    ("r5", "b2", "u2", 4.0, "2017-02-28 10:11:12"),
    ("r6", "b4", "u3", 4.0, "2015-01-01"),
]


def test_normalized_ratings_hand_case(spark):
    got = {r["business_id"]: r["rating"] for r in R.normalized_ratings(reviews_frame(spark, CASE_REVIEWS)).collect()}
    assert got["b1"] == pytest.approx(0.058480, abs=1e-6)
    assert got["b2"] == pytest.approx(-0.052632, abs=1e-6)
    assert got["b3"] == pytest.approx(-3.052632, abs=1e-6)
    assert got["b4"] == pytest.approx(0.0, abs=1e-12)


def test_user_means_and_weights(spark):
    df = reviews_frame(spark, CASE_REVIEWS)
    means = {r["user_id"]: r["mean_stars"] for r in R.user_recency_mean(df).collect()}
    assert means["u1"] == pytest.approx(77 / 19)
    assert means["u2"] == pytest.approx(58 / 19)
    w = {r["review_id"]: (r["user_weight"], r["business_weight"]) for r in R.recency_weights(df).collect()}
    assert w["r2"] == (0.9, 1.0)
    assert w["r3"] == (0.0, 1.0)
    assert w["r4"] == (0.9, 0.8)


def test_invalid_and_repeated_rows_are_skipped(spark):
    rows = CASE_REVIEWS + [
        ("r1", "b1", "u1", 5.0, "2018-06-01"),  # a repeat of r1
        ("r7", "b1", "u9", None, "2018-06-01"),
        ("r8", "b1", "u9", 6.0, "2018-06-01"),
        ("r9", "b1", "u9", 3.0, None),
    ]
    got = {r["business_id"]: r["rating"] for r in R.normalized_ratings(reviews_frame(spark, rows)).collect()}
    assert got["b1"] == pytest.approx(0.058480, abs=1e-6)
    bad = {r["review_id"]: r["reason"] for r in R.quarantined_reviews(reviews_frame(spark, rows)).collect()}
    assert bad == {"r7": "null_stars", "r8": "stars_out_of_range", "r9": "null_date"}


def test_constant_shift_of_one_user_keeps_ratings(spark):
    # u2's stars stay within 1..5 after the shift.
    shifted = [(a, b, u, (s + 1.0) if u == "u2" else s, d) for a, b, u, s, d in CASE_REVIEWS]
    base = {r["business_id"]: r["rating"] for r in R.normalized_ratings(reviews_frame(spark, CASE_REVIEWS)).collect()}
    moved = {r["business_id"]: r["rating"] for r in R.normalized_ratings(reviews_frame(spark, shifted)).collect()}
    assert base.keys() == moved.keys()
    for k in base:
        assert moved[k] == pytest.approx(base[k], abs=1e-9)


def test_ratings_plan_has_no_python_stage(spark):
    plan = R.normalized_ratings(reviews_frame(spark, CASE_REVIEWS))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


# ---------------------------------------------------------------- peer vote


PEERS = [
    ("p1", 0, 1, 9.0, "free", None, None),
    ("p2", 0, 2, 8.0, "no", 1.0, None),
    ("p3", 0, 2, 7.0, "no", 0.0, None),
    ("p4", 0, 1, 6.5, "no", 0.0, None),
    ("p5", 0, 1, 6.0, "no", 0.0, None),
    ("p6", 0, 3, 10.0, "paid", 0.0, 1.0),
    ("p7", 0, None, 10.0, "paid", 0.0, 1.0),
    ("p8", 1, 1, 10.0, "paid", 0.0, 1.0),
]


def peer_frame(spark):
    df = spark.createDataFrame(PEERS, "business_id string, cluster_label int, RestaurantsPriceRange2 int, "
                                      "peer_rating double, WiFi string, HasTV double, Caters double")
    for a in ADVICE_ATTRIBUTES:
        if a not in df.columns:
            df = df.withColumn(a, F.lit(None).cast("int" if a == "RestaurantsPriceRange2" else
                                                   ("double" if a in FLAGS else "string")))
    return df


def request_frame(spark, predictions):
    rows = [(f"q{i}", 0, 1, p) for i, p in enumerate(predictions)]
    df = spark.createDataFrame(rows, "request_id string, cluster_label int, price int, prediction double")
    for a in ADVICE_ATTRIBUTES:
        df = df.withColumn(a, F.lit(None).cast("int" if a == "RestaurantsPriceRange2" else
                                               ("double" if a in FLAGS else "string")))
    return df


# ---------------------------------------------------------------- small operator cases


def test_restaurant_rules(spark):
    b = spark.createDataFrame([
        ("a", "Shop", "Barbers", {"x": "1"}),
        ("b", "Thai cuisine", "Shopping", {"x": "1"}),
        ("c", "Shoes", "Shopping", {"x": "1"}),
        ("d", "Shoes", "Shopping", {"RestaurantsTakeOut": "True"}),
        ("e", "Shoes", "Shopping", {"NoAlcohol": "1", "alcohol": "1"}),
    ], "business_id string, name string, categories string, attributes map<string,string>")
    kept = {r["business_id"]: r["matched_by"] for r in FE.restaurant_businesses(b).collect()}
    assert kept == {"a": "keyword", "b": "keyword"}
    wide = {r["business_id"]: r["matched_by"] for r in FE.restaurant_businesses(b, with_other=True).collect()}
    assert wide == {"a": "keyword", "b": "keyword", "d": "attribute"}


def test_frequency_shares(spark):
    fit = spark.createDataFrame([("1", "free"), ("2", "free"), ("3", "no"), ("4", None)], "business_id string, WiFi string")
    shares = FE.frequency_shares(fit, ["WiFi"])
    apply = spark.createDataFrame([("5", "free"), ("6", "no"), ("7", "paid"), ("8", None)], "business_id string, WiFi string")
    got = {r["business_id"]: r["share"] for r in FE.frequency_encode_long(apply, shares, ["WiFi"]).collect()}
    assert got["5"] == pytest.approx(2 / 3) and got["6"] == pytest.approx(1 / 3)
    assert got["7"] is None and got["8"] is None


def test_scalar_transforms(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (3.0,)], "x double")
    got = [r["scaled"] for r in P.minmax_scale(df, "x", "scaled").orderBy("x").collect()]
    assert got == pytest.approx([1.0, 3.25, 10.0])
    e = spark.createDataFrame([(-50.0,), (250.0,), (250.1,), (3000.0,), (3001.0,), (None,)], "e double")
    bins = [r["b"] for r in e.select(C.bin_right_closed(F.col("e"), ELEVATION_EDGES).alias("b")).collect()]
    assert bins == [None, 1, 2, 6, None, None]
    s = spark.createDataFrame([(v,) for v in [1.0, 3.0, 5.0, 7.0, 9.0, 10.0]], "s double")
    cls = [r["c"] for r in s.select(C.rating_class_expr(F.col("s"), 2.0, 1).alias("c")).collect()]
    assert cls == [1, 2, 2, 4, 4, 5]


def test_pack_parking_flags(spark):
    b = spark.createDataFrame([("a", {"BusinessParking": "{'street': True, 'valet': True, 'garage': False}"})],
                              "business_id string, attributes map<string,string>")
    r = b.select(*FE.pack_codes(F.col("attributes"))).first()
    assert r["BusinessParking"] == 10


def test_mode_fill_ties_to_smallest(spark):
    df = spark.createDataFrame([(2.0,), (1.0,), (2.0,), (1.0,), (None,)], "x double")
    fills = {r["feature"]: r["fill"] for r in FE.fill_values(df, ["x"], "mode").collect()}
    assert fills["x"] == 1.0


def test_assign_cluster_prefers_most_listed(spark):
    feats = spark.createDataFrame([("b", "Pizza, Bars")], "business_id string, categories string")
    catmap = spark.createDataFrame([("Pizza", 0), ("Bars", 1)], "category string, cluster_label int")
    counts = spark.createDataFrame([("Pizza", 150), ("Bars", 300)], "category string, businesses bigint")
    assert T.assign_cluster(feats, catmap, counts).first()["cluster_label"] == 1


DIST = [("a", "b", 0.10), ("b", "c", 0.20), ("c", "d", 0.30), ("a", "c", 0.50), ("b", "d", 0.60), ("a", "d", 0.90)]


def test_linkage_cases(spark):
    d = spark.createDataFrame(DIST, "left string, right string, distance double")
    cats = spark.createDataFrame([(c,) for c in "abcd"], "category string")
    single = {r["category"]: r["group_id"] for r in T.single_linkage_groups(cats, d, 0.25).collect()}
    assert single == {"a": "a", "b": "a", "c": "a", "d": "d"}
    complete = {r["category"]: r["cluster_label"] for r in T.complete_linkage_clusters(cats, d, 2).collect()}
    assert complete == {"a": 0, "b": 0, "c": 1, "d": 1}


def test_complete_linkage_matches_sequential_procedure(spark):
    import random

    rng = random.Random(7)
    names = [f"c{i:02d}" for i in range(14)]
    pts = {n: (rng.random(), rng.random()) for n in names}
    dist = {}
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            dist[(a, b)] = ((pts[a][0] - pts[b][0]) ** 2 + (pts[a][1] - pts[b][1]) ** 2) ** 0.5
    d = spark.createDataFrame([(a, b, v) for (a, b), v in dist.items()], "left string, right string, distance double")
    cats = spark.createDataFrame([(n,) for n in names], "category string")
    for k in [1, 3, 6]:
        clusters = [frozenset([n]) for n in names]
        while len(clusters) > k:
            best = None
            for i in range(len(clusters)):
                for j in range(i + 1, len(clusters)):
                    h = max(dist[tuple(sorted((x, y)))] for x in clusters[i] for y in clusters[j])
                    key = (h, min(clusters[i] | clusters[j]))
                    if best is None or key < best[0]:
                        best = (key, i, j)
            _, i, j = best
            merged = clusters[i] | clusters[j]
            clusters = [c for t, c in enumerate(clusters) if t not in (i, j)] + [merged]
        expected = {frozenset(c) for c in clusters}
        got_rows = T.complete_linkage_clusters(cats, d, k).collect()
        groups = {}
        for r in got_rows:
            groups.setdefault(r["cluster_label"], set()).add(r["category"])
        assert {frozenset(g) for g in groups.values()} == expected
        firsts = sorted(min(g) for g in groups.values())
        for label, g in groups.items():
            assert firsts[label] == min(g)


def test_complete_linkage_breaks_ties_by_name(spark):
    import random

    names = "abcdefghi"
    for seed in range(3):
        rng = random.Random(seed)
        dist = {(x, y): float(rng.randint(1, 3)) for i, x in enumerate(names) for y in names[i + 1:]}
        d = spark.createDataFrame([(x, y, v) for (x, y), v in dist.items()], "left string, right string, distance double")
        merges = T.complete_linkage_merges(d, d).collect()
        found = [(m["a"], m["b"]) for m in sorted(merges, key=lambda m: (tuple(m["turn"]), m["round"]))]
        clusters, expected = sorted(names), []
        while len(clusters) > 1:
            farthest = lambda x, y: max(dist[min(p, q), max(p, q)] for p in x for q in y)
            _, _, _, x, y = min((farthest(x, y), x[0], y[0], x, y) for i, x in enumerate(clusters) for y in clusters[i + 1:])
            expected.append((x[0], y[0]))
            clusters = sorted([c for c in clusters if c not in (x, y)] + ["".join(sorted(x + y))])
        assert found == expected


def test_timeline_running_average(spark):
    rows = [(f"r{i}", "b1", f"u{i}", float(s), d) for i, (s, d) in
            enumerate([(5, "2020-01-02"), (1, "2020-01-01"), (3, "2020-01-02"), (4, "2020-01-03")])]
    valid = R.valid_reviews(reviews_frame(spark, rows), ["review_id", "business_id", "user_id", "stars", "review_date"])
    chosen = spark.createDataFrame([("b1",)], "business_id string")
    got = [(r["seq"], r["review_id"], r["running_avg"]) for r in P.business_rating_timeline(valid, chosen).orderBy("seq").collect()]
    assert got == [(1, "r1", 1.0), (2, "r0", 3.0), (3, "r2", 3.0), (4, "r3", 3.25)]


def test_top_n_per_key_is_exact_under_salting(spark):
    rows = [("hot", f"b{i:03d}", float((i * 37) % 101)) for i in range(300)] + [("cold", "x", 1.0)]
    df = spark.createDataFrame(rows, "k string, id string, v double")
    top = P.top_n_per_key(df, ["k"], [F.col("v").desc(), F.col("id")], 5, buckets=16)
    got = [(r["id"], r["rank"]) for r in top.filter("k = 'hot'").orderBy("rank").collect()]
    expected = sorted(rows[:300], key=lambda t: (-t[2], t[1]))[:5]
    assert got == [(t[1], i + 1) for i, t in enumerate(expected)]


def test_dates_of_day_pattern(spark):
    df = spark.createDataFrame([("2016-02-29",), ("2016-02-30",), ("2016-2-1",), ("2019-05-06 01:02:03",)], "d string")
    got = [r["x"] for r in df.select(R.review_day(F.col("d")).alias("x")).collect()]
    assert got == [dt.date(2016, 2, 29), None, None, dt.date(2019, 5, 6)]


def test_rank_within_keys_matches_window(spark):
    """Over many partitions, with a column besides the keys and the order."""
    from pyspark.sql import Window

    rows = [("hot" if i % 10 else f"k{i % 7}", f"b{i:05d}", float((i * 53) % 97), f"text {i}") for i in range(20_000)]
    df = spark.createDataFrame(rows, "k string, id string, v double, more string").repartition(16)
    order = [F.col("v").desc(), F.col("id").asc()]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {(r["k"], r["id"]): r["rank"] for r in P.rank_within_keys(df, ["k"], order).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    exp = {(r["k"], r["id"]): r["r"] for r in
           df.withColumn("r", F.row_number().over(Window.partitionBy("k").orderBy(*order))).collect()}
    assert got == exp


def test_sums_above_match_brute_force(spark):
    """With tied values, several slices, a hot key and rows without a value."""
    rows = [("hot" if i % 5 else f"k{i % 15}", None if i % 31 == 0 else ((i * 37) % 101) / 4000, i % 7) for i in range(900)]
    found = P.sums_above(spark.createDataFrame(rows, "k string, v double, n int"), ["k"], "v", ["n"]).collect()
    assert len(found) == len({(k, v) for k, v, _ in rows if v is not None})
    for r in found:
        same = [(v, n) for k, v, n in rows if k == r["k"] and v is not None]
        assert r["n"] == sum(n for v, n in same if v == r["v"])
        assert r["n_above"] == sum(n for v, n in same if v > r["v"])


def test_key_totals_reach_hot_and_rare_keys(spark):
    rows = spark.createDataFrame([("hot" if i % 3 else f"k{i}", i) for i in range(3000)] + [(None, -1)], "k string, i int")
    totals = rows.filter("k is not null").groupBy("k").agg(F.count("*").alias("n"), F.max("i").alias("top"))
    found = join_key_totals(rows, totals, "k", "n")
    assert found.columns == ["k", "i", "top"]
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, rows.join(totals.drop("n"), "k").collect()))


@pytest.mark.parametrize("ratings", [[], [2.0], [1.0, 3.0, 3.0, 4.0], [0.0, 1.0, 1.0, 5.0, 9.0], [0.0, 2.0, 4.0, 9.0]])
def test_target_median(spark, ratings):
    row = P.target_summary(spark.createDataFrame([(r,) for r in [*ratings, None]], "rating double")).first()
    low, high = min(ratings, default=0), max(ratings, default=0)
    assert row["rows"] == len(ratings)
    expected = 1 + 9 * (statistics.median(ratings) - low) / ((high - low) or 1) if ratings else None
    assert row["median_target"] == pytest.approx(expected)


def test_yearly_ratings_equal_those_of_cut_off_reviews(spark):
    reviews = reviews_frame(spark, [*CASE_REVIEWS, ("r7", "b3", "u2", 1.0, "2018-12-31"), ("r8", "b3", "u2", None, "2019-01-01")])
    found = {(r["business_id"], r["year"]): (r["reviews"], r["rating"]) for r in R.yearly_ratings(reviews).collect()}
    expected = {}
    for year in range(2008, 2020):
        known = reviews.filter(F.col("stars").isNotNull() & (F.substring("date", 1, 4).cast("int") <= year))
        reviewed = {r["business_id"]: r["n"] for r in known.groupBy("business_id").agg(
            F.count("*").alias("n"), F.max(F.substring("date", 1, 4)).alias("y")).filter(F.col("y") == year).collect()}
        if reviewed:
            ratings = {r["business_id"]: r["rating"] for r in R.normalized_ratings(known).collect()}
            expected |= {(b, year): (n, pytest.approx(ratings[b])) for b, n in reviewed.items()}
    assert found == expected and len(found) == 7
    assert R.yearly_ratings(reviews.limit(0)).isEmpty()


def test_yearly_ratings_repeat_rows_only_within_tasks(spark):
    rows = [(str(i), f"u{i % 3}", f"b{i % 4}", 1.0 + i % 5, f"{2001 + i % 7}-03-04") for i in range(40)]
    reviews = spark.createDataFrame(rows, "review_id string, user_id string, business_id string, stars double, date string")
    plan = R.yearly_ratings(reviews)._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Exchange") > plan.rindex("Generate")
