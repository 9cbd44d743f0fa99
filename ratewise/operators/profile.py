"""Profiles of businesses, categories and reviews.

Every profile is a grouped aggregate with map-side partial aggregation. Where
a result ranks rows inside a key that may be hot (the busiest business, the
most common category), ranking runs in two stages: first inside salted
sub-groups, then over the few survivors of each sub-group, so no task ever
receives all rows of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions import columns as C
from ratewise.functions.constants import HEADLINE_CATEGORIES, RATING_EDGES, REGIONS
from ratewise.operators.features import keyword_match, known_attribute_count
from ratewise.session import cut_lineage, join_key_totals

SALT_BUCKETS = 64


def top_n_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank",
                  salt_of: Column | None = None, buckets: int = SALT_BUCKETS) -> DataFrame:
    """Exact top `n` rows per `key` by `order`, skew-safe.

    Stage one ranks inside (key, salt) sub-groups and keeps at most n rows of
    each; stage two ranks those survivors per key. The top n of a key are
    always among the top n of its sub-groups, so the result is exact, and the
    largest window partition holds about rows/buckets rows.
    """
    key = list(key)
    salt = (salt_of if salt_of is not None else F.xxhash64(*[F.col(c) for c in df.columns])) % F.lit(buckets)
    salted = df.withColumn("_salt", F.pmod(salt, F.lit(buckets)))
    w1 = Window.partitionBy(*key, "_salt").orderBy(*order)
    stage1 = salted.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= n).drop("_r", "_salt")
    w2 = Window.partitionBy(*key).orderBy(*order)
    return stage1.withColumn(rank_col, F.row_number().over(w2)).filter(F.col(rank_col) <= n)


def rank_within_keys(df: DataFrame, keys: Sequence[str], order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Exact 1-based rank of every row inside its key by `order`, with no key held by one task.

    Rows are range-partitioned on (keys, order), so a large key spans several
    partitions. Each partition numbers its own rows per key; the row counts of
    each (partition, key), a table of at most partitions x keys rows, give each
    partition's offset within the key. The numbered rows are stored first, as
    ranges drawn anew for the counts could differ from those of the rows.
    """
    keys = list(keys)
    parted = df.repartitionByRange(*[F.col(k) for k in keys], *order).withColumn("_pid", F.spark_partition_id())
    local = cut_lineage(parted.withColumn("_local", F.row_number().over(Window.partitionBy("_pid", *keys).orderBy(*order))))
    counts = local.groupBy("_pid", *keys).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", *keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    ranked = local.join(offsets, ["_pid", *keys])
    return ranked.withColumn(rank_col, (F.col("_local") + F.col("_off")).cast("int")).drop("_pid", "_local", "_off")


def sums_above(rows: DataFrame, keys: Sequence[str], by: str, sums: Sequence[str], width: float = 0.001) -> DataFrame:
    """One row per key and value of `by`, with each sum and, as `<name>_above`, its total over all greater values.

    Values are cut into slices of the given width. One window adds up whole slices,
    another the values inside a slice, so neither holds all values of a key. Rows with a
    null value are left out.
    """
    keys = list(keys)
    values = cut_lineage(
        rows.filter(F.col(by).isNotNull()).groupBy(*keys, by).agg(*[F.sum(c).alias(c) for c in sums])
        .withColumn("_slice", F.floor(F.col(by) / width))
    )
    before = (Window.unboundedPreceding, -1)
    higher = Window.partitionBy(*keys).orderBy(F.desc("_slice")).rowsBetween(*before)
    slices = values.groupBy(*keys, "_slice").agg(*[F.sum(c).alias(c) for c in sums]).select(
        *keys, "_slice", *[F.coalesce(F.sum(c).over(higher), F.lit(0)).alias(f"_{c}") for c in sums]
    )
    inside = Window.partitionBy(*keys, "_slice").orderBy(F.desc(by)).rowsBetween(*before)
    running = values.select("*", *[F.coalesce(F.sum(c).over(inside), F.lit(0)).alias(f"{c}_above") for c in sums])
    return running.join(slices, [*keys, "_slice"]).select(
        *keys, by, *sums, *[(F.col(f"{c}_above") + F.col(f"_{c}")).alias(f"{c}_above") for c in sums]
    )


# ---------------------------------------------------------------- businesses


def attribute_coverage(businesses: DataFrame) -> DataFrame:
    """Per attribute key: businesses having it, having a real value, and that share."""
    with_attrs = businesses.filter(F.col("attributes").isNotNull())
    total = with_attrs.agg(F.count(F.lit(1)).alias("total"))
    long = with_attrs.select(F.explode("attributes").alias("attribute", "value"))
    counts = long.groupBy("attribute").agg(
        F.count(F.lit(1)).alias("businesses"),
        F.count_if(F.col("value").isNotNull() & (F.col("value") != F.lit("None"))).alias("with_value"),
    )
    return counts.crossJoin(F.broadcast(total)).select(
        "attribute", "businesses", "with_value", (F.col("with_value") / F.col("total")).alias("share")
    )


def keyword_businesses(businesses: DataFrame) -> DataFrame:
    """Non-null attributes and categories, and the restaurant keyword rule."""
    return businesses.filter(
        F.col("attributes").isNotNull() & F.col("categories").isNotNull()
        & keyword_match(F.col("categories"), F.col("name"))
    )


def attribute_density(businesses: DataFrame) -> DataFrame:
    kept = keyword_businesses(businesses).select(known_attribute_count(F.col("attributes")).alias("n"))
    return kept.agg(
        F.count(F.lit(1)).alias("businesses"),
        F.avg("n").alias("mean_attributes"),
        F.count_if(F.col("n") >= 1).alias("at_least_1"),
        F.count_if(F.col("n") > 1).alias("over_1"),
        F.count_if(F.col("n") > 3).alias("over_3"),
        F.count_if(F.col("n") > 5).alias("over_5"),
        F.count_if(F.col("n") > 10).alias("over_10"),
    )


def category_density(businesses: DataFrame, headlines: Sequence[tuple[str, str]] = HEADLINE_CATEGORIES) -> DataFrame:
    cats = C.category_array(F.col("categories"))
    rows = businesses.filter(F.col("categories").isNotNull()).select(cats.alias("cats"))
    rows = rows.select(F.size("cats").alias("n"), "cats")
    return rows.agg(
        F.count(F.lit(1)).alias("businesses"),
        F.avg("n").alias("mean_categories"),
        F.count_if(F.col("n") >= 1).alias("at_least_1"),
        F.count_if(F.col("n") > 1).alias("over_1"),
        F.count_if(F.col("n") > 2).alias("over_2"),
        *[F.count_if(F.array_contains("cats", F.lit(name))).alias(alias) for alias, name in headlines],
    )


def review_count_profile(businesses: DataFrame) -> DataFrame:
    kept = keyword_businesses(businesses).select("review_count")
    rc = F.col("review_count")
    return kept.agg(
        F.count(F.lit(1)).alias("businesses"),
        F.avg(rc).alias("mean_reviews"),
        F.min(rc).alias("min_reviews"),
        F.count_if(rc >= 10).alias("at_least_10"),
        F.count_if(rc > 15).alias("over_15"),
        F.count_if(rc > 20).alias("over_20"),
        F.count_if(rc > 25).alias("over_25"),
        F.count_if(rc > 30).alias("over_30"),
    )


def category_counts(businesses: DataFrame) -> DataFrame:
    """category, businesses: distinct trimmed categories counted once per business."""
    exploded = businesses.select(F.explode(C.distinct_categories(F.col("categories"))).alias("category"))
    return exploded.groupBy("category").agg(F.count(F.lit(1)).alias("businesses"))


def frequent_categories(businesses: DataFrame, min_count: int = 100) -> DataFrame:
    """Categories of restaurant-like businesses listed more than `min_count` times, ranked."""
    kept = businesses.filter(F.col("categories").isNotNull() & keyword_match(F.col("categories"), F.col("name")))
    counts = category_counts(kept).filter(F.col("businesses") > F.lit(min_count))
    # The result is vocabulary-sized; one global ordering over it is cheap.
    w = Window.orderBy(F.col("businesses").desc(), F.col("category").asc())
    return counts.withColumn("rank", F.row_number().over(w))


def regional_cuisine_coverage(businesses: DataFrame, regions: Sequence[str] = REGIONS) -> DataFrame:
    cats = F.col("categories")
    rows = businesses.filter(cats.isNotNull())
    aggs = [F.count_if(F.contains(cats, F.lit(r))).alias(f"r{i}") for i, r in enumerate(regions)]
    any_hit = F.lit(False)
    for r in regions:
        any_hit = any_hit | F.contains(cats, F.lit(r))
    aggs.append(F.count_if(any_hit).alias("any"))
    wide = rows.agg(*aggs)
    stack = F.array(
        *[F.struct(F.lit(r).alias("region"), F.col(f"r{i}").alias("businesses")) for i, r in enumerate(regions)],
        F.struct(F.lit("ANY").alias("region"), F.col("any").alias("businesses")),
    )
    return wide.select(F.explode(stack).alias("x")).select("x.region", "x.businesses")


def explode_categories(businesses: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per business and distinct category, with first position and rating."""
    pieces = businesses.filter(F.col("categories").isNotNull()).select(
        "business_id", F.posexplode(C.category_array(F.col("categories"))).alias("pos", "category")
    )
    firsts = pieces.groupBy("business_id", "category").agg((F.min("pos") + 1).cast("int").alias("position"))
    return firsts.join(ratings.select("business_id", "rating"), "business_id", "left").select(
        "business_id", "category", "position", "rating"
    )


def category_mean_rating(features: DataFrame) -> DataFrame:
    rated = features.filter(F.col("rating").isNotNull())
    ex = rated.select("rating", F.explode(C.distinct_categories(F.col("categories"))).alias("category"))
    agg = ex.groupBy("category").agg(F.count(F.lit(1)).alias("businesses"), F.avg("rating").alias("mean_rating"))
    w = Window.orderBy(F.round("mean_rating", 6).desc(), F.col("category").asc())
    return agg.withColumn("rank", F.row_number().over(w))


def businesses_in_frequent_categories(businesses: DataFrame, frequent: DataFrame) -> DataFrame:
    """Businesses listing a frequent category; the vocabulary is broadcast (vocabulary-sized)."""
    ex = businesses.select("business_id", F.explode(C.distinct_categories(F.col("categories"))).alias("category"))
    hit = ex.join(F.broadcast(frequent.select("category")), "category", "left_semi")
    return hit.groupBy("business_id").agg(F.sort_array(F.collect_set("category")).alias("frequent")).select(
        "business_id", "frequent", F.size("frequent").alias("n_frequent")
    )


def top_rated_per_category(businesses: DataFrame, ratings: DataFrame, k: int = 10) -> DataFrame:
    ex = businesses.select("business_id", F.explode(C.distinct_categories(F.col("categories"))).alias("category"))
    rated = ex.join(ratings.select("business_id", "rating"), "business_id")
    top = top_n_per_key(rated, ["category"], [F.round("rating", 6).desc(), F.col("business_id").asc()], k,
                        salt_of=F.xxhash64("business_id"))
    return top.select("category", F.col("rank").cast("int"), "business_id", "rating")


# ---------------------------------------------------------------- ratings scale


def minmax_scale(df: DataFrame, col: str, out: str = "scaled", lo: float = 1.0, hi: float = 10.0) -> DataFrame:
    """lo + (x - min)(hi - lo)/(max - min) with min and max over all rows (lo when constant).

    The bounds are one row, broadcast to every task.
    """
    bounds = df.agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    j = df.crossJoin(F.broadcast(bounds))
    return j.withColumn(out, C.minmax_expr(F.col(col), F.col("_lo"), F.col("_hi"), lo, hi)).drop("_lo", "_hi")


def rating_histogram(ratings: DataFrame, edges: Sequence[float] = RATING_EDGES) -> DataFrame:
    scaled = minmax_scale(ratings, "rating", "s")
    binned = scaled.select(C.bin_right_closed(F.col("s"), edges).alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("businesses"))
    spark = ratings.sparkSession
    bins = spark.createDataFrame(
        [(i, float(edges[i - 1]), float(edges[i])) for i in range(1, len(edges))], "bin int, lower double, upper double"
    )
    return bins.join(counts, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce("businesses", F.lit(0)).cast("bigint").alias("businesses")
    )


def rating_class_distribution(features: DataFrame) -> DataFrame:
    scaled = minmax_scale(features.filter(F.col("rating").isNotNull()), "rating", "s")
    cls = scaled.select(C.rating_class_expr(F.col("s"), 2.0, 1).alias("rating_class"))
    return cls.groupBy("rating_class").agg(F.count(F.lit(1)).alias("businesses"))


def target_summary(features: DataFrame) -> DataFrame:
    """One row: count, mean and exact median of the rating on a scale from 1 to 10, and the range of the rating itself."""
    rated = features.filter(F.col("rating").isNotNull())
    scaled = cut_lineage(minmax_scale(rated, "rating", "s").select("rating", "s"))
    summary = scaled.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("s").alias("mean_target"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )
    values = sums_above(scaled.select("s", F.lit(1).alias("n")), [], "s", ["n"]).crossJoin(F.broadcast(summary.select("rows")))
    # The middle value has at most half of all rows above it and at most half below; an even count can have two.
    middle = (2 * F.col("n_above") <= F.col("rows")) & (2 * (F.col("n_above") + F.col("n")) >= F.col("rows"))
    median = values.filter(middle).agg(F.avg("s").alias("median_target"))
    return summary.crossJoin(F.broadcast(median)).select("rows", "mean_target", "median_target", "min_rating", "max_rating")


# ---------------------------------------------------------------- reviews


def business_review_stats(valid: DataFrame, businesses: DataFrame, ratings: DataFrame) -> DataFrame:
    per = valid.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("user_id").alias("reviewers"),
        F.avg("stars").alias("avg_stars"),
        F.min("review_date").alias("first_date"),
        F.max("review_date").alias("last_date"),
    )
    biz = businesses.select("business_id", F.trim("name").alias("name"), F.col("review_count").alias("source_review_count"))
    return per.join(ratings.select("business_id", "rating"), "business_id", "left").join(biz, "business_id", "left").select(
        "business_id", "name", "reviews", "reviewers", "avg_stars", "rating", "first_date", "last_date",
        "source_review_count",
    )


def reviewer_bias_profile(valid: DataFrame, user_means: DataFrame) -> DataFrame:
    """Per user: mean stars of reviewed businesses and mean departure from them.

    Reviews are first added up by user and business, so the means of the
    businesses are joined to one row per pair.
    """
    pairs = cut_lineage(valid.groupBy("user_id", "business_id").agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("stars")))
    means = pairs.groupBy("business_id").agg((F.sum("stars") / F.sum("n")).alias("biz_avg"), F.count(F.lit(1)).alias("pairs"))
    j = join_key_totals(pairs, means, "business_id", "pairs")
    per_user = j.groupBy("user_id").agg(
        F.sum("n").alias("reviews"),
        F.count(F.lit(1)).alias("businesses"),
        (F.sum(F.col("n") * F.col("biz_avg")) / F.sum("n")).alias("avg_peer"),
        (F.sum(F.col("stars") - F.col("n") * F.col("biz_avg")) / F.sum("n")).alias("bias"),
    )
    return per_user.join(user_means.select("user_id", "mean_stars"), "user_id").select(
        "user_id", "reviews", "businesses", "mean_stars", "avg_peer", "bias"
    )


def monthly_review_volume(valid: DataFrame, businesses: DataFrame) -> DataFrame:
    j = valid.select("business_id", "user_id", "stars", "review_date").join(
        businesses.select("business_id", "city"), "business_id", "left"
    )
    return j.groupBy("city", F.trunc("review_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("user_id").alias("reviewers"),
        F.avg("stars").alias("avg_stars"),
        F.count_distinct("business_id").alias("businesses"),
    )


def sample_reviews_per_business(valid: DataFrame, n: int = 20, seed: int = 0) -> DataFrame:
    keyed = valid.select("business_id", "review_id", "stars", "text",
                         C.seeded_hash(seed, F.col("review_id")).alias("_h"))
    top = top_n_per_key(keyed, ["business_id"], [F.col("_h").asc(), F.col("review_id").asc()], n, "draw",
                        salt_of=F.col("_h"))
    return top.select("business_id", "review_id", F.col("draw").cast("int"), "stars", "text")


def busiest_business(valid: DataFrame) -> DataFrame:
    """The business with the most valid reviews, ties to the smallest id (one row)."""
    counts = valid.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.min_by("business_id", F.struct(-F.col("n"), F.col("business_id"))).alias("business_id"))


def business_rating_timeline(valid: DataFrame, chosen: DataFrame) -> DataFrame:
    """Date-ordered stars of chosen businesses with running averages.

    Windows never span a business's whole history: running totals are taken
    over per-day totals (one row per business and day), then each review adds
    its position inside its own day.
    """
    rows = valid.join(F.broadcast(chosen.select("business_id").distinct()), "business_id", "left_semi").select(
        "business_id", "review_id", "review_date", "stars"
    )
    days = rows.groupBy("business_id", "review_date").agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s"))
    wd = Window.partitionBy("business_id").orderBy("review_date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        "business_id", "review_date",
        F.coalesce(F.sum("n").over(wd), F.lit(0)).alias("n_before"),
        F.coalesce(F.sum("s").over(wd), F.lit(0.0)).alias("s_before"),
    )
    wr = Window.partitionBy("business_id", "review_date").orderBy("review_id")
    within = rows.select(
        "business_id", "review_id", "review_date", "stars",
        F.row_number().over(wr).alias("k"),
        F.sum("stars").over(wr.rowsBetween(Window.unboundedPreceding, 0)).alias("s_in"),
    )
    j = within.join(days, ["business_id", "review_date"])
    seq = F.col("n_before") + F.col("k")
    return j.select(
        "business_id", seq.cast("int").alias("seq"), "review_id", "review_date", "stars",
        ((F.col("s_before") + F.col("s_in")) / seq).alias("running_avg"),
        seq.cast("bigint").alias("running_count"),
    )


# ---------------------------------------------------------------- approximate profiles


def approx_distinct_reviewers(valid: DataFrame, log_registers: int = 14) -> DataFrame:
    """Estimated reviewer counts per business and overall ('*'), by HyperLogLog sketches.

    A sketch grows with what it has seen, so the many small businesses take little
    room. The overall count merges the sketches of the businesses.
    """
    per = cut_lineage(valid.groupBy("business_id").agg(
        F.hll_sketch_agg("user_id", log_registers).alias("sketch"), F.count(F.lit(1)).alias("reviews")
    ))
    total = per.agg(F.lit("*").alias("business_id"), F.hll_union_agg("sketch").alias("sketch"),
                    F.coalesce(F.sum("reviews"), F.lit(0)).alias("reviews"))
    return per.unionByName(total).select(
        "business_id", F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).alias("reviewers"), "reviews"
    )


QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def approx_rating_quantiles(ratings: DataFrame, businesses: DataFrame, qs: Sequence[float] = QUANTILES,
                            accuracy: int = 10_000) -> DataFrame:
    """Per city: approximate rating quantiles (rank error at most n / accuracy) and the exact count."""
    j = ratings.select("business_id", "rating").join(businesses.select("business_id", "city"), "business_id", "left")
    agg = j.groupBy("city").agg(F.percentile_approx("rating", list(qs), accuracy).alias("v"),
                                F.count(F.lit(1)).alias("n"))
    return agg.select("city", F.posexplode("v").alias("i", "value"), "n").select(
        "city", F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"), "value", "n"
    )


def misra_gries_partitions(k: int):
    """mapInPandas function: a Misra-Gries summary of at most k counters per partition.

    Each Arrow batch is counted with pandas, added to the summary, and the
    summary is pruned by subtracting its (k+1)-th largest count, which keeps
    each estimate within N_partition / (k + 1) below the true count. One row
    with a null category carries the partition's item count.
    """
    import pandas as pd

    def run(batches):
        counts: dict[str, int] = {}
        n = 0
        for b in batches:
            vc = b["category"].value_counts()
            n += int(len(b))
            for cat, c in vc.items():
                counts[cat] = counts.get(cat, 0) + int(c)
            if len(counts) > k:
                cut = sorted(counts.values(), reverse=True)[k]
                counts = {c: v - cut for c, v in counts.items() if v > cut}
        rows = [(c, v) for c, v in counts.items()] + [(None, n)]
        yield pd.DataFrame(rows, columns=["category", "count"])

    return run


def approx_frequent_categories(businesses: DataFrame, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Categories above `share` of all business-category pairs, from mergeable Misra-Gries summaries.

    Per-partition summaries of ceil(1/error) counters are summed by category,
    so each estimate lies between exact - error*N and exact. Reported: every
    estimate above (share - error) * N, which contains every category above
    share * N and none at or below (share - error) * N.
    """
    import math

    k = int(math.ceil(1.0 / error))
    pairs = businesses.select(F.explode(C.distinct_categories(F.col("categories"))).alias("category"))
    summaries = pairs.mapInPandas(misra_gries_partitions(k), "category string, count long")
    # Stored, since both the estimates and the total are read from it.
    merged = cut_lineage(summaries.groupBy("category").agg(F.sum("count").alias("count_estimate")))
    total = merged.filter(F.col("category").isNull()).select(F.col("count_estimate").alias("_n"))
    return merged.filter(F.col("category").isNotNull()).crossJoin(F.broadcast(total)).filter(
        F.col("count_estimate") > F.lit(share - error) * F.col("_n")
    ).select("category", "count_estimate")
