"""Business feature tables and attribute encoders.

All transforms are column expressions over the business dimension, joined to
per-business ratings and elevations. Both lookups hold one row per business,
so the joins are shuffle joins on a unique key (no hot key); where a small
fitted table (shares, statistics) is joined back, it is bounded by the number
of attribute levels and broadcast after a size check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions import columns as C
from ratewise.functions.constants import (
    ATTRIBUTE_PREFIXES,
    CATEGORICALS,
    CATEGORY_KEYWORDS,
    ELEVATION_EDGES,
    FLAGS,
    GROUP_KEYS,
    NAME_KEYWORDS,
    ONEHOT_LEVELS,
    PACK_BITS,
    PRICE_LEVELS,
    REGIONS,
    STRING_LEVELS,
)
from ratewise.session import bounded_broadcast

# ---------------------------------------------------------------- filters


def keyword_match(categories: F.Column, name: F.Column,
                  category_words: Sequence[str] = CATEGORY_KEYWORDS,
                  name_words: Sequence[str] = NAME_KEYWORDS) -> F.Column:
    """Categories mention Food/Restaurant/Bar or the name mentions Restaurant/Cuisine (case-insensitive)."""
    return C.contains_any_ci(categories, category_words) | C.contains_any_ci(name, name_words)


def has_attribute_prefix(attributes: F.Column, prefixes: Sequence[str] = ATTRIBUTE_PREFIXES) -> F.Column:
    """Some attribute key starts with one of `prefixes` (case-sensitive)."""
    def starts(k):
        cond = F.lit(False)
        for p in prefixes:
            cond = cond | k.startswith(p)
        return cond
    return F.coalesce(F.exists(F.map_keys(attributes), starts), F.lit(False))


def restaurant_businesses(businesses: DataFrame, with_other: bool = False,
                          allow_null_categories: bool = False) -> DataFrame:
    """Restaurant-like businesses with `matched_by` = 'keyword' or 'attribute'."""
    kw = keyword_match(F.col("categories"), F.col("name"))
    cond = F.col("attributes").isNotNull()
    if not allow_null_categories:
        cond = cond & F.col("categories").isNotNull()
    rule = kw | has_attribute_prefix(F.col("attributes")) if with_other else kw
    return businesses.filter(cond & rule).withColumn(
        "matched_by", F.when(kw, F.lit("keyword")).otherwise(F.lit("attribute"))
    )


def known_attribute_count(attributes: F.Column) -> F.Column:
    """Keys whose value is not the string 'None' (0 for a null map)."""
    return F.coalesce(F.size(F.map_filter(attributes, lambda k, v: v.isNull() | (v != F.lit("None")))), F.lit(0))


# ---------------------------------------------------------------- lookups


def business_elevations(elevations: DataFrame) -> DataFrame:
    """One elevation per business: mean of non-null lookups; `lookups` counts rows."""
    return elevations.groupBy("business_id").agg(
        F.avg("elevation").alias("elevation"), F.count(F.lit(1)).alias("lookups")
    )


def split_column(key: F.Column, seed: int = 0, train: float = 0.8) -> F.Column:
    """'train' when h(seed:key)/2^32 <= train, else 'test': independent of partitioning."""
    return F.when(C.uniform_draw(seed, key) <= F.lit(train), F.lit("train")).otherwise(F.lit("test"))


# ---------------------------------------------------------------- compact table


def flag_columns(attributes: F.Column, missing=None) -> list[F.Column]:
    return [C.flag_value(attributes[f], missing).alias(f) for f in FLAGS]


def level_columns(attributes: F.Column) -> list[F.Column]:
    cols = [C.level_value(attributes[a]).alias(a) for a in ["Alcohol", "NoiseLevel", "RestaurantsAttire"]]
    cols.append(C.price_value(attributes["RestaurantsPriceRange2"]).alias("RestaurantsPriceRange2"))
    cols.append(C.level_value(attributes["WiFi"]).alias("WiFi"))
    return cols


COMPACT_COLUMNS = (
    ["business_id", "categories", "rating", "elevation"] + FLAGS
    + ["Alcohol", "NoiseLevel", "RestaurantsAttire", "RestaurantsPriceRange2", "WiFi"]
)


def compact_features(kept: DataFrame, ratings: DataFrame, elevations: DataFrame, seed: int = 0,
                     train: float = 0.8) -> DataFrame:
    """Compact feature table: rating, elevation, 12 flags (null when unknown), 5 categoricals, split."""
    elev = business_elevations(elevations).select("business_id", "elevation")
    base = kept.select("business_id", "categories", "attributes")
    j = base.join(ratings.select("business_id", "rating"), "business_id", "left").join(elev, "business_id", "left")
    return j.select(
        "business_id", "categories", "rating", "elevation",
        *flag_columns(F.col("attributes")),
        *level_columns(F.col("attributes")),
        split_column(F.col("business_id"), seed, train).alias("split"),
    )


def region_counts(kept: DataFrame, regions: Sequence[str] = REGIONS) -> DataFrame:
    """Number of kept businesses listing each region (exact, case-sensitive names)."""
    region_arr = F.array(*[F.lit(r) for r in regions])
    listed = kept.select(F.explode(F.array_intersect(C.distinct_categories(F.col("categories")), region_arr))
                         .alias("region"))
    return listed.groupBy("region").agg(F.count(F.lit(1)).alias("businesses"))


def regional_label(categories: F.Column, counts: dict[str, int], regions: Sequence[str] = REGIONS) -> F.Column:
    """Label of the business's most-listed region (ties to the alphabetically first); null if none.

    `counts` is region -> number of kept businesses: at most one entry per
    region, so it travels as a literal map inside the expression.
    """
    if not counts:
        return F.lit(None).cast("int")
    count_map = F.create_map(*[x for r, n in counts.items() for x in (F.lit(r), F.lit(int(n)))])
    label_map = F.create_map(*[x for i, r in enumerate(regions) for x in (F.lit(r), F.lit(i))])
    listed = F.filter(C.distinct_categories(categories), lambda c: F.array_contains(F.map_keys(count_map), c))
    ranked = F.transform(listed, lambda c: F.struct((-F.element_at(count_map, c)).alias("k"), c.alias("c")))
    best = F.array_min(ranked)["c"]
    return F.element_at(label_map, best).cast("int")


def category_cluster_map(regions: Sequence[str] = REGIONS, spark=None) -> DataFrame:
    """The regional category-to-cluster map: category, cluster_label."""
    return spark.createDataFrame([(r, i) for i, r in enumerate(regions)], "category string, cluster_label int")


def regional_features(businesses: DataFrame, ratings: DataFrame, elevations: DataFrame,
                      regions: Sequence[str] = REGIONS) -> DataFrame:
    """Compact features of restaurants and businesses with restaurant attributes, with cluster_label."""
    kept = restaurant_businesses(businesses, with_other=True)
    counts = {r["region"]: r["businesses"] for r in region_counts(kept, regions).collect()}
    feats = compact_features(kept, ratings, elevations)
    labels = kept.select("business_id", regional_label(F.col("categories"), counts, regions).alias("cluster_label"))
    out = feats.join(labels, "business_id")
    return out.select(*COMPACT_COLUMNS, "cluster_label", "split")


# ---------------------------------------------------------------- one-hot table


def onehot_columns(attributes: F.Column) -> list[F.Column]:
    cols = []
    for attr, levels in ONEHOT_LEVELS:
        for level, suffix in levels:
            cols.append(F.coalesce((attributes[attr] == F.lit(level)).cast("int"), F.lit(0)).alias(f"{attr}_{suffix}"))
    for p in PRICE_LEVELS:
        cols.append(F.coalesce((attributes["RestaurantsPriceRange2"] == F.lit(p)).cast("int"), F.lit(0))
                    .alias(f"price_{p}"))
    return cols


def group_flag_columns(attributes: F.Column, missing=0, prefix: bool = True) -> list[F.Column]:
    cols = []
    for grp, keys in GROUP_KEYS:
        parsed = C.group_literal_map(attributes[grp])
        for k in keys:
            v = parsed[k]
            if missing == 0:
                expr = F.coalesce(v, F.lit(False)).cast("int")
            else:
                expr = v.cast("double")
            cols.append(expr.alias(f"{grp}_{k}" if prefix else k))
    return cols


def onehot_int_columns() -> list[str]:
    names = list(FLAGS)
    for attr, levels in ONEHOT_LEVELS:
        names += [f"{attr}_{suffix}" for _, suffix in levels]
    names += [f"price_{p}" for p in PRICE_LEVELS]
    for grp, keys in GROUP_KEYS:
        names += [f"{grp}_{k}" for k in keys]
    return names


def onehot_features(businesses: DataFrame, ratings: DataFrame, elevations: DataFrame) -> DataFrame:
    """The 49 int features plus rating and elevation, null categories allowed."""
    kept = restaurant_businesses(businesses, with_other=True, allow_null_categories=True)
    elev = business_elevations(elevations).select("business_id", "elevation")
    j = kept.select("business_id", "categories", "attributes").join(
        ratings.select("business_id", "rating"), "business_id", "left"
    ).join(elev, "business_id", "left")
    a = F.col("attributes")
    return j.select(
        "business_id", "categories", "rating", "elevation",
        *[C.flag_value(a[f], 0).cast("int").alias(f) for f in FLAGS],
        *onehot_columns(a),
        *group_flag_columns(a, missing=0),
    )


# ---------------------------------------------------------------- encoders


def encode_flags(businesses: DataFrame, missing=None) -> DataFrame:
    a = F.col("attributes")
    known = sum(F.coalesce(a[f].isin("True", "False"), F.lit(False)).cast("int") for f in FLAGS)
    return businesses.select("business_id", *flag_columns(a, missing), known.cast("int").alias("n_known"))


def expand_attribute_groups(businesses: DataFrame) -> DataFrame:
    """Long form: business_id, grp, item, flag (1.0 True, 0.0 False, null unknown)."""
    items = []
    for grp, keys in GROUP_KEYS:
        parsed = C.group_literal_map(F.col("attributes")[grp])
        for k in keys:
            items.append(F.struct(F.lit(grp).alias("grp"), F.lit(k).alias("item"),
                                  parsed[k].cast("double").alias("flag")))
    return businesses.select("business_id", F.explode(F.array(*items)).alias("g")).select(
        "business_id", "g.grp", "g.item", "g.flag"
    )


def flatten_attributes(businesses: DataFrame, pattern: str | None = None) -> DataFrame:
    """Long form of the attribute map: business_id, attribute, value (optionally keys matching `pattern`)."""
    m = F.col("attributes")
    if pattern is not None:
        m = F.map_filter(m, lambda k, v: k.rlike(pattern))
    return businesses.select("business_id", F.explode(m).alias("attribute", "value"))


def frequency_shares(rows: DataFrame, cols: Sequence[str], train_filter: F.Column | None = None) -> DataFrame:
    """Fit: attribute, level, share = rows with the level / rows with a non-null value (train rows)."""
    src = rows if train_filter is None else rows.filter(train_filter)
    long = src.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("attribute"), F.col(c).cast("string").alias("level")) for c in cols
    ])).alias("x")).select("x.attribute", "x.level").filter(F.col("level").isNotNull())
    counts = long.groupBy("attribute", "level").agg(F.count(F.lit(1)).alias("n"))
    totals = long.groupBy("attribute").agg(F.count(F.lit(1)).alias("total"))
    return counts.join(totals, "attribute").select(
        "attribute", "level", (F.col("n") / F.col("total")).alias("share")
    )


def frequency_encode_long(rows: DataFrame, shares: DataFrame, cols: Sequence[str], key: str = "business_id") -> DataFrame:
    """Apply shares: one row per key and column with level and share (null when null or unseen)."""
    long = rows.select(key, F.explode(F.array(*[
        F.struct(F.lit(c).alias("attribute"), F.col(c).cast("string").alias("level")) for c in cols
    ])).alias("x")).select(key, "x.attribute", "x.level")
    return long.join(bounded_broadcast(shares, 100_000), ["attribute", "level"], "left").select(
        key, "attribute", "level", "share"
    )


def standardize_long(rows: DataFrame, features: Sequence[str], train_filter: F.Column,
                     key: str = "business_id") -> DataFrame:
    """z-scores with train-fitted means and population deviations; z = 0 when sd = 0."""
    long = rows.select(key, train_filter.alias("_train"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features
    ])).alias("x")).select(key, "_train", "x.feature", "x.value")
    stats = long.filter("_train").groupBy("feature").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("sd")
    )
    j = long.join(bounded_broadcast(stats, 10_000), "feature", "left")
    z = F.when(F.col("sd") == 0, F.lit(0.0)).otherwise((F.col("value") - F.col("mean")) / F.col("sd"))
    return j.select(key, "feature", z.alias("z"))


def fill_values(rows: DataFrame, cols: Sequence[str], strategy: str = "mean") -> DataFrame:
    """feature, fill: 0, the mean, or the most frequent value (ties to the smallest); 0 if all null."""
    long = rows.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols
    ])).alias("x")).select("x.feature", "x.value")
    feats = rows.sparkSession.createDataFrame([(c,) for c in cols], "feature string")
    if strategy == "zero":
        return feats.withColumn("fill", F.lit(0.0))
    if strategy == "mean":
        stat = long.groupBy("feature").agg(F.avg("value").alias("fill"))
    elif strategy == "mode":
        counts = long.filter(F.col("value").isNotNull()).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
        stat = counts.groupBy("feature").agg(F.min_by("value", F.struct(-F.col("n"), F.col("value"))).alias("fill"))
    else:
        raise ValueError(f"unknown strategy {strategy}")
    return feats.join(stat, "feature", "left").select("feature", F.coalesce("fill", F.lit(0.0)).alias("fill"))


def impute_long(rows: DataFrame, cols: Sequence[str], strategy: str = "mean", key: str = "business_id") -> DataFrame:
    fills = fill_values(rows, cols, strategy)
    long = rows.select(key, F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols
    ])).alias("x")).select(key, "x.feature", "x.value")
    return long.join(F.broadcast(fills), "feature").select(
        key, "feature", F.coalesce("value", "fill").alias("value"), F.col("value").isNull().alias("was_missing")
    )


def impute_wide(rows: DataFrame, cols: Sequence[str], strategy: str = "mean") -> DataFrame:
    """Same fills applied in place (fill values are one per column, collected as literals)."""
    fills = {r["feature"]: r["fill"] for r in fill_values(rows, cols, strategy).collect()}
    return rows.select(*[
        F.coalesce(F.col(c).cast("double"), F.lit(fills[c])).alias(c) if c in fills else F.col(c)
        for c in rows.columns
    ])


def pack_codes(attributes: F.Column) -> list[F.Column]:
    """Integer codes Σ 2^i over set items per attribute (levels: equal value; groups: True keys)."""
    out = []
    for attr, kind, items in PACK_BITS:
        if kind == "level":
            v = attributes[attr]
            code = sum(F.when(v == F.lit(item), F.lit(1 << i)).otherwise(F.lit(0)) for i, item in enumerate(items))
        else:
            parsed = C.group_literal_map(attributes[attr])
            code = sum(F.when(F.coalesce(parsed[item], F.lit(False)), F.lit(1 << i)).otherwise(F.lit(0))
                       for i, item in enumerate(items))
        out.append(code.cast("int").alias(attr))
    return out


def pack_attribute_flags(businesses: DataFrame, elevations: DataFrame) -> DataFrame:
    elev = business_elevations(elevations).select("business_id", "elevation")
    kept = businesses.filter(F.col("attributes").isNotNull()).select("business_id", "attributes")
    j = kept.join(elev, "business_id", "left")
    return j.select("business_id", *pack_codes(F.col("attributes")),
                    C.bin_right_closed(F.col("elevation"), ELEVATION_EDGES).alias("elevation_bin"))


def collapse_groups() -> list[tuple[str, list[tuple[str, str]]]]:
    """(attribute, [(one-hot column, level name)]) in one-hot column order."""
    groups = [(attr, [(f"{attr}_{suffix}", suffix) for _, suffix in levels]) for attr, levels in ONEHOT_LEVELS]
    groups.append(("price", [(f"price_{p}", p) for p in PRICE_LEVELS]))
    return groups


def collapse_one_hot(onehot: DataFrame) -> DataFrame:
    """One level per attribute: the first column holding the group's largest value; then its share."""
    items = []
    for attr, cols in collapse_groups():
        arr = F.array(*[F.col(c) for c, _ in cols])
        names = F.array(*[F.lit(n) for _, n in cols])
        level = F.element_at(names, F.array_position(arr, F.array_max(arr)).cast("int"))
        items.append(F.struct(F.lit(attr).alias("attribute"), level.alias("level")))
    long = onehot.select("business_id", F.explode(F.array(*items)).alias("x")).select(
        "business_id", "x.attribute", "x.level"
    )
    counts = long.groupBy("attribute", "level").agg(F.count(F.lit(1)).alias("n"))
    totals = long.groupBy("attribute").agg(F.count(F.lit(1)).alias("total"))
    shares = counts.join(totals, "attribute").select("attribute", "level", (F.col("n") / F.col("total")).alias("share"))
    return long.join(bounded_broadcast(shares, 100_000), ["attribute", "level"]).select(
        "business_id", "attribute", "level", "share"
    )


def elevation_bins(elevations: DataFrame, edges: Sequence[float] = ELEVATION_EDGES) -> DataFrame:
    e = business_elevations(elevations)
    return e.select("business_id", "elevation", C.bin_right_closed(F.col("elevation"), edges).alias("bin"))


STRING_CATEGORICALS = STRING_LEVELS
CATEGORICAL_COLUMNS = CATEGORICALS
