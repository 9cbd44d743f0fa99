"""Business-side jobs: loading, restaurant selection, feature tables and encoders.

Each job takes the folder holding the input tables and returns a DataFrame.
Jobs that publish a table write it (Parquet, train/test partitioned where
asked) into the session's shared folder and return it read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions import columns as C
from ratewise.functions.constants import FLAGS, REGIONS
from ratewise.operators import features as FE
from ratewise.operators import places
from ratewise.operators.ratings import normalized_ratings
from ratewise.plans.ratings_jobs import NORMALIZED_RATINGS_SQL, normalized_ratings_frame
from ratewise.session import cut_lineage, work_path
from ratewise.sources.tables import read_businesses, read_elevations, read_json_lines, write_and_reload, write_table

BUSINESS_COLUMNS = ["business_id", "name", "categories", "attributes", "review_count", "city"]

# DuckDB helpers: the portable hash draw and the restaurant keyword rule.
DRAW_SQL = "(CAST(concat('0x', substr(md5({s}), 1, 8)) AS BIGINT) / 4294967296.0)"
KEYWORD_SQL = """(contains(lower(categories), 'food') OR contains(lower(categories), 'restaurant')
    OR contains(lower(categories), 'bar') OR contains(lower(name), 'restaurant')
    OR contains(lower(name), 'cuisine'))"""
PREFIX_SQL = "len(list_filter(map_keys(attributes), lambda k: starts_with(k, 'Restaurant') OR starts_with(k, 'Alcohol'))) > 0"


def _flag_sql(name: str, missing: str = "NULL") -> str:
    return (f"CASE WHEN attributes['{name}'] = 'True' THEN 1.0 WHEN attributes['{name}'] = 'False' THEN 0.0 "
            f"ELSE {missing} END")


ELEVATION_SQL = "SELECT business_id, avg(elevation) AS elevation, count(*) AS lookups FROM elevations GROUP BY 1"

# Reference SQL for one elevation per business.
LOAD_ELEVATIONS_SQL = ELEVATION_SQL

# Reference SQL for restaurant selection (keyword rule only).
RESTAURANT_BUSINESSES_SQL = f"""
SELECT business_id, name, 'keyword' AS matched_by FROM businesses
WHERE attributes IS NOT NULL AND categories IS NOT NULL AND {KEYWORD_SQL}
"""

# Reference SQL for the flag encoding with missing values left null.
ENCODE_FLAGS_SQL = (
    "SELECT business_id, "
    + ", ".join(f"{_flag_sql(f)} AS {f}" for f in FLAGS)
    + ", CAST(" + " + ".join(f"(CASE WHEN attributes['{f}'] IN ('True', 'False') THEN 1 ELSE 0 END)" for f in FLAGS)
    + " AS INTEGER) AS n_known FROM businesses"
)

# Reference SQL for the seeded 80/20 split.
SPLIT_TRAIN_TEST_SQL = f"""
SELECT business_id, CASE WHEN {DRAW_SQL.format(s="concat('0:', business_id)")} <= 0.8 THEN 'train' ELSE 'test' END AS split
FROM businesses
"""

# Reference SQL for the compact feature table (its ratings come from the ratings SQL).
def compact_features_sql(ratings_sql: str) -> str:
    levels = ", ".join(
        f"CASE WHEN attributes['{a}'] <> 'None' THEN attributes['{a}'] END AS {a}"
        if a != "RestaurantsPriceRange2"
        else "CASE WHEN attributes['RestaurantsPriceRange2'] IN ('1','2','3','4') "
             "THEN CAST(attributes['RestaurantsPriceRange2'] AS INTEGER) END AS RestaurantsPriceRange2"
        for a in ["Alcohol", "NoiseLevel", "RestaurantsAttire", "RestaurantsPriceRange2", "WiFi"]
    )
    flags = ", ".join(f"{_flag_sql(f)} AS {f}" for f in FLAGS)
    split = f"CASE WHEN {DRAW_SQL.format(s="concat('0:', b.business_id)")} <= 0.8 THEN 'train' ELSE 'test' END"
    return f"""
WITH r AS ({ratings_sql}),
e AS ({ELEVATION_SQL})
SELECT b.business_id, b.categories, r.rating, e.elevation, {flags}, {levels}, {split} AS split
FROM businesses b LEFT JOIN r USING (business_id) LEFT JOIN e USING (business_id)
WHERE b.attributes IS NOT NULL AND b.categories IS NOT NULL AND {KEYWORD_SQL}
"""


def _compact_sql() -> str:
    return compact_features_sql(NORMALIZED_RATINGS_SQL)


def load_businesses(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed business table: trimmed name, attribute map, category list, known-attribute count."""
    out_dir = out_dir or work_path(spark, "businesses_loaded")
    return write_and_reload(typed_businesses(read_businesses(spark, tables_dir)), out_dir)


def typed_businesses(businesses: DataFrame) -> DataFrame:
    return businesses.select(
        "business_id", F.trim("name").alias("name"), "city", "state", "latitude", "longitude", "review_count",
        "is_open", "attributes",
        F.when(F.col("categories").isNotNull(), C.category_array(F.col("categories"))).alias("category_list"),
        FE.known_attribute_count(F.col("attributes")).cast("int").alias("n_attributes"),
    )


def rate_exported_businesses(spark: SparkSession, reviews_path: str, businesses_path: str, out_dir: str | None = None) -> DataFrame:
    """The rated business table from the JSON-lines exports of reviews and businesses.

    Broken lines go to a quarantine table beside it. Businesses without valid reviews have a null rating.
    """
    out_dir = out_dir or work_path(spark, "rated_businesses")
    reviews, broken_reviews = read_json_lines(spark, reviews_path, "reviews")
    businesses, broken_businesses = read_json_lines(spark, businesses_path, "businesses")
    broken = broken_reviews.withColumn("export", F.lit("reviews")).unionByName(broken_businesses.withColumn("export", F.lit("businesses")))
    write_table(broken, f"{out_dir}/quarantine")
    rated = typed_businesses(businesses).join(normalized_ratings(reviews), "business_id", "left")
    return write_and_reload(rated.select("business_id", "name", "city", "category_list", "n_attributes", "rating"), f"{out_dir}/businesses")


def load_elevations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.business_elevations(read_elevations(spark, tables_dir, ["business_id", "elevation"]))


def fill_missing_elevations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An elevation for every business, taken from the nearest geocoded place where its own lookup is missing."""
    businesses = read_businesses(spark, tables_dir, ["business_id", "latitude", "longitude"])
    known = read_elevations(spark, tables_dir, ["latitude", "longitude", "elevation"])
    return places.fill_elevations(businesses, load_elevations(spark, tables_dir), known)


def restaurants_on_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restaurants of a regional cuisine with their rating, their place and whether they are open."""
    where = read_businesses(spark, tables_dir, ["business_id", "latitude", "longitude", "is_open"])
    rated = regional_features_frame(spark, tables_dir).filter(F.col("cluster_label").isNotNull())
    return rated.select("business_id", "cluster_label", "rating").join(where, "business_id")


def nearest_rivals(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Each restaurant's nearest open competitors of the same cuisine and their ratings, to judge a location."""
    return places.nearest_rivals(cut_lineage(restaurants_on_map(spark, tables_dir)), k)


def restaurant_businesses(spark: SparkSession, tables_dir: str, with_other: bool = False) -> DataFrame:
    b = read_businesses(spark, tables_dir, ["business_id", "name", "categories", "attributes"])
    return FE.restaurant_businesses(b, with_other=with_other).select("business_id", "name", "matched_by")


def flatten_attributes(spark: SparkSession, tables_dir: str, pattern: str | None = None) -> DataFrame:
    return FE.flatten_attributes(read_businesses(spark, tables_dir, ["business_id", "attributes"]), pattern)


def encode_flags(spark: SparkSession, tables_dir: str, missing=None) -> DataFrame:
    return FE.encode_flags(read_businesses(spark, tables_dir, ["business_id", "attributes"]), missing)


def expand_attribute_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.expand_attribute_groups(read_businesses(spark, tables_dir, ["business_id", "attributes"]))


def split_train_test(spark: SparkSession, tables_dir: str, seed: int = 0, train: float = 0.8,
                     out_dir: str | None = None) -> DataFrame:
    """Seeded per-business 80/20 split, written partitioned by split."""
    out_dir = out_dir or work_path(spark, "splits")
    b = read_businesses(spark, tables_dir, ["business_id"])
    return write_and_reload(b.select("business_id", FE.split_column(F.col("business_id"), seed, train).alias("split")),
                            out_dir, partition_by=["split"])


def _inputs(spark: SparkSession, tables_dir: str):
    b = read_businesses(spark, tables_dir, ["business_id", "name", "categories", "attributes"])
    e = read_elevations(spark, tables_dir, ["business_id", "elevation"])
    return b, normalized_ratings_frame(spark, tables_dir), e


def business_features_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The compact feature table as a lazy frame."""
    b, r, e = _inputs(spark, tables_dir)
    return FE.compact_features(FE.restaurant_businesses(b), r, e).select(*FE.COMPACT_COLUMNS, "split")


def build_business_features(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compact feature table written as train and test outputs (partitioned by split)."""
    out_dir = out_dir or work_path(spark, "features")
    return write_and_reload(business_features_frame(spark, tables_dir), out_dir, partition_by=["split"])


def regional_features_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    b, r, e = _inputs(spark, tables_dir)
    return FE.regional_features(b, r, e)


def build_regional_cluster_features(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Regional-cluster feature table and its category-to-cluster map."""
    out_dir = out_dir or work_path(spark, "regional_features")
    write_table(FE.category_cluster_map(REGIONS, spark), os.path.join(out_dir, "category_map"))
    return write_and_reload(regional_features_frame(spark, tables_dir), os.path.join(out_dir, "features"),
                            partition_by=["split"])


def onehot_features_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    b, r, e = _inputs(spark, tables_dir)
    return FE.onehot_features(b, r, e)


def build_onehot_features(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or work_path(spark, "onehot_features")
    return write_and_reload(onehot_features_frame(spark, tables_dir), out_dir)


def frequency_encode(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Shares fitted on train rows (stored for scoring), applied to every feature row."""
    out_dir = out_dir or work_path(spark, "frequency_shares")
    feats = business_features_frame(spark, tables_dir)
    shares = write_and_reload(FE.frequency_shares(feats, FE.CATEGORICALS, F.col("split") == "train"), out_dir)
    return FE.frequency_encode_long(feats, shares, FE.CATEGORICALS)


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    oh = onehot_features_frame(spark, tables_dir).withColumn("elevation", F.coalesce("elevation", F.lit(0.0)))
    train = FE.split_column(F.col("business_id")) == F.lit("train")
    return FE.standardize_long(oh, FE.onehot_int_columns() + ["elevation"], train)


def elevation_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.elevation_bins(read_elevations(spark, tables_dir, ["business_id", "elevation"]))


def pack_attribute_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.pack_attribute_flags(read_businesses(spark, tables_dir, ["business_id", "attributes"]),
                                   read_elevations(spark, tables_dir, ["business_id", "elevation"]))


def impute_features(spark: SparkSession, tables_dir: str, strategy: str = "mean") -> DataFrame:
    return FE.impute_long(business_features_frame(spark, tables_dir), ["elevation"] + FLAGS, strategy)


def collapse_one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.collapse_one_hot(onehot_features_frame(spark, tables_dir))



# Reference SQL for elevation bins.
ELEVATION_BINS_SQL = f"""
WITH e AS ({ELEVATION_SQL})
SELECT business_id, elevation,
       CASE WHEN elevation > -50 AND elevation <= 250 THEN 1 WHEN elevation > 250 AND elevation <= 500 THEN 2
            WHEN elevation > 500 AND elevation <= 750 THEN 3 WHEN elevation > 750 AND elevation <= 1000 THEN 4
            WHEN elevation > 1000 AND elevation <= 1250 THEN 5 WHEN elevation > 1250 AND elevation <= 3000 THEN 6
       END AS bin
FROM e
"""

# Reference SQL for the typed business table.
LOAD_BUSINESSES_SQL = """
SELECT business_id, trim(name) AS name, city, state, latitude, longitude, review_count, is_open, attributes,
       CASE WHEN categories IS NOT NULL THEN
            list_filter(list_transform(string_split(categories, ','), lambda x: trim(x)), lambda x: x <> '') END
            AS category_list,
       CAST(coalesce(len(list_filter(map_values(attributes), lambda v: v IS DISTINCT FROM 'None')), 0) AS INTEGER)
            AS n_attributes
FROM businesses
"""

# Reference SQL for the long form of the attribute map.
FLATTEN_ATTRIBUTES_SQL = """
SELECT business_id, unnest(map_keys(attributes)) AS attribute, unnest(map_values(attributes)) AS value
FROM businesses WHERE attributes IS NOT NULL
"""


# Reference SQL for the compact feature table.
BUILD_BUSINESS_FEATURES_SQL = _compact_sql()


def regional_features_sql(ratings_sql: str) -> str:
    """Reference SQL for the regional-cluster feature table."""
    regions = ", ".join(f"('{r}', {i})" for i, r in enumerate(REGIONS))
    cats = "list_distinct(list_filter(list_transform(string_split(categories, ','), lambda x: trim(x)), lambda x: x <> ''))"
    base = compact_features_sql(ratings_sql).replace(
        f"WHERE b.attributes IS NOT NULL AND b.categories IS NOT NULL AND {KEYWORD_SQL}",
        f"WHERE b.attributes IS NOT NULL AND b.categories IS NOT NULL AND ({KEYWORD_SQL} OR {PREFIX_SQL})",
    )
    return f"""
WITH feats AS ({base}),
regions(region, label) AS (VALUES {regions}),
kc AS (SELECT business_id, unnest({cats}) AS category FROM feats),
rc AS (SELECT category, count(*) AS n FROM kc JOIN regions ON kc.category = regions.region GROUP BY 1),
ranked AS (SELECT kc.business_id, regions.label,
                  row_number() OVER (PARTITION BY kc.business_id ORDER BY rc.n DESC, kc.category) AS rn
           FROM kc JOIN rc USING (category) JOIN regions ON kc.category = regions.region)
SELECT feats.* EXCLUDE (split), CAST(ranked.label AS INTEGER) AS cluster_label, feats.split
FROM feats LEFT JOIN ranked ON feats.business_id = ranked.business_id AND ranked.rn = 1
"""


# Reference SQL for the regional-cluster feature table.
BUILD_REGIONAL_CLUSTER_FEATURES_SQL = regional_features_sql(NORMALIZED_RATINGS_SQL)


def _onehot_sql() -> str:
    from ratewise.functions.constants import FLAGS, GROUP_KEYS, ONEHOT_LEVELS, PRICE_LEVELS

    cols = [f"CASE WHEN attributes['{f}'] = 'True' THEN 1 ELSE 0 END AS {f}" for f in FLAGS]
    for attr, levels in ONEHOT_LEVELS:
        cols += [f"CASE WHEN attributes['{attr}'] = '{lv}' THEN 1 ELSE 0 END AS {attr}_{sfx}" for lv, sfx in levels]
    cols += [f"CASE WHEN attributes['RestaurantsPriceRange2'] = '{p}' THEN 1 ELSE 0 END AS price_{p}" for p in PRICE_LEVELS]
    for grp, keys in GROUP_KEYS:
        cols += [f"CASE WHEN regexp_matches(coalesce(attributes['{grp}'], ''), '''{k}'':\\s*True') THEN 1 ELSE 0 END "
                 f"AS {grp}_{k}" for k in keys]
    return f"""
WITH r AS ({NORMALIZED_RATINGS_SQL}),
e AS ({ELEVATION_SQL})
SELECT b.business_id, b.categories, r.rating, e.elevation, {", ".join(cols)}
FROM businesses b LEFT JOIN r USING (business_id) LEFT JOIN e USING (business_id)
WHERE b.attributes IS NOT NULL AND ({KEYWORD_SQL.replace('categories', "coalesce(categories, '')")} OR {PREFIX_SQL})
"""


# Reference SQL for the one-hot feature table.
BUILD_ONEHOT_FEATURES_SQL = _onehot_sql()


def _groups_sql() -> str:
    from ratewise.functions.constants import GROUP_KEYS

    rows = []
    for grp, keys in GROUP_KEYS:
        for k in keys:
            v = f"attributes['{grp}']"
            rows.append(f"""SELECT business_id, '{grp}' AS grp, '{k}' AS item,
  CASE WHEN starts_with({v}, '{{') AND regexp_matches({v}, '''{k}'':\\s*True\\b') THEN 1.0
       WHEN starts_with({v}, '{{') AND regexp_matches({v}, '''{k}'':\\s*False\\b') THEN 0.0 END AS flag FROM businesses""")
    return "\nUNION ALL\n".join(rows)


# Reference SQL for the group flags in long form.
EXPAND_ATTRIBUTE_GROUPS_SQL = _groups_sql()


def _frequency_sql() -> str:
    cols = ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in FE.CATEGORICALS)
    names = ", ".join(FE.CATEGORICALS)
    return f"""
WITH f AS ({BUILD_BUSINESS_FEATURES_SQL}),
l AS (SELECT business_id, split, attribute, level
      FROM (SELECT business_id, split, {cols} FROM f) UNPIVOT INCLUDE NULLS (level FOR attribute IN ({names}))),
n AS (SELECT attribute, level, count(*) AS n FROM l WHERE split = 'train' AND level IS NOT NULL GROUP BY 1, 2),
t AS (SELECT attribute, count(*) AS total FROM l WHERE split = 'train' AND level IS NOT NULL GROUP BY 1),
s AS (SELECT attribute, level, n / total AS share FROM n JOIN t USING (attribute))
SELECT l.business_id, l.attribute, l.level, s.share FROM l LEFT JOIN s USING (attribute, level)
"""


# Reference SQL for frequency-encoded categoricals.
FREQUENCY_ENCODE_SQL = _frequency_sql()


def _impute_sql() -> str:
    cols = ", ".join(["elevation"] + FLAGS)
    return f"""
WITH f AS ({BUILD_BUSINESS_FEATURES_SQL}),
l AS (SELECT business_id, feature, value
      FROM (SELECT business_id, {cols} FROM f) UNPIVOT INCLUDE NULLS (value FOR feature IN ({cols}))),
m AS (SELECT feature, coalesce(avg(value), 0) AS fill FROM l GROUP BY 1)
SELECT business_id, feature, coalesce(value, fill) AS value, value IS NULL AS was_missing FROM l JOIN m USING (feature)
"""


# Reference SQL for mean imputation of the numeric features.
IMPUTE_FEATURES_SQL = _impute_sql()


def _pack_sql() -> str:
    from ratewise.functions.constants import PACK_BITS

    codes = []
    for attr, kind, items in PACK_BITS:
        if kind == "level":
            terms = [f"CASE WHEN attributes['{attr}'] = '{it}' THEN {1 << i} ELSE 0 END" for i, it in enumerate(items)]
        else:
            v = f"attributes['{attr}']"
            terms = [f"CASE WHEN starts_with({v}, '{{') AND regexp_matches({v}, '''{it}'':\\s*True\\b') THEN {1 << i} ELSE 0 END"
                     for i, it in enumerate(items)]
        codes.append(f"CAST(coalesce({' + '.join(terms)}, 0) AS INTEGER) AS {attr}")
    return f"""
WITH e AS ({ELEVATION_BINS_SQL})
SELECT b.business_id, {", ".join(codes)}, e.bin AS elevation_bin
FROM businesses b LEFT JOIN e USING (business_id) WHERE b.attributes IS NOT NULL
"""


# Reference SQL for the packed attribute codes.
PACK_ATTRIBUTE_FLAGS_SQL = _pack_sql()


def _standardize_sql() -> str:
    cols = FE.onehot_int_columns() + ["elevation"]
    names = ", ".join(cols)
    casts = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in cols if c != "elevation")
    return f"""
WITH o AS ({BUILD_ONEHOT_FEATURES_SQL}),
x AS (SELECT business_id, {casts}, coalesce(elevation, 0.0) AS elevation,
             {DRAW_SQL.format(s="concat('0:', business_id)")} <= 0.8 AS train FROM o),
l AS (SELECT business_id, train, feature, value FROM x UNPIVOT (value FOR feature IN ({names}))),
s AS (SELECT feature, avg(value) AS mu, stddev_pop(value) AS sd FROM l WHERE train GROUP BY 1)
SELECT business_id, feature, CASE WHEN sd = 0 THEN 0.0 ELSE (value - mu) / sd END AS z FROM l JOIN s USING (feature)
"""


# Reference SQL for z-scored one-hot features.
STANDARDIZE_FEATURES_SQL = _standardize_sql()


def _collapse_sql() -> str:
    parts = []
    for attr, cols in FE.collapse_groups():
        top = f"greatest({', '.join(c for c, _ in cols)})"
        case = " ".join(f"WHEN {c} = {top} THEN '{name}'" for c, name in cols)
        parts.append(f"SELECT business_id, '{attr}' AS attribute, CASE {case} END AS level FROM o")
    return f"""
WITH o AS ({BUILD_ONEHOT_FEATURES_SQL}),
l AS ({' UNION ALL '.join(parts)}),
n AS (SELECT attribute, level, count(*) AS n FROM l GROUP BY 1, 2),
t AS (SELECT attribute, count(*) AS total FROM l GROUP BY 1)
SELECT l.business_id, l.attribute, l.level, n.n / t.total AS share
FROM l JOIN n USING (attribute, level) JOIN t USING (attribute)
"""


# Reference SQL for collapsed one-hot groups with their shares.
COLLAPSE_ONE_HOT_SQL = _collapse_sql()
