"""Category taxonomy jobs: vocabulary, phrase vectors, distances, clusters, matching."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.constants import REGIONS
from ratewise.operators import taxonomy as T
from ratewise.operators.dendrogram import merge_tree
from ratewise.operators.features import COMPACT_COLUMNS
from ratewise.operators.profile import category_counts
from ratewise.operators.requests import parse_requests
from ratewise.plans.business_jobs import business_features_frame
from ratewise.plans.profile_jobs import frequent_categories_frame
from ratewise.session import work_path
from ratewise.sources.tables import read_businesses, read_listings, read_requests, read_token_vectors, write_and_reload, write_table


def clusterable_categories(spark: SparkSession, tables_dir: str, min_count: int = 100) -> DataFrame:
    return T.clusterable_categories(frequent_categories_frame(spark, tables_dir, min_count))


def phrase_vectors_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = read_businesses(spark, tables_dir, ["categories"])
    return T.phrase_vectors(T.category_phrases(b), read_token_vectors(spark, tables_dir))


def cache_category_phrase_vectors(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Phrase vectors of every category and regional name, written for request-time matching."""
    out_dir = out_dir or work_path(spark, "phrase_vectors")
    return write_and_reload(phrase_vectors_frame(spark, tables_dir), out_dir)


def clusterable_vectors(spark: SparkSession, tables_dir: str, min_count: int = 100) -> DataFrame:
    """Clusterable categories with a nonzero phrase vector."""
    from ratewise.functions.columns import nonzero_vector

    cats = clusterable_categories(spark, tables_dir, min_count)
    vecs = phrase_vectors_frame(spark, tables_dir).withColumnRenamed("phrase", "category")
    return cats.join(vecs, "category").filter(nonzero_vector(F.col("vector"))).select("category", "vector")


def category_pairwise_distances(spark: SparkSession, tables_dir: str, min_count: int = 100) -> DataFrame:
    return T.pairwise_distances(clusterable_vectors(spark, tables_dir, min_count))


def single_linkage_category_groups(spark: SparkSession, tables_dir: str, threshold: float = 0.32,
                                   min_count: int = 100) -> DataFrame:
    vecs = clusterable_vectors(spark, tables_dir, min_count)
    return T.single_linkage_groups(vecs.select("category"), T.pairwise_distances(vecs), threshold)


def complete_linkage_category_clusters(spark: SparkSession, tables_dir: str, k: int = 48, min_count: int = 100,
                                       out_dir: str | None = None) -> DataFrame:
    """Complete-linkage clusters of category phrase vectors, written as the category-to-cluster map."""
    out_dir = out_dir or work_path(spark, "phrase_category_map")
    vecs = T.cut_lineage(clusterable_vectors(spark, tables_dir, min_count))
    clusters = T.complete_linkage_clusters(vecs.select("category"), T.pairwise_distances(vecs), k)
    return write_and_reload(clusters, out_dir)


def cluster_representatives(spark: SparkSession, tables_dir: str, k: int = 48, min_count: int = 100) -> DataFrame:
    from ratewise.functions.columns import distinct_categories

    catmap = complete_linkage_category_clusters(spark, tables_dir, k, min_count)
    listed = business_features_frame(spark, tables_dir).select(
        F.explode(distinct_categories(F.col("categories"))).alias("category")
    )
    return T.cluster_representatives(catmap, listed)


def category_rating_matrix(spark: SparkSession, tables_dir: str, min_count: int = 100) -> DataFrame:
    return T.rating_matrix(business_features_frame(spark, tables_dir), clusterable_categories(spark, tables_dir, min_count))


def category_svd_factors(spark: SparkSession, tables_dir: str, k: int = 32, min_count: int = 100) -> DataFrame:
    clusterable = T.cut_lineage(clusterable_categories(spark, tables_dir, min_count))
    matrix = T.cut_lineage(T.rating_matrix(business_features_frame(spark, tables_dir), clusterable))
    return T.svd_factors(matrix, clusterable, k)


def svd_category_clusters(spark: SparkSession, tables_dir: str, k: int = 32, clusters: int = 32,
                          min_count: int = 100) -> DataFrame:
    """Complete-linkage clusters (cosine distance) of the categories' SVD factor vectors."""
    factors = T.cut_lineage(category_svd_factors(spark, tables_dir, k, min_count))
    vecs = T.factor_vectors(factors).filter(F.exists("vector", lambda x: x != 0))
    vecs = T.cut_lineage(vecs)
    return T.complete_linkage_clusters(vecs.select("category"), T.pairwise_distances(vecs), clusters)


def build_svd_cluster_features(spark: SparkSession, tables_dir: str, k: int = 32, clusters: int = 32,
                               min_count: int = 100, out_dir: str | None = None) -> DataFrame:
    """Compact features labelled by SVD category clusters (most frequent mapped category wins)."""
    out_dir = out_dir or work_path(spark, "svd_features")
    catmap = write_and_reload(svd_category_clusters(spark, tables_dir, k, clusters, min_count),
                              os.path.join(out_dir, "category_map"))
    feats = business_features_frame(spark, tables_dir)
    counts = category_counts(read_businesses(spark, tables_dir, ["name", "categories"]))
    labelled = T.assign_cluster(feats, catmap, counts).select(*COMPACT_COLUMNS, "cluster_label", "split")
    return write_and_reload(labelled, os.path.join(out_dir, "features"), partition_by=["split"])


def svd_category_map(spark: SparkSession, tables_dir: str, k: int = 32, clusters: int = 32, min_count: int = 100,
                     out_dir: str | None = None) -> DataFrame:
    """Clusters of the categories that rated listings share, learned from which listings rate well.

    A category is its part in the strongest factors of the listing-by-category
    rating matrix. The map is written, as feature tables and matching need it.
    """
    # Listings may repeat an id, so every row gets a number of its own, which the written table fixes.
    listings = T.cut_lineage(read_listings(spark, tables_dir).withColumn("business_id", F.monotonically_increasing_id()))
    common = category_counts(listings).filter(F.col("businesses") > min_count)
    vocabulary = T.cut_lineage(T.clusterable_categories(common))
    factors = T.svd_factors(T.cut_lineage(T.rating_matrix(listings, vocabulary)), vocabulary, k)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    vectors = T.cut_lineage(T.factor_vectors(factors).filter(length >= 1e-6))
    distances = T.pairwise_distances(vectors).withColumn("distance", F.round("distance", 6))
    labels = T.complete_linkage_clusters(vectors.select("category"), distances, clusters)
    catmap = labels.join(vocabulary, "category").select("category", F.col("businesses").alias("listings"), "cluster_label", "cluster_size")
    return write_and_reload(catmap, out_dir or work_path(spark, "svd_category_map"))


def category_merge_tree(spark: SparkSession, tables_dir: str, min_count: int = 100) -> DataFrame:
    """Which common categories are closest in meaning, and which groups join next: every merge of single linkage.

    Cutting the tree at a distance gives the groups of categories that are linked up to it.
    """
    common = category_counts(read_listings(spark, tables_dir).withColumn("business_id", F.monotonically_increasing_id()))
    names = common.filter(F.col("businesses") > min_count).select(F.col("category").alias("phrase"))
    vectors = T.cut_lineage(T.phrase_vectors(names, read_token_vectors(spark, tables_dir)))
    return merge_tree(T.pairwise_distances(vectors, "phrase").withColumn("distance", F.round("distance", 6)))


def category_nearest_neighbors(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return T.nearest_neighbors(phrase_vectors_frame(spark, tables_dir), k)


def candidates_with_vectors(spark: SparkSession, tables_dir: str, labels: dict[str, int]) -> list[tuple[str, int, list[float]]]:
    """The names of a small list of clusters with their labels and phrase vectors."""
    names = spark.createDataFrame([(r,) for r in labels], "phrase string")
    vecs = {r["phrase"]: list(r["vector"]) for r in T.phrase_vectors(names, read_token_vectors(spark, tables_dir)).collect()}
    return [(r, i, vecs[r]) for r, i in labels.items()]


def match_categories(spark: SparkSession, tables_dir: str, parsed: DataFrame, labels: dict[str, int] | None = None) -> DataFrame:
    """Per ok request: best match by phrase-vector cosine, or status 'unknown'.

    `labels` names the clusters to match; without it, these are the regional cuisines.
    """
    labels = {r: i for i, r in enumerate(REGIONS)} if labels is None else labels
    ok = parsed.filter(F.col("status") == "ok").select("request_id", "category")
    pieces = T.piece_vectors(ok, "request_id", "category", read_token_vectors(spark, tables_dir))
    best = T.best_candidate(pieces, "request_id", candidates_with_vectors(spark, tables_dir, labels))
    j = ok.select("request_id").join(best, "request_id", "left")
    return j.select("request_id", "matched", "cluster_label", "similarity",
                    F.when(F.col("matched").isNotNull(), F.lit("matched")).otherwise(F.lit("unknown")).alias("status"))


def parse_profile_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_requests(read_requests(spark, tables_dir)).drop("body")


def match_request_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_categories(spark, tables_dir, parse_requests(read_requests(spark, tables_dir)))


def _json_flag(name: str) -> str:
    p = f"'$.Attributes.{name}'"
    return (f"CASE WHEN ok AND json_type(body, {p}) = 'BOOLEAN' THEN "
            f"CASE WHEN CAST(json_extract(body, {p}) AS BOOLEAN) THEN 1.0 ELSE 0.0 END END AS {name}")


def _json_level(name: str) -> str:
    p = f"'$.Attributes.{name}'"
    return (f"CASE WHEN ok AND json_type(body, {p}) = 'VARCHAR' AND json_extract_string(body, {p}) <> 'na' "
            f"THEN json_extract_string(body, {p}) END AS {name}")


def _parse_sql() -> str:
    from ratewise.functions.constants import FLAGS

    price = "'$.Attributes.RestaurantsPriceRange2'"
    elev = "'$.Attributes.elevation'"
    numeric = "('BIGINT', 'UBIGINT', 'DOUBLE')"
    cols = [_json_flag(f) for f in FLAGS] + [_json_level(a) for a in ["Alcohol", "NoiseLevel", "RestaurantsAttire"]]
    cols.append(f"""CASE WHEN ok AND (json_type(body, {price}) IN {numeric} OR json_type(body, {price}) = 'VARCHAR')
         AND try_cast(json_extract_string(body, {price}) AS DOUBLE) IN (1, 2, 3, 4)
         THEN CAST(try_cast(json_extract_string(body, {price}) AS DOUBLE) AS INTEGER) END AS RestaurantsPriceRange2""")
    cols.append(_json_level("WiFi"))
    cols.append(f"CASE WHEN ok AND json_type(body, {elev}) IN {numeric} "
                f"THEN CAST(json_extract_string(body, {elev}) AS DOUBLE) END AS elevation")
    return f"""
WITH p AS (SELECT request_id, received_at,
                  CASE WHEN json_valid(body) THEN body END AS body,
                  coalesce(json_valid(body) AND json_type(body, '$.Attributes') = 'OBJECT', false) AS ok
           FROM requests)
SELECT request_id, received_at, CASE WHEN ok THEN 'ok' ELSE 'bad_body' END AS status,
       CASE WHEN ok AND json_type(body, '$.Category') = 'VARCHAR'
            THEN nullif(trim(json_extract_string(body, '$.Category')), '') END AS category,
       {", ".join(cols)}
FROM p
"""


# Reference SQL for parsed profile requests.
PARSE_PROFILE_REQUESTS_SQL = _parse_sql()


def _region_values_sql() -> str:
    return ", ".join(f"('{r}', {i})" for i, r in enumerate(REGIONS))


def phrase_vectors_sql(phrases_sql: str, dim: int = 64) -> str:
    """CTE parts: `vec(phrase, vector, known_tokens)` and its long form `vl(phrase, i, v)` for `phrases(phrase)`."""
    return f"""
phrases AS ({phrases_sql}),
tvl AS (SELECT token, unnest(vector) AS x, unnest(range(1, len(vector) + 1)) AS i FROM token_vectors),
toks AS (SELECT phrase, unnest(regexp_extract_all(lower(phrase), '[\\p{{L}}\\p{{N}}]+')) AS token FROM phrases),
nt AS (SELECT p.phrase, count(t.token) AS n_tokens, count(tv.token) AS known
       FROM phrases p LEFT JOIN toks t USING (phrase) LEFT JOIN token_vectors tv ON tv.token = t.token GROUP BY 1),
sums AS (SELECT t.phrase, tvl.i, sum(CAST(tvl.x AS DOUBLE)) AS s FROM toks t JOIN tvl USING (token) GROUP BY 1, 2),
idx AS (SELECT unnest(range(1, {dim + 1})) AS i),
vl AS (SELECT nt.phrase, idx.i,
              CAST(CAST(CASE WHEN nt.n_tokens > 0 THEN coalesce(sums.s, 0) / nt.n_tokens ELSE 0 END AS FLOAT) AS DOUBLE) AS v
       FROM nt CROSS JOIN idx LEFT JOIN sums ON sums.phrase = nt.phrase AND sums.i = idx.i),
vec AS (SELECT vl.phrase, list(CAST(vl.v AS FLOAT) ORDER BY vl.i) AS vector, CAST(any_value(nt.known) AS INTEGER) AS known_tokens
        FROM vl JOIN nt USING (phrase) GROUP BY vl.phrase),
norms AS (SELECT phrase, sqrt(sum(v * v)) AS nrm FROM vl GROUP BY 1)"""


# Reference SQL for the phrase-vector table.
CACHE_CATEGORY_PHRASE_VECTORS_SQL = f"""
WITH regions(region, label) AS (VALUES {_region_values_sql()}),
{phrase_vectors_sql(
    "SELECT DISTINCT trim(c) AS phrase FROM (SELECT unnest(string_split(categories, ',')) AS c FROM businesses "
    "WHERE categories IS NOT NULL) WHERE trim(c) <> '' UNION SELECT region FROM regions")}
SELECT phrase, vector, known_tokens FROM vec
"""

# Reference SQL for matching request categories to regional names.
MATCH_REQUEST_CATEGORY_SQL = f"""
WITH parsed AS ({PARSE_PROFILE_REQUESTS_SQL}),
ok AS (SELECT request_id, category FROM parsed WHERE status = 'ok'),
pieces AS (SELECT DISTINCT request_id, trim(p) AS phrase
           FROM (SELECT request_id, unnest(string_split(category, ',')) AS p FROM ok WHERE category IS NOT NULL)
           WHERE trim(p) <> ''),
regions(region, label) AS (VALUES {_region_values_sql()}),
{phrase_vectors_sql("SELECT phrase FROM pieces UNION SELECT region FROM regions")},
sims AS (SELECT pc.request_id, r.region, r.label, sum(a.v * b.v) / (na.nrm * nb.nrm) AS sim
         FROM pieces pc JOIN norms na ON na.phrase = pc.phrase CROSS JOIN regions r
         JOIN norms nb ON nb.phrase = r.region
         JOIN vl a ON a.phrase = pc.phrase JOIN vl b ON b.phrase = r.region AND b.i = a.i
         WHERE na.nrm > 0 AND nb.nrm > 0
         GROUP BY pc.request_id, pc.phrase, r.region, r.label, na.nrm, nb.nrm),
best AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY round(sim, 12) DESC, region) AS rn FROM sims)
SELECT ok.request_id, best.region AS matched, CAST(best.label AS INTEGER) AS cluster_label, best.sim AS similarity,
       CASE WHEN best.region IS NULL THEN 'unknown' ELSE 'matched' END AS status
FROM ok LEFT JOIN best ON best.request_id = ok.request_id AND best.rn = 1
"""


def _clusterable_sql(min_count: int = 100) -> str:
    from ratewise.functions.constants import NON_CLUSTER_CATEGORIES
    from ratewise.plans.profile_jobs import frequent_categories_sql

    excluded = ", ".join("'" + c + "'" for c in list(REGIONS) + list(NON_CLUSTER_CATEGORIES))
    return f"""
WITH fc AS ({frequent_categories_sql(min_count)}),
k AS (SELECT category, businesses FROM fc WHERE category NOT IN ({excluded}))
SELECT category, businesses, CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS idx FROM k
"""


# Reference SQL for the categories eligible for learned clustering.
CLUSTERABLE_CATEGORIES_SQL = _clusterable_sql()


def _rating_matrix_sql() -> str:
    from ratewise.plans.business_jobs import BUILD_BUSINESS_FEATURES_SQL
    from ratewise.plans.profile_jobs import CATS_SQL

    return f"""
WITH cc AS ({CLUSTERABLE_CATEGORIES_SQL}),
f AS ({BUILD_BUSINESS_FEATURES_SQL}),
e AS (SELECT business_id, rating, unnest({CATS_SQL}) AS category FROM f WHERE rating IS NOT NULL)
SELECT e.business_id, e.category, cc.idx, e.rating AS value FROM e JOIN cc USING (category)
"""


# Reference SQL for the business-by-category rating matrix.
CATEGORY_RATING_MATRIX_SQL = _rating_matrix_sql()


def _pair_sql() -> str:
    return f"""
WITH cc AS ({CLUSTERABLE_CATEGORIES_SQL}),
{phrase_vectors_sql("SELECT category AS phrase FROM cc")},
nz AS (SELECT phrase, nrm FROM norms WHERE nrm > 0),
pairs AS (SELECT a.phrase AS l, b.phrase AS r, a.nrm AS na, b.nrm AS nb FROM nz a JOIN nz b ON a.phrase < b.phrase),
dots AS (SELECT pairs.l, pairs.r, sum(x.v * y.v) / (pairs.na * pairs.nb) AS c
         FROM pairs JOIN vl x ON x.phrase = pairs.l JOIN vl y ON y.phrase = pairs.r AND y.i = x.i
         GROUP BY pairs.l, pairs.r, pairs.na, pairs.nb)"""


# Reference SQL for cosine distances between clusterable categories.
CATEGORY_PAIRWISE_DISTANCES_SQL = f"""{_pair_sql()}
SELECT l AS "left", r AS "right", 1 - c AS distance FROM dots
"""

# Reference SQL for single-linkage groups at distance 0.32 (reachability by a recursive query).
SINGLE_LINKAGE_CATEGORY_GROUPS_SQL = f"""{_pair_sql().replace("WITH cc AS", "WITH RECURSIVE cc AS", 1)},
nodes AS (SELECT phrase AS node FROM nz),
edges AS (SELECT l AS a, r AS b FROM dots WHERE 1 - c <= 0.32 UNION SELECT r, l FROM dots WHERE 1 - c <= 0.32),
reach(node, other) AS (SELECT node, node FROM nodes
                       UNION SELECT reach.node, edges.b FROM reach JOIN edges ON edges.a = reach.other),
g AS (SELECT node, min(other) AS group_id FROM reach GROUP BY 1)
SELECT node AS category, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM g
"""

# Reference SQL for the five nearest phrases of every phrase.
CATEGORY_NEAREST_NEIGHBORS_SQL = f"""
WITH regions(region, label) AS (VALUES {_region_values_sql()}),
{phrase_vectors_sql(
    "SELECT DISTINCT trim(c) AS phrase FROM (SELECT unnest(string_split(categories, ',')) AS c FROM businesses "
    "WHERE categories IS NOT NULL) WHERE trim(c) <> '' UNION SELECT region FROM regions")},
nz AS (SELECT phrase, nrm FROM norms WHERE nrm > 0),
sims AS (SELECT a.phrase, b.phrase AS neighbor, sum(x.v * y.v) / (a.nrm * b.nrm) AS similarity
         FROM nz a JOIN nz b ON a.phrase <> b.phrase JOIN vl x ON x.phrase = a.phrase
         JOIN vl y ON y.phrase = b.phrase AND y.i = x.i GROUP BY a.phrase, b.phrase, a.nrm, b.nrm),
r AS (SELECT *, row_number() OVER (PARTITION BY phrase ORDER BY round(similarity, 6) DESC, neighbor) AS rank FROM sims)
SELECT phrase, CAST(rank AS INTEGER) AS rank, neighbor, similarity FROM r WHERE rank <= 5
"""
