"""Category taxonomy: phrase vectors, distances, linkage clusters and SVD factors.

Everything here works on the category vocabulary, whose size is set by the
frequency threshold and not by the number of reviews. Linkage runs as
DataFrame rounds (nearest neighbour per cluster, merge of mutual pairs,
complete-linkage update by `groupBy.max`), writing each round's state to the
shared folder so the plan stays flat; connected components run as min-label
propagation.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions import columns as C
from ratewise.functions.constants import NON_CLUSTER_CATEGORIES, REGIONS
from ratewise.session import bounded_broadcast, cut_lineage

VECTOR_DIM = 64
TOKEN_TABLE_MAX_ROWS = 1_000_000


def _zeros(dim: int) -> Column:
    return F.array_repeat(F.lit(0.0), dim)


def phrase_vectors(phrases: DataFrame, token_vectors: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    """phrase -> vector (mean of its token vectors, unknown tokens as zeros), known_tokens.

    Tokens are lower-cased maximal runs of letters and digits. The token
    table is joined after a size check (it is a fixed word list).
    """
    toks = phrases.select("phrase", F.posexplode_outer(C.phrase_tokens(F.col("phrase"))).alias("pos", "token"))
    tv = bounded_broadcast(token_vectors.select("token", "vector"), TOKEN_TABLE_MAX_ROWS)
    j = toks.join(tv, "token", "left")
    summed = j.groupBy("phrase").agg(
        F.count("token").alias("n_tokens"),
        F.count("vector").alias("known_tokens"),
        F.collect_list(F.transform("vector", lambda x: x.cast("double"))).alias("vs"),
    )
    total = F.aggregate("vs", _zeros(dim), lambda acc, v: F.zip_with(acc, v, lambda a, b: a + b))
    mean = F.when(F.col("n_tokens") > 0, F.transform(total, lambda x: x / F.col("n_tokens"))).otherwise(_zeros(dim))
    return summed.select(
        "phrase", F.transform(mean, lambda x: x.cast("float")).alias("vector"),
        F.col("known_tokens").cast("int").alias("known_tokens"),
    )


def category_phrases(businesses: DataFrame, extra: Sequence[str] = REGIONS) -> DataFrame:
    """Distinct trimmed categories of all businesses plus the extra names."""
    spark = businesses.sparkSession
    cats = businesses.select(F.explode(C.category_array(F.col("categories"))).alias("phrase"))
    more = spark.createDataFrame([(p,) for p in extra], "phrase string")
    return cats.unionByName(more).distinct()


def clusterable_categories(frequent: DataFrame, excluded: Sequence[str] = tuple(REGIONS) + tuple(NON_CLUSTER_CATEGORIES)) -> DataFrame:
    """Frequent categories minus the excluded names, indexed 0.. in ascending order."""
    spark = frequent.sparkSession
    drop = spark.createDataFrame([(e,) for e in excluded], "category string")
    kept = frequent.select("category", "businesses").join(F.broadcast(drop), "category", "left_anti")
    # Vocabulary-sized: one ordered window over it is cheap.
    return kept.withColumn("idx", (F.row_number().over(Window.orderBy("category")) - 1).cast("int"))


def pairwise_distances(vectors: DataFrame, name: str = "category", vec: str = "vector") -> DataFrame:
    """1 - cosine for each unordered pair (left < right) of nonzero vectors."""
    v = vectors.filter(C.nonzero_vector(F.col(vec))).select(F.col(name).alias("n"), F.col(vec).alias("v"))
    a = v.select(F.col("n").alias("left"), F.col("v").alias("va"))
    b = v.select(F.col("n").alias("right"), F.col("v").alias("vb"))
    pairs = a.join(b, F.col("left") < F.col("right"))
    return pairs.select("left", "right", (F.lit(1.0) - C.cosine_expr(F.col("va"), F.col("vb"))).alias("distance"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """node -> component = smallest node name reachable through `edges` (src, dst).

    Min-label propagation with pointer jumping; one written table per round.
    """
    und = edges.select(F.col("src").alias("a"), F.col("dst").alias("b")).unionByName(
        edges.select(F.col("dst").alias("a"), F.col("src").alias("b"))
    )
    und = cut_lineage(und)
    labels = cut_lineage(nodes.select(F.col("node"), F.col("node").alias("label")))
    while True:
        offered = und.join(labels.withColumnRenamed("node", "b").withColumnRenamed("label", "lb"), "b").groupBy("a").agg(
            F.min("lb").alias("offer")
        )
        step = labels.join(offered.withColumnRenamed("a", "node"), "node", "left").select(
            "node", F.least("label", F.coalesce("offer", "label")).alias("label")
        )
        # Pointer jumping: adopt the label of one's label.
        jumped = step.join(step.select(F.col("node").alias("label"), F.col("label").alias("l2")), "label", "left").select(
            "node", F.least("label", F.coalesce("l2", "label")).alias("label")
        )
        jumped = cut_lineage(jumped)
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").filter(F.col("label") != F.col("old"))
        labels = jumped
        if changed.limit(1).count() == 0:
            break
    return labels.withColumnRenamed("label", "component")


def single_linkage_groups(categories: DataFrame, distances: DataFrame, threshold: float = 0.32) -> DataFrame:
    """Groups of categories connected by pairs at distance <= threshold."""
    edges = distances.filter(F.col("distance") <= F.lit(threshold)).select(
        F.col("left").alias("src"), F.col("right").alias("dst")
    )
    comp = connected_components(categories.select(F.col("category").alias("node")), edges)
    sized = comp.withColumn("group_size", F.count(F.lit(1)).over(Window.partitionBy("component")))
    return sized.select(F.col("node").alias("category"), F.col("component").alias("group_id"), "group_size")


def complete_linkage_merges(categories: DataFrame, distances: DataFrame) -> DataFrame:
    """All merges of complete-linkage agglomeration: (a, b, turn, round).

    Clusters are named by their smallest member. Each round merges every
    mutual nearest pair, where nearness orders pairs by (distance, smaller
    name, larger name); complete linkage is reducible, so these merges are
    the ones the one-at-a-time procedure makes. Merged distances are the
    maximum over members (`groupBy.max`).

    That procedure makes a merge when its pair is the first one left, but not
    before both of its clusters exist. So `turn` is the pair's own place in the
    order or the latest turn that led to its clusters, whichever is later.
    """
    no_turn = F.lit(None).cast("struct<d:double,a:string,b:string>")
    d = cut_lineage(distances.select(
        F.col("left").alias("a"), F.col("right").alias("b"), F.col("distance").alias("d"), no_turn.alias("ta"), no_turn.alias("tb")
    ))
    merges = None
    for rnd in count():
        if d.isEmpty():
            break
        both = d.select("*", F.col("a").alias("c")).unionByName(d.select("*", F.col("b").alias("c")))
        nn = both.groupBy("c").agg(F.min(F.struct("d", "a", "b", "ta", "tb")).alias("p"))
        mutual = cut_lineage(nn.groupBy("p").agg(F.count(F.lit(1)).alias("k")).filter(F.col("k") == 2).select(
            "p.a", "p.b", F.greatest(F.struct("p.d", "p.a", "p.b"), "p.ta", "p.tb").alias("turn"), F.lit(rnd).alias("round")
        ))
        merges = mutual if merges is None else merges.unionByName(mutual)
        # Both clusters of a merge go on as a; their distances are the max over members.
        merged = F.broadcast(mutual.select(F.explode(F.array("a", "b")).alias("old"), F.struct(F.col("a").alias("name"), "turn").alias("new")))
        left = merged.select(F.col("old").alias("a"), F.col("new").alias("new_a"))
        right = merged.select(F.col("old").alias("b"), F.col("new").alias("new_b"))
        x = F.coalesce("new_a", F.struct(F.col("a").alias("name"), F.col("ta").alias("turn")))
        y = F.coalesce("new_b", F.struct(F.col("b").alias("name"), F.col("tb").alias("turn")))
        pairs = d.join(left, "a", "left").join(right, "b", "left").select(x.alias("x"), y.alias("y"), "d").filter("x.name != y.name")
        d = cut_lineage(pairs.groupBy(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")).agg(F.max("d").alias("d")).select(
            F.col("x.name").alias("a"), F.col("y.name").alias("b"), "d", F.col("x.turn").alias("ta"), F.col("y.turn").alias("tb")
        ))
    if merges is None:
        return categories.sparkSession.createDataFrame([], "a string, b string, turn struct<d:double,a:string,b:string>, round int")
    return merges


def cut_merges(categories: DataFrame, merges: DataFrame, k: int) -> DataFrame:
    """Partition into k clusters: keep the first n - k merges."""
    n = categories.count()
    keep = max(n - k, 0)
    # The merge list has one row per category at most: vocabulary-sized.
    chosen = merges.withColumn("o", F.row_number().over(Window.orderBy("turn", "round"))).filter(F.col("o") <= keep)
    edges = chosen.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    comp = connected_components(categories.select(F.col("category").alias("node")), edges)
    labels = comp.select("component").distinct().withColumn(
        "cluster_label", (F.row_number().over(Window.orderBy("component")) - 1).cast("int")
    )
    out = comp.join(labels, "component").withColumn("cluster_size", F.count(F.lit(1)).over(Window.partitionBy("component")))
    return out.select(F.col("node").alias("category"), "cluster_label", "cluster_size")


def complete_linkage_clusters(categories: DataFrame, distances: DataFrame, k: int) -> DataFrame:
    return cut_merges(categories, complete_linkage_merges(categories, distances), k)


def cluster_representatives(catmap: DataFrame, listed: DataFrame) -> DataFrame:
    """Per cluster with a member listed by some business: the greatest member name and cluster size."""
    present = catmap.join(listed.select("category").distinct(), "category", "left_semi").select("cluster_label").distinct()
    reps = catmap.groupBy("cluster_label").agg(F.max("category").alias("representative"),
                                               F.count(F.lit(1)).alias("members"))
    return reps.join(present, "cluster_label", "left_semi")


def rating_matrix(features: DataFrame, clusterable: DataFrame) -> DataFrame:
    """(business_id, category, idx, value = signed rating) for clusterable categories."""
    rated = features.filter(F.col("rating").isNotNull())
    ex = rated.select("business_id", "rating", F.explode(C.distinct_categories(F.col("categories"))).alias("category"))
    return ex.join(F.broadcast(clusterable.select("category", "idx")), "category").select(
        "business_id", "category", "idx", F.col("rating").alias("value")
    )


def svd_factors(matrix: DataFrame, clusterable: DataFrame, k: int = 32) -> DataFrame:
    """Uncentered truncated SVD of the business x category matrix via MLlib's RowMatrix.

    Rows are sparse vectors built per business. One pass over them adds up the
    Gramian on the executors. Only this (categories x categories) matrix reaches
    the driver, where its eigenvectors are the factors. So the rows aren't read
    again for each step of an iterative solver.
    """
    from pyspark.mllib.linalg import Vectors
    from pyspark.mllib.linalg.distributed import RowMatrix

    spark = matrix.sparkSession
    n = clusterable.count()
    if n == 0:
        return spark.createDataFrame([], "category string, component int, singular_value double, value double")
    rows = matrix.groupBy("business_id").agg(F.sort_array(F.collect_list(F.struct("idx", "value"))).alias("e"))
    rdd = rows.rdd.map(lambda r: Vectors.sparse(n, [x["idx"] for x in r["e"]], [x["value"] for x in r["e"]]))
    if matrix.isEmpty():
        return spark.createDataFrame([], "category string, component int, singular_value double, value double")
    sizes, axes = np.linalg.eigh(RowMatrix(rdd, numCols=n).computeGramianMatrix().toArray())
    # Eigenvalues come in ascending order. Those within rounding errors of 0 don't count towards the rank.
    strongest = [i for i in reversed(range(n)) if sizes[i] > n * np.finfo(float).eps * sizes[-1]][:k]
    s, v = np.sqrt(sizes[strongest]), axes[:, strongest]
    factor_rows = [(i, j + 1, float(s[j]), float(v[i, j])) for i in range(v.shape[0]) for j in range(len(s))]
    factors = spark.createDataFrame(factor_rows, "idx int, component int, singular_value double, value double")
    return factors.join(clusterable.select("category", "idx"), "idx").select(
        "category", "component", "singular_value", "value"
    )


def factor_vectors(factors: DataFrame) -> DataFrame:
    """category -> array of factor values ordered by component."""
    return factors.groupBy("category").agg(F.sort_array(F.collect_list(F.struct("component", "value"))).alias("e")).select(
        "category", F.transform("e", lambda x: x["value"]).alias("vector")
    )


def assign_cluster(features: DataFrame, catmap: DataFrame, counts: DataFrame) -> DataFrame:
    """business_id -> cluster_label of its mapped category listed by most businesses (ties: name)."""
    ex = features.select("business_id", F.explode(C.distinct_categories(F.col("categories"))).alias("category"))
    m = ex.join(F.broadcast(catmap.select("category", "cluster_label")), "category").join(
        F.broadcast(counts.select("category", "businesses")), "category", "left"
    )
    best = m.groupBy("business_id").agg(
        F.min_by("cluster_label", F.struct(-F.coalesce("businesses", F.lit(0)), F.col("category"))).alias("cluster_label")
    )
    return features.join(best, "business_id", "left")


def piece_vectors(texts: DataFrame, key: str, text: str, token_vectors: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    """Per key and comma-separated piece of `text`: the piece's phrase vector."""
    pieces = texts.select(key, F.explode(C.category_array(F.col(text))).alias("phrase"))
    vecs = phrase_vectors(pieces.select("phrase").distinct(), token_vectors, dim)
    return pieces.join(vecs, "phrase")


def best_candidate(piece_vecs: DataFrame, key: str, candidates: list[tuple[str, int, list[float]]]) -> DataFrame:
    """Per key: the candidate with the largest cosine to any piece (ties to the first name).

    The candidate list is fixed and small, so it travels inside the
    expression as a literal array: no join is needed.
    """
    cand = F.array(*[
        F.struct(F.lit(name).alias("name"), F.lit(label).alias("label"),
                 F.array(*[F.lit(float(x)) for x in vec]).alias("v"))
        for name, label, vec in candidates if any(x != 0 for x in vec)
    ])
    pv = piece_vecs.filter(C.nonzero_vector(F.col("vector")))
    scored = pv.select(key, F.explode(F.transform(cand, lambda c: F.struct(
        C.cosine_expr(F.col("vector"), c["v"]).alias("sim"), c["name"].alias("name"), c["label"].alias("label")
    ))).alias("s")).select(key, "s.sim", "s.name", "s.label")
    best = scored.groupBy(key).agg(F.min_by(F.struct("name", "label", "sim"), F.struct(-F.round("sim", 12), F.col("name"))).alias("b"))
    return best.select(key, F.col("b.name").alias("matched"), F.col("b.label").alias("cluster_label"),
                       F.col("b.sim").alias("similarity"))


def nearest_neighbors(vectors: DataFrame, k: int = 5) -> DataFrame:
    """Top k other phrases by cosine (rounded to 6 places desc, then name) for every phrase."""
    from ratewise.operators.profile import top_n_per_key

    v = vectors.filter(C.nonzero_vector(F.col("vector")))
    a = v.select(F.col("phrase"), F.col("vector").alias("va"))
    b = v.select(F.col("phrase").alias("neighbor"), F.col("vector").alias("vb"))
    pairs = a.join(b, F.col("phrase") != F.col("neighbor")).select(
        "phrase", "neighbor", C.cosine_expr(F.col("va"), F.col("vb")).alias("similarity")
    )
    top = top_n_per_key(pairs, ["phrase"], [F.round("similarity", 6).desc(), F.col("neighbor").asc()], k,
                        salt_of=F.xxhash64("neighbor"))
    return top.select("phrase", F.col("rank").cast("int"), "neighbor", "similarity")
