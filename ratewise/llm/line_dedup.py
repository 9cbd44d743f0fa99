"""Removes lines that stand on many sites, such as notices and menus.

The spread of a line is the number of different sites that show it. HyperLogLog
sketches, merged by aggregation, estimate it for every line; the few lines with an
estimate near the limit are counted exactly. All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.llm.columns import fresh_name
from ratewise.session import cut_lineage

#: Registers of a sketch as a power of two; the estimate's relative error is about 1.04 / 2^(LOG_REGISTERS / 2).
LOG_REGISTERS = 11
ERRORS_AWAY = 4
#: Two equally long texts that share this much of each have a Jaccard similarity of 0.8, so document deduplication finds them.
COPY_SHARE = 8 / 9


def line_hashes(text: Column) -> Column:
    """A hash of each line without the white space around it; null for blank lines."""
    trimmed = F.transform(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(" \t\r\x0b\x0c")))
    return F.transform(trimmed, lambda x: F.when(x != "", F.xxhash64(x)))


def widespread_lines(docs: DataFrame, min_sites: int, text_col: str, site_col: str) -> DataFrame:
    """The hashes of lines that stand on at least `min_sites` sites."""
    lines = docs.select(F.col(site_col).alias("site"), F.explode(F.array_distinct(line_hashes(F.col(text_col)))).alias("line")).dropna()
    error = ERRORS_AWAY * 1.04 / 2 ** (LOG_REGISTERS / 2)
    spread = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col("site").cast("string"), LOG_REGISTERS)).alias("sites"))
    spread = cut_lineage(spread.filter(F.col("sites") >= min_sites * (1 - error)))
    near = spread.filter(F.col("sites") <= min_sites * (1 + error))
    exact = lines.join(near.select("line"), "line", "left_semi").distinct().groupBy("line").count()
    sure = spread.filter(F.col("sites") > min_sites * (1 + error)).select("line")
    return sure.unionByName(exact.filter(F.col("count") >= min_sites).select("line"))


def page_copies(found: DataFrame) -> DataFrame:
    """The text_key of texts that are copies of a whole page.

    `found` has text_key, size, copies and the widespread lines of each text. A line
    belongs to a page if most documents that hold it consist of widespread lines and
    have the same first one by hash. A copy consists of one page's lines.
    """
    whole = F.aggregate("lines", F.lit(0), lambda n, x: n + x["n"]) >= COPY_SHARE * F.col("size")
    page = F.when(whole, F.array_min(F.col("lines")["line"]))
    places = found.select("text_key", "size", "copies", page.alias("page"), F.explode("lines").alias("x")).select(
        "text_key", "size", "copies", "page", F.col("x")["line"].alias("line"), F.col("x")["n"].alias("n")
    )
    holders = places.groupBy("line", "page").agg(F.sum("copies").alias("n"))
    main = holders.groupBy("line").agg(F.sum("n").alias("all"), F.max(F.when(F.col("page").isNotNull(), F.struct("n", "page"))).alias("main"))
    owned = main.filter(2 * F.col("main")["n"] > F.col("all")).select("line", F.col("main")["page"].alias("owner"))
    shares = places.filter(F.col("page").isNotNull()).join(owned, "line").groupBy("text_key", "size", "owner").agg(F.sum("n").alias("n"))
    return shares.filter(F.col("n") >= COPY_SHARE * F.col("size")).select("text_key").distinct()


def remove_widespread_lines(docs: DataFrame, min_sites: int = 10, text_col: str = "text", site_col: str = "source") -> DataFrame:
    """`docs` with widespread lines taken out of `text_col`, and all other columns and rows as they are.

    Copies of a whole page stay whole for document deduplication. All other texts
    lose such lines, however much of them they make up. Lines of rows without a site are removed but not
    counted. Blank lines, null texts and empty texts stay as they are. Equal texts
    are handled once, whatever their number.
    """
    key, places = fresh_name(docs, "text_key"), fresh_name(docs, "removed_places")
    spread = cut_lineage(widespread_lines(docs, min_sites, text_col, site_col))
    keyed = docs.withColumn(key, F.md5(text_col))
    length = F.char_length(text_col)
    lines = keyed.select(
        F.col(key).alias("text_key"), length.alias("size"), line_hashes(F.col(text_col)).alias("hashes"),
        F.transform(F.split(text_col, "\n"), lambda x: F.char_length(x)).alias("lengths"),
    ).select("text_key", "size", F.posexplode(F.arrays_zip("hashes", "lengths")).alias("place", "x"))
    found = (
        lines.select("text_key", "size", "place", F.col("x")["hashes"].alias("line"), F.col("x")["lengths"].alias("n"))
        .join(spread, "line", "left_semi").groupBy("text_key", "size").agg(
            F.collect_set(F.struct("place", "n", "line")).alias("lines"), F.count("*").alias("n")
        )
    )
    found = cut_lineage(found.withColumn("copies", F.col("n") / F.size("lines")))
    found = found.join(page_copies(found), "text_key", "left_anti").select(F.col("text_key").alias(key), F.col("lines")["place"].alias(places))
    own = F.split(text_col, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(own) - 1), places)
    cleaned = F.when(F.col(places).isNull(), F.col(text_col)).otherwise(F.array_join(F.transform(kept, lambda i: F.get(own, i)), "\n"))
    return keyed.join(found, key, "left").select(*[cleaned.alias(c) if c == text_col else F.col(c) for c in docs.columns])
