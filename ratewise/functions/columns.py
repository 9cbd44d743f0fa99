"""Column expressions shared by the operators.

Everything here returns a `Column` built from `pyspark.sql.functions`, so it
stays inside whole-stage codegen and never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def portable_hash(s: Column) -> Column:
    """First 8 hex digits of MD5 of `s` as an unsigned integer (bigint).

    The same value is computed by any engine with MD5, so draws made with it
    are reproducible across engines and independent of partitioning.
    """
    return F.conv(F.substring(F.md5(s), 1, 8), 16, 10).cast("bigint")


def seeded_hash(seed, key: Column, infix: str = "") -> Column:
    """h(seed || ':' || infix || key) for a seed written in decimal."""
    return portable_hash(F.concat(F.lit(f"{seed}:{infix}"), key.cast("string")))


def uniform_draw(seed, key: Column) -> Column:
    """A uniform number in [0, 1) drawn from h(seed:key) / 2^32."""
    return seeded_hash(seed, key) / F.lit(TWO_POW_32)


def category_array(categories: Column) -> Column:
    """Comma-separated category string -> trimmed, non-empty pieces in order."""
    pieces = F.transform(F.split(categories, ","), lambda p: F.trim(p))
    return F.filter(pieces, lambda p: p != F.lit(""))


def distinct_categories(categories: Column) -> Column:
    """Trimmed, non-empty, case-sensitive category pieces, each once."""
    return F.array_distinct(category_array(categories))


def contains_any_ci(col: Column, words: Sequence[str]) -> Column:
    """Case-insensitive substring match against any of `words` (null-safe false)."""
    low = F.lower(col)
    cond = F.lit(False)
    for w in words:
        cond = cond | F.coalesce(F.contains(low, F.lit(w.lower())), F.lit(False))
    return cond


def flag_value(value: Column, missing=None) -> Column:
    """'True' -> 1.0, 'False' -> 0.0, anything else -> `missing`."""
    return (
        F.when(value == F.lit("True"), F.lit(1.0))
        .when(value == F.lit("False"), F.lit(0.0))
        .otherwise(F.lit(missing).cast("double"))
    )


def level_value(value: Column) -> Column:
    """A categorical attribute value; the string 'None' means unknown."""
    return F.when(value != F.lit("None"), value)


def price_value(value: Column) -> Column:
    """Price tier as int when it is one of 1..4, else null."""
    return F.when(value.isin("1", "2", "3", "4"), value.cast("int"))


def group_literal_map(value: Column) -> Column:
    """Parse a literal such as {'garage': False, 'street': True} into map<string,boolean>.

    The literal uses single quotes and capitalised True/False; rewriting those
    into JSON lets `from_json` parse it natively. Key names keep their case.
    Unparseable literals and 'None' give null.
    """
    as_json = F.regexp_replace(value, "'", '"')
    as_json = F.regexp_replace(as_json, r":\s*True\b", ": true")
    as_json = F.regexp_replace(as_json, r":\s*False\b", ": false")
    as_json = F.regexp_replace(as_json, r":\s*None\b", ": null")
    return F.when(value.startswith("{"), F.from_json(as_json, "map<string,boolean>"))


def bin_right_closed(col: Column, edges: Sequence[float]) -> Column:
    """Bin number i when edges[i-1] < col <= edges[i]; null outside or for null."""
    expr = None
    for i in range(1, len(edges)):
        cond = (col > F.lit(edges[i - 1])) & (col <= F.lit(edges[i]))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(None).cast("int"))


def minmax_expr(x: Column, lo_val: Column, hi_val: Column, lo: float = 1.0, hi: float = 10.0) -> Column:
    """lo + (x - min)(hi - lo)/(max - min); a constant column maps to lo."""
    span = hi_val - lo_val
    return F.when(span == 0, F.lit(float(lo))).otherwise(
        F.lit(float(lo)) + (x - lo_val) * F.lit(float(hi - lo)) / span
    )


def rating_class_expr(scaled: Column, divisor: float = 2.0, floor: int | None = 1) -> Column:
    """Half-to-even rounding of scaled / divisor, lifted to at least `floor`."""
    r = F.bround(scaled / F.lit(float(divisor)), 0).cast("int")
    return r if floor is None else F.greatest(r, F.lit(floor))


def truncated_class_expr(scaled: Column, divisor: float = 1.0) -> Column:
    """Integer part of scaled / divisor."""
    return (scaled / F.lit(float(divisor))).cast("int")


def dot_expr(a: Column, b: Column) -> Column:
    """Dot product of two numeric arrays, in double."""
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0),
        lambda acc, v: acc + v,
    )


def norm_expr(a: Column) -> Column:
    return F.sqrt(dot_expr(a, a))


def cosine_expr(a: Column, b: Column) -> Column:
    """Cosine similarity of two arrays; null when either has zero length."""
    return F.try_divide(dot_expr(a, b), norm_expr(a) * norm_expr(b))


def nonzero_vector(a: Column) -> Column:
    return F.exists(a, lambda x: x != 0)


def spaced_label(name: Column) -> Column:
    """Attribute name with a space before each inner capital: 'Restaurants Take Out'."""
    return F.regexp_replace(name, r"(?<=.)([A-Z])", " $1")


def phrase_tokens(phrase: Column) -> Column:
    """Maximal runs of Unicode letters and digits, lower-cased."""
    return F.regexp_extract_all(F.lower(phrase), F.lit(r"([\p{L}\p{N}]+)"), 1)
