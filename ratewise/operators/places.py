"""Nearest places on the globe, without comparing all pairs.

Places are points on a unit sphere in space, so that neither the poles nor the 180th
meridian are special. Cubes of halving size divide the space. The smallest cube around a
point that holds enough places tells how far to look: the nearest ones must lie in a cube
of twice that size or next to it. So dense cities are searched by the street and empty
regions by the continent. That cube's diagonal also limits the distance of the nearest
ones, so places and cubes beyond it are left out before anything is sorted.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.session import cut_lineage, join_key_totals

EARTH_RADIUS_KM = 6371.0
#: How often the size of the cubes is halved; the smallest have edges of about 100 metres.
LEVELS = 17
#: Distances that are equal after rounding to so many decimals of a kilometre count as equal.
DECIMALS = 6
#: Queries of one task.
TASK_QUERIES = 5_000


def sphere_point(latitude: Column, longitude: Column) -> Column:
    """x, y and z of a place on the unit sphere."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return F.array(F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))


def squared_chord(a: Column, b: Column) -> Column:
    """Square of the straight distance of two points."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda total, x: total + x)


def distance_km(a: Column, b: Column) -> Column:
    """Great-circle distance of two points on the unit sphere."""
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(squared_chord(a, b)) / 2))


def cube(point: Column, level: Column) -> Column:
    """The cube that holds a point; level 0 has edges of 2, as long as the sphere is wide, and each further level half of that."""
    return F.transform(point, lambda x: F.floor(x * F.pow(F.lit(2.0), level - 1)).cast("int"))


def spread_queries(queries: DataFrame) -> DataFrame:
    """The same rows in more parts. They are short, but each meets many places, which one task must sort."""
    return queries.repartition(1 + queries.count() // TASK_QUERIES, "query")


def squared_gap(point: Column, cell: Column, level: Column) -> Column:
    """Square of the straight distance from a point to a cube."""
    edge = F.pow(F.lit(2.0), 1 - level)
    gaps = F.zip_with(point, cell, lambda x, c: F.greatest(c * edge - x, x - (c + 1) * edge, F.lit(0.0)))
    return F.aggregate(gaps, F.lit(0.0), lambda total, x: total + x * x)


def nearest_places(queries: DataFrame, places: DataFrame, k: int = 1) -> DataFrame:
    """The k nearest places of the same group for every query: query, rank, distance_km and found.

    `queries` has query, group, latitude and longitude. `places` has group, latitude,
    longitude, owner (the query that must not find it, or null), tie and found (anything to
    return). Among equally distant places, the smallest tie comes first. There is no
    distance limit: a query gets fewer than k rows only if its group has fewer places.
    """
    point = sphere_point(F.col("latitude"), F.col("longitude"))
    key = lambda level, cell: F.struct(F.col("group").alias("group"), level.cast("int").alias("level"), cell.alias("cube"))
    # No query needs more than k others of one spot.
    in_spot = Window.partitionBy("group", "latitude", "longitude").orderBy("tie")
    spots = cut_lineage(places.withColumn("n", F.row_number().over(in_spot)).filter(F.col("n") <= k + 1).withColumn("point", point).drop("n"))
    asked = cut_lineage(queries.select("query", "group", point.alias("point")))
    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level")
    in_cubes = lambda rows: rows.select("*", levels).withColumn("key", key(F.col("level"), cube(F.col("point"), F.col("level"))))
    full = in_cubes(spots).groupBy("key").agg(F.count("*").alias("n")).filter(F.col("n") > k)
    finest = join_key_totals(in_cubes(asked).select("query", "level", "key"), full, "key", "n").groupBy("query").agg(F.max("level").alias("level"))
    # One level up, all that is as near as the places of that cube lies in the cube or next to it. At level -1, this is everything.
    # Enough places are within the diagonal of the finest cube; a little is added for distances that count as equal.
    reach = F.when(F.col("level").isNotNull(), F.sqrt(F.lit(3.0)) * F.pow(F.lit(2.0), 1 - F.col("level")) + 1e-9).otherwise(F.lit(4.0))
    search = asked.join(finest, "query", "left").withColumn("reach", reach).withColumn("level", F.coalesce("level", F.lit(0)) - 1)
    search = spread_queries(cut_lineage(search))
    steps = F.explode(F.array(*[F.array(*map(F.lit, step)) for step in product((-1, 0, 1), repeat=3)])).alias("step")
    around = search.select("*", steps).withColumn("cube", F.zip_with(cube(F.col("point"), F.col("level")), "step", lambda x, y: x + y))
    around = around.filter(squared_gap(F.col("point"), F.col("cube"), F.col("level")) <= F.col("reach") ** 2)
    around = around.withColumn("key", key(F.col("level"), F.col("cube")))
    used = [r["level"] for r in search.select("level").distinct().collect()]
    offered = spots.select(
        F.col("point").alias("there"), "owner", "tie", "found", "group", F.explode(F.array(*map(F.lit, used or [0]))).alias("level")
    ).withColumn("key", key(F.col("level"), cube(F.col("there"), F.col("level"))))
    met = around.select("query", "point", "reach", "key").join(offered.select("key", "there", "owner", "tie", "found"), "key")
    met = met.filter(~F.col("owner").eqNullSafe(F.col("query")) & (squared_chord(F.col("point"), F.col("there")) <= F.col("reach") ** 2))
    met = met.select("query", "tie", "found", distance_km(F.col("point"), F.col("there")).alias("distance_km"))
    nearest = Window.partitionBy("query").orderBy(F.round("distance_km", DECIMALS), "tie")
    return met.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k).select("query", "rank", "distance_km", "found")


def fill_elevations(businesses: DataFrame, lookups: DataFrame, known: DataFrame) -> DataFrame:
    """One row per business: business_id, elevation, source and distance_km.

    `lookups` has each business's own elevation, if it was found. The others get that of
    the nearest row of `known` (latitude, longitude, elevation); among equally near ones,
    the lowest. Without any known place, or without coordinates, the source is "none".
    """
    known = known.filter(F.col("elevation").isNotNull()).groupBy("latitude", "longitude").agg(F.min("elevation").alias("elevation"))
    own = cut_lineage(businesses.select("business_id", "latitude", "longitude").join(lookups, "business_id", "left"))
    queries = own.filter(F.col("elevation").isNull()).select(F.col("business_id").alias("query"), F.lit(0).alias("group"), "latitude", "longitude")
    places = known.select(
        F.lit(0).alias("group"), "latitude", "longitude", F.lit(None).cast("string").alias("owner"),
        F.col("elevation").alias("tie"), F.col("elevation").alias("found"),
    )
    near = nearest_places(queries, places).select(F.col("query").alias("business_id"), "found", F.col("distance_km").alias("away"))
    has_own = F.col("elevation").isNotNull()
    return own.join(near, "business_id", "left").select(
        "business_id", F.coalesce("elevation", "found").alias("elevation"),
        F.when(has_own, "lookup").when(F.col("found").isNotNull(), "nearest").otherwise("none").alias("source"),
        F.when(has_own, F.lit(0.0)).otherwise(F.col("away")).alias("distance_km"),
    )


def nearest_rivals(restaurants: DataFrame, k: int = 5) -> DataFrame:
    """business_id, rank, rival_id, distance_km, rating and rival_rating: the k nearest open restaurants of the same cluster.

    `restaurants` has business_id, cluster_label, rating, is_open, latitude and longitude.
    Equally distant rivals come by id.
    """
    named = restaurants.select(F.col("cluster_label").alias("group"), "latitude", "longitude", F.col("business_id").alias("id"), "rating", "is_open")
    places = named.filter(F.col("is_open") == 1).select(
        "group", "latitude", "longitude", F.col("id").alias("owner"), F.col("id").alias("tie"), F.struct("id", "rating").alias("found")
    )
    near = nearest_places(named.select(F.col("id").alias("query"), "group", "latitude", "longitude"), places, k)
    return near.withColumnRenamed("query", "business_id").join(restaurants.select("business_id", "rating"), "business_id").select(
        "business_id", "rank", F.col("found")["id"].alias("rival_id"), "distance_km", "rating", F.col("found")["rating"].alias("rival_rating")
    )
