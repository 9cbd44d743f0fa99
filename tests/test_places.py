"""Nearest places against a comparison of all pairs."""

from __future__ import annotations

import math
import random

import pytest

from ratewise.operators import places as P
from ratewise.plans import business_jobs


def kilometres(a, b):
    (lat1, lon1), (lat2, lon2) = a, b
    lat1, lon1, lat2, lon2 = map(math.radians, (lat1, lon1, lat2, lon2))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def nearest_plainly(here, known):
    """Distance and elevation of the nearest (latitude, longitude, elevation), the lowest among equally near ones."""
    return min((round(kilometres(here, (lat, lon)), 6), height) for lat, lon, height in known)


def invented_place(draw):
    """In a dense town, on both sides of the 180th meridian, near a pole or anywhere."""
    kind = draw.random()
    if kind < 0.5:
        return 50 + draw.gauss(0, 0.01), 8 + draw.gauss(0, 0.01)
    if kind < 0.7:
        return draw.uniform(-20, -10), draw.choice([179.9, -179.9]) + draw.uniform(-0.1, 0.1)
    if kind < 0.8:
        return 89.9, draw.uniform(-180, 180)
    return draw.uniform(-90, 90), draw.uniform(-180, 180)


def test_elevations_equal_brute_force(spark):
    draw = random.Random(1)
    known = [(*invented_place(draw), float(draw.randint(-5, 900))) for _ in range(400)]
    known += [(*known[i][:2], known[i][2] - 1) for i in range(50)] + [(1.0, 1.0, None)]
    homes = [(f"b{i}", *(known[i][:2] if i % 9 == 0 else invented_place(draw))) for i in range(300)]
    lookups = [(f"b{i}", float(i) if i % 2 else None) for i in range(0, 300, 3)]
    found = P.fill_elevations(
        spark.createDataFrame(homes, "business_id string, latitude double, longitude double"),
        spark.createDataFrame(lookups, "business_id string, elevation double"),
        spark.createDataFrame(known, "latitude double, longitude double, elevation double"),
    ).collect()
    own = {b: e for b, e in lookups if e is not None}
    where = {b: (lat, lon) for b, lat, lon in homes}
    known.pop()
    assert len(found) == len(homes)
    for r in found:
        if r["business_id"] in own:
            assert (r["elevation"], r["source"], r["distance_km"]) == (own[r["business_id"]], "lookup", 0)
        else:
            away, height = nearest_plainly(where[r["business_id"]], known)
            assert (r["elevation"], r["source"]) == (height, "nearest") and r["distance_km"] == pytest.approx(away, abs=2e-6)


def test_without_known_places(spark):
    homes = spark.createDataFrame([("a", 1.0, 2.0)], "business_id string, latitude double, longitude double")
    none = spark.createDataFrame([], "business_id string, latitude double, longitude double, elevation double")
    assert [tuple(r) for r in P.fill_elevations(homes, none.select("business_id", "elevation"), none).collect()] == [("a", None, "none", None)]


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_elevations_of_the_tables(spark, request, which):
    tables = request.getfixturevalue(which)
    known = [tuple(r) for r in spark.read.parquet(f"{tables}/elevations.parquet").select("latitude", "longitude", "elevation").dropna().collect()]
    where = {r["business_id"]: (r["latitude"], r["longitude"]) for r in spark.read.parquet(f"{tables}/businesses.parquet").collect()}
    rows = business_jobs.fill_missing_elevations(spark, tables).collect()
    assert sorted(r["business_id"] for r in rows) == sorted(where)
    for r in rows:
        if r["source"] == "nearest":
            away, height = nearest_plainly(where[r["business_id"]], known)
            assert r["elevation"] == height and r["distance_km"] == pytest.approx(away, abs=2e-6)
        else:
            assert r["source"] == "lookup" and r["distance_km"] == 0


def test_rivals_equal_brute_force(spark):
    draw = random.Random(2)
    rows = [(f"r{i}", draw.choice([1, 1, 1, 2, 3]), draw.random() if i % 7 else None, int(i % 4 > 0), *invented_place(draw)) for i in range(250)]
    rows += [(f"s{i}", 1, 1.0, 1, 50.0, 8.0) for i in range(20)] + [("alone", 9, 1.0, 1, 0.0, 0.0), ("pair a", 8, None, 1, 10.0, 10.0), ("pair b", 8, 2.0, 0, -10.0, -170.0)]
    table = spark.createDataFrame(rows, "business_id string, cluster_label int, rating double, is_open int, latitude double, longitude double")
    found = {(r["business_id"], r["rank"]): (r["rival_id"], r["rating"], r["rival_rating"]) for r in P.nearest_rivals(table, 3).collect()}
    expected = {}
    for own, group, rating, _, *here in rows:
        rivals = [(round(kilometres(here, r[4:]), 6), r[0], r[2]) for r in rows if r[1] == group and r[3] and r[0] != own]
        expected |= {(own, n): (name, rating, other) for n, (_, name, other) in enumerate(sorted(rivals, key=lambda r: r[:2])[:3], 1)}
    assert found == expected


def test_queries_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(P, "TASK_QUERIES", 10)
    assert P.spread_queries(spark.range(95).withColumnRenamed("id", "query").coalesce(1)).rdd.getNumPartitions() == 10
