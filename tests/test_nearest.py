"""Nearest places against brute force, also across the date line and at the poles."""

import random

import pytest
from pyspark.sql import functions as F

from slidewatch.functions.geo import haversine_m
from slidewatch.operators import nearest


def brute_force(points, places):
    pairs = points.crossJoin(places.select("place_id", F.col("lat").alias("a"), F.col("lon").alias("b")))
    far = haversine_m(F.col("lat"), F.col("lon"), F.col("a"), F.col("b"))
    return {r.name: (r.best.place_id, r.best.d) for r in pairs.groupBy("name").agg(F.min(F.struct(far.alias("d"), "place_id")).alias("best")).collect()}


@pytest.mark.parametrize("spread", ["everywhere", "crowded", "few"])
def test_nearest_places_equal_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(nearest, "PER_CUBE", 2)
    rng = random.Random(7)
    spots = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(400)]
    if spread == "crowded":  # most places in one town, far from most points
        spots = spots[:5] + [(25 + rng.random() / 50, 93 + rng.random() / 50) for _ in range(600)]
    if spread == "few":
        spots = [(10.0, 179.9), (-89.9, 0.0), (-89.9, 0.0)]
    places = spark.createDataFrame([(i, *s) for i, s in enumerate(spots)], "place_id long, lat double, lon double")
    at = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)] + [(90.0, 0.0), (-90.0, 50.0), (10.0, -179.9), (0.0, 180.0), (0.0, -180.0), (25.0, 93.0), spots[2], (25.01, 93.01)]
    points = spark.createDataFrame([(f"p{i}", *p, "x") for i, p in enumerate(at)], "name string, lat double, lon double, cube string")
    got = {r.name: (r.place_id, r.distance_m) for r in nearest.nearest_places(points, places).collect()}
    want = brute_force(points, places)
    assert got.keys() == want.keys() and all(got[n] == pytest.approx(want[n]) for n in want)


def test_offices_of_mapped_points(spark):
    inventory = spark.createDataFrame([("u", 1.0, 1.0, " new  kel "), ("u", 1.0, 1.0, " new  kel "), ("u", 1.0, 1.0, "Zed"), ("v", 5.0, 5.0, None), ("v", 5.0, 5.0, " "), ("w", 91.0, 5.0, "Zed"), ("w", None, 5.0, "Zed")],
                                      "url string, lat double, lon double, state string")
    offices = spark.createDataFrame([(2, "a", "D", "New Kel", "1", 1.0, 1.1), (1, "b", "E", "ZED", "1", 1.0, 1.1), (3, "c", "F", "Zed", "1", 5.0, None), (4, "d", "G", "Zed", "1", 95.0, 5.0)],
                                    "office_id long, office_name string, district string, state_name string, pincode string, lat double, lon double")
    got = {(r.url, r.state): (r.office_id, r.district, r.region_agrees) for r in nearest.nearest_office(inventory, offices).collect()}
    assert got == {("u", " new  kel "): (1, "E", False), ("u", "Zed"): (1, "E", True), ("v", None): (1, "E", None), ("v", " "): (1, "E", None)}
    assert nearest.nearest_office(inventory, offices.limit(0)).count() == 0
