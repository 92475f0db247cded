"""The nearest place to each point on the globe, however far away it is.

Points are compared as they lie in space, on a sphere of radius 1, where the nearest place by straight
line is also the nearest along the ground, and neither the date line nor the poles are special. Places are put
into cubes. A search starts with the largest cubes and looks into smaller and smaller ones, leaving
out those that can't hold the nearest place.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slidewatch.functions.geo import haversine_m
from slidewatch.functions.text import collapse_ws
from slidewatch.operators.joins import skew_join
from slidewatch.session import materialize

#: A cube is split into this many parts along each side.
PARTS = 4
#: Distinct places that a smallest cube holds on average, if they lie evenly.
PER_CUBE = 8
AXES = ("x", "y", "z")


def in_space(lat: Column, lon: Column) -> list[Column]:
    """x, y and z of a point on a sphere of radius 1."""
    p, l = F.radians(lat), F.radians(lon)
    return [c.alias(n) for c, n in zip((F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p)), AXES)]


def on_earth(lat: Column, lon: Column) -> Column:
    """Whether both are numbers within the ranges of latitude and longitude."""
    return F.coalesce(lat.between(-90, 90) & lon.between(-180, 180), F.lit(False))


def _cube(level: int) -> Column:
    side = 2.0 / PARTS ** level
    return F.array(*[F.floor((F.col(a) + 1) / side).cast("int") for a in AXES])


def nearest_places(points: DataFrame, places: DataFrame) -> DataFrame:
    """``points`` (lat, lon, ...) with place_id and distance_m of the nearest of ``places`` (place_id, lat, lon),
    the smallest place_id among equally near ones.

    All coordinates have to be on earth. Without places there are no rows. Each step joins
    the cubes that may hold a point's nearest place with the cubes in them, so the work for a point grows with the
    logarithm of the number of places, wherever they crowd.
    """
    spots = materialize(places.groupBy("lat", "lon").agg(F.min("place_id").alias("place_id")).select("*", *in_space(F.col("lat"), F.col("lon"))), "places")
    levels = max(1, math.ceil(math.log(max(1, spots.count() / PER_CUBE), PARTS ** 2)))
    number = F.monotonically_increasing_id()
    asked = materialize(points.withColumn("point", number).select("*", *in_space(F.col("lat"), F.col("lon"))), "points")
    root = F.array(*[F.lit(0)] * 3)
    open_cubes = asked.select("point", *AXES, root.alias("cube"))
    for level in range(1, levels + 1):
        above = F.transform(_cube(level), lambda i: F.floor(i / PARTS).cast("int")) if level > 1 else root
        # a place lies within the bounds of its cube's places, which are closer than its sides
        bounds = [f(a).alias(f"{n}_{a}") for a in AXES for f, n in ((F.min, "low"), (F.max, "high"))]
        inner = spots.groupBy(above.alias("cube"), _cube(level).alias("inner")).agg(*bounds)
        if level <= 2:  # at most PARTS ** 6 cubes, whatever the number of places
            found = open_cubes.join(F.broadcast(inner), "cube")
        else:
            found = skew_join(open_cubes, inner, ["cube"])
        near = sum(F.pow(F.greatest(F.lit(0.0), F.col(f"low_{a}") - F.col(a), F.col(a) - F.col(f"high_{a}")), 2) for a in AXES)
        far = sum(F.pow(F.greatest(F.abs(F.col(a) - F.col(f"low_{a}")), F.abs(F.col(f"high_{a}") - F.col(a))), 2) for a in AXES)
        reach = F.min(far).over(Window.partitionBy("point"))
        open_cubes = found.withColumn("near", near).withColumn("reach", reach).where(F.col("near") <= F.col("reach") * (1 + 1e-9) + 1e-15).select(
            "point", *AXES, F.col("inner").alias("cube"))
    last = spots.select(_cube(levels).alias("cube"), "place_id", F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon"))
    pairs = skew_join(open_cubes.select("point", "cube").join(asked.select("point", "lat", "lon"), "point"), last, ["cube"])
    distance = haversine_m(F.col("lat"), F.col("lon"), F.col("p_lat"), F.col("p_lon"))
    best = pairs.groupBy("point").agg(F.min(F.struct(distance.alias("distance_m"), "place_id")).alias("best"))
    return asked.join(best, "point").select(*[F.col(f"`{c}`") for c in points.columns], "best.place_id", "best.distance_m")


def nearest_office(inventory: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Each distinct mapped point of the inventory with its nearest postal office.

    ``gazetteer`` is as ``load_gazetteer`` returns it. Points and offices off the earth's range of
    coordinates are left out. ``region_agrees`` tells whether the office lies in the region that the article
    named, white space and case aside; null when it named none.
    """
    usable = on_earth(F.col("lat"), F.col("lon"))
    points = inventory.where(usable).select("url", "lat", "lon", "state").distinct()
    offices = gazetteer.where(usable)
    found = nearest_places(points, offices.select(F.col("office_id").alias("place_id"), "lat", "lon"))
    about = offices.groupBy("office_id").agg(F.min(F.struct("district", "state_name")).alias("o"))
    named, held = (F.upper(collapse_ws(F.col(c))) for c in ("state", "o.state_name"))
    return skew_join(found.withColumnRenamed("place_id", "office_id"), about, ["office_id"], "left").select(
        "url", "lat", "lon", "state", "office_id", "distance_m", F.col("o.district").alias("district"), F.when(named != "", named == held).alias("region_agrees"))
