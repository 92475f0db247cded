"""Radius join on a latitude/longitude grid.

Points fall into one cell of ``cell_deg`` degrees. A seed is expanded to every cell
under the bounding box of its search circle (wrapping across the antimeridian and
covering all longitudes near a pole), joined on the cell, and then filtered by exact
haversine distance. Cells that hold many points are split by ``skew_join``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slidewatch.functions.geo import haversine_m
from slidewatch.operators.joins import skew_join
from slidewatch.schemas import EARTH_RADIUS_M

# Slack in degrees so that a point exactly on the circle is not lost to rounding.
EPS_DEG = 1e-9


def grid(cell_deg: float) -> tuple[float, int]:
    """Cell size adjusted to divide 360 exactly, and the number of longitude cells."""
    n_lon = max(1, round(360.0 / cell_deg))
    return 360.0 / n_lon, n_lon


def point_cell(lat: Column, lon: Column, cell: float, n_lon: int) -> tuple[Column, Column]:
    return (F.floor((lat + 90.0) / cell).cast("int"),
            F.pmod(F.floor((lon + 180.0) / cell), F.lit(n_lon)).cast("int"))


def cover_cells(lat: Column, lon: Column, radius_m: Column, cell: float, n_lon: int) -> Column:
    """Array of struct(cy, cx): every cell the circle's bounding box touches.

    Half-height is r/R; half-width is asin(sin(r/R) / cos(lat)) away from the poles.
    """
    delta = radius_m / F.lit(EARTH_RADIUS_M)
    dlat = F.degrees(delta) + EPS_DEG
    lo = F.greatest(F.lit(-90.0), lat - dlat)
    hi = F.least(F.lit(90.0), lat + dlat)
    polar = (lat + dlat >= 90.0) | (lat - dlat <= -90.0) | (delta >= math.pi / 2)
    dlon = F.when(polar, F.lit(180.0)).otherwise(
        F.degrees(F.asin(F.least(F.lit(1.0), F.sin(delta) / F.cos(F.radians(lat))))) + EPS_DEG)
    ys = F.sequence(F.floor((lo + 90.0) / cell).cast("int"), F.floor((hi + 90.0) / cell).cast("int"))
    first = F.floor((lon - dlon + 180.0) / cell).cast("int")
    last = F.floor((lon + dlon + 180.0) / cell).cast("int")
    xs = F.when(
        (dlon >= 180.0) | (last - first + 1 >= n_lon),
        F.sequence(F.lit(0), F.lit(n_lon - 1)),
    ).otherwise(F.array_distinct(F.transform(F.sequence(first, last), lambda x: F.pmod(x, F.lit(n_lon)))))
    return F.flatten(F.transform(ys, lambda y: F.transform(xs, lambda x: F.named_struct(F.lit("cy"), y, F.lit("cx"), x))))


def in_cells(seeds: DataFrame, points: DataFrame, cell_deg: float) -> tuple[DataFrame, DataFrame]:
    """``points`` and ``seeds`` with their cell (cy, cx): a point has one, a seed a row for each under its circle."""
    cell, n_lon = grid(cell_deg)
    cy, cx = point_cell(F.col("p_lat"), F.col("p_lon"), cell, n_lon)
    probes = seeds.withColumn("c", F.explode(cover_cells(F.col("s_lat"), F.col("s_lon"),
                                                          F.col("radius_m"), cell, n_lon)))
    return (points.withColumn("cy", cy).withColumn("cx", cx),
            probes.withColumn("cy", F.col("c.cy")).withColumn("cx", F.col("c.cx")).drop("c"))


def within_radius(seeds: DataFrame, points: DataFrame, cell_deg: float = 0.2,
                  rows_per_task: int = 2_000_000, max_splits: int = 256) -> DataFrame:
    """Every (seed, point) pair with haversine distance <= the seed's radius.

    ``seeds`` has columns s_lat, s_lon, radius_m (and any others); ``points`` has p_lat,
    p_lon (and any others). Adds ``distance_m``.
    """
    pts, probes = in_cells(seeds, points, cell_deg)
    pairs = skew_join(pts, probes, ["cy", "cx"], rows_per_task=rows_per_task, max_splits=max_splits)
    return with_distance(pairs.drop("cy", "cx"))


def with_distance(pairs: DataFrame) -> DataFrame:
    """Adds ``distance_m`` to pairs of a seed and a point and keeps those within the seed's radius."""
    d = haversine_m(F.col("s_lat"), F.col("s_lon"), F.col("p_lat"), F.col("p_lon"))
    return pairs.withColumn("distance_m", d).where(F.col("distance_m") <= F.col("radius_m"))
