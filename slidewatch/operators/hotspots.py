"""Where landslide incidents cluster: a grid map with the Getis-Ord Gi* statistic of each cell."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def grid_cell(lat: Column, lon: Column, size: float) -> list[Column]:
    """cell_row and cell_col of a point; longitude 180 is the same meridian as -180."""
    return [F.floor(lat / size).cast("int").alias("cell_row"),
            F.floor(F.when(lon == 180, -180.0).otherwise(lon) / size).cast("int").alias("cell_col")]


def hotspots(incidents: DataFrame, places: DataFrame, size: float = 0.5) -> DataFrame:
    """A row for each cell of ``size`` degrees with an incident or a place: cell_row, cell_col,
    n_incidents and ``z``, by how many standard deviations the cell and its neighbours hold more
    incidents than an even spread over all these cells would give them.

    Both inputs have lat and lon; points off the map don't count. ``places`` mark where people live, so
    that cells without incidents count but empty sea and desert don't. Cells at both ends of a row adjoin.
    ``z`` is null where it is undefined: all cells hold equally many, or all are neighbours. The grid has a
    bounded number of cells, whatever the number of points; ``size`` should divide 360.
    """
    def points(df: DataFrame, counts: int) -> DataFrame:
        on_map = df.where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))
        return on_map.select(*grid_cell(F.col("lat"), F.col("lon"), size), F.lit(counts).cast("long").alias("n"))

    cells = points(incidents, 1).unionByName(points(places, 0)).groupBy("cell_row", "cell_col").agg(F.sum("n").alias("n_incidents")).checkpoint()
    n, total, squares = cells.agg(F.count("*"), F.coalesce(F.sum("n_incidents"), F.lit(0)), F.coalesce(F.sum(F.col("n_incidents") ** 2), F.lit(0))).first()
    spread = n * int(squares) - total * total  # n squared times the variance, in whole numbers
    if not spread:
        return cells.withColumn("z", F.lit(None).cast("double"))
    mean, deviation = total / n, math.sqrt(spread) / n
    columns = round(360 / size)
    around = F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(-1), F.lit(1)), lambda y: F.transform(F.sequence(F.lit(-1), F.lit(1)), lambda x: F.struct(
        (F.col("cell_row") + y).alias("cell_row"), (F.pmod(F.col("cell_col") + x + columns // 2, F.lit(columns)) - columns // 2).alias("cell_col"))))))
    near = cells.select(F.explode(around).alias("c"), "n_incidents").groupBy("c.cell_row", "c.cell_col").agg(
        F.count("*").alias("k"), F.sum("n_incidents").alias("s"))
    k = F.col("k").cast("double")
    z = (F.col("s") - mean * k) / (deviation * F.sqrt((n * k - k * k) / max(n - 1, 1)))
    return cells.join(near, ["cell_row", "cell_col"]).select("cell_row", "cell_col", "n_incidents", F.when(F.col("k") < n, z).alias("z"))
