"""Table-level jobs, each DataFrame -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Re-spread rows before heavy per-row parsing when the input arrives in fewer
    partitions than the cluster has cores (a few large unsplittable files). Inputs
    that already arrive in many partitions are left alone, so no shuffle is added."""
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
