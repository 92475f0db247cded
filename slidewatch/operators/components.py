"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slidewatch.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node can reach: columns ``node`` and ``component``.

    ``links`` has two columns of one orderable type; a link holds in both directions. Nodes that
    are the smallest of their component, and nodes without links, have no row.

    Each round first ties a node's larger neighbours to its smallest one, then a node and its
    smaller neighbours to the smallest of these. Long chains shrink by a factor each round, so
    the number of rounds grows with the logarithm of their length. Rounds are written to the
    shared checkpoint folder, which keeps their plans short.
    """
    a, b = links.columns
    pairs = materialize(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct(), "links")
    before = None
    while (state := _state(pairs)) != before:
        before = state
        pairs = materialize(_tie_smaller(_tie_larger(pairs)), "links")
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _state(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def _tie_larger(pairs: DataFrame) -> DataFrame:
    smallest = pairs.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    ends = pairs.select(F.col("low").alias("node"), "high")
    tied = ends.join(smallest, "node", "left").select("high", F.coalesce("least", "node").alias("low"))
    return tied.distinct()


def _tie_smaller(pairs: DataFrame) -> DataFrame:
    smallest = pairs.groupBy("high").agg(F.min("low").alias("least"))
    own = smallest.select("high", F.col("least").alias("low"))
    others = pairs.join(smallest, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return own.unionByName(others).distinct()
