"""Equi-joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
SPLITS = "_splits"


def hot_keys(df: DataFrame, on: list[str], rows_per_task: int, max_splits: int) -> DataFrame:
    """Keys of ``df`` with more than ``rows_per_task`` rows, and how many buckets each
    gets (at most ``max_splits``).

    Counting is a partial aggregate, so even a key holding a third of all rows costs
    one row per map task in the shuffle. There can be at most
    ``count(df) / rows_per_task`` hot keys, which bounds the size of this table.
    """
    counts = df.groupBy(*on).agg(F.count(F.lit(1)).alias("_n"))
    splits = F.least(F.lit(max_splits), F.ceil(F.col("_n") / F.lit(rows_per_task))).cast("int")
    return counts.where(F.col("_n") > rows_per_task).select(*on, splits.alias(SPLITS))


def skew_join(split_side: DataFrame, copy_side: DataFrame, on: list[str], how: str = "inner",
              rows_per_task: int = 2_000_000, max_splits: int = 256) -> DataFrame:
    """Join on ``on``; rows of a hot key of ``split_side`` are spread over several
    buckets by a hash of the whole row, and the matching ``copy_side`` rows are copied
    into every bucket of their key.

    ``how`` is 'inner' or 'left' (split side kept). Hot keys are counted once, in a
    job over the key columns of ``split_side`` only. Their list is bounded by
    count(split_side) / rows_per_task (at most 500 entries for a billion rows with
    the default) and comes back as a small local relation that is broadcast to both
    sides; with no hot key the join is a plain equi-join with no salt.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    counted = hot_keys(split_side, on, rows_per_task, max_splits)
    found = counted.collect()
    if not found:
        return split_side.join(copy_side, on, how)
    hot = F.broadcast(split_side.sparkSession.createDataFrame(found, counted.schema))
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in split_side.columns])
    left = split_side.join(hot, on, "left").withColumn(
        SALT, F.when(F.col(SPLITS).isNull(), F.lit(0)).otherwise(F.pmod(row_hash, F.col(SPLITS))).cast("int")
    ).drop(SPLITS)
    right = copy_side.join(hot, on, "left").withColumn(
        SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(SPLITS), F.lit(1)) - 1))
    ).drop(SPLITS)
    return left.join(right, on + [SALT], how).drop(SALT)


def split_both(left: DataFrame, right: DataFrame, on: list[str], rows_per_task: int,
               max_splits: int = 256) -> tuple[DataFrame, DataFrame]:
    """Both sides with a bucket (_left, _right), so that equal keys meet in the same buckets and each pair of
    rows in one of them. A key gets more than one bucket where a side has over ``rows_per_task`` rows of it:
    that side's rows are spread over them by a hash of the whole row, the other's are copied.
    """
    cuts = hot_keys(left, on, rows_per_task, max_splits).withColumnRenamed(SPLITS, "_n_left").join(
        hot_keys(right, on, rows_per_task, max_splits).withColumnRenamed(SPLITS, "_n_right"), on, "full")
    found = cuts.collect()
    if not found:
        none = {"_left": F.lit(0), "_right": F.lit(0)}
        return left.withColumns(none), right.withColumns(none)
    hot = F.broadcast(left.sparkSession.createDataFrame(found, cuts.schema))

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        n, copies = F.coalesce(f"_n{own}", F.lit(1)), F.coalesce(f"_n{other}", F.lit(1))
        row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
        return df.join(hot, on, "left").withColumn(own, F.pmod(row_hash, n).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), copies - 1))).drop("_n_left", "_n_right")

    return dealt(left, "_left", "_right"), dealt(right, "_right", "_left")


COPIES = "_copies"
CHUNK = "_chunk"


def collapse_copies(df: DataFrame, copies_per_row: int = 100_000) -> DataFrame:
    """Identical rows merged into numbered chunks of at most ``copies_per_row`` copies.

    Adds ``_chunk`` and ``_copies``. The merge is a partial aggregate, so a row that
    holds a third of the table reaches the shuffle once per map task; it comes out as
    several distinct chunk rows, which a row-hash salt then spreads over tasks.
    ``restore_copies`` undoes it after the expensive step.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    last_chunk = F.floor((F.col("_n") - 1) / F.lit(copies_per_row)).cast("int")
    return counted.select(*cols, F.col("_n"), F.explode(F.sequence(F.lit(0), last_chunk)).alias(CHUNK)).select(
        *cols, CHUNK,
        F.least(F.lit(copies_per_row), F.col("_n") - F.col(CHUNK) * F.lit(copies_per_row)).cast("int").alias(COPIES))


def restore_copies(df: DataFrame) -> DataFrame:
    """Each row repeated ``_copies`` times; drops the helper columns."""
    return df.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col(COPIES)))).drop("_copy", COPIES, CHUNK)
