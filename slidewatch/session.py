"""Session helpers: a tuned local session for users, and shared scratch locations."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "slidewatch", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A SparkSession with adaptive execution on and UTC session time.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` to the data
    (roughly input bytes / 128 MB); adaptive execution coalesces small partitions and
    splits skewed ones at run time. Streaming state (one entry per link or article in
    the keyed ingest jobs) is kept in RocksDB on local disk rather than in executor
    memory, and checkpointed with the query.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage there, and streaming jobs keep their state there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder path under the shared checkpoint root for one run's outputs."""
    return f"{checkpoint_root(spark)}/slidewatch/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str = "stored") -> DataFrame:
    """``df`` computed once, written as Parquet to a fresh folder under the shared
    checkpoint root, and read back.

    For a derived table that feeds several branches of one plan (both sides of a
    skew-split join, a count and a join, a distinct and a join back): each branch then
    reads the stored rows, with column pruning, instead of re-parsing and re-cleaning
    the raw input, and a lost executor recomputes from the stored rows, not from the
    start.
    """
    spark = df.sparkSession
    path = run_folder(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)
