"""A keyed table fed by streaming aggregations in update mode.

Each micro-batch's changed keys are written to their own folder named by batch id,
overwriting it if the batch is replayed after a failure, so delivery is idempotent.
Reading resolves every key to its row from the latest batch. The aggregation state
itself lives in the query's checkpoint, so a restart resumes without counting twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "_batch"


class KeyedUpsert:
    """foreachBatch sink writing batch ``n`` to ``<path>/_batch=n``."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/{BATCH}={batch_id}")


def read_keyed(spark: SparkSession, path: str, keys: list[str], columns: list[str]) -> DataFrame:
    """Current table: for each key, the row of the latest batch that emitted it."""
    df = spark.read.parquet(path)
    values = [c for c in columns if c not in keys]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values]).select(*columns)


def run_update(agg: DataFrame, table_path: str, checkpoint: str, available_now: bool = True,
               processing_time: str | None = None):
    """Start ``agg`` in update mode into a keyed table. With ``available_now`` the query
    processes everything present and stops; otherwise it runs on ``processing_time``."""
    w = agg.writeStream.outputMode("update").foreachBatch(KeyedUpsert(table_path)).option(
        "checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 minute")
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def stream_table(spark: SparkSession, folder: str, schema, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing in ``folder`` (optionally only those matching
    ``file_glob``) as a stream."""
    r = spark.readStream.schema(schema)
    if file_glob:
        r = r.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(folder)
