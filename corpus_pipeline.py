"""A training corpus from raw documents: stages that each take what the one before kept.

``run`` applies them all; each stage can also be run by itself on stored documents. Stages
take (spark, docs, base_dir), where ``base_dir`` holds the ``labels`` and ``benchmark`` tables,
and return the documents' own columns; the last returns the documents' token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slidewatch.llm import contamination, near_copies, pieces, quality, secrets
from slidewatch.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leaves out documents that the quality classifier rejects."""
    return quality.without_poor(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return near_copies.without_near_copies(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leaves out documents that repeat passages of the benchmark."""
    return contamination.remove_contaminated(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replaces secrets in the texts; no document goes."""
    return secrets.without_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Each document's ids, and whether they decode to its very text."""
    checked = docs.select("doc_id", "lang", "source", pieces.encoded_and_checked("text", pieces.model_path()).alias("pieces"))
    return checked.select("doc_id", "lang", "source", "pieces.piece_ids", F.size("pieces.piece_ids").alias("n_tokens"), "pieces.exact")


STAGES = [
    ("quality classifier", keep_good),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", redact_secrets),
    ("piece encoding", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages on the documents table, each stage's result being stored before the next."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
