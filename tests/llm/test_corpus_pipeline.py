import os

from pyspark.sql import functions as F

import corpus_pipeline
from slidewatch.llm import contamination, pieces


def test_all_stages_in_a_row(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    kept = corpus_pipeline.run(spark, base)
    rows = kept.collect()
    ids = [r.doc_id for r in rows]
    assert len(ids) == len(set(ids)) and 0 < len(ids) < docs.count()
    assert all(r.n_tokens == len(r.piece_ids) for r in rows)
    # of equal texts one is left, and none that repeats the benchmark
    left = docs.join(kept.select("doc_id"), "doc_id")
    assert left.groupBy("text").count().where("count > 1 and length(text) > 0").count() == 0
    judged = contamination.judged(left, spark.read.parquet(f"{base}/benchmark.parquet"))
    assert judged.where(F.col("judged.contaminated")).count() == 0
    assert os.path.exists(pieces.model_path())
