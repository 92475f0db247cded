"""Ranking waiting articles by how likely their text is a landslide report, learned from those already extracted."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slidewatch.operators.mentions import is_confirmed
from slidewatch.session import materialize

#: Number of word buckets; a model holds two weights for each.
BUCKETS = 1 << 18
#: Examples are scored in so many parts, each by a model of the other parts.
PARTS = 5


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]+"), 0))


def _scored(rows: DataFrame, examples: DataFrame) -> DataFrame:
    """``rows`` (n_words, features) with ``score``: what a word of the text says on average, as a likelihood. The sum over
    all words would be 0 or 1 for any long text, and so could not rank them."""
    sizes = {r.label: r["count"] for r in examples.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return rows.withColumn("score", F.lit(0.5))
    # both kinds weigh the same, however rare landslides are
    weighed = examples.withColumn("weight", F.when(F.col("label") == 1, sizes[0.0] / sizes[1.0]).otherwise(1.0))
    raw = vector_to_array(F.col("rawPrediction"))
    per_word = (raw[1] - raw[0]) / F.greatest("n_words", F.lit(1))
    return NaiveBayes(weightCol="weight").fit(weighed).transform(rows).withColumn("score", 1 / (1 + F.exp(-per_word)))


def rank_pending(articles: DataFrame) -> DataFrame:
    """link, confirmed and score (0 to 1) of every article with text, repeated rows included.

    ``confirmed`` is whether an extracted article's record is flagged 'yes', and null for a waiting one. Equal texts
    count as one example. An example is scored by a model that has seen no row with its text; waiting
    articles are scored by a model of all examples, in one pass. If examples of one kind are missing, every score is 0.5.
    """
    rec = F.col("landslide_record")
    rows = articles.where("contents != ''").select(
        "link", F.when(rec.isNotNull(), is_confirmed(rec.getField("landslide_report"))).alias("confirmed"),
        F.sha2(F.col("contents").cast("binary"), 256).alias("text"), _words(F.col("contents")).alias("words"))
    hashed = HashingTF(inputCol="words", outputCol="features", numFeatures=BUCKETS, binary=True).transform(
        rows.withColumn("n_words", F.size("words"))).drop("words")
    known = materialize(hashed.where("confirmed is not null").withColumn("part", F.pmod(F.xxhash64("text"), F.lit(PARTS))), "examples")
    examples = materialize(known.dropDuplicates(["text", "confirmed"]).withColumn("label", F.col("confirmed").cast("double")), "distinct-examples")
    scored = [_scored(known.where(F.col("part") == part), examples.where(F.col("part") != part)) for part in range(PARTS)]
    scored.append(_scored(hashed.where("confirmed is null"), examples))
    return reduce(DataFrame.unionByName, [df.select("link", "confirmed", "score") for df in scored])
