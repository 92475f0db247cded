"""Scoring documents by quality with a small network on word vectors learnt from the corpus.

Word vectors come from random indexing: each token has a fixed sparse vector of +1 and -1,
and a word's vector sums those of the tokens around it over all documents. A document is the
mean of its words' vectors, and how often a word is followed by itself. A two-layer network learns from labelled documents how these means
differ, and a temperature fitted on documents kept aside makes its probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slidewatch.llm.blocks import mixed, span_hashes, text_blocks

#: Words share this many vectors (by hash), each of so many numbers.
VECTORS, SIZE = 1 << 14, 64
#: Numbers that describe a document.
FEATURES = SIZE + 1
#: Tokens on each side that count as around a word.
NEAR = 2
#: At most about so many labelled documents train the network (an even sample by hash).
TRAINING_ROWS = 40_000
#: A document is kept if its score reaches this.
KEEP = 0.3

#: White space 0; letters, digits and non-ASCII 1; all other characters 2. A token is a run of one kind.
KINDS = np.array([0 if b <= 32 else 1 if b >= 128 or chr(b).isalnum() else 2 for b in range(256)], np.uint8)


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each token and the index of each text's first."""
    kinds = KINDS[data]
    new = np.ones(len(data), bool)
    new[1:] = kinds[1:] != kinds[:-1]
    new[offsets[:-1][offsets[:-1] < len(data)]] = True
    edges = np.append(np.flatnonzero(new), len(data))
    word = kinds[edges[:-1]] != 0
    starts, ends = edges[:-1][word], edges[1:][word]
    return span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """For each token hash slot the places of its +1 and of its -1."""
    values = mixed(np.arange(1, VECTORS + 1, dtype=np.uint64))
    plus = values % np.uint64(SIZE)
    minus = (plus + np.uint64(1) + (values >> np.uint64(32)) % np.uint64(SIZE - 1)) % np.uint64(SIZE)
    return plus.astype(np.int64), minus.astype(np.int64)


def _add_neighbours(batches):
    """Sums of the index vectors around each word over a task's texts, one row per 256 words."""
    plus, minus = _index_vectors()
    sums = np.zeros(VECTORS * SIZE, np.int64)
    for batch in batches:
        for _, data, offsets in text_blocks(batch.column(0), 2 << 20):
            hashes, firsts = _tokens(data, offsets)
            slot = (hashes % np.uint64(VECTORS)).astype(np.int64)
            text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
            for step in range(NEAR + 1):
                same = text[step:] == text[:len(text) - step]
                left, right = slot[:len(slot) - step][same], slot[step:][same]
                for word, other in ((left, right), (right, left))[:1 + (step > 0)]:
                    sums += np.bincount(word * SIZE + plus[other], minlength=len(sums))
                    sums -= np.bincount(word * SIZE + minus[other], minlength=len(sums))
    parts = sums.reshape(-1, 256 * SIZE)
    yield pa.record_batch([pa.array(np.arange(len(parts))), pa.array([p.tobytes() for p in parts], pa.binary())], ["part", "sums"])


def _add_parts(key, batches):
    total = sum(np.frombuffer(value, np.int64) for batch in batches for value in batch.column("sums").to_pylist())
    yield pa.record_batch([pa.array([key[0].as_py()]), pa.array([total.tobytes()], pa.binary())], ["part", "sums"])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """A vector of length one for each word slot, from all texts of ``docs``; its size is fixed."""
    def add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _add_parts(key, batches)

    schema = "part long, sums binary"
    rows = docs.select("text").mapInArrow(_add_neighbours, schema).groupBy("part").applyInArrow(add, schema).collect()
    sums = np.zeros((VECTORS // 256, 256 * SIZE))
    for row in rows:
        sums[row.part] = np.frombuffer(row.sums, np.int64)
    vectors = sums.reshape(VECTORS, SIZE)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(docs: DataFrame, vectors: np.ndarray) -> DataFrame:
    """``docs`` with ``features``: the mean of the text's word vectors and the share of its words that
    repeat the one before; zeros for a text without words."""
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    @F.arrow_udf("array<float>")
    def pool(texts: pa.Array) -> pa.Array:
        means = [np.zeros((0, FEATURES), np.float32)]
        for _, data, offsets in text_blocks(texts):
            hashes, firsts = _tokens(data, offsets)
            slot = (hashes % np.uint64(VECTORS)).astype(np.int64)
            sums = np.zeros((len(firsts) - 1, FEATURES))
            full = np.flatnonzero(np.diff(firsts))
            if len(full):
                again = np.append(False, slot[1:] == slot[:-1])
                again[firsts[full]] = False
                sums[full, :SIZE] = np.add.reduceat(shared.value[slot], firsts[full], axis=0)
                sums[full, SIZE] = np.add.reduceat(again, firsts[full], dtype=np.int64)
            means.append((sums / np.maximum(np.diff(firsts), 1)[:, None]).astype(np.float32))
        values = np.concatenate(means)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * FEATURES), pa.array(values.ravel()))

    return docs.withColumn("features", pool("text"))


@dataclass
class Network:
    """Two layers on standardised features; ``temperature`` divides the last layer's output."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        a, b, c, d = self.layers
        return (np.tanh((features - self.mean) / self.scale @ a + b) @ c + d)[:, 0]

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -30, 30)))

    @classmethod
    def fitted(cls, features: np.ndarray, labels: np.ndarray, hidden: int = 32, epochs: int = 30, seed: int = 7) -> Network:
        """Trains on nine tenths of the rows by Adam steps and fits the temperature on the rest.
        With labels of one class only, or none, every score is that class's share, or a half."""
        rng = np.random.default_rng(seed)
        size = features.shape[1]
        net = cls(features.mean(axis=0) if len(features) else np.zeros(size), features.std(axis=0) + 1e-4 if len(features) else np.ones(size),
                  [rng.normal(0, size ** -0.5, (size, hidden)), np.zeros(hidden), np.zeros((hidden, 1)), np.zeros(1)])
        if len(np.unique(labels)) < 2:
            net.layers[3][:] = 0.0 if not len(labels) else 30.0 if labels[0] else -30.0
            return net
        order = rng.permutation(len(features))
        aside, train = order[:len(order) // 10], order[len(order) // 10:]
        inputs, targets = (features[train] - net.mean) / net.scale, labels[train].astype(float)[:, None]
        first, second = [np.zeros_like(p) for p in net.layers], [np.zeros_like(p) for p in net.layers]
        step = 0
        for _ in range(epochs):
            rows = rng.permutation(len(inputs))
            for at in range(0, len(rows), 256):
                x, y = inputs[rows[at:at + 256]], targets[rows[at:at + 256]]
                a, b, c, d = net.layers
                inner = np.tanh(x @ a + b)
                error = (1 / (1 + np.exp(-np.clip(inner @ c + d, -30, 30))) - y) / len(x)
                back = error @ c.T * (1 - inner ** 2)
                step += 1
                for i, slope in enumerate((x.T @ back + 1e-4 * a, back.sum(0), inner.T @ error + 1e-4 * c, error.sum(0))):
                    first[i] = 0.9 * first[i] + 0.1 * slope
                    second[i] = 0.999 * second[i] + 0.001 * slope ** 2
                    net.layers[i] = net.layers[i] - 0.003 * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
        if len(aside):
            logits, truth = net.logits(features[aside]), labels[aside]

            def loss(temperature: float) -> float:
                return float(np.mean(np.logaddexp(0, np.where(truth == 1, -logits, logits) / temperature)))

            net.temperature = float(min(np.geomspace(0.25, 8, 41), key=loss))
        return net


def held_out(doc_id: str = "doc_id"):
    """Documents that no label is learnt from: a fifth, by checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def scored(docs: DataFrame, labels: DataFrame, column: str = "score") -> DataFrame:
    """``docs`` with ``column``, the probability of quality label 1, in place of any column of that name.

    ``labels`` has doc_id and quality (0, 1 or null). Word vectors come from all texts; labels only
    from documents that aren't ``held_out``. Texts without words, and nulls, get a score too.
    """
    columns = [f"c{i}" for i in range(len(docs.columns))]
    inner = docs.toDF(*columns)
    text = columns[docs.columns.index("text")]
    vectors = word_vectors(docs)
    known = labels.where("quality in (0, 1)").where(~F.coalesce(held_out(), F.lit(True))).select("doc_id", "quality")
    share = TRAINING_ROWS / max(TRAINING_ROWS, known.count())
    # bounded by TRAINING_ROWS, so it can go to the texts, which are never shuffled
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share))
    rows = pooled(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), vectors).select("doc_id", "quality", "features").toPandas().sort_values("doc_id", kind="stable")
    features = np.array(rows["features"].tolist(), np.float64).reshape(-1, FEATURES)
    network = docs.sparkSession.sparkContext.broadcast(Network.fitted(features, rows["quality"].to_numpy(np.int64)))

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        values = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, FEATURES)
        return pa.array(network.value.scores(values), pa.float64())

    result = pooled(inner.withColumn("text", F.col(text)), vectors)
    kept = [F.col(c).alias(name) for c, name in zip(columns, docs.columns) if name != column]
    return result.select(*kept, score("features").alias(column))


def without_poor(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score reaches ``KEEP``, with their own columns."""
    column = "score"
    while column in docs.columns:
        column += "_"
    return scored(docs, labels, column).where(F.col(column) >= KEEP).select(docs.columns)


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's quality score from its whole text, and whether it would be kept."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    return scored(docs, labels).select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                                       (F.col("score") >= KEEP).cast("int").alias("predicted"))
