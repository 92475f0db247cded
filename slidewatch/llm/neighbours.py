"""Nearest vectors by vantage-point trees, one tree for each shard of the vectors.

A tree splits its vectors by their distance to one of them, again and again. By the triangle
inequality a search can leave out the side that holds nothing near enough; ``relax`` above 1
leaves out more, at the risk of missing some, and 1 finds all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slidewatch.session import materialize

#: Vectors in a shard's tree and queries that search it together, on average.
SHARD_ROWS, QUERY_ROWS = 8192, 1024
LEAF = 32
NEIGHBOURS = 10


def build_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of a tree's vectors and a radius for each place.

    A node is a range of places. The first is its vantage point; of the others the half within
    its radius comes first. Ranges of up to ``LEAF`` places aren't split.
    """
    order, radius = np.arange(len(vectors)), np.zeros(len(vectors))
    todo = [(0, len(vectors))]
    while todo:
        low, high = todo.pop()
        if high - low <= LEAF:
            continue
        rest = order[low + 1:high]
        away = np.linalg.norm(vectors[rest] - vectors[order[low]], axis=1)
        half = len(rest) // 2
        split = np.argpartition(away, half)
        order[low + 1:high], radius[low] = rest[split], away[split[half]]
        todo += [(low + 1, low + 1 + half), (low + 1 + half, high)]
    return order, radius


class Search:
    """The nearest vectors of a tree to each of some queries, ties going to the smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, radius: np.ndarray, count: int, relax: float):
        self.ids, self.vectors, self.radius, self.count, self.relax = ids, vectors, radius, count, relax

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distances and ids, a row per query; missing ones are infinite."""
        self.query_ids, self.queries = query_ids, queries
        self.far = np.full((len(queries), self.count), np.inf)
        self.found = np.full((len(queries), self.count), np.iinfo(np.int64).max)
        self._visit(0, len(self.vectors), np.arange(len(queries)), None)
        return self.far, self.found

    def _visit(self, low: int, high: int, rows: np.ndarray, gap: np.ndarray | None) -> None:
        """``gap``: how near each query can be to what lies in the range, at least."""
        if gap is not None:
            rows = rows[gap * self.relax <= self.far[rows, -1] * (1 + 1e-9)]
        if not len(rows) or low == high:
            return
        if high - low <= LEAF:
            self._compare(low, high, rows)
            return
        away = self._compare(low, low + 1, rows)[:, 0]
        middle, border = low + 1 + (high - low - 1) // 2, self.radius[low]
        inside = away < border
        sides = ((low + 1, middle), (middle, high))
        # the side that a query lies in first, so that less is near enough on the other
        self._visit(*sides[0], rows[inside], None)
        self._visit(*sides[1], rows[~inside], None)
        self._visit(*sides[1], rows[inside], border - away[inside])
        self._visit(*sides[0], rows[~inside], away[~inside] - border)

    def _compare(self, low: int, high: int, rows: np.ndarray) -> np.ndarray:
        away = np.sqrt(((self.queries[rows, None, :] - self.vectors[None, low:high]) ** 2).sum(axis=2))
        ids = np.broadcast_to(self.ids[low:high], away.shape)
        others = np.where(ids == self.query_ids[rows, None], np.inf, away)
        better = (others <= self.far[rows, -1:]).any(axis=1)
        if better.any():
            rows = rows[better]
            far = np.hstack([self.far[rows], others[better]])
            found = np.hstack([self.found[rows], np.where(np.isinf(others[better]), np.iinfo(np.int64).max, ids[better])])
            best = np.lexsort((found, far), axis=1)[:, :self.count]
            self.far[rows], self.found[rows] = np.take_along_axis(far, best, 1), np.take_along_axis(found, best, 1)
        return away


TREE = "size int, shard long, ids binary, vectors binary, radius binary"


def _tree(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    vectors = rows.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1).astype(np.float64)
    order, radius = build_tree(vectors)
    ids = rows.column("vec_id").to_numpy()[order]
    return pa.table({"size": pa.array([key[0].as_py()], pa.int32()), "shard": pa.array([key[1].as_py()], pa.int64()), "ids": [ids.tobytes()],
                     "vectors": [vectors[order].tobytes()], "radius": [radius.tobytes()]})


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id, embedding (doubles) and size of the vectors that can be compared: not null or zero, and
    without null or non-finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where("vec_id is not null and embedding is not null")
            .where(finite & F.exists("embedding", lambda x: x != 0)).withColumn("size", F.size("embedding")))


def build_index(vectors: DataFrame) -> tuple[DataFrame, int]:
    """A tree for each shard of the usable vectors, stored in the shared folder, and the number of
    shards. Vectors of different length never share a tree. All vectors are indexed."""
    rows = usable(vectors)
    shards = rows.count() // SHARD_ROWS + 1
    sharded = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
    return materialize(sharded.groupBy("size", "shard").applyInArrow(_tree, TREE), "vector-trees"), shards


def nearest(index: DataFrame, shards: int, queries: DataFrame, count: int = NEIGHBOURS, relax: float = 1.0) -> DataFrame:
    """The ``count`` nearest indexed vectors to each query (vec_id, embedding), itself left out:
    query_id, rank from 1, vec_id and score (the Euclidean distance).

    Queries are packed into blocks of about ``QUERY_ROWS``, and each block searches each shard's
    tree, so no task holds more than one tree and one block.
    """
    asked = usable(queries)
    blocks = asked.count() // QUERY_ROWS + 1
    packed = (asked.groupBy("size", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
              .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("queries"))
              .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<bigint>"))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                row = batch.slice(at, 1)
                asked = row.column("queries").flatten()
                query_ids = asked.field("vec_id").to_numpy()
                vectors = asked.field("embedding").flatten().to_numpy().reshape(len(query_ids), -1)
                ids, radius = (np.frombuffer(row.column(c)[0].as_py(), kind) for c, kind in (("ids", np.int64), ("radius", np.float64)))
                tree = np.frombuffer(row.column("vectors")[0].as_py(), np.float64).reshape(len(ids), -1)
                far, found = Search(ids, tree, radius, count, relax).nearest(query_ids, vectors)
                full = np.isfinite(far)
                yield pa.record_batch([np.repeat(query_ids, full.sum(axis=1)), found[full], far[full]], ["query_id", "vec_id", "score"])

    hits = (packed.join(index, ["size", "shard"]).select("queries", "ids", "vectors", "radius")
            .mapInArrow(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def neighbour_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest vectors to every hundredth one of the embeddings table, searched among all."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    index, shards = build_index(vectors)
    return nearest(index, shards, vectors.where("vec_id % 100 = 0"))
