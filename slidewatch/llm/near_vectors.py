"""Groups of vectors that point nearly the same way, by an epsilon grid order join.

Vectors are put in the order of the grid cells that hold them. The grid spans the leading principal
dimensions, and its cells are as wide as two linked vectors can lie apart. The ordered sequence
is then joined with itself, interval by interval: a pair of intervals whose cells are too far apart is
left out with all that it holds, and any other is split and looked at again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slidewatch.llm.neighbours import usable
from slidewatch.operators.components import connected_components
from slidewatch.session import materialize

#: The least cosine of linked vectors.
COSINE = 0.95
#: Leading principal dimensions that the grid spans, and vectors that show where they lie. Any choice
#: of dimensions gives the same links; a good one leaves out more.
DIMENSIONS, SAMPLE_ROWS = 8, 4096
#: Vectors in a block, and in the parts of two blocks that are compared at once.
BLOCK_ROWS, PART_ROWS = 2048, 256
#: Intervals that an interval is split into.
FAN = 16


def directions(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length 1, however large or small their components are."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def as_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each length of vectors in a sample of ``SAMPLE_ROWS``, the axes along which they differ most."""
    by_size: dict[int, list] = {}
    for row in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("embedding").collect():
        by_size.setdefault(len(row.embedding), []).append(row.embedding)
    return {size: np.linalg.svd((unit := directions(np.array(rows))) - unit.mean(axis=0), full_matrices=False)[2][:DIMENSIONS].T
            for size, rows in by_size.items()}


def _reach(cosine: float) -> float:
    """How far apart vectors of length 1 with that cosine lie, and a little more for rounding."""
    return float(np.sqrt(2 - 2 * cosine)) + 1e-9


def _place(axes: dict[int, np.ndarray], width: float) -> Column:
    """A digest of each vector, its place on the leading axes, and the grid cell of that place."""

    def place(vectors: pa.Array) -> pa.Array:
        sizes = np.diff(vectors.offsets.to_numpy())
        digests, places = [b""] * len(vectors), np.zeros((len(vectors), DIMENSIONS))
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            matrix = as_matrix(vectors.take(pa.array(at))) + 0.0  # so that a negative zero equals zero
            axis = axes.get(int(size), np.eye(size, min(size, DIMENSIONS)))
            places[at, :axis.shape[1]] = directions(matrix) @ axis
            for i, vector in zip(at.tolist(), matrix):
                digests[i] = hashlib.blake2b(vector.tobytes(), digest_size=16).digest()
        cells = np.floor(places / width).astype(np.int32)
        each = pa.array(np.arange(0, places.size + 1, DIMENSIONS, dtype=np.int32))
        return pa.StructArray.from_arrays([pa.array(digests, pa.binary()), pa.ListArray.from_arrays(each, pa.array(places.ravel())),
                                           pa.ListArray.from_arrays(each, pa.array(cells.ravel()))], ["digest", "place", "cell"])

    return F.arrow_udf(place, "struct<digest:binary,place:array<double>,cell:array<int>>")("embedding")


BLOCK = "part long, n long, size int, low array<double>, high array<double>, ids binary, copies binary, places binary, vectors binary"


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts the ordered vectors of a partition into numbered blocks of equally long vectors."""
    part, n, held = TaskContext.get().partitionId(), 0, None

    def block(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        places, vectors = (as_matrix(rows.column(c).combine_chunks()) for c in ("place", "embedding"))
        content = [pa.array([c.tobytes()], pa.binary()) for c in (rows.column("vec_id").to_numpy(), rows.column("copies").to_numpy(), places, vectors)]
        sides = [pa.array([side.tolist()]) for side in (places.min(axis=0), places.max(axis=0))]
        return pa.record_batch([pa.array([part]), pa.array([n]), pa.array([vectors.shape[1]], pa.int32()), *sides, *content],
                               ["part", "n", "size", "low", "high", "ids", "copies", "places", "vectors"])

    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = rows if held is None else pa.concat_tables([held, rows])
        while len(held):
            sizes = held.column("size").to_numpy()
            same = int(np.searchsorted(sizes, sizes[0], "right"))
            if same == len(held) and same < BLOCK_ROWS:
                break
            yield block(held.slice(0, min(same, BLOCK_ROWS)))
            held, n = held.slice(min(same, BLOCK_ROWS)), n + 1
    if held is not None and len(held):
        yield block(held)


def near_intervals(blocks: DataFrame, count: int, reach: float) -> DataFrame:
    """Pairs (one, two) of blocks that can hold linked vectors, from an ordered sequence of numbered blocks.

    Starts with the whole sequence and itself. Each step splits the intervals of the pairs left, and
    keeps pairs of parts whose places on the leading axes come within ``reach``.
    """
    level = 1
    while FAN ** level < count:
        level += 1
    pairs = blocks.sparkSession.range(1).select(F.lit(0).cast("long").alias("one"), F.lit(0).cast("long").alias("two"))
    sides = [F.col(side)[i].alias(f"{side}{i}") for side in ("low", "high") for i in range(DIMENSIONS)]
    boxes = blocks.select("block", *sides)
    for step in range(level - 1, -1, -1):
        bounds = [getattr(F, "min" if side == "low" else "max")(f"{side}{i}").alias(f"{side}{i}") for side in ("low", "high") for i in range(DIMENSIONS)]
        parts = boxes.groupBy(F.floor(F.col("block") / FAN ** step).alias("at")).agg(*bounds).withColumn("above", F.floor(F.col("at") / FAN))
        a, b = parts.alias("a"), parts.alias("b")
        apart = [F.greatest(F.lit(0.0), F.col(f"a.low{i}") - F.col(f"b.high{i}"), F.col(f"b.low{i}") - F.col(f"a.high{i}")) for i in range(DIMENSIONS)]
        pairs = (pairs.join(a, F.col("one") == F.col("a.above")).join(b, F.col("two") == F.col("b.above"))
                 .where((F.col("a.at") <= F.col("b.at")) & (sum(x * x for x in apart) <= reach * reach))
                 .select(F.col("a.at").alias("one"), F.col("b.at").alias("two")))
    return pairs


def merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the groups that links between ``a`` and ``b`` connect; a group's root is its first member."""
    while True:
        one, two = root[a], root[b]
        apart = one != two
        if not apart.any():
            return
        a, b, one, two = a[apart], b[apart], one[apart], two[apart]
        np.minimum.at(root, np.maximum(one, two), np.minimum(one, two))
        while (root[root] != root).any():
            root[:] = root[root]


def links_between(one: np.ndarray, two: np.ndarray, places: tuple[np.ndarray, np.ndarray], same: bool, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of two blocks that are linked, for parts of the blocks that aren't too far apart. A block
    that meets itself gives each link once."""
    units = directions(one), directions(two)
    starts = [np.arange(0, len(side), PART_ROWS) for side in (one, two)]
    low, high = ([f.reduceat(p, s, axis=0) for p, s in zip(places, starts)] for f in (np.minimum, np.maximum))
    apart = np.maximum(0, np.maximum(low[0][:, None] - high[1][None], low[1][None] - high[0][:, None]))
    for i, j in np.argwhere((apart ** 2).sum(axis=2) <= _reach(cosine) ** 2):
        if same and i > j:
            continue
        i, j = i * PART_ROWS, j * PART_ROWS
        found = units[0][i:i + PART_ROWS] @ units[1][j:j + PART_ROWS].T
        a, b = np.nonzero(np.triu(found >= cosine - 1e-9, 1) if same and i == j else found >= cosine - 1e-9)
        # near the border, the vectors as given decide
        close = np.flatnonzero(np.abs(found[a, b] - cosine) <= 1e-9)
        x, y = one[a[close] + i], two[b[close] + j]
        exact = (x * y).sum(axis=1) / (np.sqrt((x * x).sum(axis=1)) * np.sqrt((y * y).sum(axis=1)))
        keep = np.ones(len(a), bool)
        keep[close] = exact >= cosine
        yield a[keep] + i, b[keep] + j


def _compare(cosine: float):
    """For pairs of blocks: each linked vector, how many it is linked with, and one that its links lead to."""

    def read(row: pa.RecordBatch, side: str) -> list[np.ndarray]:
        ids, copies, places, vectors = (np.frombuffer(row.column(f"{c}{side}")[0].as_py(), kind)
                                        for c, kind in (("ids", np.int64), ("copies", np.int64), ("places", np.float64), ("vectors", np.float64)))
        return [ids, copies, places.reshape(len(ids), -1), vectors.reshape(len(ids), -1)]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                row = batch.slice(at, 1)
                same = row.column("one")[0] == row.column("two")[0]
                one, two = read(row, "1"), read(row, "2")
                ids, copies, shift = np.append(one[0], two[0]), np.append(one[1], two[1]), 0 if same else len(one[0])
                root, linked = np.arange(len(ids)), np.zeros(len(ids), np.int64)
                for a, b in links_between(one[3], two[3], (one[2], two[2]), same, cosine):
                    b = b + shift
                    merge(root, a, b)
                    np.add.at(linked, a, copies[b])
                    np.add.at(linked, b, copies[a])
                some = np.flatnonzero(linked)
                yield pa.record_batch([ids[some], ids[root[some]], linked[some]], ["vec_id", "other", "linked"])

    return compare


def near_vector_groups(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Each vec_id of ``vectors`` (vec_id, embedding) with n_links, how many others its vector is linked
    with, and component_id, the smallest vec_id that links lead to.

    Two vectors of equal length are linked if their cosine is at least ``cosine``. Vectors that are null,
    zero or hold null or non-finite components are linked with nothing. A vec_id that comes more
    than once counts as one vector, the least of its usable ones; rows without a vec_id are left out.

    Equal vectors are compared once, for all of them. A task holds two blocks of vectors at a time and
    returns a row per linked vector, however many links there are.
    """
    spark, reach = vectors.sparkSession, _reach(cosine)
    found = usable(vectors).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    placed = materialize(found.withColumn("p", _place(principal_axes(found), reach)).select("vec_id", "embedding", "p.*"), "placed-vectors")
    distinct = placed.groupBy("digest").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    members = materialize(placed.select("vec_id", "digest").join(distinct, "digest").select("vec_id", "first_id", "copies"), "equal-vectors")
    firsts = placed.join(members.where("vec_id = first_id").select("vec_id", "copies"), "vec_id").withColumn("size", F.size("embedding"))
    ordered = firsts.select("size", "cell", "vec_id", "copies", "place", "embedding").repartitionByRange("size", "cell", "vec_id").sortWithinPartitions("size", "cell", "vec_id")
    cut = materialize(ordered.mapInArrow(_cut, BLOCK), "vector-blocks")
    parts, longest = cut.agg(F.coalesce(F.max("part") + 1, F.lit(0)), F.coalesce(F.max("n") + 1, F.lit(0))).first()
    blocks = cut.withColumn("block", F.col("part") * longest + F.col("n"))
    pairs = near_intervals(blocks, parts * longest, reach)
    # turned by turns, so that each block takes part in about as many pairs on either side
    turned = (F.col("one") + F.col("two")) % 2 == 1
    pairs = pairs.select(F.when(turned, F.col("two")).otherwise(F.col("one")).alias("one"), F.when(turned, F.col("one")).otherwise(F.col("two")).alias("two"))
    one, two = (blocks.select(F.col("block").alias(name), F.col("size").alias(f"size{i}"), *(F.col(c).alias(f"{c}{i}") for c in ("ids", "copies", "places", "vectors")))
                for i, name in ((1, "one"), (2, "two")))
    tasks = max(spark.sparkContext.defaultParallelism, parts * longest)
    met = pairs.join(one, "one").repartition(tasks, "two").join(two.hint("merge"), "two").where("size1 = size2").drop("size1", "size2")
    links = materialize(met.mapInArrow(_compare(cosine), "vec_id long, other long, linked long"), "vector-links")
    counts = links.groupBy(F.col("vec_id").alias("first_id")).agg(F.sum("linked").alias("linked"))
    groups = connected_components(links.select("vec_id", "other")).select(F.col("node").alias("first_id"), "component")
    grouped = members.join(counts, "first_id", "left").join(groups, "first_id", "left").select(
        "vec_id", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"), F.coalesce("component", "first_id").alias("component_id"))
    every = vectors.select(F.col("vec_id").cast("long")).where("vec_id is not null").distinct()
    return every.join(grouped, "vec_id", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def near_vector_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each vector's group of near copies in the embeddings table, and whether it is the one to keep."""
    groups = near_vector_groups(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))
