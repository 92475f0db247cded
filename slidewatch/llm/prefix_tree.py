"""What conversations have in common from their first turn on, as a tree of shared beginnings.

Conversations are dealt to shards by id. A shard keeps, for each position and turn, a bitmap of
the conversations with that turn there. Going down from the root, the bitmap of a beginning and those of
the turns at the next position give the longer beginnings and the conversations that have them.
Beginnings that several shards know are then put together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slidewatch.operators.joins import skew_join
from slidewatch.session import materialize

#: Turns and conversations that a shard holds at most, but for a conversation that is longer by itself.
SHARD_TURNS, SHARD_CONVERSATIONS = 200_000, 16_384

NODE = ("node binary, parent binary, depth long, chars long, conv_id long, parent_conv_id long, n_convs long, "
        "n_ends long, ends string, n_leaves long, spared long")


def ordered_turns(turns: DataFrame) -> DataFrame:
    """conv_id, position (from 1), a digest of role and text, and the text's code points. Null roles and texts
    count as empty; turns with the same number follow in the order of their digests."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)).alias("digest"),
        F.length(text).cast("long").alias("chars"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "digest")
    return rows.withColumn("position", F.row_number().over(order).cast("long")).select("conv_id", "position", "digest", "chars")


def shard_nodes(ids: list[int], turns: list[list[tuple[bytes, int]]]) -> Iterator[tuple]:
    """The beginnings of some conversations, whose ids ascend; a row of ``NODE`` for each.

    A bitmap is an integer with a bit for each conversation. Only turns that a conversation with the
    beginning has next are looked up, so there are as many intersections as beginnings.
    """
    postings: dict[tuple[int, bytes], int] = {}
    lengths: dict[int, int] = {}
    for at, own in enumerate(turns):
        bit = 1 << at
        lengths[len(own)] = lengths.get(len(own), 0) | bit
        for position, (digest, _) in enumerate(own):
            postings[position, digest] = postings.get((position, digest), 0) | bit
    # from the root down; a beginning is finished when all longer ones are
    path = [[b"", b"", 0, (1 << len(ids)) - 1, None, 0, 0]]
    while path:
        node = path[-1]
        name, parent, chars, members, rest, leaves, spared = node
        depth = len(path) - 1
        if rest is None:
            rest = members & ~lengths.get(depth, 0)
        if rest:
            digest, size = turns[(rest & -rest).bit_length() - 1][depth]
            longer = members & postings[depth, digest]
            node[4] = rest & ~longer
            path.append([hashlib.sha256(name + digest).digest(), name, size, longer, None, 0, 0])
            continue
        path.pop()
        count, first, ends = members.bit_count(), (members & -members).bit_length() - 1, members & lengths.get(depth, 0)
        leaves, spared = leaves or 1, spared + (count - 1) * chars
        if path:
            path[-1][5] += leaves
            path[-1][6] += spared
        ended = []
        while ends:
            ended.append(ids[(ends & -ends).bit_length() - 1])
            ends &= ends - 1
        above = path[-1][3] if path else 0
        yield (name, parent if path else None, depth, chars, ids[first], ids[(above & -above).bit_length() - 1] if path else None,
               count, len(ended), ",".join(map(str, ended)), leaves, spared)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts ordered turns between conversations, and finds the beginnings in each part."""
    schema = pa.schema([(c.split()[0], {"binary": pa.binary(), "long": pa.int64(), "string": pa.large_string()}[c.split()[1]]) for c in NODE.split(", ")])
    ids: list[int] = []
    turns: list[list] = []
    held = 0

    def found() -> Iterator[pa.RecordBatch]:
        rows = []
        for row in shard_nodes(ids, turns):
            rows.append(row)
            if len(rows) == 10_000:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                rows = []
        if rows:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    for batch in batches:
        for conv_id, digest, chars in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "digest", "chars"))):
            if not ids or conv_id != ids[-1]:
                if held >= SHARD_TURNS or len(ids) >= SHARD_CONVERSATIONS:
                    yield from found()
                    ids, turns, held = [], [], 0
                ids.append(conv_id)
                turns.append([])
            if digest is not None:
                turns[-1].append((digest, chars))
                held += 1
    if ids:
        yield from found()


def _joined_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash for each node over its lists of ids, which come one after the other."""
    node, digest = None, None
    for batch in batches:
        done = []
        for name, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
            if name != node:
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = name, hashlib.sha256(ends.encode())
            else:
                digest.update(b"," + ends.encode())
        yield pa.record_batch([pa.array([n for n, _ in done], pa.binary()), pa.array([h for _, h in done], pa.string())], ["node", "ends_sha256"])
    if digest:
        yield pa.record_batch([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def _with_what_hangs_below(shared: DataFrame) -> DataFrame:
    """``shared`` (node, parent, depth, n_leaves, saved_tokens) with both sums taken over all nodes below too.

    Each round joins every node with those twice as far below it as before, so the rounds grow with the
    logarithm of the depth.
    """
    sums = shared.select("node", F.col("parent").alias("above"), "n_leaves", "saved_tokens")
    deepest = shared.agg(F.max("depth")).first()[0]
    reach = 1
    while deepest is not None and reach <= deepest:
        below = sums.where("above is not null").groupBy(F.col("above").alias("node")).agg(F.sum("n_leaves").alias("l"), F.sum("saved_tokens").alias("s"))
        further = sums.select(F.col("node").alias("above"), F.col("above").alias("next"))
        sums = materialize(sums.join(below, "node", "left").join(further, "above", "left").select(
            "node", F.col("next").alias("above"), (F.col("n_leaves") + F.coalesce("l", F.lit(0))).alias("n_leaves"),
            (F.col("saved_tokens") + F.coalesce("s", F.lit(0))).alias("saved_tokens")), "subtree-sums")
        reach *= 2
    return sums.select("node", "n_leaves", "saved_tokens")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    The root is the empty beginning. Columns: node and parent (names of this and the next shorter
    beginning), depth (its turns), conv_id (the smallest with it), parent_conv_id, n_convs (conversations
    with it), n_children (beginnings one turn longer), n_leaves (beginnings from here on that none
    goes on from), saved_tokens (code points of turns from here on that need no second reading if
    equal beginnings are read once) and ends_sha256 (hash of the ids of conversations that end here).

    ``conversations`` (conv_id) names conversations that may have no turns; they belong to the root.
    Turns without a conv_id are left out, and repeated turns count as often as they come. Without any
    conversation there is no root. A conversation's turns, 40 bytes each, have to fit into a task.
    """
    rows = ordered_turns(turns)
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
        rows = ids.join(rows, "conv_id", "left")
    ordered = rows.repartitionByRange("conv_id").sortWithinPartitions("conv_id", "position")
    parts = materialize(ordered.select("conv_id", "digest", "chars").mapInArrow(_shards, NODE), "beginnings")
    merged = parts.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("chars").alias("chars"), F.min("conv_id").alias("conv_id"),
        F.min("parent_conv_id").alias("parent_conv_id"), F.sum("n_convs").alias("n_convs"), F.count("*").alias("shards"), F.sum("n_leaves").alias("n_leaves"),
        F.sum("spared").alias("saved_tokens"), F.max(F.when(F.col("n_ends") > 0, F.col("ends"))).alias("ends"), F.count_if(F.col("n_ends") > 0).alias("lists"))
    merged = materialize(merged, "merged-beginnings")

    # what only one shard knows is complete; the rest is summed up again over all shards
    shared = merged.where("shards > 1")
    own = merged.where("shards = 1").select("parent", "n_leaves", "saved_tokens")
    below = own.join(shared.select(F.col("node").alias("parent")), "parent", "left_semi").groupBy(F.col("parent").alias("node")).agg(
        F.sum("n_leaves").alias("l"), F.sum("saved_tokens").alias("s"))
    children = merged.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    known = shared.select("node", "parent", "depth", "conv_id", "n_convs", "chars").join(below, "node", "left").join(children, "node", "left")
    known = materialize(known.select(
        "node", "parent", "depth", "conv_id", F.when(F.col("n_children").isNull(), 1).otherwise(F.coalesce("l", F.lit(0))).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars") + F.coalesce("s", F.lit(0))).alias("saved_tokens")), "shared-beginnings")
    sums = _with_what_hangs_below(known).select("node", F.col("n_leaves").alias("all_leaves"), F.col("saved_tokens").alias("all_saved"))
    lists = parts.where("n_ends > 0").join(merged.where("lists > 1").select("node"), "node", "left_semi")
    hashes = lists.select("node", "conv_id", "ends").repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(_joined_ends, "node binary, ends_sha256 string")
    firsts = known.select(F.col("node").alias("parent"), F.col("conv_id").alias("first_of_parent"))
    found = skew_join(merged, firsts, ["parent"], "left")
    return (found.join(children, "node", "left").join(sums, "node", "left").join(hashes, "node", "left").select(
        "node", "parent", "conv_id", "depth", F.coalesce("first_of_parent", "parent_conv_id").alias("parent_conv_id"), "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"), F.coalesce("all_leaves", "n_leaves").alias("n_leaves"),
        F.coalesce("all_saved", "saved_tokens").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.coalesce("ends", F.lit("")), 256)).alias("ends_sha256")))
