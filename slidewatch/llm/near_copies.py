"""Groups of documents that are nearly the same, by MinHash with shifted permutations.

Two fixed permutations make all signature values: the second is applied again and again to
the first one's output, shifted in a circle. Documents that agree on a band of their
signatures are candidates; among candidates the sets of word sequences themselves decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slidewatch.llm.blocks import fold_table, mixed, text_blocks, word_bounds, word_hashes
from slidewatch.operators.components import connected_components
from slidewatch.session import materialize

#: Words in a shingle, and the least similarity of linked documents in percent.
SHINGLE, PERCENT = 5, 75
#: Documents of that similarity share none of the bands about once in 200,000 pairs.
BANDS, ROWS = 32, 4
#: Shingles of candidates that one task compares; larger groups are compared block by block.
GROUP_SHINGLES = 1_500_000

#: Words are runs of anything but blanks, tabs and line ends, in lower case.
WORD_BYTES = fold_table(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    """For slices of a text column, the first row and each text's distinct shingles, hashed and sorted.

    A text of fewer words than a shingle has all of them as one; a text without words has none.
    """
    steps = np.array([pow(0x9E3779B97F4A7C15, i + 1, 1 << 64) for i in range(SHINGLE)], np.uint64)
    for row, data, offsets in text_blocks(texts):
        folded = WORD_BYTES[data]
        starts, ends, firsts = word_bounds(folded, offsets)
        words = word_hashes(folded, starts, ends)
        length = max(0, len(words) - SHINGLE + 1)
        shingles = mixed(sum((words[i:i + length] * steps[i] for i in range(SHINGLE)), np.zeros(length, np.uint64)))
        sets = []
        for first, end in zip(firsts.tolist(), firsts[1:].tolist()):
            if end - first >= SHINGLE:
                sets.append(np.unique(shingles[first:end - SHINGLE + 1]))
            else:
                few = words[first:end]
                sets.append(mixed((few * steps[:len(few)]).sum(keepdims=True) + np.uint64(len(few))) if len(few) else few)
        yield row, sets


def _permuted(values: np.ndarray, factor: int, other: int) -> np.ndarray:
    """A fixed permutation of the 32-bit integers."""
    values = values ^ (values >> np.uint32(16))
    values *= np.uint32(factor)
    values ^= values >> np.uint32(13)
    values *= np.uint32(other)
    values ^= values >> np.uint32(16)
    return values


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """A key for each band of each non-empty set's signature; equal keys mean equal values in the band."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    first = _permuted((np.concatenate(sets) >> np.uint64(32)).astype(np.uint32), 0x85EBCA6B, 0xC2B2AE35)
    keys = np.zeros((len(sets), BANDS), np.uint64)
    for i in range(BANDS * ROWS):
        least = np.minimum.reduceat(_permuted(first + np.uint32(i + 1), 0x7FEB352D, 0x846CA68B), starts)
        keys[:, i // ROWS] = mixed(keys[:, i // ROWS] + least + np.uint64(i << 32))
    return keys.view(np.int64)


SKETCH = "struct<n_shingles:bigint,digest:binary,bands:array<bigint>>"


def sketch(texts: pa.Array) -> pa.Array:
    """Each text's number of shingles, a digest of its set of shingles (null if empty), and band keys."""
    sizes, digests, bands = [], [], []
    for _, sets in shingle_sets(texts):
        full = [s for s in sets if len(s)]
        keys = iter(band_keys(full).tolist() if full else ())
        sizes += map(len, sets)
        digests += [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
        bands += [next(keys) if len(s) else [] for s in sets]
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))], ["n_shingles", "digest", "bands"])


def links_among(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that join all sets which a chain of similar ones connects, without comparing all pairs.

    A set's shared elements with all sets not yet reached are counted at once, from lists of which
    sets hold an element. The lists are made anew when half of the sets they name are reached.
    """
    sizes = np.array([len(s) for s in sets])
    bounds = np.cumsum([0, *sizes])
    elements = np.concatenate(sets)
    order = np.argsort(elements, kind="stable")
    elements = elements[order]
    # elements are numbered in 32 bits, and sets are listed by the elements they hold
    held = np.cumsum(np.append(False, elements[1:] != elements[:-1]), dtype=np.int32)
    holders = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[order]
    numbers = np.empty(len(held), np.int32)
    numbers[order] = held
    every = np.arange(held[-1] + 2, dtype=np.int32)
    del elements, order
    starts = np.searchsorted(held, every)
    waiting, listed, links = np.ones(len(sets), bool), len(sets), []
    for root in range(len(sets)):
        if not waiting[root]:
            continue
        waiting[root], todo = False, [root]
        while todo and waiting.any():
            if 2 * waiting.sum() < listed:
                keep = waiting[holders]
                holders, held, listed = holders[keep], held[keep], int(waiting.sum())
                starts = np.searchsorted(held, every)
            at = todo.pop()
            own = numbers[bounds[at]:bounds[at + 1]]
            times = starts[own + 1] - starts[own]
            place = np.arange(times.sum()) + np.repeat(starts[own] - np.cumsum(times) + times, times)
            shared = np.bincount(holders[place], minlength=len(sets))
            near = np.flatnonzero(waiting & (100 * shared >= PERCENT * (sizes[at] + sizes - shared)))
            waiting[near] = False
            links += [(at, int(i)) for i in near]
            todo += near.tolist()
    return links


def _compare(group: pa.Table) -> pa.Table:
    ids = group.column("doc_id").to_pylist()
    sets = [s for _, part in shingle_sets(group.column("text")) for s in part]
    links = links_among(sets)
    return pa.table({"a": pa.array([ids[i] for i, _ in links], pa.int64()), "b": pa.array([ids[j] for _, j in links], pa.int64())})


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of each document of ``docs`` (doc_id, text).

    Two documents are linked if their sets of shingles have ``PERCENT`` of all elements in common;
    ``component_id`` is the smallest doc_id that links lead to. Documents without words are linked
    with nothing. Documents with equal sets are compared once, for all of them. Candidates are
    gathered in groups that bands connect; a large group is split into blocks, and each pair of
    blocks is compared by itself, so no task holds more than two blocks.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = materialize(texts.select("doc_id", F.arrow_udf(sketch, SKETCH)("text").alias("s")).select("doc_id", "s.*"), "sketches")
    distinct = sketches.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    firsts = materialize(sketches.join(distinct, "digest").select("doc_id", "first_id", "n_shingles", F.when(F.col("doc_id") == F.col("first_id"), F.col("bands")).alias("bands")), "set-firsts")
    keys = firsts.where("bands is not null").select("doc_id", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("most > least").select("band", "least")
    candidates = connected_components(keys.join(shared, "band").where("doc_id > least").select("doc_id", "least"))
    members = candidates.select(F.col("node").alias("doc_id"), "component").unionByName(candidates.select(F.col("component").alias("doc_id"), "component").distinct())
    members = materialize(members.join(firsts.where("bands is not null").select("doc_id", "n_shingles"), "doc_id"), "candidates")
    blocks = members.groupBy("component").agg((F.sum("n_shingles") / GROUP_SHINGLES + 1).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: i != F.col("block"))))
    placed = (members.join(blocks, "component").withColumn("block", block).withColumn("other", other)
              .select("doc_id", "component", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two")))
    # candidates grow with the corpus, so they are never broadcast to the texts
    links = texts.join(placed.hint("merge"), "doc_id").groupBy("component", "one", "two").applyInArrow(_compare, "a long, b long")
    groups = connected_components(links).select(F.col("node").alias("first_id"), "component")
    found = firsts.join(groups, "first_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))
    return found.unionByName(sketches.where("digest is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def near_copy_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's group of near copies, and whether it is the one of its group to keep."""
    groups = near_copy_groups(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` less all but one document of each group of near copies. Rows without a doc_id stay.

    Rows with the same doc_id are one document's: they stay together if any of their texts is
    to be kept, so no text that stands alone is lost."""
    judged = near_copy_groups(docs).groupBy(F.col("doc_id").alias("copy_id")).agg(F.bool_and(F.col("doc_id") != F.col("component_id")).alias("copy"))
    copies = judged.where("copy").select("copy_id")
    return docs.join(copies, docs["doc_id"] == copies["copy_id"], "left_anti")
