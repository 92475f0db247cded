"""Finding training documents that repeat passages of evaluation texts word for word.

Each slice of the training texts gets a suffix array over its words, in which every suffix
of every evaluation text is looked up by binary search. Evaluation texts up to ``TEST_BYTES`` are
sent to every worker and searched in one pass over the documents. Longer ones are searched in several
passes, so no worker and not the Spark driver either holds more than one such block at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slidewatch.llm.blocks import fold_table, text_blocks, word_bounds, word_hashes
from slidewatch.session import materialize

#: Shortest passage that counts, in words; a shorter evaluation text counts as a whole.
WINDOW = 13
#: A document is contaminated if passages cover at least one word in so many.
WORDS_PER_HIT = 20
#: Bytes of evaluation texts that are searched in one pass over the documents. A worker needs about 15 times as much memory.
TEST_BYTES = 8 << 20
SHARD_BYTES = 4 << 20

#: Words are runs of digits, letters and non-ASCII characters, in lower case.
WORD_BYTES = fold_table(lambda b: 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80)

MATCHES = "array<struct<item_id:bigint,item_word:int,doc_word:int,words:int>>"
MATCH_TYPE = pa.list_(pa.struct([("item_id", pa.int64()), ("item_word", pa.int32()), ("doc_word", pa.int32()), ("words", pa.int32())]))


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    folded = WORD_BYTES[data]
    starts, ends, firsts = word_bounds(folded, offsets)
    return word_hashes(folded, starts, ends), firsts


def _keys(numbers: np.ndarray, at: np.ndarray, window: int) -> np.ndarray:
    """The ``window`` word numbers from each place on, as byte strings that sort as the words do."""
    table = numbers[at[:, None] + np.arange(window)].astype(">u4")
    return np.ascontiguousarray(table).view(f"S{4 * window}").ravel()


def _spans(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every number from ``low`` up to ``high`` of each row, after the row it belongs to."""
    times = high - low
    row = np.repeat(np.arange(len(times)), times)
    return row, low[row] + np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)


@dataclass
class TestTexts:
    """A block of evaluation texts, ready to be looked up: the sorted hashes of its words, and for
    each suffix its item, first word, length (``window`` words or the whole item), key, and the words
    before and after it, -1 where the item has no suffix that starts one word earlier or later."""

    vocabulary: np.ndarray
    item: np.ndarray
    word: np.ndarray
    length: np.ndarray
    keys: np.ndarray
    before: np.ndarray
    after: np.ndarray
    window: int

    @classmethod
    def of(cls, items: list[tuple[int, str]], window: int) -> TestTexts:
        rows = [_words(data, offsets) + (row,) for row, data, offsets in text_blocks(pa.array([text for _, text in items], pa.string()))]
        hashes = np.concatenate([np.zeros(0, np.uint64), *(h for h, _, _ in rows)])
        counts = np.concatenate([np.zeros(0, np.int64), *(np.diff(firsts) for _, firsts, _ in rows)])
        vocabulary = np.unique(hashes)
        numbers = np.searchsorted(vocabulary, hashes) + 1
        suffixes = np.maximum(counts - window + 1, np.minimum(counts, 1))
        owner = np.repeat(np.arange(len(items)), suffixes)
        word = np.arange(len(owner)) - np.repeat(np.cumsum(suffixes) - suffixes, suffixes)
        length = np.minimum(counts, window)[owner]
        padded = np.concatenate([numbers, np.zeros(window, numbers.dtype)])
        at = (np.cumsum(counts) - counts)[owner] + word
        table = padded[at[:, None] + np.arange(window)]
        table[np.arange(window) >= length[:, None]] = 0
        keys = np.ascontiguousarray(table.astype(">u4")).view(f"S{4 * window}").ravel()
        ids = np.array([item for item, _ in items], np.int64)
        before = np.where(word > 0, padded[at - 1], -1)
        after = np.where(word + 1 < suffixes[owner], padded[np.minimum(at + window, len(padded) - 1)], -1)
        return cls(vocabulary, ids[owner], word, length, keys, before, after, window)

    def matches(self, texts: pa.Array) -> list[list[dict]]:
        """For each text the longest passages that it shares with the items."""
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        if not len(self.keys):
            return found
        for row, data, offsets in text_blocks(texts, SHARD_BYTES):
            for text, match in self._search(*_words(data, offsets)):
                found[row + text].append(match)
        return found

    def _search(self, hashes: np.ndarray, firsts: np.ndarray):
        near = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
        # one empty place after each text, and a window of them at the end, so that no match crosses texts
        place = np.arange(len(hashes)) + text
        numbers = np.zeros(len(hashes) + len(firsts) + self.window, np.int64)
        numbers[place] = np.where(self.vocabulary[near] == hashes, near + 1, 0)
        gaps = np.flatnonzero(numbers == 0)
        known = gaps[np.searchsorted(gaps, place)] - place
        # a suffix can only match if its first words, as many as the shortest item has, are all known
        suffixes = place[known >= self.length.min()]
        keys = _keys(numbers, suffixes, self.window)
        order = np.argsort(keys, kind="stable")
        keys, suffixes = keys[order], suffixes[order]
        low, high = np.searchsorted(keys, self.keys, "left"), np.searchsorted(keys, self.keys, "right")
        short = np.flatnonzero(self.length < self.window)
        last = self.keys[short].view(np.uint8).reshape(len(short), 4 * self.window).copy()
        last[np.arange(last.shape[1]) >= 4 * self.length[short, None]] = 255
        high[short] = np.searchsorted(keys, last.view(self.keys.dtype).ravel(), "right")
        if not (high > low).any():
            return
        same = np.append(0, np.cumsum(keys[1:] != keys[:-1]))
        starts = self._edges(same, suffixes, numbers[suffixes - 1], self.before, low, high)
        ends = self._edges(same, suffixes, numbers[suffixes + self.window], self.after, low, high)
        owner = np.searchsorted(firsts[1:] + np.arange(len(firsts) - 1), starts[1], "right")
        for i, at, j, t in zip(*starts, ends[0], owner):
            yield int(t), {"item_id": int(self.item[i]), "item_word": int(self.word[i]), "doc_word": int(at - t - firsts[t]),
                           "words": int(self.word[j] - self.word[i] + self.length[j])}

    def _edges(self, same: np.ndarray, suffixes: np.ndarray, beside: np.ndarray, wanted: np.ndarray, low: np.ndarray, high: np.ndarray):
        """The hits at one end of a passage: item suffixes and places in the texts whose neighbours differ.

        Places come in the order of their keys, ``same`` numbers equal keys, and ``beside`` is the word next
        to each place. Sorted by that word too, the hits of a suffix that go on are one range, which is left
        out, so that an item and a text that both repeat a phrase don't meet in all pairs of places. Edges
        are sorted by item, by the distance of both places, and by place: the first start of a passage then
        belongs to the first end, and so on.
        """
        base = len(self.vocabulary) + 2
        order = np.argsort(same * base + beside, kind="stable")
        ranked, suffixes = (same * base + beside)[order], suffixes[order]
        goal = same[np.minimum(low, len(same) - 1)] * base + wanted
        skip, resume = (np.clip(np.searchsorted(ranked, goal, side), low, high) for side in ("left", "right"))
        hits = [_spans(low, skip), _spans(resume, high)]
        suffix, at = np.concatenate([h[0] for h in hits]), suffixes[np.concatenate([h[1] for h in hits])]
        order = np.lexsort((at, at - self.word[suffix], suffix - self.word[suffix]))
        return suffix[order], at[order]


def _test_blocks(spark: SparkSession, items: DataFrame, window: int) -> Iterator[Broadcast]:
    """The texts of ``items`` in blocks of about ``TEST_BYTES``, chosen by a hash of the rows; at least one."""
    items = items.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null").distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // TEST_BYTES + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        if rows or blocks == 1:
            yield spark.sparkContext.broadcast(TestTexts.of([(r.item_id, r.text) for r in rows], window))


def _searched(test: Broadcast):
    @F.arrow_udf(MATCHES)
    def search(texts: pa.Array) -> pa.Array:
        return pa.array(test.value.matches(texts), MATCH_TYPE)

    # else Spark would search the texts once for a filter and again for the columns
    return search.asNondeterministic()


def _in_passes(docs: DataFrame, tests: Iterator[Broadcast], column: str) -> DataFrame:
    """``docs`` with the passages of all ``tests``, one pass each. Only texts with passages are stored, by
    their digest, so equal texts share them."""
    digest = F.sha2(F.col("text").cast("binary"), 256)
    passes = []
    for test in tests:
        found = docs.select(digest.alias("_text"), _searched(test)("text").alias("_found")).where(F.size("_found") > 0)
        passes.append(materialize(found.dropDuplicates(["_text"]), "passages"))
        test.unpersist()
    found = reduce(DataFrame.unionByName, passes).groupBy("_text").agg(F.flatten(F.collect_list("_found")).alias("_found"))
    joined = docs.withColumn("_digest", digest).join(found, F.col("_digest") == F.col("_text"), "left")
    return joined.withColumn(column, F.coalesce("_found", F.array().cast(MATCHES))).drop("_digest", "_text", "_found")


def verbatim_matches(docs: DataFrame, items: DataFrame, window: int = WINDOW, column: str = "matches") -> DataFrame:
    """``docs`` with the longest passages each text shares with the texts of ``items`` (item_id, text).

    A passage is at least ``window`` words long, or a whole item of fewer words. Items without an
    id or without words match nothing.
    """
    tests = list(islice(blocks := _test_blocks(docs.sparkSession, items, window), 2))
    if len(tests) == 1:
        return docs.withColumn(column, _searched(tests[0])("text"))
    return _in_passes(docs, chain(tests, blocks), column)


JUDGED = "struct<n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,contaminated:boolean>"
JUDGED_TYPE = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("n_items", pa.int64()), ("items_sha256", pa.string()), ("contaminated", pa.bool_())])


def _judgements(texts: pa.Array, matches: list[list[dict]]) -> pa.Array:
    words = np.concatenate([np.zeros(0, np.int64), *(
        np.diff(word_bounds(WORD_BYTES[data], offsets)[2]) for _, data, offsets in text_blocks(texts))])
    rows = []
    for n, passages in zip(words.tolist(), matches):
        hit = reach = 0
        for start, end in sorted((p["doc_word"], p["doc_word"] + p["words"]) for p in passages):
            hit += max(0, end - max(start, reach))
            reach = max(reach, end)
        found = sorted({str(p["item_id"]) for p in passages})
        rows.append({"n_words": n, "n_hit": hit, "n_items": len(found), "items_sha256": hashlib.sha256(",".join(found).encode()).hexdigest(),
                     "contaminated": hit > 0 and WORDS_PER_HIT * hit >= n})
    return pa.array(rows, JUDGED_TYPE)


def judged(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with ``judged``: words, words inside passages of ``items``, items found, a digest of those
    items' ids (sorted as text, joined by commas), and whether the document is contaminated. Passages are
    those of ``verbatim_matches``; one block of items is searched and judged in one step, so each text is sent
    to one worker."""
    tests = list(islice(blocks := _test_blocks(docs.sparkSession, items, window), 2))
    if len(tests) == 1:
        test = tests[0]

        @F.arrow_udf(JUDGED)
        def judge(texts: pa.Array) -> pa.Array:
            return _judgements(texts, test.value.matches(texts))

        return docs.withColumn("judged", judge.asNondeterministic()("text"))

    @F.arrow_udf(JUDGED)
    def judge_found(texts: pa.Array, matches: pa.Array) -> pa.Array:
        return _judgements(texts, matches.to_pylist())

    found = _in_passes(docs, chain(tests, blocks), "_passages")
    return found.withColumn("judged", judge_found.asNondeterministic()("text", "_passages")).drop("_passages")


def contamination_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document how many of its words lie in passages of the benchmark table, and whether that
    makes it unfit for training."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    return judged(docs, items).select("doc_id", "judged.*")


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that aren't contaminated, with their own columns. A null text is kept."""
    names = [f"c{i}" for i in range(len(docs.columns))]
    inner = docs.toDF(*names).withColumn("text", F.col(names[docs.columns.index("text")]))
    kept = judged(inner, items).where("not judged.contaminated")
    return kept.select(*names).toDF(*docs.columns)
