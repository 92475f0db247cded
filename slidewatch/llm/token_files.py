"""Writing documents as token ids in compressed blocks, and reading any part of them back.

A block holds the ids of some consecutive documents. Frequent pairs of neighbouring ids are
replaced by new symbols, again and again (Re-Pair); the block keeps these rules and how many
ids each symbol stands for, so a reader finds and expands just the part it wants.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.normalizers import ByteLevel

from slidewatch.session import run_folder

TOKENIZER = "word_bpe_49k.json"
#: Written after each document.
END_ID = 2
#: Symbols from here on stand for pairs.
FIRST_RULE = 1 << 17
#: A block is closed when it holds so many ids, and a document is never split.
BLOCK_IDS = 1 << 20
#: How often a pair must occur in a block to be worth a rule.
LEAST = 12
#: So much text is encoded at a time.
SLICE_BYTES = 4 << 20
WORDS_KEPT = 500_000

BLOCKS = ("part int, block int, ids_before bigint, doc_ids array<bigint>, doc_starts array<bigint>, n_ids bigint, "
          "rules binary, lengths binary, symbols binary")


@dataclass
class Grammar:
    """``rules[i]`` are the two symbols that ``FIRST_RULE + i`` stands for, ``lengths[i]`` its ids."""

    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> Grammar:
        """Replaces frequent pairs in rounds until none are left, all frequent ones of a round at once; where
        two overlap, the more frequent one is replaced.

        Only pairs with a new symbol can become frequent, so each round looks at these and at those left over.
        """
        size = len(ids)
        symbols = np.append(ids, 0).astype(np.uint32)  # one place more, so that the last id has a neighbour
        after, before = np.arange(1, size + 2), np.arange(-1, size)
        kept, waiting = np.ones(size + 1, bool), np.ones(size + 1, bool)
        kept[size] = waiting[-2:] = False
        rules, lengths, count = [np.zeros((0, 2), np.uint32)], [np.zeros(0, np.uint32)], 0
        while len(at := np.flatnonzero(waiting)) >= LEAST:
            pairs = symbols[at].astype(np.uint64) << np.uint64(32) | symbols[after[at]]
            # in a run of one symbol, only every other pair counts
            again = np.flatnonzero((pairs[1:] == pairs[:-1]) & (at[1:] == after[at[:-1]])) + 1
            if len(again):
                place = np.arange(len(again))
                first = np.maximum.accumulate(np.where(np.diff(again, prepend=-1) == 1, 0, place))
                odd = again[(place - first) % 2 == 0]
                at, pairs = np.delete(at, odd), np.delete(pairs, odd)
            bits = min(18, len(at).bit_length() + 1)
            slots = ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(np.int64)
            owner = np.zeros(1 << bits, np.uint64)
            owner[slots] = pairs  # pairs that share a slot take turns over the rounds
            own = owner[slots] == pairs
            often = np.bincount(slots[own], minlength=len(owner))[slots]
            waiting[at[own & (often < LEAST)]] = False
            frequent = np.flatnonzero(own & (often >= LEAST))
            if not len(frequent):
                continue
            at, slots = at[frequent], slots[frequent]
            rank = often[frequent] << 20 | slots  # no two pairs count as equally frequent
            overlap = at[1:] == after[at[:-1]]
            best = np.ones(len(at), bool)
            best[1:] &= ~overlap | (rank[1:] > rank[:-1])
            best[:-1] &= ~overlap | (rank[:-1] > rank[1:])
            used = np.bincount(slots[best], minlength=len(owner))
            chosen = np.flatnonzero(used >= LEAST)
            best &= used[slots] >= LEAST
            at, slots = at[best], slots[best]
            new = np.column_stack([owner[chosen] >> np.uint64(32), owner[chosen] & np.uint64(0xFFFFFFFF)]).astype(np.uint32)
            rules.append(new)
            lengths.append(cls._sizes(new, np.concatenate(lengths)).sum(axis=1).astype(np.uint32))
            number = np.zeros(len(owner), np.uint32)
            number[chosen] = np.arange(len(chosen)) + FIRST_RULE + count
            count += len(chosen)
            gone = after[at]
            symbols[at] = number[slots]
            after[at] = after[gone]
            before[after[gone]] = at
            kept[gone] = waiting[gone] = False
            waiting[at] = waiting[before[at]] = True
            waiting[[before[size], size]] = False
        return cls(np.concatenate(rules), np.concatenate(lengths), symbols[kept])

    @staticmethod
    def _sizes(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        sizes = np.ones(symbols.shape, np.int64)
        rule = symbols >= FIRST_RULE
        sizes[rule] = lengths[symbols[rule] - FIRST_RULE]
        return sizes

    def ids(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """The ids from ``start`` to ``stop``; only the symbols that cover them are expanded."""
        sizes = self._sizes(self.symbols, self.lengths)
        ends = np.cumsum(sizes)
        stop = (int(ends[-1]) if len(ends) else 0) if stop is None else stop
        if stop <= start:
            return np.zeros(0, np.uint32)
        first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
        symbols, sizes, begins = self.symbols[first:last], sizes[first:last], (ends - sizes)[first:last]
        ids = np.repeat(symbols, sizes)
        # each rule is expanded once, and copied to where it stands
        rule = np.flatnonzero(symbols >= FIRST_RULE)
        numbers, sizes = symbols[rule] - FIRST_RULE, sizes[rule]
        used = np.zeros(len(self.rules), bool)
        used[numbers] = True
        lengths = np.where(used, self.lengths, 0).astype(np.int64)
        expanded = self._expanded(np.flatnonzero(used) + FIRST_RULE, lengths[used])
        shift = (np.cumsum(lengths) - lengths)[numbers] - (begins[rule] - begins[0])
        places = np.flatnonzero(ids >= FIRST_RULE)
        ids[places] = expanded[places + np.repeat(shift, sizes)]
        return ids[start - begins[0]:stop - begins[0]]

    def _expanded(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        at, ids = np.cumsum(sizes) - sizes, np.empty(int(sizes.sum()), np.uint32)
        while len(symbols):
            rule = symbols >= FIRST_RULE
            ids[at[~rule]] = symbols[~rule]
            pairs, at = self.rules[symbols[rule] - FIRST_RULE], at[rule]
            at = np.concatenate([at, at + self._sizes(pairs[:, 0], self.lengths)])
            symbols = pairs.T.ravel()
        return ids


class WordTokenizer:
    """Ids of texts by a tokenizer that drops white space, so that each word can be encoded once.

    Only blanks and line ends separate words here; other white space is left to the tokenizer. Where the
    tokenizer is known to lower-case words and to part letters from signs (``PARTS``), most words are
    letters with signs behind them, and both go straight to its model, each once.
    """

    MARK = "\x01"
    #: Latin letters that are composed and have one lower-case form each, then signs without the apostrophe.
    PLAIN = r"\A(?P<letters>[A-Za-zÀ-ÖØ-öø-įı-ɏ]+)(?P<signs>[!-&(-/:-@\[-^`{-~]*)\z"
    #: Such letters in lower case, or such signs, alone.
    PART = r"\A([a-zß-öø-ÿ]+|[!-&(-/:-@\[-^`{-~]+)\z"
    PARTS = {
        "normalizer": {"type": "Sequence", "normalizers": [
            {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
        "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
            {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
            {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]},
    }

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        if self._ids("a b\nc") != self._ids("a") + self._ids("b") + self._ids("c"):
            raise ValueError("the tokenizer keeps white space")
        mark = self._ids(self.MARK)
        self.mark = mark[0] if len(mark) == 1 else None
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        # a token of its own must not lie in a plain word, which has no letter behind a sign
        self.parted = all(parts[name] == part for name, part in self.PARTS.items()) and all(
            re.search(r"\W\w", token["content"]) for token in parts["added_tokens"])
        self.model = self.tokenizer.model
        self.words: dict[str, bytes] = {}

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, words: list[str]) -> None:
        """Encodes many words in one call, set apart by a character that is a token of its own."""
        if self.mark is None or any(self.MARK in word for word in words):
            self.words.update((word, np.array(self._ids(word), "<u4").tobytes()) for word in words)
            return
        ids = np.array(self._ids(f" {self.MARK} ".join([*words, ""])), "<u4")
        ends, packed, start = np.flatnonzero(ids == self.mark).tolist(), ids.tobytes(), 0
        for word, end in zip(words, ends, strict=True):
            self.words[word] = packed[4 * start:4 * end]
            start = end + 1

    def _learn_parts(self, parts: list[str]) -> None:
        """Encodes parts that the tokenizer would leave whole by its model, which takes each byte as a character."""
        for part, shown in zip(parts, ByteLevel().normalize_str("\n".join(parts)).split("Ċ")):
            ids = [token.id for token in self.model.tokenize(shown)]
            self.words[part] = pack(f"<{len(ids)}I", *ids)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        split = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        whole = words.dictionary
        if self.parted:
            found = pc.extract_regex(whole, self.PLAIN)
            letters, signs = pc.utf8_lower(found.field("letters")), found.field("signs")
            plain = found.is_valid()
            both = [pc.if_else(plain, letters, whole), pc.if_else(plain, signs, "")]
        else:
            both = [whole]
        parts = pa.concat_arrays(both).dictionary_encode()
        used = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.words) > WORDS_KEPT:  # common words are among those used now, and stay
            self.words = {word: self.words[word] for word in used if word in self.words}
        packed = list(map(self.words.get, used))
        new = [word for word, ids in zip(used, packed) if ids is None]
        if self.parted:
            alone = pc.match_substring_regex(pa.array(new, pa.string()), self.PART).to_numpy(zero_copy_only=False).tolist()
            self._learn_parts([word for word, is_part in zip(new, alone) if is_part])
            new = [word for word, is_part in zip(new, alone) if not is_part]
        for at in range(0, len(new), 1000):
            self._learn(new[at:at + 1000])
        packed = [self.words[word] if ids is None else ids for word, ids in zip(used, packed)]
        lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        codes = parts.indices.to_numpy().reshape(len(both), -1).T[words.indices.to_numpy()].ravel()
        sizes = lengths[codes]
        ends = np.append(0, np.cumsum(sizes))
        places = np.arange(ends[-1]) + np.repeat((np.cumsum(lengths) - lengths)[codes] - ends[:-1], sizes)
        ids = memoryview(np.frombuffer(b"".join(packed), "<u4")[places].tobytes())
        bounds = (4 * ends[len(both) * split.offsets.to_numpy()]).tolist()
        return [bytes(ids[start:end]) for start, end in zip(bounds, bounds[1:])]


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(path)


def _blocks(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    tokenizer, end = word_tokenizer(path), np.array([END_ID], "<u4").tobytes()
    part, number, before = TaskContext.get().partitionId(), 0, 0
    doc_ids: list[int | None] = []
    packed: list[bytes] = []
    size = 0

    def closed() -> pa.RecordBatch:
        nonlocal number, before, doc_ids, packed, size
        grammar = Grammar.of(np.frombuffer(b"".join(packed), "<u4"))
        starts = np.cumsum([0, *(len(p) // 4 for p in packed[:-1])]).tolist()
        row = {"part": part, "block": number, "ids_before": before, "doc_ids": doc_ids, "doc_starts": starts, "n_ids": size,
               "rules": grammar.rules.tobytes(), "lengths": grammar.lengths.tobytes(), "symbols": grammar.symbols.tobytes()}
        number, before, doc_ids, packed, size = number + 1, before + size, [], [], 0
        return pa.RecordBatch.from_pylist([row], BLOCK_TYPE)

    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy()
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES, prepend=-1)).tolist()
        for start, stop in zip(cuts, [*cuts[1:], len(batch)]):
            rows = batch.slice(start, stop - start)
            for doc_id, ids in zip(rows.column(0).to_pylist(), tokenizer.encode(rows.column(1))):
                doc_ids.append(doc_id)
                packed.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= BLOCK_IDS:
                    yield closed()
    if doc_ids:
        yield closed()


BLOCK_TYPE = pa.schema([
    ("part", pa.int32()), ("block", pa.int32()), ("ids_before", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_starts", pa.list_(pa.int64())),
    ("n_ids", pa.int64()), ("rules", pa.binary()), ("lengths", pa.binary()), ("symbols", pa.binary())])


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None) -> None:
    """Writes the ids of ``docs`` (doc_id, text) to ``folder``, in ascending doc_id order over its parts and blocks.

    Each row of the Parquet files is a block of about a million ids. A null text counts as
    empty and gives the end id alone; a null doc_id comes first.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(lambda batches: _blocks(batches, path), BLOCKS).write.parquet(folder)


def grammar_of(row: dict) -> Grammar:
    """The compressed ids of a block as read from a token file."""
    return Grammar(np.frombuffer(row["rules"], np.uint32).reshape(-1, 2), np.frombuffer(row["lengths"], np.uint32), np.frombuffer(row["symbols"], np.uint32))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(len(batch)):
            row = batch.slice(at, 1).to_pylist()[0]
            packed = memoryview(grammar_of(row).ids().astype("<u4").tobytes())
            bounds = [*row["doc_starts"], row["n_ids"]]
            yield pa.RecordBatch.from_arrays([
                pa.array([row["part"]] * len(row["doc_ids"]), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                pa.array([row["ids_before"] + start for start in bounds[:-1]], pa.int64()),
                pa.array([end - start for start, end in zip(bounds, bounds[1:])], pa.int64()),
                pa.array([bytes(packed[4 * start:4 * end]) for start, end in zip(bounds, bounds[1:])], pa.binary())],
                ["part", "doc_id", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the token files: doc_id, start (ids of all documents before it), n_tokens and
    ids (little-endian unsigned 32-bit integers)."""
    blocks = spark.read.parquet(folder)
    # one row for each part that was written, so this is small however large the parts are
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("size"))
    before = parts.select("part", F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    docs = blocks.mapInArrow(_read, "part int, doc_id long, start long, n_tokens long, ids binary")
    return docs.join(F.broadcast(before), "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")


def token_file_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the documents as token files under the shared checkpoint folder and lists what they
    hold when read back: each document's place, size and checksum."""
    folder = run_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{base_dir}/documents.parquet"), folder)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
