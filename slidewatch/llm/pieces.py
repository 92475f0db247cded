"""Encoding texts with a merge-type SentencePiece vocabulary, and decoding them.

The encoder finds the one sequence of pieces that repeated merging would give, without
merging: it takes the longest piece at each place, keeps it only if it can stand beside the
piece before (which re-merging just the two tells), and steps back where nothing fits.
Only the vocabulary is read from the model file.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
#: A worker forgets its encoded words when it holds so many.
WORDS_KEPT = 200_000


class Vocabulary:
    """Pieces with their ids and merge order, for models that keep text as it is but for a space
    put before it. A word is what lies between spaces: no piece has a space after other characters."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        self.begin, self.end = model.bos_id(), model.eos_id()
        self.ids: dict[str, int] = {}
        self.order: dict[str, float] = {}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.texts = [b""] * model.get_piece_size()
        self.finder = ahocorasick.Automaton()
        for i in range(model.get_piece_size()):
            if model.is_control(i) or model.is_unused(i) or model.is_byte(i):
                continue
            piece = model.id_to_piece(i)
            self.texts[i] = piece.replace(SPACE, " ").encode()
            if not model.is_unknown(i):
                self.ids[piece], self.order[piece] = i, -model.get_score(i)
                self.finder.add_word(piece, len(piece))
        for b, i in enumerate(self.byte_ids):
            self.texts[i] = bytes([b])
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids) or any("\n" in piece for piece in self.ids):
            raise ValueError("pieces that go on after a space or over a line end aren't supported")
        self.finder.make_automaton()
        self.size = max(map(len, self.ids))
        self.packed = {piece: i.to_bytes(4, "little") for piece, i in self.ids.items()}
        self.packed_bytes = [i.to_bytes(4, "little") for i in self.byte_ids]
        self.beside: defaultdict[str, dict[str, bool]] = defaultdict(dict)  # what ``fits`` said
        self.options: dict[str, tuple[str, ...]] = {}
        self.grown: dict[str, tuple[list, list] | None] = {}
        self.words: dict[str, bytes] = {}

    def edges(self, piece: str) -> tuple[list, list] | None:
        """How a piece grows at its left and at its right end while its characters are merged, always
        the pair that makes the earliest piece, the left one first: (order of the merge, part) from
        the single character on. None if merging ends in several pieces."""
        parts, left, right = list(piece), [(0.0, piece[0])], [(0.0, piece[-1])]
        while len(parts) > 1:
            when, best = min((self.order.get(a + b, np.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if when == np.inf:
                return None
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
            if best == 0:
                left.append((when, parts[0]))
            if best == len(parts) - 1:
                right.append((when, parts[-1]))
        return left, right

    def _known_edges(self, piece: str) -> tuple[list, list] | None:
        if piece not in self.grown:
            self.grown[piece] = self.edges(piece)
        return self.grown[piece]

    def fits(self, before: str, after: str) -> bool:
        """Whether merging the characters of both pieces anew gives the same two pieces: at no time
        may the parts on either side of their border merge before one of them grows inwards."""
        grown = self._known_edges(after)
        if grown is None or before and self._known_edges(before) is None:
            return False
        if not before:
            return True
        left, right = self._known_edges(before)[1], grown[0]
        i = j = 0
        while True:
            across = self.order.get(left[i][1] + right[j][1], np.inf)
            next_left = left[i + 1][0] if i + 1 < len(left) else np.inf
            next_right = right[j + 1][0] if j + 1 < len(right) else np.inf
            if across < next_left and across <= next_right and across < np.inf:
                return False
            if next_left == next_right == np.inf:
                return True
            if next_left <= next_right:
                i += 1
            else:
                j += 1

    def _choices(self, start: str) -> tuple[str, ...]:
        """The pieces that a text can begin with, the longest first; ``start`` is as much of it as any
        piece begins with. The first character is always one, even if the vocabulary lacks it."""
        return tuple(start[:n] for n in range(len(start), 1, -1) if start[:n] in self.ids) + (start[:1],)

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text; a character that the vocabulary lacks is a piece of its own."""
        longest, size, stop, beside, options = self.finder.longest_prefix, self.size, len(text), self.beside, self.options
        failed: bytearray | None = None  # a bit for each place from which no way leads on
        found: list[str] = []
        tried = []
        at, before = 0, ""
        while at < stop:
            start = text[at:at + (longest(text[at:at + size]) or 1)]
            known = options.get(start)
            if known is None:
                known = options[start] = self._choices(start)
            choices, after = iter(known), beside[before]
            while True:
                for piece in choices:
                    fits = after.get(piece)
                    if fits is None:
                        fits = after[piece] = self.fits(before, piece)
                    if fits and (failed is None or not failed[at + len(piece) >> 3] >> (at + len(piece) & 7) & 1):
                        break
                else:
                    failed = failed or bytearray(stop // 8 + 1)
                    failed[at >> 3] |= 1 << (at & 7)
                    at -= len(found.pop())
                    before = found[-1] if found else ""
                    choices, after = tried.pop(), beside[before]
                    continue
                break
            found.append(piece)
            tried.append(choices)
            at += len(piece)
            before = piece
        return found

    def _packed(self, text: str) -> bytes:
        if not text:
            return b""
        return b"".join([self.packed.get(piece) or b"".join([self.packed_bytes[b] for b in piece.encode()])
                         for piece in self.pieces(text)])

    def _word(self, word: str) -> bytes:
        """Ids of a word and the space before it; a word that begins with a line end has no such space."""
        if len(self.words) > WORDS_KEPT:
            self.words.clear()
            if sum(map(len, self.beside.values())) > 3 * WORDS_KEPT:
                self.beside.clear()
        text = word if word.startswith("\n") else SPACE + word
        packed = self.words[word] = b"".join(map(self._packed, re.split("(\n)", text))) if "\n" in text else self._packed(text)
        return packed

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, without begin and end, as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        words = text.replace("\n", " \n")
        if "  " in words or words[0] == " " != text[0:1].replace("\n", " ") or text[0] == " " or SPACE in words:
            runs = re.findall(f"{SPACE}+[^{SPACE}\n]*|\n|[^{SPACE}\n]+", SPACE + text.replace(" ", SPACE))
            return b"".join([self._word(run[1:]) if run[0] == SPACE and run[1:2] != SPACE else self._packed(run) for run in runs])
        known = self.words
        return b"".join([known.get(word) or self._word(word) for word in words.split(" ")])

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; control ids have none, and the space put before the text goes."""
        texts = self.texts
        content = b"".join([texts[i] for i in ids.tolist()])
        return content[content[:1] == b" ":].decode("utf-8", "replace")


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def model_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


def _encoded_rows(texts: pa.Array, vocab: Vocabulary) -> pa.ListArray:
    begin, end = (np.array([i], "<u4").tobytes() for i in (vocab.begin, vocab.end))
    packed, offsets = bytearray(), [0]
    for text in texts:  # one text at a time is a Python string, and no ids are held twice
        packed += begin + vocab.encode(text.as_py() or "") + end
        offsets.append(len(packed) // 4)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(packed, np.int32)))


def encoded(text: Column | str, path: str) -> Column:
    """Ids of a text with begin and end ids, as an array of integers. A null counts as an empty text."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _encoded_rows(texts, vocabulary(path))

    # Spark repeats a deterministic function inside each Python function that reads its result
    return encode.asNondeterministic()(text)


def encoded_and_checked(text: Column | str, path: str) -> Column:
    """A struct of a text's ``piece_ids``, as from ``encoded``, and whether they are ``exact``: decode to the
    very text. One worker does both, so the vocabulary is held once for each task."""

    @F.arrow_udf("struct<piece_ids:array<int>,exact:boolean>")
    def encode(texts: pa.Array) -> pa.Array:
        vocab = vocabulary(path)
        ids = _encoded_rows(texts, vocab)
        exact = pa.array((vocab.decode(row) == (text.as_py() or "") for row, text in zip(_id_rows(ids), texts)), pa.bool_(), size=len(texts))
        return pa.StructArray.from_arrays([ids, exact], ["piece_ids", "exact"])

    return encode.asNondeterministic()(text)


def _id_rows(column: pa.Array):
    values = column.values.to_numpy(zero_copy_only=False)
    offsets = column.offsets.to_numpy()
    return (values[a:b] for a, b in zip(offsets, offsets[1:]))


def decoded(ids: Column | str, path: str) -> Column:
    """The text of an array of ids; a null or empty array gives an empty text."""

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        return pa.array((vocabulary(path).decode(row) for row in _id_rows(column)), pa.string(), size=len(column))

    return decode(ids)


def packed_ids(ids: Column | str) -> Column:
    """An array of ids as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("binary")
    def pack(column: pa.Array) -> pa.Array:
        return pa.array((row.astype("<u4").tobytes() for row in _id_rows(column)), pa.binary(), size=len(column))

    return pack(ids)


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``docs`` with their texts' ids in a further column ``piece_ids`` (replaced if it exists)."""
    return docs.withColumn("piece_ids", encoded("text", path or model_path()))


def piece_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document the number of ids of its whole text, a digest of them, and one of the text
    that they decode to."""
    path = model_path()
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    ids = encode_documents(docs, path)
    return ids.select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(packed_ids("piece_ids"), 256).alias("ids_sha256"),
        F.sha2(decoded("piece_ids", path), 256).alias("decoded_sha256"))
