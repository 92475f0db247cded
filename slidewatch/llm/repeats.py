"""Removing passages that an earlier document has too, byte for byte.

A passage counts from 50 bytes on. Texts are cut into short overlapping pieces such that equal
50-byte strings always lie in pieces with equal keys; pieces whose key no other document has can
be left out. The others meet by key. Equal pieces are settled at once, and for pieces that only
overlap a Burrows-Wheeler transform tells which strings they share: its intervals are extended
to the left, level by level, which yields common prefixes by increasing length, and the levels
stop at the 50 bytes that matter.

Where very many documents share a passage, the pieces at its borders have one key but differ by
document. The 50-byte strings of such keys are compared by hash instead, dealt out by that hash, so
that no key gathers more text than a task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slidewatch.llm.blocks import mixed, span_hashes, text_blocks

#: Bytes of the shortest passage, and of the strings that give a piece its key (a multiple of 8).
#: Shorter keys make fewer pieces, but more that meet and have no passage in common.
LEAST, GRAM = 50, 24
#: Text for each shard of keys, on average.
SHARD_BYTES = 16 << 20
#: Text that is cut at once, and bytes of pieces that share a suffix order, if keys allow.
SLICE_BYTES, ORDER_BYTES = 8 << 20, 1 << 18
#: Bytes of different pieces with one key from which on their strings are compared by hash, and one in
#: how many documents is looked at to find such keys.
KEY_BYTES, SAMPLE = 1 << 20, 32
SEPARATOR = 255


@dataclass
class Pieces:
    """Parts of texts, as columns: the ``grams`` 50-byte strings that begin at ``start`` and after it
    share a ``key``; ``doc`` is the document's id."""

    key: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    grams: np.ndarray

    def take(self, rows: np.ndarray) -> Pieces:
        return Pieces(*(getattr(self, f.name)[rows] for f in fields(self)))

    @classmethod
    def joined(cls, parts: list[Pieces]) -> Pieces:
        empty = np.zeros(0, np.int64)
        return cls(*(np.concatenate([empty.astype(np.uint64) if f.name == "key" else empty, *(getattr(p, f.name) for p in parts)]) for f in fields(cls)))


def cut(data: np.ndarray, offsets: np.ndarray, docs: np.ndarray) -> tuple[Pieces, np.ndarray]:
    """The pieces of some texts, with ``start`` counted in each text, and where they begin in ``data``.

    A 50-byte string's key is the least scrambled value of the ``GRAM``-byte strings in it, so it depends
    on nothing else, and neighbouring strings mostly have the same.
    """
    if len(data) < LEAST:
        return Pieces.joined([]), np.zeros(0, np.int64)
    eight = np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,))
    value = eight[:len(data) - GRAM + 1].copy()
    for at in range(8, GRAM, 8):
        value *= np.uint64(0x9E3779B97F4A7C15)
        value += eight[at:at + len(value)]
    least = mixed(value)
    width = 1
    while 2 * width <= LEAST - GRAM + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = LEAST - GRAM + 1 - width
    least = np.minimum(least[:len(least) - rest], least[rest:])
    new = np.ones(len(least), bool)
    new[1:] = least[1:] != least[:-1]
    edges = np.concatenate([offsets, np.maximum(offsets[1:] - LEAST + 1, offsets[:-1])])
    new[edges[edges < len(new)]] = True
    starts = np.flatnonzero(new)
    grams = np.diff(np.append(starts, len(new)))
    text = np.searchsorted(offsets, starts, "right") - 1
    whole = starts + LEAST <= offsets[text + 1]
    starts, grams, text = starts[whole], grams[whole], text[whole]
    return Pieces(mixed(least[starts]), docs[text], starts - offsets[text], grams), starts


def _packed_numbers(values: np.ndarray) -> bytes:
    """64-bit numbers, compressed byte place by byte place; numbers of like size take little room."""
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T))


def _unpacked_numbers(packed: bytes) -> np.ndarray:
    places = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(places.T).view(np.int64).ravel()


def _bytes_at(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The spans of ``data`` one after the other."""
    shift = starts - (np.cumsum(lengths) - lengths)
    return data[np.arange(int(lengths.sum())) + np.repeat(shift, lengths)]


def suffix_order(text: np.ndarray) -> np.ndarray:
    """The places of a text sorted by the 64 bytes from each on."""
    padded = np.append(text, np.zeros(8, np.uint8))
    value = np.ndarray(len(text), ">u8", padded, strides=(1,)).astype(np.uint64)
    reach = 8
    while True:
        order = np.argsort(value)
        if reach >= 64:
            return order
        ordered = value[order]
        rank = np.empty(len(text), np.uint64)
        rank[order] = np.cumsum(np.append(True, ordered[1:] != ordered[:-1]))
        value = rank << np.uint64(32)
        value[:-reach] |= rank[reach:]
        reach *= 2


def common_prefixes(transform: np.ndarray, stop: int = LEAST) -> np.ndarray:
    """From a text's Burrows-Wheeler transform, for each of its sorted suffixes how many bytes it has
    in common with the one before; ``stop`` stands for that many or more.

    Suffixes that begin with the same byte agree on one byte more than the suffixes after that
    byte do. So, level by level, a border between suffixes of common length n becomes, extended to
    the left by each byte, one of length n + 1, unless a shorter one was found there before.
    """
    after = np.argsort(transform, kind="stable").astype(np.int32)  # for each suffix, the place of the one that begins a byte later
    first = transform[after]
    common = np.full(len(transform), stop, np.int32)
    common[np.flatnonzero(np.append(True, first[1:] != first[:-1]))] = 0
    open_places = np.flatnonzero(common == stop)
    low, high = after[open_places - 1], after[open_places]
    for length in range(1, stop):
        borders = np.cumsum(common < stop, dtype=np.int32)
        split = borders[high] > borders[low]
        if not split.any():
            break
        common[open_places[split]] = length
        open_places, low, high = open_places[~split], low[~split], high[~split]
    return common


def shared_starts(text: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Whether the 50-byte string at each place also begins at a place with a smaller ``owner``."""
    order = suffix_order(text)
    common = common_prefixes(text[order - 1])
    groups = np.flatnonzero(common < LEAST)
    least = np.minimum.reduceat(owner[order], groups)
    shared = np.empty(len(text), bool)
    shared[order] = np.repeat(least, np.diff(np.append(groups, len(order)))) < owner[order]
    return shared


def _runs(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], marks, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def _shared_runs(texts: np.ndarray, docs: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Piece, start and end of the runs of bytes that pieces share with pieces of smaller documents."""
    sizes = lengths + 1
    ends = np.cumsum(sizes)
    text = np.full(int(ends[-1]), SEPARATOR, np.uint8)
    inside = np.ones(len(text), bool)
    inside[ends - 1] = False
    text[inside] = texts
    whole = np.arange(len(text)) < np.repeat(ends - LEAST, sizes)
    low, high = _runs(shared_starts(text, np.where(whole, np.repeat(docs, sizes), np.iinfo(np.int64).max)) & whole)
    piece = np.searchsorted(ends, low, "right")
    begins = (ends - sizes)[piece]
    return piece, low - begins, high - begins + LEAST - 1


def settled(pieces: Pieces, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans (doc, start, end) of pieces that a smaller document has too; ``texts`` are the pieces' bytes."""
    lengths = pieces.grams + LEAST - 1
    begins = np.cumsum(lengths) - lengths
    same = span_hashes(texts, begins, begins + lengths)
    order = np.lexsort((pieces.doc, same))
    new = np.append(True, same[order][1:] != same[order][:-1])[:len(order)]
    first = np.empty(len(order), np.int64)
    first[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    later = pieces.doc > pieces.doc[first]
    found = [(pieces.doc[later], pieces.start[later], pieces.start[later] + lengths[later])]
    # of each text one piece is left; only pieces with the same key can overlap
    kept = order[new]
    _, key, partners = np.unique(pieces.key[kept], return_inverse=True, return_counts=True)
    several = partners[key] > 1
    kept, key = kept[several], key[several]
    if len(kept):
        order = np.argsort(key, kind="stable")
        kept, key = kept[order], key[order]
        new = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        ends = np.cumsum(lengths[kept])
        bounds = np.unique(np.append(new[np.searchsorted(ends[new], np.arange(0, ends[-1], ORDER_BYTES)).clip(max=len(new) - 1)], [0, len(kept)]))
        shared = [_shared_runs(_bytes_at(texts, begins[rows], lengths[rows]), pieces.doc[rows], lengths[rows]) for rows in map(kept.__getitem__, map(slice, bounds, bounds[1:]))]
        piece = np.concatenate([part + first for (part, _, _), first in zip(shared, bounds)])
        low, high = (np.concatenate(column) for column in list(zip(*shared))[1:])
        # what holds for a piece holds for its repeats in the same document
        equal = np.flatnonzero(~later)
        equal = equal[np.argsort(first[equal], kind="stable")]
        at = np.searchsorted(first[equal], kept[piece])
        times = np.searchsorted(first[equal], kept[piece], "right") - at
        row = np.repeat(np.arange(len(piece)), times)
        copy = equal[np.arange(len(row)) + np.repeat(at - np.cumsum(times) + times, times)]
        found.append((pieces.doc[copy], pieces.start[copy] + low[row], pieces.start[copy] + high[row]))
    return tuple(np.concatenate(columns) for columns in zip(*found))


def _least_docs(values: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each row the smallest document among the rows with the same value."""
    order = np.lexsort((docs, values))
    first = np.flatnonzero(np.append(True, values[order][1:] != values[order][:-1])[:len(order)])
    least = np.empty(len(order), np.int64)
    least[order] = np.repeat(docs[order][first], np.diff(np.append(first, len(order))))
    return least


def _strings(pieces: Pieces, begins: np.ndarray, texts: np.ndarray) -> Pieces:
    """Every 50-byte string of some pieces as a piece of its own, with its hash as the key."""
    piece = np.repeat(np.arange(len(begins)), pieces.grams)
    step = np.arange(len(piece)) - np.repeat(np.cumsum(pieces.grams) - pieces.grams, pieces.grams)
    at = begins[piece] + step
    return Pieces(span_hashes(texts, at, at + LEAST), pieces.doc[piece], pieces.start[piece] + step, np.ones(len(piece), np.int64))


def _rejoined(strings: Pieces) -> Pieces:
    """Strings that begin one byte after the other in a document, as one piece."""
    strings = strings.take(np.lexsort((strings.start, strings.doc)))
    doc, start = strings.doc, strings.start
    first = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1))[:len(doc)])
    joined = strings.take(first)
    joined.grams = start[np.append(first[1:], len(doc))[:len(first)] - 1] - joined.start + 1
    return joined


def _code(keys: np.ndarray, shards: int) -> np.ndarray:
    """A shorter key that tells its shard; rarely two keys get the same, which costs time only."""
    return ((keys >> np.uint64(32)) * np.uint64(shards) + (keys & np.uint64(0xFFFFFFFF)) % np.uint64(shards)).astype(np.int64)


def _batch_pieces(batch: pa.RecordBatch, with_text: bool, wanted=None) -> tuple[Pieces, np.ndarray]:
    docs, parts, texts = batch.column(0).to_numpy(), [], [np.zeros(0, np.uint8)]
    for row, data, offsets in text_blocks(batch.column(1)):
        pieces, at = cut(data, offsets, docs[row:row + len(offsets) - 1])
        if wanted is not None:
            rows = wanted(pieces.key)
            pieces, at = pieces.take(rows), at[rows]
        parts.append(pieces)
        if with_text:
            texts.append(_bytes_at(data, at, pieces.grams + LEAST - 1))
    return Pieces.joined(parts), np.concatenate(texts)


def shared_keys(docs: DataFrame, shards: int) -> DataFrame:
    """doc_id and code of the piece keys that several documents have.

    A batch of documents settles what it can: keys that several of its own documents have are known
    to be shared, and of each such key only two documents are sent on to meet those of other batches.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            pieces, _ = _batch_pieces(batch, False)
            code = _code(pieces.key, shards)
            order = np.lexsort((pieces.doc, code))
            code, doc = code[order], pieces.doc[order]
            single = np.append(True, (code[1:] != code[:-1]) | (doc[1:] != doc[:-1]))[:len(code)]
            code, doc = code[single], doc[single]
            first = np.append(True, code[1:] != code[:-1])[:len(code)]
            last = np.append(first[1:], True)[:len(code)]
            several = ~(first & last)
            if several.any():
                yield _packed(-1 - int(doc[0]) % shards, code[several], doc[several])
            sent = first | last
            code, doc = code[sent], doc[sent]
            order = np.argsort(code % shards, kind="stable")
            code, doc = code[order], doc[order]
            bounds = np.searchsorted(code % shards, np.arange(shards + 1))
            for shard in np.flatnonzero(np.diff(bounds)).tolist():
                part = slice(bounds[shard], bounds[shard + 1])
                yield _packed(shard, code[part], doc[part])

    def answer(key: tuple[pa.Scalar, ...], rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(np.cumsum(_unpacked_numbers(c)), _unpacked_numbers(d)) for batch in rows for c, d in zip(batch.column("codes").to_pylist(), batch.column("docs").to_pylist())]
        code, doc = (np.concatenate(column) for column in zip(*parts))
        if key[0].as_py() >= 0:
            order = np.lexsort((doc, code))
            code, doc = code[order], doc[order]
            first = np.flatnonzero(np.append(True, code[1:] != code[:-1]))
            sizes = np.diff(np.append(first, len(code)))
            several = np.repeat(doc[first] != doc[first + sizes - 1], sizes)
            code, doc = code[several], doc[several]
        yield pa.record_batch([doc, code], ["doc_id", "code"])

    asked = docs.mapInArrow(ask, "shard long, codes binary, docs binary")
    return asked.groupBy("shard").applyInArrow(answer, "doc_id long, code long")


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches with about ``SLICE_BYTES`` of text each."""
    for batch in batches:
        for row, _, offsets in text_blocks(batch.column(1), SLICE_BYTES):
            yield batch.slice(row, len(offsets) - 1)


def _packed(shard: int, code: np.ndarray, doc: np.ndarray) -> pa.RecordBatch:
    """A row of codes in ascending order, as differences, with their documents."""
    return pa.record_batch([pa.array([shard]), pa.array([_packed_numbers(np.diff(code, prepend=0))], pa.binary()), pa.array([_packed_numbers(doc)], pa.binary())], ["shard", "codes", "docs"])


SPANS = "doc_id long, start long, end long"


def crowded_keys(docs: DataFrame, shards: int) -> np.ndarray:
    """Codes of the keys whose different pieces take more than about ``KEY_BYTES``, in order.

    They are estimated from a sample; the estimate only decides how pieces are compared, not what is found.
    """
    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            pieces, texts = _batch_pieces(batch, True)
            lengths = pieces.grams + LEAST - 1
            begins = np.cumsum(lengths) - lengths
            _, different = np.unique(span_hashes(texts, begins, begins + lengths), return_index=True)
            code, row = np.unique(_code(pieces.key[different], shards), return_inverse=True)
            yield pa.record_batch([code, np.bincount(row, lengths[different], len(code)).astype(np.int64)], ["code", "size"])

    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE)) == 0)
    found = sample.mapInArrow(sizes, "code long, size long").groupBy("code").agg(F.sum("size").alias("size"))
    return np.sort(np.array([row.code for row in found.where(F.col("size") * SAMPLE > KEY_BYTES).collect()], np.int64))


def sent_pieces(docs: DataFrame, shards: int) -> DataFrame:
    """Packed pieces that may have passages in common with other documents, by the shard where they meet.

    Shards from 0 on hold pieces with their text, those from ``shards`` on the strings of crowded keys
    by hash, and negative ones what a smaller document of the same batch has too.
    """
    keys = shared_keys(docs.where("doc_id is not null"), shards).groupBy("doc_id").agg(F.collect_set("code").alias("codes"))
    crowded = crowded_keys(docs, shards)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress

        def parted(pieces: Pieces, shard: np.ndarray, begins: np.ndarray, texts: np.ndarray) -> Iterator[pa.RecordBatch]:
            order = np.argsort(shard, kind="stable")
            names, bounds = np.unique(shard[order], return_index=True)
            for name, low, high in zip(names.tolist(), bounds, [*bounds[1:], len(order)]):
                rows = order[low:high]
                part = pieces.take(rows)
                text = _bytes_at(texts, begins[rows], part.grams + LEAST - 1) if 0 <= name < shards else np.zeros(0, np.uint8)
                columns = [*(_packed_numbers(c) for c in (part.key, part.doc, part.start, part.grams)), pack(text)]
                yield pa.record_batch([pa.array([name]), *(pa.array([c], pa.binary()) for c in columns)], ["shard", "key", "doc", "start", "grams", "text"])

        for batch in _slices(batches):
            batch = batch.filter(batch.column(2).is_valid())
            if not len(batch):
                continue
            known = np.unique(batch.column(2).flatten().to_numpy())

            def wanted(keys: np.ndarray, known=known) -> np.ndarray:
                code = _code(keys, shards)
                return np.flatnonzero(known[np.minimum(np.searchsorted(known, code), len(known) - 1)] == code)

            pieces, texts = _batch_pieces(batch, True, wanted)
            if not len(pieces.key):
                continue
            lengths = pieces.grams + LEAST - 1
            begins = np.cumsum(lengths) - lengths
            # a piece that a smaller document of the batch has too is settled; the others are sent on
            later = pieces.doc > _least_docs(span_hashes(texts, begins, begins + lengths), pieces.doc)
            pieces.key = _code(pieces.key, shards).view(np.uint64)
            here = -1 - int(pieces.doc[0]) % shards
            shard = np.where(later, here, pieces.key.view(np.int64) % shards)
            split = ~later & np.isin(pieces.key.view(np.int64), crowded)
            if split.any():
                strings = _strings(pieces.take(split), begins[split], texts)
                repeated = strings.doc > _least_docs(strings.key, strings.doc)
                settled_here, strings = _rejoined(strings.take(repeated)), strings.take(~repeated)
                yield from parted(settled_here, np.full(len(settled_here.key), here), begins, texts)
                yield from parted(strings, shards + (strings.key % np.uint64(shards)).astype(np.int64), begins, texts)
            yield from parted(pieces.take(~split), shard[~split], begins[~split], texts)

    # an outer join, like that of ``without_repeats``, so that both use the same shuffled texts
    return docs.join(keys, "doc_id", "left").mapInArrow(send, "shard long, key binary, doc binary, start binary, grams binary, text binary")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans of bytes (doc_id, start, end) of ``docs`` (doc_id, text) that are covered by 50-byte strings
    which also begin in a document with a smaller doc_id. Spans may overlap; every such byte is in one."""
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    shards = int(size // SHARD_BYTES + 1)

    def settle(key: tuple[pa.Scalar, ...], rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        parts, texts = [], []
        for batch in rows:
            for row in batch.to_pylist():
                parts.append(Pieces(_unpacked_numbers(row["key"]).view(np.uint64), *(_unpacked_numbers(row[c]) for c in ("doc", "start", "grams"))))
                texts.append(np.frombuffer(unpack(row["text"]), np.uint8))
        pieces = Pieces.joined(parts)
        if key[0].as_py() >= shards:
            pieces = _rejoined(pieces.take(pieces.doc > _least_docs(pieces.key, pieces.doc)))
        if not 0 <= key[0].as_py() < shards:
            spans = pieces.doc, pieces.start, pieces.start + pieces.grams + LEAST - 1
        else:
            spans = settled(pieces, np.concatenate(texts))
        yield pa.record_batch([pa.array(c.astype(np.int64)) for c in spans], ["doc_id", "start", "end"])

    return sent_pieces(docs, shards).groupBy("shard").applyInArrow(settle, SPANS)


def without_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, ``content`` (the bytes left of each text), n_bytes, n_removed and n_spans (runs removed).

    ``docs`` has doc_id and text; a null text counts as empty. What is removed is judged on the texts
    as they are, not on what is left of them. Rows without a doc_id lose nothing.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    spans = (repeated_spans(texts).groupBy("doc_id")
             .agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, starts, ends in zip(*(column.to_pylist() for column in batch.columns)):
                data = (text or "").encode()
                parts, at, runs = [], 0, 0
                for start, end in sorted(zip(starts or (), ends or ())):
                    runs += start > at or runs == 0
                    if start > at:
                        parts.append(data[at:start])
                    at = max(at, end)
                content = b"".join([*parts, data[at:]])
                rows.append((doc_id, content, len(data), len(data) - len(content), runs))
            kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "content", "n_bytes", "n_removed", "n_spans"])

    return texts.join(spans, "doc_id", "left").select("doc_id", "text", "starts", "ends").mapInArrow(
        remove, "doc_id long, content binary, n_bytes long, n_removed long, n_spans long")


def repeated_text_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document how much of its whole text earlier documents have too, and a digest of the rest."""
    left = without_repeats(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("content", 256).alias("kept_sha256"))
