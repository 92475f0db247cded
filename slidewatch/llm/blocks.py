"""Reading text columns as bytes, and splitting and hashing their words, many texts at a time."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
LONG = 32


def text_blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The UTF-8 bytes of a text column in slices of about ``size`` bytes.

    Yields the first row of the slice, its bytes, and the offsets of its texts in them
    (one more than texts). A null counts as an empty text; a text longer than ``size``
    makes a slice of its own, so memory is bounded by the slice size and the longest text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    column = pc.fill_null(texts.cast(pa.large_string()), "")
    _, ends, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    content = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, content[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def fold_table(is_word, lower: bool = True) -> np.ndarray:
    """For each byte value, the byte it counts as inside a word, or 0 between words. A zero byte
    inside words counts as 255, which UTF-8 never has."""
    table = np.array([(b or 255) if is_word(b) else 0 for b in range(256)], np.uint8)
    if lower:
        table[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
    return table


def word_bounds(folded: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of non-zero bytes, cut at text ends, and for each text the
    index of its first word (one more entry than texts)."""
    inside = folded != 0
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(folded))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


_FACTOR = 0x5851F42D4C957F2D
_BYTE_VALUES = np.random.default_rng(20240611).integers(1, 1 << 63, 256, dtype=np.uint64)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def of(factor: int) -> np.ndarray:
        values = np.full(size, factor, np.uint64)
        values[0] = 1
        return np.multiply.accumulate(values)

    return of(_FACTOR), of(pow(_FACTOR, -1, 1 << 64))


def mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values, so that every bit depends on every other."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; equal spans have equal hashes wherever they lie. Spans come
    in order of both starts and ends, and are hashed for about ``BLOCK_BYTES`` at a time."""
    hashes = np.empty(len(starts), np.uint64)
    bounds = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(data), BLOCK_BYTES)), [0, len(starts)]))
    for low, high in zip(bounds, bounds[1:]):
        first = starts[low]
        part = data[first:ends[high - 1]]
        powers, inverse = _powers(1 << max(20, (len(part) - 1).bit_length()))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[part] * powers[:len(part)], out=sums[1:])
        hashes[low:high] = (sums[ends[low:high] - first] - sums[starts[low:high] - first]) * inverse[starts[low:high] - first]
    return mixed(hashes)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``span_hashes`` that are also safe for long words of a regular pattern, whose sums of powers can be
    equal though the words differ: words over ``LONG`` bytes get a cryptographic hash."""
    hashes = span_hashes(data, starts, ends)
    for i in np.flatnonzero(ends - starts > LONG).tolist():
        hashes[i] = int.from_bytes(hashlib.blake2b(data[starts[i]:ends[i]], digest_size=8).digest(), "little")
    return hashes
