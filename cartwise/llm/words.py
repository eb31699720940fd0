"""Split Arrow batches of text into words and hash them without a Python loop.

Texts are handled as UTF-8 bytes in pieces of half a megabyte, so memory does
not grow with the batch. A single longer text is one piece of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Word separators: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = b" \t\n\x0b\x0c\r"

PIECE_BYTES = 512 << 10

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)


class Words(NamedTuple):
    """Words of consecutive texts: word i is ``data[starts[i]:ends[i]]``.

    Text t has the words ``first[t]`` to ``first[t + 1]`` (excluded). ``data``
    is followed by eight spare bytes.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def is_separator(separators: bytes) -> np.ndarray:
    """Lookup table from byte value to whether it separates words."""
    table = np.zeros(256, dtype=bool)
    table[list(separators)] = True
    return table


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts; null counts as empty."""
    flat = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(flat.buffers()[1], dtype=np.int64)[flat.offset : flat.offset + len(flat) + 1]
    if not len(flat) or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(flat) + 1, dtype=np.int64)
    return np.frombuffer(flat.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[pa.Array]:
    """Cut a batch between texts so that a piece has at most ``limit`` bytes or a single text."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes)
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield texts.slice(at, stop - at)
        at = stop


def split_words(texts: pa.Array, separators: np.ndarray, lower: bool = False) -> Words:
    """Find the words of every text; ``lower`` turns A-Z into a-z and nothing else."""
    data, offsets = text_bytes(texts)
    size = len(data)
    data = np.concatenate([_LOWER[data] if lower else data, np.zeros(8, dtype=np.uint8)])
    inside = ~separators[data[:size]]
    before, after = np.zeros(size, dtype=bool), np.zeros(size, dtype=bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[offsets[offsets < size]] = False
    after[offsets[offsets > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of bytes, read eight bytes at a time."""
    eight = np.ndarray(shape=(len(data) - 7,), dtype="<u8", buffer=np.ascontiguousarray(data), strides=(1,))
    left = ends - starts
    with np.errstate(over="ignore"):
        hashes = left.astype(np.uint64) * _MIX
        live, at = np.arange(len(starts)), starts
        while len(live):
            part = eight[at] & _LOW_BYTES[np.minimum(left, 8)]
            mixed = (hashes[live] ^ part) * _MIX
            mixed ^= mixed >> _SHIFT
            hashes[live] = mixed * _MIX
            more = left > 8
            live, at, left = live[more], at[more] + 8, left[more] - 8
    return hashes ^ (hashes >> np.uint64(32))


class JoinedWords(NamedTuple):
    """All words one after another with one space before, between and after them.

    Word i is ``data[starts[i]:ends[i]]``. ``data`` is followed by eight spare bytes.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def join_words(words: Words) -> JoinedWords:
    """Put the words of all texts in one row of bytes."""
    sizes = words.ends - words.starts
    ends = np.cumsum(sizes + 1)
    starts = ends - sizes
    data = np.full((int(ends[-1]) if len(ends) else 0) + 1, 32, dtype=np.uint8)
    within = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    data[within + np.repeat(starts, sizes)] = words.data[within + np.repeat(words.starts, sizes)]
    return JoinedWords(np.concatenate([data, np.zeros(8, dtype=np.uint8)]), starts, ends)
