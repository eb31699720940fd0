"""Rabin-Karp hashes of fixed-length word windows, and a content-chosen sample of them."""

from __future__ import annotations

import numpy as np

from cartwise.llm.words import Words, hash_spans

_BASE = 0xD6E8FEB86659FD93
_POSITION = np.uint64((1 << 28) - 1)


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` neighbouring values as a polynomial modulo 2^64.

    Windows of doubled length are put together from two shorter ones, so the
    cost grows with the logarithm of the width.
    """
    count = max(0, len(values) - width + 1)
    total, covered = np.zeros(count, dtype=np.uint64), 0
    block, size = values.astype(np.uint64), 1
    with np.errstate(over="ignore"):
        while size <= width:
            power = np.uint64(pow(_BASE, size, 1 << 64))
            if width & size:
                total = total * power + block[covered : covered + count]
                covered += size
            block = block[:-size] * power + block[size:] if len(block) > size else block[:0]
            size *= 2
    return total


def lowest_places(values: np.ndarray, width: int) -> np.ndarray:
    """For every ``width`` neighbouring values, where the smallest one stands (the first of equals).

    Values are compared without their lowest 28 bits, which hold the place.
    """
    count = max(0, len(values) - width + 1)
    least = (values & ~_POSITION) | (np.arange(len(values), dtype=np.uint64) & _POSITION)
    size = 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:]) if len(least) > size else least[:0]
        size *= 2
    least = np.minimum(least[:count], least[width - size : width - size + count])
    places = np.arange(count, dtype=np.uint64)
    return (places + ((least - places) & _POSITION)).astype(np.int64)


def windows_of(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every window of ``width`` words that lies in one text."""
    hashes = rolling_hashes(hash_spans(words.data, words.starts, words.ends), width)
    ends = np.repeat(words.first[1:], words.counts())[: len(hashes)]
    starts = np.flatnonzero(np.arange(len(hashes)) + width <= ends)
    return starts, hashes[starts]


def anchors_of(words: Words, width: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Name each window by the smallest hash among its runs of ``gram`` words.

    Equal windows have equal names at equal distances from their start, so a
    window can only repeat if its name stands at two places. Returns the first
    word of every window, the place of its name, and the hashes of all runs.
    """
    grams = rolling_hashes(hash_spans(words.data, words.starts, words.ends), gram)
    with np.errstate(over="ignore"):
        grams = (grams ^ (grams >> np.uint64(31))) * np.uint64(_BASE)
        grams ^= grams >> np.uint64(32)
    places = lowest_places(grams, width - gram + 1)
    ends = np.repeat(words.first[1:], words.counts())[: len(places)]
    starts = np.flatnonzero(np.arange(len(places)) + width <= ends)
    return starts, places[starts], grams
