"""Find benchmark passages in documents with Wu-Manber multi-pattern search."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.storage import stored
from cartwise.llm.words import Words, is_separator, join_words, pieces, split_words

#: Everything in ASCII but digits and small letters; A-Z are made small first.
SEPARATORS = bytes(b for b in range(128) if not (48 <= b <= 57 or 97 <= b <= 122))

#: Bytes of benchmark windows that one pass over the documents searches for.
BLOCK_BYTES = 8 << 20

OVERLAP = "struct<n_words:bigint,n_hit:bigint,items:array<string>,spans:array<struct<start:bigint,end:bigint>>>"

_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_OVERLAP_TYPE = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("spans", _SPANS)])

_SLOT_BITS = 18
_LANE = 2048


class PatternGroup:
    """Shift table and suffix buckets for byte patterns of similar length.

    The search looks at ``reach`` bytes at a time, the length of the shortest
    pattern. The last ``block`` of them tell how far the window can move
    before any pattern could end there. Only a block that ends the first
    ``reach`` bytes of some pattern gives no shift; its bucket then holds the
    patterns to compare.
    """

    def __init__(self, patterns: list[bytes]):
        self.reach = min(map(len, patterns))
        self.block = min(8, (self.reach + 1) // 2)
        heads = np.frombuffer(b"".join(p[: self.reach] + bytes(8) for p in patterns), dtype=np.uint8)
        heads = heads.reshape(len(patterns), self.reach + 8)
        rest = self.reach - self.block
        self.shift = np.full(1 << _SLOT_BITS, rest + 1, dtype=np.int64)
        for at in range(rest + 1):
            slots = self.slots(np.ascontiguousarray(heads[:, at : at + 8]).view("<u8").ravel())
            np.minimum.at(self.shift, slots, rest - at)
        order = np.argsort(slots, kind="stable")
        self.suffixes = slots[order]
        self.patterns = [patterns[i] for i in order]

    def slots(self, eight: np.ndarray) -> np.ndarray:
        """Table slot of the first ``block`` bytes of each eight."""
        kept = eight << np.uint64(64 - 8 * self.block)
        return ((kept * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)

    def search(self, data: np.ndarray) -> Iterator[tuple[int, bytes]]:
        """Place and pattern of every occurrence in ``data``, which ends with eight spare bytes.

        Many stretches of the text are searched side by side.
        """
        places = len(data) - 8 - self.reach + 1
        eight = np.ndarray(shape=(len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))
        at = np.arange(0, max(0, places), _LANE)
        stop = np.minimum(at + _LANE, places)
        while len(at):
            slots = self.slots(eight[at + self.reach - self.block])
            move = self.shift[slots]
            possible = move == 0
            yield from self._compare(data, at[possible], slots[possible])
            at = at + np.maximum(move, 1)
            live = at < stop
            at, stop = at[live], stop[live]

    def _compare(self, data: np.ndarray, places: np.ndarray, slots: np.ndarray) -> Iterator[tuple[int, bytes]]:
        first = np.searchsorted(self.suffixes, slots)
        last = np.searchsorted(self.suffixes, slots, side="right")
        for place, low, high in zip(places.tolist(), first.tolist(), last.tolist()):
            for pattern in self.patterns[low:high]:
                if data[place : place + len(pattern)].tobytes() == pattern:
                    yield place, pattern


class PatternTable:
    """Benchmark windows to search for, in groups of similar length so that short ones don't slow the rest."""

    def __init__(self, owners: dict[bytes, set[str]]):
        self.owners = owners
        groups: dict[int, list[bytes]] = {}
        for pattern in owners:
            groups.setdefault(min(6, len(pattern).bit_length()), []).append(pattern)
        self.groups = [PatternGroup(group) for group in groups.values()]

    def occurrences(self, words: Words) -> list[tuple[int, int, bytes]]:
        """First word, word after the last, and pattern of every occurrence inside one text."""
        joined = join_words(words)
        ends = np.repeat(words.first[1:], words.counts())
        found = []
        for group in self.groups:
            for place, pattern in group.search(joined.data):
                word = int(np.searchsorted(joined.starts, place + 1))
                stop = word + pattern.count(b" ") - 1
                if stop <= ends[word]:
                    found.append((word, stop, pattern))
        return found


def item_windows(text: str | None, window: int) -> Iterator[bytes]:
    """Every run of ``window`` words of a benchmark text, or all its words if they are fewer."""
    words = split_words(pa.array([text], pa.string()), is_separator(SEPARATORS), lower=True)
    joined = join_words(words)
    count = len(joined.starts)
    for first in range(max(1, count - window + 1) if count else 0):
        last = min(first + window, count) - 1
        yield joined.data[joined.starts[first] - 1 : joined.ends[last] + 1].tobytes()


def pattern_blocks(benchmark: DataFrame, id: str, text: str, window: int) -> Iterator[dict[bytes, set[str]]]:
    """Windows of the benchmark with the items they come from, in blocks of bounded size."""
    block: dict[bytes, set[str]] = {}
    size = 0
    for item, content in benchmark.select(F.col(id).cast("string"), F.col(text)).toLocalIterator():
        for pattern in item_windows(content, window):
            size += len(pattern)
            block.setdefault(pattern, set()).update([] if item is None else [item])
            if size >= BLOCK_BYTES:
                yield block
                block, size = {}, 0
    yield block


def find_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = 10
) -> DataFrame:
    """Mark the words of each document that lie in a passage of a benchmark.

    A passage is ``window`` consecutive words of a benchmark text, or all its
    words if it has fewer. Words are runs of digits, letters and non-ASCII
    characters; A-Z count as a-z. Returns the columns of ``docs`` with
    ``overlap``: ``n_words``, ``n_hit`` (words in any passage), ``items`` (ids
    of the benchmark texts found, sorted) and ``spans`` (first word, word after
    the last). An existing column ``overlap`` is replaced.

    Null and empty texts have no words and no passages. A benchmark text
    without an id marks words but is not listed. Repeated ids are listed once.

    The benchmark goes to the tasks in blocks of ``BLOCK_BYTES``. One block
    holds about a hundred thousand passages; each further one is another pass
    over the documents.
    """
    found = docs.withColumn("overlap", F.lit(None).cast(OVERLAP))
    for number, block in enumerate(pattern_blocks(benchmark, item_id, item_text, window)):
        found = (stored(found) if number else found).withColumn("overlap", _search(PatternTable(block))(F.col(text), F.col("overlap")))
    return found


def _search(table: PatternTable) -> Callable[..., Column]:
    separators = is_separator(SEPARATORS)

    @F.arrow_udf(OVERLAP)
    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        rows, at = [], 0
        for piece in pieces(texts):
            rows += _overlaps(split_words(piece, separators, lower=True), earlier.slice(at, len(piece)), table)
            at += len(piece)
        return pa.array(rows, _OVERLAP_TYPE)

    return search


def _overlaps(words: Words, earlier: pa.Array, table: PatternTable) -> list[dict]:
    """What was found in each text, together with what earlier blocks have found."""
    rows = [{"n_words": n, "n_hit": 0, "items": [], "spans": []} for n in words.counts().tolist()]
    by_row: dict[int, list[tuple[int, int, set[str]]]] = {}
    for first, last, pattern in table.occurrences(words):
        row = int(np.searchsorted(words.first, first, side="right")) - 1
        by_row.setdefault(row, []).append((first - int(words.first[row]), last - int(words.first[row]), table.owners[pattern]))
    for row in range(len(rows)):
        if earlier[row].is_valid:
            old = earlier[row].as_py()
            by_row.setdefault(row, []).extend((s["start"], s["end"], set(old["items"])) for s in old["spans"])
    for row, hits in by_row.items():
        spans: list[dict] = []
        for first, last, _ in sorted(hits, key=lambda hit: hit[:2]):
            if spans and first <= spans[-1]["end"]:
                spans[-1]["end"] = max(spans[-1]["end"], last)
            else:
                spans.append({"start": first, "end": last})
        items = sorted(set().union(*(owners for _, _, owners in hits)))
        rows[row] |= {"n_hit": sum(s["end"] - s["start"] for s in spans), "items": items, "spans": spans}
    return rows
