"""Find secrets in texts: by their usual forms, and by character models of random strings and ordinary words."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.words import Words, is_separator, pieces, split_words, text_bytes

#: A value given to a name such as "password", and its least length. Only ASCII letters have two cases here. The length is
#: checked after the match: a value that is too short still uses up its text, so a name inside it starts no other match.
ASSIGNED = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
ASSIGNED_LENGTH = 6

#: Kinds in the order in which spans with the same start are listed.
RULES = {"assign": ASSIGNED, "access": re.compile(rb"AKIA[A-Z0-9]{16,}"), "hex": re.compile(rb"[0-9a-f]{24,}")}

#: Spans found by the character models alone.
RANDOM = "random"

#: Texts without any of these hold no assigned value.
_NAMES = re.compile(rb"passw|secret|token|api_?key")

#: Characters of keys and identifiers. All other bytes end a string, but for those of letters outside ASCII.
ALPHABET = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
_BETWEEN = is_separator(bytes(b for b in range(128) if b not in ALPHABET))

#: State of each byte in the character models: both cases of a letter are one, so that identifiers put together from
#: words look like words. 0 stands for all else, such as the edge of a string and the signs between words.
_SYMBOLS = b"abcdefghijklmnopqrstuvwxyz0123456789"
_STATES = len(_SYMBOLS) + 1
_STATE = np.zeros(256, dtype=np.int64)
_STATE[list(_SYMBOLS)] = _STATE[list(_SYMBOLS.upper())] = np.arange(1, _STATES)

#: Shortest random string that is looked for.
LEAST_LENGTH = 16

#: How many times likelier a string must be as a random one, as a power of two.
LEAST_BITS = 40.0

FOUND = "array<struct<kind:string,start:bigint,end:bigint>>"
_FOUND_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


class Span(NamedTuple):
    start: int
    end: int
    kind: str


def spans_by_rule(text: bytes) -> list[Span]:
    """Leftmost matches of every rule, without those that are too short, ordered by start and kind."""
    found = [
        (m.start(), order, m.end(), kind)
        for order, (kind, pattern) in enumerate(RULES.items())
        for m in pattern.finditer(text)
        if kind != "assign" or len(m[1]) >= ASSIGNED_LENGTH
    ]
    return [Span(start, end, kind) for start, _, end, kind in sorted(found)]


class _Piece(NamedTuple):
    """Some texts, their strings of key characters, and what the rules found, as byte positions in ``strings.data``."""

    strings: Words
    begins: np.ndarray
    sizes: np.ndarray
    by_rule: dict[int, list[Span]]


def _read(texts: pa.Array) -> Iterator[_Piece]:
    """Split texts into strings. Only texts with a long string or a telling name are searched by rule."""
    for piece in pieces(texts):
        strings = split_words(piece, _BETWEEN)
        offsets = text_bytes(piece)[1]
        begins, sizes = offsets[:-1], np.diff(offsets)
        data = strings.data[: offsets[-1]].tobytes()
        places = [m.start() for m in _NAMES.finditer(data.lower())]
        long = strings.starts[strings.ends - strings.starts >= LEAST_LENGTH]
        # The last text that begins at or before a place holds it; empty texts begin where the next one does.
        rows = np.unique(np.searchsorted(begins, np.concatenate([long, np.array(places, dtype=np.int64)]), side="right") - 1)
        by_rule = {int(row): spans_by_rule(data[begins[row] : begins[row] + sizes[row]]) for row in rows}
        yield _Piece(strings, begins, sizes, by_rule)


def _pairs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every step from one character to the next in some strings, edges included, as ``from * states + to``; and its string."""
    sizes = ends - starts
    owner = np.repeat(np.arange(len(sizes)), sizes + 1)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(sizes + 1) - sizes - 1, sizes + 1)
    here = starts[owner] + at
    before = np.where(at > 0, _STATE[data[here - 1]], 0)
    after = np.where(at < sizes[owner], _STATE[data[here]], 0)
    return before * _STATES + after, owner


def _covered(piece: _Piece) -> np.ndarray:
    """Which strings touch a span found by rule."""
    marks = np.zeros(len(piece.strings.data) + 1, dtype=np.int64)
    for row, spans in piece.by_rule.items():
        for span in spans:
            marks[piece.begins[row] + span.start] += 1
            marks[piece.begins[row] + span.end] -= 1
    inside = np.concatenate([[0], np.cumsum(np.cumsum(marks) > 0)])
    return inside[piece.strings.ends] > inside[piece.strings.starts]


def random_strings(docs: DataFrame, id: str) -> DataFrame:
    """Labelled samples of random strings: a digest of every id, in the encodings that keys usually have."""
    digest = F.sha2(F.coalesce(F.col(id).cast("string"), F.lit("")), 256)
    encoded = F.array(digest, F.substring(F.base64(F.unhex(digest)), 1, 43), F.upper(F.substring(digest, 1, 32)))
    return docs.select(F.explode(encoded).alias("text"))


def train_secret_model(docs: DataFrame, samples: DataFrame, text: str = "text") -> np.ndarray:
    """Bits by which each step between two characters speaks for a random string, not for an ordinary word.

    Strings in spans that the rules find in ``docs`` and all strings of
    ``samples`` (column ``text``) are labelled random, all other strings of
    ``docs`` ordinary. Both character models are counted over all rows; the
    counts that reach the driver are one per label and pair of characters.
    """

    def counted(texts: pa.Array, sample: bool) -> np.ndarray:
        totals = np.zeros(2 * _STATES**2, dtype=np.int64)
        for piece in _read(texts):
            strings = piece.strings
            random = np.ones(len(strings.starts), dtype=bool) if sample else _covered(piece)
            steps, owner = _pairs(strings.data, strings.starts, strings.ends)
            totals += np.bincount(steps + random[owner] * _STATES**2, minlength=len(totals))
        return totals

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(2 * _STATES**2, dtype=np.int64)
        for batch in batches:
            sample = batch[1].to_numpy(zero_copy_only=False).astype(bool)
            for label in np.unique(sample):
                totals += counted(batch[0].filter(pa.array(sample == label)), bool(label))
        slots = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(totals[slots])], ["slot", "n"])

    rows = docs.select(F.col(text).alias("text"), F.lit(False).alias("sample")).union(samples.select("text", F.lit(True)))
    sums = rows.mapInArrow(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(2 * _STATES**2)
    totals[sums["slot"].to_numpy()] = sums["n"].to_numpy()
    counts = totals.reshape(2, _STATES, _STATES) + 0.5
    ordinary, random = np.log2(counts / counts.sum(axis=2, keepdims=True))
    return random - ordinary


def find_secrets(text: Column, model: np.ndarray, least_bits: float = LEAST_BITS) -> Column:
    """Spans of secrets in a text as ``kind``, ``start`` and ``end``, in characters, by start and then kind.

    Values assigned to names such as "password" (``assign``), access key ids
    (``access``) and long runs of hex digits (``hex``) are found by rule.
    ``random`` are other strings of ``LEAST_LENGTH`` characters and more that
    the model holds to be at least 2^``least_bits`` times likelier as a random
    string than as an ordinary word. A null text counts as empty.
    """

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array([], _FOUND_TYPE), *(pa.array(_find(piece, model, least_bits), _FOUND_TYPE) for piece in _read(texts))])

    return find(text)


def _find(piece: _Piece, model: np.ndarray, least_bits: float) -> list[list[dict]]:
    """What the rules and the model find in each text of a piece."""
    strings, found = piece.strings, {row: list(spans) for row, spans in piece.by_rule.items()}
    foreign = np.concatenate([[0], np.cumsum(strings.data >= 128)])
    ascii_only = foreign[strings.ends] == foreign[strings.starts]
    long = np.flatnonzero((strings.ends - strings.starts >= LEAST_LENGTH) & ascii_only & ~_covered(piece))
    starts, ends = strings.starts[long], strings.ends[long]
    steps, owner = _pairs(strings.data, starts, ends)
    bits = np.bincount(owner, model.ravel()[steps], len(long))
    for at in np.flatnonzero(bits >= least_bits):
        row = int(np.searchsorted(piece.begins, starts[at], side="right")) - 1
        found[row].append(Span(int(starts[at] - piece.begins[row]), int(ends[at] - piece.begins[row]), RANDOM))
    rows: list[list[dict]] = [[] for _ in piece.sizes]
    order = [*RULES, RANDOM]
    for row, spans in found.items():
        if spans:
            data = strings.data[piece.begins[row] : piece.begins[row] + piece.sizes[row]]
            characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            spans.sort(key=lambda span: (span.start, order.index(span.kind)))
            rows[row] = [{"kind": s.kind, "start": int(characters[s.start]), "end": int(characters[s.end])} for s in spans]
    return rows
