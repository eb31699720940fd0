"""Remove passages that already stand in an earlier document or earlier in the same one."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.windows import anchors_of, rolling_hashes, windows_of
from cartwise.llm.words import WHITE_SPACE, hash_spans, is_separator, pieces, split_words

#: Words in a run that names a window; shorter runs name windows more sparsely but repeat by chance.
GRAM = 8

#: Size in bits of the table of repeated names that every task holds: 16 MB whatever the corpus.
#: Two names may share a bit, which only lets a few more windows be counted.
NAME_BITS = 1 << 27

#: Bits in one bitmap of Spark's bitmap functions.
_BITMAP = 32768

CUT = "struct<text:string,n_words:bigint,n_removed:bigint,spans:array<struct<start:bigint,end:bigint>>>"


def _lists(values: np.ndarray, owners: np.ndarray, rows: int, kind: pa.DataType) -> pa.ListArray:
    """One list per row; ``owners`` gives the row of each value, in order."""
    offsets = np.searchsorted(owners, np.arange(rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64), kind))


def _owners(first: np.ndarray, places: np.ndarray) -> np.ndarray:
    return np.searchsorted(first, places, side="right") - 1


def window_names(window: int) -> Column:
    """Column function: hashes of the word runs that name the windows of a text."""
    separators = is_separator(WHITE_SPACE)

    @F.arrow_udf("array<bigint>")
    def names(texts: pa.Array) -> pa.Array:
        parts = []
        for piece in pieces(texts):
            words = split_words(piece, separators)
            _, places, grams = anchors_of(words, window, min(GRAM, window))
            chosen = np.unique(places)
            parts.append(_lists(grams[chosen], _owners(words.first, chosen), len(piece), pa.int64()))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))

    return names


def repeated_names(texts: DataFrame, text: str, window: int) -> np.ndarray:
    """Bit table of the names that stand at more than one place of the corpus."""
    names = texts.select(F.explode(window_names(window)(F.col(text))).alias("name"))
    slot = F.pmod("name", F.lit(NAME_BITS)) + 1  # Spark's bitmaps count from 1
    bitmaps = (
        names.groupBy("name").count().where("count > 1")
        .groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    )
    table = np.zeros(NAME_BITS // 8, dtype=np.uint8)
    for row in bitmaps.toLocalIterator():
        at = (row.bucket - 1) * _BITMAP // 8
        table[at : at + _BITMAP // 8] |= np.frombuffer(row.bits, dtype=np.uint8)[: len(table) - at]
    return table


def remove_repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text", window: int = 20) -> DataFrame:
    """Cut every word that lies in a repeated window of ``window`` words.

    A window is removed where the same words also start earlier: in a document
    with a smaller id, or earlier in the same document. The first occurrence
    stays. Windows are judged on the texts as given, and touching or
    overlapping ones are removed as one span. Words are separated by ASCII
    white space and compared unchanged.

    Returns the columns of ``docs`` with ``cut``, a struct of the kept ``text``
    (stretches between removed spans, joined by a space), ``n_words``,
    ``n_removed`` and the removed ``spans`` (first word, word after the last).
    A text without removals stays as it is. A null text has no words. Documents
    without an id come after all others; documents that share an id, or have
    none, don't remove each other's words. An existing column ``cut`` is
    replaced.

    Windows are compared by 64-bit Rabin-Karp hashes. Spark first counts the
    content-chosen runs of words that name the windows, then only the windows
    whose name repeats; a window that repeats always has a repeated name.
    """
    table = docs.sparkSession.sparkContext.broadcast(repeated_names(docs, text, window))
    separators = is_separator(WHITE_SPACE)

    @F.arrow_udf("array<bigint>")
    def candidates(texts: pa.Array) -> pa.Array:
        parts = []
        for piece in pieces(texts):
            words = split_words(piece, separators)
            starts, places, grams = anchors_of(words, window, min(GRAM, window))
            slots = (grams[places].view(np.int64) % NAME_BITS).astype(np.int64)
            starts = starts[(table.value[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1]
            hashes = rolling_hashes(hash_spans(words.data, words.starts, words.ends), window)[starts]
            owners = _owners(words.first, starts)
            order = np.lexsort((hashes, owners))
            hashes, owners = hashes[order], owners[order]
            new = np.ones(len(order), dtype=bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
            parts.append(_lists(hashes[new], owners[new], len(piece), pa.int64()))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))

    key = F.col(id)
    found = docs.select(key.alias("id"), F.explode(candidates(F.col(text))).alias("hash"))
    # Spark's minimum leaves out nulls, so a window only known from documents without an id has no first one.
    firsts = found.groupBy("hash").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null")
    later = (
        found.join(firsts.select("hash", "first"), "hash")
        .where(F.col("id").isNull() | (F.col("id") > F.col("first")))
        .groupBy("id").agg(F.collect_set("hash").alias("hashes"))
    )

    @F.arrow_udf(CUT)
    def cut(texts: pa.Array, gone: pa.Array) -> pa.Array:
        parts, at = [], 0
        for piece in pieces(texts):
            parts.append(_cut(piece, gone.slice(at, len(piece)), separators, window))
            at += len(piece)
        return pa.concat_arrays(parts) if parts else pa.array([], _CUT_TYPE)

    # Else a filter on the result would cut all texts a second time, in workers of its own.
    cut = cut.asNondeterministic()
    left, right = docs.drop("cut").alias("docs"), later.alias("later")
    return left.join(right, F.col(f"docs.{id}").eqNullSafe(F.col("later.id")), "left").select(
        "docs.*", cut(F.col(f"docs.{text}"), F.col("later.hashes")).alias("cut")
    )


def _runs(flags: np.ndarray) -> list[list[int]]:
    """Start and end of every run of true flags."""
    return np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0)).reshape(-1, 2).tolist()


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_CUT_TYPE = pa.struct([("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("spans", _SPANS)])


def _cut(texts: pa.Array, gone: pa.Array, separators: np.ndarray, window: int) -> pa.Array:
    words = split_words(texts, separators)
    starts, hashes = windows_of(words, window)
    owners = _owners(words.first, starts)
    bounds = np.searchsorted(owners, np.arange(len(texts) + 1))
    rows = []
    for row, text in enumerate(texts):
        first, last = words.first[row], words.first[row + 1]
        own, begin = hashes[bounds[row] : bounds[row + 1]], starts[bounds[row] : bounds[row + 1]] - first
        again = np.ones(len(own), dtype=bool)
        again[np.unique(own, return_index=True)[1]] = False
        if gone[row].is_valid:
            again |= np.isin(own, gone[row].values.to_numpy().view(np.uint64))
        edges = np.zeros(last - first + 1, dtype=np.int64)
        np.add.at(edges, begin[again], 1)
        np.add.at(edges, begin[again] + window, -1)
        covered = np.cumsum(edges)[:-1] > 0
        if not covered.any():
            rows.append({"text": text.as_py(), "n_words": last - first, "n_removed": 0, "spans": []})
            continue
        spans = _runs(covered)
        kept = [words.data[words.starts[first + a] : words.ends[first + b - 1]].tobytes() for a, b in _runs(~covered)]
        rows.append({
            "text": b" ".join(kept).decode(), "n_words": last - first, "n_removed": int(covered.sum()),
            "spans": [{"start": a, "end": b} for a, b in spans],
        })
    return pa.array(rows, _CUT_TYPE)
