"""SimHash fingerprints, and near duplicates found around the anchors of a covering code."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.components import connected_components
from cartwise.llm.storage import stored
from cartwise.llm.words import WHITE_SPACE, Words, is_separator, join_words, pieces, split_words

#: Bits of a fingerprint half that the covering code spans; the Hamming code of this length is perfect.
CODE_BITS = 31


def simhash(text: Column, shingle: int = 3) -> Column:
    """64-bit SimHash of a text over runs of ``shingle`` words, repeats included.

    A-Z count as a-z and words are separated by ASCII white space. Runs are
    joined by single spaces and hashed with XXH64, seed 42. A text of fewer
    words is hashed whole. Null and empty texts have the fingerprint 0.
    """
    separators = is_separator(WHITE_SPACE)

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        parts = [_fingerprints(split_words(piece, separators, lower=True), shingle) for piece in pieces(texts)]
        return pa.array(np.concatenate([np.zeros(0, dtype=np.uint64), *parts]).view(np.int64))

    return fingerprints(text)


def _fingerprints(words: Words, shingle: int) -> np.ndarray:
    joined = join_words(words)
    counts = words.counts()
    ends = np.repeat(words.first[1:], counts)
    begins = np.repeat(words.first[:-1], counts)
    places = np.arange(len(ends))
    first = places[(places + shingle <= ends) | (places == begins)]
    last = np.minimum(first + shingle, ends[first]) - 1
    data, digest = joined.data.tobytes(), xxhash.xxh64_intdigest
    spans = zip(joined.starts[first].tolist(), joined.ends[last].tolist())
    hashes = np.fromiter((digest(data[a:b], 42) for a, b in spans), dtype="<u8", count=len(first))
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    result = np.zeros(len(counts), dtype=np.uint64)
    filled = np.flatnonzero(counts)
    if len(filled):
        bounds = np.searchsorted(first, words.first[filled])
        ones = np.add.reduceat(bits, bounds, axis=0, dtype=np.int32)
        total = np.diff(np.append(bounds, len(first)))
        result[filled] = np.packbits(2 * ones > total[:, None], axis=1, bitorder="little").view("<u8").ravel()
    return result


def _syndrome(half: Column) -> Column:
    """Position (from 1) of the bit that separates a word from the nearest code word, 0 for a code word."""
    syndrome = F.lit(0)
    for k in range(5):
        checked = sum(1 << (place - 1) for place in range(1, CODE_BITS + 1) if place >> k & 1)
        syndrome += F.bit_count(half.bitwiseAND(F.lit(checked))).cast("int") % 2 * (1 << k)
    return syndrome


def _nearest_anchor(half: Column, syndrome: Column) -> Column:
    return half.bitwiseXOR(F.when(syndrome == 0, F.lit(0).cast("bigint")).otherwise(F.expr("shiftleft(1L, s - 1)")))


def linked_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """All pairs of different fingerprints (column ``f``) that differ in three bits or fewer, as ``a`` and ``b``.

    Two such fingerprints differ in at most one bit of their upper or of their
    lower half. In each half, the code words of the (31, 26) Hamming code are
    the anchors. Every half lies within one bit of exactly one anchor, so a
    fingerprint within one more bit lies within two bits of that anchor. Each
    fingerprint is therefore listed at its nearest anchor and compared with all
    that have this anchor within two bits, 16 anchors a half at most.

    A fingerprint has at most 43,744 others within three bits, so the links
    grow with the number of different fingerprints, not with its square.
    """
    low = F.col("f").bitwiseAND(F.lit((1 << CODE_BITS) - 1))
    high = F.shiftrightunsigned("f", 64 - CODE_BITS)
    halves = fingerprints.select("f", F.explode(F.array(F.struct(F.lit(0).alias("side"), low.alias("x")), F.struct(F.lit(1).alias("side"), high.alias("x")))).alias("h"))
    halves = halves.select("f", "h.side", "h.x").withColumn("s", _syndrome(F.col("x")))
    halves = halves.select("f", "x", "s", "side", _nearest_anchor(F.col("x"), F.col("s")).alias("home"))
    key = "2 * {} + side"
    listed = halves.select(F.col("f").alias("b"), F.expr(key.format("home")).alias("anchor"))
    second = F.expr(
        f"transform(filter(sequence(1, {CODE_BITS}), i -> s != 0 and i < (i ^ s)), i -> x ^ shiftleft(1L, i - 1) ^ shiftleft(1L, (i ^ s) - 1))"
    )
    near = halves.select("f", "side", F.explode(F.concat(F.array("home"), second)).alias("anchor"))
    near = near.select(F.col("f").alias("a"), F.expr(key.format("anchor")).alias("anchor"))
    return near.join(listed, "anchor").where("a < b and bit_count(a ^ b) <= 3").select("a", "b")


def _components(marked: DataFrame) -> DataFrame:
    """Root fingerprint of every fingerprint ``f``."""
    different = marked.select("f").distinct()
    roots = connected_components(linked_fingerprints(different))
    return different.join(roots.withColumnRenamed("node", "f"), "f", "left").select("f", F.coalesce("root", "f").alias("root"))


def near_duplicate_groups(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by steps of at most three bits.

    Returns one row per row of ``docs``: ``id``, ``fingerprint`` (bigint) and
    ``component_id``, the smallest id in the group. Documents without words
    have fingerprint 0 and are grouped like any other. Null ids are ignored in
    the smallest id; a group without any id has a null ``component_id``.
    """
    marked = stored(docs.select(F.col(id).alias("id"), simhash(F.col(text), shingle).alias("f")))
    rooted = marked.groupBy("f").agg(F.min("id").alias("first")).join(_components(marked), "f")
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(named, "root").select("f", "component_id")
    return marked.join(groups, "f").select("id", F.col("f").alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """Keep one document of every group of near duplicates, the one with the smallest id.

    Groups are those of ``near_duplicate_groups``. A document without an id
    only stays if no other in its group has one. Rows that repeat both id and
    text count as one document. The columns of ``docs`` stay as they are.
    """
    row = F.xxhash64(id, text)
    marked = stored(docs.select(F.col(id).alias("id"), row.alias("row"), simhash(F.col(text), shingle).alias("f")))
    order = F.struct(F.col("id").isNull().alias("none"), "id", "row")
    first = marked.groupBy("f").agg(F.min(order).alias("first")).join(_components(marked), "f")
    kept = first.groupBy("root").agg(F.min("first").alias("first")).select(F.col("first.row").alias("_row"))
    return docs.withColumn("_row", row).join(kept, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")
