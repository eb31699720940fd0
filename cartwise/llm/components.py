"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Root of every linked node, as ``node`` and ``root``.

    ``links`` has the columns ``a`` and ``b``. The root is the smallest node
    that can be reached; nodes without links to another node are not returned.

    Each round links the larger neighbours of every node, then the smaller
    ones, to the smallest neighbour. Chains halve, so the rounds grow with the
    logarithm of the longest one. A node with very many links is never
    gathered in one place: minima are combined before they are shuffled, and
    the joins can be split.
    """
    pairs = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _state(pairs)
    while True:
        pairs = stored(_smaller_to_least(_larger_to_least(pairs)))
        before, state = state, _state(pairs)
        if state == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                pairs.select("b", "b").distinct()
            )


def _state(pairs: DataFrame) -> tuple:
    """Number and digest of the links; they stay the same once every node points to its root."""
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def _larger_to_least(pairs: DataFrame) -> DataFrame:
    both = pairs.union(pairs.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _smaller_to_least(pairs: DataFrame) -> DataFrame:
    least = pairs.groupBy("a").agg(F.min("b").alias("m"))
    moved = pairs.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least).distinct()
