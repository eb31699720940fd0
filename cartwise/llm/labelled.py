"""Bounded samples of documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sampled(rows: DataFrame, id: str, about: int, seed: int) -> DataFrame:
    """About ``about`` rows, chosen by a seeded hash of their id; all rows if there are fewer."""
    total = rows.count()
    if total <= about:
        return rows
    return rows.where(F.pmod(F.xxhash64(id, F.lit(seed)), F.lit(1 << 30)) < int(about / total * (1 << 30)))


def fold(id: Column, folds: int) -> Column:
    """Stable fold of an id, from 0 to ``folds`` - 1."""
    return F.crc32(id.cast("string").cast("binary")) % folds
