"""Exact top-k inner-product search with a uniform threshold in three phases."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Queries that one pass over the vectors answers; a block of them is what tasks receive.
BLOCK_QUERIES = 16384

#: Parts of a vector whose scores are ranked apart.
PARTS = 2

#: Scores that a task holds at once.
_SCORES = 4 << 20

_EXACT = float(1 << 53)


def _usable(vectors: DataFrame, id: str, vector: str) -> DataFrame:
    """Ids and vectors, without rows that lack an id or hold a null or non-finite component."""
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col(id).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("v")).where(F.col("id").isNotNull() & finite)


def _matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """One row per vector with components ``floor(256 * x)``, cut or filled with zeros to ``width``."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    width = int(sizes.max(initial=0)) if width is None else width
    values = np.floor(256 * vectors.flatten().to_numpy(zero_copy_only=False))
    rows = np.repeat(np.arange(len(sizes)), sizes)
    columns = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    inside = columns < width
    matrix = np.zeros((len(sizes), width))
    matrix[rows[inside], columns[inside]] = values[inside]
    return matrix


def _products(vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Exact integer inner products as doubles; beyond 2^53 the nearest double."""
    if np.abs(vectors).max(initial=0) * np.abs(queries).max(initial=0) * queries.shape[1] < _EXACT:
        return vectors @ queries.T
    exact = np.frompyfunc(int, 1, 1)
    return (exact(vectors) @ exact(queries).T).astype(np.float64)


def _part_scores(batches: Iterator[pa.RecordBatch], block: Broadcast) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Ids of some vectors and, for each part, their scores with every query; a query's own vector gets minus infinity."""
    ids, queries = block.value
    step = max(1, _SCORES // max(1, len(ids)))
    cuts = np.linspace(0, queries.shape[1], PARTS + 1).astype(int)
    for batch in batches:
        for at in range(0, batch.num_rows, step):
            own = batch["id"].slice(at, step).to_numpy()
            vectors = _matrix(batch["v"].slice(at, step), queries.shape[1])
            parts = [_products(vectors[:, a:b], queries[:, a:b]) for a, b in zip(cuts, cuts[1:])]
            order = np.argsort(ids)
            found = np.minimum(np.searchsorted(ids, own, sorter=order), len(ids) - 1)
            same = np.flatnonzero(ids[order[found]] == own)
            for part in parts:
                part[same, order[found[same]]] = -np.inf
            yield own, parts


def _local_lists(block: Broadcast, k: int):
    """Phase 1: the totals of each task's best vectors by any part score, the ``k`` highest for each query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.full((k, len(block.value[0])), -np.inf)
        for _, parts in _part_scores(batches, block):
            total = sum(parts)
            chosen = np.zeros(total.shape, dtype=bool)
            for part in parts:
                top = np.argpartition(-part, min(k, len(part)) - 1, axis=0)[:k]
                np.put_along_axis(chosen, top, True, axis=0)
            best = -np.sort(-np.concatenate([best, np.where(chosen, total, -np.inf)]), axis=0)[:k]
        rank, query = np.nonzero(best > -np.inf)
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(best[rank, query])], ["query", "total"])

    return run


def _entries(block: Broadcast, cutoff: Broadcast, k: int):
    """Phases 2 and 3: vectors with a part score at the uniform threshold, by their totals, the ``k`` best of a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = cutoff.value
        kept = [np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0)]
        for ids, parts in _part_scores(batches, block):
            enough = np.zeros(parts[0].shape, dtype=bool)
            for part in parts:
                enough |= (part >= least / PARTS) & (part > -np.inf)
            row, query = np.nonzero(enough)
            total = sum(part[row, query] for part in parts)
            high = total >= least[query]
            kept = [np.concatenate(x) for x in zip(kept, (query[high], ids[row[high]], total[high]))]
            order = np.lexsort((kept[1], -kept[2], kept[0]))
            kept = [x[order] for x in kept]
            rank = np.arange(len(order)) - np.searchsorted(kept[0], kept[0])
            kept = [x[rank < k] for x in kept]
        limit = np.nextafter(2.0**63, 0)
        score = np.clip(kept[2], -(2.0**63), limit).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(block.value[0][kept[0]]), pa.array(kept[1]), pa.array(score)], ["query_id", "id", "score"])

    return run


def _safe_cutoff(vectors: DataFrame, block: Broadcast, k: int) -> np.ndarray:
    """For each query of the block a total that ``k`` vectors reach, or minus infinity if there are fewer."""
    lists = vectors.mapInArrow(_local_lists(block, k), "query bigint, total double")
    order = Window.partitionBy("query").orderBy(F.desc("total"))
    kth = lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == k).select("query", "total").toPandas()
    cutoff = np.full(len(block.value[0]), -np.inf)
    cutoff[kth["query"].to_numpy()] = kth["total"].to_numpy()
    return cutoff


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query, without error.

    Every component x counts as the integer floor(256 * x). Returns
    ``query_id``, ``rank`` from 1, ``id`` and ``score`` (bigint); ties go to the
    smaller id. A vector with the id of the query is not compared with it.
    Vectors that are null, lack an id, or hold null or non-finite components
    take no part. Missing components of shorter vectors count as 0. Of queries
    that share an id, the one with the greatest vector counts.

    Each vector is scored in parts. First, tasks gather their best vectors by
    each part score. The k-th best total among them is a cutoff that can't be
    too high. A vector that reaches it must reach an equal share of it in some
    part, so only those are then collected and scored in full. Queries go
    through this in blocks of ``BLOCK_QUERIES``.
    """
    spark, candidates = vectors.sparkSession, _usable(vectors, id, vector)
    results = None
    rows = _usable(queries, id, vector).groupBy("id").agg(F.max("v").alias("v")).toLocalIterator()
    while True:
        chosen = list(islice(rows, BLOCK_QUERIES))
        if results is not None and not chosen:
            break
        block = spark.sparkContext.broadcast((np.array([r.id for r in chosen], dtype=np.int64), _matrix(pa.array([r.v for r in chosen], pa.list_(pa.float64())))))
        if chosen:
            cutoff = spark.sparkContext.broadcast(_safe_cutoff(candidates, block, k))
            found = candidates.mapInArrow(_entries(block, cutoff, k), "query_id bigint, id bigint, score bigint")
        else:
            found = spark.createDataFrame([], "query_id bigint, id bigint, score bigint")
        results = found if results is None else results.union(found)
        if len(chosen) < BLOCK_QUERIES:
            break
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = results.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "score")
