"""k-nearest-neighbour regression over any number of training rows.

Training rows lie in cells around randomly chosen rows, with about as many
cells as rows in a cell, so the work per query grows with the square root of
the table. A query first meets the rows of its nearest cells. The approximate
search stops there. The exact one goes on to every cell that could still hold a
nearer row, going by how far the cell reaches from its centre.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.columns import round_half_even
from cartwise.sources.sinks import fresh_output_dir, write_table

#: Training rows on which the number of visited cells is chosen, about.
SAMPLE_ROWS = 20_000

#: Share of true neighbours that the first visited cells must hold among the sampled rows.
CELL_RECALL = 0.97

#: Queries that meet a cell in one task, about.
TASK_QUERIES = 8192

FOUND = pa.schema([("qid", pa.string()), ("tid", pa.string()), ("dist", pa.float64()), ("label", pa.float64())])


def _squares(wanted: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = np.zeros((len(wanted), len(points)))
    for feature in range(points.shape[1]):
        squares += (wanted[:, feature, None] - points[:, feature]) ** 2
    return squares


def _matrix(features: pd.Series) -> np.ndarray:
    return np.array(features.tolist(), dtype=float).reshape(len(features), -1)


def _nearest(known: pa.Table, asked: pa.Table, k: int) -> pa.Table:
    """The k nearest known rows of each query; equally near ones go by id."""
    known = known.sort_by("tid")
    ids, labels = (known[name].to_numpy() for name in ("tid", "label"))
    points, wanted = _matrix(known["features"].to_pandas()), _matrix(asked["features"].to_pandas())
    found = [(np.zeros(0, dtype=int), np.zeros(0, dtype=int), np.zeros(0))]
    step = max(1, (1 << 22) // max(1, len(points)))
    for at in range(0, len(wanted) if len(points) else 0, step):
        squares = _squares(wanted[at : at + step], points)
        last = np.partition(squares, min(k, len(points)) - 1, axis=1)[:, min(k, len(points)) - 1]
        query, row = np.nonzero(squares <= last[:, None])
        order = np.lexsort((row, squares[query, row], query))
        query, row = query[order], row[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) < k
        found.append((query[best] + at, row[best], np.sqrt(squares[query[best], row[best]])))
    query, row, distance = (np.concatenate(parts) for parts in zip(*found))
    columns = [asked["qid"].to_numpy()[query], ids[row], distance, labels[row]]
    return pa.Table.from_arrays([pa.array(column, field.type) for column, field in zip(columns, FOUND)], schema=FOUND)


class Cells(NamedTuple):
    """Training rows with their cell, the cells' centres and reach, and how many cells a query visits first."""

    rows: DataFrame
    centres: np.ndarray
    reach: np.ndarray
    visits: int

    def nearest(self, features: Column) -> Column:
        """The cells that a query visits first."""
        centres, visits = self.centres, self.visits

        @F.pandas_udf("array<int>")
        def cells(features: pd.Series) -> pd.Series:
            return pd.Series([near.astype(np.int32) for _, near in _by_distance(features, centres, visits)])

        return cells(features)

    def others(self, features: Column, farthest: Column) -> Column:
        """The cells that could still hold a row at most as far away as the farthest one found so far (null: any)."""
        centres, reach, visits = self.centres, self.reach, self.visits

        @F.pandas_udf("array<int>")
        def cells(features: pd.Series, farthest: pd.Series) -> pd.Series:
            limits, left = farthest.fillna(np.inf).to_numpy(), []
            for limit, (distances, near) in zip(limits, _by_distance(features, centres, visits)):
                close = distances - reach <= limit + 1e-9 * (1 + distances)
                close[near] = False
                left.append(np.flatnonzero(close).astype(np.int32))
            return pd.Series(left)

        return cells(features, farthest)


def _by_distance(features: pd.Series, centres: np.ndarray, visits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each row, its distance from every centre and the nearest ones."""
    for at in range(0, len(features), 1000):
        for squares in _squares(_matrix(features.iloc[at : at + 1000]), centres):
            yield np.sqrt(squares), np.argsort(squares, kind="stable")[:visits]


def _visits(points: np.ndarray, centres: np.ndarray, k: int) -> int:
    """How many cells hold ``CELL_RECALL`` of the neighbours of some sampled rows.

    Neighbours within a sample lie further apart than among all rows, so the number is on the safe side.
    """
    tried = points[np.random.default_rng(0).choice(len(points), min(500, len(points)), replace=False)]
    own = np.concatenate([_squares(points[at : at + 1000], centres).argmin(axis=1) for at in range(0, len(points), 1000)])
    near = np.argsort(_squares(tried, points), axis=1, kind="stable")[:, 1 : k + 1]
    ranks = np.argsort(np.argsort(_squares(tried, centres), axis=1, kind="stable"), axis=1)
    visits = np.sort(np.take_along_axis(ranks, own[near], axis=1).ravel())
    return int(visits[int(CELL_RECALL * len(visits))]) + 1 if len(visits) else 1


def training_cells(train: DataFrame, k: int, sample_rows: int = SAMPLE_ROWS) -> Cells | None:
    """Put training rows (tid, features array<double>, label) into cells; None if there are none."""
    # Of equal rows only the k smallest ids can be among the nearest, so no cell is crowded by copies.
    alike = Window.partitionBy("features").orderBy("tid")
    rows = train.select(F.col("tid").cast("string"), "features", F.col("label").cast("double"))
    rows = rows.withColumn("same", F.row_number().over(alike)).where(F.col("same") <= k).drop("same")
    rows = write_table(rows, fresh_output_dir(train.sparkSession, "neighbour_rows"))
    total = rows.count()
    if not total:
        return None
    cells = math.isqrt(total - 1) + 1
    share = max(sample_rows, 2 * cells) / total
    chosen = F.pmod(F.xxhash64("tid"), F.lit(1 << 30))
    sample = rows.select("features", chosen.alias("order")).where(F.col("order") <= int(share * (1 << 30))).toPandas()
    points = _matrix(sample.sort_values("order", kind="stable")["features"])
    centres = points[:cells]

    @F.pandas_udf("struct<cell:int,distance:double>")
    def place(features: pd.Series) -> pd.DataFrame:
        nearest = [(near[0], distances[near[0]]) for distances, near in _by_distance(features, centres, 1)]
        return pd.DataFrame(nearest, columns=["cell", "distance"])

    rows = rows.select("tid", "features", "label", place("features").alias("place")).select("tid", "features", "label", "place.*")
    rows = write_table(rows, fresh_output_dir(train.sparkSession, "neighbour_cells"))
    reach = np.full(len(centres), -np.inf)  # an empty cell is never worth a visit
    for row in rows.groupBy("cell").agg(F.max("distance").alias("reach")).collect():
        reach[row.cell] = row.reach
    return Cells(rows.drop("distance"), centres, reach, _visits(points, centres, k))


def _compare(rows: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """The k nearest rows of each query in each of its ``cells``. A cell asked for by very many queries is copied to several tasks."""
    asked = write_table(asked, fresh_output_dir(asked.sparkSession, "neighbour_queries"))
    each = asked.select("qid", "features", F.explode("cells").alias("cell"))
    parts = F.broadcast(each.groupBy("cell").agg(F.ceil(F.count("*") / TASK_QUERIES).cast("int").alias("parts")))
    each = each.join(parts, "cell").select("qid", "features", "cell", F.pmod(F.xxhash64("qid"), "parts").cast("int").alias("part"))
    rows = rows.join(parts, "cell").select("tid", "features", "label", "cell", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))

    def search(known: pa.Table, wanted: pa.Table) -> pa.Table:
        return _nearest(known, wanted, k)

    pairs = rows.groupBy("cell", "part").cogroup(each.groupBy("cell", "part"))
    return pairs.applyInArrow(search, "qid string, tid string, dist double, label double")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("qid").orderBy("dist", "tid")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).drop("place")


def approximate_neighbours(train: DataFrame, queries: DataFrame, k: int = 7, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """As :func:`nearest_neighbours`, with nine of ten true neighbours or more: only the nearest cells are searched."""
    index, asked = training_cells(train, k, sample_rows), queries.select(F.col("qid").cast("string"), "features")
    if index is None:
        return train.sparkSession.createDataFrame([], "qid string, tid string, dist double, label double")
    return _best(_compare(index.rows, asked.withColumn("cells", index.nearest(F.col("features"))), k), k)


def nearest_neighbours(train: DataFrame, queries: DataFrame, k: int = 7, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The k nearest training rows of each query: (qid, tid, dist, label).

    ``train`` has (tid, features array<double>, label); ``queries`` has
    (qid, features array<double>). Ties in distance go to the smaller
    training id. The result is exact at every size.
    """
    index, asked = training_cells(train, k, sample_rows), queries.select(F.col("qid").cast("string"), "features")
    if index is None:
        return train.sparkSession.createDataFrame([], "qid string, tid string, dist double, label double")
    first = _best(_compare(index.rows, asked.withColumn("cells", index.nearest(F.col("features"))), k), k)
    first = write_table(first, fresh_output_dir(train.sparkSession, "neighbours_so_far"))
    farthest = first.groupBy("qid").agg(F.when(F.count("*") == k, F.max("dist")).alias("farthest"))
    left = asked.join(farthest, "qid", "left").withColumn("cells", index.others(F.col("features"), F.col("farthest")))
    return _best(first.union(_compare(index.rows, left.select("qid", "features", "cells"), k)), k)


def knn_regression(train: DataFrame, queries: DataFrame, k: int = 7, approximate: bool = False) -> DataFrame:
    """Mean label of the k nearest training rows, and the same rounded half to even: (qid, raw_day, predicted_day)."""
    found = (approximate_neighbours if approximate else nearest_neighbours)(train, queries, k)
    near = found.groupBy("qid").agg(F.avg("label").alias("raw_day"))
    return near.withColumn("predicted_day", round_half_even("raw_day").cast("int"))
