"""Neighbour search against brute force."""

import numpy as np
from pyspark.sql import functions as F

from cartwise.operators import neighbours
from cartwise.operators.neighbours import approximate_neighbours, knn_regression, nearest_neighbours, training_cells


def _data(spark, n_train=700, n_query=60, dims=4, seed=3):
    rng = np.random.default_rng(seed)
    train = rng.normal(size=(n_train, dims))
    train[:40] = train[0]  # a block of identical rows, so ties in distance occur
    queries = rng.normal(size=(n_query, dims))
    labels = rng.integers(0, 60, n_train).astype(float)
    tdf = spark.createDataFrame(
        [(f"t{i:04d}", train[i].tolist(), float(labels[i])) for i in range(n_train)], "tid string, features array<double>, label double"
    )
    qdf = spark.createDataFrame([(f"q{i}", queries[i].tolist()) for i in range(n_query)], "qid string, features array<double>")
    return train, labels, queries, tdf, qdf


def _brute(train, queries, k):
    ids = np.array([f"t{i:04d}" for i in range(len(train))])
    out = {}
    for j, q in enumerate(queries):
        d = np.sqrt(((train - q) ** 2).sum(1))
        order = np.lexsort((ids, d))[:k]
        out[f"q{j}"] = set(ids[order])
    return out


def test_exact_matches_brute_force(spark):
    train, labels, queries, tdf, qdf = _data(spark)
    got = {}
    for r in nearest_neighbours(tdf, qdf, 7).collect():
        got.setdefault(r.qid, set()).add(r.tid)
    assert got == _brute(train, queries, 7)


def test_queries_on_a_duplicate_block_break_ties_by_id(spark):
    train, labels, queries, tdf, qdf = _data(spark)
    on_block = spark.createDataFrame([("q_block", train[0].tolist())], "qid string, features array<double>")
    got = sorted(r.tid for r in nearest_neighbours(tdf, on_block, 5).collect())
    assert got == [f"t{i:04d}" for i in range(5)]


def test_regression_rounds_mean_label(spark):
    train, labels, queries, tdf, qdf = _data(spark)
    want = {}
    ids = np.array([f"t{i:04d}" for i in range(len(train))])
    for j, q in enumerate(queries):
        d = np.sqrt(((train - q) ** 2).sum(1))
        want[f"q{j}"] = int(np.round(labels[np.lexsort((ids, d))[:7]].mean()))
    got = {r.qid: r.predicted_day for r in knn_regression(tdf, qdf, 7).collect()}
    assert got == want


def test_exact_over_many_cells_with_crowded_rows_and_queries(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TASK_QUERIES", 50)
    train, _, queries, tdf, _ = _data(spark, n_train=6000, n_query=200, dims=8)
    queries[:120] = queries[0]  # far more equal queries than one task takes
    qdf = spark.createDataFrame([(f"q{i}", row.tolist()) for i, row in enumerate(queries)], "qid string, features array<double>")
    got = {}
    for r in nearest_neighbours(tdf, qdf, 7, sample_rows=600).collect():
        got.setdefault(r.qid, set()).add(r.tid)
    assert got == _brute(train, queries, 7)


def test_far_cells_are_skipped(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(2000, 3)) + 100 * rng.integers(0, 20, (2000, 1))
    tdf = spark.createDataFrame([(f"t{i:04d}", row.tolist(), 0.0) for i, row in enumerate(points)], "tid string, features array<double>, label double")
    cells = training_cells(tdf, 7)
    left = tdf.select(F.size(cells.others(F.col("features"), F.lit(3.0))).alias("n")).agg(F.max("n")).first()[0]
    assert cells.visits + left < len(cells.centres) / 2


def test_fewer_rows_than_neighbours_and_no_rows(spark):
    _, _, _, tdf, qdf = _data(spark, n_train=45, n_query=3)
    few = tdf.where("tid >= 't0042'")
    assert nearest_neighbours(few, qdf, 7).groupBy("qid").count().where("count = 3").count() == 3
    assert nearest_neighbours(tdf.limit(0), qdf, 7).count() == 0 == approximate_neighbours(tdf.limit(0), qdf, 7).count()


def test_index_finds_nine_of_ten_true_neighbours(spark):
    train, _, queries, tdf, qdf = _data(spark, n_train=6000, n_query=200, dims=8)
    want, got = _brute(train, queries, 7), {}
    for r in approximate_neighbours(tdf, qdf, 7, sample_rows=600).collect():
        got.setdefault(r.qid, set()).add(r.tid)
    assert all(len(found) == 7 for found in got.values())
    assert sum(len(want[q] & got[q]) for q in want) >= 0.9 * 7 * len(want)
