"""Readers of padded files, the training table, and statistics against numpy, on small made-up rows."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwise.operators import profiling
from cartwise.operators.features import training_table
from cartwise.operators.segments import describe_by_segment, fit_kmeans_1d
from cartwise.plans import models, seasonal
from cartwise.sources.tables import read_lines_csv, read_scoring_table, read_targets_csv


def test_padded_and_empty_fields(spark, tmp_path):
    (tmp_path / "table.csv").write_text("customer; date; billing\n ab1 ; 2018-11-05 ; 12.5 \n Ab1;;NaN\n;2018-11-06T10:00:00; \n")
    found = read_scoring_table(spark, str(tmp_path / "table.csv")).collect()
    assert [tuple(row) for row in found] == [("ab1", dt.date(2018, 11, 5), 12.5), ("Ab1", None, None), (None, dt.date(2018, 11, 6), None)]
    (tmp_path / "truth.csv").write_text("customer,date,billing\nab1,2018-11-05 09:30:00,3\nab2, 2018-11-06,\nab3,,x\n")
    found = read_targets_csv(spark, str(tmp_path / "truth.csv")).collect()
    assert [tuple(row) for row in found] == [("ab1", dt.date(2018, 11, 5), 3.0), ("ab2", dt.date(2018, 11, 6), None), ("ab3", None, None)]


def test_files_without_line_breaks_in_fields_are_split(spark, tmp_path):
    rows = "".join(f"{i},c{i % 7},2018-01-02 10:00:00,{i}.5\n" for i in range(5000))
    (tmp_path / "lines.csv").write_text("transaction,customer,timestamp,billing\n" + rows)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        whole, split = (read_lines_csv(spark, str(tmp_path / "lines.csv"), multi_line=flag) for flag in (True, False))
        parts = [df.select(F.spark_partition_id()).distinct().count() for df in (whole, split)]
        assert parts[0] == 1 < parts[1]
        assert whole.exceptAll(split).isEmpty() and split.count() == 5000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_training_table_joins_and_drops_rows_with_gaps(spark):
    names = [f"{m}{kind}_{s}" for kind in ("_label", "") for s in (2016, 2017, 2018) for m in ("recency", "frequency", "billing")]
    panel = spark.createDataFrame([(c, *range(18), 5, 6) for c in ("full", "no truth", "no cadence", "no return")], ["customer", *names, "overall_2018", "overall_2017"])
    spans = "d1 int, d2 int, d3 int, d4 int, d5 int, d6 int, gap_mean double, gap_std double"
    cadence = [(s, c, 1, 2, 3, 4, 5, s - 2000, 1.5, 0.5) for s in (2017, 2018) for c in ("full", "no truth", "no return")]
    gaps = spark.createDataFrame([(2017, "full", 9), (2018, "full", 1), (2017, "no truth", 8), (2017, "no cadence", 7), (2017, "no return", None)], "season int, customer string, next_day int")
    days = [("full", 12), ("full", 10), ("no cadence", 9), ("no return", 4), ("stranger", 2)]
    truth = spark.createDataFrame([(c, dt.date(2018, 11, d), 1.0) for c, d in days], "customer string, date date, billing double")
    found = training_table(panel, spark.createDataFrame(cadence, f"season int, customer string, {spans}"), gaps, truth, [2016, 2017, 2018]).collect()
    assert len(found) == 1
    # The second-latest season gives cadence and return; the label counts from the earliest day of anyone to the first of two.
    row = found[0].asDict()
    assert (row["customer"], row["overall"], row["d6"], row["gap_mean"], row["next_day"], row["label"]) == ("full", 5, 17, 1.5, 9, 8)
    assert [row[name] for name in names] == list(range(18))


def test_statistics_by_segment_equal_numpy(spark):
    rng = np.random.default_rng(3)
    rows = [(2016 + int(rng.integers(2)), int(rng.integers(3)), float(rng.normal())) for _ in range(500)]
    df = spark.createDataFrame(rows, "season int, recency_label int, recency double")
    found = describe_by_segment(df, ["recency"], groups=["season"]).collect()
    assert len(found) == 6
    for row in (r.asDict() for r in found):
        label = next(row[name] for name in row if name in ("label", "cluster", "segment"))
        own = np.array([v for s, c, v in rows if (s, c) == (row["season"], label)])
        assert row["count"] == len(own) and row["mean"] == pytest.approx(own.mean()) and row["std"] == pytest.approx(own.std(ddof=1))
        assert [row["min"], row["p25"], row["p50"], row["p75"], row["max"]] == pytest.approx(np.quantile(own, [0, 0.25, 0.5, 0.75, 1]).tolist())


def test_correlations_equal_numpy(spark, monkeypatch):
    values = np.random.default_rng(4).normal(size=(200, 3)) @ np.array([[1, 0.5, 0], [0, 1, 0], [0, 0.2, 1]])
    table = spark.createDataFrame([(f"c{i}", *row, 7.0) for i, row in enumerate(values.tolist())], "customer string, a double, b double, label double, constant double")
    monkeypatch.setattr(models, "seasonal_training_table", lambda *_: table)
    found = {(row.col_a, row.col_b): row.r for row in models.training_correlation_matrix(spark, "").collect()}
    want = np.corrcoef(values.T)
    for i, a in enumerate(["a", "b", "label"]):
        assert found[a, "constant"] is None
        assert [found[a, b] for b in ["a", "b", "label"]] == pytest.approx(want[i].tolist())


def test_infinite_values_take_no_part_in_the_fit(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 1, 2, 50, 51, "inf", "-inf", "nan"]], "v double")
    assert fit_kmeans_1d(df, "v", 2)[()] == pytest.approx([4 / 3, 50.5])


@pytest.mark.parametrize("side", [0, 1])
def test_a_missed_bracket_is_searched_again(spark, monkeypatch, side):
    values = np.random.default_rng(6).permutation(3000).astype(float)
    right, missed = profiling._narrower, []

    def wrong_at_first(places, n, cuts, lo, hi, most):
        if n == 3000 and not missed:
            missed.append(True)
            return profiling.Bracket(*((2500.0, hi) if side == 0 else (lo, 100.0)), False)
        return right(places, n, cuts, lo, hi, most)

    monkeypatch.setattr(profiling, "_narrower", wrong_at_first)
    df = spark.createDataFrame([(v,) for v in values.tolist()], "value double")
    found = profiling.exact_quantiles(df, [], [0.5], most=50).first()["quantiles"]
    assert missed and found == [float(np.quantile(values, 0.5))]


def test_panel_tags_lines_once(spark, sf001, monkeypatch):
    tagged, tag = [], seasonal.S.season_lines
    monkeypatch.setattr(seasonal.S, "season_lines", lambda *args: tagged.append(True) or tag(*args))
    panel = seasonal.seasonal_rfm_panel(spark, sf001)
    assert len(tagged) == 1
    cohort = seasonal.returning_cohort(spark, sf001)
    assert panel.count() > 0 and panel.join(cohort, "customer", "left_anti").isEmpty()
