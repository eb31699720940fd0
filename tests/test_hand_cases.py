"""Hand-worked cases for edges the generated tables rarely hit."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartwise.operators import cadence as C
from cartwise.operators import evaluation as E
from cartwise.operators import features as FT
from cartwise.operators import forecast as M
from cartwise.operators import profiling as P
from cartwise.operators import seasons as S
from cartwise.operators import segments as G
from cartwise.operators.baskets import basket_sequence, dated_baskets
from cartwise.sources.tables import LINE_SCHEMA, parse_uploads

D = dt.date
TS = dt.datetime


def lines_df(spark, rows):
    """Rows of (customer, transaction, timestamp, billing[, chain]) as full lines."""
    full = []
    for r in rows:
        cust, txn, ts, billing = r[:4]
        chain = r[4] if len(r) > 4 else "ch01"
        full.append((txn, cust, chain, "sh01", "s1", ts, "0000001", 1.0, billing, ts))
    return spark.createDataFrame(full, LINE_SCHEMA)


def march(day, hour=10):
    return TS(2020, 3, day, hour)


def test_baseline_forecast_hand_cases(spark):
    rows = [
        ("a", 1, march(5), 10.0), ("a", 2, march(7), 20.0), ("a", 3, march(10), 30.0),
        ("b", 4, march(3), 6.0), ("b", 5, march(6), 6.0), ("b", 6, march(10), 12.0),
        ("c", 7, march(2), 3.0), ("c", 8, march(10), 6.0), ("c", 9, march(10, 12), 9.0),
        ("d", 10, march(1), 4.0), ("d", 10, march(1), 6.0), ("d", 11, march(2), 20.0),
        ("e", 12, march(9), 7.0),
        # made up for the test: an anonymous line and one without a checkout time
        (None, 13, march(9), 99.0), ("a", 14, None, 99.0),
    ]
    got = {r.customer: (r.date, r.billing) for r in M.baseline_forecast(lines_df(spark, rows), D(2020, 3, 10), D(2020, 3, 11)).collect()}
    assert got == {
        "a": (D(2020, 3, 12), 20.0),
        "b": (D(2020, 3, 14), 8.0),
        "c": (D(2020, 3, 14), 6.0),
        "d": (D(2020, 3, 11), 15.0),
        "e": (D(2020, 3, 11), 7.0),
    }


def test_basket_sequence_orders_within_day(spark):
    rows = [("x", 3, march(4, 9), 1.0), ("x", 1, march(4, 9), 1.0), ("x", 2, march(2), 1.0), ("x", 4, march(9), 1.0)]
    seq = basket_sequence(dated_baskets(lines_df(spark, rows))).orderBy("position").collect()
    assert [(r.transaction, r.position, r.date_int, r.date_diff) for r in seq] == [
        (2, 1, 0, None), (1, 2, 2, 2), (3, 3, 2, 0), (4, 4, 7, 5),
    ]


def _seasons(spark):
    return spark.createDataFrame(
        [(2020, D(2020, 5, 1), D(2020, 11, 1), D(2021, 2, 1))], "season int, lookback_start date, cutoff date, horizon_end date"
    )


def test_lookback_and_horizon_bounds(spark):
    days = [TS(2020, 4, 30), TS(2020, 5, 1), TS(2020, 10, 31), TS(2020, 11, 1), TS(2021, 1, 31), TS(2021, 2, 1)]
    lines = lines_df(spark, [("p", i, t, 1.0) for i, t in enumerate(days)])
    lb = {r.transaction for r in S.lookback_window(lines, _seasons(spark)).collect()}
    hz = {r.transaction for r in S.horizon_window(lines, _seasons(spark)).collect()}
    assert lb == {1, 2} and hz == {3, 4}


def test_cadence_spans_and_gap_stats(spark):
    days = [1, 2, 4, 7, 11, 16, 22, 22]
    lines = lines_df(spark, [("q", i, TS(2020, 6, d, 8 + i), 1.0) for i, d in enumerate(days)])
    r = C.cadence_features(lines, _seasons(spark)).collect()
    assert len(r) == 1
    r = r[0]
    assert [r.d1, r.d2, r.d3, r.d4, r.d5, r.d6] == [6, 11, 15, 18, 20, 21]
    assert r.gap_mean == pytest.approx(3.5) and r.gap_std == pytest.approx(1.870829, abs=1e-6)
    short = lines_df(spark, [("q", i, TS(2020, 6, d, 8 + i), 1.0) for i, d in enumerate(days) if d != 1])
    assert C.cadence_features(short, _seasons(spark)).count() == 0


def test_seasonal_recency_counts_to_latest_of_anyone(spark):
    lines = lines_df(spark, [("u", 1, TS(2020, 10, 20), 1.0), ("v", 2, TS(2020, 10, 28), 1.0)])
    got = {r.customer: r.recency for r in S.seasonal_rfm(lines, _seasons(spark)).collect()}
    assert got == {"u": 8, "v": 0}


def test_order_clusters_ranks_means(spark):
    df = spark.createDataFrame([(0, 50.0), (1, 5.0), (2, 20.0)], "c int, v double")
    up = {r.v: r.c for r in G.order_clusters(df, "c", "v", True).collect()}
    down = {r.v: r.c for r in G.order_clusters(df, "c", "v", False).collect()}
    assert [up[50.0], up[5.0], up[20.0]] == [2, 0, 1]
    assert [down[50.0], down[5.0], down[20.0]] == [0, 2, 1]


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    r = P.describe_metrics(df, ["x"]).collect()[0]
    assert (r.p25, r.p50, r.p75) == (1.75, 2.5, 4.75)


def test_histogram_closed_last_bin(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (10.0,), (20.0,), (21.0,)], "x double")
    got = [(r.bin_start, r.n) for r in P.histogram(df, "x", 0, 20, 10).orderBy("bin_start").collect()]
    assert got == [(0.0, 1), (10.0, 2)]


def test_standardize_uses_training_rows(spark):
    df = spark.createDataFrame([(1.0, False), (3.0, False), (5.0, True)], "x double, is_test boolean")
    got = sorted(r.x for r in FT.standardize(df, ["x"]).collect())
    assert got == [-1.0, 1.0, 3.0]


def _forecasts(spark, rows):
    return spark.createDataFrame(rows, "customer string, date date, billing double, line_no long")


def test_tolerance_and_positional_scores(spark):
    truth = _forecasts(spark, [(c, D(2020, 1, 12), 30.0, i) for i, c in enumerate("pqrs")])
    pred = _forecasts(
        spark,
        [("p", D(2020, 1, 12), 20.0, 0), ("q", D(2020, 1, 12), 19.5, 1), ("r", D(2020, 1, 12), 90.0, 2), ("s", D(2020, 1, 13), 30.0, 3)],
    )
    assert E.tolerance_score(truth, pred).first().score == 0.25
    assert E.positional_agreement(truth, pred, one_sided=True).first().accuracy == 0.5
    assert E.positional_agreement(truth, pred, one_sided=False).first().accuracy == 0.25
    two = _forecasts(spark, [("p", D(2020, 1, 12), 30.0, 0)] * 2)
    assert E.tolerance_score(two, two).first().score == 2.0


def test_null_spend_misses(spark):
    truth = _forecasts(spark, [("p", D(2020, 1, 12), None, 0)])
    assert E.tolerance_score(truth, truth).first().hits == 0


def test_submission_rules_fail_one_at_a_time(spark):
    good = [("a", D(2020, 1, 1), 1.0), ("b", D(2020, 1, 1), 2.0)]
    ok = spark.createDataFrame(good, "customer string, date date, billing double")
    E.raise_on_failure(E.check_submission(ok, 2))
    with pytest.raises(ValueError, match="min_rows"):
        E.raise_on_failure(E.check_submission(ok, 3))
    dup = spark.createDataFrame(good + [("a", D(2020, 1, 2), 3.0)], "customer string, date date, billing double")
    with pytest.raises(ValueError, match="unique_customers"):
        E.raise_on_failure(E.check_submission(dup, 1))
    with pytest.raises(ValueError, match="columns"):
        E.raise_on_failure(E.check_submission(ok.drop("billing"), 1))
    with pytest.raises(ValueError, match="three_columns"):
        E.raise_on_failure(E.check_submission(ok.withColumn("extra", F.lit(1)), 1))
    with pytest.raises(ValueError, match="not_empty"):
        E.raise_on_failure(E.check_submission(ok.where("false"), 0))


def test_upload_text_parsing(spark):
    raw = spark.createDataFrame(
        [
            (1, "m", TS(2020, 1, 1), 1, " a ", " 2018-11-02", " 1.5"),
            (1, "m", TS(2020, 1, 1), 2, "b", "2018-11-03T00:00:00.000", "NaN"),
            (1, "m", TS(2020, 1, 1), 3, "c", "", ""),
            (1, "m", TS(2020, 1, 1), 4, "#" + "x" * 50, "garbage", "1e2"),
        ],
        "upload_id long, model string, uploaded_at timestamp_ntz, line_no long, customer string, date string, billing string",
    )
    got = [(r.customer, r.date, r.billing) for r in parse_uploads(raw).orderBy("line_no").collect()]
    assert got == [("a", D(2018, 11, 2), 1.5), ("b", D(2018, 11, 3), None), ("c", None, None), ("#" + "x" * 50, None, 100.0)]


def test_split_is_stable_and_about_a_fifth(spark):
    ids = spark.range(5000).select(F.concat(F.lit("id"), F.col("id").cast("string")).alias("customer"))
    a = {r.customer: r.is_test for r in FT.train_test_split(ids).collect()}
    b = {r.customer: r.is_test for r in FT.train_test_split(ids.repartition(7).where(F.col("customer") < "id3")).collect()}
    assert all(a[k] == v for k, v in b.items())
    share = sum(a.values()) / len(a)
    assert 0.17 <= share <= 0.23
