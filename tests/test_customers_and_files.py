"""Retention, product pairs, next-day models and published files on small made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartwise.operators.affinity import basket_products, products_bought_together
from cartwise.operators.evaluation import strict_upload_scores
from cartwise.operators.next_day import FEATURES, baseline_days, days_by_model, purchase_state, training_rows
from cartwise.operators.retention import churn_risk, monthly_cohort_retention, return_history
from cartwise.plans.ingest import import_purchase_csv
from cartwise.sources.tables import LINE_SCHEMA, SEASON_SCHEMA

SEASONS = [
    (2016, dt.date(2016, 5, 1), dt.date(2016, 11, 1), dt.date(2017, 2, 1)),
    (2017, dt.date(2017, 5, 1), dt.date(2017, 11, 1), dt.date(2018, 2, 1)),
]


def _lines(spark, rows):
    """Lines from (transaction, customer, day, product, quantity)."""
    full = [
        (t, c, "ch01", "sh01", "v1", day and dt.datetime.combine(day, dt.time(12)), product, float(n), 5.0, dt.datetime(2018, 1, 1))
        for t, c, day, product, n in rows
    ]
    return spark.createDataFrame(full, LINE_SCHEMA)


def test_cohorts_fill_months_without_purchases(spark):
    day = dt.date
    rows = [
        (1, "a", day(2016, 1, 5), "p", 1), (2, "a", day(2016, 3, 5), "p", 1), (2, "a", day(2016, 3, 5), "p", 1),
        (3, "b", day(2016, 1, 31), "p", 1), (4, "c", day(2016, 4, 1), "p", 1), (5, "c", day(2000, 1, 1), "p", 1), (6, None, day(2016, 9, 1), "p", 1),
        (7, "b", None, "p", 1),
    ]
    found = {(str(r.cohort), r.months_since): (r.n_customers, r.n_active) for r in monthly_cohort_retention(_lines(spark, rows)).collect()}
    first = {("2016-01-01", n): (2, active) for n, active in enumerate([2, 0, 1, 0])}
    assert found == first | {("2016-04-01", 0): (1, 1)}
    assert monthly_cohort_retention(_lines(spark, [])).count() == 0


def test_product_pairs_count_baskets_once(spark):
    day = dt.date(2016, 1, 1)
    rows = [(1, "a", day, p, n) for p, n in [("x", 1), ("x", 2), ("y", 1), ("z", -1)]] + [(2, None, day, "x", 1), (2, None, day, "y", 1), (3, "a", day, "y", 1)]
    rows += [(t, "a", day, "w", 1) for t in (4, 5)]
    found = products_bought_together(basket_products(_lines(spark, rows)), baskets_per_pair=3).collect()
    assert [tuple(r) for r in found] == [("x", "y", 2, 2, 3, 0.4, pytest.approx(5 / 3))]


def _risk(spark, later):
    rows = []
    for i in range(40):
        for year in (2016, 2017):
            often = i % 2
            days = range(0, 180, 10) if often else [i]
            rows += [(len(rows), f"c{i}", dt.date(year, 5, 2) + dt.timedelta(d), "p", 1) for d in days]
            if (often or i % 8 == 0) and (year == 2016 or later):
                rows.append((len(rows), f"c{i}", dt.date(year, 12, 1), "p", 1))
    seasons = spark.createDataFrame(SEASONS, SEASON_SCHEMA)
    return {(r.season, r.customer): r for r in churn_risk(return_history(_lines(spark, rows), seasons), seasons).collect()}


def test_churn_risk_learns_from_earlier_seasons_only(spark):
    with_future, without = _risk(spark, True), _risk(spark, False)
    assert set(with_future) == {(2017, f"c{i}") for i in range(40)} == set(without)
    for key, row in with_future.items():
        assert row.churn_probability == pytest.approx(without[key].churn_probability) and row.returned is None
    assert with_future[2017, "c1"].churn_probability < 0.2 < 0.5 < with_future[2017, "c2"].churn_probability


def test_next_day_models_learn_a_steady_rhythm(spark):
    cutoff, rows = dt.date(2017, 11, 1), []
    for i in range(60):
        gap = 5 + i % 20
        rows += [(f"c{i}", dt.date(2017, 1, 1) + dt.timedelta(i % 7 + gap * n), 10.0) for n in range(400 // gap)]
    baskets = spark.createDataFrame(rows, "customer string, date date, billing double")
    state = purchase_state(baskets, [dt.date(2017, 8, 3), cutoff])
    now = state.where((F.col("as_of") == F.lit(cutoff)) & F.col("next").isNotNull())
    wanted = now.select("customer", *FEATURES, F.datediff("next", "as_of").alias("label"))
    errors = days_by_model(training_rows(state, cutoff), wanted).union(baseline_days(now)).groupBy("model").agg(
        F.count("*").alias("n"), F.avg(F.abs(F.col("label") - F.col("predicted_day"))).alias("error"), F.min("predicted_day").alias("least")
    )
    found = {r.model: r for r in errors.collect()}
    assert {m: r.n for m, r in found.items()} == dict.fromkeys(["baseline", "linear", "forest", "knn"], 60)
    assert all(r.least >= 1 for r in found.values()) and found["baseline"].error == 0 and found["linear"].error < 2
    assert days_by_model(training_rows(state, cutoff).limit(0), wanted).count() == 0


def test_strict_scores_refuse_files_of_another_length(spark):
    day = dt.date(2018, 11, 5)
    truth = spark.createDataFrame([("a", day, 10.0), ("b", day, None)], "customer string, date date, billing double")
    rows = [(1, "m", "a", day, 20.0), (1, "m", "b", day, 1.0), (1, "m", "other", day, 1.0), (2, "m", "a", day, 10.0), (3, "m", "other", None, None)]
    uploads = spark.createDataFrame(rows, "upload_id bigint, model string, customer string, date date, billing double")
    found = {r.upload_id: (r.n_truth, r.n_forecast, r.accepted, r.hits, r.score) for r in strict_upload_scores(truth, uploads).collect()}
    assert found == {1: (2, 2, True, 1, 0.5), 2: (2, 1, False, None, None), 3: (2, 0, False, None, None)}


def test_published_lines_keep_their_text(spark, tmp_path):
    # Made up: nine columns in another order, with commas, quotes, spaces, line breaks and empty fields.
    (tmp_path / "lines.csv").write_text(
        'customer,transaction,chain,shop,seller,timestamp,billing,quantity,product\n'
        '" a,""b""\n c ",7,ch01,,"",2016-01-04 12:07:10,NaN,0.5,0012345\n'
        'x\\y,8,ch01,sh01,v1,,1.25,,Äpfel\n',
        encoding="utf-8",
    )
    found = [tuple(r) for r in import_purchase_csv(spark, str(tmp_path / "lines.csv")).collect()]
    assert found == [
        (7, ' a,"b"\n c ', "ch01", None, None, dt.datetime(2016, 1, 4, 12, 7, 10), "0012345", 0.5, None),
        (8, "x\\y", "ch01", "sh01", "v1", None, "Äpfel", None, 1.25),
    ]
