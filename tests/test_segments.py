"""One-dimensional k-means: optimality against brute force and the label laws."""

import itertools
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartwise.operators import segments as G
from cartwise.plans import seasonal


def brute_force_sse(x, w, k):
    best = np.inf
    m = len(x)
    for cuts in itertools.combinations(range(1, m), min(k, m) - 1):
        bounds = [0, *cuts, m]
        sse = 0.0
        for a, b in zip(bounds[:-1], bounds[1:]):
            mu = np.average(x[a:b], weights=w[a:b])
            sse += float(np.sum(w[a:b] * (x[a:b] - mu) ** 2))
        best = min(best, sse)
    return best


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(-50, 50), min_size=1, max_size=9, unique=True), st.integers(1, 4), st.data())
def test_partition_is_optimal(values, k, data):
    x = np.array(sorted(values), dtype=float)
    w = np.array(data.draw(st.lists(st.integers(1, 5), min_size=len(x), max_size=len(x))), dtype=float)
    _, sse = G.optimal_partition(x, w, k)
    assert sse == pytest.approx(brute_force_sse(x, w, k), abs=1e-6)


def _sse(values, centres):
    middles = (centres[1:] + centres[:-1]) / 2
    return float(np.sum((values - centres[np.searchsorted(middles, values)]) ** 2))


def _near_optimum(values, k):
    """Sum of squares of the best fit to the means of 4000 equally filled bins, improved on all values."""
    parts = np.array_split(np.sort(values), min(len(values), 4000))
    centres, _ = G.optimal_partition(*map(np.array, zip(*((p.mean(), float(len(p))) for p in parts))), k)
    for _ in range(200):
        label = np.searchsorted((centres[1:] + centres[:-1]) / 2, values)
        centres = np.array([values[label == i].mean() for i in np.unique(label)])
    return _sse(values, centres)


@pytest.mark.parametrize("k", [4, 10])
@pytest.mark.parametrize("outliers", [0, 1, 6, "pareto"])
def test_fit_stays_within_five_percent(spark, k, outliers):
    rng = np.random.default_rng(0)
    if outliers == "pareto":
        values = rng.pareto(1.2, 12000)
    else:
        values = np.concatenate([rng.lognormal(3, 1, 12000), 1e5 * (1 + np.arange(outliers))])
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    assert _sse(values, G.fit_kmeans_1d(df, "v", k)[()]) <= 1.05 * _near_optimum(values, k)


def test_elbow_k1_and_monotone(spark):
    vals = [1.0, 2.0, 2.0, 7.0, 9.0, 30.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    sse = {r.k: r.sse for r in G.kmeans_elbow(df, "v", range(1, 8)).collect()}
    assert sse[1] == pytest.approx(float(np.sum((np.array(vals) - np.mean(vals)) ** 2)))
    assert all(sse[k] <= sse[1] + 1e-9 for k in sse)
    assert sse[5] == 0.0 and sse[7] == 0.0


def _check_laws(rows, value, label, ascending=True):
    pairs = sorted((r[value], r[label]) for r in rows)
    labels = sorted({p[1] for p in pairs})
    assert labels == list(range(len(labels)))
    seq = [p[1] for p in pairs] if ascending else [-p[1] for p in pairs]
    assert all(a <= b for a, b in zip(seq, seq[1:]))


def test_seasonal_segment_laws(spark, sf001):
    rows = seasonal.seasonal_rfm_segments(spark, sf001).collect()
    for s in {r.season for r in rows}:
        part = [r for r in rows if r.season == s]
        for m in ("recency", "frequency", "billing"):
            _check_laws(part, m, f"{m}_label")


def test_all_time_segment_laws(spark, sf001):
    rows = seasonal.all_time_rfm_segments(spark, sf001).collect()
    _check_laws(rows, "recency", "recency_label", ascending=False)
    _check_laws(rows, "frequency", "frequency_label")
    _check_laws(rows, "billing", "billing_label")
    assert all(r.overall == r.recency_label + r.frequency_label + r.billing_label for r in rows)


def test_panel_rows_are_cohort(spark, sf001):
    panel = seasonal.seasonal_rfm_panel(spark, sf001)
    cohort = seasonal.returning_cohort(spark, sf001)
    assert panel.join(cohort, "customer", "left_anti").count() == 0
    assert panel.where(F.col("overall_2018").isNull()).count() == 0


def test_roster_scores_are_segments_of_roster_customers(spark, sf001):
    scores = seasonal.roster_rfm_scores(spark, sf001)
    segs = seasonal.all_time_rfm_segments(spark, sf001)
    roster = seasonal._roster(spark, sf001)
    want = segs.join(roster, "customer", "left_semi")
    assert scores.columns[:5] == ["customer", "recency_label", "frequency_label", "billing_label", "overall"]
    assert sorted(scores.collect()) == sorted(want.select(*scores.columns).collect())
    assert scores.count() == scores.select("customer").distinct().count()
