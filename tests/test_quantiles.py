"""Exact quantiles from sketch brackets agree with a full sort."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartwise.operators.profiling import Bracket, _bracket_counts, exact_quantiles
from pyspark.sql import functions as F

PROBS = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]


def _want(values):
    return list(np.percentile(np.array(values, dtype=float), [p * 100 for p in PROBS], method="linear"))


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.lists(st.integers(-20, 20), min_size=1, max_size=60), min_size=1, max_size=3),
    st.sampled_from([10, 30, 10000]),
)
def test_matches_full_sort_with_ties(spark, groups, most):
    rows = [(f"g{i}" if i else None, float(v)) for i, vals in enumerate(groups) for v in vals]
    df = spark.createDataFrame(rows, "grp string, value double")
    got = {r.grp: r.quantiles for r in exact_quantiles(df, ["grp"], PROBS, most=most).collect()}
    for i, vals in enumerate(groups):
        assert got[f"g{i}" if i else None] == pytest.approx(_want(vals))


def test_large_group_takes_several_passes(spark):
    rng = np.random.default_rng(1)
    vals = np.round(rng.lognormal(5, 1.5, 20000), 2)
    vals[:5000] = 42.0  # a quarter of the rows share one value
    df = spark.createDataFrame([("a", float(v)) for v in vals], "grp string, value double")
    got = exact_quantiles(df, ["grp"], PROBS, most=20).collect()[0].quantiles
    assert got == pytest.approx(_want(vals))


def test_nulls_are_left_out(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("a", 3.0)], "grp string, value double")
    assert exact_quantiles(df, ["grp"], [0.5]).collect()[0].quantiles == [2.0]


def test_values_are_compared_with_brackets_where_they_lie(spark):
    data = spark.range(4000).select((F.col("id") % 2).cast("string").alias("grp"), F.col("id").cast("double").alias("value"))
    plan = _bracket_counts(data, ["grp"], {(("1",), 0): Bracket(0.0, 9.0, True)})._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
