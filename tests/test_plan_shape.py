"""Physical plans: no Python functions on the hot paths, pushed filters,
no whole-table windows, and results independent of partitioning."""

import os
import re

import pytest

from cartwise.operators import activity as A
from cartwise.operators import baskets as B
from cartwise.operators import challenge as C
from cartwise.operators import forecast as M
from cartwise.operators.seasons import season_rows
from cartwise.plans import sales, seasonal
from cartwise.plans.ingest import ingest_lines
from cartwise.sources.tables import read_lines, read_seasons
from compare import assert_same_rows
from pyspark.sql import functions as F


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_forecast_plan_is_jvm_only_with_pushed_filter(spark, sf001):
    plan = _plan(M.baseline_forecast(read_lines(spark, sf001)))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "Window" not in plan
    assert "PushedFilters: [IsNotNull(customer), IsNotNull(timestamp), LessThan(timestamp" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(M.baseline_forecast(read_lines(spark, sf001)))
    assert "ReadSchema: struct<customer:string,timestamp:timestamp_ntz,billing:double,transaction:bigint>" in plan or (
        "product" not in plan.split("ReadSchema")[1].split("\n")[0]
    )


def test_basket_windows_are_partitioned(spark, sf001):
    plan = _plan(B.basket_gaps(read_lines(spark, sf001)))
    assert "SinglePartition" not in plan


def test_lookback_tagging_needs_no_join(spark, sf001):
    plan = _plan(seasonal.lookback_window_lines(spark, sf001))
    assert "Join" not in plan


def test_results_do_not_depend_on_partitioning(spark, sf001):
    lines = read_lines(spark, sf001)
    a = B.basket_gaps(lines).collect()
    b = B.basket_gaps(lines.repartition(13, "product")).collect()
    assert_same_rows(a, b)


@pytest.mark.parametrize("job, spend_scans, most_scans", [
    (seasonal.rfm_histograms, 1, 2),
    (seasonal.metric_by_season, 1, 2),
    (seasonal.seasonal_rfm_metrics, 1, 2),
    (sales.basket_gaps, 1, 2),
])
def test_spend_is_read_in_one_scan(job, spend_scans, most_scans, spark, sf001):
    """At most one more scan, for days only, beside the one that reads spend."""
    logical = job(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    scans = [line for line in logical.splitlines() if "FileScan" in line and "basket_lines" in line]
    assert len(scans) <= most_scans
    assert sum("billing:double" in line.split("ReadSchema")[1] for line in scans) == spend_scans


def _sends_lines_by_transaction(df) -> bool:
    return re.search(r"hashpartitioning\(transaction#\d+L, \d+\)", _plan(df)) is not None


def test_subtotals_send_lines_by_transaction(spark, sf001):
    assert _sends_lines_by_transaction(A.spend_subtotals(read_lines(spark, sf001)))


@pytest.fixture()
def all_parts(spark):
    """Small shuffles keep all their parts, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def _most_files_of_a_transaction(lines) -> int:
    files = lines.select("transaction", F.input_file_name().alias("file")).groupBy("transaction").agg(F.count_distinct("file").alias("n"))
    return files.agg(F.max("n")).first()[0]


def test_loaded_lines_of_a_transaction_lie_together(spark, sf001, scratch, all_parts):
    assert _most_files_of_a_transaction(ingest_lines(read_lines(spark, sf001), scratch + "/out")) == 1


def test_challenge_lines_of_a_transaction_lie_together(spark, sf001, scratch, all_parts):
    C.challenge_rounds(read_lines(spark, sf001), season_rows(read_seasons(spark, sf001))[:-1], scratch + "/out")
    assert _most_files_of_a_transaction(spark.read.parquet(os.path.join(scratch, "out", "held_back", "lines"))) == 1


def test_trips_send_lines_by_transaction(spark, sf001):
    assert _sends_lines_by_transaction(A.shopping_trips(read_lines(spark, sf001)))
