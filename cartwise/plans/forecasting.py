"""Jobs that forecast, score and submit next purchases, and read the truth
and roster tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.functions.columns import add_days, days_between, not_before, round_half_even
from cartwise.operators import evaluation as E
from cartwise.operators import features as FT
from cartwise.operators import forecast as M
from cartwise.operators import profiling as P
from cartwise.operators.baskets import dated_baskets
from cartwise.operators.seasons import past_seasons, season_rows
from cartwise.sources import sinks
from cartwise.sources.tables import (
    distinct_roster,
    read_lines,
    read_next_purchases as _read_truth,
    read_roster as _read_roster,
    read_seasons,
    read_table,
)

HISTORY_END = dt.date(2018, 11, 1)
FORECAST_FLOOR = dt.date(2018, 11, 2)
TARGET_CUTOFF = dt.date(2017, 11, 1)


def baseline_forecast(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Forecast every customer's next purchase day and spend, write the
    forecast table and return it as written."""
    forecast = M.baseline_forecast(read_lines(spark, tables_dir), HISTORY_END, FORECAST_FLOOR)
    out = output_dir or sinks.fresh_output_dir(spark, "baseline_forecast")
    return sinks.write_table(forecast, out)


def baseline_forecast_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tolerance score of the baseline forecast against the truth table."""
    forecast = M.baseline_forecast(read_lines(spark, tables_dir), HISTORY_END, FORECAST_FLOOR)
    return E.tolerance_score(_read_truth(spark, tables_dir), forecast)


def roster_submission(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Forecast roster customers with history and check the table as a submission.

    The table and the check report are always written. The JSON records are
    only exported if every check passes; a roster customer without history,
    for one, leaves too few rows.
    """
    roster = distinct_roster(read_table(spark, tables_dir, "roster"))
    forecast = M.roster_forecast(read_lines(spark, tables_dir), roster, HISTORY_END, FORECAST_FLOOR)
    out = output_dir or sinks.fresh_output_dir(spark, "roster_submission")
    table = sinks.write_table(forecast, os.path.join(out, "table"))
    report = sinks.write_table(E.check_submission(table, roster.count()), os.path.join(out, "checks"))
    if report.where(~F.col("passed")).isEmpty():
        sinks.export_forecasts_json(table, os.path.join(out, "json"))
    return table


def baseline_backtest_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Back-test the baseline forecast at each past season's cutoff.

    Baskets are built once; each basket is paired with every past cutoff by
    exploding literal cutoffs, and one aggregation per season and customer
    yields both the forecast (baskets on or before the cutoff) and the truth
    (the earliest basket after it).
    """
    seasons = read_seasons(spark, tables_dir)
    past = set(past_seasons(seasons))
    cutoffs = [(r["season"], r["cutoff"]) for r in season_rows(seasons) if r["season"] in past]
    baskets = dated_baskets(read_lines(spark, tables_dir))
    cal = F.array(*[F.struct(F.lit(s).cast("int").alias("season"), F.lit(c).alias("cutoff")) for s, c in cutoffs])
    tagged = baskets.select("*", F.explode(cal).alias("_s")).select("*", "_s.season", "_s.cutoff")
    before = F.col("date") <= F.col("cutoff")
    per = tagged.groupBy("season", "cutoff", "customer").agg(
        F.min(F.when(before, F.col("date"))).alias("_first"),
        F.max(F.when(before, F.col("date"))).alias("_last"),
        F.count_if(before).alias("_n"),
        F.avg(F.when(before, F.col("billing"))).alias("_spend"),
        F.min(F.when(~before, F.struct("timestamp", "transaction", "date", "billing"))).alias("_truth"),
    )
    floor = F.date_add("cutoff", 1)
    mean_gap = F.try_divide(days_between("_last", "_first").cast("double"), F.col("_n") - 1)
    day = not_before(add_days("_last", round_half_even(mean_gap)), floor)
    has_forecast = F.col("_n") > 0
    same_day = F.coalesce((F.col("_truth.date") == day) & has_forecast, F.lit(False))
    close = F.coalesce(F.abs(F.col("_truth.billing") - F.col("_spend")) <= F.lit(10.0), F.lit(False))
    scored = per.where(F.col("_truth").isNotNull()).select("season", (same_day & close).alias("_hit"))
    agg = scored.groupBy("season").agg(F.count_if("_hit").alias("hits"), F.count(F.lit(1)).alias("n"))
    return agg.select(
        F.col("season").cast("int"),
        F.col("hits").cast("bigint"),
        F.col("n").cast("bigint"),
        F.try_divide(F.col("hits").cast("double"), F.col("n")).alias("score"),
    )


def next_purchase_target(spark: SparkSession, tables_dir: str, cutoff=TARGET_CUTOFF) -> DataFrame:
    """Day and spend of each customer's first basket after the cutoff day."""
    return FT.next_purchase_target(read_lines(spark, tables_dir), cutoff)


def target_day_offset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-purchase days as whole days since the earliest one."""
    return FT.target_day_offset(_read_truth(spark, tables_dir))


def read_next_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The truth table typed, purchase times reduced to days."""
    return _read_truth(spark, tables_dir)


def read_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customers to forecast, trimmed, blank entries dropped."""
    return _read_roster(spark, tables_dir)


def target_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest next-purchase day and largest next-purchase spend."""
    return P.target_extremes(_read_truth(spark, tables_dir))


__all__ = [
    "baseline_forecast",
    "baseline_forecast_score",
    "roster_submission",
    "baseline_backtest_by_season",
    "next_purchase_target",
    "target_day_offset",
    "read_next_purchases",
    "read_roster",
    "target_extremes",
]
