"""Forecast how often recent customers will shop in the next months and what they will spend."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.columns import date_literal, days_between, money_sum, purchase_date
from cartwise.sources import sinks

#: Days before a cutoff that are looked at apart, besides the whole lookback.
RECENT_DAYS = [14, 30, 60, 120]

FEATURES = [f"{name}_{n}" for n in [*RECENT_DAYS, "all"] for name in ("days", "billing")] + ["since_last"]


def daily_spend(lines: DataFrame) -> DataFrame:
    """What each known customer spent on each day: ``customer``, ``day``, ``billing``."""
    known = lines.where(F.col("customer").isNotNull() & F.col("timestamp").isNotNull())
    return known.groupBy("customer", purchase_date("timestamp").alias("day")).agg(money_sum("billing").alias("billing"))


def recent_activity(daily: DataFrame, start: dt.date, cutoff: dt.date, end: dt.date) -> DataFrame:
    """Customers with a purchase from ``start`` up to the cutoff: features, and days and spend from then to ``end`` (excluded)."""
    ago, past = days_between(date_literal(cutoff), "day"), F.col("day") < date_literal(cutoff)
    features = [
        column
        for n in [*RECENT_DAYS, "all"]
        for within in [past if n == "all" else past & (ago <= n)]
        for column in (F.count_if(within).cast("double").alias(f"days_{n}"), money_sum(F.when(within, F.col("billing"))).alias(f"billing_{n}"))
    ]
    spans = daily.where((F.col("day") >= date_literal(start)) & (F.col("day") < date_literal(end)))
    found = spans.groupBy("customer").agg(
        *features, F.min(F.when(past, ago)).cast("double").alias("since_last"), F.count_if(~past).alias("days"), money_sum(F.when(~past, F.col("billing"))).alias("billing")
    )
    return found.where("days_all > 0")


def customer_value_forecast(lines: DataFrame, seasons: list) -> DataFrame:
    """Expected shopping days and spend in the horizon of each season, for customers of its lookback.

    ``seasons`` are calendar rows in order; the first has no earlier data to
    learn from and is left out. A least-squares model for a cutoff stands one
    horizon earlier, and learns from the customers of that time and what they
    did up to the cutoff. Purchases from the cutoff on are only reported as the
    outcome, which is null for the latest season, as its horizon isn't over.
    """
    daily = sinks.write_table(daily_spend(lines), sinks.fresh_output_dir(lines.sparkSession, "daily_spend"))
    return reduce(DataFrame.unionByName, [_season_forecast(daily, row, row is seasons[-1]) for row in seasons[1:]])


def _season_forecast(daily: DataFrame, season, latest: bool) -> DataFrame:
    start, cutoff, end = season["lookback_start"], season["cutoff"], season["horizon_end"]
    horizon = end - cutoff
    learned = recent_activity(daily, start - horizon, cutoff - horizon, cutoff)
    now = recent_activity(daily, start, cutoff, end)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    learned = sinks.write_table(learned, sinks.fresh_output_dir(daily.sparkSession, "learned_activity"))
    if learned.isEmpty():  # nothing to learn from: go on as in the lookback
        share = horizon.days / (cutoff - start).days
        now = now.withColumns({f"expected_{name}": F.col(f"{name}_all") * share for name in ("days", "billing")})
    else:
        now = assembler.transform(now)
        for name in ("days", "billing"):
            model = LinearRegression(labelCol=name, predictionCol=f"expected_{name}", regParam=1e-3, solver="normal")
            now = model.fit(assembler.transform(learned)).transform(now)
    outcome = {name: F.lit(None).cast(kind) if latest else F.col(name).cast(kind) for name, kind in (("days", "bigint"), ("billing", "double"))}
    return now.select(
        F.lit(season["season"]).cast("int").alias("season"), "customer", outcome["days"].alias("days"), outcome["billing"].alias("billing"),
        F.least(F.greatest("expected_days", F.lit(0.0)), F.lit(float(horizon.days))).alias("expected_days"), F.greatest("expected_billing", F.lit(0.0)).alias("expected_billing"),
    )
