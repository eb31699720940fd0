"""Baseline next-purchase forecast from per-customer averages.

Spend is the mean basket value. The day is the last basket day plus the mean
gap between baskets, rounded half to even, and never before a floor day. A
customer with a single basket gets the floor day.

The whole forecast is two partial aggregations (lines to baskets, baskets to
customers); no window and no per-customer loop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.columns import add_days, date_literal, days_between, not_before, round_half_even
from cartwise.operators.baskets import dated_baskets

DEFAULT_HISTORY_END = dt.date(2018, 11, 1)


def history_lines(lines: DataFrame, history_end=DEFAULT_HISTORY_END) -> DataFrame:
    """Lines of identified customers whose day is on or before ``history_end``."""
    end = date_literal(history_end)
    # The bound on the timestamp itself reaches the parquet scan as a pushed filter.
    next_day_start = F.to_timestamp_ntz(F.lit(str(day_after(history_end))))
    return lines.where(
        F.col("customer").isNotNull()
        & F.col("timestamp").isNotNull()
        & (F.col("timestamp") < next_day_start)
        & (F.to_date("timestamp") <= end)
    )


def day_after(day) -> dt.date:
    d = day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))
    return d + dt.timedelta(days=1)


def forecast_from_baskets(baskets: DataFrame, floor) -> DataFrame:
    """Forecast (customer, date, billing) from dated baskets."""
    histories = baskets.groupBy("customer").agg(
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
        F.count(F.lit(1)).alias("n_baskets"),
        F.sum("billing").alias("billing"),
    )
    return forecast_from_histories(histories, floor)


def forecast_from_histories(histories: DataFrame, floor) -> DataFrame:
    """Forecast from one row per customer: first and last basket day, number of baskets and total spend."""
    mean_gap = F.try_divide(days_between("last_day", "first_day").cast("double"), F.col("n_baskets") - 1)
    raw_day = add_days("last_day", round_half_even(mean_gap))
    return histories.select(
        "customer",
        not_before(raw_day, date_literal(floor)).alias("date"),
        (F.col("billing") / F.col("n_baskets")).alias("billing"),
    )


def baseline_forecast(lines: DataFrame, history_end=DEFAULT_HISTORY_END, floor=None) -> DataFrame:
    """Forecast each customer's next purchase from history up to ``history_end``.

    ``floor`` defaults to the day after ``history_end``.
    """
    floor = floor if floor is not None else day_after(history_end)
    return forecast_from_baskets(dated_baskets(history_lines(lines, history_end)), floor)


def roster_forecast(lines: DataFrame, roster: DataFrame, history_end=DEFAULT_HISTORY_END, floor=None) -> DataFrame:
    """Baseline forecast restricted to roster customers that have history.

    The roster is applied as a semi join after the roll-up, on one row per
    customer: joining the lines instead would send every line of a heavy
    customer to one join task.
    """
    forecast = baseline_forecast(lines, history_end, floor)
    return forecast.join(roster.select("customer"), "customer", "left_semi")
