"""Purchase rhythm: spans back to earlier purchase days and gap statistics.

Windows here run over a customer's distinct purchase days within one
season's lookback, so a window partition holds at most the number of days
in a lookback, however many lines a customer has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.columns import days_between
from cartwise.operators.profiling import exact_quantiles
from cartwise.operators.seasons import season_lines


def lookback_days(lines: DataFrame, seasons: DataFrame) -> DataFrame:
    """Distinct (season, customer, date) purchase days in each lookback."""
    tagged = season_lines(lines, seasons).where(F.col("in_lookback"))
    return tagged.select(F.col("season").cast("int"), "customer", F.col("day").alias("date")).distinct()


def lagged_day_spans(days: DataFrame, n: int = 6, by=("season", "customer")) -> DataFrame:
    """Add ``d1..dn``: days from each purchase day back to the k-th previous one.

    ``dk`` is a cumulative span, not the k-th gap; all lags share one window.
    """
    w = Window.partitionBy(*by).orderBy("date")
    return days.select(
        *days.columns, *[days_between("date", F.lag("date", k).over(w)).alias(f"d{k}") for k in range(1, n + 1)]
    )


def cadence_features(lines: DataFrame, seasons: DataFrame, n: int = 6) -> DataFrame:
    """Per season and customer with at least ``n + 1`` purchase days in the lookback:
    the latest day, spans ``d1..dn`` back from it, and the mean and sample
    standard deviation of the gaps between consecutive purchase days."""
    spans = lagged_day_spans(lookback_days(lines, seasons), n)
    ds = [f"d{k}" for k in range(1, n + 1)]
    per = spans.groupBy("season", "customer").agg(
        F.count(F.lit(1)).alias("_days"),
        F.max_by(F.struct(F.col("date"), *[F.col(d) for d in ds]), F.col("date")).alias("_latest"),
        F.avg("d1").alias("gap_mean"),
        F.stddev_samp("d1").alias("gap_std"),
    )
    return per.where(F.col("_days") >= n + 1).select(
        "season",
        "customer",
        F.col("_latest.date").alias("date"),
        *[F.col(f"_latest.{d}").cast("int").alias(d) for d in ds],
        F.col("gap_mean").cast("double"),
        F.col("gap_std").cast("double"),
    )


GAP_PROBS = [0.25, 0.5, 0.75, 0.9]


def gap_quantiles(days: DataFrame, probs: list[float] = GAP_PROBS) -> DataFrame:
    """Count, mean and exact interpolated quantiles of the days between each
    customer's consecutive purchase days, over all customers.

    ``days`` has one row per customer and purchase day. The window runs over
    one customer's days, at most the number of days in the calendar.
    """
    gaps = lagged_day_spans(days.select("customer", "date"), 1, ("customer",)).where(F.col("d1").isNotNull())
    long = gaps.select(F.lit("gap_days").alias("metric"), F.col("d1").cast("double").alias("value"))
    qs = exact_quantiles(long, ["metric"], probs, extra={"n_gaps": F.count(F.lit(1)), "mean_gap": F.avg("value")})
    names = [f"p{round(q * 100)}" for q in probs]
    return qs.select(
        F.col("n_gaps").cast("bigint"),
        F.col("mean_gap").cast("double"),
        *[F.col("quantiles")[i].alias(n) for i, n in enumerate(names)],
    )
