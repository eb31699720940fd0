"""Who comes back: monthly cohorts, and the risk that a customer does not return."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.columns import days_between, month_start, purchase_date
from cartwise.operators.seasons import past_seasons, season_lines, season_rows

# Checkout clocks that were reset report days long before the first real purchase.
FIRST_DAY = dt.date(2016, 1, 1)

RETURN_FEATURES = ["log_recency", "log_days", "log_gap"]


def monthly_cohort_retention(lines: DataFrame, first_day: dt.date = FIRST_DAY) -> DataFrame:
    """Share of each month's new customers that buys in every month since.

    Lines shrink to one row per customer and month before anything else, so
    what follows grows with customers and the calendar. Months in which nobody
    of a cohort bought have a row with 0.
    """
    start = F.lit(dt.datetime.combine(first_day, dt.time())).cast("timestamp_ntz")
    rows = lines.where(F.col("customer").isNotNull() & (F.col("timestamp") >= start))
    months = rows.select("customer", month_start(purchase_date("timestamp")).alias("month"))
    latest = months.select(F.max("month")).scalar()
    bought = months.groupBy("customer").agg(F.collect_set("month").alias("months"))
    active = bought.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    since = F.months_between("month", "cohort").cast("int")
    counts = active.groupBy("cohort", since.alias("months_since")).agg(F.count(F.lit(1)).alias("n"))
    cohorts = counts.groupBy("cohort").agg(
        F.map_from_entries(F.collect_list(F.struct("months_since", "n"))).alias("active"),
        F.max(F.when(F.col("months_since") == 0, F.col("n"))).alias("n_customers"),
    )
    every = F.sequence(F.lit(0), F.months_between(latest, "cohort").cast("int"))
    filled = cohorts.select("cohort", "n_customers", "active", F.explode(every).alias("months_since"))
    n_active = F.coalesce(F.try_element_at("active", F.col("months_since")), F.lit(0)).cast("bigint")
    return filled.select("cohort", "months_since", "n_customers", n_active.alias("n_active")).withColumn(
        "retention", F.col("n_active") / F.col("n_customers")
    )


def return_history(lines: DataFrame, seasons: DataFrame) -> DataFrame:
    """Per season and lookback customer: purchase rhythm before the cutoff, and whether they bought after it."""
    days = season_lines(lines, seasons).groupBy("season", "cutoff", "customer", "day").agg(F.first("in_lookback").alias("before"))
    day = F.when(F.col("before"), F.col("day"))
    per = days.groupBy("season", "cutoff", "customer").agg(
        F.min(day).alias("first"), F.max(day).alias("last"), F.count(day).alias("n_days"), F.bool_or(~F.col("before")).alias("returned")
    )
    gap = F.try_divide(days_between("last", "first").cast("double"), F.col("n_days") - 1)
    # A customer with one purchase day has no gap yet; it is at least as long as the time since.
    return per.where("n_days > 0").select(
        "season", "customer", "returned",
        F.log1p(days_between("cutoff", "last").cast("double")).alias("log_recency"),
        F.log1p(F.col("n_days").cast("double")).alias("log_days"),
        F.log1p(F.coalesce(gap, days_between("cutoff", "last").cast("double"))).alias("log_gap"),
    )


def churn_risk(history: DataFrame, seasons: DataFrame) -> DataFrame:
    """Probability of not returning in the horizon, for every season after the first.

    ``history`` is the result of ``return_history``. A season's model is a
    logistic regression on the seasons whose horizon ended by its cutoff, so
    it knows nothing of what came later. Without such customers the
    probability is 0.5. ``returned`` is null for the latest season, whose
    horizon has not passed.
    """
    calendar, known = season_rows(seasons), past_seasons(seasons)
    data = VectorAssembler(inputCols=RETURN_FEATURES, outputCol="features").transform(history)
    data = data.withColumn("label", (~F.col("returned")).cast("double"))
    scored = []
    for row in calendar[1:]:
        earlier = [r["season"] for r in calendar if r["horizon_end"] <= row["cutoff"]]
        train, now = data.where(F.col("season").isin(earlier)), data.where(F.col("season") == row["season"])
        if train.isEmpty():
            risk = now.withColumn("churn_probability", F.lit(0.5))
        else:
            model = LogisticRegression(regParam=0.001).fit(train)
            risk = model.transform(now).withColumn("churn_probability", vector_to_array("probability")[1])
        returned = F.when(F.col("season").isin(known), F.col("returned"))
        scored.append(risk.select("season", "customer", returned.alias("returned"), "churn_probability"))
    nobody = history.where(F.lit(False)).select("season", "customer", "returned", F.lit(0.5).alias("churn_probability"))
    return reduce(DataFrame.union, scored, nobody)
