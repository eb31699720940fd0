"""Models of the days until a customer's next purchase, as known on a cutoff day.

Features describe the purchases up to the cutoff. A model for cutoff c learns
from the same features on an earlier day and the purchases between the two, so
nothing after c influences it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.columns import date_literal, days_between, not_before, round_half_even
from cartwise.operators import models as M
from cartwise.operators.features import standardize
from cartwise.sources import sinks

#: Days before the cutoff on which the training rows stand; purchases since then are their labels.
LEARNING_DAYS = 90

FEATURES = ["since_last", "mean_gap", "overdue", "log_baskets", "last_30", "last_90", "spend"]


def purchase_state(baskets: DataFrame, days: list[dt.date]) -> DataFrame:
    """Per day of ``days`` and customer with a basket up to it: features, and the first day with a basket after it.

    All days are served by one aggregation over the baskets.
    """
    stood = baskets.select("*", F.explode(F.array(*[date_literal(d) for d in days])).alias("as_of"))
    known = F.col("date") <= F.col("as_of")

    def within(n: int):
        return F.count_if(known & (days_between("as_of", "date") < n)).cast("double")

    per = stood.groupBy("as_of", "customer").agg(
        F.min(F.when(known, F.col("date"))).alias("first"), F.max(F.when(known, F.col("date"))).alias("last"),
        F.count_if(known).alias("n"), F.avg(F.when(known, F.col("billing"))).alias("spend"),
        within(30).alias("last_30"), within(90).alias("last_90"), F.min(F.when(~known, F.col("date"))).alias("next"),
    ).where("n > 0")
    since = days_between("as_of", "last").cast("double")
    gap = F.coalesce(F.try_divide(days_between("last", "first").cast("double"), F.col("n") - 1), since)
    return per.select(
        "as_of", "customer", "first", "last", "n", "next", since.alias("since_last"), gap.alias("mean_gap"), (since - gap).alias("overdue"),
        F.log1p(F.col("n").cast("double")).alias("log_baskets"), "last_30", "last_90", "spend",
    )


def learning_day(cutoff: dt.date) -> dt.date:
    return cutoff - dt.timedelta(days=LEARNING_DAYS)


def training_rows(state: DataFrame, cutoff: dt.date) -> DataFrame:
    """Customers as they stood before the cutoff, with the days to the purchase they made by the cutoff."""
    learned = state.where((F.col("as_of") == date_literal(learning_day(cutoff))) & (F.col("next") <= date_literal(cutoff)))
    return learned.select("customer", *FEATURES, days_between("next", "as_of").alias("label"))


def days_by_model(train: DataFrame, wanted: DataFrame, models: list[str] | None = None) -> DataFrame:
    """Whole days to the next purchase of every ``wanted`` customer by each model: (model, customer, label, predicted_day).

    Both tables have ``customer``, the features and ``label``; that of
    ``wanted`` is only passed on. No day is before the first one after the
    cutoff. Nothing is returned if there are no training rows.
    """
    fits = {"linear": M.linear_forecast, "forest": M.forest_forecast, "knn": M.knn_forecast}
    if train.isEmpty():
        return wanted.where(F.lit(False)).select(F.lit("").alias("model"), "customer", "label", F.lit(1).alias("predicted_day"))
    rows = train.withColumn("is_test", F.lit(False)).unionByName(wanted.withColumn("is_test", F.lit(True)))
    scaled = sinks.write_table(standardize(rows, FEATURES), sinks.fresh_output_dir(rows.sparkSession, "scaled_purchase_state"))
    found = reduce(DataFrame.unionByName, [fits[name](scaled, FEATURES) for name in models or fits])
    return found.select("model", "customer", "label", F.greatest("predicted_day", F.lit(1)).alias("predicted_day"))


def baseline_days(state: DataFrame) -> DataFrame:
    """The same by the mean gap between baskets alone."""
    gap = round_half_even(F.try_divide(days_between("last", "first").cast("double"), F.col("n") - 1)).cast("int")
    day = not_before(F.when(F.col("n") > 1, F.date_add("last", gap)), F.date_add("as_of", 1))
    return state.select(
        F.lit("baseline").alias("model"), "customer", days_between("next", "as_of").alias("label"), days_between(day, "as_of").alias("predicted_day")
    )
