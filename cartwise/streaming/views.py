"""Views kept current from the line stream.

Each batch adds a summary of its new lines: sums, counts and latest days at the
grain where they can be added up. Late lines add to the month, day or basket
they belong to. No batch reads a view's older lines, apart from the forecast,
which looks up whether a basket was begun by an earlier line of its checkout.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.functions.columns import add_days, date_literal, days_between, money_sum, month_start, purchase_date
from cartwise.operators.baskets import basket_totals
from cartwise.operators.forecast import DEFAULT_HISTORY_END, day_after, forecast_from_histories, history_lines
from cartwise.streaming.linestore import LineStore, View

BASKET = ["customer", "transaction", "timestamp"]


def _basket_totals(new: DataFrame, earlier: DataFrame) -> DataFrame:
    return basket_totals(new).drop("date")


def _customer_transactions(new: DataFrame, earlier: DataFrame) -> DataFrame:
    rows = new.where(F.col("customer").isNotNull() & F.col("timestamp").isNotNull())
    return rows.groupBy("customer", "transaction").agg(
        F.max(purchase_date("timestamp")).alias("last_day"), money_sum("billing").alias("billing")
    )


def _customer_state(transactions: DataFrame) -> DataFrame:
    return transactions.groupBy("customer").agg(
        F.max("last_day").alias("last_day"), F.count(F.lit(1)).alias("frequency"), F.sum("billing").alias("billing")
    )


def _monthly_revenue(new: DataFrame, earlier: DataFrame) -> DataFrame:
    return (
        new.where(F.col("timestamp").isNotNull())
        .groupBy(month_start(purchase_date("timestamp")).alias("month"))
        .agg(money_sum("billing").alias("billing"), F.count(F.lit(1)).alias("n_lines"))
    )


def _shop_checkouts(new: DataFrame, earlier: DataFrame) -> DataFrame:
    return (
        new.where(F.col("shop").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("shop", purchase_date("timestamp").alias("day"), "transaction")
        .agg(money_sum("billing").alias("billing"), F.count(F.lit(1)).alias("n_lines"))
    )


def _daily_shop_revenue(checkouts: DataFrame) -> DataFrame:
    return checkouts.groupBy("shop", "day").agg(
        F.sum("billing").alias("billing"), F.count(F.lit(1)).alias("n_transactions"), F.sum("n_lines").alias("n_lines")
    )


BASKET_TOTALS = View(
    "basket_totals",
    tuple(BASKET),
    _basket_totals,
    {"billing": F.sum, "n_lines": F.sum},
    lambda baskets: baskets.withColumn("date", purchase_date("timestamp")),
)
CUSTOMER_STATE = View(
    "customer_state",
    ("customer", "transaction"),
    _customer_transactions,
    {"last_day": F.max, "billing": F.sum},
    _customer_state,
)
MONTHLY_REVENUE = View(
    "monthly_revenue", ("month",), _monthly_revenue, {"billing": F.sum, "n_lines": F.sum}, lambda months: months
)
DAILY_SHOP_REVENUE = View(
    "daily_shop_revenue",
    ("shop", "day", "transaction"),
    _shop_checkouts,
    {"billing": F.sum, "n_lines": F.sum},
    _daily_shop_revenue,
)


def forecast_view(history_end=DEFAULT_HISTORY_END) -> View:
    """The baseline forecast, rewritten for every customer a batch touches.

    A customer's history is their first and last basket day, number of baskets
    and spend. A line of a basket begun in an earlier batch adds spend only.
    """

    def summarise(new: DataFrame, earlier: DataFrame) -> DataFrame:
        lines = new.select(*BASKET, "billing", F.lit(True).alias("_new")).unionByName(
            earlier.select(*BASKET, "billing", F.lit(False).alias("_new"))
        )
        baskets = history_lines(lines, history_end).groupBy(*BASKET).agg(
            money_sum(F.when(F.col("_new"), F.col("billing"))).alias("billing"),
            F.bool_or("_new").alias("_touched"),
            F.bool_and("_new").alias("_begun"),
        )
        return baskets.where("_touched").groupBy("customer").agg(
            F.min(purchase_date("timestamp")).alias("first_day"),
            F.max(purchase_date("timestamp")).alias("last_day"),
            F.count_if("_begun").alias("n_baskets"),
            F.sum("billing").alias("billing"),
        )

    return View(
        "baseline_forecast",
        ("customer",),
        summarise,
        {"first_day": F.min, "last_day": F.max, "n_baskets": F.sum, "billing": F.sum},
        lambda histories: forecast_from_histories(histories, day_after(history_end)),
        rewrite=True,
    )


def _merged_days(days: str) -> Column:
    return F.array_distinct(F.flatten(F.collect_list(days)))


def overdue_view(patience: int = 64, since: dt.date = dt.date(2016, 1, 1)) -> View:
    """Each customer's last purchase day and their earlier ``gaps`` of more than ``patience`` days.

    Rewritten for every customer a batch touches, so a late line closes or
    splits the gap it falls into. Days before ``since`` come from clocks that
    were reset and don't count. A customer's days are bounded by the calendar.
    """

    def summarise(new: DataFrame, earlier: DataFrame) -> DataFrame:
        days = new.where(F.col("customer").isNotNull()).select("customer", purchase_date("timestamp").alias("day")).distinct()
        return days.where(F.col("day") >= date_literal(since)).groupBy("customer").agg(F.collect_list("day").alias("days"))

    def finish(customers: DataFrame) -> DataFrame:
        days, steps = F.array_sort("days"), F.size("days") - 1
        pairs = F.zip_with(
            F.slice(days, 1, steps), F.slice(days, 2, steps), lambda day, following: F.struct(day.alias("last_day"), following.alias("returned_on"))
        )
        gaps = F.filter(pairs, lambda gap: days_between(gap["returned_on"], gap["last_day"]) > patience)
        return customers.select("customer", F.array_max("days").alias("last_day"), gaps.alias("gaps"), F.lit(patience).alias("patience"))

    return View("overdue_customers", ("customer",), summarise, {"days": _merged_days}, finish, rewrite=True)


def basket_totals_table(store: LineStore) -> DataFrame:
    return store.view(BASKET_TOTALS).select(*BASKET, "date", "billing", "n_lines")


def customer_rfm_table(store: LineStore) -> DataFrame:
    """Current per-customer state with all-time recency to the latest day of anyone in the store."""
    latest = store.stored_lines().select(F.max(purchase_date("timestamp"))).scalar()
    return store.view(CUSTOMER_STATE).select(
        "customer", "last_day", "frequency", "billing", days_between(latest, "last_day").alias("recency")
    )


def monthly_revenue_table(store: LineStore) -> DataFrame:
    return store.view(MONTHLY_REVENUE).select("month", "billing", "n_lines")


def daily_shop_revenue_table(store: LineStore) -> DataFrame:
    return store.view(DAILY_SHOP_REVENUE).select("shop", "day", "billing", "n_transactions", "n_lines")


def forecast_table(store: LineStore, view: View) -> DataFrame:
    return store.view(view).select("customer", "date", "billing")


def overdue_table(store: LineStore, view: View) -> DataFrame:
    """Every time a customer stayed away for longer than the view's patience, with the day they came back.

    A customer who hasn't come back is reported as soon as anyone's purchase is
    late enough; their own next line isn't needed.
    """
    customers = store.view(view)
    silent = days_between(customers.select(F.max("last_day")).scalar(), "last_day") > F.col("patience")
    still_away = F.struct("last_day", F.lit(None).cast("date").alias("returned_on"))
    absences = F.concat("gaps", F.when(silent, F.array(still_away)).otherwise(F.array().cast("array<struct<last_day:date,returned_on:date>>")))
    return customers.select("customer", "patience", F.explode(absences).alias("absence")).select(
        "customer", "absence.last_day", add_days("absence.last_day", F.col("patience") + 1).alias("overdue_on"), "absence.returned_on"
    )
