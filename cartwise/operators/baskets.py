"""Baskets: purchase lines rolled up per checkout, and per-customer basket order.

A basket is the lines that share customer, transaction and timestamp. Basket
order within a customer is by timestamp, then transaction.

Ordering a customer's whole history with one window would put a customer's
baskets into a single task, and one shared card can hold a large share of all
lines. The ordering here is split by purchase day instead: a window over the
baskets of one customer and day gives the order within the day, and a window
over the customer's purchase days (a table bounded by the calendar, not by
the volume) gives what came before that day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.columns import days_between, money_sum, purchase_date


def customer_lines(lines: DataFrame, require_timestamp: bool = True) -> DataFrame:
    """Lines of identified customers, optionally only those with a checkout time."""
    cond = F.col("customer").isNotNull()
    if require_timestamp:
        cond = cond & F.col("timestamp").isNotNull()
    return lines.where(cond)


def basket_totals(lines: DataFrame) -> DataFrame:
    """One row per basket: day, total spend (nulls as 0) and line count.

    Lines without a customer are left out; a null timestamp forms its own
    basket. Partial aggregation runs before the shuffle, so a heavy customer
    is spread over tasks by transaction.
    """
    return (
        lines.where(F.col("customer").isNotNull())
        .groupBy("customer", "transaction", "timestamp")
        .agg(money_sum("billing").alias("billing"), F.count(F.lit(1)).alias("n_lines"))
        .select(
            "customer",
            "transaction",
            "timestamp",
            purchase_date("timestamp").alias("date"),
            "billing",
            "n_lines",
        )
    )


def dated_baskets(lines: DataFrame) -> DataFrame:
    """Baskets of identified customers that have a checkout time."""
    return basket_totals(customer_lines(lines))


def purchase_days(lines: DataFrame) -> DataFrame:
    """One row per customer and day with a purchase, with the day's basket count."""
    return (
        dated_baskets(lines)
        .groupBy("customer", "date")
        .agg(F.count(F.lit(1)).alias("n_baskets"))
    )


def _day_index(rows: DataFrame) -> DataFrame:
    """Per customer and purchase day: the previous purchase day, the first day
    and how many rows came before the day."""
    days = rows.groupBy("customer", "date").agg(F.count(F.lit(1)).alias("_n_day"))
    w = Window.partitionBy("customer").orderBy("date")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select(
        "customer",
        "date",
        F.lag("date").over(w).alias("_prev_day"),
        F.first("date").over(upto).alias("_first_day"),
        (F.sum("_n_day").over(upto) - F.col("_n_day")).alias("_before"),
    )


def _with_gaps(baskets: DataFrame, days: DataFrame) -> DataFrame:
    """Add ``date_int``, ``date_diff`` and the basket's place within its day."""
    w_day = Window.partitionBy("customer", "date").orderBy("timestamp", "transaction")
    ranked = baskets.withColumn("_rn_day", F.row_number().over(w_day))
    return ranked.join(days, ["customer", "date"]).withColumns({
        "date_int": days_between("date", "_first_day"),
        "date_diff": F.when(F.col("_rn_day") > 1, F.lit(0)).otherwise(days_between("date", "_prev_day")),
    })


def basket_sequence(baskets: DataFrame) -> DataFrame:
    """Add each basket's place in its customer's history.

    ``position`` is the 1-based rank by timestamp, then transaction;
    ``date_int`` the days since the customer's first basket; ``date_diff`` the
    days since the previous basket (null for the first, 0 on the same day).
    Input baskets must have a non-null date.
    """
    position = (F.col("_before") + F.col("_rn_day")).cast("int").alias("position")
    return _with_gaps(baskets, _day_index(baskets)).select(*baskets.columns, position, "date_int", "date_diff")


def basket_gaps(lines: DataFrame) -> DataFrame:
    """Every basket with days since the customer's first basket and since the previous one.

    Purchase days come straight from the lines, which combine before their
    shuffle, so baskets are built only once.
    """
    days = customer_lines(lines).select("customer", purchase_date("timestamp").alias("date"))
    gaps = _with_gaps(dated_baskets(lines), _day_index(days))
    return gaps.select("customer", "transaction", "timestamp", "date", "billing", "date_int", "date_diff")


def last_n_baskets(lines: DataFrame, n: int = 5) -> DataFrame:
    """Each customer's ``n`` latest baskets, with the gap to the basket before.

    The filter on ``row_number`` becomes a group limit that runs before the
    shuffle, so each task passes on at most ``n + 1`` baskets per customer;
    the extra one supplies the gap of the oldest kept basket.
    """
    baskets = dated_baskets(lines)
    w_recent = Window.partitionBy("customer").orderBy(F.desc("timestamp"), F.desc("transaction"))
    top = baskets.withColumn("recent_rank", F.row_number().over(w_recent)).where(F.col("recent_rank") <= n + 1)
    w_prev = Window.partitionBy("customer").orderBy("recent_rank")
    with_gap = top.withColumn("date_diff", days_between("date", F.lead("date").over(w_prev)))
    return with_gap.where(F.col("recent_rank") <= n).select(
        "customer",
        "transaction",
        "timestamp",
        "date",
        "billing",
        F.col("date_diff").cast("int"),
        F.col("recent_rank").cast("int"),
    )


def customer_history(lines: DataFrame, customer: str) -> DataFrame:
    """One customer's baskets in time order, with a 1-based position."""
    own = lines.where((F.col("customer") == F.lit(customer)) & F.col("timestamp").isNotNull())
    seq = basket_sequence(basket_totals(own))
    return seq.select("transaction", "timestamp", "date", "billing", "n_lines", "position")


def lookup_transaction(lines: DataFrame, transaction: int | None = None) -> DataFrame:
    """All lines of one transaction; by default the latest (largest) transaction id."""
    if transaction is None:
        t = lines.select(F.max("transaction")).scalar()
    else:
        t = F.lit(transaction).cast("bigint")
    return lines.where(F.col("transaction") == t)


def complete_lines(lines: DataFrame) -> DataFrame:
    """Lines without a null in any column; repeats kept as stored. NaN is a value."""
    return lines.where(reduce(Column.__and__, [F.col(name).isNotNull() for name in lines.columns]))


def customer_averages(lines: DataFrame) -> DataFrame:
    """Per customer: first and last basket day, basket count, mean basket value
    and mean gap between baskets.

    The gaps between consecutive baskets telescope, so their mean is the span
    divided by the number of gaps; same-day baskets add zero gaps.
    """
    return (
        dated_baskets(lines)
        .groupBy("customer")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count(F.lit(1)).alias("n_baskets"),
            F.avg("billing").alias("avg_billing"),
        )
        .withColumn(
            "avg_gap",
            F.try_divide(days_between("last_date", "first_date").cast("double"), F.col("n_baskets") - 1),
        )
    )
