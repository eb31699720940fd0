"""When customers shop and how often: waits until the next purchase, shopping trips, and active customers of any date range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.columns import date_literal, days_between, money_sum, purchase_date
from cartwise.sources.tables import by_transaction

#: Days before this one come from tills with a reset clock.
FIRST_DAY = dt.date(2016, 1, 1)

#: Each daily summary has 2^14 registers, so estimates are off by 0.8% as a rule and take 16 KB at most.
SKETCH_BITS = 14


def shopping_days(lines: DataFrame) -> DataFrame:
    """The different days on which each known customer bought: ``customer``, ``day``."""
    return lines.select("customer", purchase_date("timestamp").alias("day")).where(F.col("customer").isNotNull() & (F.col("day") >= date_literal(FIRST_DAY))).distinct()


def time_to_next_purchase(lines: DataFrame) -> DataFrame:
    """Share of waits for the next purchase that last longer than each number of days (a Kaplan-Meier curve).

    A wait runs from one purchase day of a customer to their next one. Those who
    haven't come back are still waiting on the latest day of the lines; such a
    wait counts among those ``at_risk`` up to then, so the curve is not bent
    towards customers who return soon. One row per number of days after which a
    wait ended.
    """
    days = shopping_days(lines)
    latest = lines.select(purchase_date("timestamp").alias("day")).where(F.col("customer").isNotNull()).agg(F.max("day")).scalar()
    following = F.lead("day").over(Window.partitionBy("customer").orderBy("day"))
    waits = days.select("day", following.alias("next")).select(days_between(F.coalesce("next", latest), "day").alias("days"), F.col("next").isNotNull().alias("ended"))
    # From here on there is a row per number of days, however many customers there are.
    counts = waits.groupBy("days").agg(F.count_if("ended").alias("returned"), F.count("*").alias("waits"))
    at_risk = F.sum("waits").over(Window.orderBy(F.desc("days")))
    ended = counts.withColumn("at_risk", at_risk).where("returned > 0")
    left = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return ended.select("days", "at_risk", "returned", left.alias("still_waiting"))


def shopping_trips(lines: DataFrame, minutes: int = 60) -> DataFrame:
    """Join checkouts of a customer that follow each other within ``minutes`` into trips, across shops and midnight.

    Lines delivered twice count once. Windows run over one day of a customer;
    only a row per customer and day passes on what came before. A card that very
    many people use is therefore spread over as many tasks as it has days.
    """
    known = lines.where(F.col("customer").isNotNull() & F.col("timestamp").isNotNull())
    checkouts = by_transaction(known.drop("loaded_at")).distinct().groupBy("customer", "timestamp", "transaction", "shop").agg(money_sum("billing").alias("billing"))
    checkouts = checkouts.withColumn("day", purchase_date("timestamp"))

    earlier_days = Window.partitionBy("customer").orderBy("day")
    last = checkouts.groupBy("customer", "day").agg(F.max("timestamp").alias("last"))
    last = last.select("customer", "day", F.lag("last").over(earlier_days).alias("last_before"))
    in_day = Window.partitionBy("customer", "day").orderBy("timestamp")
    before = F.coalesce(F.lag("timestamp").over(in_day), F.col("last_before"))
    apart = before.isNull() | (F.col("timestamp") > before + F.make_dt_interval(mins=F.lit(minutes)))
    begun = checkouts.join(last, ["customer", "day"]).withColumn("begin", F.when(apart, F.col("timestamp")))
    begun = begun.withColumn("begin", F.max("begin").over(in_day))

    open_trip = F.last("begin", ignorenulls=True).over(earlier_days.rowsBetween(Window.unboundedPreceding, -1))
    carried = begun.groupBy("customer", "day").agg(F.max("begin").alias("begin")).select("customer", "day", open_trip.alias("open"))
    trips = begun.join(carried, ["customer", "day"]).groupBy("customer", F.coalesce("begin", "open").alias("trip_start"))
    return trips.agg(
        F.max("timestamp").alias("trip_end"), F.count_distinct("transaction").alias("n_transactions"), F.count_distinct("shop").alias("n_shops"), money_sum("billing").alias("billing")
    )


def spend_subtotals(lines: DataFrame) -> DataFrame:
    """Spend, checkouts and customers per seller, with subtotals per shop and chain and a grand total.

    Lines delivered twice count once. A missing seller, shop or chain is a group
    of its own; ``level`` tells it from a subtotal. Lines are summed by checkout
    first, so that the four levels are built from far fewer rows. The first row
    of a transaction in each seller, shop and chain is marked, so transactions
    are counted by adding up marks instead of sending them on for every level.
    """
    checkouts = by_transaction(lines.drop("loaded_at")).distinct().groupBy("chain", "shop", "seller", "transaction", "customer").agg(money_sum("billing").alias("billing"))
    places = ["chain", "shop", "seller"]
    in_order = Window.partitionBy("transaction").orderBy(*places)
    before = F.lag(F.struct(*places)).over(in_order)
    marked = checkouts.withColumn("before", before)
    new, marks = F.col("before").isNull(), {}
    for place, name in zip([None, *places], ["total", "chain", "shop", "seller"]):
        new = new | ~F.col(f"before.{place}").eqNullSafe(F.col(place)) if place else new
        marks[name] = (new & F.col("transaction").isNotNull()).cast("int")
    marked = marked.select(*places, "customer", "billing", *[mark.alias(f"new_in_{name}") for name, mark in marks.items()])

    level = F.when(F.grouping_id() == 0, "seller").when(F.grouping_id() == 1, "shop").when(F.grouping_id() == 3, "chain").otherwise("total")
    sums = marked.rollup(*places).agg(
        level.alias("level"), money_sum("billing").alias("billing"), *[F.sum(f"new_in_{name}").alias(name + "_marks") for name in marks], F.count_distinct("customer").alias("n_customers")
    )
    n_transactions = F.coalesce(*[F.when(F.col("level") == name, F.col(name + "_marks")) for name in marks], F.lit(0))
    return sums.select("level", *places, "billing", n_transactions.cast("bigint").alias("n_transactions"), "n_customers")


def customer_summaries(lines: DataFrame) -> DataFrame:
    """One sketch of the customers of each day: ``day``, ``customers``. Its size is bounded, however many there are."""
    known = lines.select("customer", purchase_date("timestamp").alias("day")).where(F.col("customer").isNotNull() & (F.col("day") >= date_literal(FIRST_DAY)))
    return known.groupBy("day").agg(F.hll_sketch_agg("customer", SKETCH_BITS).alias("customers"))


def active_customers(summaries: DataFrame, ranges: list[int]) -> DataFrame:
    """Estimated different customers in the last n days, for each n of ``ranges`` and every day with a summary.

    Summaries of 2, 4, 8 and more days are put together from two of half the
    length. Any range is covered by two of these that may overlap, since a
    customer in both counts once.
    """

    def shifted(sketches: DataFrame, days: int) -> DataFrame:
        """Each day's summary joined with that of so many days before."""
        ends = F.explode(F.array_distinct(F.array("day", F.date_add("day", days)))).alias("day")
        return sketches.select(ends, "customers").groupBy("day").agg(F.hll_union_agg("customers").alias("customers"))

    result, block, length = summaries.select("day"), summaries, 1
    for n in sorted(ranges):
        while 2 * length <= n:
            block, length = shifted(block, length), 2 * length
        counted = shifted(block, n - length).select("day", F.hll_sketch_estimate("customers").alias(f"active_{n}"))
        result = result.join(counted, "day")
    return result.select("day", *(f"active_{n}" for n in ranges))
