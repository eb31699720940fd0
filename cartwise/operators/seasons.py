"""Seasons: six-month lookbacks before a cutoff and three-month horizons after it.

A season row gives ``lookback_start <= day < cutoff`` (the lookback) and
``cutoff <= day < horizon_end`` (the horizon). The season calendar holds one
row per year and does not grow with the data, so it is read to the driver
(with a checked size) and its rows become literals: lines are tagged by a
projection, with no join. The calendar's overall bounds are also applied as
literal filters on the timestamp so they reach the parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.columns import days_between, money_sum, purchase_date

# The calendar is a handful of rows; refuse anything that could not be broadcast safely.
MAX_SEASONS = 1000


def season_rows(seasons: DataFrame) -> list:
    """The season calendar on the driver, ordered by season (a few rows)."""
    rows = seasons.orderBy("season").limit(MAX_SEASONS + 1).collect()
    if len(rows) > MAX_SEASONS:
        raise ValueError(f"season calendar has more than {MAX_SEASONS} rows")
    return rows


def season_list(seasons: DataFrame) -> list[int]:
    return [r["season"] for r in season_rows(seasons)]


def _ts_bounds(lines: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    cond = F.col("timestamp").isNotNull()
    if start is not None:
        cond = cond & (F.col("timestamp") >= F.lit(dt.datetime.combine(start, dt.time())).cast("timestamp_ntz"))
    if end is not None:
        cond = cond & (F.col("timestamp") < F.lit(dt.datetime.combine(end, dt.time())).cast("timestamp_ntz"))
    return lines.where(cond)


def _tag(lines: DataFrame, seasons: DataFrame, lo: str, hi: str, day_col: str | None = None) -> DataFrame:
    """Pair each line with every season whose ``[lo, hi)`` range holds its day.

    The calendar rows become literals, so tagging is a projection with no
    join and no shuffle. Each line gets one slot per season, empty when the
    day is outside, and the filled slots are kept.
    """
    rows = season_rows(seasons)
    if not rows:
        return lines.withColumn("season", F.lit(None).cast("int")).withColumn("cutoff", F.lit(None).cast("date")).where(F.lit(False))
    start = min(r[lo] for r in rows)
    end = max(r[hi] for r in rows)
    pre = _ts_bounds(lines, start, end)
    day = purchase_date("timestamp")
    entries = [
        (
            (day >= F.lit(r[lo])) & (day < F.lit(r[hi])),
            F.struct(F.lit(r["season"]).cast("int").alias("season"), F.lit(r["cutoff"]).alias("cutoff")),
        )
        for r in rows
    ]
    # One slot per season, null where the day is outside: plain generated
    # code, no lambda; the empty slots are dropped right away.
    hits = F.array(*[F.when(cond, entry) for cond, entry in entries])
    tagged = pre.select("*", F.explode(hits).alias("_s")).where(F.col("_s").isNotNull())
    tagged = tagged.select(*lines.columns, F.col("_s.season").alias("season"), F.col("_s.cutoff").alias("cutoff"))
    if day_col:
        tagged = tagged.withColumn(day_col, day)
    return tagged


def lookback_window(lines: DataFrame, seasons: DataFrame) -> DataFrame:
    """Each line paired with every season whose lookback contains its day."""
    tagged = _tag(lines, seasons, "lookback_start", "cutoff")
    return tagged.select(F.col("season").cast("int"), *lines.columns)


def horizon_window(lines: DataFrame, seasons: DataFrame) -> DataFrame:
    """Each line paired with every season whose horizon contains its day.

    The cutoff day belongs to the horizon.
    """
    tagged = _tag(lines, seasons, "cutoff", "horizon_end")
    return tagged.select(F.col("season").cast("int"), *lines.columns)


def season_lines(lines: DataFrame, seasons: DataFrame) -> DataFrame:
    """Lines of identified customers tagged with season, day and ``in_lookback``.

    One tagging covers lookback and horizon: a line is in the season's span
    ``[lookback_start, horizon_end)`` and ``in_lookback`` tells which side of
    the cutoff it falls on.
    """
    ident = lines.where(F.col("customer").isNotNull())
    tagged = _tag(ident, seasons, "lookback_start", "horizon_end", day_col="day")
    return tagged.withColumn("in_lookback", F.col("day") < F.col("cutoff"))


def next_purchase_gap(lines: DataFrame, seasons: DataFrame) -> DataFrame:
    """Per season and lookback customer: last lookback day, first horizon day
    and the days between them (null if the customer did not come back)."""
    tagged = season_lines(lines, seasons)
    per = tagged.groupBy("season", "customer").agg(
        F.max(F.when(F.col("in_lookback"), F.col("day"))).alias("last_day"),
        F.min(F.when(~F.col("in_lookback"), F.col("day"))).alias("first_day"),
    )
    return per.where(F.col("last_day").isNotNull()).select(
        F.col("season").cast("int"),
        "customer",
        "last_day",
        "first_day",
        days_between("first_day", "last_day").alias("next_day"),
    )


def returning_customers(gaps: DataFrame, seasons: list[int]) -> DataFrame:
    """Customers with a lookback purchase and a return in every given season."""
    return (
        gaps.where(F.col("season").isin(seasons) & F.col("next_day").isNotNull())
        .groupBy("customer")
        .agg(F.count_distinct("season").alias("_n"))
        .where(F.col("_n") == len(seasons))
        .select("customer")
    )


def past_seasons(seasons: DataFrame) -> list[int]:
    """All seasons but the latest, whose horizon lies after the data."""
    return season_list(seasons)[:-1]


def returning_cohort(lines: DataFrame, seasons: DataFrame, roster: DataFrame, past: list[int] | None = None) -> DataFrame:
    """Roster customers who came back in the horizon of every past season."""
    past = past if past is not None else past_seasons(seasons)
    returned = returning_customers(next_purchase_gap(lines, seasons), past)
    return roster.select("customer").distinct().join(returned, "customer", "left_semi")


def returning_rate_by_season(lines: DataFrame, seasons: DataFrame) -> DataFrame:
    """Per season: lookback customers, how many returned, the share, and the mean return gap."""
    gaps = next_purchase_gap(lines, seasons)
    per = gaps.groupBy("season").agg(
        F.count(F.lit(1)).alias("n_active"),
        F.count("next_day").alias("n_returning"),
        F.avg("next_day").alias("mean_next_day"),
    )
    return (
        seasons.select(F.col("season").cast("int"))
        .join(F.broadcast(per), "season", "left")
        .select(
            "season",
            F.coalesce("n_active", F.lit(0)).cast("bigint").alias("n_active"),
            F.coalesce("n_returning", F.lit(0)).cast("bigint").alias("n_returning"),
            F.try_divide(F.coalesce("n_returning", F.lit(0)).cast("double"), F.coalesce("n_active", F.lit(0))).alias("rate"),
            F.col("mean_next_day").cast("double"),
        )
    )


def _season_totals(tagged: DataFrame) -> DataFrame:
    """Per season and lookback customer, from tagged lines: last lookback day,
    transactions, spend, recency and first horizon day.

    Transactions are rolled up first, so the distinct count needs no buffer.
    """
    lookback_day = F.when(F.col("in_lookback"), F.col("day"))
    per_txn = tagged.groupBy("season", "customer", "transaction").agg(
        F.max(lookback_day).alias("_last"),
        money_sum(F.when(F.col("in_lookback"), F.col("billing"))).alias("_billing"),
        F.min(F.when(~F.col("in_lookback"), F.col("day"))).alias("_return"),
    )
    per_customer = per_txn.groupBy("season", "customer").agg(
        F.max("_last").alias("last_day"),
        F.count("_last").alias("frequency"),
        F.sum("_billing").alias("billing"),
        F.min("_return").alias("first_day"),
    )
    latest = tagged.groupBy("season").agg(F.max(lookback_day).alias("_season_last"))
    active = per_customer.where(F.col("last_day").isNotNull()).join(F.broadcast(latest), "season")
    return active.withColumn("recency", days_between("_season_last", "last_day"))


def season_totals(lines: DataFrame, seasons: DataFrame) -> DataFrame:
    """Per season and lookback customer: recency, frequency, billing, last lookback day and first horizon day."""
    return _season_totals(season_lines(lines, seasons))


def seasonal_rfm(lines: DataFrame, seasons: DataFrame, negate: bool = True) -> DataFrame:
    """Per season and lookback customer: recency, frequency and billing.

    Recency counts days to the latest lookback day of anyone in the season.
    Frequency is distinct transactions and billing the total spend; with
    ``negate`` both are negated so that larger is worse for all three.
    """
    return rfm_of_totals(_season_totals(season_lines(lines, seasons).where(F.col("in_lookback"))), negate)


def rfm_of_totals(totals: DataFrame, negate: bool = True) -> DataFrame:
    """The metrics of :func:`seasonal_rfm` from season totals."""
    sign = -1 if negate else 1
    return totals.select(
        F.col("season").cast("int"),
        "customer",
        "recency",
        (F.col("frequency") * sign).cast("bigint").alias("frequency"),
        (F.col("billing") * float(sign)).cast("double").alias("billing"),
    )


def metric_by_season(
    lines: DataFrame, seasons: DataFrame, roster: DataFrame, past: list[int] | None = None
) -> DataFrame:
    """Cohort customers' recency, frequency and billing, one column per metric and season.

    Only customers active in every season's lookback have a row; values are
    not negated. One pivot replaces a join per season and metric, and also
    shows who came back in every past season.
    """
    all_seasons = season_list(seasons)
    returns = [f"first_day_{s}" for s in all_seasons]
    needed = [f"first_day_{s}" for s in (past if past is not None else all_seasons[:-1])]
    totals = _season_totals(season_lines(lines, seasons))
    wide = wide_by_season(totals, all_seasons, ["recency", "frequency", "billing", "first_day"], require_all=True)
    return wide.dropna(subset=needed).drop(*returns).join(roster.select("customer"), "customer", "left_semi")


def wide_by_season(df: DataFrame, seasons: list[int], cols: list[str], require_all: bool = True) -> DataFrame:
    """Pivot per-season rows into ``<col>_<season>`` columns, one row per customer."""
    types = dict(df.dtypes)
    aggs = [
        F.max(F.when(F.col("season") == s, F.col(c))).cast(types[c]).alias(f"{c}_{s}")
        for c in cols
        for s in seasons
    ]
    wide = df.groupBy("customer").agg(F.count_distinct("season").alias("_n_seasons"), *aggs)
    if require_all:
        wide = wide.where(F.col("_n_seasons") == len(seasons))
    return wide.drop("_n_seasons")
