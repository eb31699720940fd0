"""Sales profiling: table shape, value counts, revenue by month, metric
statistics and histograms, and data-quality reports on the lines table."""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwise.functions.columns import money_sum, month_start, purchase_date


def dataset_summary(lines: DataFrame) -> DataFrame:
    """Row and column counts and exact distinct transactions and customers."""
    return lines.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(lines.columns)).cast("int").alias("n_cols"),
        F.count_distinct("transaction").alias("n_transactions"),
        F.count_distinct("customer").alias("n_customers"),
    )


def approx_dataset_summary(lines: DataFrame, rsd: float = 0.005) -> DataFrame:
    """As :func:`dataset_summary`, with HyperLogLog++ distinct counts.

    One pass with fixed-size sketches per task, so no shuffle of distinct
    values; ``rsd`` is the relative standard deviation of the estimate.
    """
    return lines.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(lines.columns)).cast("int").alias("n_cols"),
        F.approx_count_distinct("transaction", rsd).alias("n_transactions"),
        F.approx_count_distinct("customer", rsd).alias("n_customers"),
    )


def value_counts(lines: DataFrame, cols=("customer", "chain", "shop", "seller", "product")) -> DataFrame:
    """Lines per value of each dimension, nulls left out, most frequent first.

    All dimensions are unpivoted from a single scan and counted in one
    aggregation with partial counts before the shuffle.
    """
    long = lines.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("dimension"), F.col(c).cast("string").alias("value")) for c in cols])
        ).alias("kv")
    ).select("kv.dimension", "kv.value")
    return (
        long.where(F.col("value").isNotNull())
        .groupBy("dimension", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "dimension", "value")
    )


def top_values(lines: DataFrame, col: str, n: int = 100) -> DataFrame:
    """The ``n`` most frequent values of a column by line count.

    The count per value is exact: partial counts are combined before the
    shuffle, so a very frequent value costs one row per task, and the top
    ``n`` is taken without a global sort.
    """
    counts = lines.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), F.asc(col)).limit(n)


def monthly_revenue(lines: DataFrame) -> DataFrame:
    """Total billing per calendar month of lines with a checkout time."""
    return (
        lines.where(F.col("timestamp").isNotNull())
        .groupBy(month_start(purchase_date("timestamp")).alias("month"))
        .agg(money_sum("billing").alias("billing"))
    )


def monthly_revenue_by_chain(lines: DataFrame) -> DataFrame:
    """Billing, distinct transactions and lines per chain and calendar month."""
    return (
        lines.where(F.col("timestamp").isNotNull())
        .groupBy("chain", month_start(purchase_date("timestamp")).alias("month"))
        .agg(
            money_sum("billing").alias("billing"),
            F.count_distinct("transaction").alias("n_transactions"),
            F.count(F.lit(1)).alias("n_lines"),
        )
    )


def approx_shop_monthly_customers(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per shop and month (HyperLogLog++)."""
    return (
        lines.where(F.col("customer").isNotNull() & F.col("shop").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("shop", month_start(purchase_date("timestamp")).alias("month"))
        .agg(F.approx_count_distinct("customer", rsd).alias("n_customers"))
    )


def transaction_consistency_report(lines: DataFrame) -> DataFrame:
    """Transactions whose lines disagree on a field meant to be constant.

    A null counts as one more value. Lines become one row per field and
    value, counted per transaction before any shuffle, so the copies of a
    value collapse map-side and a transaction with very many lines is spread
    over tasks by field and value. The roll-up to transactions then carries
    a few rows per transaction, and no group buffers a set of values.
    """
    fields = ["customer", "chain", "shop", "seller", "timestamp"]
    long = lines.select(
        "transaction",
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in fields])
        ).alias("kv"),
    ).select("transaction", "kv.field", "kv.value")
    per_value = long.groupBy("transaction", "field", "value").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per distinct value: counting a field's rows gives its distinct values.
    wide = per_value.groupBy("transaction").agg(
        F.sum(F.when(F.col("field") == fields[0], F.col("_rows"))).alias("n_rows"),
        *[F.count_if(F.col("field") == f).alias(f"n_{f}") for f in fields],
    )
    return wide.where(reduce(lambda a, b: a | b, [F.col(f"n_{f}") > 1 for f in fields])).select(
        "transaction", F.col("n_rows").cast("bigint"), *[F.col(f"n_{f}").cast("bigint") for f in fields]
    )


def target_extremes(truth: DataFrame) -> DataFrame:
    """Latest next-purchase day and largest next-purchase spend."""
    return truth.agg(F.max("date").alias("max_date"), F.max("billing").alias("max_billing"))


def _long_metrics(df: DataFrame, cols: list[str], by: list[str] | None = None) -> DataFrame:
    by = by or []
    return df.select(
        *by,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in cols])
        ).alias("kv"),
    ).select(*by, "kv.metric", "kv.value")


#: Values gathered for one quantile, at most.
MOST_GATHERED = 10_000

#: Cut points that split a bracket, and the accuracy of the sketch they come from.
CUTS, ACCURACY = 1000, 10_000


class Bracket(NamedTuple):
    """Ends between which the values at some ranks lie, and whether few enough lie inside to gather them."""

    lo: float
    hi: float
    gather: bool


def exact_quantiles(
    long: DataFrame, keys: list[str], probs: list[float], extra: dict[str, Column] | None = None, most: int = MOST_GATHERED
) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group of ``keys``; null is a group like any other.

    The value at position ``(n - 1) * q`` is interpolated linearly between the
    two neighbouring ranks, as Spark's exact ``percentile`` does, but no task or
    buffer ever holds a whole group. Each quantile has a bracket of values. A
    pass counts what lies below and in it, and a sketch of what is inside gives
    a bracket hundreds of times narrower. Once at most ``most`` values can lie
    inside, these are gathered and the ranks read off. Groups of any size take
    the same way; a thousandfold group takes one or two more passes.

    The result is one small row per group: ``keys``, the ``extra`` aggregates
    (over non-null values) and ``quantiles``, in the order of ``probs``.
    """
    extra = extra or {}
    spark = long.sparkSession
    if not keys:
        # One group: give it a constant key so the bracket table joins on a column.
        return exact_quantiles(long.withColumn("_all", F.lit(0)), ["_all"], probs, extra, most).drop("_all")
    data = long.where(F.col("value").isNotNull()).select(*keys, F.col("value").cast("double").alias("value")).persist()
    first = data.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), *[c.alias(n) for n, c in extra.items()],
        F.min("value").alias("_min"), F.max("value").alias("_max"), _cuts(F.col("value")),
    )
    schema = _quantile_schema(long, keys, first, list(extra))
    groups = {tuple(r[k] for k in keys): r for r in first.collect()}
    wanted, brackets, values = {}, {}, {}
    for g, r in groups.items():
        for i, q in enumerate(probs):
            position = (r["_n"] - 1) * q
            wanted[g, i] = {math.floor(position), math.ceil(position)}
            brackets[g, i] = _narrower(wanted[g, i], r["_n"], r["_cuts"], r["_min"], r["_max"], most)
    while brackets:
        rows = _bracket_counts(data, keys, brackets).collect()
        counted, brackets = {(tuple(r[f"_k{i}"] for i in range(len(keys))), r["_q"]): r for r in rows}, {}
        for target, r in counted.items():
            inside, group = sorted(r["_inside"]), groups[target[0]]
            open_ranks, below, above = set(), set(), set()
            at_top = r["_eq_hi"] if r["_lo"] < r["_hi"] else 0
            for rank in wanted[target]:
                place = rank - r["_below"] - r["_eq_lo"]
                if rank < r["_below"]:
                    below.add(rank)
                elif place >= r["_n"] + at_top:
                    above.add(rank)
                elif place < 0:
                    values[target[0], rank] = r["_lo"]
                elif place >= r["_n"]:
                    values[target[0], rank] = r["_hi"]
                elif r["_gather"]:
                    values[target[0], rank] = inside[place]
                else:
                    open_ranks.add(rank)
            if below or above:
                # The sketch was further off than it should be: look on the side where the ranks are, the others after that.
                past = group["_n"] - r["_below"] - r["_eq_lo"] - r["_n"] - at_top
                low_side, high_side = Bracket(group["_min"], r["_lo"], r["_below"] <= most), Bracket(r["_hi"], group["_max"], past <= most)
                brackets[target] = low_side if below else high_side
                if below and (above or open_ranks) or above and open_ranks:
                    brackets[target] = Bracket(group["_min"], group["_max"], group["_n"] <= most)
                wanted[target] = below | above | open_ranks
            elif open_ranks:
                wanted[target] = open_ranks
                places = {rank - r["_below"] - r["_eq_lo"] for rank in open_ranks}
                brackets[target] = _narrower(places, r["_n"], r["_cuts"], r["_lo"], r["_hi"], most)
    data.unpersist()
    rows = []
    for g, r in groups.items():
        quantiles = []
        for q in probs:
            position = (r["_n"] - 1) * q
            low, high = values[g, math.floor(position)], values[g, math.ceil(position)]
            part = position - math.floor(position)
            quantiles.append((1 - part) * low + part * high if part else low)
        rows.append((*g, *[r[n] for n in extra], quantiles))
    return spark.createDataFrame(rows, schema)


def _quantile_schema(long: DataFrame, keys: list[str], first: DataFrame, extra: list[str]):
    fields = [long.schema[k] for k in keys] + [first.schema[n] for n in extra]
    return T.StructType([*fields, T.StructField("quantiles", T.ArrayType(T.DoubleType()))])


def _cuts(value: Column) -> Column:
    return F.percentile_approx(value, [i / CUTS for i in range(CUTS + 1)], ACCURACY).alias("_cuts")


def _narrower(places: set[int], n: int, cuts: list[float], lo: float, hi: float, most: int) -> Bracket:
    """The cut points around the given places among ``n`` sorted values, or the old ends where none is safe."""
    if n <= most:
        return Bracket(lo, hi, True)
    slack = 2 * n / ACCURACY + 1
    below, above = math.floor((min(places) - slack) / n * CUTS), math.ceil((max(places) + 1 + slack) / n * CUTS)
    lo, hi = cuts[below] if below > 0 else lo, cuts[above] if above < CUTS else hi
    return Bracket(lo, hi, (min(above, CUTS) - max(below, 0)) / CUTS * n + 2 * slack <= most)


def _bracket_counts(data: DataFrame, keys: list[str], brackets: dict) -> DataFrame:
    """Per bracket: counts below it, at its lower end and inside, cut points, and the values inside if these are few."""
    fields = [T.StructField(f"_k{i}", data.schema[k].dataType) for i, k in enumerate(keys)]
    schema = T.StructType([*fields, *T._parse_datatype_string("_q int, _lo double, _hi double, _gather boolean").fields])
    table = data.sparkSession.createDataFrame([(*g, i, *bracket) for (g, i), bracket in brackets.items()], schema)
    v, lo, hi = F.col("value"), F.col("_lo"), F.col("_hi")
    inside = (v > lo) & (v < hi)
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)])
    # A few rows per group: sent to the values, so that a group's values stay spread over tasks.
    return data.join(F.broadcast(table), same).groupBy(*schema.names).agg(
        F.count_if(v < lo).alias("_below"), F.count_if(v == lo).alias("_eq_lo"), F.count_if(v == hi).alias("_eq_hi"), F.count_if(inside).alias("_n"),
        _cuts(F.when(inside & ~F.col("_gather"), v)), F.collect_list(F.when(inside & F.col("_gather"), v)).alias("_inside"),
    )


def describe_metrics(df: DataFrame, cols: list[str], by: list[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, extremes and interpolated quartiles per metric.

    Quartiles are exact and interpolate linearly at position
    ``(count - 1) * q``; they come from ``exact_quantiles``, which never
    gathers a whole group in one place. The other statistics ride along in
    its first pass.
    """
    by = by or []
    long = _long_metrics(df, cols, by)
    extra = {
        "count": F.count(F.lit(1)),
        "mean": F.avg("value"),
        "std": F.stddev_samp("value"),
        "min": F.min("value"),
        "max": F.max("value"),
    }
    qs = exact_quantiles(long, [*by, "metric"], [0.25, 0.5, 0.75], extra=extra)
    return qs.select(
        *by,
        "metric",
        "count",
        "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min",
        F.col("quantiles")[0].alias("p25"),
        F.col("quantiles")[1].alias("p50"),
        F.col("quantiles")[2].alias("p75"),
        "max",
    )


def approx_quantiles(df: DataFrame, cols: list[str], accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per metric with a mergeable sketch.

    Each returned quartile is one of the metric's values; its rank is within
    ``n / accuracy`` of the exact one.
    """
    long = _long_metrics(df, cols).where(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return long.groupBy("metric").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "metric", "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")
    )


def histogram(df: DataFrame, col: str, lo: float, hi: float, width: float) -> DataFrame:
    """Fixed-width bins over [lo, hi]; the last bin is closed, values outside are dropped."""
    return metric_histograms(df, {col: (lo, hi, width)}).drop("metric")


def metric_histograms(df: DataFrame, specs: dict[str, tuple[float, float, float]]) -> DataFrame:
    """One histogram per metric column, given as (low, high, width), with a ``metric`` column.

    All metrics are counted in one pass over ``df``. Empty bins are filled from
    generated ranges of bin indexes, so every bin has a row.
    """
    spark = df.sparkSession
    n_bins = {name: round((hi - lo) / width) for name, (lo, hi, width) in specs.items()}

    def bin_of(name: str) -> Column:
        lo, hi, width = (F.lit(float(x)) for x in specs[name])
        value = F.col(name).cast("double")
        inside = F.least(F.floor((value - lo) / width), F.lit(n_bins[name] - 1)).cast("bigint")
        return F.when((value >= lo) & (value <= hi), inside)

    hits = F.array(*[F.struct(F.lit(name).alias("metric"), bin_of(name).alias("bin")) for name in specs])
    counted = df.select(F.inline(hits)).where(F.col("bin").isNotNull()).groupBy("metric", "bin").agg(F.count(F.lit(1)).alias("n"))
    bins = [
        spark.range(n_bins[name]).select(
            F.lit(name).alias("metric"),
            F.col("id").alias("bin"),
            (F.lit(float(lo)) + F.col("id") * F.lit(float(width))).alias("bin_start"),
            (F.lit(float(lo)) + (F.col("id") + 1) * F.lit(float(width))).alias("bin_end"),
        )
        for name, (lo, _, width) in specs.items()
    ]
    # One row per bin at most, so the counts are safe to broadcast.
    filled = reduce(DataFrame.unionByName, bins).join(F.broadcast(counted), ["metric", "bin"], "left")
    return filled.select("metric", "bin_start", "bin_end", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
