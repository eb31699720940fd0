"""RFM metrics and ordered one-dimensional k-means segments.

Fitting. Each metric is clustered on its own, so a fit is one-dimensional.
Spark reduces the metric to the means and counts of bins that are narrow where
it matters for the fit. On these points the optimal k-means partition is found
exactly by dynamic programming, since optimal one-dimensional clusters are
contiguous ranges. Only the bins and the centres reach the driver.

Assignment. Each value gets the nearest centre; with sorted centres that is
the number of midpoints below the value, a plain column expression (a tie
goes to the lower centre).

Ordering. Labels are replaced by the rank of their cluster's mean among the
non-empty clusters, ascending or descending.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.columns import days_between, money_sum, purchase_date
from cartwise.sources.sinks import fresh_output_dir, write_table

#: Squared deviation inside bins, as a share of the cost of the fitted clusters, that keeps a fit within 5% of the best.
WITHIN = 1e-4

#: Bins of equal width that a fit starts with; the most that one bin is split into later.
FIRST_BINS = 256


# ------------------------------------------------------------------ metrics


def all_time_rfm(lines: DataFrame) -> DataFrame:
    """Per customer: recency, frequency (distinct transactions) and total billing.

    Recency is the days from the customer's last purchase day to the latest
    purchase day of anyone. Transactions are rolled up first, so the
    distinct count is a plain count.
    """
    rows = lines.where(F.col("customer").isNotNull() & F.col("timestamp").isNotNull())
    per_txn = rows.groupBy("customer", "transaction").agg(
        F.max(purchase_date("timestamp")).alias("_last"), money_sum("billing").alias("_billing")
    )
    per_cust = per_txn.groupBy("customer").agg(
        F.max("_last").alias("last_day"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("_billing").alias("billing"),
    )
    # The latest day of anyone, as a scalar subquery straight over the lines:
    # a map-side maximum with no shuffle.
    latest = rows.select(F.max(purchase_date("timestamp"))).scalar()
    return per_cust.select(
        "customer",
        days_between(latest, "last_day").alias("recency"),
        F.col("frequency").cast("bigint"),
        F.col("billing").cast("double"),
    )


# ------------------------------------------------------------------ fitting


def optimal_partition(x: np.ndarray, w: np.ndarray, k: int) -> tuple[np.ndarray, float]:
    """Exact weighted one-dimensional k-means on sorted distinct points.

    Returns the centres (ascending) and the within-cluster sum of squares.
    Runs in O(k m^2) time for m points.
    """
    m = len(x)
    if m == 0:
        return np.array([]), 0.0
    if m <= k:
        return x.astype(float).copy(), 0.0
    shift = np.average(x, weights=w)
    xc = x - shift
    W = np.concatenate([[0.0], np.cumsum(w)])
    S = np.concatenate([[0.0], np.cumsum(w * xc)])
    Q = np.concatenate([[0.0], np.cumsum(w * xc * xc)])
    i = np.arange(m + 1)[:, None]
    j = np.arange(m + 1)[None, :]
    with np.errstate(divide="ignore", invalid="ignore"):
        cost = (Q[j] - Q[i]) - (S[j] - S[i]) ** 2 / (W[j] - W[i])
    cost = np.where(j > i, np.maximum(cost, 0.0), np.inf)
    best = np.full(m + 1, np.inf)
    best[0] = 0.0
    choice = np.zeros((k + 1, m + 1), dtype=np.int64)
    for c in range(1, k + 1):
        total = best[:, None] + cost
        choice[c] = np.argmin(total, axis=0)
        best = total[choice[c], np.arange(m + 1)]
    bounds = [m]
    for c in range(k, 0, -1):
        bounds.append(int(choice[c][bounds[-1]]))
    bounds = bounds[::-1]
    centres = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b > a:
            centres.append((S[b] - S[a]) / (W[b] - W[a]) + shift)
    return np.array(sorted(centres)), float(best[m])


def _group_case(groups: list[str], per_group: dict) -> Column:
    """One expression per group key, chosen by the row's group columns."""
    if not groups:
        return per_group.get((), F.lit(None))
    expr = None
    for key, e in per_group.items():
        cond = reduce(lambda a, b: a & b, [F.col(c) == F.lit(val) for c, val in zip(groups, key)])
        expr = F.when(cond, e) if expr is None else expr.when(cond, e)
    return F.lit(None) if expr is None else expr


def _bin_number(edges: list[np.ndarray]):
    """Column function: the bin of a value among the sorted edges of its group; a value on an edge is above it."""

    @F.arrow_udf("int")
    def number(group: pa.Array, value: pa.Array) -> pa.Array:
        groups, values = group.to_numpy(zero_copy_only=False), value.to_numpy(zero_copy_only=False)
        bins = np.zeros(len(values), dtype=np.int32)
        for g in np.unique(groups):
            mine = groups == g
            bins[mine] = np.searchsorted(edges[g], values[mine], side="right")
        return pa.array(bins)

    return number


def _finer(bins: pd.DataFrame, target: float) -> np.ndarray:
    """New edges inside the bins that spread most, so that about ``target`` of squared deviation is left."""
    worst = bins.sort_values("spread", ascending=False)
    left = worst["spread"].sum() - worst["spread"].cumsum().shift(fill_value=0)
    split = worst[(left > target / 2) & (worst["low"] < worst["high"])]
    allowed = max(target / (2 * max(1, len(split))), np.finfo(float).tiny)
    parts = np.clip(np.ceil(np.sqrt(split["spread"] / allowed)), 2, FIRST_BINS).astype(int)
    inner = [np.linspace(low, high, n + 1)[1:] for low, high, n in zip(split["low"], split["high"], parts)]
    return np.concatenate(inner) if inner else np.array([])


def summarise_values(df: DataFrame, value: str, groups: list[str], k: int) -> dict:
    """Weighted points per group that stand for all values when fitting up to ``k`` clusters.

    Points are the means of bins. Bins are split where values spread most,
    until the squared deviation inside them is at most ``WITHIN`` of the cost
    of the ``k`` clusters fitted to the points. Fewer than ``k`` different
    values end up in bins of their own. Each pass is one aggregation for all
    groups. Returns ``{group key: (means, counts, squared deviation inside bins)}``.
    """
    v = F.col(value).cast("double")
    rows = df.where(F.abs(v) < float("inf"))  # leaves out nulls, NaN and infinite values
    ranges = rows.groupBy(*groups).agg(F.min(v).alias("_low"), F.max(v).alias("_high")).where("_low is not null").collect()
    keys = [tuple(r[g] for g in groups) for r in ranges]
    edges = [np.unique(np.linspace(r["_low"], r["_high"], FIRST_BINS + 1)[1:]) for r in ranges]
    points: dict = {}
    while len(points) < len(keys):
        group = _group_case(groups, {key: F.lit(i) for i, key in enumerate(keys) if key not in points})
        binned = rows.select(group.alias("group"), v.alias("v")).where("group is not null")
        bins = binned.groupBy("group", _bin_number(edges)(F.col("group"), F.col("v")).alias("bin")).agg(
            F.count("v").alias("n"), F.avg("v").alias("mean"), F.var_pop("v").alias("spread"), F.min("v").alias("low"), F.max("v").alias("high")
        ).toPandas()
        bins["spread"] = np.where(bins["low"] < bins["high"], bins["spread"] * bins["n"], 0.0)
        for g, own in bins.groupby("group"):
            own = own.sort_values("mean")
            x, w = own["mean"].to_numpy(), own["n"].to_numpy(dtype=float)
            target = WITHIN * optimal_partition(x, w, k)[1]
            if own["spread"].sum() <= target:
                points[keys[g]] = (x, w, float(own["spread"].sum()))
            else:
                edges[g] = np.union1d(edges[g], _finer(own, target))
    return points


def nearest_centre(value: Column, centres) -> Column:
    """Index of the nearest of the sorted centres; ties go to the lower index."""
    cs = sorted(float(c) for c in centres)
    if len(cs) <= 1:
        return F.lit(0)
    mids = [(a + b) / 2.0 for a, b in zip(cs[:-1], cs[1:])]
    return reduce(lambda a, b: a + b, [F.when(value > F.lit(m), 1).otherwise(0) for m in mids])


def fit_kmeans_1d(df: DataFrame, value: str, k: int, groups: list[str] | None = None) -> dict:
    """Fit one-dimensional k-means per group; returns ``{group key: sorted centres}``.

    The key is a tuple of the group column values (``()`` without groups).
    All groups are fitted together, so the number of Spark jobs does not grow
    with the number of groups. The sum of squares is within 5% of the best.
    """
    points = summarise_values(df, value, groups or [], k)
    return {key: optimal_partition(x, w, k)[0] for key, (x, w, _) in points.items()}


def ordered_labels(value: Column, centres: dict, groups: list[str], ascending: bool = True) -> Column:
    """Rank of the nearest centre's cluster by its mean, 0-based, per group.

    One-dimensional nearest-centre clusters are intervals of the value, so
    their means are in the order of their centres and the rank is the centre
    index (or its mirror for a descending order). No aggregation or join is
    needed; every fitted cluster holds at least one row.
    """
    per_group = {}
    for g, cs in centres.items():
        idx = nearest_centre(value, cs)
        per_group[g] = idx if ascending else F.lit(max(len(cs) - 1, 0)) - idx
    return F.when(value.isNotNull(), _group_case(groups, per_group)).cast("int")


def order_clusters(
    df: DataFrame, cluster: str, target: str, ascending: bool = True, groups: list[str] | None = None
) -> DataFrame:
    """Replace arbitrary cluster labels by the 0-based rank of the cluster's mean target.

    For labels from another source than ``ordered_labels``. The cluster means
    are a few rows per group and are broadcast back; ties in the mean go to
    the lower old label.
    """
    groups = groups or []
    means = df.where(F.col(cluster).isNotNull()).groupBy(*groups, cluster).agg(F.avg(target).alias("_mean"))
    order = F.asc("_mean") if ascending else F.desc("_mean")
    w = Window.partitionBy(*groups).orderBy(order, F.asc(cluster)) if groups else Window.orderBy(order, F.asc(cluster))
    ranks = means.select(*groups, cluster, (F.row_number().over(w) - 1).cast("int").alias("_rank"))
    return df.join(F.broadcast(ranks), [*groups, cluster], "left").drop(cluster).withColumnRenamed("_rank", cluster)


def segment(
    df: DataFrame,
    metrics: dict[str, bool],
    k: int,
    groups: list[str] | None = None,
) -> DataFrame:
    """Cluster each metric and add ``<metric>_label`` ranked by cluster mean.

    ``metrics`` maps a column to ``True`` for ascending ranks (smallest mean
    gets 0) or ``False`` for descending. The metrics are stacked into one
    long column so all metrics and groups are fitted by the same few jobs;
    labels are then plain column expressions on ``df``.
    """
    groups = groups or []
    long = df.select(
        *groups,
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("_metric"), F.col(m).cast("double").alias("_v")) for m in metrics])
        ).alias("_p"),
    ).select(*groups, "_p._metric", "_p._v")
    centres = fit_kmeans_1d(long, "_v", k, [*groups, "_metric"])
    labels = []
    for m, ascending in metrics.items():
        mine = {g[:-1]: c for g, c in centres.items() if g[-1] == m}
        labels.append(ordered_labels(F.col(m).cast("double"), mine, groups, ascending).alias(f"{m}_label"))
    return df.select("*", *labels)


def all_time_rfm_segments(lines: DataFrame, k: int = 4) -> DataFrame:
    """All-time RFM with four ordered labels each, where the top label is best.

    Recency is ranked descending and frequency and billing ascending;
    ``overall`` is the sum of the three labels.
    """
    rfm = write_table(all_time_rfm(lines), fresh_output_dir(lines.sparkSession, "all_time_rfm"))
    seg = segment(rfm, {"recency": False, "frequency": True, "billing": True}, k)
    return seg.select(
        "customer",
        "recency",
        "frequency",
        "billing",
        "recency_label",
        "frequency_label",
        "billing_label",
        (F.col("recency_label") + F.col("frequency_label") + F.col("billing_label")).cast("int").alias("overall"),
    )


def rfm_scores(roster: DataFrame, segments: DataFrame) -> DataFrame:
    """Roster customers with history: their all-time labels, overall score and metrics."""
    return segments.join(roster.select("customer").distinct(), "customer").select(
        "customer",
        "recency_label",
        "frequency_label",
        "billing_label",
        "overall",
        "recency",
        "frequency",
        "billing",
    )


def seasonal_rfm_segments(rfm: DataFrame, k: int = 10) -> DataFrame:
    """Per season, ten ordered labels per metric over all lookback customers; 0 is best.

    Expects negated frequency and billing, so larger is worse for all three.
    """
    seg = segment(rfm, {"recency": True, "frequency": True, "billing": True}, k, groups=["season"])
    return seg.select(
        "season", "customer", "recency", "frequency", "billing", "recency_label", "frequency_label", "billing_label"
    )


def kmeans_elbow(df: DataFrame, value: str, ks=range(1, 10)) -> DataFrame:
    """Within-cluster sum of squares for each k, to choose the number of segments."""
    points = summarise_values(df, value, [], max(ks)).get(())
    rows = []
    if points is not None:
        x, w, within = points
        rows = [(int(k), optimal_partition(x, w, k)[1] + within) for k in ks]
    return df.sparkSession.createDataFrame(rows, "k int, sse double")


def describe_by_segment(seg: DataFrame, metrics: list[str], groups: list[str] | None = None) -> DataFrame:
    """Summary statistics of each metric within each of its clusters."""
    from cartwise.operators.profiling import describe_metrics

    groups = groups or []
    parts = []
    for m in metrics:
        d = describe_metrics(seg.select(*groups, F.col(f"{m}_label").alias("label"), m), [m], by=[*groups, "label"])
        parts.append(d)
    return reduce(DataFrame.unionByName, parts)


def score_profile(scored: DataFrame, score: str = "overall", metrics=("recency", "frequency", "billing")) -> DataFrame:
    """Mean of each metric per overall score."""
    return scored.groupBy(score).agg(
        F.count(F.lit(1)).alias("n_customers"), *[F.avg(m).alias(f"mean_{m}") for m in metrics]
    )


def segment_transitions(seg: DataFrame, seasons: list[int], metrics=("recency", "frequency", "billing")) -> DataFrame:
    """Customers moving from one label to another between consecutive seasons, per metric."""
    following = [F.when(F.col("season") == a, F.lit(b)) for a, b in zip(seasons, seasons[1:])]
    before = seg.select(
        "customer",
        F.col("season").alias("from_season"),
        F.coalesce(*following, F.lit(None).cast("int")).alias("to_season"),
        *[F.col(f"{m}_label").alias(f"_from_{m}") for m in metrics],
    )
    after = seg.select("customer", F.col("season").alias("to_season"), *[F.col(f"{m}_label").alias(f"_to_{m}") for m in metrics])
    moves = F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"_from_{m}").alias("from_label"), F.col(f"_to_{m}").alias("to_label"))
        for m in metrics
    ])
    keys = ["metric", "from_season", "to_season", "from_label", "to_label"]
    moved = before.join(after, ["customer", "to_season"]).select("from_season", "to_season", F.inline(moves))
    return moved.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_customers"))
