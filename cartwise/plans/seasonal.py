"""Seasonal jobs: window tagging, return gaps, cohorts, RFM metrics,
segments and the seasonal panel, plus all-time RFM statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators import affinity as A
from cartwise.operators import cadence as C
from cartwise.operators import profiling as P
from cartwise.operators import retention as R
from cartwise.operators import seasons as S
from cartwise.operators import segments as G
from cartwise.sources import sinks
from cartwise.sources.tables import distinct_roster, read_lines, read_seasons, read_table

# Fixed-width bins of the all-time metrics: (low, high, width).
RFM_BINS = {
    "recency": (0.0, 890.0, 10.0),
    "frequency": (0.0, 180.0, 10.0),
    "billing": (0.0, 21000.0, 1000.0),
}
METRICS = ["recency", "frequency", "billing"]


def _inputs(spark: SparkSession, tables_dir: str):
    return read_lines(spark, tables_dir), read_seasons(spark, tables_dir)


def _roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_roster(read_table(spark, tables_dir, "roster"))


def lookback_window_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines tagged with each season whose lookback holds their day."""
    return S.lookback_window(*_inputs(spark, tables_dir))


def horizon_window_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines tagged with each season whose horizon holds their day."""
    return S.horizon_window(*_inputs(spark, tables_dir))


def next_purchase_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season and customer, days from last lookback to first horizon purchase."""
    return S.next_purchase_gap(*_inputs(spark, tables_dir))


def returning_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster customers who came back in every past season."""
    lines, seasons = _inputs(spark, tables_dir)
    return S.returning_cohort(lines, seasons, _roster(spark, tables_dir))


def returning_rate_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season, lookback customers that came back, and their share."""
    return S.returning_rate_by_season(*_inputs(spark, tables_dir))


def seasonal_rfm_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season and lookback customer: recency, negated frequency and billing."""
    return S.seasonal_rfm(*_inputs(spark, tables_dir), negate=True)


def metric_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort customers' seasonal metrics, one column per metric and season."""
    lines, seasons = _inputs(spark, tables_dir)
    return S.metric_by_season(lines, seasons, _roster(spark, tables_dir))


def cadence_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans back to the six previous purchase days and gap statistics."""
    return C.cadence_features(*_inputs(spark, tables_dir))


def _segments(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    rfm = sinks.write_table(S.seasonal_rfm(*_inputs(spark, tables_dir), negate=True), sinks.fresh_output_dir(spark, "seasonal_rfm"))
    return G.seasonal_rfm_segments(rfm, k)


def seasonal_rfm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season, ten ordered clusters per metric over lookback customers."""
    return _segments(spark, tables_dir)


def seasonal_rfm_panel(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Wide per-customer panel of seasonal metrics, labels and overall scores
    for the returning cohort that is also active in every lookback."""
    lines, seasons = _inputs(spark, tables_dir)
    all_seasons = S.season_list(seasons)
    # Lines are tagged and summed once; both the segments and the cohort come from the stored totals.
    totals = sinks.write_table(S.season_totals(lines, seasons), sinks.fresh_output_dir(spark, "season_totals"))
    seg = G.seasonal_rfm_segments(S.rfm_of_totals(totals), k).withColumn(
        "overall", (F.col("recency_label") + F.col("frequency_label") + F.col("billing_label")).cast("int")
    )
    returned = S.returning_customers(totals.withColumnRenamed("first_day", "next_day"), all_seasons[:-1])
    cohort = _roster(spark, tables_dir).join(returned, "customer", "left_semi")
    cols = ["recency", "frequency", "billing", "recency_label", "frequency_label", "billing_label", "overall"]
    wide = S.wide_by_season(seg.join(cohort, "customer", "left_semi"), all_seasons, cols, require_all=True)
    order = [f"{c}_{s}" for s in all_seasons for c in cols]
    return wide.select("customer", *order)


def describe_rfm_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of each seasonal metric within each of its clusters."""
    seg = _segments(spark, tables_dir)
    return G.describe_by_segment(seg, METRICS, groups=["season"])


def rfm_score_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean all-time recency, frequency and spend per overall RFM score."""
    lines = read_lines(spark, tables_dir)
    return G.score_profile(G.all_time_rfm_segments(lines))


def segment_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers moving between seasonal labels from one season to the next."""
    _, seasons = _inputs(spark, tables_dir)
    seg = _segments(spark, tables_dir)
    return G.segment_transitions(seg, S.season_list(seasons))


def all_time_rfm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time RFM in four ordered clusters each, with an overall score."""
    return G.all_time_rfm_segments(read_lines(spark, tables_dir))


def roster_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time RFM labels and overall score of the roster customers with history."""
    segments = G.all_time_rfm_segments(read_lines(spark, tables_dir))
    return G.rfm_scores(_roster(spark, tables_dir), segments)


def kmeans_elbow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within-cluster sum of squares of all-time recency for k = 1..9."""
    rfm = G.all_time_rfm(read_lines(spark, tables_dir))
    return G.kmeans_elbow(rfm, "recency", range(1, 10))


def describe_rfm_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics with interpolated quartiles of all-time RFM."""
    return P.describe_metrics(G.all_time_rfm(read_lines(spark, tables_dir)), METRICS)


def rfm_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed-width histograms of all-time recency, frequency and spend."""
    rfm = G.all_time_rfm(read_lines(spark, tables_dir))
    return P.metric_histograms(rfm, RFM_BINS)


def approx_rfm_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketched quartiles of all-time recency, frequency and spend."""
    return P.approx_quantiles(G.all_time_rfm(read_lines(spark, tables_dir)), METRICS)


def churn_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lookback customer's probability of not returning within the horizon, learned from earlier seasons."""
    lines, seasons = _inputs(spark, tables_dir)
    history = sinks.write_table(R.return_history(lines, seasons), sinks.fresh_output_dir(spark, "return_history"))
    return R.churn_risk(history, seasons)


def chain_share_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each chain's share of spend and of customers in every season's lookback."""
    return A.chain_share_by_season(*_inputs(spark, tables_dir))
