"""Jobs that train next-purchase models on the purchase lines alone: back-tests and a roster submission."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.functions.columns import date_literal, days_between
from cartwise.operators import evaluation as E
from cartwise.operators import next_day as N
from cartwise.operators.baskets import dated_baskets
from cartwise.operators.features import train_test_split
from cartwise.operators.forecast import history_lines
from cartwise.operators.seasons import past_seasons, season_rows
from cartwise.plans.forecasting import HISTORY_END
from cartwise.sources import sinks
from cartwise.sources.tables import distinct_roster, read_lines, read_seasons, read_table

MODELS = ["baseline", "linear", "forest", "knn"]


def seasonal_forecast_backtest_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact-day accuracy of each model and the baseline at every past season's cutoff, on the same customers.

    Scored are the customers with a basket both before and after the cutoff.
    """
    seasons = read_seasons(spark, tables_dir)
    past = past_seasons(seasons)
    cutoffs = {r["season"]: r["cutoff"] for r in season_rows(seasons) if r["season"] in past}
    days = [day for cutoff in cutoffs.values() for day in (N.learning_day(cutoff), cutoff)]
    grid = spark.createDataFrame([(s, m) for s in cutoffs for m in MODELS], "season int, model string")
    if not cutoffs:
        return grid.selectExpr("*", "0L hits", "0L n", "0D accuracy")
    state = N.purchase_state(dated_baskets(read_lines(spark, tables_dir)), days)
    state = sinks.write_table(state, sinks.fresh_output_dir(spark, "purchase_state"))
    found = []
    for season, cutoff in cutoffs.items():
        now = state.where((F.col("as_of") == date_literal(cutoff)) & F.col("next").isNotNull())
        wanted = now.select("customer", *N.FEATURES, days_between("next", "as_of").alias("label"))
        by_model = N.days_by_model(N.training_rows(state, cutoff), wanted).unionByName(N.baseline_days(now))
        found.append(by_model.withColumn("season", F.lit(season)))
    scored = E.exact_day_accuracy(reduce(DataFrame.unionByName, found), by=["season", "model"]).select("season", "model", "hits", "n")
    # A model without training rows forecasts nothing, which misses every customer that the baseline is scored on.
    baseline = scored.where("model = 'baseline'").select("season", F.col("n").alias("n_all"))
    result = grid.join(F.broadcast(scored), ["season", "model"], "left").join(F.broadcast(baseline), "season", "left")
    hits, n = F.coalesce("hits", F.lit(0)).cast("bigint"), F.coalesce("n_all", F.lit(0)).cast("bigint")
    return result.select("season", "model", hits.alias("hits"), n.alias("n"), F.try_divide(hits.cast("double"), n).alias("accuracy"))


def model_roster_submission(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Forecast every roster customer with the model that does best on customers it was not trained on.

    Writes the accuracy of each model, the forecast, its submission checks and,
    if these pass, JSON records. Spend is the customer's mean basket value.
    Customers without history get the mean day and spend of the others.
    """
    out = output_dir or sinks.fresh_output_dir(spark, "model_roster_submission")
    baskets = dated_baskets(history_lines(read_lines(spark, tables_dir), HISTORY_END))
    state = sinks.write_table(N.purchase_state(baskets, [N.learning_day(HISTORY_END), HISTORY_END]), os.path.join(out, "state"))
    known = train_test_split(N.training_rows(state, HISTORY_END))
    tried = N.days_by_model(known.where("not is_test").drop("is_test"), known.where("is_test").drop("is_test"))
    report = sinks.write_table(E.exact_day_accuracy(tried, by=["model"]), os.path.join(out, "models"))
    best = report.orderBy(F.desc("accuracy"), "model").first()

    roster = distinct_roster(read_table(spark, tables_dir, "roster"))
    now = state.where(F.col("as_of") == date_literal(HISTORY_END)).join(roster, "customer", "left_semi")
    wanted = now.select("customer", *N.FEATURES, F.lit(0).alias("label"))
    days = N.days_by_model(known.drop("is_test"), wanted, [best["model"]] if best else None).select("customer", "predicted_day")
    forecast = sinks.write_table(now.select("customer", "spend").join(days, "customer", "left"), os.path.join(out, "days"))
    typical = forecast.agg(F.avg("predicted_day").alias("day"), F.avg("spend").alias("spend")).first()
    day = F.coalesce("predicted_day", F.lit(round(typical["day"] or 1)))
    table = roster.join(forecast, "customer", "left").select(
        "customer", F.date_add(date_literal(HISTORY_END), day.cast("int")).alias("date"), F.coalesce("spend", F.lit(typical["spend"] or 0.0)).alias("billing")
    )
    table = sinks.write_table(table, os.path.join(out, "table"))
    checks = sinks.write_table(E.check_submission(table, roster.count()), os.path.join(out, "checks"))
    if checks.where(~F.col("passed")).isEmpty():
        sinks.export_forecasts_json(table, os.path.join(out, "json"))
    return table
