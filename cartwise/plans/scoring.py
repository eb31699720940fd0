"""Jobs over uploaded forecast files: parsing, scoring, checks and export."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators import evaluation as E
from cartwise.sources import sinks
from cartwise.sources.tables import (
    distinct_roster,
    parse_uploads,
    read_next_purchases,
    read_table,
    read_uploads,
)

CALIBRATION_ORIGIN = dt.date(2018, 11, 1)


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_uploads(read_uploads(spark, tables_dir))


def _first_uploads(uploads: DataFrame, n: int) -> list[int]:
    """The ``n`` smallest upload ids (a handful of values)."""
    return [r[0] for r in uploads.select("upload_id").distinct().orderBy("upload_id").limit(n).collect()]


def parse_forecast_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed forecasts (customer, day, spend) from raw upload lines."""
    return _parsed(spark, tables_dir).select("upload_id", "model", "line_no", "customer", "date", "billing")


def export_forecasts_json(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every upload as JSON Lines, one folder per upload, and return the
    records as (upload_id, line_no, json)."""
    parsed = _parsed(spark, tables_dir)
    out = output_dir or sinks.fresh_output_dir(spark, "export_forecasts_json")
    sinks.export_forecasts_json(parsed, out, partition_by=["upload_id"])
    return sinks.forecast_json(parsed).select("upload_id", "line_no", "json")


def forecast_errors(spark: SparkSession, tables_dir: str, upload_id: int | None = None) -> DataFrame:
    """Truth and one upload paired on customer with day and spend differences."""
    parsed = _parsed(spark, tables_dir)
    u = upload_id if upload_id is not None else _first_uploads(parsed, 1)[0]
    forecast = parsed.where(F.col("upload_id") == F.lit(u))
    return E.forecast_errors(read_next_purchases(spark, tables_dir), forecast)


def upload_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tolerance score of every uploaded file."""
    return E.upload_scores(read_next_purchases(spark, tables_dir), _parsed(spark, tables_dir))


def strict_upload_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score uploads that have a forecast for each roster customer in the truth table, and refuse the others."""
    roster = distinct_roster(read_table(spark, tables_dir, "roster"))
    purchases = read_table(spark, tables_dir, "next_purchases").join(roster, "customer", "left_semi")
    first = purchases.groupBy("customer").agg(F.min(F.struct("date", F.col("billing").isNull().alias("none"), "billing")).alias("p"))
    truth = first.select("customer", F.to_date("p.date").alias("date"), "p.billing")
    return E.strict_upload_scores(truth, _parsed(spark, tables_dir))


def model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Models ranked by the score of their latest upload."""
    return E.model_leaderboard(read_next_purchases(spark, tables_dir), _parsed(spark, tables_dir))


def positional_upload_agreement(
    spark: SparkSession, tables_dir: str, a: int | None = None, b: int | None = None, one_sided: bool = False
) -> DataFrame:
    """Two uploads compared line by line by position, ignoring customers."""
    parsed = _parsed(spark, tables_dir)
    if a is None or b is None:
        a, b = _first_uploads(parsed, 2)
    pa = parsed.where(F.col("upload_id") == F.lit(a))
    pb = parsed.where(F.col("upload_id") == F.lit(b))
    return E.positional_agreement(pa, pb, "line_no", one_sided=one_sided)


def score_input_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per upload, whether it and the truth table can be scored together."""
    return E.score_input_checks(read_next_purchases(spark, tables_dir), read_uploads(spark, tables_dir))


def upload_missing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing cells per column in each upload."""
    return E.missing_cells(read_uploads(spark, tables_dir))


def upload_calibration_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line of forecast day on true day per upload."""
    return E.upload_calibration_lines(
        read_next_purchases(spark, tables_dir), _parsed(spark, tables_dir), CALIBRATION_ORIGIN
    )


def _roster_size(spark: SparkSession, tables_dir: str):
    return distinct_roster(read_table(spark, tables_dir, "roster")).select(F.count(F.lit(1))).scalar()


def submission_check_and_export(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the five submission rules on every upload and export the uploads
    that pass all of them as JSON records."""
    raw = read_uploads(spark, tables_dir)
    report = E.submission_checks(raw, _roster_size(spark, tables_dir))
    out = output_dir or sinks.fresh_output_dir(spark, "submission_check_and_export")
    report_table = sinks.write_table(report, os.path.join(out, "report"))
    passing = report_table.groupBy("upload_id").agg(F.min(F.col("passed").cast("int")).alias("_ok")).where("_ok = 1")
    accepted = parse_uploads(raw).join(passing.select("upload_id"), "upload_id", "left_semi")
    sinks.export_forecasts_json(accepted, os.path.join(out, "accepted"), partition_by=["upload_id"])
    return report_table
