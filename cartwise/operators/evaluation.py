"""Scoring, validation and calibration of next-purchase forecasts.

A forecast hits when its day equals the true day and its spend is within a
tolerance (10 euros by default, limit included) of the true spend. Scores
divide hits by the number of truth rows; repeated customers on either side
multiply pairs, as an equi-join does, so a score above 1 is possible.

Checks return a ``(check, passed, observed)`` table so they can be compared
and stored; :func:`raise_on_failure` turns a failed check into an error.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.columns import date_literal, days_between, round_half_even, strip_spaces, within_tolerance

REQUIRED_COLUMNS = ("customer", "date", "billing")


def forecast_errors(truth: DataFrame, forecast: DataFrame) -> DataFrame:
    """Full outer pairing of truth and forecast rows on customer with day and spend differences."""
    t = truth.select(F.col("customer").alias("_ct"), F.col("date").alias("date_true"), F.col("billing").alias("billing_true"))
    p = forecast.select(F.col("customer").alias("_cp"), F.col("date").alias("date_pred"), F.col("billing").alias("billing_pred"))
    j = t.join(p, F.col("_ct") == F.col("_cp"), "full_outer")
    return j.select(
        F.coalesce("_ct", "_cp").alias("customer"),
        "date_true",
        "date_pred",
        "billing_true",
        "billing_pred",
        days_between("date_true", "date_pred").alias("delta_days"),
        (F.col("billing_true") - F.col("billing_pred")).alias("delta_billing"),
    )


def hit(day_true, day_pred, billing_true, billing_pred, tol: float = 10.0, one_sided: bool = False):
    """Same non-null day and spend within ``tol``; ``one_sided`` only bounds over-forecasts."""
    same_day = F.coalesce(F.col(day_true) == F.col(day_pred), F.lit(False))
    if one_sided:
        close = F.coalesce(F.col(billing_pred) - F.col(billing_true) <= F.lit(float(tol)), F.lit(False))
    else:
        close = within_tolerance(billing_true, billing_pred, tol)
    return same_day & close


def tolerance_score(truth: DataFrame, forecast: DataFrame, tol: float = 10.0) -> DataFrame:
    """Hits, truth rows and their ratio for one forecast table."""
    n = truth.select(F.count(F.lit(1))).scalar()
    t = truth.select(F.col("customer"), F.col("date").alias("_dt"), F.col("billing").alias("_bt"))
    p = forecast.select(F.col("customer"), F.col("date").alias("_dp"), F.col("billing").alias("_bp"))
    hits = t.join(p, "customer").agg(F.count_if(hit("_dt", "_dp", "_bt", "_bp", tol)).alias("hits"))
    return hits.select(
        F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
        n.alias("n"),
        F.try_divide(F.col("hits").cast("double"), n).alias("score"),
    )


def upload_scores(truth: DataFrame, uploads: DataFrame, tol: float = 10.0) -> DataFrame:
    """Tolerance score of every uploaded file, all files in one join.

    ``uploads`` are parsed lines (upload_id, model, customer, date, billing).
    """
    n = truth.select(F.count(F.lit(1))).scalar()
    t = truth.select("customer", F.col("date").alias("_dt"), F.col("billing").alias("_bt"))
    files = uploads.select("upload_id", "model").distinct()
    pairs = uploads.select("upload_id", "customer", F.col("date").alias("_dp"), F.col("billing").alias("_bp")).join(
        t, "customer"
    )
    hits = pairs.groupBy("upload_id").agg(F.count_if(hit("_dt", "_dp", "_bt", "_bp", tol)).alias("hits"))
    return files.join(hits, "upload_id", "left").select(
        "upload_id",
        "model",
        F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
        n.cast("bigint").alias("n"),
        F.try_divide(F.coalesce("hits", F.lit(0)).cast("double"), n).alias("score"),
    )


def strict_upload_scores(truth: DataFrame, uploads: DataFrame, tol: float = 10.0) -> DataFrame:
    """Score only the files that have as many forecasts as there are truth rows.

    ``truth`` has one row per customer. Forecasts for other customers are
    ignored; repeated ones all count, so they make a file too long. Files that
    are refused have no hits and no score.
    """
    n = truth.select(F.count(F.lit(1))).scalar()
    t = truth.select(F.col("customer").alias("_ct"), F.col("date").alias("_dt"), F.col("billing").alias("_bt"))
    pairs = uploads.join(t, F.col("customer") == F.col("_ct"), "left")
    files = pairs.groupBy("upload_id").agg(
        F.min("model").alias("model"), F.count("_ct").alias("n_forecast"), F.count_if(hit("_dt", "date", "_bt", "billing", tol)).alias("_hits")
    ).withColumns({"n_truth": n, "accepted": F.col("n_forecast") == n})
    hits = F.when(F.col("accepted"), F.col("_hits"))
    return files.select(
        "upload_id", "model", "n_truth", "n_forecast", "accepted", hits.alias("hits"), F.try_divide(hits.cast("double"), "n_truth").alias("score")
    )


def latest_uploads(uploads: DataFrame) -> DataFrame:
    """The latest file per model: greatest upload time, ties to the larger id."""
    files = uploads.select("upload_id", "model", "uploaded_at").distinct()
    return files.groupBy("model").agg(F.max_by("upload_id", F.struct("uploaded_at", "upload_id")).alias("upload_id"))


def model_leaderboard(truth: DataFrame, uploads: DataFrame, tol: float = 10.0) -> DataFrame:
    """Models ranked by the score of their latest uploaded file."""
    latest = latest_uploads(uploads)
    scores = upload_scores(truth, uploads.join(latest, ["model", "upload_id"], "left_semi"), tol)
    w = Window.orderBy(F.desc("score"), F.asc("model"))
    return scores.select(
        "model", "upload_id", "hits", "score", F.row_number().over(w).cast("int").alias("position")
    )


def positional_agreement(
    a: DataFrame, b: DataFrame, position: str = "line_no", tol: float = 10.0, one_sided: bool = False
) -> DataFrame:
    """Compare two forecast tables row by row on a position column, ignoring customers.

    ``n`` is the row count of ``a``; accuracy is rounded half to even to two decimals.
    """
    n = a.select(F.count(F.lit(1))).scalar()
    pa = a.select(F.col(position).alias("_pos"), F.col("date").alias("_da"), F.col("billing").alias("_ba"))
    pb = b.select(F.col(position).alias("_pos"), F.col("date").alias("_db"), F.col("billing").alias("_bb"))
    hits = pa.join(pb, "_pos").agg(F.count_if(hit("_da", "_db", "_ba", "_bb", tol, one_sided)).alias("hits"))
    return hits.select(
        F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
        n.cast("bigint").alias("n"),
        round_half_even(F.try_divide(F.coalesce("hits", F.lit(0)).cast("double"), n), 2).alias("accuracy"),
    )


def _check_rows(per: DataFrame, checks: list[tuple[str, object, object]], by: str = "upload_id") -> DataFrame:
    """One row per file and check, from one row per file."""
    rows = [
        F.struct(
            F.lit(name).alias("check"),
            F.coalesce(passed, F.lit(False)).alias("passed"),
            observed.cast("bigint").alias("observed"),
        )
        for name, passed, observed in checks
    ]
    return per.select(by, F.inline(F.array(*rows)))


def score_input_checks(truth: DataFrame, uploads: DataFrame, data_columns=REQUIRED_COLUMNS) -> DataFrame:
    """Per upload: required columns on both sides, equal column counts, equal row counts."""
    n_truth = truth.select(F.count(F.lit(1))).scalar()
    have = all(c in truth.columns for c in REQUIRED_COLUMNS) and all(c in data_columns for c in REQUIRED_COLUMNS)
    n_cols_truth = len([c for c in truth.columns])
    per = uploads.groupBy("upload_id").agg(F.count(F.lit(1)).alias("_lines"))
    return _check_rows(
        per,
        [
            ("columns", F.lit(have), F.lit(len(REQUIRED_COLUMNS))),
            ("column_count", F.lit(n_cols_truth == len(data_columns)), F.lit(len(data_columns))),
            ("row_count", F.col("_lines") == n_truth, F.col("_lines")),
        ],
    )


def missing_cells(uploads: DataFrame) -> DataFrame:
    """Per upload, lines with an empty customer, date or billing (``NaN`` counts for billing)."""

    def empty(c):
        return F.coalesce(strip_spaces(c) == "", F.lit(True))

    return uploads.groupBy("upload_id").agg(
        F.count_if(empty("customer")).alias("missing_customer"),
        F.count_if(empty("date")).alias("missing_date"),
        F.count_if(empty("billing") | (strip_spaces("billing") == "NaN")).alias("missing_billing"),
    ).withColumn(
        "passed", (F.col("missing_customer") + F.col("missing_date") + F.col("missing_billing")) == 0
    )


def submission_checks(forecasts: DataFrame, min_rows, data_columns=REQUIRED_COLUMNS, by: str | None = "upload_id") -> DataFrame:
    """The five submission rules per file, in order.

    columns: customer, date and billing present; three_columns: exactly those;
    not_empty; min_rows: at least ``min_rows`` lines; unique_customers: as
    many distinct customer texts (null counted as one id) as lines. With
    ``by=None`` the whole table is one file, so an empty table still gets
    its (failing) rows.
    """
    have = all(c in data_columns for c in REQUIRED_COLUMNS)
    cust = F.col("customer") if "customer" in forecasts.columns else F.lit(None).cast("string")
    aggs = [
        F.count(F.lit(1)).alias("_lines"),
        F.count_distinct(cust).alias("_distinct"),
        F.coalesce(F.max(cust.isNull().cast("int")), F.lit(0)).alias("_has_null"),
    ]
    per = forecasts.groupBy(by).agg(*aggs) if by else forecasts.agg(*aggs).withColumn("_file", F.lit(0))
    distinct_ids = F.col("_distinct") + F.col("_has_null")
    min_rows_col = min_rows if not isinstance(min_rows, (int, float)) else F.lit(int(min_rows))
    report = _check_rows(
        per,
        [
            ("columns", F.lit(have), F.lit(len(REQUIRED_COLUMNS))),
            ("three_columns", F.lit(len(data_columns) == 3 and have), F.lit(len(data_columns))),
            ("not_empty", F.col("_lines") > 0, F.col("_lines")),
            ("min_rows", F.col("_lines") >= min_rows_col, F.col("_lines")),
            ("unique_customers", distinct_ids == F.col("_lines"), distinct_ids),
        ],
        by or "_file",
    )
    return report if by else report.drop("_file")


def check_submission(forecast: DataFrame, min_rows: int) -> DataFrame:
    """The submission rules for a single forecast table."""
    return submission_checks(forecast, min_rows, tuple(forecast.columns), by=None)


def raise_on_failure(report: DataFrame) -> None:
    """Raise ``ValueError`` naming the first failed check of a report."""
    failed = report.where(~F.col("passed")).limit(1).collect()
    if failed:
        raise ValueError(f"check failed: {failed[0]['check']} (observed {failed[0]['observed']})")


def calibration_lines(pairs: DataFrame, x: str, y: str, by: list[str]) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` per group: slope, intercept and pair count.

    Both are null with fewer than two pairs or when all ``x`` are equal.
    """
    valid = pairs.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    agg = valid.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(F.col(y).cast("double"), F.col(x).cast("double")).alias("slope"),
        F.regr_intercept(F.col(y).cast("double"), F.col(x).cast("double")).alias("intercept"),
        F.var_pop(F.col(x).cast("double")).alias("_vx"),
    )
    ok = (F.col("n") >= 2) & (F.col("_vx") > 0)
    return agg.select(
        *by, F.col("n").cast("bigint"), F.when(ok, F.col("slope")).alias("slope"), F.when(ok, F.col("intercept")).alias("intercept")
    )


def upload_calibration_lines(truth: DataFrame, uploads: DataFrame, origin) -> DataFrame:
    """Least-squares line of forecast day on true day per uploaded file (days since ``origin``)."""
    t = truth.select("customer", F.col("date").alias("_dt"))
    p = uploads.select("upload_id", "customer", F.col("date").alias("_dp"))
    o = date_literal(origin)
    pairs = p.join(t, "customer").select(
        "upload_id", days_between("_dt", o).alias("x"), days_between("_dp", o).alias("y")
    )
    files = uploads.select("upload_id").distinct()
    lines = calibration_lines(pairs, "x", "y", ["upload_id"])
    return files.join(lines, "upload_id", "left").select(
        "upload_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "slope", "intercept"
    )


def exact_day_accuracy(days: DataFrame, label: str = "label", day: str = "predicted_day", by: list[str] | None = None) -> DataFrame:
    """Share of rows whose whole day equals the label, with the row count."""
    return days.groupBy(*(by or [])).agg(
        F.count_if(F.col(label) == F.col(day)).alias("hits"), F.count(F.lit(1)).alias("n")
    ).withColumn("accuracy", F.try_divide(F.col("hits").cast("double"), F.col("n")))


def forecast_in_force(purchases: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Each customer's first purchase with the forecast that was in force then, whatever model made it.

    That is the one uploaded last before the purchase; equal times go by upload
    and line. ``purchases`` has the time of purchase in ``date``. Without a
    forecast the columns taken from it are null.
    """
    first = purchases.groupBy("customer").agg(F.min("date").alias("purchased_at"))
    earlier = forecasts.where(F.col("date").isNotNull()).join(first, "customer").where(F.col("uploaded_at") < F.col("purchased_at"))
    # The greatest row is found before and after the shuffle, so a customer with very many forecasts needs no sort.
    latest = F.max(F.struct("uploaded_at", "upload_id", "line_no", "model", "date", "billing")).alias("f")
    found = first.join(earlier.groupBy("customer").agg(latest), "customer", "left")
    return found.select(
        "customer", "purchased_at", "f.upload_id", "f.model", F.col("f.date").alias("forecast_date"), F.col("f.billing").alias("forecast_billing"),
        days_between("purchased_at", "f.date").alias("delta_days"),
    )
