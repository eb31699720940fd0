"""Model jobs: the seasonal training table, split, scaling, correlation,
the three next-day regressors and their comparison."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators import cadence as C
from cartwise.operators import evaluation as E
from cartwise.operators import features as FT
from cartwise.operators import models as M
from cartwise.operators import seasons as S
from cartwise.plans import seasonal as seasonal_jobs
from cartwise.sources import sinks
from cartwise.sources.tables import distinct_roster, read_lines, read_next_purchases, read_seasons, read_table


def seasonal_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-customer seasonal labels, metrics, cadence, return gap and next-day label.

    The table feeds several fits, so it is written once below the shared
    folder and read back, which also cuts its long lineage.
    """
    lines, seasons = read_lines(spark, tables_dir), read_seasons(spark, tables_dir)
    all_seasons = S.season_list(seasons)
    panel = seasonal_jobs.seasonal_rfm_panel(spark, tables_dir)
    table = FT.training_table(
        panel,
        C.cadence_features(lines, seasons),
        S.next_purchase_gap(lines, seasons),
        read_next_purchases(spark, tables_dir),
        all_seasons,
    )
    return sinks.write_table(table, sinks.fresh_output_dir(spark, "seasonal_training_table"))


def _split_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.train_test_split(seasonal_training_table(spark, tables_dir))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster customers assigned to training or test by a seeded hash."""
    roster = distinct_roster(read_table(spark, tables_dir, "roster"))
    return FT.train_test_split(roster).select("customer", "is_test")


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training-table features centred and scaled with training-row statistics."""
    table = _split_table(spark, tables_dir)
    return FT.standardize(table, FT.feature_columns(table))


def training_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every pair of features and the label, as long rows.

    MLlib computes the matrix in one distributed pass; only the matrix
    reaches the driver. A constant column gives null correlations.
    """
    table = seasonal_training_table(spark, tables_dir)
    cols = FT.feature_columns(table) + ["label"]
    vec = VectorAssembler(inputCols=cols, outputCol="v").transform(table.select(*[F.col(c).cast("double") for c in cols]))
    matrix = Correlation.corr(vec, "v", "pearson").first()[0].toArray()
    rows = [
        (a, b, None if matrix[i, j] != matrix[i, j] else float(matrix[i, j]))
        for i, a in enumerate(cols)
        for j, b in enumerate(cols)
    ]
    return spark.createDataFrame(rows, "col_a string, col_b string, r double")


def _scaled(spark: SparkSession, tables_dir: str):
    table = _split_table(spark, tables_dir)
    feats = FT.feature_columns(table)
    scaled = FT.standardize(table, feats)
    return sinks.write_table(scaled, sinks.fresh_output_dir(spark, "scaled_training_table")), feats


def _with_accuracy(days: DataFrame) -> DataFrame:
    """Held-out days with the number of rows and the share of exactly right days, the same on every row."""
    days = sinks.write_table(days, sinks.fresh_output_dir(days.sparkSession, "held_out_days"))
    total = E.exact_day_accuracy(days).first()
    return days.withColumns({"n_test": F.lit(total["n"]), "accuracy": F.lit(total["accuracy"])})


def linear_next_day_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares days of the held-out customers, with the share of exact hits."""
    return _with_accuracy(M.linear_forecast(*_scaled(spark, tables_dir)))


def forest_next_day_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random-forest days (100 trees) of the held-out customers, with the share of exact hits."""
    return _with_accuracy(M.forest_forecast(*_scaled(spark, tables_dir)))


def knn_next_day_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days of the held-out customers from their seven nearest training customers."""
    return M.knn_forecast(*_scaled(spark, tables_dir), 7)


def approx_knn_next_day_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As the seven-nearest model, from an index of all training customers where there are many."""
    return M.knn_forecast(*_scaled(spark, tables_dir), 7, approximate=True)


def _all_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    scaled, feats = _scaled(spark, tables_dir)
    return reduce(DataFrame.unionByName, [M.linear_forecast(scaled, feats), M.forest_forecast(scaled, feats), M.knn_forecast(scaled, feats, 7)])


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact-day accuracy of the three models on the held-out customers, with n."""
    return E.exact_day_accuracy(_all_models(spark, tables_dir), by=["model"])


def model_calibration_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line of each model's day on the actual day."""
    return E.calibration_lines(_all_models(spark, tables_dir), "label", "predicted_day", ["model"])
