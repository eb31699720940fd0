"""Next-purchase-day regressors on the seasonal training table.

Least squares and a random forest are MLlib estimators; nearest neighbours
is :mod:`cartwise.operators.neighbours`. Every model predicts the label (days
from the earliest target day), rounded half to even to whole days. Fits are
seeded so runs repeat.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.columns import round_half_even
from cartwise.operators.neighbours import knn_regression


def _assemble(df: DataFrame, features: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol="features", handleInvalid="error").transform(
        df.select("customer", *features, F.col("label").cast("double"), "is_test")
    )


def _held_out_days(model, test: DataFrame, name: str) -> DataFrame:
    return model.transform(test).select(
        F.lit(name).alias("model"),
        "customer",
        F.col("label").cast("int").alias("label"),
        "raw_day",
        round_half_even("raw_day").cast("int").alias("predicted_day"),
    )


def linear_forecast(table: DataFrame, features: list[str]) -> DataFrame:
    """Least squares with intercept on scaled features; days of the held-out customers."""
    data = _assemble(table, features)
    train = data.where(~F.col("is_test"))
    model = LinearRegression(
        featuresCol="features", labelCol="label", predictionCol="raw_day", regParam=0.0, elasticNetParam=0.0,
        fitIntercept=True, standardization=False, solver="normal",
    ).fit(train)
    return _held_out_days(model, data.where(F.col("is_test")), "linear")


def forest_forecast(
    table: DataFrame, features: list[str], trees: int = 100, depth: int = 15, bins: int = 32, seed: int = 0
) -> DataFrame:
    """Random forest regression using all features at every split; days of the held-out customers."""
    data = _assemble(table, features)
    train = data.where(~F.col("is_test"))
    model = RandomForestRegressor(
        featuresCol="features", labelCol="label", predictionCol="raw_day", numTrees=trees, maxDepth=depth, maxBins=bins,
        featureSubsetStrategy="all", seed=seed, cacheNodeIds=True,
    ).fit(train)
    return _held_out_days(model, data.where(F.col("is_test")), "forest")


def knn_forecast(table: DataFrame, features: list[str], k: int = 7, approximate: bool = False) -> DataFrame:
    """Mean label of the k nearest training customers on scaled features, rounded."""
    data = _assemble(table, features).withColumn("features", vector_to_array("features"))
    train = data.where(~F.col("is_test")).select(F.col("customer").alias("tid"), "features", "label")
    test = data.where(F.col("is_test"))
    days = knn_regression(train, test.select(F.col("customer").alias("qid"), "features"), k, approximate=approximate)
    return test.join(days, test["customer"] == days["qid"]).select(
        F.lit("approx_knn" if approximate else "knn").alias("model"),
        "customer",
        F.col("label").cast("int").alias("label"),
        "raw_day",
        "predicted_day",
    )
