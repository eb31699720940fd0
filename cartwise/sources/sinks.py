"""Writers for result tables and forecast exports.

Results go to a folder the caller names, or to a fresh folder below the
session's ``spark.checkpoint.dir``, the shared location the cluster names
for durable intermediate data.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The session's shared durable folder (``spark.checkpoint.dir``)."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for results and checkpoints")
    return d


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run's output below the shared folder."""
    return os.path.join(shared_dir(spark), "cartwise", name, uuid.uuid4().hex)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a result table as parquet and return it read back from storage.

    Reading back cuts the lineage, so later steps and retries start from the
    written files.
    """
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_folders(df: DataFrame, path: str, partition_by: list[str], mode: str = "errorifexists", open_files: int = 64) -> None:
    """Write a table split into folders without sorting its rows by folder first.

    Each task keeps a file open per folder; only rows of more than
    ``open_files`` folders are sorted.
    """
    conf, writers = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(writers)
    conf.set(writers, str(open_files))
    try:
        df.write.mode(mode).partitionBy(*partition_by).parquet(path)
    finally:
        conf.set(writers, before)


def forecast_json(df: DataFrame) -> DataFrame:
    """Forecast rows as JSON text with ISO dates and explicit nulls.

    ``date`` is written as ``yyyy-MM-ddT00:00:00.000``; null fields are kept
    as ``null`` rather than left out.
    """
    date_text = F.date_format(F.col("date").cast("timestamp_ntz"), "yyyy-MM-dd'T'HH:mm:ss.SSS")
    rec = F.struct(F.col("customer").cast("string").alias("customer"), date_text.alias("date"), F.col("billing").cast("double").alias("billing"))
    return df.withColumn("json", F.to_json(rec, {"ignoreNullFields": "false"}))


def export_forecasts_json(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write forecasts as JSON Lines (one record per line), one folder per partition value."""
    date_text = F.date_format(F.col("date").cast("timestamp_ntz"), "yyyy-MM-dd'T'HH:mm:ss.SSS")
    out = df.select(*(partition_by or []), "customer", date_text.alias("date"), F.col("billing").cast("double"))
    w = out.write.mode("errorifexists").option("ignoreNullFields", "false")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.json(path)
