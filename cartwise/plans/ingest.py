"""Batch load of raw purchase lines into a clean, typed lines table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cartwise.sources import sinks
from cartwise.sources.tables import LINE_KEY, by_transaction, read_lines, read_lines_csv
from cartwise.streaming.linestore import distinct_lines, validate


def ingest_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Validate, deduplicate and write lines; return the clean table as written.

    Rows missing customer, timestamp, product or billing are written with a
    reason to ``quarantine``; valid copies of one line (equal in everything
    but ``loaded_at``) are kept once with their earliest load time in
    ``lines``. Lines are compared within their transaction, so a heavy customer
    is spread by its transactions.
    """
    valid, bad = validate(lines)
    sinks.write_table(bad, os.path.join(output_dir, "quarantine"))
    return sinks.write_table(distinct_lines(by_transaction(valid)), os.path.join(output_dir, "lines"))


def ingest_basket_lines(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load the lines table with its declared schema into a clean lines table."""
    out = output_dir or sinks.fresh_output_dir(spark, "ingest_basket_lines")
    return ingest_lines(read_lines(spark, tables_dir), out)


def import_purchase_csv(spark: SparkSession, path: str) -> DataFrame:
    """Purchase lines from published CSV files, typed; one row per record, repeats kept."""
    return read_lines_csv(spark, path).select(*LINE_KEY)
