"""Keep intermediate tables where a lost executor can't take them along."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartwise.sources.sinks import fresh_output_dir, write_table


def stored(table: DataFrame) -> DataFrame:
    """Write the table to a new shared folder and read it back; this computes it once and cuts its lineage."""
    return write_table(table, fresh_output_dir(table.sparkSession, "llm"))
