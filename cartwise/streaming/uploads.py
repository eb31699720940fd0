"""Submission checks on forecast files as they are uploaded.

Upload lines are read as a stream in upload order. Each micro-batch stores its
lines by upload day and checks the files it holds lines of, over all lines
stored for them. All lines of a file share its upload time, so only those days
are read. A file may be split over batches: its checks are reported once a
later upload has begun, or the stream has ended.

Each batch writes its own ``batch_id=N`` folders, which a replay overwrites.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cartwise.functions.columns import purchase_date
from cartwise.operators.evaluation import submission_checks
from cartwise.sources.tables import UPLOAD_SCHEMA
from cartwise.streaming.linestore import BATCH_BYTES

STORED_SCHEMA = T.StructType(
    [*UPLOAD_SCHEMA.fields, T.StructField("batch_id", T.LongType()), T.StructField("day", T.DateType())]
)


def read_upload_stream(spark: SparkSession, landing_glob: str, max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Upload lines arriving as parquet files, in micro-batches of up to ``max_bytes_per_trigger``.

    Every micro-batch reads all stored lines of its upload days, so a delivery
    of many files is taken at once.
    """
    return spark.readStream.schema(UPLOAD_SCHEMA).option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(landing_glob)


class UploadChecks:
    """Stored upload lines and the per-file check log."""

    def __init__(self, spark: SparkSession, root: str, min_rows: int):
        self.spark = spark
        self.lines_dir = os.path.join(root, "upload_lines")
        self.report_dir = os.path.join(root, "upload_checks")
        self.min_rows = min_rows

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store a batch's lines and check the files they belong to."""
        dated = batch.withColumn("day", purchase_date("uploaded_at"))
        dated.write.mode("overwrite").partitionBy("day").parquet(os.path.join(self.lines_dir, f"batch_id={batch_id}"))
        stored = self.spark.read.schema(STORED_SCHEMA).parquet(self.lines_dir).where(F.col("batch_id") <= batch_id)
        touched = stored.where(F.col("batch_id") == batch_id).groupBy("upload_id").agg(F.max("uploaded_at").alias("uploaded_at"))
        days = [r.day for r in dated.select("day").distinct().collect()]
        # (upload_id, line_no) identifies a line, so a file delivered twice counts once.
        lines = stored.where(F.col("day").isin(days)).dropDuplicates(["upload_id", "line_no"])
        report = submission_checks(lines.join(touched, "upload_id", "left_semi"), self.min_rows)
        report.join(touched, "upload_id").write.mode("overwrite").parquet(
            os.path.join(self.report_dir, f"batch_id={batch_id}")
        )

    def report(self, ended: bool = False) -> DataFrame:
        """Checks of every complete file; with ``ended``, the last upload is complete as well."""
        log = self.spark.read.parquet(self.report_dir)
        latest = log.groupBy("upload_id", "check").agg(
            F.max_by(F.struct("passed", "observed", "uploaded_at"), "batch_id").alias("_v")
        )
        newest = log.select(F.max("uploaded_at")).scalar()
        complete = F.lit(ended) | (F.col("_v.uploaded_at") < newest)
        return latest.where(complete).select("upload_id", "check", "_v.passed", "_v.observed")


def start_upload_checks(stream: DataFrame, checks: UploadChecks, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(checks.merge_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
