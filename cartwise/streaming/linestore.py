"""Incremental loading of purchase lines from a stream, with resumable state.

Lines arrive as files in a landing folder and are read with Structured
Streaming. Each micro-batch is handled by ``foreachBatch``:

1. Rows failing validation are written to a quarantine table with a reason.
2. Rows are reduced to one row per line (all columns but ``loaded_at``),
   keeping the earliest load time. A line already stored with an earlier or
   equal load time is a repeat and is dropped; anything else is appended. Only
   a hash of each line is shuffled to find the lines that occur more than once.
   The batch is kept while it is merged, so its files are read once.
3. Every registered view appends what the batch's new lines add to it.

Stored lines lie in folders by validity and by month of purchase. Copies of a
line share its checkout and time, so a batch is compared only with the months it
holds lines of; a nightly load reads the latest months, not the whole store. Of
these months only the transaction ids are read, to find checkouts that go on
from earlier batches. Their lines are the only ones read in full, and only once.

All writes of batch ``N`` go to ``.../batch_id=N`` folders with overwrite, so a
batch that is replayed after a failure rewrites the same folders; stored
state is read excluding batches at or after the current one. Together with
the stream checkpoint this makes a restart resume after the last committed
batch, repeating and losing nothing.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cartwise.functions.columns import purchase_date
from cartwise.sources.sinks import write_folders
from cartwise.sources.tables import LINE_COLUMNS, LINE_KEY, LINE_SCHEMA

REQUIRED = ["customer", "timestamp", "product", "billing"]

BATCH_BYTES = 4 * 1024**3

# ``reloaded`` marks a further copy of a stored line, kept for its earlier load time.
STORED_SCHEMA = T.StructType(
    [
        *LINE_SCHEMA.fields,
        T.StructField("reloaded", T.BooleanType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("valid", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
    ]
)


@dataclass(frozen=True)
class View:
    """A result kept current by adding up what each batch contributes.

    ``summarise`` maps a batch's new lines, and the lines stored earlier of
    the same checkouts, to rows of ``keys`` and the columns of ``combine``, which
    says how rows with equal keys are combined. ``finish`` turns combined rows
    into the result. With ``rewrite``, each batch writes the finished rows of
    the keys it touched, none of them null, and the latest rows are the result.
    """

    name: str
    keys: tuple[str, ...]
    summarise: Callable[[DataFrame, DataFrame], DataFrame]
    combine: dict[str, Callable[[str], Column]]
    finish: Callable[[DataFrame], DataFrame]
    rewrite: bool = False

    def combined(self, summaries: DataFrame) -> DataFrame:
        return summaries.groupBy(*self.keys).agg(*[how(name).alias(name) for name, how in self.combine.items()])


def read_line_stream(spark: SparkSession, landing_glob: str, max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Lines arriving as parquet files, in micro-batches of up to ``max_bytes_per_trigger``.

    Every micro-batch compares its lines with the stored months they belong to.
    A delivery of many files is therefore taken at once, not file by file.
    """
    return spark.readStream.schema(LINE_SCHEMA).option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(landing_glob)


def is_valid() -> Column:
    """Whether a line has all the values it needs."""
    return reduce(Column.__and__, [F.col(c).isNotNull() for c in REQUIRED])


def validate(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into valid rows and quarantined rows with a ``reason``."""
    missing = [F.when(F.col(c).isNull(), F.lit(f"missing {c}")) for c in REQUIRED]
    return lines.where(is_valid()), lines.where(~is_valid()).withColumn("reason", F.concat_ws(", ", *missing))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per line with the earliest load time among its copies."""
    return lines.groupBy(*LINE_KEY).agg(F.min("loaded_at").alias("loaded_at")).select(*LINE_COLUMNS)


def once_each(stored: DataFrame) -> DataFrame:
    """The stored lines, one row each with the earliest load time.

    A line is stored once unless a copy with an earlier load time came after it.
    Both lie in the same month, so only months with ``reloaded`` copies are
    grouped by line. These months are bounded by the calendar.
    """
    months = [r.month for r in stored.where("reloaded").select("month").distinct().collect()]
    with_copies = F.col("month").isin(months)
    return stored.where(~with_copies).select(*LINE_COLUMNS).unionByName(distinct_lines(stored.where(with_copies)))


def purchase_month() -> Column:
    """Month of the checkout time as a number such as 201805; 0 without a time."""
    return F.coalesce(F.year("timestamp") * 100 + F.month("timestamp"), F.lit(0))


def checkout_id() -> Column:
    """Transaction id of a line, or 0 without one, so that missing ids are matched too."""
    return F.coalesce("transaction", F.lit(0))


def resumed_checkouts(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Month and id of the checkouts that have lines in ``batch`` and among the ``stored`` lines."""
    new = batch.select(purchase_month().alias("month"), checkout_id().alias("checkout"), F.lit(False).alias("old"))
    old = stored.select("month", checkout_id().alias("checkout"), F.lit(True).alias("old"))
    sides = new.unionByName(old).groupBy("month", "checkout").agg(F.min("old").alias("first"), F.max("old").alias("last"))
    return sides.where("not first and last").select("month", "checkout")


def line_mark() -> Column:
    """A number that all copies of a line share; few different lines do."""
    return F.xxhash64(*LINE_KEY)


def marked(lines: DataFrame) -> DataFrame:
    """The lines with their ``mark``, which is computed unless they have it."""
    return lines.select(*LINE_COLUMNS, F.col("mark") if "mark" in lines.columns else line_mark().alias("mark"))


def repeated_marks(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Marks that occur more than once among the lines of ``batch`` and ``stored``."""
    marks = marked(batch).select("mark").unionByName(marked(stored).select("mark"))
    return marks.groupBy("mark").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("mark")


def unseen_lines(batch: DataFrame, stored: DataFrame, repeated: DataFrame) -> DataFrame:
    """Lines of ``batch``, once each, that ``stored`` lacks or holds with a later load time only.

    A line whose mark isn't among the ``repeated`` ones has no copy and passes
    as it is. The others are compared in full: one aggregation over both sides
    finds the copies, nulls included.
    """
    batch, stored = marked(batch), marked(stored)
    single = batch.join(repeated, "mark", "left_anti").select(*LINE_COLUMNS, F.lit(False).alias("reloaded"))
    copies = (
        batch.join(repeated, "mark", "left_semi")
        .withColumn("_old", F.lit(False))
        .unionByName(stored.join(repeated, "mark", "left_semi").withColumn("_old", F.lit(True)))
    )
    per_line = copies.groupBy(*LINE_KEY).agg(
        F.min(F.when(~F.col("_old"), F.col("loaded_at"))).alias("loaded_at"),
        F.min(F.when(F.col("_old"), F.col("loaded_at"))).alias("_stored_at"),
        F.bool_and("_old").alias("_only_old"),
        F.bool_or("_old").alias("reloaded"),
    )
    wanted = ~F.col("_only_old") & (~F.col("reloaded") | (F.col("loaded_at") < F.col("_stored_at")))
    return single.unionByName(per_line.where(wanted).select(*LINE_COLUMNS, "reloaded"))


class LineStore:
    """A folder of stored lines, quarantined rows and what each batch adds to the views."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.lines_dir = os.path.join(root, "lines")
        self.quarantine_dir = os.path.join(root, "quarantine")

    def summary_dir(self, view: View) -> str:
        return os.path.join(self.root, "summaries", view.name)

    def result_dir(self, view: View) -> str:
        return os.path.join(self.root, "results", view.name)

    def stored_lines(self) -> DataFrame:
        """Stored line copies with their ``batch_id``, ``valid`` and ``month`` folders."""
        try:
            return self.spark.read.schema(STORED_SCHEMA).parquet(self.lines_dir)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], STORED_SCHEMA)

    def earlier_lines(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Lines stored before ``batch_id`` for the months that ``batch`` holds lines of.

        The months, one value each, are bounded by the calendar.
        """
        days = batch.select(purchase_date("timestamp").alias("timestamp")).distinct()
        months = [r.month for r in days.select(purchase_month().alias("month")).distinct().collect()]
        return self.stored_lines().where((F.col("batch_id") < batch_id) & F.col("month").isin(months))

    def resumed_lines(self, batch: DataFrame, earlier: DataFrame, batch_id: int) -> DataFrame:
        """The ``earlier`` lines of checkouts that ``batch`` has lines of too, with their marks.

        Copies of the batch's lines and lines of the same baskets are among them.
        """
        # Written first, so that Spark knows how few they are and whole lines are read for their months only.
        checkouts_dir = os.path.join(self.root, "resumed", f"batch_id={batch_id}")
        _overwrite(resumed_checkouts(batch, earlier), checkouts_dir)
        checkouts = self.spark.read.schema("month int, checkout long").parquet(checkouts_dir)
        months = [r.month for r in checkouts.select("month").distinct().collect()]
        lines = earlier.where(F.col("month").isin(months)).withColumn("checkout", checkout_id())
        return marked(lines.join(checkouts, ["month", "checkout"], "left_semi"))

    def lines(self) -> DataFrame:
        """Every stored line once, with its earliest load time."""
        return once_each(self.stored_lines())

    def clean_lines(self) -> DataFrame:
        """The clean lines table: distinct lines that pass validation."""
        return once_each(self.stored_lines().where("valid = 1"))

    def quarantine(self) -> DataFrame:
        """Rows that failed validation, as they arrived, with the reason."""
        return self.spark.read.parquet(self.quarantine_dir)

    def view(self, view: View) -> DataFrame:
        """Current rows of a view."""
        if not view.rewrite:
            return view.finish(view.combined(self.spark.read.parquet(self.summary_dir(view))))
        log = self.spark.read.parquet(self.result_dir(view))
        values = [c for c in log.columns if c not in ("batch_id", *view.keys)]
        latest = log.groupBy(*view.keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
        return latest.select(*view.keys, "_v.*")

    def merge_batch(self, batch: DataFrame, batch_id: int, views: list[View]) -> None:
        """Validate, deduplicate and store one micro-batch, then add its new lines to the views."""
        kept = marked(batch).persist()
        try:
            _overwrite(validate(kept.drop("mark"))[1], os.path.join(self.quarantine_dir, f"batch_id={batch_id}"))
            resumed = self.resumed_lines(kept, self.earlier_lines(kept, batch_id), batch_id).persist()
            try:
                self._store(kept, resumed, batch_id)
                kept.unpersist()
                new = self.stored_lines().where((F.col("batch_id") == batch_id) & ~F.col("reloaded"))
                for view in views:
                    self._add(view, view.summarise(new, resumed), batch_id)
            finally:
                resumed.unpersist()
        finally:
            kept.unpersist()

    def _store(self, batch: DataFrame, resumed: DataFrame, batch_id: int) -> None:
        """Write the lines of a batch that aren't among the ``resumed`` ones."""
        # Written first, so that Spark knows how few they are and sends them to the lines, not the lines to them.
        marks_dir = os.path.join(self.root, "repeated", f"batch_id={batch_id}")
        _overwrite(repeated_marks(batch, resumed), marks_dir)
        fresh = unseen_lines(batch, resumed, self.spark.read.schema("mark long").parquet(marks_dir))
        fresh = fresh.withColumns({"valid": is_valid().cast("int"), "month": purchase_month()})
        write_folders(fresh, os.path.join(self.lines_dir, f"batch_id={batch_id}"), ["valid", "month"], mode="overwrite")

    def _add(self, view: View, summary: DataFrame, batch_id: int) -> None:
        own_dir = os.path.join(self.summary_dir(view), f"batch_id={batch_id}")
        _overwrite(summary, own_dir)
        if view.rewrite:
            touched = self.spark.read.parquet(own_dir).select(*view.keys)
            so_far = self.spark.read.parquet(self.summary_dir(view)).where(F.col("batch_id") <= batch_id)
            rows = view.finish(view.combined(so_far.join(touched, list(view.keys), "left_semi")))
            _overwrite(rows, os.path.join(self.result_dir(view), f"batch_id={batch_id}"))


def _overwrite(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def start_line_load(
    stream: DataFrame, store: LineStore, checkpoint_dir: str, views: list[View] | None = None, available_now: bool = True
) -> StreamingQuery:
    """Start the incremental load of a line stream into ``store``.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running on new files.
    """
    views = views or []
    writer = stream.writeStream.foreachBatch(lambda df, bid: store.merge_batch(df, bid, views)).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
