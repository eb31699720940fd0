"""Typed readers for the purchase tables.

Each reader binds a declared schema, so ids stay text and are never inferred
as numbers. Paths are always arguments: a table name is resolved inside a
folder the caller gives.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwise.functions.columns import parse_iso_day, parse_number, purchase_date, strip_spaces

LINE_SCHEMA = T.StructType(
    [
        T.StructField("transaction", T.LongType()),
        T.StructField("customer", T.StringType()),
        T.StructField("chain", T.StringType()),
        T.StructField("shop", T.StringType()),
        T.StructField("seller", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("product", T.StringType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("billing", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

# The columns that identify a line; loaded_at only says when it arrived.
LINE_KEY = [f.name for f in LINE_SCHEMA.fields if f.name != "loaded_at"]
LINE_COLUMNS = [f.name for f in LINE_SCHEMA.fields]

NEXT_PURCHASE_SCHEMA = T.StructType(
    [
        T.StructField("customer", T.StringType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("billing", T.DoubleType()),
    ]
)

ROSTER_SCHEMA = T.StructType([T.StructField("customer", T.StringType())])

UPLOAD_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("uploaded_at", T.TimestampNTZType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("customer", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("billing", T.StringType()),
    ]
)

SEASON_SCHEMA = T.StructType(
    [
        T.StructField("season", T.IntegerType()),
        T.StructField("lookback_start", T.DateType()),
        T.StructField("cutoff", T.DateType()),
        T.StructField("horizon_end", T.DateType()),
    ]
)

FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("customer", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("billing", T.DoubleType()),
    ]
)

SCHEMAS = {
    "basket_lines": LINE_SCHEMA,
    "next_purchases": NEXT_PURCHASE_SCHEMA,
    "roster": ROSTER_SCHEMA,
    "forecast_uploads": UPLOAD_SCHEMA,
    "seasons": SEASON_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named parquet table inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the purchase tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase lines, one row per product line of a checkout, as loaded."""
    return read_table(spark, tables_dir, "basket_lines")


def by_transaction(lines: DataFrame) -> DataFrame:
    """The lines dealt over tasks by transaction.

    Copies of a line meet in one task, and so do the lines of a checkout. As
    these have most values in common, they take up far less room on their way
    than lines dealt one by one.
    """
    return lines.repartition("transaction")


def read_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season calendar: lookback start, cutoff and horizon end per season."""
    return read_table(spark, tables_dir, "seasons")


def read_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of uploaded forecast files."""
    return read_table(spark, tables_dir, "forecast_uploads")


def next_purchases(raw: DataFrame) -> DataFrame:
    """Truth table typed: the purchase time reduced to its calendar day.

    One row per input row; customer and billing are unchanged.
    """
    return raw.select("customer", purchase_date("date").alias("date"), F.col("billing").cast("double"))


def read_next_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return next_purchases(read_table(spark, tables_dir, "next_purchases"))


def roster_ids(raw: DataFrame) -> DataFrame:
    """Roster entries trimmed of surrounding white space, blank ones dropped.

    Repeats stay, one row per input line, as a line-by-line list reads.
    """
    c = strip_spaces("customer")
    return raw.select(c.alias("customer")).where((F.col("customer").isNotNull()) & (F.col("customer") != ""))


def distinct_roster(raw: DataFrame) -> DataFrame:
    """Cleaned roster ids with repeats collapsed."""
    return roster_ids(raw).distinct()


def read_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roster_ids(read_table(spark, tables_dir, "roster"))


def parse_uploads(raw: DataFrame) -> DataFrame:
    """Typed forecasts from raw upload lines.

    customer is trimmed; date is the ISO day (a ``T`` and time ignored);
    billing a number. Empty, ``NaN`` or unreadable cells become null.
    """
    return raw.select(
        "upload_id",
        "model",
        "uploaded_at",
        "line_no",
        strip_spaces("customer").alias("customer"),
        parse_iso_day("date").alias("date"),
        parse_number("billing").alias("billing"),
    )


# ---------------------------------------------------------------- text files


def read_lines_csv(spark: SparkSession, path: str, timestamp_format: str | None = None, multi_line: bool = True) -> DataFrame:
    """Comma-separated line files with a header.

    Columns are bound by header name and cast to the declared types, so the
    column order of the file does not matter. A column that the file lacks,
    such as ``loaded_at``, is null. Text is kept as it stands, with spaces,
    commas, line breaks and doubled quotes inside quoted values. Empty fields,
    unreadable numbers and ``NaN`` are null.

    One task reads a whole file, as a line break may lie inside quotes. Where no
    field has one, ``multi_line=False`` splits large files over many tasks.
    """
    raw = spark.read.options(header=True, inferSchema=False, multiLine=multi_line, quote='"', escape='"').csv(path)
    filled = raw.select(*[F.nullif(F.col(f"`{name}`"), F.lit("")).alias(name) for name in raw.columns])
    lines = _cast_by_name(filled, LINE_SCHEMA, timestamp_format)
    return lines.withColumns({name: F.nanvl(name, F.lit(None).cast("double")) for name in ("quantity", "billing")})


def read_targets_csv(spark: SparkSession, path: str) -> DataFrame:
    """Comma-separated truth or forecast files (customer, date, billing), date reduced to a day."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return raw.select(
        F.col("customer").cast("string"),
        parse_iso_day(F.regexp_replace(F.trim("date"), " ", "T")).alias("date"),
        parse_number("billing").alias("billing"),
    )


def read_scoring_table(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Delimited forecast tables that pad fields with spaces; blank cells are missing."""
    raw = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
        .csv(path)
    )
    return raw.select(
        strip_spaces("customer").alias("customer"),
        parse_iso_day("date").alias("date"),
        parse_number("billing").alias("billing"),
    )


def read_roster_text(spark: SparkSession, path: str) -> DataFrame:
    """A header-less list with one customer id per line."""
    return roster_ids(spark.read.text(path).withColumnRenamed("value", "customer"))


def _cast_by_name(raw: DataFrame, schema: T.StructType, timestamp_format: str | None) -> DataFrame:
    cols = []
    for f in schema.fields:
        c = F.col(f.name) if f.name in raw.columns else F.lit(None).cast("string")
        if isinstance(f.dataType, T.TimestampNTZType):
            c = F.try_to_timestamp(c, F.lit(timestamp_format)) if timestamp_format else c.try_cast("timestamp_ntz")
            c = c.cast("timestamp_ntz")
        elif isinstance(f.dataType, T.StringType):
            c = c.cast("string")
        else:
            c = c.try_cast(f.dataType)
        cols.append(c.alias(f.name))
    return raw.select(*cols)
