"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# A decimal number as written in a forecast file: optional sign, digits with an
# optional fraction (or a bare fraction), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Leading and trailing white space.
EDGE_SPACE_PATTERN = r"^\s+|\s+$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def purchase_date(ts: ColumnOrName) -> Column:
    """Calendar day of a checkout time; the time of day is dropped, never rounded."""
    return F.to_date(_col(ts))


def strip_spaces(text: ColumnOrName) -> Column:
    """Text without leading and trailing white space; inner characters unchanged."""
    return F.regexp_replace(_col(text), EDGE_SPACE_PATTERN, "")


def parse_iso_day(text: ColumnOrName) -> Column:
    """Read text as an ISO day ``yyyy-MM-dd``.

    Surrounding spaces are ignored, and so is a ``T`` with a time of day after
    the day. Empty or unreadable text gives null instead of an error.
    """
    day_part = F.substring_index(strip_spaces(text), "T", 1)
    return F.try_to_date(day_part, "yyyy-MM-dd")


def parse_number(text: ColumnOrName) -> Column:
    """Read text as a decimal number; empty text, ``NaN`` or anything unreadable gives null."""
    t = strip_spaces(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def days_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Signed whole days from ``start`` to ``end``."""
    return F.datediff(_col(end), _col(start))


def add_days(day: ColumnOrName, n: ColumnOrName) -> Column:
    """Shift a day by a whole number of days."""
    return F.date_add(_col(day), _col(n).cast("int"))


def not_before(day: ColumnOrName, floor: ColumnOrName) -> Column:
    """The later of a day and a floor day; a null day gives the floor."""
    return F.greatest(_col(day), _col(floor))


def round_half_even(x: ColumnOrName, scale: int = 0) -> Column:
    """Round ties to even: 2.5 gives 2 and 3.5 gives 4."""
    return F.bround(_col(x), scale)


def within_tolerance(a: ColumnOrName, b: ColumnOrName, tol: float) -> Column:
    """True when ``|a - b| <= tol`` in doubles; null operands give false."""
    return F.coalesce(F.abs(_col(a) - _col(b)) <= F.lit(float(tol)), F.lit(False))


def month_start(day: ColumnOrName) -> Column:
    """First day of the calendar month."""
    return F.trunc(_col(day), "month")


def money_sum(billing: ColumnOrName) -> Column:
    """Sum of amounts with nulls counting as 0, so an all-null group sums to 0."""
    return F.coalesce(F.sum(_col(billing)), F.lit(0.0))


def date_literal(day) -> Column:
    """A DATE literal from a ``datetime.date`` or ISO text."""
    return F.to_date(F.lit(str(day)))
