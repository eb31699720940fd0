"""Order-insensitive comparison of result rows from Spark and DuckDB.

Floats are compared with a small tolerance, since sums of doubles depend on
the order of addition.
"""

from __future__ import annotations

import datetime as dt
import math


def normalize(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return float(value)
    return value


def _sort_key(row):
    return tuple((v is None, round(v, 3) if isinstance(v, float) else (str(type(v)), v)) if v is not None else (True, 0) for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-6):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_rows, duck_rows):
    a = sorted((tuple(normalize(v) for v in r) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(normalize(v) for v in r) for r in duck_rows), key=_sort_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            raise AssertionError(f"rows differ:\nspark:  {x}\nduckdb: {y}")
