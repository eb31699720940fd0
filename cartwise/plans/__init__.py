"""Jobs: each takes a Spark session and the folder holding the tables and
returns a DataFrame. Queries with a reference statement in SQL have it in a
``<job name>.sql`` file in this folder, written over views named like the
tables, for checking the job with another engine."""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def reference_sql(name: str) -> str | None:
    """The reference SQL of a job, or ``None`` when the job has none."""
    path = os.path.join(_HERE, f"{name}.sql")
    if not os.path.exists(path):
        return None
    with open(path, encoding="utf-8") as f:
        return f.read()


def reference_sql_names() -> list[str]:
    """Names of all jobs that have reference SQL."""
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
