"""Jobs that read the raw tables from a folder and run the operators.

Each job is a function ``(spark, root, **parameters) -> DataFrame``.  Where
a job's result can be stated in plain SQL, the statement lives in ``sql/``
under the job's name and the test suite compares the two.
"""

from __future__ import annotations

import importlib
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

JOB_MODULES = [
    "forensics",
    "querylog",
    "shop",
    "refresh",
    "integrity",
    "star",
    "indicators",
    "layout",
    "streams",
]


def job_sql(name: str) -> str | None:
    """The SQL statement of a job, or None when its result has no SQL form."""
    path = SQL_DIR / f"{name}.sql"
    return path.read_text() if path.exists() else None


def job_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def find_job(name: str):
    """Look a job up by name across the job modules."""
    for mod in JOB_MODULES:
        fn = getattr(importlib.import_module(f"ledgerlens.plans.{mod}"), name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
