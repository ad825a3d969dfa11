"""Reference SQL for the reports and steps whose result plain SQL can state.

Each ``sql/<name>.sql`` file is written for DuckDB over views named after the input
tables (``listings``, ``feed_rows``, ``feed_files``).  The tests run it next to the Spark
job of the same name and compare the results.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The SQL text stating what the job ``name`` returns."""
    return (_SQL_DIR / f"{name}.sql").read_text()
