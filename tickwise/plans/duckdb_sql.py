"""DuckDB statements that state, independently of Spark, what some jobs return.

Each ``sql/<job>.sql`` file is one SELECT over the tables registered as views
under their own names.  They are used to test the Spark jobs; window-metric
statements leave out ``processed_at``, which is the run time.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def statement(name: str) -> str:
    """The DuckDB statement for job ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
