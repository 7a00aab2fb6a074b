"""Reference SQL for queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file computes the same rows as the query of that
name, written for DuckDB over the tables registered as views under their
table names.  They are small-scale cross-checks of the Spark jobs, not
alternatives to them: payload decoding, sketches and streams have none.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def sql_text(name: str) -> str:
    """The reference SQL of one query."""
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql() -> dict[str, str]:
    """Every query that has reference SQL, by name."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
