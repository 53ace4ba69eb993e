"""Reference SQL of the warehouse queries, for testing them.

Each query has a plain SQL statement (``sql/<query>.sql``) that states what it
returns in the simplest way, with none of the distributed-execution concerns
of the Spark plans. It is written for DuckDB over the six raw extracts,
registered as views under their names, and reads the silver tables and the
star through the shared common table expressions of ``sql/star.sql``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_queries() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "star")


def reference_sql(name: str) -> str:
    """The complete reference statement of one query."""
    prelude = (SQL_DIR / "star.sql").read_text()
    query = (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")
    return f"WITH\n{prelude}\nSELECT * FROM (\n{query}\n) AS result"
