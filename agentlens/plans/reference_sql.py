"""Plain-SQL statements of what some queries return, kept as test references.

Each ``sql/<query>.sql`` file states one query's result in DuckDB SQL over the
landed tables (registered as views under their table names). The Spark jobs
never run this SQL; the tests run both and compare, which checks the Spark
plans against an independent formulation.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
