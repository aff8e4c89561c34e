"""Reference SQL of queries whose result SQL can state exactly, one .sql file per query in sql/.

The SQL reads the parquet tables registered as views under their own names (ratings,
test_pairs, movies, rating_lines, similarity_lines) and is written for DuckDB, which the
test suite uses as an independent engine to check the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {name: sql(name) for name in names()}
