"""Reference SQL of the queries, as plain files beside the query code.

Each ``sql/<query>.sql`` states what one query returns over the raw tables,
registered as views under their own names (game_log, game_pages, ...).  The
statements are written for DuckDB and serve as independent checks of the
Spark plans in the tests; the Spark jobs never run them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def query_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    """Query name -> reference SQL, for every query that has one."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
