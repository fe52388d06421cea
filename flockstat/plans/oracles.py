"""DuckDB statements of what the queries return, kept beside the queries.

Each ``<query>.sql`` file in ``flockstat/plans/sql`` states one query's result
over the line tables registered as views under their own names.  Tests run
them in DuckDB and compare with the Spark result.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_statements() -> dict[str, str]:
    """``{query name: SQL}`` for every statement file."""
    if not SQL_DIR.is_dir():
        return {}
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
