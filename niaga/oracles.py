"""DuckDB SQL stating exactly what some queries return, used to test them.

Each ``<query>.sql`` file sits beside the module that computes the query
and reads the tenant's tables as views named after them. Money is handled
in ``HUGEINT`` units so that the SQL is exact where DuckDB's decimal
division would fall back to doubles.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE_DIR = Path(__file__).resolve().parent


def sql_files() -> dict[str, Path]:
    """Every query SQL file in the package, keyed by query name."""
    return {p.stem: p for p in sorted(PACKAGE_DIR.rglob("*.sql"))}


def all_sql() -> dict[str, str]:
    return {name: path.read_text() for name, path in sql_files().items()}
