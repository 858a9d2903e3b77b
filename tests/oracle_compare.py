"""Run a query in Spark and its SQL in DuckDB over the same tables; compare as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(root).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v != 0 else decimal.Decimal(0)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm_value(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm_value(v.asDict())
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(norm_value(v) for v in row) for row in df.collect())


def duck_rows(con, sql: str, columns: list[str]) -> Counter:
    rel = con.sql(sql)
    cols = [c for c in columns]
    result = rel.select(*[duckdb.ColumnExpression(c) for c in cols]).fetchall()
    return Counter(tuple(norm_value(v) for v in row) for row in result)


def compare(df, con, sql: str) -> tuple[int, list, list]:
    """Returns (number of differing rows, sample only-in-spark, sample only-in-duckdb)."""
    a = spark_rows(df)
    b = duck_rows(con, sql, df.columns)
    only_a = a - b
    only_b = b - a
    return sum(only_a.values()) + sum(only_b.values()), list(only_a)[:3], list(only_b)[:3]
