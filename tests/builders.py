"""Small tables built row by row for tests, with the declared schemas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from niaga.sources.schemas import TABLE_SCHEMAS
from niaga.sources.tables import Tables

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """A UTC instant from 'YYYY-MM-DD HH:MM'."""
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M").replace(tzinfo=UTC)


def d(value) -> Decimal | None:
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.0001"))


def frame(spark, table: str, rows: list[dict]):
    schema = TABLE_SCHEMAS[table]
    money = {f.name for f in schema.fields if f.dataType.typeName() == "decimal"}
    full = []
    for row in rows:
        unknown = set(row) - set(schema.names)
        assert not unknown, f"{table}: unknown columns {unknown}"
        full.append(tuple(d(row.get(c)) if c in money else row.get(c) for c in schema.names))
    return spark.createDataFrame(full, schema)


def tables(spark, **rows_by_table) -> Tables:
    """A Tables view over built frames; tables not given are empty."""
    frames = {name: frame(spark, name, rows_by_table.get(name, [])) for name in TABLE_SCHEMAS}
    return Tables(spark=spark, frames=frames)
