"""Reading a tenant's tables.

A tenant's tables live under one root, one Parquet dataset per table
(``<root>/<table>.parquet``, a file or a folder of part files). They are
always read with their declared schema; ``strict=True`` additionally
compares the stored schema first and raises on any mismatch, which is what
a validation run wants.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from niaga.sources.schemas import TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table's columns or types differ from its declared schema."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _shape(schema: StructType) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema.fields}


def read_table(spark: SparkSession, root: str, name: str, strict: bool = False) -> DataFrame:
    """Read one table of a tenant with its declared schema.

    Column pruning and filter pushdown still apply: later selects and
    filters reach the Parquet scan.
    """
    schema = TABLE_SCHEMAS[name]
    path = table_path(root, name)
    if strict:
        stored = _shape(spark.read.parquet(path).schema)
        declared = _shape(schema)
        # Stored nested fields may carry extra nullability detail; compare
        # names and types only.
        problems = [
            f"{col}: declared {dtype}, stored {stored.get(col, 'missing')}"
            for col, dtype in declared.items()
            if stored.get(col) != dtype
        ]
        if problems:
            raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return spark.read.schema(schema).parquet(path)


@dataclass
class Tables:
    """The tables of one tenant, read on first use.

    ``Tables.at(spark, root)`` reads from a folder; ``Tables(spark, frames={...})``
    wraps DataFrames the caller already has (another catalog, a test).
    """

    spark: SparkSession
    root: str | None = None
    frames: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "Tables":
        return cls(spark=spark, root=root)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.frames:
            if self.root is None:
                raise KeyError(name)
            self.frames[name] = read_table(self.spark, self.root, name)
        return self.frames[name]

    @property
    def salesorder_header(self) -> DataFrame:
        return self["salesorder_header"]

    @property
    def salesorder_detail(self) -> DataFrame:
        return self["salesorder_detail"]

    @property
    def salesorder_status(self) -> DataFrame:
        return self["salesorder_status"]

    @property
    def invoice_header(self) -> DataFrame:
        return self["invoice_header"]

    @property
    def invoice_detail(self) -> DataFrame:
        return self["invoice_detail"]

    @property
    def item_movement(self) -> DataFrame:
        return self["item_movement"]

    @property
    def contact(self) -> DataFrame:
        return self["contact"]

    @property
    def picklist_detail(self) -> DataFrame:
        return self["picklist_detail"]

    @property
    def label_request(self) -> DataFrame:
        return self["label_request"]

    @property
    def item(self) -> DataFrame:
        return self["item"]

    @property
    def store(self) -> DataFrame:
        return self["store"]

    @property
    def channel_status(self) -> DataFrame:
        return self["channel_status"]
