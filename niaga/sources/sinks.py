"""Writing results: keyed tables, checks and quarantines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_keyed_table(
    df: DataFrame, key: str, path: str, buckets: int | None = None, mode: str = "errorifexists"
) -> None:
    """Write a table clustered by its key: hash-partitioned on the key and sorted within files.

    Readers joining or looking up by the key then scan files whose key
    ranges are tight (min/max statistics prune row groups). An existing
    table is only replaced when ``mode="overwrite"`` is asked for.
    """
    n = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df.repartition(n, key).sortWithinPartitions(key).write.mode(mode).parquet(path)


def write_milestone_table(milestones: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the order milestone table keyed by order id."""
    write_keyed_table(milestones, "salesorder_id", path, mode=mode)


def append_with_run_time(df: DataFrame, path: str, column: str = "checked_at") -> None:
    """Append rows stamped with the time of this run (for check history and quarantines)."""
    df.withColumn(column, F.current_timestamp()).write.mode("append").parquet(path)


def write_validation(counts: DataFrame, path: str) -> None:
    """Append a validation run's per-table counts to the validation table."""
    append_with_run_time(counts, path)


def write_quarantine(quarantine: DataFrame, path: str) -> None:
    """Append undecodable label requests, with their request id, to the quarantine table."""
    append_with_run_time(quarantine, path, "quarantined_at")
