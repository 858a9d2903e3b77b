"""Joins that keep a hot key splittable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_grouped(rows: DataFrame, grouped: DataFrame, key: str, grouped_key: str | None = None) -> DataFrame:
    """Left join of ``rows`` to ``grouped``, which has one row per key; NULL keys match nothing.

    Adaptive execution splits a hot key only where both sides come straight
    from a shuffle. An equality join would take the grouped side as its
    grouping left it, without one. The null-safe comparison has join keys of
    its own, so the small grouped side is dealt out again and the hot key's
    rows can go to several tasks.
    """
    side = grouped.where(F.col(grouped_key or key).isNotNull()).withColumnRenamed(grouped_key or key, "_grouped_key")
    return rows.join(side, F.col(key).eqNullSafe(F.col("_grouped_key")), "left").drop("_grouped_key")
