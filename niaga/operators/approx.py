"""Approximate distinct counts and percentiles for dashboards.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna style
quantile summaries for percentiles) merge map-side, so a hot store or
warehouse never gathers its values in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from niaga.operators.analytics import fulfilment_lead_times, month_of
from niaga.operators.documents import paid_active

# Accuracy of the percentile summaries: rank error about 1/accuracy of n.
PERCENTILE_ACCURACY = 10000


def approx_distinct_customers_by_store_month(header: DataFrame) -> DataFrame:
    """Number of distinct buying contacts per store and month.

    Contacts are first made distinct, which combines map-side and spreads a
    large store over all tasks, and then counted. So the count is exact at
    any size.
    """
    orders = paid_active(header).where(F.col("contact_id").isNotNull()).select(
        month_of(F.col("transaction_date")).alias("month"), "store_id", "contact_id"
    )
    return orders.distinct().groupBy("month", "store_id").agg(F.count("*").alias("customers"))


def approx_lead_time_percentiles(header: DataFrame, status: DataFrame) -> DataFrame:
    """Approximate median and 95th percentile of paid-to-ready hours per warehouse and month."""
    lead = fulfilment_lead_times(header, status).select("salesorder_id", "paid_to_rts")
    orders = header.select("salesorder_id", "location_id", month_of(F.col("transaction_date")).alias("month"))
    values = lead.join(orders, "salesorder_id").where(
        F.col("paid_to_rts").isNotNull() & (F.col("paid_to_rts") >= 0)
    )
    agg = values.groupBy("location_id", "month").agg(
        F.count("*").alias("n"),
        F.percentile_approx("paid_to_rts", [0.5, 0.95], PERCENTILE_ACCURACY).alias("p"),
    )
    return agg.select("location_id", "month", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p95"))
