"""Order and invoice documents: status milestones, channel status mapping,
report eligibility, order-invoice links and direct invoice lines.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from niaga.functions.text import express_flag
from niaga.operators.joins import left_join_grouped

# Status codes of the fulfilment log and the milestone column each one
# fills: ready to ship, shipped, cancelled, completed, paid, start pick,
# finish pick, start pack, finish pack.
MILESTONE_CODES: dict[str, str] = {
    "900": "rts_at",
    "999": "shp_at",
    "50": "cncl_at",
    "912": "cmplt_at",
    "120": "paid_at",
    "300": "start_pick_at",
    "600": "finish_pick_at",
    "700": "start_pack_at",
    "800": "finish_pack_at",
}
MILESTONE_COLUMNS = list(MILESTONE_CODES.values())

CANCELED_INTERNAL_STATUS = "CANCELED"


@dataclass(frozen=True)
class ReportPeriod:
    """Which documents a sales report covers.

    ``date_from`` and ``date_to`` bound ``transaction_date``, both included
    (a date-only ``date_to`` means its midnight). ``location_ids`` are the
    warehouses. ``as_of`` is the report date for channel retention windows:
    orders of a channel in ``retention_days`` older than that many days
    before ``as_of`` drop out.
    """

    date_from: dt.datetime
    date_to: dt.datetime
    location_ids: Sequence[int]
    as_of: dt.date
    retention_days: dict[int, int] = field(default_factory=lambda: {64: 90})


def status_milestones(status: DataFrame, codes: dict[str, str] | None = None) -> DataFrame:
    """One row per order in the status log with the latest time of each code.

    Codes are compared exactly (a padded '120 ' is not '120'); NULL event
    times are ignored. A single grouped aggregation with map-side partial
    aggregation, so a hot order costs nothing extra.
    """
    codes = codes or MILESTONE_CODES
    aggs = [
        F.max(F.when(F.col("action_id") == F.lit(code), F.col("created_date"))).alias(name)
        for code, name in codes.items()
    ]
    return status.groupBy("salesorder_id").agg(*aggs)



def order_status_history(status: DataFrame) -> DataFrame:
    """Each order's timeline: one row per period of one status, with no gaps or overlaps.

    Events count in order of time, those at one time by code; repeated events
    change nothing. A period ends where the next begins, the last one never.

    Changes of status are found within each day of an order. The days are then
    put in order to carry the status, the number of periods and the next
    change across them, so an order with very many events is spread over
    tasks by day.
    """
    day = ["salesorder_id", "_day"]
    in_day = Window.partitionBy(*day).orderBy("created_date", "action_id")
    events = status.where(F.col("created_date").isNotNull()).select(
        "salesorder_id", "action_id", "created_date", F.to_date("created_date").alias("_day")
    )
    changes = events.withColumn("_before", F.lag("action_id").over(in_day)).where("_before IS NULL OR _before <> action_id")
    event = F.struct("created_date", "action_id")
    days = changes.groupBy(*day).agg(
        F.min(event).alias("_first"),
        F.max(event)["action_id"].alias("_last"),
        F.count("_before").alias("_later"),
        F.min(F.when(F.col("_before").isNotNull(), F.col("created_date"))).alias("_second_at"),
    )
    by_day = Window.partitionBy("salesorder_id").orderBy("_day")
    goes_on = F.coalesce(F.lag("_last").over(by_day) == F.col("_first.action_id"), F.lit(False))
    days = days.withColumn("_goes_on", goes_on).select(
        "*",
        (F.col("_later") + F.when(F.col("_goes_on"), 0).otherwise(1)).alias("_periods"),
        F.when(F.col("_goes_on"), F.col("_second_at")).otherwise(F.col("_first.created_date")).alias("_starts_at"),
    )
    back = Window.partitionBy("salesorder_id").orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.sum("_periods").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    days = days.select(
        *day,
        "_goes_on",
        F.coalesce(earlier, F.lit(0)).alias("_earlier"),
        F.last("_starts_at", ignorenulls=True).over(back).alias("_next_at"),
    )
    starts = changes.join(days, day).where("_before IS NOT NULL OR NOT _goes_on")
    return starts.select(
        "salesorder_id",
        (F.col("_earlier") + F.row_number().over(in_day)).cast("int").alias("period_no"),
        "action_id",
        F.col("created_date").alias("valid_from"),
        F.coalesce(F.lead("created_date").over(in_day), F.col("_next_at")).alias("valid_to"),
    )


def channel_statuses(channel_status: DataFrame) -> DataFrame:
    """The mapping table, one row per (source, channel_status).

    Copies of a mapping row collapse to one; should two rows for the same
    key ever differ, the least values win, so the result never depends on
    which task read which copy.
    """
    return channel_status.groupBy("source", "channel_status").agg(
        F.min("status").alias("status"), F.min("internal_status").alias("internal_status")
    )


def channel_names(channel_status: DataFrame) -> DataFrame:
    """One row per channel code with its name (all rows of a code share it)."""
    return channel_status.groupBy("source").agg(F.min("channel_name").alias("channel_name"))


def with_channel_status(orders: DataFrame, channel_status: DataFrame) -> DataFrame:
    """Add ``marketplace_status`` and ``internal_status`` by exact (source, text) match."""
    cs = channel_statuses(channel_status).select(
        F.col("source").alias("_cs_source"),
        F.col("channel_status").alias("_cs_text"),
        F.col("status").alias("marketplace_status"),
        "internal_status",
    )
    joined = orders.join(
        cs,
        (orders["source"] == cs["_cs_source"]) & (orders["channel_status"] == cs["_cs_text"]),
        "left",
    )
    return joined.drop("_cs_source", "_cs_text")


def order_channel_status(header: DataFrame, channel_status: DataFrame) -> DataFrame:
    """Each order's channel status text mapped to display and internal status and channel name."""
    orders = header.select("salesorder_id", "source", "channel_status")
    mapped = with_channel_status(orders, channel_status)
    names = channel_names(channel_status)
    return mapped.join(names, "source", "left").select(
        "salesorder_id",
        "source",
        "channel_status",
        "channel_name",
        F.col("marketplace_status").alias("status"),
        "internal_status",
    )


def at_locations(docs: DataFrame, location_ids: Sequence[int]) -> DataFrame:
    """Documents of the given warehouses; a NULL warehouse or an empty list keeps nothing."""
    if not location_ids:
        return docs.where(F.lit(False))
    return docs.where(F.col("location_id").isin(list(location_ids)))


def in_period(docs: DataFrame, period: ReportPeriod, date_col: str = "transaction_date") -> DataFrame:
    """Documents dated in the period, both ends included, at the period's warehouses."""
    ts = F.col(date_col)
    dated = docs.where(ts.between(F.lit(period.date_from), F.lit(period.date_to)))
    return at_locations(dated, period.location_ids)


def order_batch(df: DataFrame, order_ids, key: str = "salesorder_id") -> DataFrame:
    """Rows of the given orders: a short list of ids is an IN filter, a DataFrame of ids a semi-join."""
    if isinstance(order_ids, DataFrame):
        ids = order_ids.select(F.col(order_ids.columns[0]).alias(key))
        return df.join(ids, key, "left_semi")
    return df.where(F.col(key).isin(list(order_ids)))


def paid_active(orders: DataFrame) -> DataFrame:
    """Orders that are paid and not cancelled by flag (NULL paid fails, NULL cancelled passes)."""
    return orders.where(
        F.coalesce(F.col("is_paid"), F.lit(False)) & ~F.coalesce(F.col("is_canceled"), F.lit(False))
    )


def within_retention(orders: DataFrame, period: ReportPeriod) -> DataFrame:
    """Drop orders of channels with a retention window that are older than it."""
    cond = F.lit(True)
    for source, days in period.retention_days.items():
        cutoff = F.lit(period.as_of - dt.timedelta(days=days)).cast("timestamp")
        cond = cond & F.when(F.col("source") == F.lit(source), F.col("transaction_date") >= cutoff).otherwise(
            F.lit(True)
        )
    return orders.where(cond)


def eligible_sales_orders(header: DataFrame, channel_status: DataFrame, period: ReportPeriod) -> DataFrame:
    """Orders that enter the sales report, with their mapped statuses.

    Filters on the header's own columns come first so they reach the
    Parquet scan; the channel mapping (a small catalogue) is joined after.
    """
    orders = within_retention(paid_active(in_period(header, period)), period)
    mapped = with_channel_status(orders, channel_status)
    return mapped.where(
        F.col("internal_status").isNull() | (F.col("internal_status") != F.lit(CANCELED_INTERNAL_STATUS))
    )


def order_invoice_links(header: DataFrame, invoice_header: DataFrame) -> DataFrame:
    """Each order with the invoices whose reference number is its order number."""
    orders = header.select("salesorder_id", "salesorder_no")
    inv = invoice_header.where(F.col("ref_no").isNotNull()).select("invoice_id", "invoice_no", "ref_no")
    counts = inv.groupBy("ref_no").agg(F.count("*").alias("n_invoices"))
    counted = left_join_grouped(orders, counts, "salesorder_no", "ref_no")
    return counted.join(inv, F.col("salesorder_no") == F.col("ref_no"), "left").select(
        "salesorder_id",
        "salesorder_no",
        "invoice_id",
        "invoice_no",
        F.coalesce(F.col("n_invoices"), F.lit(0)).cast("bigint").alias("n_invoices"),
    )


def direct_invoice_lines(invoice_header: DataFrame, invoice_detail: DataFrame) -> DataFrame:
    """Invoice lines that bill no order line, with their invoice's number and date."""
    inv = invoice_header.select("invoice_id", "invoice_no", "transaction_date")
    lines = invoice_detail.where(F.col("salesorder_detail_id").isNull())
    return lines.join(inv, "invoice_id").select(
        "invoice_detail_id", "invoice_id", "invoice_no", "transaction_date", "item_id", "qty_in_base", "price"
    )


def express_flags(header: DataFrame) -> DataFrame:
    """Each order marked express-booked ('Ya') or not ('Tidak') from its booking number."""
    return header.select("salesorder_id", express_flag(F.col("booking_no")).alias("is_kilat"), "booking_no")
