"""Business rollups over orders, lines, milestones and the stock ledger.

Every "day" and "month" is a UTC one (the session time zone is UTC).
Aggregations that count orders first reduce lines to one row per order,
so an order is counted once without a distinct-count over lines, and hot
stores or channels are handled by Spark's map-side partial aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from niaga.functions.text import payment_type
from niaga.operators.catalog import bundle_components
from niaga.operators.documents import (
    CANCELED_INTERNAL_STATUS,
    MILESTONE_COLUMNS,
    paid_active,
    status_milestones,
    with_channel_status,
)
from niaga.operators.finance import item_unit_cost, order_gross_profit, with_line_amounts

HOUR_MICROS = 3_600_000_000


def month_of(ts: Column) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(F.to_date(ts), "month")


def hours_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in hours as a double; NULL if either is NULL."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(float(HOUR_MICROS))


def order_lines_with_net_sales(header: DataFrame, detail: DataFrame) -> DataFrame:
    """Order lines with their header attributes and exact net sales.

    Net sales are prorated over every line of every header sharing the
    order number, whatever later filters keep.
    """
    hdr = header.select(
        "salesorder_id", "salesorder_no", "transaction_date", "store_id", "source", "contact_id",
        "is_paid", "is_canceled", "add_disc", "add_fee", "service_fee", "shipping_cost", "insurance_cost",
    )
    lines = detail.select("salesorder_detail_id", "salesorder_id", "item_id", "price", "qty_in_base", "disc_amount", "tax_amount")
    return with_line_amounts(lines.join(hdr, "salesorder_id"), "salesorder_no")


def _per_order_sales(header: DataFrame, detail: DataFrame) -> DataFrame:
    """One row per paid, active order with its units, net sales and count of lines lacking net sales."""
    lines = paid_active(order_lines_with_net_sales(header, detail))
    per_order = lines.groupBy("salesorder_id").agg(
        F.sum("qty_in_base").alias("units"),
        F.sum("net_sales").alias("net_sales"),
        F.sum(F.when(F.col("net_sales").isNull(), 1).otherwise(0)).alias("null_net_lines"),
    )
    orders = paid_active(header).select("salesorder_id", "transaction_date", "store_id", "source", "contact_id")
    return orders.join(per_order, "salesorder_id", "left")


def daily_net_sales_by_store_channel(header: DataFrame, detail: DataFrame) -> DataFrame:
    """Daily net sales, orders and units per store and channel over paid, active orders."""
    orders = _per_order_sales(header, detail)
    return orders.groupBy(
        F.to_date("transaction_date").alias("sales_date"), "store_id", "source"
    ).agg(
        F.count("*").alias("orders"),
        F.sum("units").cast("decimal(38,4)").alias("units"),
        F.sum("net_sales").cast("decimal(38,2)").alias("net_sales"),
        F.coalesce(F.sum("null_net_lines"), F.lit(0)).cast("bigint").alias("null_net_lines"),
    )


def monthly_gross_profit_by_store(header: DataFrame, item_movement: DataFrame) -> DataFrame:
    """Monthly gross profit per store, each paid, active order counted once."""
    orders = paid_active(header).select("salesorder_id", "transaction_date", "store_id", "salesorder_no",
                                        "sub_total", "total_disc", "add_disc", "add_fee")
    profit = order_gross_profit(orders, item_movement).select("salesorder_id", "gross_profit")
    joined = orders.select("salesorder_id", "transaction_date", "store_id").join(profit, "salesorder_id")
    return joined.groupBy(month_of(F.col("transaction_date")).alias("month"), "store_id").agg(
        F.count("*").alias("orders"),
        F.count("gross_profit").alias("orders_with_profit"),
        F.sum("gross_profit").cast("decimal(38,4)").alias("gross_profit"),
    )


# Hash buckets of items ranked separately before the final per-month ranking.
TOP_K_BUCKETS = 64


def top_items_by_month(header: DataFrame, detail: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` items with the highest net sales per month (paid, active orders).

    Lines are first reduced to one row per (month, item), then ranked in
    two phases (per item bucket, then per month).
    """
    lines = paid_active(order_lines_with_net_sales(header, detail))
    per_item = lines.groupBy(month_of(F.col("transaction_date")).alias("month"), "item_id").agg(
        F.sum("net_sales").cast("decimal(38,2)").alias("net_sales"),
        F.sum("qty_in_base").cast("decimal(38,4)").alias("units"),
    )
    order = [F.col("net_sales").desc_nulls_last(), F.col("item_id").asc()]
    # Two-phase top-k: the best k of each hash bucket of items first, then
    # the best k of those per month, so no task ranks a month's whole
    # catalogue. The order is total, so the global top k survive phase one.
    bucket = F.pmod(F.xxhash64("item_id"), F.lit(TOP_K_BUCKETS))
    first = Window.partitionBy("month", "_bucket").orderBy(*order)
    shortlist = (
        per_item.withColumn("_bucket", bucket)
        .withColumn("_r", F.row_number().over(first))
        .where(F.col("_r") <= k)
        .drop("_bucket", "_r")
    )
    ranked = shortlist.withColumn("rank", F.row_number().over(Window.partitionBy("month").orderBy(*order)).cast("int"))
    return ranked.where(F.col("rank") <= k).select("month", "rank", "item_id", "net_sales", "units")


def component_demand(header: DataFrame, detail: DataFrame, item: DataFrame) -> DataFrame:
    """Monthly units of each stock item sold directly or inside bundles."""
    orders = paid_active(header).select("salesorder_id", month_of(F.col("transaction_date")).alias("month"))
    lines = detail.where(F.col("qty_in_base").isNotNull()).select("salesorder_id", "item_id", "qty_in_base")
    sold = lines.join(orders, "salesorder_id")
    comps = bundle_components(item).select("item_id", "item_id_bundle", F.col("qty").alias("comp_qty"))
    expanded = sold.join(comps, "item_id", "left")
    units = expanded.select(
        "month",
        F.coalesce("item_id_bundle", "item_id").alias("item_id"),
        F.when(F.col("item_id_bundle").isNull(), F.col("qty_in_base")).alias("direct"),
        (F.col("qty_in_base") * F.col("comp_qty")).alias("bundled"),
    )
    zero4 = F.lit(0).cast("decimal(38,4)")
    zero8 = F.lit(0).cast("decimal(38,8)")
    agg = units.groupBy("month", "item_id").agg(
        F.coalesce(F.sum("direct"), zero4).cast("decimal(38,4)").alias("direct_units"),
        F.coalesce(F.sum("bundled"), zero8).cast("decimal(38,8)").alias("bundle_units"),
    )
    return agg.withColumn("total_units", (F.col("direct_units") + F.col("bundle_units")).cast("decimal(38,8)"))


def bundle_unit_costs(item: DataFrame) -> DataFrame:
    """Per bundle, the cost of its components; NULL if one of them has no cost record."""
    costs = item.select(F.col("item_id").alias("item_id_bundle"), item_unit_cost().alias("_cost"))
    parts = bundle_components(item).select("item_id", "item_id_bundle", "qty").join(costs, "item_id_bundle")
    return parts.groupBy("item_id").agg(
        F.when(F.every(F.col("_cost").isNotNull()), F.sum(F.col("qty") * F.col("_cost"))).cast("decimal(20,8)").alias("unit_cost")
    )


def bundle_margin(header: DataFrame, detail: DataFrame, item: DataFrame) -> DataFrame:
    """Per bundle and month of paid, uncancelled orders: net sales against the average cost of the components.

    Margins cover only lines that have both. A bundle's unit cost is the same
    for all its lines, so quantities are summed first and multiplied once.
    """
    orders = header.select(
        "salesorder_id", "salesorder_no", "is_paid", "is_canceled", month_of(F.col("transaction_date")).alias("month"),
        "add_disc", "add_fee", "service_fee", "shipping_cost", "insurance_cost",
    )
    lines = detail.select("salesorder_id", "item_id", "price", "qty_in_base", "disc_amount", "tax_amount")
    priced = paid_active(with_line_amounts(lines.join(orders, "salesorder_id"), "salesorder_no"))
    both = F.col("net_sales").isNotNull() & F.col("qty_in_base").isNotNull()
    sums = priced.groupBy("month", "item_id").agg(
        F.count("*").alias("lines"),
        F.count(F.when(both, 1)).alias("_both"),
        F.sum("net_sales").alias("net_sales"),
        F.sum("qty_in_base").cast("decimal(17,4)").alias("_qty"),
        F.sum(F.when(both, F.col("net_sales"))).cast("decimal(25,2)").alias("_net_both"),
        F.sum(F.when(both, F.col("qty_in_base"))).cast("decimal(17,4)").alias("_qty_both"),
    )
    bundles = item.where(F.col("is_bundle")).select("item_id").join(bundle_unit_costs(item), "item_id", "left")
    # These widths let each product keep its twelve places.
    cost_both = (F.col("unit_cost") * F.col("_qty_both")).cast("decimal(37,12)")
    return sums.join(bundles, "item_id").select(
        "month",
        "item_id",
        "lines",
        F.when(F.col("unit_cost").isNotNull(), F.col("_both")).otherwise(0).alias("costed_lines"),
        F.col("net_sales").cast("decimal(38,2)").alias("net_sales"),
        F.round(F.col("unit_cost") * F.col("_qty"), 4).cast("decimal(38,4)").alias("component_cost"),
        F.round(F.col("_net_both") - cost_both, 4).cast("decimal(38,4)").alias("margin"),
    )


def fulfilment_lead_times(header: DataFrame, status: DataFrame) -> DataFrame:
    """Per order, hours between the paid, pick, pack, ready-to-ship and shipped milestones."""
    ms = status_milestones(status.join(header.select("salesorder_id"), "salesorder_id", "left_semi"))
    joined = header.select("salesorder_id").join(ms, "salesorder_id", "left")
    return joined.select(
        "salesorder_id",
        hours_between(F.col("start_pick_at"), F.col("paid_at")).alias("paid_to_pick"),
        hours_between(F.col("finish_pack_at"), F.col("start_pick_at")).alias("pick_to_pack"),
        hours_between(F.col("rts_at"), F.col("finish_pack_at")).alias("pack_to_rts"),
        hours_between(F.col("rts_at"), F.col("paid_at")).alias("paid_to_rts"),
        hours_between(F.col("shp_at"), F.col("rts_at")).alias("rts_to_ship"),
    )


def sla_breaches(header: DataFrame, status: DataFrame) -> DataFrame:
    """Paid, active orders with a due date that became ready to ship late, or never did."""
    orders = paid_active(header).where(F.col("due_date").isNotNull()).select(
        "salesorder_id", "store_id", "location_id", "due_date"
    )
    rts = status.where(F.col("action_id") == F.lit("900")).join(orders.select("salesorder_id"), "salesorder_id", "left_semi")
    rts_at = rts.groupBy("salesorder_id").agg(F.max("created_date").alias("rts_at"))
    joined = orders.join(rts_at, "salesorder_id", "left")
    late = joined.where(F.col("rts_at").isNull() | (F.col("rts_at") > F.col("due_date")))
    return late.select(
        "salesorder_id", "store_id", "location_id", "due_date", "rts_at",
        hours_between(F.col("rts_at"), F.col("due_date")).alias("hours_late"),
        F.col("rts_at").isNull().alias("never_ready"),
    )


# Events that end an order's wait in the warehouse backlog: ready to ship,
# shipped, completed, cancelled.
BACKLOG_CLOSING_CODES = ("900", "999", "912", "50")
# Age bands of open orders, by whole days waited: (label, upper bound exclusive).
AGE_BANDS = (("0-1", 2), ("2-3", 4), ("4-7", 8))
OLDEST_BAND = "8+"


def warehouse_backlog(header: DataFrame, status: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Per warehouse and age band, paid orders still waiting to ship at a cut-off time."""
    cut = F.lit(cutoff).cast("timestamp")
    orders = paid_active(header).where(F.col("transaction_date") <= cut).select(
        "salesorder_id", "location_id", "transaction_date"
    )
    closed = status.where(F.col("action_id").isin(*BACKLOG_CLOSING_CODES) & (F.col("created_date") <= cut))
    open_orders = orders.join(closed.select("salesorder_id"), "salesorder_id", "left_anti")
    days = F.floor(hours_between(cut, F.col("transaction_date")) / F.lit(24.0))
    band = F.lit(OLDEST_BAND)
    for label, bound in reversed(AGE_BANDS):
        band = F.when(days < bound, F.lit(label)).otherwise(band)
    return open_orders.groupBy("location_id", band.alias("age_band")).agg(F.count("*").alias("open_orders"))


def cod_share_by_channel_month(header: DataFrame) -> DataFrame:
    """Share of cash-on-delivery orders per channel and month."""
    is_cod = payment_type(F.col("payment_method"), F.col("is_cod")) == F.lit("cod")
    return (
        header.groupBy(month_of(F.col("transaction_date")).alias("month"), "source")
        .agg(F.count("*").alias("orders"), F.sum(F.when(is_cod, 1).otherwise(0)).cast("bigint").alias("cod_orders"))
        .withColumn("cod_share", F.col("cod_orders").cast("double") / F.col("orders").cast("double"))
    )


# Status code logged when an order is cancelled.
CANCEL_CODE = "50"


def cancellation_rate_by_channel_month(header: DataFrame, channel_status: DataFrame, status: DataFrame) -> DataFrame:
    """Cancellation rate per channel and month from the flag, the channel mapping and the log."""
    orders = with_channel_status(
        header.select("salesorder_id", "transaction_date", "source", "channel_status", "is_canceled"), channel_status
    )
    logged = status.where(F.col("action_id") == F.lit(CANCEL_CODE)).select("salesorder_id").distinct()
    flagged = orders.join(logged.withColumn("_logged", F.lit(True)), "salesorder_id", "left")
    cancelled = (
        F.coalesce(F.col("is_canceled"), F.lit(False))
        | F.coalesce(F.col("internal_status") == F.lit(CANCELED_INTERNAL_STATUS), F.lit(False))
        | F.coalesce(F.col("_logged"), F.lit(False))
    )
    return (
        flagged.groupBy(month_of(F.col("transaction_date")).alias("month"), "source")
        .agg(F.count("*").alias("orders"), F.sum(F.when(cancelled, 1).otherwise(0)).cast("bigint").alias("cancelled"))
        .withColumn("rate", F.col("cancelled").cast("double") / F.col("orders").cast("double"))
    )


def customer_order_summary(header: DataFrame, detail: DataFrame) -> DataFrame:
    """Per buying contact: orders, first and last order time, distinct stores and net sales."""
    orders = _per_order_sales(header, detail).where(F.col("contact_id").isNotNull())
    return orders.groupBy("contact_id").agg(
        F.count("*").alias("orders"),
        F.min("transaction_date").alias("first_order_at"),
        F.max("transaction_date").alias("last_order_at"),
        F.count_distinct("store_id").alias("stores"),
        F.sum("net_sales").cast("decimal(38,2)").alias("net_sales"),
    )


# The shared contact that stands for guest checkouts.
GUEST_CONTACT_ID = 1


def customer_cohort_retention(header: DataFrame) -> DataFrame:
    """Customers by month of first paid order, and how many order again in each later month."""
    orders = paid_active(header).where(
        F.col("contact_id").isNotNull() & (F.col("contact_id") != F.lit(GUEST_CONTACT_ID))
    )
    active = orders.select("contact_id", month_of(F.col("transaction_date")).alias("month")).distinct()
    cohorts = active.groupBy("contact_id").agg(F.min("month").alias("cohort_month"))
    spans = active.join(cohorts, "contact_id").select(
        "cohort_month", "contact_id",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
    )
    counts = spans.groupBy("cohort_month", "months_since").agg(F.count("*").alias("customers"))
    sizes = counts.where(F.col("months_since") == 0).select("cohort_month", F.col("customers").alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select("cohort_month", "months_since", "customers", "cohort_size")


def order_status_funnel(header: DataFrame, status: DataFrame) -> DataFrame:
    """Per channel and month, how many orders reached each fulfilment milestone."""
    ms = status_milestones(status.join(header.select("salesorder_id"), "salesorder_id", "left_semi"))
    orders = header.select("salesorder_id", "transaction_date", "source").join(ms, "salesorder_id", "left")
    stages = [c[: -len("_at")] for c in MILESTONE_COLUMNS]
    agg = orders.groupBy(month_of(F.col("transaction_date")).alias("month"), "source").agg(
        F.count("*").alias("total_orders"),
        *[F.count(F.col(f"{s}_at")).alias(s) for s in stages],
    )
    return agg.unpivot(["month", "source", "total_orders"], stages, "stage", "orders").select(
        "month", "source", "stage", F.col("orders").cast("bigint").alias("orders"), "total_orders"
    )


def shipping_cost_recovery(header: DataFrame) -> DataFrame:
    """Per channel and month, the seller's shipping cost against what buyers paid for shipping."""
    orders = paid_active(header)
    zero = F.lit(0).cast("decimal(38,4)")
    agg = orders.groupBy(month_of(F.col("transaction_date")).alias("month"), "source").agg(
        F.count("*").alias("orders"),
        F.count(F.when(F.col("shipping_cost").isNotNull() & F.col("buyer_shipping_cost").isNotNull(), 1)).alias(
            "orders_both"
        ),
        F.coalesce(F.sum("shipping_cost"), zero).cast("decimal(38,4)").alias("shipping_cost"),
        F.coalesce(F.sum("buyer_shipping_cost"), zero).cast("decimal(38,4)").alias("buyer_shipping_cost"),
    )
    return agg.withColumn("gap", (F.col("buyer_shipping_cost") - F.col("shipping_cost")).cast("decimal(38,4)"))


def marketplace_amount_gaps(header: DataFrame) -> DataFrame:
    """Orders whose marketplace-reported amount differs from the seller's grand total."""
    mp, g = F.col("total_amount_mp"), F.col("grand_total")
    gaps = header.where(mp.isNotNull() & (mp != 0) & g.isNotNull() & (mp != g))
    diff = mp - g
    return gaps.select(
        "salesorder_id", "source", "grand_total", "total_amount_mp", diff.alias("diff"),
        F.when(g != 0, diff.cast("double") / g.cast("double")).alias("rel_diff"),
    )


def stock_on_hand_daily(item_movement: DataFrame) -> DataFrame:
    """End-of-day stock quantity and value per item and warehouse, from the ledger.

    Postings are first summed per (item, warehouse, day); the running sum
    then runs over one row per day with postings, so a busy item costs
    one row per day, not one per posting.
    """
    daily = item_movement.groupBy("item_id", "location_id", F.to_date("created_date").alias("day")).agg(
        F.sum("qty").alias("day_qty"), F.sum("amount").alias("day_amount")
    )
    w = Window.partitionBy("item_id", "location_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "item_id", "location_id", "day",
        F.col("day_qty").cast("decimal(38,4)").alias("day_qty"),
        F.sum("day_qty").over(w).cast("decimal(38,4)").alias("qty_on_hand"),
        F.sum("day_amount").over(w).cast("decimal(38,4)").alias("value_on_hand"),
    )
