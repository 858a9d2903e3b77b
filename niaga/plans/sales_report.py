"""The line-level sales report.

Rows are the lines of paid, uncancelled orders and of direct invoices
(invoice lines that bill no order line) for a period and a set of
warehouses. Bundle lines are expanded into one row per component. Each row
carries the document's milestones, store, channel and customer, the
rounded line amounts, the header charges prorated by gross share, cost of
goods, net sales and gross profit.

``sub_total``, ``cogs`` and ``gross_profit`` belong to the document and
repeat on each of its lines: they must not be summed over lines.

Plan shape (per branch): filtered headers join their lines and the item
catalogue; bundle components fan out; document gross totals are a grouped
sum joined back on the document number, which is also the key of the cost
of goods; milestones are aggregated only for the selected orders (a
semi-join before the aggregation). Dimension tables are left joins that
Spark broadcasts when their size estimate allows and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from niaga.functions.text import variant_label, yes_no
from niaga.operators.catalog import bundle_components
from niaga.operators.documents import (
    ReportPeriod,
    channel_names,
    eligible_sales_orders,
    in_period,
    status_milestones,
)
from niaga.operators.finance import SHOWN_CHARGES, cogs_by_transaction, gross_profit, with_line_amounts
from niaga.sources.tables import Tables

REPORT_COLUMNS = [
    "doc_kind", "doc_line_id", "order_date", "order_no", "finish_pack_at", "paid_at", "rts_at",
    "start_pick_at", "store_name", "location_id", "channel_name", "marketplace_status", "wms_status",
    "customer_name", "customer_email", "item_code", "item_name", "is_bundle", "item_code_bundle",
    "item_name_bundle", "variant", "unit_price", "qty", "discount", "tax", "sub_total", "service_fee",
    "add_fee", "shipping_cost", "insurance_cost", "line_total", "cogs", "net_sales", "gross_profit",
    "address", "city",
]

HEADER_MONEY = ["sub_total", "total_disc", "add_disc", "add_fee", "service_fee", "shipping_cost", "insurance_cost"]
MILESTONES_SHOWN = ["finish_pack_at", "paid_at", "rts_at", "start_pick_at"]


def _catalogue_rows(item: DataFrame) -> DataFrame:
    """Per item, one row per bundle component (or one row with NULL component columns).

    Built from the item catalogue alone, so the fan-out of bundle lines is a
    single join of the lines against this table.
    """
    items = item.select(
        "item_id", "item_code", "item_name", "is_bundle", variant_label(F.col("variation_values")).alias("variant")
    )
    comps = bundle_components(item).select("item_id", "item_code_bundle", "item_name_bundle")
    return items.join(comps, "item_id", "left")


def _doc_cogs(item_movement: DataFrame, doc_numbers: DataFrame) -> DataFrame:
    """Cost of goods of the selected document numbers only."""
    postings = item_movement.join(doc_numbers.withColumnRenamed("doc_no", "trx_no"), "trx_no", "left_semi")
    return cogs_by_transaction(postings)


def _with_dimensions(docs: DataFrame, t: Tables) -> DataFrame:
    """Add store name, channel name and the customer's contact details to document headers.

    Joined per document rather than per line: headers are fewer and
    narrower than their lines, so the shuffle for the customer join is
    smaller, and the hot guest contact is split by adaptive execution.
    """
    stores = t.store.select("store_id", "store_name")
    return (
        docs.join(stores, "store_id", "left")
        .join(channel_names(t.channel_status), "source", "left")
        .join(_contacts(t.contact), "contact_id", "left")
    )


def _contacts(contact: DataFrame) -> DataFrame:
    return contact.select(
        "contact_id",
        "contact_name",
        F.col("email").alias("customer_email"),
        F.col("s_address").alias("address"),
        F.col("s_city").alias("city"),
    )


def _finish(lines: DataFrame, docs: DataFrame, t: Tables, *more: str) -> DataFrame:
    """Shared tail of both branches: amounts, cost of goods, dimensions, column order.

    ``lines`` has one row per expanded line with ``doc_no``, the header
    columns and the document's store, channel and customer details;
    milestone columns are already present. ``docs`` are the selected
    document headers, used to narrow the ledger before its aggregation.
    ``more`` names columns of ``lines`` to keep besides the report's own.
    """
    amounts = with_line_amounts(lines, "doc_no", _doc_cogs(t.item_movement, docs.select("doc_no")))
    return amounts.select(
        *more,
        "doc_kind",
        "doc_line_id",
        F.col("transaction_date").alias("order_date"),
        F.col("doc_no").alias("order_no"),
        *MILESTONES_SHOWN,
        "store_name",
        "location_id",
        "channel_name",
        "marketplace_status",
        "wms_status",
        F.coalesce(F.col("doc_customer_name"), F.col("contact_name")).alias("customer_name"),
        "customer_email",
        "item_code",
        "item_name",
        yes_no(F.col("is_bundle")).alias("is_bundle"),
        "item_code_bundle",
        "item_name_bundle",
        "variant",
        "unit_price",
        "qty",
        "discount",
        "tax",
        "sub_total",
        *[F.col(f"{c}_share").alias(c) for c in SHOWN_CHARGES],
        "line_total",
        F.round("cogs", 2).cast("decimal(38,2)").alias("cogs"),
        "net_sales",
        gross_profit().alias("gross_profit"),
        "address",
        "city",
    )


def _order_lines(t: Tables, period: ReportPeriod, repeat_per_invoice: bool = False) -> DataFrame:
    orders = eligible_sales_orders(t.salesorder_header, t.channel_status, period).select(
        "salesorder_id",
        F.col("salesorder_no").alias("doc_no"),
        "transaction_date",
        "store_id",
        "location_id",
        "contact_id",
        "source",
        "wms_status",
        F.col("customer_name").alias("doc_customer_name"),
        "marketplace_status",
        *HEADER_MONEY,
    )
    if repeat_per_invoice:
        orders = _repeat_per_invoice(orders, t.invoice_header)
    status = t.salesorder_status.join(orders.select("salesorder_id"), "salesorder_id", "left_semi")
    docs = orders
    milestones = status_milestones(status).select("salesorder_id", *MILESTONES_SHOWN)
    orders = _with_dimensions(orders, t).join(milestones, "salesorder_id", "left")
    detail = t.salesorder_detail.select(
        F.col("salesorder_detail_id").alias("doc_line_id"),
        "salesorder_id",
        "item_id",
        "price",
        "qty_in_base",
        "disc_amount",
        "tax_amount",
    )
    lines = (
        detail.join(orders, "salesorder_id")
        .join(_catalogue_rows(t.item), "item_id")
        .withColumn("doc_kind", F.lit("order"))
    )
    return lines, docs


def _repeat_per_invoice(orders: DataFrame, invoice_header: DataFrame) -> DataFrame:
    """Repeat each order once per invoice referencing its number (at least once)."""
    refs = invoice_header.where(F.col("ref_no").isNotNull()).select(
        F.col("ref_no").alias("doc_no"), F.col("invoice_id").alias("_linked_invoice")
    )
    return orders.join(refs, "doc_no", "left").drop("_linked_invoice")


def _invoice_lines(t: Tables, period: ReportPeriod, milestones_by_invoice_id: bool = False) -> DataFrame:
    invoices = in_period(t.invoice_header, period).select(
        "invoice_id",
        F.col("invoice_no").alias("doc_no"),
        "transaction_date",
        "store_id",
        "location_id",
        "contact_id",
        "source",
        F.lit(None).cast("string").alias("wms_status"),
        F.col("customer_name").alias("doc_customer_name"),
        F.lit(None).cast("string").alias("marketplace_status"),
        *HEADER_MONEY,
    )
    detail = t.invoice_detail.where(F.col("salesorder_detail_id").isNull()).select(
        F.col("invoice_detail_id").alias("doc_line_id"),
        "invoice_id",
        "item_id",
        "price",
        "qty_in_base",
        "disc_amount",
        "tax_amount",
    )
    lines = (
        detail.join(_with_dimensions(invoices, t), "invoice_id")
        .join(_catalogue_rows(t.item), "item_id")
        .withColumn("doc_kind", F.lit("invoice"))
    )
    if milestones_by_invoice_id:
        status = t.salesorder_status.join(
            invoices.select(F.col("invoice_id").alias("salesorder_id")), "salesorder_id", "left_semi"
        )
        ms = status_milestones(status).select(F.col("salesorder_id").alias("invoice_id"), *MILESTONES_SHOWN)
        return lines.join(ms, "invoice_id", "left"), invoices
    lines = lines.select("*", *[F.lit(None).cast("timestamp").alias(c) for c in MILESTONES_SHOWN])
    return lines, invoices


def order_sales_lines(t: Tables, period: ReportPeriod) -> DataFrame:
    """Sales lines of the period's paid, uncancelled orders, bundles expanded."""
    return _finish(*_order_lines(t, period), t)


def invoice_sales_lines(t: Tables, period: ReportPeriod) -> DataFrame:
    """Sales lines of the period's direct invoices, in the same shape as the order lines."""
    return _finish(*_invoice_lines(t, period), t)


def sales_report(t: Tables, period: ReportPeriod) -> DataFrame:
    """Order lines followed by direct invoice lines, matched by column name; repeats kept."""
    return order_sales_lines(t, period).unionByName(invoice_sales_lines(t, period))


# Columns 14 to 18 of the invoice branch in the original layout, which a
# positional union places under the order branch's item columns.
_AS_WRITTEN_INVOICE_SWAP = {
    "item_code": "is_bundle",
    "item_name": "item_code_bundle",
    "is_bundle": "item_name_bundle",
    "item_code_bundle": "item_code",
    "item_name_bundle": "item_name",
}


def sales_report_as_written(t: Tables, period: ReportPeriod) -> DataFrame:
    """The report exactly as the original layout computes it.

    Differences from ``sales_report``: order rows repeat once per invoice
    whose reference number is the order's number (and those repeats weigh
    in the proration); invoice rows take the milestones of the order whose
    id equals the invoice id; and invoice rows are appended by position,
    so their bundle flag, component and item columns land under the order
    branch's item columns.
    """
    orders = _finish(*_order_lines(t, period, repeat_per_invoice=True), t)
    invoices = _finish(*_invoice_lines(t, period, milestones_by_invoice_id=True), t)
    swapped = invoices.select(
        *[F.col(_AS_WRITTEN_INVOICE_SWAP.get(c, c)).alias(c) for c in REPORT_COLUMNS]
    )
    return orders.union(swapped)


def sales_report_monthly_summary(t: Tables, period: ReportPeriod) -> DataFrame:
    """Per month, store, channel and branch: lines, documents and money from the sales report.

    Line amounts (net sales, line totals, prorated charges) add up over
    lines. Gross profit belongs to a document and repeats on its lines, so it
    counts once per document id; cost of goods belongs to a document number
    and counts once per number.
    """
    orders, order_docs = _order_lines(t, period)
    invoices, invoice_docs = _invoice_lines(t, period)
    rows = _finish(orders.withColumn("doc_id", F.col("salesorder_id")), order_docs, t, "doc_id").unionByName(
        _finish(invoices.withColumn("doc_id", F.col("invoice_id")), invoice_docs, t, "doc_id")
    )
    keys = ["month", "store_name", "channel_name", "doc_kind"]
    added = ["lines", "net_sales", "line_total", "shipping_cost"]
    rows = rows.withColumn("month", F.trunc(F.to_date("order_date"), "month")).withColumn("lines", F.lit(1))
    per_doc = rows.groupBy(*keys, "order_no", "doc_id").agg(
        *[F.sum(c).alias(c) for c in added], F.max("cogs").alias("cogs"), F.max("gross_profit").alias("gross_profit")
    )
    per_number = per_doc.groupBy(*keys, "order_no").agg(
        *[F.sum(c).alias(c) for c in [*added, "gross_profit"]], F.max("cogs").alias("cogs")
    )
    return per_number.groupBy(*keys).agg(
        F.sum("lines").alias("lines"),
        F.count("order_no").alias("documents"),
        F.sum("net_sales").cast("decimal(38,2)").alias("net_sales"),
        F.sum("line_total").cast("decimal(38,0)").alias("line_total"),
        F.sum("shipping_cost").cast("decimal(38,4)").alias("shipping_cost"),
        F.sum("cogs").cast("decimal(38,2)").alias("cogs"),
        F.sum("gross_profit").cast("decimal(38,4)").alias("gross_profit"),
    )
