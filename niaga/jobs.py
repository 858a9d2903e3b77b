"""Runnable jobs: each takes a session and a tenant's table root and returns a DataFrame.

These are the entry points a scheduler or a notebook calls. They read the
tables with their declared schemas and hand them to the operators and
plans; the caller decides whether to collect, write or stream the result.
Parameters that a job needs (report period, warehouses, cut-off) default to
``DEFAULT_PERIOD`` and can be passed explicitly.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession

from niaga.operators import analytics, approx, catalog, documents, finance, labels, mining, models, picking, quality, stock
from niaga.operators.documents import ReportPeriod
from niaga.plans import report_refresh
from niaga.plans import sales_report as report
from niaga.plans import shipping_labels as labels_plan
from niaga.sources import label_requests
from niaga.session import scratch_path
from niaga.sources.tables import Tables
from niaga.streaming import hourly as hourly_stream
from niaga.streaming import milestones as milestones_stream
from niaga.streaming import overlay as overlay_stream
from niaga.streaming.log_table import export_version

UTC = dt.timezone.utc

# The reporting period used when a job is run without one: calendar 2025
# up to midnight of Dec 31 (both ends included), warehouses 1 to 3, with
# the channel retention window counted back from Dec 31.
DEFAULT_PERIOD = ReportPeriod(
    date_from=dt.datetime(2025, 1, 1, tzinfo=UTC),
    date_to=dt.datetime(2025, 12, 31, tzinfo=UTC),
    location_ids=(1, 2, 3),
    as_of=dt.date(2025, 12, 31),
)

# Cut-off for backlog snapshots when none is given.
DEFAULT_CUTOFF = dt.datetime(2025, 12, 31, tzinfo=UTC)


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables.at(spark, root)


# Documents -----------------------------------------------------------------

def order_status_milestones(spark: SparkSession, root: str) -> DataFrame:
    return documents.status_milestones(_t(spark, root).salesorder_status)


def order_status_history(spark: SparkSession, root: str) -> DataFrame:
    return documents.order_status_history(_t(spark, root).salesorder_status)


def order_channel_status(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return documents.order_channel_status(t.salesorder_header, t.channel_status)


def eligible_sales_orders(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    t = _t(spark, root)
    return documents.eligible_sales_orders(t.salesorder_header, t.channel_status, period).select(
        "salesorder_id", "salesorder_no", "source", "transaction_date", "location_id",
        "marketplace_status", "internal_status",
    )


def order_invoice_links(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return documents.order_invoice_links(t.salesorder_header, t.invoice_header)


def direct_invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return documents.direct_invoice_lines(t.invoice_header, t.invoice_detail)


def express_flag(spark: SparkSession, root: str) -> DataFrame:
    return documents.express_flags(_t(spark, root).salesorder_header)


# Money ---------------------------------------------------------------------

def cogs_by_transaction(spark: SparkSession, root: str) -> DataFrame:
    return finance.cogs_by_transaction(_t(spark, root).item_movement)


def line_average_cost(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return finance.line_average_cost(t.salesorder_detail, t.item)


def order_line_net_sales(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return finance.order_line_net_sales(t.salesorder_header, t.salesorder_detail, t.item_movement)


def invoice_line_net_sales(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return finance.invoice_line_net_sales(t.invoice_header, t.invoice_detail)


def order_gross_profit(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return finance.order_gross_profit(t.salesorder_header, t.item_movement)


# Catalogue -----------------------------------------------------------------

def item_variant_labels(spark: SparkSession, root: str) -> DataFrame:
    return catalog.item_variant_labels(_t(spark, root).item)


def bundle_components(spark: SparkSession, root: str) -> DataFrame:
    return catalog.bundle_components(_t(spark, root).item)


def bundle_leaf_components(spark: SparkSession, root: str) -> DataFrame:
    return catalog.bundle_leaf_components(_t(spark, root).item)


def label_line_weights(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return catalog.label_line_weights(t.salesorder_detail, t.item)


# Picking -------------------------------------------------------------------

def pick_bins(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return picking.pick_bins(t.picklist_detail, t.salesorder_detail)


def order_picklists(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return picking.order_picklists(t.picklist_detail, t.salesorder_detail)


def repicked_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return picking.repicked_order_lines(_t(spark, root).picklist_detail)


# Label fields --------------------------------------------------------------

def label_request_records(spark: SparkSession, root: str) -> DataFrame:
    return label_requests.label_request_records(_t(spark, root).label_request)


def label_overlay_latest(spark: SparkSession, root: str) -> DataFrame:
    return label_requests.label_overlay_latest(_t(spark, root).label_request)


def label_instant_flags(spark: SparkSession, root: str) -> DataFrame:
    return labels.label_instant_flags(label_requests.label_overlay_latest(_t(spark, root).label_request))


def order_shipping_addresses(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return labels.order_shipping_addresses(t.salesorder_header, t.contact)


def clean_order_notes(spark: SparkSession, root: str) -> DataFrame:
    return labels.clean_order_notes(_t(spark, root).salesorder_header)


def order_payment_flags(spark: SparkSession, root: str) -> DataFrame:
    return labels.order_payment_flags(_t(spark, root).salesorder_header)


def store_label_profile(spark: SparkSession, root: str) -> DataFrame:
    return labels.store_label_profile(_t(spark, root).store)


def order_label_totals(spark: SparkSession, root: str) -> DataFrame:
    return labels.order_label_totals(_t(spark, root).salesorder_header)


def order_label_identity(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    overlay = label_requests.label_overlay_latest(t.label_request)
    return labels.order_label_identity(t.salesorder_header, t.salesorder_detail, overlay)


# Reports -------------------------------------------------------------------

def order_sales_lines(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    return report.order_sales_lines(_t(spark, root), period)


def invoice_sales_lines(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    return report.invoice_sales_lines(_t(spark, root), period)


def sales_report(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    return report.sales_report(_t(spark, root), period)


def refresh_sales_report(
    spark: SparkSession, root: str, report_path: str, since: dt.datetime, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Bring the report stored at ``report_path`` up to date with the rows that arrived at ``since`` or later."""
    t = _t(spark, root)
    return report_refresh.refresh_sales_report(t, report_refresh.rows_since(t, since), report_path, period)


def sales_report_as_written(spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    return report.sales_report_as_written(_t(spark, root), period)


def sales_report_monthly_summary(
    spark: SparkSession, root: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    return report.sales_report_monthly_summary(_t(spark, root), period)


def label_batch_workload(spark: SparkSession, root: str) -> DataFrame:
    return labels_plan.label_batch_workload(_t(spark, root))


def shipping_labels(spark: SparkSession, root: str) -> DataFrame:
    return labels_plan.shipping_labels(_t(spark, root))


def order_batch_labels(
    spark: SparkSession, root: str, order_ids: DataFrame | None = None, overlay: DataFrame | None = None
) -> DataFrame:
    """Labels for a batch of orders, by default all; those without an overlay record print too."""
    t = _t(spark, root)
    if order_ids is None:
        order_ids = t.salesorder_header.select("salesorder_id")
    return labels_plan.shipping_labels(t, order_ids, overlay)


def bundle_shipping_labels(spark: SparkSession, root: str) -> DataFrame:
    return labels_plan.bundle_shipping_labels(_t(spark, root))


# Rollups -------------------------------------------------------------------

def daily_net_sales_by_store_channel(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return analytics.daily_net_sales_by_store_channel(t.salesorder_header, t.salesorder_detail)


def monthly_gross_profit_by_store(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return analytics.monthly_gross_profit_by_store(t.salesorder_header, t.item_movement)


def top_items_by_month(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return analytics.top_items_by_month(t.salesorder_header, t.salesorder_detail)


def component_demand(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return analytics.component_demand(t.salesorder_header, t.salesorder_detail, t.item)


def fulfilment_lead_times(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return analytics.fulfilment_lead_times(t.salesorder_header, t.salesorder_status)


def sla_breaches(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return analytics.sla_breaches(t.salesorder_header, t.salesorder_status)


def warehouse_backlog(spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    t = _t(spark, root)
    return analytics.warehouse_backlog(t.salesorder_header, t.salesorder_status, cutoff)


def cod_share_by_channel_month(spark: SparkSession, root: str) -> DataFrame:
    return analytics.cod_share_by_channel_month(_t(spark, root).salesorder_header)


def cancellation_rate_by_channel_month(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return analytics.cancellation_rate_by_channel_month(t.salesorder_header, t.channel_status, t.salesorder_status)


def customer_order_summary(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return analytics.customer_order_summary(t.salesorder_header, t.salesorder_detail)


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return analytics.customer_cohort_retention(_t(spark, root).salesorder_header)


def order_status_funnel(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return analytics.order_status_funnel(t.salesorder_header, t.salesorder_status)


def shipping_cost_recovery(spark: SparkSession, root: str) -> DataFrame:
    return analytics.shipping_cost_recovery(_t(spark, root).salesorder_header)


def marketplace_amount_gaps(spark: SparkSession, root: str) -> DataFrame:
    return analytics.marketplace_amount_gaps(_t(spark, root).salesorder_header)


def stock_on_hand_daily(spark: SparkSession, root: str) -> DataFrame:
    return analytics.stock_on_hand_daily(_t(spark, root).item_movement)


def bundle_margin(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return analytics.bundle_margin(t.salesorder_header, t.salesorder_detail, t.item)


def reorder_plan(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    t = _t(spark, root)
    return stock.reorder_plan(t.salesorder_header, t.salesorder_detail, t.item, t.item_movement, as_of)


def stock_age_layers(spark: SparkSession, root: str) -> DataFrame:
    return stock.stock_age_layers(_t(spark, root).item_movement)


# Data quality --------------------------------------------------------------

def duplicate_order_numbers(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_order_numbers(_t(spark, root).salesorder_header)


def order_invoice_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return quality.order_invoice_reconciliation(t.salesorder_detail, t.invoice_detail)


def invoice_cogs_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return quality.invoice_cogs_coverage(t.invoice_detail, t.item_movement)


def double_posted_movements(spark: SparkSession, root: str) -> DataFrame:
    return quality.double_posted_movements(_t(spark, root).item_movement)


def status_sequence_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return quality.status_sequence_anomalies(_t(spark, root).salesorder_status)


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_references(_t(spark, root))


def unmapped_channel_statuses(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return quality.unmapped_channel_statuses(t.salesorder_header, t.channel_status)


def address_completeness(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return quality.address_completeness(t.salesorder_header, t.contact)


def late_status_events(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_status_events(_t(spark, root).salesorder_status)


def validate_tenant_tables(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_tenant_tables(spark, root)


# Streams -------------------------------------------------------------------
# Each runs its stream over everything available now, then returns the
# table it keeps. State and tables live under the session's shared
# checkpoint folder, in a place fixed by the job, the table root and the
# version of its export, so a second run resumes from the checkpoint instead
# of starting over, unless the export it has read was replaced.

def _stream_base(spark: SparkSession, name: str, root: str, table: str) -> str:
    source = f"{root.rstrip('/')} {export_version(spark, root, table)}"
    key = hashlib.sha1(source.encode()).hexdigest()[:12]
    return scratch_path(spark, "streams", f"{name}-{key}")


def order_milestones_stream(spark: SparkSession, root: str) -> DataFrame:
    base = _stream_base(spark, "order_milestones", root, "salesorder_status")
    milestones_stream.start_milestone_stream(spark, root, f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return milestones_stream.milestone_table(spark, f"{base}/table")


def status_events_hourly_stream(spark: SparkSession, root: str) -> DataFrame:
    base = _stream_base(spark, "status_events_hourly", root, "salesorder_status")
    for q in hourly_stream.start_status_events_hourly(
        spark, root, f"{base}/table", f"{base}/late", f"{base}/checkpoint"
    ):
        q.awaitTermination()
    return hourly_stream.status_events_hourly_table(spark, f"{base}/table")


def label_request_stream(spark: SparkSession, root: str) -> DataFrame:
    base = _stream_base(spark, "label_overlay", root, "label_request")
    overlay_stream.start_overlay_stream(
        spark, root, f"{base}/table", f"{base}/quarantine", f"{base}/checkpoint"
    ).awaitTermination()
    return overlay_stream.overlay_table(spark, f"{base}/table")


def paid_orders_hourly_stream(spark: SparkSession, root: str) -> DataFrame:
    base = _stream_base(spark, "paid_orders_hourly", root, "salesorder_header")
    hourly_stream.start_paid_orders_hourly(spark, root, f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return hourly_stream.paid_orders_hourly_table(spark, f"{base}/table")


# Sketches, mining and models ----------------------------------------------

def approx_distinct_customers_by_store_month(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_customers_by_store_month(_t(spark, root).salesorder_header)


def approx_lead_time_percentiles(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return approx.approx_lead_time_percentiles(t.salesorder_header, t.salesorder_status)


def frequent_item_pairs(spark: SparkSession, root: str) -> DataFrame:
    return mining.frequent_item_pairs(_t(spark, root).salesorder_detail)


def customer_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    return mining.customer_identity_clusters(_t(spark, root).contact)


def customer_master(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return mining.customer_master(t.contact, t.salesorder_header)


def stratified_order_sample(spark: SparkSession, root: str) -> DataFrame:
    return mining.stratified_order_sample(_t(spark, root).salesorder_header)


def cancellation_risk_model(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return models.cancellation_risk_model(t.salesorder_header, t.salesorder_detail, t.channel_status, t.salesorder_status)


def item_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return models.item_demand_forecast(t.salesorder_header, t.salesorder_detail)
