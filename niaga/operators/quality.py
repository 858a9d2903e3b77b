"""Data-quality checks over the exported tables.

Each check returns the offending rows or per-check counts, never a
sample, so a team can fix the source data and rerun.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from niaga.operators.documents import channel_statuses, status_milestones
from niaga.operators.labels import contact_fallback_parts
from niaga.sources.schemas import TABLE_SCHEMAS
from niaga.sources.tables import Tables, read_table


def duplicate_order_numbers(header: DataFrame) -> DataFrame:
    """Order numbers carried by two or more order headers (their proration windows merge)."""
    per_no = header.groupBy("salesorder_no").agg(
        F.count("*").alias("n_orders"),
        F.min("salesorder_id").alias("first_id"),
        F.max("salesorder_id").alias("last_id"),
        F.array_sort(F.collect_set("source")).alias("sources"),
    )
    return per_no.where(F.col("n_orders") >= 2)


def order_invoice_reconciliation(detail: DataFrame, invoice_detail: DataFrame) -> DataFrame:
    """Each invoiced order line against the invoice lines that bill it."""
    billed = invoice_detail.where(F.col("salesorder_detail_id").isNotNull()).groupBy("salesorder_detail_id").agg(
        F.count("*").alias("invoice_lines"),
        F.sum("qty_in_base").cast("decimal(38,4)").alias("invoiced_qty"),
    )
    lines = detail.select("salesorder_detail_id", "qty_in_base")
    joined = billed.join(lines, "salesorder_detail_id")
    gap = (F.col("invoiced_qty") - F.col("qty_in_base")).cast("decimal(38,4)")
    return joined.select(
        "salesorder_detail_id",
        "invoice_lines",
        "invoiced_qty",
        gap.alias("qty_gap"),
    ).withColumn(
        "status",
        F.when(F.col("invoice_lines") > 1, F.lit("double"))
        .when(F.col("qty_gap").isNull() | (F.col("qty_gap") != 0), F.lit("qty_mismatch"))
        .otherwise(F.lit("ok")),
    )


def invoice_cogs_coverage(invoice_detail: DataFrame, item_movement: DataFrame) -> DataFrame:
    """Invoice lines with no stock posting, and postings that name unknown invoice lines."""
    posted = item_movement.where(F.col("invoice_detail_id").isNotNull())
    unposted = invoice_detail.join(posted.select("invoice_detail_id"), "invoice_detail_id", "left_anti").select(
        F.lit("unposted").alias("kind"), F.col("invoice_detail_id").alias("id"), F.col("invoice_detail_id").alias("ref")
    )
    unknown = posted.join(invoice_detail.select("invoice_detail_id"), "invoice_detail_id", "left_anti").select(
        F.lit("unknown_line").alias("kind"), F.col("item_movement_id").alias("id"), F.col("invoice_detail_id").alias("ref")
    )
    return unposted.unionByName(unknown)


POSTING_FIELDS = ["trx_no", "item_id", "location_id", "qty", "amount", "invoice_detail_id"]


def double_posted_movements(item_movement: DataFrame) -> DataFrame:
    """Stock postings that repeat another posting in every field but the posting id.

    Grouping treats NULL as equal to NULL, as a double posting would.
    """
    groups = item_movement.groupBy(*POSTING_FIELDS).agg(
        F.min("item_movement_id").alias("keep_id"), F.count("*").alias("n")
    )
    repeated = groups.where(F.col("n") >= 2)
    copies = F.col("n") - 1
    return repeated.select(
        "keep_id",
        "trx_no",
        "item_id",
        copies.alias("copies"),
        (F.col("amount") * copies).cast("decimal(38,4)").alias("excess_amount"),
    )


# Milestone pairs that must occur in order: (rule, earlier, later).
SEQUENCE_RULES = (
    ("pick_before_paid", "paid_at", "start_pick_at"),
    ("pack_before_pick", "start_pick_at", "finish_pack_at"),
    ("rts_before_pack", "finish_pack_at", "rts_at"),
    ("ship_before_rts", "rts_at", "shp_at"),
)


def status_sequence_anomalies(status: DataFrame) -> DataFrame:
    """Orders whose milestones occur out of the expected fulfilment order, one row per broken rule."""
    ms = status_milestones(status)
    checks = [
        F.when(F.col(later) < F.col(earlier), F.lit(rule)) for rule, earlier, later in SEQUENCE_RULES
    ]
    checks.append(F.when(F.col("shp_at").isNotNull() & F.col("cncl_at").isNotNull(), F.lit("shipped_and_cancelled")))
    rules = ms.select("salesorder_id", F.explode(F.filter(F.array(*checks), lambda r: r.isNotNull())).alias("rule"))
    return rules


# References checked by ``orphan_references``: (name, table, column, target table, target key).
REFERENCES = (
    ("header.store_id", "salesorder_header", "store_id", "store", "store_id"),
    ("header.contact_id", "salesorder_header", "contact_id", "contact", "contact_id"),
    ("detail.salesorder_id", "salesorder_detail", "salesorder_id", "salesorder_header", "salesorder_id"),
    ("detail.item_id", "salesorder_detail", "item_id", "item", "item_id"),
    ("status.salesorder_id", "salesorder_status", "salesorder_id", "salesorder_header", "salesorder_id"),
    ("invoice_detail.item_id", "invoice_detail", "item_id", "item", "item_id"),
    ("picklist.salesorder_detail_id", "picklist_detail", "salesorder_detail_id", "salesorder_detail", "salesorder_detail_id"),
)


def _rows_where(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("_rows"))), F.lit(0))


def orphan_references(t: Tables) -> DataFrame:
    """Per reference, rows whose value names no row of the referenced table, and NULL values."""
    parts = []
    for name, table, column, target, key in REFERENCES:
        ref = t[table].groupBy(F.col(column).alias("_v")).agg(F.count("*").alias("_rows"))
        keys = t[target].select(F.col(key).alias("_v")).where(F.col("_v").isNotNull()).distinct()
        marked = ref.join(keys.withColumn("_known", F.lit(True)), "_v", "left")
        parts.append(
            marked.agg(
                _rows_where(F.col("_v").isNotNull() & F.col("_known").isNull()).alias("orphans"),
                _rows_where(F.col("_v").isNull()).alias("nulls"),
            ).select(F.lit(name).alias("reference"), "orphans", "nulls")
        )
    return reduce(DataFrame.unionByName, parts)


def unmapped_channel_statuses(header: DataFrame, channel_status: DataFrame) -> DataFrame:
    """Channel status texts seen on orders that have no mapping row, with a near match if one exists."""
    mapping = channel_statuses(channel_status).select("source", "channel_status")
    seen = header.where(F.col("channel_status").isNotNull()).groupBy("source", "channel_status").agg(
        F.count("*").alias("orders")
    )
    missing = seen.join(mapping, ["source", "channel_status"], "left_anti")
    norm = mapping.select(
        F.col("source").alias("_src"),
        F.lower(F.trim("channel_status")).alias("_norm"),
        F.col("channel_status").alias("_mapped"),
    )
    near = missing.join(
        norm,
        (missing["source"] == norm["_src"]) & (F.lower(F.trim(missing["channel_status"])) == norm["_norm"]),
        "left",
    )
    return near.groupBy("source", "channel_status", "orders").agg(F.min("_mapped").alias("near_match"))


def address_completeness(header: DataFrame, contact: DataFrame) -> DataFrame:
    """Per channel, how many orders lack each address part after the contact fallback."""
    orders = header.select(
        "salesorder_id", "source", "contact_id", "shipping_address", "shipping_area", "shipping_city",
        "shipping_province", "shipping_post_code", "shipping_country",
    )
    parts = contact_fallback_parts(orders, contact)

    def missing(c: str):
        return F.count(F.when(F.col(c).isNull() | (F.trim(F.col(c)) == F.lit("")), 1))

    return parts.groupBy("source").agg(
        F.count("*").alias("orders"),
        missing("street").alias("no_street"),
        missing("area").alias("no_area"),
        missing("city").alias("no_city"),
        missing("province").alias("no_province"),
        missing("post_code").alias("no_post_code"),
    )


# Status events arriving more than this many hours after they happened are late.
LATE_AFTER_HOURS = 24


def late_status_events(status: DataFrame) -> DataFrame:
    """Distinct status events that arrived more than a day after they happened."""
    delay = (F.unix_micros("received_at") - F.unix_micros("created_date")).cast("double") / F.lit(3.6e9)
    events = status.where(F.col("created_date").isNotNull()).select(
        "salesorder_id", "action_id", "created_date", "received_at"
    ).distinct()
    return events.withColumn("delay_hours", delay).where(F.col("delay_hours") > F.lit(float(LATE_AFTER_HOURS)))


def validate_tenant_tables(spark: SparkSession, root: str, tables: list[str] | None = None) -> DataFrame:
    """Read every table with its declared schema (raising on a mismatch) and count violations.

    Per table: 'rows', 'null_key' (first column NULL), 'repeated_key'
    (rows whose non-NULL first-column value occurs more than once) and
    'repeated_row' (rows equal to an earlier row in all columns).
    """
    parts = []
    for name in tables or list(TABLE_SCHEMAS):
        df = read_table(spark, root, name, strict=True)
        key = df.columns[0]
        label = F.lit(name.lower()).alias("table_name")
        totals = df.agg(F.count("*").alias("rows"), F.count(F.when(F.col(key).isNull(), 1)).alias("null_key"))
        parts.append(totals.select(label, F.lit("rows").alias("check"), F.col("rows").alias("violations")))
        parts.append(totals.select(label, F.lit("null_key").alias("check"), F.col("null_key").alias("violations")))
        per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("n"))
        parts.append(
            per_key.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("violations")).select(
                label, F.lit("repeated_key").alias("check"), "violations"
            )
        )
        per_row = df.groupBy(*df.columns).agg(F.count("*").alias("n"))
        parts.append(
            per_row.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("violations")).select(
                label, F.lit("repeated_row").alias("check"), "violations"
            )
        )
    return reduce(DataFrame.unionByName, parts).withColumn("violations", F.col("violations").cast("bigint"))
