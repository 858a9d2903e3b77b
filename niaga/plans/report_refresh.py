"""Bringing a stored sales report up to date from the rows that arrived since it was made.

A document number links everything that decides a document's rows: headers that
share it share one total, stock postings name it, and status events reach it
through their order. So the numbers named by new rows are all that can change.
Their rows are computed again from the whole tables and compared with the stored
ones, and only documents whose rows differ are replaced, all at once.

Stores, customers, items and channel mappings belong to many documents each;
after a change of those the report is to be run as a whole.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from niaga.operators.documents import ReportPeriod
from niaga.plans.sales_report import REPORT_COLUMNS, sales_report
from niaga.session import Scratch
from niaga.sources.report_table import read_sales_report, replace_documents
from niaga.sources.tables import Tables

# When a row of each growing table arrived.
ARRIVED = {
    "salesorder_header": "transaction_date",
    "invoice_header": "transaction_date",
    "item_movement": "created_date",
    "salesorder_status": "received_at",
}


def rows_since(t: Tables, since: dt.datetime) -> dict[str, DataFrame]:
    """The rows of the growing tables that arrived at ``since`` or later."""
    return {name: t[name].where(F.col(arrived) >= F.lit(since)) for name, arrived in ARRIVED.items()}


def touched_numbers(t: Tables, new: dict[str, DataFrame]) -> DataFrame:
    """``order_no`` of every document whose report rows the new rows can change.

    ``new`` may hold new rows of the tables of ``ARRIVED`` and of the order and
    invoice lines; ``t`` holds the whole tables, the new rows included.
    """

    def numbers(rows: DataFrame, number: str) -> DataFrame:
        return rows.select(F.col(number).alias("order_no"))

    found = []
    for name, header, key, number in (
        ("salesorder_header", None, None, "salesorder_no"),
        ("invoice_header", None, None, "invoice_no"),
        ("item_movement", None, None, "trx_no"),
        ("salesorder_status", t.salesorder_header, "salesorder_id", "salesorder_no"),
        ("salesorder_detail", t.salesorder_header, "salesorder_id", "salesorder_no"),
        ("invoice_detail", t.invoice_header, "invoice_id", "invoice_no"),
    ):
        if name in new:
            rows = new[name]
            if name == "item_movement":  # Other postings carry no cost of goods.
                rows = rows.where(F.col("invoice_detail_id").isNotNull())
            found.append(numbers(header.join(rows.select(key), key, "left_semi") if header else rows, number))
    return reduce(DataFrame.union, found).distinct()


def rows_of(rows: DataFrame, number: str, touched: DataFrame) -> DataFrame:
    """The rows whose ``number`` is a touched one; no number counts as one of its own."""
    return rows.join(touched, rows[number].eqNullSafe(touched["order_no"]), "left_semi")


def changed_documents(before: DataFrame, after: DataFrame) -> DataFrame:
    """Documents whose report rows differ, over all columns and with repeats counted, and by how much.

    ``change`` is 'added' for a document without rows before, else 'changed'.
    """
    sides = before.withColumn("_side", F.lit(-1)).unionByName(after.withColumn("_side", F.lit(1)))
    document = ["doc_kind", "order_no"]
    differing = sides.groupBy(*REPORT_COLUMNS).agg(F.sum("_side").alias("more")).where("more <> 0").select(*document).distinct()

    def of(side: int, value: str) -> F.Column:
        return F.when(F.col("_side") == side, F.col(value))

    sums = sides.groupBy(*document).agg(
        F.count(of(-1, "_side")).alias("lines_before"),
        F.count(of(1, "_side")).alias("lines_after"),
        F.sum(of(-1, "net_sales")).cast("decimal(38,2)").alias("net_sales_before"),
        F.sum(of(1, "net_sales")).cast("decimal(38,2)").alias("net_sales_after"),
    )
    same = sums["doc_kind"].eqNullSafe(differing["doc_kind"]) & sums["order_no"].eqNullSafe(differing["order_no"])
    change = F.when(F.col("lines_before") == 0, "added").otherwise("changed").alias("change")
    return sums.join(differing, same, "left_semi").select(
        *document, change, "lines_before", "lines_after", "net_sales_before", "net_sales_after"
    )


def refresh_sales_report(t: Tables, new: dict[str, DataFrame], path: str, period: ReportPeriod) -> DataFrame:
    """Bring the sales report published at ``path`` up to date and return the documents that changed.

    Afterwards the stored report equals ``sales_report(t, period)``, given that
    it did so before the ``new`` rows arrived. Readers see all changes or none,
    and a refresh that finds no difference publishes nothing, so one that was
    stopped can simply run again.
    """
    scratch = Scratch.new(t.spark, "report-refresh")
    touched = scratch.keep(touched_numbers(t, new), "touched")
    names = ["salesorder_detail", "salesorder_status", "invoice_detail", "item_movement", "item", "store", "contact", "channel_status"]
    frames = {name: t[name] for name in names}
    frames["salesorder_header"] = rows_of(t.salesorder_header, "salesorder_no", touched)
    frames["invoice_header"] = rows_of(t.invoice_header, "invoice_no", touched)
    after = scratch.keep(sales_report(Tables(t.spark, frames=frames), period), "rows")
    before = rows_of(read_sales_report(t.spark, path), "order_no", touched).select(*REPORT_COLUMNS)
    changes = scratch.keep(changed_documents(before, after), "changes")
    replace_documents(after, changes.select("doc_kind", "order_no"), path)
    scratch.drop("touched", "rows")
    return changes
