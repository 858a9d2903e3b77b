"""Warehouse picking: which picklists and bins each order line was picked from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _picks_of_known_lines(picklist_detail: DataFrame, detail: DataFrame) -> DataFrame:
    """Pick rows of lines that exist, keyed by the line's own order id."""
    lines = detail.select("salesorder_detail_id", F.col("salesorder_id").alias("line_order_id"))
    return picklist_detail.join(lines, "salesorder_detail_id")


def pick_bins(picklist_detail: DataFrame, detail: DataFrame) -> DataFrame:
    """Per order line and picklist: the picklist's number and date and the greatest bin code.

    Bin codes compare in binary order; NULL codes are ignored. Exact
    repeats of pick rows do not change the result.
    """
    picks = _picks_of_known_lines(picklist_detail, detail)
    return picks.groupBy(
        F.col("line_order_id").alias("salesorder_id"), "picklist_id", "salesorder_detail_id"
    ).agg(
        F.max("picklist_no").alias("picklist_no"),
        F.max("picklist_created_date").alias("pick_date"),
        F.max("bin_final_code").alias("bin_final_code"),
    )


def order_picklists(picklist_detail: DataFrame, detail: DataFrame) -> DataFrame:
    """Per order and picklist: the smallest picked line id and the number of lines picked."""
    picks = _picks_of_known_lines(picklist_detail, detail)
    return picks.groupBy(F.col("line_order_id").alias("salesorder_id"), "picklist_id").agg(
        F.min("salesorder_detail_id").alias("min_salesorder_detail_id"),
        F.count_distinct("salesorder_detail_id").alias("n_lines"),
    )


def picklist_headers(picklist_detail: DataFrame) -> DataFrame:
    """One row per picklist with its number and creation time."""
    return picklist_detail.groupBy("picklist_id").agg(
        F.max("picklist_no").alias("picklist_no"),
        F.max("picklist_created_date").alias("picklist_created_date"),
    )


def repicked_order_lines(picklist_detail: DataFrame) -> DataFrame:
    """Order lines found on two or more picklists (labels print them once per picklist).

    Distinct (line, picklist) pairs are formed first, so the per-line list
    holds each picklist once.
    """
    pairs = picklist_detail.select("salesorder_detail_id", "picklist_id").distinct()
    per_line = pairs.groupBy("salesorder_detail_id").agg(
        F.count("*").alias("n_picklists"),
        F.sort_array(F.collect_list("picklist_id")).alias("picklist_ids"),
    )
    return per_line.where(F.col("n_picklists") >= 2)
