"""Stock planning from the ledger: what to reorder, and how old the stock on hand is."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from niaga.functions import exact
from niaga.operators.catalog import bundle_components
from niaga.operators.documents import paid_active

# Days of past demand that a reorder plan looks at, and days of it that stock should cover.
DEMAND_DAYS = 90
COVER_DAYS = 30


def _by_component(units: DataFrame, item: DataFrame) -> DataFrame:
    """``units`` per warehouse and item, with each bundle replaced by its components."""
    parts = bundle_components(item).select("item_id", "item_id_bundle", F.col("qty").alias("_per_bundle"))
    # At most 19 and 18 digits, so that the product keeps all eight places.
    quantity = F.col("units").cast("decimal(19,4)")
    return units.join(parts, "item_id", "left").select(
        "location_id",
        F.coalesce("item_id_bundle", "item_id").alias("item_id"),
        F.when(F.col("item_id_bundle").isNull(), quantity).otherwise(quantity * F.col("_per_bundle")).alias("units"),
    )


def reorder_plan(
    header: DataFrame, detail: DataFrame, item: DataFrame, item_movement: DataFrame, as_of: dt.datetime,
    demand_days: int = DEMAND_DAYS, cover_days: int = COVER_DAYS,
) -> DataFrame:
    """Per warehouse and stock item: recent demand, stock on hand, days of cover and the quantity to reorder.

    Demand is what paid, uncancelled orders of the last ``demand_days`` before
    ``as_of`` took; bundles count as their components in demand and stock. The
    quantity to reorder brings stock up to ``cover_days`` of demand, in whole
    units. Days of cover are NULL without demand. Quantities are summed per
    warehouse and item before bundles are expanded, so a best-seller is one
    row by then.
    """
    since = as_of - dt.timedelta(days=demand_days)
    recent = paid_active(header).where((F.col("transaction_date") >= F.lit(since)) & (F.col("transaction_date") < F.lit(as_of)))
    lines = detail.where(F.col("qty_in_base").isNotNull()).select("salesorder_id", "item_id", "qty_in_base")
    sold = lines.join(recent.select("salesorder_id", "location_id"), "salesorder_id")
    sold = sold.groupBy("location_id", "item_id").agg(F.sum("qty_in_base").alias("units"))
    stock = item_movement.where(F.col("created_date") < F.lit(as_of))
    stock = stock.groupBy("location_id", "item_id").agg(F.sum("qty").alias("units"))
    none = F.lit(None).cast("decimal(38,8)")
    both = (
        _by_component(sold, item).select("location_id", "item_id", F.col("units").alias("sold"), none.alias("held"))
        .union(_by_component(stock, item).select("location_id", "item_id", none, "units"))
    )
    zero = F.lit(0).cast("decimal(30,8)")
    totals = both.groupBy("location_id", "item_id").agg(
        F.coalesce(F.sum("sold").cast("decimal(30,8)"), zero).alias("units_sold"),
        F.coalesce(F.sum("held").cast("decimal(30,8)"), zero).alias("on_hand"),
    )
    # What is missing, times demand_days, in units of 1e-8: one division rounds it up.
    missing = f"CAST((units_sold * {cover_days} - on_hand * {demand_days}) * 100000000 AS {exact.INT38})"
    whole = f"CAST({demand_days}00000000 AS {exact.INT38})"
    cover = F.greatest(F.col("on_hand"), zero).cast("double") * demand_days / F.col("units_sold").cast("double")
    return totals.withColumn("_missing", F.expr(missing)).select(
        "location_id",
        "item_id",
        F.col("units_sold").cast("decimal(38,8)").alias("units_sold"),
        F.col("on_hand").cast("decimal(38,8)").alias("on_hand"),
        F.when(F.col("units_sold") > 0, cover).alias("days_of_cover"),
        F.expr(f"CASE WHEN _missing > 0 THEN (_missing + {whole} - 1) div {whole} ELSE 0L END").alias("reorder_qty"),
    )


def stock_age_layers(item_movement: DataFrame) -> DataFrame:
    """Each receipt that still has stock on hand, first in, first out, with its age and the value left.

    All issues of an item in a warehouse use up its receipts from the oldest
    on. Receipts are summed per day first and the days put in order; single
    postings are only ranked within their day, so an item with very many
    postings is spread over tasks by day.
    """
    pair = ["item_id", "location_id"]
    postings = item_movement.select(
        *pair, "item_movement_id", "created_date", F.to_date("created_date").alias("_day"), "qty", "amount"
    )
    received, issued = F.when(F.col("qty") > 0, F.col("qty")), F.when(F.col("qty") < 0, -F.col("qty"))
    zero = F.lit(0).cast("decimal(28,4)")
    days = postings.groupBy(*pair, "_day").agg(
        F.coalesce(F.sum(received), zero).alias("_received"), F.coalesce(F.sum(issued), zero).alias("_issued")
    )
    upto = Window.partitionBy(*pair).orderBy("_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.select(
        *pair, "_day", "_received",
        F.sum("_received").over(upto).alias("_upto"),
        F.sum("_issued").over(Window.partitionBy(*pair)).alias("_used"),
    )
    # How much of the pair's issues is left for this day's receipts; used-up days go.
    days = days.where("_upto > _used").select(*pair, "_day", (F.col("_used") - F.col("_upto") + F.col("_received")).alias("_due"))
    in_day = Window.partitionBy(*pair, "_day").orderBy("created_date", "item_movement_id")
    in_day = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    layers = postings.where("qty > 0").join(days, [*pair, "_day"]).select(
        "*", F.least(F.col("qty"), F.sum("qty").over(in_day) - F.col("_due")).cast("decimal(18,4)").alias("remaining_qty")
    )
    units = {"_a": "amount", "_r": "remaining_qty", "_q": "qty"}
    layers = layers.where("remaining_qty > 0").selectExpr("*", *[f"{exact.units_sql(c)} AS {u}" for u, c in units.items()])
    layers = layers.selectExpr("*", f"CAST(_a * _r AS {exact.INT38}) AS _n")
    newest = item_movement.agg(F.max(F.unix_micros("created_date"))).scalar()
    return layers.select(
        "item_movement_id",
        *pair,
        F.col("created_date").alias("received_at"),
        F.floor((newest - F.unix_micros("created_date")) / F.lit(86_400_000_000)).cast("int").alias("age_days"),
        "remaining_qty",
        F.expr(exact.from_units_sql(exact.div_half_away_sql("_n", "_q"), 4)).alias("remaining_value"),
    )
