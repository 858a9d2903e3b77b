"""Shipping-label datasets for a batch of orders.

A batch is every order named in label print requests; each order uses the
overlay (masked name and phone, routing codes, shipping service, courier
logos) of its most recent request. Label lines are the order's lines,
joined to the catalogue, store, customer and picking data, then *rolled
up*: lines that agree on every printed attribute become one label line
with summed quantity and weight. Rolled-up lines are numbered 1..n within
the short order number and sorted by it.

The standard label carries the pick bin of each line's picklist and a
cleaned note. The bundle label repeats each line per picklist of the
order, rolls up only lines of equal quantity, and then lists each bundle's
components under it, showing the line's quantity and weight only on the
first row of each (order, item).

Grouping happens on raw values and formatting after it, so two lines
differing only in an unprinted detail (a raw note, a three-valued flag,
the destination code) stay separate rows.

An order's own fields (address, note, store profile, totals) are derived once
per order and join its lines after these are rolled up and numbered, so long
texts do not travel with every line. Nearly every order has its short number to
itself. Its lines are rolled up, numbered and printed in one place, dealt out
by order id. Orders that share a short number may agree on all their fields,
and are numbered together. Their lines are grouped and numbered by a digest of
these fields.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from niaga.functions import text
from niaga.operators.catalog import bundle_components
from niaga.operators.documents import channel_names, order_batch
from niaga.operators.labels import (
    BUNDLE,
    STANDARD,
    label_buyer_shipping,
    label_marketplace_amount,
    label_total,
    overlay_district_code,
    printable_address,
)
from niaga.operators.picking import picklist_headers
from niaga.session import checkpoint_root
from niaga.sources.label_requests import label_overlay_latest, label_request_records
from niaga.sources.tables import Tables

STANDARD_COLUMNS = [
    "row_number", "transaction_date", "item_code", "item_name", "created_date", "pick_date", "variant",
    "qty_in_base", "dropshipper", "picklist_no", "district_code", "source_name", "source", "type_shipping",
    "sub_total", "total", "rack_no", "note", "username", "logo_store", "store_id", "store_name", "shipper",
    "logo_shipper", "shipping_cost", "due_date", "district_cd", "sort_code", "insurance_cost", "berat",
    "tracking", "customer_name", "phone", "order_no", "full_address", "buyer_shipping_cost",
    "total_amount_mp", "shipping_areaa", "shipping_cityy", "shipping_service", "zone_name", "zone_id",
    "return_zone_id", "shipping_subdistrict", "store_phone", "store_address", "is_cod_check", "pick_code",
    "is_instant", "store_logo", "bin_final_code",
]

BUNDLE_COLUMNS = [
    "row_number", "transaction_date", "item_code", "item_name", "created_date", "pick_date", "variant",
    "qty_in_base", "dropshipper", "picklist_no", "district_code", "source_name", "source", "type_shipping",
    "sub_total", "total", "rack_no", "note", "username", "logo_store", "store_id", "store_name", "shipper",
    "shipping_cost", "due_date", "district_cd", "sort_code", "insurance_cost", "berat", "tracking",
    "customer_name", "phone", "order_no", "full_address", "buyer_shipping_cost", "total_amount_mp",
    "logo_shipper", "qty_in_base_master", "berat_master", "item_code_bundle", "item_name_bundle",
    "variant_bundle", "qty_bundle", "is_bundle", "sum_qty",
]

# Raw values on which lines of the standard label agree to be rolled up: of the order, and of the line.
STANDARD_ORDER_KEYS = [
    "transaction_date", "source_name", "source", "store_name", "logo_shipper", "store_logo", "insurance_cost",
    "shipping_cost", "customer_name", "phone", "order_no", "due_date", "username", "store_id", "district_cd",
    "sort_code", "type_shipping", "sub_total", "total", "dropshipper", "note_raw", "full_address",
    "destination_code", "created_date", "district_code", "buyer_shipping_cost", "total_amount_mp",
    "shipping_areaa", "shipping_cityy", "shipping_service", "zone_name", "zone_id", "return_zone_id",
    "shipping_subdistrict", "store_phone", "store_address", "cod_check_raw", "pick_code", "is_instant",
]
STANDARD_LINE_KEYS = [
    "item_code", "item_name", "variant", "picklist_no", "bin_final_code", "tracking", "shipper", "rack_no", "pick_date",
]

# The same for the bundle label, whose lines also agree on their raw quantity and weight.
BUNDLE_ORDER_KEYS = [
    "transaction_date", "source_name", "source", "store_name", "logo_shipper", "insurance_cost", "shipping_cost",
    "customer_name", "phone", "order_no", "due_date", "username", "store_id", "district_cd", "sort_code",
    "type_shipping", "sub_total", "total", "dropshipper_raw", "note_raw", "full_address", "destination_code",
    "created_date", "pick_date", "district_code", "buyer_shipping_cost", "total_amount_mp", "is_dropshipper",
    "contact_name", "grand_total",
]
BUNDLE_LINE_KEYS = [
    "item_code", "item_name", "variant", "picklist_no", "line_qty", "line_weight", "tracking", "shipper", "rack_no",
    "item_id", "is_bundle",
]

# Up to so many orders whose lines are numbered with those of others are sent to every task: some 30 MB.
MAX_SENT_ORDERS = 200_000


def _ordered(cols: list[str]) -> list:
    return [F.col(c).asc_nulls_last() for c in cols]


def _cod_flag(extra_info):
    """The COD-check flag as a three-valued boolean ('true'/'on', 'false'/'off', else NULL)."""
    raw = text.cod_check_raw(extra_info)
    return F.when(raw.isin("true", "on"), F.lit(True)).when(raw.isin("false", "off"), F.lit(False))


def _label_orders(t: Tables, overlay: DataFrame, logo_field: str) -> DataFrame:
    """The orders of the batch with every field of theirs that a label prints or groups by."""
    ov = overlay.select(
        "salesorder_id", "city_code", F.col("district_code").alias("ov_district_code"), "shipping_service",
        F.col(logo_field).alias("logo_shipper"), F.col("masked_customer_name").alias("customer_name"),
        F.col("masked_customer_phone").alias("phone"),
    )
    # The batch is the set of orders with an overlay: one inner join both
    # restricts the headers to it and attaches the overlay.
    header = t.salesorder_header.drop("customer_name").join(ov, "salesorder_id")
    # Contacts are looked up by ids alone and come back by order id, so the
    # headers, with all their texts, are dealt out only once.
    contact_ids = t.salesorder_header.select("salesorder_id", "contact_id").join(
        ov.select("salesorder_id"), "salesorder_id", "left_semi"
    )
    contacts = contact_ids.distinct().join(t.contact, "contact_id").select(
        F.col("salesorder_id").alias("_oid"), F.col("contact_id").alias("_cid"), "is_dropshipper", "contact_name",
        "s_address", "s_area", "s_city", "s_province", "s_post_code",
    )
    stores = t.store.select(
        F.col("store_id").alias("_sid"),
        F.col("store_id").alias("label_store_id"),
        "store_name",
        "store_phone",
        text.store_address(F.col("address"), F.col("setting")).alias("store_address"),
        text.first_logo(F.col("logo")).alias("store_logo_raw"),
    )
    # Written as a range, the contact's id is no key by which headers would be dealt out anew.
    same_contact = header["contact_id"].between(contacts["_cid"], contacts["_cid"])
    with_contact = header.join(contacts, (header["salesorder_id"] == contacts["_oid"]) & same_contact, "left").select(
        "*",
        F.coalesce("shipping_address", "s_address").alias("street"),
        F.coalesce("shipping_area", "s_area").alias("area"),
        F.coalesce("shipping_city", "s_city").alias("city"),
        F.coalesce("shipping_province", "s_province").alias("province"),
        F.coalesce("shipping_post_code", "s_post_code").alias("post_code"),
        F.col("shipping_country").alias("country"),
    )
    return (
        with_contact.join(stores, F.col("store_id") == stores["_sid"], "left")
        .join(channel_names(t.channel_status).withColumnRenamed("channel_name", "source_name"), "source", "left")
        .select(
            "salesorder_id",
            text.order_number(F.col("salesorder_no")).alias("order_no"),
            "customer_name",
            "phone",
            printable_address(F.col("source")).alias("full_address"),
            "transaction_date",
            F.col("label_store_id").alias("store_id"),
            "store_name",
            "logo_shipper",
            "tracking_number",
            "source",
            "username",
            "created_date",
            "shipping_cost",
            "insurance_cost",
            "district_cd",
            "sort_code",
            F.coalesce(F.col("dropshipper"), F.lit("")).alias("dropshipper_raw"),
            F.lower(text.payment_type(F.col("payment_method"), F.col("is_cod"))).alias("type_shipping"),
            "sub_total",
            "due_date",
            "destination_code",
            "grand_total",
            "picked_in",
            F.col("note").alias("note_raw"),
            overlay_district_code(F.col("city_code"), F.col("ov_district_code")).alias("overlay_district"),
            "source_name",
            F.col("shipping_area").alias("shipping_areaa"),
            F.col("shipping_city").alias("shipping_cityy"),
            "shipping_service",
            "zone_name",
            "zone_id",
            "return_zone_id",
            "store_phone",
            "store_address",
            "shipping_subdistrict",
            _cod_flag(F.col("extra_info")).alias("cod_check_raw"),
            text.pickup_code(F.col("extra_info")).alias("pick_code"),
            text.instant_flag(F.col("shipping_service")).alias("is_instant"),
            F.coalesce(F.col("store_logo_raw"), F.lit("")).alias("store_logo"),
            "is_dropshipper",
            "contact_name",
            "total_amount_mp",
            "buyer_shipping_cost",
        )
    )


def _keyed_orders(orders: DataFrame, keys: list[str], printed: dict[str, Column]) -> DataFrame:
    """Per order: its id, number and tracking number, a digest of ``keys`` as ``order_key``, and the printed fields.

    The result is checkpointed: the lines read its short columns and, once
    rolled up, the printed ones, and neither derives the fields anew.
    """
    checkpoint_root(orders.sparkSession)
    digest = F.sha2(F.to_json(F.array(*[F.col(k).cast("string") for k in keys])), 256)
    return orders.select(
        "salesorder_id", "order_no", "tracking_number", digest.alias("order_key"),
        *[value.alias(name) for name, value in printed.items()],
    ).checkpoint()


def _batch_lines(
    t: Tables, orders: DataFrame, picks: DataFrame | None = None, components: DataFrame | None = None
) -> DataFrame:
    """Lines of ``orders`` whose item exists, with the orders' columns and what the lines print of their own.

    With ``picks``, a line comes once per picklist of its own. ``components``
    adds its columns by item. Items join last because their texts are most of a
    line. The lines are dealt out by order id, so that rolling up, numbering and
    joins with the order's fields need not move them again.
    """
    detail = t.salesorder_detail.select(
        "salesorder_detail_id", "salesorder_id", "item_id", "qty_in_base", "shipper", "tracking_no", "ticket_no"
    )
    items = t.item.where(F.col("item_group_id").isNotNull()).select(
        "item_id", "item_code", "item_name", "rack_no",
        F.when(F.coalesce("is_bundle", F.lit(False)), F.lit(1)).otherwise(F.lit(0)).alias("is_bundle"),
        F.coalesce("package_weight", "group_package_weight").alias("unit_weight"),
        text.variant_label(F.col("variation_values")).alias("variant"),
    )
    if components is not None:
        items = items.join(components, "item_id", "left")
    lines = detail.join(orders, "salesorder_id")
    if picks is not None:
        lines = lines.join(picks, "salesorder_detail_id", "left")
    return (
        lines.join(items, "item_id")
        .withColumn("berat", F.col("unit_weight") * F.col("qty_in_base"))
        .drop("unit_weight")
        .repartition("salesorder_id")
    )


def line_picks(picklist_detail: DataFrame) -> DataFrame:
    """Per order line and picklist: the picklist's number and date and the greatest bin code."""
    return picklist_detail.groupBy("salesorder_detail_id", "picklist_id").agg(
        F.max("picklist_no").alias("picklist_no"),
        F.max("picklist_created_date").alias("pick_date"),
        F.max("bin_final_code").alias("bin_final_code"),
    ).drop("picklist_id")


def _numbered(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Rolled-up lines numbered 1..n within their short order number, by item code first.

    ``first_of_item`` marks the first line of each item code. Lines are
    numbered within slices of an item code, and a slice starts after the
    lines counted in those before it. So an order number that very many
    orders share is spread over tasks. The lines, short by now, are
    checkpointed because they are both counted and numbered.
    """
    lines = lines.withColumn("slice", F.substring("order_key", 1, 2)).checkpoint()
    group = ["order_no", "item_code", "slice"]
    in_order = Window.partitionBy("order_no").orderBy(*_ordered(["item_code", "slice"]))
    starts = lines.groupBy(*group).agg(F.count("*").alias("n")).select(
        *[F.col(c).alias(f"_{c}") for c in group],
        (F.sum("n").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")).alias("before"),
        ((F.row_number().over(in_order) == 1) | ~F.col("item_code").eqNullSafe(F.lag("item_code").over(in_order)))
        .alias("opens_item"),
    )
    within = Window.partitionBy(*group).orderBy(*_ordered([k for k in keys if k != "item_code"] + ["order_key"]))
    placed = lines.withColumn("place", F.row_number().over(within))
    same = [placed[c].eqNullSafe(starts[f"_{c}"]) for c in group]
    return placed.join(starts, same).select(
        *[placed[c] for c in lines.columns if c not in ("order_no", "slice")],
        (F.col("before") + F.col("place")).cast("int").alias("row_number"),
        (F.col("opens_item") & (F.col("place") == 1)).alias("first_of_item"),
    )


def _with_printed(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Numbered lines with the printed fields of their order; orders with equal fields share one key."""
    return lines.join(orders.drop("salesorder_id", "tracking_number").dropDuplicates(["order_key"]), "order_key")


def _marked_batch(t: Tables, overlay: DataFrame) -> DataFrame:
    """The batch's overlays; ``shared`` marks orders whose lines may have to be merged or numbered with others.

    These are orders with the short number or the id of another order, and
    those whose contact or store is listed twice.
    """
    checkpoint_root(overlay.sparkSession)
    number = F.coalesce(text.order_number(F.col("salesorder_no")), F.lit(""))
    headers = t.salesorder_header.select("salesorder_id", number.alias("order_no"), "contact_id", "store_id")
    listed = {"order_no": headers, "salesorder_id": headers, "contact_id": t.contact, "store_id": t.store}
    repeated = {key: rows.groupBy(key).agg(F.count("*").alias("n")).where("n > 1") for key, rows in listed.items()}
    found = [headers.join(rows, key, "left_semi").select("salesorder_id") for key, rows in repeated.items()]
    shared = reduce(DataFrame.union, found).distinct().withColumn("shared", F.lit(True))
    return overlay.drop("request_id", "requested_at").join(shared, "salesorder_id", "left").withColumn(
        "shared", F.coalesce("shared", F.lit(False))
    ).checkpoint()


def _rolled_up(lines: DataFrame, keys: list[str], *more: Column) -> DataFrame:
    return lines.groupBy(*keys).agg(F.sum("qty_in_base").alias("qty_in_base"), F.sum("berat").alias("berat"), *more)


def _printed_lines(
    t: Tables,
    overlay: DataFrame,
    fields: Callable[[DataFrame], DataFrame],
    printed: dict[str, Column],
    lines: Callable[[DataFrame, Callable[[DataFrame], DataFrame]], DataFrame],
    order_keys: list[str],
    line_keys: list[str],
    *more: Column,
) -> DataFrame:
    """Rolled-up and numbered lines of the batch with the printed fields of their orders.

    ``fields`` gives the orders of a batch and ``lines`` the lines of given
    orders; its second argument marks tables that are small if these orders are
    few. ``more`` are further aggregates of the lines that are rolled up.
    """
    batch = _marked_batch(t, overlay)
    alone, shared = batch.where(~F.col("shared")), batch.where("shared")
    numbers = t.salesorder_header.select("salesorder_id", "tracking_number")
    own_lines = lines(numbers.join(alone.select("salesorder_id"), "salesorder_id"), lambda df: df)
    rolled = _rolled_up(own_lines, ["salesorder_id", *line_keys], *more)
    in_order = Window.partitionBy("salesorder_id").orderBy(*_ordered(line_keys))
    numbered = rolled.withColumns({
        "row_number": F.row_number().over(in_order),
        "first_of_item": (F.row_number().over(in_order) == 1)
        | ~F.col("item_code").eqNullSafe(F.lag("item_code").over(in_order)),
    })
    orders = fields(alone).select("salesorder_id", "order_no", *[value.alias(name) for name, value in printed.items()])
    out = numbered.join(orders, "salesorder_id").drop("salesorder_id")

    n_shared = shared.count()
    if not n_shared:
        return out
    sent = F.broadcast if n_shared <= MAX_SENT_ORDERS else lambda df: df
    orders = _keyed_orders(fields(sent(shared)), order_keys, printed)
    short = sent(orders.select("salesorder_id", "order_no", "order_key", "tracking_number"))
    rolled = _rolled_up(lines(short, sent), ["order_no", "order_key", *line_keys], *more)
    return out.unionByName(_with_printed(_numbered(rolled, line_keys), orders).drop("order_key"))


def standard_label_lines(t: Tables, overlay: DataFrame) -> DataFrame:
    """Standard label lines (one per rolled-up line and picklist), numbered and sorted."""

    def fields(batch: DataFrame) -> DataFrame:
        return _label_orders(t, batch, "logo_delivery").withColumns({
            "district_code": F.coalesce(F.col("district_cd"), F.lit("")),
            "total": label_total(STANDARD),
            "dropshipper": F.col("dropshipper_raw"),
        }).withColumn("total_amount_mp", label_marketplace_amount(STANDARD))

    def lines(orders: DataFrame, sent: Callable[[DataFrame], DataFrame]) -> DataFrame:
        in_batch = t.salesorder_detail.join(orders, "salesorder_id", "left_semi").select("salesorder_detail_id")
        picks = line_picks(t.picklist_detail.join(sent(in_batch), "salesorder_detail_id", "left_semi"))
        return _batch_lines(t, orders, picks).withColumn("tracking", F.coalesce("tracking_no", "ticket_no"))

    own = {"row_number", "qty_in_base", "berat", "order_no", *STANDARD_LINE_KEYS}
    formatted = {
        "note": text.clean_note(F.col("note_raw")),
        "logo_store": text.short_store_code(F.col("store_name")),
        "is_cod_check": F.when(F.col("cod_check_raw"), F.lit("Yes")).otherwise(F.lit("No")),
    }
    printed = {c: formatted.get(c, F.col(c)) for c in STANDARD_COLUMNS if c not in own}
    out = _printed_lines(t, overlay, fields, printed, lines, STANDARD_ORDER_KEYS, STANDARD_LINE_KEYS)
    return out.select(*STANDARD_COLUMNS).orderBy(F.col("order_no").asc_nulls_last(), "row_number")


def bundle_label_lines(t: Tables, overlay: DataFrame) -> DataFrame:
    """Bundle label lines: rolled up per picklist of the order, numbered, expanded by components."""
    headers = picklist_headers(t.picklist_detail)
    picked_dates = headers.select(F.col("picklist_id").alias("picked_in"), F.col("picklist_created_date").alias("pick_date"))
    by_code = Window.partitionBy("item_id").orderBy(*_ordered(["item_code_bundle", "qty"]))
    component = F.struct(
        "item_code_bundle", "item_name_bundle", "variant_bundle", F.col("qty").alias("comp_qty"), "first_component"
    )
    comps = bundle_components(t.item).withColumn("first_component", F.row_number().over(by_code) == 1).groupBy("item_id").agg(
        F.collect_list(component).alias("parts")
    )

    def fields(batch: DataFrame) -> DataFrame:
        return _label_orders(t, batch, "logo_dropoff").join(picked_dates, "picked_in", "left").withColumns({
            "district_code": F.coalesce(F.col("district_cd"), F.col("overlay_district")),
            "total": label_total(BUNDLE),
        })

    def lines(orders: DataFrame, sent: Callable[[DataFrame], DataFrame]) -> DataFrame:
        in_batch = t.salesorder_detail.select("salesorder_detail_id")
        picks = t.picklist_detail.join(orders, "salesorder_id", "left_semi").join(in_batch, "salesorder_detail_id", "left_semi")
        per_order = picks.select("salesorder_id", "picklist_id").distinct()
        per_order = per_order.join(headers.select("picklist_id", "picklist_no"), "picklist_id", "left").drop("picklist_id")
        found = _batch_lines(t, orders, components=comps).withColumns({
            "tracking": F.coalesce("tracking_number", "tracking_no", "ticket_no"),
            "line_qty": F.col("qty_in_base"),
            "line_weight": F.col("berat"),
        })
        return found.join(per_order, "salesorder_id", "left")

    own = {
        "row_number", "qty_in_base", "berat", "order_no", "qty_in_base_master", "berat_master", "item_code_bundle",
        "item_name_bundle", "variant_bundle", "qty_bundle", "sum_qty", *BUNDLE_LINE_KEYS,
    }
    formatted = {
        "note": F.col("note_raw"),
        "dropshipper": F.when(F.coalesce(F.col("is_dropshipper"), F.lit(False)), F.col("contact_name"))
        .otherwise(F.col("dropshipper_raw")),
        "logo_store": text.brand_code(F.col("store_name")),
        "buyer_shipping_cost": label_buyer_shipping(BUNDLE),
        "total_amount_mp": label_marketplace_amount(BUNDLE),
    }
    printed = {c: formatted.get(c, F.col(c)) for c in BUNDLE_COLUMNS if c not in own}
    parts = F.any_value("parts").alias("parts")
    numbered = _printed_lines(t, overlay, fields, printed, lines, BUNDLE_ORDER_KEYS, BUNDLE_LINE_KEYS, parts)
    is_first = F.col("first_of_item") & F.coalesce("first_component", F.lit(True))
    out = numbered.select("*", F.inline_outer("parts")).select(
        "*",
        F.when(is_first, F.col("qty_in_base")).alias("qty_in_base_master"),
        F.when(is_first, F.col("berat")).alias("berat_master"),
        (F.col("comp_qty") * F.col("qty_in_base")).alias("qty_bundle"),
        F.when(F.col("is_bundle") == 1, F.col("comp_qty") * F.col("qty_in_base"))
        .otherwise(F.col("qty_in_base"))
        .alias("sum_qty"),
    )
    return out.select(*BUNDLE_COLUMNS).orderBy(
        F.col("order_no").asc_nulls_last(), "row_number", F.col("item_code_bundle").asc_nulls_last()
    )


def _overlay(t: Tables, order_ids, overlay: DataFrame | None) -> DataFrame:
    """The batch with its overlay; given orders that have none keep NULL overlay fields."""
    overlay = label_overlay_latest(t.label_request) if overlay is None else overlay
    if order_ids is None:
        return overlay
    batch = order_batch(t.salesorder_header.select("salesorder_id"), order_ids).distinct()
    return batch.join(overlay, "salesorder_id", "left")


def shipping_labels(t: Tables, order_ids=None, overlay: DataFrame | None = None) -> DataFrame:
    """Standard label lines for every order named in label requests, or for the given orders.

    ``overlay`` replaces the latest label requests; it has their columns, one
    row per order. A given order without an overlay prints no name or phone.
    """
    return standard_label_lines(t, _overlay(t, order_ids, overlay))


def bundle_shipping_labels(t: Tables, order_ids=None, overlay: DataFrame | None = None) -> DataFrame:
    """Bundle label lines, for the same orders and overlays as ``shipping_labels``."""
    return bundle_label_lines(t, _overlay(t, order_ids, overlay))


def label_batch_workload(t: Tables) -> DataFrame:
    """Per label request: orders named, known orders, lines, units, shipping weight, bins and picklists.

    Sizes a warehouse wave before printing: each order named in the
    request's payload (once, however often it is named) is matched to its
    lines, their weights and the bins and picklists they were picked from.
    Line measures and pick counts are two grouped aggregations joined on
    the request, so a line on several picklists is not counted twice.
    """
    records = label_request_records(t.label_request).where(F.col("salesorder_id").isNotNull()).select(
        "request_id", "requested_at", "salesorder_id"
    ).distinct()
    items = t.item.select("item_id", F.coalesce("package_weight", "group_package_weight").alias("unit_weight"))
    lines = t.salesorder_detail.select("salesorder_detail_id", "salesorder_id", "item_id", "qty_in_base")
    requested_lines = records.join(lines, "salesorder_id", "left")
    measures = requested_lines.join(items, "item_id", "left").groupBy("request_id", "requested_at").agg(
        F.count_distinct("salesorder_id").alias("orders"),
        F.count_distinct(F.when(F.col("salesorder_detail_id").isNotNull(), F.col("salesorder_id"))).alias("known_orders"),
        F.count("salesorder_detail_id").alias("lines"),
        F.sum("qty_in_base").cast("decimal(38,4)").alias("units"),
        F.sum(F.col("unit_weight") * F.col("qty_in_base")).cast("decimal(38,8)").alias("weight"),
    )
    picks = t.picklist_detail.select("salesorder_detail_id", "picklist_id", "bin_final_code")
    pick_counts = requested_lines.join(picks, "salesorder_detail_id").groupBy("request_id").agg(
        F.count_distinct("bin_final_code").alias("bins"), F.count_distinct("picklist_id").alias("picklists")
    )
    return measures.join(pick_counts, "request_id", "left").select(
        "request_id", "requested_at", "orders", "known_orders", "lines", "units", "weight",
        F.coalesce("bins", F.lit(0)).alias("bins"), F.coalesce("picklists", F.lit(0)).alias("picklists"),
    )
