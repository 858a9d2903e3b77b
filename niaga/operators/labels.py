"""Shipping-label fields: printable address, cleaned note, payment flags,
store details, totals, tracking and district codes.

Two label layouts exist. The *standard* label prints the seller's grand
total (or the marketplace amount for one channel), the line's own tracking
number and the order's district code. The *bundle* label lists bundle
components, prints the marketplace amount for more channels, prefers the
order's tracking number and falls back to the request's routing codes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from niaga.functions import text


@dataclass(frozen=True)
class LabelProfile:
    """The money and identity rules of one label layout."""

    name: str
    marketplace_total_sources: tuple[int, ...]
    seller_amount_sources: tuple[int, ...]


# Standard label: only channel 64 prints the marketplace amount as total.
STANDARD = LabelProfile("standard", marketplace_total_sources=(64,), seller_amount_sources=())
# Bundle label: channels 64, 128 and 131076 print the marketplace amount;
# channel 1 prints the seller's own shipping cost and grand total.
BUNDLE = LabelProfile("bundle", marketplace_total_sources=(64, 128, 131076), seller_amount_sources=(1,))


def contact_fallback_parts(orders: DataFrame, contact: DataFrame) -> DataFrame:
    """Add the raw address parts after falling back to the contact's address.

    Adds ``street``, ``area``, ``city``, ``province``, ``post_code`` and
    ``country`` (the last has no fallback). ``orders`` must carry
    ``contact_id`` and the header's shipping columns.
    """
    c = contact.select(
        F.col("contact_id").alias("_c_id"), "s_address", "s_area", "s_city", "s_province", "s_post_code"
    )
    joined = orders.join(c, orders["contact_id"] == c["_c_id"], "left")
    return joined.select(
        *[orders[col] for col in orders.columns],
        F.coalesce(orders["shipping_address"], F.col("s_address")).alias("street"),
        F.coalesce(orders["shipping_area"], F.col("s_area")).alias("area"),
        F.coalesce(orders["shipping_city"], F.col("s_city")).alias("city"),
        F.coalesce(orders["shipping_province"], F.col("s_province")).alias("province"),
        F.coalesce(orders["shipping_post_code"], F.col("s_post_code")).alias("post_code"),
        orders["shipping_country"].alias("country"),
    )


def printable_address(source: Column) -> Column:
    """The full printed address from fallback parts, with channel blanking rules."""
    parts = text.address_parts(
        source, F.col("street"), F.col("area"), F.col("city"), F.col("province"), F.col("post_code"), F.col("country")
    )
    return text.full_address(parts)


def order_shipping_addresses(header: DataFrame, contact: DataFrame) -> DataFrame:
    """Each order's printable shipping address."""
    orders = header.select(
        "salesorder_id", "source", "contact_id", "shipping_address", "shipping_area", "shipping_city",
        "shipping_province", "shipping_post_code", "shipping_country",
    )
    parts = contact_fallback_parts(orders, contact)
    return parts.select("salesorder_id", printable_address(F.col("source")).alias("full_address"))


def clean_order_notes(header: DataFrame) -> DataFrame:
    """Order notes normalised for printing (invisible spaces trimmed, space runs collapsed)."""
    return header.where(F.col("note").isNotNull()).select(
        "salesorder_id", text.clean_note(F.col("note")).alias("note")
    )


def order_payment_flags(header: DataFrame) -> DataFrame:
    """Per order: payment type, COD-check flag and pickup code."""
    return header.select(
        "salesorder_id",
        text.payment_type(F.col("payment_method"), F.col("is_cod")).alias("payment_type"),
        text.cod_check_label(text.cod_check_raw(F.col("extra_info"))).alias("is_cod_check"),
        text.pickup_code(F.col("extra_info")).alias("pick_code"),
    )


def store_label_profile(store: DataFrame) -> DataFrame:
    """Per store: the address, logo thumbnail and logo texts printed on labels."""
    return store.select(
        "store_id",
        text.store_address(F.col("address"), F.col("setting")).alias("store_address"),
        text.first_logo(F.col("logo")).alias("store_logo"),
        text.short_store_code(F.col("store_name")).alias("logo_store"),
        text.brand_code(F.col("store_name")).alias("logo_brand"),
    )


def label_total(profile: LabelProfile) -> Column:
    """The printed total: the marketplace amount for the profile's channels, else grand total."""
    return F.when(
        F.col("source").isin(*profile.marketplace_total_sources), F.col("total_amount_mp")
    ).otherwise(F.col("grand_total"))


def label_marketplace_amount(profile: LabelProfile) -> Column:
    """The printed marketplace amount under the profile's rules."""
    if profile.seller_amount_sources:
        return (
            F.when(F.col("source").isin(*profile.seller_amount_sources), F.col("grand_total"))
            .when(F.col("total_amount_mp").isNull() | (F.col("total_amount_mp") == 0), F.lit(0).cast("decimal(18,4)"))
            .otherwise(F.col("total_amount_mp"))
        )
    return F.coalesce(F.col("total_amount_mp"), F.col("grand_total") + F.col("buyer_shipping_cost"))


def label_buyer_shipping(profile: LabelProfile) -> Column:
    """The printed buyer shipping cost: the seller's own for the profile's channels."""
    if profile.seller_amount_sources:
        return F.when(
            F.col("source").isin(*profile.seller_amount_sources), F.col("shipping_cost")
        ).otherwise(F.col("buyer_shipping_cost"))
    return F.col("buyer_shipping_cost")


def order_label_totals(header: DataFrame) -> DataFrame:
    """Per order: total, marketplace amount and buyer shipping cost under both label layouts."""
    return header.select(
        "salesorder_id",
        label_total(STANDARD).alias("std_total"),
        label_marketplace_amount(STANDARD).alias("std_total_amount_mp"),
        label_buyer_shipping(STANDARD).alias("std_buyer_shipping_cost"),
        label_total(BUNDLE).alias("bundle_total"),
        label_marketplace_amount(BUNDLE).alias("bundle_total_amount_mp"),
        label_buyer_shipping(BUNDLE).alias("bundle_buyer_shipping_cost"),
    )


def label_instant_flags(overlay: DataFrame) -> DataFrame:
    """Per order overlay: whether its shipping service is same-day or international-like."""
    return overlay.select(
        "salesorder_id", "shipping_service", text.instant_flag(F.col("shipping_service")).alias("is_instant")
    )


def overlay_district_code(city_code: Column, district_code: Column) -> Column:
    """The request's routing codes joined by '- ', NULLs skipped."""
    return F.concat_ws("- ", city_code, district_code)


def order_label_identity(header: DataFrame, detail: DataFrame, overlay: DataFrame) -> DataFrame:
    """Per order line: short order number, tracking number and district code under both layouts."""
    hdr = header.select("salesorder_id", "salesorder_no", "tracking_number", "district_cd")
    ov = overlay.select("salesorder_id", "city_code", "district_code")
    lines = detail.select("salesorder_detail_id", "salesorder_id", "tracking_no", "ticket_no")
    joined = lines.join(hdr, "salesorder_id", "left").join(ov, "salesorder_id", "left")
    return joined.select(
        "salesorder_detail_id",
        text.order_number(F.col("salesorder_no")).alias("order_no"),
        F.coalesce("tracking_no", "ticket_no").alias("std_tracking"),
        F.coalesce("tracking_number", "tracking_no", "ticket_no").alias("bundle_tracking"),
        F.coalesce(F.col("district_cd"), F.lit("")).alias("std_district_code"),
        F.coalesce(F.col("district_cd"), overlay_district_code(F.col("city_code"), F.col("district_code"))).alias(
            "bundle_district_code"
        ),
    )
