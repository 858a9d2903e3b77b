"""Label text fields: hand-worked cases, including odd inputs."""

from __future__ import annotations

from decimal import Decimal

from builders import frame
from niaga.operators.labels import (
    clean_order_notes,
    order_label_totals,
    order_payment_flags,
    order_shipping_addresses,
    store_label_profile,
)
from niaga.operators.documents import express_flags
from pyspark.sql import functions as F

from niaga.functions.text import instant_flag, order_number


def _by_id(df, key="salesorder_id"):
    return {r[key]: r for r in df.collect()}


def test_order_number_drops_channel_prefix(spark):
    df = spark.createDataFrame([("SP-12-3",), ("X1",), (None,)], "n string")
    assert [r[0] for r in df.select(order_number(F.col("n"))).collect()] == ["12-3", "X1", None]


def test_clean_note(spark):
    notes = {
        1: "\u200ba\n b\t",  # zero-width space first, a newline run inside, a tab at the end
        2: "\u00a0  hi  there \u200d",
        3: "emoji \U0001F642\r\n\r\nok",
    }
    h = frame(spark, "salesorder_header", [dict(salesorder_id=k, note=v) for k, v in notes.items()]
              + [dict(salesorder_id=4, note=None)])
    got = {k: r["note"] for k, r in _by_id(clean_order_notes(h)).items()}
    assert got == {1: "a b ", 2: "hi there", 3: "emoji \U0001F642 ok"}


def test_payment_type_rules(spark):
    rows = [
        dict(salesorder_id=1, payment_method="NON COD", is_cod=True),
        dict(salesorder_id=2, payment_method="NON-COD"),
        dict(salesorder_id=3, payment_method="Cash-on-Delivery"),
        dict(salesorder_id=4, payment_method=None),
        dict(salesorder_id=5, payment_method="Bayar di Tempat (COD)"),
        dict(salesorder_id=6, payment_method="cod"),
        dict(salesorder_id=7, payment_method="", is_cod=True),
    ]
    got = {k: r["payment_type"] for k, r in _by_id(order_payment_flags(frame(spark, "salesorder_header", rows))).items()}
    assert got == {1: "non cod", 2: "cod", 3: "cod", 4: "non cod", 5: "cod", 6: "non cod", 7: "cod"}


def test_cod_check_and_pickup_code_from_extra_info(spark):
    rows = [
        dict(salesorder_id=1, extra_info='{"cod_mutual_check": true, "pickup_code": "P1"}'),
        dict(salesorder_id=2, extra_info='{"cod_mutual_check": "on"}'),
        dict(salesorder_id=3, extra_info='{"cod_mutual_check": false}'),
        dict(salesorder_id=4, extra_info='{}'),
        dict(salesorder_id=5, extra_info='{"cod_mutual_check": '),  # truncated JSON, made up for the test
        dict(salesorder_id=6, extra_info=None),
    ]
    got = _by_id(order_payment_flags(frame(spark, "salesorder_header", rows)))
    assert {k: r["is_cod_check"] for k, r in got.items()} == {1: "Yes", 2: "Yes", 3: "No", 4: "No", 5: "No", 6: "No"}
    assert got[1]["pick_code"] == "P1" and got[5]["pick_code"] == "" and got[6]["pick_code"] == ""


def test_instant_flag(spark):
    df = spark.createDataFrame([("SameDay",), ("International",), ("Instant",), (None,), ("Same Day",)], "s string")
    assert [r[0] for r in df.select(instant_flag(F.col("s"))).collect()] == [1, 1, 0, 0, 0]


def test_express_flag(spark):
    rows = [dict(salesorder_id=i, booking_no=b) for i, b in enumerate([None, "", " ", "B1"])]
    got = {k: r["is_kilat"] for k, r in _by_id(express_flags(frame(spark, "salesorder_header", rows))).items()}
    assert got == {0: "Tidak", 1: "Tidak", 2: "Ya", 3: "Ya"}


def test_shipping_address_fallbacks_and_blanking(spark):
    parts = dict(shipping_address="Jl A", shipping_area="Area", shipping_city="City", shipping_province="Prov",
                 shipping_post_code="123", shipping_country="ID")
    headers = [
        dict(salesorder_id=1, source=1, **parts),
        dict(salesorder_id=2, source=64, **parts),
        dict(salesorder_id=3, source=0, **parts),
        dict(salesorder_id=4, source=1, contact_id=9, shipping_country="ID"),
        dict(salesorder_id=5, source=None, contact_id=99),
    ]
    contacts = [dict(contact_id=9, contact_name="x", s_address="Jl C", s_area=None, s_city="Kota", s_province="P",
                     s_post_code="9")]
    got = _by_id(order_shipping_addresses(frame(spark, "salesorder_header", headers), frame(spark, "contact", contacts)))
    assert got[1]["full_address"] == "Jl A , Area City , Prov , 123 ID"
    assert got[2]["full_address"] == "Jl A     "
    assert got[3]["full_address"] == " , Area City , Prov , 123 ID"
    assert got[4]["full_address"] == "Jl C Kota , P , 9 ID"
    assert got[5]["full_address"] == " "


def test_store_profile(spark):
    rows = [
        dict(store_id=1, store_name="Lumo Shop", setting='{"default_pickup_address": {"address": "Shop - Jl B - X"}}',
             logo=[{"thumbnail": None}, {"thumbnail": "b"}]),
        dict(store_id=2, store_name="Nara", setting='{"default_pickup_address": {"address": "Shop"}}', logo=[]),
        dict(store_id=3, store_name="Ab", setting=None, logo=None),
        dict(store_id=4, store_name="x", address="Given", setting="{broken", logo=[{"thumbnail": "t"}]),
    ]
    got = _by_id(store_label_profile(frame(spark, "store", rows)), "store_id")
    assert [got[i]["store_address"] for i in (1, 2, 3, 4)] == ["Jl B", "", None, "Given"]
    assert [got[i]["store_logo"] for i in (1, 2, 3, 4)] == ["", "", "", "t"]
    assert [got[i]["logo_brand"] for i in (1, 2, 3, 4)] == ["lumo", "nara", "nara", "nara"]
    assert got[1]["logo_store"] == "Lum"


def test_label_totals_use_raw_marketplace_amount(spark):
    rows = [
        dict(salesorder_id=1, source=64, total_amount_mp=None, grand_total=100, buyer_shipping_cost=9),
        dict(salesorder_id=2, source=1, total_amount_mp=50, grand_total=100, shipping_cost=7, buyer_shipping_cost=9),
    ]
    got = _by_id(order_label_totals(frame(spark, "salesorder_header", rows)))
    assert got[1]["std_total"] is None and got[1]["std_total_amount_mp"] == Decimal("109.0000")
    assert got[1]["bundle_total_amount_mp"] == Decimal("0.0000")
    assert got[2]["bundle_total_amount_mp"] == Decimal("100.0000") and got[2]["bundle_buyer_shipping_cost"] == Decimal("7.0000")
