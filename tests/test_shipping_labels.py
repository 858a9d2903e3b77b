"""Shipping labels: rollup rules on hand-built orders and invariants on the sample tables."""

from __future__ import annotations

import json
import os
from decimal import Decimal
from pathlib import Path

from builders import tables, ts
from niaga.plans.shipping_labels import bundle_shipping_labels, shipping_labels
from niaga.session import checkpoint_root
from niaga.sources.tables import Tables


def _one_order(spark, lines, picks=(), components=None):
    # One label request for one order; the masked name and phone are made up for the test.
    payload = json.dumps([{"salesorder_id": 1, "city_code": "JK", "district_code": "01", "shipping_service": "SameDay",
                           "logo_dropoff": "d.png", "logo_delivery": "v.png", "masked_customer_name": "A***",
                           "masked_customer_phone": "08***"}])
    items = [dict(item_id=10, item_group_id=1, item_code="SKU-1", item_name="Shirt", is_bundle=False, package_weight=200)]
    if components:
        items.append(dict(item_id=20, item_group_id=1, item_code="BDL-1", item_name="Set", is_bundle=True,
                          package_weight=500, components=components))
        items += [dict(item_id=c["item_id"], item_group_id=1, item_code=f"SKU-{c['item_id']}", item_name="P")
                  for c in components]
    return tables(
        spark,
        salesorder_header=[dict(salesorder_id=1, salesorder_no="SP-77", source=1, store_id=1,
                                transaction_date=ts("2025-05-01 10:00"), grand_total=100)],
        salesorder_detail=lines,
        item=items,
        store=[dict(store_id=1, store_name="Lumo Store")],
        channel_status=[dict(source=1, channel_name="Pasar", channel_status="new", status="New")],
        picklist_detail=list(picks),
        label_request=[dict(request_id=1, requested_at=ts("2025-05-02 10:00"), requested_by="ops", payload=payload)],
    )


def _line(i, qty, item=10):
    return dict(salesorder_detail_id=i, salesorder_id=1, item_id=item, qty_in_base=qty)


def test_standard_label_merges_equal_lines_whatever_their_quantity(spark):
    t = _one_order(spark, [_line(1, 1), _line(2, 1), _line(3, 3)])
    rows = shipping_labels(t).collect()
    assert len(rows) == 1
    assert rows[0]["qty_in_base"] == Decimal("5.0000") and rows[0]["berat"] == Decimal("1000.00000000")
    assert rows[0]["order_no"] == "77" and rows[0]["row_number"] == 1 and rows[0]["is_instant"] == 1


def test_bundle_label_merges_only_lines_of_equal_quantity(spark):
    t = _one_order(spark, [_line(1, 1), _line(2, 1), _line(3, 3)])
    rows = bundle_shipping_labels(t).collect()
    assert sorted(r["qty_in_base"] for r in rows) == [Decimal("2.0000"), Decimal("3.0000")]
    assert [r["row_number"] for r in rows] == [1, 2]
    assert {r["logo_store"] for r in rows} == {"lumo"}
    assert {r["district_code"] for r in rows} == {"JK- 01"}


def test_line_on_two_picklists_prints_twice_on_standard_label(spark):
    picks = [dict(picklist_id=p, picklist_no=f"PL{p}", picklist_created_date=ts("2025-05-01 12:00"), salesorder_id=1,
                  salesorder_detail_id=1, bin_final_code=b) for p, b in ((1, "A1"), (2, "B2"), (2, "B9"))]
    rows = shipping_labels(_one_order(spark, [_line(1, 2)], picks)).collect()
    assert sorted((r["picklist_no"], r["bin_final_code"]) for r in rows) == [("PL1", "A1"), ("PL2", "B9")]
    assert {r["qty_in_base"] for r in rows} == {Decimal("2.0000")}


def test_bundle_components_show_line_quantity_on_first_row_only(spark):
    comps = [{"item_id": 31, "qty": Decimal("1")}, {"item_id": 32, "qty": Decimal("3")}]
    rows = bundle_shipping_labels(_one_order(spark, [_line(1, 2, item=20)], components=comps)).collect()
    assert len(rows) == 2
    masters = sorted((r["qty_in_base_master"] is not None, r["sum_qty"]) for r in rows)
    assert masters == [(False, Decimal("6.00000000")), (True, Decimal("2.00000000"))]


def test_sample_tables_number_rows_from_one_per_order(spark, data_dir):
    t = Tables.at(spark, os.path.join(data_dir, "sf0.001"))
    for df in (shipping_labels(t), bundle_shipping_labels(t)):
        rows = df.collect()
        assert rows, "no label lines"
        keys = [(r["order_no"] is None, r["order_no"] or "", r["row_number"]) for r in rows]
        assert keys == sorted(keys), "not sorted by order number"
        seen = {}
        for r in rows:
            seen.setdefault(r["order_no"], set()).add(r["row_number"])
        assert all(n == set(range(1, len(n) + 1)) for n in seen.values())


def test_explicit_batch_restricts_the_labels(spark, data_dir):
    from niaga.sources.label_requests import label_overlay_latest
    from pyspark.sql import functions as F

    t = Tables.at(spark, os.path.join(data_dir, "sf0.001"))
    requested = label_overlay_latest(t.label_request).join(t.salesorder_detail.select("salesorder_id").distinct(),
                                                           "salesorder_id")
    ids = [r["salesorder_id"] for r in requested.orderBy("salesorder_id").limit(3).collect()]
    numbers = {
        r["n"] for r in t.salesorder_header.where(F.col("salesorder_id").isin(ids))
        .select(F.substr("salesorder_no", F.instr("salesorder_no", "-") + 1).alias("n")).collect()
    }
    for labels in (shipping_labels(t, order_ids=ids), bundle_shipping_labels(t, order_ids=ids)):
        assert {r["order_no"] for r in labels.collect()} == numbers


def test_given_order_without_a_request_prints_without_name_and_phone(spark):
    t = _one_order(spark, [_line(1, 2)])
    t.frames["label_request"] = t.label_request.limit(0)
    assert shipping_labels(t).count() == 0
    for labels in (shipping_labels(t, order_ids=[1]), bundle_shipping_labels(t, order_ids=[1])):
        assert [(r["order_no"], r["customer_name"], r["phone"]) for r in labels.collect()] == [("77", None, None)]


def test_own_overlay_replaces_the_requests(spark):
    from niaga.sources.label_requests import label_overlay_latest
    from pyspark.sql import functions as F

    t = _one_order(spark, [_line(1, 2)])
    # A masked name made up for the test.
    overlay = label_overlay_latest(t.label_request).withColumn("masked_customer_name", F.lit("B***"))
    assert [r["customer_name"] for r in shipping_labels(t, overlay=overlay).collect()] == ["B***"]


def test_lines_of_orders_that_share_a_number_are_numbered_together(spark):
    items = [dict(item_id=i, item_group_id=1, item_code=None if i == 3 else f"SKU-{i}", item_name="P", is_bundle=False)
             for i in range(1, 4)]
    t = tables(
        spark,
        salesorder_header=[dict(salesorder_id=i, salesorder_no="SP-7" if i % 4 else f"SP-x{i}", source=1, store_id=1,
                                transaction_date=ts("2025-05-01 10:00"), grand_total=i, note="n" * i)
                           for i in range(1, 201)],
        salesorder_detail=[dict(salesorder_detail_id=i * 10 + k, salesorder_id=i, item_id=k, qty_in_base=k)
                           for i in range(1, 201) for k in range(1, 4)],
        item=items,
    )
    for labels in (shipping_labels, bundle_shipping_labels):
        rows = labels(t, order_ids=list(range(1, 201))).collect()
        assert len(rows) == 600
        shared = [r for r in rows if r["order_no"] == "7"]
        assert [r["row_number"] for r in shared] == list(range(1, 451))
        assert [r["item_code"] for r in shared] == ["SKU-1"] * 150 + ["SKU-2"] * 150 + [None] * 150
        # Each line keeps the fields of its own order.
        assert all(len(r["note"]) == r["total"] for r in rows)
    masters = [r["row_number"] for r in shared if r["qty_in_base_master"] is not None]
    assert masters == [1, 151, 301]


def _checkpoint_files(spark):
    checkpoint_root(spark)
    root = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    return {p for p in root.rglob("*") if p.is_file()}


def test_notes_of_orders_are_not_written_aside(spark):
    # A long note made up for the test.
    note = os.urandom(200_000).hex()
    t = _one_order(spark, [_line(1, 2)])
    t.frames["salesorder_header"] = tables(spark, salesorder_header=[
        dict(salesorder_id=1, salesorder_no="SP-77", source=1, store_id=1, transaction_date=ts("2025-05-01 10:00"), note=note)
    ]).salesorder_header
    before = _checkpoint_files(spark)
    for labels in (shipping_labels(t, order_ids=[1]), bundle_shipping_labels(t, order_ids=[1])):
        assert [r["note"] for r in labels.collect()] == [note]
        assert sum(p.stat().st_size for p in _checkpoint_files(spark) - before) < len(note) / 2


def test_lines_of_requested_orders_are_not_written_aside(spark):
    # A long item name made up for the test.
    name = os.urandom(200_000).hex()
    t = _one_order(spark, [_line(1, 2)])
    t.frames["item"] = tables(spark, item=[dict(item_id=10, item_group_id=1, item_code="SKU-1", item_name=name)]).item
    before = _checkpoint_files(spark)
    labels = shipping_labels(t)
    assert [r["item_name"] for r in labels.collect()] == [name]
    assert sum(p.stat().st_size for p in _checkpoint_files(spark) - before) < len(name) / 2
