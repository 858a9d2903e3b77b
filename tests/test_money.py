"""Proration, net sales and profit: hand-worked cases and a brute-force check in exact fractions."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from builders import frame
from niaga.operators.finance import (
    cogs_by_transaction,
    invoice_line_net_sales,
    order_gross_profit,
    order_line_net_sales,
)


def _header(i, no, **kw):
    base = dict(salesorder_id=i, salesorder_no=no, store_id=1)
    base.update(kw)
    return base


def _line(i, order, price, qty, disc=0, tax=0):
    return dict(salesorder_detail_id=i, salesorder_id=order, item_id=1, price=price, qty_in_base=qty,
                disc_amount=disc, tax_amount=tax)


def _run(spark, headers, lines, movements=()):
    h = frame(spark, "salesorder_header", headers)
    dt_ = frame(spark, "salesorder_detail", lines)
    m = frame(spark, "item_movement", list(movements))
    return {r["salesorder_detail_id"]: r for r in order_line_net_sales(h, dt_, m).collect()}


def test_shipping_spreads_by_gross_share(spark):
    rows = _run(spark, [_header(1, "A-1", shipping_cost=40)], [_line(1, 1, 100, 1), _line(2, 1, 300, 1)])
    assert rows[1]["shipping_cost"] == Decimal("10.0000")
    assert rows[2]["shipping_cost"] == Decimal("30.0000")


def test_large_fee_over_three_equal_lines_rounds_each_share(spark):
    rows = _run(spark, [_header(1, "A-1", service_fee=1000000)], [_line(i, 1, 1, 1) for i in (1, 2, 3)])
    assert {r["service_fee"] for r in rows.values()} == {Decimal("333333.3333")}


def test_very_large_documents_stay_exact(spark):
    rows = _run(spark, [_header(1, "A-1", service_fee=100_000_000)], [_line(i, 1, 100_000_000_000, 1) for i in (1, 2, 3)])
    assert rows[1]["service_fee"] == Decimal("33333333.3333")
    assert rows[1]["net_sales"] == Decimal("99966666666.67")


def test_zero_gross_document_gives_null_shares_and_net_sales(spark):
    rows = _run(spark, [_header(1, "A-1", shipping_cost=40)], [_line(1, 1, 0, 2), _line(2, 1, 0, 1)])
    assert all(r["shipping_cost"] is None and r["net_sales"] is None for r in rows.values())


def test_net_sales_puts_all_charges_over_one_denominator(spark):
    header = _header(1, "A-1", add_disc=20, service_fee=8, add_fee=4, shipping_cost=40, insurance_cost=12)
    rows = _run(spark, [header], [_line(1, 1, 100, 1, disc=10, tax=5), _line(2, 1, 300, 1)])
    assert rows[1]["net_sales"] == Decimal("102.00")


def test_null_discount_keeps_amounts_but_nulls_net_sales(spark):
    rows = _run(spark, [_header(1, "A-1")], [_line(1, 1, 2.5, 3, disc=None)])
    r = rows[1]
    assert (r["unit_price"], r["discount"], r["line_total"], r["net_sales"]) == (Decimal(3), Decimal(0), Decimal(8), None)


def test_shared_order_number_shares_one_total(spark):
    headers = [_header(1, "A-1", shipping_cost=40), _header(2, "A-1", shipping_cost=0)]
    rows = _run(spark, headers, [_line(1, 1, 100, 1), _line(2, 2, 300, 1)])
    assert rows[1]["shipping_cost"] == Decimal("10.0000")
    assert rows[2]["shipping_cost"] == Decimal("0.0000")


def test_cost_of_goods_and_profit(spark):
    movements = [
        dict(item_movement_id=1, trx_no="A-1", item_id=1, location_id=1, qty=-1, amount=-60, invoice_detail_id=7),
        dict(item_movement_id=2, trx_no="A-1", item_id=1, location_id=1, qty=-1, amount=-40, invoice_detail_id=8),
        dict(item_movement_id=3, trx_no="A-1", item_id=1, location_id=1, qty=-1, amount=-5, invoice_detail_id=None),
    ]
    header = _header(1, "A-1", sub_total=400, total_disc=10, add_disc=20, add_fee=4)
    m = frame(spark, "item_movement", movements)
    cogs = {r["trx_no"]: r["cogs"] for r in cogs_by_transaction(m).collect()}
    assert cogs == {"A-1": Decimal("100.0000")}
    profit = order_gross_profit(frame(spark, "salesorder_header", [header]), m).collect()[0]
    assert profit["cogs"] == Decimal("100.00") and profit["gross_profit"] == Decimal("274.0000")
    rows = _run(spark, [header], [_line(1, 1, 100, 1), _line(2, 1, 300, 1)], movements)
    assert {r["gross_profit"] for r in rows.values()} == {Decimal("274.0000")}


def _half_away(x: Fraction, places: int) -> Decimal:
    scaled = x * 10**places
    n = abs(scaled)
    whole = n.numerator // n.denominator
    if (n - whole) * 2 >= 1:
        whole += 1
    value = Decimal(whole if scaled >= 0 else -whole).scaleb(-places)
    return value.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def test_random_documents_match_exact_fractions(spark):
    rng = random.Random(7)
    headers, lines, line_id = [], [], 0
    for doc in range(60):
        charges = {c: Decimal(rng.randint(-5000000, 90000000)) / 10000 for c in
                   ("service_fee", "add_fee", "shipping_cost", "insurance_cost", "add_disc")}
        headers.append(_header(doc, f"D-{doc % 45}", **charges))
        for _ in range(rng.randint(1, 6)):
            line_id += 1
            lines.append(_line(line_id, doc, Decimal(rng.randint(0, 99999999)) / 10000,
                               Decimal(rng.randint(1, 400000)) / 10000,
                               disc=Decimal(rng.randint(0, 50000)) / 100, tax=Decimal(rng.randint(0, 90000)) / 100))
    got = _run(spark, headers, lines)
    by_doc = {}
    head = {h["salesorder_id"]: h for h in headers}
    for ln in lines:
        by_doc.setdefault(head[ln["salesorder_id"]]["salesorder_no"], []).append(ln)
    for no, doc_lines in by_doc.items():
        total = sum(Fraction(ln["price"]) * Fraction(ln["qty_in_base"]) for ln in doc_lines)
        for ln in doc_lines:
            h = head[ln["salesorder_id"]]
            gross = Fraction(ln["price"]) * Fraction(ln["qty_in_base"])
            row = got[ln["salesorder_detail_id"]]
            if total == 0:
                assert row["net_sales"] is None
                continue
            for c in ("service_fee", "add_fee", "shipping_cost", "insurance_cost"):
                assert row[c] == _half_away(Fraction(h[c]) * gross / total, 4), (no, c)
            k = Fraction(h["add_fee"]) + Fraction(h["shipping_cost"]) + Fraction(h["insurance_cost"]) \
                - Fraction(h["add_disc"]) - Fraction(h["service_fee"])
            net = gross - Fraction(ln["disc_amount"]) + Fraction(ln["tax_amount"]) + k * gross / total
            assert row["net_sales"] == _half_away(net, 2), no


def test_invoice_lines_prorate_within_invoice_number(spark):
    ih = frame(spark, "invoice_header", [dict(invoice_id=1, invoice_no="INV-1", store_id=1, shipping_cost=40)])
    idl = frame(spark, "invoice_detail", [
        dict(invoice_detail_id=1, invoice_id=1, item_id=1, price=100, qty_in_base=1),
        dict(invoice_detail_id=2, invoice_id=1, item_id=1, price=300, qty_in_base=1, salesorder_detail_id=9),
    ])
    rows = {r["invoice_detail_id"]: r for r in invoice_line_net_sales(ih, idl).collect()}
    assert rows[1]["shipping_cost"] == Decimal("10.0000") and rows[2]["shipping_cost"] == Decimal("30.0000")
    assert rows[1]["net_sales"] is None  # discount and tax are NULL on these lines


def test_monthly_summary_counts_profit_per_document_and_cost_per_number(spark):
    import datetime as dt

    from builders import tables, ts
    from niaga.jobs import DEFAULT_PERIOD
    from niaga.plans.sales_report import sales_report_monthly_summary

    # Two orders share a number with a ledger cost of 100; each has two lines.
    def summary(*subtotals):
        t = tables(
            spark,
            salesorder_header=[
                dict(salesorder_id=i, salesorder_no="SP-1", source=1, store_id=1, location_id=1, is_paid=True,
                     transaction_date=ts("2025-05-01 10:00"), sub_total=s, total_disc=0)
                for i, s in enumerate(subtotals)
            ],
            salesorder_detail=[
                dict(salesorder_detail_id=10 * i + k, salesorder_id=i, item_id=1, price=50, qty_in_base=1, disc_amount=0, tax_amount=0)
                for i in range(len(subtotals)) for k in (1, 2)
            ],
            item=[dict(item_id=1, item_group_id=1, item_code="SKU-1", item_name="Shirt")],
            store=[dict(store_id=1, store_name="Shop")],
            item_movement=[dict(item_movement_id=1, trx_no="SP-1", invoice_detail_id=1, amount=-100)],
        )
        (row,) = sales_report_monthly_summary(t, DEFAULT_PERIOD).collect()
        assert row["month"] == dt.date(2025, 5, 1) and row["lines"] == 4 and row["documents"] == 1
        return int(row["cogs"]), int(row["gross_profit"])

    assert summary(300, 400) == (100, 500)
    assert summary(300, 300) == (100, 400)
