"""Stock layers, reorder quantities and status timelines on built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from builders import frame, ts
from niaga.operators.documents import order_status_history
from niaga.operators.stock import reorder_plan, stock_age_layers


def _posting(number, qty, day, amount=None, item=1):
    return dict(item_movement_id=number, trx_no="T", item_id=item, location_id=1, qty=qty, amount=amount, created_date=ts(day))


def test_issues_use_up_the_oldest_receipts_whatever_their_date(spark):
    ledger = frame(spark, "item_movement", [
        _posting(1, -5, "2025-01-01 00:00"),
        _posting(2, 4, "2025-01-02 10:00", 40),
        _posting(3, 3, "2025-01-02 10:00", 10),
        _posting(4, 2, "2025-01-05 00:00"),
        _posting(5, 0, "2025-01-06 09:00"),
        _posting(6, 1, "2025-01-01 00:00", 1, item=2),
        _posting(7, -1, "2025-01-03 00:00", 1, item=2),
    ])
    got = {r.item_movement_id: (r.remaining_qty, r.remaining_value, r.age_days) for r in stock_age_layers(ledger).collect()}
    assert got == {3: (Decimal(2), Decimal("6.6667"), 3), 4: (Decimal(2), None, 1)}


def test_reorder_counts_bundles_as_components_and_rounds_up(spark):
    item = frame(spark, "item", [
        dict(item_id=1, item_group_id=1, item_code="A", item_name="a"),
        dict(item_id=2, item_group_id=1, item_code="B", item_name="b", is_bundle=True, components=[(1, Decimal(2))]),
    ])
    header = frame(spark, "salesorder_header", [
        dict(salesorder_id=1, location_id=1, is_paid=True, transaction_date=ts("2025-12-01 00:00")),
        dict(salesorder_id=2, location_id=1, is_paid=True, transaction_date=ts("2025-12-31 00:00")),
    ])
    detail = frame(spark, "salesorder_detail", [
        dict(salesorder_detail_id=1, salesorder_id=1, item_id=1, qty_in_base=1),
        dict(salesorder_detail_id=2, salesorder_id=1, item_id=2, qty_in_base=3),
        dict(salesorder_detail_id=3, salesorder_id=2, item_id=1, qty_in_base=100),
    ])
    ledger = frame(spark, "item_movement", [_posting(1, 1, "2025-01-01 00:00")])
    as_of = dt.datetime(2025, 12, 31, tzinfo=dt.timezone.utc)
    row, = reorder_plan(header, detail, item, ledger, as_of).collect()
    # 7 sold in 90 days: 2.33 for 30 days, less the one in stock.
    assert (row.units_sold, row.on_hand, row.reorder_qty) == (7, 1, 2)
    assert abs(row.days_of_cover - 90 / 7) < 1e-9


def test_status_periods_run_on_over_days(spark):
    events = [
        ("a", "2025-01-01 08:00"), ("a", "2025-01-01 09:00"), ("a", "2025-01-02 08:00"), ("b", "2025-01-02 08:00"),
        ("b", "2025-01-04 08:00"), ("a", "2025-01-05 08:00"), ("a", "2025-01-05 08:00"),
    ]
    status = frame(spark, "salesorder_status", [dict(salesorder_id=1, action_id=a, created_date=ts(t)) for a, t in events])
    got = [tuple(r)[1:] for r in order_status_history(status).orderBy("period_no").collect()]
    at = [dt.datetime(2025, 1, day, 8) for day in (1, 2, 5)]
    assert got == [(1, "a", at[0], at[1]), (2, "b", at[1], at[2]), (3, "a", at[2], None)]
