"""Status milestones and report eligibility on hand-built rows."""

from __future__ import annotations

import datetime as dt

from builders import frame, ts
from niaga.operators.documents import ReportPeriod, eligible_sales_orders, status_milestones

UTC = dt.timezone.utc


def test_latest_time_per_code_ignoring_padded_codes_and_null_times(spark):
    rows = [
        dict(salesorder_id=1, action_id="120", created_date=ts("2025-01-01 09:00"), received_at=ts("2025-01-01 09:00")),
        dict(salesorder_id=1, action_id="120", created_date=ts("2025-01-01 11:00"), received_at=ts("2025-01-03 11:00")),
        dict(salesorder_id=1, action_id="120 ", created_date=ts("2025-01-02 11:00"), received_at=ts("2025-01-02 11:00")),
        dict(salesorder_id=1, action_id="900", created_date=None, received_at=ts("2025-01-02 11:00")),
        dict(salesorder_id=2, action_id="XYZ", created_date=ts("2025-01-02 11:00"), received_at=ts("2025-01-02 11:00")),
    ]
    got = {r["salesorder_id"]: r for r in status_milestones(frame(spark, "salesorder_status", rows)).collect()}
    assert (got[1]["paid_at"].day, got[1]["paid_at"].hour) == (1, 11)
    assert got[1]["rts_at"] is None
    assert set(got) == {1, 2} and got[2]["paid_at"] is None


def test_eligibility_rules(spark):
    period = ReportPeriod(
        date_from=dt.datetime(2024, 1, 1, tzinfo=UTC),
        date_to=dt.datetime(2024, 3, 31, tzinfo=UTC),
        location_ids=(1,),
        as_of=dt.date(2024, 4, 1),
    )
    base = dict(salesorder_no="X", store_id=1, location_id=1, transaction_date=ts("2024-02-01 10:00"), is_paid=True)
    rows = [
        dict(base, salesorder_id=1, is_canceled=None),
        dict(base, salesorder_id=2, is_paid=None, is_canceled=False),
        dict(base, salesorder_id=3, is_canceled=False, source=2, channel_status="void"),
        dict(base, salesorder_id=4, source=64, transaction_date=ts("2024-01-02 00:00")),
        dict(base, salesorder_id=5, source=64, transaction_date=ts("2024-01-01 23:00")),
        dict(base, salesorder_id=6, source=1, transaction_date=ts("2024-01-01 00:00")),
        dict(base, salesorder_id=7, transaction_date=ts("2024-03-31 10:00")),  # after a date-only end
        dict(base, salesorder_id=8, location_id=None),
        dict(base, salesorder_id=9, source=2, channel_status="Void "),  # unmapped text: kept
    ]
    cs = [dict(source=2, channel_name="C", channel_status="void", status="Void", internal_status="CANCELED")]
    got = eligible_sales_orders(frame(spark, "salesorder_header", rows), frame(spark, "channel_status", cs), period)
    assert sorted(r["salesorder_id"] for r in got.collect()) == [1, 4, 6, 9]
