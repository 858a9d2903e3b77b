"""A stored sales report is brought up to date from new rows alone."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pytest
from builders import frame, ts
from niaga import jobs
from niaga.plans.report_refresh import refresh_sales_report
from niaga.plans.sales_report import sales_report
from niaga.sources import report_table
from niaga.sources.report_table import read_sales_report, write_sales_report
from niaga.sources.schemas import TABLE_SCHEMAS
from niaga.sources.tables import Tables
from oracle_compare import spark_rows

ORDER = dict(is_paid=True, location_id=1, store_id=1, source=1, sub_total=10, total_disc=0, add_fee=6)
LINE = dict(item_id=1, price=10, qty_in_base=1, disc_amount=0, tax_amount=0)

OLD = {
    "item": [dict(item_id=1, item_group_id=1, item_code="A", item_name="a")],
    "salesorder_header": [
        dict(ORDER, salesorder_id=i, salesorder_no=no, transaction_date=ts(f"2025-{month:02d}-05 10:00"))
        for i, no, month in ((1, "N-1", 2), (2, "N-2", 2), (3, "N-3", 3), (4, "N-4", 4))
    ],
    # The lines of order 5 and of invoice 1 are there before their headers.
    "salesorder_detail": [dict(LINE, salesorder_detail_id=10 + i, salesorder_id=i) for i in (1, 2, 3, 4, 5)],
    "invoice_detail": [dict(LINE, invoice_detail_id=1, invoice_id=1)],
}
NEW = {
    # Shares its number with an older order of another month, and so changes how that one's fees are divided.
    "salesorder_header": [dict(ORDER, salesorder_id=5, salesorder_no="N-1", transaction_date=ts("2025-05-05 10:00"))],
    "invoice_header": [dict(invoice_id=1, invoice_no="I-1", location_id=1, store_id=1, transaction_date=ts("2025-05-06 10:00"))],
    "item_movement": [
        dict(item_movement_id=1, trx_no="N-2", item_id=1, location_id=1, qty=-1, amount=-4, invoice_detail_id=9),
        dict(item_movement_id=2, trx_no="N-4", item_id=1, location_id=1, qty=-1, amount=-4),
    ],
    # The second event is of a kind that the report does not show.
    "salesorder_status": [
        dict(salesorder_id=3, action_id="120", created_date=ts("2025-03-05 11:00")),
        dict(salesorder_id=4, action_id="999", created_date=ts("2025-04-05 11:00")),
    ],
}


@pytest.fixture
def stored(spark):
    """Tables with the new rows, the new rows, and a report stored before they came."""
    old = Tables(spark, frames={name: frame(spark, name, OLD.get(name, [])) for name in TABLE_SCHEMAS})
    whole = Tables(spark, frames={name: frame(spark, name, OLD.get(name, []) + NEW.get(name, [])) for name in TABLE_SCHEMAS})
    path = os.path.join(tempfile.mkdtemp(prefix="niaga-refresh-"), "report")
    write_sales_report(sales_report(old, jobs.DEFAULT_PERIOD), path, jobs.DEFAULT_PERIOD)
    return whole, {name: frame(spark, name, rows) for name, rows in NEW.items()}, path


def _rows(spark, path):
    return spark_rows(read_sales_report(spark, path).drop(report_table.MONTH))


def _runs(path):
    return sorted(os.listdir(os.path.join(path, report_table.LISTS)))


def test_only_changed_documents_are_replaced(spark, stored):
    whole, new, path = stored
    changes = {r.order_no: tuple(r)[2:] for r in refresh_sales_report(whole, new, path, jobs.DEFAULT_PERIOD).collect()}
    assert _rows(spark, path) == spark_rows(sales_report(whole, jobs.DEFAULT_PERIOD))
    assert changes == {
        "N-1": ("changed", 1, 2, Decimal("16.00"), Decimal("26.00")),
        "N-2": ("changed", 1, 1, Decimal("16.00"), Decimal("16.00")),
        "N-3": ("changed", 1, 1, Decimal("16.00"), Decimal("16.00")),
        "I-1": ("added", 0, 1, None, Decimal("10.00")),
    }
    # The month of the untouched order keeps its files.
    months = {f"2025-{m:02d}": len([d for d in os.listdir(f"{path}/order_month=2025-{m:02d}") if "run=" in d]) for m in (2, 3, 4, 5)}
    assert months == {"2025-02": 2, "2025-03": 2, "2025-04": 1, "2025-05": 1}


def test_a_refresh_without_differences_publishes_nothing(spark, stored):
    whole, new, path = stored
    refresh_sales_report(whole, new, path, jobs.DEFAULT_PERIOD)
    runs = _runs(path)
    assert refresh_sales_report(whole, new, path, jobs.DEFAULT_PERIOD).count() == 0
    assert refresh_sales_report(whole, {n: f.limit(0) for n, f in new.items()}, path, jobs.DEFAULT_PERIOD).count() == 0
    assert _runs(path) == runs


def test_a_stopped_refresh_leaves_the_report_and_can_run_again(spark, stored, monkeypatch):
    whole, new, path = stored
    before = _rows(spark, path)
    with monkeypatch.context() as patch:
        patch.setattr(report_table, "_publish", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            refresh_sales_report(whole, new, path, jobs.DEFAULT_PERIOD)
    assert _rows(spark, path) == before
    assert refresh_sales_report(whole, new, path, jobs.DEFAULT_PERIOD).count() == 4
    assert _rows(spark, path) == spark_rows(sales_report(whole, jobs.DEFAULT_PERIOD))
