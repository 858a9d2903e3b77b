"""Writing results: the published sales report, keyed tables, check history and quarantine."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from builders import frame, ts
from niaga.operators.documents import ReportPeriod, status_milestones
from niaga.sources import report_table
from niaga.sources.report_table import read_sales_report, write_sales_report
from niaga.sources.sinks import write_milestone_table, write_quarantine, write_validation

UTC = dt.timezone.utc
SCHEMA = "order_no string, order_date timestamp, location_id long, qty long"


def _period(first, last, locations=(1, 2)):
    return ReportPeriod(date_from=ts(f"{first} 00:00"), date_to=ts(f"{last} 00:00"), location_ids=locations, as_of=dt.date(2025, 12, 31))


def _report(spark, *rows):
    return spark.createDataFrame([(no, ts(f"{day} 10:00"), place, qty) for no, day, place, qty in rows], SCHEMA)


def _published(spark, path):
    return {(r["order_no"], r["order_month"], r["qty"]) for r in read_sales_report(spark, path).collect()}


@pytest.fixture
def published(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="niaga-report-"), "sales_report")
    rows = [("A", "2025-02-03", 1, 1), ("B", "2025-03-04", 1, 2), ("C", "2025-03-05", 2, 3), ("D", "2025-04-06", 1, 4)]
    write_sales_report(_report(spark, *rows), path, _period("2025-01-01", "2025-12-31"))
    return path


def test_rerun_replaces_changed_rows_of_its_period_only(spark, published):
    write_sales_report(_report(spark, ("B", "2025-03-04", 1, 20)), published, _period("2025-03-01", "2025-03-31", (1,)))
    assert _published(spark, published) == {
        ("A", "2025-02", 1), ("B", "2025-03", 20), ("C", "2025-03", 3), ("D", "2025-04", 4),
    }


def test_a_month_left_without_rows_disappears(spark, published):
    write_sales_report(_report(spark), published, _period("2025-02-01", "2025-03-31"))
    assert _published(spark, published) == {("D", "2025-04", 4)}
    write_sales_report(_report(spark), published, _period("2025-01-01", "2025-12-31"))
    assert _published(spark, published) == set()


def test_a_stop_before_publishing_changes_nothing(spark, published, monkeypatch):
    before = _published(spark, published)

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(report_table, "_publish", stop)
    with pytest.raises(KeyboardInterrupt):
        write_sales_report(_report(spark, ("Z", "2025-03-04", 1, 9)), published, _period("2025-03-01", "2025-03-31"))
    assert _published(spark, published) == before


def test_reading_an_unpublished_report_is_an_error(spark):
    with pytest.raises(FileNotFoundError):
        read_sales_report(spark, tempfile.mkdtemp(prefix="niaga-report-"))


def test_milestones_checks_and_quarantine_are_written(spark):
    base = tempfile.mkdtemp(prefix="niaga-sinks-")
    status = frame(spark, "salesorder_status", [dict(salesorder_id=i, action_id="120", created_date=ts("2025-01-01 10:00")) for i in (1, 2)])
    write_milestone_table(status_milestones(status), f"{base}/milestones")
    assert spark.read.parquet(f"{base}/milestones").count() == 2
    for run in (1, 2):
        write_validation(spark.createDataFrame([("item", run)], "name string, rows long"), f"{base}/checks")
        write_quarantine(spark.createDataFrame([(run, "[{")], "request_id long, payload string"), f"{base}/quarantine")
    assert spark.read.parquet(f"{base}/checks").where("checked_at IS NOT NULL").count() == 2
    assert {r["request_id"] for r in spark.read.parquet(f"{base}/quarantine").where("quarantined_at IS NOT NULL").collect()} == {1, 2}
