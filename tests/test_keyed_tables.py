"""Tables stored by document id give equal reports, without moving lines or events for the join with headers."""

from __future__ import annotations

import os
import re
import tempfile

import pytest
from niaga import jobs
from niaga.plans.sales_report import sales_report
from niaga.plans.shipping_labels import bundle_shipping_labels, shipping_labels
from niaga.sources import keyed_tables as keyed
from niaga.sources.tables import Tables
from oracle_compare import spark_rows

REPORTS = {
    "sales_report": lambda t: sales_report(t, jobs.DEFAULT_PERIOD),
    "shipping_labels": shipping_labels,
    "bundle_shipping_labels": bundle_shipping_labels,
}


@pytest.fixture(scope="module")
def both(spark, data_dir):
    """The tables as exported and as stored by key; headers are too large here to be sent to every task."""
    plain = Tables.at(spark, os.path.join(data_dir, "sf0.1"))
    path = f"{tempfile.mkdtemp(prefix='niaga-keyed-')}/store"
    keyed.store_tables(plain, path, 8)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "600k")
    yield plain, keyed.keyed_tables(plain, path)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


# The first columns that the reports read of the order lines, the status events and the invoice lines.
LINES = "salesorder_detail_id:bigint,salesorder_id|salesorder_id:bigint,item_id|salesorder_id:bigint,action_id|invoice_detail_id|invoice_id:bigint,item_id"


def moved(df) -> list[str]:
    """The columns of lines and events whose rows are dealt out by document id straight from the scan."""
    found, exchange = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(re.match(r"[\s:|+\-*()0-9]*", line)[0])
        if exchange is not None and depth <= exchange:
            exchange = None
        if re.search(r"Exchange hashpartitioning\((salesorder_id|invoice_id)#", line):
            exchange = depth
        elif "Exchange" in line or "Join" in line:
            exchange = None
        elif exchange is not None and (scan := re.search(rf"ReadSchema: struct<({LINES})", line)):
            found.append(scan[1])
    return found


@pytest.mark.parametrize("name", REPORTS)
def test_reports_are_equal_and_lines_stay_in_place(both, name):
    plain, stored = both
    expected, df = REPORTS[name](plain), REPORTS[name](stored)
    assert moved(expected)
    assert moved(df) == []
    assert spark_rows(df) == spark_rows(expected)


def test_a_stopped_store_changes_nothing(spark, both, monkeypatch):
    plain, _ = both
    path = f"{tempfile.mkdtemp(prefix='niaga-keyed-')}/store"
    with pytest.raises(FileNotFoundError):
        keyed.keyed_tables(plain, path)
    keyed.store_tables(plain, path, 2)
    monkeypatch.setattr(keyed, "publish", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
    with pytest.raises(KeyboardInterrupt):
        keyed.store_tables(Tables(spark, frames={name: plain[name].limit(0) for name in keyed.BUCKET_KEYS}), path, 2)
    assert keyed.keyed_tables(plain, path).invoice_header.count() == plain.invoice_header.count()
