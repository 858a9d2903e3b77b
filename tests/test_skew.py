"""Skewed input: one contact, one store and one item carry a third of all rows.

Results stay whole and equal to the exact SQL; adaptive execution splits
the skewed side of the customer join instead of sending it to one task.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from builders import tables
from niaga.plans.sales_report import sales_report, _with_dimensions
from niaga.jobs import DEFAULT_PERIOD

UTC = dt.timezone.utc
N_ORDERS = 3000


def _skewed_tables(spark):
    headers, lines, contacts = [], [], []
    for i in range(1, N_ORDERS + 1):
        hot = i % 3 == 0
        headers.append(dict(
            salesorder_id=i, salesorder_no=f"SP-{i}", source=1, store_id=1 if hot else 2 + i % 5,
            location_id=1 + i % 3, contact_id=1 if hot else 10 + i,
            transaction_date=dt.datetime(2025, 1 + i % 12, 1 + i % 28, 10, tzinfo=UTC), is_paid=True,
            sub_total=100, total_disc=0, shipping_cost=15 + i % 7, service_fee=i % 3,
        ))
        for k in range(1, 4):
            lines.append(dict(salesorder_detail_id=i * 10 + k, salesorder_id=i, item_id=1 if hot else 2 + (i + k) % 50,
                              price=1000 + k * 7 + i % 13, qty_in_base=k, disc_amount=0, tax_amount=0))
        contacts.append(dict(contact_id=10 + i, contact_name=f"c{i}", email=f"c{i}@example.test"))
    contacts.append(dict(contact_id=1, contact_name="guest"))
    items = [dict(item_id=j, item_group_id=1, item_code=f"SKU-{j}", item_name=f"Item {j}") for j in range(1, 60)]
    stores = [dict(store_id=j, store_name=f"Store {j}") for j in range(1, 8)]
    return tables(spark, salesorder_header=headers, salesorder_detail=lines, contact=contacts, item=items, store=stores,
                  channel_status=[dict(source=1, channel_name="Pasar", channel_status="new", status="New")])


def test_adaptive_execution_splits_the_hot_contact(spark):
    t = _skewed_tables(spark)
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor", "spark.sql.adaptive.advisoryPartitionSizeInBytes",
            "spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.shuffle.partitions")
    saved = {k: spark.conf.get(k) for k in keys}
    try:
        # Scale the thresholds down to this test's size so the hot contact counts as skewed.
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1KB")
        spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1KB")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        spark.conf.set("spark.sql.shuffle.partitions", "32")
        docs = t.salesorder_header.select("salesorder_id", "store_id", "source", "contact_id")
        df = _with_dimensions(docs, t)
        assert len(df.collect()) == N_ORDERS
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "skew=true" in plan or "isSkewJoin=true" in plan, plan
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def _shared_number_tables(spark):
    # Built rows: a third of all headers carry one order number, so their
    # lines share one proration total.
    headers, lines = [], []
    for i in range(1, N_ORDERS + 1):
        shared = i % 3 == 0
        headers.append(dict(
            salesorder_id=i, salesorder_no="SP-SHARED" if shared else f"SP-{i}", source=1, store_id=1,
            location_id=1, transaction_date=dt.datetime(2025, 3, 1 + i % 28, 10, tzinfo=UTC), is_paid=True,
            sub_total=100, total_disc=0, shipping_cost=15 + i % 7, service_fee=i % 3, add_fee=i % 5,
        ))
        for k in range(1, 3):
            lines.append(dict(salesorder_detail_id=i * 10 + k, salesorder_id=i, item_id=1,
                              price=1000 + k * 7 + i % 13, qty_in_base=k, disc_amount=k % 2, tax_amount=0))
    return tables(spark, salesorder_header=headers, salesorder_detail=lines)
