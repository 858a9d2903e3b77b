"""Physical plans: no cartesian products, Python UDFs or single-partition windows; filters reach scans."""

from __future__ import annotations

import inspect
import os
import re

import pytest

from niaga import jobs

# Jobs that run actions while building (streams, loops, model fitting) are
# checked by their own tests.
ACTION_JOBS = {
    "order_milestones_stream", "status_events_hourly_stream", "label_request_stream", "paid_orders_hourly_stream",
    "bundle_leaf_components", "customer_identity_clusters", "cancellation_risk_model", "frequent_item_pairs",
    "item_demand_forecast", "refresh_sales_report",
}
PLAN_JOBS = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in ACTION_JOBS
)
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_plan_has_no_cartesian_product_udf_or_global_window(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    for node in FORBIDDEN:
        assert node not in plan, f"{name}: {node}"
    for line in plan.split("\n"):
        if re.search(r"\bWindow \[", line):
            assert not re.search(r"\], \[\], \[", line), f"{name}: window without partitioning: {line.strip()}"


def test_report_period_filters_reach_the_header_scan(spark, data_dir):
    plan = _plan(jobs.sales_report(spark, os.path.join(data_dir, "sf0.001")))
    scans = [line for line in plan.split("\n") if "FileScan" in line and "salesorder_header" in line]
    assert scans and all("GreaterThanOrEqual(transaction_date" in line for line in scans)
    assert all("ReadSchema" in line and "note:" not in line for line in scans)
