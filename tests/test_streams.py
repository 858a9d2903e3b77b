"""Streams end equal to the batch results, and a rerun resumes without changing them."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from builders import frame, ts
from niaga import jobs
from niaga.operators.documents import status_milestones
from niaga.sources import label_requests
from niaga.sources.schemas import TABLE_SCHEMAS
from niaga.sources.tables import Tables
from niaga.streaming import log_table, milestones, overlay
from oracle_compare import spark_rows
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema


def _root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_milestone_stream_equals_batch_and_survives_restart(spark, data_dir):
    root = _root(data_dir)
    base = tempfile.mkdtemp(prefix="niaga-ms-")
    table, ckpt = f"{base}/table", f"{base}/ckpt"
    milestones.start_milestone_stream(spark, root, table, ckpt).awaitTermination()
    first = spark_rows(milestones.milestone_table(spark, table))
    # A second start resumes from the checkpoint: nothing new, same table.
    milestones.start_milestone_stream(spark, root, table, ckpt).awaitTermination()
    assert spark_rows(milestones.milestone_table(spark, table)) == first
    assert first == spark_rows(jobs.order_status_milestones(spark, root))


def test_overlay_stream_equals_latest_overlay(spark, data_dir):
    root = _root(data_dir)
    base = tempfile.mkdtemp(prefix="niaga-ov-")
    overlay.start_overlay_stream(spark, root, f"{base}/t", f"{base}/q", f"{base}/c").awaitTermination()
    streamed = spark_rows(overlay.overlay_table(spark, f"{base}/t"))
    batch = spark_rows(label_requests.label_overlay_latest(Tables.at(spark, root).label_request))
    assert streamed == batch
    bad = overlay.quarantine_table(spark, f"{base}/q").count()
    _, quarantine = label_requests.decode_label_requests(Tables.at(spark, root).label_request)
    assert bad == quarantine.count()


def test_stream_starts_anew_when_its_export_is_replaced(spark, tmp_path):
    def export(rows):
        table = pa.Table.from_pylist(
            [dict(salesorder_id=i, action_id="120", created_date=ts("2025-01-01 00:00"), received_at=ts("2025-01-01 00:00")) for i in rows],
            to_arrow_schema(TABLE_SCHEMAS["salesorder_status"]),
        )
        pq.write_table(table, tmp_path / "salesorder_status.parquet")

    export(range(2))
    assert jobs.order_milestones_stream(spark, str(tmp_path)).count() == 2
    export(range(10, 15))
    assert spark_rows(jobs.order_milestones_stream(spark, str(tmp_path))) == spark_rows(jobs.order_status_milestones(spark, str(tmp_path)))


def test_parts_are_merged_in_levels_and_a_stopped_merge_changes_nothing(spark, monkeypatch):
    # Each batch brings a later time for one order that all share and one for an order of its own.
    events = [
        [dict(salesorder_id=i, action_id="120", created_date=ts(f"2025-01-{batch + 1:02d} 10:00")) for i in (0, batch + 1)]
        for batch in range(19)
    ]
    table = f"{tempfile.mkdtemp(prefix='niaga-log-')}/table"
    monkeypatch.setattr(log_table, "MERGED_PARTS", 4)
    monkeypatch.setattr(log_table, "LISTS_PER_FOLDER", 5)

    def append(batch):
        log_table.append_batch(
            status_milestones(frame(spark, "salesorder_status", events[batch])), table, batch, milestones.latest_milestones
        )

    # The first batch was written as plain files, before parts were listed.
    first = status_milestones(frame(spark, "salesorder_status", events[0]))
    first.withColumn(log_table.BATCH_COLUMN, F.lit(0).cast("bigint")).coalesce(1).write.parquet(table)
    for batch in range(1, len(events)):
        if batch == 15:  # This batch would merge parts of two levels.
            before = spark_rows(milestones.milestone_table(spark, table))
            with monkeypatch.context() as patch:
                patch.setattr(log_table, "publish", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
                with pytest.raises(KeyboardInterrupt):
                    append(batch)
            assert spark_rows(milestones.milestone_table(spark, table)) == before
        append(batch)
    append(18)  # Replayed after a restart.
    whole = frame(spark, "salesorder_status", [e for batch in events for e in batch])
    assert spark_rows(milestones.milestone_table(spark, table)) == spark_rows(status_milestones(whole))
    assert sorted(level for level, _ in log_table.table_parts(spark, table)[1]) == [1, 2]
