"""Keep the order milestone table current from the status event stream.

Each micro-batch reduces its events to per-order latest times per code
and adds them to the milestone table, whose parts are folded with ``max``
per code. Because ``max`` is idempotent and order-free, late
events, repeated events and batches replayed after a restart leave the
table equal to the milestones computed over the whole status log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from niaga.operators.documents import MILESTONE_COLUMNS, status_milestones
from niaga.streaming.log_table import BATCH_COLUMN, append_batch, read_log, stream_table

MILESTONE_SCHEMA = StructType(
    [StructField("salesorder_id", LongType())] + [StructField(c, TimestampType()) for c in MILESTONE_COLUMNS]
)


def start_milestone_stream(
    spark: SparkSession, root: str, table_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Start merging the tenant's status events into the milestone table at ``table_path``."""
    events = stream_table(spark, root, "salesorder_status")

    def merge(batch: DataFrame, batch_id: int) -> None:
        append_batch(status_milestones(batch), table_path, batch_id, latest_milestones)

    writer = events.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_milestones(log: DataFrame) -> DataFrame:
    """One row per order with the latest time per code, and of batch ids the greatest."""
    return log.groupBy("salesorder_id").agg(*[F.max(c).alias(c) for c in [*MILESTONE_COLUMNS, BATCH_COLUMN]])


def milestone_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current milestone table: one row per order, latest time per code."""
    return latest_milestones(read_log(spark, table_path, MILESTONE_SCHEMA)).drop(BATCH_COLUMN)
