"""Hourly counters kept current from event streams.

``status_events_hourly``: status events per UTC hour and code. Events
that arrive more than a day after they happened are diverted to a late
table instead of being counted; exact repeats count once. On-time events
are appended to a log and counted when it is read, so no event is lost to
others that came before it, however far ahead their times are.

``paid_orders_hourly``: paid orders and grand totals per UTC hour and
channel from the order header stream.

The second aggregates in update mode and appends each batch's changed counters
to a log table; its reader keeps each counter's value from its latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from niaga.operators.quality import LATE_AFTER_HOURS
from niaga.sources.schemas import SALESORDER_STATUS
from niaga.streaming.log_table import BATCH_COLUMN, append_batch, read_log, stream_table

EVENT_KEY = ["salesorder_id", "action_id", "created_date", "received_at"]
ON_TIME_SCHEMA = StructType([SALESORDER_STATUS[name] for name in EVENT_KEY])
PAID_HOURLY_SCHEMA = StructType(
    [
        StructField("hour", TimestampType()),
        StructField("source", IntegerType()),
        StructField("orders", LongType()),
        StructField("grand_total", DecimalType(38, 4)),
    ]
)


def _delay_hours():
    return (F.unix_micros("received_at") - F.unix_micros("created_date")).cast("double") / F.lit(3.6e9)


def _writer(df: DataFrame, fn, checkpoint_path: str, available_now: bool, mode: str = "append"):
    w = df.writeStream.outputMode(mode).foreachBatch(fn).option("checkpointLocation", checkpoint_path)
    return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")


def start_status_events_hourly(
    spark: SparkSession, root: str, table_path: str, late_path: str, checkpoint_path: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Start the hourly status counter and the late-event diversion; returns both queries."""
    events = stream_table(spark, root, "salesorder_status").where(F.col("created_date").isNotNull())
    on_time = events.where(_delay_hours() <= F.lit(float(LATE_AFTER_HOURS))).select(*EVENT_KEY)
    late = events.where(_delay_hours() > F.lit(float(LATE_AFTER_HOURS))).withColumn("delay_hours", _delay_hours())

    def write_on_time(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch.distinct(), table_path, batch_id, lambda log: log.dropDuplicates(EVENT_KEY))

    def write_late(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, late_path, batch_id)

    return [
        _writer(on_time, write_on_time, f"{checkpoint_path}/counts", available_now).start(),
        _writer(late, write_late, f"{checkpoint_path}/late", available_now).start(),
    ]


def _latest_per_key(log: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Each key's values from the latest batch that emitted it."""
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def status_events_hourly_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Current hourly status counts."""
    events = read_log(spark, table_path, ON_TIME_SCHEMA).select(*EVENT_KEY).distinct()
    hour = F.date_trunc("hour", "created_date").alias("hour")
    return events.groupBy(hour, "action_id").agg(F.count("*").alias("events"))


def late_events_table(spark: SparkSession, late_path: str) -> DataFrame:
    """Status events diverted as late, with their delay in hours."""
    schema = StructType(list(SALESORDER_STATUS.fields) + [StructField("delay_hours", DoubleType())])
    return read_log(spark, late_path, schema).drop(BATCH_COLUMN).distinct()


def start_paid_orders_hourly(
    spark: SparkSession, root: str, table_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Start the hourly paid-order counter over the order header stream."""
    orders = stream_table(spark, root, "salesorder_header").where(F.col("is_paid"))
    counts = orders.groupBy(F.date_trunc("hour", "transaction_date").alias("hour"), "source").agg(
        F.count("*").alias("orders"), F.sum("grand_total").cast("decimal(38,4)").alias("grand_total")
    )

    def write_counts(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, table_path, batch_id, lambda log: _latest_per_key(log, ["hour", "source"], ["orders", "grand_total", BATCH_COLUMN]))

    return _writer(counts, write_counts, checkpoint_path, available_now, "update").start()


def paid_orders_hourly_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Current hourly paid-order counts and totals."""
    log = read_log(spark, table_path, PAID_HOURLY_SCHEMA)
    return _latest_per_key(log, ["hour", "source"], ["orders", "grand_total"])
