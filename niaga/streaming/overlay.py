"""Keep the latest label overlay per order current from the label request stream.

Each micro-batch decodes its requests; payloads that are not JSON arrays
of records go to a quarantine table with their request id, and each
order's latest record of the batch is appended to the overlay log.
Reading the table keeps, per order, the record of the latest request
(ties to the larger request id, then record number) across all batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from niaga.sources.label_requests import RECORD_TEXT_FIELDS, decode_label_requests, latest_overlay, latest_records
from niaga.streaming.log_table import BATCH_COLUMN, append_batch, read_log, stream_table

RECORD_LOG_SCHEMA = StructType(
    [
        StructField("salesorder_id", LongType()),
        StructField("request_id", LongType()),
        StructField("requested_at", TimestampType()),
        StructField("record_no", IntegerType()),
    ]
    + [StructField(c, StringType()) for c in RECORD_TEXT_FIELDS]
)
QUARANTINE_SCHEMA = StructType(
    [StructField("request_id", LongType()), StructField("requested_at", TimestampType()), StructField("payload", StringType())]
)


def merge_records(log: DataFrame) -> DataFrame:
    """Each order's latest record; which batch brought it no longer matters."""
    return latest_records(log).withColumn(BATCH_COLUMN, F.lit(None).cast("bigint"))


def start_overlay_stream(
    spark: SparkSession, root: str, table_path: str, quarantine_path: str, checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start decoding label requests into the overlay log and the quarantine table."""
    requests = stream_table(spark, root, "label_request")

    def merge(batch: DataFrame, batch_id: int) -> None:
        records, quarantine = decode_label_requests(batch)
        append_batch(quarantine, quarantine_path, batch_id)
        append_batch(latest_records(records), table_path, batch_id, merge_records)

    writer = requests.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def overlay_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current overlay per order."""
    return latest_overlay(read_log(spark, table_path, RECORD_LOG_SCHEMA).drop(BATCH_COLUMN))


def quarantine_table(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Requests whose payload could not be decoded."""
    return read_log(spark, quarantine_path, QUARANTINE_SCHEMA).drop(BATCH_COLUMN).distinct()
