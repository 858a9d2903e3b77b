"""Label print requests: decoding their JSON payloads into typed records.

Each request carries a JSON array of per-order records (routing codes,
shipping service, courier logos and the masked name and phone to print).
Payloads that are not a JSON array of objects are set aside with their
request id, so one bad request never stops a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from niaga.functions.text import json_value
from niaga.sources.schemas import LABEL_RECORD

RECORD_TEXT_FIELDS = [f.name for f in LABEL_RECORD.fields if f.name != "salesorder_id"]
DIGITS = r"^[0-9]+\z"
OVERLAY_COLUMNS = ["salesorder_id", "request_id", "requested_at", *RECORD_TEXT_FIELDS]


def _parsed(label_request: DataFrame) -> DataFrame:
    """Requests with their ``records`` and, where an order id is not all digits, ``ids``: those written as numbers."""
    records = json_value(F.col("payload"), T.ArrayType(LABEL_RECORD).simpleString())
    parsed = label_request.select("request_id", "requested_at", "payload", records.alias("records"))
    # Only a number can be read as a double; a string of the same characters cannot.
    numbers = F.from_json("payload", "array<struct<salesorder_id: double>>")["salesorder_id"]
    odd = F.exists("records", lambda r: ~r["salesorder_id"].rlike(DIGITS))
    return parsed.select(
        "request_id",
        "requested_at",
        "payload",
        F.when(F.forall("records", lambda r: r.isNotNull()), F.col("records")).alias("records"),
        F.when(odd, numbers).alias("ids"),
    )


def _order_id(text: F.Column, number: F.Column) -> F.Column:
    """An order id from a whole JSON number or a string of digits; anything else gives NULL."""
    exact = F.when(number.isNotNull(), text.try_cast("decimal(38,10)"))
    whole = F.when(exact == F.floor(exact), exact.try_cast("bigint"))
    return F.when(text.rlike(DIGITS), text.try_cast("bigint")).otherwise(whole)


def decode_label_requests(label_request: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split requests into one row per payload record and a quarantine of bad payloads.

    Returns ``(records, quarantine)``. ``records`` has ``request_id``,
    ``requested_at``, ``record_no`` (1-based position in the payload),
    ``salesorder_id`` and the seven text fields, copied exactly (a missing
    key gives NULL, extra keys are ignored). ``quarantine`` has the
    ``request_id``, ``requested_at`` and raw ``payload`` of requests whose
    payload is not a JSON array of objects.
    """
    parsed = _parsed(label_request)
    good = parsed.where(F.col("records").isNotNull())
    each = good.select("request_id", "requested_at", "ids", F.posexplode("records").alias("pos", "r"))
    records = each.select(
        "request_id",
        "requested_at",
        (F.col("pos") + 1).cast("int").alias("record_no"),
        _order_id(F.col("r.salesorder_id"), F.get("ids", F.col("pos"))).alias("salesorder_id"),
        *[F.col(f"r.{name}").alias(name) for name in RECORD_TEXT_FIELDS],
    )
    quarantine = parsed.where(F.col("records").isNull()).select("request_id", "requested_at", "payload")
    return records, quarantine


def label_request_records(label_request: DataFrame) -> DataFrame:
    """One typed row per order record of every well-formed label request."""
    return decode_label_requests(label_request)[0]


def latest_records(records: DataFrame) -> DataFrame:
    """Per order, its record from the most recent request (record_no kept).

    Ties on request time go to the larger request id, then the larger record
    number. One grouped aggregation of a struct led by the ordering fields,
    so it combines map-side and never gathers an order's requests in one place.
    """
    ordered = F.struct(
        "requested_at", "request_id", "record_no", *[F.col(c) for c in RECORD_TEXT_FIELDS]
    )
    latest = (
        records.where(F.col("salesorder_id").isNotNull())
        .groupBy("salesorder_id")
        .agg(F.max(ordered).alias("r"))
    )
    return latest.select(
        "salesorder_id", "r.request_id", "r.requested_at", "r.record_no",
        *[F.col(f"r.{c}").alias(c) for c in RECORD_TEXT_FIELDS],
    )


def latest_overlay(records: DataFrame) -> DataFrame:
    """Per order, the overlay of its most recent request, in the label reports' columns."""
    return latest_records(records).select(*OVERLAY_COLUMNS)


def label_overlay_latest(label_request: DataFrame) -> DataFrame:
    """Per order, the label overlay of its most recent request, as the labels print it."""
    return latest_overlay(label_request_records(label_request))
