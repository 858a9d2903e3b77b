"""Documents, their lines and their status events stored in buckets of the document id.

Headers and lines of one document lie in buckets of the same number, sorted by
id, so reports join them and sum up status events without moving the large line
and event tables between machines. ``store_tables`` writes a tenant's export
once; every report over ``keyed_tables`` gains from it.

Use at least as many buckets as the cluster's shuffle partitions: with fewer,
Spark may deal the stored rows out again for the sake of a wider join.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from niaga.sources.published import newest, publish
from niaga.sources.schemas import TABLE_SCHEMAS
from niaga.sources.tables import Tables

BUCKET_KEYS = {
    "salesorder_header": "salesorder_id",
    "salesorder_detail": "salesorder_id",
    "salesorder_status": "salesorder_id",
    "invoice_header": "invoice_id",
    "invoice_detail": "invoice_id",
}
LISTS = "_published"


def _declared(spark: SparkSession, name: str, folder: str, buckets: int) -> str:
    """The name under which the session's catalog knows a bucketed table in ``folder``."""
    table = f"{name}_{hashlib.sha1(folder.encode()).hexdigest()[:16]}"
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TABLE_SCHEMAS[name])
    key, location = BUCKET_KEYS[name], folder.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
        f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{location}'"
    )
    return table


def store_tables(t: Tables, path: str, buckets: int) -> None:
    """Store the document tables of ``t`` at ``path``, one file for each bucket.

    Readers follow the newest complete store; a stopped run changes nothing for
    them. Folders of replaced stores stay for readers that still use them.
    """
    spark, path, run = t.spark, path.rstrip("/"), uuid.uuid4().hex
    for name, key in BUCKET_KEYS.items():
        table = _declared(spark, name, f"{path}/{run}/{name}", buckets)
        t[name].select(*TABLE_SCHEMAS[name].names).repartition(buckets, key).write.insertInto(table)
    number, _ = newest(spark, f"{path}/{LISTS}")
    publish(spark, f"{path}/{LISTS}", number + 1, {"run": run, "buckets": buckets})


def keyed_tables(t: Tables, path: str) -> Tables:
    """The tables of ``t``, with the documents, lines and events as they are stored at ``path``."""
    path = path.rstrip("/")
    content = newest(t.spark, f"{path}/{LISTS}")[1]
    if content is None:
        raise FileNotFoundError(f"No tables have been stored in {path}.")

    def stored(name: str) -> DataFrame:
        return t.spark.table(_declared(t.spark, name, f"{path}/{content['run']}/{name}", content["buckets"]))

    return Tables(t.spark, t.root, {**t.frames, **{name: stored(name) for name in BUCKET_KEYS}})
