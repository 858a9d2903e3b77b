"""Stream plumbing shared by the streaming jobs.

``stream_table`` opens one of a tenant's tables as a file stream with its
declared schema. ``append_batch`` is the sink half of a ``foreachBatch``:
each micro-batch's partial result becomes a part of a *log table*, tagged
with its batch id. Readers fold all parts with an idempotent merge (latest
time per code, latest record per key, last emitted count per key), so a
batch replayed after a restart, which Spark's checkpoint makes possible,
adds rows that change nothing.

Parts are merged in levels: ``MERGED_PARTS`` parts of one level become one of
the next. So readers open a few parts, however many batches there were, and a
row is rewritten once a level. A batch and the merges it causes are published
as one list of parts; a stop before that leaves the table as it was. Merged
parts stay on disk for readers that still use them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from niaga.sources.published import names, newest, publish
from niaga.sources.schemas import TABLE_SCHEMAS
from niaga.sources.tables import table_path

BATCH_COLUMN = "batch_id"
LISTS = "_published"
MERGED_PARTS = 8
# Lists kept in one folder, so that finding the newest one does not take longer with every batch.
LISTS_PER_FOLDER = 1000


def stream_table(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Open a tenant table as a streaming DataFrame with its declared schema.

    A table stored as a folder of part files streams file by file; a
    table stored as one file streams from its folder, filtered to it.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path).inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").split("/")[-1])
    if single_file:
        folder, _, file_name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", file_name).parquet(folder or "/")
    return reader.parquet(path)


def export_version(spark: SparkSession, root: str, name: str) -> str:
    """A text that changes when a table stored as one file is replaced.

    A stream reads a file once, whatever is written under its name later. A
    table stored as a folder gains files instead, and its version stays.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
    return f"{status.getModificationTime()} {status.getLen()}" if status.isFile() else ""


def table_parts(spark: SparkSession, path: str) -> tuple[int, list[list]]:
    """The number of the newest list of a log table and its parts, each a level and a name.

    The files of a table that was written before there were lists are its parts.
    """
    folders = names(spark, f"{path}/{LISTS}")
    if not folders:
        return -1, [[0, name] for name in sorted(names(spark, path)) if name.endswith(".parquet")]
    number, content = newest(spark, f"{path}/{LISTS}/{max(folders)}")
    return (number, content["parts"]) if content else (int(max(folders)) * LISTS_PER_FOLDER - 1, [])


def append_batch(df: DataFrame, path: str, batch_id: int, merge: Callable[[DataFrame], DataFrame] = DataFrame.distinct) -> None:
    """Add one micro-batch's rows to a log table, tagged with the batch id.

    ``merge`` folds the rows of several parts, batch ids included, into those
    that readers still need, in the same columns.
    """
    spark = df.sparkSession

    def written(rows: DataFrame, level: int) -> list:
        name = f"part-{uuid.uuid4().hex}"
        rows.write.parquet(f"{path}/{name}")
        return [level, name]

    number, parts = table_parts(spark, path)
    rows = df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
    parts, level = [*parts, written(rows, 0)], 0
    while len(full := [name for at, name in parts if at == level]) >= MERGED_PARTS:
        merged = merge(spark.read.schema(rows.schema).parquet(*(f"{path}/{name}" for name in full)))
        parts, level = [p for p in parts if p[0] != level] + [written(merged.select(*rows.columns), level + 1)], level + 1
    publish(spark, f"{path}/{LISTS}/{(number + 1) // LISTS_PER_FOLDER:09d}", number + 1, {"parts": parts})


def read_log(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows that a log table holds now; an empty frame of ``schema`` if no batch has been written."""
    full = StructType(list(schema.fields) + [StructField(BATCH_COLUMN, LongType())])
    parts = table_parts(spark, path)[1]
    return spark.read.schema(full).parquet(*(f"{path}/{name}" for _, name in parts)) if parts else spark.createDataFrame([], full)
