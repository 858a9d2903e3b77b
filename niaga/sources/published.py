"""Small lists that say which files make up a table now; a table changes when its next list is published.

Lists are numbered. Each is written under a passing name and then renamed,
which happens whole or not at all, so readers see a change completely or not.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def files(spark: SparkSession, path: str):
    """Hadoop's path class and the file system that holds ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    return hadoop_path, hadoop_path(path).getFileSystem(spark._jsc.hadoopConfiguration())


def names(spark: SparkSession, folder: str) -> list[str]:
    """The names in a folder; none if it does not exist."""
    hadoop_path, fs = files(spark, folder)
    return [f.getPath().getName() for f in fs.listStatus(hadoop_path(folder))] if fs.exists(hadoop_path(folder)) else []


def newest(spark: SparkSession, folder: str) -> tuple[int, dict | None]:
    """The number and content of the newest list in ``folder``; 0 and None if there is none."""
    last = max((n for n in names(spark, folder) if n.endswith(".json") and n[0].isdigit()), default=None)
    if last is None:
        return 0, None
    return int(last.removesuffix(".json")), json.loads(spark.read.text(f"{folder}/{last}", wholetext=True).first()[0])


def publish(spark: SparkSession, folder: str, number: int, content: dict) -> None:
    """Publish list ``number``; an error if another writer has done so meanwhile."""
    hadoop_path, fs = files(spark, folder)
    passing = hadoop_path(f"{folder}/.{uuid.uuid4().hex}")
    out = fs.create(passing, False)
    out.write(bytearray(json.dumps(content).encode()))
    out.close()
    final = hadoop_path(f"{folder}/{number:012d}.json")
    if fs.exists(final) or not fs.rename(passing, final):
        raise RuntimeError(f"Another run published to {folder} meanwhile; run this one again.")
