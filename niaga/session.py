"""Spark session settings the jobs are written for.

The jobs rely on adaptive query execution to size shuffles and split skewed
join partitions at run time, on UTC as the session time zone (all timestamps
are UTC instants and every "day" or "month" in the reports is a UTC one), and
on a shared checkpoint folder for lineage cuts and streaming state.
"""

from __future__ import annotations

import os
import re
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes. Shuffle partitions and broadcast thresholds
# are left to the caller's cluster profile; AQE coalesces small partitions
# and splits skewed ones whatever the starting number.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64MB",
    "spark.ui.enabled": "false",
    # Checkpoints go once no DataFrame refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "niaga",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(JOB_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    # Runtime SQL settings also apply to a session that already existed.
    for key, value in conf.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    A session on one machine may leave the setting out: a fresh folder under
    the system temporary directory then serves, and is set as the context's
    checkpoint folder so that later calls agree. On a cluster each machine
    would have its own copy of such a folder, so there the setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise ValueError(
                f"spark.checkpoint.dir is not set. With master {sc.master} it must name a folder "
                "that the driver and all executors share."
            )
        sc.setCheckpointDir(os.path.join(os.environ.get("TMPDIR", "/tmp"), f"niaga-ckpt-{uuid.uuid4().hex[:12]}"))
        root = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder, for tables a job writes for itself."""
    return "/".join([checkpoint_root(spark), *[p.strip("/") for p in parts]])


@dataclass
class Scratch:
    """Tables that one run of a job writes for itself in the shared checkpoint folder.

    ``keep`` writes a table and returns it read back, which cuts its lineage:
    a lost executor then costs a re-read, not a recomputation. ``drop``
    removes a table that ``keep`` wrote in this run once nothing reads it.
    """

    spark: SparkSession
    root: str
    kept: set[str] = field(default_factory=set)

    @classmethod
    def new(cls, spark: SparkSession, job: str) -> "Scratch":
        return cls(spark, scratch_path(spark, job, uuid.uuid4().hex))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(self.path(name))
        self.kept.add(name)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def drop(self, *names: str) -> None:
        for name in names:
            if name in self.kept:
                self.kept.remove(name)
                path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
