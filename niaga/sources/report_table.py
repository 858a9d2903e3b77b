"""The sales report as a table by order month, in which each run is published at once.

Files lie under ``order_month=<month>/run=<run>``. A run only adds folders; a
small list, written last, names the run that holds each month now. Readers
follow the newest list, so a run that stops early changes nothing for them.
Folders of replaced runs stay for readers that still use them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from niaga.operators.documents import ReportPeriod
from niaga.sources.published import files, newest, publish

MONTH = "order_month"
RUN = "run"
LISTS = "_published"


def _months(period: ReportPeriod) -> list[str]:
    """The 'yyyy-MM' months the period touches, from its bounds alone."""
    start, end = (d.astimezone(dt.timezone.utc) if d.tzinfo else d for d in (period.date_from, period.date_to))
    first, last = start.year * 12 + start.month - 1, end.year * 12 + end.month - 1
    return [f"{n // 12:04d}-{n % 12 + 1:02d}" for n in range(first, last + 1)]


def _published(spark: SparkSession, path: str) -> tuple[int, dict | None]:
    """The number and content of the newest list; 0 and None before the first run."""
    return newest(spark, f"{path}/{LISTS}")


def _publish(spark: SparkSession, path: str, number: int, content: dict) -> None:
    publish(spark, f"{path}/{LISTS}", number, content)


def _read(spark: SparkSession, path: str, content: dict, months: list[str] | None = None) -> DataFrame:
    schema = StructType.fromJson(content["schema"])
    folders = [f"{path}/{MONTH}={m}/{RUN}={r}" for m, r in content["months"].items() if months is None or m in months]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*schema.names)


def read_sales_report(spark: SparkSession, path: str) -> DataFrame:
    """The published sales report, with its ``order_month``."""
    content = _published(spark, path.rstrip("/"))[1]
    if content is None:
        raise FileNotFoundError(f"No sales report has been published in {path}.")
    return _read(spark, path.rstrip("/"), content)


def write_sales_report(report: DataFrame, path: str, period: ReportPeriod) -> None:
    """Write a period's report; a rerun replaces exactly that period's rows.

    Rows of the touched months outside the period's dates or warehouses are
    carried over, and a month left without rows disappears. Months are
    rebalanced by size, so a large one is written by several tasks.
    """
    spark, path, run = report.sparkSession, path.rstrip("/"), f"r{uuid.uuid4().hex}"
    months = _months(period)
    rows = report.withColumn(MONTH, F.date_format("order_date", "yyyy-MM"))
    number, before = _published(spark, path)
    if before:
        in_period = F.col("order_date").between(F.lit(period.date_from), F.lit(period.date_to)) & F.col(
            "location_id"
        ).isin(list(period.location_ids))
        others = _read(spark, path, before, months).where(~F.coalesce(in_period, F.lit(False)))
        rows = rows.unionByName(others)
    _write_months(rows, path, months, run, number, before)


def replace_documents(report: DataFrame, documents: DataFrame, path: str) -> None:
    """Replace the stored rows of some documents by those that ``report`` has of them.

    ``documents`` has one row (``doc_kind``, ``order_no``) for each. Only months
    that hold or gain rows of them are written anew; without any, nothing is
    published.
    """
    spark, path, run = report.sparkSession, path.rstrip("/"), f"r{uuid.uuid4().hex}"
    number, before = _published(spark, path)
    if before is None:
        raise FileNotFoundError(f"No sales report has been published in {path}.")

    def of_documents(rows: DataFrame, how: str) -> DataFrame:
        same = [rows[c].eqNullSafe(documents[c]) for c in ("doc_kind", "order_no")]
        return rows.join(documents, same[0] & same[1], how)

    rows = of_documents(report.withColumn(MONTH, F.date_format("order_date", "yyyy-MM")), "left_semi")
    held = of_documents(_read(spark, path, before), "left_semi")
    months = sorted(r[0] for r in rows.select(MONTH).union(held.select(MONTH)).distinct().collect())
    if months:
        others = of_documents(_read(spark, path, before, months), "left_anti")
        _write_months(rows.unionByName(others), path, months, run, number, before)


def _write_months(rows: DataFrame, path: str, months: list[str], run: str, number: int, before: dict | None) -> None:
    """Write the months' rows as a run, then publish it as the one that holds them; other months stay as they are."""
    spark = rows.sparkSession
    rows.withColumn(RUN, F.lit(run)).hint("rebalance", MONTH).write.mode("append").partitionBy(MONTH, RUN).parquet(path)
    hadoop_path, fs = files(spark, path)
    current = {m: r for m, r in (before or {"months": {}})["months"].items() if m not in months}
    current |= {m: run for m in months if fs.exists(hadoop_path(f"{path}/{MONTH}={m}/{RUN}={run}"))}
    _publish(spark, path, number + 1, {"schema": rows.schema.jsonValue(), "months": dict(sorted(current.items()))})
