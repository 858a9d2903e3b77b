"""Command line: run one job over a tenant's tables and write its result.

    python -m niaga <job> --root <tables folder> --out <result path> [options]

``sales_report`` is written partitioned by order month, replacing only the
period given; ``validate_tenant_tables`` appends to a validation table;
``refresh_sales_report`` updates the report in ``--report`` and writes the
documents that changed; ``label_request_records`` also writes undecodable payloads to
``<out>_quarantine``; ``order_status_milestones`` is written keyed by
order. Other jobs write ``--out`` as Parquet. An existing ``--out`` is only
replaced with ``--mode overwrite``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from niaga import jobs
from niaga.operators.documents import ReportPeriod
from niaga.session import build_session
from niaga.sources import report_table, sinks
from niaga.sources.label_requests import decode_label_requests
from niaga.sources.tables import Tables


def _job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def _instant(text: str) -> dt.datetime:
    value = dt.datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="niaga", description=__doc__, formatter_class=argparse.RawTextHelpFormatter)
    parser.add_argument("job", choices=_job_names())
    parser.add_argument("--root", required=True, help="folder holding <table>.parquet datasets")
    parser.add_argument("--out", required=True, help="where to write the result")
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite", "append"],
                        help="what to do when --out exists (the sales report always replaces its period only)")
    parser.add_argument("--date-from", type=_instant, default=jobs.DEFAULT_PERIOD.date_from)
    parser.add_argument("--date-to", type=_instant, default=jobs.DEFAULT_PERIOD.date_to)
    parser.add_argument("--locations", default=",".join(map(str, jobs.DEFAULT_PERIOD.location_ids)))
    parser.add_argument("--as-of", type=dt.date.fromisoformat, default=jobs.DEFAULT_PERIOD.as_of)
    parser.add_argument("--report", help="refresh_sales_report: folder of the stored sales report")
    parser.add_argument("--since", type=_instant, help="refresh_sales_report: when the first new rows arrived")
    args = parser.parse_args(argv)
    if args.job == "refresh_sales_report" and not (args.report and args.since):
        parser.error("refresh_sales_report needs --report and --since")

    spark = build_session(app_name=f"niaga-{args.job}", master=args.master)
    period = ReportPeriod(args.date_from, args.date_to, tuple(int(x) for x in args.locations.split(",")), args.as_of)
    fn = getattr(jobs, args.job)
    if args.job == "refresh_sales_report":
        result = fn(spark, args.root, args.report, args.since, period=period)
    elif "period" in inspect.signature(fn).parameters:
        result = fn(spark, args.root, period=period)
    else:
        result = fn(spark, args.root)

    if args.job == "sales_report":
        report_table.write_sales_report(result, args.out, period)
    elif args.job == "validate_tenant_tables":
        sinks.write_validation(result, args.out)
    elif args.job == "order_status_milestones":
        sinks.write_milestone_table(result, args.out, mode=args.mode)
    elif args.job == "label_request_records":
        records, quarantine = decode_label_requests(Tables.at(spark, args.root).label_request)
        records.write.mode(args.mode).parquet(args.out)
        sinks.write_quarantine(quarantine, f"{args.out}_quarantine")
    else:
        result.write.mode(args.mode).parquet(args.out)
    spark.stop()


if __name__ == "__main__":
    main()
