"""Command line: run the daily flow, a backfill, or any job and store its result.

    python -m ranklake daily    --tables DIR --root LAKE [--day YYYYMMDD] [--run-ts TS]
    python -m ranklake backfill --tables DIR --root LAKE [--days-per-batch N] [--run-ts TS]
    python -m ranklake job NAME --tables DIR --out DIR

Uses the active session's settings when run through spark-submit; a local
session otherwise.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from ranklake.plans import daily
from ranklake.session import local_session

JOB_MODULES = ["feeds", "reports", "usage", "export", "catalogue", "history", "quality", "legacy", "analytics", "daily", "streams"]


def find_job(name: str):
    """The job function called ``name`` in the jobs modules."""
    for module in JOB_MODULES:
        mod = importlib.import_module(f"ranklake.plans.{module}")
        job = getattr(mod, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    return local_session()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ranklake")
    sub = parser.add_subparsers(dest="command", required=True)
    d = sub.add_parser("daily", help="run the daily flow for one day")
    d.add_argument("--tables", required=True)
    d.add_argument("--root", required=True)
    d.add_argument("--day")
    d.add_argument("--run-ts")
    b = sub.add_parser("backfill", help="run every landed day not yet completed")
    b.add_argument("--tables", required=True)
    b.add_argument("--root", required=True)
    b.add_argument("--days-per-batch", type=int, default=60, help="least days per batch; batches grow with the days done")
    b.add_argument("--run-ts")
    j = sub.add_parser("job", help="run one job and write its result as Parquet")
    j.add_argument("name")
    j.add_argument("--tables", required=True)
    j.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = _session()
    if args.command == "daily":
        rows = daily.daily_run(spark, args.tables, day=args.day, run_ts=args.run_ts, root=args.root)
        print(f"combined rows: {rows.count()}")
    elif args.command == "backfill":
        daily.backfill(spark, args.tables, args.root, run_ts=args.run_ts, days_per_batch=args.days_per_batch)
        daily.day_outcomes(spark, args.tables, args.root).orderBy("day", "list").show(50, truncate=False)
    else:
        find_job(args.name)(spark, args.tables).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
