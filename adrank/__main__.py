"""Command line for the storing jobs, for schedulers and ``spark-submit``.

    python -m adrank --root s3a://bucket/tables daily-run \\
        --results s3a://bucket/recommendations --staging s3a://bucket/staging --run-date 2025-10-16

or ``spark-submit --py-files adrank.zip adrank/__main__.py <same arguments>``.
Each command reads the tables under ``--root`` and writes where it is told;
the session comes from ``spark-submit`` (or a local one when run with python).
"""

from __future__ import annotations

import argparse
import json
import sys

from adrank.plans import jobs, publishing, runs
from adrank.session import build_session
from adrank.sources.tables import read_logs


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="adrank", description=__doc__.split("\n")[0])
    parser.add_argument("--root", required=True, help="folder holding <table>.parquet")
    sub = parser.add_subparsers(dest="command", required=True)

    daily = sub.add_parser("daily-run", help="score the day before the run date and replace that day")
    daily.add_argument("--results", required=True)
    daily.add_argument("--staging", required=True)
    daily.add_argument("--run-date", help="yyyy-MM-dd; today by default")

    backfill = sub.add_parser("backfill", help="score every day; store the lists and their keyed copy")
    backfill.add_argument("--results", required=True)
    backfill.add_argument("--overlap", required=True)

    ranged = sub.add_parser("backfill-range", help="rebuild the stored days first..last")
    ranged.add_argument("--results", required=True)
    ranged.add_argument("--first", required=True)
    ranged.add_argument("--last", required=True)

    resume = sub.add_parser("resume-backfill", help="run or continue a batched backfill")
    resume.add_argument("--results", required=True)
    resume.add_argument("--work", required=True)
    resume.add_argument("--days-per-batch", type=int, default=7)
    resume.add_argument("--max-batches", type=int, default=None)

    late = sub.add_parser("rerun-late-days", help="rebuild days that received rows after their run")
    late.add_argument("--results", required=True)
    late.add_argument("--hours", type=int, default=6)

    ingest = sub.add_parser("ingest", help="land both logs typed by day, with a quarantine")
    ingest.add_argument("--out", required=True)

    export = sub.add_parser("export", help="export the lists and their keyed copy as headed CSV")
    export.add_argument("--out", required=True)
    return parser


def main(argv: list[str] | None = None) -> dict:
    """Run one command; returns (and prints) a small JSON summary."""
    args = _parser().parse_args(argv)
    spark = build_session(app_name=f"adrank-{args.command}")
    if args.command == "daily-run":
        stored = runs.daily_run(spark, args.root, args.run_date, args.results, args.staging)
    elif args.command == "backfill":
        stored = runs.backfill_recommendations(spark, args.root, args.results, args.overlap)
    elif args.command == "backfill-range":
        stored = runs.backfill_range(spark, args.root, args.first, args.last, args.results)
    elif args.command == "resume-backfill":
        stored = runs.resume_backfill(
            spark, args.root, args.results, args.days_per_batch, args.max_batches, args.work
        )
    elif args.command == "rerun-late-days":
        stored = runs.rerun_late_days(spark, args.root, args.hours, args.results)
    elif args.command == "ingest":
        logs = read_logs(spark, args.root)
        jobs.ingest_log(logs.ads_views, f"{args.out}/ads_views", with_type=True)
        jobs.ingest_log(logs.product_views, f"{args.out}/product_views", with_type=False)
        stored = jobs.read_accepted(spark, f"{args.out}/ads_views", with_type=True)
    else:
        stored = publishing.export_results(spark, args.root, args.out)
    summary = {"command": args.command, "rows": stored.count()}
    print(json.dumps(summary))
    return summary


if __name__ == "__main__":
    main(sys.argv[1:])
