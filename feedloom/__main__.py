"""Run one report from the command line.

    python -m feedloom campaign_daily_report /data/feeds --show 20
    python -m feedloom launch_content_report /data/feeds --out /reports/launch --format parquet
    python -m feedloom campaign_daily_report /data/feeds --start 2025-05-01 --end 2025-05-07
    python -m feedloom --list

The folder holds the five input tables as parquet. Without --out the first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from datetime import date


def _jobs() -> dict:
    from feedloom import jobs

    out = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="feedloom", description="Run one feed report with Spark.")
    parser.add_argument("job", nargs="?", help="report to run (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding the input tables as parquet")
    parser.add_argument("--out", help="write the report here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--start", type=date.fromisoformat, help="first file day to report, as YYYY-MM-DD")
    parser.add_argument("--end", type=date.fromisoformat, help="last file day to report")
    parser.add_argument("--list", action="store_true", help="list the reports and exit")
    args = parser.parse_args(argv)
    jobs = _jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            print(name)
        return 0
    if args.job not in jobs or not args.folder:
        parser.error("give a report name from --list and the input folder")
    days = {name: day for name, day in (("start", args.start), ("end", args.end)) if day}
    if days and "start" not in inspect.signature(jobs[args.job]).parameters:
        parser.error(f"{args.job} reports all days and takes neither --start nor --end")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"feedloom-{args.job}").getOrCreate()
    df = jobs[args.job](spark, args.folder, **days)
    if df is None:
        return 0
    if args.out:
        writer = df.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", "true").option("escape", '"').csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
