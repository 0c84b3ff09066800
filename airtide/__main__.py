"""Command line: ``python -m airtide <command> ...`` or ``spark-submit airtide/__main__.py <command> ...``.

Commands:
  daily-run ROOT WAREHOUSE            load both feeds, rebuild staging and marts, write the check report
  job NAME ROOT [--warehouse W]       run one named job and print its rows
  stream FEED LANDING TABLE QUARANTINE CHECKPOINT
                                      load new landed files of one feed ('weather' or 'air_quality')
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from airtide.plans import analysis, feeds, loads, quality, repair, tables, warehouse
from airtide.streaming.incremental import ingest_incremental

JOB_MODULES = (quality, warehouse, feeds, tables, loads, analysis, repair)


def find_job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"no job named {name!r}")


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="airtide", description="Weather and air-quality jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    d = sub.add_parser("daily-run")
    d.add_argument("root")
    d.add_argument("warehouse")
    j = sub.add_parser("job")
    j.add_argument("name")
    j.add_argument("root")
    j.add_argument("--warehouse")
    j.add_argument("--show", type=int, default=50)
    s = sub.add_parser("stream")
    s.add_argument("feed", choices=["weather", "air_quality"])
    for a in ("landing", "table", "quarantine", "checkpoint"):
        s.add_argument(a)
    s.add_argument("--max-files-per-trigger", type=int)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"airtide-{args.command}").getOrCreate()
    if args.command == "daily-run":
        loads.daily_run(spark, args.root, args.warehouse).show(truncate=False)
    elif args.command == "job":
        fn = find_job(args.name)
        kwargs = {"warehouse": args.warehouse} if "warehouse" in inspect.signature(fn).parameters else {}
        fn(spark, args.root, **kwargs).show(args.show, truncate=False)
    else:
        print(ingest_incremental(spark, args.landing, args.table, args.quarantine, args.checkpoint, args.feed,
                                 args.max_files_per_trigger))
    return 0


if __name__ == "__main__":
    sys.exit(main())
