"""Run one job from the command line and write its result as Parquet.

    python -m shopstream --list
    python -m shopstream product_stats /data/shop /out/product_stats [--master local[8]]

The output folder must not exist yet; tables partitioned by day (`dt`) are
written partitioned by it.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from shopstream import queries
from shopstream.session import build_session


def jobs() -> dict:
    """Job name to job function, from `shopstream.queries`."""
    return {name: fn for name, fn in inspect.getmembers(queries, inspect.isfunction)
            if fn.__module__ == queries.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> int:
    """Run the command line; returns the exit status."""
    parser = argparse.ArgumentParser(prog="python -m shopstream")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("out", nargs="?", help="new folder for the result")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available or not args.tables or not args.out:
        parser.error("give a job from --list, the tables folder and an output folder")
    already_running = SparkSession.getActiveSession() is not None
    spark = build_session(args.master, app_name=f"shopstream-{args.job}")
    result = available[args.job](spark, args.tables)
    writer = result.write
    if "dt" in result.columns:
        writer = writer.partitionBy("dt")
    writer.parquet(args.out)
    if not already_running:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
