"""Command line: run one query runner or the landed-CSV ETL.

    spark-submit --py-files meterwise.zip meterwise/__main__.py query daily_trip_summary \
        --tables s3a://bucket/tables --out s3a://bucket/reports/daily
    python -m meterwise etl --src s3a://bucket/landing --raw s3a://bucket/raw/trips_raw \\
        --database taxi --table processed_trips --output s3a://bucket/processed/trips
    python -m meterwise list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession


def _runners() -> dict:
    from meterwise.plans import jobs

    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        sig = inspect.signature(fn)
        if list(sig.parameters)[:2] == ["spark", "tables_dir"] and sig.return_annotation in (
            "DataFrame", "pyspark.sql.DataFrame"
        ):
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run the chosen command; returns the exit code."""
    parser = argparse.ArgumentParser(prog="meterwise", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the query runners")
    q = sub.add_parser("query", help="run one query runner and write its result as Parquet")
    q.add_argument("name")
    q.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    q.add_argument("--out", required=True, help="output folder (overwritten)")
    e = sub.add_parser("etl", help="landed CSV files to a published table")
    e.add_argument("--src", required=True)
    e.add_argument("--raw", required=True)
    e.add_argument("--database", required=True)
    e.add_argument("--table", required=True)
    e.add_argument("--output", required=True)
    args = parser.parse_args(argv)

    runners = _runners()
    if args.command == "list":
        for name in sorted(runners):
            doc = (inspect.getdoc(runners[name]) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    spark = SparkSession.builder.appName(f"meterwise-{args.command}").getOrCreate()
    if args.command == "query":
        if args.name not in runners:
            parser.error(f"unknown query {args.name}; see 'list'")
        runners[args.name](spark, args.tables).write.mode("overwrite").parquet(args.out)
        return 0
    from meterwise.plans import etl

    result = etl.run_trip_etl(spark, args.src, args.raw, args.database, args.table, args.output)
    if result.rejected_files:
        print("rejected files: " + ", ".join(result.rejected_files), file=sys.stderr)
    return 0


if __name__ == "__main__":
    sys.exit(main())
