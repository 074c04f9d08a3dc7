"""Command line: run one job over a tables folder.

    python -m labourlens --list
    python -m labourlens imbalance_score --tables /data/labour/raw --show 20
    python -m labourlens monthly_build --tables s3://bucket/raw --output s3://bucket/runs/build_status

Every job of ``labourlens.plans.jobs`` that takes ``(spark, tables_dir)`` can
be named.  Without ``--output`` the first ``--show`` rows are printed; with
it the result is written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from labourlens.plans import jobs


def available_jobs() -> dict:
    """Public functions of the jobs module taking (spark, tables_dir)."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables_dir"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="labourlens", description="Run a labour-market job on Spark.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--tables", help="folder holding the raw tables as <name>.parquet")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: from spark-submit")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no --output is given")
    parser.add_argument("--output", default=None, help="write the result as Parquet here")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name:34s} {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; use --list")
    if not args.tables:
        parser.error("--tables is required")

    from labourlens.session import get_session

    spark = get_session(args.master)
    result = registry[args.job](spark, args.tables)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
