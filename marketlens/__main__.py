"""Run one job from the command line.

    python -m marketlens JOB LOCATION [--start DATE --end DATE] [--output PATH] [--show N]

JOB is a function of :mod:`marketlens.jobs` (``python -m marketlens --list``
prints them).  The result is written as Parquet to PATH when given (the path
must not exist yet), otherwise its first N rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from marketlens import jobs
from marketlens.session import get_session


def available_jobs() -> dict:
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters.values())
        needs_more = any(p.default is p.empty for p in params[2:])  # as helpers do
        if [p.name for p in params[:2]] == ["spark", "location"] and not needs_more:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m marketlens", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("location", nargs="?", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--start", help="first purchase date of the period, YYYY-MM-DD")
    parser.add_argument("--end", help="last purchase date of the period (its midnight), YYYY-MM-DD")
    parser.add_argument("--report", help="report name, for run_report")
    args = parser.parse_args(argv)
    table = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(table)))
        return 0
    if args.job not in table or not args.location:
        parser.error(f"unknown job {args.job!r} or missing location; see --list")
    job = table[args.job]
    accepted = inspect.signature(job).parameters
    extra = {k: v for k, v in (("start", args.start), ("end", args.end), ("name", args.report))
             if v is not None and k in accepted}
    spark = get_session()
    result = job(spark, args.location, **extra)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
