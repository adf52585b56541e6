"""Command line: ``python -m wikimaint <job> <location> [--out DIR] [--dry]``.

Prints a job's rows, or writes them as Parquet to ``DIR/<job>``,
replacing a previous run. ``--dry`` only prints, never writes.
"""

from __future__ import annotations

import argparse
import inspect

from wikimaint import jobs
from wikimaint.config import build_session
from wikimaint.sources.sinks import write_table


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wikimaint", description=__doc__)
    parser.add_argument("job", choices=job_names())
    parser.add_argument("location", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="folder to write the result to")
    parser.add_argument("--dry", action="store_true", help="print only, write nothing")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)
    spark = build_session()
    job = getattr(jobs, args.job)
    writes = "dry" in inspect.signature(job).parameters
    df = job(spark, args.location, dry=args.dry) if writes else job(spark, args.location)
    if args.out and not args.dry:
        write_table(df, f"{args.out.rstrip('/')}/{args.job}")
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
