"""Run one job from the command line and store its result as Parquet.

    spark-submit --py-files crudeflow.zip crudeflow/__main__.py JOB TABLES_DIR OUTPUT

or ``python -m crudeflow JOB TABLES_DIR OUTPUT [--recommended-conf]``.  ``JOB`` is a function
name in :mod:`crudeflow.jobs` (``--list`` prints them).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from crudeflow import jobs


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="crudeflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job to run")
    parser.add_argument("tables_dir", nargs="?", help="folder of the received Parquet tables")
    parser.add_argument("output", nargs="?", help="where to store the result as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--recommended-conf", action="store_true",
                        help="apply the recommended adaptive-execution settings")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.tables_dir and args.output):
        parser.error("JOB, TABLES_DIR and OUTPUT are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")

    from pyspark.sql import SparkSession

    from crudeflow.session import apply_recommended_conf

    spark = SparkSession.builder.appName(f"crudeflow-{args.job}").getOrCreate()
    if args.recommended_conf:
        apply_recommended_conf(spark)
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    result.write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
