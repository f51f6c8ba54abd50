"""Run one published job from the command line.

    spark-submit --py-files citylake.zip citylake/__main__.py medallion_refresh /data/landed
    python -m citylake q3_fare_usd_eur /data/landed --local 8 --show 20
    python -m citylake kpi_summary /data/landed --out /lake/exports/kpi --format json

The session comes from the launcher (``spark-submit`` settings) and gets the
library's settings applied; ``--local N`` starts a local session instead.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from citylake.plans import jobs


def job_names() -> list[str]:
    """Every published job: public functions of (spark, landed_dir) in ``citylake.plans.jobs``."""
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="citylake", description="Run one citylake job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("landed_dir", help="folder holding the landed tables, one <table>.parquet each")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 prints none)")
    parser.add_argument("--out", help="write the result here instead of only printing it")
    parser.add_argument("--format", default="parquet", help="format of --out (parquet, json, csv)")
    parser.add_argument("--local", type=int, metavar="CORES", help="run on a local session with this many cores")
    args = parser.parse_args(argv)

    if args.local:
        from citylake.session import local_session

        spark = local_session(cores=args.local, shuffle_partitions=args.local)
    else:
        from pyspark.sql import SparkSession

        from citylake.session import configure

        spark = configure(SparkSession.builder.appName(f"citylake-{args.job}").getOrCreate())

    result = getattr(jobs, args.job)(spark, args.landed_dir)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
