"""Run a shopstay job from the command line.

A report, written as Parquet to a path that does not exist yet:

    spark-submit --conf spark.ui.enabled=false shopstay/cli.py monthly_revenue_by_industry \
        s3://bucket/tables s3://bucket/out/revenue

The daily job, which loads one run date's feed files and stores every table as of that date:

    spark-submit shopstay/cli.py load_and_merge s3://bucket/tables s3://bucket/daily --run-date 2019-01-07

``store_normalized`` fills the tables of the normalised schema. The session comes from
``spark-submit`` (master, memory, checkpoint folder).
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession


def job_names() -> list[str]:
    from shopstay import jobs

    return sorted(
        name for name in dir(jobs)
        if not name.startswith("_") and callable(getattr(jobs, name)) and getattr(jobs, name).__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> int:
    from shopstay import jobs
    from shopstay.plans import daily, normalize

    parser = argparse.ArgumentParser(description="Run a shopstay job over a folder of tables.")
    parser.add_argument("job", choices=["load_and_merge", "store_normalized", *job_names()])
    parser.add_argument("tables", help="folder holding <table>.parquet")
    parser.add_argument("output", help="where to write the result (Parquet)")
    parser.add_argument("--run-date", type=dt.date.fromisoformat, help="delivery day that load_and_merge loads")
    args = parser.parse_args(argv)
    if (args.job == "load_and_merge") != (args.run_date is not None):
        parser.error("load_and_merge needs --run-date, and no other job takes it")
    spark = SparkSession.builder.appName(f"shopstay {args.job}").getOrCreate()
    if args.job == "load_and_merge":
        daily.load_and_merge(spark, args.tables, args.output, args.run_date)
    elif args.job == "store_normalized":
        normalize.store_normalized(spark, args.tables, args.output)
    else:
        getattr(jobs, args.job)(spark, args.tables).write.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.path.insert(0, __file__.rsplit("/shopstay/", 1)[0])
    sys.exit(main())
