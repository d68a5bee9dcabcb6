"""Runs one job over a data folder and writes its result as Parquet.

    spark-submit --py-files squall.zip squall/__main__.py JOB DATA_DIR OUTPUT

JOB is the name of a job in :mod:`squall.plans.jobs` (for example
``storm_catalogue``); OUTPUT must not exist yet."""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from squall.plans import jobs


def job_names() -> list[str]:
    """Jobs that take (spark, data_dir) and return a DataFrame."""
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="squall", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"squall {args.job}").getOrCreate()
    getattr(jobs, args.job)(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
