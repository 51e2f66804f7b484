"""Run one job from the command line and write its result as Parquet.

    python -m sensorlake <job> <tables_dir> <out_dir> [--master local[*]]

The session takes its settings from spark-submit or the environment; with
``--master`` a session for that master is built.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from sensorlake.plans import jobs


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sensorlake", description="Run a sensorlake job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir", help="folder holding the input tables")
    parser.add_argument("out_dir", help="folder to write the result to, as Parquet")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"sensorlake-{args.job}").config("spark.sql.session.timeZone", "UTC")
    if args.master:
        builder = builder.master(args.master).config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    getattr(jobs, args.job)(spark, args.tables_dir).write.mode("overwrite").parquet(args.out_dir)


if __name__ == "__main__":
    main()
