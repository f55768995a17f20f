"""Run one job over a tables folder and save its result.

    python -m shopflow <job> <tables_dir> <output_path> [--format parquet|csv]
    spark-submit --py-files shopflow.zip -m shopflow ...   (or a small launcher script)

``<job>`` is any function name of :mod:`shopflow.jobs` (``python -m shopflow --list`` prints
them). The session comes from ``SparkSession.builder.getOrCreate()``, so master, memory and
``spark.checkpoint.dir`` come from the usual Spark configuration.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from shopflow import jobs
from shopflow.sources.result_csv import write_result_csv


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m shopflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output_path", nargs="?")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--list", action="store_true", help="print the available jobs")
    args = parser.parse_args(argv)
    catalogue = available_jobs()
    if args.list:
        print("\n".join(sorted(catalogue)))
        return 0
    if args.job not in catalogue or not args.tables_dir or not args.output_path:
        parser.error("give a job name (see --list), a tables folder and an output path")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"shopflow-{args.job}").getOrCreate()
    result = catalogue[args.job](spark, args.tables_dir)
    if args.format == "csv":
        write_result_csv(result, args.output_path, single_file=False)
    else:
        result.write.mode("overwrite").parquet(args.output_path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
