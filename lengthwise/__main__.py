"""Run one job over a folder of study tables and write its result.

    python -m lengthwise --list
    python -m lengthwise JOB INPUT_FOLDER OUTPUT_PATH [--format parquet|csv]

The Spark session is taken from the environment: master, memory and
``spark.checkpoint.dir`` come from ``PYSPARK_SUBMIT_ARGS`` or the cluster defaults.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from lengthwise.operators import approx, cleaning, collection, distributions, marts, profiling, sampling, selections
from lengthwise.plans import catalog_jobs, cleaning_jobs, collection_jobs, incremental_jobs, selection_jobs

JOB_MODULES = (cleaning_jobs, selection_jobs, collection_jobs, catalog_jobs, incremental_jobs)
OPERATOR_MODULES = (approx, cleaning, collection, distributions, marts, profiling, sampling, selections)


def available_jobs() -> dict:
    """Public plan functions that take (spark, base_dir), by name."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                jobs[name] = fn
    return jobs


def summary(name: str, job) -> str:
    """First docstring line of the job, or of the operator of the same name it runs."""
    doc = inspect.getdoc(job)
    if not doc:
        operators = [getattr(m, name) for m in OPERATOR_MODULES if hasattr(m, name)]
        doc = next((inspect.getdoc(f) for f in operators if inspect.getdoc(f)), "")
    return doc.split("\n")[0]


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m lengthwise", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("input_folder", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output_path", nargs="?", help="where the result is written (overwritten)")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        for name in sorted(jobs):
            print(f"{name}\t{summary(name, jobs[name])}")
        return 0
    if not (args.job and args.input_folder and args.output_path):
        parser.error("JOB, INPUT_FOLDER and OUTPUT_PATH are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"lengthwise-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.input_folder)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).csv(args.output_path)
    else:
        writer.parquet(args.output_path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
