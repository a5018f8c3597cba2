"""Command line: list jobs, run one job, or write all line reports.

    python -m feedline list
    python -m feedline run <job> <input_root> [--show N] [--output FOLDER] [--on-error fail]
    python -m feedline write <job> <input_root> <folder> --key COL [--value COL]
    python -m feedline reports <input_root> <output_root>

``input_root`` holds the landing tables as ``<table>.parquet``. ``--output``
writes the job's result as Parquet into a new folder instead of showing it;
``write`` writes it as ``key TAB value`` text lines sorted by key.
``--on-error fail`` makes the reports that skip unreadable lines raise.
Without a cluster the session runs locally on every core.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from feedline.catalog import JOBS
from feedline.plans.reports import run_all_reports
from feedline.session import RECOMMENDED_CONF, local_session
from feedline.sources.key_value import write_key_value


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = SparkSession.builder
    if "spark.master" not in builder._options:
        return local_session()
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run it."""
    parser = argparse.ArgumentParser(prog="feedline")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("input_root")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--output")
    run.add_argument("--on-error", choices=("drop", "fail"), default="drop")
    write = sub.add_parser("write")
    write.add_argument("job", choices=sorted(JOBS))
    write.add_argument("input_root")
    write.add_argument("folder")
    write.add_argument("--key", required=True)
    write.add_argument("--value")
    reports = sub.add_parser("reports")
    reports.add_argument("input_root")
    reports.add_argument("output_root")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            print(name)
        return
    spark = _session()
    if args.command == "write":
        write_key_value(JOBS[args.job](spark, args.input_root), args.folder, args.key, args.value)
    elif args.command == "run":
        job = JOBS[args.job]
        options = {"on_error": args.on_error} if "on_error" in inspect.signature(job).parameters else {}
        if args.on_error == "fail" and not options:
            parser.error(f"{args.job} has no on_error option")
        df = job(spark, args.input_root, **options)
        if args.output:
            df.write.mode("errorifexists").parquet(args.output)
        else:
            df.show(args.show, truncate=False)
    else:
        run_all_reports(spark, args.input_root, args.output_root).show(truncate=False)


if __name__ == "__main__":
    main()
