"""Run one job from the command line (with ``spark-submit`` or plain ``python``).

    python -m callcost list
    python -m callcost cost_per_booking_by_channel /data/tables --show 20
    python -m callcost daily_calls_by_source /data/tables --output /data/exports/daily --format parquet

or a command that keeps lasting tables (``python -m callcost refresh --help``):

    python -m callcost refresh /data/tables --as-of 2024-04-01 --location /data/warehouse
    python -m callcost ingest --index-url https://ads.example.com/acct-1/file_index.json --location /data/warehouse

The session comes from the launcher (master, memory, ``spark.checkpoint.dir``); jobs that
build tables need ``spark.checkpoint.dir`` to point at shared storage.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from callcost.commands import COMMANDS, add_layer_arguments
from callcost.jobs import bookings, gold, ingest, refresh, spend


def available_jobs() -> dict[str, Callable]:
    """Every job function defined in the job modules, by name."""
    found: dict[str, Callable] = {}
    for module in (bookings, spend, ingest, gold, refresh):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "tables_dir"]:
                    found[name] = fn
    return found


def run_command(name: str, argv: list[str]) -> int:
    add_arguments, run = COMMANDS[name]
    parser = argparse.ArgumentParser(prog=f"python -m callcost {name}", description=run.__doc__)
    add_arguments(parser)
    add_layer_arguments(parser)
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    run(SparkSession.builder.appName(f"callcost-{name}").getOrCreate(), args).show(1000, truncate=False)
    return 0


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv and argv[0] in COMMANDS:
        return run_command(argv[0], argv[1:])
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m callcost", description=__doc__.splitlines()[0])
    parser.add_argument("job", help=f"job name, 'list', or a command: {', '.join(COMMANDS)}")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--output", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", help="output format (parquet, csv, json)")
    args = parser.parse_args(argv)

    if args.job == "list":
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"unknown job or missing tables_dir; known jobs: {', '.join(sorted(jobs))}")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"callcost-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables_dir)
    if args.output:
        writer = result.write.mode("overwrite").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.save(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
