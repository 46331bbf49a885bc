"""Run one job from the command line.

    spark-submit --py-files tidemark.zip tidemark/__main__.py JOB FOLDER [--set NAME=VALUE ...] [--out PATH] [--show N]
    python -m tidemark top_actors /data/tables --set start=2025-03-01 --set end=2025-03-07 --show 10
    python -m tidemark hourly_star_ingest /data/tables --set hour=2025-03-29T07:00:00Z --set out=/data/stars
    python -m tidemark lake_ingest_stream /data/landing --set lake_path=/data/lake --set rejected_path=/data/rejected \\
        --set checkpoint=/data/checkpoints/lake

``JOB`` is a job of ``tidemark.plans`` (for example ``most_starred_repos``,
``landing_ingest``, ``daily_activity``); ``FOLDER`` holds the input tables as
``<table>.parquet``. The job's result is written to ``--out`` as Parquet, or
its first rows are shown. ``--set`` gives the job's other parameters, such as
``start``, ``end``, ``event_type``, ``hour`` or the ``out`` folder that a loading
job keeps its tables in. Jobs of ``tidemark.streaming`` take the folder that files
arrive in, process what is there and stop.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tidemark import streaming
from tidemark.plans import (
    catch_up,
    dashboard,
    full_schema,
    ingest,
    lake_reports,
    loads,
    people,
    star_reports,
    warehouse,
)

MODULES = [catch_up, dashboard, full_schema, ingest, lake_reports, loads, people, star_reports, warehouse]
STREAMS = [
    streaming.activity_stream,
    streaming.hourly_type_counts_stream,
    streaming.lake_ingest_stream,
    streaming.watch_counts_stream,
]


def jobs() -> dict:
    """Every public job of the plans modules that takes (spark, folder, ...)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found | {fn.__name__: fn for fn in STREAMS}


def parameters(job, given: list[str]) -> dict:
    """``NAME=VALUE`` texts as keyword arguments of a job; whole numbers become integers."""
    known = list(inspect.signature(job).parameters)[2:]
    found = {}
    for text in given:
        name, equals, value = text.partition("=")
        if not equals or name not in known:
            raise SystemExit(f"--set {text}: expected NAME=VALUE with a name of {', '.join(known)}")
        found[name] = int(value) if value.isdecimal() else value
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("folder", help="folder holding <table>.parquet")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    args = parser.parse_args(argv)
    job = available[args.job]
    given = parameters(job, args.set)
    spark = SparkSession.builder.appName(f"tidemark-{args.job}").getOrCreate()
    result = job(spark, args.folder, **given)
    if job in STREAMS:
        streaming.run(result)
    elif args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
