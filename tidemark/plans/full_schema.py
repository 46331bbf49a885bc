"""Ingest that keeps every field an event carries, and a report on how the fields change over time."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import ingest
from tidemark.plans.common import landing
from tidemark.session import scratch_path
from tidemark.sources.lake import write_lake

JSON_TYPES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}


def fields_of(event: dict) -> set[tuple[str, str]]:
    """The ``(field, JSON type)`` of every key at any depth outside arrays; nested keys are joined by dots."""
    found, open_objects = set(), [("", event)]
    while open_objects:
        prefix, item = open_objects.pop()
        for key, value in item.items():
            found.add((prefix + key, JSON_TYPES[type(value)]))
            if isinstance(value, dict):
                open_objects.append((f"{prefix}{key}.", value))
    return found


def count_fields(events: DataFrame) -> DataFrame:
    """Lines and archive hours in which each field holds each JSON type, from ``archive_hour, line``.

    A task adds up what it finds, so only one row per hour, field and type leaves it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: Counter = Counter()
        for batch in batches:
            for hour, line in zip(*(column.to_pylist() for column in batch.columns)):
                sums.update((hour, *field) for field in fields_of(json.loads(line)))
        hours, fields, types = zip(*sums) if sums else ((), (), ())
        columns = [pa.array(hours, pa.int64()), pa.array(fields, pa.string()), pa.array(types, pa.string()), pa.array(sums.values(), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["hour", "field", "json_type", "n"])

    read = events.select(F.unix_seconds("archive_hour").alias("hour"), "line")
    found = read.mapInArrow(count, "hour long, field string, json_type string, n long")
    per_hour = found.groupBy("field", "json_type", "hour").agg(F.sum("n").alias("n"))
    instant = lambda hour: F.timestamp_seconds(hour)
    return per_hour.groupBy("field", "json_type").agg(
        F.sum("n").alias("lines"),
        F.count("hour").alias("hours"),
        instant(F.min("hour")).alias("first_hour"),
        instant(F.max("hour")).alias("last_hour"),
    )


def ingest_all_fields(lines: DataFrame, lake_path: str, rejected_path: str) -> DataFrame:
    """Store the events of landed lines with all their fields by archive hour; returns what was stored.

    Beside the known fields the lake holds ``event``, the whole event as a
    variant, from which any other field can be read by its path with its own
    type, and the original ``line``. A file with a bad line is left out whole and
    listed under ``rejected_path``.
    """
    spark = lines.sparkSession
    verdicts = ingest.bad_files(ingest.parse_lines(lines, ingest.VALIDITY_ONLY))
    verdicts.write.mode("errorifexists").parquet(rejected_path)
    rejected = spark.read.parquet(rejected_path)
    rows = ingest.lake_rows(ingest.good_file_events(ingest.parse_lines(lines), rejected))
    write_lake(rows.withColumn("event", F.try_parse_json("line")), lake_path)
    return spark.read.parquet(lake_path)


def full_schema_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Ingest all landed events with every field; returns each field and JSON type with when it was seen.

    The lake is kept under ``out/lake``, the files left out under ``out/rejected_files``.
    """
    out = out or scratch_path(spark, "full-schema")
    return count_fields(ingest_all_fields(landing(spark, folder), f"{out}/lake", f"{out}/rejected_files"))
