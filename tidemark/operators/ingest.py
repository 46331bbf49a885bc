"""Parsing landed archive lines into typed events.

A landed line is good when it is exactly one JSON object whose ``created_at``
is ISO-8601 text with a zone. A line is parsed as the only element of a JSON
array, so a truncated line, a bare value or two objects run together all fail to
give exactly one object. Text after the object could close the array early, but
not also the object that a second, shallow parse wraps the line in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tidemark.functions import archive_hour_of_file, is_blank, parse_iso_instant
from tidemark.functions.time import ISO_INSTANT_PATTERN
from tidemark.schemas import RAW_EVENT

MALFORMED_JSON = "malformed_json"
BAD_CREATED_AT = "bad_created_at"
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Enough of an event to decide whether its line is good; tokenizing still
# checks the whole line, but no other field is materialized.
VALIDITY_ONLY = StructType([StructField("created_at", StringType())])
ID_AND_TIME = StructType([StructField("id", StringType()), StructField("created_at", StringType())])
# What star counting reads: the type and the repository name.
STAR_FIELDS = StructType(
    [
        StructField("type", StringType()),
        StructField("repo", StructType([StructField("name", StringType())])),
        StructField("created_at", StringType()),
    ]
)


def parse_lines(lines: DataFrame, schema: StructType = RAW_EVENT) -> DataFrame:
    """Parse ``(file_name, line)`` rows.

    Adds ``archive_hour`` (the hour the file name names), ``blank``, ``event``
    (the parsed object, null unless the line is one JSON object), ``created_at``
    (UTC, millisecond precision) and ``reason`` (null for a good line,
    ``malformed_json`` or ``bad_created_at`` otherwise; null for blank lines).
    Pass ``VALIDITY_ONLY`` when only ``reason`` is needed: a line's verdict
    depends only on its top-level shape and ``created_at``, so it is the same.
    """
    wrapped = F.from_json(F.concat(F.lit("["), F.col("line"), F.lit("]")), ArrayType(schema), STRICT)
    enclosed = F.from_json(F.concat(F.lit('{"only":'), F.col("line"), F.lit("}")), "only struct<created_at: string>", STRICT)
    parsed = lines.select(
        "file_name",
        "line",
        archive_hour_of_file("file_name").alias("archive_hour"),
        is_blank("line").alias("blank"),
        wrapped.alias("objs"),
        enclosed["only"].isNotNull().alias("closed"),
    )
    one_object = F.col("closed") & F.col("objs").isNotNull() & (F.size("objs") == 1) & F.col("objs")[0].isNotNull()
    event = F.when(one_object, F.col("objs")[0])
    parsed = parsed.select("file_name", "line", "archive_hour", "blank", event.alias("event"))
    text = F.col("event.created_at")
    created = parse_iso_instant(text)
    reason = (
        F.when(F.col("blank"), F.lit(None).cast("string"))
        .when(F.col("event").isNull(), F.lit(MALFORMED_JSON))
        .when(text.isNull() | ~text.rlike(ISO_INSTANT_PATTERN) | created.isNull(), F.lit(BAD_CREATED_AT))
    )
    return parsed.withColumn("created_at", created).withColumn("reason", reason)


def lake_rows(parsed: DataFrame) -> DataFrame:
    """Lake rows of parsed lines: the event's known fields, ``created_at`` as an
    instant, ``archive_hour``, and the original ``line``, which keeps every other
    field at any depth."""
    e = "event."
    return parsed.select(
        F.col(e + "id").alias("id"),
        F.col(e + "type").alias("type"),
        F.col(e + "actor").alias("actor"),
        F.col(e + "repo").alias("repo"),
        F.col(e + "payload").alias("payload"),
        F.col(e + "public").alias("public"),
        F.col("created_at"),
        F.col(e + "org").alias("org"),
        F.col(e + "meta").alias("meta"),
        "line",
        F.col("archive_hour"),
    )


def file_stats(parsed: DataFrame, reasons: tuple[str, ...] = (MALFORMED_JSON, BAD_CREATED_AT)) -> DataFrame:
    """Per archive file: its hour, non-blank lines and bad lines.

    One row per file after a partial aggregate, so the result is as small as
    the number of archive files.
    """
    bad = F.col("reason").isin(*reasons)
    return parsed.groupBy("file_name", "archive_hour").agg(
        F.count_if(~F.col("blank")).alias("lines"), F.count_if(bad).alias("bad_lines")
    )


def bad_files(parsed: DataFrame, reasons: tuple[str, ...] = (MALFORMED_JSON, BAD_CREATED_AT)) -> DataFrame:
    """Files holding at least one bad line, with the count of bad lines."""
    stats = file_stats(parsed, reasons)
    return stats.where(F.col("bad_lines") > 0).select("file_name", "archive_hour", "bad_lines")


def good_file_events(parsed: DataFrame, rejected: DataFrame) -> DataFrame:
    """Non-blank lines of files not in ``rejected``."""
    return parsed.where(~F.col("blank")).join(rejected.select("file_name"), "file_name", "left_anti")


def flat_landed(lake: DataFrame) -> DataFrame:
    """The flat view of ingested lake rows used in ingest reports."""
    return lake.select(
        "id",
        "type",
        F.col("actor.id").alias("actor_id"),
        F.col("actor.login").alias("actor_login"),
        F.col("repo.id").alias("repo_id"),
        F.col("repo.name").alias("repo_name"),
        "created_at",
        "archive_hour",
    )
