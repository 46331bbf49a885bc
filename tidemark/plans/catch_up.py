"""Catching up after an outage: every landed hour of a range, in order, with a log of each run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import as_instant
from tidemark.operators import ingest, stars
from tidemark.plans.common import landing, star_table
from tidemark.session import scratch_path
from tidemark.sources.lake import hour_texts, read_lake, write_empty_hours, write_lake
from tidemark.sources.landing import archive_hour_scan
from tidemark.sources.stars import StarTable, read_hourly_counts, write_hourly_counts

DEFAULT_HOURS = ("2025-03-28T00:00:00Z", "2025-03-30T23:00:00Z")
MISSING, FAILED, LOADED = "missing", "failed", "loaded"


def judge_hours(lines: DataFrame, from_hour, to_hour) -> DataFrame:
    """``archive_hour, status, events, reason`` of every hour of a range.

    An hour is missing without any line, and failed if a line that isn't blank
    is not one JSON object or a star names no repository; ``reason`` says which.
    """
    first, last = (F.lit(as_instant(h)) for h in (from_hour, to_hour))
    hours = lines.sparkSession.range(1).select(
        F.explode(F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))).alias("archive_hour")
    )
    parsed = ingest.parse_lines(lines, ingest.STAR_FIELDS)
    nameless = (F.col("event.type") == stars.STAR_TYPE) & F.col("event.repo.name").isNull()
    found = parsed.groupBy("archive_hour").agg(
        F.count_if(~F.col("blank")).alias("events"),
        F.count_if(F.col("reason") == ingest.MALFORMED_JSON).alias("malformed"),
        F.count_if(nameless).alias("nameless"),
    )
    reason = F.when(F.col("malformed") > 0, F.format_string("%d lines are not one JSON object", "malformed")).when(
        F.col("nameless") > 0, F.format_string("%d stars have no repository name", "nameless")
    )
    status = F.when(F.col("events").isNull(), MISSING).when(reason.isNotNull(), FAILED).otherwise(LOADED)
    return hours.join(found, "archive_hour", "left").select(
        "archive_hour", status.alias("status"), "events", reason.alias("reason")
    )


def catch_up(
    lines: DataFrame, from_hour, to_hour, current: DataFrame, lake_path: str, counts_path: str, log_path: str, store: StarTable
) -> DataFrame:
    """Run all hours of a range as if one after the other, each on the star table that the one before left.

    A loaded hour replaces its events in the lake and its published star counts,
    and sets each name starred in it to its stars in that hour; other hours
    change nothing. The outcome of the runs follows from the hour in which each
    name first appears and the one in which it last does, so all hours are done
    together, however many there are. Returns the log, which is also written to
    ``log_path`` with the reason why an hour failed: ``archive_hour``,
    ``status``, ``stars``, ``inserted``, ``updated`` and ``table_names``, the
    names in the star table after the run.
    """
    spark = lines.sparkSession
    lines = archive_hour_scan(lines, from_hour, to_hour).select("file_name", "line")
    verdicts = judge_hours(lines, from_hour, to_hour).checkpoint()  # one row per hour
    loaded = verdicts.where(F.col("status") == LOADED)
    parsed = ingest.parse_lines(lines).where(~F.col("blank"))
    rows = ingest.lake_rows(parsed.join(F.broadcast(loaded.select("archive_hour")), "archive_hour", "left_semi"))
    write_lake(rows, lake_path)
    write_empty_hours(spark, lake_path, hour_texts(loaded.where("events = 0")), rows.drop("archive_hour").schema)

    of_run = lambda df: df.join(F.broadcast(loaded.select("archive_hour")), "archive_hour", "left_semi")
    counts = stars.watch_counts(of_run(read_lake(spark, lake_path)))
    write_hourly_counts(counts, counts_path, hour_texts(loaded))
    counts = of_run(read_hourly_counts(spark, counts_path))

    known = current.select("name", F.lit(True).alias("known"))
    names = counts.groupBy("name").agg(
        F.min("archive_hour").alias("first_hour"), F.max(F.struct("archive_hour", "watch_count")).alias("latest")
    )
    new = names.join(known, "name", "left").where("known is null").groupBy(F.col("first_hour").alias("archive_hour"))
    per_hour = counts.groupBy("archive_hour").agg(F.sum("watch_count").alias("stars"), F.count("*").alias("names"))
    number = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    before = current.count()
    log = (
        verdicts.join(per_hour, "archive_hour", "left")
        .join(new.agg(F.count("*").alias("new")), "archive_hour", "left")
        .select(
            "archive_hour",
            "status",
            number("stars").alias("stars"),
            number("new").alias("inserted"),
            (number("names") - number("new")).alias("updated"),
            # One row per hour, so a window over all of them is small.
            (before + F.sum(number("new")).over(Window.orderBy("archive_hour"))).alias("table_names"),
            "reason",
        )
    )
    log.write.mode("errorifexists").parquet(log_path)
    latest = names.select("name", F.col("latest.watch_count").alias("watch_count"))
    store.commit(stars.upsert_star_counts(current, latest), source=latest)
    return spark.read.parquet(log_path).drop("reason").orderBy("archive_hour")


def hourly_catch_up(
    spark: SparkSession, folder: str, from_hour=DEFAULT_HOURS[0], to_hour=DEFAULT_HOURS[1], out: str | None = None
) -> DataFrame:
    """Run every landed hour of a range on the folder's star table; returns what each run did.

    The lake, the published counts, the star table and the log with reasons are
    kept under ``out``.
    """
    out = out or scratch_path(spark, "catch-up")
    lines, current = landing(spark, folder), star_table(spark, folder)
    store = StarTable(spark, f"{out}/star_table")
    return catch_up(lines, from_hour, to_hour, current, f"{out}/lake", f"{out}/watch_counts", f"{out}/log", store)
