"""Data-quality reports and repairs over the lake and the activity table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import as_instant, hour_floor, normalized_type
from tidemark.schemas import ACTIVITY_COLUMNS


def hourly_event_counts(lake: DataFrame) -> DataFrame:
    """Events per (archive hour, exact type); a null type is a group."""
    return lake.groupBy("archive_hour", "type").agg(F.count(F.lit(1)).alias("events"))


def late_events(lake: DataFrame) -> DataFrame:
    """Per archive hour: rows, rows created before the hour began, and the
    largest lateness in whole seconds (truncated)."""
    late = F.col("created_at") < F.col("archive_hour")
    lateness = F.floor(
        (F.unix_micros("archive_hour") - F.unix_micros("created_at")) / F.lit(1_000_000)
    ).cast("bigint")
    return lake.groupBy("archive_hour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.max(F.when(late, lateness)).alias("max_lateness_seconds"),
    )


def hour_grid(spark: SparkSession, from_hour, to_hour) -> DataFrame:
    """Every whole UTC hour from ``from_hour`` to ``to_hour``, both included,
    generated in parallel with ``spark.range``."""
    lo = as_instant(from_hour).replace(minute=0, second=0, microsecond=0)
    hi = as_instant(to_hour).replace(minute=0, second=0, microsecond=0)
    n = int((hi - lo) / dt.timedelta(hours=1)) + 1 if hi >= lo else 0
    return spark.range(n).select(
        (F.lit(lo) + F.make_dt_interval(F.lit(0), F.col("id").cast("int"))).alias("archive_hour")
    )


def missing_hours(grid: DataFrame, *present: DataFrame) -> DataFrame:
    """Hours of ``grid`` that appear in none of the ``present`` hour lists."""
    seen = None
    for p in present:
        hours = p.select("archive_hour").where(F.col("archive_hour").isNotNull())
        seen = hours if seen is None else seen.unionByName(hours)
    if seen is None:
        return grid
    return grid.join(seen.distinct(), "archive_hour", "left_anti")


def repo_renames(lake: DataFrame) -> DataFrame:
    """Repositories seen under two or more names: one row per (id, name) with
    its event count and first and last event time.

    The per-name aggregate is small (one row per repository name), so counting
    names per id with a window over it moves little data.
    """
    pairs = (
        lake.where(F.col("repo.id").isNotNull() & F.col("repo.name").isNotNull())
        .groupBy(F.col("repo.id").alias("repo_id"), F.col("repo.name").alias("repo_name"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
        )
    )
    names = F.count(F.lit(1)).over(Window.partitionBy("repo_id"))
    return pairs.withColumn("names", names).where(F.col("names") >= 2).drop("names")


def event_type_case_variants(lake: DataFrame) -> DataFrame:
    """Type spellings that differ only in case or surrounding white space."""
    per_type = (
        lake.where(F.col("type").isNotNull())
        .groupBy("type")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("normalized", normalized_type("type"))
    )
    spellings = F.count(F.lit(1)).over(Window.partitionBy("normalized"))
    return (
        per_type.withColumn("spellings", spellings)
        .where(F.col("spellings") >= 2)
        .select("type", "normalized", "rows")
    )


def duplicate_load_report(activity: DataFrame) -> DataFrame:
    """Per hour of event time: rows, distinct rows and the inflation factor.

    Distinct rows are found by grouping on every column first (nulls compare
    equal), so no per-hour set of rows is ever held in one place.
    """
    hour = hour_floor("created_at").alias("hour")
    per_row = activity.groupBy(hour, *ACTIVITY_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return per_row.groupBy("hour").agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).withColumn("copies", F.col("row_count") / F.col("distinct_rows"))


def lake_event_dedup(lake: DataFrame) -> DataFrame:
    """One row per non-null event id, from the file it first arrived in."""
    first = (
        lake.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.min_by(
                F.struct("archive_hour", "type", F.col("repo.name").alias("repo_name"), "created_at"),
                "archive_hour",
            ).alias("first")
        )
    )
    return first.select("id", "first.archive_hour", "first.type", "first.repo_name", "first.created_at")


def activity_dedup(activity: DataFrame) -> DataFrame:
    """Distinct activity rows: rows equal in all seven columns become one."""
    return activity.select(*ACTIVITY_COLUMNS).distinct()
