"""The warehouse as named tables, rebuilt whole from the lake and newly landed files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import event_date
from tidemark.operators import ingest, stars
from tidemark.plans.common import lake, landing
from tidemark.session import scratch_path

ACTIVITY_NAME, STARS_NAME = "warehouse_activity", "warehouse_stars"


def publish(df: DataFrame, name: str) -> DataFrame:
    """Save a table and let ``name`` stand for it in the catalog; returns the table read by name.

    The rows go to a table of their own, and only then does the view ``name``
    change over, so a reader sees the old table or the new one and a run that
    stops leaves the old one. Tables of earlier runs stay until they are dropped
    by whoever looks after the warehouse.
    """
    spark = df.sparkSession
    stored = f"{name}_{uuid.uuid4().hex[:12]}"
    df.write.format("parquet").saveAsTable(stored)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {stored}")
    return spark.table(name)


def flat(events: DataFrame) -> DataFrame:
    """The columns of nested events that the warehouse keeps."""
    return events.select(
        "id",
        "archive_hour",
        "created_at",
        F.col("type").alias("event_type"),
        F.col("actor.id").alias("actor_id"),
        F.col("repo.id").alias("repo_id"),
        F.col("actor.login").alias("actor_login"),
        F.col("repo.name").alias("repo_name"),
    )


def one_row_per_event(events: DataFrame) -> DataFrame:
    """Flat events, each id once: the copy from the earliest archive hour.

    Further ties go to the smallest creation time, type, actor and repository,
    nulls last. Rows without an id are dropped.
    """
    others = events.columns[1:]
    ranked = F.struct(*[part for c in others for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])
    first = events.where("id is not null").groupBy("id").agg(F.min(ranked).alias("first"))
    return first.select("id", *[F.col("first")[c].alias(c) for c in others])


def rebuild(stored: DataFrame, lines: DataFrame, rejected_path: str, activity_name: str, stars_name: str) -> None:
    """Publish the activity table and the star table of all stored and landed events.

    The star table holds each repository name with its stars in the latest
    archive hour that it was starred in. A file with a bad line is left out
    whole and listed under ``rejected_path``.
    """
    spark = stored.sparkSession
    ingest.bad_files(ingest.parse_lines(lines, ingest.VALIDITY_ONLY)).write.mode("errorifexists").parquet(rejected_path)
    landed = ingest.lake_rows(ingest.good_file_events(ingest.parse_lines(lines), spark.read.parquet(rejected_path)))
    activity = publish(one_row_per_event(flat(stored).union(flat(landed))), activity_name)
    hourly = (
        stars.stars(activity, "event_type")
        .where("repo_name is not null")
        .groupBy("archive_hour", F.col("repo_name").alias("name"))
        .agg(F.count("*").alias("watch_count"))
    )
    latest = hourly.groupBy("name").agg(F.max(F.struct("archive_hour", "watch_count")).alias("latest"))
    publish(latest.select("name", F.col("latest.watch_count").alias("watch_count")), stars_name)


def daily_summary(activity: DataFrame) -> DataFrame:
    """Events, stars, distinct actors and distinct repositories per UTC day; a null day is one group."""
    return activity.groupBy(event_date("created_at").alias("event_date")).agg(
        F.count("*").alias("events"),
        F.count_if(F.col("event_type") == stars.STAR_TYPE).alias("stars"),
        F.count_distinct("actor_id").alias("actors"),
        F.count_distinct("repo_id").alias("repos"),
    )


def warehouse_rebuild(
    spark: SparkSession,
    folder: str,
    activity_name: str = ACTIVITY_NAME,
    stars_name: str = STARS_NAME,
    out: str | None = None,
) -> DataFrame:
    """Rebuild both warehouse tables under their catalog names; returns the activity by day.

    Files left out are listed under ``out/rejected_files``.
    """
    out = out or scratch_path(spark, "warehouse")
    rebuild(lake(spark, folder), landing(spark, folder), f"{out}/rejected_files", activity_name, stars_name)
    return daily_summary(spark.table(activity_name))
