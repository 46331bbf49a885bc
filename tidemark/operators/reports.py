"""Dashboard reports over the activity table.

Every report takes the activity DataFrame and a UTC date range and returns a
lazy DataFrame. Counts are of rows as stored (repeated rows all count); group
keys compare exactly and a null key forms its own group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import as_instant, event_date
from tidemark.operators.filters import (
    filter_date_range,
    filter_month_to_date,
    filter_trailing_days,
)
from tidemark.operators.ranking import by_count_then_key, rank_of_groups, sorted_counts, top_k


def _count_by(df: DataFrame, *keys) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def event_type_distribution(activity: DataFrame, start, end) -> DataFrame:
    """Events per type in the range, most frequent first; no limit."""
    counts = _count_by(filter_date_range(activity, start, end), "event_type")
    return sorted_counts(counts, "count", "event_type")


def top_actors(activity: DataFrame, start, end, k: int = 10) -> DataFrame:
    """The ``k`` actor logins with the most events in the range; bots included."""
    counts = _count_by(filter_date_range(activity, start, end), "actor_login")
    return top_k(counts, k, "count", "actor_login")


def top_repos(activity: DataFrame, start, end, k: int = 10) -> DataFrame:
    """The ``k`` repository names with the most events in the range."""
    counts = _count_by(filter_date_range(activity, start, end), "repo_name")
    return top_k(counts, k, "count", "repo_name")


def _daily(rows: DataFrame) -> DataFrame:
    return _count_by(rows.select(event_date("created_at").alias("event_date")), "event_date").orderBy(
        "event_date"
    )


def daily_activity(activity: DataFrame, start, end) -> DataFrame:
    """Events per UTC day in the range, oldest first; days without events are absent."""
    return _daily(filter_date_range(activity, start, end))


def daily_type_matrix(activity: DataFrame, start, end) -> DataFrame:
    """Events per (UTC day, event type) in the range; no zero rows."""
    rows = filter_date_range(activity, start, end).select(
        event_date("created_at").alias("event_date"), "event_type"
    )
    return _count_by(rows, "event_date", "event_type").orderBy(
        "event_date", F.col("event_type").asc_nulls_last()
    )


def daily_activity_by_type(activity: DataFrame, start, end, event_type: str | None = None) -> DataFrame:
    """Events of one type per UTC day in the range, oldest first.

    Without ``event_type`` the most frequent type in the range is used (ties:
smallest value). The default is found by windows over the same small (day,
    type) aggregate, so the table is scanned once.
    """
    matrix = daily_type_matrix(activity, start, end)
    if event_type is not None:
        chosen = matrix.where(F.col("event_type") == F.lit(event_type))
    else:
        totals = matrix.withColumn("total", F.sum("count").over(Window.partitionBy("event_type")))
        ranked = totals.withColumn("place", F.rank().over(Window.orderBy(*by_count_then_key("total", "event_type"))))
        chosen = ranked.where((F.col("place") == 1) & F.col("event_type").isNotNull())
    return chosen.select("event_date", "count").orderBy("event_date")


def event_type_options(activity: DataFrame, start, end) -> DataFrame:
    """Types present in the range with their 1-based position by frequency;
    position 1 is the default choice."""
    counts = _count_by(filter_date_range(activity, start, end), "event_type")
    ranked = rank_of_groups(counts, "position", by_count_then_key("count", "event_type"))
    return ranked.select("event_type", F.col("position").cast("int")).orderBy("position")


def month_to_date_activity(activity: DataFrame, as_of) -> DataFrame:
    """Daily counts from the first day of ``as_of``'s month through ``as_of``."""
    return _daily(filter_month_to_date(activity, as_of))


def repo_activity(activity: DataFrame, as_of: dt.datetime | str, days: int = 30) -> DataFrame:
    """Non-null event ids per (repo_id, repo_name) over the trailing ``days``, busiest first."""
    rows = filter_trailing_days(activity, as_of, days)
    counts = rows.groupBy("repo_id", "repo_name").agg(F.count("event_id").alias("event_count"))
    return sorted_counts(counts, "event_count", "repo_id", "repo_name")


# Automation accounts carry this suffix in their login.
BOT_LOGIN_SUFFIX = "[bot]"


def daily_repo_stars(lake: DataFrame, start=None, end=None) -> DataFrame:
    """Stars per UTC day of event time and repository name: the popularity
    trend. A late event counts on the day it happened; a null time never
    counts. Without a range, every day."""
    stars_only = lake.where((F.col("type") == F.lit("WatchEvent")) & F.col("created_at").isNotNull())
    if start is not None and end is not None:
        stars_only = filter_date_range(stars_only, start, end)
    return stars_only.groupBy(
        event_date("created_at").alias("event_date"), F.col("repo.name").alias("repo_name")
    ).agg(F.count(F.lit(1)).alias("stars"))


def actor_engagement(activity: DataFrame, start, end) -> DataFrame:
    """Per actor id in the range: events, distinct active days, distinct
    repositories and the first and last event time.

    Both distinct counts are exact; Spark expands rows per distinct column and
    shuffles on (actor, value) first, which also spreads a very active bot.
    """
    rows = filter_date_range(activity, start, end)
    return rows.groupBy("actor_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(event_date("created_at")).alias("active_days"),
        F.count_distinct("repo_id").alias("repos"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
    )


def bot_activity_share(activity: DataFrame, start, end) -> DataFrame:
    """Per UTC day in the range: events, events by bot logins and their share."""
    is_bot = F.col("actor_login").endswith(F.lit(BOT_LOGIN_SUFFIX))
    per_day = filter_date_range(activity, start, end).groupBy(event_date("created_at").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(is_bot).alias("bot_events")
    )
    return per_day.withColumn("bot_share", F.col("bot_events") / F.col("events")).orderBy("event_date")


def repo_star_velocity(lake: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Stars per repository name in the ``hours`` before ``as_of`` against the
    ``hours`` before that, with the change, busiest risers first: a trending
    list. One scan of the two windows and one partial-aggregated count per name.
    """
    end = as_instant(as_of)
    mid = end - dt.timedelta(hours=hours)
    start = mid - dt.timedelta(hours=hours)
    t = F.col("created_at")
    window = lake.where((F.col("type") == F.lit("WatchEvent")) & (t >= F.lit(start)) & (t < F.lit(end)))
    counts = window.groupBy(F.col("repo.name").alias("repo_name")).agg(
        F.count_if(t >= F.lit(mid)).alias("recent"), F.count_if(t < F.lit(mid)).alias("previous")
    )
    counts = counts.withColumn("change", F.col("recent") - F.col("previous"))
    return sorted_counts(counts, "change", "repo_name")
