"""Activity dashboard jobs over the activity table of a table folder.

Each job reads ``dev_activity`` and returns a lazy report. Beside each job,
SQL in the DuckDB dialect (tables as views under their names) states the
job's expected result at its default parameters; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import filters, reports, sketches
from tidemark.operators.quality import activity_dedup as _distinct_rows
from tidemark.operators.quality import duplicate_load_report as _duplicate_report
from tidemark.plans.common import (
    DEFAULT_AS_OF,
    DEFAULT_END,
    DEFAULT_MONTH_AS_OF,
    DEFAULT_START,
    DEFAULT_TRAILING_DAYS,
    activity,
)

# Rows in the default window, as DuckDB states it.
_IN_RANGE = (
    "created_at >= TIMESTAMPTZ '2025-03-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-03-28 00:00:00+00'"
)
_DAY = "CAST(timezone('UTC', created_at) AS DATE)"


def filter_date_range(spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Activity rows whose UTC date lies in ``[start, end]``: the slice every report shares."""
    return filters.filter_date_range(activity(spark, folder), start, end)


FILTER_DATE_RANGE_SQL = f"SELECT * FROM dev_activity WHERE {_IN_RANGE}"


def filter_trailing_days(
    spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, days: int = DEFAULT_TRAILING_DAYS
) -> DataFrame:
    """Activity rows from ``days`` days before ``as_of`` on, with no upper bound."""
    return filters.filter_trailing_days(activity(spark, folder), as_of, days)


FILTER_TRAILING_DAYS_SQL = (
    "SELECT * FROM dev_activity WHERE created_at >= TIMESTAMPTZ '2025-02-26 00:00:00+00'"
)


def filter_event_type(spark: SparkSession, folder: str, event_type: str = "WatchEvent") -> DataFrame:
    """Activity rows of one exactly-matched event type."""
    return filters.filter_event_type(activity(spark, folder), event_type)


FILTER_EVENT_TYPE_SQL = "SELECT * FROM dev_activity WHERE event_type = 'WatchEvent'"


def event_type_distribution(spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Events per type in the range, most frequent first."""
    return reports.event_type_distribution(activity(spark, folder), start, end)


EVENT_TYPE_DISTRIBUTION_SQL = f"""
SELECT event_type, count(*) AS count FROM dev_activity WHERE {_IN_RANGE}
GROUP BY event_type ORDER BY count DESC, event_type ASC NULLS LAST
"""


def top_actors(spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END, k: int = 10) -> DataFrame:
    """The ten most active actor logins in the range."""
    return reports.top_actors(activity(spark, folder), start, end, k)


TOP_ACTORS_SQL = f"""
SELECT actor_login, count(*) AS count FROM dev_activity WHERE {_IN_RANGE}
GROUP BY actor_login ORDER BY count DESC, actor_login ASC NULLS LAST LIMIT 10
"""


def top_repos(spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END, k: int = 10) -> DataFrame:
    """The ten repository names with the most events in the range."""
    return reports.top_repos(activity(spark, folder), start, end, k)


TOP_REPOS_SQL = f"""
SELECT repo_name, count(*) AS count FROM dev_activity WHERE {_IN_RANGE}
GROUP BY repo_name ORDER BY count DESC, repo_name ASC NULLS LAST LIMIT 10
"""


def daily_activity(spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Events per UTC day in the range, oldest first."""
    return reports.daily_activity(activity(spark, folder), start, end)


DAILY_ACTIVITY_SQL = f"""
SELECT {_DAY} AS event_date, count(*) AS count FROM dev_activity WHERE {_IN_RANGE}
GROUP BY 1 ORDER BY 1
"""


def daily_activity_by_type(
    spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END, event_type: str | None = None
) -> DataFrame:
    """Events of one type per UTC day; by default the range's most frequent type."""
    return reports.daily_activity_by_type(activity(spark, folder), start, end, event_type)


DAILY_ACTIVITY_BY_TYPE_SQL = f"""
WITH r AS (SELECT * FROM dev_activity WHERE {_IN_RANGE}),
t AS (SELECT event_type FROM r GROUP BY event_type ORDER BY count(*) DESC, event_type ASC NULLS LAST LIMIT 1)
SELECT {_DAY} AS event_date, count(*) AS count FROM r WHERE event_type = (SELECT event_type FROM t)
GROUP BY 1 ORDER BY 1
"""


def daily_type_matrix(spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Events per UTC day and event type in the range, all types at once."""
    return reports.daily_type_matrix(activity(spark, folder), start, end)


DAILY_TYPE_MATRIX_SQL = f"""
SELECT {_DAY} AS event_date, event_type, count(*) AS count FROM dev_activity WHERE {_IN_RANGE}
GROUP BY 1, 2
"""


def event_type_options(spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Types in the range with their position by frequency; position 1 is the default."""
    return reports.event_type_options(activity(spark, folder), start, end)


EVENT_TYPE_OPTIONS_SQL = f"""
SELECT event_type, CAST(row_number() OVER (ORDER BY count(*) DESC, event_type ASC NULLS LAST) AS INTEGER) AS position
FROM dev_activity WHERE {_IN_RANGE} GROUP BY event_type
"""


def month_to_date_activity(spark: SparkSession, folder: str, as_of=DEFAULT_MONTH_AS_OF) -> DataFrame:
    """Daily counts from the first of ``as_of``'s month through ``as_of``."""
    return reports.month_to_date_activity(activity(spark, folder), as_of)


MONTH_TO_DATE_ACTIVITY_SQL = f"""
SELECT {_DAY} AS event_date, count(*) AS count FROM dev_activity
WHERE created_at >= TIMESTAMPTZ '2025-03-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-03-21 00:00:00+00'
GROUP BY 1 ORDER BY 1
"""


def repo_activity(
    spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, days: int = DEFAULT_TRAILING_DAYS
) -> DataFrame:
    """Events per (repo_id, repo_name) over the trailing window, busiest first."""
    return reports.repo_activity(activity(spark, folder), as_of, days)


REPO_ACTIVITY_SQL = """
SELECT repo_id, repo_name, count(event_id) AS event_count FROM dev_activity
WHERE created_at >= TIMESTAMPTZ '2025-02-26 00:00:00+00'
GROUP BY repo_id, repo_name ORDER BY event_count DESC, repo_id ASC NULLS LAST, repo_name ASC NULLS LAST
"""


def duplicate_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour of event time, how many copies repeated loads left."""
    return _duplicate_report(activity(spark, folder))


DUPLICATE_LOAD_REPORT_SQL = f"""
WITH d AS (
  SELECT date_trunc('hour', timezone('UTC', created_at)) AS h, *, count(*) AS n
  FROM dev_activity GROUP BY ALL
)
SELECT timezone('UTC', h) AS hour, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_rows,
       sum(n) / count(*) AS copies
FROM d GROUP BY h
"""


def approx_top_repos(spark: SparkSession, folder: str) -> DataFrame:
    """Repository names holding at least 1% of all activity rows."""
    return sketches.heavy_hitter_repos(activity(spark, folder))


def approx_actor_event_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quantiles (0.5, 0.9, 0.99, 0.999) of events per actor."""
    return sketches.actor_event_quantiles(activity(spark, folder))


def approx_daily_distinct_actors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct actors per UTC day."""
    return sketches.daily_distinct_actors(activity(spark, folder))


def actor_engagement(spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per actor: events, active days, repositories and first and last event."""
    return reports.actor_engagement(activity(spark, folder), start, end)


ACTOR_ENGAGEMENT_SQL = f"""
SELECT actor_id, count(*) AS events, count(DISTINCT {_DAY}) AS active_days, count(DISTINCT repo_id) AS repos,
       min(created_at) AS first_seen, max(created_at) AS last_seen
FROM dev_activity WHERE {_IN_RANGE} GROUP BY actor_id
"""


def bot_activity_share(spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per UTC day: events, events by bot logins, and the bots' share."""
    return reports.bot_activity_share(activity(spark, folder), start, end)


BOT_ACTIVITY_SHARE_SQL = f"""
SELECT {_DAY} AS event_date, count(*) AS events,
       count(*) FILTER (WHERE suffix(actor_login, '[bot]')) AS bot_events,
       count(*) FILTER (WHERE suffix(actor_login, '[bot]')) / count(*) AS bot_share
FROM dev_activity WHERE {_IN_RANGE} GROUP BY 1 ORDER BY 1
"""
