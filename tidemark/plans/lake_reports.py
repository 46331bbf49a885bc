"""Jobs over the nested event lake: flattening, time keys, star counts and
data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import (
    DEFAULT_LINK_LABEL,
    DEFAULT_SITE_ROOT,
    archive_key,
    as_instant,
    truncate_to_second as _truncate,
)
from tidemark.operators import quality, reports, sketches, stars
from tidemark.operators.flatten import flatten_events as _flatten
from tidemark.operators.ranking import top_k
from tidemark.plans.common import DEFAULT_SPAN, lake, landing
from tidemark.sources.landing import archive_hour_scan as _scan_hours

DEFAULT_LAKE_HOUR = "2025-03-01T00:00:00Z"
LEADERBOARD_SIZE = 1000


def most_starred_repos(
    spark: SparkSession,
    folder: str,
    n: int = LEADERBOARD_SIZE,
    base: str = DEFAULT_SITE_ROOT,
    label: str = DEFAULT_LINK_LABEL,
) -> DataFrame:
    """Repositories ranked by star events over the whole lake as one batch:
    the top ``n`` with web address and link.

    The plan reads only ``type`` and ``repo.name`` from Parquet, pushes the type
    filter into the scan, counts with a partial aggregate (which absorbs a hot
    repository before the shuffle) and finishes with a top-k, not a full sort.
    """
    counts = stars.watch_counts(lake(spark, folder), per_hour=False).select(
        F.col("name").alias("repo_name"), "watch_count"
    )
    return stars.with_links(top_k(counts, n, "watch_count", "repo_name"), base, label)


MOST_STARRED_REPOS_SQL = """
SELECT repo.name AS repo_name, count(*) AS watch_count,
       'http://codehub.test/' || repo.name AS url,
       '<a href="' || replace(replace(replace(replace('http://codehub.test/' || repo.name, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;')
         || '" target="_blank">點我</a>' AS link
FROM event_lake WHERE type = 'WatchEvent'
GROUP BY repo.name ORDER BY watch_count DESC, repo_name ASC NULLS LAST LIMIT 1000
"""


def flatten_events(spark: SparkSession, folder: str) -> DataFrame:
    """Nested lake events as the seven flat activity columns, every row kept."""
    return _flatten(lake(spark, folder))


FLATTEN_EVENTS_SQL = """
SELECT CASE WHEN regexp_full_match(id, '[0-9]+') THEN TRY_CAST(id AS BIGINT) END AS event_id,
       type AS event_type, actor.id AS actor_id, actor.login AS actor_login,
       repo.id AS repo_id, repo.name AS repo_name,
       timezone('UTC', date_trunc('second', timezone('UTC', created_at))) AS created_at
FROM event_lake
"""


def truncate_to_second(spark: SparkSession, folder: str) -> DataFrame:
    """Each lake event's creation time with the fraction of a second dropped."""
    return lake(spark, folder).select("id", "created_at", _truncate("created_at").alias("created_second"))


TRUNCATE_TO_SECOND_SQL = """
SELECT id, created_at, timezone('UTC', date_trunc('second', timezone('UTC', created_at))) AS created_second
FROM event_lake
"""


def archive_hour_key(spark: SparkSession, folder: str, run_lag_hours: int = 2) -> DataFrame:
    """Per lake event: the archive key of its creation hour, of the file it came
    in, and of the file a run ``run_lag_hours`` after that hour fetches."""
    run_time = F.col("archive_hour") + F.make_dt_interval(F.lit(0), F.lit(run_lag_hours))
    hour_key = archive_key("created_at")
    file_key = archive_key("archive_hour")
    return lake(spark, folder).select(
        "id",
        hour_key.alias("hour_key"),
        file_key.alias("file_key"),
        archive_key(run_time, run_lag_hours).alias("run_key"),
        (hour_key != file_key).alias("late"),
    )


ARCHIVE_HOUR_KEY_SQL = """
SELECT id,
       strftime(timezone('UTC', created_at), '%Y-%m-%d-') || CAST(hour(timezone('UTC', created_at)) AS VARCHAR) AS hour_key,
       strftime(timezone('UTC', archive_hour), '%Y-%m-%d-') || CAST(hour(timezone('UTC', archive_hour)) AS VARCHAR) AS file_key,
       strftime(timezone('UTC', archive_hour), '%Y-%m-%d-') || CAST(hour(timezone('UTC', archive_hour)) AS VARCHAR) AS run_key,
       (strftime(timezone('UTC', created_at), '%Y-%m-%d-') || CAST(hour(timezone('UTC', created_at)) AS VARCHAR))
         <> (strftime(timezone('UTC', archive_hour), '%Y-%m-%d-') || CAST(hour(timezone('UTC', archive_hour)) AS VARCHAR)) AS late
FROM event_lake
"""


def lake_hour_scan(spark: SparkSession, folder: str, hour=DEFAULT_LAKE_HOUR) -> DataFrame:
    """Every lake row of one archive hour, all fields unchanged."""
    return lake(spark, folder).where(F.col("archive_hour") == F.lit(as_instant(hour)))


LAKE_HOUR_SCAN_SQL = "SELECT * FROM event_lake WHERE archive_hour = TIMESTAMPTZ '2025-03-01 00:00:00+00'"


def late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Per archive hour: rows, late rows and the largest lateness in seconds."""
    return quality.late_events(lake(spark, folder))


LATE_EVENTS_SQL = """
SELECT archive_hour, count(*) AS rows,
       count(*) FILTER (WHERE created_at < archive_hour) AS late_rows,
       max(CASE WHEN created_at < archive_hour
                THEN CAST(floor((epoch_us(archive_hour) - epoch_us(created_at)) / 1000000) AS BIGINT) END)
         AS max_lateness_seconds
FROM event_lake GROUP BY archive_hour
"""


def missing_archive_hours(
    spark: SparkSession, folder: str, from_hour=DEFAULT_SPAN[0], to_hour=DEFAULT_SPAN[1]
) -> DataFrame:
    """Hours of the span with no archive file in the lake or the landing area."""
    ingested = lake(spark, folder).select("archive_hour")
    landed = _scan_hours(landing(spark, folder)).select("archive_hour")
    return quality.missing_hours(quality.hour_grid(spark, from_hour, to_hour), ingested, landed)


MISSING_ARCHIVE_HOURS_SQL = """
WITH grid AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2025-03-01 00:00:00+00', TIMESTAMPTZ '2025-03-30 23:00:00+00', INTERVAL 1 HOUR)) AS archive_hour
), present AS (
  SELECT archive_hour FROM event_lake
  UNION
  SELECT timezone('UTC', strptime(regexp_extract(file_name, '(\\d{4}-\\d{2}-\\d{2}-\\d{1,2})\\.json', 1), '%Y-%m-%d-%-H'))
  FROM landing_lines
)
SELECT archive_hour FROM grid WHERE archive_hour NOT IN (SELECT archive_hour FROM present WHERE archive_hour IS NOT NULL)
"""


def hourly_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events per archive hour and exact event type."""
    return quality.hourly_event_counts(lake(spark, folder))


HOURLY_EVENT_COUNTS_SQL = "SELECT archive_hour, type, count(*) AS events FROM event_lake GROUP BY ALL"


def repo_renames(spark: SparkSession, folder: str) -> DataFrame:
    """Repository ids seen under more than one name, per (id, name)."""
    return quality.repo_renames(lake(spark, folder))


REPO_RENAMES_SQL = """
WITH p AS (
  SELECT repo.id AS repo_id, repo.name AS repo_name, count(*) AS events,
         min(created_at) AS first_seen, max(created_at) AS last_seen
  FROM event_lake WHERE repo IS NOT NULL AND repo.id IS NOT NULL AND repo.name IS NOT NULL
  GROUP BY ALL
)
SELECT * FROM p WHERE repo_id IN (SELECT repo_id FROM p GROUP BY repo_id HAVING count(*) >= 2)
"""


def event_type_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Type spellings that differ only in case or surrounding blanks."""
    return quality.event_type_case_variants(lake(spark, folder))


EVENT_TYPE_CASE_VARIANTS_SQL = r"""
WITH t AS (
  SELECT type, lower(regexp_replace(type, '^\s+|\s+$', '', 'g')) AS normalized, count(*) AS rows
  FROM event_lake WHERE type IS NOT NULL GROUP BY type
)
SELECT type, normalized, rows FROM t
WHERE normalized IN (SELECT normalized FROM t GROUP BY normalized HAVING count(*) >= 2)
"""


def lake_event_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One lake row per event id, from the file it first arrived in."""
    return quality.lake_event_dedup(lake(spark, folder))


def watch_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Star events per archive hour and repository name."""
    return stars.watch_counts(lake(spark, folder))


WATCH_COUNTS_SQL = """
SELECT archive_hour, repo.name AS name, count(*) AS watch_count
FROM event_lake WHERE type = 'WatchEvent' GROUP BY ALL
"""


def approx_distinct_stargazers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct actors who starred each repository name."""
    return sketches.distinct_stargazers(lake(spark, folder))


def daily_repo_stars(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Stars per UTC day and repository name over the lake (default: every day)."""
    return reports.daily_repo_stars(lake(spark, folder), start, end)


DAILY_REPO_STARS_SQL = """
SELECT CAST(timezone('UTC', created_at) AS DATE) AS event_date, repo.name AS repo_name, count(*) AS stars
FROM event_lake WHERE type = 'WatchEvent' AND created_at IS NOT NULL GROUP BY 1, 2
"""


DEFAULT_VELOCITY_AS_OF = "2025-03-28T00:00:00Z"


def repo_star_velocity(
    spark: SparkSession, folder: str, as_of=DEFAULT_VELOCITY_AS_OF, hours: int = 24
) -> DataFrame:
    """Stars per repository in the last ``hours`` before ``as_of`` against the
    ``hours`` before that, biggest risers first."""
    return reports.repo_star_velocity(lake(spark, folder), as_of, hours)


REPO_STAR_VELOCITY_SQL = """
SELECT repo.name AS repo_name,
       count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2025-03-27 00:00:00+00') AS recent,
       count(*) FILTER (WHERE created_at < TIMESTAMPTZ '2025-03-27 00:00:00+00') AS previous,
       count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2025-03-27 00:00:00+00')
         - count(*) FILTER (WHERE created_at < TIMESTAMPTZ '2025-03-27 00:00:00+00') AS change
FROM event_lake
WHERE type = 'WatchEvent' AND created_at >= TIMESTAMPTZ '2025-03-26 00:00:00+00'
  AND created_at < TIMESTAMPTZ '2025-03-28 00:00:00+00'
GROUP BY repo.name ORDER BY change DESC, repo_name ASC NULLS LAST
"""


def stars_by_repo_id(spark: SparkSession, folder: str) -> DataFrame:
    """Stars per repository id with its latest name, so a renamed repository is counted once."""
    return stars.stars_by_repo_id(lake(spark, folder))


STARS_BY_REPO_ID_SQL = """
WITH names AS (
  SELECT repo.id AS repo_id, repo.name AS repo_name,
         row_number() OVER (PARTITION BY repo.id ORDER BY created_at DESC NULLS LAST, archive_hour DESC, repo.name) AS place
  FROM event_lake WHERE repo.id IS NOT NULL AND repo.name IS NOT NULL
), counts AS (SELECT repo.id AS repo_id, count(*) AS watch_count FROM event_lake WHERE type = 'WatchEvent' GROUP BY 1)
SELECT c.repo_id, n.repo_name, c.watch_count
FROM counts c LEFT JOIN names n ON n.repo_id = c.repo_id AND n.place = 1
ORDER BY c.watch_count DESC, c.repo_id NULLS LAST
"""
