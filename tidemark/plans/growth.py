"""Jobs about growing communities: active actors, star milestones, conversion of stargazers, releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import growth
from tidemark.plans.common import activity, lake


def rolling_active_actors(spark: SparkSession, folder: str) -> DataFrame:
    """Daily, weekly and monthly active actors for every day, and the daily share of the monthly ones."""
    return growth.rolling_active_actors(activity(spark, folder))


ROLLING_ACTIVE_ACTORS_SQL = """
WITH d AS (SELECT DISTINCT actor_id, CAST(created_at AS DATE) AS event_date FROM dev_activity WHERE created_at IS NOT NULL),
days AS (SELECT DISTINCT event_date FROM d)
SELECT days.event_date,
       count(DISTINCT actor_id) FILTER (d.event_date = days.event_date) AS day_actors,
       count(DISTINCT actor_id) FILTER (d.event_date > days.event_date - 7) AS week_actors,
       count(DISTINCT actor_id) AS month_actors, day_actors / month_actors AS stickiness
FROM days JOIN d ON d.event_date <= days.event_date AND d.event_date > days.event_date - 28 GROUP BY days.event_date
"""


def star_milestones(spark: SparkSession, folder: str) -> DataFrame:
    """When each repository reached its first, tenth, hundredth and further power-of-ten stargazer."""
    return growth.star_milestones(lake(spark, folder))


STAR_MILESTONES_SQL = """
WITH s AS (
  SELECT repo.id AS repo_id, min(created_at) AS reached_at FROM event_lake
  WHERE type = 'WatchEvent' AND repo.id IS NOT NULL AND actor.id IS NOT NULL AND created_at IS NOT NULL
  GROUP BY repo.id, actor.id
), n AS (SELECT *, row_number() OVER (PARTITION BY repo_id ORDER BY reached_at) AS milestone FROM s)
SELECT repo_id, milestone, reached_at FROM n
WHERE milestone IN (1, 10, 100, 1000, 10000, 100000, 1000000, 10000000, 100000000)
"""


def stargazer_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Per repository, how many stargazers later fork it, join its discussions or contribute."""
    return growth.stargazer_conversion(lake(spark, folder))


STARGAZER_CONVERSION_SQL = """
WITH e AS (
  SELECT repo.id AS repo_id, actor.id AS a, type, created_at FROM event_lake
  WHERE repo.id IS NOT NULL AND actor.id IS NOT NULL AND created_at IS NOT NULL
), s AS (SELECT repo_id, a, min(created_at) AS starred FROM e WHERE type = 'WatchEvent' GROUP BY repo_id, a)
SELECT s.repo_id, count(DISTINCT s.a) AS stargazers,
       count(DISTINCT e.a) FILTER (e.type = 'ForkEvent') AS forked,
       count(DISTINCT e.a) FILTER (e.type IN ('IssuesEvent', 'IssueCommentEvent')) AS discussed,
       count(DISTINCT e.a) FILTER (e.type IN ('PullRequestEvent', 'PushEvent')) AS contributed
FROM s LEFT JOIN e ON e.repo_id = s.repo_id AND e.a = s.a AND e.created_at > s.starred GROUP BY s.repo_id
"""


def release_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Per release, the commits pushed since the previous one and how many people wrote them."""
    return growth.release_contents(lake(spark, folder))


RELEASE_CONTENTS_SQL = """
WITH p AS (SELECT repo.id AS repo_id, type, created_at, payload FROM event_lake
           WHERE repo.id IS NOT NULL AND created_at IS NOT NULL AND json_valid(payload)),
r AS (
  SELECT repo_id, json_extract_string(payload, '$.release.tag_name') AS tag_name, min(created_at) AS released_at
  FROM p WHERE type = 'ReleaseEvent' AND json_type(payload, '$.release.tag_name') = 'VARCHAR' GROUP BY repo_id, tag_name
), span AS (
  SELECT *, (SELECT max(released_at) FROM r AS b WHERE b.repo_id = r.repo_id AND b.released_at < r.released_at) AS since FROM r
), c AS (
  SELECT repo_id, created_at, unnest(CAST(json_extract(payload, '$.commits') AS JSON[])) AS e FROM p
  WHERE type = 'PushEvent' AND json_type(payload, '$.commits') = 'ARRAY'
), w AS (
  SELECT repo_id, json_extract_string(e, '$.sha') AS sha,
         CASE WHEN json_type(e, '$.author.email') = 'VARCHAR' THEN json_extract_string(e, '$.author.email') END AS email,
         min(created_at) OVER (PARTITION BY repo_id, json_extract_string(e, '$.sha')) AS at
  FROM c WHERE json_type(e, '$.sha') = 'VARCHAR'
)
SELECT s.repo_id, s.tag_name, s.released_at, count(DISTINCT sha) AS commits, count(DISTINCT email) AS authors
FROM span s LEFT JOIN w ON w.repo_id = s.repo_id AND w.at <= s.released_at AND (s.since IS NULL OR w.at > s.since)
GROUP BY s.repo_id, s.tag_name, s.released_at
"""
