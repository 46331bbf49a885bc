"""Jobs about people: contributors, pull requests, sessions, retention and one-time stargazers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import people
from tidemark.plans.common import activity, lake


def repo_contributors(spark: SparkSession, folder: str) -> DataFrame:
    """Authors of each repository's pushed commits, with the number of commits."""
    return people.repo_contributors(lake(spark, folder))


REPO_CONTRIBUTORS_SQL = """
WITH c AS (
  SELECT repo.id AS repo_id, created_at, unnest(CAST(json_extract(payload, '$.commits') AS JSON[])) AS e
  FROM event_lake
  WHERE type = 'PushEvent' AND json_valid(payload) AND json_type(payload, '$.commits') = 'ARRAY'
)
SELECT repo_id, json_extract_string(e, '$.author.email') AS author_email,
       count(DISTINCT json_extract_string(e, '$.sha')) AS commits,
       min(created_at) AS first_pushed_at, max(created_at) AS last_pushed_at
FROM c WHERE json_type(e, '$.sha') = 'VARCHAR' AND json_type(e, '$.author.email') = 'VARCHAR'
GROUP BY repo_id, author_email
"""


def pull_request_turnaround(spark: SparkSession, folder: str) -> DataFrame:
    """Pull requests per repository: how many are closed, and the median hours it took."""
    return people.pull_request_turnaround(lake(spark, folder))


PULL_REQUEST_TURNAROUND_SQL = """
WITH e AS (
  SELECT repo.id AS repo_id, CAST(json_extract(payload, '$.number') AS BIGINT) AS number,
         json_extract_string(payload, '$.action') AS action, created_at
  FROM event_lake
  WHERE type = 'PullRequestEvent' AND repo.id IS NOT NULL AND created_at IS NOT NULL AND json_valid(payload)
    AND json_type(payload, '$.number') IN ('BIGINT', 'UBIGINT') AND json_type(payload, '$.action') = 'VARCHAR'
), p AS (
  SELECT repo_id, number, min(created_at) FILTER (action = 'opened') AS o, max(created_at) FILTER (action = 'closed') AS c,
         max(created_at) FILTER (action <> 'closed') AS again
  FROM e WHERE action IN ('opened', 'closed', 'reopened') GROUP BY repo_id, number
), t AS (
  SELECT *, c IS NOT NULL AND coalesce(again <= c, true) AS done,
         CASE WHEN done AND o <= c THEN (epoch_us(c) - epoch_us(o)) / 3600000000 END AS hours FROM p
)
SELECT repo_id, count(*) AS pull_requests, count(*) FILTER (done) AS closed, count(hours) AS timed, median(hours) AS median_hours
FROM t GROUP BY repo_id
"""


def actor_sessions(spark: SparkSession, folder: str, gap_minutes: float = 30) -> DataFrame:
    """Working sessions of each actor, ended by a pause of more than ``gap_minutes``."""
    return people.actor_sessions(activity(spark, folder), gap_minutes)


ACTOR_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM dev_activity WHERE created_at IS NOT NULL),
g AS (
  SELECT *, CASE WHEN created_at - lag(created_at) OVER (PARTITION BY actor_id ORDER BY created_at) <= INTERVAL 30 MINUTE
            THEN 0 ELSE 1 END AS new FROM e
), s AS (
  SELECT *, sum(new) OVER (PARTITION BY actor_id ORDER BY created_at ROWS UNBOUNDED PRECEDING) AS session FROM g
)
SELECT actor_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS events, count(DISTINCT repo_id) AS repos
FROM s GROUP BY actor_id, session
"""


def actor_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the actors first seen in each week, how many come back in each later one."""
    return people.actor_retention(activity(spark, folder))


ACTOR_RETENTION_SQL = """
WITH w AS (SELECT DISTINCT actor_id, CAST(date_trunc('week', created_at) AS DATE) AS active_week FROM dev_activity WHERE created_at IS NOT NULL),
c AS (SELECT *, min(active_week) OVER (PARTITION BY actor_id) AS cohort_week FROM w)
SELECT cohort_week, active_week, count(*) AS actors,
       count(*) / (SELECT count(DISTINCT actor_id) FROM c AS d WHERE d.cohort_week = c.cohort_week) AS share
FROM c GROUP BY cohort_week, active_week
"""


def single_use_stargazers(spark: SparkSession, folder: str) -> DataFrame:
    """Per repository, the share of stargazers whose accounts did nothing but star it."""
    return people.single_use_stargazers(lake(spark, folder))


SINGLE_USE_STARGAZERS_SQL = """
WITH r AS (SELECT actor.id AS a, CASE WHEN type = 'WatchEvent' THEN repo.id END AS repo_id FROM event_lake WHERE actor.id IS NOT NULL),
j AS (SELECT a, bool_and(repo_id IS NOT NULL) AND count(DISTINCT repo_id) = 1 AS single FROM r GROUP BY a)
SELECT repo_id, count(DISTINCT a) AS stargazers, count(DISTINCT a) FILTER (single) AS single_use, single_use / stargazers AS share
FROM r JOIN j USING (a) WHERE repo_id IS NOT NULL GROUP BY repo_id
"""
