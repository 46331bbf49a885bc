"""Tables of what events are about, published under catalog names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.payloads import KINDS, things
from tidemark.plans.common import lake
from tidemark.plans.warehouse import publish


def payload_tables(spark: SparkSession, folder: str, prefix: str = "payload_") -> DataFrame:
    """Publish one table per kind of thing in the lake's payloads (``payload_commits`` and so on).

    Returns, per table and repository, how many things there are and when events
    named them first and last, read from the published tables by name.
    """
    events = lake(spark, folder)
    summaries = []
    for name, kind in KINDS.items():
        table = publish(things(events, kind), prefix + name)
        summary = table.groupBy(F.lit(name).alias("table_name"), "repo_id").agg(
            F.count("*").alias("things"),
            F.min("first_event_at").alias("first_event_at"),
            F.max("last_event_at").alias("last_event_at"),
        )
        summaries.append(summary)
    return reduce(DataFrame.unionByName, summaries)


PAYLOAD_TABLES_SQL = """
WITH e AS (
  SELECT repo.id AS repo_id, type, created_at, payload FROM event_lake
  WHERE repo.id IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
), c AS (
  SELECT repo_id, created_at, unnest(CAST(json_extract(payload, '$.commits') AS JSON[])) AS j FROM e
  WHERE type = 'PushEvent' AND json_type(payload, '$.commits') = 'ARRAY'
), k AS (
  SELECT 'commits' AS table_name, repo_id, created_at, json_extract(j, '$.sha') AS key, 'text' AS need FROM c
  UNION ALL SELECT 'pull_requests', repo_id, created_at, json_extract(payload, '$.number'), 'number' FROM e WHERE type = 'PullRequestEvent'
  UNION ALL SELECT 'issues', repo_id, created_at, json_extract(payload, '$.number'), 'number' FROM e WHERE type = 'IssuesEvent'
  UNION ALL SELECT 'comments', repo_id, created_at, json_extract(payload, '$.comment.id'), 'number' FROM e
  UNION ALL SELECT 'releases', repo_id, created_at, json_extract(payload, '$.release.tag_name'), 'text' FROM e WHERE type = 'ReleaseEvent'
)
SELECT table_name, repo_id, count(DISTINCT CAST(key AS VARCHAR)) AS things, min(created_at) AS first_event_at, max(created_at) AS last_event_at
FROM k WHERE CASE need WHEN 'text' THEN json_type(key) = 'VARCHAR' ELSE json_type(key) IN ('BIGINT', 'UBIGINT') END
GROUP BY table_name, repo_id
"""
