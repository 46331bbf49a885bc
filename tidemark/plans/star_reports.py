"""Jobs over the staged hourly star counts and the star table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import DEFAULT_LINK_LABEL, DEFAULT_SITE_ROOT
from tidemark.operators import stars
from tidemark.plans.common import batches, lake, star_table

LEADERBOARD_SIZE = 1000
HEAD_SIZE = 10

# The first ten rows of the star table by count, then name.
_TOP = "SELECT name AS repo_name, watch_count FROM repo_stars ORDER BY watch_count DESC, name ASC LIMIT {n}"
# Each staged name's row from its latest hour, then latest load, then largest count.
_LATEST = """
SELECT name, watch_count, archive_hour FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY archive_hour DESC, loaded_at DESC, watch_count DESC) AS rn
  FROM star_batches WHERE name IS NOT NULL) WHERE rn = 1
"""
# Each staged name's row from its last load (ties: largest count).
_LAST_LOAD = """
SELECT name, watch_count FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY loaded_at DESC, watch_count DESC) AS rn
  FROM star_batches WHERE name IS NOT NULL) WHERE rn = 1
"""


def _link_sql(n: int) -> str:
    url = "'http://codehub.test/' || repo_name"
    esc = f"replace(replace(replace(replace({url}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '\"', '&quot;')"
    return (
        f"SELECT repo_name, watch_count, {url} AS url, '<a href=\"' || {esc} || '\" target=\"_blank\">點我</a>' AS link "
        f"FROM ({_TOP.format(n=n)})"
    )


def watch_leaderboard(
    spark: SparkSession,
    folder: str,
    n: int = LEADERBOARD_SIZE,
    base: str = DEFAULT_SITE_ROOT,
    label: str = DEFAULT_LINK_LABEL,
) -> DataFrame:
    """The top ``n`` repositories of the star table with address and link."""
    return stars.watch_leaderboard(star_table(spark, folder), n, base, label)


WATCH_LEADERBOARD_SQL = _link_sql(LEADERBOARD_SIZE)


def leaderboard_head(
    spark: SparkSession, folder: str, base: str = DEFAULT_SITE_ROOT, label: str = DEFAULT_LINK_LABEL
) -> DataFrame:
    """The first ten rows of the star leaderboard."""
    return stars.watch_leaderboard(star_table(spark, folder), HEAD_SIZE, base, label)


LEADERBOARD_HEAD_SQL = _link_sql(HEAD_SIZE)


def repo_link(
    spark: SparkSession, folder: str, base: str = DEFAULT_SITE_ROOT, label: str = DEFAULT_LINK_LABEL
) -> DataFrame:
    """Every star-table repository with its web address and escaped link."""
    names = star_table(spark, folder).select(F.col("name").alias("repo_name"))
    return stars.with_links(names, base, label)


REPO_LINK_SQL = """
SELECT name AS repo_name, 'http://codehub.test/' || name AS url,
  '<a href="' || replace(replace(replace(replace('http://codehub.test/' || name, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;')
  || '" target="_blank">點我</a>' AS link
FROM repo_stars
"""


def top_watch_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each top-ten repository's share of the top-ten star total."""
    return stars.top_watch_share(star_table(spark, folder), HEAD_SIZE)


TOP_WATCH_SHARE_SQL = f"""
WITH t AS ({_TOP.format(n=HEAD_SIZE)})
SELECT repo_name, watch_count,
       CASE WHEN sum(watch_count) OVER () = 0 THEN NULL
            ELSE watch_count / sum(watch_count) OVER () END AS share
FROM t
"""


def latest_watch_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each repository's count from the latest hour it was starred."""
    return stars.latest_watch_counts(batches(spark, folder))


LATEST_WATCH_COUNTS_SQL = _LATEST


def accumulate_watch_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each repository's total stars over all staged hours, each hour once."""
    return stars.accumulate_watch_counts(batches(spark, folder))


ACCUMULATE_WATCH_COUNTS_SQL = """
SELECT name, CAST(sum(watch_count) AS BIGINT) AS watch_count FROM (
  SELECT *, row_number() OVER (PARTITION BY archive_hour, name ORDER BY loaded_at DESC, watch_count DESC) AS rn
  FROM star_batches WHERE name IS NOT NULL) WHERE rn = 1
GROUP BY name
"""


def star_replay_by_load(spark: SparkSession, folder: str) -> DataFrame:
    """The star table after replaying every staged load in load order."""
    return stars.replay_by_load(star_table(spark, folder), batches(spark, folder))


STAR_REPLAY_BY_LOAD_SQL = f"""
WITH s AS ({_LAST_LOAD})
SELECT name, watch_count FROM repo_stars WHERE name NOT IN (SELECT name FROM s)
UNION ALL SELECT name, watch_count FROM s
"""


def star_rollbacks(spark: SparkSession, folder: str) -> DataFrame:
    """Names whose last-run-wins count differs from their latest-hour count."""
    return stars.star_rollbacks(batches(spark, folder))


STAR_ROLLBACKS_SQL = f"""
SELECT l.name, l.watch_count AS load_count, h.watch_count AS hour_count
FROM ({_LAST_LOAD}) l JOIN ({_LATEST}) h USING (name) WHERE l.watch_count <> h.watch_count
"""


def upsert_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Names a full backfill would insert, update or keep, and how many change."""
    return stars.backfill_change_summary(star_table(spark, folder), batches(spark, folder))


UPSERT_CHANGE_SUMMARY_SQL = f"""
WITH n AS ({_LATEST}),
j AS (SELECT r.watch_count AS old_count, n.watch_count AS new_count
      FROM repo_stars r FULL OUTER JOIN n ON r.name = n.name)
SELECT CASE WHEN old_count IS NULL THEN 'inserted' WHEN new_count IS NULL THEN 'kept' ELSE 'updated' END AS outcome,
       count(*) AS names,
       count(*) FILTER (WHERE new_count IS NOT NULL AND old_count IS DISTINCT FROM new_count) AS changed
FROM j GROUP BY 1
"""


def staging_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Staged loads that would break the star-table merge."""
    return stars.staging_key_problems(batches(spark, folder))


STAGING_KEY_CHECK_SQL = """
SELECT loaded_at, name,
       CASE WHEN name IS NULL THEN 'null_name' ELSE 'conflicting_counts' END AS problem,
       count(*) AS rows
FROM star_batches GROUP BY loaded_at, name
HAVING name IS NULL OR count(DISTINCT watch_count) > 1
"""


def star_count_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Published hourly star counts that were lost, invented or wrong against the lake."""
    return stars.star_count_audit(lake(spark, folder), batches(spark, folder))


STAR_COUNT_AUDIT_SQL = """
WITH l AS (
  SELECT archive_hour, repo.name AS name, count(*) AS lake_count FROM event_lake
  WHERE type = 'WatchEvent' AND repo.name IS NOT NULL GROUP BY archive_hour, repo.name
), p AS (
  SELECT archive_hour, name, watch_count AS published_count FROM star_batches WHERE name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY archive_hour, name ORDER BY loaded_at DESC, watch_count DESC) = 1
)
SELECT archive_hour, name, lake_count, published_count,
       CASE WHEN published_count IS NULL THEN 'lost' WHEN lake_count IS NULL THEN 'invented' ELSE 'wrong' END AS problem
FROM l FULL JOIN p USING (archive_hour, name) WHERE lake_count IS DISTINCT FROM published_count
"""
