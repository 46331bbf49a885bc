"""Load jobs: the activity table from the lake, its upsert and repair, and the
star-table backfill and merge. Each writes a new location and returns what it
wrote, read back; no job overwrites a table it reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import as_instant
from tidemark.operators import stars
from tidemark.operators.flatten import flatten_events
from tidemark.operators.merge import merge_activity
from tidemark.operators.quality import activity_dedup as _distinct_rows
from tidemark.plans.common import activity, batches, lake, star_table
from tidemark.session import scratch_path
from tidemark.sources.activity import read_activity, read_flat_activity, write_activity_hours, write_table
from tidemark import tables
from tidemark.session import configure
from tidemark.sources.stars import StarTable, ensure_star_table


def load_activity(lake_rows: DataFrame, path: str) -> None:
    """Flatten lake rows into the activity table at ``path``, replacing the
    archive hours being loaded so a re-run stores each hour once."""
    write_activity_hours(flatten_events(lake_rows, keep_partitions=True), path)


def activity_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Flatten every lake hour into a new activity table; returns it read back."""
    out = out or scratch_path(spark, "activity-load")
    load_activity(lake(spark, folder), out)
    return read_activity(spark, out)


ACTIVITY_LOAD_SQL = """
SELECT CASE WHEN regexp_full_match(id, '[0-9]+') THEN TRY_CAST(id AS BIGINT) END AS event_id,
       type AS event_type, actor.id AS actor_id, actor.login AS actor_login,
       repo.id AS repo_id, repo.name AS repo_name,
       timezone('UTC', date_trunc('second', timezone('UTC', created_at))) AS created_at,
       CAST(timezone('UTC', created_at) AS DATE) AS event_date, archive_hour
FROM event_lake
"""


def activity_merge(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Upsert the flattened lake into the activity table by event id and write
    the merged table to a new location; returns it read back."""
    out = out or scratch_path(spark, "activity-merge")
    incoming = flatten_events(lake(spark, folder), keep_partitions=True)
    write_table(merge_activity(activity(spark, folder), incoming), out)
    return read_flat_activity(spark, out)


def activity_dedup(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Repair the activity table inflated by repeated appends: store each
    distinct row once at a new location; returns it read back."""
    out = out or scratch_path(spark, "activity-dedup")
    write_table(_distinct_rows(activity(spark, folder)), out)
    return read_flat_activity(spark, out)


ACTIVITY_DEDUP_SQL = "SELECT DISTINCT * FROM dev_activity"


def backfill(
    current: DataFrame, staged: DataFrame, store: StarTable, report_path: str, mode: str = "replace"
) -> DataFrame:
    """Rebuild the star table from all staged hourly counts in one pass.

    ``mode="replace"`` (the default): each name takes its latest-hour count.
    ``mode="accumulate"``: each name takes its total over all staged hours,
    each hour counted once however often it was loaded. Names never staged keep
    their value. Staged rows with a null name are written to ``report_path``.
    """
    if mode not in ("replace", "accumulate"):
        raise ValueError(f"unknown mode {mode!r}")
    staged.where(F.col("name").isNull()).write.mode("overwrite").parquet(report_path)
    if mode == "replace":
        new = stars.latest_watch_counts(staged).select("name", "watch_count")
    else:
        new = stars.accumulate_watch_counts(staged)
    # Both ways leave one row per name.
    return store.commit(stars.upsert_star_counts(current, new), checked=True)


def star_backfill(spark: SparkSession, folder: str, out: str | None = None, mode: str = "replace") -> DataFrame:
    """Backfill the folder's star table from its staged counts into a new store."""
    out = out or scratch_path(spark, "star-backfill")
    store = StarTable(spark, f"{out}/star_table")
    return backfill(star_table(spark, folder), batches(spark, folder), store, f"{out}/null_names", mode)


STAR_BACKFILL_SQL = """
WITH n AS (
  SELECT name, watch_count FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY archive_hour DESC, loaded_at DESC, watch_count DESC) AS rn
    FROM star_batches WHERE name IS NOT NULL) WHERE rn = 1
)
SELECT name, watch_count FROM repo_stars WHERE name NOT IN (SELECT name FROM n)
UNION ALL SELECT name, watch_count FROM n
"""


def upsert_load(current: DataFrame, load: DataFrame, store: StarTable) -> DataFrame:
    """Merge one staged load into the star table by replacement.

    The source is the load's distinct (name, watch_count) rows; a null name or a
    name with two counts fails the job before anything is written.
    """
    source = load.select("name", "watch_count").distinct()
    return store.commit(stars.upsert_star_counts(current, source), source=source)


def upsert_watch_counts(spark: SparkSession, folder: str, loaded_at=None, out: str | None = None) -> DataFrame:
    """Merge one staged load (default: the earliest) into the folder's star table."""
    out = out or scratch_path(spark, "upsert-watch-counts")
    staged = batches(spark, folder)
    if loaded_at is None:
        chosen = staged.where(F.col("loaded_at") == staged.agg(F.min("loaded_at")).scalar())
    else:
        chosen = staged.where(F.col("loaded_at") == F.lit(as_instant(loaded_at)))
    return upsert_load(star_table(spark, folder), chosen, StarTable(spark, f"{out}/star_table"))


UPSERT_WATCH_COUNTS_SQL = """
WITH s AS (SELECT DISTINCT name, watch_count FROM star_batches WHERE loaded_at = (SELECT min(loaded_at) FROM star_batches))
SELECT name, watch_count FROM repo_stars WHERE name NOT IN (SELECT name FROM s)
UNION ALL SELECT name, watch_count FROM s
"""


def ensure_required(spark: SparkSession, folder: str) -> DataFrame:
    """Check the folder's star table against the star-table constraints (both
    columns required, one row per name) and return it unchanged; an absent
    table is created empty; raises ``StarTableError`` otherwise."""
    configure(spark)
    return ensure_star_table(spark, f"{folder.rstrip('/')}/{tables.REPO_STARS}.parquet")


ENSURE_REQUIRED_SQL = "SELECT name, watch_count FROM repo_stars"
