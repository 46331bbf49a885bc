"""Star counts: hourly aggregation, the star-table upsert and its variants.

A star is an event whose type is exactly ``WatchEvent``. The star table holds
one count per repository name; an upsert *replaces* a name's count with the
newly staged one, it never adds to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import DEFAULT_LINK_LABEL, DEFAULT_SITE_ROOT, repo_link, repo_url
from tidemark.operators.ranking import top_k

STAR_TYPE = "WatchEvent"


def stars(lake: DataFrame, type_col: str = "type") -> DataFrame:
    """Star events only; the type must match exactly."""
    return lake.where(F.col(type_col) == F.lit(STAR_TYPE))


def watch_counts(lake: DataFrame, per_hour: bool = True) -> DataFrame:
    """Star events per repository name (and archive hour), as ``name, watch_count``.

    Repeated rows and repeated stars by one actor all count; a renamed
    repository counts under each name; a null repo or name is one group. A late
    event counts in the hour of the file it came in.
    """
    keys = [F.col("archive_hour")] if per_hour else []
    out = stars(lake).groupBy(*keys, F.col("repo.name").alias("name")).agg(
        F.count(F.lit(1)).alias("watch_count")
    )
    return out.select(*(["archive_hour"] if per_hour else []), "name", "watch_count")


def stars_by_repo_id(lake: DataFrame) -> DataFrame:
    """Stars per repository id with its latest name, most starred first, so that
    a renamed repository is counted once.

    The latest name is that of the newest event with one (then of the latest
    archive hour, then the smallest). Stars without a repository id form one
    row without a name.
    """
    newest = F.struct(F.coalesce(F.col("created_at").cast("double"), F.lit(float("-inf"))).alias("at"), "archive_hour")
    names = (
        lake.where(F.col("repo.id").isNotNull() & F.col("repo.name").isNotNull())
        .groupBy(F.col("repo.id").alias("repo_id"), F.col("repo.name").alias("repo_name"))
        .agg(F.max(newest).alias("newest"))
    )
    order = Window.partitionBy("repo_id").orderBy(F.desc("newest"), "repo_name")
    latest = names.withColumn("place", F.row_number().over(order)).where("place = 1").select("repo_id", "repo_name")
    counts = stars(lake).groupBy(F.col("repo.id").alias("repo_id")).agg(F.count(F.lit(1)).alias("watch_count"))
    return (
        counts.join(latest, "repo_id", "left")
        .select("repo_id", "repo_name", "watch_count")
        .orderBy(F.desc("watch_count"), F.asc_nulls_last("repo_id"))
    )


def latest_watch_counts(batches: DataFrame) -> DataFrame:
    """Each name's count from its latest archive hour (then latest load, then
    largest count) over staged hourly counts; null names are ignored.

    One ``max`` over a struct per name, so the result does not depend on the
    order in which loads arrived and needs a single partial-then-final aggregate.
    """
    best = (
        batches.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.max(F.struct("archive_hour", "loaded_at", "watch_count")).alias("best"))
    )
    return best.select("name", F.col("best.watch_count").alias("watch_count"), F.col("best.archive_hour").alias("archive_hour"))


def last_load_counts(batches: DataFrame) -> DataFrame:
    """Each name's count from its most recently loaded row (ties: largest count),
    whatever hour that load held: what replaying loads in load order leaves."""
    best = (
        batches.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.max(F.struct("loaded_at", "watch_count")).alias("best"))
    )
    return best.select("name", F.col("best.watch_count").alias("watch_count"))


def accumulate_watch_counts(batches: DataFrame) -> DataFrame:
    """Total stars per name over all staged hours, each hour counted once: the
    latest load of an (hour, name) wins (ties: largest count), then hours add."""
    per_hour = (
        batches.where(F.col("name").isNotNull())
        .groupBy("archive_hour", "name")
        .agg(F.max(F.struct("loaded_at", "watch_count")).alias("best"))
    )
    return per_hour.groupBy("name").agg(F.sum("best.watch_count").cast("bigint").alias("watch_count"))


def upsert_star_counts(target: DataFrame, source: DataFrame) -> DataFrame:
    """Merge ``source`` (name, watch_count) into the star table ``target``.

    Matched names take the source count, new names are inserted, target-only
    names are kept; nothing is deleted. Written as an anti join plus a union, so
    adaptive execution can broadcast a small source at run time.
    """
    src = source.select("name", "watch_count")
    kept = target.select("name", "watch_count").join(src.select("name"), "name", "left_anti")
    return kept.unionByName(src)


def replay_by_load(target: DataFrame, batches: DataFrame) -> DataFrame:
    """The star table after applying every staged load in load order: each
    staged name ends with its last-loaded count; other target rows stay."""
    return upsert_star_counts(target, last_load_counts(batches))


def star_rollbacks(batches: DataFrame) -> DataFrame:
    """Names whose last-run-wins count differs from their latest-hour count."""
    both = (
        batches.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(
            F.max(F.struct("loaded_at", "watch_count"))["watch_count"].alias("load_count"),
            F.max(F.struct("archive_hour", "loaded_at", "watch_count"))["watch_count"].alias("hour_count"),
        )
    )
    return both.where(F.col("load_count") != F.col("hour_count"))


def backfill_change_summary(target: DataFrame, batches: DataFrame) -> DataFrame:
    """What a full backfill changes: names ``inserted``, ``updated`` or ``kept``,
    and how many of them end with a different count."""
    new = latest_watch_counts(batches).select("name", F.col("watch_count").alias("new_count"))
    old = target.select("name", F.col("watch_count").alias("old_count"))
    both = old.join(new, "name", "full_outer")
    outcome = (
        F.when(F.col("old_count").isNull(), F.lit("inserted"))
        .when(F.col("new_count").isNull(), F.lit("kept"))
        .otherwise(F.lit("updated"))
    )
    changed = F.col("new_count").isNotNull() & ~F.col("old_count").eqNullSafe(F.col("new_count"))
    return (
        both.select(outcome.alias("outcome"), changed.alias("changed"))
        .groupBy("outcome")
        .agg(F.count(F.lit(1)).alias("names"), F.count_if("changed").alias("changed"))
    )


def star_count_audit(lake: DataFrame, batches: DataFrame) -> DataFrame:
    """Hourly counts that differ between the lake and what was published from it.

    The published count of an hour and name is that of the latest load (ties:
    largest). ``problem`` is ``lost`` if only the lake has stars, ``invented`` if
    only the published counts have, else ``wrong``. Null names are ignored.
    """
    counted = watch_counts(lake).where("name is not null").withColumnRenamed("watch_count", "lake_count")
    published = (
        batches.where("name is not null")
        .groupBy("archive_hour", "name")
        .agg(F.max(F.struct("loaded_at", "watch_count"))["watch_count"].alias("published_count"))
    )
    problem = (
        F.when(F.col("published_count").isNull(), "lost").when(F.col("lake_count").isNull(), "invented").otherwise("wrong")
    )
    both = counted.join(published, ["archive_hour", "name"], "full_outer")
    return both.where(~F.col("lake_count").eqNullSafe(F.col("published_count"))).withColumn("problem", problem)


def staging_key_problems(batches: DataFrame) -> DataFrame:
    """Staged (load, name) pairs that would break the merge: a null name, or a
    name with two or more different counts in one load."""
    per_name = batches.groupBy("loaded_at", "name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("watch_count").alias("counts")
    )
    problem = F.when(F.col("name").isNull(), F.lit("null_name")).when(
        F.col("counts") > 1, F.lit("conflicting_counts")
    )
    return (
        per_name.select("loaded_at", "name", problem.alias("problem"), "rows")
        .where(F.col("problem").isNotNull())
    )


def star_table_problems(star: DataFrame) -> DataFrame:
    """Rows breaking the star table's constraints: a null name or count, or a
    repeated name. Empty when the table is valid."""
    per_name = star.groupBy("name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("watch_count").isNull()).alias("null_counts")
    )
    problem = (
        F.when(F.col("name").isNull(), F.lit("null_name"))
        .when(F.col("null_counts") > 0, F.lit("null_watch_count"))
        .when(F.col("rows") > 1, F.lit("repeated_name"))
    )
    return per_name.select("name", problem.alias("problem"), "rows").where(F.col("problem").isNotNull())


def source_problems(source: DataFrame) -> DataFrame:
    """Problems of an upsert source (name, watch_count) after removing identical
    repeats: a null name, or one name with different counts."""
    distinct = source.select("name", "watch_count").distinct()
    return star_table_problems(distinct)


def watch_leaderboard(
    star: DataFrame, n: int = 1000, base: str = DEFAULT_SITE_ROOT, label: str = DEFAULT_LINK_LABEL
) -> DataFrame:
    """Top ``n`` rows of the star table by count (ties: name), with the
    repository's web address and an escaped link."""
    top = top_k(star.select(F.col("name").alias("repo_name"), "watch_count"), n, "watch_count", "repo_name")
    return with_links(top, base, label)


def with_links(df: DataFrame, base: str = DEFAULT_SITE_ROOT, label: str = DEFAULT_LINK_LABEL) -> DataFrame:
    """Add ``url`` and ``link`` columns for ``repo_name``.

    Both are built from ``repo_name`` in one projection, so a projection over a
    sorted limit still plans as a single top-k (``TakeOrderedAndProject``).
    """
    url = repo_url("repo_name", base)
    return df.select("*", url.alias("url"), repo_link(url, label).alias("link"))


def top_watch_share(star: DataFrame, k: int = 10) -> DataFrame:
    """Each of the top ``k`` repositories' share of the top-``k`` total; the
    total covers only those ``k`` rows, so the window runs over at most ``k``."""
    top = top_k(star.select(F.col("name").alias("repo_name"), "watch_count"), k, "watch_count", "repo_name")
    total = F.sum("watch_count").over(Window.partitionBy())
    return top.withColumn("share", F.try_divide(F.col("watch_count").cast("double"), total.cast("double")))
