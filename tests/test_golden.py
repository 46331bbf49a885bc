"""Hand-worked expectations over the ten-event golden fixture."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from golden import landing_lines
from tidemark.operators import reports, stars
from tidemark.operators.flatten import flatten_events
from tidemark.plans.ingest import ingest_lines
from tidemark.plans.loads import load_activity
from tidemark.sources import read_activity, read_lake

START, END = dt.date(2025, 3, 24), dt.date(2025, 3, 25)
H9, H10, H0 = dt.datetime(2025, 3, 24, 9), dt.datetime(2025, 3, 24, 10), dt.datetime(2025, 3, 25, 0)


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))
    rejected = ingest_lines(landing_lines(spark), f"{root}/lake", f"{root}/rejected")
    assert rejected.count() == 0
    return read_lake(spark, f"{root}/lake").cache()


@pytest.fixture(scope="module")
def activity(lake):
    return flatten_events(lake).cache()


def counts(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_watch_counts_per_file(lake):
    got = {(r["archive_hour"], r["name"]): r["watch_count"] for r in stars.watch_counts(lake).collect()}
    assert got == {(H9, "a/x"): 3, (H9, "b/y"): 1, (H10, "c/z"): 2, (H10, "a/x"): 1}


def hourly_batches(spark, lake):
    counts = stars.watch_counts(lake)
    return counts.withColumn("loaded_at", F.col("archive_hour") + F.expr("INTERVAL 2 HOURS"))


def test_latest_counts_replace_and_folded_upsert_agrees(spark, lake):
    staged = hourly_batches(spark, lake)
    latest = {r["name"]: r["watch_count"] for r in stars.latest_watch_counts(staged).collect()}
    assert latest == {"c/z": 2, "a/x": 1, "b/y": 1}
    table = spark.createDataFrame([], "name string, watch_count bigint")
    for hour in [H9, H10, H0]:
        table = stars.upsert_star_counts(table, staged.where(F.col("archive_hour") == hour))
    assert {r["name"]: r["watch_count"] for r in table.collect()} == latest


def test_accumulate_mode_adds_hours(spark, lake):
    staged = hourly_batches(spark, lake)
    doubled = staged.unionByName(staged)  # a republished load must not count twice
    got = {r["name"]: r["watch_count"] for r in stars.accumulate_watch_counts(doubled).collect()}
    assert got == {"a/x": 4, "c/z": 2, "b/y": 1}


def test_top_watch_share_over_fewer_than_ten(spark, lake):
    latest = stars.latest_watch_counts(hourly_batches(spark, lake))
    got = counts(stars.top_watch_share(latest), "repo_name", "share")
    assert got == [("c/z", 0.5), ("a/x", 0.25), ("b/y", 0.25)]


def test_dashboard_reports(activity):
    assert counts(reports.event_type_distribution(activity, START, END), "event_type", "count") == [
        ("WatchEvent", 7),
        ("PushEvent", 2),
        ("IssuesEvent", 1),
    ]
    assert counts(reports.top_actors(activity, START, END), "actor_login", "count") == [
        ("ann", 4),
        ("bob", 3),
        ("cy", 2),
        ("dee", 1),
    ]
    assert counts(reports.top_repos(activity, START, END), "repo_name", "count") == [
        ("a/x", 5),
        ("b/y", 2),
        ("c/z", 2),
        ("b/y2", 1),
    ]
    assert counts(reports.daily_activity(activity, START, END), "event_date", "count") == [
        (dt.date(2025, 3, 24), 8),
        (dt.date(2025, 3, 25), 2),
    ]
    assert counts(reports.daily_activity_by_type(activity, START, END, "WatchEvent"), "event_date", "count") == [
        (dt.date(2025, 3, 24), 7)
    ]
    # The default type is the most frequent one.
    assert counts(reports.daily_activity_by_type(activity, START, END), "event_date", "count") == [
        (dt.date(2025, 3, 24), 7)
    ]
    assert counts(reports.event_type_options(activity, START, END), "event_type", "position") == [
        ("WatchEvent", 1),
        ("PushEvent", 2),
        ("IssuesEvent", 3),
    ]


def test_reversed_range_gives_empty_typed_results(activity):
    empty = reports.daily_activity_by_type(activity, END, START)
    assert empty.count() == 0
    assert empty.columns == ["event_date", "count"]
    assert reports.event_type_options(activity, END, START).count() == 0


def test_truncate_to_second_on_event_five(activity):
    created = activity.where(F.col("event_id") == 5).first()["created_at"]
    assert created == dt.datetime(2025, 3, 24, 9, 59, 59)


def test_activity_load_after_each_file_stores_each_hour_once(spark, lake, tmp_path):
    path = str(tmp_path / "activity")
    for hour in [H9, H10, H0]:
        # A run after each file loads every hour seen so far again.
        load_activity(lake.where(F.col("archive_hour") <= hour), path)
    assert read_activity(spark, path).count() == 10


def test_positions_are_global_across_partitions(spark):
    from tidemark.operators.ranking import positions

    df = spark.range(0, 1000, 1, 7).select((F.col("id") * 7919 % 1000).alias("v"))
    got = positions(df.repartition(5), "pos", [F.col("v")]).collect()
    assert sorted((r["v"], r["pos"]) for r in got) == [(v, v + 1) for v in range(1000)]
