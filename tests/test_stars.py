"""Star-table constraints, upsert branches and load-order semantics.

Repository names, counts and times here are made up for the tests.
"""

import datetime as dt

import pytest

from tidemark.operators import stars
from tidemark.plans.loads import backfill, upsert_load
from tidemark.sources import StarTable, StarTableError

SCHEMA = "archive_hour timestamp, name string, watch_count bigint, loaded_at timestamp"


def h(day, hour):
    return dt.datetime(2025, 3, day, hour)


def table(spark, rows):
    return spark.createDataFrame(rows, "name string, watch_count bigint")


def test_upsert_replaces_inserts_and_keeps(spark, scratch):
    store = StarTable(spark, scratch)
    target = table(spark, [("a", 5), ("b", 2)])
    load = spark.createDataFrame([(h(1, 0), "a", 1, h(1, 2)), (h(1, 0), "c", 4, h(1, 2)), (h(1, 0), "c", 4, h(1, 2))], SCHEMA)
    got = dict(upsert_load(target, load, store).collect())
    assert got == {"a": 1, "b": 2, "c": 4}
    # Applying the same load again changes nothing.
    assert dict(upsert_load(store.read(), load, store).collect()) == got


def test_upsert_rejects_null_and_conflicting_names(spark, scratch):
    store = StarTable(spark, scratch)
    target = table(spark, [("a", 5)])
    for rows in ([(h(1, 0), None, 1, h(1, 2))], [(h(1, 0), "a", 1, h(1, 2)), (h(1, 0), "a", 2, h(1, 2))]):
        with pytest.raises(StarTableError):
            upsert_load(target, spark.createDataFrame(rows, SCHEMA), store)
    assert store.version() is None


def test_star_table_constraints(spark, scratch):
    store = StarTable(spark, scratch)
    assert store.read().count() == 0  # created empty when absent
    # Parquet columns read back as nullable, so "required" is enforced on write.
    with pytest.raises(StarTableError):
        store.commit(table(spark, [("a", 1), ("a", 2)]))
    with pytest.raises(StarTableError):
        store.commit(table(spark, [("a", None)]))
    assert dict(store.commit(table(spark, [("a", 1)])).collect()) == {"a": 1}


def test_late_load_of_an_earlier_hour_never_wins(spark, scratch):
    staged = spark.createDataFrame(
        [
            (h(1, 10), "a/x", 1, h(1, 12)),  # hour 10, loaded first
            (h(1, 9), "a/x", 3, h(1, 13)),  # hour 9, loaded later
            (h(1, 10), "b/y", 2, h(1, 12)),
            (h(1, 10), "b/y", 5, h(2, 0)),  # a corrected reload of hour 10
            (h(1, 9), None, 9, h(1, 13)),
        ],
        SCHEMA,
    )
    latest = {r["name"]: r["watch_count"] for r in stars.latest_watch_counts(staged).collect()}
    assert latest == {"a/x": 1, "b/y": 5}
    replay = dict(stars.replay_by_load(table(spark, [("old", 1)]), staged).collect())
    assert replay == {"a/x": 3, "b/y": 5, "old": 1}
    rollbacks = [(r["name"], r["load_count"], r["hour_count"]) for r in stars.star_rollbacks(staged).collect()]
    assert rollbacks == [("a/x", 3, 1)]
    assert dict(stars.accumulate_watch_counts(staged).collect()) == {"a/x": 4, "b/y": 5}
    rebuilt = backfill(table(spark, [("old", 1), ("a/x", 7)]), staged, StarTable(spark, f"{scratch}/t"), f"{scratch}/n")
    assert dict(rebuilt.collect()) == {"a/x": 1, "b/y": 5, "old": 1}
    assert spark.read.parquet(f"{scratch}/n").count() == 1


def test_change_summary_and_key_check(spark):
    staged = spark.createDataFrame(
        [(h(1, 0), "a", 1, h(1, 2)), (h(1, 0), "n", 2, h(1, 2)), (h(1, 0), "n", 3, h(1, 2)), (h(1, 0), None, 1, h(1, 2))],
        SCHEMA,
    )
    summary = {r["outcome"]: (r["names"], r["changed"]) for r in stars.backfill_change_summary(table(spark, [("a", 1), ("k", 4)]), staged).collect()}
    assert summary == {"updated": (1, 0), "inserted": (1, 1), "kept": (1, 0)}
    problems = {(r["name"], r["problem"], r["rows"]) for r in stars.staging_key_problems(staged).collect()}
    assert problems == {("n", "conflicting_counts", 2), (None, "null_name", 1)}


def test_leaderboard_small_n_and_zero_share(spark):
    star = table(spark, [("b", 2), ("a", 2), ("c", 1), ('q"<', 0)])
    top = stars.watch_leaderboard(star, n=2, base="http://h/", label="L")
    assert [(r["repo_name"], r["link"]) for r in top.collect()] == [
        ("a", '<a href="http://h/a" target="_blank">L</a>'),
        ("b", '<a href="http://h/b" target="_blank">L</a>'),
    ]
    zeros = stars.top_watch_share(table(spark, [("a", 0), ("b", 0)]))
    assert [r["share"] for r in zeros.collect()] == [None, None]


def test_ensure_star_table_creates_absent_and_rejects_bad(spark, scratch):
    from tidemark.sources import ensure_star_table

    assert ensure_star_table(spark, f"{scratch}/absent").count() == 0
    table(spark, [("a", 1), ("a", 1)]).write.parquet(f"{scratch}/dup")
    with pytest.raises(StarTableError):
        ensure_star_table(spark, f"{scratch}/dup")
    table(spark, [("a", 1), ("b", 2)]).write.parquet(f"{scratch}/ok")
    assert ensure_star_table(spark, f"{scratch}/ok").count() == 2


def test_backfill_accumulate_mode(spark, scratch):
    staged = spark.createDataFrame(
        [(h(1, 9), "a/x", 3, h(1, 10)), (h(1, 9), "a/x", 3, h(1, 11)), (h(1, 10), "a/x", 1, h(1, 12))], SCHEMA
    )
    current = table(spark, [("old", 2)])
    got = backfill(current, staged, StarTable(spark, f"{scratch}/t"), f"{scratch}/n", mode="accumulate")
    assert dict(got.collect()) == {"a/x": 4, "old": 2}
    with pytest.raises(ValueError):
        backfill(current, staged, StarTable(spark, f"{scratch}/u"), f"{scratch}/m", mode="add")
