"""Erasing accounts and merging files on odd rows. All accounts are made up for the tests."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from oracle import unordered
from test_people import event
from tidemark.functions import event_date
from tidemark.operators.flatten import flatten_events
from tidemark.schemas import LAKE
from tidemark.session import session_conf
from tidemark.sources import read_lake, upkeep, write_lake
from tidemark.sources.lake import write_partitions
from tidemark.sources.upkeep import StoredEvents, compact_lake, erase_actors, stored_lake


def made_up_lake(spark):
    """Two days of a few hours; actor 1 is alone in an hour, some rows are copies or have no actor."""
    rows = [(0, 1), (0, 1), (1, 1), (1, 2), (1, 2), (1, None), (2, 3), (26, 2), (27, 3), (27, 3)]
    start = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
    events = [(*event("PushEvent", a, 5, 60 * h, {"n": h})[:-1], start + dt.timedelta(hours=h)) for h, a in rows]
    return spark.createDataFrame(events, LAKE)


def files(spark, path):
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(path)
    return {r.path: r.modificationTime for r in listed.select("path", "modificationTime").collect()}


def test_erasing_rewrites_only_what_held_the_accounts(spark, scratch):
    lake = made_up_lake(spark).withColumn("line", F.lit("kept, though no schema lists it"))
    write_lake(lake, f"{scratch}/lake")
    flat = flatten_events(lake).withColumn("event_date", F.when(F.col("actor_id") != 3, event_date("created_at")))
    write_partitions(flat, f"{scratch}/activity", ["event_date"])
    before = files(spark, f"{scratch}/lake")
    stored = [stored_lake(f"{scratch}/lake"), StoredEvents("activity", f"{scratch}/activity", "actor_id", ("event_date",))]
    stored.append(StoredEvents("absent", f"{scratch}/absent", "actor_id", ("event_date",)))
    ids = spark.createDataFrame([(1,), (1,), (3,), (None,), (99,)], "id long")
    first, second = dt.date(2025, 3, 3), dt.date(2025, 3, 4)
    got = {tuple(r) for r in erase_actors(spark, stored, ids).collect()}
    assert got == {
        ("event_lake", first, 4, 3),
        ("event_lake", second, 2, 1),
        ("activity", first, 3, 2),
        ("activity", None, 3, 1),
    }
    after = files(spark, f"{scratch}/lake")
    assert [p for p in before if p in after] == [p for p in before if "2025-03-04 02" in p.replace("%20", " ")]
    left = spark.read.parquet(f"{scratch}/lake").select(*lake.columns)
    staying = lambda df, actor: df.where(F.col(actor).isNull() | ~F.col(actor).isin(1, 3))
    assert unordered(left.collect()) == unordered(staying(lake, "actor.id").collect())
    activity = spark.read.parquet(f"{scratch}/activity").select(*flat.columns)
    assert unordered(activity.collect()) == unordered(staying(flat, "actor_id").collect())
    assert erase_actors(spark, stored, ids).count() == 0


@pytest.mark.parametrize("most_sent", [upkeep.MOST_SENT_IDS, 1])
def test_rows_stay_where_they_are_unless_the_list_is_long(spark, scratch, monkeypatch, most_sent):
    monkeypatch.setattr(upkeep, "MOST_SENT_IDS", most_sent)
    rows = [(h, 1000 - n, n) for h in range(3) for n in range(300)]
    start = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
    events = spark.createDataFrame([(start + dt.timedelta(hours=h), a, n) for h, a, n in rows], "hour timestamp, actor long, n long")
    write_partitions(events, f"{scratch}/events", ["hour"], cluster_by=["n"])
    stored = StoredEvents("events", f"{scratch}/events", "actor", ("hour",))
    ids = spark.range(0, 2000, 50)
    # As for a table whose list of ids Spark can't tell to be short.
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        got = [tuple(r) for r in erase_actors(spark, [stored], ids).collect()]
    assert got == [("events", dt.date(2025, 3, 3), 18, 882)]
    staying = [n for _, a, n in rows[:300] if a % 50]
    for h in range(3):
        left = spark.read.parquet(f"{scratch}/events").where(F.col("hour") == start + dt.timedelta(hours=h))
        order = [r.n for r in left.coalesce(1).collect()]
        assert sorted(order) == staying
        if most_sent > 1:
            assert order == staying


@pytest.mark.parametrize("max_rows", [1, 3, 100])
def test_compaction_keeps_every_row_in_few_files(spark, scratch, max_rows):
    lake = made_up_lake(spark)
    write_lake(lake, f"{scratch}/old")
    got = {r.day.day: tuple(r)[1:] for r in compact_lake(spark, f"{scratch}/old", f"{scratch}/new", max_rows).collect()}
    assert {d: r[:2] for d, r in got.items()} == {3: (7, 3), 4: (3, 2)}
    for events, _, after in got.values():
        needed = math.ceil(events / max_rows)
        assert needed <= after <= 2 * needed
    new = read_lake(spark, f"{scratch}/new")
    assert unordered(new.select(*lake.columns).collect()) == unordered(lake.collect())
    rows = new.groupBy(F.col("_metadata.file_path")).agg(F.count("*").alias("n"), F.count_distinct("archive_day").alias("days"))
    assert rows.agg(F.max("n") <= max_rows, F.max("days") == 1).first()[:] == (True, True)


def test_a_lake_without_files_compacts_to_nothing(spark, scratch):
    assert compact_lake(spark, f"{scratch}/none", f"{scratch}/new").count() == 0
