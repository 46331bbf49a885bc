"""A loaded hour holds its new rows only, and interrupted writes lose nothing."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidemark.operators import ingest
from tidemark.plans.ingest import ingest_lines, run_hourly_star_ingest
from tidemark.sources import StarTable, read_activity, read_hourly_counts, read_lake, tolerant_scan, write_activity_hours

HOUR = "2025-03-24T09:00:00Z"
FILE = "2025-03-24-9.json.gz"


def line(number, kind="WatchEvent", name="a/x", created="2025-03-24T09:10:00Z", **more):
    """A made-up event as archive text."""
    actor = {"id": 1, "login": "ann", "made_up_badge": "gold"}
    return json.dumps({"id": str(number), "type": kind, "actor": actor, "repo": {"id": 2, "name": name}, "created_at": created, **more})


def landed(spark, *lines, name=FILE):
    return spark.createDataFrame([(name, text) for text in lines], "file_name string, line string")


def star_run(spark, scratch, lines, current=None):
    store = StarTable(spark, f"{scratch}/stars")
    run_hourly_star_ingest(lines, HOUR, f"{scratch}/lake", f"{scratch}/counts", f"{scratch}/staging", store, current=current)
    return dict(store.read().collect())


def test_an_hour_run_again_without_stars_publishes_none(spark, scratch):
    current = spark.createDataFrame([("a/x", 100)], "name string, watch_count long")
    assert star_run(spark, scratch, landed(spark, line(1), line(2, name="b/y")), current) == {"a/x": 1, "b/y": 1}
    again = landed(spark, line(1, kind="PushEvent"))
    assert star_run(spark, f"{scratch}", again, current) == {"a/x": 100}
    assert read_hourly_counts(spark, f"{scratch}/counts").count() == 0


def test_every_event_reaches_the_lake_whatever_its_time(spark, scratch):
    current = spark.createDataFrame([], "name string, watch_count long")
    star_run(spark, scratch, landed(spark, line(1), line(2, created="yesterday")), current)
    got = {r.id: r.created_at for r in read_lake(spark, f"{scratch}/lake").collect()}
    assert got["2"] is None and got["1"] is not None and len(got) == 2


def test_a_late_event_leaves_its_date_when_the_hour_is_loaded_without_it(spark, scratch):
    schema = "event_id bigint, event_type string, actor_id bigint, actor_login string, repo_id bigint, repo_name string, created_at timestamp, event_date date, archive_hour timestamp"
    hour, day = dt.datetime(2025, 3, 24, 9), dt.date(2025, 3, 24)
    row = lambda number, date: (number, "PushEvent", 1, "ann", 2, "a/x", hour, date, hour)
    write_activity_hours(spark.createDataFrame([row(1, day), row(2, dt.date(2025, 3, 20))], schema), scratch)
    write_activity_hours(spark.createDataFrame([row(1, day)], schema), scratch)
    assert read_activity(spark, scratch).count() == 1


def test_a_repaired_file_leaves_the_rejected_report(spark, scratch):
    paths = f"{scratch}/lake", f"{scratch}/rejected"
    ingest_lines(landed(spark, line(1), "{oops"), *paths)  # a made-up damaged line
    assert spark.read.parquet(paths[1]).count() == 1
    ingest_lines(landed(spark, line(1)), *paths)
    assert spark.read.parquet(paths[1]).count() == 0 and read_lake(spark, paths[0]).count() == 1
    # A good hour keeps its rows when a damaged copy of its file lands.
    ingest_lines(landed(spark, "{oops"), *paths)
    assert spark.read.parquet(paths[1]).count() == 1 and read_lake(spark, paths[0]).count() == 1


def test_only_strict_json_objects_are_good_lines(spark):
    good = line(1)
    odd = [good + "]", good + "] junk", good + "] {}", good + "}", good + ' } {"x": 1', good.replace('"', "'"), good[:-1] + ', "x": NaN}', "[" + good + "]", good + good, good + "," + good]
    parsed = ingest.parse_lines(landed(spark, good, f"  {good} ", *odd)).select("reason").collect()
    assert [r.reason for r in parsed] == [None, None] + [ingest.MALFORMED_JSON] * len(odd)


def test_unlisted_fields_can_be_read_back_from_the_lake(spark, scratch):
    ingest_lines(landed(spark, line(1, made_up_field=[1, 2])), f"{scratch}/lake", f"{scratch}/rejected")
    stored = spark.read.parquet(f"{scratch}/lake").select(
        F.get_json_object("line", "$.made_up_field[1]"), F.get_json_object("line", "$.actor.made_up_badge")
    )
    assert tuple(stored.first()) == ("2", "gold")


@pytest.mark.parametrize("stopped_at", ["snapshot", "log"])
def test_an_interrupted_commit_keeps_the_table(spark, scratch, monkeypatch, stopped_at):
    rows = lambda n: spark.createDataFrame([("a/x", n)], "name string, watch_count long")
    store = StarTable(spark, scratch)
    assert store.read().count() == 0 and store.version() is None
    store.commit(rows(1))
    failing = rows(2).withColumn("watch_count", F.raise_error(F.lit("stopped")).cast("long"))
    if stopped_at == "snapshot":
        with pytest.raises(Exception, match="stopped"):
            store.commit(failing, checked=True)
    else:
        # The snapshot is complete, but was never logged.
        rows(2).write.parquet(f"{scratch}/v00000002")
    assert dict(StarTable(spark, scratch).read().collect()) == {"a/x": 1}
    store.commit(rows(3))
    assert dict(StarTable(spark, scratch).read().collect()) == {"a/x": 3}


def test_damaged_pages_behind_a_sound_footer_are_reported(spark, scratch):
    import glob

    spark.range(20000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text")).repartition(2).write.parquet(f"{scratch}/table")
    first, other = sorted(glob.glob(f"{scratch}/table/part-*.parquet"))
    with open(first, "r+b") as file:  # damage made up for the test
        file.seek(2000)
        file.write(b"\xff" * 200000)
    rows, skipped = tolerant_scan(spark, f"{scratch}/table")
    assert [r.file_name for r in skipped.collect()] == [first.rpartition("/")[2]]
    assert rows.count() == spark.read.parquet(other).count() == rows.select("text").distinct().count()
