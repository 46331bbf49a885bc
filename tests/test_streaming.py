"""Streams give the batch result across restarts, late files and replays."""

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from golden import EVENTS, landing_lines
from tidemark import streaming
from tidemark.operators.flatten import flatten_events
from tidemark.operators.quality import hourly_event_counts
from tidemark.plans.ingest import ingest_lines
from tidemark.sources import StarTable, read_activity, read_lake, write_hourly_counts, write_lake


def land(lines, landing):
    lines.repartition("file_name").write.mode("append").option("compression", "gzip").option(
        "lineSep", "\n"
    ).partitionBy("file_name").text(landing)


def test_watch_counts_stream_keeps_latest_hour_when_files_arrive_out_of_order(spark, scratch):
    lines = landing_lines(spark)
    initial = spark.createDataFrame([("a/x", 50), ("old/repo", 9)], "name string, watch_count bigint")

    def run():
        streaming.run(
            streaming.watch_counts_stream(
                spark, f"{scratch}/landing", f"{scratch}/counts", f"{scratch}/null",
                f"{scratch}/ckpt", max_files_per_trigger=1,
            )
        )
        streaming.refresh_star_table(spark, f"{scratch}/counts", StarTable(spark, f"{scratch}/stars"), initial)

    # Hour 10 lands before hour 9; each run restarts from the checkpoint.
    for name in ["2025-03-24-10.json.gz", "2025-03-24-9.json.gz", "2025-03-25-0.json.gz"]:
        land(lines.where(F.col("file_name") == name), f"{scratch}/landing")
        run()
    run()  # nothing new
    land(lines.where(F.col("file_name") == "2025-03-24-9.json.gz"), f"{scratch}/landing")  # a replay
    run()
    got = dict(StarTable(spark, f"{scratch}/stars").read().collect())
    assert got == {"a/x": 1, "b/y": 1, "c/z": 2, "old/repo": 9}


def test_lake_ingest_stream_equals_batch(spark, scratch):
    lines = landing_lines(spark, extra=[("2025-03-25-0.json.gz", "{oops")])  # made-up bad line
    land(lines, f"{scratch}/landing")
    for _ in range(2):
        streaming.run(
            streaming.lake_ingest_stream(
                spark, f"{scratch}/landing", f"{scratch}/lake", f"{scratch}/rej", f"{scratch}/ckpt", 1
            )
        )
    lake = read_lake(spark, f"{scratch}/lake")
    assert lake.count() == 8  # the file with the bad line gives no rows
    assert [r["file_name"] for r in spark.read.parquet(f"{scratch}/rej").collect()] == ["2025-03-25-0.json.gz"]


def test_lake_streams_rewrite_whole_hours(spark, scratch):
    lines = landing_lines(spark)
    from tidemark.operators import ingest

    events = ingest.lake_rows(ingest.parse_lines(lines))
    lake_path = f"{scratch}/lake"

    def run():
        streaming.run(streaming.activity_stream(spark, lake_path, f"{scratch}/act", f"{scratch}/c1", 1))
        streaming.run(streaming.hourly_type_counts_stream(spark, lake_path, f"{scratch}/htc", f"{scratch}/c2", 1))

    nine = F.col("archive_hour") == dt.datetime(2025, 3, 24, 9)
    write_lake(events.where(~nine), lake_path)
    run()
    write_lake(events.where(nine), lake_path)  # a late hour
    run()
    write_lake(events.where(nine), lake_path)  # a replayed hour
    run()
    lake = read_lake(spark, lake_path)
    activity = read_activity(spark, f"{scratch}/act")
    assert activity.count() == len(EVENTS)
    assert activity.drop("event_date").exceptAll(flatten_events(lake, keep_partitions=True).drop("event_date")).count() == 0
    counts = spark.read.parquet(f"{scratch}/htc").select("archive_hour", "type", "events")
    assert sorted(counts.collect()) == sorted(hourly_event_counts(lake).collect())


def test_watch_counts_stream_reports_stars_without_a_name(spark, scratch):
    nameless = list(EVENTS[0])
    nameless[6] = None  # a made-up star whose repository has no name
    lines = landing_lines(spark, EVENTS[:4] + [tuple(nameless)])
    land(lines, f"{scratch}/landing")
    streaming.run(
        streaming.watch_counts_stream(
            spark, f"{scratch}/landing", f"{scratch}/counts", f"{scratch}/null", f"{scratch}/ckpt"
        )
    )
    report = spark.read.parquet(f"{scratch}/null").collect()
    assert [(r["name"], r["watch_count"]) for r in report] == [(None, 1)]
    published = spark.read.parquet(f"{scratch}/counts").groupBy("name").agg(F.max_by("watch_count", "archive_hour"))
    assert dict(published.collect()) == {"a/x": 3, "b/y": 1}


def test_an_hour_emptied_upstream_reaches_the_lake_streams(spark, scratch):
    from tidemark.operators import ingest

    lake_path, nine = f"{scratch}/lake", F.col("archive_hour") == dt.datetime(2025, 3, 24, 9)
    lines = landing_lines(spark)
    write_lake(ingest.lake_rows(ingest.parse_lines(lines)), lake_path)

    def run():
        streaming.run(streaming.activity_stream(spark, lake_path, f"{scratch}/act", f"{scratch}/c1"))
        streaming.run(streaming.hourly_type_counts_stream(spark, lake_path, f"{scratch}/htc", f"{scratch}/c2"))
        return read_activity(spark, f"{scratch}/act").where(nine).count()

    assert run() > 0
    # The hour's file lands again with nothing in it.
    blank = spark.createDataFrame([("2025-03-24-9.json.gz", "")], "file_name string, line string")
    ingest_lines(blank, lake_path, f"{scratch}/rejected")
    assert read_lake(spark, lake_path).where(nine).count() == 0
    assert run() == 0
    assert spark.read.parquet(f"{scratch}/htc").where(nine).count() == 0
    assert read_activity(spark, f"{scratch}/act").count() == read_lake(spark, lake_path).count() > 0


def test_star_table_without_any_landed_hour_is_the_initial_one(spark, scratch):
    initial = spark.createDataFrame([("a/x", 50)], "name string, watch_count bigint")
    got = streaming.refresh_star_table(spark, f"{scratch}/counts", StarTable(spark, f"{scratch}/stars"), initial)
    assert got.collect() == initial.collect()


def test_refresh_reads_new_hours_only_unless_a_correction_drops_a_name(spark, scratch):
    path, store = f"{scratch}/counts", StarTable(spark, f"{scratch}/stars")
    initial = spark.createDataFrame([("a/x", 50), ("old/repo", 9)], "name string, watch_count bigint")

    def publish(hour, counts):
        rows = spark.createDataFrame(list(counts.items()), "name string, watch_count bigint")
        at = dt.datetime(2025, 3, 24, hour, tzinfo=dt.timezone.utc)
        write_hourly_counts(rows.withColumn("archive_hour", F.lit(at)), path, [f"2025-03-24 {hour:02d}"])

    refreshed = lambda: dict(streaming.refresh_star_table(spark, path, store, initial).collect())
    publish(5, {"a/x": 1, "b/y": 2})
    publish(7, {"a/x": 3, "c/z": 4})
    assert refreshed() == {"a/x": 3, "b/y": 2, "c/z": 4, "old/repo": 9}
    publish(7, {"d/w": 5})  # the corrected hour has neither name any more
    assert refreshed() == {"a/x": 1, "b/y": 2, "d/w": 5, "old/repo": 9}
    [damaged] = Path(path).glob("*05*/*.parquet")
    damaged.write_bytes(b"made up: whoever reads this hour fails")
    publish(6, {"b/y": 6, "d/w": 1})  # late
    publish(8, {"d/w": 8})
    assert refreshed() == {"a/x": 1, "b/y": 6, "d/w": 8, "old/repo": 9}
    version = store.version()
    assert refreshed() == {"a/x": 1, "b/y": 6, "d/w": 8, "old/repo": 9}
    assert store.version() == version
