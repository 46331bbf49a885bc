"""Writers: partition replacement, truncate-and-load, append and tolerant scans."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.operators import stars
from tidemark.operators.flatten import flatten_events
from tidemark.schemas import LAKE
from tidemark.sources import (
    append_activity,
    load_staging,
    read_flat_activity,
    read_hourly_counts,
    read_lake,
    tolerant_scan,
    write_hourly_counts,
    write_lake,
)


def lake_of(spark, folder):
    return spark.read.parquet(f"{folder}/event_lake.parquet").select(*LAKE.fieldNames())


def test_lake_rewrite_replaces_only_its_hours(spark, sf001, scratch):
    lake = lake_of(spark, sf001)
    write_lake(lake, scratch)
    first = lake.agg(F.min("archive_hour")).first()[0]
    write_lake(lake.where(F.col("archive_hour") == first), scratch)
    back = read_lake(spark, scratch)
    assert back.count() == lake.count()
    assert back.exceptAll(lake).count() == 0 and lake.exceptAll(back).count() == 0


def test_hourly_counts_rerun_never_doubles(spark, sf001, scratch):
    lake = lake_of(spark, sf001)
    counts = stars.watch_counts(lake)
    write_hourly_counts(counts, scratch)
    write_hourly_counts(counts, scratch)
    back = read_hourly_counts(spark, scratch)
    assert back.count() == counts.count()
    assert back.groupBy("archive_hour", "name").count().where("count > 1").count() == 0


def test_staging_is_truncated_by_each_load(spark, scratch):
    first = spark.createDataFrame([("a", 1), ("b", 2)], "name string, watch_count bigint")
    second = spark.createDataFrame([("c", 3), (None, 3), ("c", 3)], "name string, watch_count bigint")
    load_staging(first, scratch)
    assert sorted(load_staging(second, scratch).collect(), key=repr) == sorted(second.collect(), key=repr)


def test_append_adds_rows_again(spark, sf001, scratch):
    flat = flatten_events(lake_of(spark, sf001))
    append_activity(flat, scratch)
    append_activity(flat, scratch)
    assert read_flat_activity(spark, scratch).count() == 2 * flat.count()


def test_tolerant_scan_reports_only_unreadable_files(spark, sf001, scratch):
    lake = lake_of(spark, sf001)
    root = f"{scratch}/lake"
    lake.repartition("archive_hour").write.partitionBy("archive_hour").parquet(root)
    with open(f"{root}/junk.parquet", "wb") as f:
        f.write(b"bytes made up for the test, not parquet")
    # A healthy file with no rows must not be reported.
    spark.createDataFrame([], "id string").write.mode("append").parquet(f"{root}/archive_hour=2025-03-31 00%3A00%3A00")
    rows, skipped = tolerant_scan(spark, root, LAKE)
    assert [r["file_name"] for r in skipped.collect()] == ["junk.parquet"]
    assert rows.count() == lake.count()
    assert rows.where(F.col("archive_hour") == dt.datetime(2025, 3, 1)).count() > 0


def test_hot_hour_is_split_across_tasks(spark, scratch):
    import glob

    from tidemark.session import session_conf

    # A third of the rows fall in one hour (made-up rows).
    hot = dt.datetime(2025, 3, 2, 5)
    rows = spark.range(30_000).select(
        F.col("id").cast("string").alias("id"),
        F.when(F.col("id") % 3 == 0, F.lit(hot))
        .otherwise(F.lit(dt.datetime(2025, 3, 1)) + F.make_dt_interval(F.lit(0), (F.col("id") % 48).cast("int")))
        .alias("archive_hour"),
        F.concat(*[F.sha2(F.concat(F.col("id").cast("string"), F.lit(str(i))), 256) for i in range(4)]).alias("payload"),
    )
    with session_conf(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}):
        write_lake(rows, scratch)
    hot_files = glob.glob(f"{scratch}/archive_hour=2025-03-02 05%3A00%3A00/*.parquet")
    assert len(hot_files) > 1
    back = spark.read.parquet(scratch)
    assert back.count() == 30_000
    assert back.where(F.col("archive_hour") == hot).count() == rows.where(F.col("archive_hour") == hot).count()


def test_lake_files_are_clustered_by_type(spark, sf001, scratch):
    import glob

    import pyarrow.parquet as pq

    write_lake(lake_of(spark, sf001), scratch)
    for f in glob.glob(f"{scratch}/*/*.parquet")[:20]:
        types = pq.read_table(f, columns=["type"]).column("type").to_pylist()
        present = [t for t in types if t is not None]
        assert present == sorted(present)
