"""Column expressions, over values made up for the tests."""

import datetime as dt

from tidemark.functions import (
    archive_hour_of_file,
    archive_key,
    event_id,
    is_blank,
    normalized_type,
    parse_iso_instant,
    repo_link,
    repo_url,
    truncate_to_second,
)


def one(spark, col, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("r")).first()["r"]


def test_archive_hour_of_file_reads_unpadded_hours(spark):
    assert one(spark, archive_hour_of_file("v"), "2025-03-29-7.json.gz") == dt.datetime(2025, 3, 29, 7)
    assert one(spark, archive_hour_of_file("v"), "s3://b/landing/2025-03-29-10.json.gz") == dt.datetime(2025, 3, 29, 10)
    assert one(spark, archive_hour_of_file("v"), "2025-03-29-24.json.gz") is None
    assert one(spark, archive_hour_of_file("v"), "notes.txt") is None


def test_archive_key_with_lag(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 25, 1, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    row = df.select(archive_key("t", 2).alias("run"), archive_key("t").alias("key")).first()
    assert row["run"] == "2025-03-24-23"
    assert row["key"] == "2025-03-25-1"


def test_parse_iso_instant_converts_offsets_and_rejects_other_forms(spark):
    assert one(spark, parse_iso_instant("v"), "2025-03-28T09:00:00+08:00") == dt.datetime(2025, 3, 28, 1)
    assert one(spark, parse_iso_instant("v"), "2025-03-28T09:00:00.123456Z") == dt.datetime(2025, 3, 28, 9, 0, 0, 123000)
    assert one(spark, parse_iso_instant("v"), "2025-03-28T09:00:00-05:00") == dt.datetime(2025, 3, 28, 14)
    assert one(spark, parse_iso_instant("v"), "2025/03/29 07:12:03") is None
    assert one(spark, parse_iso_instant("v"), "2025-03-29 07:12:03") is None
    assert one(spark, parse_iso_instant("v"), "2025-02-30T00:00:00Z") is None


def test_truncate_to_second_truncates(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 24, 9, 59, 59, 999000),)], "t timestamp")
    assert df.select(truncate_to_second("t")).first()[0] == dt.datetime(2025, 3, 24, 9, 59, 59)


def test_event_id_accepts_only_plain_digits_in_range(spark):
    assert one(spark, event_id("v"), "30000000000") == 30000000000
    assert one(spark, event_id("v"), "0042") == 42
    for bad in [" 1", "+1", "-1", "1e3", "", "99999999999999999999", "12a"]:
        assert one(spark, event_id("v"), bad) is None


def test_links_escape_and_keep_nulls(spark):
    df = spark.createDataFrame([('a&b/<x>"q"',), ("plain/name",), (None,)], "n string")
    rows = df.select(repo_url("n", "http://site.test/").alias("u")).select(
        "u", repo_link("u", "go").alias("l")
    ).collect()
    assert rows[0]["u"] == 'http://site.test/a&b/<x>"q"'
    assert rows[0]["l"] == '<a href="http://site.test/a&amp;b/&lt;x&gt;&quot;q&quot;" target="_blank">go</a>'
    assert rows[1]["l"] == '<a href="http://site.test/plain/name" target="_blank">go</a>'
    assert rows[2]["u"] is None and rows[2]["l"] is None


def test_blank_and_type_normalization(spark):
    df = spark.createDataFrame([("   ",), ("\t ",), (" x ",)], "v string")
    assert [r[0] for r in df.select(is_blank("v")).collect()] == [True, True, False]
    df = spark.createDataFrame([(" WatchEvent\t",), ("watchevent",)], "v string")
    assert {r[0] for r in df.select(normalized_type("v")).collect()} == {"watchevent"}


def test_a_checkpoint_folder_keeps_the_file_system_spark_found_it_on():
    from tidemark.session import with_file_system

    assert with_file_system("/checkpoints", "hdfs://names:8020/checkpoints/5f1c") == "hdfs://names:8020/checkpoints"
    assert with_file_system("/checkpoints", "file:/checkpoints/5f1c") == "/checkpoints"
    assert with_file_system("s3a://bucket/c", "s3a://bucket/c/5f1c") == "s3a://bucket/c"
    assert with_file_system("/other", "hdfs://names:8020/checkpoints/5f1c") == "/other"
