"""Landed-line parsing: verdicts, whole-file rejection, quarantine, and a
brute-force comparison with Python's JSON parser over a real table."""

import datetime as dt
import json
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from golden import EVENTS, landing_lines, line
from tidemark.functions import event_id
from tidemark.operators import ingest
from tidemark.operators.ingest import flat_landed
from tidemark.plans.ingest import (
    BadArchiveError,
    MissingArchiveError,
    ingest_lines,
    landing_ingest,
    quarantine_lines,
    run_hourly_star_ingest,
)
from tidemark.sources import StarTable, StarTableError, read_lake


def reasons(spark, *texts):
    df = spark.createDataFrame([("2025-03-24-9.json.gz", t) for t in texts], "file_name string, line string")
    return [r["reason"] for r in ingest.parse_lines(df).collect()]


def test_line_verdicts(spark):
    good = line(EVENTS[0])
    # Deliberately broken lines, made up for the test.
    got = reasons(
        spark,
        good,
        good[:40],
        "[1, 2]",
        '"text"',
        "null",
        good + good,
        good + "," + good,
        "   ",
        good.replace("2025-03-24T09:00:00Z", "2025/03/24 09:00:00"),
        good.replace('"created_at": "2025-03-24T09:00:00Z"', '"created_at": null'),
        good.replace("2025-03-24T09:00:00Z", "2025-03-24T09:00:00.5+08:00"),
    )
    assert got == [
        None,
        "malformed_json",
        "malformed_json",
        "malformed_json",
        "malformed_json",
        "malformed_json",
        "malformed_json",
        None,
        "bad_created_at",
        "bad_created_at",
        None,
    ]


def test_bad_file_is_rejected_whole_and_others_land(spark, scratch):
    broken = ("2025-03-24-10.json.gz", line(EVENTS[5])[:30])  # made-up truncated line
    blank = ("2025-03-25-0.json.gz", "  ")
    lines = landing_lines(spark, extra=[broken, blank])
    rejected = ingest_lines(lines, f"{scratch}/lake", f"{scratch}/rejected")
    assert [r["file_name"] for r in rejected.collect()] == ["2025-03-24-10.json.gz"]
    lake = read_lake(spark, f"{scratch}/lake")
    by_hour = {r["archive_hour"]: r["count"] for r in lake.groupBy("archive_hour").count().collect()}
    assert by_hour == {dt.datetime(2025, 3, 24, 9): 5, dt.datetime(2025, 3, 25, 0): 2}
    # Offsets convert to UTC; strings are kept exactly.
    flat = flat_landed(lake).where(F.col("id") == "5").first()
    assert flat["created_at"] == dt.datetime(2025, 3, 24, 9, 59, 59, 999000)


def test_rerun_replaces_only_its_hour(spark, scratch):
    ingest_lines(landing_lines(spark), f"{scratch}/lake", f"{scratch}/r1")
    nine = [e for e in EVENTS if e[0] == "2025-03-24-9.json.gz"][:2]
    ingest_lines(landing_lines(spark, nine), f"{scratch}/lake", f"{scratch}/r2")
    lake = read_lake(spark, f"{scratch}/lake")
    assert lake.count() == 2 + 3 + 2


def test_quarantine_keeps_good_lines_of_a_bad_file(spark, scratch):
    bad = ("2025-03-24-9.json.gz", "{not json")  # made-up broken line
    q = quarantine_lines(landing_lines(spark, extra=[bad]), f"{scratch}/lake", f"{scratch}/q")
    assert [(r["line"], r["reason"]) for r in q.collect()] == [("{not json", "malformed_json")]
    assert read_lake(spark, f"{scratch}/lake").count() == 10


def test_hourly_run_fails_on_broken_file_and_null_star(spark, scratch):
    store = StarTable(spark, f"{scratch}/stars")
    bad = ("2025-03-24-9.json.gz", "{")  # made-up broken line
    args = (f"{scratch}/lake", f"{scratch}/counts", f"{scratch}/staging", store)
    with pytest.raises(BadArchiveError):
        run_hourly_star_ingest(landing_lines(spark, extra=[bad]), dt.datetime(2025, 3, 24, 9), *args)
    assert store.version() is None
    nameless = list(EVENTS[0])
    nameless[6] = None
    with pytest.raises(StarTableError):
        run_hourly_star_ingest(landing_lines(spark, [tuple(nameless)]), dt.datetime(2025, 3, 24, 9), *args)
    assert store.version() is None


def test_hourly_run_replaces_counts_and_is_idempotent(spark, scratch):
    store = StarTable(spark, f"{scratch}/stars")
    args = (f"{scratch}/lake", f"{scratch}/counts", f"{scratch}/staging", store)
    lines = landing_lines(spark)
    current = spark.createDataFrame([("a/x", 100), ("old/repo", 7)], "name string, watch_count bigint")
    first = run_hourly_star_ingest(lines, dt.datetime(2025, 3, 24, 9), *args, current=current)
    assert dict(first.collect()) == {"a/x": 3, "b/y": 1, "old/repo": 7}
    run_hourly_star_ingest(lines, dt.datetime(2025, 3, 24, 10), *args)
    again = run_hourly_star_ingest(lines, dt.datetime(2025, 3, 24, 10), *args)
    assert dict(again.collect()) == {"a/x": 1, "b/y": 1, "c/z": 2, "old/repo": 7}


def test_hourly_run_without_its_file_changes_nothing(spark, scratch):
    store = StarTable(spark, f"{scratch}/stars")
    args = (f"{scratch}/lake", f"{scratch}/counts", f"{scratch}/staging", store)
    run_hourly_star_ingest(landing_lines(spark), dt.datetime(2025, 3, 24, 9), *args)
    others = landing_lines(spark).where(~F.col("file_name").contains("-9."))
    with pytest.raises(MissingArchiveError):
        run_hourly_star_ingest(others, dt.datetime(2025, 3, 24, 9), *args)
    assert read_lake(spark, f"{scratch}/lake").count() == 5 and store.version() == 1
    blank = spark.createDataFrame([("2025-03-24-9.json.gz", " ")], "file_name string, line string")
    run_hourly_star_ingest(blank, dt.datetime(2025, 3, 24, 9), *args)
    assert read_lake(spark, f"{scratch}/lake").count() == 0


def test_a_time_or_id_that_ends_in_a_line_break_is_refused(spark):
    text = line(EVENTS[0]).replace("09:00:00Z", "09:00:00Z\\n")
    assert reasons(spark, text) == ["bad_created_at"]
    ids = spark.createDataFrame([("123\n",), ("123",)], "id string")
    assert [r[0] for r in ids.select(event_id("id")).collect()] == [None, 123]


ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$")


def python_ingest(path):
    """The lake rows of a landing table, computed line by line in Python."""
    rows, bad = [], set()
    for fn, text in duckdb.sql(f"SELECT file_name, line FROM '{path}'").fetchall():
        if not text.strip():
            continue
        try:
            o = json.loads(text)
            assert isinstance(o, dict)
        except (ValueError, AssertionError):
            bad.add(fn)
            continue
        ca = o.get("created_at")
        if not (isinstance(ca, str) and ISO.match(ca)):
            bad.add(fn)
            continue
        t = dt.datetime.fromisoformat(ca.replace("Z", "+00:00")).astimezone(dt.timezone.utc).replace(tzinfo=None)
        t = t.replace(microsecond=t.microsecond // 1000 * 1000)
        a, r = o.get("actor") or {}, o.get("repo") or {}
        m = re.search(r"(\d{4}-\d{2}-\d{2})-(\d{1,2})\.json", fn)
        hour = dt.datetime.fromisoformat(m.group(1)) + dt.timedelta(hours=int(m.group(2)))
        rows.append((fn, o.get("id"), o.get("type"), a.get("id"), a.get("login"), r.get("id"), r.get("name"), t, hour))
    return sorted((r[1:] for r in rows if r[0] not in bad), key=repr)


def test_landing_ingest_matches_python_parser(spark, sf001, scratch):
    expected = python_ingest(f"{sf001}/landing_lines.parquet")
    got = sorted((tuple(r) for r in landing_ingest(spark, sf001, scratch).collect()), key=repr)
    assert got == expected


def test_all_bad_input_gives_an_empty_lake(spark, scratch):
    lines = spark.createDataFrame([("2025-03-24-9.json.gz", "{")], "file_name string, line string")  # made-up broken line
    ingest_lines(lines, f"{scratch}/lake", f"{scratch}/rejected")
    assert read_lake(spark, f"{scratch}/lake").count() == 0


def test_empty_file_leaves_an_empty_partition(spark, scratch):
    ingest_lines(landing_lines(spark), f"{scratch}/lake", f"{scratch}/r1")
    # The hour-10 file lands again holding only blank lines (made up for the test).
    blank = spark.createDataFrame([("2025-03-24-10.json.gz", ""), ("2025-03-24-10.json.gz", "  ")], "file_name string, line string")
    ingest_lines(blank, f"{scratch}/lake", f"{scratch}/r2")
    lake = read_lake(spark, f"{scratch}/lake")
    by_hour = {r["archive_hour"]: r["count"] for r in lake.groupBy("archive_hour").count().collect()}
    assert by_hour == {dt.datetime(2025, 3, 24, 9): 5, dt.datetime(2025, 3, 25, 0): 2}
    import os

    assert os.path.isdir(f"{scratch}/lake/archive_hour=2025-03-24 10%3A00%3A00")


def test_hourly_run_finds_its_file_under_a_folder(spark, scratch):
    store = StarTable(spark, f"{scratch}/stars")
    lines = landing_lines(spark).withColumn("file_name", F.concat(F.lit("landing/"), "file_name"))
    got = run_hourly_star_ingest(
        lines, dt.datetime(2025, 3, 24, 10), f"{scratch}/lake", f"{scratch}/counts", f"{scratch}/staging", store
    )
    assert dict(got.collect()) == {"c/z": 2, "a/x": 1}
