"""Catching up on landed hours, compared with running them one at a time in plain Python."""

import datetime as dt
import json
import re

import duckdb
import pytest

from golden import EVENTS, landing_lines
from tidemark.plans.catch_up import hourly_catch_up
from tidemark.sources import StarTable, read_lake


def one_at_a_time(lines, table, first, last):
    files = {}
    for name, text in lines:
        day, hour = re.search(r"(\d{4}-\d{2}-\d{2})-(\d{1,2})\.json", name).groups()
        files.setdefault(dt.datetime.fromisoformat(day) + dt.timedelta(hours=int(hour)), []).append(text)
    log, hour = [], first
    while hour <= last:
        status, counts = "missing", {}
        if hour in files:
            status = "loaded"
            try:
                for text in filter(str.strip, files[hour]):
                    event = json.loads(text)
                    assert isinstance(event, dict)
                    if event.get("type") == "WatchEvent":
                        name = (event.get("repo") or {}).get("name")
                        assert name is not None
                        counts[name] = counts.get(name, 0) + 1
            except (ValueError, AssertionError):
                status, counts = "failed", {}
        new = len(counts.keys() - table.keys())
        table.update(counts)
        log.append((hour, status, sum(counts.values()), new, len(counts) - new, len(table)))
        hour += dt.timedelta(hours=1)
    return log


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_runs_match_one_at_a_time(spark, data_root, folder, scratch):
    path = f"{data_root}/{folder}"
    lines = duckdb.sql(f"SELECT file_name, line FROM '{path}/landing_lines.parquet'").fetchall()
    table = dict(duckdb.sql(f"SELECT name, watch_count FROM '{path}/repo_stars.parquet'").fetchall())
    want = one_at_a_time(lines, table, dt.datetime(2025, 3, 28), dt.datetime(2025, 3, 30, 23))
    got = hourly_catch_up(spark, path, out=f"{scratch}/run")
    assert [tuple(r) for r in got.collect()] == want
    assert {"loaded", "failed"} <= {r[1] for r in want}
    assert dict(StarTable(spark, f"{scratch}/run/star_table").read().collect()) == table
    reasons = spark.read.parquet(f"{scratch}/run/log").where("reason is not null").count()
    assert reasons == sum(r[1] == "failed" for r in want)


def test_a_blank_file_empties_its_hour_and_a_missing_one_keeps_it(spark, scratch):
    tables = lambda lines, name: lines.write.parquet(f"{scratch}/{name}/landing_lines.parquet")
    tables(landing_lines(spark), "first")
    blank = spark.createDataFrame([("2025-03-24-10.json.gz", "  ")], "file_name string, line string")
    tables(blank, "second")
    for name in ("first", "second"):
        spark.createDataFrame([("old/name", 4)], "name string, watch_count long").write.parquet(f"{scratch}/{name}/repo_stars.parquet")
    span = {"from_hour": "2025-03-24T09:00:00Z", "to_hour": "2025-03-24T10:00:00Z"}
    hourly_catch_up(spark, f"{scratch}/first", **span, out=f"{scratch}/a")
    lake = read_lake(spark, f"{scratch}/a/lake")
    assert lake.count() == sum("03-24-" in e[0] for e in EVENTS)
    got = hourly_catch_up(spark, f"{scratch}/second", **span, out=f"{scratch}/b").collect()
    assert [tuple(r)[1:] for r in got] == [("missing", 0, 0, 0, 1), ("loaded", 0, 0, 0, 1)]
