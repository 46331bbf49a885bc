"""Named tables and full-schema ingest, compared with plain Python over whole tables."""

import datetime as dt
import json
import re

import duckdb
import pytest

from golden import EVENTS, landing_lines, line
from tidemark.plans.full_schema import count_fields, fields_of, full_schema_ingest, ingest_all_fields
from tidemark.plans.warehouse import warehouse_rebuild

ISO = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})")
FOLDERS = ["sf0.01", "odd"]


def good_files(folder):
    """The events of all landed files without a bad line, by archive hour, and the names of the other files."""
    files, bad = {}, set()
    for name, text in duckdb.sql(f"SELECT file_name, line FROM '{folder}/landing_lines.parquet'").fetchall():
        if not text.strip():
            continue
        try:
            event = json.loads(text)
            assert isinstance(event, dict) and ISO.fullmatch(event.get("created_at") or "")
        except (ValueError, AssertionError, TypeError):
            bad.add(name)
            continue
        files.setdefault(name, []).append(event)
    found = []
    for name in files.keys() - bad:
        day, hour = re.search(r"(\d{4}-\d{2}-\d{2})-(\d{1,2})\.json", name).groups()
        found += [(dt.datetime.fromisoformat(day) + dt.timedelta(hours=int(hour)), event) for event in files[name]]
    return found, bad


@pytest.mark.parametrize("name", FOLDERS)
def test_fields_over_time(spark, data_root, name, scratch):
    events, bad = good_files(f"{data_root}/{name}")
    want = {}
    for hour, event in events:
        stack = [((), event)]
        while stack:
            path, value = stack.pop()
            kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
            if path:
                want.setdefault((".".join(path), kind), []).append(hour)
            if isinstance(value, dict):
                stack += [((*path, key), v) for key, v in value.items()]
    got = full_schema_ingest(spark, f"{data_root}/{name}", out=f"{scratch}/out").collect()
    assert {(r[0], r[1]): tuple(r)[2:] for r in got} == {k: (len(h), len(set(h)), min(h), max(h)) for k, h in want.items()}
    assert {r.file_name for r in spark.read.parquet(f"{scratch}/out/rejected_files").collect()} == bad


def test_unknown_nested_fields_keep_their_type(spark, scratch):
    made_up = json.loads(line(EVENTS[0])) | {"new": {"deep": {"n": 7, "a.b": [1, {"x": 2}]}}, "": None}
    lines = landing_lines(spark, EVENTS[1:], extra=[("2025-03-24-9.json.gz", json.dumps(made_up))])
    stored = ingest_all_fields(lines, f"{scratch}/lake", f"{scratch}/rejected")
    row = stored.where("id = '1'").selectExpr("variant_get(event, '$.new.deep.n', 'int') n", "schema_of_variant(event:new) s").first()
    assert row.n == 7 and "deep" in row.s
    assert {("new.deep.n", "number"), ("new.deep.a.b", "array"), ("", "null")} <= fields_of(made_up)
    assert count_fields(stored).where("field = 'new.deep.n' and lines = 1").count() == 1


@pytest.mark.parametrize("name", FOLDERS)
def test_rebuilt_tables(spark, data_root, name, scratch):
    folder = f"{data_root}/{name}"
    rows = duckdb.connect()
    rows.execute("SET TimeZone = 'UTC'")
    sql = f"SELECT id, archive_hour, created_at, type, actor.id, repo.id, repo.name FROM '{folder}/event_lake.parquet'"
    plain = lambda t: t and t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    events = [(r[0], plain(r[1]), plain(r[2]), *r[3:]) for r in rows.execute(sql).fetchall()]
    for hour, e in good_files(folder)[0]:
        created = plain(dt.datetime.fromisoformat(e["created_at"]))
        created = created.replace(microsecond=created.microsecond // 1000 * 1000)
        repo = e.get("repo") or {}
        events.append((e.get("id"), hour, created, e.get("type"), (e.get("actor") or {}).get("id"), repo.get("id"), repo.get("name")))
    first = {}
    for e in events:
        rank = [(v is None, v or 0) if v is None or not isinstance(v, str) else (False, v.encode()) for v in e[1:6]]
        if e[0] is not None and (e[0] not in first or rank < first[e[0]][0]):
            first[e[0]] = (rank, e)
    days = {}
    for _, e in first.values():
        day = days.setdefault(e[2] and e[2].date(), [0, 0, set(), set()])
        day[0] += 1
        day[1] += e[3] == "WatchEvent"
        day[2].add(e[4])
        day[3].add(e[5])
    want = {d: (n, s, len(a - {None}), len(r - {None})) for d, (n, s, a, r) in days.items()}
    for _ in range(2):  # a second run changes nothing
        assert {r[0]: tuple(r)[1:] for r in warehouse_rebuild(spark, folder).collect()} == want
    hours = {}
    for _, e in first.values():
        if e[3] == "WatchEvent" and e[6] is not None:
            hours.setdefault(e[6], {}).setdefault(e[1], []).append(e)
    starred = dict(spark.sql("SELECT name, watch_count FROM warehouse_stars").collect())
    assert starred == {n: len(h[max(h)]) for n, h in hours.items()}
