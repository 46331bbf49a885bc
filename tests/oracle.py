"""Compare a DataFrame with DuckDB running expected-result SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["event_lake", "landing_lines", "dev_activity", "star_batches", "repo_stars"]


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    return v


def rows(records) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in records]


def unordered(records) -> list[tuple]:
    return sorted(rows(records), key=lambda r: tuple((x is None, repr(x)) for x in r))


def run_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = connect(folder)
    got = con.execute(sql).fetchall()
    return [d[0] for d in con.description], got
