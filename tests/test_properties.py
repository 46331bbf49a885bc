"""Properties of the star semantics over random staged loads, and report
totals that must agree. The staged loads are generated, made up for the tests."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators import reports, stars
from tidemark.operators.filters import filter_date_range
from tidemark.plans import dashboard, star_reports

BASE = dt.datetime(2025, 3, 1)
NAMES = ["a/x", "b/y", "c/z", "d/w"]

staged_rows = st.lists(
    st.tuples(
        st.integers(0, 5),  # archive hour offset
        st.sampled_from(NAMES),
        st.integers(1, 9),  # watch count
        st.integers(0, 8),  # load offset
    ),
    min_size=1,
    max_size=12,
)


def as_batches(spark, rows):
    data = [(BASE + dt.timedelta(hours=h), n, c, BASE + dt.timedelta(hours=h + 1 + lo)) for h, n, c, lo in rows]
    return spark.createDataFrame(data, "archive_hour timestamp, name string, watch_count bigint, loaded_at timestamp")


def fold(rows, key):
    table = {}
    for _, n, c, _ in sorted(rows, key=key):
        table[n] = c
    return table


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=staged_rows)
def test_latest_hour_equals_upserts_folded_in_hour_order(spark, rows):
    got = {r["name"]: r["watch_count"] for r in stars.latest_watch_counts(as_batches(spark, rows)).collect()}
    assert got == fold(rows, key=lambda r: (r[0], r[0] + 1 + r[3], r[2]))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=staged_rows)
def test_replay_equals_upserts_folded_in_load_order(spark, rows):
    empty = spark.createDataFrame([], "name string, watch_count bigint")
    got = dict(stars.replay_by_load(empty, as_batches(spark, rows)).collect())
    assert got == fold(rows, key=lambda r: (r[0] + 1 + r[3], r[2]))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=staged_rows)
def test_upsert_is_idempotent(spark, rows):
    target = spark.createDataFrame([("a/x", 100), ("old", 1)], "name string, watch_count bigint")
    source = stars.latest_watch_counts(as_batches(spark, rows)).select("name", "watch_count")
    once = stars.upsert_star_counts(target, source)
    twice = stars.upsert_star_counts(once, source)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_report_totals_agree(spark, sf001):
    activity = spark.read.parquet(f"{sf001}/dev_activity.parquet")
    start, end = dt.date(2025, 3, 1), dt.date(2025, 3, 27)
    in_range = filter_date_range(activity, start, end).count()
    by_type = reports.event_type_distribution(activity, start, end).agg(F.sum("count")).first()[0]
    by_day = reports.daily_activity(activity, start, end).agg(F.sum("count")).first()[0]
    matrix = reports.daily_type_matrix(activity, start, end).agg(F.sum("count")).first()[0]
    assert in_range == by_type == by_day == matrix
    shares = star_reports.top_watch_share(spark, sf001).agg(F.sum("share")).first()[0]
    assert abs(shares - 1.0) < 1e-9
    top = dashboard.daily_activity_by_type(spark, sf001).agg(F.sum("count")).first()[0]
    first_type = dashboard.event_type_options(spark, sf001).where("position = 1").first()["event_type"]
    assert top == filter_date_range(activity, start, end).where(F.col("event_type") == first_type).count()
