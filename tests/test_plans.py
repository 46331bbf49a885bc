"""The physical plans are the ones the jobs are designed for."""

import contextlib
import io

import pytest

from tidemark.plans import dashboard, lake_reports, star_reports


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_star_ranking_pushes_the_type_filter_and_prunes_nested_columns(spark, sf001):
    p = plan(lake_reports.most_starred_repos(spark, sf001))
    assert "EqualTo(type,WatchEvent)" in p
    assert "ReadSchema: struct<type:string,repo:struct<name:string>>" in p
    assert "TakeOrderedAndProject" in p
    assert "HashAggregate" in p and "partial_count" in p


def test_date_range_reaches_the_scan(spark, sf001):
    p = plan(dashboard.daily_activity(spark, sf001))
    assert "GreaterThanOrEqual(created_at,2025-03-01" in p
    assert "LessThan(created_at,2025-03-28" in p
    assert "ReadSchema: struct<created_at:timestamp>" in p


def test_top_k_reports_do_not_sort_everything(spark, sf001):
    for df in [
        dashboard.top_actors(spark, sf001),
        dashboard.top_repos(spark, sf001),
        star_reports.watch_leaderboard(spark, sf001),
    ]:
        p = plan(df)
        assert "TakeOrderedAndProject" in p
        assert "Sort [" not in p.split("TakeOrderedAndProject")[1]


@pytest.mark.parametrize(
    "job",
    [
        lake_reports.most_starred_repos,
        lake_reports.flatten_events,
        lake_reports.repo_renames,
        lake_reports.approx_distinct_stargazers,
        dashboard.event_type_distribution,
        dashboard.daily_activity_by_type,
        dashboard.approx_actor_event_quantiles,
        star_reports.latest_watch_counts,
        star_reports.star_replay_by_load,
    ],
)
def test_no_python_in_the_plan(spark, sf001, job):
    p = plan(job(spark, sf001))
    assert "Python" not in p and "ArrowEval" not in p


def test_date_range_prunes_stored_activity_partitions(spark, sf001, tmp_path):
    from tidemark.operators import reports
    from tidemark.operators.flatten import flatten_events
    from tidemark.plans.loads import activity_load

    stored = activity_load(spark, sf001, str(tmp_path / "activity"))
    p = plan(reports.daily_activity(stored, "2025-03-05", "2025-03-06"))
    assert "PartitionFilters: [isnotnull(event_date" in p
    assert "event_date#" in p and "2025-03-05" in p
    # Pruning changes nothing in the result.
    flat = flatten_events(spark.read.parquet(f"{sf001}/event_lake.parquet"))
    expected = reports.daily_activity(flat, "2025-03-05", "2025-03-06").collect()
    assert reports.daily_activity(stored, "2025-03-05", "2025-03-06").collect() == expected
    assert len(expected) == 2
