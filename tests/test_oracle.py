"""Every job with expected-result SQL returns exactly the SQL's rows (and order,
where the report is sorted) on the small scale and on the odd tables."""

import os

import pytest

import oracle
from tidemark.plans import dashboard, growth, ingest, lake_reports, loads, payload_tables, people, star_reports

MODULES = [dashboard, growth, ingest, lake_reports, loads, payload_tables, people, star_reports]
CASES = sorted(
    (
        (m, name[: -len("_SQL")].lower())
        for m in MODULES
        for name in dir(m)
        if name.endswith("_SQL") and hasattr(m, name[: -len("_SQL")].lower())
    ),
    key=lambda case: case[1],
)
SORTED = {
    "most_starred_repos",
    "event_type_distribution",
    "top_actors",
    "top_repos",
    "daily_activity",
    "daily_activity_by_type",
    "month_to_date_activity",
    "repo_activity",
    "watch_leaderboard",
    "leaderboard_head",
    "top_watch_share",
    "bot_activity_share",
    "repo_star_velocity",
    "stars_by_repo_id",
}


def test_every_sql_has_a_job():
    assert len(CASES) >= 35


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_job_matches_expected_sql(spark, data_root, folder_name, module, name, tmp_path):
    folder = os.path.join(data_root, folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {folder_name} tables")
    fn = getattr(module, name)
    kwargs = {"out": str(tmp_path / "out")} if "out" in fn.__code__.co_varnames else {}
    df = fn(spark, folder, **kwargs)
    got = df.collect()
    cols, expected = oracle.run_sql(folder, getattr(module, name.upper() + "_SQL"))
    assert df.columns == cols
    if name in SORTED:
        assert oracle.rows(got) == oracle.rows(expected)
    else:
        assert oracle.unordered(got) == oracle.unordered(expected)
