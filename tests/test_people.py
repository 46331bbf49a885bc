"""Reports about people on odd rows. All accounts, addresses and repositories are made up for the tests."""

import datetime as dt
import json
import random
import statistics

import pytest

from tidemark.operators import people
from tidemark.schemas import ACTIVITY, LAKE

T0 = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def event(kind, actor, repo, minutes, payload=None):
    text = payload if payload is None or isinstance(payload, str) else json.dumps(payload)
    actor = None if actor is None else (actor, f"user{actor}", None, None)
    repo = None if repo is None else (repo, f"o/r{repo}", None)
    return ("1", kind, actor, repo, text, True, None if minutes is None else at(minutes), None, T0)


def utc(value):
    return value and value.astimezone(dt.timezone.utc)


def test_only_commits_with_text_in_both_keys_count(spark):
    commit = lambda sha, email: {"sha": sha, "author": {"email": email}}
    rows = [
        event("PushEvent", 1, 5, 10, {"commits": [commit("a", "x@t"), commit("b", "x@t"), commit(7, "x@t"), commit("c", 7), "text", {"sha": "d"}]}),
        event("PushEvent", 1, 5, 30, {"commits": [commit("a", "x@t"), commit("a", "X@t")]}),
        event("PushEvent", 2, None, None, {"commits": [commit("a", "")]}),
        event("PushEvent", 2, 5, 40, {"commits": {"sha": "a"}}),
        event("PushEvent", 2, 5, 40, "[1]"),
        event("PushEvent", 2, 5, 40, '{"commits": [{"sha'),
        event("PushEvent", 2, 5, 40, None),
        event("pushevent", 2, 5, 40, {"commits": [commit("z", "x@t")]}),
    ]
    got = {(r[0], r[1]): (r[2], utc(r[3]), utc(r[4])) for r in people.repo_contributors(spark.createDataFrame(rows, LAKE)).collect()}
    assert got == {(5, "x@t"): (2, at(10), at(30)), (5, "X@t"): (1, at(30), at(30)), (None, ""): (1, None, None)}


def test_pull_requests_follow_their_last_state(spark):
    say = lambda number, action, minutes, repo=5: event("PullRequestEvent", 1, repo, minutes, {"number": number, "action": action})
    rows = [say(1, "opened", 0), say(1, "closed", 60), say(1, "closed", 60)]
    rows += [say(2, "opened", 0), say(2, "closed", 60), say(2, "reopened", 61)]
    rows += [say(3, "closed", 5), say(4, "opened", 0), say(4, "closed", 240), say(5, "opened", 9), say(5, "closed", 9)]
    rows += [say("6", "opened", 0), say(7.5, "opened", 0), say(8, "edited", 0), say(9, "opened", None), say(9, "opened", 0, 6)]
    got = {r[0]: tuple(r)[1:] for r in people.pull_request_turnaround(spark.createDataFrame(rows, LAKE)).collect()}
    assert got == {5: (5, 4, 3, 1.0), 6: (1, 0, 0, None)}


@pytest.mark.parametrize("width", [1, 10, 10**6])
def test_medians_are_exact_for_any_width(spark, width):
    draw = random.Random(width)
    values = {k: [draw.randrange(200) for _ in range(n)] for k, n in enumerate([1, 2, 3, 50, 51, 400])}
    rows = [(k, v) for k, found in values.items() for v in found]
    got = dict(people.exact_medians(spark.createDataFrame(rows, "k long, v long"), "k", "v", width).collect())
    assert got == {k: statistics.median(found) for k, found in values.items()}


def test_sessions_end_after_the_gap_only(spark):
    row = lambda actor, minutes, repo=1, n=1: (n, "PushEvent", actor, None, repo, None, None if minutes is None else at(minutes))
    rows = [row(1, 0), row(1, 30, 2), row(1, 59, None), row(1, 61, 2), row(1, 92), row(1, None), row(2, 1430), row(2, 1445, n=1), row(2, 1445, n=2), row(2, 1445, n=2)]
    activity = spark.createDataFrame(rows, ACTIVITY)
    got = sorted((r[0], utc(r[1]), utc(r[2]), r[3], r[4]) for r in people.actor_sessions(activity).collect())
    assert got == [(1, at(0), at(61), 4, 2), (1, at(92), at(92), 1, 1), (2, at(1430), at(1445), 3, 1)]
    assert people.actor_sessions(activity, gap_minutes=31).where("actor_id = 1").count() == 1
    assert people.actor_sessions(activity.limit(0)).count() == 0


def test_any_other_event_rules_a_single_use_account_out(spark):
    rows = [event("WatchEvent", a, 5, a) for a in (1, 1, 2, 3, 4, 6)]
    rows += [event("PushEvent", 2, 5, 9), event("WatchEvent", 3, 6, 9), event(None, 4, 5, 9), event("WatchEvent", None, 5, 9), event("WatchEvent", 6, None, 9)]
    got = {r[0]: tuple(r)[1:] for r in people.single_use_stargazers(spark.createDataFrame(rows, LAKE)).collect()}
    assert got == {5: (5, 1, 0.2), 6: (1, 0, 0.0)}


def test_cohorts_start_on_monday(spark):
    days = [(1, -1), (1, 0), (1, 0), (1, 14), (2, 6), (2, 7), (3, None)]
    rows = [(1, None, a, None, None, None, None if d is None else T0 + dt.timedelta(days=d)) for a, d in days]
    got = {(str(r[0]), str(r[1])): (r[2], r[3]) for r in people.actor_retention(spark.createDataFrame(rows, ACTIVITY)).collect()}
    first, second = "2025-02-24", "2025-03-03"
    assert got == {(first, first): (1, 1.0), (first, second): (1, 1.0), (first, "2025-03-17"): (1, 1.0), (second, second): (1, 1.0), (second, "2025-03-10"): (1, 1.0)}
