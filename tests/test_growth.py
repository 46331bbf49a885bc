"""Growth reports on odd rows. All accounts and repositories are made up for the tests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from test_people import at, event, utc
from tidemark.operators import growth, stars
from tidemark.schemas import ACTIVITY, LAKE


def test_windows_count_an_actor_once_however_often_they_return(spark):
    draw = random.Random(5)
    # Ten actors on random days, with a pause of two months in which nobody is active.
    seen = {(draw.randrange(10), draw.choice([draw.randrange(40), 100 + draw.randrange(9)])) for _ in range(70)}
    rows = [(1, None, a, None, None, None, at(1440 * d + draw.randrange(1440))) for a, d in seen for _ in range(2)]
    rows += [(1, None, 3, None, None, None, None), (1, None, None, None, None, None, at(0))]
    got = {r[0]: tuple(r)[1:4] for r in growth.rolling_active_actors(spark.createDataFrame(rows, ACTIVITY)).collect()}
    active = lambda day, length: len({a for a, d in seen if day - length < d <= day})
    assert got == {(at(0) + dt.timedelta(days=d)).date(): (active(d, 1), active(d, 7), active(d, 28)) for d in {d for _, d in seen}}


def test_stars_at_one_instant_reach_two_milestones(spark):
    rows = [event("WatchEvent", a, 5, 7) for a in range(10)] + [event("WatchEvent", 3, 5, 90)]
    rows += [event("WatchEvent", a, 6, 60 * a) for a in range(9)] + [event("WatchEvent", 8, 6, 9000)]
    rows += [event("WatchEvent", 11, 6, None), event("WatchEvent", None, 6, 1), event("watchevent", 12, 6, 1), event("WatchEvent", 1, None, 1)]
    got = sorted((r[0], r[1], utc(r[2])) for r in growth.star_milestones(spark.createDataFrame(rows, LAKE)).collect())
    assert got == [(5, 1, at(7)), (5, 10, at(7)), (6, 1, at(0))]


def test_only_what_follows_the_first_star_converts(spark):
    rows = [event("ForkEvent", 1, 5, 10), event("WatchEvent", 1, 5, 10), event("WatchEvent", 1, 5, 20), event("PushEvent", 1, 5, 15)]
    rows += [event("WatchEvent", 2, 5, 0), event("ForkEvent", 2, 6, 9), event("IssuesEvent", 2, 5, 9), event("IssuesEvent", 3, 5, 9)]
    got = [tuple(r) for r in growth.stargazer_conversion(spark.createDataFrame(rows, LAKE)).collect()]
    assert got == [(5, 2, 0, 1, 1)]


def test_commits_belong_to_the_next_release(spark):
    push = lambda minutes, *shas, email="a@t", repo=5: event(
        "PushEvent", 1, repo, minutes, {"commits": [{"sha": s, "author": {"email": email}} for s in shas]}
    )
    release = lambda minutes, tag, repo=5: event("ReleaseEvent", 1, repo, minutes, {"release": {"tag_name": tag}})
    rows = [push(0, "a", "b"), push(10, "c", email=None), push(11, "d"), push(300, "a", email="b@t"), push(900, "late"), push(5, "x", 7, repo=6)]
    rows += [release(10, "v1"), release(50, "v1"), release(400, "v2"), release(400, "v2b"), release(401, "v3"), release(1, 8), release(4, "w", 6)]
    got = {(r[0], r[1]): (utc(r[2]), r[3], r[4]) for r in growth.release_contents(spark.createDataFrame(rows, LAKE)).collect()}
    assert got == {
        (5, "v1"): (at(10), 3, 2),  # the second author of a commit counts with the commit
        (5, "v2"): (at(400), 1, 1),
        (5, "v2b"): (at(400), 1, 1),
        (5, "v3"): (at(401), 0, 0),
        (6, "w"): (at(4), 0, 0),
    }


def test_audit_takes_the_latest_load(spark):
    lake = spark.createDataFrame([event("WatchEvent", 1, r, 0) for r in (1, 1, 2, 3, None)], LAKE)
    hour = lake.first().archive_hour
    counts = [("o/r1", 9, 1), ("o/r1", 2, 2), ("o/r1", 1, 2), ("o/r2", 1, 1), ("o/r2", 4, 2), ("o/r4", 1, 1), (None, 7, 1)]
    staged = spark.createDataFrame([(hour, *c) for c in counts], "archive_hour timestamp, name string, watch_count bigint, loaded_at int")
    staged = staged.withColumn("loaded_at", F.timestamp_seconds("loaded_at"))
    got = sorted(tuple(r)[1:] for r in stars.star_count_audit(lake, staged).collect())
    assert got == [("o/r2", 1, 4, "wrong"), ("o/r3", 1, None, "lost"), ("o/r4", None, 1, "invented")]
