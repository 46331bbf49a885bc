"""Tables of what payloads speak of. All events are made up for the tests."""

import pytest

from test_people import at, event, utc
from tidemark.operators.payloads import KINDS, things
from tidemark.schemas import LAKE


def test_details_are_those_of_the_latest_event(spark):
    say = lambda number, minutes, title, state="open", repo=5: event(
        "PullRequestEvent", 1, repo, minutes, {"number": number, "pull_request": {"title": title, "state": state}}
    )
    rows = [say(1, 5, "new", "closed"), say(1, 0, "old"), say(1, None, "undated"), say(1, 5, "new", "closed"), say(1, 9, None, repo=6)]
    rows += [say("1", 0, "text"), say(1.5, 0, "part"), say(2, None, "only"), say(3, 0, "no repo", repo=None)]
    rows += [event("PullRequestEvent", 1, 5, 0, p) for p in ("[1]", '{"number": 4', None)] + [event("IssuesEvent", 1, 5, 0, {"number": 7})]
    found = things(spark.createDataFrame(rows, LAKE), KINDS["pull_requests"]).collect()
    got = {(r.repo_id, r.key): (r.title, r.state, utc(r.first_event_at), utc(r.last_event_at)) for r in found}
    assert got == {
        (5, 1): ("new", "closed", at(0), at(5)),
        (5, 2): ("only", "open", None, None),
        (6, 1): (None, "open", at(9), at(9)),
    }


@pytest.mark.parametrize("name,key,other", [("commits", "a", 1), ("comments", 1, "a"), ("releases", "a", 1)])
def test_keys_have_one_type_and_belong_to_a_repository(spark, name, key, other):
    payload = lambda k: {
        "commits": {"commits": [{"sha": k}, {"sha": k}, "text", None]},
        "comments": {"comment": {"id": k}},
        "releases": {"release": {"tag_name": k}},
    }[name]
    kind = KINDS[name].event_type
    rows = [event(kind, 1, r, 0, payload(k)) for r in (5, 5, 6) for k in (key, other)] + [event(kind, 1, 5, 0, {})]
    found = things(spark.createDataFrame(rows, LAKE), KINDS[name]).collect()
    assert sorted((r.repo_id, r.key) for r in found) == [(5, key), (6, key)]
