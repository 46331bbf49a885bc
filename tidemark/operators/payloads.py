"""The things that event payloads speak of: commits, pull requests, issues, comments and releases."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.payload import parsed_payload, payload_elements, payload_number, payload_text


@dataclass(frozen=True)
class Kind:
    """Where the things of one kind stand in a payload.

    ``event_type`` is the type of the events that name them (``None``: any),
    ``key`` the path of what tells them apart within a repository, ``number``
    whether that is a whole number rather than text, and ``details`` the paths of
    the texts to keep. Paths start at an element of ``each``, if that is given.
    """

    event_type: str | None
    key: str
    number: bool
    details: dict[str, str]
    each: str | None = None


KINDS = {
    "commits": Kind(
        "PushEvent",
        "$.sha",
        False,
        {"message": "$.message", "author_name": "$.author.name", "author_email": "$.author.email"},
        each="$.commits",
    ),
    "pull_requests": Kind(
        "PullRequestEvent",
        "$.number",
        True,
        {"action": "$.action", "title": "$.pull_request.title", "body": "$.pull_request.body", "state": "$.pull_request.state"},
    ),
    "issues": Kind(
        "IssuesEvent",
        "$.number",
        True,
        {"action": "$.action", "title": "$.issue.title", "body": "$.issue.body", "state": "$.issue.state"},
    ),
    "comments": Kind(None, "$.comment.id", True, {"action": "$.action", "body": "$.comment.body"}),
    "releases": Kind("ReleaseEvent", "$.release.tag_name", False, {"action": "$.action", "name": "$.release.name"}),
}


def things(lake: DataFrame, kind: Kind) -> DataFrame:
    """One row per thing of a kind: ``repo_id``, ``key``, its details, and when events first and last named it.

    All details come from one event, the latest with a creation time (then of
    the latest archive hour, then the greatest details, so that a repeated run
    keeps the same). Rows without a repository id, payloads that are no JSON
    object and things without a key of the right type are ignored.
    """
    events = lake.where("repo.id is not null and payload is not null")
    if kind.event_type is not None:
        events = events.where(F.col("type") == kind.event_type)
    body: Column = parsed_payload("payload")
    if kind.each is not None:
        body = F.explode(payload_elements(body, kind.each))
    named = events.select(F.col("repo.id").alias("repo_id"), "created_at", "archive_hour", body.alias("body"))
    key = (payload_number if kind.number else payload_text)(F.col("body"), kind.key)
    texts = [payload_text(F.col("body"), path).alias(name) for name, path in kind.details.items()]
    found = named.select("repo_id", key.alias("key"), "created_at", "archive_hour", *texts).where("key is not null")
    return (
        found.groupBy("repo_id", "key")
        .agg(
            F.max(F.struct("created_at", "archive_hour", *kind.details)).alias("latest"),  # nulls are smallest
            F.min("created_at").alias("first_event_at"),
            F.max("created_at").alias("last_event_at"),
        )
        .select("repo_id", "key", *[F.col("latest")[d].alias(d) for d in kind.details], "first_event_at", "last_event_at")
    )
