"""A ten-event, three-file fixture whose expected results are worked out by hand.

Every event, login and repository here is made up for the tests.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

# (file, id, type, actor id, login, repo id, repo name, created_at)
EVENTS = [
    ("2025-03-24-9.json.gz", "1", "WatchEvent", 1, "ann", 10, "a/x", "2025-03-24T09:00:00Z"),
    ("2025-03-24-9.json.gz", "2", "WatchEvent", 2, "bob", 10, "a/x", "2025-03-24T09:10:00Z"),
    ("2025-03-24-9.json.gz", "3", "WatchEvent", 2, "bob", 10, "a/x", "2025-03-24T09:20:00Z"),
    ("2025-03-24-9.json.gz", "4", "WatchEvent", 1, "ann", 20, "b/y", "2025-03-24T09:30:00Z"),
    ("2025-03-24-9.json.gz", "5", "PushEvent", 3, "cy", 20, "b/y", "2025-03-24T09:59:59.999Z"),
    ("2025-03-24-10.json.gz", "6", "WatchEvent", 3, "cy", 10, "a/x", "2025-03-24T10:00:00Z"),
    ("2025-03-24-10.json.gz", "7", "WatchEvent", 1, "ann", 30, "c/z", "2025-03-24T10:05:00Z"),
    ("2025-03-24-10.json.gz", "8", "WatchEvent", 2, "bob", 30, "c/z", "2025-03-24T10:06:00Z"),
    ("2025-03-25-0.json.gz", "9", "PushEvent", 1, "ann", 20, "b/y2", "2025-03-25T00:00:00Z"),
    ("2025-03-25-0.json.gz", "10", "IssuesEvent", 4, "dee", 10, "a/x", "2025-03-25T00:30:00Z"),
]


def line(e) -> str:
    _, id_, type_, aid, login, rid, name, created = e
    return json.dumps(
        {
            "id": id_,
            "type": type_,
            "actor": {"id": aid, "login": login, "display_login": login},
            "repo": {"id": rid, "name": name},
            "payload": {"action": "started"},
            "public": True,
            "created_at": created,
        }
    )


def landing_lines(spark: SparkSession, events=EVENTS, extra=()) -> DataFrame:
    rows = [(e[0], line(e)) for e in events] + list(extra)
    return spark.createDataFrame(rows, "file_name string, line string")
