"""Schemas of the lake, the activity table and the star tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ACTOR = StructType(
    [
        StructField("id", LongType()),
        StructField("login", StringType()),
        StructField("display_login", StringType()),
        StructField("url", StringType()),
    ]
)
REPO = StructType(
    [
        StructField("id", LongType()),
        StructField("name", StringType()),
        StructField("url", StringType()),
    ]
)
ORG = StructType([StructField("id", LongType()), StructField("login", StringType())])

# The nested lake: one row per event per archive file. ``payload`` keeps the
# type-specific body as JSON text.
LAKE = StructType(
    [
        StructField("id", StringType()),
        StructField("type", StringType()),
        StructField("actor", ACTOR),
        StructField("repo", REPO),
        StructField("payload", StringType()),
        StructField("public", BooleanType()),
        StructField("created_at", TimestampType()),
        StructField("org", ORG),
        StructField("archive_hour", TimestampType()),
    ]
)

# A landed archive line as JSON: every field of a good line, so ingest keeps
# all of them. Objects whose shape varies by event type stay JSON text.
RAW_EVENT = StructType(
    [
        StructField("id", StringType()),
        StructField("type", StringType()),
        StructField(
            "actor",
            StructType(
                [
                    StructField("id", LongType()),
                    StructField("login", StringType()),
                    StructField("display_login", StringType()),
                    StructField("gravatar_id", StringType()),
                    StructField("url", StringType()),
                    StructField("avatar_url", StringType()),
                ]
            ),
        ),
        StructField("repo", REPO),
        StructField("payload", StringType()),
        StructField("public", BooleanType()),
        StructField("created_at", StringType()),
        StructField("org", ORG),
        StructField("meta", StringType()),
    ]
)

ACTIVITY_COLUMNS = [
    "event_id",
    "event_type",
    "actor_id",
    "actor_login",
    "repo_id",
    "repo_name",
    "created_at",
]
ACTIVITY = StructType(
    [
        StructField("event_id", LongType()),
        StructField("event_type", StringType()),
        StructField("actor_id", LongType()),
        StructField("actor_login", StringType()),
        StructField("repo_id", LongType()),
        StructField("repo_name", StringType()),
        StructField("created_at", TimestampType()),
    ]
)
# The stored activity table adds its two partition columns.
ACTIVITY_STORED = StructType(
    ACTIVITY.fields
    + [StructField("event_date", DateType()), StructField("archive_hour", TimestampType())]
)

# The star table: one row per repository name, both columns required.
STAR_TABLE = StructType(
    [
        StructField("name", StringType(), nullable=False),
        StructField("watch_count", LongType(), nullable=False),
    ]
)
HOURLY_COUNTS = StructType(
    [
        StructField("name", StringType()),
        StructField("watch_count", LongType()),
        StructField("archive_hour", TimestampType()),
    ]
)
