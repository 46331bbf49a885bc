"""Flattening nested lake events into activity rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import event_date, event_id, truncate_to_second
from tidemark.schemas import ACTIVITY_COLUMNS


def flatten_events(lake: DataFrame, keep_partitions: bool = False) -> DataFrame:
    """Nested events -> the seven activity columns, one row per input row.

    ``event_id`` is the id as a bigint (null unless a plain digit string in the
    64-bit range); actor and repo fields are null when their struct is null;
    ``created_at`` is truncated down to the second. With ``keep_partitions`` the
    stored table's ``event_date`` and ``archive_hour`` columns are added.
    """
    cols = [
        event_id("id").alias("event_id"),
        F.col("type").alias("event_type"),
        F.col("actor.id").alias("actor_id"),
        F.col("actor.login").alias("actor_login"),
        F.col("repo.id").alias("repo_id"),
        F.col("repo.name").alias("repo_name"),
        truncate_to_second("created_at").alias("created_at"),
    ]
    out = lake.select(*cols, "archive_hour") if keep_partitions else lake.select(*cols)
    if keep_partitions:
        out = out.select(*ACTIVITY_COLUMNS, event_date("created_at").alias("event_date"), "archive_hour")
    return out
