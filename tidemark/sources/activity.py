"""The activity table: flat events partitioned by ``event_date`` and ``archive_hour``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.schemas import ACTIVITY, ACTIVITY_COLUMNS, ACTIVITY_STORED
from tidemark.sources.lake import read_parquet, replace_hours

PARTITIONS = ["event_date", "archive_hour"]


def write_activity_hours(flat: DataFrame, path: str, hours: list[str] | None = None) -> None:
    """Store flattened events (with ``event_date`` and ``archive_hour``),
    replacing the loaded hours under every date they were stored under. Name
    ``hours`` (``yyyy-MM-dd HH``) when some of them may have no events left. Rows are clustered by event type inside each
    file, so reports filtered to one type skip the other row groups."""
    replace_hours(flat.select(*ACTIVITY_COLUMNS, *PARTITIONS), path, PARTITIONS, hours, cluster_by=["event_type"])


def read_activity(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored, partitioned activity table (empty if never written)."""
    return read_parquet(spark, path, ACTIVITY_STORED)


def append_activity(rows: DataFrame, path: str) -> None:
    """Append rows to a flat activity table without rewriting existing files;
    no de-duplication, so appending the same rows twice stores them twice."""
    rows.select(*ACTIVITY_COLUMNS).write.mode("append").parquet(path)


def read_flat_activity(spark: SparkSession, path: str) -> DataFrame:
    """Read a flat (unpartitioned) activity table."""
    return spark.read.schema(ACTIVITY).parquet(path)


def write_table(df: DataFrame, path: str) -> None:
    """Write a whole table to a new location (fails if it already exists)."""
    df.write.mode("errorifexists").parquet(path)
