"""Access to the named tables of a table folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EVENT_LAKE = "event_lake"
LANDING_LINES = "landing_lines"
DEV_ACTIVITY = "dev_activity"
STAR_BATCHES = "star_batches"
REPO_STARS = "repo_stars"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of ``folder`` as Parquet."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
