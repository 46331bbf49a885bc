"""Shared setup for the jobs: session settings and table access."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidemark import tables
from tidemark.session import configure

# Default reporting window of the activity dashboard: the warehouse month
# (2025-03-01 through 2025-03-27, the days already loaded).
DEFAULT_START = dt.date(2025, 3, 1)
DEFAULT_END = dt.date(2025, 3, 27)
# Default as-of instants of the trailing-window and month-to-date reports.
DEFAULT_AS_OF = dt.datetime(2025, 3, 28, tzinfo=dt.timezone.utc)
DEFAULT_MONTH_AS_OF = dt.date(2025, 3, 20)
DEFAULT_TRAILING_DAYS = 30
# Default span checked for missing archive hours.
DEFAULT_SPAN = (
    dt.datetime(2025, 3, 1, 0, tzinfo=dt.timezone.utc),
    dt.datetime(2025, 3, 30, 23, tzinfo=dt.timezone.utc),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Configure the session for UTC work and read one table of ``folder``."""
    configure(spark)
    return tables.read_table(spark, folder, name)


def activity(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, tables.DEV_ACTIVITY)


def lake(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, tables.EVENT_LAKE)


def landing(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, tables.LANDING_LINES)


def batches(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, tables.STAR_BATCHES)


def star_table(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, tables.REPO_STARS)
