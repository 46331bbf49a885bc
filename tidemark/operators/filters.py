"""Row filters shared by the reports: event type, date range, trailing days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import as_date, in_date_range, month_to_date, since_days


def filter_event_type(df: DataFrame, event_type: str, column: str = "event_type") -> DataFrame:
    """Rows whose type equals ``event_type`` exactly (case and blanks matter)."""
    return df.where(F.col(column) == F.lit(event_type))


def filter_date_range(
    df: DataFrame, start: dt.date | str, end: dt.date | str, column: str = "created_at"
) -> DataFrame:
    """Rows whose UTC calendar date lies in ``[start, end]``, both ends included.

    On the stored activity table, whose ``event_date`` partition column is the
    UTC date of ``created_at``, the same range is also put on ``event_date``,
    so only the range's partition folders are listed and read.
    """
    out = df.where(in_date_range(column, start, end))
    if column == "created_at" and "event_date" in df.columns:
        out = out.where(F.col("event_date").between(F.lit(as_date(start)), F.lit(as_date(end))))
    return out


def filter_trailing_days(
    df: DataFrame, as_of: dt.datetime | str, days: int, column: str = "created_at"
) -> DataFrame:
    """Rows at or after ``as_of`` minus ``days`` days, with no upper bound."""
    return df.where(since_days(column, as_of, days))


def filter_month_to_date(df: DataFrame, as_of: dt.date | str, column: str = "created_at") -> DataFrame:
    """Rows from the first day of ``as_of``'s month through ``as_of``."""
    start, end = month_to_date(as_of)
    return filter_date_range(df, start, end, column)
