"""Identifier expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_id(text: Column | str) -> Column:
    """An event id string as a bigint: null unless it is a plain digit string
    within the 64-bit range (no sign, blanks or other characters)."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("bigint"))
