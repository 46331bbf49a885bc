"""Merging event batches: the activity upsert by event id, and unions of
batches whose nested schemas differ."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.schemas import ACTIVITY_COLUMNS

_VALUES = [c for c in ACTIVITY_COLUMNS if c != "event_id"]


def merge_activity(existing: DataFrame, incoming: DataFrame, order_col: str = "archive_hour") -> DataFrame:
    """Upsert ``incoming`` flat events into ``existing`` by ``event_id``.

    One row per non-null id in either input: an id present in ``incoming``
    takes its row with the greatest ``order_col`` (the latest file it arrived
    in); other ids keep one of their ``existing`` rows. Rows with a null id are
    dropped. Both sides are reduced to one row per id by aggregation (partial
    aggregates absorb repeated rows), and the anti join reuses that hash
    partitioning on ``event_id``.
    """
    latest = (
        incoming.where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(F.max_by(F.struct(*_VALUES), F.col(order_col)).alias("r"))
        .select("event_id", *[F.col("r." + c).alias(c) for c in _VALUES])
    )
    kept = (
        existing.where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(F.any_value(F.struct(*_VALUES)).alias("r"))
        .select("event_id", *[F.col("r." + c).alias(c) for c in _VALUES])
        .join(latest.select("event_id"), "event_id", "left_anti")
    )
    return latest.unionByName(kept)


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union all batches by column and nested field name, keeping duplicates;
    fields a batch lacks become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)
