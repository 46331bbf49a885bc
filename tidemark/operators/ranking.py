"""Ordering helpers: total sorts with a tie-break, top-k, and ranks of small results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def by_count_then_key(measure: str, *keys: str) -> list[Column]:
    """Order by ``measure`` descending, then each key ascending with nulls last."""
    return [F.col(measure).desc()] + [F.col(k).asc_nulls_last() for k in keys]


def sorted_counts(df: DataFrame, measure: str, *keys: str) -> DataFrame:
    """Total sort by a count, highest first, keys breaking ties."""
    return df.orderBy(*by_count_then_key(measure, *keys))


def top_k(df: DataFrame, k: int, measure: str, *keys: str) -> DataFrame:
    """The first ``k`` rows by ``measure`` descending; planned as a top-k
    (``TakeOrderedAndProject``), never a full sort."""
    return sorted_counts(df, measure, *keys).limit(k)


def rank_of_groups(grouped: DataFrame, name: str, order: list[Column]) -> DataFrame:
    """1-based position of each row of a small aggregated result in ``order``.

    For results with one row per value of a key with a few dozen values (event
    types), where a single ordered window is cheapest. Use ``positions`` when
    the row count grows with the data.
    """
    return grouped.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def positions(df: DataFrame, name: str, order: list[Column]) -> DataFrame:
    """1-based position of each row in ``order`` (ties broken arbitrarily),
    without moving all rows into one task.

    The rows are range-partitioned by a global sort and checkpointed, so every
    row keeps its partition; each partition's row count becomes a starting
    offset (one row per partition, broadcast back), and a row's position is its
    offset plus its row number within the partition.
    """
    part = "_position_part"
    offset = "_position_offset"
    ranked = df.orderBy(*order).withColumn(part, F.spark_partition_id()).checkpoint()
    sizes = ranked.groupBy(part).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(part, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias(offset))
    local = F.row_number().over(Window.partitionBy(part).orderBy(*order))
    return (
        ranked.join(F.broadcast(offsets), part)
        .withColumn(name, F.col(offset) + local)
        .drop(part, offset)
    )
