"""Parallelism for CPU-heavy stages over few input partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, partitions: int | None) -> DataFrame:
    """``df`` dealt evenly over ``partitions`` tasks, or as it is read when ``None``.

    One gzip archive file is one task, however many cores there are. Whoever
    runs a job over a few large files can spread their lines; a run over many
    files is parallel already and should not pay for the shuffle.
    """
    return df if partitions is None else df.repartition(partitions)
