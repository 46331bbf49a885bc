"""Mixing sources to target weights by Poisson replication.

Every source has a repetition rate: the copies of its documents that the
mixture should hold on average. A document's number of copies is drawn from a
Poisson distribution with that mean, by inverting the distribution at a uniform
number hashed from the document's id and a seed. The draw needs no state, so it
comes out the same in every run, on any partitioning and after a lost task. A
large count is the sum of several smaller ones, since sums of Poisson counts are
Poisson counts again.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import stored, table

_UNIFORM_BITS = 52
LARGEST_MEAN = 16  # of a single draw
COPIES_AT_ONCE = 1000  # copies of one document that one task makes


def uniform(seed: int, *key: Column) -> Column:
    """A number in [0, 1) that depends on the seed and the key only."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 64 - _UNIFORM_BITS) / F.lit(float(1 << _UNIFORM_BITS))


def poisson_distribution(rate: Column) -> Column:
    """P(N <= 0), P(N <= 1), ... for a Poisson count, until the rest is below the resolution of ``uniform``.

    Terms are summed by their logarithms, so large rates don't underflow.
    """
    last = F.ceil(rate + 10 * F.sqrt(rate) + 20).cast("int")
    return F.aggregate(
        F.sequence(F.lit(1), last),
        F.struct((-rate).alias("log_p"), F.array(F.exp(-rate)).alias("up_to")),
        lambda state, k: F.struct(
            (state["log_p"] + F.log(rate / k)).alias("log_p"),
            F.array_append(
                state["up_to"], F.element_at(state["up_to"], -1) + F.exp(state["log_p"] + F.log(rate / k))
            ).alias("up_to"),
        ),
        lambda state: state["up_to"],
    )


def poisson_count(seed: int, key: Column, draws: Column, up_to: Column) -> Column:
    """The sum of ``draws`` Poisson counts with the distribution ``up_to``, which depends on the seed and the key only."""

    def count(i: Column | int) -> Column:
        drawn = F.transform(F.array(uniform(seed, key, i)), lambda u: F.size(F.filter(up_to, lambda p: p <= u)))
        return drawn[0].cast("int")

    many = F.aggregate(F.sequence(F.lit(1), draws), F.lit(0), lambda total, i: total + count(i))
    return F.when(draws == 1, count(F.lit(1))).otherwise(many)


def repetition_rates(
    docs: DataFrame, source_col: str, weights: Mapping[str, float] | None, total: int | None
) -> DataFrame:
    """``source, rate``: mean copies per document so that sources meet their share of ``total`` rows."""
    # Stored, so that Spark knows its size and broadcasts it only when it is small.
    counts = stored(docs.groupBy(F.col(source_col).alias("source")).agg(F.count("*").alias("n")), "sources")
    if weights is None:
        weighted = counts.withColumn("weight", F.lit(1.0))
    else:
        if not all(math.isfinite(w) and w >= 0 for w in weights.values()):
            raise ValueError("weights must be finite and not negative")
        given = docs.sparkSession.createDataFrame(
            [(name, float(weight)) for name, weight in weights.items()], "source string, weight double"
        )
        same = counts["source"].cast("string").eqNullSafe(given["source"])
        weighted = counts.join(given, same, "left").select(
            counts["source"], "n", F.coalesce("weight", F.lit(0.0)).alias("weight")
        )
    all_weights, all_rows = weighted.agg(F.sum("weight"), F.sum("n")).first()
    size = (all_rows or 0) if total is None else total
    rate = F.col("weight") * size / (F.col("n") * (all_weights or 1.0))
    return weighted.select("source", rate.alias("rate"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    total: int | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    copy_col: str = "copy",
) -> DataFrame:
    """Documents replicated so that every source has its target share, in random order.

    ``weights`` maps sources to relative weights; sources it doesn't name get
    none, and by default all weigh the same. ``total`` is the expected number
    of rows, by default that of ``docs``. Returns the columns of ``docs`` and
    ``copy``, which counts a document's copies from 1; it replaces an input
    column of that name. Rows are dealt to partitions by a hash and sorted by
    it there, so every partition is a random sample of the mixture.

    A null source is a source like any other (key ``None`` in ``weights``).
    Rows with equal ids, null ids included, draw the same number of copies.
    Texts of any length, null or empty, are copied as they are.
    """
    rates = repetition_rates(docs, source_col, weights, total).where("rate > 0")
    draws = F.ceil(F.col("rate") / LARGEST_MEAN).cast("int")
    distributions = rates.select(
        F.col("source").alias("of"), draws.alias("draws"), poisson_distribution(F.col("rate") / draws).alias("up_to")
    )
    row = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"))
    drawn = (
        row.join(distributions, F.col("source").eqNullSafe(F.col("of")))
        .select("row", "id", poisson_count(seed, F.col("id"), F.col("draws"), F.col("up_to")).alias("copies"))
        .where("copies > 0")
        .select("row", "id", "copies", F.explode(F.sequence(F.lit(1), "copies", F.lit(COPIES_AT_ONCE))).alias("first"))
    )
    if not rates.where(F.col("rate") > COPIES_AT_ONCE / 2).isEmpty():
        drawn = drawn.repartition("id", "first")  # so that no task makes all copies of a document
    last = F.least(F.col("first") + (COPIES_AT_ONCE - 1), F.col("copies"))
    drawn = drawn.select("row", "id", F.explode(F.sequence("first", last)).alias("copy"))
    kept = [c for c in docs.columns if c.lower() != copy_col.lower()]
    place = F.xxhash64(F.lit(seed), F.lit("place"), F.col("id"), F.col("copy"))
    return (
        drawn.withColumn("place", place)
        .repartition("place")
        .sortWithinPartitions("place")
        .select(*[F.col("row").getField(c).alias(c) for c in kept], F.col("copy").alias(copy_col))
    )


def balanced_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` mixed so that every source has the same expected number of rows."""
    return mix_sources(table(spark, folder, "documents"))
