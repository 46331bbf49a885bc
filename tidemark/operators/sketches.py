"""Approximate and sketch-based summaries of activity.

Each estimate states its error bound; where an exact distributed plan is as
cheap as a sketch it is used instead, since exact counts meet any bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import event_date
from tidemark.operators.stars import stars

# HyperLogLog++ relative standard deviation for daily distinct actors: 1%, so
# a 5% error is five standard deviations away.
DAILY_ACTORS_RSD = 0.01
# Quantiles of events per actor, and the sketch accuracy (rank error 1/accuracy).
ACTOR_QUANTILES = [0.5, 0.9, 0.99, 0.999]
QUANTILE_ACCURACY = 10_000
# Heavy hitters hold at least this share of all rows.
HEAVY_HITTER_SHARE = 0.01


def distinct_stargazers(lake: DataFrame) -> DataFrame:
    """Distinct non-null actors who starred each repository name.

    Most names have few stargazers while there are many names, so a sketch's
    fixed per-group buffer would cost more than Spark's two-phase distinct
    count: (name, actor) pairs are de-duplicated map-side and shuffled on both
    columns, which also spreads a hot repository across tasks. The count is
    exact.
    """
    return (
        stars(lake)
        .groupBy(F.col("repo.name").alias("repo_name"))
        .agg(F.count_distinct(F.col("actor.id")).cast("double").alias("stargazers"))
    )


def heavy_hitter_repos(activity: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Repository names holding at least ``share`` of all rows, with counts.

    The per-name counts are partial-aggregated before the shuffle; the total is
    their sum as a scalar subquery (not a join), which reuses the same
    aggregate instead of scanning the table again.
    """
    counts = activity.groupBy("repo_name").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    return counts.where(F.col("n") >= total * F.lit(share)).select(
        "repo_name", F.col("n").cast("double").alias("approx_count")
    )


def actor_event_quantiles(
    activity: DataFrame, quantiles: list[float] = ACTOR_QUANTILES, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate quantiles of events per actor from a mergeable
    Greenwald-Khanna sketch (``percentile_approx``); rank error <= 1/accuracy."""
    per_actor = activity.groupBy("actor_id").agg(F.count(F.lit(1)).alias("n"))
    qs = F.array(*[F.lit(q) for q in quantiles])
    est = per_actor.agg(F.percentile_approx("n", qs, accuracy).alias("v"))
    return est.select(
        F.explode(F.arrays_zip(qs.alias("q"), F.col("v").alias("events_per_actor"))).alias("z")
    ).select(F.col("z.q").alias("q"), F.col("z.events_per_actor").cast("double").alias("events_per_actor"))


def daily_distinct_actors(activity: DataFrame, rsd: float = DAILY_ACTORS_RSD) -> DataFrame:
    """Distinct actors per UTC day, estimated with HyperLogLog++."""
    return (
        activity.where(F.col("created_at").isNotNull())
        .groupBy(event_date("created_at").alias("event_date"))
        .agg(F.approx_count_distinct("actor_id", rsd).cast("double").alias("distinct_actors"))
    )
