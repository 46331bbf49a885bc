"""How communities grow: active actors, star milestones, what stargazers do next, and what releases hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import event_date
from tidemark.functions.payload import parsed_payload, payload_elements, payload_text
from tidemark.operators.stars import STAR_TYPE, stars

# Every power of ten that a count can reach.
POWERS_OF_TEN = [10**k for k in range(19)]


def rolling_active_actors(activity: DataFrame, week: int = 7, month: int = 28) -> DataFrame:
    """Exact distinct actors per UTC date, and over the ``week`` and ``month`` dates that end with it.

    A date on which an actor is active keeps them in a window for its length, or
    until their next active date, which takes over. So each actor enters and
    leaves every window without overlaps, and running sums of those changes are
    exact counts: no row is copied to the days that it counts for. Rows without
    an actor or a creation time are ignored; days without events are absent.
    """
    days = activity.where("actor_id is not null and created_at is not null").select(
        "actor_id", event_date("created_at").alias("event_date")
    ).distinct()
    following = F.lead("event_date").over(Window.partitionBy("actor_id").orderBy("event_date"))
    spans = days.withColumn("next", following)
    change = lambda at, d, w, m: F.struct(
        at.alias("event_date"), F.lit(d).alias("day"), F.lit(w).alias("week"), F.lit(m).alias("month")
    )
    leaves = lambda length: F.least(F.date_add("event_date", length), F.col("next"))  # least skips nulls
    changes = spans.select(
        F.inline(F.array(change(F.col("event_date"), 1, 1, 1), change(leaves(week), 0, -1, 0), change(leaves(month), 0, 0, -1)))
    )
    per_day = changes.groupBy("event_date").agg(*[F.sum(c).alias(c) for c in ("day", "week", "month")])
    so_far = Window.partitionBy().orderBy("event_date")  # one row per day
    return (
        per_day.select(
            "event_date",
            F.col("day").alias("day_actors"),
            F.sum("week").over(so_far).alias("week_actors"),
            F.sum("month").over(so_far).alias("month_actors"),
        )
        .where("day_actors > 0")
        .withColumn("stickiness", F.col("day_actors") / F.col("month_actors"))
    )


def star_milestones(lake: DataFrame) -> DataFrame:
    """When each repository reached 1, 10, 100 and every further power of ten of distinct stargazers.

    An actor counts from their earliest star on. Stargazers are counted by hour
    first, and only hours in which a milestone falls are looked at closely, so
    those of a very popular repository are never ordered in one task. Stars
    without a repository id, actor id or creation time are ignored.
    """
    known = F.col("repo.id").isNotNull() & F.col("actor.id").isNotNull() & F.col("created_at").isNotNull()
    first = (
        stars(lake).where(known)
        .groupBy(F.col("repo.id").alias("repo_id"), F.col("actor.id").alias("actor_id"))
        .agg(F.min("created_at").alias("reached_at"))
    )
    instants = first.groupBy("repo_id", "reached_at").agg(F.count("*").alias("n")).withColumn(
        "hour", F.date_trunc("hour", "reached_at")
    )
    reached = lambda before, after: F.filter(F.lit(POWERS_OF_TEN).cast("array<bigint>"), lambda p: (p > before) & (p <= after))
    up_to = F.sum("n").over(Window.partitionBy("repo_id").orderBy("hour"))
    hours = (
        instants.groupBy("repo_id", "hour")
        .agg(F.sum("n").alias("n"))
        .select("repo_id", "hour", (up_to - F.col("n")).alias("before"), up_to.alias("after"))
        .where(F.size(reached(F.col("before"), F.col("after"))) > 0)
    )
    within = F.sum("n").over(Window.partitionBy("repo_id", "hour").orderBy("reached_at"))
    placed = instants.join(hours.drop("after"), ["repo_id", "hour"]).withColumn("after", F.col("before") + within)
    return placed.select(
        "repo_id", F.explode(reached(F.col("after") - F.col("n"), F.col("after"))).alias("milestone"), "reached_at"
    )


def stargazer_conversion(lake: DataFrame) -> DataFrame:
    """Per repository: its stargazers, and those who forked, discussed or contributed after their first star.

    Whether an actor did something later shows in the last time they did it, so
    one aggregate per repository and actor is enough. Rows without a repository
    id, actor id or creation time are ignored.
    """
    last = lambda *types: F.max(F.when(F.col("type").isin(*types), F.col("created_at")))
    pairs = (
        lake.where(F.col("repo.id").isNotNull() & F.col("actor.id").isNotNull() & F.col("created_at").isNotNull())
        .where(F.col("type").isin(STAR_TYPE, "ForkEvent", "IssuesEvent", "IssueCommentEvent", "PullRequestEvent", "PushEvent"))
        .groupBy(F.col("repo.id").alias("repo_id"), F.col("actor.id").alias("actor_id"))
        .agg(
            F.min(F.when(F.col("type") == STAR_TYPE, F.col("created_at"))).alias("starred"),
            last("ForkEvent").alias("forked"),
            last("IssuesEvent", "IssueCommentEvent").alias("discussed"),
            last("PullRequestEvent", "PushEvent").alias("contributed"),
        )
        .where("starred is not null")
    )
    kinds = ("forked", "discussed", "contributed")
    return pairs.groupBy("repo_id").agg(
        F.count("*").alias("stargazers"), *[F.count_if(F.col(k) > F.col("starred")).alias(k) for k in kinds]
    )


def release_contents(lake: DataFrame) -> DataFrame:
    """Per release: the commits pushed since the repository's previous release, and how many people wrote them.

    A release counts from its first event, a commit from its first push.
    Releases at the same instant share their commits. A commit belongs to the
    next release at or after its time: the next one of the same hour, or else the
    first of the next hour with any, so that no task orders all commits of a busy
    repository. Rows without a repository id or creation time, tags and hashes
    that are not text, and payloads that are no JSON object are ignored.
    """
    known = lake.where(F.col("repo.id").isNotNull() & F.col("created_at").isNotNull())
    events = known.select(F.col("repo.id").alias("repo_id"), "type", "created_at", "payload")
    releases = (
        events.where("type = 'ReleaseEvent'")
        .select("repo_id", payload_text(parsed_payload("payload"), "$.release.tag_name").alias("tag_name"), "created_at")
        .where("tag_name is not null")
        .groupBy("repo_id", "tag_name")
        .agg(F.min("created_at").alias("released_at"))
    )
    written = (
        events.where("type = 'PushEvent'")
        .select("repo_id", "created_at", F.explode(payload_elements(parsed_payload("payload"), "$.commits")).alias("commit"))
        .select("repo_id", payload_text(F.col("commit"), "$.sha").alias("sha"), payload_text(F.col("commit"), "$.author.email").alias("email"), "created_at")
        .where("sha is not null")
        .groupBy("repo_id", "sha", "email")
        .agg(F.min("created_at").alias("at"))
        .withColumn("at", F.min("at").over(Window.partitionBy("repo_id", "sha")))
    )
    moments = written.withColumn("release", F.lit(None).cast("timestamp")).unionByName(
        releases.select("repo_id", F.col("released_at").alias("at"), F.col("released_at").alias("release")).distinct(),
        allowMissingColumns=True,
    ).withColumn("hour", F.date_trunc("hour", "at"))
    after = Window.partitionBy("repo_id").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = moments.groupBy("repo_id", "hour").agg(F.min("release").alias("first")).select(
        "repo_id", "hour", F.min("first").over(after).alias("later")
    )
    same_hour = F.min("release").over(Window.partitionBy("repo_id", "hour").orderBy(F.desc("at")))
    contents = (
        moments.withColumn("next", same_hour)
        .where("sha is not null")
        .join(hours, ["repo_id", "hour"])
        .groupBy("repo_id", F.coalesce("next", "later").alias("released_at"))
        .agg(F.count_distinct("sha").alias("commits"), F.count_distinct("email").alias("authors"))
    )
    none = F.lit(0).cast("bigint")
    return releases.join(contents, ["repo_id", "released_at"], "left").select(
        "repo_id", "tag_name", "released_at", F.coalesce("commits", none).alias("commits"), F.coalesce("authors", none).alias("authors")
    )
