"""Who works on what: contributors, pull requests, sessions, retention and one-time stargazers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.payload import parsed_payload, payload_elements, payload_number, payload_text
from tidemark.operators.stars import STAR_TYPE

HOUR_MICROS = 3_600_000_000


def repo_contributors(lake: DataFrame) -> DataFrame:
    """Who wrote each repository's pushed commits, by the email address of the author.

    A commit pushed again counts once per repository and author. Elements
    without text in both ``sha`` and ``author.email`` are ignored.
    """
    pushed = lake.where(F.col("type") == "PushEvent").select(
        F.col("repo.id").alias("repo_id"),
        "created_at",
        F.explode(payload_elements(parsed_payload("payload"), "$.commits")).alias("commit"),
    )
    commits = (
        pushed.select(
            "repo_id",
            payload_text(F.col("commit"), "$.author.email").alias("author_email"),
            payload_text(F.col("commit"), "$.sha").alias("sha"),
            "created_at",
        )
        .where("author_email is not null and sha is not null")
        .groupBy("repo_id", "author_email", "sha")
        .agg(F.min("created_at").alias("first"), F.max("created_at").alias("last"))
    )
    return commits.groupBy("repo_id", "author_email").agg(
        F.count("*").alias("commits"), F.min("first").alias("first_pushed_at"), F.max("last").alias("last_pushed_at")
    )


def exact_medians(values: DataFrame, key: str, value: str, width: int) -> DataFrame:
    """``key, median`` of whole numbers, exact and without holding all values of a key in one task.

    Values are counted in ranges of ``width`` first. Only the ranges that hold
    the middle values are then looked at closely. The median of an even number
    of values is the mean of the two in the middle.
    """
    cell = F.floor(F.col(value) / width)
    counted = values.groupBy(key, value).agg(F.count("*").alias("n")).withColumn("cell", cell)
    by_key = Window.partitionBy(key)
    up_to = by_key.orderBy("cell")
    cells = (
        counted.groupBy(key, "cell")
        .agg(F.sum("n").alias("n"))
        .select(key, "cell", "n", F.sum("n").over(up_to).alias("up_to"), F.sum("n").over(by_key).alias("total"))
        .withColumn("low", F.floor((F.col("total") + 1) / 2))
        .withColumn("high", F.floor(F.col("total") / 2) + 1)
    )
    below = F.col("up_to") - F.col("n")
    middle = cells.where((below < F.col("high")) & (F.col("up_to") >= F.col("low"))).select(
        key, "cell", below.alias("below"), "low", "high"
    )
    within = Window.partitionBy(key, "cell").orderBy(value)
    placed = counted.join(middle, [key, "cell"]).withColumn("last", F.col("below") + F.sum("n").over(within))
    first = F.col("last") - F.col("n")
    holds = lambda place: (first < F.col(place)) & (F.col("last") >= F.col(place))
    at = lambda place: F.max(F.when(holds(place), F.col(value)))
    return placed.groupBy(key).agg(((at("low") + at("high")) / 2).alias("median"))


def pull_request_turnaround(lake: DataFrame) -> DataFrame:
    """Per repository: its pull requests, how many are closed, and the median hours from opening to closing.

    A pull request is closed if nothing opened it after it was last closed. Its
    time counts from its first opening to its last closing, if both are known.
    """
    payload = parsed_payload("payload")
    events = (
        lake.where((F.col("type") == "PullRequestEvent") & F.col("repo.id").isNotNull() & F.col("created_at").isNotNull())
        .select(
            F.col("repo.id").alias("repo_id"),
            payload_number(payload, "$.number").alias("number"),
            payload_text(payload, "$.action").alias("action"),
            "created_at",
        )
        .where(F.col("number").isNotNull() & F.col("action").isin("opened", "closed", "reopened"))
    )
    when = lambda *actions: F.when(F.col("action").isin(*actions), F.col("created_at"))
    closed = F.col("closed_at").isNotNull() & (F.col("last_open").isNull() | (F.col("last_open") <= F.col("closed_at")))
    requests = events.groupBy("repo_id", "number").agg(
        F.min(when("opened")).alias("opened_at"),
        F.max(when("closed")).alias("closed_at"),
        F.max(when("opened", "reopened")).alias("last_open"),
    )
    took = F.unix_micros("closed_at") - F.unix_micros("opened_at")
    requests = requests.select("repo_id", closed.alias("closed"), F.when(closed & (took >= 0), took).alias("took"))
    medians = exact_medians(requests.where("took is not null"), "repo_id", "took", HOUR_MICROS)
    counts = requests.groupBy("repo_id").agg(
        F.count("*").alias("pull_requests"), F.count_if("closed").alias("closed"), F.count("took").alias("timed")
    )
    return counts.join(medians, "repo_id", "left").select(
        "repo_id", "pull_requests", "closed", "timed", (F.col("median") / HOUR_MICROS).alias("median_hours")
    )


def actor_sessions(activity: DataFrame, gap_minutes: float = 30) -> DataFrame:
    """Each actor's events in sessions: runs without a pause longer than ``gap_minutes``.

    Copies of a row are one event. The events of an actor are first joined
    within every hour, so a bot with very many of them is spread over tasks,
    and the few pieces that remain are joined across hours.
    """
    gap = int(gap_minutes * 60_000_000)
    later = lambda now, before: F.unix_micros(now) - F.unix_micros(before) > gap
    starts = lambda now, before: F.when(before.isNull() | later(now, before), 1).otherwise(0)
    events = activity.where("created_at is not null").distinct().withColumn("hour", F.date_trunc("hour", "created_at"))
    in_hour = Window.partitionBy("actor_id", "hour").orderBy("created_at")
    parts = (
        events.groupBy("actor_id", "hour", "created_at", "repo_id")
        .agg(F.count("*").alias("events"))
        .withColumn("new", starts(F.col("created_at"), F.lag("created_at").over(in_hour)))
        .withColumn("piece", F.sum("new").over(in_hour))
        .groupBy("actor_id", "hour", "piece", "repo_id")
        .agg(F.sum("events").alias("events"), F.min("created_at").alias("first"), F.max("created_at").alias("last"))
    )
    piece = ["actor_id", "hour", "piece"]
    of_actor = Window.partitionBy("actor_id").orderBy("first")
    pieces = (
        parts.groupBy(*piece)
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("new", starts(F.col("first"), F.lag("last").over(of_actor)))
        .withColumn("session_start", F.last(F.when(F.col("new") == 1, F.col("first")), ignorenulls=True).over(of_actor))
    )
    return (
        parts.join(pieces.select(*piece, "session_start"), piece)
        .groupBy("actor_id", "session_start")
        .agg(
            F.max("last").alias("session_end"),
            F.sum("events").alias("events"),
            F.count_distinct("repo_id").alias("repos"),
        )
    )


def week_of(instant: Column | str) -> Column:
    """The Monday of an instant's week, as a date."""
    return F.to_date(F.date_trunc("week", instant))


def actor_retention(activity: DataFrame) -> DataFrame:
    """How many of the actors first seen in a week are active in it and in every later one."""
    weeks = activity.where("created_at is not null").select("actor_id", week_of("created_at").alias("active_week")).distinct()
    first = F.min("active_week").over(Window.partitionBy("actor_id"))  # one row per actor and week
    counts = weeks.withColumn("cohort_week", first).groupBy("cohort_week", "active_week").agg(F.count("*").alias("actors"))
    size = F.max(F.when(F.col("active_week") == F.col("cohort_week"), F.col("actors"))).over(Window.partitionBy("cohort_week"))
    return counts.select("cohort_week", "active_week", "actors", (F.col("actors") / size).alias("share"))


def single_use_stargazers(lake: DataFrame) -> DataFrame:
    """Per starred repository: its stargazers, and those of them who did nothing but star it.

    Each actor is judged by all of their rows: the kinds of things they did are
    the repositories they starred and, as one more, everything else.
    """
    starred = F.when(F.col("type") == STAR_TYPE, F.col("repo.id"))
    kinds = lake.where("actor.id is not null").select(F.col("actor.id").alias("actor_id"), starred.alias("repo_id")).distinct()
    only = kinds.groupBy("actor_id").agg(F.count("*").alias("kinds"), F.max("repo_id").alias("repo_id"))
    single = only.where("kinds = 1 and repo_id is not null").groupBy("repo_id").agg(F.count("*").alias("single"))
    counts = kinds.where("repo_id is not null").groupBy("repo_id").agg(F.count("*").alias("stargazers"))
    single_use = F.coalesce("single", F.lit(0))
    return counts.join(single, "repo_id", "left").select(
        "repo_id", "stargazers", single_use.alias("single_use"), (single_use / F.col("stargazers")).alias("share")
    )
