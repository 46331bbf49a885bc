"""Upkeep of stored tables: erasing accounts and merging small files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root, scratch_path, session_conf
from tidemark.sources.lake import file_path, write_partitions

REPORT = "table_name string, day date, erased bigint, kept bigint"

# A list of up to this many ids is sent to every task; for a longer one, the tables' rows are shuffled by actor.
MOST_SENT_IDS = 1_000_000
# Partitions that a task writes side by side; only if it meets more does it sort its rows.
OPEN_PARTITIONS = 200


class UpkeepError(RuntimeError):
    """A rewritten table doesn't hold what it should."""


@dataclass(frozen=True)
class StoredEvents:
    """A partitioned table of events: where it is, who acted, and how its files are laid out.

    The first of ``partitions`` is an instant or a date; whatever shares its value is rewritten together.
    """

    name: str
    path: str
    actor: str
    partitions: tuple[str, ...]
    compression: str = "snappy"


def stored_lake(path: str) -> StoredEvents:
    """The lake as ``write_lake`` stores it."""
    return StoredEvents("event_lake", path, "actor.id", ("archive_hour",), "gzip")


def read_every_field(spark: SparkSession, path: str) -> DataFrame | None:
    """The table with the fields of all of its files; ``None`` if it has no files."""
    try:
        return spark.read.option("mergeSchema", "true").parquet(path)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def erase_actors(spark: SparkSession, tables: list[StoredEvents], actor_ids: DataFrame) -> DataFrame:
    """Remove every row of the given actors from stored tables; returns what went.

    ``actor_ids`` has one column of ids; nulls and repeats in it change nothing,
    and rows without an actor stay. Only partitions with such rows are rewritten.
    Returns ``table_name, day, erased, kept``, one row per table and UTC day that
    lost rows, ``kept`` being the rows of that day that stay. Running it again
    erases nothing.
    """
    checkpoint_root(spark)
    ids = actor_ids.select(F.col(actor_ids.columns[0]).alias("erased_id")).where("erased_id is not null").distinct()
    ids = ids.checkpoint()
    in_place = ids.count() <= MOST_SENT_IDS
    report = spark.createDataFrame([], REPORT)
    for table in tables:
        went = _erase(spark, table, F.broadcast(ids) if in_place else ids, in_place)
        if went is not None:
            report = report.unionByName(went.select(F.lit(table.name).alias("table_name"), "day", "erased", "kept"))
    return report


def _erase(spark: SparkSession, table: StoredEvents, ids: DataFrame, in_place: bool) -> DataFrame | None:
    """Rewrite the partitions of one table that hold rows of ``ids``.

    The rows that stay are written to a scratch folder and counted before they
    replace anything, so a run that is stopped while it replaces partitions can
    be mended from there. ``in_place`` says that joining ``ids`` leaves rows in
    the order of their files.
    """
    stored = read_every_field(spark, table.path)
    if stored is None:
        return None
    first, *_ = table.partitions
    folder = F.regexp_replace(file_path(), "/[^/]*$", "")
    rows = stored.select(F.col(table.actor).alias("actor_id"), F.col(first).alias("part"), folder.alias("folder"))
    counts = (  # one row per partition
        rows.join(ids, F.col("actor_id") == F.col("erased_id"), "left")
        .groupBy("part", "folder")
        .agg(F.count("erased_id").alias("erased"), F.count_if(F.col("erased_id").isNull()).alias("kept"))
        .checkpoint()
    )
    hit = counts.groupBy("part").agg(F.sum("erased").alias("erased"), F.sum("kept").alias("kept")).where("erased > 0").collect()
    if hit:
        values = [r.part for r in hit if r.part is not None]
        touched = F.col(first).isin(values)
        if len(values) < len(hit):
            touched = touched | F.col(first).isNull()
        staying = stored.where(touched).join(ids, F.col(table.actor) == F.col("erased_id"), "left_anti")
        scratch = scratch_path(spark, f"erasure-{table.name}")
        staying.write.parquet(scratch)
        staged = spark.read.schema(staying.schema).parquet(scratch)
        if staged.count() != sum(r.kept for r in hit):
            raise UpkeepError(f"{table.name} changed while accounts were being erased from it; nothing was replaced")
        if in_place:
            _write_in_order(staged, table)
        else:
            write_partitions(staged, table.path, list(table.partitions), table.compression, ["type", "event_type"])
        empty = spark.createDataFrame([], stored.drop(*table.partitions).schema)
        for r in counts.where("erased > 0 and kept = 0").select("folder").collect():
            empty.coalesce(1).write.mode("overwrite").parquet(r.folder)
        after = spark.read.schema(stored.schema).parquet(table.path)
        if not after.join(ids, F.col(table.actor) == F.col("erased_id"), "left_semi").isEmpty():
            raise UpkeepError(f"{table.name} still holds rows of erased accounts")
    by_day = counts.groupBy(F.to_date("part").alias("day"))
    return by_day.agg(F.sum("erased").alias("erased"), F.sum("kept").alias("kept")).where("erased > 0")


def _write_in_order(rows: DataFrame, table: StoredEvents) -> None:
    """Replace the partitions that ``rows`` has rows of, without a shuffle.

    The rows lie in the order of the files they came from, so a task meets few
    partitions, and the new files are about as many and as sorted as the old.
    """
    with session_conf(rows.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": str(OPEN_PARTITIONS)}):
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", table.compression)
            .partitionBy(*table.partitions)
            .parquet(table.path)
        )


def compact_lake(spark: SparkSession, lake_path: str, new_path: str, max_rows: int = 1_000_000) -> DataFrame:
    """Store a lake anew with few large files per day; returns what was merged.

    The new lake is partitioned by ``archive_day``, the UTC date of
    ``archive_hour``, which stays a column. No file holds more than ``max_rows``
    rows, and a day has fewer than twice the files that it needs. Both lakes are
    read in full and compared by the number of rows and a sum of row hashes per
    day; ``UpkeepError`` is raised if they differ. The old lake is left as it is,
    for its keeper to remove. Returns ``day, events, files_before, files_after``.
    """
    checkpoint_root(spark)
    old = read_every_field(spark, lake_path)
    if old is None:
        return spark.createDataFrame([], "day date, events bigint, files_before bigint, files_after bigint")
    columns = old.columns
    before = _files_by_day(old, columns).checkpoint()
    day = F.to_date("archive_hour")
    needs = before.select(F.col("day").alias("of_day"), F.ceil(F.col("events") / max_rows).alias("files"))
    # Rows are dealt in turn to as many shares as the day needs files, so shares are even whatever the rows hold.
    dealt = old.withColumn("archive_day", day).join(F.broadcast(needs), F.col("archive_day").eqNullSafe(F.col("of_day")))
    shares = dealt.withColumn("share", F.pmod(F.monotonically_increasing_id(), "files")).repartition("archive_day", "share")
    (
        shares.select(*columns, "archive_day")
        .sortWithinPartitions("archive_day", "archive_hour", "type")
        .write.option("maxRecordsPerFile", max_rows)
        .option("compression", "gzip")
        .partitionBy("archive_day")
        .parquet(new_path)
    )
    new = spark.read.schema(old.schema).parquet(new_path)
    after = _files_by_day(new, columns).checkpoint()
    both = before.alias("b").join(after.alias("a"), F.col("b.day").eqNullSafe(F.col("a.day")), "full_outer")
    same = F.col("b.events").eqNullSafe(F.col("a.events")) & F.col("b.content").eqNullSafe(F.col("a.content"))
    if not both.where(~same).isEmpty():
        raise UpkeepError(f"the compacted lake at {new_path} differs from the one at {lake_path}")
    return both.select("b.day", "b.events", F.col("b.files").alias("files_before"), F.col("a.files").alias("files_after"))


def _files_by_day(lake: DataFrame, columns: list[str]) -> DataFrame:
    """Per UTC day: rows, files, and a sum of row hashes, which doesn't depend on their order."""
    content = F.xxhash64(*[F.col(f"`{c}`") for c in columns]).cast("decimal(20,0)")
    files = (
        lake.select(F.to_date("archive_hour").alias("day"), file_path().alias("file"), content.alias("content"))
        .groupBy("day", "file")
        .agg(F.count("*").alias("events"), F.sum("content").alias("content"))
    )
    return files.groupBy("day").agg(
        F.sum("events").alias("events"), F.count("*").alias("files"), F.sum("content").alias("content")
    )
