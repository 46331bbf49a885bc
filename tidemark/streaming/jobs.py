"""Streaming versions of the lake ingest, the star counts and the activity load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.operators import ingest, stars
from tidemark.operators.flatten import flatten_events
from tidemark.operators.quality import hourly_event_counts
from tidemark.plans.ingest import ingest_lines
from tidemark.schemas import HOURLY_COUNTS, LAKE
from tidemark.session import checkpoint_root, configure
from tidemark.sources.activity import write_activity_hours
from tidemark.sources.landing import archive_file_name
from tidemark.sources.lake import HOUR_FORMAT, hour_partition_path, hour_texts, path_exists, replace_hours
from tidemark.sources.stars import StarTable, VersionedTable, read_hourly_counts, write_hourly_counts

# The published files that a star table takes into account.
COVERED_FILES = StructType([StructField("path", StringType()), StructField("hour", StringType())])


def _landing_stream(spark: SparkSession, landing_path: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema("value string").option("lineSep", "\n")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.text(landing_path).select(
        archive_file_name(F.col("_metadata.file_path")).alias("file_name"), F.col("value").alias("line")
    )


def _lake_stream(spark: SparkSession, lake_path: str, max_files: int | None) -> DataFrame:
    """The archive hour (``yyyy-MM-dd HH``) of every file that arrives in the lake.

    Files are listed, not read, so the empty file of an hour without events
    arrives like any other.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(lake_path).select(_hour_of_path().alias("hour")).where(F.length("hour") > 1)


def _hour_of_path() -> Column:
    """The archive hour (``yyyy-MM-dd HH``) whose partition the file at ``path`` lies in."""
    pattern = r"archive_hour=(\d+-\d+-\d+)(?: |%20)(\d+)"
    return F.concat_ws(" ", F.regexp_extract("path", pattern, 1), F.regexp_extract("path", pattern, 2))


def _start(df: DataFrame, batch_fn, checkpoint: str) -> StreamingQuery:
    return (
        df.writeStream.foreachBatch(batch_fn)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` job to drain its input and stop; re-raise
    a batch failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def whole_hours(spark: SparkSession, lake_path: str, hours: list[str]) -> DataFrame:
    """Every lake row of the given archive hours.

    A micro-batch may carry only some of an hour's files; re-reading the whole
    hours (only their partition folders are listed) makes each hour's output
    complete, so overwriting it is idempotent. An hour is read again for every
    batch that brings a file of it, so an hour's files should arrive together.
    """
    if not hours:
        return spark.createDataFrame([], LAKE)
    paths = [hour_partition_path(lake_path, hour) for hour in hours]
    return spark.read.schema(LAKE).option("basePath", lake_path).parquet(*paths)


def _hours_of(batch: DataFrame) -> list[str]:
    """The distinct hours of a micro-batch of lake files; one value per touched hour."""
    return sorted(r.hour for r in batch.distinct().collect())


def lake_ingest_stream(
    spark: SparkSession,
    landing_path: str,
    lake_path: str,
    rejected_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Ingest each newly landed archive file into the lake.

    Every micro-batch holds whole files; each file's hour is replaced in the
    lake, bad files are reported under ``rejected_path`` and write no rows.
    """
    configure(spark)

    def batch(df: DataFrame, epoch_id: int) -> None:
        ingest_lines(df, lake_path, rejected_path)

    return _start(_landing_stream(spark, landing_path, max_files_per_trigger), batch, checkpoint)


def watch_counts_stream(
    spark: SparkSession,
    landing_path: str,
    counts_path: str,
    null_names_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Count stars in each newly landed archive hour and publish the counts.

    Per micro-batch: files with a line that is not one JSON object contribute
    nothing; the other hours' counts replace their published partitions, also
    when no stars are left; stars with a null repo name are reported. A batch
    writes only its own hours. ``refresh_star_table`` turns the published
    counts into the star table.
    """
    configure(spark)
    checkpoint_root(spark)

    def batch(df: DataFrame, epoch_id: int) -> None:
        parsed = ingest.parse_lines(df, ingest.STAR_FIELDS)
        files = ingest.file_stats(parsed, (ingest.MALFORMED_JSON,)).checkpoint()
        good = ingest.good_file_events(parsed, files.where(F.col("bad_lines") > 0))
        counts = (
            stars.stars(good, "event.type")
            .groupBy("archive_hour", F.col("event.repo.name").alias("name"))
            .agg(F.count(F.lit(1)).alias("watch_count"))
        ).checkpoint()
        hours = hour_texts(files.where(F.col("bad_lines") == 0))
        replace_hours(counts.where(F.col("name").isNull()), null_names_path, ["archive_hour"], hours)
        write_hourly_counts(counts.where(F.col("name").isNotNull()), counts_path, hours)

    return _start(_landing_stream(spark, landing_path, max_files_per_trigger), batch, checkpoint)


def refresh_star_table(spark: SparkSession, counts_path: str, store: StarTable, initial: DataFrame) -> DataFrame:
    """Bring the star table up to date with the published hourly counts; returns it.

    Each name takes its count from the latest hour in which it was starred;
    names without published counts keep that of ``initial``, the table before
    the first hour. The result depends on the published hours alone, so late,
    repeated and corrected hours need no special care. Run it after the stream
    has drained, or on a schedule.

    A refresh reads the hours whose files changed since the last one, and the
    latest count of every name, which it keeps beside the star table. Earlier hours
    are read only for names that a corrected hour no longer has. The list of files
    is stored last, so a refresh that was stopped is simply done again.
    """
    latest_counts = VersionedTable(spark, f"{store.root}/latest_counts", HOURLY_COUNTS)
    covered = VersionedTable(spark, f"{store.root}/covered_files", COVERED_FILES)
    files = _published_files(spark, counts_path)
    before = covered.read()
    changed = files.exceptAll(before).union(before.exceptAll(files)).select("hour").distinct()
    hours = [r.hour for r in changed.collect()]
    if not hours and store.version() is not None:
        return store.read()
    published = read_hourly_counts(spark, counts_path).where(F.col("name").isNotNull())
    in_changed = F.date_format("archive_hour", HOUR_FORMAT).isin(hours)
    new = published.where(in_changed)
    known = latest_counts.read()
    still = new.groupBy("name").agg(F.max("archive_hour").alias("newest"))
    gone = known.where(in_changed).join(still, "name", "left").where("newest is null or newest < archive_hour").select("name")
    counts = known.where(~in_changed).unionByName(new)
    if not gone.isEmpty():
        counts = counts.unionByName(published.join(gone, "name", "left_semi"))
    latest = counts.groupBy("name").agg(F.max(F.struct("archive_hour", "watch_count")).alias("latest"))
    latest = latest_counts.commit(latest.select("name", "latest.watch_count", "latest.archive_hour"))
    star = store.commit(stars.upsert_star_counts(initial, latest), checked=True)
    covered.commit(files)
    return star


def _published_files(spark: SparkSession, counts_path: str) -> DataFrame:
    """The files of published counts with their hours: a listing, their content is not read."""
    if not path_exists(spark, counts_path):
        return spark.createDataFrame([], COVERED_FILES)
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    return listing.load(counts_path).select("path", _hour_of_path().alias("hour")).where(F.length("hour") > 1)


def activity_stream(
    spark: SparkSession,
    lake_path: str,
    activity_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Flatten each newly arrived lake hour into the activity table, replacing
    that hour's (date, hour) partitions, so every hour is stored exactly once."""
    configure(spark)

    def batch(df: DataFrame, epoch_id: int) -> None:
        hours = _hours_of(df)
        flat = flatten_events(whole_hours(spark, lake_path, hours), keep_partitions=True)
        write_activity_hours(flat, activity_path, hours)

    return _start(_lake_stream(spark, lake_path, max_files_per_trigger), batch, checkpoint)


def hourly_type_counts_stream(
    spark: SparkSession,
    lake_path: str,
    counts_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep per-hour event counts by type current as lake files arrive: each
    touched hour is recounted from its whole partition and replaced."""
    configure(spark)

    def batch(df: DataFrame, epoch_id: int) -> None:
        hours = _hours_of(df)
        counts = hourly_event_counts(whole_hours(spark, lake_path, hours))
        replace_hours(counts, counts_path, ["archive_hour"], hours)

    return _start(_lake_stream(spark, lake_path, max_files_per_trigger), batch, checkpoint)
