"""Ingest jobs over landed archive lines: parsing into the lake, the hourly
star run, quarantine of bad lines, and reports on landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import archive_hour_of_file, as_instant
from tidemark.operators import ingest, stars
from tidemark.operators.merge import union_batches as _union
from tidemark.plans.common import lake, landing, star_table
from tidemark.plans.parallel import spread
from tidemark.schemas import LAKE
from tidemark.session import checkpoint_root, scratch_path
from tidemark.sources import landing as landed
from tidemark.sources.lake import hour_partition_path, hour_texts, read_lake, replace_hours, write_empty_hours, write_lake
from tidemark.sources.stars import (
    StarTable,
    StarTableError,
    load_staging,
    read_hourly_counts,
    write_hourly_counts,
)


class BadArchiveError(ValueError):
    """An archive file holds a line that is not one JSON object."""


class MissingArchiveError(LookupError):
    """No landed line names the hour of a run."""


def ingest_lines(lines: DataFrame, lake_path: str, rejected_path: str, partitions: int | None = None) -> DataFrame:
    """Parse landed lines into the lake; a file with a bad line is rejected whole.

    First pass: a validity-only parse gives one row per file (its lines and bad
    lines), checkpointed to the shared checkpoint folder; bad files are
    published under ``rejected_path`` by archive hour, and an hour whose files
    are now good leaves that report. Second pass: the lines of the other files
    are parsed in full and written to their archive-hour partitions, replacing
    those hours. A good file with no events leaves its hour as an empty
    partition; a bad one leaves the hour as an earlier good file wrote it.
    ``partitions`` spreads the lines, see ``spread``. Returns the bad files.
    """
    spark = lines.sparkSession
    checkpoint_root(spark)
    lines = spread(lines, partitions)
    stats = ingest.file_stats(ingest.parse_lines(lines, ingest.VALIDITY_ONLY)).checkpoint()
    rejected = stats.where(F.col("bad_lines") > 0).select("file_name", "archive_hour", "bad_lines")
    replace_hours(rejected, rejected_path, ["archive_hour"], hour_texts(stats))
    rows = ingest.lake_rows(ingest.good_file_events(ingest.parse_lines(lines), rejected))
    write_lake(rows, lake_path)
    empty = stats.groupBy("archive_hour").agg(F.sum("lines").alias("lines"), F.sum("bad_lines").alias("bad"))
    empty_hours = hour_texts(empty.where((F.col("lines") == 0) & (F.col("bad") == 0)))
    write_empty_hours(spark, lake_path, empty_hours, rows.drop("archive_hour").schema)
    return rejected


def landing_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Ingest every landed line into a new lake under ``out``; returns the lake
    read back in its flat form. Rejected files are listed under ``out/rejected_files``."""
    out = out or scratch_path(spark, "landing-ingest")
    ingest_lines(landing(spark, folder), f"{out}/lake", f"{out}/rejected_files")
    return ingest.flat_landed(read_lake(spark, f"{out}/lake"))


def latest_landed_hour(lines: DataFrame) -> str | None:
    """The latest hour any landed file names, as UTC ISO text (one scalar, for
    a default run). Formatted by Spark, so the Python process's time zone
    plays no part."""
    latest = F.max(archive_hour_of_file("file_name"))
    return lines.agg(F.date_format(latest, "yyyy-MM-dd'T'HH:mm:ss'Z'")).first()[0]


def run_hourly_star_ingest(
    lines: DataFrame,
    hour,
    lake_path: str,
    counts_path: str,
    staging_path: str,
    store: StarTable,
    current: DataFrame | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """One hourly run: ingest hour ``hour``, count its stars per repo name,
    publish the counts, stage them and upsert them into the star table.

    The hour's file is the landed file named ``YYYY-MM-DD-H.json.gz``, bare or
    at the end of a path (both tests are pushed into the scan). One aggregate over the parsed hour
    decides the run: it fails before writing anything when the hour has no file, a
    non-blank line is not one JSON object, or a star has a null repo name. A creation time that is
    not ISO text with a zone becomes null in the lake. Counts replace earlier values, so running the same hour twice gives the same
    table. ``current`` is the star table before the run (default: the store's).
    """
    h = as_instant(hour)
    file_name = f"{h:%Y-%m-%d}-{h.hour}.json.gz"
    named = (F.col("file_name") == F.lit(file_name)) | F.col("file_name").endswith(F.lit("/" + file_name))
    landed_lines = ingest.parse_lines(spread(lines.where(named), partitions))
    star = F.col("event.type") == F.lit(stars.STAR_TYPE)
    verdict = landed_lines.agg(
        F.count(F.lit(1)).alias("landed"),
        F.count_if(~F.col("blank")).alias("lines"),
        F.count_if(F.col("reason") == F.lit(ingest.MALFORMED_JSON)).alias("malformed"),
        F.count_if(star & F.col("event.repo.name").isNull()).alias("null_names"),
    ).first()
    if not verdict["landed"]:
        raise MissingArchiveError(f"archive file {file_name} has not landed")
    if verdict["malformed"]:
        raise BadArchiveError(f"archive file {file_name} has a line that is not one JSON object")
    if verdict["null_names"]:
        raise StarTableError(f"archive file {file_name} has a star with a null repo name")
    rows = ingest.lake_rows(landed_lines.where(~F.col("blank")))
    write_lake(rows, lake_path)
    hour_text = f"{h:%Y-%m-%d %H}"
    if not verdict["lines"]:
        write_empty_hours(lines.sparkSession, lake_path, [hour_text], rows.drop("archive_hour").schema)
    # The lines are not parsed again: the stars are those of the lake hour just written.
    written = lines.sparkSession.read.schema(LAKE).parquet(hour_partition_path(lake_path, hour_text))
    counts = stars.watch_counts(written, per_hour=False).withColumn("archive_hour", F.lit(h))
    write_hourly_counts(counts, counts_path, [hour_text])
    published = read_hourly_counts(lines.sparkSession, counts_path)
    staged = load_staging(published.where(F.col("archive_hour") == F.lit(h)), staging_path)
    before = current if current is not None else store.read()
    return store.commit(stars.upsert_star_counts(before, staged), source=staged)


def hourly_star_ingest(spark: SparkSession, folder: str, hour=None, out: str | None = None) -> DataFrame:
    """The hourly star run for ``hour`` (default: the latest landed hour); returns
    the new star table. The first run into ``out`` starts from the folder's star
    table, each later one from the table that the run before it left there."""
    out = out or scratch_path(spark, "hourly-star-ingest")
    lines = landing(spark, folder)
    hour = hour if hour is not None else latest_landed_hour(lines)
    store = StarTable(spark, f"{out}/star_table")
    return run_hourly_star_ingest(
        lines,
        hour,
        f"{out}/lake",
        f"{out}/watch_counts",
        f"{out}/staging",
        store,
        current=star_table(spark, folder) if store.version() is None else None,
    )


def quarantine_lines(
    lines: DataFrame, lake_path: str, quarantine_path: str, partitions: int | None = None
) -> DataFrame:
    """Split lines: good ones go to the lake by archive hour, bad ones (with a
    reason) to the quarantine table, so one bad line no longer blocks its hour.
    Returns the quarantine table read back."""
    parsed = ingest.parse_lines(spread(lines, partitions))
    write_lake(ingest.lake_rows(parsed.where(~F.col("blank") & F.col("reason").isNull())), lake_path)
    bad = parsed.where(F.col("reason").isNotNull()).select("file_name", "line", "reason")
    bad.write.mode("overwrite").parquet(quarantine_path)
    return lines.sparkSession.read.parquet(quarantine_path)


def ingest_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Quarantine the folder's bad landed lines; returns them with reasons."""
    out = out or scratch_path(spark, "ingest-quarantine")
    return quarantine_lines(landing(spark, folder), f"{out}/lake", f"{out}/quarantine")


def normalize_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed JSON object's creation time as text and as a UTC instant
    (millisecond precision); lines that are not one JSON object are skipped."""
    parsed = ingest.parse_lines(landing(spark, folder), ingest.ID_AND_TIME)
    return parsed.where(F.col("event").isNotNull()).select(
        "file_name",
        F.col("event.id").alias("id"),
        F.col("event.created_at").alias("created_at_text"),
        "created_at",
    )


def source_batch_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed archive file with its hour, its position in hour order and its line count."""
    return landed.landed_files(landing(spark, folder))


SOURCE_BATCH_KEY_SQL = """
WITH f AS (
  SELECT file_name,
         timezone('UTC', strptime(regexp_extract(file_name, '(\\d{4}-\\d{2}-\\d{2}-\\d{1,2})\\.json', 1), '%Y-%m-%d-%-H')) AS archive_hour,
         count(*) AS lines
  FROM landing_lines GROUP BY file_name
)
SELECT file_name, archive_hour, CAST(row_number() OVER (ORDER BY archive_hour, file_name) AS INTEGER) AS seq, lines FROM f
"""


def archive_hour_scan(spark: SparkSession, folder: str, from_hour=None, to_hour=None) -> DataFrame:
    """Landed lines of the files whose hour lies in the range (default: all)."""
    return landed.archive_hour_scan(landing(spark, folder), from_hour, to_hour)


ARCHIVE_HOUR_SCAN_SQL = """
SELECT file_name,
       timezone('UTC', strptime(regexp_extract(file_name, '(\\d{4}-\\d{2}-\\d{2}-\\d{1,2})\\.json', 1), '%Y-%m-%d-%-H')) AS archive_hour,
       line
FROM landing_lines
"""


def union_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The good landed lines (with every known field) and the lake's rows
    as one nested table: fields are matched by name, duplicates kept, and a
    field one side lacks is null."""
    parsed = ingest.parse_lines(landing(spark, folder))
    landed_rows = ingest.lake_rows(parsed.where(~F.col("blank") & F.col("reason").isNull())).drop("line")
    return _union(lake(spark, folder).select(*LAKE.fieldNames()), landed_rows)
