"""Landed hourly archive files (``YYYY-MM-DD-H.json.gz``, one JSON event per line)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import archive_hour_of_file, as_instant
from tidemark.functions.time import ARCHIVE_FILE_PATTERN
from tidemark.operators.ranking import positions
from tidemark.session import checkpoint_root


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Read landed archive files as ``(file_name, line)``.

    Gzip text does not split, so each file is one task; many files are read in
    parallel. ``file_name`` is the archive name found in the file's path, so a
    folder per archive file (as Spark's partitioned writer makes) works too.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    return raw.select(
        archive_file_name(F.col("_metadata.file_path")).alias("file_name"),
        F.col("value").alias("line"),
    )


def archive_file_name(path_col: Column) -> Column:
    """The archive file name (``YYYY-MM-DD-H.json.gz``) found in a path."""
    key = F.regexp_extract(path_col, ARCHIVE_FILE_PATTERN, 1)
    return F.concat(key, F.lit(".json.gz"))


def archive_hour_scan(lines: DataFrame, from_hour=None, to_hour=None) -> DataFrame:
    """Lines of the archive files whose named hour lies in ``[from_hour, to_hour]``
    (both optional), with that hour; blank and repeated lines included."""
    out = lines.select("file_name", archive_hour_of_file("file_name").alias("archive_hour"), "line")
    if from_hour is not None:
        out = out.where(F.col("archive_hour") >= F.lit(as_instant(from_hour)))
    if to_hour is not None:
        out = out.where(F.col("archive_hour") <= F.lit(as_instant(to_hour)))
    return out


def landed_files(lines: DataFrame) -> DataFrame:
    """One row per archive file: its hour, its 1-based position in hour order
    (so hour 10 follows hour 9 although ``-10`` sorts first as text) and its
    line count, blank lines included."""
    checkpoint_root(lines.sparkSession)
    files = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    files = files.withColumn("archive_hour", archive_hour_of_file("file_name"))
    ranked = positions(files, "seq", [F.col("archive_hour").asc_nulls_last(), F.col("file_name")])
    return ranked.select("file_name", "archive_hour", F.col("seq").cast("int"), "lines")
