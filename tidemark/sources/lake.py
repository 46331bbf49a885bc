"""The nested event lake: gzip Parquet partitioned by ``archive_hour``."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

from tidemark.schemas import LAKE
from tidemark.session import session_conf

HOUR_FORMAT = "yyyy-MM-dd HH"


def write_partitions(
    df: DataFrame,
    path: str,
    partition_cols: list[str],
    compression: str = "snappy",
    cluster_by: list[str] | None = None,
) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the
    partitions present in ``df`` (dynamic partition overwrite).

    A rebalance on the partition columns clusters rows so each task writes few
    files per partition, while adaptive execution splits a hot partition (a
    third of all rows in one hour, say) into several tasks. Coalescing of small
    shuffle partitions is off for the write: merged partitions would leave one
    task writing every partition's file in series. The switch is session-wide
    while the write runs, so concurrent jobs on the same session see it too.

    ``cluster_by`` sorts rows within each file after the partition columns (the
    writer sorts by those anyway), so Parquet row groups cover narrow ranges of
    those columns and filters on them skip whole row groups; columns the rows
    lack are ignored.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with session_conf(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = df.hint("rebalance", n, *partition_cols)
        cluster = [c for c in cluster_by or [] if c in df.columns]
        if cluster:
            rows = rows.sortWithinPartitions(*partition_cols, *cluster)
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", compression)
            .partitionBy(*partition_cols)
            .parquet(path)
        )


def hour_texts(df: DataFrame) -> list[str]:
    """The distinct archive hours of a table as ``yyyy-MM-dd HH`` in UTC, in order."""
    hours = df.where(F.col("archive_hour").isNotNull()).select(F.date_format("archive_hour", HOUR_FORMAT).alias("h"))
    return sorted(r.h for r in hours.distinct().collect())


def replace_hours(
    df: DataFrame,
    path: str,
    partition_cols: list[str],
    hours: list[str] | None = None,
    cluster_by: list[str] | None = None,
) -> None:
    """Write ``df`` by partition, so that the loaded hours hold its rows and no others.

    Overwriting partitions leaves those alone that get no rows this time: an
    hour that is now empty, or a date that a late event of the hour once fell
    on. Files of the loaded hours that are still there after the write belong
    to such partitions, which are then emptied. ``hours`` (``yyyy-MM-dd HH``)
    names the loaded hours; by default they are those that ``df`` has rows of.
    """
    spark = df.sparkSession
    before = _files_of_hours(spark, path, df.schema, hours, df)
    write_partitions(df, path, partition_cols, cluster_by=cluster_by)
    if before:
        after = _files_of_hours(spark, path, df.schema, hours, df)
        empty = spark.createDataFrame([], df.drop(*partition_cols).schema)
        for folder in sorted({file.rpartition("/")[0] for file in before & after}):
            empty.coalesce(1).write.mode("overwrite").parquet(folder)


def _files_of_hours(
    spark: SparkSession, path: str, schema: StructType, hours: list[str] | None, df: DataFrame
) -> set[str]:
    """The stored files that hold rows of the hours, read from the partition folders alone."""
    try:
        stored = spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()
    wanted = hour_texts(df) if hours is None else hours
    rows = stored.where(F.date_format("archive_hour", HOUR_FORMAT).isin(wanted))
    return {r.file for r in rows.select(file_path().alias("file")).distinct().collect()}


def file_path() -> Column:
    """The path of a scanned row's file as other readers name it; the scan encodes it once more."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def write_lake(events: DataFrame, path: str) -> None:
    """Store lake events as gzip Parquet, one partition per archive hour.

    Re-writing an hour replaces that hour's partition and leaves the others.
    Timestamps are stored as UTC microsecond instants (``configure`` sets it).
    Rows are clustered by event type inside each file, so star counts, which
    read only ``WatchEvent`` rows, skip the other types' row groups.
    """
    write_partitions(events, path, ["archive_hour"], compression="gzip", cluster_by=["type"])


def hour_partition_path(lake_path: str, hour_text: str) -> str:
    """The partition folder of one archive hour, as Spark names it; ``hour_text``
    is the hour formatted ``yyyy-MM-dd HH`` in UTC (':' is escaped as %3A)."""
    return f"{lake_path.rstrip('/')}/archive_hour={hour_text}%3A00%3A00"


def write_empty_hours(spark: SparkSession, lake_path: str, hours: list[str], schema: StructType) -> None:
    """Replace each listed hour's partition with an empty one: a Parquet file
    holding only the schema, for archive files that held no events."""
    empty = spark.createDataFrame([], schema)
    for h in hours:
        empty.coalesce(1).write.mode("overwrite").option("compression", "gzip").parquet(
            hour_partition_path(lake_path, h)
        )


def read_lake(spark: SparkSession, path: str, schema: StructType = LAKE) -> DataFrame:
    """Read the whole lake in one scan with a fixed schema (no per-file
    inference); a lake that was never written reads as empty."""
    return read_parquet(spark, path, schema)


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parquet at ``path`` with a fixed schema, or an empty table when nothing
    has been written there yet. The folder is listed once, by the read itself."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when there is something at ``path``; only its absence is answered with False."""
    try:
        spark.read.format("binaryFile").load(path).schema
        return True
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def tolerant_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> tuple[DataFrame, DataFrame]:
    """Scan a Parquet folder, leaving out files that cannot be read in full.

    Returns ``(rows, skipped)``: the rows of every sound file, and one row per
    damaged file by base name. A file is damaged when fewer rows can be decoded
    than its footer promises, or when it has no readable footer. The decoded
    rows of all files are counted in one job; files without any rows, sound or
    not, are few, and their footers are checked in another.
    """
    reader = spark.read.option("ignoreCorruptFiles", "true")
    if schema is not None:
        reader = reader.schema(schema)
    rows = reader.parquet(path)
    # Counting rows alone reads footers; a hash over all columns decodes them, as
    # long as the result is asked for.
    promised = rows.groupBy(file_path().alias("path")).agg(F.count("*").alias("promised"))
    every = F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns])
    decoded = rows.select(file_path().alias("path"), every.alias("hash")).groupBy("path").agg(
        F.count("hash").alias("decoded"), F.bit_xor("hash").alias("content")
    )
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path")
    counted = listing.join(promised, "path", "left").join(decoded, "path", "left").where(
        F.col("promised").isNull() | F.col("content").isNull() | (F.col("decoded") < F.col("promised"))
    )
    suspects = counted.select("path", F.col("promised").isNull().alias("rowless")).collect()
    damaged = [r.path for r in suspects if not r.rowless] + _without_footer(spark, [r.path for r in suspects if r.rowless])
    if damaged:
        rows = rows.where(~file_path().isin(damaged))
    return rows, spark.createDataFrame([(p.rpartition("/")[2],) for p in damaged], "file_name string")


def _without_footer(spark: SparkSession, paths: list[str]) -> list[str]:
    """Those of the files that are not Parquet files with a readable footer."""
    if not paths:
        return []

    def unreadable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bad = []
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                try:
                    pq.read_metadata(pa.BufferReader(content))
                except (pa.ArrowException, OSError):
                    bad.append(path)
            yield pa.RecordBatch.from_pydict({"path": pa.array(bad, pa.string())})

    files = spark.read.format("binaryFile").load(paths).select("path", "content")
    return [r.path for r in files.mapInArrow(unreadable, "path string").collect()]
