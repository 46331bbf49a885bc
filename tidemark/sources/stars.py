"""Star-count storage: published hourly counts, the staging table and the
versioned star table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators.stars import star_table_problems
from tidemark.schemas import HOURLY_COUNTS, STAR_TABLE
from tidemark.sources.lake import path_exists, read_parquet, replace_hours

LOG = "version long"


class StarTableError(ValueError):
    """A star table or upsert source breaks the table's constraints."""


def write_hourly_counts(counts: DataFrame, path: str, hours: list[str] | None = None) -> None:
    """Publish hourly counts (archive_hour, name, watch_count), one partition per
    hour; re-running an hour replaces its partition and keeps all its parts.
    Name the ``hours`` counted (``yyyy-MM-dd HH``) when some may have no stars."""
    replace_hours(counts.select("name", "watch_count", "archive_hour"), path, ["archive_hour"], hours)


def read_hourly_counts(spark: SparkSession, path: str) -> DataFrame:
    """The published counts; empty when none were ever written."""
    return read_parquet(spark, path, HOURLY_COUNTS).select("archive_hour", "name", "watch_count")


def load_staging(counts: DataFrame, path: str) -> DataFrame:
    """Truncate-and-load: the staging table (created if absent) holds exactly
    ``counts``' rows afterwards. Returns the table read back."""
    counts.select("name", "watch_count").write.mode("overwrite").parquet(path)
    return counts.sparkSession.read.parquet(path)


def require_valid(star: DataFrame, what: str = "star table") -> None:
    """Raise ``StarTableError`` when a row has a null name or count, or a name
    repeats. The check is one aggregate job; only its verdict reaches the driver."""
    if not star_table_problems(star).isEmpty():
        raise StarTableError(f"{what} has null names or counts, or repeated names")


def ensure_star_table(spark: SparkSession, path: str) -> DataFrame:
    """The star table stored at ``path``, checked: created empty (both columns
    required) when absent; raises ``StarTableError`` on a null name or count or
    a repeated name; otherwise returned unchanged."""
    if not path_exists(spark, path):
        spark.createDataFrame([], STAR_TABLE).write.parquet(path)
    star = spark.read.schema(STAR_TABLE).parquet(path)
    require_valid(star)
    return star


class VersionedTable:
    """A table kept as immutable Parquet snapshots under one root folder.

    A commit writes a new snapshot folder and then adds its number to a log of
    finished snapshots; nothing that readers use is ever overwritten or removed.
    The newest logged snapshot is current, so a commit that stops at any point
    leaves the table as it was. Reading never writes: an absent table reads as
    empty. One writer owns a table. Old snapshots stay until an operator of the
    storage removes them; readers need only the current one.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    @property
    def _log(self) -> str:
        return f"{self.root}/finished"

    def version(self) -> int | None:
        """The number of the current snapshot; ``None`` before the first commit."""
        return read_parquet(self.spark, self._log, LOG).agg(F.max("version")).first()[0]

    def _snapshot(self, version: int) -> str:
        return f"{self.root}/v{version:08d}"

    def read(self) -> DataFrame:
        version = self.version()
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._snapshot(version))

    def commit(self, df: DataFrame) -> DataFrame:
        """Store ``df`` as the next snapshot; returns it read back."""
        version = (self.version() or 0) + 1
        # A stopped commit may have left part of a snapshot that was never logged.
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(self._snapshot(version))
        self.spark.createDataFrame([(version,)], LOG).coalesce(1).write.mode("append").parquet(self._log)
        return self.read()


def _required(df: DataFrame) -> DataFrame:
    """Fail the writing job on a null name or count, whatever wrote them."""
    return df.withColumns(
        {
            "name": F.when(F.col("name").isNull(), F.raise_error(F.lit("null name in star table"))).otherwise(
                F.col("name")
            ),
            "watch_count": F.when(
                F.col("watch_count").isNull(), F.raise_error(F.lit("null watch_count in star table"))
            ).otherwise(F.col("watch_count")),
        }
    )


class StarTable(VersionedTable):
    """The star table ``(name, watch_count)``: both columns required, one row
    per name. A commit is validated before anything is written."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, STAR_TABLE)

    def commit(self, star: DataFrame, source: DataFrame | None = None, checked: bool = False) -> DataFrame:
        """Validate and store ``star`` as the next snapshot.

        With ``source`` -- the rows an upsert merged into a valid table -- only
        the source is checked: a valid table upserted with a valid source is
        valid by construction, so the check shuffles the batch, not the table.
        ``checked`` says that names can't repeat, as after grouping by them.
        Null names or counts still fail the write itself.
        """
        star = star.select(*self.schema.fieldNames())
        if not checked:
            require_valid(source.select("name", "watch_count") if source is not None else star)
        return super().commit(_required(star))
