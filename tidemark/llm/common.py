"""Steps that several training-data operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import tables
from tidemark.session import configure, scratch_path

# Rows of whole texts go to Python in batches of at most this many bytes.
BATCH_BYTES = 16 << 20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Prepare the session for work on whole texts and read one table of ``folder``."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return tables.read_table(spark, folder, name)


def ascii_words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8, with A-Z (and no other letter) lower-cased.

    Words are separated by spaces and the control characters from tab to
    carriage return, on which ``bytes.split`` splits.
    """
    return (text or "").encode("utf-8", "replace").lower().split()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table under the shared checkpoint folder and read it back.

    The result has no lineage to recompute, survives lost executors, and is
    computed once however often it is read.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fold(key: Column, folds: int) -> Column:
    """The fold of a row: crc32 of its key as text, modulo the number of folds."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def sample_by_label(df: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of every label, chosen by a hash of the key.

    A label with fewer rows is kept whole. The choice depends on the rows
    alone, not on how they are partitioned. Labels must be few: their counts
    go through Spark's driver.
    """
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect() if r[0] is not None}
    if not counts:
        return df.limit(0)
    share = F.create_map(
        *[F.lit(x) for name, n in counts.items() for x in (name, min(1.0, per_label / n))]
    )
    unit = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) / float(1 << 30)
    return df.where(F.col(label).isNotNull() & (unit < share[F.col(label)]))


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of an undirected graph can reach.

    ``edges`` has two columns, ``a`` and ``b``, of one orderable type. Returns
    ``node, component`` for every node of an edge. Each pass connects larger
    neighbours to the smallest one of their neighbourhood, then smaller ones
    likewise, until every component is a star around its smallest node; the
    number of passes grows with the logarithm of a component's size. Minima are
    aggregated before the shuffle, so a node with very many links is no problem.
    """
    spark = edges.sparkSession
    links = stored(_ordered(edges), "links")
    before = _state(links)
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = stored(_to_smallest(both, larger_only=True), "links")
        links = stored(_to_smallest(links.select(F.col("b").alias("a"), F.col("a").alias("b")), False), "links")
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    )


def _ordered(edges: DataFrame) -> DataFrame:
    """Each link once, smaller end first, without loops."""
    return edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each ``a`` to the smallest of ``a`` and its neighbours."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = links.join(smallest, "a")
    if larger_only:
        return _ordered(joined.where("b > a").select(F.col("m").alias("a"), "b"))
    return _ordered(
        joined.select(F.col("m").alias("a"), "b").union(smallest.select(F.col("m").alias("a"), F.col("a").alias("b")))
    )


def _state(links: DataFrame) -> tuple:
    """A fingerprint of the whole set of links, to see when it no longer changes."""
    hashed = F.xxhash64("a", "b")
    return tuple(links.agg(F.count("*"), F.bit_xor(hashed), F.sum(F.shiftright(hashed, 24))).first())
