"""Session settings and scratch locations the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job needs: all event times are UTC instants, Parquet
# timestamps are written as INT64 microseconds so row-group statistics stay
# usable, and adaptive execution re-plans joins and coalesces shuffles.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session.

    Also sizes the distributed listing of partition folders to the cluster's
    cores: by default Spark lists more than 32 folders with one task per
    folder (up to 10,000), so every read of an hour-partitioned table, and
    every trigger of a stream over one, pays for thousands of tiny tasks.
    """
    conf = dict(REQUIRED_CONF)
    conf["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = str(
        spark.sparkContext.defaultParallelism
    )
    for key, value in conf.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    It is also registered as the context's checkpoint directory, so
    ``DataFrame.checkpoint()`` writes there. On a local master with no setting,
    a fresh temporary folder is used, so tests and single-machine runs work; on
    a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="tidemark-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return with_file_system(root.rstrip("/"), sc.getCheckpointDir())


def with_file_system(root: str, registered: str) -> str:
    """``root`` with the file system that Spark found it on, so that other readers look there too.

    ``registered`` is the folder that Spark made for itself in the checkpoint
    folder, named in full. A path on the local disk stays a plain path.
    """
    parent = registered.rpartition("/")[0]
    on_store = "://" in parent and not parent.startswith("file:")
    return parent if root.startswith("/") and on_store and parent.endswith(root) else root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/tidemark/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def session_conf(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Apply SQL settings for the duration of a block (an eager write, say),
    then restore the previous values."""
    before = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
