"""Session settings and the shared working folder the jobs write into."""

from __future__ import annotations

import tempfile
import threading
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  AQE re-plans joins and coalesces small
# shuffles at run time; timestamps are rendered in UTC.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tickwise",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach.  Only a
    local-mode session without the setting gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    root = tempfile.mkdtemp(prefix="tickwise-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def storage(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path for it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def exists(spark: SparkSession, path: str) -> bool:
    system, found = storage(spark, path)
    return system.exists(found)


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    path = f"{checkpoint_root(spark)}/tickwise/{name}/{uuid.uuid4().hex}"
    system, found = storage(spark, path)
    system.mkdirs(found)
    return path


_copies: list[str] = []     # written by this process and not yet dropped
_passing = threading.local()    # the same inside a ``passing_copies`` block of a thread


@contextmanager
def passing_copies(spark: SparkSession):
    """Delete the tables that ``materialize`` writes inside the block at its end.

    For work that repeats, such as a stream's micro-batches, once its results are
    written.  Other threads are not affected.
    """
    outer, mine = getattr(_passing, "copies", None), []
    _passing.copies = mine
    try:
        yield
    finally:
        _passing.copies = outer
        _delete(spark, mine)


def materialize(df, lasting: bool = False):
    """Write ``df`` once as Parquet under the checkpoint folder and continue
    from the written table.

    Used where one job reads the same intermediate table in several branches:
    the branches then scan the stored copy (with column pruning and filter
    push-down) instead of recomputing it, the lineage is cut, and the copy
    survives the loss of the executors that made it.  It stays until
    ``drop_copies`` is called, or the end of a ``passing_copies`` block unless it
    is ``lasting``.
    """
    spark = df.sparkSession
    path = run_dir(spark, "materialized")
    passing = getattr(_passing, "copies", None)
    (_copies if lasting or passing is None else passing).append(path)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def drop_copies(spark: SparkSession) -> None:
    """Delete all tables that ``materialize`` wrote in this process.

    For long sessions, once the results of earlier jobs are stored or no longer
    needed: DataFrames that read a deleted copy can't be computed again.
    """
    _delete(spark, _copies)


def _delete(spark: SparkSession, paths: list[str]) -> None:
    while paths:
        system, found = storage(spark, paths.pop())
        system.delete(found, True)
