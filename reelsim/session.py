"""Session helpers: a tuned local session for tests and tools, and the shared checkpoint folder."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

#: (folder, Hadoop settings) of the tables that materialize has written.
_written: list[tuple] = []


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "reelsim",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution on and the web UI off.

    On a cluster, leave master and partition counts to spark-submit; this helper is for
    local runs and tests.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "16g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in spark.checkpoint.dir.

    Reliable checkpoints, stream checkpoints and materialised intermediate tables go
    under it, so that a lost executor never loses data that a later stage needs.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session: executors share the local disk, so a fresh folder there is shared.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reelsim-checkpoints-"))
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one materialised table."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df, name: str):
    """Write ``df`` once as parquet under the checkpoint root and return the written table.

    Used where a derived table feeds several branches of one plan: the branches read a
    columnar copy instead of recomputing it (adaptive execution does not always reuse the
    exchange), and the lineage is cut, so a lost executor does not repeat the work. The
    table is removed when the application ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    _written.append((spark._jvm.org.apache.hadoop.fs.Path(path), spark._jsc.hadoopConfiguration()))
    df.write.parquet(path)
    return spark.read.parquet(path)


@atexit.register
def _remove_written() -> None:
    for folder, settings in _written:
        try:
            folder.getFileSystem(settings).delete(folder, True)
        except (Py4JError, OSError):  # the JVM has ended before
            return


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A ``materialize`` whose tables are removed at the end of the ``with`` block.

    What is returned from the block must no longer read them: checkpoint it first.
    """
    made: list[str] = []

    def write(df: DataFrame, name: str) -> DataFrame:
        made.append(scratch_path(spark, name))
        df.write.parquet(made[-1])
        return spark.read.parquet(made[-1])

    try:
        yield write
    finally:
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
