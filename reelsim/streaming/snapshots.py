"""Versioned table snapshots written by streaming micro-batches.

Each micro-batch reads the latest committed version below its own batch id, merges its
rows in, and writes version ``v=<batch_id>``. A replayed batch (after a failure or a
restart) recomputes from the same base and overwrites its own version, so the result is
exactly-once. Versions are found through the Hadoop file-system API, so the same code
works on any shared file system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v="


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return jvm, path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Batch ids of the committed (successfully written) versions under ``root``, ascending."""
    jvm, path, fs = _fs(spark, root)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith(_PREFIX) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[len(_PREFIX):]))
    return sorted(out)


def version_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{_PREFIX}{batch_id:012d}"


def read_before(spark: SparkSession, root: str, batch_id: int | None) -> DataFrame | None:
    """The latest committed version with id below ``batch_id`` (any id when None), or None."""
    versions = [v for v in committed_versions(spark, root) if batch_id is None or v < batch_id]
    return spark.read.parquet(version_path(root, versions[-1])) if versions else None


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    return read_before(spark, root, None)


def write_version(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(version_path(root, batch_id))
