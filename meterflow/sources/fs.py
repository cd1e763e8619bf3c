"""Listing folders on whatever file system holds a path (local, HDFS, object stores).

Uses the Hadoop FileSystem that Spark itself resolves for the path, so the
same checks work on a laptop and on a cluster's shared storage.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system."""
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder; empty when it does not exist."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern; empty when none does."""
    fs, p = _fs_and_path(spark, pattern)
    return [s.getPath().toString() for s in fs.globStatus(p) or []]
