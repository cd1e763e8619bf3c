"""Exactly-once micro-batch output on top of Spark's checkpointed offsets.

Spark replays a micro-batch whose offsets were logged but not committed.
Each batch therefore writes its rows into its own ``batch_id=N`` folder with
overwrite, so a replay replaces its earlier output instead of adding to it.
Records that an earlier batch already stored are skipped with an anti-join
against the stored table, read only for the batch's offset ranges so that
Parquet min/max statistics skip all older files.
"""

from __future__ import annotations

import posixpath
from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from meterflow.operators.records import RECORD_ID
from meterflow.sources import fs


def batch_path(table: str, batch_id: int) -> str:
    """Folder of one micro-batch's rows inside a table."""
    return posixpath.join(table, f"batch_id={batch_id}")


def has_batches(spark: SparkSession, table: str) -> bool:
    """Whether a table holds any micro-batch folder."""
    return any(n.startswith("batch_id=") for n in fs.child_names(spark, table))


def has_progress(spark: SparkSession, checkpoint: str) -> bool:
    """Whether a streaming checkpoint has logged any offsets."""
    return any(not n.startswith(".") for n in fs.child_names(spark, posixpath.join(checkpoint, "offsets")))


def refuse_fresh_checkpoint(spark: SparkSession, checkpoint: str, *tables: str) -> None:
    """A new checkpoint would restart batch ids and overwrite stored batches: refuse it."""
    if not has_progress(spark, checkpoint):
        for table in tables:
            if has_batches(spark, table):
                raise RuntimeError(f"checkpoint {checkpoint} has no progress but {table} already holds batches; refusing to start")


def _batch_ids(spark: SparkSession, table: str) -> list[int]:
    return sorted(int(n.split("=", 1)[1]) for n in fs.child_names(spark, table) if n.startswith("batch_id="))


def _compacted_through(spark: SparkSession, table: str) -> int:
    """The last batch that a complete compaction of the table covers; -1 without one."""
    done = fs.matching(spark, posixpath.join(table, "compacted", "through=*", "_SUCCESS"))
    return max((int(posixpath.dirname(p).rsplit("=", 1)[1]) for p in done), default=-1)


def _compacted_path(table: str, through: int) -> str:
    return posixpath.join(table, "compacted", f"through={through}")


def read_batches(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """All batches of a table, with their ``batch_id``; empty when none exist yet.

    Batches that were compacted are read from their few large files.
    """
    through = _compacted_through(spark, table)
    with_id = StructType([*schema.fields, StructField("batch_id", LongType())])
    folders = [batch_path(table, b) for b in _batch_ids(spark, table) if b > through]
    parts = [spark.read.schema(with_id).option("basePath", table).parquet(*folders)] if folders else []
    if through >= 0:
        parts.append(spark.read.schema(with_id).parquet(_compacted_path(table, through)))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], with_id)


def compact_batches(spark: SparkSession, table: str, schema: StructType) -> None:
    """Rewrite a table's many small batch files as few large ones.

    The newest batch stays as it is, since Spark may still replay it.  Readers
    change over once the new files are complete; until then, and if the
    compaction stops half-way, they read the old ones, which are left in place.
    """
    through = max(_batch_ids(spark, table)[:-1], default=-1)
    if through > _compacted_through(spark, table):
        rows = read_batches(spark, table, schema).where(F.col("batch_id") <= through)
        rows.hint("rebalance").write.mode("overwrite").parquet(_compacted_path(table, through))


def has_earlier_batches(spark: SparkSession, table: str, batch_id: int) -> bool:
    """Whether a table holds micro-batches besides ``batch_id``, whose records have to be looked up."""
    return any(b != batch_id for b in _batch_ids(spark, table))


def unseen_records(spark: SparkSession, batch: DataFrame, table: str, batch_id: int) -> DataFrame:
    """Rows of ``batch`` whose record id ``table`` does not hold yet.

    The stored table's own folder for this batch is left out, so a replayed
    batch still writes all of its records.
    """
    if not has_earlier_batches(spark, table, batch_id):
        return batch
    # One offset range per bus partition in the batch.
    ranges = batch.groupBy("topic", "partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")).collect()
    if not ranges:
        return batch
    stored = read_batches(spark, table, batch.select(*RECORD_ID).schema).where(F.col("batch_id") != batch_id).select(*RECORD_ID)
    cond = None
    for r in ranges:
        c = (F.col("topic") == r["topic"]) & (F.col("partition") == r["partition"]) & F.col("offset").between(r["lo"], r["hi"])
        cond = c if cond is None else cond | c
    return batch.join(stored.where(cond), on=RECORD_ID, how="left_anti")


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write a micro-batch's rows into its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(batch_path(table, batch_id))


def versions(spark: SparkSession, table: str) -> list[int]:
    """Version numbers present in a versioned table, ascending."""
    return sorted(int(n.split("=", 1)[1]) for n in fs.child_names(spark, table) if n.startswith("version="))


def version_path(table: str, version: int) -> str:
    """Folder of one version of a versioned table."""
    return posixpath.join(table, f"version={version}")


def read_version_at_most(spark: SparkSession, table: str, at_most: int, schema: StructType) -> DataFrame:
    """The newest version of a table not after ``at_most``; empty when there is none.

    Batch N builds version N + 1 from the newest version up to N, so a
    replayed batch rebuilds exactly the version it wrote before.
    """
    candidates = [v for v in versions(spark, table) if v <= at_most]
    if not candidates:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(table, candidates[-1]))


def read_latest_version(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The newest version of a versioned table; empty when there is none."""
    vs = versions(spark, table)
    if not vs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(table, vs[-1]))


def read_partitioned(
    spark: SparkSession,
    table: str,
    schema: StructType,
    partition_col: str,
    before: int | None = None,
    only: Collection[int] | None = None,
) -> DataFrame:
    """The newest version of every partition of a table; empty if it has none.

    ``before`` leaves out that version and later ones, and ``only`` names the
    partitions to open.
    """
    newest: dict[str, tuple[int, str]] = {}
    for path in fs.matching(spark, posixpath.join(table, f"{partition_col}=*", "version=*")):
        folder, version = path.rsplit("/version=", 1)
        wanted = only is None or int(folder.rsplit("=", 1)[1]) in only
        if wanted and (before is None or int(version) < before):
            newest[folder] = max(newest.get(folder, (-1, "")), (int(version), path))
    if not newest:
        return spark.createDataFrame([], schema).withColumn(partition_col, F.lit(None).cast("bigint"))
    return spark.read.schema(schema).option("basePath", table).parquet(*[path for _, path in newest.values()]).drop("version")


def replace_partitions(rows: DataFrame, table: str, partition_col: str, version: int) -> None:
    """Replace exactly the partitions of ``table`` that ``rows`` hold; leave all others untouched.

    A partition's new content gets a folder of its own beside the older
    versions and is there for readers once that folder is in place, so a stop
    at any moment leaves every partition complete.  Writing a version again
    replaces it.
    """
    (
        rows.withColumn("version", F.lit(version))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col, "version")
        .parquet(table)
    )
