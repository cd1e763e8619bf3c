"""Incremental jobs over the bus stream, one micro-batch at a time.

All of them share one runner.  For each micro-batch it

1. keeps one row per record id and drops the records the stream's ledger
   already holds (earlier batches, or the first drain when late records
   arrive), so every record is processed once;
2. parses the new records and writes them to the ledger's batch folder;
3. updates the outputs the caller asked for: appended tables (parsed,
   checked, alerts, quarantine) get a batch folder each, upserted tables
   replace only the UTC days the batch touches: current readings, hourly
   counts and the checked gap-filled table, which is filled anew only between
   the known values around new readings; the latest-value table, a row a
   series, gets a new version built from the previous one.

Offsets are checkpointed by Spark; batch folders and versions are keyed by
batch id, built from older ones only and written with overwrite, so a
replayed batch leaves the same tables as a clean run.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampType

from meterflow.functions.payload import READING_SCHEMA, SERIES_KEYS
from meterflow.functions.times import hour_start
from meterflow.operators import current as cur
from meterflow.operators import quality, reports
from meterflow.operators.records import distinct_records, quarantine_malformed, readings_with_record
from meterflow.sources.tables import ENVELOPE_SCHEMA
from meterflow.streaming.batches import (
    has_earlier_batches,
    read_batches,
    read_latest_version,
    read_partitioned,
    read_version_at_most,
    refuse_fresh_checkpoint,
    replace_partitions,
    unseen_records,
    version_path,
    write_batch,
)
from meterflow.streaming.gapfill import read_filled, update_filled
from meterflow.streaming.refill import day_number, read_checked_filled, update_checked_filled

LEDGER_SCHEMA = StructType(
    [f for f in ENVELOPE_SCHEMA.fields if f.name in ("topic", "partition", "offset", "timestamp")]
    + [StructField("key", StringType())]
    + list(READING_SCHEMA.fields)
)
PARSED_COLUMNS = ["topic", "partition", "offset", "t_measurement", "t_report", "device_id", "signal_name", "value"]
CHECKED_COLUMNS = PARSED_COLUMNS + ["all_tests_passed", "test_output"]
CHECKED_SCHEMA = StructType(
    [f for f in LEDGER_SCHEMA.fields if f.name in PARSED_COLUMNS]
    + [StructField("all_tests_passed", BooleanType()), StructField("test_output", StringType())]
)
QUARANTINE_SCHEMA = StructType(
    [f for f in ENVELOPE_SCHEMA.fields if f.name in ("topic", "partition", "offset", "timestamp")]
    + [StructField("value", StringType()), StructField("reason", StringType())]
)
CURRENT_SCHEMA = StructType(
    list(READING_SCHEMA.fields)
    + [f for f in ENVELOPE_SCHEMA.fields if f.name in ("topic", "partition", "offset", "timestamp")]
)
COUNTS_SCHEMA = StructType(
    [StructField("device_id", StringType()), StructField("signal_name", StringType()), StructField("hour_start", TimestampType()),
     StructField("readings", LongType()), StructField("failed", LongType())]
)
LATEST_SCHEMA = StructType(
    [StructField("device_id", StringType()), StructField("signal_name", StringType())]
    + [StructField(n, READING_SCHEMA["t_measurement"].dataType) for n in ("last_seen", "last_value_time")]
    + [StructField("last_value", READING_SCHEMA["value"].dataType)]
)

OUTPUTS = ("checked", "alerts", "quarantine", "current", "hourly_counts", "latest", "checked_filled", "filled")


@dataclass(frozen=True)
class StreamTables:
    root: str
    outputs: tuple[str, ...] = field(default=())

    def path(self, name: str) -> str:
        return posixpath.join(self.root, name)

    @property
    def ledger(self) -> str:
        return self.path("parsed")

    @property
    def checkpoint(self) -> str:
        return self.path("checkpoint")


def run_stream(spark: SparkSession, source, tables: StreamTables, rules: DataFrame | None = None,
               after_batch: Callable[[int], None] | None = None) -> None:
    """One run of the incremental jobs: process what has arrived, then stop.

    ``after_batch(batch_id)`` runs after all outputs of a batch are written
    and before Spark commits it; an exception there leaves the batch to be
    replayed by the next run.
    """
    unknown = set(tables.outputs) - set(OUTPUTS)
    if unknown:
        raise ValueError(f"unknown outputs {sorted(unknown)}")
    appended = [tables.ledger] + [tables.path(n) for n in ("checked", "alerts", "quarantine", "filled") if n in tables.outputs]
    refuse_fresh_checkpoint(spark, tables.checkpoint, *appended)

    def process(batch: DataFrame, batch_id: int) -> None:
        if "quarantine" in tables.outputs or has_earlier_batches(spark, tables.ledger, batch_id):
            batch.persist()  # the quarantine or the lookup of known records reads it too
        try:
            fresh = distinct_records(unseen_records(spark, batch, tables.ledger, batch_id))
            parsed = readings_with_record(fresh).select(*LEDGER_SCHEMA.fieldNames()).withColumn("key", F.col("key").cast("string"))
            write_batch(parsed, tables.ledger, batch_id)
            rows = read_batches(spark, tables.ledger, LEDGER_SCHEMA).where(F.col("batch_id") == batch_id).drop("batch_id")
            _update_outputs(spark, tables, rules, fresh, rows, batch_id)
        finally:
            batch.unpersist()
        if after_batch is not None:
            after_batch(batch_id)

    query = (
        source.read(spark)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", tables.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _checked(rows: DataFrame, rules: DataFrame) -> DataFrame:
    return quality.validate(rows.select(*PARSED_COLUMNS), rules).select(*CHECKED_COLUMNS)


def _update_outputs(spark, tables: StreamTables, rules, fresh: DataFrame, rows: DataFrame, batch_id: int) -> None:
    out = tables.outputs
    readers = {"checked", "alerts", "hourly_counts"} & set(out)
    if readers:
        checked = _checked(rows, rules)
        if len(readers) > 1:
            checked.persist()
        if "checked" in out:
            write_batch(checked, tables.path("checked"), batch_id)
        if "alerts" in out:
            write_batch(checked.where(~F.col("all_tests_passed")), tables.path("alerts"), batch_id)
        if "hourly_counts" in out:
            _upsert_counts(spark, tables.path("hourly_counts"), checked, batch_id)
        checked.unpersist()
    if "quarantine" in out:
        write_batch(quarantine_malformed(fresh), tables.path("quarantine"), batch_id)
    if "filled" in out:
        update_filled(spark, tables.path("filled"), tables.path("filled_open"), rows, batch_id)
    if "checked_filled" in out:
        update_checked_filled(spark, tables.path("checked_filled"), rules, rows, batch_id)
    if "current" in out or "latest" in out:
        upsert_current(spark, tables.path("current"), rows, batch_id)
        if "latest" in out:
            _refresh_latest(spark, tables.path("latest"), tables.path("current"), rows, batch_id)


def upsert_current(spark: SparkSession, table: str, rows: DataFrame, version: int) -> None:
    """Upsert readings (with their record's id and broker time) into a current-readings table.

    Only the UTC-day partitions the rows touch are read and written.  Versions
    count the upserts of a table; repeating one gives the same table.
    """
    updates = cur.current_readings(rows).withColumn("day", day_number(F.col("t_measurement"))).persist()
    try:
        existing = read_partitioned(spark, table, CURRENT_SCHEMA, "day", before=version, only=_days(updates))
        merged = cur.merge_current(existing, updates).withColumn("day", day_number(F.col("t_measurement")))
        replace_partitions(merged.select(*CURRENT_SCHEMA.fieldNames(), "day"), table, "day", version)
    finally:
        updates.unpersist()


def _days(updates: DataFrame) -> set[int]:
    """UTC days that a batch touches: a handful, independent of the data volume."""
    return {r["day"] for r in updates.select("day").distinct().collect()}


def _upsert_counts(spark, table: str, checked: DataFrame, batch_id: int) -> None:
    """Add a batch's readings to the counts of the days it touches."""
    added = cur.keyed(checked).groupBy(*SERIES_KEYS, hour_start(F.col("t_measurement")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.count(F.when(~F.col("all_tests_passed"), F.lit(1))).alias("failed")
    )
    day = F.floor(F.unix_timestamp("hour_start") / F.lit(86400)).cast("bigint")
    added = added.withColumn("day", day).persist()
    try:
        existing = read_partitioned(spark, table, COUNTS_SCHEMA, "day", before=batch_id, only=_days(added))
        merged = existing.unionByName(added).groupBy(*SERIES_KEYS, "hour_start", "day").agg(
            F.sum("readings").alias("readings"), F.sum("failed").alias("failed")
        )
        replace_partitions(merged, table, "day", batch_id)
    finally:
        added.unpersist()


def _refresh_latest(spark, table: str, current_table: str, rows: DataFrame, batch_id: int) -> None:
    """Carry each series' latest measurement and value on over a batch.

    Readings newer than all before extend the previous latest row, and those
    older than its value can't change it.  Only for series with readings in
    between, such as a correction of the latest value, is history read again.
    """
    previous = read_version_at_most(spark, table, batch_id, LATEST_SCHEMA)
    placed = cur.current_readings(rows).join(previous.drop("last_value"), SERIES_KEYS, "left")
    time = F.col("t_measurement")
    between = (time <= F.col("last_seen")) & (time >= F.coalesce("last_value_time", time))
    corrected = placed.where(between).select(*SERIES_KEYS).distinct()
    newer = placed.where(F.col("last_seen").isNull() | (time > F.col("last_seen"))).drop("last_seen", "last_value_time")
    value = F.max(F.when(F.col("last_value_time").isNotNull(), F.struct("last_value_time", "last_value"))).alias("latest")
    carried = (
        previous.unionByName(reports.latest_per_series(newer))
        .groupBy(*SERIES_KEYS)
        .agg(F.max("last_seen").alias("last_seen"), value)
        .select(*SERIES_KEYS, "last_seen", "latest.last_value_time", "latest.last_value")
    )
    if not corrected.isEmpty():
        history = read_partitioned(spark, current_table, CURRENT_SCHEMA, "day").join(corrected, SERIES_KEYS, "left_semi")
        carried = carried.join(corrected, SERIES_KEYS, "left_anti").unionByName(reports.latest_per_series(history))
    carried.write.mode("overwrite").parquet(version_path(table, batch_id + 1))


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """A day-partitioned current-readings table in its published columns."""
    return cur.public_view(read_partitioned(spark, table, CURRENT_SCHEMA, "day"))


def read_output(spark: SparkSession, tables: StreamTables, name: str) -> DataFrame:
    """The current content of an output table."""
    if name == "parsed":
        return read_batches(spark, tables.ledger, LEDGER_SCHEMA).select(*PARSED_COLUMNS)
    if name in ("checked", "alerts"):
        return read_batches(spark, tables.path(name), CHECKED_SCHEMA).select(*CHECKED_COLUMNS)
    if name == "quarantine":
        return read_batches(spark, tables.path(name), QUARANTINE_SCHEMA).select(*QUARANTINE_SCHEMA.fieldNames())
    if name == "current":
        return cur.public_view(read_partitioned(spark, tables.path(name), CURRENT_SCHEMA, "day"))
    if name == "hourly_counts":
        return read_partitioned(spark, tables.path(name), COUNTS_SCHEMA, "day").select(*COUNTS_SCHEMA.fieldNames())
    if name == "latest":
        return read_latest_version(spark, tables.path(name), LATEST_SCHEMA)
    if name == "filled":
        return read_filled(spark, tables.path("filled"), tables.path("filled_open"))
    if name == "checked_filled":
        return read_checked_filled(spark, tables.path(name))
    raise ValueError(name)
