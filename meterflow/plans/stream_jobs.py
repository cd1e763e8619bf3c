"""Streaming jobs: the bus topic read in two runs on one checkpoint.

Run 1 sees the first drain (``envelopes``); then the late records
(``envelopes_late``) arrive and run 2 resumes from the checkpoint.  Each job
returns its output table after both runs.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterflow.sources import tables as tbl
from meterflow.sources.bus import table_files
from meterflow.sources.workspace import new_run_dir
from meterflow.streaming.incremental import StreamTables, read_output, run_stream
from meterflow.streaming.rollup import hourly_rollup_stream, run_hourly_rollup

FIRST = ["envelopes"]
BOTH = ["envelopes", "envelopes_late"]


def _two_runs(spark: SparkSession, tables_dir: str, job: str, outputs: tuple[str, ...], rules: bool = False) -> StreamTables:
    t = StreamTables(new_run_dir(spark, job), outputs)
    rule_table = tbl.range_rules(spark, tables_dir) if rules else None
    run_stream(spark, table_files(tables_dir, FIRST), t, rule_table)
    run_stream(spark, table_files(tables_dir, BOTH), t, rule_table)
    return t


def stream_parse_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each arriving record parsed once and appended to the readings table."""
    t = _two_runs(spark, tables_dir, "stream_parse_readings", ())
    return read_output(spark, t, "parsed")


def stream_checked_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each arriving record parsed and validated once, appended as it lands."""
    t = _two_runs(spark, tables_dir, "stream_checked_readings", ("checked",), rules=True)
    return read_output(spark, t, "checked")


def stream_failed_reading_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An alert row for each arriving reading that fails validation."""
    t = _two_runs(spark, tables_dir, "stream_failed_reading_alerts", ("alerts",), rules=True)
    return read_output(spark, t, "alerts")


def stream_quarantine_malformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed payloads diverted to a quarantine table as they arrive."""
    t = _two_runs(spark, tables_dir, "stream_quarantine_malformed", ("quarantine",))
    return read_output(spark, t, "quarantine")


def stream_upsert_current_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-readings table upserted by every micro-batch."""
    t = _two_runs(spark, tables_dir, "stream_upsert_current_readings", ("current",))
    return read_output(spark, t, "current")


def stream_hourly_reading_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running counts of readings and failures per series and measurement hour."""
    t = _two_runs(spark, tables_dir, "stream_hourly_reading_counts", ("hourly_counts",), rules=True)
    return read_output(spark, t, "hourly_counts")


def stream_latest_reading_per_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest measurement and last known value of each series, kept current."""
    t = _two_runs(spark, tables_dir, "stream_latest_reading_per_series", ("latest",))
    return read_output(spark, t, "latest")


def stream_checked_gap_filled_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checked, gap-filled readings kept current by refilling the stretches that each batch's readings change."""
    t = _two_runs(spark, tables_dir, "stream_checked_gap_filled_readings", ("checked_filled",), rules=True)
    return read_output(spark, t, "checked_filled")


def stream_hourly_rollup_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final hourly rollups per series, emitted once the event-time watermark passes the hour."""
    root = new_run_dir(spark, "stream_hourly_rollup_watermark")
    out, ck = posixpath.join(root, "rollup"), posixpath.join(root, "checkpoint")
    run_hourly_rollup(spark, table_files(tables_dir, FIRST), out, ck)
    run_hourly_rollup(spark, table_files(tables_dir, BOTH), out, ck)
    schema: StructType = hourly_rollup_stream(tbl.envelopes(spark, tables_dir)).schema
    return spark.read.schema(schema).parquet(out)


def stream_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and the rows filled in between, settled once a later value or a timeout closes their gap."""
    t = _two_runs(spark, tables_dir, "stream_gap_fill", ("filled",))
    return read_output(spark, t, "filled")
