"""Jobs over parsed readings: decoding, parsing, checks, fills and time columns.

Every function takes (spark, tables_dir) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import posixpath

from meterflow.functions import times
from meterflow.functions.payload import READING_COLUMNS, parse_payload, reading_columns
from meterflow.operators import gaps, quality
from meterflow.operators import records as rec
from meterflow.plans import inputs
from meterflow.operators.current import latest_by_key, unified_readings
from meterflow.sources import tables
from meterflow.sources.csv_export import read_csv, write_csv
from meterflow.sources.sinks import read_replaced, replace_table
from meterflow.sources.workspace import new_run_dir, shared_dir
from meterflow.streaming.incremental import upsert_current


def cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean stage's rows, lazily: 10-second edge ticks, midpoint imputation."""
    return gaps.fill_gaps(inputs.readings(spark, tables_dir), step=10, lag=10, layout="edges", method="midpoint")


def checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The check stage's rows, lazily: cleaned readings with verdict and message."""
    return quality.validate(cleaned(spark, tables_dir), tables.range_rules(spark, tables_dir))


def _replaced(spark: SparkSession, df: DataFrame, job: str, table: str) -> DataFrame:
    path = posixpath.join(shared_dir(spark), job, table)
    replace_table(df, path)
    return read_replaced(spark, path, df.schema)


def decode_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every envelope row with key and value as UTF-8 text, repeats included."""
    return rec.decode_envelopes(tables.envelopes(spark, tables_dir))


def parse_payloads_with_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct record's reading with the record's id and broker time."""
    return inputs.lineage(spark, tables_dir)


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archived payload as one flat reading (the processed-readings rows)."""
    return inputs.readings(spark, tables_dir)


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading flagged by whether both times and the value are present (NaN is present)."""
    return quality.flag_not_null(inputs.readings(spark, tables_dir))


def check_time_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading flagged by whether it was reported strictly before it was measured."""
    return quality.flag_time_order(inputs.readings(spark, tables_dir))


def check_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading flagged by whether its value lies in one of its series' range rules; no rule fails."""
    return quality.flag_range(inputs.readings(spark, tables_dir), tables.range_rules(spark, tables_dir))


def validate_parsed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed readings, before any gap fill, labelled with the verdict and failure message."""
    return quality.validate(inputs.readings(spark, tables_dir), tables.range_rules(spark, tables_dir))


def fill_reading_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean stage: edge ticks every 10 s, midpoint imputation, replacing the cleaned-readings table."""
    return _replaced(spark, cleaned(spark, tables_dir), "fill_reading_gaps", "cleaned")


def validate_cleaned_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The checked table: gap-filled readings labelled with the verdict and failure message, replaced in full."""
    return _replaced(spark, checked(spark, tables_dir), "validate_cleaned_readings", "checked")


def fill_gaps_flagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean-stage gap fill with flags for added rows and imputed values."""
    return gaps.fill_gaps(inputs.readings(spark, tables_dir), layout="edges", method="midpoint", flags=True)


def fill_gaps_interior_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap fill with whole-second ticks strictly inside each gap (no repeated ticks), midpoint values."""
    return gaps.fill_gaps(inputs.readings(spark, tables_dir), layout="interior", method="midpoint")


def fill_gaps_linear_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap fill on interior ticks with values interpolated linearly in time."""
    return gaps.fill_gaps(inputs.readings(spark, tables_dir), layout="interior", method="linear")


def fill_gaps_previous_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap fill on interior ticks carrying the last known value forward."""
    return gaps.fill_gaps(inputs.readings(spark, tables_dir), layout="interior", method="previous")


def fill_gaps_next_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap fill on interior ticks carrying the next known value backward."""
    return gaps.fill_gaps(inputs.readings(spark, tables_dir), layout="interior", method="next")


def fill_gaps_one_per_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for every empty 10-second slot between a series' first and last reading, midpoint values."""
    return gaps.fill_gaps(inputs.readings(spark, tables_dir), layout="slots", method="midpoint")


def fill_gaps_by_series_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap fill on each series' own cadence, report lag and fill method from the settings table."""
    settings = tables.series_settings(spark, tables_dir)
    return gaps.fill_gaps(inputs.readings(spark, tables_dir), layout="interior", method="midpoint", settings=settings)


def next_reading_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each timed reading with the measurement time of the next reading of its series."""
    return gaps.with_next_time(inputs.readings(spark, tables_dir))


def detect_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every gap between consecutive readings of a series wider than one 10-second step, with its tick count."""
    return gaps.gap_rows(inputs.readings(spark, tables_dir), step=10)


def generate_gap_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stamped rows the clean stage adds for each gap, one per 10-second tick, both ends included."""
    return gaps.gap_ticks(inputs.readings(spark, tables_dir), step=10, lag=10)


def forward_fill_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each timed reading with the latest known value of its series at or before it."""
    return gaps.with_forward_fill(inputs.readings(spark, tables_dir))


def backward_fill_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each timed reading with the earliest known value of its series at or after it."""
    return gaps.with_backward_fill(inputs.readings(spark, tables_dir))


def midpoint_impute_observed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed missing values filled with the midpoint of their known neighbours; no rows added."""
    return gaps.impute_observed_midpoints(inputs.readings(spark, tables_dir))


def format_epoch_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with their times rendered as plain text with exactly seven decimals."""
    r = inputs.readings(spark, tables_dir)
    return r.select(
        *READING_COLUMNS,
        times.format_epoch(F.col("t_measurement")).alias("t_measurement_text"),
        times.format_epoch(F.col("t_report")).alias("t_report_text"),
    )


def reading_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with their epoch-second times as microsecond timestamps, cut toward the past."""
    r = inputs.readings(spark, tables_dir)
    return r.select(
        *READING_COLUMNS,
        times.epoch_to_timestamp(F.col("t_measurement")).alias("measured_at"),
        times.epoch_to_timestamp(F.col("t_report")).alias("reported_at"),
    )


def encode_readings_as_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed, timed readings as unkeyed bus messages whose JSON payload parses back to them."""
    r = inputs.readings(spark, tables_dir)
    keyed = r.where(F.col("device_id").isNotNull() & F.col("signal_name").isNotNull() & F.col("t_measurement").isNotNull())
    return rec.encode_messages(keyed)


def quarantine_malformed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records whose payload yields no reading field at all, with the reason.

    Writes the quarantine table and a readings table that holds every other
    record's reading; both come from one parse of the distinct records.
    """
    root = new_run_dir(spark, "quarantine_malformed_messages")
    parsed = inputs.records(spark, tables_dir).select("*", parse_payload(F.col("value")).alias("_r"))
    bad = rec.no_reading(F.col("_r"))
    staged = parsed.select("*", bad.alias("_bad")).persist()
    try:
        quarantine = rec.quarantine_malformed(staged.where("_bad"))
        replace_table(quarantine, posixpath.join(root, "quarantine"))
        replace_table(staged.where(~F.col("_bad")).select(*reading_columns(F.col("_r"))), posixpath.join(root, "readings"))
    finally:
        staged.unpersist()
    return read_replaced(spark, posixpath.join(root, "quarantine"), quarantine.schema)


def recover_batched_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings inside payloads that hold a JSON array, also merged into a current-readings table."""
    recovered = rec.batched_readings(inputs.records(spark, tables_dir))
    root = new_run_dir(spark, "recover_batched_readings")
    table, found = posixpath.join(root, "current"), posixpath.join(root, "recovered")
    replace_table(recovered, found)
    recovered = read_replaced(spark, found, recovered.schema)
    upsert_current(spark, table, inputs.current_stored(spark, tables_dir), 0)
    upsert_current(spark, table, latest_by_key(recovered, position="position"), 1)
    return recovered.drop("timestamp")


def reload_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings exported as CSV and loaded back with their types."""
    path = posixpath.join(new_run_dir(spark, "reload_csv_export"), "readings")
    write_csv(inputs.readings(spark, tables_dir), path)
    return read_csv(spark, path)


def unify_series_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current readings with series joined whose names differ only in letter case or white space."""
    return unified_readings(inputs.parsed_rows(spark, tables_dir))


def current_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One reading per series and measurement time, the latest delivered record winning."""
    return inputs.current(spark, tables_dir)
