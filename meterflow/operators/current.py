"""The current-readings table: one reading per series and measurement time.

When a measurement is delivered more than once (producer re-sends, late
corrections, redelivered records) the record with the greatest (broker
timestamp, partition, offset) wins.  Only readings with device_id,
signal_name and t_measurement take part.

The winner is picked with a max over a struct ordered by delivery, which
Spark computes as a partial aggregate before the shuffle: a measurement
delivered many times costs one row per task, not one group in one task.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CURRENT_KEY = ["device_id", "signal_name", "t_measurement"]
CURRENT_COLUMNS = ["t_measurement", "t_report", "device_id", "signal_name", "value", "topic", "partition", "offset"]
# Stored form: the output columns plus the winner's broker timestamp, which a later merge compares.
STORED_COLUMNS = CURRENT_COLUMNS + ["timestamp"]


def keyed(readings: DataFrame) -> DataFrame:
    """Readings that can take part in the current table: series keys and measurement time present."""
    return readings.where(F.col("device_id").isNotNull() & F.col("signal_name").isNotNull() & F.col("t_measurement").isNotNull())


def latest_by_key(rows: DataFrame, position: str | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    """Reduce rows in stored form (or lineage readings) to one winner per key.

    ``position`` names a column that orders several readings of one record;
    ``extra`` columns of the winner are kept.
    """
    order = ["timestamp", "partition", "offset", *([position] if position else [])]
    win = F.max(F.struct(*order, "topic", "t_report", "value", *extra)).alias("_w")
    agg = keyed(rows).groupBy(*CURRENT_KEY).agg(win)
    return agg.select(
        "t_measurement",
        F.col("_w.t_report").alias("t_report"),
        "device_id",
        "signal_name",
        F.col("_w.value").alias("value"),
        F.col("_w.topic").alias("topic"),
        F.col("_w.partition").alias("partition"),
        F.col("_w.offset").alias("offset"),
        F.col("_w.timestamp").alias("timestamp"),
        *[F.col(f"_w.{c}").alias(c) for c in extra],
    )


def current_readings(lineage: DataFrame) -> DataFrame:
    """Current readings from readings with lineage (stored form, with timestamp)."""
    return latest_by_key(lineage.select(*STORED_COLUMNS))


def merge_current(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert: new keys are inserted, existing keys keep the later-delivered reading.

    Merging the same updates again changes nothing, since the winner of a
    key depends only on the set of candidate records.
    """
    return latest_by_key(existing.select(*STORED_COLUMNS).unionByName(updates.select(*STORED_COLUMNS)))


def public_view(current: DataFrame) -> DataFrame:
    """The current table's published columns, without the stored broker timestamp."""
    return current.select(*CURRENT_COLUMNS)


def clean_name(name: Column) -> Column:
    """A name with A-Z in lower case, runs of Unicode white space as one space, and none at either end."""
    spaced = F.trim(F.regexp_replace(name, r"\p{IsWhite_Space}+", " "))
    return F.translate(spaced, string.ascii_uppercase, string.ascii_lowercase)


def unified_readings(lineage: DataFrame) -> DataFrame:
    """Current readings of series joined under their cleaned names; ``renamed`` marks winners whose names changed."""
    device, signal = clean_name(F.col("device_id")), clean_name(F.col("signal_name"))
    renamed = (device != F.col("device_id")) | (signal != F.col("signal_name"))
    cleaned = lineage.select(
        "t_measurement", "t_report", device.alias("device_id"), signal.alias("signal_name"), "value",
        "topic", "partition", "offset", "timestamp", renamed.alias("renamed"),
    )
    return latest_by_key(cleaned, extra=("renamed",)).drop("timestamp")
