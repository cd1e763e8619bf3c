"""Bus records: decoding, de-duplication, parsing into readings, re-encoding.

A bus record is identified by (topic, partition, offset); rows equal in that
triple are copies of one record.  The raw archive stores each record once
with its key and value decoded to text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.payload import (
    READING_COLUMNS,
    array_elements,
    parse_element,
    parse_payload,
    payload_text,
    reading_columns,
)

RECORD_ID = ["topic", "partition", "offset"]
ENVELOPE_META = ["topic", "partition", "offset", "timestamp", "timestampType"]


def decode_envelopes(envelopes: DataFrame) -> DataFrame:
    """Key and value bytes as UTF-8 text, byte for byte, with the five metadata columns."""
    return envelopes.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        *ENVELOPE_META,
    )


def distinct_records(envelopes: DataFrame) -> DataFrame:
    """One row per bus record.

    Copies of a record are identical, so any copy represents it.  The hash
    aggregate on the record id combines copies map-side before the shuffle,
    which keeps a record redelivered many times from loading one task.
    """
    return envelopes.dropDuplicates(RECORD_ID)


def parse_readings(records: DataFrame, value_col: str = "value") -> DataFrame:
    """One flat reading per record: the five payload fields, all NULL when unparsable."""
    parsed = parse_payload(F.col(value_col))
    return records.select(*reading_columns(parsed))


def parse_with_lineage(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Readings that keep their record's identity and broker time."""
    parsed = parse_payload(F.col(value_col))
    return records.select("topic", "partition", "offset", "timestamp", *reading_columns(parsed))


def readings_with_record(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Readings with the record id, broker time and key, for the delivery reports."""
    parsed = parse_payload(F.col(value_col))
    return records.select("topic", "partition", "offset", "timestamp", "key", *reading_columns(parsed))


def no_reading(parsed: Column) -> Column:
    """TRUE when a parsed reading struct has none of the five fields."""
    cond = None
    for c in READING_COLUMNS:
        c_null = parsed[c].isNull()
        cond = c_null if cond is None else cond & c_null
    return cond


def quarantine_malformed(records: DataFrame) -> DataFrame:
    """Records whose payload yields no reading field at all, with a reason.

    'no payload' for a NULL or zero-length value, 'no reading' for anything
    else that parses to nothing (not JSON, truncated, an array, an object
    without the reading fields).
    """
    nothing = no_reading(parse_payload(F.col("value")))
    empty = F.col("value").isNull() | (F.length(F.col("value")) == 0)
    return records.where(nothing).select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        payload_text(F.col("value")).alias("value"),
        F.when(empty, F.lit("no payload")).otherwise(F.lit("no reading")).alias("reason"),
    )


def batched_readings(records: DataFrame) -> DataFrame:
    """Readings inside payloads that hold a JSON array, with their place in it; elements without a reading give no row.

    An array with an object that repeats a field name can't be read and gives none.
    """
    elements = records.select("topic", "partition", "offset", "timestamp", F.posexplode(array_elements(F.col("value"))).alias("position", "_e"))
    parsed = elements.select("topic", "partition", "offset", "timestamp", "position", parse_element(F.col("_e")).alias("_r"))
    return parsed.where(~no_reading(F.col("_r"))).select(
        "topic", "partition", "offset", "timestamp", "position", *reading_columns(F.col("_r"))
    )


def encode_messages(readings: DataFrame) -> DataFrame:
    """Readings as unkeyed bus messages whose JSON payload parses back to the same reading.

    Times are written as JSON numbers with all seven decimals, NULL fields as
    JSON null and a NaN value as the bare literal NaN, which the permissive
    parser reads back as NaN.
    """
    def num(c: str):
        return F.coalesce(F.col(c).cast("string"), F.lit("null"))

    def text(c: str):
        wrapped = F.to_json(F.struct(F.col(c).alias("v")))
        return F.when(F.col(c).isNull(), F.lit("null")).otherwise(wrapped.substr(F.lit(6), F.length(wrapped) - 6))

    value_text = F.when(F.col("value").isNull(), F.lit("null")).when(F.isnan("value"), F.lit("NaN")).otherwise(
        F.col("value").cast("string")
    )
    # to_json of struct(v) renders '{"v":<json>}'; the slice keeps <json> with its escaping.
    body = F.concat(
        F.lit('{"t_measurement":'), num("t_measurement"),
        F.lit(',"t_report":'), num("t_report"),
        F.lit(',"device_id":'), text("device_id"),
        F.lit(',"signal_name":'), text("signal_name"),
        F.lit(',"value":'), value_text,
        F.lit("}"),
    )
    return readings.select(F.lit(None).cast("binary").alias("key"), body.cast("binary").alias("value"))
