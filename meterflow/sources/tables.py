"""Batch access to the input tables.

Tables are Parquet datasets named after their content inside one folder:
``envelopes`` (bus records of the first drain), ``envelopes_late`` (records
delivered afterwards), ``range_rules`` and ``series_settings``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ENVELOPE_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

RULE_SCHEMA = StructType(
    [
        StructField("device_id", StringType()),
        StructField("signal_name", StringType()),
        StructField("min_value", DoubleType()),
        StructField("max_value", DoubleType()),
    ]
)

SETTINGS_SCHEMA = StructType(
    [
        StructField("device_id", StringType()),
        StructField("signal_name", StringType()),
        StructField("step_seconds", IntegerType()),
        StructField("report_lag_seconds", IntegerType()),
        StructField("fill_method", StringType()),
        StructField("fill_value", DoubleType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named table inside a tables folder."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """A table by name; with its declared schema Spark skips reading footers to infer one."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bus records of the first drain."""
    return read_table(spark, tables_dir, "envelopes", ENVELOPE_SCHEMA)


def late_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bus records delivered after the first drain."""
    return read_table(spark, tables_dir, "envelopes_late", ENVELOPE_SCHEMA)


def all_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of both drains in one scan."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(table_path(tables_dir, "envelopes"), table_path(tables_dir, "envelopes_late"))


def range_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inclusive value bounds per series; a series may have several rules or none."""
    return read_table(spark, tables_dir, "range_rules", RULE_SCHEMA)


def series_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cadence, report lag and fill method per configured series."""
    return read_table(spark, tables_dir, "series_settings", SETTINGS_SCHEMA)
