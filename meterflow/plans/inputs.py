"""The derived inputs most jobs start from, built lazily from the tables.

- the archive: each distinct bus record once, key and value as text;
- readings: every archived payload parsed, repeats of a payload included;
- lineage readings: readings with their record's identity and broker time;
- current readings: one reading per series and measurement time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.functions.payload import READING_COLUMNS
from meterflow.operators import current as cur
from meterflow.operators import records as rec
from meterflow.sources import tables


def records(spark: SparkSession, tables_dir: str, late: bool = False) -> DataFrame:
    """Distinct bus records of the first drain, or of both drains with ``late``."""
    env = tables.all_envelopes(spark, tables_dir) if late else tables.envelopes(spark, tables_dir)
    return rec.distinct_records(env)


def archive(spark: SparkSession, tables_dir: str, late: bool = False) -> DataFrame:
    return rec.decode_envelopes(records(spark, tables_dir, late))


def parsed_rows(spark: SparkSession, tables_dir: str, late: bool = False) -> DataFrame:
    """Every envelope row parsed, copies of a record included, with the record's id, time and key."""
    env = tables.all_envelopes(spark, tables_dir) if late else tables.envelopes(spark, tables_dir)
    return rec.readings_with_record(env)


def lineage(spark: SparkSession, tables_dir: str, late: bool = False) -> DataFrame:
    """One parsed reading per distinct record.

    Parsing happens before de-duplication, so the shuffle carries compact
    typed columns instead of payload text, and every job branch that starts
    from the readings shares that one exchange.
    """
    return rec.distinct_records(parsed_rows(spark, tables_dir, late)).drop("key")


def keyed_lineage(spark: SparkSession, tables_dir: str, late: bool = False) -> DataFrame:
    """One parsed reading per distinct record, with the record's key as text."""
    rows = parsed_rows(spark, tables_dir, late)
    return rec.distinct_records(rows.withColumn("key", rows["key"].cast("string")))


def readings(spark: SparkSession, tables_dir: str, late: bool = False) -> DataFrame:
    return lineage(spark, tables_dir, late).select(*READING_COLUMNS)


def current_stored(spark: SparkSession, tables_dir: str, late: bool = False) -> DataFrame:
    """Current readings; copies of a record are identical, so no de-duplication is needed before the max."""
    return cur.current_readings(parsed_rows(spark, tables_dir, late))


def current(spark: SparkSession, tables_dir: str, late: bool = False) -> DataFrame:
    return cur.public_view(current_stored(spark, tables_dir, late))
