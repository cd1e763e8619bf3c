"""Readings as CSV files with a header, and back.

Times are plain text with seven decimals.  Text survives as it is, with white
space, quotes, commas and line breaks; an empty text is written in quotes, a
missing one as nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.payload import READING_COLUMNS, coerce_readings
from meterflow.functions.times import format_epoch

_LAYOUT = {"header": "true", "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# Texts may hold line breaks, so a file is read as a whole; this bounds its size.
ROWS_PER_FILE = 1_000_000


def write_csv(readings: DataFrame, path: str) -> None:
    """Export readings to a folder of CSV files."""
    text = readings.select(
        *[format_epoch(F.col(c)).alias(c) for c in ("t_measurement", "t_report")],
        "device_id", "signal_name", F.col("value").cast("string").alias("value"),
    )
    text.write.mode("overwrite").options(**_LAYOUT, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Readings of an export; a time or value that isn't a number becomes NULL."""
    # The reader tells missing from empty text only if the sign for "missing" is no text of the file.
    missing = uuid.uuid4().hex
    schema = ", ".join(f"{c} string" for c in READING_COLUMNS)
    text = spark.read.schema(schema).options(**_LAYOUT, multiLine="true", nullValue=missing, emptyValue="").csv(path)
    return coerce_readings(text)
