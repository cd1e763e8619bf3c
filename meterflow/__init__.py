"""meterflow: Spark-native processing of electricity-meter readings.

Readings arrive as JSON messages on a message bus.  The library lands the bus
records in a raw archive, parses them into typed readings, fills the gaps in
every series, labels each reading with data-quality checks, and builds the
operational reports a metering team runs on top of those tables.

Every operator is a function from DataFrame to DataFrame built from Spark's
own expressions, so Catalyst plans, prunes and pushes down across them.
"""

from meterflow.functions.payload import READING_COLUMNS, READING_SCHEMA, parse_payload
from meterflow.functions.times import TIME_TYPE

__all__ = ["READING_COLUMNS", "READING_SCHEMA", "TIME_TYPE", "parse_payload"]
