"""Final hourly rollups per series, emitted once an event-time watermark passes each hour.

A native Structured Streaming aggregation: readings carry their measurement
instant as event time, a watermark trails the latest measurement by
``lateness``, and each (series, hour) window is appended to the output once
the watermark has passed its end.  Readings measured before the watermark
are dropped as too late.  Readings dated over a day after the bus received
them take no part, as one wrong clock would close every hour before its time;
:func:`meterflow.operators.reports.dated_ahead` lists them.  Repeated deliveries of one measurement (same
series and time) count once: the first to arrive, de-duplicated within the
watermark, so the de-duplication state stays bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.payload import SERIES_KEYS, parse_payload
from meterflow.functions.times import epoch_to_timestamp, timestamp_to_epoch
from meterflow.operators.reports import known, known_value
from meterflow.streaming.gapfill import MAX_SECONDS_AHEAD


def hourly_rollup_stream(envelopes: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """The streaming hourly rollup of an envelope stream (see the module docstring)."""
    # Filters on parsed columns don't move below inline, so each payload is parsed once and not once a condition.
    parsed = envelopes.select("timestamp", F.inline_outer(F.array(parse_payload(F.col("value")))))
    plausible = F.col("t_measurement") - timestamp_to_epoch(F.col("timestamp")) <= MAX_SECONDS_AHEAD
    readings = parsed.where(F.col("device_id").isNotNull() & F.col("signal_name").isNotNull() & plausible)
    timed = readings.withColumn("measured_at", epoch_to_timestamp(F.col("t_measurement"))).withWatermark("measured_at", lateness)
    once = timed.dropDuplicatesWithinWatermark([*SERIES_KEYS, "t_measurement"])
    agg = once.groupBy(*SERIES_KEYS, F.window("measured_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(~known(), F.lit(1))).alias("null_values"),
        F.min(known_value()).alias("min_value"),
        F.max(known_value()).alias("max_value"),
        F.avg(known_value()).alias("mean_value"),
    )
    return agg.select(*SERIES_KEYS, F.col("w.start").alias("hour_start"), "readings", "null_values", "min_value", "max_value", "mean_value")


def run_hourly_rollup(spark: SparkSession, source, output: str, checkpoint: str, lateness: str = "1 hour") -> None:
    """One run of the hourly rollup: append the hours the watermark closes, then stop."""
    query = (
        hourly_rollup_stream(source.read(spark), lateness)
        .writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
