"""Measurements delivered more than once with disagreeing content."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.payload import SERIES_KEYS

KEY = [*SERIES_KEYS, "t_measurement"]


def conflicting_readings(lineage: DataFrame) -> DataFrame:
    """Keys whose records do not all carry the same (t_report, value).

    NULL equals NULL and NaN equals NaN here.  Contents are compared through
    a per-(key, content) pre-aggregation, so a measurement re-sent many
    times collapses map-side before the shuffle.
    """
    rows = lineage.where(F.col("device_id").isNotNull() & F.col("signal_name").isNotNull() & F.col("t_measurement").isNotNull())
    order = F.struct("timestamp", "partition", "offset")
    # Grouping treats NULLs alike and normalises NaN, which is the equality wanted here.
    per_content = rows.groupBy(*KEY, "t_report", "value").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(order).alias("first_at"),
        F.max(order).alias("last_at"),
    )
    per_value = per_content.groupBy(*KEY, "value").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("contents"), F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )
    agg = per_value.groupBy(*KEY).agg(
        F.sum("n").alias("records"),
        F.sum("contents").alias("contents"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.min(F.struct(F.col("first_at"), F.col("value"))).alias("_first"),
        F.max(F.struct(F.col("last_at"), F.col("value"))).alias("_last"),
    )
    return agg.where(F.col("contents") > 1).select(
        *SERIES_KEYS,
        "t_measurement",
        F.col("records").cast("bigint").alias("records"),
        F.col("distinct_values").cast("bigint").alias("distinct_values"),
        F.col("_first.value").alias("first_value"),
        F.col("_last.value").alias("last_value"),
    )
