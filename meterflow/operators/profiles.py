"""Unbroken load profiles: silent intervals take the value that is usual at their time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.payload import SERIES_KEYS
from meterflow.operators.ordering import running_before

DAY, WEEK = 86_400, 604_800
# Intervals that one row is expanded to at a time.
CHUNK = 4096


def exact_medians(rows: DataFrame, keys: Sequence[str], value_col: str, out_col: str) -> DataFrame:
    """Median per group, ranked over many tasks, for groups that may hold a large share of all rows."""
    counted = rows.groupBy(*keys, value_col).agg(F.count(F.lit(1)).alias("_n"))
    ranked = running_before(counted, keys, [value_col], F.floor(value_col), "_n", "_upto", how="sum", inclusive=True)
    totals = counted.groupBy(*keys).agg(F.sum("_n").alias("_total"))
    value, total = F.col(value_col), F.col("_total")
    lower = F.min(F.when(F.col("_upto") >= F.floor((total + 1) / 2), value))
    upper = F.min(F.when(F.col("_upto") >= F.floor(total / 2) + 1, value))
    return ranked.join(totals, list(keys)).groupBy(*keys).agg(((lower + upper) / 2).alias(out_col))


def complete_profiles(resampled: DataFrame, width_seconds: int = 900) -> DataFrame:
    """Every interval of each series from its first to its last, with a value and where it comes from.

    ``resampled`` holds series keys, interval_start and mean_value.  An interval
    without a mean takes the median of the same series at that time of the
    week, else at that time of the day, else of all series of its signal at
    that time of the day.
    """
    rows = resampled.select(*SERIES_KEYS, F.unix_timestamp("interval_start").alias("at"), "mean_value")
    first, last = F.min("at").alias("first"), F.max("at").alias("last")
    starts = F.explode(F.sequence("first", "last", F.lit(CHUNK * width_seconds))).alias("from")
    upto = F.least("last", F.col("from") + (CHUNK - 1) * width_seconds)
    every = (
        rows.groupBy(*SERIES_KEYS).agg(first, last)
        .select(*SERIES_KEYS, "last", starts)
        .select(*SERIES_KEYS, F.explode(F.sequence("from", upto, F.lit(width_seconds))).alias("at"))
    )
    known = rows.where("mean_value IS NOT NULL").withColumns({"week": F.col("at") % WEEK, "day": F.col("at") % DAY})
    by_week = known.groupBy(*SERIES_KEYS, "week").agg(F.median("mean_value").alias("week_value"))
    by_day = known.groupBy(*SERIES_KEYS, "day").agg(F.median("mean_value").alias("day_value"))
    by_signal = exact_medians(known, ["signal_name", "day"], "mean_value", "signal_value")
    silent = (
        every.join(known, [*SERIES_KEYS, "at"], "left_anti")
        .withColumns({"week": F.col("at") % WEEK, "day": F.col("at") % DAY})
        .join(by_week, [*SERIES_KEYS, "week"], "left")
        .join(by_day, [*SERIES_KEYS, "day"], "left")
        .join(by_signal, ["signal_name", "day"], "left")
    )
    source = F.when(F.col("week_value").isNotNull(), "week").when(F.col("day_value").isNotNull(), "day")
    source = source.when(F.col("signal_value").isNotNull(), "signal").otherwise("none")
    measured = known.select(*SERIES_KEYS, "at", F.col("mean_value").alias("value"), F.lit("measured").alias("source"))
    filled = silent.select(*SERIES_KEYS, "at", F.coalesce("week_value", "day_value", "signal_value").alias("value"), source.alias("source"))
    return measured.unionByName(filled).select(*SERIES_KEYS, F.timestamp_seconds("at").alias("interval_start"), "value", "source")
