"""Running totals from counting registers, which roll over and are replaced."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.payload import SERIES_KEYS
from meterflow.operators.ordering import neighbours, running_before, time_bucket


def register_totals(registers: DataFrame, modulus: float = 10_000) -> DataFrame:
    """Register readings with what happened since the one before and the total counted so far.

    ``registers`` holds one row per series and measurement time, with the
    counter in ``register``, which starts at 0 again on reaching ``modulus``.  A
    fall of more than half of that is a rollover; any smaller one is a
    reset, as after the meter was replaced, and the new counter's reading
    counts from 0.  The total is 0 at a series' first reading.
    """
    read = neighbours(
        registers, SERIES_KEYS, ["t_measurement"], value_col="register", next_time=False, known_before=False, known_after=False, previous_row=True
    )
    change = F.col("register") - F.col("_prev_row.v")
    event = F.when(change < -modulus / 2, "rollover").when(change < 0, "reset")
    staged = read.withColumn("event", event)
    step = F.when(F.col("event") == "rollover", change + modulus).when(F.col("event") == "reset", F.col("register")).otherwise(change)
    staged = staged.withColumn("_step", F.coalesce(step, F.lit(0.0)))
    summed = running_before(staged, SERIES_KEYS, ["t_measurement"], time_bucket("t_measurement"), "_step", "total", how="sum", inclusive=True)
    return summed.select(*SERIES_KEYS, "t_measurement", "register", "event", "total")
