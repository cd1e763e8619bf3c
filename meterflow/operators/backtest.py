"""Back-testing fill methods on known data.

In each series, ordered by time, the usable (non-NULL, non-NaN) values are
numbered 1, 2, 3 ...; every tenth is hidden.  Each method then estimates the
hidden value from the nearest usable values left on either side, and the
estimates are scored against the truth per method and signal.

The numbering is a running count across time buckets and the neighbour
lookup is the bucketed scan, so a long series never sits in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.payload import SERIES_KEYS
from meterflow.operators.ordering import DEFAULT_BUCKET_SECONDS, neighbours, running_before, time_bucket
from meterflow.operators.reports import known

METHODS = ("midpoint", "linear", "previous", "next")


def fill_method_backtest(current: DataFrame, every: int = 10, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Held-out count, filled count and mean absolute error per fill method and signal."""
    base = current.select(*SERIES_KEYS, "t_measurement", "value", F.when(known(), F.lit(1)).otherwise(F.lit(0)).alias("_usable"))
    numbered = running_before(base, SERIES_KEYS, ["t_measurement"], time_bucket("t_measurement", bucket_seconds),
                              "_usable", "_nr", how="sum", inclusive=True)
    held = (F.col("_usable") == 1) & (F.pmod(F.col("_nr"), F.lit(every)) == 0)
    built = numbered.select(
        *SERIES_KEYS, "t_measurement", "value", held.alias("_held"),
        F.when(~held & (F.col("_usable") == 1), F.col("value")).alias("_built"),
    )
    nb = neighbours(built, SERIES_KEYS, ["t_measurement"], "t_measurement", "_built", bucket_seconds, next_time=False)
    out = nb.where("_held")
    p, n = F.col("_prev_known")["v"], F.col("_next_known")["v"]
    tp, tn = F.col("_prev_known")["t"], F.col("_next_known")["t"]
    t = F.col("t_measurement")
    linear = F.when(tn == tp, (p + n) / 2).otherwise(p + (n - p) * (t - tp).cast("double") / (tn - tp).cast("double"))
    estimates = F.array(
        F.struct(F.lit("midpoint").alias("method"), ((p + n) / 2).alias("est")),
        F.struct(F.lit("linear").alias("method"), linear.alias("est")),
        F.struct(F.lit("previous").alias("method"), p.alias("est")),
        F.struct(F.lit("next").alias("method"), n.alias("est")),
    )
    scored = out.select("signal_name", "value", F.explode(estimates).alias("_e"))
    err = F.abs(F.col("_e.est") - F.col("value"))
    return scored.groupBy(F.col("_e.method").alias("method"), "signal_name").agg(
        F.count(F.lit(1)).alias("held_out"),
        F.count(F.col("_e.est")).alias("filled"),
        F.avg(err).alias("mae"),
    )
