"""Range rules: coverage, conflicts, and rules proposed from history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.payload import SERIES_KEYS
from meterflow.operators.ordering import running_before
from meterflow.operators.reports import known


def rules_coverage(current: DataFrame, rules: DataFrame) -> DataFrame:
    """Series with readings, rules or both, with their reading and rule-row counts."""
    have = current.groupBy(*SERIES_KEYS).agg(F.count(F.lit(1)).alias("readings"))
    ruled = rules.groupBy(*SERIES_KEYS).agg(F.count(F.lit(1)).alias("rule_rows"))
    joined = have.join(ruled, on=SERIES_KEYS, how="full_outer")
    return joined.select(
        *SERIES_KEYS,
        F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"),
        F.coalesce("rule_rows", F.lit(0)).cast("bigint").alias("rule_rows"),
    )


def rule_conflicts(rules: DataFrame) -> DataFrame:
    """Series with several rule rows or an inverted rule."""
    agg = rules.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("rule_rows"),
        F.count_distinct("min_value", "max_value").alias("distinct_rules"),
        F.count(F.when(F.col("min_value") > F.col("max_value"), F.lit(1))).alias("inverted_rules"),
        F.min("min_value").alias("lowest"),
        F.max("max_value").alias("highest"),
    )
    return agg.where((F.col("rule_rows") > 1) | (F.col("inverted_rules") > 0))


def value_histogram(current: DataFrame) -> DataFrame:
    """Usable values per series with their multiplicity (a map-side combined count)."""
    return current.where(known()).groupBy(*SERIES_KEYS, "value").agg(F.count(F.lit(1)).alias("n"))


def derive_range_rules(current: DataFrame, low_q: float = 0.005, high_q: float = 0.995, min_samples: int = 100) -> DataFrame:
    """Exact order-statistic bounds: the ceil(q n)-th smallest usable value per series.

    Ranks come from a running count over the per-series value histogram,
    bucketed by the value's integer part, so even a series with a third of
    all readings and many distinct values is ranked by many tasks.
    """
    hist = value_histogram(current)
    ranked = running_before(hist, SERIES_KEYS, ["value"], F.floor(F.col("value")), "n", "_upto", how="sum", inclusive=True)
    totals = hist.groupBy(*SERIES_KEYS).agg(F.sum("n").alias("_total")).where(F.col("_total") >= min_samples)
    ranked = ranked.join(totals, on=SERIES_KEYS)
    lo_rank = F.greatest(F.ceil(F.col("_total") * F.lit(low_q)), F.lit(1))
    hi_rank = F.greatest(F.ceil(F.col("_total") * F.lit(high_q)), F.lit(1))
    # The k-th value is the smallest distinct value whose running count reaches k.
    return ranked.groupBy(*SERIES_KEYS).agg(
        F.min(F.when(F.col("_upto") >= lo_rank, F.col("value"))).alias("min_value"),
        F.min(F.when(F.col("_upto") >= hi_rank, F.col("value"))).alias("max_value"),
        F.first("_total").cast("bigint").alias("samples"),
    )


def sigma_clipped_bounds(spark: SparkSession, current: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Repeated k-sigma clipping per series until a pass removes nothing.

    Works on the per-series value histogram.  Each pass is one distributed
    aggregation over the series still changing; a series that converges
    leaves the working set.  Every pass removes at least one value of each
    active series, so the loop ends.  The working set is checkpointed to the
    shared folder each pass, which keeps lineage short.
    """
    from meterflow.sources.workspace import shared_dir

    shared_dir(spark)
    work = value_histogram(current).checkpoint()
    finished = []
    passes = 0
    while True:
        passes += 1
        first = work.groupBy(*SERIES_KEYS).agg(
            F.sum("n").alias("kept"), (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean")
        )
        # Population variance around the mean (two-pass, for numerical stability).
        second = work.join(first, on=SERIES_KEYS).groupBy(*SERIES_KEYS, "kept", "mean").agg(
            (F.sum(F.pow(F.col("value") - F.col("mean"), 2) * F.col("n")) / F.first("kept")).alias("_var")
        )
        stats = second.select(*SERIES_KEYS, "kept", "mean", F.sqrt("_var").alias("stddev"))
        tagged = work.join(stats, on=SERIES_KEYS).select(
            *SERIES_KEYS, "value", "n", "kept", "mean", "stddev",
            (F.abs(F.col("value") - F.col("mean")) <= sigmas * F.col("stddev")).alias("_keep"),
        ).checkpoint()
        removed = tagged.groupBy(*SERIES_KEYS, "kept", "mean", "stddev").agg(
            F.sum(F.when(~F.col("_keep"), F.col("n")).otherwise(F.lit(0))).alias("_removed")
        )
        finished.append(
            removed.where(F.col("_removed") == 0).select(*SERIES_KEYS, "kept", "mean", "stddev", F.lit(passes).alias("passes")).checkpoint()
        )
        active = removed.where(F.col("_removed") > 0).select(*SERIES_KEYS)
        work = tagged.where(F.col("_keep")).join(active, on=SERIES_KEYS, how="left_semi").select(*SERIES_KEYS, "value", "n").checkpoint()
        if work.isEmpty():
            break
    result = finished[0]
    for part in finished[1:]:
        result = result.unionByName(part)
    return result.select(
        *SERIES_KEYS,
        F.col("kept").cast("bigint").alias("kept"),
        "mean",
        "stddev",
        (F.col("mean") - sigmas * F.col("stddev")).alias("low"),
        (F.col("mean") + sigmas * F.col("stddev")).alias("high"),
        F.col("passes").cast("int").alias("passes"),
    )
