"""Ordered scans over long series without one task per series.

Many jobs need a reading's neighbours in its series: the next reading, the
nearest known value before or after it.  The direct form, a window
partitioned by series, puts a whole series into one task; one hot meter then
serialises the job.  Here the window is partitioned by (series, time bucket)
instead, so a long series spreads over many tasks, and a small per-bucket
summary carries what a bucket needs from the buckets around it:

1. window inside each (series, bucket), ordered by the series order;
2. aggregate one summary row per (series, bucket): its first time and its
   first and last known values;
3. a window over the summaries (one row per bucket) finds, for each bucket,
   the next bucket's first time and the nearest known values outside it;
4. join the summaries back on (series, bucket) and fill what the in-bucket
   window left open at the bucket's edges.

The big side is shuffled once, by (series, bucket); the summary aggregate and
the join reuse that partitioning.  Series keys may be NULL, so the partition
columns are a NULL flag plus a non-NULL stand-in per key, which keeps the
join a plain equi-join on the same columns the window was partitioned by.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.times import floor_to, whole_seconds

DEFAULT_BUCKET_SECONDS = 3600


def key_columns(keys: Sequence[str]) -> list[tuple[str, Column]]:
    """NULL-safe partition columns for series keys: (is NULL, value or '')."""
    out = []
    for k in keys:
        out.append((f"_kn_{k}", F.col(k).isNull()))
        out.append((f"_kv_{k}", F.coalesce(F.col(k).cast("string"), F.lit(""))))
    return out


def time_bucket(time_col: str, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> Column:
    """Bucket of an epoch-seconds column: the start of its fixed-width interval."""
    return floor_to(whole_seconds(F.col(time_col)), bucket_seconds)


def with_buckets(df: DataFrame, keys: Sequence[str], bucket: Column) -> tuple[DataFrame, list[str], list[str]]:
    """Add the NULL-safe key columns and the bucket; return (df, series cols, series+bucket cols).

    The bucket must not decrease along the series order.
    """
    kcols = key_columns(keys)
    out = df.select("*", *[c.alias(n) for n, c in kcols], bucket.alias("_bucket"))
    series = [n for n, _ in kcols]
    return out, series, series + ["_bucket"]


def neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    time_col: str = "t_measurement",
    value_col: str = "value",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    next_time: bool = True,
    known_before: bool = True,
    known_after: bool = True,
    previous_row: bool = False,
    bucket: Column | None = None,
) -> DataFrame:
    """Attach series neighbours to every row whose time is not NULL.

    Rows are ordered within their series by ``order`` (ascending, NULLs
    first; the first column must be ``time_col``).  Adds, as requested:

    - ``_next_t``: time of the next row (NULL on the last row);
    - ``_prev_known``: struct(t, v) of the nearest row at or before this one
      whose value is not NULL (NaN counts as a value);
    - ``_next_known``: struct(t, v) of the nearest such row strictly after;
    - ``_prev_row``: struct(t, v) of the previous row, whatever its value
      (NULL on the first row).

    ``bucket`` overrides the default hourly bucket of ``time_col``.
    """
    if order[0] != time_col:
        raise ValueError("the series order must start with the time column")
    t, v = F.col(time_col), F.col(value_col)
    staged, series, part = with_buckets(df, keys, bucket if bucket is not None else time_bucket(time_col, bucket_seconds))
    staged = staged.withColumn("_known", F.when(v.isNotNull(), F.struct(t.alias("t"), v.alias("v"))))
    w = Window.partitionBy(*part).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    local = []
    if next_time:
        local.append(F.lead(t).over(w).alias("_next_t_in"))
    if known_before:
        local.append(F.last("_known", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_prev_in"))
    if known_after:
        local.append(F.expr("lead(_known) IGNORE NULLS").over(w).alias("_next_in"))
    if previous_row:
        local.append(F.lag(F.struct(t.alias("t"), v.alias("v"))).over(w).alias("_prev_row_in"))
    scanned = staged.select("*", *local)

    rank = F.struct(*[F.col(c) for c in order], F.col("_known"))
    summary = scanned.groupBy(*part).agg(
        F.min(t).alias("_first_t"),
        F.max(F.when(v.isNotNull(), rank)).alias("_last_rank"),
        F.min(F.when(v.isNotNull(), rank)).alias("_first_rank"),
        F.max(F.struct(*[F.col(c) for c in order], F.struct(t.alias("t"), v.alias("v")).alias("_row"))).alias("_last_row"),
    )
    ws = Window.partitionBy(*series).orderBy("_bucket")
    carried = []
    if next_time:
        carried.append(F.lead("_first_t").over(ws).alias("_next_t_out"))
    if known_before:
        carried.append(
            F.last(F.col("_last_rank._known"), ignorenulls=True).over(ws.rowsBetween(Window.unboundedPreceding, -1)).alias("_prev_out")
        )
    if known_after:
        carried.append(F.expr("lead(_first_rank._known) IGNORE NULLS").over(ws).alias("_next_out"))
    if previous_row:
        carried.append(F.lag(F.col("_last_row._row")).over(ws).alias("_prev_row_out"))
    edges = summary.select(*part, *carried)

    joined = scanned.join(edges, on=part, how="inner")
    cols = []
    if next_time:
        cols.append(F.coalesce("_next_t_in", "_next_t_out").alias("_next_t"))
    if known_before:
        cols.append(F.coalesce("_prev_in", "_prev_out").alias("_prev_known"))
    if known_after:
        cols.append(F.coalesce("_next_in", "_next_out").alias("_next_known"))
    if previous_row:
        cols.append(F.coalesce("_prev_row_in", "_prev_row_out").alias("_prev_row"))
    return joined.select(*df.columns, *cols)


def running_before(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    value_col: str,
    out_col: str,
    how: str = "max",
    inclusive: bool = False,
) -> DataFrame:
    """Running max or sum of ``value_col`` along the series order, across buckets.

    Covers the rows strictly before each row, or up to and including it with
    ``inclusive``.  ``bucket`` must not decrease along ``order``.
    """
    agg = {"max": F.max, "sum": F.sum}[how]
    staged, series, part = with_buckets(df, keys, bucket)
    w = Window.partitionBy(*part).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    frame = w.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    scanned = staged.select("*", agg(value_col).over(frame).alias("_in"))
    summary = scanned.groupBy(*part).agg(agg(value_col).alias("_bucket_total"))
    ws = Window.partitionBy(*series).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    edges = summary.select(*part, agg("_bucket_total").over(ws).alias("_out"))
    joined = scanned.join(edges, on=part, how="inner")
    combined = F.greatest("_in", "_out") if how == "max" else F.coalesce(F.col("_in"), F.lit(0)) + F.coalesce(F.col("_out"), F.lit(0))
    return joined.select(*df.columns, combined.alias(out_col))
