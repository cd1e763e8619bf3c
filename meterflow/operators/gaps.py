"""Gap detection, gap-row generation and value imputation for reading series.

A series is (device_id, signal_name), compared exactly, NULL being one more
key value.  Observed rows are ordered by (t_measurement, t_report, value),
NULLs first; rows without a measurement time take no part and are returned
unchanged.  Between two consecutive observed rows at times a and b, rows are
added on a grid of ``step`` seconds, in one of three layouts:

- ``edges``: a gap is floor(b) - floor(a) > step; it gets one row for each
  k = 0 .. floor((b - a) / step) at floor(a) + step*k, both ends included
  (the ticks may repeat or fall just before observed times);
- ``interior``: rows at floor(a) + step*k, k >= 1, up to floor(b) - step;
- ``slots``: one row at step*j for every grid slot [step*j, step*j + step)
  strictly between the slots holding a and b (those hold no reading).

Added rows have t_report = t_measurement - lag and a NULL value, and sit
between a and b.  Every NULL value is then imputed from p, the nearest known
value at or before its place, and n, the nearest known value after it (NaN
counts as known): midpoint (p + n) / 2, linear in time, previous (p), next (n)
or a constant.

Everything happens in one pass: one shuffle by (series, time bucket), the
neighbour windows of :mod:`meterflow.operators.ordering`, and a generator
that emits each observed row followed by the rows of the gap after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.payload import READING_COLUMNS, SERIES_KEYS
from meterflow.functions.times import TIME_TYPE, whole_seconds
from meterflow.operators.ordering import DEFAULT_BUCKET_SECONDS, neighbours

READING_ORDER = ["t_measurement", "t_report", "value"]
FILL_METHODS = ("midpoint", "linear", "previous", "next", "constant")
LAYOUTS = ("edges", "interior", "slots")
# Long gaps are generated in chunks so no single array grows with the gap.
TICK_CHUNK = 4096


def reading_columns(keys: Sequence[str]) -> list[str]:
    """Reading columns in table order for series identified by ``keys``."""
    return ["t_measurement", "t_report", *keys, "value"]


def observed_neighbours(readings: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                        keys: Sequence[str] = SERIES_KEYS, **want) -> DataFrame:
    """Timed readings with their series neighbours (see :func:`neighbours`)."""
    timed = readings.where(F.col("t_measurement").isNotNull())
    return neighbours(timed, keys, READING_ORDER, "t_measurement", "value", bucket_seconds, **want)


def gap_rows(readings: DataFrame, step: int = 10, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
             keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """One row per gap: consecutive readings more than one step apart in whole seconds."""
    nb = observed_neighbours(readings, bucket_seconds, keys, known_before=False, known_after=False)
    a, b = F.col("t_measurement"), F.col("_next_t")
    whole = whole_seconds(b) - whole_seconds(a)
    return nb.where(b.isNotNull() & (whole > step)).select(
        *keys,
        a.alias("gap_start"),
        b.alias("gap_end"),
        whole.alias("whole_seconds"),
        (F.floor((b - a) / F.lit(step)).cast("bigint") + 1).alias("ticks"),
    )


def _tick_bounds(layout: str, a: Column, b: Column, step: Column) -> tuple[Column, Column, Column]:
    """(first k, last k, tick time as whole seconds for k) of the rows added after a."""
    fa, fb = whole_seconds(a), whole_seconds(b)
    if layout == "edges":
        hi = F.when(b.isNotNull() & ((fb - fa) > step), F.floor((b - a) / step).cast("bigint"))
        return F.lit(0).cast("bigint"), hi, fa
    if layout == "interior":
        hi = F.when(b.isNotNull(), F.floor((fb - fa) / step).cast("bigint") - 1)
        return F.lit(1).cast("bigint"), hi, fa
    if layout == "slots":
        sa = F.floor(fa / step).cast("bigint")
        sb = F.floor(fb / step).cast("bigint")
        hi = F.when(b.isNotNull(), sb - sa - 1)
        return F.lit(1).cast("bigint"), hi, sa * step
    raise ValueError(f"unknown layout {layout!r}; expected one of {LAYOUTS}")


def _impute(method: Column | str, t: Column, prev: Column, nxt: Column, fill_value: Column) -> Column:
    p, n = prev["v"], nxt["v"]
    tp, tn = prev["t"], nxt["t"]
    midpoint = (p + n) / 2
    span = (tn - tp).cast("double")
    linear = F.when(tn == tp, midpoint).otherwise(p + (n - p) * (t - tp).cast("double") / span)
    if isinstance(method, str):
        return {"midpoint": midpoint, "linear": linear, "previous": p, "next": n, "constant": fill_value}[method]
    return (
        F.when(method == "linear", linear)
        .when(method == "previous", p)
        .when(method == "next", n)
        .when(method == "constant", fill_value)
        .otherwise(midpoint)
    )


def fill_gaps(
    readings: DataFrame,
    step: int = 10,
    lag: int = 10,
    layout: str = "edges",
    method: str = "midpoint",
    fill_value: float | None = None,
    settings: DataFrame | None = None,
    flags: bool = False,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    keys: Sequence[str] = SERIES_KEYS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add rows across gaps and impute every missing value.

    With ``settings`` (the series keys, step_seconds, report_lag_seconds,
    fill_method, fill_value), each configured series uses its own step, lag
    and method; the others use the arguments.  With ``flags``, the output
    gains ``generated`` and ``imputed`` columns.  ``keys`` name the columns
    that identify a series.  ``carry`` names further columns of the readings;
    an added row takes them from the reading before its gap.  With them comes
    ``waiting``: TRUE for a missing value that no known one follows yet.
    """
    cols = [*reading_columns(keys), *carry]
    if method not in FILL_METHODS:
        raise ValueError(f"unknown fill method {method!r}; expected one of {FILL_METHODS}")
    timed = readings.where(F.col("t_measurement").isNotNull())
    if settings is not None:
        conf = settings.select(
            *keys,
            F.col("step_seconds").cast("bigint").alias("_step"),
            F.col("report_lag_seconds").cast("bigint").alias("_lag"),
            F.col("fill_method").alias("_method"),
            F.col("fill_value").cast("double").alias("_fill_value"),
        )
        timed = timed.join(conf, on=list(keys), how="left")
        timed = timed.select(
            *cols,
            F.coalesce("_step", F.lit(step).cast("bigint")).alias("_step"),
            F.coalesce("_lag", F.lit(lag).cast("bigint")).alias("_lag"),
            F.when(F.col("_method").isNull(), F.lit(method)).otherwise(F.col("_method")).alias("_method"),
            F.when(F.col("_method").isNull(), F.lit(fill_value).cast("double")).otherwise(F.col("_fill_value")).alias("_fill_value"),
        )
        method_col: Column | str = F.col("_method")
    else:
        timed = timed.select(
            *cols,
            F.lit(step).cast("bigint").alias("_step"),
            F.lit(lag).cast("bigint").alias("_lag"),
            F.lit(fill_value).cast("double").alias("_fill_value"),
        )
        method_col = method

    nb = neighbours(timed, keys, READING_ORDER, "t_measurement", "value", bucket_seconds)
    a, b = F.col("t_measurement"), F.col("_next_t")
    k_lo, k_hi, base = _tick_bounds(layout, a, b, F.col("_step"))
    # Chunk index -1 stands for the observed row itself.
    last_chunk = F.when(k_hi >= k_lo, F.floor((k_hi - k_lo) / TICK_CHUNK).cast("bigint")).otherwise(F.lit(-1).cast("bigint"))
    staged = nb.select(
        "*",
        k_lo.alias("_k_lo"),
        k_hi.alias("_k_hi"),
        base.alias("_base"),
        F.explode(F.sequence(F.lit(-1).cast("bigint"), last_chunk, F.lit(1).cast("bigint"))).alias("_chunk"),
    )
    chunk_first = F.col("_k_lo") + F.col("_chunk") * TICK_CHUNK
    chunk_last = F.least(F.col("_k_hi"), chunk_first + (TICK_CHUNK - 1))
    expanded = staged.select(
        "*",
        F.explode(
            F.when(F.col("_chunk") < 0, F.array(F.lit(-1).cast("bigint"))).otherwise(
                F.sequence(chunk_first, chunk_last, F.lit(1).cast("bigint"))
            )
        ).alias("_k"),
    )
    generated = F.col("_k") >= 0
    tick = (F.col("_base") + F.col("_step") * F.col("_k")).cast(TIME_TYPE)
    t_out = F.when(generated, tick).otherwise(F.col("t_measurement"))
    report_out = F.when(generated, (tick - F.col("_lag")).cast(TIME_TYPE)).otherwise(F.col("t_report"))
    raw_value = F.when(generated, F.lit(None).cast("double")).otherwise(F.col("value"))
    filled = F.coalesce(raw_value, _impute(method_col, t_out, F.col("_prev_known"), F.col("_next_known"), F.col("_fill_value")))
    out_cols = [
        t_out.alias("t_measurement"),
        report_out.alias("t_report"),
        # Named anew, so that both sides of the union have columns of their own; set operations on the result need that.
        *[F.col(k).alias(k) for k in keys],
        filled.cast("double").alias("value"),
    ]
    untimed_cols = [F.col(c) for c in cols]
    if carry:
        out_cols += [*[F.col(c).alias(c) for c in carry], (raw_value.isNull() & F.col("_next_known").isNull()).alias("waiting")]
        untimed_cols += [F.lit(False).alias("waiting")]
    if flags:
        out_cols += [generated.alias("generated"), raw_value.isNull().alias("imputed")]
        untimed_cols += [F.lit(False).alias("generated"), F.col("value").isNull().alias("imputed")]
    untimed = readings.where(F.col("t_measurement").isNull()).select(*untimed_cols)
    return expanded.select(*out_cols).unionByName(untimed)


def gap_ticks(readings: DataFrame, step: int = 10, lag: int = 10, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
              keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """The stamped rows that fill each gap (edges layout), without values."""
    gaps = gap_rows(readings, step, bucket_seconds, keys)
    one = F.lit(1).cast("bigint")
    chunks = gaps.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("ticks") - 1, F.lit(TICK_CHUNK).cast("bigint"))).alias("_from"))
    last = F.least(F.col("ticks") - 1, F.col("_from") + (TICK_CHUNK - 1))
    ticks = chunks.select(*keys, "gap_start", F.explode(F.sequence(F.col("_from"), last, one)).alias("_k"))
    t = (whole_seconds(F.col("gap_start")) + F.lit(step) * F.col("_k")).cast(TIME_TYPE)
    return ticks.select(*keys, "gap_start", t.alias("t_measurement"), (t - lag).cast(TIME_TYPE).alias("t_report"))


def with_next_time(readings: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Timed readings with the next reading's measurement time (``next_t_measurement``)."""
    nb = observed_neighbours(readings, bucket_seconds, known_before=False, known_after=False)
    return nb.select(*READING_COLUMNS, F.col("_next_t").alias("next_t_measurement"))


def with_forward_fill(readings: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Timed readings with the latest known value at or before each (``prev_value``)."""
    nb = observed_neighbours(readings, bucket_seconds, next_time=False, known_after=False)
    return nb.select(*READING_COLUMNS, F.col("_prev_known")["v"].alias("prev_value"))


def with_backward_fill(readings: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Timed readings with the earliest known value at or after each (``next_value``)."""
    nb = observed_neighbours(readings, bucket_seconds, next_time=False, known_before=False)
    return nb.select(*READING_COLUMNS, F.coalesce(F.col("value"), F.col("_next_known")["v"]).alias("next_value"))


def impute_observed_midpoints(readings: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Fill observed NULL values with the midpoint of their known neighbours; add no rows."""
    nb = observed_neighbours(readings, bucket_seconds, next_time=False)
    mid = (F.col("_prev_known")["v"] + F.col("_next_known")["v"]) / 2
    timed = nb.select("t_measurement", "t_report", "device_id", "signal_name", F.coalesce("value", mid).alias("value"))
    return timed.unionByName(readings.where(F.col("t_measurement").isNull()).select(*READING_COLUMNS))
