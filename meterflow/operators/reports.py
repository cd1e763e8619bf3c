"""Operational reports over current readings (one row per series and time).

All aggregations group by keys that include the series or a time interval,
so Spark combines partial aggregates map-side before it shuffles; a hot
meter contributes one partial row per task, not all its readings.  Distinct
counts are computed in two levels (group by the counted key first) instead
of Spark's expand-based distinct aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.payload import SERIES_KEYS
from meterflow.functions.times import (
    TIME_DIFF_TYPE,
    TIME_TYPE,
    floor_to,
    hour_start,
    interval_start,
    timestamp_to_epoch,
    utc_day,
    whole_seconds,
)
from meterflow.operators.ordering import DEFAULT_BUCKET_SECONDS, neighbours, running_before, time_bucket, with_buckets

IMPORT_SIGNAL = "active energy import"
EXPORT_SIGNAL = "active energy export"


def known(col: str = "value") -> Column:
    """A usable value: neither NULL nor NaN."""
    return F.col(col).isNotNull() & ~F.isnan(F.col(col))


def known_value(col: str = "value") -> Column:
    """The value where usable, else NULL, so aggregates skip NULL and NaN alike."""
    return F.when(known(col), F.col(col))


def _value_stats() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(~known(), F.lit(1))).alias("null_values"),
        F.min(known_value()).alias("min_value"),
        F.max(known_value()).alias("max_value"),
        F.avg(known_value()).alias("mean_value"),
    ]


def hourly_rollup(current: DataFrame) -> DataFrame:
    """Readings, missing values and the range and mean of usable values per series and UTC hour."""
    return current.groupBy(*SERIES_KEYS, hour_start(F.col("t_measurement")).alias("hour_start")).agg(*_value_stats())


def resample_mean(current: DataFrame, width_seconds: int = 900) -> DataFrame:
    """Readings and mean usable value per series and fixed-width UTC interval."""
    return current.groupBy(*SERIES_KEYS, interval_start(F.col("t_measurement"), width_seconds).alias("interval_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg(known_value()).alias("mean_value")
    )


def daily_energy_totals(current: DataFrame) -> DataFrame:
    """Imported and exported active energy per meter and UTC day, over usable values."""
    energy = current.where(F.col("signal_name").isin(IMPORT_SIGNAL, EXPORT_SIGNAL))
    return energy.groupBy("device_id", utc_day(F.col("t_measurement")).alias("day")).agg(
        F.sum(F.when(F.col("signal_name") == IMPORT_SIGNAL, known_value())).alias("import_total"),
        F.sum(F.when(F.col("signal_name") == EXPORT_SIGNAL, known_value())).alias("export_total"),
        F.count(F.lit(1)).alias("readings"),
    )


def latest_per_series(current: DataFrame) -> DataFrame:
    """Last measurement time and last usable value with its time, per series."""
    last_known = F.max(F.when(known(), F.struct(F.col("t_measurement").alias("t"), F.col("value").alias("v"))))
    agg = current.groupBy(*SERIES_KEYS).agg(F.max("t_measurement").alias("last_seen"), last_known.alias("_lk"))
    return agg.select(*SERIES_KEYS, "last_seen", F.col("_lk.t").alias("last_value_time"), F.col("_lk.v").alias("last_value"))


def device_inventory(current: DataFrame) -> DataFrame:
    """Signals, readings and time range per meter, in two partial-aggregate levels."""
    per_series = current.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("n"), F.min("t_measurement").alias("lo"), F.max("t_measurement").alias("hi")
    )
    return per_series.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("signals"),
        F.sum("n").alias("readings"),
        F.min("lo").alias("first_time"),
        F.max("hi").alias("last_time"),
    )


def signal_summary(current: DataFrame) -> DataFrame:
    """Meters, readings, missing values and value range per signal, in two aggregate levels."""
    per_meter = current.groupBy("signal_name", "device_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(~known(), F.lit(1))).alias("null_values"),
        F.min(known_value()).alias("lo"),
        F.max(known_value()).alias("hi"),
        F.sum(known_value()).alias("total"),
        F.count(known_value()).alias("known"),
    )
    out = per_meter.groupBy("signal_name").agg(
        F.count(F.lit(1)).alias("meters"),
        F.sum("readings").alias("readings"),
        F.sum("null_values").alias("null_values"),
        F.min("lo").alias("min_value"),
        F.max("hi").alias("max_value"),
        (F.sum("total") / F.sum("known")).alias("mean_value"),
    )
    return out


def top_meters(current: DataFrame, k: int = 10) -> DataFrame:
    """The k meters with the most readings; ties go to the smaller device_id.

    Spark plans order-by-limit as a per-partition top-k merged on the
    driver side of the final stage, so only k rows per task move.
    """
    counts = current.groupBy("device_id").agg(F.count(F.lit(1)).alias("readings"))
    top = counts.orderBy(F.col("readings").desc(), F.col("device_id").asc()).limit(k)
    w = Window.orderBy(F.col("readings").desc(), F.col("device_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "device_id", "readings")


def report_lag_deviation(current: DataFrame, expected_lag: int = 10, tolerance: int = 1) -> DataFrame:
    """Readings whose report lead differs from the expected lag by more than the tolerance."""
    dev = ((F.col("t_measurement") - F.col("t_report")) - F.lit(expected_lag)).cast(TIME_DIFF_TYPE)
    return current.where(F.col("t_report").isNotNull() & (F.abs(dev) > tolerance)).select(
        *SERIES_KEYS, "t_measurement", "t_report", dev.alias("deviation_seconds")
    )


def stuck_value_runs(current: DataFrame, min_length: int = 20, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Maximal runs of consecutive readings repeating one exact value (NULL or NaN ends a run).

    One shuffle, by (series, hour).  Runs are first found inside each bucket;
    a run that is not at a bucket edge is final.  Only edge runs, at most two
    per bucket, are stitched across buckets: a run starting at its bucket's
    first reading continues the previous bucket's last run when that
    bucket's last reading holds the same usable value.
    """
    base = current.select(*SERIES_KEYS, "t_measurement", "value")
    staged, series, part = with_buckets(base, SERIES_KEYS, time_bucket("t_measurement", bucket_seconds))
    w = Window.partitionBy(*part).orderBy("t_measurement")
    prev = F.lag(F.struct(F.col("value").alias("v"))).over(w)
    scanned = staged.select("*", prev.alias("_prev"))
    pv = F.col("_prev")["v"]
    starts = known() & (F.col("_prev").isNull() | pv.isNull() | F.isnan(pv) | (pv != F.col("value")))
    marked = scanned.select("*", F.when(starts, F.col("t_measurement")).alias("_start"))
    keyed = marked.select("*", F.last("_start", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_run"))
    local = keyed.where(known()).groupBy(*part, "_run").agg(
        *[F.first(k).alias(k) for k in SERIES_KEYS],
        F.max("t_measurement").alias("run_end"), F.count(F.lit(1)).alias("readings"), F.first("value").alias("value")
    )
    edges_of_bucket = keyed.groupBy(*part).agg(
        F.min("t_measurement").alias("_first_t"),
        F.max("t_measurement").alias("_last_t"),
        F.max(F.struct(F.col("t_measurement").alias("t"), F.col("value").alias("v"))).alias("_last_row"),
    )
    ws = Window.partitionBy(*series).orderBy("_bucket")
    edges_of_bucket = edges_of_bucket.select(*part, "_first_t", "_last_t", F.lag(F.col("_last_row")["v"]).over(ws).alias("_prev_last_v"))
    runs = local.join(edges_of_bucket, on=part)
    at_edge = (F.col("_run") == F.col("_first_t")) | (F.col("run_end") == F.col("_last_t"))
    middle = runs.where(~at_edge).select(*SERIES_KEYS, F.col("_run").alias("run_start"), "run_end", "readings", "value")
    edge = runs.where(at_edge)
    continues = (F.col("_run") == F.col("_first_t")) & F.col("_prev_last_v").isNotNull() & ~F.isnan("_prev_last_v") & (
        F.col("_prev_last_v") == F.col("value")
    )
    we = Window.partitionBy(*series).orderBy("_run")
    grouped = edge.select("*", F.sum(F.when(continues, 0).otherwise(1)).over(we.rowsBetween(Window.unboundedPreceding, 0)).alias("_chain"))
    stitched = grouped.groupBy(*series, "_chain").agg(
        F.first(F.col("device_id")).alias("device_id"),
        F.first(F.col("signal_name")).alias("signal_name"),
        F.min("_run").alias("run_start"),
        F.max("run_end").alias("run_end"),
        F.sum("readings").alias("readings"),
        F.first("value").alias("value"),
    ).select(*SERIES_KEYS, "run_start", "run_end", "readings", "value")
    return middle.unionByName(stitched).where(F.col("readings") >= min_length).select(
        *SERIES_KEYS,
        F.col("run_start").cast(TIME_TYPE).alias("run_start"),
        "run_end",
        F.col("readings").cast("bigint").alias("readings"),
        "value",
    )


def trailing_mean(current: DataFrame, window_seconds: int = 3600) -> DataFrame:
    """Mean of usable values over (t - window, t] of each reading's series.

    Time is cut into slices as long as the window, so a window is the start of
    its reading's slice up to the reading, plus the end of the slice before.
    A copy of every reading, moved one window ahead, puts both parts into one
    slice: the copies still ahead of the reading are that end.  Both parts are
    running aggregates, so the work per reading doesn't grow with the window,
    and no task needs more than two slices of a series at once.
    """
    width = window_seconds * 10_000_000
    units = (F.col("t_measurement") * F.lit(10_000_000)).cast("bigint")
    moved = F.explode(F.array(F.lit(False), F.lit(True))).alias("_moved")
    rows = current.select(*SERIES_KEYS, "t_measurement", "value", moved)
    rows = rows.withColumn("_u", units + F.when(F.col("_moved"), F.lit(width)).otherwise(F.lit(0)))
    staged, _, part = with_buckets(rows, SERIES_KEYS, floor_to(F.col("_u"), width))
    up_to_here = Window.partitionBy(*part).orderBy("_u").rangeBetween(Window.unboundedPreceding, 0)
    still_ahead = Window.partitionBy(*part).orderBy(F.desc("_u")).rangeBetween(Window.unboundedPreceding, -1)
    own, before = ~F.col("_moved"), F.col("_moved")

    def both(agg, what: Column) -> Column:
        return F.coalesce(agg(F.when(own, what)).over(up_to_here), F.lit(0)) + F.coalesce(
            agg(F.when(before, what)).over(still_ahead), F.lit(0)
        )

    scored = staged.select(
        "*",
        both(F.count, F.lit(1)).alias("window_readings"),
        both(F.count, known_value()).alias("_known"),
        both(F.sum, known_value()).alias("_sum"),
    )
    mean = F.when(F.col("_known") > 0, F.col("_sum") / F.col("_known"))
    return scored.where(own).select(*SERIES_KEYS, "t_measurement", "value", "window_readings", mean.alias("window_mean"))


def outages(current: DataFrame, settings: DataFrame | None, default_step: int = 10, factor: int = 10,
            bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Silences longer than ``factor`` cadence steps between consecutive readings."""
    nb = neighbours(current.select(*SERIES_KEYS, "t_measurement", "value"), SERIES_KEYS, ["t_measurement"],
                    "t_measurement", "value", bucket_seconds, known_before=False, known_after=False)
    nb = with_step(nb, settings, default_step)
    a, b, step = F.col("t_measurement"), F.col("_next_t"), F.col("_step")
    gap = (b - a).cast(TIME_DIFF_TYPE)
    return nb.where(b.isNotNull() & (gap > factor * step)).select(
        *SERIES_KEYS,
        a.alias("outage_start"),
        b.alias("outage_end"),
        gap.alias("duration_seconds"),
        (F.floor(gap / step).cast("bigint") - 1).alias("missed_steps"),
    )


def concurrent_outages(outages: DataFrame) -> DataFrame:
    """How many series and meters were silent at once, per stretch of time in which neither number changes.

    Starts and ends of outages are changes of a running count.  A meter is
    silent while its own count is above zero, so its changes are those where
    that count leaves or returns to zero.
    """
    ends = F.explode(F.array(
        F.struct(F.col("outage_start").alias("t"), F.lit(1).alias("change")),
        F.struct(F.col("outage_end").alias("t"), F.lit(-1).alias("change")),
    )).alias("_end")
    by_meter = outages.select("device_id", ends).groupBy("device_id", F.col("_end.t").alias("t")).agg(
        F.sum("_end.change").alias("series_change")
    )
    counted = running_before(by_meter, ["device_id"], ["t"], time_bucket("t"), "series_change", "_after", how="sum", inclusive=True)
    silent, was_silent = F.col("_after") > 0, F.col("_after") > F.col("series_change")
    changes = counted.groupBy("t").agg(
        F.sum("series_change").alias("series_change"),
        F.sum(silent.cast("bigint") - was_silent.cast("bigint")).alias("meter_change"),
    ).where("series_change <> 0 OR meter_change <> 0")
    levels = changes
    for change, level in (("series_change", "silent_series"), ("meter_change", "silent_meters")):
        levels = running_before(levels, [], ["t"], time_bucket("t"), change, level, how="sum", inclusive=True)
    stretches = neighbours(levels, [], ["t"], "t", "silent_series", known_before=False, known_after=False)
    return stretches.where("silent_series > 0").select(
        F.col("t").alias("start_time"), F.col("_next_t").alias("end_time"), "silent_series", "silent_meters"
    )


def apparent_power(current: DataFrame) -> DataFrame:
    """Each phase current with the latest voltage of its meter and phase at or before it, and their product."""
    signal = F.split("signal_name", " ")
    phases = [f"{kind} l{n}" for kind in ("current", "voltage") for n in (1, 2, 3)]
    is_current = signal[0] == "current"
    rows = current.where(F.col("signal_name").isin(phases) & known()).select(
        "device_id",
        signal[1].alias("phase"),
        "t_measurement",
        is_current.alias("is_current"),
        F.when(is_current, F.col("value")).alias("current"),
        F.when(~is_current, F.col("value")).alias("voltage"),
    )
    # At equal times the voltage sorts first, so it is in force for the current.
    joined = neighbours(rows, ["device_id", "phase"], ["t_measurement", "is_current"], "t_measurement", "voltage",
                        next_time=False, known_after=False)
    voltage = F.col("_prev_known")
    return joined.where("is_current").select(
        "device_id", "phase", "t_measurement", "current",
        voltage["v"].alias("voltage"), voltage["t"].alias("voltage_time"), (F.col("current") * voltage["v"]).alias("apparent_power"),
    )


def dated_ahead(lineage: DataFrame, seconds: int = 86400) -> DataFrame:
    """Readings measured, by their meter's clock, more than ``seconds`` after the bus received them."""
    ahead = (F.col("t_measurement") - timestamp_to_epoch(F.col("timestamp"))).cast(TIME_DIFF_TYPE)
    return lineage.select("topic", "partition", "offset", *SERIES_KEYS, "t_measurement", ahead.alias("seconds_ahead")).where(
        F.col("seconds_ahead") > seconds
    )


def with_step(df: DataFrame, settings: DataFrame | None, default_step: int = 10) -> DataFrame:
    """Attach each series' configured step (``_step``), the default where unconfigured."""
    if settings is None:
        return df.withColumn("_step", F.lit(default_step).cast("bigint"))
    conf = settings.select(*SERIES_KEYS, F.col("step_seconds").cast("bigint").alias("_cfg_step"))
    return df.join(conf, on=SERIES_KEYS, how="left").withColumn(
        "_step", F.coalesce(F.col("_cfg_step"), F.lit(default_step).cast("bigint"))
    ).drop("_cfg_step")


def hourly_completeness(current: DataFrame, settings: DataFrame | None, default_step: int = 10) -> DataFrame:
    """Share of cadence slots starting in each hour that hold a reading, over each series' hour range.

    An hour in which no slot starts, as with steps above an hour, has no share.
    """
    stepped = with_step(current.select(*SERIES_KEYS, "t_measurement"), settings, default_step)
    sec = whole_seconds(F.col("t_measurement"))
    slots = stepped.select(*SERIES_KEYS, "_step", floor_to(sec, F.col("_step")).alias("_slot"), floor_to(sec, 3600).alias("_hour"))
    filled = slots.groupBy(*SERIES_KEYS, "_step", floor_to(F.col("_slot"), 3600).alias("_h")).agg(
        F.countDistinct("_slot").alias("slots")
    )
    spans = slots.groupBy(*SERIES_KEYS, "_step").agg(F.min("_hour").alias("_lo"), F.max("_hour").alias("_hi"))
    hours = spans.select(*SERIES_KEYS, "_step", F.explode(F.sequence("_lo", "_hi", F.lit(3600).cast("bigint"))).alias("_h"))
    joined = hours.join(filled, on=[*SERIES_KEYS, "_step", "_h"], how="left")
    step = F.col("_step")
    # slots [S j, S j + S) starting in [h, h + 3600): j from ceil(h / S) to ceil((h + 3600) / S) - 1
    expected = F.ceil((F.col("_h") + 3600) / step) - F.ceil(F.col("_h") / step)
    return joined.select(
        *SERIES_KEYS,
        F.timestamp_seconds("_h").alias("hour_start"),
        F.coalesce("slots", F.lit(0)).cast("bigint").alias("slots"),
        expected.cast("bigint").alias("expected_slots"),
        (F.coalesce("slots", F.lit(0)) / F.nullif(expected, F.lit(0))).cast("double").alias("completeness"),
    )


def failure_label_counts(checked: DataFrame) -> DataFrame:
    """Rows per (signal, message) and their share of the signal's rows."""
    counts = checked.groupBy("signal_name", "test_output").agg(F.count(F.lit(1)).alias("readings"))
    w = Window.partitionBy("signal_name")
    return counts.select("signal_name", "test_output", "readings", (F.col("readings") / F.sum("readings").over(w)).alias("share"))


def daily_pass_rate(checked: DataFrame) -> DataFrame:
    """Readings, passes and pass rate per meter and UTC day of checked readings."""
    rows = checked.where(F.col("device_id").isNotNull() & F.col("t_measurement").isNotNull())
    agg = rows.groupBy("device_id", utc_day(F.col("t_measurement")).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.count(F.when(F.col("all_tests_passed"), F.lit(1))).alias("passed")
    )
    return agg.select("device_id", "day", "readings", "passed", (F.col("passed") / F.col("readings")).alias("pass_rate"))


def series_quality(lineage_checked: DataFrame, slot_seconds: int = 10) -> DataFrame:
    """Completeness, repetition and validity per series of distinct records."""
    rows = lineage_checked.where(F.col("device_id").isNotNull() & F.col("signal_name").isNotNull() & F.col("t_measurement").isNotNull())
    per_time = rows.groupBy(*SERIES_KEYS, "t_measurement").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("value").isNull(), F.lit(1))).alias("null_values"),
        F.count(F.when(~F.col("all_tests_passed"), F.lit(1))).alias("failed"),
    )
    slot = floor_to(whole_seconds(F.col("t_measurement")), slot_seconds)
    per_slot = per_time.groupBy(*SERIES_KEYS, slot.alias("_slot")).agg(
        F.sum("records").alias("records"),
        F.count(F.lit(1)).alias("distinct_times"),
        F.sum("null_values").alias("null_values"),
        F.sum("failed").alias("failed"),
        F.min("t_measurement").alias("first_time"),
        F.max("t_measurement").alias("last_time"),
    )
    s = per_slot.groupBy(*SERIES_KEYS).agg(
        F.sum("records").alias("records"),
        F.sum("distinct_times").alias("distinct_times"),
        F.sum("null_values").alias("null_values"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.count(F.lit(1)).alias("slots"),
        F.min("_slot").alias("_lo"),
        F.max("_slot").alias("_hi"),
        F.sum("failed").alias("failed"),
    )
    expected = (F.col("_hi") - F.col("_lo")) / slot_seconds + 1
    return s.select(
        *SERIES_KEYS,
        F.col("records").cast("bigint").alias("records"),
        F.col("distinct_times").cast("bigint").alias("distinct_times"),
        (F.col("records") - F.col("distinct_times")).cast("bigint").alias("repeated_times"),
        F.col("null_values").cast("bigint").alias("null_values"),
        "first_time",
        "last_time",
        F.col("slots").cast("bigint").alias("slots"),
        expected.cast("bigint").alias("expected_slots"),
        (F.col("slots") / expected).cast("double").alias("completeness"),
        F.col("failed").cast("bigint").alias("failed"),
        (F.col("failed") / F.col("records")).cast("double").alias("failure_rate"),
    )


def cadence_audit(current: DataFrame, settings: DataFrame, tolerance: float = 0.5, accuracy: int = 10000,
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Configured cadence against the smallest common spacing of each series.

    Meters skip many ticks, so the spacing that a tenth of the readings keep
    or undercut tells a series' step.  A series for which it lies more than
    ``tolerance`` times the configured step away from that step, or that has
    no settings row, is flagged, since gap filling on a wrong step invents or
    hides gaps; so is a configured series that sends nothing.  The quantile
    comes from a mergeable sketch, so a hot series costs one sketch per task.
    """
    nb = neighbours(current.select(*SERIES_KEYS, "t_measurement", "value"), SERIES_KEYS, ["t_measurement"],
                    "t_measurement", "value", bucket_seconds, known_before=False, known_after=False)
    spacing = (F.col("_next_t") - F.col("t_measurement")).cast("double")
    observed = nb.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx(spacing, 0.1, accuracy).alias("common_spacing"),
    )
    conf = settings.select(*SERIES_KEYS, F.col("step_seconds").cast("int").alias("configured_step"))
    joined = observed.join(conf, on=SERIES_KEYS, how="full").fillna(0, "readings")
    ok = F.col("configured_step").isNotNull() & (F.col("readings") > 0) & (
        F.col("common_spacing").isNull()
        | (F.abs(F.col("common_spacing") - F.col("configured_step")) <= tolerance * F.col("configured_step"))
    )
    return joined.select(*SERIES_KEYS, "readings", "configured_step", "common_spacing", ok.alias("matches_configuration"))
