"""Report jobs: each takes (spark, tables_dir) and returns a lazy DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import backtest, clocks, delivery, profiles, reports, rules, sketches
from meterflow.operators import quality
from meterflow.operators import records as rec
from meterflow.plans import inputs, readings_jobs
from meterflow.sources import tables


# Reports over current readings.
def hourly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series and UTC hour: readings, missing values and the range and mean of known values."""
    return reports.hourly_rollup(inputs.current(spark, tables_dir))


def resample_15min_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series and 15-minute interval: readings and the mean of known values."""
    return reports.resample_mean(inputs.current(spark, tables_dir), 900)


def daily_energy_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imported and exported active energy per meter and UTC day."""
    return reports.daily_energy_totals(inputs.current(spark, tables_dir))


def latest_reading_per_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series' last measurement time and last known value."""
    return reports.latest_per_series(inputs.current(spark, tables_dir))


def device_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every meter with its signals, readings and first and last measurement time."""
    return reports.device_inventory(inputs.current(spark, tables_dir))


def signal_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per signal across the fleet: meters, readings, missing values and value range."""
    return reports.signal_summary(inputs.current(spark, tables_dir))


def top_meters_by_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten meters sending the most readings."""
    return reports.top_meters(inputs.current(spark, tables_dir), 10)


def report_lag_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose report time is not about 10 seconds before the measurement (clock faults)."""
    return reports.report_lag_deviation(inputs.current(spark, tables_dir))


def stuck_value_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of 20 or more consecutive readings repeating one value (stuck registers)."""
    return reports.stuck_value_runs(inputs.current(spark, tables_dir), 20)


def trailing_hour_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading with the mean of its series' known values over the trailing hour."""
    return reports.trailing_mean(inputs.current(spark, tables_dir), 3600)


def complete_load_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken 15-minute load profiles; silent intervals take the usual value of their time of the week or day."""
    return profiles.complete_profiles(resample_15min_mean(spark, tables_dir))


def meter_clock_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fast each meter's clock gains or loses against the bus, undisturbed by late deliveries."""
    return clocks.clock_drift(inputs.lineage(spark, tables_dir))


def outage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silences longer than ten configured cadence steps in each series."""
    return reports.outages(inputs.current(spark, tables_dir), tables.series_settings(spark, tables_dir))


def concurrent_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many series and meters were silent at the same time, to tell network faults from broken meters."""
    return reports.concurrent_outages(outage_report(spark, tables_dir))


def apparent_power_by_phase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each phase current with the voltage then in force on its phase, and the apparent power."""
    return reports.apparent_power(inputs.current(spark, tables_dir))


def future_dated_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings dated over a day after the bus received them (wrong meter clocks)."""
    return reports.dated_ahead(inputs.lineage(spark, tables_dir))


def cadence_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series' configured cadence against its observed median spacing, flagging mismatches."""
    return reports.cadence_audit(inputs.current(spark, tables_dir), tables.series_settings(spark, tables_dir))


def hourly_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each series' cadence slots per UTC hour that hold a reading, empty hours included."""
    return reports.hourly_completeness(inputs.current(spark, tables_dir), tables.series_settings(spark, tables_dir))


def merge_late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-readings table built from the first drain, then the late records upserted into it.

    Only the day partitions the late records touch are rewritten; merging
    the same records again would change nothing.
    """
    from meterflow.sources.workspace import new_run_dir
    from meterflow.streaming.incremental import read_current, upsert_current

    table = new_run_dir(spark, "merge_late_readings")
    upsert_current(spark, table, rec.readings_with_record(tables.envelopes(spark, tables_dir)), 0)
    upsert_current(spark, table, rec.readings_with_record(tables.late_envelopes(spark, tables_dir)), 1)
    return read_current(spark, table)


def conflicting_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements delivered more than once with differing content, with first and last value."""
    from meterflow.operators.conflicts import conflicting_readings as conflicts

    return conflicts(inputs.lineage(spark, tables_dir, late=True))


# Quality reports.
def failure_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checked, gap-filled readings counted by signal and validation message, with shares."""
    return reports.failure_label_counts(readings_jobs.checked(spark, tables_dir))


def daily_pass_rate_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of checked, gap-filled readings passing every check, per meter and UTC day."""
    return reports.daily_pass_rate(readings_jobs.checked(spark, tables_dir))


def series_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: records, repeated times, missing values, slot completeness and failure rate."""
    checked = quality.validate(inputs.lineage(spark, tables_dir), tables.range_rules(spark, tables_dir))
    return reports.series_quality(checked, 10)


def rules_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series with readings, rules or both, to find unguarded series and stale rules."""
    return rules.rules_coverage(inputs.current(spark, tables_dir), tables.range_rules(spark, tables_dir))


def rule_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series whose range rules are repeated, differ, or are inverted."""
    return rules.rule_conflicts(tables.range_rules(spark, tables_dir))


def derive_range_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proposed range rules: each series' 0.5th and 99.5th percentile values, exactly."""
    return rules.derive_range_rules(inputs.current(spark, tables_dir))


def sigma_clipped_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A robust normal band per series from repeated three-sigma clipping."""
    return rules.sigma_clipped_bounds(spark, inputs.current(spark, tables_dir))


def fill_method_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of each fill method at restoring every tenth known value, per signal."""
    return backtest.fill_method_backtest(inputs.current(spark, tables_dir))


# Delivery health of the bus.
def partition_offset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bus partition: rows, distinct records, repeats, offset range, holes and time range."""
    return delivery.partition_offset_summary(tables.envelopes(spark, tables_dir))


def offset_holes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing offsets inside each bus partition's offset range."""
    return delivery.offset_holes(tables.envelopes(spark, tables_dir))


def redelivered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bus records delivered more than once across both drains, with their copies."""
    return delivery.redelivered(tables.envelopes(spark, tables_dir), tables.late_envelopes(spark, tables_dir))


def resent_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Producer re-sends: distinct records carrying byte-identical payloads."""
    return delivery.resent_payloads(inputs.records(spark, tables_dir))


def ingest_throughput_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bus load per partition and broker hour: rows, distinct records and payload bytes."""
    return delivery.ingest_throughput(tables.envelopes(spark, tables_dir))


def arrival_lag_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter: readings, mean and greatest delivery lag, and how many arrived over a minute late."""
    return delivery.arrival_lag_by_device(inputs.lineage(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that reached the bus more than five minutes after they were measured."""
    return delivery.late_arrivals(inputs.lineage(spark, tables_dir))


def out_of_order_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings delivered after a later measurement of their series had already arrived."""
    return delivery.out_of_order_arrivals(inputs.lineage(spark, tables_dir))


def key_payload_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed records whose key does not name the meter in their payload."""
    return delivery.key_payload_mismatch(inputs.keyed_lineage(spark, tables_dir))


def meter_partition_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter: keyed and unkeyed records and how many bus partitions they use."""
    return delivery.meter_partition_spread(inputs.keyed_lineage(spark, tables_dir))


def payload_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload shapes: records per set of top-level JSON fields and how many quote their times."""
    return delivery.payload_field_profile(tables.envelopes(spark, tables_dir))


def audit_sample_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded one-percent Bernoulli sample of distinct bus records for manual payload audits."""
    return delivery.audit_sample(tables.envelopes(spark, tables_dir), 0.01, seed=42)


# Approximate statistics.
def approx_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5th, 50th and 95th percentile of each series' usable values, from a quantile sketch."""
    return sketches.approx_value_quantiles(inputs.current(spark, tables_dir))


def approx_arrival_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 99th-percentile delivery lag per bus partition, from a mergeable quantile sketch."""
    return delivery.approx_lag_quantiles(inputs.lineage(spark, tables_dir))


def approx_distinct_series_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct series reporting in each UTC hour (HyperLogLog++)."""
    return sketches.approx_series_per_hour(inputs.current(spark, tables_dir))


def approx_distinct_meters_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct meters heard per UTC day and bus partition (HyperLogLog++)."""
    return delivery.approx_meters_per_day(inputs.lineage(spark, tables_dir))
