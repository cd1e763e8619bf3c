"""The gap fill of arriving readings: nothing is lost, and an ordered drain equals the batch fill."""

import datetime as dt
import json
from collections import Counter

from conftest import data_dir

from meterflow.plans import inputs
from meterflow.plans import readings_jobs as rj
from meterflow.sources.bus import EnvelopeFiles, table_files
from meterflow.sources.tables import ENVELOPE_SCHEMA
from meterflow.streaming.incremental import StreamTables, read_output, run_stream

START = 1_700_000_000


def _envelopes(spark, rows):
    """Made-up bus records from (partition, offset, broker second, measured second, value)."""
    def one(partition, offset, at, measured, value):
        payload = {"t_measurement": measured, "t_report": None, "device_id": "m", "signal_name": "s", "value": value}
        when = dt.datetime.fromtimestamp(START + at, dt.timezone.utc)
        return (None, json.dumps(payload).encode(), "t", partition, offset, when, 0)

    return spark.createDataFrame([one(*r) for r in rows], ENVELOPE_SCHEMA).coalesce(1)


def _run(spark, folder, batches):
    """Each batch of records as a file of its own and a run of its own; the filled rows after all."""
    tables = StreamTables(str(folder / "run"), ("filled",))
    for rows in batches:
        _envelopes(spark, rows).write.mode("append").parquet(str(folder / "topic"))
        run_stream(spark, EnvelopeFiles(str(folder / "topic")), tables)
    rows = read_output(spark, tables, "filled").collect()
    return [(None if r["t_measurement"] is None else float(r["t_measurement"]) - START, r["value"], r["generated"], r["settled"])
            for r in sorted(rows, key=lambda r: (r["t_measurement"] is not None, r["t_measurement"]))]


def test_ordered_drain_equals_the_batch_fill(spark, tmp_path):
    for scale in ("odd", "sf0.001"):
        d = data_dir(scale)
        tables = StreamTables(str(tmp_path / scale), ("filled",))
        run_stream(spark, table_files(d, ["envelopes"]), tables)
        ours = read_output(spark, tables, "filled").drop("generated", "settled")
        batch = rj.cleaned(spark, d)
        assert ours.exceptAll(batch).count() == 0
        assert batch.exceptAll(ours).count() == 0


def test_every_record_appears_once_after_both_runs(spark):
    from meterflow.plans.stream_jobs import stream_gap_fill

    d = data_dir("odd")
    keys = ["t_measurement", "t_report", "device_id", "signal_name"]
    ours = Counter(tuple(r) for r in stream_gap_fill(spark, d).where("NOT generated").select(*keys).collect())
    assert ours == Counter(tuple(r) for r in inputs.readings(spark, d, late=True).select(*keys).collect())


def test_gap_is_filled_across_batches(spark, tmp_path):
    rows = _run(spark, tmp_path, [[(0, 0, 0, START, 1.0)], [(0, 1, 20, START + 20, None)], [(0, 2, 40, START + 40, 3.0)]])
    assert Counter(rows) == Counter([
        (0.0, 1.0, False, True), (0.0, 2.0, True, True), (10.0, 2.0, True, True), (20.0, 2.0, True, True),
        (20.0, 2.0, False, True), (20.0, 2.0, True, True), (30.0, 2.0, True, True), (40.0, 2.0, True, True), (40.0, 3.0, False, True),
    ])


def test_timeout_settles_without_a_value_and_the_next_gap_uses_the_last_one(spark, tmp_path):
    day = 86400
    rows = _run(spark, tmp_path, [
        [(0, 0, 0, START, 1.0), (0, 1, 5, START + 5, None)],
        [(0, 2, day, None, 9.0)],  # no time, but its arrival ends the wait
        [(0, 3, day + 1, START + 20, 3.0)],
    ])
    assert Counter(rows) == Counter([
        (None, 9.0, False, True), (0.0, 1.0, False, True), (5.0, None, False, True),
        (5.0, 2.0, True, True), (15.0, 2.0, True, True), (20.0, 3.0, False, True),
    ])


def test_lagging_partition_and_wrong_clock_lose_nothing(spark, tmp_path):
    two_days = 2 * 86400
    rows = _run(spark, tmp_path, [
        [(0, 0, two_days, START + two_days, 1.0), (0, 1, two_days, START + 70 * 365 * 86400, 5.0)],
        [(1, 0, 0, START, 2.0), (0, 2, two_days + 10, START + two_days + 10, 3.0)],
    ])
    assert [r[:2] for r in rows] == [(0.0, 2.0), (two_days, 1.0), (two_days + 10, 3.0), (70 * 365 * 86400.0, 5.0)]
