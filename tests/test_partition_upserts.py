"""Upserts touch only the partitions they change, and a stop between two partitions loses nothing."""

import datetime as dt

from pyspark.sql import functions as F

from meterflow.sources.bus import EnvelopeFiles
from meterflow.streaming.batches import replace_partitions
from meterflow.streaming.incremental import CURRENT_SCHEMA, StreamTables, read_current, read_output, run_stream, upsert_current
from test_gap_stream import START, _envelopes

DAY = 86400


def _readings(spark, rows):
    """Made-up readings of one series from (day, offset, value)."""
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    table = spark.createDataFrame(
        [(d * DAY, "m", "s", v, "t", 0, o, at) for d, o, v in rows],
        "t_measurement long, device_id string, signal_name string, value double, topic string, partition int, offset long, timestamp timestamp",
    )
    return table.withColumn("t_report", F.lit(None)).select(*[F.col(f.name).cast(f.dataType) for f in CURRENT_SCHEMA])


def _values(spark, table):
    return {int(r["t_measurement"]) // DAY: r["value"] for r in read_current(spark, table).collect()}


def test_upsert_writes_only_touched_days(spark, tmp_path):
    table = str(tmp_path / "current")
    upsert_current(spark, table, _readings(spark, [(day, day, 1.0) for day in range(5)]), 0)
    upsert_current(spark, table, _readings(spark, [(3, 9, 2.0), (7, 10, 2.0)]), 1)
    written = sorted(p.parent.name for p in (tmp_path / "current").glob("day=*/version=1"))
    assert written == ["day=3", "day=7"]
    assert _values(spark, table) == {0: 1.0, 1: 1.0, 2: 1.0, 3: 2.0, 4: 1.0, 7: 2.0}


def test_stop_between_two_partitions_loses_nothing(spark, tmp_path):
    table = str(tmp_path / "current")
    late = _readings(spark, [(0, 5, 2.0), (1, 6, 2.0)])
    upsert_current(spark, table, _readings(spark, [(0, 0, 1.0), (1, 1, 1.0)]), 0)
    # As if the upsert had stopped with one of its two days in place.
    replace_partitions(late.where("offset = 5").withColumn("day", F.lit(0)), table, "day", 1)
    assert _values(spark, table) == {0: 2.0, 1: 1.0}
    upsert_current(spark, table, late, 1)
    assert _values(spark, table) == {0: 2.0, 1: 2.0}


def test_latest_row_follows_newer_late_and_corrected_readings(spark, tmp_path):
    tables = StreamTables(str(tmp_path / "run"), ("latest",))
    # (partition, offset, broker second, measured second, value) and the latest (seen, value time, value) after it.
    steps = [
        ((0, 0, 10, 10, 1.0), (10, 10, 1.0)),
        ((0, 1, 20, 20, 2.0), (20, 20, 2.0)),
        ((0, 2, 30, 30, None), (30, 20, 2.0)),
        ((0, 3, 40, 5, 9.0), (30, 20, 2.0)),
        ((0, 4, 50, 20, None), (30, 10, 1.0)),
        ((0, 5, 60, 25, 3.0), (30, 25, 3.0)),
    ]
    for (partition, offset, at, measured, value), expected in steps:
        _envelopes(spark, [(partition, offset, at, START + measured, value)]).write.mode("append").parquet(str(tmp_path / "topic"))
        run_stream(spark, EnvelopeFiles(str(tmp_path / "topic")), tables)
        row = read_output(spark, tables, "latest").first()
        assert (float(row["last_seen"]) - START, float(row["last_value_time"]) - START, row["last_value"]) == expected
