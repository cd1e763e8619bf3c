"""Batched payloads, CSV exports and series names, on small rows made up for the tests."""

import datetime as dt
from decimal import Decimal

from meterflow.functions.payload import READING_SCHEMA, coerce_readings
from meterflow.operators.current import unified_readings
from meterflow.operators.records import batched_readings
from meterflow.operators.reports import trailing_mean
from meterflow.sources.csv_export import read_csv, write_csv
from meterflow.sources.tables import ENVELOPE_SCHEMA

NOW = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_only_objects_of_whole_arrays_give_readings(spark):
    payloads = [
        b'[{"t_measurement":1699999999.1234567,"value":NaN},3,null,"x",[{"value":1}],{},{"value":"7"},{"device_id":"a"}]',
        b'[{"value":1},', b'{"value":1}', b'[{"value":1}],[{"value":2}]', b"[]", b"", None,
        b'["{\\"value\\":1}", {"value":5}, {"value":5}]',
    ]
    rows = spark.createDataFrame([(None, p, "t", 0, i, NOW, 0) for i, p in enumerate(payloads)], ENVELOPE_SCHEMA)
    got = {(r["offset"], r["position"]): (r["t_measurement"], r["device_id"], str(r["value"])) for r in batched_readings(rows).collect()}
    assert got == {
        (0, 0): (Decimal("1699999999.1234567"), None, "nan"), (0, 7): (None, "a", "None"),
        (7, 1): (None, None, "5.0"), (7, 2): (None, None, "5.0"),
    }


def test_any_text_survives_an_export(spark, tmp_path):
    texts = [None, "", " x ", 'q"u,o\\', "l\nm\r\n", "a\rb", "\r", "\\", '"', '\\"', "ü ", "null"]
    rows = [(Decimal("-1.5"), None, t, t, float("nan") if i % 2 else 0.1 + i) for i, t in enumerate(texts)] + [(None,) * 5]
    readings = spark.createDataFrame(rows, READING_SCHEMA)
    write_csv(readings, str(tmp_path / "csv"))
    loaded = read_csv(spark, str(tmp_path / "csv"))
    assert readings.exceptAll(loaded).count() == 0 and loaded.count() == len(rows)


def test_text_that_is_no_number_loads_as_null(spark):
    texts = ["null", "n/a", "17,5", "1d", "0x1p3", "", "1.5", " 2 ", "NaN", "1e3"]
    rows = spark.createDataFrame([(t, t) for t in texts], "value string, t_measurement string")
    got = [(str(r["value"]), r["t_measurement"]) for r in coerce_readings(rows).collect()]
    assert [v for v, _ in got] == ["None"] * 6 + ["1.5", "2.0", "nan", "1000.0"]
    assert [t for _, t in got] == [None] * 6 + [Decimal("1.5"), Decimal("2"), None, Decimal("1000")]


def test_series_names_join_across_case_and_white_space(spark):
    names = [("M1", "Volt  L1"), ("m1 ", "　volt\tl1 "), ("m1", "volt l1"), ("É1", "x")]
    rows = [("t", 0, i, NOW, Decimal(5), None, d, s, float(i)) for i, (d, s) in enumerate(names)]
    schema = ("topic string, partition int, offset long, timestamp timestamp, t_measurement decimal(17,7), "
              "t_report decimal(17,7), device_id string, signal_name string, value double")
    got = {(r["device_id"], r["signal_name"]): (r["offset"], r["renamed"]) for r in unified_readings(spark.createDataFrame(rows, schema)).collect()}
    assert got == {("m1", "volt l1"): (2, False), ("É1", "x"): (3, False)}


def test_trailing_mean_equals_brute_force(spark):
    values = [1.0, None, float("nan"), 4.0, 5.0, -2.5, 1e9, 7.0]
    times = [Decimal(x) for x in ("-3600", "-0.0000001", "0", "3599.9999999", "3600", "3600.0000001", "7200", "20000")]
    rows = [("m", "s", t, v) for t, v in zip(times, values)]
    current = spark.createDataFrame(rows, "device_id string, signal_name string, t_measurement decimal(17,7), value double")
    for r in trailing_mean(current).collect():
        inside = [v for t, v in zip(times, values) if r["t_measurement"] - 3600 < t <= r["t_measurement"]]
        usable = [v for v in inside if v is not None and v == v]
        assert r["window_readings"] == len(inside)
        assert r["window_mean"] == (sum(usable) / len(usable) if usable else None)
