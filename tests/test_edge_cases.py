"""Hand-built cases for parsing, gap filling and validation."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from meterflow.functions.payload import READING_SCHEMA
from meterflow.functions.times import format_epoch
from meterflow.operators import gaps, quality
from meterflow.operators.records import encode_messages, parse_readings
from meterflow.operators.reports import cadence_audit, hourly_completeness

# Payloads and readings in this module are made up for the test, including the deliberately broken ones.
FULL = '{"t_measurement": 1700000000.5, "t_report": 1699999990.5, "device_id": "m1", "signal_name": "s", "value": 7}'


def parse_one(spark, payload):
    df = spark.createDataFrame([(payload,)], "value string")
    return parse_readings(df).collect()[0]


@pytest.mark.parametrize(
    "payload,expected",
    [
        (FULL, (Decimal("1700000000.5"), Decimal("1699999990.5"), "m1", "s", 7.0)),
        ('{"t_measurement": "1700000000.5", "t_report": "1699999990.5", "device_id": "m1", "signal_name": "s", "value": 7}',
         (Decimal("1700000000.5"), Decimal("1699999990.5"), "m1", "s", 7.0)),
        ('{"t_measurement": 1700000000.5, "device_id": "m1", "signal_name": "s"}', (Decimal("1700000000.5"), None, "m1", "s", None)),
        ('{"value": 1, "fw": "2.6.7", "device_id": "m1"}', (None, None, "m1", None, 1.0)),
        ('{"t_measurement": 1700000000.12345675}', (Decimal("1700000000.1234568"), None, None, None, None)),
        ('{"t_measurement": 17000000000.5}', (None, None, None, None, None)),
        ('{"t_measurement": 1700000000.5, "t', (None,) * 5),
        ("heartbeat 12", (None,) * 5),
        ("{}", (None,) * 5),
        ("", (None,) * 5),
        (None, (None,) * 5),
        ('[{"t_measurement": 1, "device_id": "m1"}]', (None,) * 5),
        ('{"device_id": "mtr-1 ", "signal_name": "voltage l1", "value": 1.5}', (None, None, "mtr-1 ", "voltage l1", 1.5)),
    ],
)
def test_parse_cases(spark, payload, expected):
    assert tuple(parse_one(spark, payload)) == expected


@pytest.mark.parametrize(
    "payload",
    [FULL + " xyz", FULL + FULL, FULL + "," + FULL, "{'device_id': 'm1'}", "[" + FULL + "]", FULL[:-1], "7", "null", ""],
)
def test_anything_but_one_json_object_gives_no_reading(spark, payload):
    assert tuple(parse_one(spark, payload)) == (None,) * 5


@pytest.mark.parametrize(
    "fields,expected",
    [
        ('"device_id": 123, "signal_name": "s"', (None, None, None, "s", None)),
        ('"device_id": {"a": 1}, "signal_name": true', (None,) * 5),
        ('"value": "NaN", "device_id": "m1"', (None, None, "m1", None, None)),
        ('"value": Infinity, "device_id": "m1"', (None,) * 5),
        ('"value": -INF, "device_id": "m1"', (None,) * 5),
        ('"value": 1, "fw": +Infinity', (None,) * 5),
        ('"value": 1, "fw": "INF", "device_id": "Infinity"', (None, None, "Infinity", None, 1.0)),
        ('"value": "-INF", "t_report": true', (None,) * 5),
        ('"t_report": "17,5", "t_measurement": "17.5"', (Decimal("17.5"), None, None, None, None)),
    ],
)
def test_fields_of_another_json_type_are_null(spark, fields, expected):
    assert tuple(parse_one(spark, "{" + fields + "}")) == expected


def test_completeness_with_steps_above_an_hour(spark):
    rows = [(Decimal(t), "m1", "s") for t in (0, 7200, 14400)]
    current = spark.createDataFrame(rows, "t_measurement decimal(17,7), device_id string, signal_name string")
    settings = spark.createDataFrame([("m1", "s", 7200)], "device_id string, signal_name string, step_seconds int")
    shares = [r["completeness"] for r in hourly_completeness(current, settings).orderBy("hour_start").collect()]
    assert shares == [1.0, None, 1.0, None, 1.0]


def test_cadence_audit_allows_skipped_ticks_and_lists_silent_series(spark):
    rows = [(Decimal(t), "m1", "s", 1.0) for t in (0, 20, 40, 50, 70, 90, 100, 120)]
    current = spark.createDataFrame(rows, "t_measurement decimal(17,7), device_id string, signal_name string, value double")
    settings = spark.createDataFrame([("m1", "s", 10), ("m2", "s", 10)], "device_id string, signal_name string, step_seconds int")
    found = {r["device_id"]: (r["readings"], r["matches_configuration"]) for r in cadence_audit(current, settings).collect()}
    assert found == {"m1": (8, True), "m2": (0, False)}


def test_formatted_times_have_seven_decimals_whatever_the_ansi_mode(spark):
    times = spark.createDataFrame([(Decimal(t),) for t in ("0", "0.0000001", "-1.5", "1700000000.1234567")], "t decimal(17,7)")
    expected = ["0.0000000", "0.0000001", "-1.5000000", "1700000000.1234567"]
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            assert [r[0] for r in times.select(format_epoch(F.col("t"))).collect()] == expected
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")


def test_parse_nan_value_and_binary_payload(spark):
    row = parse_one(spark, '{"value": NaN, "device_id": "m"}')
    assert row["value"] != row["value"]
    df = spark.createDataFrame([(bytearray(FULL.encode()),)], "value binary")
    assert parse_readings(df).collect()[0]["device_id"] == "m1"


def readings(spark, rows):
    data = [(None if t is None else Decimal(str(t)), None if t is None else Decimal(str(t)) - 10, "d", "s",
             None if v is None else float(v)) for t, v in rows]
    return spark.createDataFrame(data, READING_SCHEMA)


def filled(spark, rows, **kw):
    out = gaps.fill_gaps(readings(spark, [(1700000000 + t, v) for t, v in rows]), **kw)
    return sorted((round(float(r["t_measurement"] - 1700000000), 3), r["value"]) for r in out.collect())


@pytest.mark.parametrize(
    "observed,generated",
    [
        ([(0.2, 50), (10.3, 60)], []),
        ([(0.2, 50), (20.3, 60)], [(0, 55), (10, 55), (20, 55)]),
        ([(0.5, 50), (20.4, 60)], [(0, 55), (10, 55)]),
        ([(0, 50), (30, 60)], [(0, 55), (10, 55), (20, 55), (30, 55)]),
        ([(0.995, 50), (11.005, 60)], [(0, 55), (10, 55)]),
        ([(0, 50), (10.9, 60)], []),
        ([(0, 50)], []),
    ],
)
def test_gap_fill_edges(spark, observed, generated):
    got = filled(spark, observed)
    want = sorted([(t, float(v)) for t, v in observed] + [(t, float(v)) for t, v in generated])
    assert got == want


def test_gap_fill_null_values(spark):
    assert filled(spark, [(0, 50), (10, None), (20, 70)]) == [(0, 50.0), (10, 60.0), (20, 70.0)]
    assert filled(spark, [(0, None), (10, 60)]) == [(0, None), (10, 60.0)]
    assert filled(spark, [(0, 50), (10, None), (30, 70)]) == [(0, 50.0), (10, 60.0), (10, 60.0), (20, 60.0), (30, 60.0), (30, 70.0)]


def test_gap_fill_keeps_null_time_rows_and_handles_empty(spark):
    df = readings(spark, [(None, 5.0), (1700000000, 1.0), (1700000030, 2.0)])
    out = gaps.fill_gaps(df).collect()
    assert sum(1 for r in out if r["t_measurement"] is None and r["value"] == 5.0) == 1
    assert gaps.fill_gaps(readings(spark, [])).count() == 0


def test_gap_fill_long_gap_spans_chunks(spark):
    got = filled(spark, [(0, 1.0), (100000, 3.0)])
    assert len(got) == 2 + 10001
    assert all(v == 2.0 for t, v in got if t not in (0, 100000)) and got[-1] == (100000, 3.0)


def test_interior_ticks_layout(spark):
    got = filled(spark, [(0.2, 1.0), (20.3, 3.0)], layout="interior")
    assert got == [(0.2, 1.0), (10, 2.0), (20.3, 3.0)]
    assert len(filled(spark, [(0.995, 1.0), (11.005, 3.0)], layout="interior")) == 2


RULES = [("device1", "energy export", 50.0, 70.0), ("device1", "energy import", 10.0, 20.0),
         ("device2", "energy export", 80.0, 90.0), ("device2", "energy import", 0.0, 10.0)]
BASE = (Decimal("100"), Decimal("90"), "device1", "energy export", 60.0)


@pytest.mark.parametrize(
    "change,passed,message",
    [
        ({}, True, "All checks passed"),
        ({"value": 50.0}, True, "All checks passed"),
        ({"value": 70.0}, True, "All checks passed"),
        ({"value": 70.5}, False, "Range check failed"),
        ({"value": float("nan")}, False, "Range check failed"),
        ({"value": 70.000001}, False, "Range check failed"),
        ({"device_id": "device3"}, False, "Range check failed"),
        ({"t_report": Decimal("100")}, False, "Consistency check failed"),
        ({"value": 71.0, "t_report": Decimal("101")}, False, "Range check failed-Consistency check failed"),
        ({"value": None}, False, "Data type or Null value error"),
        ({"t_measurement": None}, False, "Data type or Null value error"),
        ({"value": None, "device_id": "device3"}, False, "Data type or Null value error-Range check failed"),
        ({"device_id": None}, False, "Range check failed"),
        ({"t_measurement": None, "t_report": None, "device_id": None, "signal_name": None, "value": None}, False,
         "Data type or Null value error-Range check failed"),
    ],
)
def test_validation_cases(spark, change, passed, message):
    names = ["t_measurement", "t_report", "device_id", "signal_name", "value"]
    row = tuple(change.get(n, b) for n, b in zip(names, BASE))
    rules = spark.createDataFrame(RULES, "device_id string, signal_name string, min_value double, max_value double")
    out = quality.validate(spark.createDataFrame([row], READING_SCHEMA), rules).collect()
    assert [(r["all_tests_passed"], r["test_output"]) for r in out] == [(passed, message)]


def test_inverted_and_repeated_rules(spark):
    rules = spark.createDataFrame([("d", "s", 10.0, 0.0), ("d", "s", 0.0, 5.0), ("d", "s", 0.0, 5.0)],
                                  "device_id string, signal_name string, min_value double, max_value double")
    rows = spark.createDataFrame([(Decimal(1), Decimal(0), "d", "s", v) for v in (3.0, 7.0, None)], READING_SCHEMA)
    got = {r["value"]: r["in_range"] for r in quality.flag_range(rows, rules).collect()}
    assert got == {3.0: True, 7.0: False, None: None}


def test_encode_then_parse_is_identity(spark):
    # Made-up readings for the test, including NaN, NULLs, quotes and a no-break space.
    rows = [
        (Decimal("1700000000.1234567"), Decimal("1699999990.1"), "m\"1", "voltage l1", float("nan")),
        (Decimal("1700000001"), None, "m2", "s", None),
        (Decimal("-5.0000001"), Decimal("0"), "m3", "back\\slash", 1e-9),
        (Decimal("1700000002"), Decimal("1699999992"), "m4", "s", 123456789.125),
    ]
    df = spark.createDataFrame(rows, READING_SCHEMA)
    back = parse_readings(encode_messages(df)).collect()
    assert encode_messages(df).where(F.col("key").isNotNull()).count() == 0

    def norm(r):
        return tuple("NaN" if isinstance(x, float) and x != x else x for x in r)

    assert sorted(map(norm, back), key=str) == sorted(map(norm, rows), key=str)


def test_coerce_text_readings(spark):
    from meterflow.functions.payload import coerce_readings

    df = spark.createDataFrame([("1700000000.1234567", "null", "m", "s", "7.5"), ("x", "1", "m", "s", "NaN")],
                               "t_measurement string, t_report string, device_id string, signal_name string, value string")
    rows = coerce_readings(df).collect()
    assert rows[0]["t_measurement"] == Decimal("1700000000.1234567") and rows[0]["t_report"] is None and rows[0]["value"] == 7.5
    assert rows[1]["t_measurement"] is None and rows[1]["t_report"] == Decimal(1) and rows[1]["value"] != rows[1]["value"]


def test_fill_with_other_series_keys(spark):
    rows = [(Decimal("0"), Decimal("-10"), "meter-a", 1.0), (Decimal("30"), Decimal("20"), "meter-a", 4.0),
            (Decimal("0"), Decimal("-10"), "meter-b", 2.0)]
    df = spark.createDataFrame(rows, "t_measurement decimal(17,7), t_report decimal(17,7), meter string, value double")
    out = gaps.fill_gaps(df, layout="interior", method="linear", keys=["meter"])
    assert out.columns == ["t_measurement", "t_report", "meter", "value"]
    got = sorted((r["meter"], int(r["t_measurement"]), r["value"]) for r in out.collect())
    assert got == [("meter-a", 0, 1.0), ("meter-a", 10, 2.0), ("meter-a", 20, 3.0), ("meter-a", 30, 4.0), ("meter-b", 0, 2.0)]


def test_kafka_source_options():
    from meterflow.sources.bus import KafkaTopic

    opts = KafkaTopic("broker:9092", "meter-readings", max_offsets_per_batch=100000).options()
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "meter-readings", "startingOffsets": "earliest",
                    "failOnDataLoss": "false", "maxOffsetsPerTrigger": "100000"}
