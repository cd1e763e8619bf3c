"""Clock drift against trying all lines, and register totals against adding up the energy."""

import datetime as dt
import random
from decimal import Decimal
from fractions import Fraction

import pytest

from meterflow.operators.clocks import clock_drift, line_below, lower_hull
from meterflow.operators.registers import register_totals

# All readings in this module are made up for the tests.


def best_line(points):
    """The line through two points, or flat through one, that is below all and highest midway; of several the flattest."""
    middle = Fraction(min(t for t, _ in points) + max(t for t, _ in points), 2)
    lines = [(Fraction(0), Fraction(lag) - 0 * t) for t, lag in points]
    lines += [(s := Fraction(b[1] - a[1], b[0] - a[0]), a[1] - s * a[0]) for a in points for b in points if a[0] < b[0]]
    below = [(s * middle + c, -abs(s), s) for s, c in lines if all(s * t + c <= lag for t, lag in points)]
    height, _, slope = max(below)
    return float(slope), float(height)


def test_line_is_the_best_of_all():
    rng = random.Random(8)
    for _ in range(400):
        points = [(rng.randint(0, 12), rng.randint(0, 9)) for _ in range(rng.randint(2, 9))]
        if len({t for t, _ in points}) > 1:
            assert line_below(lower_hull(points)) == pytest.approx(best_line(points)), points


def test_drift_over_days_is_found_beneath_late_deliveries(spark):
    rng, start, rows = random.Random(9), 1_772_400_000, []
    for i in range(600):
        # The clock gains 20 parts per million, so measured times run ahead and lags shrink.
        true = start + 900 * i
        measured = Decimal(true) + Decimal(900 * i * 20) / 1_000_000
        late = 0.5 + (rng.random() * 5000 if i % 3 else 0)
        rows.append(("m", measured, dt.datetime.fromtimestamp(true + late, dt.timezone.utc)))
    rows += [("once", Decimal(start), dt.datetime.fromtimestamp(start + 1, dt.timezone.utc))] * 2 + [(None, Decimal(1), None), ("x", None, None)]
    lineage = spark.createDataFrame(rows, "device_id string, t_measurement decimal(17,7), timestamp timestamp")
    (found,) = clock_drift(lineage).collect()
    assert (found["device_id"], found["records"]) == ("m", 600)
    assert found["drift_ppm"] == pytest.approx(20, abs=0.05) and found["min_lag_seconds"] == pytest.approx(0.5 - 270_000 * 20e-6, abs=0.01)


def test_totals_survive_rollovers_and_resets(spark):
    steps = [(9000, None, 0), (9900, None, 900), (300, "rollover", 1300), (4000, None, 5000), (200, "reset", 5200), (200, None, 5200), (900, None, 5900)]
    # Hours apart, so that totals are carried from one time bucket to the next.
    rows = [("m", "active energy import", Decimal(5000 * i), float(register)) for i, (register, _, _) in enumerate(steps)]
    table = spark.createDataFrame([*rows, (None, "s", Decimal(0), 5.0)], "device_id string, signal_name string, t_measurement decimal(17,7), register double")
    found = sorted(register_totals(table).collect(), key=lambda r: r["t_measurement"])
    assert [(r["register"], r["event"], r["total"]) for r in found if r["device_id"]] == steps
    assert [(r["event"], r["total"]) for r in found if r["device_id"] is None] == [(None, 0.0)]
