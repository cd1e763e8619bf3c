"""The checked gap-filled table after each batch of readings equals filling all of them at once."""

import random

import pytest

from meterflow.functions.payload import READING_SCHEMA
from meterflow.operators import gaps, quality
from meterflow.streaming.refill import FILLED_CHECKED_SCHEMA, read_checked_filled, update_checked_filled

DAY = 86400


def _readings(spark, rows):
    """Made-up readings from (device, measured second, reported second, value)."""
    plain = "device_id string, t_measurement double, t_report double, value double"
    table = spark.createDataFrame([(d, *(None if x is None else float(x) for x in r)) for d, *r in rows], plain).selectExpr("*", "'s' AS signal_name")
    return table.select(*[table[f.name].cast(f.dataType) for f in READING_SCHEMA]).coalesce(1)


def _differences(spark, table, batches, rules):
    """Rows that only one of the kept table and a complete fill has."""
    everything = _readings(spark, [row for batch in batches for row in batch])
    expected = quality.validate(gaps.fill_gaps(everything), rules).select(*FILLED_CHECKED_SCHEMA.fieldNames())
    ours = read_checked_filled(spark, table)
    return ours.exceptAll(expected).count(), expected.exceptAll(ours).count()


@pytest.fixture
def rules(spark):
    return spark.createDataFrame([("a", "s", 0.0, 5.0)], "device_id string, signal_name string, min_value double, max_value double")


@pytest.mark.parametrize("seed", range(2))
def test_every_batch_leaves_the_complete_fill(spark, tmp_path, rules, seed):
    rng = random.Random(seed)
    table, batches = str(tmp_path / "filled"), []
    for batch_id in range(5):
        rows = []
        for _ in range(rng.choice([1, 2, 6])):
            # Few distinct times around midnight, so that readings tie, repeat and lie on both sides of it.
            measured = rng.choice([None, rng.randrange(5) * DAY + rng.choice([-20, -1, 0, 15.5, 40])])
            rows.append((rng.choice(["a", "a", None]), measured, rng.choice([None, 1, 2]), rng.choice([None, None, 1.0, 9.0, float("nan")])))
        batches.append(rows)
        update_checked_filled(spark, table, rules, _readings(spark, rows), batch_id)
        assert _differences(spark, table, batches, rules) == (0, 0), batches


def test_only_days_around_new_readings_are_written(spark, tmp_path, rules):
    table = tmp_path / "filled"
    first = [("a", day * DAY + second, 1, 1.0) for day in range(6) for second in (10, 20, DAY - 10)]
    late = [("a", 3 * DAY + 100, 1, 2.0)]
    for batch_id, rows in enumerate([first, late, late, []]):
        update_checked_filled(spark, str(table), rules, _readings(spark, rows), batch_id)
    written = {v: sorted(p.parent.name for p in table.glob(f"timed/day=*/version={v}")) for v in range(4)}
    # The gap that day 2's last reading opens ends on day 3.
    assert written == {0: [f"day={d}" for d in range(6)], 1: ["day=2", "day=3"], 2: ["day=2", "day=3"], 3: []}
    assert _differences(spark, str(table), [first, late, late], rules) == (0, 0)
