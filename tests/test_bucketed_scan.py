"""The bucketed series scan gives the same answers whatever the bucket width."""

from decimal import Decimal

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterflow.functions.payload import READING_SCHEMA
from meterflow.operators import gaps, reports
from meterflow.operators.ordering import neighbours

# Series generated here are made up for the test.
row = st.tuples(
    st.sampled_from(["a", "b", None]),
    st.integers(min_value=0, max_value=40_000),
    st.one_of(st.none(), st.sampled_from([1.0, 2.0, 5.5, float("nan")])),
)


def frame(spark, rows):
    data = [(Decimal(t) / 10, Decimal(t) / 10 - 10, d, "s", v) for d, t, v in rows]
    return spark.createDataFrame(data, READING_SCHEMA)


def _plain(x):
    if isinstance(x, tuple):
        return tuple(_plain(v) for v in x)
    if isinstance(x, float) and x != x:
        return "NaN"
    return x


def canon(rows):
    return sorted((_plain(tuple(r)) for r in rows), key=repr)


@settings(max_examples=8, deadline=None, phases=[Phase.explicit, Phase.generate],
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, max_size=40))
def test_neighbours_do_not_depend_on_bucket_width(spark, rows):
    df = frame(spark, rows)
    order = ["t_measurement", "t_report", "value"]
    wide = neighbours(df, ["device_id", "signal_name"], order, bucket_seconds=10**9, previous_row=True)
    narrow = neighbours(df, ["device_id", "signal_name"], order, bucket_seconds=7, previous_row=True)
    assert canon(wide.collect()) == canon(narrow.collect())


@settings(max_examples=5, deadline=None, phases=[Phase.explicit, Phase.generate],
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, max_size=40))
def test_fill_and_runs_do_not_depend_on_bucket_width(spark, rows):
    df = frame(spark, rows)
    assert canon(gaps.fill_gaps(df, bucket_seconds=10**9).collect()) == canon(gaps.fill_gaps(df, bucket_seconds=13).collect())
    keyed = df.where(F.col("device_id").isNotNull()).dropDuplicates(["device_id", "signal_name", "t_measurement"])
    wide = reports.stuck_value_runs(keyed, 2, bucket_seconds=10**9).collect()
    narrow = reports.stuck_value_runs(keyed, 2, bucket_seconds=11).collect()
    assert canon(wide) == canon(narrow)


def test_observed_values_survive_and_fills_lie_between_neighbours(spark):
    rows = [("a", t, v) for t, v in [(0, 1.0), (250, None), (900, 3.0), (905, None), (4000, 10.0)]]
    out = gaps.fill_gaps(frame(spark, rows), flags=True).collect()
    observed = [r for r in out if not r["generated"]]
    assert len(observed) == len(rows)
    for r in out:
        if r["imputed"] and r["value"] is not None:
            assert 1.0 <= r["value"] <= 10.0


def test_trailing_mean_equals_brute_force(spark):
    rows = [("a", t, v) for t, v in [(0, 1.0), (35990, 2.0), (36010, None), (71000, 4.0), (71990, float("nan")), (108000, 6.0)]]
    for window in (3600, 7200):
        got = {round(float(r["t_measurement"]) * 10): r["window_mean"] for r in reports.trailing_mean(frame(spark, rows), window).collect()}
        for _, t, _ in rows:
            known = [v for _, at, v in rows if t - 10 * window < at <= t and v is not None and v == v]
            assert got[t] == (sum(known) / len(known) if known else None)
