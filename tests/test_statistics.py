"""Jobs without an exact SQL statement, checked against brute force or their error bounds."""

import json
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from conftest import data_dir
from oracle import duck

from meterflow.plans import readings_jobs as rj
from meterflow.plans import reference_sql as sql
from meterflow.plans import report_jobs as rep
from meterflow.sources import tables


def current_rows(tables_dir):
    return duck(tables_dir).execute(sql.CURRENT_READINGS_SQL).fetchall()


def usable(v):
    return v is not None and not math.isnan(v)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_value_quantiles_within_rank_error(spark, scale):
    series = defaultdict(list)
    for t, _, d, s, v, *_ in current_rows(data_dir(scale)):
        if usable(v):
            series[(d, s)].append(v)
    got = rep.approx_value_quantiles(spark, data_dir(scale)).collect()
    assert len(got) == len(series)
    for r in got:
        vals = sorted(series[(r["device_id"], r["signal_name"])])
        n = len(vals)
        assert r["n"] == n
        for q, est in ((0.05, r["p05"]), (0.5, r["p50"]), (0.95, r["p95"])):
            ranks = [i + 1 for i, x in enumerate(vals) if x == est]
            target = math.ceil(q * n)
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_lag_quantiles_and_distinct_counts(spark):
    d = data_dir("sf0.01")
    con = duck(d)
    exact_n = dict(con.execute(sql._with() + ' SELECT "partition", count(*) FROM lineage WHERE t_measurement IS NOT NULL GROUP BY 1').fetchall())
    for r in rep.approx_arrival_lag_quantiles(spark, d).collect():
        assert r["n"] == exact_n[r["partition"]] and r["lag_p50"] <= r["lag_p99"]
    hours = defaultdict(set)
    for t, _, dev, sig, *_ in current_rows(d):
        hours[int(math.floor(t)) // 3600 * 3600].add((dev, sig))
    got = {int(r["hour_start"].timestamp()): r["series_estimate"] for r in rep.approx_distinct_series_per_hour(spark, d).collect()}
    assert set(got) == set(hours)
    assert all(abs(got[h] - len(hours[h])) <= 0.05 * len(hours[h]) for h in hours)


def test_sigma_clipping_matches_brute_force(spark):
    d = data_dir("sf0.001")
    series = defaultdict(list)
    for t, _, dev, sig, v, *_ in current_rows(d):
        if usable(v):
            series[(dev, sig)].append(v)
    want = {}
    for key, vals in series.items():
        x = np.array(vals)
        passes = 0
        while True:
            passes += 1
            m, s = x.mean(), x.std()
            keep = np.abs(x - m) <= 3 * s
            if keep.all():
                want[key] = (len(x), m, s, passes)
                break
            x = x[keep]
    got = {(r["device_id"], r["signal_name"]): (r["kept"], r["mean"], r["stddev"], r["passes"])
           for r in rep.sigma_clipped_bounds(spark, d).collect()}
    assert set(got) == set(want)
    for k, (n, m, s, p) in want.items():
        assert got[k][0] == n and got[k][3] == p
        assert got[k][1] == pytest.approx(m, rel=1e-9, abs=1e-9) and got[k][2] == pytest.approx(s, rel=1e-6, abs=1e-9)


def test_backtest_matches_brute_force(spark):
    d = data_dir("sf0.01")
    series = defaultdict(list)
    for t, _, dev, sig, v, *_ in current_rows(d):
        series[(dev, sig)].append((t, v))
    acc = defaultdict(lambda: [0, 0, 0.0])
    for (dev, sig), rows in series.items():
        rows.sort()
        built, held, n = [], [], 0
        for t, v in rows:
            if usable(v):
                n += 1
                if n % 10 == 0:
                    held.append((len(built), t, v))
                    built.append((t, None))
                    continue
                built.append((t, v))
            else:
                built.append((t, None))
        for i, t, v in held:
            prev = next(((bt, bv) for bt, bv in reversed(built[:i]) if bv is not None), None)
            nxt = next(((bt, bv) for bt, bv in built[i + 1:] if bv is not None), None)
            ests = {"midpoint": None, "linear": None, "previous": prev[1] if prev else None, "next": nxt[1] if nxt else None}
            if prev and nxt:
                ests["midpoint"] = (prev[1] + nxt[1]) / 2
                span = float(nxt[0] - prev[0])
                ests["linear"] = ests["midpoint"] if span == 0 else prev[1] + (nxt[1] - prev[1]) * float(t - prev[0]) / span
            for m, e in ests.items():
                a = acc[(m, sig)]
                a[0] += 1
                if e is not None:
                    a[1] += 1
                    a[2] += abs(e - v)
    got = {(r["method"], r["signal_name"]): r for r in rep.fill_method_backtest(spark, d).collect()}
    assert set(got) == set(acc)
    for k, (held_out, filled, err) in acc.items():
        r = got[k]
        assert (r["held_out"], r["filled"]) == (held_out, filled)
        assert (r["mae"] is None) == (filled == 0)
        if filled:
            assert r["mae"] == pytest.approx(err / filled, rel=1e-9)


def test_payload_field_profile_matches_python_json(spark):
    d = data_dir("odd")
    con = duck(d)
    want = Counter()
    quoted = Counter()
    for (payload,) in con.execute(sql._records("envelopes").join(["WITH ", " SELECT value FROM records"])).fetchall():
        try:
            obj = json.loads(bytes(payload).decode("utf-8")) if payload is not None else None
        except (ValueError, UnicodeDecodeError):
            continue
        if isinstance(obj, dict):
            key = ",".join(sorted(obj, key=lambda s: s.encode("utf-8")))
            want[key] += 1
            quoted[key] += isinstance(obj.get("t_measurement"), str)
    got = {r["fields"]: (r["records"], r["quoted_times"]) for r in rep.payload_field_profile(spark, d).collect()}
    assert got == {k: (want[k], quoted[k]) for k in want}


def test_audit_sample_is_a_deterministic_bernoulli_subset(spark):
    d = data_dir("sf0.1")
    first = rep.audit_sample_records(spark, d)
    ids = [(r["topic"], r["partition"], r["offset"]) for r in first.collect()]
    again = [(r["topic"], r["partition"], r["offset"]) for r in rep.audit_sample_records(spark, d).collect()]
    assert sorted(ids) == sorted(again) and len(set(ids)) == len(ids)
    n = tables.envelopes(spark, d).select("topic", "partition", "offset").distinct().count()
    assert abs(len(ids) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def test_encoded_messages_parse_back_to_readings(spark):
    d = data_dir("odd")
    from meterflow.operators.records import parse_readings

    enc = rj.encode_readings_as_messages(spark, d)
    keyed = rj.readings(spark, d).where("device_id IS NOT NULL AND signal_name IS NOT NULL AND t_measurement IS NOT NULL")
    back = parse_readings(enc)

    def bag(df):
        return Counter(tuple("NaN" if isinstance(x, float) and x != x else x for x in r) for r in df.collect())

    assert bag(back) == bag(keyed)


def test_cadence_audit_against_exact_medians(spark):
    d = data_dir("sf0.01")
    series = defaultdict(list)
    for t, _, dev, sig, *_ in current_rows(d):
        series[(dev, sig)].append(t)
    steps = {(r[0], r[1]): r[2] for r in duck(d).execute("SELECT device_id, signal_name, step_seconds FROM series_settings").fetchall()}
    got = {(r["device_id"], r["signal_name"]): r for r in rep.cadence_audit(spark, d).collect()}
    assert set(got) == set(series) | set(steps)
    for key in set(steps) - set(series):
        assert got[key]["readings"] == 0 and not got[key]["matches_configuration"]
    for key, ts in series.items():
        ts.sort()
        gaps_ = sorted(float(b - a) for a, b in zip(ts, ts[1:]))
        r = got[key]
        assert r["readings"] == len(ts) and r["configured_step"] == steps.get(key)
        if not gaps_:
            assert r["common_spacing"] is None
            continue
        n = len(gaps_)
        ranks = [i + 1 for i, g in enumerate(gaps_) if abs(g - r["common_spacing"]) < 1e-9]
        assert ranks and min(abs(k - math.ceil(0.1 * n)) for k in ranks) <= 0.01 * n + 1


def test_lag_quantile_ranks_and_meters_per_day(spark):
    d = data_dir("sf0.01")
    con = duck(d)
    lags = defaultdict(list)
    lag_sql = sql._with() + f' SELECT "partition", {sql._LAG} FROM lineage WHERE t_measurement IS NOT NULL'
    for part, lag in con.execute(lag_sql).fetchall():
        lags[part].append(lag)
    for r in rep.approx_arrival_lag_quantiles(spark, d).collect():
        vals = sorted(lags[r["partition"]])
        n = len(vals)
        for q, est in ((0.5, r["lag_p50"]), (0.99, r["lag_p99"])):
            ranks = [i + 1 for i, x in enumerate(vals) if abs(x - est) <= 1e-6]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n + 1
    meters_sql = sql._with() + (' SELECT "partition", ("timestamp" AT TIME ZONE \'UTC\')::DATE, count(DISTINCT device_id)'
                                ' FROM lineage WHERE device_id IS NOT NULL GROUP BY ALL')
    exact = {(p, day): c for p, day, c in con.execute(meters_sql).fetchall()}
    got = {(r["partition"], r["day"]): r["meters_estimate"] for r in rep.approx_distinct_meters_per_day(spark, d).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
