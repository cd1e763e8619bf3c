"""Ingest, chain and streaming jobs equal their reference SQL after both runs."""

import pytest
from conftest import data_dir
from oracle import compare, duck
from meterflow.plans import reference_sql as sql
from meterflow.plans import stream_jobs as sj


def test_watermark_rollup_emits_only_closed_hours(spark):
    out = sj.stream_hourly_rollup_watermark(spark, data_dir("sf0.001"))
    rows = out.collect()
    assert rows, "some hours close before the end of the first drain"
    assert len({(r["device_id"], r["signal_name"], r["hour_start"]) for r in rows}) == len(rows)
    assert all(r["readings"] >= 1 and r["null_values"] <= r["readings"] for r in rows)


def test_replayed_stream_batch_changes_nothing(spark, tmp_path):
    """A run that fails after writing a batch's outputs but before committing it is replayed cleanly."""
    from meterflow.sources import tables as tbl
    from meterflow.sources.bus import table_files
    from meterflow.streaming.incremental import StreamTables, read_output, run_stream

    d = data_dir("odd")
    outputs = ("checked", "alerts", "quarantine", "current", "hourly_counts", "latest", "checked_filled", "filled")
    t = StreamTables(str(tmp_path / "run"), outputs)
    rules = tbl.range_rules(spark, d)

    def crash(batch_id):
        raise RuntimeError(f"stopped after batch {batch_id}")

    run_stream(spark, table_files(d, ["envelopes"]), t, rules)
    with pytest.raises(Exception, match="stopped after batch"):
        run_stream(spark, table_files(d, ["envelopes", "envelopes_late"]), t, rules, after_batch=crash)
    run_stream(spark, table_files(d, ["envelopes", "envelopes_late"]), t, rules)
    con = duck(d)
    for name, query in [("checked", sql.STREAM_CHECKED_SQL), ("alerts", sql.STREAM_ALERTS_SQL),
                        ("quarantine", sql.STREAM_QUARANTINE_SQL), ("current", sql.MERGED_CURRENT_SQL),
                        ("hourly_counts", sql.STREAM_HOURLY_COUNTS_SQL), ("latest", sql.STREAM_LATEST_SQL),
                        ("checked_filled", sql.VALIDATED_FILLED_BOTH_DRAINS_SQL), ("parsed", sql.STREAM_PARSED_SQL)]:
        problems = compare(read_output(spark, t, name), query, con)
        assert not problems, name + "\n" + "\n".join(problems)


def test_watermark_rollup_counts_match_the_batch_rollup(spark, tmp_path):
    """Within one drain nothing is late, so every closed hour counts its distinct measurements."""
    from meterflow.plans import report_jobs as rep
    from meterflow.sources.bus import table_files
    from meterflow.streaming.rollup import run_hourly_rollup

    d = data_dir("sf0.01")
    out = str(tmp_path / "rollup")
    run_hourly_rollup(spark, table_files(d, ["envelopes"]), out, str(tmp_path / "ck"))
    emitted = {(r["device_id"], r["signal_name"], r["hour_start"]): r["readings"] for r in spark.read.parquet(out).collect()}
    batch = {(r["device_id"], r["signal_name"], r["hour_start"]): r["readings"] for r in rep.hourly_rollup(spark, d).collect()}
    assert emitted
    assert all(batch.get(k) == v for k, v in emitted.items())
