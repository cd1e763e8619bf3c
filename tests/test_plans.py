"""Physical plans keep the shape that lets the jobs scale."""

from conftest import data_dir

from meterflow.plans import readings_jobs as rj
from meterflow.plans import report_jobs as rep
from meterflow.sources.bus import table_files
from meterflow.sources.tables import ENVELOPE_SCHEMA
from meterflow.streaming.rollup import hourly_rollup_stream


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_gap_fill_has_no_python_and_no_unbounded_following_frame(spark):
    plan = physical(rj.cleaned(spark, data_dir("sf0.001")))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "unboundedfollowing" not in plan.lower()
    assert "Generate" in plan


def test_scan_reads_only_needed_columns(spark):
    df = rep.partition_offset_summary(spark, data_dir("sf0.001"))
    df.collect()
    plan = physical(df)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line or "ReadSchema" in line]
    assert scan and all("value" not in line.split("ReadSchema")[-1] for line in scan if "ReadSchema" in line)


def test_reports_use_partial_aggregation(spark):
    plan = physical(rep.hourly_rollup(spark, data_dir("sf0.001")))
    assert "partial_" in plan


def test_envelopes_are_scanned_once_per_job(spark):
    df = rj.checked(spark, data_dir("sf0.001"))
    df.collect()
    final = physical(df).split("== Initial Plan ==")[0]
    assert final.count("envelopes.parquet") == 1
    assert "ReusedExchange" in final


def test_rollup_stream_parses_each_payload_once(spark, capsys, tmp_path):
    spark.createDataFrame([], ENVELOPE_SCHEMA).write.parquet(str(tmp_path / "envelopes.parquet"))
    stream = hourly_rollup_stream(table_files(str(tmp_path), ["envelopes"]).read(spark))
    stream.explain("extended")
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    parsing = [line for line in plan.splitlines() if "RLIKE" in line]
    assert len(parsing) == 1 and "Generate inline" in parsing[0]
