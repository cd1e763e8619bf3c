"""Reference SQL for the batch jobs, written for DuckDB over the same tables.

Each constant states, in plain SQL over the views ``envelopes``,
``envelopes_late``, ``range_rules`` and ``series_settings``, what the
Spark job of the same name returns.  The test suite runs both and compares
the results row for row; the SQL is a specification, not an execution path.

DuckDB's JSON reader rejects the NaN literal that meters send, so the SQL
first rewrites a bare NaN value into the string "NaN" before parsing.
"""

from __future__ import annotations


def _records(source: str) -> str:
    return f"""records AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS rn FROM {source}) WHERE rn = 1)"""


_PARSE = """parsed AS (
  SELECT topic, "partition", "offset", "timestamp", key, value AS payload,
         CASE WHEN json_valid(s) AND json_type(s::json) = 'OBJECT' THEN s::json END AS j
  FROM (SELECT *, regexp_replace(try(decode(value)), ':\\s*NaN(\\s*[,}])', ': "NaN"\\1', 'g') AS s FROM records)),
lineage AS (
  SELECT topic, "partition", "offset", "timestamp", key, payload,
    CASE json_type(j, '$.t_measurement')
      WHEN 'VARCHAR' THEN try_cast(json_extract_string(j, '$.t_measurement') AS DECIMAL(17,7))
      WHEN 'DOUBLE' THEN try_cast(json_extract(j, '$.t_measurement')::VARCHAR AS DECIMAL(17,7))
      WHEN 'BIGINT' THEN try_cast(json_extract(j, '$.t_measurement')::VARCHAR AS DECIMAL(17,7))
      WHEN 'UBIGINT' THEN try_cast(json_extract(j, '$.t_measurement')::VARCHAR AS DECIMAL(17,7)) END AS t_measurement,
    CASE json_type(j, '$.t_report')
      WHEN 'VARCHAR' THEN try_cast(json_extract_string(j, '$.t_report') AS DECIMAL(17,7))
      WHEN 'DOUBLE' THEN try_cast(json_extract(j, '$.t_report')::VARCHAR AS DECIMAL(17,7))
      WHEN 'BIGINT' THEN try_cast(json_extract(j, '$.t_report')::VARCHAR AS DECIMAL(17,7))
      WHEN 'UBIGINT' THEN try_cast(json_extract(j, '$.t_report')::VARCHAR AS DECIMAL(17,7)) END AS t_report,
    CASE WHEN json_type(j, '$.device_id') = 'VARCHAR' THEN json_extract_string(j, '$.device_id') END AS device_id,
    CASE WHEN json_type(j, '$.signal_name') = 'VARCHAR' THEN json_extract_string(j, '$.signal_name') END AS signal_name,
    CASE WHEN json_type(j, '$.value') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(j, '$.value')::DOUBLE
         WHEN json_type(j, '$.value') = 'VARCHAR' AND json_extract_string(j, '$.value') = 'NaN' THEN 'NaN'::DOUBLE END AS value
  FROM parsed),
readings AS (SELECT t_measurement, t_report, device_id, signal_name, value FROM lineage)"""

_CURRENT = """current AS (
  SELECT t_measurement, t_report, device_id, signal_name, value, topic, "partition", "offset", "timestamp" FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id, signal_name, t_measurement
                                 ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC, topic DESC) AS rn
    FROM lineage WHERE device_id IS NOT NULL AND signal_name IS NOT NULL AND t_measurement IS NOT NULL) WHERE rn = 1)"""


def _with(*parts: str, source: str = "envelopes") -> str:
    return "WITH " + ",\n".join([_records(source), _PARSE, *parts])


_OBSERVED = """observed AS (
  SELECT *,
    lead(t_measurement) OVER w AS next_t,
    last_value(value IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS prev_value,
    first_value(value IGNORE NULLS) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_after
  FROM readings WHERE t_measurement IS NOT NULL
  WINDOW w AS (PARTITION BY device_id, signal_name
               ORDER BY t_measurement ASC NULLS FIRST, t_report ASC NULLS FIRST, value ASC NULLS FIRST))"""

_FILLED = """filled AS (
  SELECT t_measurement, t_report, device_id, signal_name,
         coalesce(value, (prev_value + next_after) / 2) AS value FROM observed
  UNION ALL
  SELECT (floor(t_measurement) + 10 * k)::DECIMAL(17,7), (floor(t_measurement) + 10 * k - 10)::DECIMAL(17,7),
         device_id, signal_name, (prev_value + next_after) / 2
  FROM (SELECT *, unnest(generate_series(0, floor((next_t - t_measurement) / 10)::BIGINT)) AS k
        FROM observed WHERE next_t IS NOT NULL AND floor(next_t) - floor(t_measurement) > 10)
  UNION ALL
  SELECT * FROM readings WHERE t_measurement IS NULL)"""


def _checked(source: str, extra: str = "") -> str:
    return f"""checked AS (
  SELECT x.*,
    (t_measurement IS NOT NULL AND t_report IS NOT NULL AND value IS NOT NULL) AS n,
    CASE WHEN NOT EXISTS (SELECT 1 FROM range_rules r WHERE r.device_id = x.device_id AND r.signal_name = x.signal_name) THEN false
         WHEN value IS NULL THEN NULL
         ELSE NOT isnan(value) AND EXISTS (SELECT 1 FROM range_rules r WHERE r.device_id = x.device_id AND r.signal_name = x.signal_name
                                            AND r.min_value <= x.value AND x.value <= r.max_value) END AS r,
    t_report < t_measurement AS c
  FROM {source} x),
labelled AS (
  SELECT {extra} t_measurement, t_report, device_id, signal_name, value,
    coalesce(n AND r AND c, false) AS all_tests_passed,
    CASE WHEN coalesce(n AND r AND c, false) THEN 'All checks passed'
         ELSE concat_ws('-', CASE WHEN NOT n THEN 'Data type or Null value error' END,
                             CASE WHEN NOT r THEN 'Range check failed' END,
                             CASE WHEN NOT c THEN 'Consistency check failed' END) END AS test_output
  FROM checked)"""


READINGS_SQL = _with() + "\nSELECT * FROM readings"

PAYLOADS_WITH_LINEAGE_SQL = _with() + """
SELECT topic, "partition", "offset", "timestamp", t_measurement, t_report, device_id, signal_name, value FROM lineage"""

DECODED_ENVELOPES_SQL = """SELECT decode(key) AS key, decode(value) AS value, topic, "partition", "offset", "timestamp", timestampType
FROM envelopes"""

NOT_NULL_FLAGS_SQL = _with() + """
SELECT *, (t_measurement IS NOT NULL AND t_report IS NOT NULL AND value IS NOT NULL) AS not_null FROM readings"""

TIME_ORDER_FLAGS_SQL = _with() + "\nSELECT *, t_report < t_measurement AS time_order_ok FROM readings"

RANGE_FLAGS_SQL = _with(_checked("readings")) + """
SELECT t_measurement, t_report, device_id, signal_name, value, r AS in_range FROM checked"""

VALIDATED_READINGS_SQL = _with(_checked("readings")) + "\nSELECT * FROM labelled"

FILLED_READINGS_SQL = _with(_OBSERVED, _FILLED) + "\nSELECT * FROM filled"

VALIDATED_FILLED_READINGS_SQL = _with(_OBSERVED, _FILLED, _checked("filled")) + "\nSELECT * FROM labelled"

NEXT_READING_TIME_SQL = _with(_OBSERVED) + """
SELECT t_measurement, t_report, device_id, signal_name, value, next_t AS next_t_measurement FROM observed"""

FORWARD_FILL_SQL = _with(_OBSERVED) + """
SELECT t_measurement, t_report, device_id, signal_name, value, prev_value FROM observed"""

BACKWARD_FILL_SQL = _with(_OBSERVED) + """
SELECT t_measurement, t_report, device_id, signal_name, value, coalesce(value, next_after) AS next_value FROM observed"""

OBSERVED_MIDPOINTS_SQL = _with(_OBSERVED) + """
SELECT t_measurement, t_report, device_id, signal_name, coalesce(value, (prev_value + next_after) / 2) AS value FROM observed
UNION ALL SELECT * FROM readings WHERE t_measurement IS NULL"""

GAPS_SQL = _with(_OBSERVED) + """
SELECT device_id, signal_name, t_measurement AS gap_start, next_t AS gap_end,
       (floor(next_t) - floor(t_measurement))::BIGINT AS whole_seconds,
       floor((next_t - t_measurement) / 10)::BIGINT + 1 AS ticks
FROM observed WHERE next_t IS NOT NULL AND floor(next_t) - floor(t_measurement) > 10"""

GAP_TICKS_SQL = _with(_OBSERVED) + """
SELECT device_id, signal_name, t_measurement AS gap_start,
       (floor(t_measurement) + 10 * k)::DECIMAL(17,7) AS t_measurement,
       (floor(t_measurement) + 10 * k - 10)::DECIMAL(17,7) AS t_report
FROM (SELECT *, unnest(generate_series(0, floor((next_t - t_measurement) / 10)::BIGINT)) AS k
      FROM observed WHERE next_t IS NOT NULL AND floor(next_t) - floor(t_measurement) > 10)"""

CURRENT_READINGS_SQL = _with(_CURRENT) + """
SELECT t_measurement, t_report, device_id, signal_name, value, topic, "partition", "offset" FROM current"""

MERGED_CURRENT_READINGS_SQL = (
    "WITH " + ",\n".join([_records("(SELECT * FROM envelopes UNION ALL SELECT * FROM envelopes_late)"), _PARSE, _CURRENT])
) + """
SELECT t_measurement, t_report, device_id, signal_name, value, topic, "partition", "offset" FROM current"""

FORMATTED_TIMES_SQL = _with() + """
SELECT *, t_measurement::VARCHAR AS t_measurement_text, t_report::VARCHAR AS t_report_text FROM readings"""

QUARANTINE_SQL = _with() + """
SELECT topic, "partition", "offset", "timestamp", decode(payload) AS value,
       CASE WHEN payload IS NULL OR octet_length(payload) = 0 THEN 'no payload' ELSE 'no reading' END AS reason
FROM lineage
WHERE t_measurement IS NULL AND t_report IS NULL AND device_id IS NULL AND signal_name IS NULL AND value IS NULL"""

_CUR = _with(_CURRENT)
_KNOWN = "value IS NOT NULL AND NOT isnan(value)"
_HOUR = "to_timestamp(floor(t_measurement)::BIGINT - (floor(t_measurement)::BIGINT % 3600 + 3600) % 3600)"

HOURLY_ROLLUP_SQL = _CUR + f"""
SELECT device_id, signal_name, {_HOUR} AS hour_start, count(*) AS readings,
       count(*) FILTER (WHERE NOT ({_KNOWN})) AS null_values,
       min(value) FILTER (WHERE {_KNOWN}) AS min_value, max(value) FILTER (WHERE {_KNOWN}) AS max_value,
       avg(value) FILTER (WHERE {_KNOWN}) AS mean_value
FROM current GROUP BY ALL"""

RESAMPLED_15MIN_SQL = _CUR + f"""
SELECT device_id, signal_name, to_timestamp(floor(t_measurement / 900)::BIGINT * 900) AS interval_start,
       count(*) AS readings, avg(value) FILTER (WHERE {_KNOWN}) AS mean_value
FROM current GROUP BY ALL"""

DAILY_ENERGY_SQL = _CUR + f"""
SELECT device_id, to_timestamp(floor(t_measurement))::DATE AS day,
       sum(value) FILTER (WHERE signal_name = 'active energy import' AND {_KNOWN}) AS import_total,
       sum(value) FILTER (WHERE signal_name = 'active energy export' AND {_KNOWN}) AS export_total,
       count(*) AS readings
FROM current WHERE signal_name IN ('active energy import', 'active energy export') GROUP BY ALL"""

LATEST_PER_SERIES_SQL = _CUR + f"""
SELECT device_id, signal_name, max(t_measurement) AS last_seen,
       max(t_measurement) FILTER (WHERE {_KNOWN}) AS last_value_time,
       arg_max(value, t_measurement) FILTER (WHERE {_KNOWN}) AS last_value
FROM current GROUP BY ALL"""

DEVICE_INVENTORY_SQL = _CUR + """
SELECT device_id, count(DISTINCT signal_name) AS signals, count(*) AS readings,
       min(t_measurement) AS first_time, max(t_measurement) AS last_time
FROM current GROUP BY ALL"""

SIGNAL_SUMMARY_SQL = _CUR + f"""
SELECT signal_name, count(DISTINCT device_id) AS meters, count(*) AS readings,
       count(*) FILTER (WHERE NOT ({_KNOWN})) AS null_values,
       min(value) FILTER (WHERE {_KNOWN}) AS min_value, max(value) FILTER (WHERE {_KNOWN}) AS max_value,
       avg(value) FILTER (WHERE {_KNOWN}) AS mean_value
FROM current GROUP BY ALL"""

TOP_METERS_SQL = _CUR + """
SELECT row_number() OVER (ORDER BY readings DESC, device_id)::INTEGER AS rank, device_id, readings
FROM (SELECT device_id, count(*) AS readings FROM current GROUP BY ALL)
ORDER BY readings DESC, device_id LIMIT 10"""

REPORT_LAG_DEVIATION_SQL = _CUR + """
SELECT device_id, signal_name, t_measurement, t_report, ((t_measurement - t_report) - 10)::DECIMAL(18,7) AS deviation_seconds
FROM current WHERE t_report IS NOT NULL AND abs((t_measurement - t_report) - 10) > 1"""

STUCK_RUNS_SQL = _CUR + f"""
, marked AS (
  SELECT *, CASE WHEN {_KNOWN} THEN 1 ELSE 0 END AS ok,
         lag(value) OVER w AS pv, row_number() OVER w AS rn
  FROM current WINDOW w AS (PARTITION BY device_id, signal_name ORDER BY t_measurement)),
starts AS (
  SELECT *, sum(CASE WHEN ok = 1 AND (rn = 1 OR pv IS NULL OR isnan(pv) OR pv <> value) THEN 1 ELSE 0 END)
            OVER (PARTITION BY device_id, signal_name ORDER BY t_measurement) AS run_id
  FROM marked)
SELECT device_id, signal_name, min(t_measurement) AS run_start, max(t_measurement) AS run_end, count(*) AS readings, any_value(value) AS value
FROM starts WHERE ok = 1 GROUP BY device_id, signal_name, run_id HAVING count(*) >= 20"""

TRAILING_HOUR_MEAN_SQL = _CUR + f"""
SELECT a.device_id, a.signal_name, a.t_measurement, a.value, count(*) AS window_readings,
       avg(b.value) FILTER (WHERE b.value IS NOT NULL AND NOT isnan(b.value)) AS window_mean
FROM current a JOIN current b
  ON a.device_id = b.device_id AND a.signal_name = b.signal_name
 AND b.t_measurement > a.t_measurement - 3600 AND b.t_measurement <= a.t_measurement
GROUP BY a.device_id, a.signal_name, a.t_measurement, a.value"""

_STEPPED = """stepped AS (
  SELECT c.*, coalesce(s.step_seconds, 10)::BIGINT AS step FROM current c
  LEFT JOIN series_settings s ON c.device_id = s.device_id AND c.signal_name = s.signal_name)"""

OUTAGES_SQL = _with(_CURRENT, _STEPPED) + """
SELECT device_id, signal_name, t_measurement AS outage_start, nt AS outage_end,
       (nt - t_measurement)::DECIMAL(18,7) AS duration_seconds, floor((nt - t_measurement) / step)::BIGINT - 1 AS missed_steps
FROM (SELECT *, lead(t_measurement) OVER (PARTITION BY device_id, signal_name ORDER BY t_measurement) AS nt FROM stepped)
WHERE nt IS NOT NULL AND nt - t_measurement > 10 * step"""

HOURLY_COMPLETENESS_SQL = _with(_CURRENT, _STEPPED) + """
, slots AS (SELECT DISTINCT device_id, signal_name, step, floor(t_measurement)::BIGINT // step * step AS slot FROM stepped),
filled AS (SELECT device_id, signal_name, slot // 3600 * 3600 AS h, count(*) AS slots FROM slots GROUP BY ALL),
spans AS (SELECT device_id, signal_name, step, min(floor(t_measurement)::BIGINT // 3600 * 3600) AS lo,
                 max(floor(t_measurement)::BIGINT // 3600 * 3600) AS hi FROM stepped GROUP BY ALL),
hours AS (SELECT device_id, signal_name, step, unnest(generate_series(lo, hi, 3600)) AS h FROM spans)
SELECT h.device_id, h.signal_name, to_timestamp(h.h) AS hour_start, coalesce(f.slots, 0) AS slots,
       ((h.h + 3600 + h.step - 1) // h.step - (h.h + h.step - 1) // h.step) AS expected_slots,
       coalesce(f.slots, 0) / ((h.h + 3600 + h.step - 1) // h.step - (h.h + h.step - 1) // h.step) AS completeness
FROM hours h LEFT JOIN filled f ON h.device_id = f.device_id AND h.signal_name = f.signal_name AND h.h = f.h"""

FAILURE_LABEL_COUNTS_SQL = _with(_OBSERVED, _FILLED, _checked("filled")) + """
SELECT signal_name, test_output, readings, readings / sum(readings) OVER (PARTITION BY signal_name) AS share
FROM (SELECT signal_name, test_output, count(*) AS readings FROM labelled GROUP BY signal_name, test_output)"""

DAILY_PASS_RATE_SQL = _with(_OBSERVED, _FILLED, _checked("filled")) + """
SELECT device_id, to_timestamp(floor(t_measurement))::DATE AS day, count(*) AS readings,
       count(*) FILTER (WHERE all_tests_passed) AS passed, count(*) FILTER (WHERE all_tests_passed) / count(*) AS pass_rate
FROM labelled WHERE device_id IS NOT NULL AND t_measurement IS NOT NULL GROUP BY ALL"""

SERIES_QUALITY_SQL = _with(_checked("(SELECT * FROM lineage WHERE device_id IS NOT NULL AND signal_name IS NOT NULL AND t_measurement IS NOT NULL)")) + """
SELECT device_id, signal_name, count(*) AS records, count(DISTINCT t_measurement) AS distinct_times,
       count(*) - count(DISTINCT t_measurement) AS repeated_times, count(*) FILTER (WHERE value IS NULL) AS null_values,
       min(t_measurement) AS first_time, max(t_measurement) AS last_time,
       count(DISTINCT floor(t_measurement / 10)) AS slots,
       (max(floor(t_measurement / 10)) - min(floor(t_measurement / 10)) + 1)::BIGINT AS expected_slots,
       count(DISTINCT floor(t_measurement / 10)) / (max(floor(t_measurement / 10)) - min(floor(t_measurement / 10)) + 1) AS completeness,
       count(*) FILTER (WHERE NOT all_tests_passed) AS failed,
       count(*) FILTER (WHERE NOT all_tests_passed) / count(*) AS failure_rate
FROM labelled GROUP BY ALL"""

RULES_COVERAGE_SQL = _CUR + """
SELECT coalesce(a.device_id, b.device_id) AS device_id, coalesce(a.signal_name, b.signal_name) AS signal_name,
       coalesce(a.readings, 0) AS readings, coalesce(b.rule_rows, 0) AS rule_rows
FROM (SELECT device_id, signal_name, count(*) AS readings FROM current GROUP BY ALL) a
FULL OUTER JOIN (SELECT device_id, signal_name, count(*) AS rule_rows FROM range_rules GROUP BY ALL) b
  ON a.device_id = b.device_id AND a.signal_name = b.signal_name"""

RULE_CONFLICTS_SQL = """
SELECT device_id, signal_name, count(*) AS rule_rows, count(DISTINCT (min_value, max_value)) AS distinct_rules,
       count(*) FILTER (WHERE min_value > max_value) AS inverted_rules, min(min_value) AS lowest, max(max_value) AS highest
FROM range_rules GROUP BY ALL HAVING count(*) > 1 OR count(*) FILTER (WHERE min_value > max_value) > 0"""

DERIVED_RANGE_RULES_SQL = _CUR + f"""
, ranked AS (
  SELECT device_id, signal_name, value, row_number() OVER (PARTITION BY device_id, signal_name ORDER BY value) AS k,
         count(*) OVER (PARTITION BY device_id, signal_name) AS n
  FROM current WHERE {_KNOWN})
SELECT device_id, signal_name, min(value) FILTER (WHERE k = ceil(0.005 * n)) AS min_value,
       min(value) FILTER (WHERE k = ceil(0.995 * n)) AS max_value, any_value(n) AS samples
FROM ranked WHERE n >= 100 GROUP BY ALL"""

PARTITION_OFFSET_SUMMARY_SQL = """
SELECT topic, "partition", count(*) AS rows_read, count(DISTINCT "offset") AS distinct_records,
       count(*) - count(DISTINCT "offset") AS repeated_rows, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets,
       min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp
FROM envelopes GROUP BY ALL"""

OFFSET_HOLES_SQL = """
SELECT topic, "partition", "offset" + 1 AS first_missing, nxt - 1 AS last_missing, nxt - "offset" - 1 AS missing
FROM (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt
      FROM (SELECT DISTINCT topic, "partition", "offset" FROM envelopes))
WHERE nxt - "offset" > 1"""

REDELIVERED_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies, bool_or(late) AS in_late
FROM (SELECT topic, "partition", "offset", false AS late FROM envelopes
      UNION ALL SELECT topic, "partition", "offset", true FROM envelopes_late)
GROUP BY ALL HAVING count(*) >= 2"""

RESENT_PAYLOADS_SQL = _with() + """
SELECT decode(payload) AS payload, count(*) AS records, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM lineage WHERE payload IS NOT NULL AND octet_length(payload) > 0 GROUP BY payload HAVING count(*) >= 2"""

INGEST_THROUGHPUT_SQL = """
SELECT "partition", date_trunc('hour', "timestamp") AS hour_start, count(*) AS rows,
       count(DISTINCT (topic, "partition", "offset")) AS distinct_records,
       sum(coalesce(octet_length(value), 0)) AS payload_bytes, max(coalesce(octet_length(value), 0)) AS max_payload_bytes
FROM envelopes GROUP BY ALL"""

_LAG = "((epoch_us(\"timestamp\")::DECIMAL(38,7) - t_measurement::DECIMAL(38,7) * 1000000)::DOUBLE / 1000000)"

ARRIVAL_LAG_SQL = _with() + f"""
SELECT device_id, count(*) AS readings, avg({_LAG}) AS mean_lag_seconds, max({_LAG}) AS max_lag_seconds,
       count(*) FILTER (WHERE {_LAG} > 60) AS late_readings
FROM lineage WHERE device_id IS NOT NULL AND t_measurement IS NOT NULL GROUP BY ALL"""

LATE_ARRIVALS_SQL = _with() + f"""
SELECT topic, "partition", "offset", device_id, signal_name, t_measurement, {_LAG} AS lag_seconds
FROM lineage WHERE device_id IS NOT NULL AND t_measurement IS NOT NULL AND {_LAG} > 300"""

OUT_OF_ORDER_SQL = _with() + """
SELECT topic, "partition", "offset", device_id, signal_name, t_measurement, seen_max FROM (
  SELECT *, max(t_measurement) OVER (PARTITION BY device_id, signal_name ORDER BY "timestamp", "partition", "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_max
  FROM lineage WHERE device_id IS NOT NULL AND signal_name IS NOT NULL AND t_measurement IS NOT NULL)
WHERE t_measurement < seen_max"""

KEY_MISMATCH_SQL = _with() + """
SELECT topic, "partition", "offset", decode(key) AS key_text, device_id
FROM lineage WHERE key IS NOT NULL AND (device_id IS NULL OR decode(key) <> device_id)"""

METER_PARTITION_SPREAD_SQL = _with() + """
SELECT device_id, count(*) FILTER (WHERE key IS NOT NULL) AS keyed_records, count(*) FILTER (WHERE key IS NULL) AS unkeyed_records,
       count(DISTINCT "partition") AS partitions
FROM lineage WHERE device_id IS NOT NULL GROUP BY ALL"""

MERGED_CURRENT_SQL = MERGED_CURRENT_READINGS_SQL

CONFLICTING_READINGS_SQL = (
    "WITH " + ",\n".join([_records("(SELECT * FROM envelopes UNION ALL SELECT * FROM envelopes_late)"), _PARSE])
) + """
SELECT device_id, signal_name, t_measurement, count(*) AS records,
       count(DISTINCT coalesce(value::VARCHAR, 'null')) AS distinct_values,
       arg_min(value, ("timestamp", "partition", "offset")) AS first_value,
       arg_max(value, ("timestamp", "partition", "offset")) AS last_value
FROM lineage WHERE device_id IS NOT NULL AND signal_name IS NOT NULL AND t_measurement IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT (coalesce(t_report::VARCHAR, 'null'), coalesce(value::VARCHAR, 'null'))) > 1"""

_BOTH = "(SELECT * FROM envelopes UNION ALL SELECT * FROM envelopes_late)"

ARCHIVE_SQL = "WITH " + _records("envelopes") + """
SELECT decode(key) AS key, decode(value) AS value, topic, "partition", "offset", "timestamp", timestampType FROM records"""

ARCHIVE_BOTH_DRAINS_SQL = "WITH " + _records(_BOTH) + """
SELECT decode(key) AS key, decode(value) AS value, topic, "partition", "offset", "timestamp", timestampType FROM records"""

VALIDATED_FILLED_BOTH_DRAINS_SQL = _with(_OBSERVED, _FILLED, _checked("filled"), source=_BOTH) + "\nSELECT * FROM labelled"

_CHECKED_BOTH = _with(_checked("lineage", 'topic, "partition", "offset",'), source=_BOTH)

STREAM_PARSED_SQL = _with(source=_BOTH) + """
SELECT topic, "partition", "offset", t_measurement, t_report, device_id, signal_name, value FROM lineage"""

STREAM_CHECKED_SQL = _CHECKED_BOTH + "\nSELECT * FROM labelled"

STREAM_ALERTS_SQL = _CHECKED_BOTH + "\nSELECT * FROM labelled WHERE NOT all_tests_passed"

STREAM_QUARANTINE_SQL = _with(source=_BOTH) + """
SELECT topic, "partition", "offset", "timestamp", decode(payload) AS value,
       CASE WHEN payload IS NULL OR octet_length(payload) = 0 THEN 'no payload' ELSE 'no reading' END AS reason
FROM lineage
WHERE t_measurement IS NULL AND t_report IS NULL AND device_id IS NULL AND signal_name IS NULL AND value IS NULL"""

STREAM_HOURLY_COUNTS_SQL = _CHECKED_BOTH + f"""
SELECT device_id, signal_name, {_HOUR} AS hour_start, count(*) AS readings, count(*) FILTER (WHERE NOT all_tests_passed) AS failed
FROM labelled WHERE device_id IS NOT NULL AND signal_name IS NOT NULL AND t_measurement IS NOT NULL GROUP BY ALL"""

STREAM_LATEST_SQL = "WITH " + ",\n".join([_records(_BOTH), _PARSE, _CURRENT]) + f"""
SELECT device_id, signal_name, max(t_measurement) AS last_seen,
       max(t_measurement) FILTER (WHERE {_KNOWN}) AS last_value_time,
       arg_max(value, t_measurement) FILTER (WHERE {_KNOWN}) AS last_value
FROM current GROUP BY ALL"""

_SERIES_ORDER = """PARTITION BY device_id, signal_name
               ORDER BY t_measurement ASC NULLS FIRST, t_report ASC NULLS FIRST, value ASC NULLS FIRST"""


def _fill_sql(ticks: str, value_expr: str, settings: bool = False) -> str:
    """Observed rows plus added ticks, with every NULL value imputed by ``value_expr``.

    ``ticks`` is 'interior' or 'slots'; ``value_expr`` sees pv/pt (nearest known value at
    or before and its time), nv/nt (nearest known after and its time), t, fm and fv.
    """
    conf = ("LEFT JOIN series_settings s ON r.device_id = s.device_id AND r.signal_name = s.signal_name"
            if settings else "")
    step = "coalesce(s.step_seconds, 10)" if settings else "10"
    lag = "coalesce(s.report_lag_seconds, 10)" if settings else "10"
    fm = "coalesce(s.fill_method, 'midpoint')" if settings else "'midpoint'"
    fv = "CASE WHEN s.fill_method IS NULL THEN NULL ELSE s.fill_value END" if settings else "NULL::DOUBLE"
    if ticks == "interior":
        gen = "SELECT *, floor(t_measurement)::BIGINT + st * unnest(generate_series(1, (floor(next_t)::BIGINT - floor(t_measurement)::BIGINT) // st - 1)) AS tick FROM obs WHERE next_t IS NOT NULL"
    else:
        gen = "SELECT *, st * unnest(generate_series(floor(t_measurement)::BIGINT // st + 1, floor(next_t)::BIGINT // st - 1)) AS tick FROM obs WHERE next_t IS NOT NULL"
    return _with(f"""base AS (
  SELECT r.*, {step}::BIGINT AS st, {lag}::BIGINT AS lg, {fm} AS fm, {fv}::DOUBLE AS fv
  FROM readings r {conf} WHERE r.t_measurement IS NOT NULL),
obs AS (
  SELECT *,
    lead(t_measurement) OVER w AS next_t,
    last_value(value IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
    last_value(CASE WHEN value IS NOT NULL THEN t_measurement END IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pt,
    first_value(value IGNORE NULLS) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nv,
    first_value(CASE WHEN value IS NOT NULL THEN t_measurement END IGNORE NULLS) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nt
  FROM base WINDOW w AS ({_SERIES_ORDER})),
gen AS ({gen}),
filled AS (
  SELECT t_measurement, t_report, device_id, signal_name,
         coalesce(value, (SELECT {value_expr} FROM (SELECT t_measurement AS t, pv, pt, nv, nt, fm, fv))) AS value FROM obs
  UNION ALL
  SELECT tick::DECIMAL(17,7), (tick - lg)::DECIMAL(17,7), device_id, signal_name,
         (SELECT {value_expr} FROM (SELECT tick::DECIMAL(17,7) AS t, pv, pt, nv, nt, fm, fv)) FROM gen
  UNION ALL
  SELECT * FROM readings WHERE t_measurement IS NULL)""") + "\nSELECT * FROM filled"


_MIDPOINT = "(pv + nv) / 2"
_LINEAR = "CASE WHEN nt = pt THEN (pv + nv) / 2 ELSE pv + (nv - pv) * (t - pt)::DOUBLE / (nt - pt)::DOUBLE END"
_BY_METHOD = f"""CASE fm WHEN 'linear' THEN {_LINEAR} WHEN 'previous' THEN pv WHEN 'next' THEN nv
                 WHEN 'constant' THEN fv ELSE {_MIDPOINT} END"""

INTERIOR_MIDPOINT_FILL_SQL = _fill_sql("interior", _MIDPOINT)
INTERIOR_LINEAR_FILL_SQL = _fill_sql("interior", _LINEAR)
INTERIOR_PREVIOUS_FILL_SQL = _fill_sql("interior", "pv")
INTERIOR_NEXT_FILL_SQL = _fill_sql("interior", "nv")
ONE_PER_SLOT_FILL_SQL = _fill_sql("slots", _MIDPOINT)
SETTINGS_FILL_SQL = _fill_sql("interior", _BY_METHOD, settings=True)

FLAGGED_FILL_SQL = _with(_OBSERVED) + """
SELECT t_measurement, t_report, device_id, signal_name, coalesce(value, (prev_value + next_after) / 2) AS value,
       false AS generated, value IS NULL AS imputed FROM observed
UNION ALL
SELECT (floor(t_measurement) + 10 * k)::DECIMAL(17,7), (floor(t_measurement) + 10 * k - 10)::DECIMAL(17,7),
       device_id, signal_name, (prev_value + next_after) / 2, true, true
FROM (SELECT *, unnest(generate_series(0, floor((next_t - t_measurement) / 10)::BIGINT)) AS k
      FROM observed WHERE next_t IS NOT NULL AND floor(next_t) - floor(t_measurement) > 10)
UNION ALL
SELECT *, false, value IS NULL FROM readings WHERE t_measurement IS NULL"""

READING_TIMESTAMPS_SQL = _with() + """
SELECT *, make_timestamp(floor(t_measurement::DECIMAL(38,7) * 1000000)::BIGINT) AS measured_at,
       make_timestamp(floor(t_report::DECIMAL(38,7) * 1000000)::BIGINT) AS reported_at FROM readings"""

PAYLOAD_FIELD_PROFILE_SQL = _with() + """
, shaped AS (
  SELECT list_sort(json_keys(j)) AS keys, json_type(j, '$.t_measurement') = 'VARCHAR' AS quoted
  FROM parsed WHERE j IS NOT NULL)
SELECT array_to_string(keys, ',') AS fields, count(*) AS records, count(*) FILTER (WHERE quoted) AS quoted_times
FROM shaped GROUP BY 1"""

FILL_BACKTEST_SQL = _CUR + f"""
, numbered AS (
  SELECT *, {_KNOWN} AS usable,
         sum(CASE WHEN {_KNOWN} THEN 1 ELSE 0 END) OVER (PARTITION BY device_id, signal_name ORDER BY t_measurement
                                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS nr
  FROM current),
built AS (
  SELECT *, usable AND nr % 10 = 0 AS held, CASE WHEN usable AND nr % 10 <> 0 THEN value END AS bv FROM numbered),
sides AS (
  SELECT *,
    last_value(bv IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p,
    last_value(CASE WHEN bv IS NOT NULL THEN t_measurement END IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS tp,
    first_value(bv IGNORE NULLS) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS n,
    first_value(CASE WHEN bv IS NOT NULL THEN t_measurement END IGNORE NULLS) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS tn
  FROM built WINDOW w AS (PARTITION BY device_id, signal_name ORDER BY t_measurement)),
estimates AS (
  SELECT signal_name, value, 'midpoint' AS method, (p + n) / 2 AS est FROM sides WHERE held
  UNION ALL SELECT signal_name, value, 'linear',
    CASE WHEN tn = tp THEN (p + n) / 2 ELSE p + (n - p) * (t_measurement - tp)::DOUBLE / (tn - tp)::DOUBLE END FROM sides WHERE held
  UNION ALL SELECT signal_name, value, 'previous', p FROM sides WHERE held
  UNION ALL SELECT signal_name, value, 'next', n FROM sides WHERE held)
SELECT method, signal_name, count(*) AS held_out, count(est) AS filled, avg(abs(est - value)) AS mae
FROM estimates GROUP BY method, signal_name"""

CONCURRENT_OUTAGES_SQL = f"""WITH outages AS ({OUTAGES_SQL}),
times AS (SELECT outage_start AS t FROM outages UNION SELECT outage_end FROM outages),
spans AS (SELECT t, lead(t) OVER (ORDER BY t) AS until FROM times),
counted AS (
  SELECT t, until, count(device_id) AS silent_series, count(DISTINCT device_id) AS silent_meters
  FROM spans LEFT JOIN outages ON outage_start <= t AND outage_end > t WHERE until IS NOT NULL GROUP BY t, until),
marked AS (
  SELECT *, coalesce(silent_series <> lag(silent_series) OVER w OR silent_meters <> lag(silent_meters) OVER w, true) AS starts
  FROM counted WINDOW w AS (ORDER BY t)),
numbered AS (SELECT *, sum(starts::INT) OVER (ORDER BY t) AS stretch FROM marked)
SELECT min(t) AS start_time, max(until) AS end_time, any_value(silent_series), any_value(silent_meters)
FROM numbered WHERE silent_series > 0 GROUP BY stretch"""

APPARENT_POWER_SQL = _CUR + """
, usable AS (SELECT * FROM current WHERE value IS NOT NULL AND NOT isnan(value)),
currents AS (SELECT device_id, signal_name[9:] AS phase, t_measurement, value FROM usable
             WHERE signal_name IN ('current l1', 'current l2', 'current l3')),
voltages AS (SELECT device_id, signal_name[9:] AS phase, t_measurement, value FROM usable
             WHERE signal_name IN ('voltage l1', 'voltage l2', 'voltage l3'))
SELECT c.device_id, c.phase, c.t_measurement, c.value AS current, v.value AS voltage, v.t_measurement AS voltage_time,
       c.value * v.value AS apparent_power
FROM currents c ASOF LEFT JOIN voltages v
  ON c.device_id = v.device_id AND c.phase = v.phase AND c.t_measurement >= v.t_measurement"""

UNIFIED_READINGS_SQL = _with() + """
, named AS (
  SELECT *, """ + ", ".join(
    f"""translate(trim(regexp_replace({c}, '[\\x09-\\x0D\\x20\\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]+', ' ', 'g'), ' '),
      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS {n}""" for c, n in (("device_id", "d"), ("signal_name", "s"))) + """
  FROM lineage WHERE device_id IS NOT NULL AND signal_name IS NOT NULL AND t_measurement IS NOT NULL)
SELECT t_measurement, t_report, d, s, value, topic, "partition", "offset", d <> device_id OR s <> signal_name AS renamed
FROM (SELECT *, row_number() OVER (PARTITION BY d, s, t_measurement
                                   ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC, topic DESC) AS rn FROM named)
WHERE rn = 1"""

FUTURE_DATED_SQL = _with() + """
SELECT topic, "partition", "offset", device_id, signal_name, t_measurement,
       (t_measurement - epoch_us("timestamp")::DECIMAL(38,0) / 1000000)::DECIMAL(18,7) AS seconds_ahead
FROM lineage WHERE t_measurement - epoch_us("timestamp") / 1000000 > 86400"""

LOAD_PROFILES_SQL = f"""WITH resampled AS ({RESAMPLED_15MIN_SQL}),
known AS (SELECT *, epoch(interval_start)::BIGINT AS sec FROM resampled WHERE mean_value IS NOT NULL),
every AS (
  SELECT device_id, signal_name, unnest(range(first, last + 1, 900)) AS sec
  FROM (SELECT device_id, signal_name, min(epoch(interval_start))::BIGINT AS first, max(epoch(interval_start))::BIGINT AS last
        FROM resampled GROUP BY device_id, signal_name)),
by_week AS (SELECT device_id, signal_name, sec % 604800 AS slot, median(mean_value) AS v FROM known GROUP BY ALL),
by_day AS (SELECT device_id, signal_name, sec % 86400 AS slot, median(mean_value) AS v FROM known GROUP BY ALL),
by_signal AS (SELECT signal_name, sec % 86400 AS slot, median(mean_value) AS v FROM known GROUP BY ALL)
SELECT e.device_id, e.signal_name, to_timestamp(e.sec) AS interval_start, coalesce(k.mean_value, w.v, d.v, s.v) AS value,
  CASE WHEN k.mean_value IS NOT NULL THEN 'measured' WHEN w.v IS NOT NULL THEN 'week' WHEN d.v IS NOT NULL THEN 'day'
       WHEN s.v IS NOT NULL THEN 'signal' ELSE 'none' END AS source
FROM every e
LEFT JOIN known k ON k.device_id = e.device_id AND k.signal_name = e.signal_name AND k.sec = e.sec
LEFT JOIN by_week w ON w.device_id = e.device_id AND w.signal_name = e.signal_name AND w.slot = e.sec % 604800
LEFT JOIN by_day d ON d.device_id = e.device_id AND d.signal_name = e.signal_name AND d.slot = e.sec % 86400
LEFT JOIN by_signal s ON s.signal_name = e.signal_name AND s.slot = e.sec % 86400"""

CHECKED_CHANGES_SQL = f"""WITH changes AS (
  SELECT *, 1 AS n FROM ({VALIDATED_FILLED_BOTH_DRAINS_SQL}) UNION ALL SELECT *, -1 AS n FROM ({VALIDATED_FILLED_READINGS_SQL}))
SELECT t_measurement, t_report, device_id, signal_name, value, all_tests_passed, test_output, sum(n)::BIGINT AS copies
FROM changes GROUP BY ALL HAVING sum(n) <> 0"""
