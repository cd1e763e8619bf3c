"""Run reference SQL in DuckDB over the same Parquet tables and compare bags of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("envelopes", "envelopes_late", "range_rules", "series_settings")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _sort_key(row):
    # Rows are paired by sorted position; floats that differ only in the last bits keep their order.
    key = []
    for v in row:
        if isinstance(v, float):
            key.append((1, v))
        elif v is None:
            key.append((0, ""))
        else:
            key.append((2, str(type(v)), v))
    return tuple(key)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def compare(spark_df, sql: str, con: duckdb.DuckDBPyConnection, limit: int = 5, rel: float = 1e-9) -> list[str]:
    """Differences between the Spark result and the SQL result, as text lines (empty when equal).

    Both sides are compared as bags of rows; float columns match within a
    relative tolerance, every other column exactly.
    """
    cur = con.execute(sql)
    sql_cols = len(cur.description)
    theirs = sorted((tuple(norm(x) for x in r) for r in cur.fetchall()), key=_sort_key)
    ours = sorted((tuple(norm(x) for x in r) for r in spark_df.collect()), key=_sort_key)
    problems = []
    if len(spark_df.columns) != sql_cols:
        problems.append(f"column count {len(spark_df.columns)} vs {sql_cols}")
    if len(ours) != len(theirs):
        problems.append(f"rows: spark {len(ours)}, sql {len(theirs)}")
        extra, missing = Counter(ours) - Counter(theirs), Counter(theirs) - Counter(ours)
        problems += [f"  spark-only {r}" for r in list(extra)[:limit]]
        problems += [f"  sql-only   {r}" for r in list(missing)[:limit]]
        return problems
    bad = [(a, b) for a, b in zip(ours, theirs) if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b))]
    if bad:
        problems.append(f"{len(bad)} of {len(ours)} rows differ")
        for a, b in bad[:limit]:
            problems += [f"  spark {a}", f"  sql   {b}"]
    return problems
