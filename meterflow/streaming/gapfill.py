"""Gap filling as readings arrive, one micro-batch at a time.

Every batch fills the gaps of the series it touches with the same operator as
the batch fill.  A filled row is settled, and appended to the output, once a
reading with a value follows it in its series.  Until then its readings wait
in a small *open* table, which holds per series the last reading with a value
and the ones without a value after it.  When a reading has waited longer than
the timeout, its series' open rows are settled with NULL values, as at the end
of a series.

No record is lost, however late.  These readings are settled unchanged, and
no gap is filled around them:

- those without a measurement time;
- those at or before the last settled reading of their series;
- those dated over a day after the bus received them, since one wrong clock
  would otherwise make every later reading of its series a late one.

The timeout follows the broker time of the slowest bus partition in a batch, so
a partition that lags behind doesn't settle its own series early.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType, TimestampType

from meterflow.functions.payload import READING_COLUMNS, READING_SCHEMA, SERIES_KEYS
from meterflow.functions.times import timestamp_to_epoch
from meterflow.operators.gaps import READING_ORDER, fill_gaps
from meterflow.streaming.batches import (
    read_batches,
    read_latest_version,
    read_version_at_most,
    version_path,
    write_batch,
)

# settled: the row itself is in the output; gap_settled: so are the rows between it and the next open one.
_FLAGS = ["settled", "gap_settled"]
OPEN_SCHEMA = StructType(
    [*READING_SCHEMA.fields, StructField("timestamp", TimestampType()), *[StructField(f, BooleanType()) for f in _FLAGS]]
)
OPEN_COLUMNS = OPEN_SCHEMA.fieldNames()
FILLED_SCHEMA = StructType([*READING_SCHEMA.fields, StructField("generated", BooleanType())])
FILLED_COLUMNS = FILLED_SCHEMA.fieldNames()
MAX_SECONDS_AHEAD = 86400


def _series_of(rows: DataFrame, *more) -> DataFrame:
    """Distinct series of ``rows`` under names of their own, ready to join; with aggregates ``more``."""
    keyed = rows.groupBy(*[F.col(k).alias(f"_of_{k}") for k in SERIES_KEYS])
    return keyed.agg(*more) if more else keyed.agg(F.lit(True).alias("_found"))


def _same_series() -> Column:
    first, second = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in SERIES_KEYS]
    return first & second


def _filled(open_rows: DataFrame) -> DataFrame:
    """Open rows and the rows of the gaps between them; ``old`` marks those already in the output."""
    filled = fill_gaps(open_rows, carry=["timestamp", *_FLAGS], flags=True)
    return filled.withColumn("old", F.when(F.col("generated"), F.col("gap_settled")).otherwise(F.col("settled")))


def sort_arrivals(rows: DataFrame, open_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split new readings into those that continue their series, in open form, and those settled unchanged."""
    reached = _series_of(open_rows.where("settled"), F.max("t_measurement").alias("_reached"))
    placed = rows.join(reached, _same_series(), "left")
    plausible = F.col("t_measurement") - timestamp_to_epoch(F.col("timestamp")) <= MAX_SECONDS_AHEAD
    in_order = F.col("_reached").isNull() | (F.col("t_measurement") > F.col("_reached"))
    continues = F.coalesce(plausible & in_order, F.lit(False))
    fresh = placed.where(continues).select(*READING_COLUMNS, "timestamp", *[F.lit(False).alias(f) for f in _FLAGS])
    return fresh, placed.where(~continues).select(*READING_COLUMNS, F.lit(False).alias("generated"))


def settle(filled: DataFrame, overdue_before: datetime) -> tuple[DataFrame, DataFrame]:
    """From filled open rows: the rows settled now, and the readings that stay open.

    A series with a reading that has waited since before ``overdue_before``
    (broker time) is settled to its end.
    """
    observed = filled.where(~F.col("generated"))
    late = _series_of(observed.where(F.col("waiting") & ~F.col("settled") & (F.col("timestamp") < F.lit(overdue_before))))
    marked = filled.join(late, _same_series(), "left").withColumn("due", F.col("_found").isNotNull())
    settled_now = marked.where(~F.col("old") & (~F.col("waiting") | F.col("due"))).select(*FILLED_COLUMNS)

    readings = marked.where(~F.col("generated"))
    order = [F.col(c) for c in (*READING_ORDER, "timestamp", "gap_settled", "due")]

    def last_of(which: DataFrame) -> DataFrame:
        last = which.groupBy(*SERIES_KEYS).agg(F.max(F.struct(*order)).alias("_r"))
        return last.select(*SERIES_KEYS, *[F.col(f"_r.{c}").alias(c) for c in (*READING_ORDER, "timestamp", "gap_settled", "due")])

    known = last_of(readings.where(~F.col("imputed"))).select(
        *READING_COLUMNS, "timestamp", F.lit(True).alias("settled"), (F.col("gap_settled") | F.col("due")).alias("gap_settled")
    )
    tail = readings.where("waiting")
    still_waiting = tail.where(~F.col("due")).select(*OPEN_COLUMNS)
    end_of_due = last_of(tail.where("due")).select(
        *READING_COLUMNS, "timestamp", F.lit(True).alias("settled"), F.lit(False).alias("gap_settled")
    )
    return settled_now, known.unionByName(still_waiting).unionByName(end_of_due)


def update_filled(spark: SparkSession, table: str, open_table: str, rows: DataFrame, batch_id: int,
                  timeout: timedelta = timedelta(hours=1)) -> None:
    """Append what a batch of new readings settles, and replace the open table's snapshot.

    Only series that the batch touches, or whose time is up, are filled again;
    the open rows of all others are carried over.
    """
    by_partition = rows.groupBy("topic", "partition").agg(F.max("timestamp").alias("newest"))
    slowest = by_partition.agg(F.min("newest")).first()[0]
    if slowest is None:
        return
    overdue_before = slowest - timeout
    opened = read_version_at_most(spark, open_table, batch_id, OPEN_SCHEMA)
    overdue = opened.where(~F.col("settled") & (F.col("timestamp") < F.lit(overdue_before)))
    active = _series_of(rows.select(*SERIES_KEYS).unionByName(overdue.select(*SERIES_KEYS)))
    fresh, unchanged = sort_arrivals(rows, opened)
    filled = _filled(opened.join(active, _same_series(), "left_semi").unionByName(fresh)).persist()
    try:
        settled_now, still_open = settle(filled, overdue_before)
        write_batch(settled_now.unionByName(unchanged), table, batch_id)
        kept = opened.join(active, _same_series(), "left_anti")
        kept.unionByName(still_open).write.mode("overwrite").parquet(version_path(open_table, batch_id + 1))
    finally:
        filled.unpersist()


def read_filled(spark: SparkSession, table: str, open_table: str) -> DataFrame:
    """Every filled row so far; those not ``settled`` have no value yet and may get one."""
    settled = read_batches(spark, table, FILLED_SCHEMA).select(*FILLED_COLUMNS, F.lit(True).alias("settled"))
    waiting = _filled(read_latest_version(spark, open_table, OPEN_SCHEMA)).where(~F.col("old"))
    return settled.unionByName(waiting.select(*FILLED_COLUMNS, F.lit(False).alias("settled")))
