"""The checked gap-filled table, kept current by refilling only what new readings can change.

A new reading changes filled rows from the last known value before it up to
the first known value after it, and nothing else.  The table therefore keeps,
beside each row, its *anchor*: the observed reading the row stands for or
follows, as it arrived.  Rows are stored by the anchor's UTC day, and a small
table with one row per series and day says where known values begin and end.

For each micro-batch that small table gives the stretches to refill; only
their days are opened and get a new version.  Readings without a measurement
time take no part in filling and are appended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from meterflow.functions.payload import READING_COLUMNS, READING_SCHEMA, SERIES_KEYS
from meterflow.operators import gaps, quality
from meterflow.streaming.batches import read_batches, read_partitioned, replace_partitions, write_batch

FILLED_CHECKED_SCHEMA = StructType(
    list(READING_SCHEMA.fields) + [StructField("all_tests_passed", BooleanType()), StructField("test_output", StringType())]
)
# Readings of a series are ordered by these columns, NULLs first, which is also how Spark compares structs.
PLACE = StructType([READING_SCHEMA[c] for c in gaps.READING_ORDER])
ANCHORED_SCHEMA = StructType([*FILLED_CHECKED_SCHEMA.fields, StructField("generated", BooleanType()), StructField("anchor", PLACE)])
KNOWN_DAYS_SCHEMA = StructType(
    [READING_SCHEMA[k] for k in SERIES_KEYS] + [StructField("first_known", PLACE), StructField("last_known", PLACE)]
)


def day_number(t: Column) -> Column:
    """UTC day of an epoch time, as days since 1970."""
    return F.floor(t / F.lit(86400)).cast("bigint")


def _same_series(left: DataFrame, right: DataFrame) -> Column:
    """Equal series keys, NULL being one more key value."""
    a, b = (left[k].eqNullSafe(right[k]) for k in SERIES_KEYS)
    return a & b


def _stretches(known_days: DataFrame, touched: DataFrame) -> DataFrame:
    """What to refill: per series, stretches of days between known values of untouched days.

    A stretch runs from ``low``, the last known reading of the untouched day
    before it, up to but without ``high``, the first known one of the untouched
    day after it; NULL means that there is none.  ``days`` are those whose rows
    may change.
    """
    series = touched.select(*SERIES_KEYS).distinct()
    history = known_days.join(series, _same_series(known_days, series), "left_semi").withColumn("touched", F.lit(False))
    days = (
        history.unionByName(touched.withColumn("touched", F.lit(True)), allowMissingColumns=True)
        .groupBy(*SERIES_KEYS, "day")
        .agg(F.max("touched").alias("touched"), F.max("first_known").alias("first_known"), F.max("last_known").alias("last_known"))
    )
    border = ~F.col("touched") & F.col("last_known").isNotNull()
    by_day = Window.partitionBy(*SERIES_KEYS).orderBy("day")
    numbered = days.withColumn("stretch", F.count(F.when(border, F.lit(1))).over(by_day))
    stretches = numbered.groupBy(*SERIES_KEYS, "stretch").agg(
        F.max("touched").alias("touched"),
        F.max(F.when(border, F.col("last_known"))).alias("low"),
        F.max(F.when(border, F.col("first_known"))).alias("_first"),
        F.min("day").alias("_first_day"),
        F.collect_set("day").alias("days"),
    )
    by_stretch = Window.partitionBy(*SERIES_KEYS).orderBy("stretch")
    return stretches.select(
        *SERIES_KEYS, "stretch", "touched", "low", "days",
        F.lead("_first").over(by_stretch).alias("high"), F.lead("_first_day").over(by_stretch).alias("high_day"),
    ).where("touched").drop("touched")


def update_checked_filled(spark: SparkSession, table: str, rules: DataFrame, rows: DataFrame, batch_id: int) -> None:
    """Bring the checked gap-filled table in folder ``table`` up to date with a batch's readings."""
    readings = rows.select(*READING_COLUMNS)
    untimed = readings.where(F.col("t_measurement").isNull())
    write_batch(quality.validate(untimed, rules).select(*FILLED_CHECKED_SCHEMA.fieldNames()), f"{table}/untimed", batch_id)

    new = readings.where(F.col("t_measurement").isNotNull())
    touched = new.select(*SERIES_KEYS, day_number(F.col("t_measurement")).alias("day")).distinct()
    known_days = read_partitioned(spark, f"{table}/known_days", KNOWN_DAYS_SCHEMA, "day", before=batch_id)
    stretches = _stretches(known_days, touched).persist()
    try:
        # Calendar days, however many series and readings there are.
        changed = {r["day"] for r in stretches.select(F.explode("days").alias("day")).distinct().collect()}
        if not changed:
            return
        ahead = {r["high_day"] for r in stretches.where("high_day IS NOT NULL").select("high_day").distinct().collect()}
        stored = read_partitioned(spark, f"{table}/timed", ANCHORED_SCHEMA, "day", before=batch_id, only=changed | ahead)
        refilled = _refilled(stored, new, stretches, rules)
        anchor, low, high = stored["anchor"], stretches["low"], stretches["high"]
        inside = (low.isNull() | (anchor >= low)) & (high.isNull() | (anchor < high))
        kept = stored.join(stretches, _same_series(stored, stretches) & inside, "left_anti").where(F.col("day").isin(changed))
        names = ANCHORED_SCHEMA.fieldNames()
        result = kept.select(*names).unionByName(refilled.select(*names))
        replace_partitions(result.withColumn("day", day_number(F.col("anchor.t_measurement"))), f"{table}/timed", "day", batch_id)
    finally:
        stretches.unpersist()

    written = read_partitioned(spark, f"{table}/timed", ANCHORED_SCHEMA, "day", before=batch_id + 1, only=changed)
    known = F.when(F.col("anchor.value").isNotNull(), F.col("anchor"))
    summary = written.where(~F.col("generated")).groupBy(*SERIES_KEYS, "day").agg(
        F.min(known).alias("first_known"), F.max(known).alias("last_known")
    )
    replace_partitions(summary, f"{table}/known_days", "day", batch_id)


def _refilled(stored: DataFrame, new: DataFrame, stretches: DataFrame, rules: DataFrame) -> DataFrame:
    """The rows of all stretches, filled and checked again from their stored and new readings."""
    place = F.struct(*gaps.READING_ORDER).alias("anchor")
    observed = stored.where(~F.col("generated")).select(*SERIES_KEYS, "anchor").unionByName(new.select(*SERIES_KEYS, place))
    anchor, low, high = observed["anchor"], stretches["low"], stretches["high"]
    # The reading that ends a stretch is read for its time and value; its own rows stay as they are.
    inside = (low.isNull() | (anchor >= low)) & (high.isNull() | (anchor <= high))
    readings = observed.join(stretches, _same_series(observed, stretches) & inside).select(
        *[observed[k] for k in SERIES_KEYS], "stretch", "anchor", "anchor.*", F.coalesce(anchor == high, F.lit(False)).alias("ends")
    )
    filled = gaps.fill_gaps(readings, keys=[*SERIES_KEYS, "stretch"], carry=["anchor", "ends"], flags=True)
    return quality.validate(filled.where(~F.col("ends")), rules)


def read_checked_filled(spark: SparkSession, table: str) -> DataFrame:
    """The checked gap-filled table in its published columns."""
    names = FILLED_CHECKED_SCHEMA.fieldNames()
    timed = read_partitioned(spark, f"{table}/timed", ANCHORED_SCHEMA, "day").select(*names)
    return timed.unionByName(read_batches(spark, f"{table}/untimed", FILLED_CHECKED_SCHEMA).select(*names))
