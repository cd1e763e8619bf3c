"""Data-quality checks on readings and the verdict that combines them.

Three checks label every reading; failing rows are labelled, never dropped:

- not_null: measurement time, report time and value are all present
  (NaN is present); series keys are not examined;
- in_range: the value lies within at least one inclusive range rule of its
  series.  A series without a rule fails; a NULL value in a series with a
  rule gives NULL (unknown); NaN lies in no range; an inverted rule contains
  nothing; repeated rules change nothing;
- time_order_ok: the report time is strictly before the measurement time,
  NULL when either is missing.

The verdict is TRUE only when all three are TRUE, never NULL.  The message
names each check that is FALSE, in a fixed order, joined by '-'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.payload import SERIES_KEYS

PASSED_MESSAGE = "All checks passed"
# Failure labels, in the order they appear in a message.
NULL_LABEL = "Data type or Null value error"
RANGE_LABEL = "Range check failed"
ORDER_LABEL = "Consistency check failed"


def not_null_check() -> Column:
    """Both times and the value are present; NaN counts as present."""
    return F.col("t_measurement").isNotNull() & F.col("t_report").isNotNull() & F.col("value").isNotNull()


def time_order_check() -> Column:
    """The report time is strictly before the measurement time; NULL when either is missing."""
    return F.col("t_report") < F.col("t_measurement")


def rule_sets(rules: DataFrame) -> DataFrame:
    """One row per ruled series with its distinct (min, max) ranges.

    Collapsing repeated and multiple rules per series keeps the join with
    the readings one-to-one, so no reading is multiplied.
    """
    return rules.groupBy(*SERIES_KEYS).agg(
        F.collect_set(F.struct(F.col("min_value").alias("lo"), F.col("max_value").alias("hi"))).alias("_ranges")
    )


def with_rule_sets(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Left-join each reading to its series' ranges (exact keys; NULL keys match nothing).

    The rule table grows with the number of series, not with readings; Spark
    broadcasts it when its measured size is under the broadcast threshold
    and otherwise shuffles both sides, splitting a hot series' partition
    with adaptive skew handling.
    """
    return readings.join(rule_sets(rules), on=SERIES_KEYS, how="left")


def range_check() -> Column:
    """in_range for rows carrying ``_ranges`` from :func:`with_rule_sets`."""
    v = F.col("value")
    inside = F.exists(F.col("_ranges"), lambda r: (r["lo"] <= v) & (v <= r["hi"]))
    return F.when(F.col("_ranges").isNull(), F.lit(False)).when(v.isNull(), F.lit(None).cast("boolean")).otherwise(
        inside & ~F.isnan(v)
    )


def verdict(n: Column, r: Column, c: Column) -> tuple[Column, Column]:
    """(all_tests_passed, test_output) from the three check columns."""
    passed = F.coalesce(n & r & c, F.lit(False))
    labels = F.concat_ws(
        "-",
        F.when(~n, F.lit(NULL_LABEL)),
        F.when(~r, F.lit(RANGE_LABEL)),
        F.when(~c, F.lit(ORDER_LABEL)),
    )
    return passed, F.when(passed, F.lit(PASSED_MESSAGE)).otherwise(labels)


def flag_not_null(readings: DataFrame) -> DataFrame:
    """Readings with the ``not_null`` check column."""
    return readings.select("*", not_null_check().alias("not_null"))


def flag_time_order(readings: DataFrame) -> DataFrame:
    """Readings with the ``time_order_ok`` check column."""
    return readings.select("*", time_order_check().alias("time_order_ok"))


def flag_range(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Readings with the ``in_range`` check column against the rules."""
    cols = readings.columns
    return with_rule_sets(readings, rules).select(*cols, range_check().alias("in_range"))


def validate(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Add all_tests_passed and test_output to every reading; the row count is kept."""
    cols = readings.columns
    joined = with_rule_sets(readings, rules)
    passed, message = verdict(not_null_check(), range_check(), time_order_check())
    return joined.select(*cols, passed.alias("all_tests_passed"), message.alias("test_output"))
