"""Drift of meter clocks against the bus.

A record reaches the bus some time after its measurement, and now and then
much later.  The fastest deliveries show the clock: the line that runs below
all lags falls if the clock gains and rises if it loses.  The line lies on the
lower convex hull of (time, lag), and hulls can be merged: each meter's days
are reduced to their hulls first, so no task holds all records of a meter.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Times and lags are whole numbers of a tenth of a microsecond, so that the hull is exact.
UNITS = 10_000_000
Point = tuple[int, int]


def lower_hull(points: Iterable[Point]) -> list[Point]:
    """Corners of the lower convex hull, by time."""
    hull: list[Point] = []
    for t, lag in sorted(points):
        if hull and hull[-1][0] == t:
            continue
        while len(hull) > 1 and (hull[-1][1] - hull[-2][1]) * (t - hull[-2][0]) >= (lag - hull[-2][1]) * (hull[-1][0] - hull[-2][0]):
            hull.pop()
        hull.append((t, lag))
    return hull


def line_below(hull: list[Point]) -> tuple[float, float]:
    """Slope and middle height of the line below all points that is highest midway; the flattest if several are."""
    twice_middle = hull[0][0] + hull[-1][0]
    slopes = []
    for (t0, lag0), (t1, lag1) in zip(hull, hull[1:]):
        if 2 * t0 <= twice_middle <= 2 * t1:
            slopes.append((lag1 - lag0) / (t1 - t0))
            height = lag0 + (lag1 - lag0) * (twice_middle - 2 * t0) / (2 * (t1 - t0))
    # In a corner, every slope between those of its two edges will do.
    return min(max(0.0, min(slopes)), max(slopes)), height


def clock_drift(lineage: DataFrame) -> DataFrame:
    """Gain of each meter's clock in parts per million, and its least lag midway.

    ``lineage`` holds distinct records with their broker ``timestamp``.  Meters
    without two different measurement times are left out.
    """
    t = (F.col("t_measurement") * UNITS).cast("bigint")
    points = lineage.where("device_id IS NOT NULL AND t_measurement IS NOT NULL").select(
        "device_id", t.alias("t"), (F.unix_micros("timestamp") * 10 - t).alias("lag")
    )
    least = points.groupBy("device_id", "t").agg(F.min("lag").alias("lag"), F.count(F.lit(1)).alias("records"))

    def corners(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        hull = pd.DataFrame(lower_hull(zip(part["t"].tolist(), part["lag"].tolist())), columns=["t", "lag"])
        return hull.assign(device_id=key[0], records=[int(part["records"].sum())] + [0] * (len(hull) - 1))

    def drift(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        hull = lower_hull(zip(part["t"].tolist(), part["lag"].tolist()))
        rows = []
        if len(hull) > 1:
            slope, height = line_below(hull)
            rows.append((key[0], int(part["records"].sum()), -slope * 1e6, height / UNITS))
        return pd.DataFrame(rows, columns=["device_id", "records", "drift_ppm", "min_lag_seconds"])

    day = F.floor(F.col("t") / (86_400 * UNITS)).alias("day")
    days = least.groupBy("device_id", day).applyInPandas(corners, "device_id string, t long, lag long, records long")
    return days.groupBy("device_id").applyInPandas(drift, "device_id string, records long, drift_ppm double, min_lag_seconds double")
