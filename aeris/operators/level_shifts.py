"""Shifts in a sensor's level against the other stations of its city, as after a recalibration.

The city's other stations cancel weather and season, so what is left of a sensor's series is its own level. The
series is cut where the gain in fit outweighs a penalty for each cut. The best cuts are found exactly; starts that
can no longer begin the last segment are given up early, so long series take near linear time.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeris.functions import from_hour_index
from aeris.operators.timeseries import hourly_pm25

SHORTEST = 24
#: Fits that differ by less than this count as equal; fewer cuts are preferred then.
SAME_FIT = 1e-9


def best_cuts(values: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """Where to cut a series: the first position of every segment, beginning with 0.

    Minimises the squared differences from the segments' means plus 3 * v * ln(n) per cut, where v is half the mean
    squared difference of successive values. No segment has fewer than ``shortest`` values unless the series has.
    """
    n = len(values)
    if n < 2 * shortest:
        return [0]
    centred = values - values.mean()
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (centred, centred**2))
    penalty = 1.5 * np.mean(np.diff(values) ** 2) * np.log(n) + SAME_FIT * shortest / (2 * n)
    best, last = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
    best[0] = -penalty
    starts, until = np.array([0]), np.array([n + 1])
    for end in range(shortest, n + 1):
        if end >= 2 * shortest:
            starts, until = np.append(starts, end - shortest), np.append(until, n + 1)
        keep = until > end
        starts, until = starts[keep], until[keep]
        fit = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        total = best[starts] + np.maximum(fit, 0.0)
        i = int(np.argmin(total))
        best[end], last[end] = total[i] + penalty, starts[i]
        # A cut here beats these starts for every later end that leaves room for a segment after the cut.
        until = np.where(total > best[end], np.minimum(until, end + shortest), until)
    cuts, end = [], n
    while end:
        end = int(last[end])
        cuts.append(end)
    return cuts[::-1]


def _segments(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("h")
    hours, values = series["h"].to_numpy(), series["r"].to_numpy()
    starts = best_cuts(values)
    ends = [*starts[1:], len(values)]
    rows = [(series["k"].iloc[0], i + 1, hours[a], hours[b - 1], b - a, float(np.exp(values[a:b].mean()))) for i, (a, b) in enumerate(zip(starts, ends))]
    return pd.DataFrame(rows, columns=["k", "segment", "first", "last", "hours", "level"])


def sensor_level_shifts(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station, the stretches of time over which its PM2.5 kept one level relative to its city, and that level.

    A task holds one station's hourly series, which grows with time only. Stations without a city, or alone in it,
    have no rows.
    """
    cities = stations.where("city IS NOT NULL").select(F.col("station_id").alias("k"), "city")
    hourly = hourly_pm25(readings).where("c > 0").join(cities, "k")
    together = Window.partitionBy("city", "h")
    others = F.try_divide(F.sum("c").over(together) - F.col("c"), F.count("c").over(together) - 1)
    series = hourly.select("k", "h", "c", others.alias("p")).where("p > 0").select("k", "h", F.ln(F.col("c") / F.col("p")).alias("r"))
    found = series.groupBy("k").applyInPandas(_segments, "k string, segment int, first long, last long, hours long, level double")
    return found.select(
        F.col("k").alias("station_id"), "segment", from_hour_index("first").alias("segment_start"), from_hour_index("last").alias("segment_end"), "hours", "level"
    )
