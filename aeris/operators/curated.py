"""The curated hourly table that analyses start from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeris.functions import hour_start, parse_ts
from aeris.operators.quality import SENTINEL
from aeris.schema import MEASURES
from aeris.sources.storage import latest_per_key


def possible(measure: str) -> Column:
    """A measure's value, or NULL where it is physically impossible or the sentinel for no value."""
    value = F.col(measure)
    if measure == "temperature":
        return F.when(value != SENTINEL, value)
    return F.when(value.between(0, 100) if measure == "humidity" else value >= 0, value)


def curated_hourly_readings(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per registered station and clock hour: the means of the possible values of its latest deliveries.

    Gaps stay gaps, and an hour without any possible value stays as a row of NULLs. Mean temperatures are rounded to
    6 places, as values around zero cancel.
    """
    hourly = latest_per_key(readings).groupBy("station_id", hour_start(parse_ts("timestamp")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"), *[F.avg(possible(m)).alias(m) for m in MEASURES]
    )
    known = hourly.join(stations.select("station_id", "station_type", "city"), "station_id")
    means = [F.round(m, 6).alias(m) if m == "temperature" else F.col(m) for m in MEASURES]
    return known.select("station_id", "hour_start", "station_type", "city", "readings", *means)
