"""Enrichment of raw readings: parsed time, gap filling, index and health bands.

Two variants exist. The daily run fills four pollutants from station means
(a NULL station is one station), computes the index from the filled PM2.5 and
adds calendar parts and colours. The scheduled run fills PM2.5 and NO2 by a
station join (a NULL station matches nothing) and computes its index from the
raw PM2.5 with gaps read as zero.

Station means are one partial aggregate plus a join back to the readings, not a
window: the aggregate is combined map-side, so a station holding a third of all
rows never lands whole in one task. The means are stored before the join, so it
is planned by their true size: a broadcast while they are small, without any
shuffle of the readings, and a sort-merge join with skew splitting otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeris.functions import (
    aqi,
    aqi_zero_fill,
    day_of_week,
    health_category,
    health_color,
    parse_ts,
)
from aeris.schema import IMPUTED_COLUMNS, RAW_COLUMNS
from aeris.session import stored

SCRIPT_IMPUTED = IMPUTED_COLUMNS
SCHEDULED_IMPUTED = ["pm25", "no2"]


def parse_timestamp(raw: DataFrame) -> DataFrame:
    """The eleven raw columns with ``timestamp`` as a zone-less date-time."""
    return raw.select(
        *[parse_ts(c).alias(c) if c == "timestamp" else F.col(c) for c in RAW_COLUMNS]
    )


def station_means(df: DataFrame, cols: Sequence[str], by: str = "station_id") -> DataFrame:
    """Mean of each column's non-NULL values per station, one row per station."""
    return df.groupBy(by).agg(*[F.avg(c).alias(f"__mean_{c}") for c in cols])


def impute_station_mean(
    df: DataFrame,
    cols: Sequence[str] = SCRIPT_IMPUTED,
    by: str = "station_id",
    match_null_keys: bool = True,
    means: DataFrame | None = None,
) -> DataFrame:
    """Fill NULLs in ``cols`` with the station's mean over the whole table.

    ``means`` gives stored means instead (``by`` and ``mean_<column>``), so that a
    new day can be filled without reading the days before it.

    ``match_null_keys`` decides whether rows with a NULL station form one
    station (True, as a window partition does) or keep their gaps (False, as an
    equality join does). Non-NULL values are never changed; column order is kept.
    """
    if means is None:
        means = stored(station_means(df, cols, by).withColumnRenamed(by, "__key"), "station_means")
    else:
        means = means.select(F.col(by).alias("__key"), *[F.col(f"mean_{c}").alias(f"__mean_{c}") for c in cols])
    if match_null_keys:
        cond = df[by].eqNullSafe(means["__key"])
    else:
        cond = df[by] == means["__key"]
    joined = df.join(means, cond, "left")
    out = []
    for c in df.columns:
        if c in cols:
            out.append(F.coalesce(df[c], F.col(f"__mean_{c}")).alias(c))
        else:
            out.append(df[c])
    return joined.select(*out)


def with_aqi(df: DataFrame, source: str = "pm25") -> DataFrame:
    return df.withColumn("aqi", aqi(source))


def with_calendar(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Add ``hour``, ``day_of_week`` (Sunday 0) and ``date`` from a zone-less time."""
    return df.withColumns(
        {
            "hour": F.hour(ts).cast("long"),
            "day_of_week": day_of_week(ts),
            "date": F.to_date(ts),
        }
    )


def with_health(df: DataFrame, index: str = "aqi", color: bool = True) -> DataFrame:
    cols: dict[str, Column] = {"health_category": health_category(index)}
    if color:
        cols["health_color"] = health_color(index)
    return df.withColumns(cols)


def enrich_readings(raw: DataFrame) -> DataFrame:
    """Daily-run enrichment: 17 columns, one row per raw row."""
    parsed = parse_timestamp(raw)
    filled = impute_station_mean(parsed, SCRIPT_IMPUTED, match_null_keys=True)
    return with_health(with_calendar(with_aqi(filled)))


def enrich_readings_scheduled(raw: DataFrame) -> DataFrame:
    """Scheduled-run enrichment: 13 columns, one row per raw row.

    The index is computed from the raw PM2.5 before the gap filling, so a
    filled gap keeps index 0 and category Good.
    """
    parsed = parse_timestamp(raw).withColumn("aqi", aqi_zero_fill("pm25"))
    filled = impute_station_mean(parsed, SCHEDULED_IMPUTED, match_null_keys=False)
    return with_health(filled, color=False)


# Per-row projections used as reference SQL for the single-step operators.
PARSE_TIMESTAMP_SQL = """
SELECT station_id, station_type, CAST("timestamp" AS TIMESTAMP) AS "timestamp",
  pm25, pm10, no2, o3, so2, co, temperature, humidity
FROM readings
"""


CALENDAR_PARTS_SQL = """
SELECT station_id, "timestamp",
  CAST(hour(CAST("timestamp" AS TIMESTAMP)) AS BIGINT) AS hour,
  CAST(dayofweek(CAST("timestamp" AS TIMESTAMP)) AS BIGINT) AS day_of_week,
  CAST(CAST("timestamp" AS TIMESTAMP) AS DATE) AS date
FROM readings
"""


def readings_aqi(raw: DataFrame) -> DataFrame:
    """Per reading: station, timestamp text, filled PM2.5 and its index."""
    filled = impute_station_mean(raw.select("station_id", "timestamp", "pm25"), ["pm25"])
    return filled.select("station_id", "timestamp", "pm25", aqi("pm25").alias("aqi"))


def readings_aqi_zero_fill(raw: DataFrame) -> DataFrame:
    """Per reading: raw PM2.5 and the scheduled-run index (gaps read as 0)."""
    return raw.select("station_id", "timestamp", "pm25", aqi_zero_fill("pm25").alias("aqi"))


def readings_health_category(raw: DataFrame) -> DataFrame:
    scored = readings_aqi(raw)
    return scored.select("station_id", "timestamp", "aqi", health_category("aqi").alias("health_category"))


def readings_health_color(raw: DataFrame) -> DataFrame:
    scored = readings_aqi(raw)
    return scored.select("station_id", "timestamp", "aqi", health_color("aqi").alias("health_color"))


def readings_calendar(raw: DataFrame) -> DataFrame:
    """Per reading: hour, day of week (Sunday 0) and date of the timestamp text."""
    ts = parse_ts("timestamp")
    return raw.select(
        "station_id",
        "timestamp",
        F.hour(ts).cast("long").alias("hour"),
        day_of_week(ts).alias("day_of_week"),
        F.to_date(ts).alias("date"),
    )
