"""Column builders: index, health bands, rounding, keys and time parts."""

from aeris.functions.aqi import (
    CATEGORIES,
    HEALTH_BANDS,
    HEALTH_TOP,
    PM25_BANDS,
    PM25_TOP,
    UNHEALTHY_ALL,
    UNHEALTHY_NOT_HAZARDOUS,
    aqi,
    aqi_zero_fill,
    health_category,
    health_color,
    rnd,
    share,
)
from aeris.functions.keys import station_key, type_key
from aeris.functions.timeparts import (
    as_utc_instant,
    day_of_week,
    epoch_seconds,
    from_hour_index,
    hour_index,
    hour_start,
    parse_ts,
)

__all__ = [
    "as_utc_instant",
    "CATEGORIES",
    "HEALTH_BANDS",
    "HEALTH_TOP",
    "PM25_BANDS",
    "PM25_TOP",
    "UNHEALTHY_ALL",
    "UNHEALTHY_NOT_HAZARDOUS",
    "aqi",
    "aqi_zero_fill",
    "day_of_week",
    "epoch_seconds",
    "from_hour_index",
    "health_category",
    "health_color",
    "hour_index",
    "hour_start",
    "parse_ts",
    "rnd",
    "share",
    "station_key",
    "type_key",
]
