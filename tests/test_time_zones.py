"""Time-based results do not depend on the session time zone."""

from __future__ import annotations

import pytest

from aeris.plans import jobs

TIME_JOBS = [
    "calendar_parts",
    "parse_timestamp",
    "rolling_24h_pm25",
    "nowcast_pm25",
    "reporting_gaps",
    "daily_completeness",
    "flatline_sensors",
    "late_arrival_profile",
    "weekday_hour_profile",
    "pollution_episodes",
    "city_hourly_aqi",
    "approx_daily_station_count",
]


@pytest.mark.parametrize("name", TIME_JOBS)
def test_same_rows_in_any_session_zone(spark, sf001, name):
    job = getattr(jobs, name)
    base = job(spark, sf001).collect()
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/New_York", "Australia/Lord_Howe"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            other = job(spark, sf001).collect()
            assert sorted(map(str, other)) == sorted(map(str, base)), zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
