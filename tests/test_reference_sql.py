"""Every query with reference SQL matches DuckDB over the same tables.

Runs on the smallest scale and on the dirty copy of the tables (NULL keys,
repeated rows, case and space variants of station codes).
"""

from __future__ import annotations

import pytest
from compare import assert_matches_sql

from aeris.operators import enrich as en
from aeris.operators import geo
from aeris.operators import quality as ql
from aeris.operators import stats as st
from aeris.operators import timeseries as ts
from aeris.plans import jobs
from aeris.sources import extracts as ex

CASES = {
    "parse_timestamp": (jobs.parse_timestamp, en.PARSE_TIMESTAMP_SQL),
    "calendar_parts": (jobs.calendar_parts, en.CALENDAR_PARTS_SQL),
    "row_count_guard": (jobs.row_count_guard, ql.ROW_COUNT_GUARD_SQL),
    "null_counts": (jobs.null_counts, ql.NULL_COUNTS_SQL),
    "rows_with_nulls": (jobs.rows_with_nulls, ql.ROWS_WITH_NULLS_SQL),
    "null_cells": (jobs.null_cells, ql.NULL_CELLS_SQL),
    "extract_profile": (jobs.extract_profile, ql.EXTRACT_PROFILE_SQL),
    "exact_duplicate_readings": (jobs.exact_duplicate_readings, ql.EXACT_DUPLICATE_READINGS_SQL),
    "out_of_range_values": (jobs.out_of_range_values, ql.OUT_OF_RANGE_VALUES_SQL),
    "late_arrival_profile": (jobs.late_arrival_profile, ql.LATE_ARRIVAL_PROFILE_SQL),
    "station_quality_scorecard": (jobs.station_quality_scorecard, ql.STATION_QUALITY_SCORECARD_SQL),
    "readings_long_format": (jobs.readings_long_format, ql.READINGS_LONG_FORMAT_SQL),
    "orphan_station_readings": (jobs.orphan_station_readings, ql.ORPHAN_STATION_READINGS_SQL),
    "station_type_conflicts": (jobs.station_type_conflicts, ql.STATION_TYPE_CONFLICTS_SQL),
    "readings_outside_service": (jobs.readings_outside_service, ql.READINGS_OUTSIDE_SERVICE_SQL),
    "reporting_gaps": (jobs.reporting_gaps, ts.REPORTING_GAPS_SQL),
    "flatline_sensors": (jobs.flatline_sensors, ts.FLATLINE_SENSORS_SQL),
    "daily_completeness": (jobs.daily_completeness, ts.DAILY_COMPLETENESS_SQL),
    "station_pm25_percentiles": (jobs.station_pm25_percentiles, st.STATION_PM25_PERCENTILES_SQL),
    "pollutant_correlations": (jobs.pollutant_correlations, st.POLLUTANT_CORRELATIONS_SQL),
    "station_neighbors": (jobs.station_neighbors, geo.STATION_NEIGHBORS_SQL),
    "extract_schema_drift": (jobs.extract_schema_drift, ex.EXTRACT_SCHEMA_DRIFT_SQL),
    "station_uptime_monthly": (jobs.station_uptime_monthly, ql.STATION_UPTIME_MONTHLY_SQL),
}

ORDERED = {"hourly_patterns", "hourly_patterns_scheduled", "hourly_pm25_series", "station_table"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_smallest(spark, sf001, name):
    job, sql = CASES[name]
    assert_matches_sql(job(spark, sf001), sf001, sql, ordered=name in ORDERED)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_dirty(spark, odd, name):
    job, sql = CASES[name]
    assert_matches_sql(job(spark, odd), odd, sql, ordered=name in ORDERED)
