"""Reports, feeds and analytics on ten made-up enriched readings, with values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import assert_same_rows
from test_analytics import _hourly_pm25, _readings

from aeris.operators import enrich, feeds, geo, reports
from aeris.operators import timeseries as ts
from aeris.plans import jobs, pipeline
from aeris.sources import storage

SUNDAY, MONDAY, MONTH = dt.date(2025, 10, 5), dt.date(2025, 10, 6), dt.date(2025, 10, 1)
GOOD, MODERATE, SENSITIVE, BAD, VERY, WORST = "Good", "Moderate", "Unhealthy for Sensitive Groups", "Unhealthy", "Very Unhealthy", "Hazardous"
# Station, type, time, pm25, no2, index, category: odd case and spaces, a NULL time, a row of NULLs.
ROWS = [
    ("A", "urban", "2025-10-06 07:10", 10.0, 20.0, 40.0, GOOD),
    ("A", "urban", "2025-10-06 07:50", 20.0, 30.0, 60.0, MODERATE),
    ("A", "urban", "2025-10-06 08:00", 100.0, None, 174.0, BAD),
    ("A", "urban", "2025-10-06 09:00", 120.0, 10.0, 186.0, BAD),
    ("A", "urban", "2025-10-06 12:00", 30.0, 10.0, 90.0, MODERATE),
    ("b ", "URBAN ", "2025-10-05 12:30", 40.25, 5.0, 112.0, SENSITIVE),
    ("b ", "URBAN ", "2025-10-05 12:45", 260.0, 5.0, 306.0, WORST),
    ("C", "background", "2025-10-06 12:00", 8.0, None, 33.0, GOOD),
    ("C", "background", None, 2.0, 4.0, 8.0, GOOD),
    (None, None, "2025-10-06 07:00", None, 6.0, None, WORST),
]
SCHEMA = (
    "station_id string, station_type string, timestamp timestamp_ntz, pm25 double, pm10 double, no2 double, o3 double, aqi double,"
    "hour long, day_of_week long, date date, health_category string"
)


def _at(text):
    return dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def enriched(spark):
    rows = []
    for station, kind, time, pm25, no2, aqi, category in ROWS:
        t = _at(time) if time else None
        parts = (t.hour, (t.weekday() + 1) % 7, t.date()) if t else (None, None, None)
        rows.append((station, kind, t, pm25, None if pm25 is None else 2 * pm25, no2, 1.0, aqi, *parts, category))
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


HOURS = [(7, 15.0, 56 / 3, 50.0), (8, 100.0, None, 174.0), (9, 120.0, 10.0, 186.0), (12, 84.5625, 20 / 3, 135.25), (None, 2.0, 4.0, 8.0)]

VALUES = {
    feeds.kpi_cards: [(10, 112.1, 30.0, 40.0, 65.6, 3)],
    feeds.category_distribution: [("Good", 30.0), ("Moderate", 20.0), ("Unhealthy", 40.0)],
    feeds.hourly_pm25_series: [("07", 15.0), ("08", 100.0), ("09", 120.0), ("12", 84.56)],
    feeds.pollutant_comparison: [
        (7, "pm25", 15.0), (8, "pm25", 100.0), (9, "pm25", 120.0), (12, "pm25", 84.56),
        (7, "no2", 18.67), (8, "no2", None), (9, "no2", 10.0), (12, "no2", 6.67),
    ],
    feeds.aqi_by_station_type: [("urban", 110.0, 56.0), ("URBAN ", 209.0, 150.13), ("background", 20.5, 5.0), (None, None, None)],
    feeds.station_type_ratio: [("urban", 56.0, 11.2), ("URBAN ", 150.13, 30.03), ("background", 5.0, 1.0), (None, None, None)],
    feeds.rush_hour_uplift: [(62.5, 84.56, -26.1)],
    feeds.weekend_effect: [(150.13, 48.0, 212.8)],
    reports.hourly_patterns_scheduled: HOURS,
    reports.run_stats: [(10, 112.11)],
    ts.category_transitions: [(GOOD, BAD, 1), (BAD, BAD, 1), (BAD, MODERATE, 1)],
    ts.pollution_episodes: [
        ("A", _at("2025-10-06 08:00"), _at("2025-10-06 09:00"), 2, 186.0),
        ("b ", _at("2025-10-05 12:00"), _at("2025-10-05 12:00"), 1, 209.0),
    ],
    ts.weekday_hour_profile: [
        (1, 7, 3, 15.0, 56 / 3, 50.0), (1, 8, 1, 100.0, None, 174.0), (1, 9, 1, 120.0, 10.0, 186.0),
        (1, 12, 2, 19.0, 10.0, 61.5), (0, 12, 2, 150.125, 5.0, 209.0),
    ],
    ts.latest_reading_per_station: [
        ("A", _at("2025-10-06 12:00"), 30.0, 90.0, MODERATE), ("B", _at("2025-10-05 12:45"), 260.0, 306.0, WORST), ("C", _at("2025-10-06 12:00"), 8.0, 33.0, GOOD),
    ],
    ts.daily_worst_stations: [(MONDAY, 1, "A", 110.0), (MONDAY, 2, "C", 33.0), (SUNDAY, 1, "b ", 209.0)],
    ts.exceedance_days: [("A", 1, 1, MONDAY, 56.0), ("b ", 1, 1, SUNDAY, 150.125), ("C", 1, 0, MONDAY, 8.0)],
    ts.limit_exceedance_days: [("A", 1, 1, 1, 1), ("b ", 1, 1, 1, 1), ("C", 1, 0, 0, 0)],
    ts.monthly_station_report: [
        ("A", MONTH, 5, 56.0, 110.0, 186.0, 1, 2, 0, 2, 0, 0), ("b ", MONTH, 2, 150.125, 209.0, 306.0, 0, 0, 1, 0, 0, 1),
        ("C", MONTH, 1, 8.0, 33.0, 33.0, 1, 0, 0, 0, 0, 0), (None, MONTH, 1, None, None, None, 0, 0, 0, 0, 0, 1),
    ],
    ts.aqi_rollup_by_type_station: [
        ("station", "urban", "A", 5, 110.0, 40.0), ("station", "urban", "b ", 2, 209.0, 50.0), ("station", "background", "C", 2, 20.5, 0.0), ("station", None, None, 1, None, 100.0),
        ("type", "urban", None, 7, 968 / 7, 300 / 7), ("type", "background", None, 2, 20.5, 0.0), ("type", None, None, 1, None, 100.0),
        ("all", None, None, 10, 1009 / 9, 40.0),
    ],
}


@pytest.mark.parametrize("report", VALUES, ids=lambda f: f.__name__)
def test_values(enriched, report):
    assert_same_rows(report(enriched).collect(), VALUES[report])


def test_sorted_reports(enriched):
    hours = [(h, pm25, pm25 * 2, no2, 1.0, aqi, n) for (h, pm25, no2, aqi), n in zip(HOURS, (3, 1, 1, 4, 1), strict=True)]
    rounded = [(*(None if v is None else v if isinstance(v, int) else int(v * 100 + 0.5) / 100 for v in row),) for row in hours]
    assert_same_rows(reports.hourly_patterns(enriched).collect(), rounded, ordered=True)
    table = [("A", "Urban", 56.0, 110.0, 186.0, 20.0, 40.0), ("C", "Background", 5.0, 20.5, 33.0, 100.0, 0.0), ("b ", "Urban", 150.1, 209.0, 306.0, 0.0, 0.0), (None, None, None, None, None, 0.0, 0.0)]
    assert_same_rows(feeds.station_table(enriched).collect(), table, ordered=True)
    top = [("b ", 306.0), ("A", 186.0), ("A", 174.0), ("b ", 112.0), ("A", 90.0)]
    assert [(r["rank"], r.station_id, r.aqi) for r in ts.top_aqi_readings(enriched, 5).orderBy("rank").collect()] == [(i + 1, *t) for i, t in enumerate(top)]


def test_ratios_without_a_baseline(enriched):
    assert {r.ratio for r in feeds.station_type_ratio(enriched.where("station_type != 'background'")).collect()} == {None}
    zero = enriched.where("hour = 7 AND pm25 IS NOT NULL").unionByName(enriched.where("hour = 12").selectExpr(*(f"{0.0 if c == 'pm25' else c} AS {c}" for c in enriched.columns)))
    assert tuple(feeds.rush_hour_uplift(zero).first()) == (15.0, 0.0, None)
    assert tuple(feeds.rush_hour_uplift(enriched.where("hour = 7")).first()) == (15.0, None, None)
    assert tuple(feeds.weekend_effect(enriched.where("day_of_week = 0")).first()) == (150.13, None, None)


def test_city_hours(spark, enriched):
    stations = spark.createDataFrame([("A", "Köln"), ("B", "Köln"), ("C", "Brno"), ("D", "Brno")], "station_id string, city string")
    expected = [
        ("Köln", _at("2025-10-06 07:00"), 1, 2, 15.0, 50.0), ("Köln", _at("2025-10-06 08:00"), 1, 1, 100.0, 174.0), ("Köln", _at("2025-10-06 09:00"), 1, 1, 120.0, 186.0),
        ("Köln", _at("2025-10-06 12:00"), 1, 1, 30.0, 90.0), ("Köln", _at("2025-10-05 12:00"), 1, 2, 150.125, 209.0), ("Brno", _at("2025-10-06 12:00"), 1, 1, 8.0, 33.0),
    ]
    assert_same_rows(geo.city_hourly_aqi(enriched, stations).collect(), expected)


def test_rolling_means_equal_a_plain_loop(spark, odd):
    hourly, expected = _hourly_pm25(_readings(spark, odd).collect()), []
    for k, h in hourly:
        values = [hourly[k, h - dt.timedelta(hours=i)] for i in range(24) if (k, h - dt.timedelta(hours=i)) in hourly]
        expected.append((k, h, len(values), sum(values) / len(values), len(values) >= 18))
    rows = ts.rolling_24h_pm25(_readings(spark, odd)).collect()
    assert_same_rows([(*tuple(r)[:4], r.aqi_24h is not None) for r in rows], expected)


def test_exports_and_views_hold_the_reports(spark, sf001):
    enriched = enrich.enrich_readings(_readings(spark, sf001)).cache()
    counts = {"analytics": enriched.count()} | {name: report(enriched).count() for name, report in pipeline.REPORTS.items()}
    for _ in range(2):  # a second run replaces the first
        assert {r.table_name: r["rows"] for r in jobs.parquet_export(spark, sf001).collect()} == counts
        views = {r.view_name: r["rows"] for r in jobs.report_views(spark, sf001).collect()}
        assert {"analytics": counts["analytics"]} | views == counts
    assert_same_rows(spark.table("station_summary").collect(), reports.station_summary(enriched).collect())


def test_backfilled_categories_replace_the_stored_table(spark, scratch, sf001):
    raw = _readings(spark, sf001)
    assert_same_rows(jobs.backfill_category(spark, sf001).collect(), enrich.enrich_readings_scheduled(raw).collect(), rel=1e-6)
    for aqi, category in ((50.0, GOOD), (50.001, MODERATE), (None, WORST)):
        storage.write_parquet(enrich.with_health(spark.createDataFrame([(aqi,)], "aqi double"), color=False), f"{scratch}/t")
        assert [tuple(r) for r in spark.read.parquet(f"{scratch}/t").collect()] == [(aqi, category)]
