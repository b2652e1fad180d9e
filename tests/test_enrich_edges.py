"""Hand-worked edge cases of the index, the bands, gap filling and the reports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aeris.functions import aqi, aqi_zero_fill, health_category, health_color, rnd
from aeris.operators import enrich as en
from aeris.operators import quality as ql
from aeris.operators import reports as rp
from aeris.schema import RAW_SCHEMA


def _raw(spark, rows):
    """Raw rows from (station_id, timestamp, pm25[, no2]) tuples; other measures fixed."""
    full = []
    for r in rows:
        sid, ts, pm25 = r[0], r[1], r[2]
        no2 = r[3] if len(r) > 3 else 20.0
        full.append((sid, "urban", ts, pm25, 30.0, no2, 40.0, 5.0, 0.5, 20.0, 60.0))
    return spark.createDataFrame(full, RAW_SCHEMA)


BAND_EDGES = [
    # pm25, daily-run index, scheduled index, category
    (-6.0, -25.0, -25.0, "Good"),
    (0.0, 0.0, 0.0, "Good"),
    (12.0, 50.0, 50.0, "Good"),
    (12.01, 50.02, 50.02, "Moderate"),
    (35.4, 100.0, 100.0, "Moderate"),
    (45.4, 125.0, 125.0, "Unhealthy for Sensitive Groups"),
    (55.4, 150.0, 150.0, "Unhealthy for Sensitive Groups"),
    (150.4, 200.0, 200.0, "Unhealthy"),
    (250.4, 300.0, 300.0, "Very Unhealthy"),
    (400.4, 400.0, 450.0, "Hazardous"),
    (108.48, 177.94, 177.94, "Unhealthy"),
]


@pytest.mark.parametrize("pm25,script_aqi,scheduled_aqi,category", BAND_EDGES)
def test_band_edges(spark, pm25, script_aqi, scheduled_aqi, category):
    df = spark.createDataFrame([(pm25,)], "p double")
    row = df.select(
        rnd(aqi("p"), 2).alias("a"),
        rnd(aqi_zero_fill("p"), 2).alias("z"),
        health_category(aqi("p")).alias("c"),
    ).first()
    assert row["a"] == pytest.approx(script_aqi)
    assert row["z"] == pytest.approx(scheduled_aqi)
    assert row["c"] == category


def test_sentinel_gives_negative_index_and_null_gives_hazardous(spark):
    df = spark.createDataFrame([(-999.0,), (None,)], "p double")
    rows = df.select(aqi("p").alias("a"), health_category(aqi("p")).alias("c"), health_color(aqi("p")).alias("k")).collect()
    assert rows[0]["a"] == pytest.approx(-4162.5)
    assert rows[0]["c"] == "Good"
    assert rows[1]["a"] is None and rows[1]["c"] == "Hazardous" and rows[1]["k"] == "#7E0023"


def test_gap_filling_both_variants(spark):
    raw = _raw(
        spark,
        [
            ("A", "2025-11-01 00:00:00", 10.0),
            ("A", "2025-11-01 01:00:00", None),
            ("A", "2025-11-01 02:00:00", 30.0),
            ("B", "2025-11-01 00:00:00", None),
            ("B", "2025-11-01 01:00:00", None),
            (None, "2025-11-01 00:00:00", 6.0),
            (None, "2025-11-01 01:00:00", None),
        ],
    )
    daily = {
        (r["station_id"], r["hour"]): r
        for r in en.enrich_readings(raw).collect()
    }
    assert daily[("A", 1)]["pm25"] == 20.0
    assert round(daily[("A", 1)]["aqi"], 2) == 67.09
    assert daily[("A", 1)]["health_category"] == "Moderate"
    assert daily[("B", 0)]["pm25"] is None and daily[("B", 0)]["aqi"] is None
    assert daily[("B", 0)]["health_category"] == "Hazardous"
    assert daily[(None, 1)]["pm25"] == 6.0 and daily[(None, 1)]["aqi"] == pytest.approx(25.0)

    sched = {
        (r["station_id"], r["timestamp"].hour): r
        for r in en.enrich_readings_scheduled(raw).collect()
    }
    assert sched[("A", 1)]["pm25"] == 20.0 and sched[("A", 1)]["aqi"] == 0.0
    assert sched[("A", 1)]["health_category"] == "Good"
    assert sched[("B", 0)]["pm25"] is None and sched[("B", 0)]["aqi"] == 0.0
    assert sched[(None, 1)]["pm25"] is None and sched[(None, 1)]["health_category"] == "Good"


def test_pm10_o3_filled_by_daily_run_only_and_others_kept(spark):
    rows = [
        ("S", "urban", "2025-11-01 00:00:00", 10.0, None, 20.0, None, None, None, None, None),
        ("S", "urban", "2025-11-01 01:00:00", 12.0, 40.0, 22.0, 50.0, 3.0, 0.4, 10.0, 50.0),
    ]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    d = en.enrich_readings(raw).where(F.hour("timestamp") == 0).first()
    assert d["pm10"] == 40.0 and d["o3"] == 50.0
    assert d["so2"] is None and d["co"] is None and d["temperature"] is None and d["humidity"] is None
    s = en.enrich_readings_scheduled(raw).where(F.hour("timestamp") == 0).first()
    assert s["pm10"] is None and s["o3"] is None


def test_shares_of_one_station_day(spark):
    values = [6.0, 20.0, 45.4, 100.0, 200.0, 400.4]
    raw = _raw(spark, [("S", f"2025-11-03 {h:02d}:00:00", v) for h, v in enumerate(values)])
    e = en.enrich_readings(raw)
    st = rp.station_summary(e).first()
    assert st["pct_good"] == 16.7 and st["pct_unhealthy"] == 33.3
    assert rp.summary_stats(e).first()["pct_unhealthy"] == 50.0
    d = en.enrich_readings_scheduled(raw)
    assert rp.station_summary_scheduled(d).first()["unhealthy_pct"] == 50.0
    assert rp.daily_stats(e).first()["unhealthy_hours"] == 3


def test_row_versus_cell_null_counts(spark):
    raw = _raw(spark, [("S", "2025-11-01 00:00:00", None, None), ("S", "2025-11-01 01:00:00", 5.0)])
    assert ql.rows_with_nulls(raw).first()["rows_missing_check"] == 1
    assert ql.null_cells(raw).first()["null_cells"] == 2


def test_day_of_week_sunday_zero(spark):
    raw = _raw(spark, [("S", "2025-11-01 10:00:00", 5.0), ("S", "2025-11-02 10:00:00", 5.0)])
    got = sorted((r["date"], r["day_of_week"]) for r in en.enrich_readings(raw).collect())
    assert got == [(dt.date(2025, 11, 1), 6), (dt.date(2025, 11, 2), 0)]


def test_results_ignore_session_time_zone(spark):
    raw = _raw(spark, [("S", "2024-03-10 02:30:00", 5.0)])
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        r = en.enrich_readings(raw).first()
        assert r["hour"] == 2
        assert str(r["timestamp"]) == "2024-03-10 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_malformed_timestamp_fails_in_parse(spark):
    raw = _raw(spark, [("S", "2025-13-45 99:00:00", 5.0)])
    with pytest.raises(Exception):
        en.parse_timestamp(raw).collect()


def test_duplicates_kept_and_counted(spark):
    raw = _raw(spark, [("S", "2025-11-01 00:00:00", 5.0)] * 2)
    assert en.enrich_readings(raw).count() == 2
    assert rp.daily_stats(en.enrich_readings(raw)).first()["measurements"] == 2


def test_empty_input_is_refused(spark):
    empty = spark.createDataFrame([], RAW_SCHEMA)
    with pytest.raises(Exception, match="empty"):
        ql.row_count_guard(empty).collect()
    with pytest.raises(ValueError):
        ql.require_rows(empty)
    with pytest.raises(Exception):
        rp.summary_stats(en.enrich_readings(empty)).collect()


def test_enrichment_keeps_rows_and_values_under_repartitioning(spark, sf01):
    raw = spark.read.parquet(f"{sf01}/readings.parquet")
    a = en.enrich_readings(raw)
    b = en.enrich_readings(raw.repartition(3))
    assert a.count() == raw.count()
    kept = raw.where(F.col("pm25").isNotNull()).count()
    assert a.where(F.col("pm25").isNotNull()).count() >= kept
    assert rp.daily_stats(a).exceptAll(rp.daily_stats(b)).count() == 0
