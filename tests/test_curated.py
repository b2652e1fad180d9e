"""The curated hourly table against a plain Python version, and its replacement by a later run."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from compare import assert_same_rows
from test_analytics import _key, _readings

from aeris.operators.curated import curated_hourly_readings
from aeris.schema import MEASURES, READINGS_SCHEMA
from aeris.sources import storage


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_curated_hours_equal_a_plain_loop(spark, data_root, folder):
    raw, stations = _readings(spark, f"{data_root}/{folder}"), spark.read.parquet(f"{data_root}/{folder}/stations.parquet")
    known, latest, hours = {s.station_id: s for s in stations.collect()}, {}, defaultdict(list)
    order = lambda r: (r.received_at, *((r[m] is not None, r[m] or 0) for m in MEASURES))
    for r in raw.collect():
        if r.station_id is not None and r.timestamp is not None and _key(r.station_id) in known:
            key = (_key(r.station_id), r.timestamp)
            latest[key] = max(latest.get(key, r), r, key=order)
    for (k, at), r in latest.items():
        hours[k, dt.datetime.fromisoformat(at).replace(minute=0, second=0)].append(r)
    bad = lambda m, v: v is None or v == -999 or (v < 0 and m != "temperature") or (v > 100 and m == "humidity")
    expected = []
    for (k, hour), rows in hours.items():
        kept = [[r[m] for r in rows if not bad(m, r[m])] for m in MEASURES]
        means = {m: sum(v) / len(v) if v else None for m, v in zip(MEASURES, kept)}
        if means["temperature"] is not None:
            means["temperature"] = round(means["temperature"], 6)
        expected.append((k, hour, known[k].station_type, known[k].city, len(rows), *means.values()))
    assert expected
    assert_same_rows(curated_hourly_readings(raw, stations).collect(), expected)


def test_impossible_values_and_replacement(spark, scratch):
    at = dt.datetime(2025, 11, 2, 6)
    # Made-up readings: two in one hour, one corrected later, a station that is not registered.
    reading = lambda k, time, pm25, temperature, humidity, late=0: (
        k, "x", f"2025-11-01 {time}", pm25, None, None, None, None, None, temperature, humidity, at.date(), at + dt.timedelta(hours=late)
    )
    rows = [reading(" a", "10:00:00", 10.0, -5.0, 101.0), reading("A", "10:30:00", -1.0, -999.0, 100.0), reading("A", "11:00:00", 7.0, 1.0, 5.0)]
    rows += [reading("A ", "11:00:00", -999.0, None, -3.0, late=1), reading("B", "10:00:00", 1.0, 1.0, 1.0)]
    stations = spark.createDataFrame([("A", "urban", "Town")], "station_id string, station_type string, city string")
    table = f"{scratch}/curated"
    assert storage.publish(curated_hourly_readings(spark.createDataFrame(rows, READINGS_SCHEMA), stations), table) == 2
    first, second = storage.read_published(spark, table).orderBy("hour_start").collect()
    assert (first.station_type, first.city, first.readings, first.pm25, first.temperature, first.humidity) == ("urban", "Town", 2, 10.0, -5.0, 100.0)
    assert (second.readings, *(second[m] for m in MEASURES)) == (1, *[None] * 8)
    assert storage.publish(curated_hourly_readings(spark.createDataFrame(rows[:1], READINGS_SCHEMA), stations), table) == 1
    assert storage.read_published(spark, table).count() == 1
