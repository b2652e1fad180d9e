"""Filled hours, smog events and delivery delays against plain Python versions."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest
from compare import assert_same_rows
from test_analytics import _hourly_pm25, _key, _readings

from aeris.operators import deliveries, geo, network

HOUR = dt.timedelta(hours=1)


def _registered(spark, folder):
    raw, stations = _readings(spark, folder), spark.read.parquet(f"{folder}/stations.parquet")
    known = {s.station_id: s for s in stations.collect()}
    return raw, stations, known, {kh: c for kh, c in _hourly_pm25(raw.collect()).items() if kh[0] in known}


def _km(a, b):
    p, q = math.radians(a.latitude), math.radians(b.latitude)
    x = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b.longitude - a.longitude) / 2) ** 2
    return round(2 * 6371.0 * math.asin(min(1.0, math.sqrt(x))), 6)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_filled_hours_equal_a_plain_search(spark, data_root, folder):
    raw, stations, known, hourly = _registered(spark, f"{data_root}/{folder}")
    own = defaultdict(dict)
    for (k, h), c in hourly.items():
        own[k][h] = c
    level = {k: sum(v.values()) / len(v) for k, v in own.items()}
    expected = []
    for k, values in own.items():
        order = sorted((_km(known[k], known[j]), j) for j in own if j != k and level[j] > 0)
        h, silent, errors = min(values), [], []
        while h <= max(values):
            near = [(km, own[j][h] / level[j]) for km, j in order if h in own[j]][:3]
            ratio = sum(r for _, r in near) / len(near) if near else None
            if h not in values:
                silent.append((h, len(near), near[-1][0] if near else None, level[k] * ratio if near else None))
            elif near and len(values) > 1:
                errors.append(abs(values[h] - (sum(values.values()) - values[h]) / (len(values) - 1) * ratio))
            h += HOUR
        expected += [(k, *row, sum(errors) / len(errors) if errors else None) for row in silent]
    assert expected
    assert_same_rows(network.fill_silent_stations(raw, stations).collect(), expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_smog_events_equal_a_plain_search(spark, data_root, folder):
    raw, stations, _, hourly = _registered(spark, f"{data_root}/{folder}")
    open_hours, near = {kh: round(c, 6) for kh, c in hourly.items() if round(c, 6) > 55.4}, defaultdict(set)
    for a, b, _ in geo.station_neighbors(stations).collect():
        near[a].add(b)
        near[b].add(a)
    polluted, expected = dict(open_hours), []
    while open_hours:
        todo, event = [open_hours.popitem()[0]], []
        while todo:
            k, h = todo.pop()
            event.append((h, k))
            for other in [(k, h - HOUR), (k, h + HOUR), *((j, h) for j in near[k])]:
                if open_hours.pop(other, None) is not None:
                    todo.append(other)
        peak = min((-polluted[k, h], h, k) for h, k in event)
        expected.append((min(event)[1], min(event)[0], max(event)[0], len({k for _, k in event}), len(event), -peak[0], peak[2]))
    assert expected
    assert_same_rows(network.regional_smog_events(spark, raw, stations).collect(), expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delays_and_run_coverage_equal_plain_counts(spark, data_root, folder):
    log, first = spark.read.parquet(f"{data_root}/{folder}/feed_arrivals.parquet"), {}
    for r in log.collect():
        if r.timestamp is not None:
            key = (r.feed.strip(" ").lower(), _key(r.station_id), dt.datetime.fromisoformat(r.timestamp))
            first[key] = min(first.get(key, r.received_at), r.received_at)
    delays, days = defaultdict(list), defaultdict(list)
    for (feed, _, at), arrived in first.items():
        delays[feed].append((arrived - at).total_seconds() / 3600)
        days[at.date()].append((arrived, feed))
    expected = [(f, len(v), *(float(np.percentile(v, p)) for p in (0, 50, 90, 99, 100))) for f, v in delays.items()]
    assert_same_rows(deliveries.feed_delivery_latency(log).collect(), expected)
    expected = []
    for day, rows in days.items():
        due = dt.datetime.combine(day, dt.time(6)) + dt.timedelta(days=1)
        early, rows = [f for a, f in rows if a <= due], sorted(rows)
        feeds = {f for _, f in rows}
        expected.append((day, len(rows), len(early), len(early) * 100 / len(rows), len(feeds), len(feeds - set(early)), rows[-(-len(rows) * 95 // 100) - 1][0]))
    assert_same_rows(deliveries.scheduled_run_coverage(log).collect(), expected)


def test_empty_tables_give_empty_results(spark, sf001):
    readings, stations, log = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("readings", "stations", "feed_arrivals"))
    none = readings.limit(0)
    results = [network.fill_silent_stations(none, stations), network.regional_smog_events(spark, none, stations)]
    results += [deliveries.feed_delivery_latency(log.limit(0)), deliveries.scheduled_run_coverage(log.limit(0))]
    assert all(r.isEmpty() for r in results)


def _write_network(spark, folder, places, reports):
    """Stations at (latitude, longitude) and their readings (station number, hour, PM2.5), all made up for the test."""
    codes = [f"T{i:03d}" for i in range(len(places))]
    spark.createDataFrame([(c, *p) for c, p in zip(codes, places)], "station_id string, latitude double, longitude double").write.parquet(f"{folder}/stations.parquet")
    times = [(codes[i], str(dt.datetime(2025, 1, 1) + h * HOUR), c) for i, h, c in reports]
    spark.createDataFrame(times, "station_id string, timestamp string, pm25 double").write.parquet(f"{folder}/readings.parquet")


def test_helpers_are_found_beyond_the_nearest_stations(spark, scratch):
    """70 stations in a row: after the first hour the near ones fall silent, then all but the last two."""
    first = {0: 0, 1: 60, 2: 67, 3: 68, 4: 0}
    reports = [(i, h, 10.0 + i % 7 + h) for h, start in first.items() for i in range(start, 70)]
    _write_network(spark, f"{scratch}/row", [(50.0, 5.0 + i / 100) for i in range(70)], reports)
    test_filled_hours_equal_a_plain_search(spark, scratch, "row")
    stations = spark.read.parquet(f"{scratch}/row/stations.parquet")
    near = geo.nearest_stations(stations, stations, 8).groupBy("k").count().collect()
    assert [n for _, n in near] == [8] * 70


def test_smog_events_of_a_dense_city_equal_a_plain_search(spark, scratch):
    """Stations closer together than neighbours need to be, polluted at random over more than 64 hours."""
    rng = np.random.default_rng(5)
    places = [(50.0 + float(y), 5.0 + float(x)) for y, x in rng.uniform(0, 0.15, (40, 2))]
    reports = [(i, h, 80.0 + float(rng.integers(50))) for i in range(40) for h in range(140) if rng.random() < 0.08]
    _write_network(spark, f"{scratch}/city", places, reports)
    test_smog_events_equal_a_plain_search(spark, scratch, "city")
    stations = spark.read.parquet(f"{scratch}/city/stations.parquet")
    cells, pairs = dict(geo.station_cells(stations).collect()), {(a, b) for a, b, _ in geo.station_neighbors(stations).collect()}
    assert 1 < len(set(cells.values())) < 40
    assert all((a, b) in pairs for a in cells for b in cells if a < b and cells[a] == cells[b])
