"""Analytics without reference SQL, checked against brute-force Python versions."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from aeris.operators import geo
from aeris.operators import stats as st
from aeris.operators import timeseries as ts
from aeris.schema import READINGS_SCHEMA


def _readings(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/readings.parquet")


def _key(s):
    return None if s is None else s.strip(" ").upper()


def _hourly_pm25(rows):
    """c(k, h) from raw rows: mean of non-NULL, non-negative pm25 per station and clock hour."""
    acc = defaultdict(list)
    for r in rows:
        k = _key(r["station_id"])
        if k is None or r["timestamp"] is None or r["pm25"] is None or r["pm25"] < 0:
            continue
        t = dt.datetime.strptime(r["timestamp"], "%Y-%m-%d %H:%M:%S").replace(minute=0, second=0)
        acc[(k, t)].append(r["pm25"])
    return {key: sum(v) / len(v) for key, v in acc.items()}


def brute_nowcast(rows):
    c = _hourly_pm25(rows)
    candidates = {(k, h + dt.timedelta(hours=i)) for (k, h) in c for i in range(3)}
    out = {}
    for k, h in candidates:
        vals = {i: c[(k, h - dt.timedelta(hours=i))] for i in range(12) if (k, h - dt.timedelta(hours=i)) in c}
        if sum(1 for i in (0, 1, 2) if i in vals) < 2:
            continue
        cmax, cmin = max(vals.values()), min(vals.values())
        w = 1.0 if cmax == 0 else cmin / cmax
        w = max(w, 0.5)
        num = sum(w**i * v for i, v in vals.items())
        den = sum(w**i for i in vals)
        out[(k, h)] = (len(vals), num / den)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_nowcast_matches_brute_force(spark, data_root, folder):
    raw = _readings(spark, f"{data_root}/{folder}")
    expected = brute_nowcast(raw.collect())
    got = {(r["station_id"], r["hour_start"]): (r["hours_used"], r["nowcast"]) for r in ts.nowcast_pm25(raw).collect()}
    assert set(got) == set(expected)
    for key, (n, v) in expected.items():
        assert got[key][0] == n
        assert got[key][1] == pytest.approx(v, rel=1e-9, abs=1e-9)


def brute_sigma_clip(values, sigmas=3.0):
    kept = np.array(values, dtype=float)
    rounds = 0
    while True:
        rounds += 1
        m, s = kept.mean(), kept.std()
        nxt = kept[np.abs(kept - m) <= sigmas * s]
        if len(nxt) == len(kept):
            return len(kept), rounds, m, s
        kept = nxt


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sigma_clipping_matches_brute_force(spark, data_root, folder):
    raw = _readings(spark, f"{data_root}/{folder}")
    per = defaultdict(list)
    for r in raw.select("station_id", "pm25").collect():
        k = _key(r["station_id"])
        if k is not None and r["pm25"] is not None:
            per[k].append(r["pm25"])
    got = {r["station_id"]: r for r in st.sigma_clipped_station_means(spark, raw).collect()}
    assert set(got) == set(per)
    for k, values in per.items():
        n_kept, rounds, m, s = brute_sigma_clip(values)
        g = got[k]
        assert g["n_initial"] == len(values)
        assert g["n_kept"] == n_kept and g["rounds"] == rounds
        assert g["clipped_mean"] == pytest.approx(m, rel=1e-9, abs=1e-9)
        assert g["clipped_sd"] == pytest.approx(s, rel=1e-6, abs=1e-9)


def test_sigma_clipping_removes_outliers(spark):
    # Made-up readings: one station with a -999 sentinel among steady values.
    rows = [("S1", "urban", f"2025-11-01 {h:02d}:00:00", v, None, None, None, None, None, None, None,
             dt.date(2025, 11, 2), dt.datetime(2025, 11, 2, 6))
            for h, v in enumerate([10.0, 11.0, 9.0, 10.5, 9.5, 10.0, 10.2, 9.8, 10.1, 9.9, 10.0, 10.3, -999.0])]
    raw = spark.createDataFrame(rows, READINGS_SCHEMA)
    r = st.sigma_clipped_station_means(spark, raw).first()
    assert r["n_initial"] == 13 and r["n_kept"] == 12 and r["rounds"] == 2
    assert r["clipped_mean"] == pytest.approx(np.mean([10.0, 11.0, 9.0, 10.5, 9.5, 10.0, 10.2, 9.8, 10.1, 9.9, 10.0, 10.3]))


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = defaultdict(list)
    for n in nodes:
        comp[find(n)].append(n)
    return {n: (min(members), len(members)) for members in comp.values() for n in members}


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_components_match_union_find(spark, data_root, folder):
    stations = spark.read.parquet(f"{data_root}/{folder}/stations.parquet")
    nodes = [r["station_id"] for r in stations.collect()]
    edges = [(r["station_a"], r["station_b"]) for r in geo.station_neighbors(stations).collect()]
    expected = _union_find(nodes, edges)
    got = {r["station_id"]: (r["component_id"], r["component_size"]) for r in geo.neighbor_components(spark, stations).collect()}
    assert got == expected


def test_neighbors_match_all_pairs(spark, data_root):
    stations = spark.read.parquet(f"{data_root}/sf0.1/stations.parquet").collect()

    def hav(a, b):
        p1, p2 = math.radians(a["latitude"]), math.radians(b["latitude"])
        dl = math.radians(b["longitude"] - a["longitude"])
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
        return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))

    expected = {
        (a["station_id"], b["station_id"])
        for a in stations
        for b in stations
        if a["station_id"] < b["station_id"] and hav(a, b) <= 5.0
    }
    got = {(r["station_a"], r["station_b"]) for r in geo.station_neighbors(spark.createDataFrame(stations)).collect()}
    assert got == expected


def test_chain_of_components(spark):
    # Made-up register: a chain of stations 4 km apart along a meridian, and one far away.
    step = 4.0 / 111.195
    rows = [(f"ST{i:06d}", 50.0 + i * step, 10.0) for i in range(6)] + [("ST999999", 10.0, 10.0)]
    stations = spark.createDataFrame(rows, "station_id string, latitude double, longitude double")
    got = {r["station_id"]: (r["component_id"], r["component_size"]) for r in geo.neighbor_components(spark, stations).collect()}
    assert all(got[f"ST{i:06d}"] == ("ST000000", 6) for i in range(6))
    assert got["ST999999"] == ("ST999999", 1)


def test_approx_quantiles_within_rank_error(spark, sf01):
    raw = _readings(spark, sf01)
    groups = defaultdict(list)
    for r in raw.select("station_type", "pm25").collect():
        if r["pm25"] is not None:
            t = None if r["station_type"] is None else r["station_type"].strip(" ").lower()
            groups[t].append(r["pm25"])
    got = {r["station_type"]: r for r in st.approx_pm25_quantiles(raw).collect()}
    for t, vals in groups.items():
        arr = np.sort(np.array(vals))
        n = len(arr)
        assert got[t]["n"] == n
        for q, col in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.99, "q99")]:
            v = got[t][col]
            assert np.sum(arr <= v) >= (q - 0.01) * n
            assert np.sum(arr >= v) >= (1 - q - 0.01) * n


def test_approx_station_count_within_five_percent(spark, sf01):
    raw = _readings(spark, sf01)
    exact = defaultdict(set)
    counts = defaultdict(int)
    for r in raw.select("station_id", "timestamp").collect():
        if r["timestamp"] is None:
            continue
        d = dt.date.fromisoformat(r["timestamp"][:10])
        counts[d] += 1
        if r["station_id"] is not None:
            exact[d].add(_key(r["station_id"]))
    got = {r["date"]: r for r in st.approx_daily_station_count(raw).collect()}
    assert set(got) == set(counts)
    for d, n in counts.items():
        assert got[d]["readings"] == n
        e = len(exact[d])
        assert math.floor(e * 0.95) <= got[d]["stations"] <= math.ceil(e * 1.05)


def test_exact_percentiles_across_slices(spark):
    rng = np.random.default_rng(7)
    hot = rng.normal(30, 12, 5000).round(6)
    rows = [("HOT", float(v), 1) for v in hot] + [("COLD", float(v), 2) for v in (1.0, 2.0, 4.0)]
    vc = spark.createDataFrame(rows, "k string, v double, n long").groupBy("k", "v").agg(F.sum("n").alias("n"))
    got = {r["k"]: r for r in st.exact_percentiles(vc, [0.0, 0.5, 0.9, 0.98, 1.0], slices=7).collect()}
    for q, col in [(0.0, "p0"), (0.5, "p1"), (0.9, "p2"), (0.98, "p3"), (1.0, "p4")]:
        assert got["HOT"][col] == pytest.approx(np.percentile(hot, q * 100), rel=1e-12)
    cold = np.array([1.0, 1.0, 2.0, 2.0, 4.0, 4.0])
    assert got["COLD"]["total"] == 6
    assert got["COLD"]["p1"] == pytest.approx(np.percentile(cold, 50))
