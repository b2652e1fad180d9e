"""Revision histories, neighbour comparisons and folder loads against plain Python versions."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from statistics import median

import pytest
from compare import assert_same_rows
from pyspark.errors import AnalysisException
from test_analytics import _hourly_pm25, _key, _readings

from aeris.operators import geo, revisions
from aeris.schema import MEASURES
from aeris.sources import extracts, storage


def _revisions(rows):
    """Every extract day computed anew from the deliveries up to it."""
    rows = [r for r in rows if r.station_id is not None and r.timestamp is not None]
    order = lambda v: (v is not None, v if v is not None else 0)
    rank = lambda r: (r.received_at, *(order(r[m]) for m in MEASURES))
    known, figures, number = {}, [], defaultdict(int)
    for day in sorted({r.extract_date for r in rows}):
        touched = set()
        for r in rows:
            if r.extract_date == day:
                key = (_key(r.station_id), r.timestamp)
                old = known.get(key)
                if old is None or rank(r) > rank(old):
                    known[key] = r
                if old is None or known[key].pm25 != old.pm25:
                    touched.add(key)
        state = defaultdict(list)
        for (k, t), r in known.items():
            state[k, t[:10]].append(r.pm25)
        for k, date in {(k, t[:10]) for k, t in touched}:
            values = [v for v in state[k, date] if v is not None and v >= 0]
            figures.append((k, dt.date.fromisoformat(date), day, len(state[k, date]), sum(values) / len(values) if values else None))
    for row in sorted(figures, key=lambda f: f[:3]):
        number[row[:2]] += 1
        yield (*row[:3], number[row[:2]], *row[3:])


def test_revisions_equal_full_recomputation(spark, odd):
    raw = _readings(spark, odd)
    some = raw.join(raw.groupBy("station_id").count().orderBy("count", "station_id").limit(12).select("station_id"), "station_id").select(*raw.columns)
    assert_same_rows(revisions.daily_mean_revisions(some).collect(), list(_revisions(some.collect())))


def test_revisions_of_hand_made_deliveries(spark, sf001):
    at = lambda d, h: dt.datetime(2025, 11, d, h)
    # Made-up deliveries: a correction, one back to no value, a repeat, a late reading, an older delivery that loses.
    rows = [("a ", "2025-11-01 00:00:00", 10.0, 2, 6), ("A", "2025-11-01 01:00:00", 20.0, 2, 6), ("A", "2025-11-01 01:00:00", 20.0, 3, 6)]
    rows += [("A", "2025-11-01 00:00:00", 40.0, 4, 6), ("A", "2025-11-01 01:00:00", None, 5, 6), ("A", "2025-11-01 02:00:00", -999.0, 5, 6), ("A", "2025-11-01 00:00:00", 5.0, 6, -90)]
    made = [{"station_id": s, "timestamp": t, "pm25": v, "extract_date": dt.date(2025, 11, d), "received_at": at(d, 6) + dt.timedelta(hours=h - 6)} for s, t, v, d, h in rows]
    schema = _readings(spark, sf001).schema
    found = revisions.daily_mean_revisions(spark.createDataFrame([[m.get(c) for c in schema.names] for m in made], schema)).orderBy("revision").collect()
    assert [(r.extract_date.day, r.revision, r.readings, r.avg_pm25) for r in found] == [(2, 1, 2, 15.0), (4, 2, 2, 30.0), (5, 3, 3, 40.0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drift_equals_a_plain_loop(spark, data_root, folder):
    raw, stations = _readings(spark, f"{data_root}/{folder}"), spark.read.parquet(f"{data_root}/{folder}/stations.parquet")
    hourly, near = _hourly_pm25(raw.collect()), defaultdict(set)
    for a, b, _ in geo.station_neighbors(stations).collect():
        near[a].add(b)
        near[b].add(a)
    ratios = defaultdict(list)
    for (k, h), c in hourly.items():
        around = [hourly[j, h] for j in near[k] if (j, h) in hourly]
        if around and sum(around) > 0:
            ratios[k, h.date() - dt.timedelta(days=h.weekday())].append(c * len(around) / sum(around))
    expected = [(*key, len(v), median(v)) for key, v in ratios.items()]
    assert_same_rows(geo.neighbor_sensor_drift(raw, stations).collect(), expected)


def _most_rows(plan):
    """The most rows that any step of a plan that has run gave out."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return _most_rows(plan.executedPlan())
    inner = [plan.plan()] if kind.endswith("QueryStageExec") else [plan.children().apply(i) for i in range(plan.children().size())]
    rows = plan.metrics().get("numOutputRows")
    return max([rows.get().value() if rows.isDefined() else 0, *map(_most_rows, inner)])


def test_drift_in_a_dense_city_sends_days_not_hours_to_neighbours(spark, sf001):
    # Made-up city: 30 stations at one place, each with a reading in every hour of a day.
    names = [f"ST{i:06d}" for i in range(30)]
    stations = spark.createDataFrame([(name, 50.0, 8.0) for name in names], "station_id string, latitude double, longitude double")
    made = [{"station_id": name, "timestamp": f"2025-11-03 {h:02d}:10:00", "pm25": 10.0 + i} for i, name in enumerate(names) for h in range(24)]
    schema = _readings(spark, sf001).schema
    drift = geo.neighbor_sensor_drift(spark.createDataFrame([[m.get(c) for c in schema.names] for m in made], schema), stations)
    total = sum(10.0 + i for i in range(30))
    expected = [(name, dt.date(2025, 11, 3), 24, (10.0 + i) * 29 / (total - 10.0 - i)) for i, name in enumerate(names)]
    assert_same_rows(drift.collect(), expected)
    assert 30 * 29 <= _most_rows(drift._jdf.queryExecution().executedPlan()) < 30 * 29 * 24 / 10


def test_folder_loads_replace_the_table_or_leave_it(spark, scratch):
    head = "station_id,station_type,timestamp,pm25,pm10,no2,o3,so2,co,temperature,humidity"
    os.mkdir(f"{scratch}/in")
    for name, text in {
        "extract_2025-12-09.csv": f"{head}\r\nST1,urban,2025-12-08 00:00:00,1,2,3,4,5,6,7,8\r\n\r\n",
        "late 2025-12-10_f1.csv": f"{head},PM25\nST2,urban,bad time,NA,2,3,4,5,6,7,8,99\n",
        "notes.csv": f"{head.replace('pm25', 'PM25')}\nST3,urban,2025-12-08 00:00:00,1,2,3,4,5,6,7,8\n",
        "undated.csv": f"{head}\nST4,,2025-12-08 00:00:00,x,2,3,4,5,6,7,8\nST4,,2025-12-08 00:00:00,1,2,3,4,5,6,7,8\n",
    }.items():
        with open(f"{scratch}/in/{name}", "w", newline="") as file:
            file.write(text)
    table = f"{scratch}/raw"
    assert extracts.load_extract_folder(spark, f"{scratch}/in", table) == 3
    rows = lambda: sorted((r.file_name, str(r.extract_date), r.station_id, r.pm25, r.humidity) for r in storage.read_published(spark, table).collect())
    first = rows()
    assert first == [("extract_2025-12-09.csv", "2025-12-09", "ST1", 1.0, 8.0), ("late 2025-12-10_f1.csv", "2025-12-10", "ST2", None, 8.0), ("undated.csv", "None", "ST4", 1.0, 8.0)]
    with pytest.raises(AnalysisException):
        extracts.load_extract_folder(spark, [f"{scratch}/in", f"{scratch}/none"], table)
    assert rows() == first
    assert extracts.load_extract_folder(spark, f"{scratch}/in/undated.csv", table) == 1
    assert len(rows()) == 1
