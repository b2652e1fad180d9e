"""Station means kept from day to day equal those of a full run, whatever the order of the days."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aeris.operators.enrich import SCRIPT_IMPUTED, impute_station_mean
from aeris.plans import jobs
from aeris.plans import running_means as rm
from aeris.schema import READINGS_SCHEMA


def _reading(station, pm25, day):
    """A made-up reading of one extract day."""
    return (station, "urban", f"2025-11-{day:02d} 10:00:00", pm25, *[None] * 7, dt.date(2025, 11, day), dt.datetime(2025, 11, day, 12))


def _means(spark, folder):
    return {r["station_id"]: r["mean_pm25"] for r in rm.read_station_means(spark, folder).collect()}


def test_corrected_and_withdrawn_days_replace_what_they_held(spark, scratch):
    def update(*rows, day):
        days = spark.createDataFrame([(dt.date(2025, 11, day),)], "extract_date date")
        rm.update_station_means(spark.createDataFrame(list(rows), READINGS_SCHEMA), days, scratch)

    update(_reading("A", 30.0, 3), _reading("B", None, 3), _reading(None, 7.0, 3), day=3)
    assert _means(spark, scratch) == {"A": 30.0, "B": None, None: 7.0}
    update(_reading("A", 10.0, 2), _reading("A", 20.0, 2), _reading(None, 9.0, 2), day=2)
    assert _means(spark, scratch) == {"A": 20.0, "B": None, None: 8.0}
    # The corrected day no longer holds A, and holds B's value now.
    update(_reading("B", 5.0, 3), day=3)
    assert _means(spark, scratch) == {"A": 15.0, "B": 5.0, None: 9.0}
    # A day that is withdrawn takes its stations' values back.
    update(day=2)
    assert _means(spark, scratch) == {"B": 5.0}


def test_means_and_filled_gaps_equal_a_full_run(spark, sf001):
    readings = spark.read.parquet(f"{sf001}/readings.parquet")
    running = jobs.running_station_means(spark, sf001)
    full = readings.groupBy("station_id").agg(*[F.avg(c).alias(f"mean_{c}") for c in SCRIPT_IMPUTED])
    want = {r["station_id"]: tuple(r)[1:] for r in full.collect()}
    got = {r["station_id"]: tuple(r[f"mean_{c}"] for c in SCRIPT_IMPUTED) for r in running.collect()}
    assert got.keys() == want.keys()
    for station, means in want.items():
        assert got[station] == pytest.approx(means, nan_ok=True)
    last_day = readings.where(F.col("extract_date") == readings.agg(F.max("extract_date")).first()[0])
    filled = impute_station_mean(last_day, means=running)
    whole = impute_station_mean(readings).join(last_day.select("extract_date").distinct(), "extract_date", "left_semi")
    assert filled.count() == last_day.count()
    assert filled.agg(F.sum("pm25")).first()[0] == pytest.approx(whole.agg(F.sum("pm25")).first()[0])
