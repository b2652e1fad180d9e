"""Physical plans: everything stays JVM-side, pruned, pushed down and pre-aggregated."""

from __future__ import annotations

import inspect

import pytest
from pyspark.sql import functions as F

from aeris import session
from aeris.operators import enrich as en
from aeris.operators import quality as ql
from aeris.operators import stats as st
from aeris.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
# Jobs that only read and compute (writers return what they wrote, read back).
READ_ONLY = [
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__
    and not name.startswith("_")
    and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
    and name
    not in {
        "raw_load_typed", "raw_load_inferred", "csv_sink", "raw_parquet_snapshot", "json_records_export",
        "daily_extract_ingest", "readings_upsert_latest", "elt_script_run", "elt_dag_run",
        "report_views", "parquet_export", "json_summary_export", "backfill_category",
        "sigma_clipped_station_means", "neighbor_components", "station_profile_clusters",
        "pm25_next_hour_forecast", "learned_pm25_gap_fill", "enrich_readings", "enrich_readings_scheduled",
        "extract_validation_quarantine", "exact_duplicate_readings",
    }
]


def _plan(df) -> str:
    """The executed plan; for an adaptive plan that has run, only its final part."""
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_gap_filling_does_not_shuffle_the_readings(spark, sf001):
    """A threshold below the size of the readings but above that of the means stands for large data."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        df = en.enrich_readings(spark.read.parquet(f"{sf001}/readings.parquet"))
        df.collect()
        plan = _plan(df)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_column_pruning_and_pushdown_reach_the_scan(spark, sf001):
    plan = _plan(jobs.rolling_24h_pm25(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<station_id:string,timestamp:string,pm25:double>" in scan
    assert "IsNotNull(pm25)" in scan and "GreaterThanOrEqual(pm25,0.0)" in scan
    late = _plan(jobs.late_arrival_profile(spark, sf001))
    assert "IsNotNull(timestamp)" in late and "extract_date" in late and "pm25" not in late


def test_reports_pre_aggregate_before_the_shuffle(spark, sf001):
    for job in (jobs.daily_stats, jobs.station_summary, jobs.station_quality_scorecard, jobs.station_pm25_percentiles):
        plan = _plan(job(spark, sf001))
        first_exchange = plan.index("Exchange")
        assert "partial_" in plan[first_exchange:], job.__name__


def test_top_k_uses_a_bounded_sort(spark, sf001):
    plan = _plan(jobs.top_aqi_readings(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    worst = _plan(jobs.daily_worst_stations_top10(spark, sf001))
    assert "WindowGroupLimit" in worst


def test_whole_rows_are_compared_in_more_tasks_the_more_there_are(spark, sf001, monkeypatch):
    monkeypatch.setattr(ql, "ROWS_OF_A_TASK", 100)
    readings = spark.read.parquet(f"{sf001}/readings.parquet")
    distinct = ql.distinct_readings(readings)
    assert distinct.rdd.getNumPartitions() == readings.count() // 100 + 1
    assert distinct.agg(F.sum("copies")).first()[0] == readings.count()
    assert _plan(distinct).count("Exchange") == 1


def test_scorecard_compares_whole_rows_in_the_same_tasks(spark, sf001, monkeypatch):
    monkeypatch.setattr(ql, "ROWS_OF_A_TASK", 100)
    readings = spark.read.parquet(f"{sf001}/readings.parquet")
    assert "REPARTITION_BY_NUM" in _plan(ql.station_quality_scorecard(readings))


def test_clipping_rounds_do_not_shuffle_the_values(spark, sf001, monkeypatch):
    rounds = []

    def stored(rows, job):
        out = session.stored(rows, job)
        if job == "clipped-stations":
            rounds.append(_plan(rows))
        return out

    monkeypatch.setattr(st, "stored", stored)
    st.sigma_clipped_station_means(spark, spark.read.parquet(f"{sf001}/readings.parquet"))
    assert len(rounds) > 2
    assert all("BroadcastHashJoin" in plan for plan in rounds[1:])
