"""Round trips, idempotent loads and merges, and the end-to-end runs."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from aeris.operators import enrich as en
from aeris.operators import reports as rp
from aeris.plans import pipeline as pl
from aeris.schema import READINGS_SCHEMA, RAW_COLUMNS
from aeris.sources import extracts as ex
from aeris.sources import storage as so


def _multiset_equal(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_round_trip_keeps_text_and_numbers(spark, scratch):
    # Made-up readings with awkward text: spaces, commas, quotes, case variants and NULLs.
    rows = [
        (" st000001 ", "Urban ", "2025-11-01 00:00:00", 0.1 + 0.2, -999.0, None, 1e-05, 3.0, 0.5, -4.5, 101.2,
         dt.date(2025, 11, 2), dt.datetime(2025, 11, 2, 6, 0, 0, 123456)),
        ('ST"0,2', None, None, None, None, None, None, None, None, None, None,
         dt.date(2025, 11, 3), dt.datetime(2025, 11, 3, 6, 0, 0, 1)),
    ]
    df = spark.createDataFrame(rows * 2, READINGS_SCHEMA)
    so.write_csv(df, f"{scratch}/csv")
    so.write_csv(df, f"{scratch}/csv")
    _multiset_equal(so.read_csv(spark, f"{scratch}/csv"), df)
    written = [r["value"] for r in spark.read.text(f"{scratch}/csv").collect()]
    assert set(written) == {
        ",".join(df.columns),
        '" st000001 ","Urban ",2025-11-01 00:00:00,0.30000000000000004,-999.0,,1.0E-5,3.0,0.5,-4.5,101.2,2025-11-02,2025-11-02 06:00:00.123456',
        '"ST""0,2",,,,,,,,,,,2025-11-03,2025-11-03 06:00:00.000001',
    }


def test_stored_readings_round_trip(spark, odd, scratch):
    readings = spark.read.parquet(f"{odd}/readings.parquet")
    so.write_csv(readings, f"{scratch}/csv")
    back = so.read_csv(spark, f"{scratch}/csv")
    blank = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
             for c, t in readings.dtypes]
    _multiset_equal(back, readings.select(*blank))
    so.write_parquet(readings, f"{scratch}/snap")
    so.write_parquet(readings, f"{scratch}/snap")
    _multiset_equal(spark.read.parquet(f"{scratch}/snap"), readings)


def test_json_records_keep_nulls_dates_and_types(spark, sf001, scratch):
    daily = rp.daily_stats(en.enrich_readings(spark.read.parquet(f"{sf001}/readings.parquet")))
    so.write_json_records(daily, f"{scratch}/daily")
    back = so.read_json_records(spark, f"{scratch}/daily", daily.schema)
    _multiset_equal(back, daily)
    text = spark.read.text(f"{scratch}/daily").first()["value"]
    record = json.loads(text)
    assert set(record) == set(daily.columns)
    assert len(record["date"]) == 10 and isinstance(record["measurements"], int)


def test_day_ingest_is_idempotent_in_any_order(spark, sf01, scratch):
    lines = spark.read.parquet(f"{sf01}/extract_lines.parquet")
    days = sorted(r[0] for r in lines.select(ex.extract_date_of(F.col("file_name")).cast("string")).distinct().collect())
    pl.ingest_extract_days(spark, lines, f"{scratch}/a")
    once = so.read_days(spark, f"{scratch}/a/raw")
    half = len(days) // 2
    pl.ingest_extract_days(spark, lines, f"{scratch}/b", days[half:])
    pl.ingest_extract_days(spark, lines, f"{scratch}/b", days[:half])
    pl.ingest_extract_days(spark, lines, f"{scratch}/b", days[:3])
    pl.ingest_extract_days(spark, lines, f"{scratch}/b", days[half:])
    twice = so.read_days(spark, f"{scratch}/b/raw")
    _multiset_equal(twice, once)
    expected = ex.scan_extracts(lines, True).select(*RAW_COLUMNS, ex.extract_date_of(F.col("file_name")).alias("extract_date"))
    _multiset_equal(once, expected)
    assert so.read_days(spark, f"{scratch}/b/ingest_log").groupBy("file_name").count().where("count > 1").count() == 0


def test_a_redelivered_day_without_accepted_lines_becomes_empty(spark, scratch):
    # Made-up extracts: two days, the first redelivered with a broken line only.
    head, good = ",".join(RAW_COLUMNS), "ST000001,urban,2025-12-0{} 10:00:00,1,2,3,4,5,6,7,8"
    lines = lambda rows: spark.createDataFrame(rows, "file_name string, line_no long, line string")
    both = [(f"extract_2025-12-0{d}.csv", n, x) for d in (1, 2) for n, x in ((1, head), (2, good.format(d)))]
    pl.ingest_extract_days(spark, lines(both), scratch + "/t")
    assert so.read_days(spark, scratch + "/t/raw").count() == 2
    pl.ingest_extract_days(spark, lines([both[0], (both[1][0], 2, "broken")]), scratch + "/t", ["2025-12-01"])
    assert [str(r.extract_date) for r in so.read_days(spark, scratch + "/t/raw").collect()] == ["2025-12-02"]
    log = {str(r.extract_date): (r.accepted, r.skipped) for r in so.read_days(spark, scratch + "/t/ingest_log").collect()}
    assert log == {"2025-12-01": (0, 1), "2025-12-02": (1, 0)}
    # A first run with nothing accepted leaves a readable, empty table.
    pl.ingest_extract_days(spark, lines([both[0], (both[1][0], 2, "broken")]), scratch + "/u")
    assert so.read_days(spark, scratch + "/u/raw").count() == 0


def test_headers_that_differ_in_case_load_side_by_side(spark, scratch):
    # Made-up extracts: one file names a column twice in different case, one lacks a raw column.
    head, row = ",".join(RAW_COLUMNS), "ST000001,urban,2025-12-01 10:00:00,1,2,3,4,5,6,7,8"
    rows = [("a.csv", 1, head + ",PM25"), ("a.csv", 2, row + ",9"), ("b.csv", 1, head.replace("pm25", "Pm25")), ("b.csv", 2, row)]
    found = ex.scan_extracts_all_columns(spark.createDataFrame(rows, "file_name string, line_no long, line string"))
    assert found.columns == ["file_name", "line_no", *RAW_COLUMNS, "PM25_2"]
    assert [(r.file_name, r.pm25, r.PM25_2) for r in found.collect()] == [("a.csv", 1.0, 9.0)]


def test_merge_current_order_and_repeats(spark, odd, scratch):
    readings = spark.read.parquet(f"{odd}/readings.parquet")
    expected = so.latest_per_key(readings)
    month = F.date_format("extract_date", "yyyy-MM")
    months = sorted(r[0] for r in readings.select(month).distinct().collect())
    for m in reversed(months):
        so.merge_current(spark, readings.where(month == m), m, f"{scratch}/cur")
    so.merge_current(spark, readings.where(month == months[0]), months[0], f"{scratch}/cur")
    got = so.read_current(spark, f"{scratch}/cur")
    _multiset_equal(got, expected.select(*so.CURRENT_COLUMNS))
    assert got.agg(F.sum("deliveries")).first()[0] == readings.where(
        F.upper(F.trim("station_id")).isNotNull() & F.col("timestamp").isNotNull()
    ).count()


def test_merge_current_keeps_one_row_for_each_key(spark, scratch):
    # Made-up deliveries: a reading comes twice in the first batch and corrected in the second; another day stays alone.
    def reading(time, pm25, day):
        return ("ST000001", "urban", time, pm25, *[None] * 7, dt.date(2025, 11, day), dt.datetime(2025, 11, day, 6))

    first = [reading("2025-11-01 00:00:00", 1.0, 2), reading("2025-11-01 00:00:00", 1.0, 2), reading("2025-11-02 00:00:00", 5.0, 3)]
    second = [reading("2025-11-01 00:00:00", 2.0, 4), reading("2025-11-01 01:00:00", 3.0, 4)]
    for name, rows in [("a", first), ("b", second), ("a", first), ("b", second)]:
        so.merge_current(spark, spark.createDataFrame(rows, READINGS_SCHEMA), name, f"{scratch}/cur")
    got = sorted((r["timestamp"], r["pm25"], r["deliveries"]) for r in so.read_current(spark, f"{scratch}/cur").collect())
    assert got == [("2025-11-01 00:00:00", 2.0, 3), ("2025-11-01 01:00:00", 3.0, 1), ("2025-11-02 00:00:00", 5.0, 1)]


def test_merge_current_splits_a_busy_day(spark, scratch, monkeypatch):
    # Made-up deliveries: one day with forty readings, delivered twice.
    monkeypatch.setattr(so, "ROWS_OF_A_PART", 5)
    rows = [
        ("ST000001", "urban", f"2025-11-01 00:{minute:02d}:00", 1.0, *[None] * 7, dt.date(2025, 11, 2), dt.datetime(2025, 11, 2, 6))
        for minute in range(40)
    ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for name in ("a", "b"):
            so.merge_current(spark, spark.createDataFrame(rows, READINGS_SCHEMA), name, f"{scratch}/cur")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    current = so.read_current(spark, f"{scratch}/cur")
    assert [r["deliveries"] for r in current.collect()] == [2] * 40
    assert len(current.inputFiles()) > 1


def test_latest_delivery_wins(spark):
    # Made-up re-delivery: the later arrival carries a corrected pm25.
    rows = [
        ("st000001 ", "urban", "2025-11-01 00:00:00", 10.0, None, None, None, None, None, None, None,
         dt.date(2025, 11, 2), dt.datetime(2025, 11, 2, 6)),
        ("ST000001", "urban", "2025-11-01 00:00:00", 12.0, None, None, None, None, None, None, None,
         dt.date(2025, 11, 9), dt.datetime(2025, 11, 9, 6)),
    ]
    r = so.latest_per_key(spark.createDataFrame(rows, READINGS_SCHEMA)).first()
    assert r["station_id"] == "ST000001" and r["pm25"] == 12.0 and r["deliveries"] == 2


def test_daily_run_writes_everything_and_matches_reports(spark, sf01, scratch):
    lines = spark.read.parquet(f"{sf01}/extract_lines.parquet")
    out = f"{scratch}/run"
    summary = pl.run_daily(spark, lines, out).first().asDict()
    raw = ex.scan_extracts(lines, validate_timestamps=True).select(*RAW_COLUMNS)
    assert summary == rp.summary_stats(en.enrich_readings(raw)).first().asDict()
    for name in ["raw", "raw_snapshot", "quarantine", "analytics", "reports/daily_stats", "json/hourly_patterns"]:
        assert os.path.isdir(f"{out}/{name}")
    obj = json.loads(spark.read.text(f"{out}/json/summary_stats").first()["value"])
    assert obj["total_records"] == summary["total_records"]
    assert spark.read.parquet(f"{out}/quarantine").count() == ex.quarantine(lines).count()
    pl.transform_stage(spark, out)
    pl.export_stage(spark, out)
    assert spark.read.parquet(f"{out}/analytics").count() == summary["total_records"]


def test_daily_run_refuses_empty_raw_before_writing(spark, scratch):
    lines = spark.createDataFrame(
        [("extract_2025-11-02_x.csv", 1, ",".join(RAW_COLUMNS))], "file_name string, line_no bigint, line string"
    )
    out = f"{scratch}/empty"
    with pytest.raises(ValueError, match="empty"):
        pl.run_daily(spark, lines, out)
    assert not os.path.exists(f"{out}/analytics")


def test_scheduled_run_counts(spark, sf01, scratch):
    lines = spark.read.parquet(f"{sf01}/extract_lines.parquet")
    row = pl.run_scheduled(spark, lines, f"{scratch}/dag").first()
    n = ex.scan_extracts(lines, True).count()
    assert row["raw_rows"] == n and row["analytics_rows"] == n and row["counts_match"] is True
    assert spark.table("hourly_patterns").count() <= 25
