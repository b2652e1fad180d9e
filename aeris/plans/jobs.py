"""Runnable jobs: each reads the stored tables from a folder and returns a DataFrame.

A job takes ``(spark, data_dir)``, where ``data_dir`` holds ``readings.parquet``,
``stations.parquet`` and ``extract_lines.parquet``. Jobs that write tables put
them in a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeris.operators import curated as cu
from aeris.operators import deliveries as dl
from aeris.operators import enrich as en
from aeris.operators import feeds as fd
from aeris.operators import geo
from aeris.operators import level_shifts as ls
from aeris.operators import models as md
from aeris.operators import network as nw
from aeris.operators import quality as ql
from aeris.operators import reports as rp
from aeris.operators import revisions as rv
from aeris.operators import stats as st
from aeris.operators import timeseries as ts
from aeris.plans import pipeline as pl
from aeris.plans import running_means as rm
from aeris.session import run_folder
from aeris.sources import extracts as ex

from aeris.sources import storage as so
from aeris.sources.tables import read_extract_lines, read_readings, read_stations, read_table


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return en.enrich_readings(read_readings(spark, data_dir))


def _enriched_scheduled(spark: SparkSession, data_dir: str) -> DataFrame:
    return en.enrich_readings_scheduled(read_readings(spark, data_dir))


# Enrichment steps, one row per reading.
def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return en.parse_timestamp(read_readings(spark, data_dir))


def impute_station_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_readings(spark, data_dir).select(*en.RAW_COLUMNS)
    return en.impute_station_mean(raw, en.SCRIPT_IMPUTED, match_null_keys=True)


def impute_station_mean_join(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_readings(spark, data_dir).select(*en.RAW_COLUMNS)
    return en.impute_station_mean(raw, en.SCHEDULED_IMPUTED, match_null_keys=False)


def aqi_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    return en.readings_aqi(read_readings(spark, data_dir))


def aqi_pm25_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return en.readings_aqi_zero_fill(read_readings(spark, data_dir))


def health_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return en.readings_health_category(read_readings(spark, data_dir))


def health_color(spark: SparkSession, data_dir: str) -> DataFrame:
    return en.readings_health_color(read_readings(spark, data_dir))


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return en.readings_calendar(read_readings(spark, data_dir))


def enrich_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refuse an empty raw table, write the enriched table (replacing it) and read it back."""
    out = run_folder(spark, "enrich_readings")
    raw = read_readings(spark, data_dir)
    ql.require_rows(raw, "raw table")
    so.write_parquet(en.enrich_readings(raw), f"{out}/analytics")
    return spark.read.parquet(f"{out}/analytics")


def enrich_readings_scheduled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scheduled-run enriched table to its own location and read it back."""
    out = run_folder(spark, "enrich_readings_scheduled")
    so.write_parquet(_enriched_scheduled(spark, data_dir), f"{out}/analytics")
    return spark.read.parquet(f"{out}/analytics")


# Reports.
def daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.daily_stats(_enriched(spark, data_dir))


def hourly_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.hourly_patterns(_enriched(spark, data_dir))


def station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.station_summary(_enriched(spark, data_dir))


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.summary_stats(_enriched(spark, data_dir))


def hourly_patterns_scheduled(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.hourly_patterns_scheduled(_enriched_scheduled(spark, data_dir))


def station_summary_scheduled(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.station_summary_scheduled(_enriched_scheduled(spark, data_dir))


def run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.run_stats(_enriched_scheduled(spark, data_dir))


# Dashboard feeds.
def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.kpi_cards(_enriched(spark, data_dir))


def hourly_pm25_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.hourly_pm25_series(_enriched(spark, data_dir))


def aqi_by_station_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.aqi_by_station_type(_enriched(spark, data_dir))


def pollutant_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.pollutant_comparison(_enriched(spark, data_dir))


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.category_distribution(_enriched(spark, data_dir))


def station_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.station_table(_enriched(spark, data_dir))


def rush_hour_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.rush_hour_uplift(_enriched(spark, data_dir))


def station_type_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.station_type_ratio(_enriched(spark, data_dir))


def weekend_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.weekend_effect(_enriched(spark, data_dir))


# Data-quality checks.
def row_count_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    return ql.row_count_guard(read_readings(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ql.null_counts(read_readings(spark, data_dir))


def rows_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return ql.rows_with_nulls(read_readings(spark, data_dir))


def null_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return ql.null_cells(read_readings(spark, data_dir))


def extract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ql.extract_profile(read_readings(spark, data_dir))


def run_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_readings(spark, data_dir)
    return ql.run_validation(raw, en.enrich_readings_scheduled(raw))


def exact_duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw table with one copy of each row and its number of copies; report the repeated rows."""
    table = f"{run_folder(spark, 'exact_duplicate_readings')}/raw_deduplicated"
    so.write_parquet(ql.distinct_readings(read_readings(spark, data_dir)), table)
    return spark.read.parquet(table).where("copies > 1")


def out_of_range_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return ql.out_of_range_values(read_readings(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ql.late_arrival_profile(read_readings(spark, data_dir))


def station_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return ql.station_quality_scorecard(read_readings(spark, data_dir))


def readings_long_format(spark: SparkSession, data_dir: str) -> DataFrame:
    return ql.readings_long_format(read_readings(spark, data_dir))


def orphan_station_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ql.orphan_station_readings(read_readings(spark, data_dir), read_stations(spark, data_dir))


def station_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ql.station_type_conflicts(read_readings(spark, data_dir), read_stations(spark, data_dir))


def readings_outside_service(spark: SparkSession, data_dir: str) -> DataFrame:
    return ql.readings_outside_service(read_readings(spark, data_dir), read_stations(spark, data_dir))


# Time-series analytics.
def rolling_24h_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.rolling_24h_pm25(read_readings(spark, data_dir))


def nowcast_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.nowcast_pm25(read_readings(spark, data_dir))


def category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.category_transitions(_enriched(spark, data_dir))


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.pollution_episodes(_enriched(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.reporting_gaps(read_readings(spark, data_dir))


def flatline_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.flatline_sensors(read_readings(spark, data_dir))


def daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.daily_completeness(read_readings(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.weekday_hour_profile(_enriched(spark, data_dir))


def latest_reading_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.latest_reading_per_station(_enriched(spark, data_dir))


def top_aqi_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.top_aqi_readings(_enriched(spark, data_dir))


def daily_worst_stations_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.daily_worst_stations(_enriched(spark, data_dir), 10)


def exceedance_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.exceedance_days(_enriched(spark, data_dir))


def monthly_station_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.monthly_station_report(_enriched(spark, data_dir))


def aqi_rollup_by_type_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.aqi_rollup_by_type_station(_enriched(spark, data_dir))


# Statistics.
def station_pm25_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.station_pm25_percentiles(read_readings(spark, data_dir))


def approx_pm25_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.approx_pm25_quantiles(read_readings(spark, data_dir))


def approx_daily_station_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.approx_daily_station_count(read_readings(spark, data_dir))


def pollutant_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.pollutant_correlations(read_readings(spark, data_dir))


def sigma_clipped_station_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.sigma_clipped_station_means(spark, read_readings(spark, data_dir))


# Geography.
def station_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.station_neighbors(read_stations(spark, data_dir))


def neighbor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.neighbor_components(spark, read_stations(spark, data_dir))


def city_hourly_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.city_hourly_aqi(_enriched(spark, data_dir), read_stations(spark, data_dir))


# Extract files, loads and exports.
def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.scan_extracts(read_extract_lines(spark, data_dir))


def extract_validation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every line: load accepted ones, quarantine the rest, count both per file."""
    out = run_folder(spark, "extract_validation_quarantine")
    pl.load_stage(spark, read_extract_lines(spark, data_dir), out)
    return spark.read.parquet(f"{out}/quarantine").select("file_name", "line_no", "reason")


def extract_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.file_inventory(read_extract_lines(spark, data_dir))


def extract_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.schema_drift(read_extract_lines(spark, data_dir))


def raw_load_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "raw_load_typed")
    pl.load_stage(spark, read_extract_lines(spark, data_dir), out, validate_timestamps=False)
    return spark.read.parquet(f"{out}/raw")


def raw_load_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "raw_load_inferred")
    pl.load_stage_all_columns(spark, read_extract_lines(spark, data_dir), out, validate_timestamps=False)
    return spark.read.parquet(f"{out}/raw")


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "csv_sink")
    so.write_csv(read_readings(spark, data_dir), out)
    return so.read_csv(spark, out)


def raw_parquet_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "raw_parquet_snapshot")
    so.write_parquet(read_readings(spark, data_dir), out)
    return spark.read.parquet(out)


def json_records_export(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "json_records_export")
    enriched_path = f"{out}/analytics"
    so.write_parquet(_enriched(spark, data_dir), enriched_path)
    enriched = spark.read.parquet(enriched_path)
    schemas = {}
    for name, report in pl.REPORTS.items():
        df = report(enriched)
        schemas[name] = df.schema
        so.write_json_records(df, f"{out}/{name}")
    return so.read_json_records(spark, f"{out}/daily_stats", schemas["daily_stats"])


def daily_extract_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "daily_extract_ingest")
    pl.ingest_extract_days(spark, read_extract_lines(spark, data_dir), out)
    return so.read_days(spark, f"{out}/raw")


def readings_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the readings into the current-readings table one delivery month at a time.

    The first month is merged once more at the end, as a redelivered batch
    would be; the merge replaces that batch's own rows, so nothing changes.
    """
    out = run_folder(spark, "readings_upsert_latest")
    readings = read_readings(spark, data_dir)
    month = F.date_format("extract_date", "yyyy-MM")
    months = sorted(r[0] for r in readings.select(month).distinct().collect())
    for m in months + months[:1]:
        so.merge_current(spark, readings.where(month == m), m, out)
    return so.read_current(spark, out)


def curated_hourly_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the curated hourly table in place of the previous one, and read it back."""
    table = run_folder(spark, "curated_hourly_readings")
    so.publish(cu.curated_hourly_readings(read_readings(spark, data_dir), read_stations(spark, data_dir)), table)
    return so.read_published(spark, table)


def running_station_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's means after its readings came in one delivery month at a time, the newest month first."""
    out = run_folder(spark, "running_station_means")
    readings = read_readings(spark, data_dir)
    month = F.date_format("extract_date", "yyyy-MM")
    for m in sorted((r[0] for r in readings.where(month.isNotNull()).select(month).distinct().collect()), reverse=True):
        delivered = readings.where(month == m)
        rm.update_station_means(delivered, delivered.select("extract_date").distinct(), out)
    return rm.read_station_means(spark, out)


def elt_script_run(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "elt_script_run")
    return pl.run_daily(spark, read_extract_lines(spark, data_dir), out)


def elt_dag_run(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "elt_dag_run")
    return pl.run_scheduled(spark, read_extract_lines(spark, data_dir), out)


# Storage steps of the runs, each on its own.
def report_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the reports as temporary views over the enriched table; list them with row counts."""
    out = run_folder(spark, "report_views")
    so.write_parquet(_enriched(spark, data_dir), f"{out}/analytics")
    names = pl.publish_report_views(spark, spark.read.parquet(f"{out}/analytics"))
    counts = [spark.sql(f"SELECT '{n}' AS view_name, count(*) AS rows FROM {n}") for n in names]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def parquet_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the enriched table and three reports as Parquet; list what was written."""
    out = run_folder(spark, "parquet_export")
    so.write_parquet(_enriched(spark, data_dir), f"{out}/analytics")
    enriched = spark.read.parquet(f"{out}/analytics")
    written = {"analytics": f"{out}/analytics"}
    for name, report in pl.REPORTS.items():
        so.write_parquet(report(enriched), f"{out}/{name}")
        written[name] = f"{out}/{name}"
    parts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
             for n, p in written.items()]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def json_summary_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the overall summary as one JSON object and read it back."""
    out = run_folder(spark, "json_summary_export")
    summary = rp.summary_stats(_enriched(spark, data_dir))
    so.write_json_object(summary, f"{out}/summary_stats")
    return spark.read.schema(summary.schema).json(f"{out}/summary_stats")


def backfill_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the health category to a stored scheduled-run table, written to a new location."""
    out = run_folder(spark, "backfill_category")
    so.write_parquet(_enriched_scheduled(spark, data_dir).drop("health_category"), f"{out}/analytics")
    stored = spark.read.parquet(f"{out}/analytics")
    so.write_parquet(en.with_health(stored, color=False), f"{out}/analytics_categorised")
    return spark.read.parquet(f"{out}/analytics_categorised")


# How readings changed, and how sensors compare.
def daily_mean_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.daily_mean_revisions(read_readings(spark, data_dir))


def neighbor_sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.neighbor_sensor_drift(read_readings(spark, data_dir), read_stations(spark, data_dir))


def fill_silent_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return nw.fill_silent_stations(read_readings(spark, data_dir), read_stations(spark, data_dir))


def regional_smog_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return nw.regional_smog_events(spark, read_readings(spark, data_dir), read_stations(spark, data_dir))


def sensor_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ls.sensor_level_shifts(read_readings(spark, data_dir), read_stations(spark, data_dir))


def feed_delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return dl.feed_delivery_latency(read_table(spark, data_dir, "feed_arrivals"))


def scheduled_run_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return dl.scheduled_run_coverage(read_table(spark, data_dir, "feed_arrivals"))


# Learned models.
def station_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return md.station_profile_clusters(read_readings(spark, data_dir), read_stations(spark, data_dir))


def pm25_next_hour_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return md.pm25_next_hour_forecast(read_readings(spark, data_dir), read_stations(spark, data_dir))


def learned_pm25_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    filled, _ = md.learned_pm25_gap_fill(read_readings(spark, data_dir))
    return filled


def reading_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return md.reading_anomaly_scores(read_readings(spark, data_dir))


# Further monitoring reports.
def station_uptime_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return ql.station_uptime_monthly(read_readings(spark, data_dir), read_stations(spark, data_dir))


def limit_exceedance_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.limit_exceedance_days(_enriched(spark, data_dir))
