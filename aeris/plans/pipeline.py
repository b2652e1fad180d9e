"""End-to-end runs: load the extracts, enrich, publish the reports.

Two variants. The daily run loads the eleven raw columns, refuses an empty raw
table, builds the enriched table and exports four reports. The scheduled run
keeps every column the extracts carry, enriches the scheduled way, publishes
its two reports as views and returns validation counts.

Each stage reads what the previous stage wrote, so any stage can be rerun on
its own after a failure; every write replaces its target, never appends.
Table layout under the run folder ``out``::

    raw/  raw_snapshot/  quarantine/  line_counts/  analytics/
    reports/{daily_stats,hourly_patterns,station_summary}/  (Parquet)
    json/{daily_stats,hourly_patterns,station_summary}/     (JSON records)
    json/summary_stats/                                     (one JSON object)
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeris.operators import enrich as en
from aeris.operators import quality as ql
from aeris.operators import reports as rp
from aeris.sources import extracts as ex
from aeris.sources import storage as so
from aeris.schema import RAW_COLUMNS

log = logging.getLogger(__name__)

REPORTS = {
    "daily_stats": rp.daily_stats,
    "hourly_patterns": rp.hourly_patterns,
    "station_summary": rp.station_summary,
}


def load_stage(
    spark: SparkSession, lines: DataFrame, out: str, validate_timestamps: bool = True
) -> dict[str, int]:
    """Parse and validate the extracts; replace the raw table; quarantine rejects.

    With ``validate_timestamps`` (the daily run) only lines that pass every
    check are loaded; without it every readable line is loaded with its
    timestamp text untouched, as a plain typed load does. Lines are classified
    once and checkpointed, so loaded rows, rejects and per-file counts come
    from one parse.
    """
    classified = ex.classify_lines(lines).checkpoint()
    keep = F.col("reason").isNull() if validate_timestamps else F.col("readable")
    accepted = classified.where(keep).select(*ex.typed_columns())
    metrics = so.load_raw(accepted, f"{out}/raw")
    so.write_parquet(spark.read.parquet(f"{out}/raw"), f"{out}/raw_snapshot")
    so.write_parquet(
        classified.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line"),
        f"{out}/quarantine",
    )
    so.write_parquet(
        classified.groupBy("file_name").agg(
            F.count_if(F.col("reason").isNull()).alias("accepted"),
            F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        ),
        f"{out}/line_counts",
    )
    return metrics


def transform_stage(spark: SparkSession, out: str) -> None:
    """Refuse an empty raw table, then replace the enriched table."""
    raw = spark.read.parquet(f"{out}/raw")
    ql.require_rows(raw, "raw table")
    so.write_parquet(en.enrich_readings(raw), f"{out}/analytics")


def export_stage(spark: SparkSession, out: str) -> dict:
    """Write the three reports as Parquet and JSON records, and the summary object."""
    enriched = spark.read.parquet(f"{out}/analytics")
    for name, report in REPORTS.items():
        so.write_parquet(report(enriched), f"{out}/reports/{name}")
        so.write_json_records(spark.read.parquet(f"{out}/reports/{name}"), f"{out}/json/{name}")
    summary = so.write_json_object(rp.summary_stats(enriched), f"{out}/json/summary_stats")
    raw = spark.read.parquet(f"{out}/raw")
    gaps = ql.rows_with_nulls(raw).first()["rows_missing_check"]
    log.info("raw rows missing pm25 or no2, kept unchanged: %d", gaps)
    return summary


def publish_report_views(spark: SparkSession, enriched: DataFrame, scheduled: bool = False) -> list[str]:
    """Publish the reports as replaceable temporary views; returns their names."""
    if scheduled:
        views = {
            "hourly_patterns": rp.hourly_patterns_scheduled(enriched),
            "station_summary": rp.station_summary_scheduled(enriched),
        }
    else:
        views = {name: report(enriched) for name, report in REPORTS.items()}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def run_daily(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Load, transform and export; returns the overall summary of the run."""
    load_stage(spark, lines, out)
    transform_stage(spark, out)
    export_stage(spark, out)
    return rp.summary_stats(spark.read.parquet(f"{out}/analytics"))


def load_stage_all_columns(
    spark: SparkSession, lines: DataFrame, out: str, validate_timestamps: bool = True
) -> None:
    """Replace the raw table keeping every header column; write the snapshot."""
    rows = ex.scan_extracts_all_columns(lines, validate_timestamps).drop("file_name", "line_no")
    so.write_parquet(rows, f"{out}/raw")
    raw = spark.read.parquet(f"{out}/raw")
    so.write_parquet(raw, f"{out}/raw_snapshot")
    cells = ql.null_cells(raw).first()["null_cells"]
    log.info("raw NULL cells over pm25 and no2: %d", cells)


def transform_stage_scheduled(spark: SparkSession, out: str) -> None:
    """Replace the scheduled-run enriched table; publish its two report views."""
    raw = spark.read.parquet(f"{out}/raw")
    so.write_parquet(en.enrich_readings_scheduled(raw.select(*RAW_COLUMNS)), f"{out}/analytics")
    enriched = spark.read.parquet(f"{out}/analytics")
    publish_report_views(spark, enriched, scheduled=True)
    stats = rp.run_stats(enriched).first()
    log.info("transformed %s records, mean AQI %s", stats["total_records"], stats["avg_aqi"])


def run_scheduled(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Load keeping all columns, enrich the scheduled way; returns validation counts."""
    load_stage_all_columns(spark, lines, out)
    transform_stage_scheduled(spark, out)
    return ql.run_validation(spark.read.parquet(f"{out}/raw"), spark.read.parquet(f"{out}/analytics"))


def ingest_extract_days(
    spark: SparkSession, lines: DataFrame, out: str, days: list[str] | None = None
) -> dict[str, int]:
    """Load the extracts of the given extract days into ``out/raw``, partitioned by day.

    ``days`` are ``YYYY-MM-DD`` texts; by default every day found in the file
    names. Each of these days is replaced whole, also when nothing is accepted
    for it any more, and other days are left alone, so a rerun (of any days, in
    any order, or after a failure) leaves the table as a single run would.
    Per-file accepted and skipped line counts go to ``out/ingest_log``. Both
    tables are read with ``storage.read_days``.
    """
    day = ex.extract_date_of(F.col("file_name"))
    chosen = lines.withColumn("extract_date", day)
    if days is None:
        replaced = chosen.select("extract_date")
    else:
        chosen = chosen.where(F.col("extract_date").cast("string").isin(list(days)))
        replaced = spark.createDataFrame([(d,) for d in days], "day string").select(F.col("day").cast("date").alias("extract_date"))
    classified = ex.classify_lines(chosen.drop("extract_date")).withColumn("extract_date", day).checkpoint()
    accepted = classified.where(F.col("reason").isNull()).select(*ex.typed_columns(), "extract_date")
    so.replace_days(accepted, replaced, f"{out}/raw")
    counts = classified.groupBy("extract_date", "file_name").agg(
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("skipped"),
    )
    so.replace_days(counts, replaced, f"{out}/ingest_log")
    totals = counts.agg(F.sum("accepted").alias("a"), F.sum("skipped").alias("s")).first()
    return {"accepted": int(totals["a"] or 0), "skipped": int(totals["s"] or 0)}
