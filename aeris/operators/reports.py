"""The published reports over the enriched table.

All are grouped or global aggregates: Spark combines partial aggregates before
the shuffle, so only one small row per group and task crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeris.functions import UNHEALTHY_ALL, UNHEALTHY_NOT_HAZARDOUS, rnd, share


def _is(cat: str):
    return F.col("health_category") == F.lit(cat)


def _in(cats: list[str]):
    return F.col("health_category").isin(cats)


def daily_stats(enriched: DataFrame) -> DataFrame:
    """Per date, station and type: pollutant and index statistics and counts."""
    return enriched.groupBy("date", "station_id", "station_type").agg(
        rnd(F.avg("pm25"), 2).alias("avg_pm25"),
        rnd(F.max("pm25"), 2).alias("max_pm25"),
        rnd(F.min("pm25"), 2).alias("min_pm25"),
        rnd(F.avg("pm10"), 2).alias("avg_pm10"),
        rnd(F.avg("no2"), 2).alias("avg_no2"),
        rnd(F.avg("o3"), 2).alias("avg_o3"),
        rnd(F.avg("aqi"), 2).alias("avg_aqi"),
        rnd(F.max("aqi"), 2).alias("max_aqi"),
        F.count(F.lit(1)).alias("measurements"),
        F.count_if(_is("Good")).alias("good_hours"),
        F.count_if(_in(UNHEALTHY_ALL)).alias("unhealthy_hours"),
    )


def hourly_patterns(enriched: DataFrame) -> DataFrame:
    """Per hour of day: rounded means and the reading count, sorted by hour."""
    return (
        enriched.groupBy("hour")
        .agg(
            rnd(F.avg("pm25"), 2).alias("avg_pm25"),
            rnd(F.avg("pm10"), 2).alias("avg_pm10"),
            rnd(F.avg("no2"), 2).alias("avg_no2"),
            rnd(F.avg("o3"), 2).alias("avg_o3"),
            rnd(F.avg("aqi"), 2).alias("avg_aqi"),
            F.count(F.lit(1)).alias("measurements"),
        )
        .orderBy(F.col("hour").asc_nulls_last())
    )


def station_summary(enriched: DataFrame) -> DataFrame:
    """Per station and type: means, peak, count and health shares.

    The unhealthy share leaves Hazardous out, as the published report does.
    """
    return enriched.groupBy("station_id", "station_type").agg(
        rnd(F.avg("pm25"), 2).alias("avg_pm25"),
        rnd(F.avg("aqi"), 2).alias("avg_aqi"),
        rnd(F.max("aqi"), 2).alias("max_aqi"),
        F.count(F.lit(1)).alias("total_measurements"),
        rnd(share(_is("Good")), 1).alias("pct_good"),
        rnd(share(_in(UNHEALTHY_NOT_HAZARDOUS)), 1).alias("pct_unhealthy"),
    )


def summary_stats(enriched: DataFrame) -> DataFrame:
    """One overall row of counts, means, peaks and shares.

    An empty input raises at execution time instead of giving a row of NULLs.
    """
    total = F.count(F.lit(1))
    row = enriched.agg(
        total.alias("total_records"),
        F.count_distinct("date").alias("total_days"),
        F.count_distinct("station_id").alias("total_stations"),
        rnd(F.avg("pm25"), 2).alias("avg_pm25"),
        rnd(F.max("pm25"), 2).alias("max_pm25"),
        rnd(F.avg("aqi"), 2).alias("avg_aqi"),
        rnd(F.max("aqi"), 2).alias("max_aqi"),
        rnd(share(_is("Good")), 1).alias("pct_good"),
        rnd(share(_is("Moderate")), 1).alias("pct_moderate"),
        rnd(share(_in(UNHEALTHY_ALL)), 1).alias("pct_unhealthy"),
    )
    guard = F.when(
        F.col("total_records") == 0, F.raise_error(F.lit("summary of an empty table"))
    ).otherwise(F.col("total_records"))
    return row.withColumn("total_records", guard.cast("long"))


def hourly_patterns_scheduled(enriched: DataFrame) -> DataFrame:
    """Scheduled-run hourly report: unrounded means per hour of day."""
    return (
        enriched.groupBy(F.hour("timestamp").cast("long").alias("hour"))
        .agg(
            F.avg("pm25").alias("avg_pm25"),
            F.avg("no2").alias("avg_no2"),
            F.avg("aqi").alias("avg_aqi"),
        )
        .orderBy(F.col("hour").asc_nulls_last())
    )


def station_summary_scheduled(enriched: DataFrame) -> DataFrame:
    """Scheduled-run station report: other rounding, Hazardous counted unhealthy."""
    return enriched.groupBy("station_id", "station_type").agg(
        rnd(F.avg("pm25"), 1).alias("avg_pm25"),
        rnd(F.avg("aqi"), 1).alias("avg_aqi"),
        rnd(F.max("aqi"), 0).alias("max_aqi"),
        rnd(share(_is("Good")), 1).alias("good_pct"),
        rnd(share(_in(UNHEALTHY_ALL)), 1).alias("unhealthy_pct"),
    )


def run_stats(enriched: DataFrame) -> DataFrame:
    """Row count and mean index of the scheduled-run enriched table."""
    return enriched.agg(
        F.count(F.lit(1)).alias("total_records"),
        rnd(F.avg("aqi"), 2).alias("avg_aqi"),
    )
