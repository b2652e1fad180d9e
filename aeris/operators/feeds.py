"""Dashboard feeds: headline figures, chart series and insight ratios.

Each feed is one aggregate over the enriched table; none of them needs more
than one shuffle of pre-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeris.functions import UNHEALTHY_ALL, UNHEALTHY_NOT_HAZARDOUS, rnd, share

RUSH_HOURS = [7, 8, 9, 17, 18, 19]
WEEKEND_DAYS = [0, 6]


def kpi_cards(enriched: DataFrame) -> DataFrame:
    """Six headline figures; means and shares rounded once to 1 place."""
    return enriched.agg(
        F.count(F.lit(1)).alias("total_records"),
        rnd(F.avg("aqi"), 1).alias("avg_aqi"),
        rnd(share(F.col("health_category") == "Good"), 1).alias("pct_good"),
        rnd(share(F.col("health_category").isin(UNHEALTHY_ALL)), 1).alias("pct_unhealthy"),
        rnd(F.avg("pm25"), 1).alias("avg_pm25"),
        F.count_distinct("station_id").alias("total_stations"),
    )


def hourly_pm25_series(enriched: DataFrame) -> DataFrame:
    """Mean PM2.5 per hour of day, labelled ``00`` to ``23``."""
    return (
        enriched.where(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(rnd(F.avg("pm25"), 2).alias("avg_pm25"))
        .select(F.format_string("%02d", F.col("hour")).alias("hour_label"), "avg_pm25")
        .orderBy("hour_label")
    )


def aqi_by_station_type(enriched: DataFrame) -> DataFrame:
    """Mean index and PM2.5 per station type as stored."""
    return enriched.groupBy("station_type").agg(
        rnd(F.avg("aqi"), 2).alias("avg_aqi"),
        rnd(F.avg("pm25"), 2).alias("avg_pm25"),
    )


def pollutant_comparison(enriched: DataFrame) -> DataFrame:
    """PM2.5 and NO2 hourly means in long form: one row per hour and pollutant."""
    wide = (
        enriched.where(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(rnd(F.avg("pm25"), 2).alias("pm25"), rnd(F.avg("no2"), 2).alias("no2"))
    )
    return wide.unpivot("hour", ["pm25", "no2"], "pollutant", "avg_value")


def category_distribution(enriched: DataFrame) -> DataFrame:
    """Shares of Good, Moderate and all unhealthy bands; they need not sum to 100."""
    wide = enriched.agg(
        rnd(share(F.col("health_category") == "Good"), 1).alias("Good"),
        rnd(share(F.col("health_category") == "Moderate"), 1).alias("Moderate"),
        rnd(share(F.col("health_category").isin(UNHEALTHY_ALL)), 1).alias("Unhealthy"),
    )
    return wide.unpivot([], ["Good", "Moderate", "Unhealthy"], "category", "pct")


def station_table(enriched: DataFrame) -> DataFrame:
    """Display table: one row per station and shown type, sorted by station."""
    shown = F.initcap(F.lower(F.trim(F.col("station_type"))))
    return (
        enriched.withColumn("station_type", shown)
        .groupBy("station_id", "station_type")
        .agg(
            rnd(F.avg("pm25"), 1).alias("avg_pm25"),
            rnd(F.avg("aqi"), 1).alias("avg_aqi"),
            rnd(F.max("aqi"), 0).alias("max_aqi"),
            rnd(share(F.col("health_category") == "Good"), 1).alias("pct_good"),
            rnd(share(F.col("health_category").isin(UNHEALTHY_NOT_HAZARDOUS)), 1).alias(
                "pct_unhealthy"
            ),
        )
        .orderBy(F.col("station_id").asc_nulls_last(), F.col("station_type").asc_nulls_last())
    )


def _uplift(a: str, b: str, out: str):
    return rnd((F.try_divide(F.col(a), F.nullif(F.col(b), F.lit(0.0))) - 1) * 100, 1).alias(out)


def rush_hour_uplift(enriched: DataFrame) -> DataFrame:
    """Mean PM2.5 in rush hours against the other hours, and the uplift in %."""
    base = enriched.where(F.col("hour").isNotNull() & F.col("pm25").isNotNull())
    rush = F.col("hour").isin(RUSH_HOURS)
    means = base.agg(
        F.avg(F.when(rush, F.col("pm25"))).alias("rush"),
        F.avg(F.when(~rush, F.col("pm25"))).alias("off"),
    )
    return means.select(
        rnd("rush", 2).alias("rush_pm25"),
        rnd("off", 2).alias("off_peak_pm25"),
        _uplift("rush", "off", "uplift_pct"),
    )


def weekend_effect(enriched: DataFrame) -> DataFrame:
    """Mean PM2.5 at weekends against weekdays, and the change in %."""
    base = enriched.where(F.col("day_of_week").isNotNull() & F.col("pm25").isNotNull())
    weekend = F.col("day_of_week").isin(WEEKEND_DAYS)
    means = base.agg(
        F.avg(F.when(weekend, F.col("pm25"))).alias("weekend"),
        F.avg(F.when(~weekend, F.col("pm25"))).alias("weekday"),
    )
    return means.select(
        rnd("weekend", 2).alias("weekend_pm25"),
        rnd("weekday", 2).alias("weekday_pm25"),
        _uplift("weekend", "weekday", "change_pct"),
    )


def station_type_ratio(enriched: DataFrame) -> DataFrame:
    """Each type's mean PM2.5 relative to the ``background`` type's mean.

    The baseline comes from the grouped result itself (a handful of rows, one
    per type spelling), so the readings are aggregated once and never joined.
    """
    per_type = enriched.groupBy("station_type").agg(F.avg("pm25").alias("m"))
    baseline = F.max(F.when(F.col("station_type") == "background", F.col("m"))).over(
        Window.partitionBy()
    )
    return per_type.select(
        "station_type",
        rnd("m", 2).alias("avg_pm25"),
        rnd(F.try_divide(F.col("m"), F.nullif(baseline, F.lit(0.0))), 2).alias("ratio"),
    )
