"""Station means kept up to date from day to day, without reading old readings again.

Each extract day leaves one row of sums and counts per station. A new or corrected
day changes the means of the stations it held or holds, and these are added up anew
from their days' rows; sums are never subtracted, so no rounding error builds up and
the order of the days does not matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeris.operators.enrich import SCRIPT_IMPUTED
from aeris.session import stored
from aeris.sources import storage as so


def day_sums(readings: DataFrame, cols: Sequence[str] = SCRIPT_IMPUTED) -> DataFrame:
    """Sum and count of each column's values per extract day and station; readings without a station form one."""
    totals = [total for c in cols for total in (F.sum(c).alias(f"{c}_sum"), F.count(c).alias(f"{c}_count"))]
    return readings.groupBy("extract_date", "station_id").agg(*totals)


def update_station_means(readings: DataFrame, days: DataFrame, folder: str, cols: Sequence[str] = SCRIPT_IMPUTED) -> None:
    """Make ``readings`` all that the given extract days hold, and bring the means of their stations up to date.

    ``days`` has the column ``extract_date``; a day without readings takes its earlier ones back. The means are
    published in one step before the days' sums are replaced, so a run that failed can simply be repeated.
    """
    spark, sums_path, means = readings.sparkSession, f"{folder}/day_sums", f"{folder}/means"
    new = stored(day_sums(readings.join(days, "extract_date", "left_semi"), cols), "day_sums")
    sums, changed = new, new.select("station_id")
    if so.path_exists(spark, sums_path):
        old = so.read_days(spark, sums_path)
        changed = changed.unionByName(old.join(days, "extract_date", "left_semi").select("station_id"))
        sums = sums.unionByName(old.join(days, "extract_date", "left_anti"))
    changed = stored(changed.distinct().withColumnRenamed("station_id", "changed_id"), "changed_stations")
    same_station = F.col("station_id").eqNullSafe(F.col("changed_id"))
    fresh = sums.join(changed, same_station, "left_semi").groupBy("station_id").agg(
        *[F.try_divide(F.sum(f"{c}_sum"), F.sum(f"{c}_count")).alias(f"mean_{c}") for c in cols]
    )
    if so.path_exists(spark, f"{means}/current"):
        fresh = fresh.unionByName(read_station_means(spark, folder).join(changed, same_station, "left_anti"))
    so.publish(fresh, means)
    so.replace_days(new, days, sums_path)


def read_station_means(spark: SparkSession, folder: str) -> DataFrame:
    """One row per station that has readings: ``station_id`` and ``mean_<column>``, NULL where it has no value."""
    return so.read_published(spark, f"{folder}/means")
