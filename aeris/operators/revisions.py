"""How daily PM2.5 means changed as later extracts added and corrected readings.

Deliveries are replayed as changes. For each reading, the latest delivery known after every extract day is
compared with the one known before; a new or corrected value adds to its day's sums and takes the old value off.
Running totals of these changes give the day's figures after each revision, so no extract day is computed anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeris.functions import station_key
from aeris.sources.storage import latest_delivery


def daily_mean_revisions(readings: DataFrame) -> DataFrame:
    """One row per station, day and extract day that added or changed a PM2.5 reading of that day.

    A reading is a station (trimmed, upper-cased) and timestamp; its latest delivery counts. `readings` and
    `avg_pm25` (of values that are not negative, NULL without any) are the day's figures after that extract.
    Rows without a station or timestamp take no part, and repeated rows change nothing.
    """
    keyed = readings.withColumn("station_id", station_key("station_id")).where("station_id IS NOT NULL AND timestamp IS NOT NULL")
    delivered = keyed.groupBy("station_id", "timestamp", "extract_date").agg(latest_delivery().alias("latest"))
    reading = Window.partitionBy("station_id", "timestamp").orderBy("extract_date")
    known = delivered.withColumn("pm25", F.max("latest").over(reading.rowsBetween(Window.unboundedPreceding, 0))["pm25"])
    known = known.withColumns({"before": F.lag("pm25").over(reading), "is_new": F.row_number().over(reading) == 1})
    changed = known.where(F.col("is_new") | ~F.col("pm25").eqNullSafe(F.col("before")))

    def change(measure: Column, before: Column) -> Column:
        valid = lambda value, of: F.when(value >= 0, of).otherwise(F.lit(0))
        return F.sum(valid(F.col("pm25"), measure) - valid(F.col("before"), before))

    changes = changed.groupBy("station_id", F.to_date(F.substring("timestamp", 1, 10)).alias("date"), "extract_date").agg(
        F.count_if("is_new").alias("readings"),
        change(F.lit(1), F.lit(1)).alias("n"),
        # Exact sums, so that a value taken off leaves no trace.
        change(F.col("pm25").cast("decimal(24,10)"), F.col("before").cast("decimal(24,10)")).alias("total"),
    )
    day = Window.partitionBy("station_id", "date").orderBy("extract_date")
    so_far = lambda c: F.sum(c).over(day.rowsBetween(Window.unboundedPreceding, 0))
    return changes.select(
        "station_id",
        "date",
        "extract_date",
        F.row_number().over(day).alias("revision"),
        so_far("readings").alias("readings"),
        F.try_divide(so_far("total").cast("double"), so_far("n")).alias("avg_pm25"),
    )
