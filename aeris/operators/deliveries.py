"""How late readings arrive: delays per feed, and what each scheduled run could see.

An arrival log may repeat a reading; only its earliest arrival counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeris.functions import as_utc_instant, parse_ts, station_key
from aeris.operators.stats import exact_percentiles
from aeris.session import stored

RUN_HOUR = 6
READY_PCT = 95
MICROS_PER_HOUR = 3_600_000_000


def first_arrivals(arrivals: DataFrame) -> DataFrame:
    """One row per feed, station and reading time, with its earliest arrival; readings without a time are left out."""
    keys = [F.lower(F.trim("feed")).alias("feed"), station_key("station_id").alias("station_id"), parse_ts("timestamp").alias("ts")]
    return arrivals.where(F.col("timestamp").isNotNull()).groupBy(*keys).agg(F.min("received_at").alias("arrived"))


def feed_delivery_latency(arrivals: DataFrame) -> DataFrame:
    """Per feed, the spread of the hours from a reading's time to its arrival; negative where a logger's clock runs ahead."""
    micros = lambda at: F.unix_micros(as_utc_instant(at))
    hours = ((micros("arrived") - micros("ts")) / MICROS_PER_HOUR).alias("v")
    counted = first_arrivals(arrivals).groupBy(F.col("feed").alias("k"), hours).agg(F.count(F.lit(1)).alias("n"))
    names = {"min_hours": 0.0, "p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99, "max_hours": 1.0}
    spread = exact_percentiles(counted, list(names.values()))
    return spread.select(F.col("k").alias("feed"), F.col("total").alias("readings"), *[F.col(f"p{i}").alias(name) for i, name in enumerate(names)])


def scheduled_run_coverage(arrivals: DataFrame) -> DataFrame:
    """Per day, how much of it had arrived by the run on the next morning, and when 95% of it had.

    The moment of 95% is looked up in two steps, first by second and then inside that second, so the rows that a
    task ranks are bounded by the clock and not by the number of readings.
    """
    first = stored(first_arrivals(arrivals).select(F.to_date("ts").alias("date"), "feed", "arrived"), "first-arrivals")
    due = F.date_add("date", 1).cast("timestamp_ntz") + F.expr(f"INTERVAL {RUN_HOUR} HOURS")
    by_feed = first.groupBy("date", "feed").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("arrived") <= due).alias("early"))
    days = by_feed.groupBy("date").agg(
        F.sum("n").alias("readings"), F.sum("early").alias("in_time"), F.count(F.lit(1)).alias("feeds"), F.count_if(F.col("early") == 0).alias("feeds_missed")
    )
    second = F.date_trunc("second", "arrived").cast("timestamp_ntz").alias("second")
    upto = lambda *order: F.sum("n").over(Window.partitionBy("date").orderBy(*order))
    seconds = first.groupBy("date", second).agg(F.count(F.lit(1)).alias("n")).select("*", upto("second").alias("upto"))
    needed = F.ceil(F.sum("n").over(Window.partitionBy("date")) * READY_PCT / 100)
    crossed = seconds.withColumn("needed", needed).where("upto >= needed AND upto - n < needed")
    crossed = crossed.select("date", "second", (F.col("needed") - F.col("upto") + F.col("n")).alias("rest"))
    moments = first.select("date", "arrived", second).join(crossed, ["date", "second"]).groupBy("date", "arrived", "rest").agg(F.count(F.lit(1)).alias("n"))
    ready = moments.select("*", upto("arrived").alias("upto")).where("upto >= rest").groupBy("date").agg(F.min("arrived").alias("ready_at"))
    share = (F.col("in_time") * 100 / F.col("readings")).alias("pct_in_time")
    return days.join(ready, "date").select("date", "readings", "in_time", share, "feeds", "feeds_missed", "ready_at")
