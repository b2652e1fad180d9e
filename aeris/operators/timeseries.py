"""Time-series analytics per station: rolling means, NowCast, runs, gaps and rankings.

Readings are first reduced to one row per station and clock hour with a
partial aggregate, so a station that reports every minute (or holds a third of
all rows) costs no more downstream than an hourly one: each station's series
then has at most 24 rows per day, bounded by the calendar, not by the volume.
Window functions run over those hourly series, partitioned by station.
Reporting gaps work on distinct instants and are split by station and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeris.functions import (
    aqi,
    epoch_seconds,
    from_hour_index,
    health_category,
    hour_index,
    parse_ts,
    rnd,
    station_key,
)

DAILY_LIMIT_PM25 = 35.4
EPISODE_AQI = 150.0
GAP_SECONDS = 3 * 3600
FLATLINE_HOURS = 6


def _keyed(readings: DataFrame) -> DataFrame:
    """Readings with a normalised station key and parsed time; NULL keys or times dropped."""
    return (
        readings.select(
            station_key("station_id").alias("k"),
            parse_ts("timestamp").alias("ts"),
            *[c for c in readings.columns if c not in ("station_id", "timestamp")],
        )
        .where(F.col("k").isNotNull() & F.col("ts").isNotNull())
    )


def hourly_pm25(readings: DataFrame) -> DataFrame:
    """c(k, h): mean of the non-NULL, non-negative raw PM2.5 per station and clock hour."""
    return (
        _keyed(readings)
        .where(F.col("pm25").isNotNull() & (F.col("pm25") >= 0))
        .groupBy("k", hour_index("ts").alias("h"))
        .agg(F.avg("pm25").alias("c"))
    )


def rolling_24h_pm25(readings: DataFrame, min_hours: int = 18) -> DataFrame:
    """Trailing 24-hour mean of hourly PM2.5 and its index (NULL below ``min_hours``)."""
    w = Window.partitionBy("k").orderBy("h").rangeBetween(-23, 0)
    hourly = hourly_pm25(readings)
    rolled = hourly.select(
        "k",
        "h",
        F.count("c").over(w).cast("int").alias("hours_used"),
        F.avg("c").over(w).alias("mean_24h"),
    )
    return rolled.select(
        F.col("k").alias("station_id"),
        from_hour_index("h").alias("hour_start"),
        "hours_used",
        "mean_24h",
        F.when(F.col("hours_used") >= min_hours, aqi("mean_24h")).alias("aqi_24h"),
    )


def _nowcast_weight(values: list[Column]) -> Column:
    """w* = max(cmin / cmax, 0.5) over the present values (1 when cmax is 0)."""
    cmax = F.greatest(*values)
    cmin = F.least(*values)
    return F.greatest(F.when(cmax == 0, F.lit(1.0)).otherwise(cmin / cmax), F.lit(0.5))


def _weighted(values: list[Column], ws: Column) -> tuple[Column, Column, Column]:
    """Weighted sum, weight total and count of ``values[i]`` at hour offset ``i``."""
    num = sum((F.coalesce(F.pow(ws, F.lit(float(i))) * v, F.lit(0.0)) for i, v in enumerate(values)), F.lit(0.0))
    den = sum(
        (F.when(v.isNotNull(), F.pow(ws, F.lit(float(i)))).otherwise(0.0) for i, v in enumerate(values)),
        F.lit(0.0),
    )
    used = sum((F.when(v.isNotNull(), 1).otherwise(0) for v in values), F.lit(0))
    return num, den, used


def nowcast_pm25(readings: DataFrame) -> DataFrame:
    """12-hour weighted NowCast per station and clock hour.

    A NowCast exists for hour h when at least two of h, h-1 and h-2 have data.
    For hours with data it is computed from the twelve hours ending there. The
    only hour without data that can qualify is the one right after a data hour
    whose previous hour also has data; its window holds the same values shifted
    by one hour, so it is emitted from the data hour's row.

    One sort per station feeds row lags 1..11 of (hour, value); the value at
    hour offset i is the lag whose hour is exactly h - i, so gaps are handled
    without range frames, and the weighting is plain arithmetic in generated
    code.
    """
    w = Window.partitionBy("k").orderBy("h")
    hourly = hourly_pm25(readings)
    lagged = hourly.select(
        "k",
        "h",
        "c",
        *[F.lag("h", j).over(w).alias(f"h_{j}") for j in range(1, 12)],
        *[F.lag("c", j).over(w).alias(f"c_{j}") for j in range(1, 12)],
        F.lead("h").over(w).alias("next_h"),
    )
    at_offset = [F.col("c")]
    for i in range(1, 12):
        picks = [F.when(F.col(f"h_{j}") == F.col("h") - i, F.col(f"c_{j}")) for j in range(1, i + 1)]
        at_offset.append(F.coalesce(*picks))
    by_offset = lagged.select("k", "h", "next_h", *[v.alias(f"v{i}") for i, v in enumerate(at_offset)])
    vals = [F.col(f"v{i}") for i in range(12)]
    shifted = [F.lit(None).cast("double")] + vals[:11]
    weights = by_offset.withColumns({"ws_own": _nowcast_weight(vals), "ws_next": _nowcast_weight(vals[:11])})
    own_num, own_den, own_used = _weighted(vals, F.col("ws_own"))
    next_num, next_den, next_used = _weighted(shifted, F.col("ws_next"))
    no_next = F.col("next_h").isNull() | (F.col("next_h") != F.col("h") + 1)
    own = F.when(
        F.col("v1").isNotNull() | F.col("v2").isNotNull(),
        F.struct(F.col("h").alias("t"), own_used.alias("n"), (own_num / own_den).alias("v")),
    )
    nxt = F.when(
        no_next & F.col("v1").isNotNull(),
        F.struct((F.col("h") + 1).alias("t"), next_used.alias("n"), (next_num / next_den).alias("v")),
    )
    out = weights.select("k", F.inline(F.array(own, nxt))).where(F.col("t").isNotNull())
    return out.select(
        F.col("k").alias("station_id"),
        from_hour_index(F.col("t")).alias("hour_start"),
        F.col("n").cast("int").alias("hours_used"),
        F.col("v").alias("nowcast"),
    )


def _hourly_aqi(enriched: DataFrame) -> DataFrame:
    """Mean index per station (as stored) and clock hour; NULL station or time dropped."""
    return (
        enriched.where(F.col("station_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("station_id", hour_index("timestamp").alias("h"))
        .agg(F.avg("aqi").alias("v"))
    )


def category_transitions(enriched: DataFrame) -> DataFrame:
    """Counts of health-band moves between consecutive reported hours of a station."""
    w = Window.partitionBy("station_id").orderBy("h")
    hourly = _hourly_aqi(enriched).withColumn("cat", health_category("v"))
    pairs = hourly.select(
        F.col("cat").alias("from_category"),
        F.lead("cat").over(w).alias("to_category"),
        F.lead("h").over(w).alias("nh"),
    ).where(F.col("nh").isNotNull())
    return pairs.groupBy("from_category", "to_category").agg(F.count(F.lit(1)).alias("transitions"))


def pollution_episodes(enriched: DataFrame, threshold: float = EPISODE_AQI) -> DataFrame:
    """Maximal runs of consecutive clock hours with hourly mean index above ``threshold``."""
    high = _hourly_aqi(enriched).where(F.col("v") > threshold)
    w = Window.partitionBy("station_id").orderBy("h")
    islands = high.withColumn("grp", F.col("h") - F.row_number().over(w))
    runs = islands.groupBy("station_id", "grp").agg(
        F.min("h").alias("h0"), F.max("h").alias("h1"), F.count(F.lit(1)).alias("n"), F.max("v").alias("peak")
    )
    return runs.select(
        "station_id",
        from_hour_index("h0").alias("start_hour"),
        from_hour_index("h1").alias("end_hour"),
        F.col("n").cast("int").alias("hours"),
        F.col("peak").alias("peak_aqi"),
    )


def reporting_gaps(readings: DataFrame, min_gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Silences longer than ``min_gap_seconds`` between consecutive reading instants.

    Instants are ordered within each station and day (bounded by the clock),
    and day boundaries are bridged from one summary row per station and day.
    """
    inst = (
        _keyed(readings)
        .select("k", F.to_date("ts").alias("d"), "ts", epoch_seconds("ts").alias("s"))
        .distinct()
    )
    wd = Window.partitionBy("k", "d").orderBy("s")
    within = inst.select(
        "k",
        F.col("ts").alias("gap_start"),
        F.lead("ts").over(wd).alias("gap_end"),
        (F.lead("s").over(wd) - F.col("s")).alias("secs"),
    )
    days = inst.groupBy("k", "d").agg(
        F.min_by("ts", "s").alias("first_ts"),
        F.min("s").alias("first_s"),
        F.max_by("ts", "s").alias("last_ts"),
        F.max("s").alias("last_s"),
    )
    wk = Window.partitionBy("k").orderBy("d")
    across = days.select(
        "k",
        F.col("last_ts").alias("gap_start"),
        F.lead("first_ts").over(wk).alias("gap_end"),
        (F.lead("first_s").over(wk) - F.col("last_s")).alias("secs"),
    )
    gaps = within.unionByName(across).where(F.col("secs") > min_gap_seconds)
    return gaps.select(
        F.col("k").alias("station_id"),
        "gap_start",
        "gap_end",
        (F.col("secs") / 3600.0).alias("gap_hours"),
    )


def flatline_sensors(readings: DataFrame, min_hours: int = FLATLINE_HOURS) -> DataFrame:
    """Runs of at least ``min_hours`` consecutive on-the-hour readings with one PM2.5 value."""
    on_hour = _keyed(readings).where(
        F.col("pm25").isNotNull() & (F.minute("ts") == 0) & (F.second("ts") == 0)
    )
    hourly = (
        on_hour.groupBy("k", hour_index("ts").alias("h"))
        .agg(F.min("pm25").alias("lo"), F.max("pm25").alias("hi"))
        .where(F.col("lo") == F.col("hi"))
        .select("k", "h", F.col("lo").alias("v"))
    )
    w = Window.partitionBy("k", "v").orderBy("h")
    runs = (
        hourly.withColumn("grp", F.col("h") - F.row_number().over(w))
        .groupBy("k", "v", "grp")
        .agg(F.min("h").alias("h0"), F.max("h").alias("h1"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_hours)
    )
    return runs.select(
        F.col("k").alias("station_id"),
        from_hour_index("h0").alias("run_start"),
        from_hour_index("h1").alias("run_end"),
        F.col("n").cast("int").alias("hours"),
        F.col("v").alias("pm25"),
    )


def daily_completeness(readings: DataFrame) -> DataFrame:
    """Per station and day: clock hours reported, hours with PM2.5, completeness %."""
    hours = (
        _keyed(readings)
        .groupBy("k", F.to_date("ts").alias("date"), F.hour("ts").alias("hr"))
        .agg(F.max(F.col("pm25").isNotNull()).alias("has"))
    )
    per_day = hours.groupBy("k", "date").agg(
        F.count(F.lit(1)).cast("int").alias("hours_reported"),
        F.count_if("has").cast("int").alias("hours_with_pm25"),
    )
    return per_day.select(
        F.col("k").alias("station_id"),
        "date",
        "hours_reported",
        "hours_with_pm25",
        rnd(F.col("hours_with_pm25") * 100.0 / 24, 1).alias("completeness_pct"),
    )


def weekday_hour_profile(enriched: DataFrame) -> DataFrame:
    """Reading count and unrounded means per day-of-week and hour cell."""
    return (
        enriched.where(F.col("timestamp").isNotNull())
        .groupBy("day_of_week", "hour")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg("pm25").alias("avg_pm25"),
            F.avg("no2").alias("avg_no2"),
            F.avg("aqi").alias("avg_aqi"),
        )
    )


def latest_reading_per_station(enriched: DataFrame) -> DataFrame:
    """Each station's most recent reading (ties: highest index, then PM2.5)."""
    keyed = enriched.select(
        station_key("station_id").alias("k"), "timestamp", "pm25", "aqi", "health_category"
    ).where(F.col("k").isNotNull() & F.col("timestamp").isNotNull())
    latest = keyed.groupBy("k").agg(
        F.max(F.struct("timestamp", "aqi", "pm25", "health_category")).alias("r")
    )
    return latest.select(
        F.col("k").alias("station_id"),
        F.col("r.timestamp").alias("timestamp"),
        F.col("r.pm25").alias("pm25"),
        F.col("r.aqi").alias("aqi"),
        F.col("r.health_category").alias("health_category"),
    )


def top_aqi_readings(enriched: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` readings with the highest index (a top-k report).

    ``orderBy().limit()`` plans a per-partition top-k followed by one merge of
    ``n`` rows per task, so nothing but candidates crosses the network.
    """
    order = [
        F.col("aqi").desc(),
        F.col("station_id").asc_nulls_last(),
        F.col("timestamp").asc_nulls_last(),
    ]
    top = (
        enriched.where(F.col("aqi").isNotNull())
        .select("station_id", "timestamp", "pm25", "aqi")
        .orderBy(*order)
        .limit(n)
    )
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "station_id",
        "timestamp",
        "pm25",
        "aqi",
    )


def daily_worst_stations(enriched: DataFrame, n: int = 10) -> DataFrame:
    """Per date, the ``n`` stations with the highest mean index.

    The rank filter lets Spark insert a per-partition group limit before the
    shuffle, so at most ``n`` rows per date and task are exchanged.
    """
    per = (
        enriched.where(F.col("date").isNotNull() & F.col("station_id").isNotNull())
        .groupBy("date", "station_id")
        .agg(F.avg("aqi").alias("avg_aqi"))
        .where(F.col("avg_aqi").isNotNull())
    )
    w = Window.partitionBy("date").orderBy(F.col("avg_aqi").desc(), F.col("station_id").asc())
    return (
        per.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("date", "rank", "station_id", "avg_aqi")
    )


def exceedance_days(enriched: DataFrame, limit: float = DAILY_LIMIT_PM25) -> DataFrame:
    """Per station: days with a daily mean, days above ``limit``, and the worst day."""
    daily = (
        enriched.where(F.col("station_id").isNotNull() & F.col("date").isNotNull())
        .groupBy("station_id", "date")
        .agg(F.avg("pm25").alias("m"))
        .where(F.col("m").isNotNull())
    )
    return daily.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("days_measured"),
        F.count_if(F.col("m") > limit).alias("exceedance_days"),
        F.min_by("date", F.struct((-F.col("m")).alias("nm"), F.col("date"))).alias("worst_day"),
        F.max("m").alias("worst_mean"),
    )


def monthly_station_report(enriched: DataFrame) -> DataFrame:
    """Per station and month: counts, means, peak and readings per health band."""
    cats = [
        ("good", "Good"),
        ("moderate", "Moderate"),
        ("sensitive", "Unhealthy for Sensitive Groups"),
        ("unhealthy", "Unhealthy"),
        ("very_unhealthy", "Very Unhealthy"),
        ("hazardous", "Hazardous"),
    ]
    return (
        enriched.where(F.col("date").isNotNull())
        .groupBy("station_id", F.trunc("date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg("pm25").alias("avg_pm25"),
            F.avg("aqi").alias("avg_aqi"),
            F.max("aqi").alias("max_aqi"),
            *[F.count_if(F.col("health_category") == label).alias(name) for name, label in cats],
        )
    )


def aqi_rollup_by_type_station(enriched: DataFrame) -> DataFrame:
    """Readings, mean index and unhealthy share per (type, station), per type and overall."""
    t = F.lower(F.trim(F.col("station_type"))).alias("t")
    rolled = (
        enriched.select(t, "station_id", "aqi", "health_category")
        .rollup("t", "station_id")
        .agg(
            F.grouping_id().alias("gid"),
            F.count(F.lit(1)).alias("readings"),
            F.avg("aqi").alias("avg_aqi"),
            (
                F.count_if(F.col("health_category").isin("Unhealthy", "Very Unhealthy", "Hazardous"))
                * 100.0
                / F.count(F.lit(1))
            ).alias("pct_unhealthy"),
        )
    )
    level = F.when(F.col("gid") == 0, "station").when(F.col("gid") == 1, "type").otherwise("all")
    return rolled.select(
        level.alias("level"),
        F.col("t").alias("station_type"),
        "station_id",
        "readings",
        "avg_aqi",
        "pct_unhealthy",
    )


_KEYED = (
    'SELECT upper(trim(station_id)) AS k, CAST("timestamp" AS TIMESTAMP) AS ts, * EXCLUDE (station_id, "timestamp") '
    'FROM readings WHERE upper(trim(station_id)) IS NOT NULL AND "timestamp" IS NOT NULL'
)

# Reference SQL (DuckDB) over ``readings`` and ``stations`` for the analytics.


REPORTING_GAPS_SQL = f"""
WITH r AS ({_KEYED}),
i AS (SELECT DISTINCT k, ts FROM r),
n AS (SELECT k, ts, lead(ts) OVER (PARTITION BY k ORDER BY ts) AS nts FROM i)
SELECT k AS station_id, ts AS gap_start, nts AS gap_end, (epoch(nts) - epoch(ts)) / 3600.0 AS gap_hours
FROM n WHERE epoch(nts) - epoch(ts) > 3 * 3600
"""

FLATLINE_SENSORS_SQL = f"""
WITH r AS ({_KEYED}),
h AS (
  SELECT k, date_trunc('hour', ts) AS hs, min(pm25) AS v FROM r
  WHERE pm25 IS NOT NULL AND minute(ts) = 0 AND second(ts) = 0
  GROUP BY ALL HAVING min(pm25) = max(pm25)
), g AS (
  SELECT *, epoch(hs) / 3600 - row_number() OVER (PARTITION BY k, v ORDER BY hs) AS grp FROM h
)
SELECT k AS station_id, min(hs) AS run_start, max(hs) AS run_end, CAST(count(*) AS INTEGER) AS hours, v AS pm25
FROM g GROUP BY k, v, grp HAVING count(*) >= 6
"""

DAILY_COMPLETENESS_SQL = f"""
WITH r AS ({_KEYED})
SELECT k AS station_id, CAST(ts AS DATE) AS date,
  CAST(count(DISTINCT hour(ts)) AS INTEGER) AS hours_reported,
  CAST(count(DISTINCT hour(ts)) FILTER (WHERE pm25 IS NOT NULL) AS INTEGER) AS hours_with_pm25,
  CAST(ROUND(CAST(count(DISTINCT hour(ts)) FILTER (WHERE pm25 IS NOT NULL) * 100.0 / 24 AS DECIMAL(28,8)), 1) AS DOUBLE)
    AS completeness_pct
FROM r GROUP BY ALL
"""


# Daily limit values (µg/m³) used for the limit-exceedance count.
PM10_DAILY_LIMIT = 50.0


def limit_exceedance_days(
    enriched: DataFrame, pm25_limit: float = DAILY_LIMIT_PM25, pm10_limit: float = PM10_DAILY_LIMIT
) -> DataFrame:
    """Per station: days with a daily mean, and days whose mean PM2.5 or PM10 exceeds its limit."""
    daily = (
        enriched.where(F.col("station_id").isNotNull() & F.col("date").isNotNull())
        .groupBy("station_id", "date")
        .agg(F.avg("pm25").alias("m25"), F.avg("pm10").alias("m10"))
    )
    return daily.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("m25") > pm25_limit).alias("pm25_exceedance_days"),
        F.count_if(F.col("m10") > pm10_limit).alias("pm10_exceedance_days"),
        F.count_if((F.col("m25") > pm25_limit) & (F.col("m10") > pm10_limit)).alias("both_exceeded_days"),
    )
