"""Data-quality checks on the raw readings and against the station register.

Every check is a single aggregate (combined map-side before the shuffle) or a
join of readings with the register on a normalised station code. The register
side is small but grows with the network, so no broadcast is forced: Spark
broadcasts it when its measured size is under the threshold and falls back to
a shuffle join (with skew splitting) when it is not.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeris.functions import hour_start, parse_ts, station_key, type_key
from aeris.schema import MEASURES, READING_COLUMNS

SENTINEL = -999.0
SENTINEL_MEASURES = ["pm25", "pm10", "no2", "o3"]
#: Whole rows that one task compares: a few hundred MB of memory.
ROWS_OF_A_TASK = 500_000


def row_count_guard(raw: DataFrame) -> DataFrame:
    """One row with the raw row count; execution fails when the table is empty."""
    n = F.count(F.lit(1))
    return raw.agg(
        F.when(n == 0, F.raise_error(F.lit("the raw table is empty"))).otherwise(n).cast("long").alias(
            "raw_rows"
        )
    )


def require_rows(df: DataFrame, what: str = "raw table") -> None:
    """Raise ``ValueError`` when ``df`` has no rows (reads at most one row)."""
    if df.isEmpty():
        raise ValueError(f"the {what} is empty")


def null_counts(df: DataFrame) -> DataFrame:
    """NULL count of every column, one row per column in table order."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return wide.unpivot([], df.columns, "column_name", "null_count")


def rows_with_nulls(raw: DataFrame) -> DataFrame:
    """Rows missing any of pm25/no2/o3 (load check) and any of pm25/no2 (transform check)."""
    p, n, o = (F.col(c).isNull() for c in ("pm25", "no2", "o3"))
    return raw.agg(
        F.count_if(p | n | o).alias("rows_missing_load"),
        F.count_if(p | n).alias("rows_missing_check"),
    )


def null_cells(raw: DataFrame, cols: tuple[str, ...] = ("pm25", "no2")) -> DataFrame:
    """NULL cells summed over ``cols``: a row missing both counts twice."""
    total = reduce(lambda a, b: a + b, [F.count(F.lit(1)) - F.count(c) for c in cols])
    return raw.agg(total.alias("null_cells"))


def extract_profile(raw: DataFrame) -> DataFrame:
    """Row count, first and last reading day, sorted station list and column names.

    The station set is built with a mergeable set aggregate, so each task sends
    only its distinct codes to the final single-row result.
    """
    day = F.to_date(parse_ts("timestamp"))
    return raw.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
        F.array_join(F.array_sort(F.collect_set("station_id")), ",").alias("stations"),
        F.lit(",".join(raw.columns)).alias("columns"),
    )


def _stack_one_row(a: DataFrame, b: DataFrame) -> DataFrame:
    """Put two single-row aggregates side by side without a join."""
    cols = a.columns + [c for c in b.columns if c not in a.columns]
    filled_a = a.select(*[F.col(c) if c in a.columns else F.lit(None).cast(b.schema[c].dataType).alias(c) for c in cols])
    filled_b = b.select(*[F.col(c) if c in b.columns else F.lit(None).cast(a.schema[c].dataType).alias(c) for c in cols])
    return filled_a.unionByName(filled_b).agg(*[F.max(c).alias(c) for c in cols])


def run_validation(raw: DataFrame, enriched: DataFrame) -> DataFrame:
    """Raw rows, raw NULL pm25, enriched rows and whether the counts match."""
    r = raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("pm25").isNull()).alias("raw_null_pm25"),
    )
    e = enriched.agg(F.count(F.lit(1)).alias("analytics_rows"))
    return _stack_one_row(r, e).withColumn(
        "counts_match", F.col("raw_rows") == F.col("analytics_rows")
    )


def distinct_readings(readings: DataFrame) -> DataFrame:
    """One copy of each distinct row (NULLs equal), with the number of its copies.

    Nearly all rows differ, so a task must hold all of its rows as groups: there are more tasks the more rows there are.
    """
    tasks = max(readings.sparkSession.sparkContext.defaultParallelism, readings.count() // ROWS_OF_A_TASK + 1)
    columns = [c for c in READING_COLUMNS if c in readings.columns]
    dealt = readings.repartition(tasks, *[c for c in ("station_id", "timestamp", "received_at") if c in columns])
    return dealt.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))


def out_of_range_values(readings: DataFrame) -> DataFrame:
    """Counts of the -999 sentinel, other negatives and humidity above 100."""
    k = station_key("station_id").alias("station_id")
    checks = []
    for m in MEASURES:
        checks.append((m, "sentinel", F.col(m) == SENTINEL))
        if m != "temperature":
            checks.append((m, "negative", (F.col(m) < 0) & (F.col(m) != SENTINEL)))
    checks.append(("humidity", "above_100", F.col("humidity") > 100))
    wide = readings.groupBy(k).agg(
        *[F.count_if(cond).alias(f"{m}|{rule}") for m, rule, cond in checks]
    )
    longf = wide.unpivot("station_id", [f"`{m}|{rule}`" for m, rule, _ in checks], "check", "rows")
    return longf.where(F.col("rows") > 0).select(
        "station_id",
        F.split_part("check", F.lit("|"), F.lit(1)).alias("measure"),
        F.split_part("check", F.lit("|"), F.lit(2)).alias("rule"),
        "rows",
    )


def late_arrival_profile(readings: DataFrame) -> DataFrame:
    """Rows per extract day and delivery lag in days."""
    day = F.to_date(parse_ts("timestamp"))
    return (
        readings.where(F.col("timestamp").isNotNull())
        .groupBy("extract_date", F.datediff("extract_date", day).alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def station_quality_scorecard(readings: DataFrame) -> DataFrame:
    """Per station: readings, PM2.5 gap share, repeated rows, sentinels, late rows.

    Repeated rows come from one pre-aggregation by the full row: every group of
    identical rows adds ``copies - 1``, so no second pass over the readings runs.
    """
    day = F.to_date(parse_ts("timestamp"))
    sentinel_cells = sum(
        (F.when(F.col(c) == SENTINEL, 1).otherwise(0) for c in SENTINEL_MEASURES), F.lit(0)
    )
    late = F.col("timestamp").isNotNull() & (F.datediff("extract_date", day) >= 2)
    grouped = (
        distinct_readings(readings)
        .where(station_key("station_id").isNotNull())
        .select(
            station_key("station_id").alias("k"),
            "copies",
            (F.col("pm25").isNull()).alias("miss"),
            (sentinel_cells).alias("sent"),
            late.alias("late"),
        )
    )
    return grouped.groupBy(F.col("k").alias("station_id")).agg(
        F.sum("copies").alias("readings"),
        (F.sum(F.when(F.col("miss"), F.col("copies")).otherwise(0)) * 100.0 / F.sum("copies")).alias(
            "pct_missing_pm25"
        ),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
        F.sum(F.col("sent") * F.col("copies")).cast("long").alias("sentinel_cells"),
        F.sum(F.when(F.col("late"), F.col("copies")).otherwise(0)).alias("late_rows"),
    )


def readings_long_format(readings: DataFrame) -> DataFrame:
    """One row per reading and non-NULL measure: station, timestamp, measure, value."""
    longf = readings.select("station_id", "timestamp", *MEASURES).unpivot(
        ["station_id", "timestamp"], MEASURES, "measure", "value"
    )
    return longf.where(F.col("value").isNotNull())


def orphan_station_readings(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Readings whose normalised code is NULL or not registered, per code."""
    keyed = readings.select(station_key("station_id").alias("k"), "timestamp")
    registered = stations.select(F.col("station_id").alias("k"))
    orphans = keyed.join(registered, "k", "left_anti")
    return orphans.groupBy(F.col("k").alias("station_id")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


def station_type_conflicts(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Delivered types that disagree with the register (case and spaces ignored)."""
    keyed = readings.select(
        station_key("station_id").alias("station_id"), type_key("station_type").alias("t")
    )
    reg = stations.select("station_id", F.col("station_type").alias("registered_type"))
    matched = keyed.join(reg, "station_id")
    return (
        matched.where(F.col("t").isNull() | (F.col("t") != F.col("registered_type")))
        .groupBy("station_id", "registered_type", F.col("t").alias("delivered_type"))
        .agg(F.count(F.lit(1)).alias("readings"))
    )


def readings_outside_service(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Readings dated before commissioning or after decommissioning, per station."""
    keyed = readings.where(F.col("timestamp").isNotNull()).select(
        station_key("station_id").alias("station_id"),
        "timestamp",
        F.to_date(parse_ts("timestamp")).alias("d"),
    )
    reg = stations.select("station_id", "commissioned_on", "decommissioned_on")
    matched = keyed.join(reg, "station_id")
    before = F.col("d") < F.col("commissioned_on")
    after = F.col("decommissioned_on").isNotNull() & (F.col("d") > F.col("decommissioned_on"))
    return (
        matched.where(before | after)
        .groupBy("station_id")
        .agg(
            F.count_if(before).alias("before_rows"),
            F.count_if(after).alias("after_rows"),
            F.min("timestamp").alias("first_outside"),
            F.max("timestamp").alias("last_outside"),
        )
    )


# Reference SQL (DuckDB) over ``readings`` and ``stations`` for the checks.
ROW_COUNT_GUARD_SQL = "SELECT count(*) AS raw_rows FROM readings"

ROWS_WITH_NULLS_SQL = """
SELECT count(*) FILTER (WHERE pm25 IS NULL OR no2 IS NULL OR o3 IS NULL) AS rows_missing_load,
       count(*) FILTER (WHERE pm25 IS NULL OR no2 IS NULL) AS rows_missing_check
FROM readings
"""

NULL_CELLS_SQL = """
SELECT (count(*) - count(pm25)) + (count(*) - count(no2)) AS null_cells FROM readings
"""

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) - count(\"{c}\") AS null_count FROM readings"
    for c in READING_COLUMNS
)

EXTRACT_PROFILE_SQL = """
SELECT count(*) AS row_count,
  min(CAST(CAST("timestamp" AS TIMESTAMP) AS DATE)) AS first_date,
  max(CAST(CAST("timestamp" AS TIMESTAMP) AS DATE)) AS last_date,
  coalesce((SELECT string_agg(s, ',' ORDER BY s COLLATE "C")
            FROM (SELECT DISTINCT station_id AS s FROM readings WHERE station_id IS NOT NULL)), '') AS stations,
  'station_id,station_type,timestamp,pm25,pm10,no2,o3,so2,co,temperature,humidity,extract_date,received_at' AS columns
FROM readings
"""

EXACT_DUPLICATE_READINGS_SQL = """
SELECT station_id, station_type, "timestamp", pm25, pm10, no2, o3, so2, co, temperature, humidity,
  extract_date, received_at, count(*) AS copies
FROM readings
GROUP BY ALL HAVING count(*) > 1
"""

OUT_OF_RANGE_VALUES_SQL = (
    "WITH c AS (\n"
    + "\nUNION ALL\n".join(
        [
            f"SELECT upper(trim(station_id)) AS station_id, '{m}' AS measure, 'sentinel' AS rule FROM readings WHERE {m} = -999"
            for m in MEASURES
        ]
        + [
            f"SELECT upper(trim(station_id)), '{m}', 'negative' FROM readings WHERE {m} < 0 AND {m} <> -999"
            for m in MEASURES
            if m != "temperature"
        ]
        + ["SELECT upper(trim(station_id)), 'humidity', 'above_100' FROM readings WHERE humidity > 100"]
    )
    + "\n)\nSELECT station_id, measure, rule, count(*) AS rows FROM c GROUP BY ALL"
)

LATE_ARRIVAL_PROFILE_SQL = """
SELECT extract_date,
  CAST(extract_date - CAST(CAST("timestamp" AS TIMESTAMP) AS DATE) AS INTEGER) AS lag_days,
  count(*) AS rows
FROM readings WHERE "timestamp" IS NOT NULL GROUP BY ALL
"""

STATION_QUALITY_SCORECARD_SQL = """
WITH r AS (SELECT *, upper(trim(station_id)) AS k FROM readings WHERE upper(trim(station_id)) IS NOT NULL),
d AS (SELECT k, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM r) GROUP BY k)
SELECT r.k AS station_id, count(*) AS readings,
  count(*) FILTER (WHERE pm25 IS NULL) * 100.0 / count(*) AS pct_missing_pm25,
  count(*) - any_value(d.n_distinct) AS repeated_rows,
  CAST(sum((pm25 = -999)::INT) FILTER (WHERE pm25 = -999) AS BIGINT) AS s1,
  count(*) FILTER (WHERE "timestamp" IS NOT NULL
                   AND extract_date - CAST(CAST("timestamp" AS TIMESTAMP) AS DATE) >= 2) AS late_rows
FROM r JOIN d USING (k) GROUP BY r.k
""".replace(
    "CAST(sum((pm25 = -999)::INT) FILTER (WHERE pm25 = -999) AS BIGINT) AS s1",
    "CAST(coalesce(sum(CASE WHEN pm25 = -999 THEN 1 ELSE 0 END + CASE WHEN pm10 = -999 THEN 1 ELSE 0 END"
    " + CASE WHEN no2 = -999 THEN 1 ELSE 0 END + CASE WHEN o3 = -999 THEN 1 ELSE 0 END), 0) AS BIGINT) AS sentinel_cells",
)

READINGS_LONG_FORMAT_SQL = "\nUNION ALL\n".join(
    f"SELECT station_id, \"timestamp\", '{m}' AS measure, {m} AS value FROM readings WHERE {m} IS NOT NULL"
    for m in MEASURES
)

ORPHAN_STATION_READINGS_SQL = """
SELECT upper(trim(r.station_id)) AS station_id, count(*) AS readings,
  min(r."timestamp") AS first_timestamp, max(r."timestamp") AS last_timestamp
FROM readings r
WHERE upper(trim(r.station_id)) IS NULL
   OR upper(trim(r.station_id)) NOT IN (SELECT station_id FROM stations)
GROUP BY 1
"""

STATION_TYPE_CONFLICTS_SQL = """
SELECT s.station_id, s.station_type AS registered_type, lower(trim(r.station_type)) AS delivered_type,
  count(*) AS readings
FROM readings r JOIN stations s ON upper(trim(r.station_id)) = s.station_id
WHERE lower(trim(r.station_type)) IS NULL OR lower(trim(r.station_type)) <> s.station_type
GROUP BY ALL
"""

READINGS_OUTSIDE_SERVICE_SQL = """
WITH m AS (
  SELECT s.station_id, r."timestamp", CAST(CAST(r."timestamp" AS TIMESTAMP) AS DATE) AS d,
    s.commissioned_on, s.decommissioned_on
  FROM readings r JOIN stations s ON upper(trim(r.station_id)) = s.station_id
  WHERE r."timestamp" IS NOT NULL
)
SELECT station_id,
  count(*) FILTER (WHERE d < commissioned_on) AS before_rows,
  count(*) FILTER (WHERE decommissioned_on IS NOT NULL AND d > decommissioned_on) AS after_rows,
  min("timestamp") AS first_outside, max("timestamp") AS last_outside
FROM m
WHERE d < commissioned_on OR (decommissioned_on IS NOT NULL AND d > decommissioned_on)
GROUP BY station_id
"""


def station_uptime_monthly(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Per registered station and month of the reading period: share of in-service hours reported.

    Expected hours are the clock hours of the month that fall inside both the
    station's service days and the days the readings cover; reported hours are
    the distinct clock hours with any reading of the station (code trimmed and
    upper-cased). Months come from a per-station sequence, not from a join of
    every station with every month, so a station's work is its own months.
    """
    keyed = readings.where(F.col("timestamp").isNotNull()).select(
        station_key("station_id").alias("station_id"), parse_ts("timestamp").alias("ts")
    )
    span = keyed.agg(F.min(F.to_date("ts")).alias("lo"), F.max(F.to_date("ts")).alias("hi")).first()
    if span["lo"] is None:
        return readings.sparkSession.createDataFrame(
            [], "station_id string, month date, expected_hours bigint, reported_hours bigint, uptime_pct double"
        )
    lo, hi = F.lit(span["lo"]), F.lit(span["hi"])
    first = F.greatest(F.col("commissioned_on"), lo)
    last = F.least(F.coalesce(F.col("decommissioned_on"), hi), hi)
    months = stations.where(first <= last).select(
        "station_id",
        first.alias("first"),
        last.alias("last"),
        F.explode(F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    start = F.greatest(F.col("month"), F.col("first"))
    end = F.least(F.last_day("month"), F.col("last"))
    expected = months.select("station_id", "month", ((F.datediff(end, start) + 1) * 24).cast("long").alias("expected_hours"))
    in_service = keyed.join(stations.select("station_id", "commissioned_on", "decommissioned_on"), "station_id").where(
        (F.to_date("ts") >= F.col("commissioned_on"))
        & (F.col("decommissioned_on").isNull() | (F.to_date("ts") <= F.col("decommissioned_on")))
    )
    reported = (
        in_service.groupBy("station_id", F.trunc(F.to_date("ts"), "month").alias("month"), hour_start("ts").alias("h"))
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("station_id", "month")
        .agg(F.count(F.lit(1)).alias("reported_hours"))
    )
    joined = expected.join(reported, ["station_id", "month"], "left")
    return joined.select(
        "station_id",
        "month",
        "expected_hours",
        F.coalesce("reported_hours", F.lit(0)).alias("reported_hours"),
        (F.coalesce("reported_hours", F.lit(0)) * 100.0 / F.col("expected_hours")).alias("uptime_pct"),
    )


# Reference SQL (DuckDB) over ``readings`` and ``stations``: monthly station uptime.
STATION_UPTIME_MONTHLY_SQL = """
WITH k AS (
  SELECT upper(trim(station_id)) AS station_id, CAST("timestamp" AS TIMESTAMP) AS ts
  FROM readings WHERE "timestamp" IS NOT NULL
), span AS (SELECT min(CAST(ts AS DATE)) AS lo, max(CAST(ts AS DATE)) AS hi FROM k),
svc AS (
  SELECT s.station_id, greatest(s.commissioned_on, span.lo) AS first,
    least(coalesce(s.decommissioned_on, span.hi), span.hi) AS last
  FROM stations s, span
), m AS (
  SELECT station_id, first, last,
    unnest(generate_series(date_trunc('month', first), date_trunc('month', last), INTERVAL 1 MONTH)) AS month
  FROM svc WHERE first <= last
), e AS (
  SELECT station_id, CAST(month AS DATE) AS month,
    CAST((least(last_day(month), last) - greatest(CAST(month AS DATE), first) + 1) * 24 AS BIGINT) AS expected_hours
  FROM m
), r AS (
  SELECT k.station_id, CAST(date_trunc('month', ts) AS DATE) AS month,
    count(DISTINCT date_trunc('hour', ts)) AS reported_hours
  FROM k JOIN stations s ON k.station_id = s.station_id
  WHERE CAST(ts AS DATE) >= s.commissioned_on
    AND (s.decommissioned_on IS NULL OR CAST(ts AS DATE) <= s.decommissioned_on)
  GROUP BY ALL
)
SELECT e.station_id, e.month, e.expected_hours, coalesce(r.reported_hours, 0) AS reported_hours,
  coalesce(r.reported_hours, 0) * 100.0 / e.expected_hours AS uptime_pct
FROM e LEFT JOIN r USING (station_id, month)
"""
