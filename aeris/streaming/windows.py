"""Hourly windows and alerts over a stream of readings, kept in Spark's own streaming state.

A reading counts for its station's clock hour if it arrives at most 48 hours
after the hour ends, judged from its own ``received_at``. Windows close by arrival
times too: the watermark follows ``received_at``, and each station has a timer for
the window that closes next. The readings' own times move nothing, so a reading
dated years ahead closes no other window. What a closed window held leaves the state.
A station's newest arrival closes its earlier hours at once, so only the hours that
can still change are ever stored.

Closed windows go to one table through the exactly-once file sink, split by
whether they raise an alert, so no restart repeats or loses either. Readings are
added up per station and hour where they are read, before the shuffle: a station
that sends most readings costs its task a few values per hour. The hours of a
station travel together, as lists in one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from aeris.functions import aqi, as_utc_instant, from_hour_index, health_category, hour_index, parse_ts, station_key
from aeris.streaming.readings import run_stream, stored_state

LATENESS_HOURS = 48
ALERT_AQI = 150.0
HOUR_MS = 3_600_000


class Hour(NamedTuple):
    """What is known of one station's clock hour. ``hour`` counts from 1970, ``late_rows`` arrived too late to count."""

    hour: int
    readings: int
    late_rows: int
    pm25_sum: float
    pm25_count: int
    no2_sum: float
    no2_count: int
    max_pm25: float | None

    def add(self, other: Hour) -> Hour:
        peaks = [p for p in (self.max_pm25, other.max_pm25) if p is not None]
        return Hour(self.hour, *(a + b for a, b in zip(self[1:-1], other[1:-1])), max(peaks, default=None))


SUMS = Hour._fields[1:-1]
HOUR_SCHEMA = (
    "hour long, readings long, late_rows long, pm25_sum double, pm25_count long, no2_sum double, no2_count long, max_pm25 double"
)
# The newest closed window of a station stays in its state: the next one's alert depends on it.
STATE_SCHEMA = f"{HOUR_SCHEMA}, closed boolean"
CLOSED_SCHEMA = f"{HOUR_SCHEMA}, judged boolean, pm25_before double"
#: Readings that a task adds up at a time.
ROWS_AT_ONCE = 500_000


def _as_lists(schema: str) -> str:
    """The schema of one row per station that holds a list of each column."""
    return "station_id string, " + ", ".join("{} array<{}>".format(*column.split()) for column in schema.split(", "))


def _add_up(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per station, with lists of its hours' sums and the newest arrival."""
    totals = [(name, "sum") for name in SUMS] + [("max_pm25", "max"), ("arrival", "max")]
    hours = pa.Table.from_batches(batches).group_by(["station_id", "hour"], use_threads=False).aggregate(totals)
    hours = hours.select(["station_id", "hour", *(f"{a}_{b}" for a, b in totals)]).rename_columns(["station_id", *Hour._fields, "arrival"])
    lists = [(name, "list") for name in Hour._fields] + [("arrival", "max")]
    stations = hours.group_by("station_id", use_threads=False).aggregate(lists)
    names = ["station_id", *(f"{a}_{b}" for a, b in lists)]
    yield from stations.select(names).rename_columns(["station_id", *Hour._fields, "arrival"]).to_batches()


def _add_up_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting, rows = [], 0
    for batch in batches:
        waiting.append(batch)
        rows += batch.num_rows
        if rows >= ROWS_AT_ONCE:
            yield from _add_up(waiting)
            waiting, rows = [], 0
    if waiting:
        yield from _add_up(waiting)


def hourly_sums(readings: DataFrame, lateness_hours: int = LATENESS_HOURS) -> DataFrame:
    """Partial sums per station and clock hour, as lists in any number of rows per station.

    Each row has the newest ``arrival`` of its readings, in microseconds.
    Readings without station or time are left out. Those that arrive more than
    ``lateness_hours`` after their window's end, or without an arrival time, are only counted, as late.
    """
    time = parse_ts("timestamp")
    closes = from_hour_index(hour_index(time) + lateness_hours + 1)
    on_time = F.coalesce(F.col("received_at") <= closes, F.lit(False))

    def counted(value: str) -> Column:
        return F.when(on_time, F.col(value))

    rows = readings.select(
        station_key("station_id").alias("station_id"),
        hour_index(time).alias("hour"),
        on_time.cast("long").alias("readings"),
        (~on_time).cast("long").alias("late_rows"),
        F.coalesce(counted("pm25"), F.lit(0.0)).alias("pm25_sum"),
        counted("pm25").isNotNull().cast("long").alias("pm25_count"),
        F.coalesce(counted("no2"), F.lit(0.0)).alias("no2_sum"),
        counted("no2").isNotNull().cast("long").alias("no2_count"),
        counted("pm25").alias("max_pm25"),
        F.unix_micros(as_utc_instant("received_at")).alias("arrival"),
    ).where(F.col("station_id").isNotNull() & F.col("hour").isNotNull())
    return rows.mapInArrow(_add_up_batches, f"{_as_lists(HOUR_SCHEMA)}, arrival long")


class WindowCloser(StatefulProcessor):
    """Keeps a station's open hours and hands each one out once the watermark has passed its closing time."""

    def __init__(self, lateness_hours: int = LATENESS_HOURS):
        self.lateness_hours = lateness_hours

    def init(self, handle) -> None:
        self.handle = handle
        self.hours = handle.getListState("hours", STATE_SCHEMA)

    def _closes(self, hour: int) -> int:
        """When the watermark has passed the last arrival that counts for an hour, in milliseconds."""
        return (hour + 1 + self.lateness_hours) * HOUR_MS + 1

    def _read(self) -> tuple[dict[int, Hour], Hour | None]:
        """The open hours, and the newest closed one."""
        still_open, newest = {}, None
        for *hour, closed in self.hours.get():
            if closed:
                newest = Hour(*hour)
            else:
                still_open[hour[0]] = Hour(*hour)
        return still_open, newest

    def _write(self, still_open: dict[int, Hour], newest: Hour | None) -> None:
        rows = [(*hour, False) for hour in still_open.values()] + ([(*newest, True)] if newest else [])
        if rows:
            self.hours.put(rows)
        else:
            self.hours.clear()

    def _close_due(self, key, parts: list[Hour], watermark: int) -> tuple[list[Row], int | None]:
        """Add ``parts`` to a station's hours and take out those that are due.

        The hours are read and written once: each one passes through Python, which costs far more than adding it up.
        Also returns the hour that was to close next before.
        """
        still_open, newest = self._read()
        next_hour = min(still_open, default=None)
        for part in parts:
            still_open[part.hour] = still_open[part.hour].add(part) if part.hour in still_open else part
        closed = []
        for hour in sorted(hour for hour in still_open if self._closes(hour) <= watermark):
            window = still_open.pop(hour)
            judged = window.readings > 0 and (newest is None or hour > newest.hour)
            before = newest.pm25_sum / newest.pm25_count if newest and newest.pm25_count else None
            closed.append(Row(station_id=key[0], **window._asdict(), judged=judged, pm25_before=before))
            newest = window if judged else newest
        if parts or closed:
            self._write(still_open, newest)
        coming = min(still_open, default=None)
        if coming is not None and coming != next_hour:
            self.handle.registerTimer(self._closes(coming))
        return closed, next_hour

    def _take_in(self, key, parts: list[Hour], watermark: int) -> list[Row]:
        closed, next_hour = self._close_due(key, parts, watermark)
        if next_hour is not None and self._closes(next_hour) <= watermark:
            # Its hour has just been closed.
            self.handle.deleteTimer(self._closes(next_hour))
        return closed

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        parts = [Hour(*(row[name] for name in Hour._fields)) for row in rows]
        return iter(self._take_in(key, parts, timerValues.getCurrentWatermarkInMs()))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        return iter(self._close_due(key, [], timerValues.getCurrentWatermarkInMs())[0])

    def close(self) -> None:
        pass


class ListedWindowCloser(WindowCloser):
    """Takes a station's hours as lists, hands them out as lists, and closes what the station's newest arrival allows.

    A micro-batch brings all of its readings of a station at once. Later ones arrive at most ``disorder_hours`` before
    the newest of them, so hours that close earlier are complete and need not be stored until the watermark has moved.
    """

    def __init__(self, lateness_hours: int = LATENESS_HOURS, disorder_hours: int = 0):
        super().__init__(lateness_hours)
        self.disorder_hours = disorder_hours

    def _listed(self, key, closed: list[Row]) -> Iterator[Row]:
        if closed:
            names = closed[0].__fields__[1:]
            yield Row(station_id=key[0], **dict(zip(names, map(list, list(zip(*closed))[1:]))))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        parts, watermark = [], timerValues.getCurrentWatermarkInMs()
        for row in rows:
            parts += map(Hour, *(row[name] for name in Hour._fields))
            if row["newest"] is not None:
                watermark = max(watermark, row["newest"] // 1000 - self.disorder_hours * HOUR_MS)
        return self._listed(key, self._take_in(key, parts, watermark))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        return self._listed(key, list(super().handleExpiredTimer(key, timerValues, expiredTimerInfo)))


def _mean(name: str) -> Column:
    return F.try_divide(f"{name}_sum", f"{name}_count")


def _with_alert(windows: DataFrame, threshold: float) -> DataFrame:
    """Mark windows whose index is above the threshold while the station's window before was not, or had no index."""
    was_below = F.coalesce(aqi("pm25_before") <= threshold, F.lit(True))
    alert = F.col("judged") & F.coalesce(aqi(_mean("pm25")) > threshold, F.lit(False)) & was_below
    return windows.withColumn("alert", alert).drop("judged", "pm25_before")


def close_windows(
    stream: DataFrame, lateness_hours: int = LATENESS_HOURS, threshold: float = ALERT_AQI, disorder_hours: int = 0
) -> DataFrame:
    """The stream of closed hourly windows, with ``alert`` where one raises an alert.

    ``disorder_hours`` is the longest time by which readings come out of arrival order.
    """
    sums = hourly_sums(stream, lateness_hours).withColumn("newest", F.col("arrival")).withColumn("arrival", F.timestamp_micros("arrival"))
    # Without the arrival column Spark drops no row as late: lateness is judged above, for each reading.
    timed = sums.withWatermark("arrival", f"{disorder_hours} hours").drop("arrival")
    closer = ListedWindowCloser(lateness_hours, disorder_hours)
    closed = timed.groupBy("station_id").transformWithState(closer, _as_lists(CLOSED_SCHEMA), "Append", "EventTime")
    windows = closed.select("station_id", F.inline(F.arrays_zip(*closed.columns[1:])))
    return _with_alert(windows, threshold)


def start_windows_and_alerts(
    stream: DataFrame, table: str, checkpoint: str, available_now: bool = True, disorder_hours: int = 0
) -> StreamingQuery:
    """Append each hourly window to ``table`` once it is closed."""
    with stored_state(stream.sparkSession):
        writer = close_windows(stream, disorder_hours=disorder_hours).writeStream.format("parquet").partitionBy("alert")
        return run_stream(writer.option("path", table).option("checkpointLocation", checkpoint), available_now)


def _windows(spark: SparkSession, table: str, ended: str | None) -> DataFrame:
    """Closed windows; with the checkpoint of a stream whose input has ended, also those it left open."""
    closed = spark.read.schema(f"station_id string, {HOUR_SCHEMA}, alert boolean").parquet(table)
    if ended is None:
        return closed
    state = spark.read.format("statestore").option("stateVarName", "hours").load(ended)
    hours = state.select("key.station_id", "list_element.*")
    station = Window.partitionBy("station_id")
    earlier = station.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    newest_closed = F.max(F.when(F.col("closed"), F.col("hour"))).over(station)
    mean_before = F.last(F.when(F.col("readings") > 0, F.struct(_mean("pm25").alias("pm25"))), ignorenulls=True).over(earlier)
    judged = (F.col("readings") > 0) & F.coalesce(F.col("hour") > newest_closed, F.lit(True))
    still_open = hours.withColumns({"judged": judged, "pm25_before": mean_before["pm25"]}).where("NOT closed").drop("closed")
    return closed.unionByName(_with_alert(still_open, ALERT_AQI))


def final_windows(spark: SparkSession, table: str, ended: str | None = None) -> DataFrame:
    """The hourly windows with at least one counted row, each once.

    ``ended`` is the checkpoint of a stream whose input has ended: every window is final then, the open ones too.
    A reading that came later than ``disorder_hours`` promised, after its window had closed, is still in the result.
    """
    sums = [F.sum(name).alias(name) for name in SUMS]
    whole = _windows(spark, table, ended).groupBy("station_id", "hour").agg(*sums, F.max("max_pm25").alias("max_pm25"))
    return whole.where("readings > 0").select(
        "station_id",
        from_hour_index("hour").alias("window_start"),
        "readings",
        _mean("pm25").alias("avg_pm25"),
        "max_pm25",
        _mean("no2").alias("avg_no2"),
    )


def late_row_count(spark: SparkSession, table: str, ended: str | None = None) -> int:
    """Rows that arrived too late to count."""
    return int(_windows(spark, table, ended).agg(F.sum("late_rows")).first()[0] or 0)


def alerts(spark: SparkSession, table: str, ended: str | None = None) -> DataFrame:
    """One row for each time a station's index rose above the threshold; ``ended`` as in :func:`final_windows`."""
    raised = _windows(spark, table, ended).where("alert")
    index = aqi(_mean("pm25"))
    return raised.select(
        "station_id", from_hour_index("hour").alias("window_start"), index.alias("aqi"), health_category(index).alias("health_category")
    )


# Reference SQL (DuckDB) over ``readings``: what the windows hold once all input is consumed.
FINAL_WINDOWS_SQL = """
WITH r AS (
  SELECT upper(trim(station_id)) AS k, CAST("timestamp" AS TIMESTAMP) AS ts, pm25, no2, received_at
  FROM readings WHERE upper(trim(station_id)) IS NOT NULL AND "timestamp" IS NOT NULL
), c AS (
  SELECT k, date_trunc('hour', ts) AS ws, pm25, no2 FROM r
  WHERE received_at <= date_trunc('hour', ts) + INTERVAL 49 HOUR
)
SELECT k AS station_id, ws AS window_start, count(*) AS readings, avg(pm25) AS avg_pm25,
  max(pm25) AS max_pm25, avg(no2) AS avg_no2
FROM c GROUP BY ALL
"""
