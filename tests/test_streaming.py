"""Streaming jobs: restart from checkpoint, exactly-once sinks, dedup, windows and alerts."""

from __future__ import annotations

import datetime as dt

from compare import assert_same_rows, duckdb_rows
from pyspark.sql import functions as F

from aeris.schema import READINGS_SCHEMA
from aeris.streaming import readings as sr
from aeris.streaming import windows as hw


def _land(spark, readings, folder, chunks=4):
    """Write readings as consecutive delivery-day folders of one arrival-sorted file each."""
    days = sorted(r[0] for r in readings.select("extract_date").distinct().collect())
    size = max(1, -(-len(days) // chunks))
    for i in range(0, len(days), size):
        part = readings.where(F.col("extract_date").between(days[i], days[min(i + size, len(days)) - 1]))
        part.coalesce(1).sortWithinPartitions("received_at").write.parquet(f"{folder}/chunk_{i // size:05d}")
    return f"{folder}/chunk_*/*.parquet"


def _run_twice(start):
    """Run a query for a couple of micro-batches, stop it, and restart it to the end."""
    q = start()
    while q.isActive and len(q.recentProgress) < 2:
        q.awaitTermination(0.2)
    q.stop()
    q = start()
    q.awaitTermination()


def _sample(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/readings.parquet")


def test_ingest_survives_restart_exactly_once(spark, data_root, scratch):
    readings = _sample(spark, data_root)
    src = _land(spark, readings, f"{scratch}/landing")

    def start():
        stream = sr.read_readings_stream(spark, src, files_per_trigger=1)
        return sr.ingest(stream, f"{scratch}/raw", f"{scratch}/ckpt")

    _run_twice(start)
    _run_twice(start)
    got = spark.read.parquet(f"{scratch}/raw")
    assert got.count() == readings.count()
    assert got.exceptAll(readings).count() == 0 and readings.exceptAll(got).count() == 0


def test_dedup_keeps_one_copy_of_each_row(spark, data_root, scratch):
    readings = _sample(spark, data_root)
    doubled = readings.unionByName(readings.limit(50))
    src = _land(spark, doubled, f"{scratch}/landing")

    def start():
        stream = sr.read_readings_stream(spark, src, files_per_trigger=1)
        return sr.ingest_deduplicated(stream, f"{scratch}/raw", f"{scratch}/ckpt")

    _run_twice(start)
    got = spark.read.parquet(f"{scratch}/raw")
    distinct = readings.distinct()
    assert got.count() == distinct.count()
    assert got.exceptAll(distinct).count() == 0


def _windows_and_alerts(spark, src, scratch):
    """Run the windows job with a restart; returns its table and its checkpoint."""
    table, checkpoint = f"{scratch}/windows", f"{scratch}/ckpt"

    def start():
        stream = sr.read_readings_stream(spark, src, files_per_trigger=1)
        return hw.start_windows_and_alerts(stream, table, checkpoint)

    _run_twice(start)
    return table, checkpoint


def _alerts_by_hand(windows):
    """Alerts of a list of windows, station by station in order of time."""
    found, before = set(), {}
    for station, start, _, mean, *_ in sorted(windows, key=lambda w: w[:2]):
        # The index passes 150 where the mean passes 55.4.
        high = mean is not None and mean > 55.4
        if high and not before.get(station):
            found.add((station, start))
        before[station] = high
    return found


def test_windows_match_reference(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    src = _land(spark, _sample(spark, data_root), f"{scratch}/landing")
    out = _windows_and_alerts(spark, src, scratch)
    _, win = duckdb_rows(data_dir, hw.FINAL_WINDOWS_SQL)
    assert_same_rows([tuple(r) for r in hw.final_windows(spark, *out).collect()], win)
    # Most windows close while the stream runs; the state holds the others and one closed window a station.
    closed = spark.read.parquet(out[0]).count()
    held = spark.read.format("statestore").option("stateVarName", "hours").load(out[1])
    assert closed > len(win) / 2
    assert held.where("list_element.closed").count() <= held.select("key.station_id").distinct().count()
    assert closed + held.where("NOT list_element.closed").count() >= len(win)
    raised = [(r["station_id"], r["window_start"]) for r in hw.alerts(spark, *out).collect()]
    assert len(raised) == len(set(raised)) > 0
    assert set(raised) == _alerts_by_hand(win)


def test_late_rows_are_counted_not_averaged(spark, scratch):
    # Made-up deliveries: one on-time reading and one arriving three days late for the same hour.
    rows = [
        ("ST000001", "urban", "2025-11-01 10:00:00", 200.0, None, None, None, None, None, None, None,
         dt.date(2025, 11, 2), dt.datetime(2025, 11, 2, 6)),
        ("ST000001", "urban", "2025-11-01 10:30:00", 10.0, None, 5.0, None, None, None, None, None,
         dt.date(2025, 11, 4), dt.datetime(2025, 11, 4, 6)),
        ("ST000001", "urban", "2025-11-03 10:00:00", 20.0, None, None, None, None, None, None, None,
         dt.date(2025, 11, 4), dt.datetime(2025, 11, 4, 6)),
    ]
    df = spark.createDataFrame(rows, READINGS_SCHEMA)
    src = _land(spark, df, f"{scratch}/landing", chunks=2)
    out = _windows_and_alerts(spark, src, scratch)
    win = {r["window_start"].day: r for r in hw.final_windows(spark, *out).collect()}
    assert win[1]["readings"] == 1 and win[1]["avg_pm25"] == 200.0 and win[1]["avg_no2"] is None
    assert hw.late_row_count(spark, *out) == 1
    alerts = hw.alerts(spark, *out).collect()
    assert [(a["window_start"].day, a["health_category"]) for a in alerts] == [(1, "Very Unhealthy")]


def test_a_reading_dated_far_ahead_closes_no_other_window(spark, scratch):
    # Made-up deliveries: the first one holds a reading dated 2030, the second one an on-time reading of another station.
    def reading(station, time, pm25, day):
        return (station, "urban", time, pm25, *[None] * 7, dt.date(2025, 11, day), dt.datetime(2025, 11, day, 6))

    rows = [
        reading("ST000001", "2030-01-01 00:00:00", 10.0, 2),
        reading("ST000002", "2025-11-01 10:00:00", 20.0, 2),
        reading("ST000002", "2025-11-01 10:30:00", 40.0, 3),
        reading("ST000003", "2025-11-02 10:00:00", None, 3),
        reading(None, "2025-11-02 10:00:00", 1.0, 3),
        reading("ST000003", None, 1.0, 3),
    ]
    src = _land(spark, spark.createDataFrame(rows, READINGS_SCHEMA), f"{scratch}/landing", chunks=2)
    out = _windows_and_alerts(spark, src, scratch)
    got = {(r["station_id"], r["readings"], r["avg_pm25"]) for r in hw.final_windows(spark, *out).collect()}
    assert got == {("ST000001", 1, 10.0), ("ST000002", 2, 30.0), ("ST000003", 1, None)}


def test_rows_after_their_window_closed_still_count_once(spark, scratch):
    # Made-up deliveries that land in the wrong order: the newest one first, the others after their windows closed.
    for i, day in enumerate((20, 9, 1, 1)):
        row = ("ST000001", "urban", f"2025-11-{day:02d} 10:00:00", 90.0, *[None] * 7, dt.date(2025, 11, day), dt.datetime(2025, 11, day, 12))
        spark.createDataFrame([row], READINGS_SCHEMA).coalesce(1).write.parquet(f"{scratch}/landing/chunk_{i}")
    out = _windows_and_alerts(spark, f"{scratch}/landing/chunk_*/*.parquet", scratch)
    assert {(r["window_start"].day, r["readings"]) for r in hw.final_windows(spark, *out).collect()} == {(20, 1), (9, 1), (1, 2)}


def test_an_alert_is_raised_again_only_after_the_index_fell(spark, scratch):
    # Made-up hours of one station: high, high, no value, high, low, high; a week later (all closed by then) high twice.
    means = {(1, 1): 90.0, (1, 2): 80.0, (1, 3): None, (1, 4): 70.0, (1, 5): 10.0, (1, 6): 60.0, (8, 1): 99.0, (8, 2): 99.0}
    rows = [
        ("st000001 ", "urban", f"2025-11-{day:02d} {hour:02d}:15:00", pm25, *[None] * 7, dt.date(2025, 11, day + 1), dt.datetime(2025, 11, day + 1, 6))
        for (day, hour), pm25 in means.items()
    ]
    rows.append(("ST000001", "urban", "2025-11-20 01:00:00", 5.0, *[None] * 7, dt.date(2025, 11, 21), dt.datetime(2025, 11, 21, 6)))
    src = _land(spark, spark.createDataFrame(rows, READINGS_SCHEMA), f"{scratch}/landing", chunks=3)
    table, checkpoint = _windows_and_alerts(spark, src, scratch)
    for ended in (None, checkpoint):
        raised = {(r["window_start"].day, r["window_start"].hour) for r in hw.alerts(spark, table, ended).collect()}
        assert raised == {(1, 1), (1, 4), (1, 6)}


class _CountedState:
    """Stands in for a station's list state and timers, and counts how often the list is read and written."""

    def __init__(self):
        self.rows, self.timers, self.calls = [], set(), []
        self.registerTimer, self.deleteTimer = self.timers.add, self.timers.discard

    def getListState(self, name, schema):
        return self

    def get(self):
        self.calls.append("get")
        return iter(self.rows)

    def put(self, rows):
        self.calls.append("put")
        self.rows = rows


def test_new_readings_close_due_hours_in_one_pass_over_the_state():
    class Now:
        def __init__(self, hour):
            self.getCurrentWatermarkInMs = lambda: hour * hw.HOUR_MS

    def sums(hour, pm25):
        return hw.Hour(hour, 1, 0, pm25, 1, 0.0, 0, pm25)._asdict()

    closer, state = hw.WindowCloser(), _CountedState()
    closer.init(state)
    assert list(closer.handleInputRows(("ST000001",), iter([sums(10, 90.0), sums(11, 20.0)]), Now(0))) == []
    assert state.timers == {59 * hw.HOUR_MS + 1}
    state.calls.clear()
    closed = list(closer.handleInputRows(("ST000001",), iter([sums(11, 40.0), sums(100, 5.0)]), Now(61)))
    assert state.calls == ["get", "put"]
    assert [(r.hour, r.readings, r.pm25_sum, r.pm25_before) for r in closed] == [(10, 1, 90.0, None), (11, 2, 60.0, 90.0)]
    assert state.timers == {149 * hw.HOUR_MS + 1}
    assert [r.hour for r in closer.handleExpiredTimer(("ST000001",), Now(150), None)] == [100]


def test_hours_that_can_no_longer_change_are_never_stored():
    class Start:
        def getCurrentWatermarkInMs(self):
            return 0

    closer, state = hw.ListedWindowCloser(disorder_hours=1), _CountedState()
    closer.init(state)
    hours = [hw.Hour(hour, 1, 0, 20.0, 1, 0.0, 0, 20.0) for hour in (10, 11, 12)]
    newest = (12 + hw.LATENESS_HOURS + 1) * hw.HOUR_MS * 1000 + 1000
    row = dict(zip(hw.Hour._fields, map(list, zip(*hours)))) | {"newest": newest}
    (closed,) = closer.handleInputRows(("ST000001",), iter([row]), Start())
    assert (closed.station_id, closed.hour, closed.pm25_before) == ("ST000001", [10, 11], [None, 20.0])
    assert [(hour, done) for hour, *_, done in state.rows] == [(12, False), (11, True)]


def test_state_has_as_many_parts_as_cores(spark):
    keys = ["spark.sql.shuffle.partitions", "spark.sql.streaming.stateStore.providerClass"]
    before = [spark.conf.get(key) for key in keys]
    with sr.stored_state(spark):
        parts, store = (spark.conf.get(key) for key in keys)
        assert int(parts) == spark.sparkContext.defaultParallelism != int(before[0])
        assert store.endswith("RocksDBStateStoreProvider")
    assert [spark.conf.get(key) for key in keys] == before
