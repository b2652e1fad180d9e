"""Zone-free time helpers for reading timestamps.

Readings carry wall-clock text without a zone. Everything here works on
``timestamp_ntz`` with date parts and day-time intervals only, so results never
depend on the session time zone and a daylight-saving gap moves nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_DATE = "1970-01-01"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ts(c: Column | str) -> Column:
    """Text ``YYYY-MM-DD HH:MM:SS`` to a zone-less date-time; bad text raises."""
    return _col(c).cast("timestamp_ntz")


def hour_start(ts: Column | str) -> Column:
    """The clock hour a zone-less date-time falls in."""
    t = _col(ts)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )


def hour_index(ts: Column | str) -> Column:
    """Whole hours since 1970-01-01 00:00 wall-clock time."""
    t = _col(ts)
    return F.datediff(F.to_date(t), F.lit(EPOCH_DATE)).cast("long") * 24 + F.hour(t)


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00 wall-clock time (no zone applied)."""
    t = _col(ts)
    return (
        F.datediff(F.to_date(t), F.lit(EPOCH_DATE)).cast("long") * 86400
        + F.hour(t) * 3600
        + F.minute(t) * 60
        + F.second(t)
    )


def from_hour_index(idx: Column | str) -> Column:
    """Inverse of :func:`hour_index`: the clock hour as ``timestamp_ntz``."""
    i = _col(idx)
    return F.lit(EPOCH_DATE).cast("timestamp_ntz") + F.make_dt_interval(
        F.floor(i / 24).cast("int"), (i % 24).cast("int")
    )


def day_of_week(ts: Column | str) -> Column:
    """Day of week with Sunday as 0 and Saturday as 6."""
    return (F.dayofweek(_col(ts)) - 1).cast("long")


_MICROS_PER_DAY = 86_400_000_000


def as_utc_instant(ts: Column | str) -> Column:
    """The instant whose UTC wall clock equals a zone-less date-time (no session zone).

    Streaming watermarks need ``TIMESTAMP`` columns; this maps wall-clock time
    to one without any daylight-saving shift.
    """
    t = _col(ts)
    micros = (
        F.datediff(F.to_date(t), F.lit(EPOCH_DATE)).cast("long") * _MICROS_PER_DAY
        + (F.hour(t) * 3600 + F.minute(t) * 60).cast("long") * 1_000_000
        + (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("long")
    )
    return F.timestamp_micros(micros)
