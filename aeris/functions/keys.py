"""Normalised keys for dirty delivered codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def station_key(c: Column | str = "station_id") -> Column:
    """Station code with surrounding spaces removed and upper-cased; NULL stays NULL."""
    return F.upper(F.trim(_col(c)))


def type_key(c: Column | str = "station_type") -> Column:
    """Station type with surrounding spaces removed and lower-cased."""
    return F.lower(F.trim(_col(c)))
