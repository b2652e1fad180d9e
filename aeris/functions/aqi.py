"""Air quality index and health bands as Spark column expressions.

Breakpoints and bands are data: one builder turns any breakpoint table into a
``CASE WHEN`` chain that runs inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# PM2.5 breakpoints of the daily-run index: (hi, lo, base, rise, width).
# The index of a concentration p is base + (p - lo) * rise / width for the first
# band with p <= hi.
PM25_BANDS = [
    (12.0, 0.0, 0.0, 50.0, 12.0),
    (35.4, 12.0, 50.0, 50.0, 23.4),
    (55.4, 35.4, 100.0, 50.0, 20.0),
    (150.4, 55.4, 150.0, 50.0, 95.0),
    (250.4, 150.4, 200.0, 100.0, 100.0),
]
# Open top segment of the daily-run index: (lo, base, rise, width) above 250.4.
PM25_TOP = (250.4, 300.0, 100.0, 150.0)

# The scheduled-run index uses the first four bands and continues the fifth
# without an upper limit.
PM25_BANDS_SCHEDULED = PM25_BANDS[:4]
PM25_TOP_SCHEDULED = (150.4, 200.0, 100.0, 100.0)

# Health bands on the unrounded index: (upper bound inclusive, label, colour).
HEALTH_BANDS = [
    (50.0, "Good", "#00E400"),
    (100.0, "Moderate", "#FFFF00"),
    (150.0, "Unhealthy for Sensitive Groups", "#FF7E00"),
    (200.0, "Unhealthy", "#FF0000"),
    (300.0, "Very Unhealthy", "#8F3F97"),
]
# Label and colour above the last band, also used when the index is NULL.
HEALTH_TOP = ("Hazardous", "#7E0023")

CATEGORIES = [b[1] for b in HEALTH_BANDS] + [HEALTH_TOP[0]]

# Category sets used by the shares in the reports.
UNHEALTHY_ALL = ["Unhealthy", "Very Unhealthy", "Hazardous"]
UNHEALTHY_NOT_HAZARDOUS = ["Unhealthy", "Very Unhealthy"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rnd(c: Column | str, places: int) -> Column:
    """Round half away from zero on the decimal value, returning a double.

    Rounding the decimal form rather than the binary double makes 1.005 round
    to 1.01, as people read it, and gives the same answer in every engine.
    """
    return F.round(_col(c).cast("decimal(28,8)"), places).cast("double")


def aqi(
    c: Column | str,
    bands: Sequence[tuple[float, float, float, float, float]] = PM25_BANDS,
    top: tuple[float, float, float, float] = PM25_TOP,
) -> Column:
    """Continuous piecewise-linear index of a concentration column.

    Not rounded, floored or capped: a negative concentration gives a negative
    index, and NULL gives NULL.
    """
    p = _col(c)
    expr = None
    for hi, lo, base, rise, width in bands:
        value = F.lit(base) + (p - F.lit(lo)) * F.lit(rise) / F.lit(width)
        expr = F.when(p <= F.lit(hi), value) if expr is None else expr.when(p <= F.lit(hi), value)
    lo, base, rise, width = top
    top_value = F.lit(base) + (p - F.lit(lo)) * F.lit(rise) / F.lit(width)
    return expr.when(p.isNotNull(), top_value)


def aqi_zero_fill(c: Column | str) -> Column:
    """Scheduled-run index: a missing concentration counts as 0, top band open."""
    return aqi(F.coalesce(_col(c), F.lit(0.0)), PM25_BANDS_SCHEDULED, PM25_TOP_SCHEDULED)


def _band_label(c: Column | str, pick: int) -> Column:
    a = _col(c)
    expr = None
    for band in HEALTH_BANDS:
        cond = a <= F.lit(band[0])
        expr = F.when(cond, band[pick]) if expr is None else expr.when(cond, band[pick])
    return expr.otherwise(HEALTH_TOP[pick - 1])


def health_category(c: Column | str) -> Column:
    """One of six labels; a NULL index falls through to Hazardous."""
    return _band_label(c, 1)


def health_color(c: Column | str) -> Column:
    """Display colour of the health band; NULL index gives the Hazardous colour."""
    return _band_label(c, 2)


def share(condition: Column, total: Column | None = None) -> Column:
    """Percentage of rows meeting a condition: matching * 100 / all rows."""
    denominator = F.count(F.lit(1)) if total is None else total
    return F.count_if(condition) * F.lit(100.0) / denominator
