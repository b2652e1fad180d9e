"""The station network as a whole: silent hours filled from nearby stations, and smog that spreads over stations."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeris.functions import from_hour_index
from aeris.operators.geo import connected_components, haversine_km, nearest_stations, station_cells, station_neighbors
from aeris.operators.timeseries import hourly_pm25
from aeris.session import stored

HELPERS = 3
#: How many of the nearest stations are looked at for helpers, first and then.
PLACES = (8, 64)
SMOG_PM25 = 55.4


def _registered_hours(readings: DataFrame, stations: DataFrame) -> DataFrame:
    return hourly_pm25(readings).join(stations.select(F.col("station_id").alias("k")), "k", "left_semi")


def _by_day(reports: DataFrame) -> DataFrame:
    """One row per station and day, its reports in a list of 24 hours."""
    hours = [F.max(F.when(F.pmod("h", F.lit(24)) == i, F.col("ratio"))) for i in range(24)]
    return reports.groupBy("helper", F.floor(F.col("h") / 24).alias("day")).agg(F.array(*hours).alias("ratios"))


def _summary(found: str) -> list[Column]:
    """Number, distance and mean ratio of the helpers in a list that is in order of distance."""
    total = F.aggregate(found, F.lit(0.0), lambda total, helper: total + helper["ratio"])
    return [F.size(found).alias("helpers"), F.element_at(found, -1)["km"].alias("farthest_km"), (total / F.size(found)).alias("ratio")]


def _among_nearest(wanted: DataFrame, days: DataFrame, stations: DataFrame, places: int) -> DataFrame:
    """Station-hours that have enough helpers among the station's ``places`` nearest others."""
    homes = stations.join(wanted.select(F.col("k").alias("station_id")).distinct(), "station_id", "left_semi")
    near = nearest_stations(homes, stations, places)
    asked = wanted.select("k", F.floor(F.col("h") / 24).alias("day")).distinct()
    # These tables are small as files, not in memory: no join may send them to every task.
    around = asked.join(near.hint("merge"), "k").join(days.hint("merge"), ["helper", "day"]).groupBy("k", "day")
    lists = around.agg(F.sort_array(F.collect_list(F.struct("place", "km", "ratios"))).alias("near"))

    def reporting(hour: Column) -> Column:
        there = F.slice(F.filter("near", lambda n: n["ratios"][hour].isNotNull()), 1, HELPERS)
        return F.transform(there, lambda n: F.struct(n["km"].alias("km"), n["ratios"][hour].alias("ratio")))

    hours = lists.select("k", "day", F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(23)), reporting)).alias("hour", "found"))
    return hours.where(F.size("found") == HELPERS).select("k", (F.col("day") * 24 + F.col("hour")).alias("h"), *_summary("found"))


def _among_all(wanted: DataFrame, reports: DataFrame, stations: DataFrame) -> DataFrame:
    """The helpers of station-hours in which hardly any station reported, sought among all reports of the hour."""
    placed = stations.where("latitude IS NOT NULL AND longitude IS NOT NULL")
    home = placed.select(F.col("station_id").alias("k"), F.col("latitude").alias("lat_a"), F.col("longitude").alias("lon_a"))
    other = placed.select(F.col("station_id").alias("helper"), F.col("latitude").alias("lat_b"), F.col("longitude").alias("lon_b"))
    pairs = wanted.join(home, "k").join(reports.join(other, "helper"), "h").where("k != helper")
    pairs = pairs.withColumn("km", F.round(haversine_km("lat_a", "lon_a", "lat_b", "lon_b"), 6))
    place = F.row_number().over(Window.partitionBy("k", "h").orderBy("km", "helper"))
    nearest = pairs.withColumn("place", place).where(F.col("place") <= HELPERS).groupBy("k", "h")
    return nearest.agg(F.sort_array(F.collect_list(F.struct("place", "km", "ratio"))).alias("found")).select("k", "h", *_summary("found"))


def nearest_reports(wanted: DataFrame, reports: DataFrame, stations: DataFrame) -> DataFrame:
    """For each wanted station and hour (k, h), the nearest `HELPERS` other stations with a report in that hour.

    ``reports`` has helper, h and ratio. Returns k, h, helpers, farthest_km and the mean ratio; station-hours that
    no other station can help have no row. Nearly all find their helpers among a few nearest stations, however many
    there are; only the others look at more, and at last at every report of the hour.
    """
    days = stored(_by_day(reports), "reports-by-day")
    found = []
    for places in PLACES:
        near = _among_nearest(wanted, days, stations, places)
        found.append(stored(near.join(wanted.hint("merge"), ["k", "h"], "left_semi"), "helped-hours"))
        wanted = stored(wanted.join(found[-1].hint("merge"), ["k", "h"], "left_anti"), "hours-without-help")
        if wanted.isEmpty():
            break
    else:
        found.append(stored(_among_all(wanted, reports, stations), "helped-hours"))
    return functools.reduce(DataFrame.unionByName, found)


def fill_silent_stations(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """PM2.5 for the hours in which a station was silent, from the nearest stations that reported.

    Each helper tells how far the hour lay above or below its own mean; the station's mean is scaled by the average
    of that. The error to expect is measured on the hours that the station did report, each left out of its mean.
    """
    hourly = stored(_registered_hours(readings, stations), "hourly-pm25")
    levels = hourly.groupBy("k").agg(F.sum("c").alias("total"), F.count("c").alias("n"), F.min("h").alias("lo"), F.max("h").alias("hi"))
    levels = stored(levels.withColumn("level", F.col("total") / F.col("n")), "station-levels")
    reports = hourly.join(levels.where("level > 0").select("k", "level"), "k").select(F.col("k").alias("helper"), "h", (F.col("c") / F.col("level")).alias("ratio"))
    hours = levels.select("k", F.explode(F.sequence("lo", "hi")).alias("h"))
    helped = nearest_reports(hours, reports, stations)
    known = hours.join(hourly.hint("merge"), ["k", "h"], "left").join(helped.hint("merge"), ["k", "h"], "left").join(levels.select("k", "total", "n", "level"), "k")
    known = stored(known, "known-and-silent-hours")
    others = F.try_divide(F.col("total") - F.col("c"), F.col("n") - 1)
    errors = known.groupBy("k").agg(F.avg(F.abs(F.col("c") - others * F.col("ratio"))).alias("typical_error"))
    return known.where("c IS NULL").join(errors, "k").select(
        F.col("k").alias("station_id"), from_hour_index("h").alias("hour_start"), F.coalesce("helpers", F.lit(0)).alias("helpers"),
        "farthest_km", (F.col("level") * F.col("ratio")).alias("pm25"), "typical_error",
    )


def _cell_links(polluted: DataFrame, stations: DataFrame) -> DataFrame:
    """Hours h in which a station of cell_a and a neighbour of it in cell_b were both polluted.

    A station's polluted hours are bits, 64 to a number, so a pair of neighbours costs one row for 64 hours. Of the
    hours that a pair shares without a break, the first one links both sides.
    """
    bits = F.bit_or(F.expr("shiftleft(1L, CAST(pmod(h, 64) AS INT))")).alias("bits")
    hours = stored(polluted.groupBy("k", "cell", F.floor(F.col("h") / 64).alias("block")).agg(bits), "polluted-hour-bits")
    one = hours.select(F.col("k").alias("station_a"), F.col("cell").alias("cell_a"), "block", F.col("bits").alias("bits_a"))
    other = hours.select(F.col("k").alias("station_b"), F.col("cell").alias("cell_b"), "block", F.col("bits").alias("bits_b"))
    pairs = stored(station_neighbors(stations).select("station_a", "station_b"), "neighbor-pairs")
    both = pairs.join(one, "station_a").join(other, ["station_b", "block"]).where("cell_a != cell_b")
    first = both.withColumn("both", F.expr("bits_a & bits_b")).withColumn("first", F.expr("both & ~shiftleft(both, 1)"))
    links = first.where("first != 0").groupBy("cell_a", "cell_b", "block").agg(F.bit_or("first").alias("first"))
    return links.select("cell_a", "cell_b", "block", "first", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit")).where(
        "shiftright(first, bit) & 1 = 1"
    ).select("cell_a", "cell_b", (F.col("block") * 64 + F.col("bit")).alias("h"))


def regional_smog_events(spark: SparkSession, readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Smog events: polluted hours joined over consecutive hours of a station and over neighbours in the same hour.

    All stations of a cell are neighbours, so its polluted hours join first, as long as a station goes on being
    polluted. The graph that is searched for events has one node for each such run, named by its first hour and cell.
    """
    hourly = _registered_hours(readings, stations).withColumn("c", F.round("c", 6)).where(F.col("c") > SMOG_PM25)
    goes_on = F.coalesce(F.lag("h").over(Window.partitionBy("k").orderBy("h")) == F.col("h") - 1, F.lit(False))
    polluted = stored(hourly.withColumn("goes_on", goes_on).join(station_cells(stations), "k"), "polluted-hours")
    cells = polluted.groupBy("cell", "h").agg(F.max("goes_on").alias("goes_on"))
    start = F.max(F.when(~F.col("goes_on"), F.col("h"))).over(Window.partitionBy("cell").orderBy("h"))
    runs = stored(cells.select("cell", "h", F.struct(start.alias("h"), F.col("cell")).alias("id")), "polluted-runs")
    links = _cell_links(polluted, stations)
    links = links.join(runs.select(F.col("cell").alias("cell_a"), "h", F.col("id").alias("src")), ["cell_a", "h"])
    links = links.join(runs.select(F.col("cell").alias("cell_b"), "h", F.col("id").alias("dst")), ["cell_b", "h"])
    labels = connected_components(spark, runs.select("id"), links.select("src", "dst").distinct())
    events = polluted.join(runs, ["cell", "h"]).join(labels, "id").groupBy("label").agg(
        F.min(F.struct("h", "k")).alias("first"), F.max("h").alias("last"), F.count_distinct("k").alias("stations"), F.count(F.lit(1)).alias("station_hours"),
        F.min(F.struct((-F.col("c")).alias("c"), F.col("h"), F.col("k"))).alias("peak"),
    )
    return events.select(
        F.col("first.k").alias("first_station"), from_hour_index("first.h").alias("event_start"), from_hour_index("last").alias("event_end"),
        "stations", "station_hours", (-F.col("peak.c")).alias("peak_pm25"), F.col("peak.k").alias("peak_station"),
    )
