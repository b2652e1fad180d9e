"""Station geography: neighbours within a radius, local networks, city series.

Neighbour search avoids a cross join. Each station's position on the sphere is
placed in a 3-D grid of cubes whose edge is at least the chord of the search
radius, so two stations within the radius lie in the same or adjacent cubes.
Every station probes the 27 cubes around its own and meets the stations there
through an equi-join on the cube; the haversine distance then keeps the exact
pairs. Candidates per station are bounded by the station density within about
two radii, not by the size of the register.
"""

from __future__ import annotations

import functools
import itertools
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeris.functions import from_hour_index, hour_start, station_key
from aeris.operators.timeseries import hourly_pm25
from aeris.session import stored

EARTH_RADIUS_KM = 6371.0
NEIGHBOR_KM = 5.0
#: Search radii. The last one is over half the Earth's circumference and so reaches every station.
RINGS_KM = (5, 40, 320, 20016)


def haversine_km(lat1, lon1, lat2, lon2):
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _with_cube(stations: DataFrame, edge_km: float) -> DataFrame:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    xyz = {
        "cx": F.lit(EARTH_RADIUS_KM) * F.cos(lat) * F.cos(lon),
        "cy": F.lit(EARTH_RADIUS_KM) * F.cos(lat) * F.sin(lon),
        "cz": F.lit(EARTH_RADIUS_KM) * F.sin(lat),
    }
    return stations.select(
        "station_id",
        "latitude",
        "longitude",
        *[F.floor(v / edge_km).alias(k) for k, v in xyz.items()],
    )


def station_neighbors(stations: DataFrame, radius_km: float = NEIGHBOR_KM) -> DataFrame:
    """Unordered pairs of stations within ``radius_km``, with their distance."""
    return stations_within(stations, stations, radius_km).where(F.col("station_a") < F.col("station_b"))


def stations_within(homes: DataFrame, stations: DataFrame, radius_km: float) -> DataFrame:
    """For each of ``homes`` (station_a), the other stations within ``radius_km`` (station_b) and their distance."""
    chord = 2 * EARTH_RADIUS_KM * math.sin(radius_km / (2 * EARTH_RADIUS_KM))
    edge = max(chord, 1e-9) * 1.000001
    placed = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    offsets = F.array(
        *[
            F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"), F.lit(c).alias("dz"))
            for a, b, c in itertools.product((-1, 0, 1), repeat=3)
        ]
    )
    probe = _with_cube(homes.where(placed), edge).select(
        F.col("station_id").alias("station_a"),
        F.col("latitude").alias("lat_a"),
        F.col("longitude").alias("lon_a"),
        F.explode(offsets).alias("o"),
        "cx",
        "cy",
        "cz",
    ).select(
        "station_a",
        "lat_a",
        "lon_a",
        (F.col("cx") + F.col("o.dx")).alias("cx"),
        (F.col("cy") + F.col("o.dy")).alias("cy"),
        (F.col("cz") + F.col("o.dz")).alias("cz"),
    )
    other = _with_cube(stations.where(placed), edge).select(
        F.col("station_id").alias("station_b"),
        F.col("latitude").alias("lat_b"),
        F.col("longitude").alias("lon_b"),
        "cx",
        "cy",
        "cz",
    )
    pairs = probe.join(other, ["cx", "cy", "cz"]).where(F.col("station_a") != F.col("station_b"))
    dist = haversine_km("lat_a", "lon_a", "lat_b", "lon_b")
    return pairs.select("station_a", "station_b", dist.alias("distance_km")).where(
        F.col("distance_km") <= radius_km
    )


def nearest_stations(homes: DataFrame, stations: DataFrame, places: int) -> DataFrame:
    """For each of ``homes`` (k), its ``places`` nearest other stations (helper) in order of distance, then code.

    Only homes with too few stations around search the next, wider ring, so few ever look far. Distances count rounded.
    """
    found = []
    order = Window.partitionBy("k").orderBy("km", "helper")
    for radius in RINGS_KM:
        # A station just outside may round into this ring.
        pairs = stations_within(homes, stations, radius + 1e-5).select(
            F.col("station_a").alias("k"), F.col("station_b").alias("helper"), F.round("distance_km", 6).alias("km")
        )
        ranked = pairs.where(F.col("km") <= radius).withColumn("place", F.row_number().over(order))
        near = stored(ranked.where(F.col("place") <= places), "nearest-stations")
        if radius == RINGS_KM[-1]:
            found.append(near)
            break
        complete = near.where(F.col("place") == places).select("k")
        found.append(near.join(complete, "k", "left_semi"))
        homes = stored(homes.join(complete.withColumnRenamed("k", "station_id"), "station_id", "left_anti"), "lone-stations")
        if homes.isEmpty():
            break
    return stored(functools.reduce(DataFrame.unionByName, found), "nearest-stations")


def station_cells(stations: DataFrame, radius_km: float = NEIGHBOR_KM) -> DataFrame:
    """Stations (k) in cells so small that all stations of a cell are within ``radius_km`` of each other.

    A cell is named by its lowest station code. A station without a position is a cell of its own.
    """
    chord = 2 * EARTH_RADIUS_KM * math.sin(radius_km / (2 * EARTH_RADIUS_KM))
    lowest = F.min("station_id").over(Window.partitionBy("cx", "cy", "cz"))
    placed = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return _with_cube(stations, chord / math.sqrt(3) * 0.999999).select(
        F.col("station_id").alias("k"), F.when(placed, lowest).otherwise(F.col("station_id")).alias("cell")
    )


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    Min-label propagation with pointer jumping: each round a node takes the
    smallest label among itself and its neighbours, then the label of its
    label. Labels only decrease and stay inside the component, so at the fixed
    point every node carries the component minimum. The edge list is
    checkpointed once and the labels every round, so each round reads stored
    data and the plan stays one round deep.
    """
    both = (
        edges.select(F.col("src"), F.col("dst"))
        .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .checkpoint()
    )
    labels = nodes.select(F.col("id"), F.col("id").alias("label")).distinct().checkpoint()
    while True:
        msgs = both.join(labels.withColumnRenamed("id", "src"), "src").select(
            F.col("dst").alias("id"), "label"
        )
        proposed = labels.unionByName(msgs).groupBy("id").agg(F.min("label").alias("label"))
        jumped = (
            proposed.alias("p")
            .join(proposed.alias("q"), F.col("p.label") == F.col("q.id"), "left")
            .select(
                F.col("p.id").alias("id"),
                F.least(F.col("p.label"), F.coalesce(F.col("q.label"), F.col("p.label"))).alias("label"),
            )
            .checkpoint()
        )
        changed = (
            jumped.alias("n")
            .join(labels.alias("o"), "id")
            .where(F.col("n.label") != F.col("o.label"))
        )
        labels = jumped
        if changed.isEmpty():
            return labels


def neighbor_components(spark: SparkSession, stations: DataFrame, radius_km: float = NEIGHBOR_KM) -> DataFrame:
    """Local networks: components of the graph linking stations within ``radius_km``."""
    pairs = station_neighbors(stations, radius_km)
    labels = connected_components(
        spark,
        stations.select(F.col("station_id").alias("id")),
        pairs.select(F.col("station_a").alias("src"), F.col("station_b").alias("dst")),
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("station_id"), F.col("label").alias("component_id"), "component_size"
    )


def city_hourly_aqi(enriched: DataFrame, stations: DataFrame) -> DataFrame:
    """Per city and clock hour: stations reporting, readings, mean PM2.5 and index."""
    keyed = enriched.where(F.col("timestamp").isNotNull()).select(
        station_key("station_id").alias("station_id"),
        hour_start("timestamp").alias("hour_start"),
        "pm25",
        "aqi",
    )
    matched = keyed.join(stations.select("station_id", "city"), "station_id")
    return matched.groupBy("city", "hour_start").agg(
        F.count_distinct("station_id").alias("stations"),
        F.count(F.lit(1)).alias("readings"),
        F.avg("pm25").alias("avg_pm25"),
        F.avg("aqi").alias("avg_aqi"),
    )


# Reference SQL (DuckDB) over ``stations`` and ``readings``.
STATION_NEIGHBORS_SQL = """
WITH p AS (
  SELECT a.station_id AS station_a, b.station_id AS station_b,
    2 * 6371.0 * asin(least(1.0, sqrt(
      pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
      + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2)))) AS distance_km
  FROM stations a JOIN stations b ON a.station_id < b.station_id
)
SELECT * FROM p WHERE distance_km <= 5.0
"""


def neighbor_sensor_drift(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station and week (from Monday), the median ratio of its hourly PM2.5 to the mean of its neighbours.

    The values of a day travel along the edges of the station graph together, in one row. The rows of a week and a small
    area are gathered first, so that most of the values that meet at a station are added up before they are sent on.
    Hours without a value of the station, without one of any neighbour, or with a mean of 0 there are not compared.
    A week has at most 168 ratios.
    """
    pairs = stored(station_neighbors(stations), "neighbor-pairs")
    edges = pairs.select(F.col("station_a").alias("k"), F.col("station_b").alias("to")).unionByName(
        pairs.select(F.col("station_b").alias("k"), F.col("station_a").alias("to"))
    )
    days = stored(_pm25_days(hourly_pm25(readings).join(edges.select("k").distinct(), "k", "left_semi")), "pm25-days")
    around = _means_around(days, edges, stations)
    week = F.date_sub("date", F.weekday("date")).alias("week_start")
    ratios = F.array(*[F.when(F.col(f"n{i}") > 0, F.col(f"c{i}") / F.col(f"n{i}")) for i in range(24)])
    compared = days.join(around, ["k", "date"]).select("k", week, F.explode(ratios).alias("ratio")).where("ratio IS NOT NULL")
    weeks = compared.groupBy(F.col("k").alias("station_id"), "week_start")
    return weeks.agg(F.count(F.lit(1)).alias("hours_compared"), F.median("ratio").alias("median_ratio"))


def _pm25_days(hourly: DataFrame) -> DataFrame:
    """Hourly values as one row per station (k) and date, with columns c0 to c23."""
    dated = hourly.select("k", F.to_date(from_hour_index("h")).alias("date"), F.pmod("h", F.lit(24)).alias("hour"), "c")
    values = [F.max(F.when(F.col("hour") == i, F.col("c"))).alias(f"c{i}") for i in range(24)]
    # Dealt out first: rows of single hours are much smaller than partly filled days.
    return dated.repartition("k", "date").groupBy("k", "date").agg(*values)


def _means_around(days: DataFrame, edges: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station (k) and date, the mean of its neighbours' values in each hour, as columns n0 to n23."""
    cube = F.min(F.struct("cx", "cy", "cz")).alias("area")
    areas = _with_cube(stations, NEIGHBOR_KM).groupBy(F.col("station_id").alias("k")).agg(cube)
    near = edges.groupBy("k").agg(F.collect_list("to").alias("near")).join(areas, "k")
    gathered = days.join(near, "k").repartition("area", F.date_trunc("week", "date"))
    sent = gathered.select(F.explode("near").alias("k"), "date", *[f"c{i}" for i in range(24)])
    return sent.groupBy("k", "date").agg(*[F.avg(f"c{i}").alias(f"n{i}") for i in range(24)])
