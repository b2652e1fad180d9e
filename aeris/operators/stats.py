"""Per-station and per-type statistics: percentiles, sketches, clipping, correlation.

Exact percentiles rank (value, count) pairs that were first counted per
station with a partial aggregate; the ranking is spread over range-partitioned
slices, so even a station with a third of all rows and as many distinct values
never lands in one task. Approximate answers use mergeable sketches (quantile summaries
and HyperLogLog++), which combine map-side like any other aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeris.functions import parse_ts, station_key, type_key
from aeris.session import stored

PERCENTILES = [0.5, 0.9, 0.98]
QUARTILES = [0.25, 0.5, 0.75, 0.99]
CORRELATED = ["pm10", "no2", "o3", "co", "temperature", "humidity"]


def _value_counts(readings: DataFrame, key, value: str = "pm25") -> DataFrame:
    return (
        readings.select(key.alias("k"), F.col(value).alias("v"))
        .where(F.col("k").isNotNull() & F.col("v").isNotNull())
        .groupBy("k", "v")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def exact_percentiles(vc: DataFrame, percentiles: list[float], slices: int | None = None) -> DataFrame:
    """Exact, linearly interpolated percentiles per key from (k, v, n) value counts.

    With the n values of a key in ascending order (positions 0..N-1), the
    percentile p is the value at position (N-1)*p, interpolated between its
    neighbours. Ranks are computed without gathering a key in one task: the
    counts are range-partitioned by (key, value), so a key with many distinct
    values spreads over many slices; each slice's total is prefix-summed per
    key (at most one row per slice), running counts are taken within slices,
    and the two neighbours of each position are picked by a partial aggregate.
    The sliced table is checkpointed so every branch sees the same slices.
    """
    n_slices = slices or int(vc.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = (
        vc.repartitionByRange(n_slices, "k", "v")
        .withColumn("slice", F.spark_partition_id())
        .checkpoint()
    )
    totals = sliced.groupBy("k", "slice").agg(F.sum("n").alias("slice_n"))
    by_slice = Window.partitionBy("k").orderBy("slice")
    offsets = totals.select(
        "k",
        "slice",
        (F.sum("slice_n").over(by_slice) - F.col("slice_n")).alias("offset"),
        F.sum("slice_n").over(Window.partitionBy("k")).alias("total"),
    )
    in_slice = Window.partitionBy("k", "slice").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = sliced.withColumn("upto", F.sum("n").over(in_slice)).join(offsets, ["k", "slice"])
    before = F.col("offset") + F.col("upto") - F.col("n")
    upto = F.col("offset") + F.col("upto")
    picks = []
    for i, p in enumerate(percentiles):
        pos = (F.col("total") - 1) * p
        lo, hi = F.floor(pos), F.ceil(pos)
        picks.append(F.max(F.when((before <= lo) & (lo < upto), F.col("v"))).alias(f"lo{i}"))
        picks.append(F.max(F.when((before <= hi) & (hi < upto), F.col("v"))).alias(f"hi{i}"))
    chosen = ranked.groupBy("k").agg(F.first("total").alias("total"), *picks)
    out = [F.col("k"), F.col("total")]
    for i, p in enumerate(percentiles):
        pos = (F.col("total") - 1) * p
        frac = pos - F.floor(pos)
        out.append((F.col(f"lo{i}") + frac * (F.col(f"hi{i}") - F.col(f"lo{i}"))).alias(f"p{i}"))
    return chosen.select(*out)


def station_pm25_percentiles(readings: DataFrame) -> DataFrame:
    """Exact median, 90th and 98th percentile of raw PM2.5 per station (linear interpolation)."""
    vc = _value_counts(readings, station_key("station_id"))
    pct = exact_percentiles(vc, PERCENTILES)
    return pct.select(
        F.col("k").alias("station_id"),
        F.col("total").alias("readings"),
        F.col("p0").alias("p50"),
        F.col("p1").alias("p90"),
        F.col("p2").alias("p98"),
    )


def approx_pm25_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate PM2.5 quartiles and 99th percentile per normalised station type.

    ``accuracy`` 10000 bounds the rank error by 1/10000 of the group size.
    """
    base = readings.select(type_key("station_type").alias("station_type"), "pm25").where(
        F.col("pm25").isNotNull()
    )
    agg = base.groupBy("station_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("pm25", QUARTILES, accuracy).alias("q"),
    )
    return agg.select(
        "station_type",
        "n",
        *[F.col("q")[i].alias(name) for i, name in enumerate(["q25", "q50", "q75", "q99"])],
    )


def approx_daily_station_count(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: exact reading count and HyperLogLog++ distinct station count."""
    base = readings.where(F.col("timestamp").isNotNull()).select(
        F.to_date(parse_ts("timestamp")).alias("date"), station_key("station_id").alias("k")
    )
    return base.groupBy("date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct("k", rsd).alias("stations"),
    )


def pollutant_correlations(readings: DataFrame) -> DataFrame:
    """Pearson correlation of PM2.5 with six other measures per station.

    NULL when fewer than two complete pairs exist or either side is constant.
    """
    keyed = readings.select(station_key("station_id").alias("station_id"), "pm25", *CORRELATED).where(
        F.col("station_id").isNotNull()
    )
    aggs = []
    for m in CORRELATED:
        # Moments over complete pairs only; ANSI-safe division gives NULL for
        # a single pair or a constant side instead of failing the job.
        pair = F.col("pm25").isNotNull() & F.col(m).isNotNull()
        x = F.when(pair, F.col("pm25"))
        y = F.when(pair, F.col(m))
        r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
        aggs.append(r.alias(f"corr_{m}"))
    return keyed.groupBy("station_id").agg(*aggs)


def _unless_done(name: str, value):
    """Keep a finished station's column, otherwise take the new value."""
    return F.when(F.col("done"), F.col(name)).otherwise(value).alias(name)


def sigma_clipped_station_means(
    spark: SparkSession, readings: DataFrame, sigmas: float = 3.0
) -> DataFrame:
    """Robust PM2.5 mean per station by repeated ``sigmas``-sigma clipping.

    Each round recomputes mean and population deviation of the kept values and
    removes those farther than ``sigmas`` deviations, until a round removes
    nothing. The work runs on a (station, value, count) table, which is much
    smaller than the readings and is written once to the checkpoint folder;
    each round is one aggregate over it joined to the per-station state, and the
    state is written every round, so the plan never grows and the small state
    goes to the values instead of all values being shuffled to it. The loop ends
    when every station has converged; each unfinished round removes at least one
    value, so it always terminates.
    """
    vc = stored(_value_counts(readings, station_key("station_id")), "value-counts")
    first = vc.groupBy("k").agg(
        F.sum("n").alias("n_initial"),
        (F.sum(F.col("v") * F.col("n")) / F.sum("n")).alias("shift"),
    )
    start = first.select(
        "k",
        "n_initial",
        "shift",
        F.lit(None).cast("double").alias("lo"),
        F.lit(None).cast("double").alias("hi"),
        F.lit(0).alias("rounds"),
        F.lit(False).alias("done"),
        F.col("n_initial").alias("n_kept"),
        F.lit(None).cast("double").alias("mean"),
        F.lit(None).cast("double").alias("sd"),
    )
    state = stored(start, "clipped-stations")
    while True:
        active = state.where(~F.col("done"))
        kept = vc.join(active.select("k", "lo", "hi", "shift"), "k").where(
            (F.col("lo").isNull() | (F.col("v") >= F.col("lo")))
            & (F.col("hi").isNull() | (F.col("v") <= F.col("hi")))
        )
        d = F.col("v") - F.col("shift")
        moments = kept.groupBy("k").agg(
            F.sum("n").alias("cnt"),
            F.sum(d * F.col("n")).alias("s1"),
            F.sum(d * d * F.col("n")).alias("s2"),
            F.first("shift").alias("sh"),
        )
        mean = F.col("sh") + F.col("s1") / F.col("cnt")
        var = F.greatest(
            (F.col("s2") - F.col("s1") * F.col("s1") / F.col("cnt")) / F.col("cnt"), F.lit(0.0)
        )
        stats = moments.select(
            "k",
            F.col("cnt").alias("c_kept"),
            mean.alias("m"),
            F.sqrt(var).alias("s"),
        )
        # A station is done once a round removes nothing: the values inside the
        # previous round's bounds are exactly the values kept before it.
        # A round that keeps nothing (possible only through rounding) also ends it.
        finished = F.col("c_kept").isNull() | (
            F.col("lo").isNotNull() & (F.col("c_kept") == F.col("n_kept"))
        )
        updated = state.join(stats, "k", "left").select(
            "k",
            "n_initial",
            _unless_done("shift", F.col("m")),
            _unless_done("lo", F.col("m") - sigmas * F.col("s")),
            _unless_done("hi", F.col("m") + sigmas * F.col("s")),
            _unless_done("rounds", F.when(finished, F.col("rounds")).otherwise(F.col("rounds") + 1)),
            (F.col("done") | finished).alias("done"),
            _unless_done("n_kept", F.coalesce(F.col("c_kept"), F.col("n_kept"))),
            _unless_done("mean", F.coalesce(F.col("m"), F.col("mean"))),
            _unless_done("sd", F.coalesce(F.col("s"), F.col("sd"))),
        )
        state = stored(updated, "clipped-stations")
        if state.where(~F.col("done")).isEmpty():
            break
    return state.select(
        F.col("k").alias("station_id"),
        "n_initial",
        "n_kept",
        F.col("rounds").cast("int").alias("rounds"),
        F.col("mean").alias("clipped_mean"),
        F.col("sd").alias("clipped_sd"),
    )


STATION_PM25_PERCENTILES_SQL = """
WITH q AS (
  SELECT upper(trim(station_id)) AS station_id, count(*) AS readings,
    quantile_cont(pm25, [0.5, 0.9, 0.98]) AS p
  FROM readings WHERE upper(trim(station_id)) IS NOT NULL AND pm25 IS NOT NULL GROUP BY 1
)
SELECT station_id, readings, p[1] AS p50, p[2] AS p90, p[3] AS p98 FROM q
"""

POLLUTANT_CORRELATIONS_SQL = "SELECT upper(trim(station_id)) AS station_id, " + ", ".join(
    f"CASE WHEN regr_count(pm25, {m}) < 2 OR var_pop(pm25) FILTER (WHERE {m} IS NOT NULL) = 0 "
    f"OR var_pop({m}) FILTER (WHERE pm25 IS NOT NULL) = 0 THEN NULL ELSE corr(pm25, {m}) END AS corr_{m}"
    for m in CORRELATED
) + " FROM readings WHERE upper(trim(station_id)) IS NOT NULL GROUP BY 1"
