"""Results stay right when one station holds about a third of all rows."""

from __future__ import annotations

import pytest
from compare import assert_matches_sql
from pyspark.sql import functions as F

from aeris.operators import stats as st
from aeris.operators import timeseries as ts
from aeris.plans import jobs

CASES = {
    "reporting_gaps": (jobs.reporting_gaps, ts.REPORTING_GAPS_SQL),
    "flatline_sensors": (jobs.flatline_sensors, ts.FLATLINE_SENSORS_SQL),
    "daily_completeness": (jobs.daily_completeness, ts.DAILY_COMPLETENESS_SQL),
    "station_pm25_percentiles": (jobs.station_pm25_percentiles, st.STATION_PM25_PERCENTILES_SQL),
}


@pytest.fixture(scope="module")
def skewed(spark, sf01, tmp_path_factory):
    """The readings with the central site's rows copied four more times at shifted seconds."""
    folder = str(tmp_path_factory.mktemp("skewed"))
    readings = spark.read.parquet(f"{sf01}/readings.parquet")
    hot = readings.where(F.col("station_id") == "ST000001")
    copies = [
        hot.withColumn(
            "timestamp",
            F.concat(F.substring("timestamp", 1, 17), F.format_string("%02d", F.lit(10 * i))),
        )
        for i in range(1, 5)
    ]
    amplified = readings
    for c in copies:
        amplified = amplified.unionByName(c)
    amplified.write.parquet(f"{folder}/readings.parquet")
    spark.read.parquet(f"{sf01}/stations.parquet").write.parquet(f"{folder}/stations.parquet")
    share = spark.read.parquet(f"{folder}/readings.parquet").agg(
        F.avg((F.col("station_id") == "ST000001").cast("double"))
    ).first()[0]
    assert share > 0.3
    return folder


@pytest.mark.parametrize("name", sorted(CASES))
def test_hot_station_results(spark, skewed, name):
    job, sql = CASES[name]
    assert_matches_sql(job(spark, skewed), skewed, sql)
