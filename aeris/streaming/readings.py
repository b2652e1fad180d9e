"""Structured Streaming jobs over readings arriving in ``received_at`` order.

Every job keeps a checkpoint, so it can be stopped at any moment and restarted
from where it stopped. Sinks are exactly-once: the Parquet file sink commits
each micro-batch through its metadata log.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from aeris.functions import as_utc_instant
from aeris.schema import READINGS_SCHEMA
from aeris.session import RECOMMENDED_CONF

STATE_STORE = "spark.sql.streaming.stateStore."


def read_readings_stream(
    spark: SparkSession, path: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Readings landing as Parquet files under ``path`` (a folder or glob), as a stream."""
    reader = spark.readStream.schema(READINGS_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def run_stream(writer: DataStreamWriter, available_now: bool) -> StreamingQuery:
    """Start a stream that stops after what has landed so far, or one that goes on."""
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


@contextmanager
def stored_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, in as many parts as there are cores.

    Every part costs each micro-batch a commit (and a Python worker, where Python handles the state), however few rows
    it has. Spark keeps a query's number of parts with its checkpoint. The session's own settings are put back.
    """
    wanted = {key: value for key, value in RECOMMENDED_CONF.items() if key.startswith(STATE_STORE)}
    wanted["spark.sql.shuffle.partitions"] = str(spark.sparkContext.defaultParallelism)
    own = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in own.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def ingest(
    stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append every arriving reading, unchanged, to the raw table (exactly once)."""
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", table_path)
    )
    return run_stream(writer, available_now)


def deduplicate(stream: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Drop exact repeats (all 13 columns equal, NULL equal to NULL).

    Repeats carry the same arrival time, so a watermark on ``received_at``
    bounds the dedup state: keys older than the watermark are dropped from it.
    """
    cols = stream.columns
    with_arrival = stream.withColumn("__arrival", as_utc_instant("received_at"))
    return with_arrival.withWatermark("__arrival", delay).dropDuplicates(cols + ["__arrival"]).select(*cols)


def ingest_deduplicated(
    stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True, delay: str = "1 hour"
) -> StreamingQuery:
    """Like :func:`ingest`, without exact repeats. ``delay`` is the longest time by which files land out of arrival order."""
    with stored_state(stream.sparkSession):
        return ingest(deduplicate(stream, delay), table_path, checkpoint, available_now)


# Reference SQL (DuckDB) over ``readings``: what deduplication leaves.
DISTINCT_READINGS_SQL = "SELECT DISTINCT * FROM readings"
