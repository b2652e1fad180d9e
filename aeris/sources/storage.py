"""Writers for the raw layer, snapshots, exports and the current-readings table.

Tables are Parquet folders. Partitioned writes are range-partitioned by the
partition column plus the station and time first: each task then holds a
contiguous run of days and writes few files, while a busy day is still split
over several tasks instead of landing whole in one. Every write replaces what it owns and nothing
else: whole-table loads overwrite the folder, the day ingest overwrites only
the extract days it loads (dynamic partition overwrite), and the keyed merge
rewrites only the reading days a batch touches. All of them are idempotent, so
a failed or repeated run can simply be run again.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from aeris.functions import station_key
from aeris.schema import MEASURES, RAW_COLUMNS, READINGS_SCHEMA
from aeris.session import stored

log = logging.getLogger(__name__)

CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
CSV_DATE_FORMAT = "yyyy-MM-dd"


def _csv_options() -> dict[str, str]:
    return {
        "header": "true",
        "nullValue": "",
        "emptyValue": "",
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "dateFormat": CSV_DATE_FORMAT,
        "timestampNTZFormat": CSV_TIMESTAMP_FORMAT,
        "timestampFormat": CSV_TIMESTAMP_FORMAT,
    }


def _csv_field(name: str, kind: str) -> Column:
    """A column as CSV text: NULL is empty, text is quoted if it needs it or has outer spaces."""
    value = F.col(f"`{name}`")
    if kind == "string":
        quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
        text = F.when(value.rlike(r'[",\r\n]|^\s|\s$'), quoted).otherwise(value)
    elif kind.startswith("timestamp"):
        # Formats zone-less times without taking them through the session's zone.
        text = F.when(value.isNotNull(), F.to_csv(F.struct(value), _csv_options()))
    else:
        text = value.cast("string")
    return F.coalesce(text, F.lit(""))


def write_csv(df: DataFrame, path: str) -> None:
    """Write rows as CSV, each file with a header; NULL is an empty field, text kept as stored.

    Text is quoted when it holds a comma, a quote, a line break or outer spaces. Spark's CSV writer leaves
    outer spaces bare, which many readers strip, so lines are put together here.
    """
    line = F.concat_ws(",", *[_csv_field(name, kind) for name, kind in df.dtypes])
    # The lower 33 bits number the rows of a partition, and each partition is one file.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    header = F.lit(",".join(df.columns) + "\n")
    lines = df.select(F.when(first, F.concat(header, line)).otherwise(line).alias("value"))
    lines.write.mode("overwrite").option("maxRecordsPerFile", 0).text(path)


def read_csv(spark: SparkSession, path: str, schema=READINGS_SCHEMA) -> DataFrame:
    """Read CSV written by :func:`write_csv` back with an explicit schema."""
    return spark.read.schema(schema).options(**_csv_options()).option("mode", "FAILFAST").csv(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace the Parquet folder at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def load_raw(df: DataFrame, path: str) -> dict[str, int]:
    """Replace the raw table with the eleven raw columns of ``df``, values untouched.

    Returns the loaded row count and the rows missing pm25, no2 or o3, measured
    while writing (no second pass over the data).
    """
    obs = Observation("raw_load")
    missing = F.col("pm25").isNull() | F.col("no2").isNull() | F.col("o3").isNull()
    typed = df.select(*RAW_COLUMNS).observe(
        obs, F.count(F.lit(1)).alias("rows"), F.count_if(missing).alias("rows_with_gaps")
    )
    write_parquet(typed, path)
    metrics = {k: int(v) for k, v in obs.get.items()}
    log.info("raw table loaded: %(rows)d rows, %(rows_with_gaps)d with gaps in pm25/no2/o3", metrics)
    return metrics


def write_json_records(df: DataFrame, path: str) -> None:
    """JSON records, one object per row, every field present (NULL as null), ISO dates."""
    (
        df.write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .option("dateFormat", "yyyy-MM-dd")
        .json(path)
    )


def read_json_records(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).option("dateFormat", "yyyy-MM-dd").json(path)


def write_json_object(df: DataFrame, path: str) -> dict:
    """Write a one-row result as a single JSON object and return it as a dict.

    The row is computed once; the file is written from that row.
    """
    row = df.first()
    if row is None:
        raise ValueError("no row to write")
    one = df.sparkSession.createDataFrame([row], df.schema)
    one.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("value")).write.mode("overwrite").text(path)
    return row.asDict()


def replace_days(rows: DataFrame, days: DataFrame, path: str) -> None:
    """Make ``rows`` the whole content of the given extract days in the table at ``path``.

    ``days`` has the column ``extract_date``. Every one of them is replaced, also
    a day without rows: it gets a marker row (``is_marker``), which
    :func:`read_days` leaves out. Other days keep their content, so rerunning a
    day in any order leaves the table unchanged.
    """
    marked = rows.withColumn("is_marker", F.lit(False)).unionByName(
        days.where(F.col("extract_date").isNotNull()).distinct().withColumn("is_marker", F.lit(True)), allowMissingColumns=True
    )
    order = [c for c in ("station_id", "timestamp") if c in rows.columns]
    (
        marked.repartitionByRange("extract_date", *order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("extract_date")
        .parquet(path)
    )


def read_days(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a table written by :func:`replace_days`."""
    return spark.read.parquet(path).where(~F.col("is_marker")).drop("is_marker")


#: Rows of one reading day that one task merges.
ROWS_OF_A_PART = 500_000

# Columns of the current-readings table, keyed by (station_id, timestamp).
CURRENT_COLUMNS = [
    "station_id",
    "timestamp",
    "station_type",
    *MEASURES,
    "extract_date",
    "received_at",
    "deliveries",
]


def latest_delivery() -> Column:
    """The winning row of a key: the latest arrival, ties by the measures and then the other columns."""
    return F.max(F.struct("received_at", *MEASURES, "station_type", "extract_date"))


def _keyed(readings: DataFrame) -> DataFrame:
    """Readings with the station's code; those without a station or timestamp have no key and are left out."""
    return readings.withColumn("station_id", station_key("station_id")).where(
        F.col("station_id").isNotNull() & F.col("timestamp").isNotNull()
    )


def latest_per_key(readings: DataFrame) -> DataFrame:
    """One row per (normalised station, timestamp): the latest delivery and its count."""
    best = _keyed(readings).groupBy("station_id", "timestamp").agg(latest_delivery().alias("w"), F.count(F.lit(1)).alias("deliveries"))
    return best.select("station_id", "timestamp", "w.*", "deliveries").select(*CURRENT_COLUMNS)


def _file_system(spark: SparkSession, path: str) -> tuple:
    """A path and its (possibly distributed) file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def publish(rows: DataFrame, table: str) -> int:
    """Make ``rows`` the whole content of a table in one step, and return their number.

    They are written to a new folder under ``table`` first. Then a small file that names the folder replaces the
    last one by a rename, so readers see the old rows or the new ones, never a part. Older folders stay, for
    readers that are still at work and to go back to.
    """
    spark, version = rows.sparkSession, uuid.uuid4().hex
    counted = Observation()
    rows.observe(counted, F.count(F.lit(1)).alias("rows")).write.parquet(f"{table}/{version}")
    fresh, files = _file_system(spark, f"{table}/{version}.name")
    out = files.create(fresh)
    out.write(bytearray(version, "ascii"))
    out.close()
    jvm = spark.sparkContext._jvm.org.apache.hadoop.fs
    how = spark.sparkContext._gateway.new_array(jvm.Options.Rename, 1)
    how[0] = jvm.Options.Rename.OVERWRITE
    jvm.FileContext.getFileContext(files.getUri(), spark.sparkContext._jsc.hadoopConfiguration()).rename(fresh, jvm.Path(f"{table}/current"), how)
    return int(counted.get["rows"])


def read_published(spark: SparkSession, table: str) -> DataFrame:
    """The rows that :func:`publish` last made the content of a table."""
    version = spark.read.text(f"{table}/current").first()[0]
    return spark.read.parquet(f"{table}/{version}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly distributed) file system."""
    hpath, files = _file_system(spark, path)
    return bool(files.exists(hpath))


def _read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def merge_current(spark: SparkSession, batch: DataFrame, batch_id: str, path: str) -> None:
    """Merge a delivery batch into the current-readings table at ``path``.

    The table is partitioned by reading day (the date part of the timestamp
    text) and keeps one row per key: the winner, and the key's deliveries by
    batch. A merge rewrites only the days the batch touches. Merging a batch again
    under the same id replaces its own count and changes nothing, so the id of a
    batch must never change. Winner and count do not depend on batch boundaries
    or merge order.
    """
    day = F.to_date(F.substring("timestamp", 1, 10)).alias("day")
    # The batch's rows meet the table's as they are.
    both = _keyed(batch).select(day, "*", F.lit(1).cast("long").alias("deliveries"), F.lit(None).cast("map<string,bigint>").alias("batches"))
    existing = _read_if_exists(spark, path)
    if existing is not None:
        both = both.unionByName(existing.join(stored(both.select("day").distinct(), "merged_days"), "day", "left_semi"))
    largest = both.groupBy("day").count().agg(F.max("count")).first()[0] or 0
    # Whole days, and parts of busy ones, are dealt out once, both to merge and to write them.
    part = F.pmod(F.xxhash64("station_id", "timestamp"), F.lit(largest // ROWS_OF_A_PART + 1))
    merged = both.withColumn("part", part).repartition("day", "part").groupBy("day", "part", "station_id", "timestamp").agg(
        latest_delivery().alias("w"),
        F.first("batches", ignorenulls=True).alias("old"),
        F.sum(F.when(F.col("batches").isNull(), F.col("deliveries"))).alias("new"),
    )
    others = F.map_filter(F.coalesce("old", F.create_map().cast("map<string,bigint>")), lambda k, _: k != batch_id)
    batches = F.when(F.col("new").isNull(), F.col("old")).otherwise(F.map_concat(others, F.create_map(F.lit(batch_id), "new")))
    rows = merged.select("day", "station_id", "timestamp", "w.*", batches.alias("batches"))
    total = F.aggregate(F.map_values("batches"), F.lit(0).cast("long"), lambda a, n: a + n)
    # Replaced partitions go only when all new files are written, so the plan may read them.
    (
        rows.withColumn("deliveries", total)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The current readings: one row per key, latest delivery, total deliveries."""
    return spark.read.parquet(path).select(*CURRENT_COLUMNS)
