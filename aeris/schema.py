"""Column lists and schemas of the raw readings layer.

The raw layer keeps every delivered reading unchanged: eleven reading columns as
the extract files carry them, plus the delivery day and arrival time that the
ingest adds.
"""

from pyspark.sql import types as T

# The eleven reading columns, in the fixed order of the raw table.
RAW_COLUMNS = [
    "station_id",
    "station_type",
    "timestamp",
    "pm25",
    "pm10",
    "no2",
    "o3",
    "so2",
    "co",
    "temperature",
    "humidity",
]

TEXT_COLUMNS = ["station_id", "station_type", "timestamp"]

# The eight measured quantities, in raw-table order.
MEASURES = ["pm25", "pm10", "no2", "o3", "so2", "co", "temperature", "humidity"]

# Pollutants whose gaps the enrichment fills with station means.
IMPUTED_COLUMNS = ["pm25", "pm10", "no2", "o3"]

# Delivery metadata added by the ingest.
DELIVERY_COLUMNS = ["extract_date", "received_at"]

READING_COLUMNS = RAW_COLUMNS + DELIVERY_COLUMNS

# Field values in extract files that mean "no value".
NULL_TOKENS = ["", "NA", "NaN", "null", "N/A"]

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in TEXT_COLUMNS]
    + [T.StructField(c, T.DoubleType()) for c in MEASURES]
)

READINGS_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + [
        T.StructField("extract_date", T.DateType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

STATIONS_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("station_type", T.StringType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation_m", T.DoubleType()),
        T.StructField("commissioned_on", T.DateType()),
        T.StructField("decommissioned_on", T.DateType()),
        T.StructField("sensor_kinds", T.ArrayType(T.StringType())),
    ]
)

EXTRACT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
