"""Explicit schemas of the raw tables and landed feed responses.

Nothing is inferred at read time: a fixed schema keeps scans cheap (no
sampling pass) and makes a drifting upstream fail loudly instead of silently
changing column types.
"""

from pyspark.sql import types as T

STATION_LOG = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("snapshot_ts_utc", T.TimestampType()),
        T.StructField("free_bikes", T.IntegerType()),
        T.StructField("empty_slots", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("source", T.StringType()),
        T.StructField("loaded_at_utc", T.TimestampType()),
    ]
)

WEATHER_LOG = T.StructType(
    [
        T.StructField("ts_utc", T.TimestampType()),
        T.StructField("temp_c", T.DoubleType()),
        T.StructField("precip_mm", T.DoubleType()),
        T.StructField("wind_mps", T.DoubleType()),
        T.StructField("rel_humidity_pct", T.IntegerType()),
        T.StructField("pressure_hpa", T.DoubleType()),
        T.StructField("cloud_cover_pct", T.IntegerType()),
        T.StructField("loaded_at_utc", T.TimestampType()),
    ]
)

STATION_PAYLOADS = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("feed_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

WEATHER_PAYLOADS = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

# Measures of the hourly weather table, in table order.
WEATHER_MEASURES = [
    "temp_c",
    "precip_mm",
    "wind_mps",
    "rel_humidity_pct",
    "pressure_hpa",
    "cloud_cover_pct",
]

# Reading values of the station table that a later load overwrites.
STATION_VALUES = ["free_bikes", "empty_slots", "name", "lat", "lon"]

TABLES = {
    "station_snapshot": STATION_LOG,
    "weather_hourly": WEATHER_LOG,
    "station_payloads": STATION_PAYLOADS,
    "station_payload_archive": STATION_PAYLOADS,
    "weather_payloads": WEATHER_PAYLOADS,
}
