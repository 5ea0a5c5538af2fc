"""Staging: typed, renamed, one row per key.

A reading is one ``(station_id, snapshot_ts_utc)``; when a feed repeats its
update time the latest load gives the values.  Rows whose id is the text
``'None'`` come from feeds that omitted the id and are not readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline.functions.scalars import station_capacity, to_wallclock
from dockline.operators.latest import latest_per_key, latest_version
from dockline.schemas import STATION_VALUES, WEATHER_MEASURES

MISSING_ID = "None"


def keyed_station_rows(log: DataFrame) -> DataFrame:
    """Log rows that carry a real station id."""
    sid = F.col("station_id")
    return log.where(sid.isNotNull() & (sid != F.lit(MISSING_ID)))


def station_readings(log: DataFrame, day: str | None = None) -> DataFrame:
    """One raw-typed row per reading: the latest load of each station and time.

    Each station's days are whole in one task: rows that are alike lie together
    and take less when they are sent.  With ``day``, the result has the
    reading's date by that name.
    """
    date = day or "_day"
    rows = keyed_station_rows(log).withColumn(date, F.to_date("snapshot_ts_utc"))
    found = latest_version(rows, ["station_id", "snapshot_ts_utc", date], "loaded_at_utc", [*STATION_VALUES, "loaded_at_utc"], ["station_id", date])
    return found if day else found.drop(date)


def staged_columns(readings: DataFrame) -> DataFrame:
    """Rename and type raw reading columns to the staging layout."""
    return readings.select(
        "station_id",
        "name",
        to_wallclock("snapshot_ts_utc").alias("snapshot_ts_utc"),
        F.col("free_bikes").alias("bikes_available"),
        F.col("empty_slots").alias("docks_available"),
        station_capacity("free_bikes", "empty_slots").alias("capacity"),
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
    )


def stg_station_snapshot(log: DataFrame) -> DataFrame:
    """Typed station readings with derived capacity, one per station and time."""
    return staged_columns(station_readings(log))


def stg_weather_hourly(log: DataFrame) -> DataFrame:
    """Hourly weather, one row per hour from its latest load, renamed for the models."""
    latest = latest_per_key(
        log.where(F.col("ts_utc").isNotNull()),
        ["ts_utc"],
        ["loaded_at_utc"],
        [*WEATHER_MEASURES, "loaded_at_utc"],
    )
    return latest.select(
        to_wallclock("ts_utc").alias("date_hour_utc"),
        *WEATHER_MEASURES,
        to_wallclock("loaded_at_utc").alias("loaded_at_utc"),
    )


def scalar_helpers(stg: DataFrame) -> DataFrame:
    """The scalar helpers applied to each staged reading.

    hour_start and date of the snapshot, the rounded occupancy percentage,
    the zero-guarded ratio, weekday number and name, ISO week and year.
    """
    from dockline.functions import scalars as S

    ts = F.col("snapshot_ts_utc")
    d = F.to_date(ts)
    return stg.select(
        "station_id",
        "snapshot_ts_utc",
        S.truncate_to_hour(ts).alias("hour_start"),
        d.alias("date"),
        S.calculate_percentage("bikes_available", "capacity").alias("occupancy_pct"),
        S.safe_divide("bikes_available", "capacity").alias("safe_ratio"),
        S.day_of_week(d).alias("day_of_week"),
        S.day_name(d).alias("day_name"),
        S.iso_week(d).alias("iso_week"),
        F.year(d).cast("int").alias("year"),
    )
