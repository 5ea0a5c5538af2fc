"""Hourly station occupancy and the network-wide ride estimate.

Plan shape: the docked table is one grouped aggregation over the raw log,
keyed by (station, hour), which combines map-side; the ride estimate then
windows the (much smaller) hourly rows by station and sums by hour.
Repartitioning the raw log by station first would save one exchange but put
the busiest station's raw rows in one task, so it is not done.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockline.functions.scalars import ntz_literal, station_capacity, truncate_to_hour
from dockline.operators.latest import latest_per_key, newest_numbers, time_order
from dockline.plans.staging import keyed_station_rows


def docked_from_readings(latest: DataFrame) -> DataFrame:
    """Clamp an hour's last reading to ``[0, capacity]``.

    ``greatest`` and ``least`` skip NULL arguments, so an unknown capacity
    gives 0 docked bikes, a false empty hour that the model keeps.
    """
    cap = station_capacity("free_bikes", "empty_slots")
    docked = F.greatest(F.least(cap - F.col("empty_slots"), cap), F.lit(0))
    return latest.select(
        "station_id",
        "date_hour_utc",
        docked.cast("int").alias("bikes_docked"),
        cap.alias("capacity"),
    )


def int_bikes_docked_hourly(log: DataFrame) -> DataFrame:
    """Bikes docked per station and UTC hour, from the hour's last reading.

    The hour's last reading is the row with the latest snapshot time, and
    for that time the latest load, so one aggregation over the log both
    deduplicates reloads and picks the hour's reading.
    """
    rows = keyed_station_rows(log).withColumn("date_hour_utc", truncate_to_hour("snapshot_ts_utc"))
    order = time_order("snapshot_ts_utc", "loaded_at_utc")
    return docked_from_readings(newest_numbers(rows, ["station_id", "date_hour_utc"], order, ["free_bikes", "empty_slots"]))


def station_deltas(docked: DataFrame) -> DataFrame:
    """Change in docked bikes since the station's previous observed hour (NULL first)."""
    w = Window.partitionBy("station_id").orderBy("date_hour_utc")
    delta = F.col("bikes_docked") - F.lag("bikes_docked").over(w)
    return docked.select("station_id", "date_hour_utc", delta.cast("int").alias("delta"))


def hourly_flows(deltas: DataFrame) -> DataFrame:
    """Arrivals (positive deltas) and departures (negative, as magnitudes) per hour."""
    d = F.col("delta")
    return (
        deltas.where(d.isNotNull())
        .groupBy("date_hour_utc")
        .agg(
            F.sum(F.when(d > 0, d).otherwise(0)).cast("int").alias("arrivals"),
            F.sum(F.when(d < 0, -d).otherwise(0)).cast("int").alias("departures"),
        )
    )


def moved_from_flows(flows: DataFrame) -> DataFrame:
    """The ride estimate is the larger of network arrivals and departures."""
    est = F.greatest("arrivals", "departures").cast("int")
    return flows.select("date_hour_utc", est.alias("bikes_moved_estimate"))


def int_bikes_moved_hourly(docked: DataFrame) -> DataFrame:
    """Network-wide bikes moved per hour from the hourly docked table."""
    return moved_from_flows(hourly_flows(station_deltas(docked)))


def latest_capacity(readings: DataFrame) -> DataFrame:
    """Each station's capacity at its latest reading whose capacity is known.

    ``readings`` is the staged layout (one row per reading).
    """
    known = readings.where(F.col("capacity").isNotNull())
    return latest_per_key(known, ["station_id"], ["snapshot_ts_utc"], ["capacity"])


def hourly_occupancy(docked: DataFrame, readings: DataFrame) -> DataFrame:
    """Docked bikes over the station's latest known capacity, per station-hour.

    The ratio is NULL when that capacity is 0 or unknown, and can exceed 1
    after a capacity cut.  The capacity side has one row per station;
    adaptive execution broadcasts it when it is small and shuffles otherwise.
    """
    cap = latest_capacity(readings)
    ratio = F.when(F.col("capacity") != 0, F.col("bikes_docked") / F.col("capacity"))
    return docked.select("station_id", "date_hour_utc", "bikes_docked").join(
        cap, "station_id", "left"
    ).select(
        "station_id",
        "date_hour_utc",
        "bikes_docked",
        F.col("capacity").cast("int").alias("capacity"),
        ratio.cast("double").alias("occupancy_ratio"),
    )


def since(df: DataFrame, column: str, start: datetime) -> DataFrame:
    """Rows with ``column`` at or after ``start`` (a UTC wall-clock literal)."""
    return df.where(F.col(column) >= ntz_literal(start))


def horizon_start(as_of: datetime, days: int) -> datetime:
    """Start of a trailing horizon of ``days`` ending at ``as_of``."""
    return as_of - timedelta(days=days)
