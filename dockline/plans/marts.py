"""Reporting marts over the hourly tables.

Each mart takes its inputs as DataFrames and an explicit ``as_of`` (UTC
wall clock), so results depend on the data and the parameters only, never on
the clock of the machine that runs them.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockline.functions.scalars import (
    calculate_percentage,
    day_name,
    day_of_week,
    iso_week,
    round_half_away,
    station_capacity,
    to_wallclock,
)
from dockline.operators.latest import latest_per_key, newest_rows, time_order
from dockline.plans.hourly import horizon_start, hourly_occupancy, since
from dockline.plans.staging import keyed_station_rows


def mart_hourly_ride_trend(moved: DataFrame, as_of: datetime, days: int = 30) -> DataFrame:
    """Per UTC hour of day over the horizon: mean, exact median, min, max, count.

    The median is exact (``percentile``): a group holds one value per day of
    the horizon, so the per-group buffer is bounded by ``days``.
    """
    x = F.col("bikes_moved_estimate")
    return (
        since(moved, "date_hour_utc", horizon_start(as_of, days))
        .groupBy(F.hour("date_hour_utc").alias("hour_of_day"))
        .agg(
            round_half_away(F.avg(x), 1).alias("avg_rides"),
            round_half_away(F.percentile(x, 0.5), 1).alias("median_rides"),
            F.min(x).cast("int").alias("min_rides"),
            F.max(x).cast("int").alias("max_rides"),
            F.count(F.lit(1)).alias("sample_count"),
        )
        .select(F.col("hour_of_day").cast("int"), "avg_rides", "median_rides", "min_rides", "max_rides", "sample_count")
    )


def mart_hourly_rides_by_day_of_week(moved: DataFrame, as_of: datetime, days: int = 30) -> DataFrame:
    """Per weekday (Sunday = 0) and hour of day: total, unrounded mean, count."""
    h = F.col("date_hour_utc")
    x = F.col("bikes_moved_estimate")
    return (
        since(moved, "date_hour_utc", horizon_start(as_of, days))
        .groupBy(
            F.hour(h).cast("int").alias("hour_of_day"),
            day_of_week(h).alias("day_of_week"),
            day_name(h).alias("day_name"),
        )
        .agg(
            F.sum(x).cast("bigint").alias("total_trips"),
            F.avg(x).cast("double").alias("avg_trips_per_hour"),
            F.count(F.lit(1)).alias("sample_size"),
        )
    )


def daily_rides(moved: DataFrame) -> DataFrame:
    """Total estimated rides per UTC date."""
    return moved.groupBy(F.to_date("date_hour_utc").alias("date")).agg(
        F.sum("bikes_moved_estimate").cast("bigint").alias("total_rides")
    )


def daily_weather(weather: DataFrame) -> DataFrame:
    """Per UTC date: rain total and mean wind, temperature and humidity (NULLs ignored)."""
    return weather.groupBy(F.to_date("date_hour_utc").alias("date")).agg(
        F.sum("precip_mm").cast("double").alias("total_rain_mm"),
        F.avg("wind_mps").cast("double").alias("avg_wind_mps"),
        F.avg("temp_c").cast("double").alias("avg_temp_c"),
        F.avg("rel_humidity_pct").cast("double").alias("avg_humidity_pct"),
    )


def first_whole_day(start: datetime) -> datetime:
    """The first midnight at or after ``start``."""
    midnight = start.replace(hour=0, minute=0, second=0, microsecond=0)
    return midnight if midnight == start else midnight + timedelta(days=1)


def daily_weather_rides(moved: DataFrame, weather: DataFrame, start: datetime | None) -> DataFrame:
    """Ride dates from ``start`` (a midnight) on, with that day's weather beside them.

    Both sides are cut at ``start`` before aggregating, so the scans prune
    the same way.  The weather side is one row per calendar date, bounded by
    the calendar span rather than the data volume, so it is broadcast.
    """
    if start is not None:
        moved = since(moved, "date_hour_utc", start)
        weather = since(weather, "date_hour_utc", start)
    rides = moved.groupBy(F.to_date("date_hour_utc").alias("date")).agg(
        F.sum("bikes_moved_estimate").cast("bigint").alias("rides")
    )
    days = daily_weather(weather)
    d = F.col("date")
    return rides.join(F.broadcast(days), "date", "left").select(
        d,
        "rides",
        F.coalesce(F.col("total_rain_mm"), F.lit(0.0)).cast("double").alias("rain_mm"),
        round_half_away("avg_wind_mps", 1).alias("wind_mps"),
        round_half_away("avg_temp_c", 1).alias("temp_c"),
        round_half_away("avg_humidity_pct", 1).alias("humidity_pct"),
        day_of_week(d).alias("day_of_week"),
        iso_week(d).alias("week_of_year"),
        F.year(d).cast("int").alias("year"),
    )


def mart_daily_weather_rides(moved: DataFrame, weather: DataFrame, as_of: datetime, days: int = 90) -> DataFrame:
    """Daily rides beside daily weather for dates whose midnight is inside the horizon."""
    return daily_weather_rides(moved, weather, first_whole_day(horizon_start(as_of, days)))


def station_names(readings: DataFrame) -> DataFrame:
    """Every distinct non-NULL name each station has carried (exact text)."""
    return (
        readings.where(F.col("name").isNotNull())
        .select("station_id", F.col("name").alias("station_name"))
        .distinct()
    )


def _problem_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "station_name",
        "station_id",
        "total_hours",
        "hours_empty",
        "hours_full",
        "hours_problem",
        calculate_percentage("hours_problem", "total_hours").alias("downtime_pct"),
        calculate_percentage("hours_empty", "total_hours").alias("empty_pct"),
        calculate_percentage("hours_full", "total_hours").alias("full_pct"),
    )


def station_profiles(readings: DataFrame) -> DataFrame:
    """Per station and each name it carried: the station's latest known capacity and latest name.

    One aggregation by (station, name) over the staged readings, then
    per-station window aggregates over those few rows, so the readings are
    read and shuffled once for both the capacity and the names.  A station
    that never had a name keeps its one row with a NULL name.
    """
    cap, ts, name = F.col("capacity"), F.col("snapshot_ts_utc"), F.col("name")
    per_name = readings.groupBy("station_id", "name").agg(
        F.max_by(cap, F.when(cap.isNotNull(), ts)).alias("cap"),
        F.max(F.when(cap.isNotNull(), ts)).alias("cap_ts"),
        F.max(ts).alias("seen_ts"),
    )
    station = Window.partitionBy("station_id")
    return per_name.select(
        "station_id",
        F.col("name").alias("station_name"),
        F.max_by("cap", "cap_ts").over(station).alias("latest_capacity"),
        F.max_by("name", F.when(name.isNotNull(), F.col("seen_ts"))).over(station).alias("latest_name"),
        F.count("name").over(station).alias("n_names"),
    ).where(name.isNotNull() | (F.col("n_names") == 0))


def mart_station_problem_summary(
    docked: DataFrame, readings: DataFrame, as_of: datetime, days: int = 30, names: str = "all"
) -> DataFrame:
    """Stations that were empty or full in the horizon, judged on their latest capacity.

    ``names='all'`` gives one row per distinct name a station ever carried
    (so a renamed station appears once per name); ``names='latest'`` gives
    one row per station named by its latest known name.  Docked hours are
    first counted per station and bike count, so the join with the station
    profiles carries at most a few dozen rows per station.
    """
    hours = since(docked, "date_hour_utc", horizon_start(as_of, days)).groupBy("station_id", "bikes_docked").agg(
        F.count(F.lit(1)).alias("n")
    )
    prof = station_profiles(readings)
    if names == "latest":
        prof = prof.select("station_id", F.col("latest_name").alias("station_name"), "latest_capacity").distinct()
    else:
        prof = prof.select("station_id", "station_name", "latest_capacity")
    c = F.col("latest_capacity")
    ratio = F.when(c != 0, F.col("bikes_docked") / c)
    n = F.col("n")
    counts = hours.join(prof, "station_id").groupBy("station_id", "station_name").agg(
        F.coalesce(F.sum(F.when(ratio.isNotNull(), n)), F.lit(0)).cast("bigint").alias("total_hours"),
        F.coalesce(F.sum(F.when(ratio == 0, n)), F.lit(0)).cast("bigint").alias("hours_empty"),
        F.coalesce(F.sum(F.when(ratio == 1, n)), F.lit(0)).cast("bigint").alias("hours_full"),
    )
    counts = counts.withColumn("hours_problem", F.col("hours_empty") + F.col("hours_full"))
    return _problem_columns(counts.where(F.col("hours_problem") > 0))


def latest_reading_per_station(log: DataFrame) -> DataFrame:
    """Each station's latest reading, whatever its values (raw-typed)."""
    rows = keyed_station_rows(log)
    return latest_per_key(
        newest_rows(rows, "station_id", time_order("snapshot_ts_utc", "loaded_at_utc")),
        ["station_id"],
        ["snapshot_ts_utc", "loaded_at_utc"],
        ["snapshot_ts_utc", "free_bikes", "empty_slots", "name", "lat", "lon"],
    )


def status_from_latest(latest: DataFrame) -> DataFrame:
    """Current status rows from each station's latest reading (capacity above 0 only)."""
    cap = station_capacity("free_bikes", "empty_slots")
    return (
        latest.withColumn("capacity", cap)
        .where(F.col("capacity") > 0)
        .select(
            "station_id",
            F.col("name").alias("station_name"),
            F.col("free_bikes").alias("bikes_available"),
            "capacity",
            calculate_percentage("free_bikes", "capacity").alias("occupancy_pct"),
            to_wallclock("snapshot_ts_utc").alias("last_updated_utc"),
            F.col("lat").alias("latitude"),
            F.col("lon").alias("longitude"),
        )
    )


def mart_station_status_current(log: DataFrame) -> DataFrame:
    """Each station's latest reading and occupancy, if that reading's capacity is above 0.

    A station whose latest reading has NULL or zero capacity is left out
    rather than shown with an older reading; there is no staleness limit.
    """
    return status_from_latest(latest_reading_per_station(log))


def station_problem_daily(docked: DataFrame, readings: DataFrame) -> DataFrame:
    """Per station and UTC date over all history: observed, empty and full hours."""
    occ = hourly_occupancy(docked, readings)
    r = F.col("occupancy_ratio")
    out = (
        occ.where(r.isNotNull())
        .groupBy("station_id", F.to_date("date_hour_utc").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("total_hours"),
            F.count_if(r == 0).alias("hours_empty"),
            F.count_if(r == 1).alias("hours_full"),
        )
    )
    return out.withColumn(
        "downtime_pct",
        calculate_percentage(F.col("hours_empty") + F.col("hours_full"), "total_hours"),
    )


# Presentation order of each mart, as its readers expect it: (column, direction).
PRESENTATION_ORDER = {
    "mart_hourly_ride_trend": [("hour_of_day", "asc")],
    "mart_hourly_rides_by_day_of_week": [("day_of_week", "asc"), ("hour_of_day", "asc")],
    "mart_daily_weather_rides": [("date", "asc")],
    "mart_station_problem_summary": [("downtime_pct", "desc"), ("station_id", "asc"), ("station_name", "asc")],
    "mart_station_status_current": [("station_name", "asc"), ("station_id", "asc")],
}


def presented(name: str, df: DataFrame) -> DataFrame:
    """The mart in its presentation order (NULLs last)."""
    order = [
        F.col(c).desc_nulls_last() if d == "desc" else F.col(c).asc_nulls_last() for c, d in PRESENTATION_ORDER[name]
    ]
    return df.orderBy(*order)
