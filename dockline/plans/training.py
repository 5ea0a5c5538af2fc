"""Rows to train a model that foresees empty and full stations, free of what wasn't known at the time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockline.functions.scalars import station_capacity, ts_literal
from dockline.operators.latest import latest_per_key, newest_numbers, time_order
from dockline.plans.staging import keyed_station_rows, station_readings

#: Hours over which a station is watched after the prediction.
AHEAD = 3
WEATHER = ["temp_c", "precip_mm", "wind_mps"]


def _hour(at: str) -> Column:
    return F.floor(F.unix_micros(at) / F.lit(3_600_000_000)).cast("long")


def station_risk_training_set(log: DataFrame, weather: DataFrame, last: datetime) -> DataFrame:
    """One row per station and full hour: what was known before it, and whether the station then got empty or full.

    A station's state is its latest reading of the hour before, as loaded by
    then; the weather is the last forecast by then.  Outcomes come from the
    corrected readings of the next three hours, and are missing without any;
    hours whose outcome would reach beyond ``last`` are left out.

    A reading can only be the latest for the first full hour after it, so one
    aggregation finds what was known, and no hour is compared with a station's history.
    """
    hour, capacity = F.col("hour"), station_capacity("free_bikes", "empty_slots")
    rows = keyed_station_rows(log).withColumn("hour", _hour("snapshot_ts_utc") + 1)
    in_time = rows.where(F.unix_micros("loaded_at_utc") < hour * 3_600_000_000)
    known = newest_numbers(in_time, ["station_id", "hour"], time_order("snapshot_ts_utc", "loaded_at_utc"), ["free_bikes", "empty_slots"])
    known = known.where((capacity > 0) & (F.timestamp_seconds((hour + AHEAD) * 3600) <= ts_literal(last)))
    later = station_readings(log).where(capacity > 0).groupBy("station_id", _hour("snapshot_ts_utc").alias("hour"))
    later = later.agg(F.bool_or(F.col("free_bikes") == 0).alias("empty"), F.bool_or(F.col("free_bikes") == capacity).alias("full"))
    both = known.select("station_id", "hour", "free_bikes", capacity.alias("capacity")).unionByName(later, allowMissingColumns=True)
    both = both.groupBy("station_id", "hour").agg(*(F.max(c).alias(c) for c in ("free_bikes", "capacity", "empty", "full")))

    station = Window.partitionBy("station_id").orderBy("hour")
    day_ago, next_hours = station.rangeBetween(-24, -24), station.rangeBetween(0, AHEAD - 1)
    seen = both.select(
        "station_id",
        F.timestamp_seconds(hour * 3600).alias("predicted_at"),
        "free_bikes",
        "capacity",
        F.max("free_bikes").over(day_ago).alias("free_bikes_day_ago"),
        F.max("empty").over(next_hours).alias("gets_empty"),
        F.max("full").over(next_hours).alias("gets_full"),
    ).where("capacity is not null")
    forecasts = latest_per_key(weather.where("loaded_at_utc < ts_utc"), ["ts_utc"], ["loaded_at_utc"], WEATHER)
    # One row for each hour of the calendar, however many stations there are.
    seen = seen.join(F.broadcast(forecasts.withColumnRenamed("ts_utc", "predicted_at")), "predicted_at", "left")
    return seen.select("station_id", "predicted_at", "free_bikes", "capacity", "free_bikes_day_ago", *WEATHER, "gets_empty", "gets_full")
