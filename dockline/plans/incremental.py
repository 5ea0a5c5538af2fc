"""Incremental refresh of the hourly and daily tables.

A refresh recomputes a recent slice and replaces it by key.  The slice
start (the cutoff) comes from the stored table: its newest hour or date
minus a look-back.  Cutoffs are hour or day boundaries, so hour buckets and
days stay whole, and they are applied as literal filters on the snapshot
time, which prune Parquet row groups and date partitions.

The ride estimate needs each station's previous observed hour for its first
delta in the slice.  That seed is the station's last reading before the
cutoff, found by one map-side-combined aggregation, so the incremental
result equals a full build for every hour from the cutoff on.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline.functions.scalars import ntz_literal, truncate_to_hour, ts_literal
from dockline.operators.latest import latest_per_key, newest_numbers, time_order
from dockline.plans import hourly, marts
from dockline.plans.staging import keyed_station_rows
from dockline.sources.store import TableStore

EPOCH = datetime(1970, 1, 1)
DOCKED_LOOKBACK = timedelta(hours=48)
MOVED_LOOKBACK = timedelta(hours=72)
DAILY_LOOKBACK = timedelta(days=1)
#: The date by which stored hourly and daily tables are partitioned.
PART = "part_date"


def loaded_before(log: DataFrame, t: datetime) -> DataFrame:
    """Log rows loaded strictly before ``t``."""
    return log.where(F.col("loaded_at_utc") < ts_literal(t))


def newest(df: DataFrame, column: str):
    """Largest value of ``column`` as a Python value (None for an empty table)."""
    return df.agg(F.max(column).alias("m")).first()["m"]


def hourly_cutoff(target: DataFrame, lookback: timedelta) -> datetime:
    """Newest target hour minus the look-back; the epoch for an empty target."""
    last = newest(target, "date_hour_utc")
    return EPOCH if last is None else last - lookback


def lookback_slice(log: DataFrame, cutoff: datetime) -> DataFrame:
    """Log rows whose snapshot time is at or after ``cutoff``.

    On a stored keyed table that still carries its hour partition column,
    the same cut is also stated on the partition, so whole hour folders
    before the cutoff are never listed or opened.
    """
    out = log.where(F.col("snapshot_ts_utc") >= ts_literal(cutoff))
    if "part_hour" in log.columns:
        out = out.where(F.col("part_hour") >= F.lit(cutoff.strftime("%Y%m%d%H")))
    return out


def docked_slice(log: DataFrame, cutoff: datetime) -> DataFrame:
    """Hourly docked rows from ``cutoff`` on, over the whole log."""
    return hourly.int_bikes_docked_hourly(lookback_slice(log, cutoff))


def docked_seed(log: DataFrame, cutoff: datetime) -> DataFrame:
    """Each station's last docked hour before ``cutoff``.

    The last hour before an hour-aligned cutoff holds the station's last
    reading before it, and that reading is the hour's latest, so the seed is
    the latest reading before the cutoff, clamped like any docked hour.
    """
    before = keyed_station_rows(log).where(F.col("snapshot_ts_utc") < ts_literal(cutoff))
    last = newest_numbers(
        before,
        ["station_id"],
        time_order("snapshot_ts_utc", "loaded_at_utc"),
        ["snapshot_ts_utc", "free_bikes", "empty_slots"],
    ).withColumn("date_hour_utc", truncate_to_hour("snapshot_ts_utc"))
    return hourly.docked_from_readings(last)


def floor_hour(t: datetime) -> datetime:
    return t.replace(minute=0, second=0, microsecond=0)


def moved_since(log: DataFrame, start: datetime) -> DataFrame:
    """Ride estimates for every hour that starts at or after ``start``, equal to a full build's.

    Only readings from the hour containing ``start`` on go through the
    hourly aggregation and the per-station window; older history
    contributes one seed reading per station.  Reports over a trailing
    horizon use this instead of the ride estimate over all history.
    """
    return moved_slice(log, floor_hour(start)).where(F.col("date_hour_utc") >= ntz_literal(start))


def docked_since(log: DataFrame, start: datetime) -> DataFrame:
    """Hourly docked rows for hours starting at or after ``start`` (scan pruned to them)."""
    return docked_slice(log, floor_hour(start)).where(F.col("date_hour_utc") >= ntz_literal(start))


def moved_slice(log: DataFrame, cutoff: datetime) -> DataFrame:
    """Ride estimates for hours from ``cutoff`` on, equal to a full build's."""
    docked = docked_seed(log, cutoff).unionByName(docked_slice(log, cutoff))
    deltas = hourly.station_deltas(docked).where(F.col("date_hour_utc") >= ntz_literal(cutoff))
    return hourly.moved_from_flows(hourly.hourly_flows(deltas))


def moved_from_stored(docked: DataFrame, cutoff: datetime) -> DataFrame:
    """Ride estimates for hours from ``cutoff`` on, from the stored docked table instead of the readings.

    Of the older hours only each station's last one is used, as the seed of
    its first delta.  Both cuts are also stated on the table's date partitions.
    """
    day, hour = F.lit(cutoff.date()), F.col("date_hour_utc")
    before = docked.where((F.col(PART) <= day) & (hour < ntz_literal(cutoff)))
    seed = latest_per_key(before, ["station_id"], ["date_hour_utc"], ["date_hour_utc", "bikes_docked"])
    recent = docked.where((F.col(PART) >= day) & (hour >= ntz_literal(cutoff))).select(*seed.columns)
    deltas = hourly.station_deltas(seed.unionByName(recent)).where(hour >= ntz_literal(cutoff))
    return hourly.moved_from_flows(hourly.hourly_flows(deltas))


def replace_from(target: DataFrame, fresh: DataFrame, column: str, cutoff) -> DataFrame:
    """Target rows before ``cutoff`` plus the recomputed rows from it on."""
    lit = ntz_literal(cutoff) if isinstance(cutoff, datetime) else F.lit(cutoff)
    return target.where(F.col(column) < lit).unionByName(fresh.select(*target.columns))


def daily_cutoff(target: DataFrame | None, lookback: timedelta = DAILY_LOOKBACK):
    """Newest stored date minus the look-back; None (a first run) when empty or absent."""
    if target is None:
        return None
    last = newest(target, "date")
    return None if last is None else datetime(last.year, last.month, last.day) - lookback


def daily_start(as_of: datetime, cutoff: datetime | None, days: int = 90) -> datetime:
    """The first midnight that a daily refresh recomputes: the cutoff, or for a first run the whole horizon's."""
    horizon = marts.first_whole_day(hourly.horizon_start(as_of, days))
    return horizon if cutoff is None else max(cutoff, horizon)


def daily_slice(log: DataFrame, weather: DataFrame, as_of: datetime, cutoff: datetime | None) -> DataFrame:
    """Daily mart rows from ``cutoff`` (a midnight) on, or all of them for a first run."""
    start = daily_start(as_of, cutoff)
    return marts.daily_weather_rides(moved_slice(log, start), weather, start)


def daily_from_stored(moved: DataFrame, weather: DataFrame, as_of: datetime, cutoff: datetime | None) -> DataFrame:
    """As ``daily_slice``, from the stored ride table; only its dates from the start on are read."""
    start = daily_start(as_of, cutoff)
    return marts.daily_weather_rides(moved.where(F.col(PART) >= F.lit(start.date())), weather, start)


# --- stored tables --------------------------------------------------------


def partitioned(df: DataFrame, column: str) -> DataFrame:
    """Add the date by which stored tables are partitioned."""
    return df.withColumn(PART, F.to_date(F.col(column)))


def refresh_stored_hourly(store: TableStore, name: str, fresh_for: Callable[[datetime], DataFrame], lookback: timedelta) -> None:
    """One incremental run of a stored hourly table.

    ``fresh_for(cutoff)`` recomputes the rows from the cutoff on.  Only the
    date partitions from the cutoff's date on are read and rewritten; rows
    before the cutoff inside the first of them are kept.  The table takes the
    columns of the recomputed rows: older rows have NULL in new ones.
    Re-running with no new loads rewrites the same rows.
    """
    store.recover(name)
    cutoff = hourly_cutoff(store.read(name, f"date_hour_utc timestamp_ntz, {PART} date"), lookback)
    fresh = partitioned(fresh_for(cutoff), "date_hour_utc")
    store.declare(name, fresh.schema)

    def merge(slice_: DataFrame, batch: DataFrame) -> DataFrame:
        return replace_from(slice_, batch, "date_hour_utc", cutoff)

    store.overwrite_partitions(name, fresh, PART, merge, since=cutoff.date())


def refresh_stored_daily(
    store: TableStore, name: str, fresh_for: Callable[[datetime | None], DataFrame], lookback: timedelta = DAILY_LOOKBACK
) -> None:
    """One incremental run of a stored daily table; an absent or empty one is built whole.

    ``fresh_for(cutoff)`` recomputes the days from the cutoff on, or all for None.
    """
    store.recover(name)
    cutoff = daily_cutoff(store.read(name, f"date date, {PART} date") if store.exists(name) else None, lookback)
    fresh = partitioned(fresh_for(cutoff), "date")
    store.declare(name, fresh.schema)
    if cutoff is None:
        store.write(name, fresh, PART)
        return

    def merge(slice_: DataFrame, batch: DataFrame) -> DataFrame:
        return replace_from(slice_, batch, "date", cutoff.date())

    store.overwrite_partitions(name, fresh, PART, merge, since=cutoff.date())
