"""One stored row per station: its latest state and last known capacity, kept current by every load.

Status and history jobs read this table instead of all readings.  An update reads
only what a load changed.  Just where a load took back the very reading that gave
a station's capacity is that station looked up among all its readings again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockline.functions.scalars import station_capacity, to_wallclock
from dockline.plans import marts
from dockline.plans.staging import keyed_station_rows
from dockline.schemas import STATION_VALUES
from dockline.sources.store import TableStore

REGISTRY = "station_registry"
COLUMNS = ["station_id", "first_seen_utc", "last_seen_utc", *STATION_VALUES, "capacity", "capacity_at_utc"]
_KNOWN = "ts timestamp, capacity int, name string, lat double, lon double"
SCHEMA = (
    "station_id string, first_seen_utc timestamp, "
    f"latest struct<ts timestamp, free_bikes int, empty_slots int, name string, lat double, lon double>, known struct<{_KNOWN}>"
)


def _known(ts: Column) -> Column:
    return F.struct(ts.alias("ts"), station_capacity("free_bikes", "empty_slots").alias("capacity"), "name", "lat", "lon")


def station_states(readings: DataFrame) -> DataFrame:
    """Per station: first reading's time, latest reading, and latest reading with a known capacity (``known``)."""
    ts = F.col("snapshot_ts_utc")
    with_capacity = F.when(station_capacity("free_bikes", "empty_slots").isNotNull(), ts)
    # Times alone are aggregated first, so that of all readings only two of each station are sorted or sent.
    times = readings.groupBy("station_id").agg(F.min(ts).alias("first"), F.max(ts).alias("last"), F.max(with_capacity).alias("last_known"))
    ends = readings.join(F.broadcast(times), "station_id").where((ts == F.col("last")) | (ts == F.col("last_known")))
    return ends.groupBy("station_id").agg(
        F.min("first").alias("first_seen_utc"),
        F.max_by(F.struct(ts.alias("ts"), *STATION_VALUES), ts).alias("latest"),
        F.max_by(_known(ts), with_capacity).alias("known"),
    )


def updated(old: DataFrame, changed: DataFrame, readings: DataFrame) -> DataFrame:
    """The registry ``old`` after the rows ``changed`` of the keyed table ``readings``."""
    new = station_states(changed).select("station_id", *(F.col(c).alias(f"new_{c}") for c in ("first_seen_utc", "latest", "known")))
    both = old.join(new, "station_id", "full")
    newer = [F.coalesce(F.col(f"new_{c}.ts") >= F.col(f"{c}.ts"), F.col(f"{c}.ts").isNull()) for c in ("latest", "known")]
    current = both.select(
        "station_id",
        F.least("first_seen_utc", "new_first_seen_utc").alias("first_seen_utc"),
        *(F.when(newer[i], F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) for i, c in enumerate(("latest", "known"))),
    )
    taken_back = changed.where(station_capacity("free_bikes", "empty_slots").isNull()).select("station_id", F.col("snapshot_ts_utc").alias("at"))
    lost = current.join(taken_back, (current.station_id == taken_back.station_id) & (F.col("known.ts") == F.col("at")), "left_semi")
    # The lost are few; without the hint every reading would be sent to find theirs.
    again = station_states(readings.join(F.broadcast(lost.select("station_id")), "station_id", "left_semi"))
    kept = current.join(lost.select("station_id"), "station_id", "left_anti")
    return kept.unionByName(again.select(*current.columns))


def read_registry(store: TableStore) -> DataFrame:
    """The registry with one column for each value."""
    rows = store.read(REGISTRY, SCHEMA)
    return rows.select(
        "station_id",
        "first_seen_utc",
        F.col("latest.ts").alias("last_seen_utc"),
        *(F.col(f"latest.{c}").alias(c) for c in STATION_VALUES),
        F.col("known.capacity").alias("capacity"),
        F.when(F.col("known.capacity").isNotNull(), F.col("known.ts")).alias("capacity_at_utc"),
    )


def current_status(store: TableStore) -> DataFrame:
    """The current-status mart, from the registry alone."""
    return marts.status_from_latest(read_registry(store).withColumnRenamed("last_seen_utc", "snapshot_ts_utc"))


def capacity_state(store: TableStore) -> DataFrame:
    """What a snapshot run of the capacity history needs to know of each station, from the registry alone."""
    known = F.col("known")
    return store.read(REGISTRY, SCHEMA).where(known["capacity"].isNotNull()).select(
        "station_id",
        known["name"].alias("name"),
        known["capacity"].alias("capacity"),
        known["lat"].alias("latitude"),
        known["lon"].alias("longitude"),
        to_wallclock(known["ts"]).alias("updated_at"),
    )
