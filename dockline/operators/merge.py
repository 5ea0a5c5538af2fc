"""Keyed upserts and merges of DataFrames.

Each merge is a union of target and batch rows followed by one grouped
aggregation on the key that picks, per column group, the winning row with
``max_by`` / ``min_by`` over an explicit order.  That is a single shuffle on
the key with map-side combining, the same cost as a full outer join but
without a second pass to resolve the sides, and it collapses repeated keys
inside the batch at the same time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from dockline.operators.latest import latest_per_key
from dockline.plans.staging import keyed_station_rows
from dockline.schemas import STATION_VALUES, WEATHER_MEASURES

DEFAULT_SOURCE = "citybikes"

STATION_TABLE_COLUMNS = [
    "station_id",
    "snapshot_ts_utc",
    *STATION_VALUES,
    "source",
    "loaded_at_utc",
]
WEATHER_TABLE_COLUMNS = ["ts_utc", *WEATHER_MEASURES, "loaded_at_utc"]

# Loads are numbered in order of arrival, and a later load replaces the values
# of earlier ones.  A table is first folded from its load log, then landed
# responses arrive; a load that is applied again keeps its number.
LOG_LOAD, RESPONSE_LOAD = 0, 1
# Version columns a stored keyed table keeps beside its declared columns, so
# that upserts do not depend on the order in which a load's batches are
# applied: the load, then the load or fetch time, poll id and array position
# of the row that gave the values.  The station table also records the load
# that first brought the key.
VERSION_COLUMNS = ["v_load", "v_ts", "v_poll", "v_pos"]


READING = ["station_id", "snapshot_ts_utc"]


def _struct(cols: Sequence[str]):
    return F.struct(*[F.col(c) for c in cols])


def _by_reading(rows: DataFrame, part: str | None) -> GroupedData:
    """Rows grouped by reading, each sent once to the task of its station and day or, if given, of its table partition.

    Few rows share a reading, so combining them before they are sent would save
    nothing; a station's rows are alike, and take less when they are sent together.
    """
    if part:
        return rows.repartition(part).groupBy(part, *READING)
    return rows.withColumn("_day", F.to_date("snapshot_ts_utc")).repartition("station_id", "_day").groupBy("_day", *READING)


def upsert_station_snapshots(log: DataFrame) -> DataFrame:
    """Fold the station load log into the keyed table, as if applied load by load.

    Per (station_id, snapshot_ts_utc): the five reading values come from the
    latest load (NULLs included); ``source`` and ``loaded_at_utc`` from the
    first.  Rows with the missing-id marker are left out.
    """
    rows = keyed_station_rows(log)
    out = _by_reading(rows, None).agg(
        # One by one, so that columns that aren't used are never read or sent.
        *[F.max_by(c, "loaded_at_utc").alias(c) for c in STATION_VALUES],
        F.min_by("source", "loaded_at_utc").alias("source"),
        F.min("loaded_at_utc").alias("loaded_at_utc"),
    )
    return out.select(*STATION_TABLE_COLUMNS)


def fold_station_log(log: DataFrame, load: int = LOG_LOAD, part: str | None = None) -> DataFrame:
    """The keyed table of ``upsert_station_snapshots`` with version columns, so that later loads can be upserted.

    With ``part``, a column that follows from the reading's time, the result
    keeps it and has the rows of each of its values in one task.
    """
    out = _by_reading(keyed_station_rows(log), part).agg(
        F.max_by(F.struct(*STATION_VALUES, F.col("loaded_at_utc").alias("v_ts")), F.col("loaded_at_utc")).alias("v"),
        F.min_by(_struct(["source", "loaded_at_utc"]), F.col("loaded_at_utc")).alias("f"),
    )
    return out.select(
        "station_id",
        "snapshot_ts_utc",
        *[F.col("v")[c].alias(c) for c in STATION_VALUES],
        F.col("f")["source"].alias("source"),
        F.col("f")["loaded_at_utc"].alias("loaded_at_utc"),
        F.lit(load).alias("v_load"),
        F.col("v")["v_ts"].alias("v_ts"),
        F.lit(None).cast("bigint").alias("v_poll"),
        F.lit(None).cast("int").alias("v_pos"),
        F.lit(load).alias("first_load"),
        *([part] if part else []),
    )


def upsert_weather_hourly(log: DataFrame) -> DataFrame:
    """Fold the weather load log: each hour takes every column from its latest load."""
    return latest_per_key(
        log.where(F.col("ts_utc").isNotNull()), ["ts_utc"], ["loaded_at_utc"], WEATHER_TABLE_COLUMNS
    ).select(*WEATHER_TABLE_COLUMNS)


def with_log_versions(table: DataFrame, load: int = LOG_LOAD) -> DataFrame:
    """Version columns for rows folded from a load log (when not already present)."""
    if "v_load" in table.columns:
        return table
    out = table.select(
        *table.columns,
        F.lit(load).alias("v_load"),
        F.col("loaded_at_utc").alias("v_ts"),
        F.lit(None).cast("bigint").alias("v_poll"),
        F.lit(None).cast("int").alias("v_pos"),
    )
    return out.withColumn("first_load", F.lit(load)) if "snapshot_ts_utc" in table.columns else out


def apply_station_batch(target: DataFrame, batch: DataFrame, load: int = RESPONSE_LOAD, part: str | None = None) -> DataFrame:
    """Upsert parsed station elements into the keyed station table.

    ``batch`` has poll_id, pos, fetched_at, station_id, snapshot_ts_utc and
    the five values; elements without an id must already be removed.  Per
    key, the element with the latest (fetched_at, poll_id, pos) gives the
    values, a NULL overwriting a stored value.  A key that an earlier load
    brought keeps its ``source`` and ``loaded_at_utc``; a new one gets the
    default source and the earliest ``fetched_at`` of its elements.  The result
    carries the version columns, so applying a load's batches in any order, or
    one batch twice, gives the same table.  ``part`` is as in ``fold_station_log``.
    """
    parts = [part] if part else []
    t = with_log_versions(target).select(
        "station_id", "snapshot_ts_utc", *STATION_VALUES, "source", "loaded_at_utc", *VERSION_COLUMNS, "first_load", *parts
    )
    b = batch.select(
        "station_id",
        "snapshot_ts_utc",
        *STATION_VALUES,
        F.lit(DEFAULT_SOURCE).alias("source"),
        F.col("fetched_at").alias("loaded_at_utc"),
        F.lit(load).alias("v_load"),
        F.col("fetched_at").alias("v_ts"),
        F.col("poll_id").cast("bigint").alias("v_poll"),
        F.col("pos").cast("int").alias("v_pos"),
        F.lit(load).alias("first_load"),
        *parts,
    )
    return _newest_station_rows(t.unionByName(b), part)


def apply_station_log(target: DataFrame, log: DataFrame, load: int = LOG_LOAD, part: str | None = None) -> DataFrame:
    """Upsert further load-log rows into a stored keyed station table; applying them again changes nothing."""
    return _newest_station_rows(with_log_versions(target).unionByName(with_log_versions(keyed_station_rows(log), load)), part)


def apply_weather_log(target: DataFrame, log: DataFrame, load: int = LOG_LOAD) -> DataFrame:
    """Upsert further load-log rows into a stored keyed weather table."""
    return _newest_weather_rows(with_log_versions(target).unionByName(with_log_versions(upsert_weather_hourly(log), load)))


def _newest_station_rows(rows: DataFrame, part: str | None = None) -> DataFrame:
    """One row per key: values of its latest version, source and load time of its first."""
    merged = _by_reading(rows, part).agg(
        F.max_by(_struct([*STATION_VALUES, *VERSION_COLUMNS]), _struct(VERSION_COLUMNS)).alias("v"),
        F.min_by(_struct(["source", "loaded_at_utc", "first_load"]), _struct(["first_load", "loaded_at_utc"])).alias("f"),
    )
    return merged.select(
        "station_id",
        "snapshot_ts_utc",
        *[F.col("v")[c].alias(c) for c in STATION_VALUES],
        F.col("f")["source"].alias("source"),
        F.col("f")["loaded_at_utc"].alias("loaded_at_utc"),
        *[F.col("v")[c].alias(c) for c in VERSION_COLUMNS],
        F.col("f")["first_load"].alias("first_load"),
        *([part] if part else []),
    )


def apply_weather_batch(target: DataFrame, batch: DataFrame, load: int = RESPONSE_LOAD) -> DataFrame:
    """Upsert parsed weather points into the keyed weather table.

    Per hour in the batch, the point with the latest (fetched_at, poll_id,
    pos) replaces all measures (NULLs included) and sets ``loaded_at_utc`` to
    its ``fetched_at``; other hours stay unchanged.  Version columns make the
    result independent of batch order and replays.
    """
    t = with_log_versions(target).select("ts_utc", *WEATHER_MEASURES, "loaded_at_utc", *VERSION_COLUMNS)
    b = batch.select(
        "ts_utc",
        *WEATHER_MEASURES,
        F.col("fetched_at").alias("loaded_at_utc"),
        F.lit(load).alias("v_load"),
        F.col("fetched_at").alias("v_ts"),
        F.col("poll_id").cast("bigint").alias("v_poll"),
        F.col("pos").cast("int").alias("v_pos"),
    )
    return _newest_weather_rows(t.unionByName(b))


def _newest_weather_rows(rows: DataFrame) -> DataFrame:
    cols = [*WEATHER_MEASURES, "loaded_at_utc", *VERSION_COLUMNS]
    merged = rows.groupBy("ts_utc").agg(F.max_by(_struct(cols), _struct(VERSION_COLUMNS)).alias("v"))
    return merged.select("ts_utc", *[F.col("v")[c].alias(c) for c in cols])


def merge_by_key(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace target rows whose key is in the batch; keep the rest (delete + insert).

    An empty batch returns the target, an empty target the batch.
    """
    keys = list(keys)
    kept = target.join(batch.select(*keys), keys, "left_anti")
    return kept.unionByName(batch)


SCHEMA_MODES = ("sync_all_columns", "append_new_columns", "ignore", "fail")


def merge_schema_change(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], on_schema_change: str = "sync_all_columns"
) -> DataFrame:
    """Merge by key when the batch's columns differ from the target's.

    ``sync_all_columns``: the result has the batch's columns and types;
    target-only columns are dropped and batch-only columns are NULL on kept
    target rows.  ``append_new_columns``: target columns then new batch
    columns; nothing is dropped.  ``ignore``: the target's columns only.
    ``fail``: raise when the column sets differ.
    """
    if on_schema_change not in SCHEMA_MODES:
        raise ValueError(f"on_schema_change must be one of {SCHEMA_MODES}")
    keys = list(keys)
    t_types = dict(target.dtypes)
    b_types = dict(batch.dtypes)
    if on_schema_change == "fail" and t_types != b_types:
        raise ValueError("batch columns differ from the target's")
    if on_schema_change == "sync_all_columns":
        columns = [(c, b_types[c]) for c in batch.columns]
    elif on_schema_change == "append_new_columns":
        columns = [(c, t_types[c]) for c in target.columns] + [
            (c, b_types[c]) for c in batch.columns if c not in t_types
        ]
    else:
        columns = [(c, t_types[c]) for c in target.columns]

    def conform(df: DataFrame) -> DataFrame:
        have = set(df.columns)
        return df.select(
            *[(F.col(c) if c in have else F.lit(None)).cast(t).alias(c) for c, t in columns]
        )

    kept = target.join(batch.select(*keys), keys, "left_anti")
    return conform(kept).unionByName(conform(batch))
