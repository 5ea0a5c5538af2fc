"""Runnable jobs: each reads the raw tables under a data folder and returns a result.

Every function here has the signature ``(spark, data_dir, **params)`` and
returns a DataFrame.  Parameters left out are derived from the data (see
``dockline.params``).  The functions only wire tables to the models; the
work is in ``dockline.plans``, ``dockline.operators`` and
``dockline.sources``.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline import params
from dockline.functions.scalars import truncate_to_hour, ts_literal
from dockline.operators import history, latest, merge, quality
from dockline.plans import (
    alternatives,
    build,
    checks,
    forecast,
    hourly,
    incremental,
    ingest,
    insights,
    loads,
    marts,
    operations,
    registry,
    repair,
    staging,
    training,
    usage,
)
from dockline.schemas import STATION_VALUES
from dockline.session import new_work_dir, use_utc
from dockline.sources import payloads, raw
from dockline.sources.store import TableStore

LOGGER = logging.getLogger(__name__)


def _logs(spark: SparkSession, data_dir: str):
    use_utc(spark)
    return raw.station_log(spark, data_dir), raw.weather_log(spark, data_dir)


def _as_of(log: DataFrame, as_of: datetime | None) -> datetime:
    return as_of if as_of is not None else params.default_as_of(log)


def _written(spark: SparkSession, name: str, df: DataFrame, dated_by: str | None = None) -> DataFrame:
    """Overwrite the stored table ``name`` with ``df``, by date if ``dated_by`` is given, and read it back."""
    store, rows = _store(spark, name), df if dated_by is None else incremental.partitioned(df, dated_by)
    store.declare(name, rows.schema)
    store.write(name, rows, incremental.PART if dated_by else None)
    return store.read(name).select(*df.columns)


# --- staging and hourly -------------------------------------------------


def stg_station_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed station readings, one per station and snapshot time, latest load winning."""
    log, _ = _logs(spark, data_dir)
    return staging.stg_station_snapshot(log)


def stg_weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly weather, one row per hour from its latest load."""
    _, wlog = _logs(spark, data_dir)
    return staging.stg_weather_hourly(wlog)


def int_bikes_docked_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes docked per station and UTC hour, from the hour's last reading."""
    log, _ = _logs(spark, data_dir)
    return _written(spark, "int_bikes_docked_hourly", hourly.int_bikes_docked_hourly(log), "date_hour_utc")


def int_bikes_moved_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network-wide bikes moved per hour, from station changes between observed hours."""
    log, _ = _logs(spark, data_dir)
    moved = hourly.int_bikes_moved_hourly(hourly.int_bikes_docked_hourly(log))
    return _written(spark, "int_bikes_moved_hourly", moved, "date_hour_utc")


def station_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in each station's docked bikes since its previous observed hour."""
    log, _ = _logs(spark, data_dir)
    return hourly.station_deltas(hourly.int_bikes_docked_hourly(log))


def hourly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network arrivals and departures per hour."""
    log, _ = _logs(spark, data_dir)
    return hourly.hourly_flows(hourly.station_deltas(hourly.int_bikes_docked_hourly(log)))


def hourly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Docked bikes over the station's latest known capacity, per station-hour."""
    log, _ = _logs(spark, data_dir)
    return hourly.hourly_occupancy(hourly.int_bikes_docked_hourly(log), staging.stg_station_snapshot(log))


# --- marts --------------------------------------------------------------


def _moved_in_horizon(log: DataFrame, as_of: datetime, days: int) -> DataFrame:
    """Ride estimates for the horizon only (older history only seeds each station's first delta)."""
    return incremental.moved_since(log, hourly.horizon_start(as_of, days))


def mart_hourly_ride_trend(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Ride estimates by hour of day over the last 30 days."""
    log, _ = _logs(spark, data_dir)
    as_of = _as_of(log, as_of)
    trend = marts.mart_hourly_ride_trend(_moved_in_horizon(log, as_of, 30), as_of)
    return marts.presented("mart_hourly_ride_trend", _written(spark, "mart_hourly_ride_trend", trend))


def mart_hourly_rides_by_day_of_week(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Ride estimates by weekday and hour over the last 30 days."""
    log, _ = _logs(spark, data_dir)
    as_of = _as_of(log, as_of)
    by_dow = marts.mart_hourly_rides_by_day_of_week(_moved_in_horizon(log, as_of, 30), as_of)
    return marts.presented("mart_hourly_rides_by_day_of_week", _written(spark, "mart_hourly_rides_by_day_of_week", by_dow))


def mart_daily_weather_rides(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Daily rides beside daily weather for the last 90 days."""
    log, wlog = _logs(spark, data_dir)
    as_of = _as_of(log, as_of)
    start = marts.first_whole_day(hourly.horizon_start(as_of, 90))
    moved = incremental.moved_since(log, start)
    daily = marts.mart_daily_weather_rides(moved, staging.stg_weather_hourly(wlog), as_of)
    return marts.presented("mart_daily_weather_rides", _written(spark, "mart_daily_weather_rides", daily, "date"))


def _problem_summary(spark: SparkSession, data_dir: str, as_of: datetime | None, names: str) -> DataFrame:
    log, _ = _logs(spark, data_dir)
    as_of = _as_of(log, as_of)
    docked = incremental.docked_since(log, hourly.horizon_start(as_of, 30))
    return marts.mart_station_problem_summary(docked, staging.stg_station_snapshot(log), as_of, names=names)


def mart_station_problem_summary(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Stations empty or full in the last 30 days, one row per name carried."""
    problems = _written(spark, "mart_station_problem_summary", _problem_summary(spark, data_dir, as_of, "all"))
    return marts.presented("mart_station_problem_summary", problems)


def station_problem_summary_latest_name(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Problem stations, one row each, named by their latest name."""
    return _problem_summary(spark, data_dir, as_of, "latest")


def mart_station_status_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's latest reading and occupancy (capacity above zero only)."""
    log, _ = _logs(spark, data_dir)
    return marts.presented(
        "mart_station_status_current", _written(spark, "mart_station_status_current", marts.mart_station_status_current(log))
    )


def daily_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total estimated rides per UTC date over all history."""
    log, _ = _logs(spark, data_dir)
    return marts.daily_rides(hourly.int_bikes_moved_hourly(hourly.int_bikes_docked_hourly(log)))


def daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rain total and mean wind, temperature and humidity per UTC date."""
    _, wlog = _logs(spark, data_dir)
    return marts.daily_weather(staging.stg_weather_hourly(wlog))


def station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct name each station has carried."""
    log, _ = _logs(spark, data_dir)
    return marts.station_names(staging.stg_station_snapshot(log))


def station_problem_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty and full hours per station and date over all history."""
    log, _ = _logs(spark, data_dir)
    return marts.station_problem_daily(hourly.int_bikes_docked_hourly(log), staging.stg_station_snapshot(log))


# --- landed payloads ----------------------------------------------------


def _station_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return raw.station_payloads(spark, data_dir)


def _weather_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return raw.weather_payloads(spark, data_dir)


def parse_station_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station readings shredded from landed station responses."""
    return payloads.parse_station_payloads(_station_payloads(spark, data_dir))


def station_payload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed station responses that are not JSON, and elements without an id."""
    return payloads.station_payload_rejects(_station_payloads(spark, data_dir))


def resolve_station_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed station element's capacity: declared slots, else bikes plus docks."""
    return payloads.resolve_station_capacity(_station_payloads(spark, data_dir))


def station_payload_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed station response: valid or not, feed time, station count."""
    return payloads.station_payload_summary(_station_payloads(spark, data_dir))


def preview_station_payload(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` station elements of every landed response."""
    return payloads.preview_station_payload(_station_payloads(spark, data_dir), n)


def check_station_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed station elements whose declared slots disagree with bikes plus docks."""
    return payloads.check_station_capacity(_station_payloads(spark, data_dir))


def parse_weather_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly weather rows zipped from landed weather responses."""
    return payloads.parse_weather_payloads(_weather_payloads(spark, data_dir))


def weather_payload_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed weather response: valid or not, number of hourly points."""
    return payloads.weather_payload_summary(_weather_payloads(spark, data_dir))


def preview_weather_payload(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` hourly points of every landed weather response."""
    return payloads.preview_weather_payload(_weather_payloads(spark, data_dir), n)


# --- keyed raw tables, ingest and merges ---------------------------------


HISTORY_SCHEMA = (
    "station_id string, name string, capacity int, latitude double, longitude double, "
    "updated_at timestamp_ntz, valid_from timestamp_ntz, valid_to timestamp_ntz"
)


def _store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, new_work_dir(spark, label))


def upsert_station_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the station load log into the keyed table, stored and read back."""
    log, _ = _logs(spark, data_dir)
    store = _store(spark, "station-table")
    ingest.build_station_table(store, log)
    return ingest.read_station_table(store)


def upsert_weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the weather load log into the keyed hourly table, stored and read back."""
    _, wlog = _logs(spark, data_dir)
    store = _store(spark, "weather-table")
    ingest.build_weather_table(store, wlog)
    return ingest.read_weather_table(store)


def ingest_station_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed station table from the log, then the landed responses upserted into it."""
    log, _ = _logs(spark, data_dir)
    store = _store(spark, "ingest-stations")
    ingest.build_station_table(store, log)
    upserted = ingest.ingest_station_batch(store, raw.station_payloads(spark, data_dir), "landed")
    LOGGER.info("%d station readings upserted", upserted)
    return ingest.read_station_table(store)


def ingest_weather_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed weather table from the log, then the landed responses upserted into it."""
    _, wlog = _logs(spark, data_dir)
    store = _store(spark, "ingest-weather")
    ingest.build_weather_table(store, wlog)
    upserted = ingest.ingest_weather_batch(store, raw.weather_payloads(spark, data_dir))
    LOGGER.info("%d weather hours upserted", upserted)
    return ingest.read_weather_table(store)


def _weather_split(wlog: DataFrame, t: datetime | None) -> datetime:
    return t if t is not None else params.default_split(wlog)


def merge_by_key(spark: SparkSession, data_dir: str, t: datetime | None = None) -> DataFrame:
    """Hourly weather built from loads before ``t``, merged with the rebuild from later loads."""
    _, wlog = _logs(spark, data_dir)
    t = _weather_split(wlog, t)
    target = staging.stg_weather_hourly(incremental.loaded_before(wlog, t))
    batch = staging.stg_weather_hourly(wlog.where(F.col("loaded_at_utc") >= ts_literal(t)))
    store = _store(spark, "weather-merge")
    store.declare("weather", incremental.partitioned(target, "date_hour_utc").schema)
    store.write("weather", incremental.partitioned(target, "date_hour_utc"), incremental.PART)
    fresh = incremental.partitioned(batch, "date_hour_utc")
    store.overwrite_partitions("weather", fresh, incremental.PART, lambda old, new: merge.merge_by_key(old, new, ["date_hour_utc"]))
    return store.read("weather").select(*target.columns)


def merge_schema_change(spark: SparkSession, data_dir: str, t: datetime | None = None) -> DataFrame:
    """As ``merge_by_key`` with a target lacking cloud cover and a batch lacking pressure."""
    _, wlog = _logs(spark, data_dir)
    t = _weather_split(wlog, t)
    target = staging.stg_weather_hourly(incremental.loaded_before(wlog, t)).drop("cloud_cover_pct")
    batch = staging.stg_weather_hourly(wlog.where(F.col("loaded_at_utc") >= ts_literal(t))).drop("pressure_hpa")
    return merge.merge_schema_change(target, batch, ["date_hour_utc"], "sync_all_columns")


def trailing_window(spark: SparkSession, data_dir: str, as_of: datetime | None = None, days: int = 30) -> DataFrame:
    """Staged readings from ``days`` before ``as_of`` on (no upper bound)."""
    log, _ = _logs(spark, data_dir)
    start = hourly.horizon_start(_as_of(log, as_of), days)
    return staging.stg_station_snapshot(incremental.lookback_slice(log, start))


def _split(log: DataFrame, t: datetime | None) -> datetime:
    return t if t is not None else params.default_split(log)


def lookback_slice(spark: SparkSession, data_dir: str, t: datetime | None = None) -> DataFrame:
    """Staged readings an hourly refresh after loads up to ``t`` must recompute."""
    log, _ = _logs(spark, data_dir)
    newest = staging.keyed_station_rows(incremental.loaded_before(log, _split(log, t)))
    hours = newest.select(truncate_to_hour("snapshot_ts_utc").alias("date_hour_utc"))
    cutoff = incremental.hourly_cutoff(hours, incremental.DOCKED_LOOKBACK)
    return staging.stg_station_snapshot(incremental.lookback_slice(log, cutoff))


def latest_per_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's latest staged reading within each UTC hour."""
    log, _ = _logs(spark, data_dir)
    rows = staging.keyed_station_rows(log)
    picked = latest.latest_per_bucket(
        rows,
        ["station_id"],
        truncate_to_hour("snapshot_ts_utc"),
        "date_hour_utc",
        ["snapshot_ts_utc", "loaded_at_utc"],
        ["snapshot_ts_utc", *STATION_VALUES],
    )
    staged = staging.staged_columns(picked.drop("date_hour_utc"))
    return staged.withColumn("date_hour_utc", truncate_to_hour("snapshot_ts_utc"))


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's latest staged reading over all history."""
    log, _ = _logs(spark, data_dir)
    picked = marts.latest_reading_per_station(log)
    return staging.staged_columns(picked)


def docked_hourly_incremental(spark: SparkSession, data_dir: str, t: datetime | None = None) -> DataFrame:
    """Stored docked table built from loads before ``t``, then refreshed once from the whole log."""
    log, _ = _logs(spark, data_dir)
    store = _store(spark, "docked-incremental")
    target = hourly.int_bikes_docked_hourly(incremental.loaded_before(log, _split(log, t)))
    store.write("docked", incremental.partitioned(target, "date_hour_utc"), incremental.PART)
    incremental.refresh_stored_hourly(
        store, "docked", lambda c: incremental.docked_slice(log, c), incremental.DOCKED_LOOKBACK
    )
    return store.read("docked").select(*target.columns)


def moved_hourly_incremental(spark: SparkSession, data_dir: str, t: datetime | None = None) -> DataFrame:
    """Stored ride-estimate table built from loads before ``t``, then refreshed once."""
    log, _ = _logs(spark, data_dir)
    store = _store(spark, "moved-incremental")
    early = incremental.loaded_before(log, _split(log, t))
    target = hourly.int_bikes_moved_hourly(hourly.int_bikes_docked_hourly(early))
    store.write("moved", incremental.partitioned(target, "date_hour_utc"), incremental.PART)
    incremental.refresh_stored_hourly(
        store, "moved", lambda c: incremental.moved_slice(log, c), incremental.MOVED_LOOKBACK
    )
    return store.read("moved").select(*target.columns)


def daily_weather_rides_incremental(
    spark: SparkSession, data_dir: str, t: datetime | None = None, as_of: datetime | None = None
) -> DataFrame:
    """Stored daily mart built from loads before ``t``, then refreshed once from both logs."""
    log, wlog = _logs(spark, data_dir)
    as_of = _as_of(log, as_of)
    t = _split(log, t)
    store = _store(spark, "daily-incremental")
    early = incremental.loaded_before(log, t)
    early_w = staging.stg_weather_hourly(incremental.loaded_before(wlog, t))
    moved = hourly.int_bikes_moved_hourly(hourly.int_bikes_docked_hourly(early))
    target = marts.mart_daily_weather_rides(moved, early_w, as_of)
    store.write("daily", incremental.partitioned(target, "date"), incremental.PART)
    stg_w = staging.stg_weather_hourly(wlog)
    incremental.refresh_stored_daily(store, "daily", lambda c: incremental.daily_slice(log, stg_w, as_of, c))
    return store.read("daily").select(*target.columns)


def docked_hourly_schema_sync(spark: SparkSession, data_dir: str, t: datetime | None = None) -> DataFrame:
    """As ``docked_hourly_incremental`` with a stored table that lacks the capacity and has a column that the model lost."""
    log, _ = _logs(spark, data_dir)
    store = _store(spark, "docked-schema")
    older = hourly.int_bikes_docked_hourly(incremental.loaded_before(log, _split(log, t)))
    older = older.drop("capacity").withColumn("source", F.lit(merge.DEFAULT_SOURCE))
    store.write("docked", incremental.partitioned(older, "date_hour_utc"), incremental.PART)
    incremental.refresh_stored_hourly(
        store, "docked", lambda c: incremental.docked_slice(log, c), incremental.DOCKED_LOOKBACK
    )
    return store.read("docked").drop(incremental.PART)


def late_payload_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides by hour after archived station responses were ingested and every hour that they change was repaired."""
    log, _ = _logs(spark, data_dir)
    store = _store(spark, "backfill")
    ingest.build_station_table(store, log)
    repair.build_hourly(store)
    ingest.ingest_station_batch(store, raw.station_payload_archive(spark, data_dir), "archive")
    hours = repair.repair_hourly(store, loads.changed_readings(store, merge.RESPONSE_LOAD))
    LOGGER.info("%d hours of the ride estimate repaired", len(hours))
    return store.read(repair.MOVED).drop(incremental.PART)


def raw_load_incremental(spark: SparkSession, data_dir: str, days_at_once: int = 15) -> DataFrame:
    """Upsert both load logs into stored tables in order of load, and report what each day's load brought."""
    log, wlog = _logs(spark, data_dir)
    store = _store(spark, "daily-loads")
    report = []
    for span in loads.spans([log, wlog], days_at_once):
        report += loads.apply_loads(store, log, wlog, span)
    return spark.createDataFrame(report, loads.REPORT)


def station_registry(spark: SparkSession, data_dir: str, days_at_once: int = 15) -> DataFrame:
    """One stored row per station with its latest state and last known capacity, updated from each load."""
    log, _ = _logs(spark, data_dir)
    store = _store(spark, "registry")
    for span in loads.spans([log], days_at_once):
        loads.create_tables(store)
        ingest.upsert_station_log(store, loads.rows_of(log, span), load=loads.load_number(span[1]))
        registry.update_registry(store, loads.changed_readings(store, loads.load_number(span[1])))
    return registry.read_registry(store).select(*registry.COLUMNS)


# --- data quality -------------------------------------------------------


def _checked_relations(log: DataFrame, wlog: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The relations that the checks read: both keyed raw tables and the hourly docked table."""
    return merge.upsert_station_snapshots(log), merge.upsert_weather_hourly(wlog), hourly.int_bikes_docked_hourly(log)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows violating the declared not-null checks of the five checked relations."""
    log, wlog = _logs(spark, data_dir)
    return checks.not_null_violations(*_checked_relations(log, wlog))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sixteen declared checks with their failure counts."""
    log, wlog = _logs(spark, data_dir)
    return checks.quality_report(*_checked_relations(log, wlog))


def quality_report_by_date(spark: SparkSession, data_dir: str, days_at_once: int = 15) -> DataFrame:
    """The declared checks' failures for each date of data, kept up to date by each load."""
    log, wlog = _logs(spark, data_dir)
    store = _store(spark, "checks-by-date")
    for span in loads.spans([log, wlog], days_at_once):
        loads.upsert_loads(store, log, wlog, span)
        checks.recheck(store, loads.load_number(span[1]))
    return store.read(checks.BY_DATE).drop(incremental.PART)


def station_feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed, how landed responses and the load log agree on the readings that both hold."""
    log, _ = _logs(spark, data_dir)
    return checks.station_feed_overlap(raw.station_payloads(spark, data_dir), raw.station_payload_archive(spark, data_dir), log)


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """(station_id, snapshot_ts_utc) pairs loaded more than once."""
    log, _ = _logs(spark, data_dir)
    return quality.check_unique_combination(log, ["station_id", "snapshot_ts_utc"])


def check_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly docked rows with negative bikes or capacity."""
    log, _ = _logs(spark, data_dir)
    docked = hourly.int_bikes_docked_hourly(log)
    return quality.check_accepted_range(docked, ["station_id", "date_hour_utc"], ["bikes_docked", "capacity"])


def source_freshness(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Age of each raw source's newest load against its warn and error limits."""
    log, wlog = _logs(spark, data_dir)
    return quality.source_freshness({"station_snapshot": log, "weather_hourly": wlog}, _as_of(log, as_of))


def load_cycle_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both raw sources' freshness at every 20-minute load cycle."""
    log, wlog = _logs(spark, data_dir)
    return quality.load_cycle_freshness({"station_snapshot": log, "weather_hourly": wlog})


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station log rows loaded more than 48 hours after their snapshot time."""
    log, _ = _logs(spark, data_dir)
    return quality.late_arrivals(log)


# --- type-2 history -----------------------------------------------------


def snap_station_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of daily snapshot runs: backfilled in one pass, stored, then the last run applied."""
    log, _ = _logs(spark, data_dir)
    store = _store(spark, "station-history")
    last_run = params.scalar(log, F.date_add(F.to_date(F.max("loaded_at_utc")), 1).cast("timestamp_ntz"))
    earlier = incremental.loaded_before(log, last_run - timedelta(days=1))
    store.write("snap_station_capacity", history.snapshot_history(earlier))
    stored = store.read("snap_station_capacity", HISTORY_SCHEMA)
    after = history.snapshot_run(stored, log, last_run)
    store.replace_whole("snap_station_capacity", after)
    return store.read("snap_station_capacity", HISTORY_SCHEMA)


def snapshot_history_as_of(spark: SparkSession, data_dir: str, t: datetime | None = None) -> DataFrame:
    """Each station's version of the type-2 history valid at ``t``."""
    log, _ = _logs(spark, data_dir)
    t = t if t is not None else params.default_history_point(log)
    return history.history_as_of(history.snapshot_history(log), t)


# --- analyses -----------------------------------------------------------


def _daily_mart(spark: SparkSession, data_dir: str, as_of: datetime | None) -> DataFrame:
    return mart_daily_weather_rides(spark, data_dir, as_of)


def station_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Red or green status of each current station."""
    log, _ = _logs(spark, data_dir)
    return insights.station_health(marts.mart_station_status_current(log))


def top_problem_stations(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None, k: int = 10, chronic_pct: float = 20.0
) -> DataFrame:
    """The ``k`` stations with the highest downtime share, flagged chronic."""
    return insights.top_problem_stations(mart_station_problem_summary(spark, data_dir, as_of), k, chronic_pct)


def weekly_ride_trend(spark: SparkSession, data_dir: str, as_of: datetime | None = None, weeks: int = 10) -> DataFrame:
    """Rides per Monday-start week with week-over-week change."""
    return insights.weekly_ride_trend(_daily_mart(spark, data_dir, as_of), weeks)


def weather_ride_correlation(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Pearson correlation of daily rides with rain, wind and temperature."""
    return insights.weather_ride_correlation(_daily_mart(spark, data_dir, as_of))


def wet_dry_ride_means(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Mean daily rides on wet days against dry days."""
    return insights.wet_dry_ride_means(_daily_mart(spark, data_dir, as_of))


def peak_hours(spark: SparkSession, data_dir: str, as_of: datetime | None = None, k: int = 3) -> DataFrame:
    """Busiest and quietest hours for weekdays and weekends."""
    return insights.peak_hours(mart_hourly_rides_by_day_of_week(spark, data_dir, as_of), k)


def approx_hourly_ride_median(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Approximate median ride estimate per hour of day over the last 30 days."""
    log, _ = _logs(spark, data_dir)
    as_of = _as_of(log, as_of)
    return insights.approx_hourly_ride_median(_moved_in_horizon(log, as_of, 30), as_of)


def weather_demand_regression(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Least-squares fit of daily rides on rain, wind and temperature."""
    return insights.weather_demand_regression(spark, _daily_mart(spark, data_dir, as_of))


def weather_forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How later loads revised each hour's weather."""
    _, wlog = _logs(spark, data_dir)
    return insights.weather_forecast_revisions(wlog)


def weather_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far forecasts of temperature and rain were off, by lead time."""
    _, wlog = _logs(spark, data_dir)
    return insights.weather_forecast_error(wlog)


def station_availability_gaps(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Per station and day, hours without a reading beside hours observed empty."""
    log, _ = _logs(spark, data_dir)
    return insights.station_availability_gaps(log, hourly.int_bikes_docked_hourly(log), _as_of(log, as_of))


def station_outage_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unbroken spell in which a station was completely empty or full."""
    log, _ = _logs(spark, data_dir)
    return usage.station_outage_spells(log)


def fleet_utilization_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated fleet size and bikes out on rides, by hour."""
    log, _ = _logs(spark, data_dir)
    return usage.fleet_utilization_hourly(hourly.int_bikes_docked_hourly(log))


def outage_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hour in which a station was empty or full, the nearest station that could serve instead."""
    log, _ = _logs(spark, data_dir)
    return alternatives.outage_alternatives(hourly.int_bikes_docked_hourly(log), alternatives.station_positions(log))


def station_rebalancing_plan(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Bikes to bring to or collect from each station before the weekday peaks."""
    log, _ = _logs(spark, data_dir)
    docked = incremental.docked_since(log, hourly.horizon_start(_as_of(log, as_of), 30))
    return operations.station_rebalancing_plan(docked, marts.mart_station_status_current(log))


def station_dock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Docks missing per station and date against the station's usual capacity."""
    log, _ = _logs(spark, data_dir)
    return operations.station_dock_faults(log)


def station_lost_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals and returns lost per station while it was empty or full."""
    log, _ = _logs(spark, data_dir)
    return operations.station_lost_rides(hourly.int_bikes_docked_hourly(log))


def station_risk_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows to train a model that foresees empty and full stations, with only what was known at each hour."""
    log, wlog = _logs(spark, data_dir)
    last = params.scalar(log, F.max("snapshot_ts_utc").cast("timestamp_ntz"))
    return training.station_risk_training_set(log, wlog, last)


def hourly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast of hourly network rides for the day after the newest ride hour."""
    log, wlog = _logs(spark, data_dir)
    moved = hourly.int_bikes_moved_hourly(hourly.int_bikes_docked_hourly(log))
    return forecast.hourly_demand_forecast(moved, staging.stg_weather_hourly(wlog))


def station_empty_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned chance of a station being empty or full within the next hours."""
    log, wlog = _logs(spark, data_dir)
    occ = hourly.hourly_occupancy(hourly.int_bikes_docked_hourly(log), staging.stg_station_snapshot(log))
    return forecast.station_empty_risk_model(occ, staging.stg_weather_hourly(wlog))


# --- whole runs -----------------------------------------------------------


def full_build(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Full refresh of every model into a fresh store; row count per relation."""
    log, wlog = _logs(spark, data_dir)
    return build.full_build(_store(spark, "full-build"), log, wlog, _as_of(log, as_of))


def scheduled_refresh_chain(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """A full build from log rows loaded before the split time, then one load cycle.

    The cycle's new arrivals are all later log rows and the landed station and
    weather responses.
    """
    log, wlog = _logs(spark, data_dir)
    t = params.default_split(log)
    as_of = _as_of(log, as_of)
    store = _store(spark, "refresh-chain")
    early, early_w = incremental.loaded_before(log, t), incremental.loaded_before(wlog, t)
    ingest.build_station_table(store, early)
    ingest.build_weather_table(store, early_w)
    build.full_build(store, early, early_w, as_of).collect()
    hist = history.snapshot_history(early)
    store.write("snap_station_capacity", hist)
    run_ts = params.scalar(log, F.date_add(F.to_date(F.max("loaded_at_utc")), 1).cast("timestamp_ntz"))
    return build.refresh_cycle(
        store,
        raw.station_payloads(spark, data_dir),
        raw.weather_payloads(spark, data_dir),
        as_of,
        run_ts,
        1,
        station_loads=log.where(F.col("loaded_at_utc") >= ts_literal(t)),
        weather_loads=wlog.where(F.col("loaded_at_utc") >= ts_literal(t)),
    )


def scalar_helpers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scalar helpers (hour, rounded occupancy, safe ratio, calendar fields) per reading."""
    log, _ = _logs(spark, data_dir)
    return staging.scalar_helpers(staging.stg_station_snapshot(log))
