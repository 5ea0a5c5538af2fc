"""Daily loads, repairs of old hours, the station registry and usage reports, against the same rules in plain pandas."""

import math
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from dockline import jobs, schemas
from dockline.operators import merge
from dockline.operators.merge import RESPONSE_LOAD
from dockline.plans import hourly, registry
from dockline.session import new_work_dir, use_utc
from dockline.sources import raw
from dockline.sources.store import TableStore
from tests import plain
from tests.frames import assert_same_rows

HOUR, WEEK = pd.Timedelta(hours=1), pd.Timedelta(days=7)


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture
def store(spark):
    use_utc(spark)
    return TableStore(spark, new_work_dir(spark, "loads-test"))


def test_daily_loads_report_what_they_bring(spark, folder):
    rows = []
    for name, keys in (("station_snapshot", ["station_id", "snapshot_ts_utc"]), ("weather_hourly", ["ts_utc"])):
        log, stored = plain.table(folder, name).drop_duplicates(), set()
        if "station_id" in log:
            log = log[log.station_id != "None"]
        for date, day in log.groupby(log.loaded_at_utc.dt.date):
            own = set(map(tuple, day[keys].to_numpy()))
            new = own - stored
            stored |= own
            rows.append((name, date, len(day), len(new), len(own) - len(new), len(stored)))
    names = ["source", "load_date", "rows_loaded", "keys_inserted", "keys_updated", "table_rows"]
    assert_same_rows(jobs.raw_load_incremental(spark, folder, days_at_once=20), pd.DataFrame(rows, columns=names))


def test_the_registry_equals_one_made_from_all_readings(spark, folder):
    own = plain.readings(plain.table(folder, "station_snapshot"))
    rows = []
    for station, all_ in own.groupby("station_id"):
        last, known = all_.iloc[-1], all_[all_.capacity.notna()]
        capacity = (known.capacity.iloc[-1], known.snapshot_ts_utc.iloc[-1]) if len(known) else (None, None)
        rows.append((station, all_.snapshot_ts_utc.iloc[0], last.snapshot_ts_utc, last.free_bikes, last.empty_slots, last["name"], last.lat, last.lon, *capacity))
    assert_same_rows(jobs.station_registry(spark, folder, days_at_once=20), pd.DataFrame(rows, columns=registry.COLUMNS))


def test_outage_spells(spark, folder):
    own = plain.readings(plain.table(folder, "station_snapshot"))
    rows = []
    for station, all_ in own[own.capacity > 0].groupby("station_id"):
        state = np.where(all_.free_bikes == 0, "empty", np.where(all_.free_bikes == all_.capacity, "full", ""))
        cuts = [0, *(i for i in range(1, len(state)) if state[i] != state[i - 1]), len(state)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if state[a]:
                start, end = all_.snapshot_ts_utc.iloc[a], all_.snapshot_ts_utc.iloc[b] if b < len(state) else None
                rows.append((station, start, state[a], end, b - a, (end - start) / pd.Timedelta(minutes=1) if end else None))
    names = ["station_id", "started_at", "state", "ended_at", "n_readings", "duration_minutes"]
    assert rows
    assert_same_rows(jobs.station_outage_spells(spark, folder), pd.DataFrame(rows, columns=names).astype({"ended_at": "datetime64[us]"}))


def test_fleet_utilization(spark, folder):
    docked = plain.docked(plain.table(folder, "station_snapshot"))
    # A gap of more than a week, so that stations leave the window and come back.
    day = docked.date_hour_utc.min().normalize() + pd.Timedelta(days=12)
    docked = docked[(docked.date_hour_utc < day) | (docked.date_hour_utc >= day + 1.3 * WEEK)]
    hours = docked.groupby("date_hour_utc").agg(seen=("station_id", "size"), bikes=("bikes_docked", "sum"))
    rows, good = [], {}
    for hour, (seen, bikes) in hours.iterrows():
        week = docked[(docked.date_hour_utc > hour - WEEK) & (docked.date_hour_utc <= hour)]
        coverage = seen / week.station_id.nunique()
        if coverage >= 0.7:
            good[hour] = bikes
        values = sorted(b for h, b in good.items() if h > hour - WEEK)
        at = 0.99 * (len(values) - 1)
        fleet = values[math.floor(at)] + (values[math.ceil(at)] - values[math.floor(at)]) * (at - math.floor(at)) if values else None
        rows.append((hour, seen, bikes, coverage, fleet, max(fleet - bikes, 0) if coverage >= 0.7 else None))
    names = ["date_hour_utc", "stations_seen", "bikes_docked", "coverage", "fleet_size", "bikes_in_use"]
    gap = (F.col("date_hour_utc") < F.lit(str(day)).cast("timestamp_ntz")) | (F.col("date_hour_utc") >= F.lit(str(day + 1.3 * WEEK)).cast("timestamp_ntz"))
    use_utc(spark)
    all_docked = hourly.int_bikes_docked_hourly(raw.station_log(spark, folder))
    assert_same_rows(jobs.usage.fleet_utilization_hourly(all_docked.where(gap)), pd.DataFrame(rows, columns=names))


def test_freshness_at_every_load_cycle(spark, folder):
    logs = {name: plain.table(folder, name).loaded_at_utc.sort_values().reset_index(drop=True) for name in ("station_snapshot", "weather_hourly")}
    end = max(log.iloc[-1] for log in logs.values()).ceil("20min")
    rows = []
    for name, log in logs.items():
        warn, error = {"station_snapshot": (30, 60), "weather_hourly": (120, 240)}[name]
        for cycle in pd.date_range(log.iloc[0].ceil("20min"), end, freq="20min"):
            newest = log.iloc[log.searchsorted(cycle, side="right") - 1]
            age = (cycle - newest) / pd.Timedelta(minutes=1)
            rows.append((name, cycle, newest, age, "pass" if age <= warn else "warn" if age <= error else "error"))
    assert_same_rows(jobs.load_cycle_freshness(spark, folder), pd.DataFrame(rows, columns=["source", "cycle_at", "max_loaded_at", "age_minutes", "status"]))
