"""Reports for those who run the stations, against the same rules in plain pandas."""

import math
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from dockline import jobs
from tests import plain
from tests.frames import assert_same_rows

HOUR, DAY = pd.Timedelta(hours=1), pd.Timedelta(days=1)


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture
def log(folder):
    return plain.table(folder, "station_snapshot")


def metres(a, b):
    """Great-circle distance by the haversine formula."""
    (lat1, lon1), (lat2, lon2) = np.radians(a), np.radians(b)
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(min(h, 1)))


def nearest_by_comparing_all(docked, places):
    """Distance to the nearest station that could serve, for each outage."""
    out = {}
    for hour, own in docked[docked.capacity > 0].groupby("date_hour_utc"):
        for r in own.itertuples():
            if r.bikes_docked in (0, r.capacity):
                serving = own[own.bikes_docked > 0] if r.bikes_docked == 0 else own[own.bikes_docked < own.capacity]
                known = [s for s in serving.station_id if s in places] if r.station_id in places else []
                out[r.station_id, hour] = min((metres(places[r.station_id], places[s]) for s in known), default=None)
    return out


def same_distances(got, expected):
    assert len(got) == len(expected)
    for r in got:
        want = expected[r.station_id, pd.Timestamp(r.date_hour_utc)]
        assert (r.distance_m is None) == (want is None) == (r.alternative_id is None)
        assert want is None or math.isclose(r.distance_m, want, rel_tol=1e-6, abs_tol=1e-3)


def test_outage_alternatives(spark, folder, log):
    own = log[(log.station_id != "None") & log.lat.between(-90, 90) & log.lon.between(-180, 180)]
    last = own.sort_values(["snapshot_ts_utc", "loaded_at_utc"]).drop_duplicates("station_id", keep="last")
    places = {r.station_id: (r.lat, r.lon) for r in last.itertuples()}
    hours = plain.docked(log)
    some = np.sort(hours.date_hour_utc.unique())[::23]
    got = [r for r in jobs.outage_alternatives(spark, folder).collect() if np.datetime64(r.date_hour_utc) in some]
    assert got
    same_distances(got, nearest_by_comparing_all(hours[hours.date_hour_utc.isin(some)], places))


def test_rebalancing_plan(spark, folder, log):
    as_of, rows = log.loaded_at_utc.max(), []
    hours = plain.docked(log)
    hours = hours[(hours.date_hour_utc >= as_of - 30 * DAY) & (hours.date_hour_utc.dt.dayofweek < 5)]
    at = {(r.station_id, r.date_hour_utc): r.bikes_docked for r in hours.itertuples()}
    for r in plain.status(log).itertuples():
        for dispatch in (6, 15):
            own = [(h, b) for (s, h), b in at.items() if s == r.station_id and h.hour == dispatch]
            changes = [at[r.station_id, h + 3 * HOUR] - b for h, b in own if (r.station_id, h + 3 * HOUR) in at]
            if changes and r.capacity >= 3:
                mean = sum(changes) / len(changes)
                move = min((m for m in range(-500, 500) if 1 <= r.bikes_available + mean + m <= r.capacity - 1), key=abs)
                rows.append((r.station_id, dispatch, r.bikes_available, r.capacity, len(changes), mean, move))
    names = ["station_id", "dispatch_hour", "bikes_now", "capacity", "n_days", "expected_change", "bikes_to_move"]
    assert any(row[-1] > 0 for row in rows) and any(row[-1] < 0 for row in rows)
    assert_same_rows(jobs.station_rebalancing_plan(spark, folder), pd.DataFrame(rows, columns=names))


def test_dock_faults(spark, folder, log):
    own, rows = plain.readings(log), []
    own = own[(own.free_bikes >= 0) & (own.empty_slots >= 0)]
    for station, all_ in own.assign(date=own.snapshot_ts_utc.dt.normalize()).groupby("station_id"):
        for date, day in all_.groupby("date"):
            usual = all_[(all_.date > date - 7 * DAY) & (all_.date <= date)].capacity.mode().max()
            missing = (usual - day.capacity).clip(lower=0)
            rows.append((station, date.date(), len(day), usual, (missing > 0).sum(), missing.mean()))
    names = ["station_id", "date", "n_readings", "usual_capacity", "n_short", "mean_docks_missing"]
    assert_same_rows(jobs.station_dock_faults(spark, folder), pd.DataFrame(rows, columns=names))


def test_lost_rides(spark, folder, log):
    hours = plain.docked(log)
    known = {(r.station_id, r.date_hour_utc): (r.bikes_docked, r.capacity) for r in hours[hours.capacity > 0].itertuples()}
    starts = {}
    for (station, hour), (bikes, _) in known.items():
        if (station, hour - HOUR) in known:
            before, capacity = known[station, hour - HOUR]
            slot = (hour.hour, hour.dayofweek >= 5)
            starts.setdefault(station, []).append((slot, bikes - before, before == 0, before == capacity))
    rows = []
    for station, own in starts.items():
        lost = [0.0, 0.0]
        for i, sign in enumerate((-1, 1)):
            for slot in {r[0] for r in own}:
                rides = [max(sign * r[1], 0) for r in own if r[0] == slot and not r[2 + i]]
                lost[i] += sum(r[2 + i] for r in own if r[0] == slot) * np.mean(rides) if rides else 0
        rows.append((station, len(own), sum(r[2] for r in own), lost[0], sum(r[3] for r in own), lost[1]))
    names = ["station_id", "n_hours", "hours_empty", "lost_rentals", "hours_full", "lost_returns"]
    assert_same_rows(jobs.station_lost_rides(spark, folder), pd.DataFrame(rows, columns=names))


def test_training_rows_know_only_what_was_loaded(spark, folder, log):
    weather = plain.table(folder, "weather_hourly").sort_values("loaded_at_utc")
    loads = log[log.station_id != "None"].sort_values(["snapshot_ts_utc", "loaded_at_utc"])
    loads = loads.assign(capacity=loads.free_bikes + loads.empty_slots)
    final, end, rows = plain.readings(log), log.snapshot_ts_utc.max(), {}
    for station, own in list(loads.groupby("station_id"))[::4]:
        outcomes = final[(final.station_id == station) & (final.capacity > 0)]
        for hour in pd.date_range(own.snapshot_ts_utc.min().floor("h"), end - 3 * HOUR, freq="h"):
            known = own[(own.snapshot_ts_utc < hour) & (own.snapshot_ts_utc >= hour - HOUR) & (own.loaded_at_utc < hour)]
            if not len(known) or not known.capacity.iloc[-1] > 0:
                continue
            last = known.iloc[-1]
            after = outcomes[(outcomes.snapshot_ts_utc >= hour) & (outcomes.snapshot_ts_utc < hour + 3 * HOUR)]
            gets = [(after.free_bikes == x).any() if len(after) else None for x in (0, after.capacity)]
            told = weather[(weather.ts_utc == hour) & (weather.loaded_at_utc < hour)]
            sky = told[["temp_c", "precip_mm", "wind_mps"]].iloc[-1].tolist() if len(told) else [None] * 3
            day_ago = rows.get((station, hour - DAY), [None] * 3)[2]
            rows[station, hour] = [station, hour, last.free_bikes, last.capacity, day_ago, *sky, *gets]
    names = ["station_id", "predicted_at", "free_bikes", "capacity", "free_bikes_day_ago", "temp_c", "precip_mm", "wind_mps", "gets_empty", "gets_full"]
    assert rows
    got = jobs.station_risk_training_set(spark, folder)
    assert_same_rows(got.where(got.station_id.isin(list({s for s, _ in rows}))), pd.DataFrame(rows.values(), columns=names))


def test_feed_overlap(spark, folder, log):
    landed = []
    for recent, name in enumerate(("station_payload_archive", "station_payloads")):
        responses = getattr(jobs.raw, name)(spark, folder)
        landed.append(jobs.payloads.station_elements(responses).toPandas().assign(recent=recent))
    landed = pd.concat(landed).sort_values(["fetched_at", "poll_id", "recent", "pos"])
    landed = landed[landed.station_id.notna() & (landed.station_id != "None")]
    landed = landed.drop_duplicates(["feed_id", "station_id", "snapshot_ts_utc"], keep="last")
    logged = {(r.station_id, r.snapshot_ts_utc): r for r in plain.readings(log).itertuples()}

    def differ(a, b, *columns):
        return any(x != y and not (pd.isna(x) and pd.isna(y)) for x, y in ((getattr(a, c), getattr(b, c)) for c in columns))

    rows = []
    for feed, own in landed.groupby("feed_id"):
        both = [(r, logged[r.station_id, r.snapshot_ts_utc]) for r in own.itertuples() if (r.station_id, r.snapshot_ts_utc) in logged]
        kinds = (["free_bikes", "empty_slots"], ["name"], ["lat", "lon"], ["free_bikes", "empty_slots", "name", "lat", "lon"])
        counts = [sum(differ(a, b, *columns) for a, b in both) for columns in kinds]
        rows.append((feed, len(own), len(both), *counts, counts[-1] / len(both) if both else None))
    names = ["feed_id", "n_landed", "n_both", "n_counts_differ", "n_name_differ", "n_position_differ", "n_disagree", "disagree_share"]
    assert_same_rows(jobs.station_feed_overlap(spark, folder), pd.DataFrame(rows, columns=names))
