"""The models computed row by row in plain pandas, to compare the jobs with."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pandas as pd

HOUR = pd.Timedelta(hours=1)


def rounded(value):
    """One decimal, half away from zero, on the value taken to 15 significant digits."""
    if value is None or pd.isna(value):
        return None
    return float(Decimal(f"{value:.15g}").quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))


def table(folder: str, name: str) -> pd.DataFrame:
    df = pd.read_parquet(f"{folder}/{name}.parquet")
    for column in df.columns:
        if isinstance(df[column].dtype, pd.DatetimeTZDtype):
            df[column] = df[column].dt.tz_convert("UTC").dt.tz_localize(None)
    return df


def readings(log: pd.DataFrame) -> pd.DataFrame:
    """One reading per station and time, from its latest load, in order of time."""
    own = log[log.station_id.notna() & (log.station_id != "None")].sort_values("loaded_at_utc", kind="stable")
    own = own.drop_duplicates(["station_id", "snapshot_ts_utc"], keep="last").sort_values(["station_id", "snapshot_ts_utc"])
    return own.assign(capacity=own.free_bikes + own.empty_slots, hour=own.snapshot_ts_utc.dt.floor("h"))


def docked(log: pd.DataFrame) -> pd.DataFrame:
    last = readings(log).drop_duplicates(["station_id", "hour"], keep="last")
    bikes = [0 if pd.isna(c) else max(0, min(f, c)) for f, c in zip(last.free_bikes, last.capacity)]
    return pd.DataFrame({"station_id": last.station_id, "date_hour_utc": last.hour, "bikes_docked": bikes, "capacity": last.capacity})


def moved(hours: pd.DataFrame) -> pd.DataFrame:
    change = hours.sort_values(["station_id", "date_hour_utc"]).groupby("station_id").bikes_docked.diff()
    known = hours.assign(up=change.clip(lower=0), down=-change.clip(upper=0))[change.notna()]
    sums = known.groupby("date_hour_utc")[["up", "down"]].sum()
    return sums.max(axis=1).rename("bikes_moved_estimate").reset_index()


def ride_trend(rides: pd.DataFrame, as_of) -> pd.DataFrame:
    recent = rides[rides.date_hour_utc >= as_of - pd.Timedelta(days=30)]
    rows = []
    for hour, own in recent.groupby(recent.date_hour_utc.dt.hour).bikes_moved_estimate:
        rows.append((hour, rounded(own.mean()), rounded(own.median()), own.min(), own.max(), len(own)))
    return pd.DataFrame(rows, columns=["hour_of_day", "avg_rides", "median_rides", "min_rides", "max_rides", "sample_count"])


def daily(rides: pd.DataFrame, weather: pd.DataFrame, as_of) -> pd.DataFrame:
    hours = weather[weather.ts_utc.notna()].sort_values("loaded_at_utc", kind="stable").drop_duplicates("ts_utc", keep="last")
    by_date = dict(list(hours.groupby(hours.ts_utc.dt.normalize())))
    rows = []
    for date, own in rides.groupby(rides.date_hour_utc.dt.normalize()):
        if date >= as_of - pd.Timedelta(days=90):
            day = by_date.get(date, hours.iloc[:0])
            means = [rounded(day[c].mean()) if len(day) else None for c in ("wind_mps", "temp_c", "rel_humidity_pct")]
            calendar = ((date.weekday() + 1) % 7, date.isocalendar().week, date.year)
            rows.append((date.date(), own.bikes_moved_estimate.sum(), day.precip_mm.sum(), *means, *calendar))
    names = ["date", "rides", "rain_mm", "wind_mps", "temp_c", "humidity_pct", "day_of_week", "week_of_year", "year"]
    return pd.DataFrame(rows, columns=names)


def problems(log: pd.DataFrame, as_of) -> pd.DataFrame:
    own = readings(log)
    capacity = own[own.capacity.notna()].groupby("station_id").capacity.last()
    hours = docked(log)
    rows = []
    for station, recent in hours[hours.date_hour_utc >= as_of - pd.Timedelta(days=30)].groupby("station_id"):
        if capacity.get(station, 0) == 0:
            continue
        empty, full = (recent.bikes_docked == 0).sum(), (recent.bikes_docked == capacity[station]).sum()
        if empty + full:
            shares = [rounded(n / len(recent) * 100) for n in (empty + full, empty, full)]
            for name in own[own.station_id == station].name.dropna().unique().tolist() or [None]:
                rows.append((name, station, len(recent), empty, full, empty + full, *shares))
    names = ["station_name", "station_id", "total_hours", "hours_empty", "hours_full", "hours_problem", "downtime_pct", "empty_pct", "full_pct"]
    return pd.DataFrame(rows, columns=names)


def status(log: pd.DataFrame) -> pd.DataFrame:
    last = readings(log).drop_duplicates("station_id", keep="last")
    last = last[last.capacity > 0]
    return pd.DataFrame(
        {
            "station_id": last.station_id,
            "station_name": last.name,
            "bikes_available": last.free_bikes,
            "capacity": last.capacity,
            "occupancy_pct": [rounded(b / c * 100) for b, c in zip(last.free_bikes, last.capacity)],
            "last_updated_utc": last.snapshot_ts_utc,
            "latitude": last.lat,
            "longitude": last.lon,
        }
    )


def gaps(log: pd.DataFrame, as_of) -> pd.DataFrame:
    hours, rows = docked(log), []
    for station, own in hours.groupby("station_id"):
        seen, empty = set(own.date_hour_utc), set(own[(own.bikes_docked == 0) & (own.capacity > 0)].date_hour_utc)
        expected = pd.Series(pd.date_range(min(seen), as_of.floor("h") - HOUR, freq="h"))
        for date, day in expected.groupby(expected.dt.normalize()):
            rows.append((station, date.date(), len(day), sum(h not in seen for h in day), sum(h in empty for h in day)))
    return pd.DataFrame(rows, columns=["station_id", "date", "hours_expected", "hours_missing", "hours_empty"])


def forecast_error(weather: pd.DataFrame) -> pd.DataFrame:
    rows = weather.drop_duplicates()
    final = rows.sort_values("loaded_at_utc").drop_duplicates("ts_utc", keep="last")
    final = final[final.loaded_at_utc >= final.ts_utc].set_index("ts_utc")
    early = rows[(rows.loaded_at_utc < rows.ts_utc) & rows.ts_utc.isin(final.index)]
    lead = (early.ts_utc - early.loaded_at_utc) // HOUR
    errors = {c: (early[c] - final.loc[early.ts_utc, c].to_numpy()).abs() for c in ("temp_c", "precip_mm")}
    out = pd.DataFrame({"lead_hours": lead, "temp_mae_c": errors["temp_c"], "precip_mae_mm": errors["precip_mm"]}).groupby("lead_hours")
    return out.mean().assign(n_forecasts=out.size()).reset_index()
