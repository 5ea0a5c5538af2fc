"""Slices, reports and analyses computed in plain pandas, to compare the jobs with."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tests.plain import HOUR, daily, docked, moved, problems, readings, rounded, status

DAY = pd.Timedelta(days=1)
WEEKDAYS = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def _day_number(dates: pd.Series) -> pd.Series:
    return (dates.dt.dayofweek + 1) % 7


def staged(log: pd.DataFrame, start=None) -> pd.DataFrame:
    own = readings(log)
    own = own if start is None else own[own.snapshot_ts_utc >= start]
    names = {"free_bikes": "bikes_available", "empty_slots": "docks_available", "lat": "latitude", "lon": "longitude"}
    return own.rename(columns=names)[["station_id", "name", "snapshot_ts_utc", *list(names.values())[:2], "capacity", "latitude", "longitude"]]


def to_recompute(log: pd.DataFrame, as_of) -> pd.DataFrame:
    """Readings from 48 hours before the newest hour of what was loaded three whole days ago."""
    early = docked(log[log.loaded_at_utc < as_of.normalize() - 3 * DAY])
    return staged(log, early.date_hour_utc.max() - 48 * HOUR)


def last_of_hours(log: pd.DataFrame) -> pd.DataFrame:
    rows = staged(log)
    return rows.assign(date_hour_utc=rows.snapshot_ts_utc.dt.floor("h")).drop_duplicates(["station_id", "date_hour_utc"], keep="last")


def helpers(log: pd.DataFrame) -> pd.DataFrame:
    rows = staged(log)
    ratio = [b / c if c else None for b, c in zip(rows.bikes_available, rows.capacity.fillna(0))]
    date = rows.snapshot_ts_utc.dt
    return pd.DataFrame(
        {
            "station_id": rows.station_id,
            "snapshot_ts_utc": rows.snapshot_ts_utc,
            "hour_start": date.floor("h"),
            "date": date.date,
            "occupancy_pct": [None if r is None else rounded(r * 100) for r in ratio],
            "safe_ratio": [0.0 if r is None and not (c > 0) else r for r, c in zip(ratio, rows.capacity)],
            "day_of_week": _day_number(rows.snapshot_ts_utc),
            "day_name": [WEEKDAYS[n] for n in _day_number(rows.snapshot_ts_utc)],
            "iso_week": date.isocalendar().week,
            "year": date.year,
        }
    )


def station_names(log: pd.DataFrame) -> pd.DataFrame:
    own = readings(log)
    return own[own.name.notna()][["station_id", "name"]].drop_duplicates().rename(columns={"name": "station_name"})


def occupancy(log: pd.DataFrame) -> pd.DataFrame:
    own, hours = readings(log), docked(log).drop(columns="capacity")
    capacity = hours.station_id.map(own[own.capacity.notna()].groupby("station_id").capacity.last())
    return hours.assign(capacity=capacity, occupancy_ratio=[b / c if c > 0 or c < 0 else None for b, c in zip(hours.bikes_docked, capacity)])


def problem_days(log: pd.DataFrame) -> pd.DataFrame:
    hours = occupancy(log)
    hours, rows = hours[hours.occupancy_ratio.notna()], []
    for (station, date), own in hours.groupby(["station_id", hours.date_hour_utc.dt.date]):
        empty, full = (own.occupancy_ratio == 0).sum(), (own.occupancy_ratio == 1).sum()
        rows.append((station, date, len(own), empty, full, rounded((empty + full) / len(own) * 100)))
    return pd.DataFrame(rows, columns=["station_id", "date", "total_hours", "hours_empty", "hours_full", "downtime_pct"])


def problems_by_latest_name(log: pd.DataFrame, as_of) -> pd.DataFrame:
    own, rows = readings(log), problems(log, as_of).drop_duplicates("station_id")
    names = own[own.name.notna()].groupby("station_id").name.last()
    return rows.assign(station_name=rows.station_id.map(names))


def worst(log: pd.DataFrame, as_of) -> pd.DataFrame:
    rows = problems(log, as_of).sort_values(["station_id", "station_name"]).sort_values("downtime_pct", ascending=False, kind="stable").head(10)
    return rows.assign(rank=range(1, len(rows) + 1), chronic=rows.downtime_pct >= 20)


def health(log: pd.DataFrame) -> pd.DataFrame:
    rows = status(log)
    return rows.assign(status=np.where(rows.occupancy_pct.isin([0, 100]), "red", "green"))


def daily_rides(log: pd.DataFrame) -> pd.DataFrame:
    rides = moved(docked(log))
    return rides.groupby(rides.date_hour_utc.dt.date).bikes_moved_estimate.sum().rename("total_rides").rename_axis("date").reset_index()


def by_weekday(log: pd.DataFrame, as_of) -> pd.DataFrame:
    rides = moved(docked(log))
    rides = rides[rides.date_hour_utc >= as_of - 30 * DAY]
    keys = [rides.date_hour_utc.dt.hour.rename("hour_of_day"), _day_number(rides.date_hour_utc).rename("day_of_week")]
    out = rides.groupby(keys).bikes_moved_estimate.agg(total_trips="sum", avg_trips_per_hour="mean", sample_size="count").reset_index()
    return out.assign(day_name=[WEEKDAYS[n] for n in out.day_of_week])


def peaks(log: pd.DataFrame, as_of) -> pd.DataFrame:
    hours = by_weekday(log, as_of)
    hours["day_type"] = np.where(hours.day_of_week.between(1, 5), "weekday", "weekend")
    sums, rows = hours.groupby(["day_type", "hour_of_day"])[["total_trips", "sample_size"]].sum(), []
    means = (sums.total_trips / sums.sample_size).reset_index(name="avg_rides")
    for day_type, own in means.groupby("day_type"):
        for kind, rising in (("busiest", False), ("quietest", True)):
            first = own.sort_values(["avg_rides", "hour_of_day"], ascending=[rising, True]).head(3)
            rows += [(day_type, kind, i, r.hour_of_day, r.avg_rides) for i, r in enumerate(first.itertuples(), 1)]
    return pd.DataFrame(rows, columns=["day_type", "kind", "rank", "hour_of_day", "avg_rides"])


def weeks(days: pd.DataFrame) -> pd.DataFrame:
    date = pd.to_datetime(days.date)
    sums = days.groupby(date - date.dt.dayofweek * DAY).rides.agg(["sum", "size"])
    rows = []
    for week, (rides, n) in sums.iterrows():
        before = sums["sum"].get(week - 7 * DAY)
        change = None if before is None else rides - before
        rows.append((week.date(), rides, n, change, rounded(change / before * 100) if before else None))
    return pd.DataFrame(rows[-10:], columns=["week_start", "rides", "n_days", "rides_change", "change_pct"])


def correlations(days: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for factor in ("rain_mm", "wind_mps", "temp_c"):
        pairs = days[["rides", factor]].astype(float).dropna()
        varies = len(pairs) > 1 and pairs.nunique().min() > 1
        rows.append((factor, len(pairs), np.corrcoef(pairs.rides, pairs[factor])[0, 1] if varies else None))
    return pd.DataFrame(rows, columns=["factor", "n_pairs", "correlation"])


def wet_and_dry(days: pd.DataFrame) -> pd.DataFrame:
    kind = np.where(days.rain_mm > 0, "wet", "dry")
    return days.groupby(kind).rides.agg(n_days="size", avg_rides="mean").rename_axis("day_type").reset_index()


def late(log: pd.DataFrame) -> pd.DataFrame:
    rows = log.drop_duplicates(["station_id", "snapshot_ts_utc", "loaded_at_utc"])
    rows = rows.assign(delay_hours=(rows.loaded_at_utc - rows.snapshot_ts_utc) / HOUR)
    return rows[rows.delay_hours > 48]


def revisions(weather: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for hour, own in weather.drop_duplicates(["ts_utc", "loaded_at_utc"]).sort_values("loaded_at_utc").groupby("ts_utc"):
        if len(own) > 1:
            a, b = own.iloc[0], own.iloc[-1]
            rows.append((hour, len(own), a.loaded_at_utc, b.loaded_at_utc, a.temp_c, b.temp_c, b.temp_c - a.temp_c, a.precip_mm, b.precip_mm))
    names = "ts_utc n_loads first_loaded_at last_loaded_at first_temp_c final_temp_c temp_revision first_precip_mm final_precip_mm"
    return pd.DataFrame(rows, columns=names.split())


#: For each job, its rows from both logs and the reporting time.
REPORTS = {
    "trailing_window": lambda log, weather, as_of: staged(log, as_of - 30 * DAY),
    "lookback_slice": lambda log, weather, as_of: to_recompute(log, as_of),
    "latest_per_bucket": lambda log, weather, as_of: last_of_hours(log),
    "latest_per_key": lambda log, weather, as_of: staged(log).drop_duplicates("station_id", keep="last"),
    "scalar_helpers": lambda log, weather, as_of: helpers(log),
    "station_names": lambda log, weather, as_of: station_names(log),
    "hourly_occupancy": lambda log, weather, as_of: occupancy(log),
    "station_problem_daily": lambda log, weather, as_of: problem_days(log),
    "station_problem_summary_latest_name": lambda log, weather, as_of: problems_by_latest_name(log, as_of),
    "top_problem_stations": lambda log, weather, as_of: worst(log, as_of),
    "station_health": lambda log, weather, as_of: health(log),
    "daily_rides": lambda log, weather, as_of: daily_rides(log),
    "mart_hourly_rides_by_day_of_week": lambda log, weather, as_of: by_weekday(log, as_of),
    "peak_hours": lambda log, weather, as_of: peaks(log, as_of),
    "weekly_ride_trend": lambda log, weather, as_of: weeks(daily(moved(docked(log)), weather, as_of)),
    "weather_ride_correlation": lambda log, weather, as_of: correlations(daily(moved(docked(log)), weather, as_of)),
    "wet_dry_ride_means": lambda log, weather, as_of: wet_and_dry(daily(moved(docked(log)), weather, as_of)),
    "late_arrivals": lambda log, weather, as_of: late(log),
    "weather_forecast_revisions": lambda log, weather, as_of: revisions(weather),
}
