"""The models on a hand-sized log whose outputs are worked out by hand."""

from datetime import datetime

from dockline.operators import merge
from dockline.plans import hourly, incremental, marts, staging
from tests import golden

AS_OF = datetime(2024, 1, 2)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_docked_hourly(spark):
    docked = hourly.int_bikes_docked_hourly(golden.station_log(spark))
    got = rows(docked, "station_id", "date_hour_utc", "bikes_docked", "capacity")
    h = golden.at
    assert got == [
        ("A", h("08:00"), 4, 10),
        ("A", h("09:00"), 0, 10),
        ("A", h("10:00"), 10, 10),
        ("B", h("08:00"), 2, 8),
        ("B", h("10:00"), 5, 8),
        ("B", h("11:00"), 0, None),
        ("C", h("08:00"), 0, 0),
    ]


def test_moved_hourly_spans_gaps(spark):
    moved = hourly.int_bikes_moved_hourly(hourly.int_bikes_docked_hourly(golden.station_log(spark)))
    h = golden.at
    assert rows(moved, "date_hour_utc", "bikes_moved_estimate") == [(h("09:00"), 4), (h("10:00"), 13), (h("11:00"), 5)]


def test_marts(spark):
    log = golden.station_log(spark)
    docked = hourly.int_bikes_docked_hourly(log)
    moved = hourly.int_bikes_moved_hourly(docked)
    trend = marts.mart_hourly_ride_trend(moved, AS_OF)
    assert rows(trend, "hour_of_day", "avg_rides", "median_rides", "sample_count") == [
        (9, 4.0, 4.0, 1), (10, 13.0, 13.0, 1), (11, 5.0, 5.0, 1)
    ]
    dow = marts.mart_hourly_rides_by_day_of_week(moved, AS_OF)
    assert {(r["day_of_week"], r["day_name"]) for r in dow.collect()} == {(1, "Monday")}
    stg_w = staging.stg_weather_hourly(golden.weather_log(spark))
    daily = marts.mart_daily_weather_rides(moved, stg_w, AS_OF).collect()
    assert [tuple(r) for r in daily] == [(datetime(2024, 1, 1).date(), 22, 0.75, 3.8, 1.5, 82.5, 1, 1, 2024)]
    stg = staging.stg_station_snapshot(log)
    problems = marts.mart_station_problem_summary(docked, stg, AS_OF)
    assert rows(problems, "station_id", "total_hours", "hours_empty", "hours_full", "downtime_pct") == [
        ("A", 3, 1, 1, 66.7), ("B", 3, 1, 0, 33.3)
    ]
    status = marts.mart_station_status_current(log)
    assert rows(status, "station_id", "occupancy_pct") == [("A", 100.0)]


def test_moved_incremental_seeds_first_delta(spark):
    log = golden.station_log(spark)
    fresh = incremental.moved_slice(log, golden.at("09:00"))
    assert rows(fresh, "date_hour_utc", "bikes_moved_estimate") == [
        (golden.at("09:00"), 4), (golden.at("10:00"), 13), (golden.at("11:00"), 5)
    ]
