"""The models' jobs against the same rules in plain pandas, on clean and on odd rows."""

import json
import os
from datetime import datetime

import pytest

from dockline import jobs, schemas
from dockline.sources import payloads
from tests import plain
from tests.frames import assert_same_rows
from tests.plain_reports import REPORTS

EXPECTED = {
    "int_bikes_docked_hourly": lambda log, weather, as_of: plain.docked(log),
    "int_bikes_moved_hourly": lambda log, weather, as_of: plain.moved(plain.docked(log)),
    "mart_hourly_ride_trend": lambda log, weather, as_of: plain.ride_trend(plain.moved(plain.docked(log)), as_of),
    "mart_daily_weather_rides": lambda log, weather, as_of: plain.daily(plain.moved(plain.docked(log)), weather, as_of),
    "mart_station_problem_summary": lambda log, weather, as_of: plain.problems(log, as_of),
    "mart_station_status_current": lambda log, weather, as_of: plain.status(log),
    "station_availability_gaps": lambda log, weather, as_of: plain.gaps(log, as_of),
    "weather_forecast_error": lambda log, weather, as_of: plain.forecast_error(weather),
    **REPORTS,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", EXPECTED)
def test_job_follows_its_rules(spark, data_root, job, folder):
    path = os.path.join(data_root, folder)
    log, weather = plain.table(path, "station_snapshot"), plain.table(path, "weather_hourly")
    assert_same_rows(getattr(jobs, job)(spark, path), EXPECTED[job](log, weather, log.loaded_at_utc.max()))


def test_marts_come_in_the_order_of_their_readers(spark, data_root):
    def last_if_missing(value):
        return value is None, value or ""

    orders = {
        "mart_hourly_ride_trend": lambda r: r.hour_of_day,
        "mart_hourly_rides_by_day_of_week": lambda r: (r.day_of_week, r.hour_of_day),
        "mart_daily_weather_rides": lambda r: r.date,
        "mart_station_problem_summary": lambda r: (-r.downtime_pct, r.station_id, last_if_missing(r.station_name)),
        "mart_station_status_current": lambda r: (last_if_missing(r.station_name), r.station_id),
    }
    for job, order in orders.items():
        rows = getattr(jobs, job)(spark, os.path.join(data_root, "sf0.001")).collect()
        assert len(rows) > 1 and [order(r) for r in rows] == sorted(order(r) for r in rows)


def test_previews_show_the_first_elements_in_array_order(spark):
    # Both responses are made up for the test.
    stations = [{"id": 7, "free_bikes": 1, "empty_slots": 2}, {"name": "no id", "extra": {"slots": 9}}, {"id": "c"}]
    landed = [(1, "f", datetime(2024, 1, 1), json.dumps({"network": {"stations": stations}})), (2, "f", datetime(2024, 1, 1), "{broken")]
    got = payloads.preview_station_payload(spark.createDataFrame(landed * 2, schemas.STATION_PAYLOADS), 2).orderBy("pos").collect()
    assert [tuple(r) for r in got] == [(1, 0, "7", None, 1, 2, 3), (1, 1, None, "no id", None, None, 9)]
    names = ["temperature_2m", "precipitation", "wind_speed_10m", "relative_humidity_2m", "pressure_msl", "cloud_cover"]
    hourly = {"time": ["2024-01-01T00:00", "no time", "2024-01-01T02:00"]} | {name: [1.5, 2.5, 3.5] for name in names}
    weather = spark.createDataFrame([(1, datetime(2024, 1, 1), json.dumps({"hourly": hourly}))], schemas.WEATHER_PAYLOADS)
    assert [(r.pos, r.temp_c, r.rel_humidity_pct) for r in payloads.preview_weather_payload(weather, 3).orderBy("pos").collect()] == [(0, 1.5, 1), (2, 3.5, 3)]
    assert payloads.preview_weather_payload(weather, 2).count() == 1
