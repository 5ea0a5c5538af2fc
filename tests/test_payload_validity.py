"""What counts as JSON in a landed response.  The responses are made up, and some deliberately broken, for the tests."""

from datetime import datetime

import pytest

from dockline.session import use_utc
from dockline.sources import payloads

STATIONS = '{"network": {"updated_at": "2024-01-01T00:00:00Z", "stations": [{"id": "a", "free_bikes": 1, "empty_slots": 2}]}}'
KEYS = ["temperature_2m", "precipitation", "wind_speed_10m", "relative_humidity_2m", "pressure_msl", "cloud_cover"]
WEATHER = '{"hourly": {"time": ["2024-01-01T00:00"], ' + ", ".join(f'"{key}": [1]' for key in KEYS) + "}}"


def _landed(spark, text):
    use_utc(spark)
    return spark.createDataFrame([(1, "f", datetime(2024, 1, 1), text)], "poll_id long, feed_id string, fetched_at timestamp, payload string")


@pytest.mark.parametrize(
    "change,rows",
    [
        (lambda p: p, 1),
        (lambda p: p + " trailing text", 0),
        (lambda p: p + p, 0),
        (lambda p: p + "," + p, 0),
        (lambda p: p[:-3], 0),
        (lambda p: p[:-1] + ', "again": 1, "again": 2}', 1),
        (lambda p: "", 0),
        (lambda p: None, 0),
    ],
)
def test_only_one_whole_json_value_is_read(spark, change, rows):
    stations = _landed(spark, change(STATIONS))
    assert payloads.parse_station_payloads(stations).count() == rows
    assert payloads.station_payload_rejects(stations).count() == 1 - rows
    assert payloads.parse_weather_payloads(_landed(spark, change(WEATHER)).drop("feed_id")).count() == rows
