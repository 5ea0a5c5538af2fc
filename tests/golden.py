"""A hand-sized station log (made up for the tests) with known model outputs.

All on Monday 2024-01-01; each station's name is its id.  Loads happen one
minute after each reading.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from dockline.schemas import STATION_LOG, WEATHER_LOG

# (station, hh:mm, free_bikes, empty_slots)
READINGS = [
    ("A", "08:05", 5, 5),
    ("A", "08:45", 4, 6),
    ("A", "09:10", 0, 10),
    ("A", "10:20", 10, 0),
    ("B", "08:30", 2, 6),
    ("B", "10:15", 5, 3),
    ("B", "11:00", None, 3),
    ("C", "08:10", 0, 0),
]

DAY = datetime(2024, 1, 1)


def at(hhmm: str) -> datetime:
    h, m = hhmm.split(":")
    return DAY + timedelta(hours=int(h), minutes=int(m))


def station_log(spark: SparkSession, extra=()) -> DataFrame:
    rows = [
        (s, at(t), f, e, s, 55.0, 13.0, "citybikes", at(t) + timedelta(minutes=1))
        for s, t, f, e in list(READINGS) + list(extra)
    ]
    return spark.createDataFrame(_utc(rows, [1, 8]), STATION_LOG)


def weather_log(spark: SparkSession) -> DataFrame:
    rows = [
        (at("08:00"), 1.0, 0.5, 3.0, 80, 1000.0, 50, at("07:00")),
        (at("09:00"), 2.0, 0.25, 4.5, 85, 1000.0, 50, at("07:00")),
    ]
    return spark.createDataFrame(_utc(rows, [0, 7]), WEATHER_LOG)


def _utc(rows, idx):
    """Mark naive UTC datetimes as UTC so Spark does not read them in the local zone."""
    from datetime import timezone

    out = []
    for r in rows:
        r = list(r)
        for i in idx:
            r[i] = r[i].replace(tzinfo=timezone.utc)
        out.append(tuple(r))
    return out
