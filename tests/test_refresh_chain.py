"""One scheduled load cycle leaves the stored tables equal to a full rebuild of the same inputs."""

from dockline import params
from dockline.plans import hourly, incremental
from dockline.session import use_utc
from dockline.sources import raw
from tests.frames import assert_same_rows


def test_rides_from_stored_hours_equal_those_from_readings(spark, small):
    use_utc(spark)
    log = raw.station_log(spark, small)
    docked = incremental.partitioned(hourly.int_bikes_docked_hourly(log), "date_hour_utc")
    cutoff = incremental.floor_hour(params.default_split(log))
    assert_same_rows(incremental.moved_from_stored(docked, cutoff), incremental.moved_slice(log, cutoff).toPandas())
