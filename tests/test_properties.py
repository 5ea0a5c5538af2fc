"""Results do not depend on input order or partitioning, and incremental runs equal full ones."""

from datetime import timedelta

from pyspark.sql import functions as F

from dockline import params
from dockline.functions.scalars import ntz_literal
from dockline.operators import merge
from dockline.plans import hourly, incremental, marts, staging
from dockline.sources import raw
from tests.frames import assert_same_rows


def test_partitioning_and_order_do_not_matter(spark, small):
    log = raw.station_log(spark, small)
    shuffled = log.orderBy(F.rand(7)).repartition(13)
    for build in (
        lambda l: hourly.int_bikes_moved_hourly(hourly.int_bikes_docked_hourly(l)),
        lambda l: marts.mart_station_status_current(l),
        lambda l: merge.upsert_station_snapshots(l),
    ):
        assert_same_rows(build(shuffled), build(log.coalesce(1)).toPandas())


def test_moved_since_equals_full_history(spark, small):
    log = raw.station_log(spark, small)
    start = params.default_as_of(log) - timedelta(days=2, minutes=17)
    full = hourly.int_bikes_moved_hourly(hourly.int_bikes_docked_hourly(log))
    assert_same_rows(
        incremental.moved_since(log, start), full.where(F.col("date_hour_utc") >= ntz_literal(start)).toPandas()
    )


def test_upsert_replay_changes_nothing(spark, small):
    log = raw.station_log(spark, small)
    keyed = merge.upsert_station_snapshots(log)
    again = merge.upsert_station_snapshots(log.unionByName(log))
    assert_same_rows(again, keyed.toPandas())
    assert_same_rows(staging.staged_columns(keyed), staging.stg_station_snapshot(log).toPandas())
