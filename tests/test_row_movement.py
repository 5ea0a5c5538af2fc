"""Large logs: rows are sent once, and what is reduced where it is read is not sorted for it."""

import re

import pytest

from dockline.operators import merge
from dockline.operators.latest import newest_numbers, time_order
from dockline.plans import hourly, marts, registry, staging, usage
from dockline.session import GROUPING_PARTS, SCAN_BYTES, use_utc
from dockline.sources import raw


@pytest.fixture
def log(spark, small):
    return raw.station_log(spark, small)


def _plan(df) -> list[str]:
    """The physical plan's operators, the last step first."""
    text = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"(?m)^[\s:+*()\d-]*([A-Z]\w+)", text)


def test_loads_of_a_reading_are_sent_unsorted_and_once(log):
    plan = _plan(staging.stg_station_snapshot(log))
    assert plan.count("Exchange") == 1
    assert not {"Sort", "SortAggregate", "HashAggregate"} & set(plan[plan.index("Exchange") :])


@pytest.mark.parametrize("readings", [staging.stg_station_snapshot, merge.upsert_station_snapshots])
def test_a_stations_day_is_sent_together(log, readings):
    (sent,) = re.findall(r"Exchange hashpartitioning\(([^)]*)", readings(log)._jdf.queryExecution().executedPlan().toString())
    assert [re.sub(r"#.*", "", part.strip()) for part in sent.split(",")][:2] == ["station_id", "_day"]


def test_tasks_stay_small_on_long_logs_and_tighter_settings_stay(spark):
    scan, parts = "spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    for before, after in (("128m", str(SCAN_BYTES)), ("1m", str(1 << 20))):
        session = spark.newSession()
        session.conf.set(scan, before)
        use_utc(session)
        assert (session.conf.get(scan), session.conf.get(parts)) == (after, str(GROUPING_PARTS))


def test_readings_without_unused_columns(log):
    readings = staging.stg_station_snapshot(log).select("station_id", "capacity")
    scan = readings._jdf.queryExecution().executedPlan().toString().split("ReadSchema")[-1]
    assert "free_bikes" in scan and "name" not in scan and "lat" not in scan


def test_hourly_readings_are_picked_without_sorting_the_log(log):
    assert "SortAggregate" not in _plan(hourly.int_bikes_docked_hourly(log))


def _sorts_before_the_newest_are_picked(df) -> bool:
    plan = _plan(df)
    return "Sort" in plan[plan.index("BroadcastHashJoin") :]


def test_current_status_sorts_only_the_newest_rows(log):
    assert not _sorts_before_the_newest_are_picked(marts.mart_station_status_current(log))


def test_registry_sorts_only_the_newest_rows(log):
    assert not _sorts_before_the_newest_are_picked(registry.station_states(log))


def test_spells_are_found_with_one_pass_of_readings(log):
    plan = _plan(usage.station_outage_spells(log))
    # Readings once, then what is left of them by station.
    assert plan.count("Exchange") == 2


def test_time_order_ranks_by_both_times_and_missing_ones_first(spark):
    # Made up for the test: a reading of 1960, repeated loads and missing load times.
    rows = [("a", "1960-01-01", None, 1), ("a", "1960-01-01", "1950-01-01", 2), ("b", "2025-01-01", "2025-01-03", 3),
            ("b", "2025-01-01", "2025-01-02", 4), ("b", "2024-12-31", "2026-01-01", 5), ("c", "2025-01-01", None, 6)]
    df = spark.createDataFrame(rows, "k string, ts string, loaded string, n int")
    df = df.selectExpr("k", "cast(ts as timestamp) ts", "cast(loaded as timestamp) loaded", "n")
    got = newest_numbers(df, ["k"], time_order("ts", "loaded"), ["n", "ts"]).collect()
    assert {r["k"]: r["n"] for r in got} == {"a": 2, "b": 3, "c": 6}
