"""Plan properties that matter at scale: no Python in the hot path, pushed filters, bounded sides."""

from datetime import datetime

import pytest

from dockline import jobs
from dockline.plans import incremental, marts, staging
from dockline.sources import raw

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize(
    "name",
    [
        "int_bikes_docked_hourly",
        "int_bikes_moved_hourly",
        "mart_hourly_ride_trend",
        "mart_daily_weather_rides",
        "mart_station_problem_summary",
        "mart_station_status_current",
        "parse_station_payloads",
        "parse_weather_payloads",
        "quality_report",
        "weather_ride_correlation",
    ],
)
def test_no_python_udf(spark, small, name):
    text = plan_text(getattr(jobs, name)(spark, small))
    assert not any(node in text for node in PYTHON_NODES), name


def test_trailing_window_filter_reaches_the_scan(spark, small):
    text = plan_text(jobs.trailing_window(spark, small))
    assert "PushedFilters: [IsNotNull(snapshot_ts_utc), GreaterThanOrEqual(snapshot_ts_utc" in text


def test_horizon_marts_prune_the_hourly_scan(spark, small):
    text = plan_text(incremental.moved_since(raw.station_log(spark, small), datetime(2025, 6, 1)))
    assert "GreaterThanOrEqual(snapshot_ts_utc" in text
    assert "LessThan(snapshot_ts_utc" in text


def test_daily_weather_is_the_only_broadcast(spark, small):
    text = plan_text(
        marts.mart_daily_weather_rides(
            incremental.moved_since(raw.station_log(spark, small), datetime(2025, 6, 1)),
            staging.stg_weather_hourly(raw.weather_log(spark, small)),
            datetime(2025, 6, 30),
        )
    )
    nodes = [line for line in text.splitlines() if line.startswith("(") and "BroadcastExchange" in line]
    assert len(nodes) == 1


def test_station_window_is_partitioned(spark, small):
    text = plan_text(jobs.int_bikes_moved_hourly(spark, small))
    assert "SinglePartition" not in text


@pytest.mark.parametrize("name", ["quality_report", "check_not_null"])
def test_checks_read_each_relation_once(spark, small, name):
    text = plan_text(getattr(jobs, name)(spark, small))
    assert len([line for line in text.splitlines() if line.startswith("(") and "Scan parquet" in line]) == 3
