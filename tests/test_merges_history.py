"""Upserts, merges and history against independent computations."""

import os
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from dockline import schemas
from dockline.operators import merge
from dockline.sources import payloads, raw
from tests.brute import snapshot_history
from tests.frames import assert_same_rows


def _batch(spark, d):
    el = payloads.station_elements(raw.station_payloads(spark, d))
    return el.where(F.col("station_id").isNotNull())


def test_station_upsert_is_idempotent_and_order_free(spark, small):
    log = raw.station_log(spark, small)
    target = merge.upsert_station_snapshots(log)
    batch = _batch(spark, small)
    once = merge.apply_station_batch(target, batch)
    twice = merge.apply_station_batch(once, batch)
    assert_same_rows(twice, once.toPandas())
    early = batch.where(F.col("fetched_at") < F.lit("2025-06-29 12:00:00").cast("timestamp"))
    late = batch.where(F.col("fetched_at") >= F.lit("2025-06-29 12:00:00").cast("timestamp"))
    reversed_order = merge.apply_station_batch(merge.apply_station_batch(target, late), early)
    assert_same_rows(reversed_order, once.toPandas())


def test_merge_by_key_edges(spark):
    t = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    b = spark.createDataFrame([(2, "B"), (3, "C")], "k int, v string")
    empty = b.limit(0)
    assert sorted(map(tuple, merge.merge_by_key(t, b, ["k"]).collect())) == [(1, "a"), (2, "B"), (3, "C")]
    assert sorted(map(tuple, merge.merge_by_key(t, empty, ["k"]).collect())) == [(1, "a"), (2, "b")]
    assert sorted(map(tuple, merge.merge_by_key(t.limit(0), b, ["k"]).collect())) == [(2, "B"), (3, "C")]


def test_merge_schema_change_modes(spark):
    t = spark.createDataFrame([(1, 1.0, 10), (2, 2.0, 20)], "k int, x double, old int")
    b = spark.createDataFrame([(2, 5.0, "n")], "k int, x double, new string")
    synced = merge.merge_schema_change(t, b, ["k"], "sync_all_columns")
    assert synced.columns == ["k", "x", "new"]
    assert sorted(map(tuple, synced.collect())) == [(1, 1.0, None), (2, 5.0, "n")]
    appended = merge.merge_schema_change(t, b, ["k"], "append_new_columns")
    assert appended.columns == ["k", "x", "old", "new"]
    assert sorted(map(tuple, appended.collect())) == [(1, 1.0, 10, None), (2, 5.0, None, "n")]
    with pytest.raises(ValueError):
        merge.merge_schema_change(t, b, ["k"], "fail")


def test_schema_change_follows_retyped_columns(spark):
    t = spark.createDataFrame([(1, 10), (2, 20)], "k int, x int")
    b = spark.createDataFrame([(2, 2.5)], "k int, x double")
    out = merge.merge_schema_change(t, b, ["k"], "sync_all_columns")
    assert dict(out.dtypes)["x"] == "double"
    assert sorted(map(tuple, out.collect())) == [(1, 10.0), (2, 2.5)]


def test_a_later_load_replaces_what_earlier_responses_gave(spark):
    # A forecast of a response gives way to the value that a later cycle loads, and not the other way round.
    hour, times = datetime(2024, 1, 1, 12), [datetime(2024, 1, 1, h) for h in (5, 6, 13)]

    def logged(temperature, loaded):
        return spark.createDataFrame([(hour, temperature, 0.0, 1.0, 50, 1000.0, 10, loaded)], schemas.WEATHER_LOG)

    forecast = logged(7.0, times[1]).selectExpr("*", "loaded_at_utc as fetched_at", "1L as poll_id", "0 as pos").drop("loaded_at_utc")
    table = merge.apply_weather_batch(merge.upsert_weather_hourly(logged(5.0, times[0])), forecast, load=3)
    assert [r.temp_c for r in table.collect()] == [7.0]
    for _ in range(2):
        table = merge.apply_weather_log(table, logged(9.0, times[2]), load=4)
        table = merge.apply_weather_batch(table, forecast, load=3)
        assert [(r.temp_c, r.loaded_at_utc.hour) for r in table.collect()] == [(9.0, 13)]
