"""Analyses without a plain-SQL statement, against numpy and rank definitions."""

import math

import numpy as np

from dockline import jobs
from dockline.plans import hourly, incremental
from dockline.sources import raw
from dockline import params


def test_regression_matches_numpy(spark, medium):
    daily = jobs.mart_daily_weather_rides(spark, medium).toPandas().dropna(subset=["rides", "rain_mm", "wind_mps", "temp_c"])
    x = np.column_stack([np.ones(len(daily)), daily["rain_mm"], daily["wind_mps"], daily["temp_c"]])
    y = daily["rides"].to_numpy(dtype=float)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    r2 = 1 - (resid @ resid) / ((y - y.mean()) @ (y - y.mean()))
    got = {r["term"]: r for r in jobs.weather_demand_regression(spark, medium).collect()}
    for i, term in enumerate(["intercept", "rain_mm", "wind_mps", "temp_c"]):
        assert math.isclose(got[term]["coefficient"], beta[i], rel_tol=1e-6, abs_tol=1e-6)
        assert got[term]["n_days"] == len(daily)
        assert math.isclose(got[term]["r2"], r2, rel_tol=1e-6)


def test_approx_median_rank_within_tolerance(spark, medium):
    log = raw.station_log(spark, medium)
    as_of = params.default_as_of(log)
    moved = incremental.moved_since(log, hourly.horizon_start(as_of, 30)).toPandas()
    moved["h"] = moved["date_hour_utc"].dt.hour
    got = {r["hour_of_day"]: r for r in jobs.approx_hourly_ride_median(spark, medium).collect()}
    assert set(got) == set(moved["h"])
    for h, grp in moved.groupby("h"):
        vals = sorted(grp["bikes_moved_estimate"])
        n = len(vals)
        assert got[h]["sample_count"] == n
        target = math.ceil(n / 2)
        slack = math.ceil(0.01 * n)
        ranks = [i + 1 for i, v in enumerate(vals) if v == got[h]["approx_median_rides"]]
        assert any(abs(r - target) <= slack for r in ranks), (h, vals, got[h])


def test_forecast_covers_the_next_day(spark, small):
    fc = jobs.hourly_demand_forecast(spark, small).collect()
    assert len(fc) == 24
    assert all(r["forecast_rides"] >= 0 for r in fc)
    assert sorted(r["hour_of_day"] for r in fc) == list(range(24))


def test_risk_model_rates_are_probabilities(spark, small):
    rows = jobs.station_empty_risk_model(spark, small).collect()
    assert rows
    assert all(0.0 <= r["risk"] <= 1.0 and 0 <= r["n_problem_next"] <= r["n_obs"] for r in rows)


def _held_out(spark, data_dir):
    from datetime import timedelta

    from pyspark.sql import functions as F

    from dockline.functions.scalars import ntz_literal
    from dockline.plans import staging

    log = raw.station_log(spark, data_dir)
    weather = staging.stg_weather_hourly(raw.weather_log(spark, data_dir))
    docked = hourly.int_bikes_docked_hourly(log)
    moved = hourly.int_bikes_moved_hourly(docked)
    last = moved.agg(F.max("date_hour_utc")).first()[0]
    return log, weather, docked, moved, last, timedelta, F, ntz_literal, staging


def test_forecast_beats_a_flat_mean_on_a_held_out_day(spark, medium):
    from dockline.plans import forecast

    log, weather, docked, moved, last, timedelta, F, ntz_literal, _ = _held_out(spark, medium)
    split = (last - timedelta(days=1)).replace(hour=0)
    train = moved.where(F.col("date_hour_utc") < ntz_literal(split))
    fc = forecast.hourly_demand_forecast(train, weather).toPandas()
    actual = moved.where(F.col("date_hour_utc") >= ntz_literal(split)).toPandas()
    both = fc.merge(actual, on="date_hour_utc")
    assert len(both) >= 20
    flat = train.agg(F.avg("bikes_moved_estimate")).first()[0]
    model_error = (both["forecast_rides"] - both["bikes_moved_estimate"]).abs().mean()
    flat_error = (flat - both["bikes_moved_estimate"]).abs().mean()
    assert model_error < flat_error


def test_risk_model_beats_a_constant_rate_on_held_out_hours(spark, medium):
    from dockline.plans import forecast

    log, weather, docked, moved, last, timedelta, F, ntz_literal, staging = _held_out(spark, medium)
    occ = hourly.hourly_occupancy(docked, staging.stg_station_snapshot(log))
    labelled = forecast.label_next_problem(occ, weather)
    split = (last - timedelta(days=4)).replace(hour=0)
    train = labelled.where(F.col("date_hour_utc") < ntz_literal(split))
    # Held-out hours end three hours before the data, so their labels are complete.
    test = labelled.where(
        (F.col("date_hour_utc") >= ntz_literal(split)) & (F.col("date_hour_utc") < ntz_literal(last - timedelta(hours=3)))
    )
    base = train.agg(F.avg("next_problem")).first()[0]
    scored = forecast.score_risk(forecast.fit_risk(train), test, base).toPandas()
    eps = 1e-6

    def log_loss(p):
        p = p.clip(eps, 1 - eps)
        y = scored["next_problem"]
        return float(-(y * np.log(p) + (1 - y) * np.log(1 - p)).mean())

    assert log_loss(scored["risk"]) < log_loss(scored["risk"] * 0 + base)
