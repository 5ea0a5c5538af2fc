"""Learned models over the hourly tables: ride forecast and station empty/full risk.

Both models are sums and counts grouped by small keys, so fitting is one or
two aggregations over the history; the only driver-side work is solving a
3x3 linear system of aggregated cross products.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _day_type(ts) -> F.Column:
    return F.when(F.dayofweek(ts).isin(1, 7), "weekend").otherwise("weekday")


def _solve(rows: DataFrame, target, regressors) -> list[float]:
    """Least squares of ``target`` on an intercept and ``regressors`` from aggregated cross products."""
    xs = [F.lit(1.0)] + list(regressors)
    k = len(xs)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(k):
        aggs.append(F.sum(xs[i] * target).alias(f"xy{i}"))
        for j in range(i, k):
            aggs.append(F.sum(xs[i] * xs[j]).alias(f"xx{i}{j}"))
    s = rows.agg(*aggs).first()
    if not s["n"] or s["n"] < k:
        return [0.0] * k
    xtx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = s[f"xx{i}{j}"]
    xty = np.array([s[f"xy{i}"] for i in range(k)])
    if np.linalg.matrix_rank(xtx) < k:
        return [0.0] * k
    return [float(b) for b in np.linalg.solve(xtx, xty)]


def hourly_demand_forecast(moved: DataFrame, weather: DataFrame, horizon_hours: int = 24) -> DataFrame:
    """Forecast network rides for each hour of the day after the newest ride hour.

    Baseline: mean rides per (weekday or weekend, hour of day) over the
    history.  Weather effect: a least-squares fit of the baseline residual
    on the hour's rain and temperature.  The forecast applies both to the
    weather rows (forecasts included) of the coming hours; an hour without
    weather gets the baseline.  Forecasts are not negative.
    """
    h = F.col("date_hour_utc")
    hist = moved.join(weather.select("date_hour_utc", "precip_mm", "temp_c"), "date_hour_utc", "left").select(
        _day_type(h).alias("day_type"),
        F.hour(h).alias("hour_of_day"),
        F.col("bikes_moved_estimate").cast("double").alias("rides"),
        "precip_mm",
        "temp_c",
    )
    baseline = hist.groupBy("day_type", "hour_of_day").agg(F.avg("rides").alias("baseline_rides"))
    resid = (
        hist.join(baseline, ["day_type", "hour_of_day"])
        .where(F.col("precip_mm").isNotNull() & F.col("temp_c").isNotNull())
        .select((F.col("rides") - F.col("baseline_rides")).alias("r"), "precip_mm", "temp_c")
    )
    b0, b_rain, b_temp = _solve(resid, F.col("r"), [F.col("precip_mm"), F.col("temp_c")])
    last = moved.agg(F.max("date_hour_utc").alias("last"))
    hours = last.select(
        F.explode(
            F.sequence(
                F.col("last") + F.expr("INTERVAL 1 HOUR"),
                F.col("last") + F.expr(f"INTERVAL {horizon_hours} HOURS"),
                F.expr("INTERVAL 1 HOUR"),
            )
        ).alias("date_hour_utc")
    )
    fut = hours.join(weather.select("date_hour_utc", "precip_mm", "temp_c"), "date_hour_utc", "left").select(
        "date_hour_utc",
        F.hour(h).cast("int").alias("hour_of_day"),
        _day_type(h).alias("day_type"),
        "precip_mm",
        "temp_c",
    )
    adj = F.when(
        F.col("precip_mm").isNotNull() & F.col("temp_c").isNotNull(),
        F.lit(b0) + F.lit(b_rain) * F.col("precip_mm") + F.lit(b_temp) * F.col("temp_c"),
    ).otherwise(F.lit(0.0))
    return fut.join(baseline, ["day_type", "hour_of_day"], "left").select(
        "date_hour_utc",
        "hour_of_day",
        "day_type",
        "precip_mm",
        "temp_c",
        F.col("baseline_rides").cast("double").alias("baseline_rides"),
        F.greatest(F.coalesce(F.col("baseline_rides"), F.lit(0.0)) + adj, F.lit(0.0)).alias("forecast_rides"),
    )


RISK_CELL = ["station_id", "day_type", "hour_of_day", "wet"]


def label_next_problem(occupancy: DataFrame, weather: DataFrame, horizon_hours: int = 3) -> DataFrame:
    """Station-hours with known occupancy, their features and whether a problem hour follows.

    The label ``next_problem`` is 1 when any of the station's observed hours
    in the following ``horizon_hours`` hours is exactly empty or full (a
    range window per station over its hourly rows).  Where none of those hours
    was observed, the outcome is unknown and the row is left out.
    """
    r = F.col("occupancy_ratio")
    occ = occupancy.where(r.isNotNull()).select(
        "station_id",
        "date_hour_utc",
        ((r == 0) | (r == 1)).cast("int").alias("problem"),
        F.unix_seconds(F.col("date_hour_utc").cast("timestamp")).alias("t"),
    )
    ahead = Window.partitionBy("station_id").orderBy("t").rangeBetween(1, horizon_hours * 3600)
    labelled = occ.withColumn("next_problem", F.max("problem").over(ahead)).where("next_problem is not null")
    return labelled.join(weather.select("date_hour_utc", "precip_mm"), "date_hour_utc", "left").select(
        "station_id",
        "date_hour_utc",
        _day_type(F.col("date_hour_utc")).alias("day_type"),
        F.hour("date_hour_utc").cast("int").alias("hour_of_day"),
        (F.coalesce(F.col("precip_mm"), F.lit(0.0)) > 0).alias("wet"),
        "next_problem",
    )


def fit_risk(labelled: DataFrame, prior_weight: float = 5.0) -> DataFrame:
    """Per cell (station, weekday type, hour, wet): counts and the rate shrunk toward the station's rate."""
    cells = labelled.groupBy(*RISK_CELL).agg(
        F.count(F.lit(1)).alias("n_obs"), F.sum("next_problem").cast("bigint").alias("n_problem_next")
    )
    prior = labelled.groupBy("station_id").agg(F.avg("next_problem").alias("station_rate"))
    return cells.join(prior, "station_id").select(
        *RISK_CELL,
        "n_obs",
        "n_problem_next",
        ((F.col("n_problem_next") + F.lit(prior_weight) * F.col("station_rate")) / (F.col("n_obs") + F.lit(prior_weight)))
        .cast("double")
        .alias("risk"),
        F.col("station_rate").cast("double").alias("station_rate"),
    )


def score_risk(model: DataFrame, rows: DataFrame, default_rate: float) -> DataFrame:
    """Attach the model's risk to feature rows: the cell's rate, else the station's, else ``default_rate``."""
    station = model.select("station_id", "station_rate").distinct()
    return (
        rows.join(model.select(*RISK_CELL, "risk"), RISK_CELL, "left")
        .join(station, "station_id", "left")
        .withColumn("risk", F.coalesce("risk", "station_rate", F.lit(default_rate)))
        .drop("station_rate")
    )


def station_empty_risk_model(
    occupancy: DataFrame, weather: DataFrame, horizon_hours: int = 3, prior_weight: float = 5.0
) -> DataFrame:
    """Chance that a station is empty or full within the next ``horizon_hours`` observed hours.

    Rates are learned per station, weekday or weekend, hour of day and wet or
    dry hour, shrunk toward the station's overall rate with ``prior_weight``
    pseudo observations so thin cells do not swing to 0 or 1.
    """
    model = fit_risk(label_next_problem(occupancy, weather, horizon_hours), prior_weight)
    return model.drop("station_rate")
