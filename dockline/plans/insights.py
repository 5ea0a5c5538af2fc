"""Analyses over the marts: station health, top problems, trends and weather effects.

Inputs are the marts (small, one row per station, hour, weekday-hour or
date), so windows without a partition key here run over bounded results.
Top-k uses ``orderBy(...).limit(k)``, which Spark runs as a per-partition
top-k followed by a merge of k rows per partition.
"""

from __future__ import annotations

import math
from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockline.functions.scalars import calculate_percentage, ntz_literal, truncate_to_hour
from dockline.plans.hourly import horizon_start, since
from dockline.plans.staging import keyed_station_rows


def station_health(status: DataFrame) -> DataFrame:
    """'red' when a current station is exactly empty (0%) or full (100%), else 'green'."""
    pct = F.col("occupancy_pct")
    return status.select(
        "station_id",
        "station_name",
        "occupancy_pct",
        F.when(pct.isin(0.0, 100.0), "red").otherwise("green").alias("status"),
    )


def top_problem_stations(summary: DataFrame, k: int = 10, chronic_pct: float = 20.0) -> DataFrame:
    """The ``k`` worst stations by downtime, ranked, flagged chronic at ``chronic_pct`` or more."""
    order = [F.col("downtime_pct").desc(), F.col("station_id").asc(), F.col("station_name").asc_nulls_last()]
    top = summary.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "station_id",
        "station_name",
        "downtime_pct",
        (F.col("downtime_pct") >= F.lit(chronic_pct)).alias("chronic"),
    )


def weekly_ride_trend(daily: DataFrame, weeks: int = 10) -> DataFrame:
    """Rides per Monday-start week, change against the week before, latest ``weeks`` weeks."""
    weekly = daily.groupBy(F.to_date(F.date_trunc("week", F.col("date"))).alias("week_start")).agg(
        F.sum("rides").cast("bigint").alias("rides"), F.count(F.lit(1)).cast("int").alias("n_days")
    )
    prev = weekly.select(
        F.date_add("week_start", 7).alias("week_start"), F.col("rides").alias("prev_rides")
    )
    out = weekly.join(prev, "week_start", "left").select(
        "week_start",
        "rides",
        "n_days",
        (F.col("rides") - F.col("prev_rides")).cast("bigint").alias("rides_change"),
        calculate_percentage(F.col("rides") - F.col("prev_rides"), "prev_rides").alias("change_pct"),
    )
    return out.orderBy(F.col("week_start").desc()).limit(weeks)


FACTORS = ["rain_mm", "wind_mps", "temp_c"]


def weather_ride_correlation(daily: DataFrame, factors=FACTORS) -> DataFrame:
    """Pearson correlation of daily rides with each weather factor over complete pairs.

    NULL when fewer than two pairs or either side is constant.  Computed
    from sample covariance and deviations in one aggregation.
    """
    y = F.col("rides").cast("double")
    aggs = []
    for f in factors:
        x = F.col(f).cast("double")
        both = x.isNotNull() & y.isNotNull()
        xs, ys = F.when(both, x), F.when(both, y)
        aggs += [
            F.count_if(both).alias(f"n_{f}"),
            F.covar_samp(xs, ys).alias(f"c_{f}"),
            F.stddev_samp(xs).alias(f"sx_{f}"),
            F.stddev_samp(ys).alias(f"sy_{f}"),
            # A constant can have a tiny deviation by rounding, so its range tells.
            ((F.min(xs) < F.max(xs)) & (F.min(ys) < F.max(ys))).alias(f"v_{f}"),
        ]
    row = daily.agg(*aggs)
    entries = []
    for f in factors:
        n, c, sx, sy, varies = (F.col(f"{p}_{f}") for p in ("n", "c", "sx", "sy", "v"))
        corr = F.when((n >= 2) & varies, c / (sx * sy))
        entries.append(F.struct(F.lit(f).alias("factor"), n.alias("n_pairs"), corr.alias("correlation")))
    return row.select(F.explode(F.array(*entries)).alias("e")).select(
        "e.factor", F.col("e.n_pairs").cast("bigint").alias("n_pairs"), F.col("e.correlation").cast("double").alias("correlation")
    )


def wet_dry_ride_means(daily: DataFrame) -> DataFrame:
    """Mean daily rides on wet days (rain above 0) against dry days (no rain or no weather)."""
    day_type = F.when(F.col("rain_mm") > 0, "wet").otherwise("dry")
    return daily.groupBy(day_type.alias("day_type")).agg(
        F.count(F.lit(1)).alias("n_days"), F.avg("rides").cast("double").alias("avg_rides")
    )


def peak_hours(by_dow: DataFrame, k: int = 3) -> DataFrame:
    """Busiest and quietest hours of the day for weekdays and weekends, ranks 1 to ``k``."""
    day_type = F.when(F.col("day_of_week").between(1, 5), "weekday").otherwise("weekend")
    hours = by_dow.groupBy(day_type.alias("day_type"), "hour_of_day").agg(
        (F.sum("total_trips") / F.sum("sample_size")).cast("double").alias("avg_rides")
    )
    out = None
    for kind, order in (("busiest", F.col("avg_rides").desc()), ("quietest", F.col("avg_rides").asc())):
        w = Window.partitionBy("day_type").orderBy(order, F.col("hour_of_day").asc())
        ranked = hours.select(
            "day_type", F.lit(kind).alias("kind"), F.row_number().over(w).cast("int").alias("rank"), "hour_of_day",
            "avg_rides",
        ).where(F.col("rank") <= k)
        out = ranked if out is None else out.unionByName(ranked)
    return out


def approx_hourly_ride_median(moved: DataFrame, as_of: datetime, days: int = 30, accuracy: int = 10_000) -> DataFrame:
    """Approximate median per hour of day with a fixed-size quantile sketch.

    ``percentile_approx`` keeps a bounded summary per group whatever the
    history length; its rank error is at most ``n / accuracy``.
    """
    x = F.col("bikes_moved_estimate")
    return (
        since(moved, "date_hour_utc", horizon_start(as_of, days))
        .groupBy(F.hour("date_hour_utc").cast("int").alias("hour_of_day"))
        .agg(
            F.percentile_approx(x, 0.5, accuracy).cast("int").alias("approx_median_rides"),
            F.count(F.lit(1)).alias("sample_count"),
        )
    )


TERMS = ["intercept", "rain_mm", "wind_mps", "temp_c"]


def weather_demand_regression(spark: SparkSession, daily: DataFrame) -> DataFrame:
    """Least-squares fit of daily rides on rain, wind and temperature.

    The normal equations need only the 4x4 cross-product matrix and the
    4-vector X'y, which one aggregation computes over any number of days;
    the fixed-size system is solved on the driver, and the residual sum of
    squares comes from a second aggregation with the coefficients as
    literals.  Coefficients and r2 are NULL for fewer than four days or a
    singular system; r2 is NULL for constant rides.
    """
    cols = ["rain_mm", "wind_mps", "temp_c"]
    rows = daily.where(F.col("rides").isNotNull() & F.col(cols[0]).isNotNull() & F.col(cols[1]).isNotNull()
                       & F.col(cols[2]).isNotNull())
    xs = [F.lit(1.0)] + [F.col(c).cast("double") for c in cols]
    y = F.col("rides").cast("double")
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"), F.sum(y * y).alias("syy")]
    for i in range(4):
        aggs.append(F.sum(xs[i] * y).alias(f"xy{i}"))
        for j in range(i, 4):
            aggs.append(F.sum(xs[i] * xs[j]).alias(f"xx{i}{j}"))
    s = rows.agg(*aggs).first()
    n = int(s["n"] or 0)
    coef = [None] * 4
    r2 = None
    if n >= 4:
        xtx = np.zeros((4, 4))
        for i in range(4):
            for j in range(i, 4):
                xtx[i, j] = xtx[j, i] = s[f"xx{i}{j}"]
        xty = np.array([s[f"xy{i}"] for i in range(4)])
        if np.linalg.matrix_rank(xtx) == 4:
            beta = np.linalg.solve(xtx, xty)
            coef = [float(b) for b in beta]
            fitted = sum(F.lit(coef[i]) * xs[i] for i in range(4))
            res = rows.agg(
                F.sum((y - fitted) * (y - fitted)).alias("ssr"),
                F.sum((y - F.lit(s["sy"] / n)) * (y - F.lit(s["sy"] / n))).alias("sst"),
            ).first()
            if res["sst"] and res["sst"] > 0 and not math.isnan(res["ssr"]):
                r2 = 1.0 - res["ssr"] / res["sst"]
    data = [(t, coef[i], n, r2) for i, t in enumerate(TERMS)]
    return spark.createDataFrame(data, "term string, coefficient double, n_days bigint, r2 double")


def weather_forecast_revisions(log: DataFrame) -> DataFrame:
    """Per hour loaded at two or more times: first against final temperature and rain."""
    rows = log.dropDuplicates(["ts_utc", "loaded_at_utc"])
    first = F.min_by(F.struct("temp_c", "precip_mm"), "loaded_at_utc")
    last = F.max_by(F.struct("temp_c", "precip_mm"), "loaded_at_utc")
    out = rows.groupBy("ts_utc").agg(
        F.count_distinct("loaded_at_utc").alias("n_loads"),
        F.min("loaded_at_utc").alias("first_loaded_at"),
        F.max("loaded_at_utc").alias("last_loaded_at"),
        first.alias("f"),
        last.alias("l"),
    )
    return out.where(F.col("n_loads") >= 2).select(
        "ts_utc",
        "n_loads",
        "first_loaded_at",
        "last_loaded_at",
        F.col("f.temp_c").alias("first_temp_c"),
        F.col("l.temp_c").alias("final_temp_c"),
        (F.col("l.temp_c") - F.col("f.temp_c")).alias("temp_revision"),
        F.col("f.precip_mm").alias("first_precip_mm"),
        F.col("l.precip_mm").alias("final_precip_mm"),
    )


def station_availability_gaps(log: DataFrame, docked: DataFrame, as_of: datetime) -> DataFrame:
    """Per station and date: hours expected, hours without any reading and hours observed empty.

    A station is expected to report in every hour from its first reading's to
    the last that had ended by ``as_of``.  Expected hours follow from two
    bounds per station, so only one row per station and date is made.
    """
    hour = truncate_to_hour("snapshot_ts_utc")
    end = F.date_trunc("hour", ntz_literal(as_of))  # the first hour that had not ended
    seen = keyed_station_rows(log).where("snapshot_ts_utc is not null")
    hours = seen.select("station_id", hour.alias("date_hour_utc")).distinct()
    bounds = hours.groupBy("station_id").agg(F.min("date_hour_utc").alias("first")).where(F.col("first") < end)
    last_date = F.to_date(end - F.expr("INTERVAL 1 HOUR"))
    days = bounds.select("station_id", "first", F.explode(F.sequence(F.to_date("first"), last_date)).alias("date"))
    midnight = F.col("date").cast("timestamp_ntz")
    low, high = F.greatest("first", midnight), F.least(end, midnight + F.expr("INTERVAL 1 DAY"))
    expected = days.select("station_id", "date", F.timestamp_diff("HOUR", low, high).alias("hours_expected"))
    inside = F.col("date_hour_utc") < end
    observed = hours.where(inside).groupBy("station_id", F.to_date("date_hour_utc").alias("date")).agg(F.count("*").alias("observed"))
    empty = (
        docked.where(inside & (F.col("bikes_docked") == 0) & (F.col("capacity") > 0))
        .groupBy("station_id", F.to_date("date_hour_utc").alias("date"))
        .agg(F.count("*").alias("empty"))
    )
    keys = ["station_id", "date"]
    return expected.join(observed, keys, "left").join(empty, keys, "left").select(
        *keys,
        "hours_expected",
        (F.col("hours_expected") - F.coalesce("observed", F.lit(0))).alias("hours_missing"),
        F.coalesce("empty", F.lit(0)).cast("bigint").alias("hours_empty"),
    )


def weather_forecast_error(log: DataFrame) -> DataFrame:
    """Mean absolute error of forecast temperature and rain by whole hours of lead time.

    An hour's final values are those of its latest load, if that came at or
    after the hour; its forecasts are all rows loaded before it.
    """
    rows = log.where(F.col("ts_utc").isNotNull() & F.col("loaded_at_utc").isNotNull()).distinct()
    final = rows.groupBy("ts_utc").agg(F.max("loaded_at_utc").alias("last"), F.max_by(F.struct("temp_c", "precip_mm"), "loaded_at_utc").alias("final"))
    pairs = rows.where(F.col("loaded_at_utc") < F.col("ts_utc")).join(final.where(F.col("last") >= F.col("ts_utc")), "ts_utc")
    lead = F.floor((F.unix_micros("ts_utc") - F.unix_micros("loaded_at_utc")) / F.lit(3_600_000_000)).cast("int")
    return pairs.groupBy(lead.alias("lead_hours")).agg(
        F.count("*").alias("n_forecasts"),
        F.avg(F.abs(F.col("temp_c") - F.col("final.temp_c"))).alias("temp_mae_c"),
        F.avg(F.abs(F.col("precip_mm") - F.col("final.precip_mm"))).alias("precip_mae_mm"),
    )
