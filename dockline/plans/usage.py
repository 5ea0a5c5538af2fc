"""How stations and the fleet are used: outages as spells, and bikes out on rides."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dockline.functions.scalars import station_capacity
from dockline.plans.staging import station_readings

#: Hours of the window over which the fleet is counted.
WEEK = 168


def station_outage_spells(log: DataFrame) -> DataFrame:
    """Each unbroken spell in which a station was completely empty or full.

    Readings without a capacity above 0 don't count; time without readings
    doesn't end a spell.  ``ended_at`` is the time of the next reading after the
    spell, missing while it goes on.

    Runs of equal states are first found within each station's days, then joined
    across days, so that a station with very many readings is not one task's work.
    """
    capacity, bikes = station_capacity("free_bikes", "empty_slots"), F.col("free_bikes")
    state = F.when(bikes == 0, "empty").when(bikes == capacity, "full").otherwise("")
    readings = station_readings(log, "date").where(capacity > 0)
    readings = readings.select("station_id", F.col("snapshot_ts_utc").alias("at"), "date", state.alias("state"))

    def starts(window: WindowSpec) -> Column:
        """1 where the state differs from the one before."""
        return F.when(F.col("state") == F.lag("state").over(window), 0).otherwise(1)

    def numbered(rows: DataFrame, *keys: str) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy("at")
        return rows.withColumn("start", starts(window)).withColumn("run", F.sum("start").over(window))

    in_day = numbered(readings, "station_id", "date").groupBy("station_id", "date", "run", "state").agg(F.min("at").alias("at"), F.count("*").alias("n"))
    runs = numbered(in_day.drop("run"), "station_id").groupBy("station_id", "run", "state").agg(F.min("at").alias("started_at"), F.sum("n").alias("n_readings"))
    ended = runs.withColumn("ended_at", F.lead("started_at").over(Window.partitionBy("station_id").orderBy("started_at")))
    minutes = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(60_000_000.0)
    return ended.where("state <> ''").select("station_id", "started_at", "state", "ended_at", "n_readings", minutes.alias("duration_minutes"))


def stations_within_a_week(docked: DataFrame) -> DataFrame:
    """Distinct stations seen in the week that ends with each hour, for hours in which that number changes.

    A station counts from an hour in which it is seen until a week after; where
    it is not seen for a week, it leaves and comes back.  Summing up who comes
    and leaves gives the distinct count without comparing any windows.
    """
    hours = docked.select("station_id", _hour_number().alias("hour")).distinct()
    station = Window.partitionBy("station_id").orderBy("hour")
    before, after = F.lag("hour").over(station), F.lead("hour").over(station)
    steps = F.array(
        F.when(before.isNull() | (before <= F.col("hour") - WEEK), F.struct(F.col("hour").alias("hour"), F.lit(1).alias("step"))),
        F.when(after.isNull() | (after >= F.col("hour") + WEEK), F.struct((F.col("hour") + WEEK).alias("hour"), F.lit(-1).alias("step"))),
    )
    moves = hours.select(steps.alias("steps")).select(F.inline(F.filter("steps", lambda s: s.isNotNull())))
    return moves.groupBy("hour").agg(F.sum("step").alias("step"))


def _hour_number() -> Column:
    return F.expr("unix_seconds(cast(date_hour_utc as timestamp)) div 3600")


def fleet_utilization_hourly(docked: DataFrame, quantile: float = 0.99, least_coverage: float = 0.7) -> DataFrame:
    """Fleet size from the bikes seen docked over a rolling week, and bikes out on rides, for each observed hour.

    ``coverage`` is the share of the week's stations that the hour has.  The
    fleet is the exact quantile of docked bikes over the week's well covered
    hours.  Both windows run over one row for each hour, as many as the calendar has.
    """
    by_hour = docked.groupBy("date_hour_utc").agg(F.count("*").alias("stations_seen"), F.sum("bikes_docked").cast("long").alias("bikes_docked"))
    rows = by_hour.withColumn("hour", _hour_number()).join(stations_within_a_week(docked), "hour", "full")
    so_far = F.sum(F.coalesce("step", F.lit(0))).over(Window.orderBy("hour"))
    rows = rows.withColumn("in_week", so_far).where("date_hour_utc is not null").withColumn("coverage", F.col("stations_seen") / F.col("in_week"))
    covered = F.col("coverage") >= least_coverage
    week = Window.orderBy("hour").rangeBetween(1 - WEEK, 0)
    rows = rows.withColumn("fleet_size", F.percentile(F.when(covered, F.col("bikes_docked")), F.lit(quantile)).over(week))
    out = F.when(covered & F.col("fleet_size").isNotNull(), F.greatest(F.col("fleet_size") - F.col("bikes_docked"), F.lit(0.0)))
    return rows.select("date_hour_utc", "stations_seen", "bikes_docked", "coverage", "fleet_size", out.alias("bikes_in_use"))
