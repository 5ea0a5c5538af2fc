"""Reports for those who run the stations: bikes to move, broken docks and rides lost to downtime."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockline.functions.scalars import station_capacity
from dockline.plans.staging import station_readings

#: UTC hours in which trucks leave, before the morning and the evening peak, and how long a peak's effect is awaited.
DISPATCH_HOURS = (6, 15)
PEAK_HOURS = 3
#: Days, the last one included, over which a station's usual capacity is judged.
USUAL_DAYS = 7


def station_rebalancing_plan(docked: DataFrame, status: DataFrame) -> DataFrame:
    """Bikes to bring to (or, if negative, collect from) each current station before each weekday peak.

    A station's expected change is its mean change from the dispatch hour to
    three hours later, over the weekdays in ``docked`` that have both hours.  The
    plan moves as few bikes as will leave at least one bike and one free dock.
    Stations with fewer than three docks, or without such a day, have no plan.
    """
    hour, date = F.hour("date_hour_utc"), F.to_date("date_hour_utc")

    def bikes(at: int):
        return F.max(F.when(hour == at, F.col("bikes_docked")))

    changes = F.array(*(F.struct(F.lit(at).alias("dispatch_hour"), (bikes(at + PEAK_HOURS) - bikes(at)).alias("change")) for at in DISPATCH_HOURS))
    wanted = hour.isin([at + wait for at in DISPATCH_HOURS for wait in (0, PEAK_HOURS)]) & F.weekday(date).between(0, 4)
    days = docked.where(wanted).groupBy("station_id", date.alias("date")).agg(changes.alias("changes"))
    expected = (
        days.select("station_id", F.inline("changes"))
        .where("change is not null")
        .groupBy("station_id", "dispatch_hour")
        .agg(F.count("*").alias("n_days"), F.avg("change").alias("expected_change"))
    )
    after = F.col("bikes_available") + F.col("expected_change")
    most = F.col("capacity") - 1
    move = F.when(after < 1, F.ceil(1 - after)).when(after > most, F.floor(most - after)).otherwise(0)
    return (
        status.where("capacity >= 3")
        .join(expected, "station_id")
        .select(
            "station_id",
            "dispatch_hour",
            F.col("bikes_available").alias("bikes_now"),
            "capacity",
            "n_days",
            "expected_change",
            move.cast("int").alias("bikes_to_move"),
        )
    )


def station_dock_faults(log: DataFrame) -> DataFrame:
    """Docks missing per station and date against the capacity that the station had most often in the week up to it.

    Readings are first counted by date and capacity, so a busy station sends on
    a few rows for each date, and only these are repeated for the days that they count for.
    """
    capacity = station_capacity("free_bikes", "empty_slots")
    readings = station_readings(log).where("free_bikes >= 0 and empty_slots >= 0")
    counted = readings.groupBy("station_id", F.to_date("snapshot_ts_utc").alias("day"), capacity.alias("capacity")).agg(F.count("*").alias("n"))
    ahead = counted.select("*", F.explode(F.sequence(F.lit(0), F.lit(USUAL_DAYS - 1))).alias("later"))
    weeks = ahead.groupBy("station_id", F.date_add("day", F.col("later")).alias("date"), "capacity").agg(
        F.sum("n").alias("in_week"), F.sum(F.when(F.col("later") == 0, F.col("n"))).alias("n")
    )
    most_often = F.max_by("capacity", F.struct("in_week", "capacity")).over(Window.partitionBy("station_id", "date"))
    missing = F.greatest(F.col("usual_capacity") - F.col("capacity"), F.lit(0))
    return (
        weeks.withColumn("usual_capacity", most_often)
        .where("n is not null")
        .groupBy("station_id", "date", "usual_capacity")
        .agg(
            F.sum("n").alias("n_readings"),
            F.sum(F.when(missing > 0, F.col("n")).otherwise(0)).alias("n_short"),
            (F.sum(missing * F.col("n")) / F.sum("n")).alias("mean_docks_missing"),
        )
        .select("station_id", "date", "n_readings", "usual_capacity", "n_short", "mean_docks_missing")
    )


def station_lost_rides(docked: DataFrame) -> DataFrame:
    """Rentals lost while a station was empty and returns lost while it was full, as estimated from its other hours.

    An hour that starts empty loses the station's mean rentals of that hour of
    day, on weekdays or at weekends, over the hours that didn't start empty;
    nothing is lost where there are none.  Returns to a full station go the same way.
    """
    hours = Window.partitionBy("station_id").orderBy("date_hour_utc")
    before = F.lag(F.struct("date_hour_utc", "bikes_docked", "capacity")).over(hours)
    pairs = docked.where("capacity > 0").withColumn("before", before)
    pairs = pairs.where(F.col("before.date_hour_utc") == F.col("date_hour_utc") - F.expr("INTERVAL 1 HOUR"))
    change = F.col("bikes_docked") - F.col("before.bikes_docked")
    counted = pairs.select(
        "station_id",
        F.hour("date_hour_utc").alias("hour"),
        (F.weekday("date_hour_utc") >= 5).alias("weekend"),
        F.greatest(-change, F.lit(0)).alias("rentals"),
        F.greatest(change, F.lit(0)).alias("returns"),
        (F.col("before.bikes_docked") == 0).alias("empty"),
        (F.col("before.bikes_docked") == F.col("before.capacity")).alias("full"),
    )

    def lost(rides: str, state: str):
        """Hours in ``state``, times the mean of ``rides`` over the slot's other hours."""
        return F.coalesce(F.count_if(F.col(state)) * F.avg(F.when(~F.col(state), F.col(rides))), F.lit(0.0))

    slots = counted.groupBy("station_id", "hour", "weekend").agg(
        F.count("*").alias("n"),
        F.count_if("empty").alias("hours_empty"),
        lost("rentals", "empty").alias("lost_rentals"),
        F.count_if("full").alias("hours_full"),
        lost("returns", "full").alias("lost_returns"),
    )
    sums = (F.sum(c).alias(c) for c in ("hours_empty", "lost_rentals", "hours_full", "lost_returns"))
    return slots.groupBy("station_id").agg(F.sum("n").alias("n_hours"), *sums)
