"""Default run parameters derived from the data.

Jobs take ``as_of`` (the reporting clock) and ``T`` (an incremental split
time) as arguments.  When a caller gives none, they are derived from the
logs with one scalar aggregate each, so a run is reproducible for the same
input and the literal cutoffs still prune partitions.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scalar(df: DataFrame, expr) -> object:
    """Evaluate one aggregate expression to a Python value."""
    return df.agg(expr.alias("v")).first()["v"]


def latest_load(log: DataFrame) -> datetime | None:
    """Newest ``loaded_at_utc`` of a log, as a naive UTC wall clock."""
    return scalar(log, F.max("loaded_at_utc").cast("timestamp_ntz"))


def default_as_of(station_log: DataFrame) -> datetime:
    """Reporting clock: the newest station load, i.e. 'now' as of the data."""
    return latest_load(station_log)


def default_split(station_log: DataFrame) -> datetime:
    """Incremental split time: the midnight three days before the newest load."""
    last = latest_load(station_log)
    return (last - timedelta(days=3)).replace(hour=0, minute=0, second=0, microsecond=0)


def default_history_point(station_log: DataFrame) -> datetime:
    """Point in time for history lookups: noon of the split day."""
    return default_split(station_log) + timedelta(hours=12)
