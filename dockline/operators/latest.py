"""Latest row per key (and per key and time bucket).

Implemented as a grouped ``max_by`` over a struct rather than a
``row_number`` window: the aggregate combines map-side, so a hot key (one
station reporting far more often than the rest) is reduced to one row per
input partition before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the row with the largest ``order_by`` tuple.

    ``columns`` are the carried columns (default: all others).  Ties on the
    full order tuple must be exact copies, which then collapse to one row.
    """
    keys = list(keys)
    carried = [c for c in (columns or df.columns) if c not in keys]
    order = F.struct(*[F.col(c) for c in order_by])
    picked = F.max_by(F.struct(*[F.col(c) for c in carried]), order).alias("_latest")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col("_latest")[c].alias(c) for c in carried])


#: Microseconds from before the first timestamp that Spark knows to 1970.
_BEFORE = 63_000_000_000_000_000


def time_order(first: str, then: str) -> Column:
    """Two times, the first one weighing more, as one number of 36 digits; a missing time comes first.

    Rows that are picked by a number are aggregated by hash, those picked by a struct are sorted first.
    """
    major, minor = (F.coalesce(F.unix_micros(c) + F.lit(_BEFORE), F.lit(0)).cast("decimal(18,0)") for c in (first, then))
    return major * F.lit(10**18).cast("decimal(19,0)") + minor


def newest_numbers(df: DataFrame, keys: Sequence[str], order: Column, columns: Sequence[str]) -> DataFrame:
    """As ``latest_per_key`` for columns of numbers and times: many rows a key are reduced where they are read, unsorted."""
    ordered = df.select(*keys, *columns, order.alias("_order"))
    return ordered.groupBy(*keys).agg(*[F.max_by(c, "_order").alias(c) for c in columns])


def newest_rows(df: DataFrame, key: str, order: Column) -> DataFrame:
    """The rows, copies included, that are the newest of their key; for keys that are few beside the rows.

    The order alone is aggregated, and each scan then keeps the rows that have it, so that no other is ever sorted or sent.
    """
    ordered = df.withColumn("_order", order)
    newest = ordered.groupBy(key).agg(F.max("_order").alias("_order"))
    return ordered.join(F.broadcast(newest), [key, "_order"], "left_semi").drop("_order")


def latest_version(df: DataFrame, keys: Sequence[str], order_by: str, columns: Sequence[str], together: Sequence[str] = ()) -> DataFrame:
    """As ``latest_per_key`` where few rows share a key, as for the loads of one reading.

    Rows go to their key's task as they are.  Combining them before would sort
    everything that a task scans, on disk where memory is short, and drop next
    to no row.  Each column is picked on its own, so those that a reader of the
    result doesn't use are not even sent.  Rows without an order come first.
    Keys that agree in the columns ``together`` end in one task.
    """
    first = F.lit("0001-01-01").cast("timestamp")
    order = F.coalesce(F.col(order_by), first)
    return df.repartition(*(together or keys)).groupBy(*keys).agg(*[F.max_by(c, order).alias(c) for c in columns])


def latest_per_bucket(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    bucket_name: str,
    order_by: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys`` and time bucket: the bucket's latest row."""
    return latest_per_key(
        df.withColumn(bucket_name, bucket), [*keys, bucket_name], order_by, columns
    )
