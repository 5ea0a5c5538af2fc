"""Small helpers for tables: inputs by name, results kept on shared storage, fixed-size membership filters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.session import checkpoint_root, shuffles_freed

#: Bits of a membership filter: 2 MB, whatever the table's size.
FILTER_BITS = 1 << 24


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def kept(df: DataFrame) -> DataFrame:
    """Compute a table once and keep it on the shared storage in which the cluster keeps checkpoints.

    Later steps read it from there, also after executors are lost.
    """
    checkpoint_root(df.sparkSession)
    with shuffles_freed(df.sparkSession):
        return df.select("*").checkpoint()


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells, numbers = (np.asarray(column).tobytes() for column in batch.columns)
        yield pa.RecordBatch.from_arrays([pa.array([cells], pa.binary()), pa.array([numbers], pa.binary())], ["cells", "numbers"])


def dense(cells: DataFrame, size: int) -> np.ndarray:
    """An array of ``size`` numbers from a table of (cell, number); cells that it lacks are 0.

    Tasks pack their rows, so the driver receives 12 bytes for a cell instead of a row object.
    """
    place, number = cells.columns
    found = np.zeros(size, dtype=np.int64)
    rows = cells.select(F.col(place).cast("int"), F.col(number).cast("long"))
    for packed in rows.mapInArrow(_packed, "cells binary, numbers binary").collect():
        found[np.frombuffer(packed["cells"], np.int32)] = np.frombuffer(packed["numbers"], np.int64)
    return found


def membership(values: DataFrame) -> Broadcast:
    """A filter of fixed size that knows every value of a table's only column of longs.

    It may also let other values pass, more of them the longer the table is,
    so an exact join has to follow.
    """
    (name,) = values.columns
    spot = F.pmod(F.col(name), F.lit(FILTER_BITS))
    rows = (
        values.where(F.col(name).isNotNull())
        .groupBy(F.shiftright(spot, 5).alias("cell"))
        .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod({name}, 32) as int))")).alias("bits"))
    )
    return values.sparkSession.sparkContext.broadcast(dense(rows, FILTER_BITS // 32).astype(np.uint32))


def may_hold(filter_cells: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values a membership filter lets pass."""
    spot = values.view(np.uint64) & np.uint64(FILTER_BITS - 1)
    return (filter_cells[spot >> np.uint64(5)] >> (spot & np.uint64(31)).astype(np.uint32)) & np.uint32(1) == 1
