"""A folder of Parquet tables that jobs write, merge into and read back.

Tables are partitioned by a date or hour column, so a merge rewrites only the
partitions that its batch touches.  Parquet has no ``MERGE``, and Spark refuses
to overwrite a path it is reading, so new contents first go to a staging folder
of their own and are then swapped in from there.  If a job is interrupted
between the two steps, the table may be half swapped: the next change to it
first finishes that swap (``recover``), then does its own work.  What is read
to make new contents must be read after that.  The single-writer assumption
applies.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockline.session import setting, shuffles_freed

WHOLE = "whole"


class TableStore:
    """Parquet tables under one root folder (local path or any Hadoop URI)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas: dict[str, object] = {}

    def declare(self, name: str, schema) -> None:
        """Fix the schema a table is read with (partition column included).

        Columns that older files lack read as NULL, columns left out are no
        longer read, so declaring a new schema changes the table's columns.
        """
        self.schemas[name] = schema

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, hpath

    def _exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return bool(fs.exists(p))

    def exists(self, name: str) -> bool:
        return self._exists(self.path(name))

    def write(self, name: str, df: DataFrame, partition_by: str | None = None, gathered: bool = False) -> None:
        """Replace the whole table with ``df``; ``gathered`` says that it has each partition's rows in one task already."""
        w = (df if gathered else clustered(df, partition_by)).write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(partition_by)
        with shuffles_freed(df.sparkSession):
            _save(w, self.path(name))

    def read(self, name: str, schema=None) -> DataFrame:
        schema = schema if schema is not None else self.schemas.get(name)
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(self.path(name))

    # --- staged changes ------------------------------------------------------

    def _stage(self, name: str, df: DataFrame, partition_col: str | None) -> str:
        """Write new contents to a fresh folder, with the schema beside them; returns its path."""
        staging = self.path(f"_staging/{name}/{uuid.uuid4().hex}")
        schema = self.spark.createDataFrame([(partition_col or WHOLE, df.schema.json())], "kind string, schema string")
        schema.coalesce(1).write.json(f"{staging}/about")
        writer = df.write
        with shuffles_freed(df.sparkSession):
            _save(writer.partitionBy(partition_col) if partition_col else writer, f"{staging}/rows")
        return staging

    def _swap(self, name: str, staging: str) -> None:
        about = self.spark.read.schema("kind string, schema string").json(f"{staging}/about").first()
        rows = self.spark.read.schema(T.StructType.fromJson(json.loads(about["schema"]))).parquet(f"{staging}/rows")
        writer = rows.write.mode("overwrite")
        if about["kind"] != WHOLE:
            writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(about["kind"])
        _save(writer, self.path(name))

    def _change(self, name: str, df: DataFrame, partition_col: str | None) -> None:
        staging = self._stage(name, df, partition_col)
        self._swap(name, staging)
        fs, p = self._fs_path(staging)
        fs.delete(p, True)  # made by this call

    def recover(self, name: str) -> None:
        """Finish the swap of an interrupted change; what was only half staged is ignored.

        The interrupted call's folder is marked as applied and left in place.
        """
        fs, top = self._fs_path(self.path(f"_staging/{name}"))
        if not fs.exists(top):
            return
        for status in fs.listStatus(top):
            staging = status.getPath().toString()
            if self._exists(f"{staging}/rows/_SUCCESS") and not self._exists(f"{staging}/_APPLIED"):
                self._swap(name, staging)
                fs.create(self._fs_path(f"{staging}/_APPLIED")[1]).close()

    def replace_partitions(self, name: str, df: DataFrame, partition_col: str) -> None:
        """Overwrite the partitions present in ``df``, which may read the table."""
        self.recover(name)
        self._change(name, clustered(df, partition_col), partition_col)

    def replace_whole(self, name: str, df: DataFrame) -> None:
        """Replace a table with ``df``, which may read it; call ``recover`` before reading it for that."""
        self.recover(name)
        self._change(name, df, None)

    def overwrite_partitions(
        self,
        name: str,
        batch: DataFrame,
        partition_col: str,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        since=None,
        gathered: bool = False,
    ) -> None:
        """Merge ``batch`` into table ``name`` rewriting only the partitions it touches.

        ``merge(target_slice, batch)`` returns the new contents of those
        partitions, with ``partition_col``.  With ``since``, they are all from
        there on, and the batch is computed once.  Otherwise they are those of
        the batch; their list is bounded by the number of dates or hours, so it
        is collected to pick the partitions to read.  The table must exist.
        ``gathered`` says that ``merge`` returns each partition's rows in one task.
        """
        self.recover(name)
        stored = F.col(partition_col)
        if since is None:
            touched = [r[0] for r in batch.select(partition_col).distinct().collect()]
            if not touched:
                return
            chosen = stored.isin(touched)
        else:
            chosen = stored >= F.lit(since)
        rows = merge(self.read(name).where(chosen), batch)
        self._change(name, rows if gathered else clustered(rows, partition_col), partition_col)


def _save(writer: DataFrameWriter, path: str) -> None:
    """Write Parquet files that store sorted keys and times as differences, a fraction of what Spark's defaults take."""
    with setting(writer._spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"):
        writer.option("compression", "zstd").option("parquet.writer.version", "v2").parquet(path)


def clustered(df: DataFrame, partition_col: str | None) -> DataFrame:
    """Group rows by table partition before a partitioned write.

    The ``rebalance`` hint shuffles rows by the partition column and lets
    adaptive execution split a heavy partition over several tasks and merge
    small ones, so each table partition is written as a few files of
    reasonable size instead of one file per upstream task, without the
    sampling pass a range repartition needs.
    """
    if not partition_col:
        return df
    return df.hint("rebalance", partition_col)
