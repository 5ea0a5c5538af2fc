"""Session settings every job relies on, and the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


#: What one task scans.  A stored reading takes a few bytes, so Spark's own limit gives a task tens of millions of them.
SCAN_BYTES = 16 << 20
#: Parts into which rows are grouped; Spark joins small ones again.
GROUPING_PARTS = 400


def bound_tasks(spark: SparkSession) -> None:
    """Keep what one task scans or groups small enough for its memory, however long the logs are.

    Otherwise tasks grow with the logs, and aggregations that no longer fit
    write their rows to disk.  A session's own tighter settings are kept.
    """
    conf = spark._jsparkSession.sessionState().conf()
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(min(SCAN_BYTES, conf.filesMaxPartitionBytes())))
    # As many small files for one task as with Spark's own settings, or tables of many partitions would need more tasks.
    spark.conf.set("spark.sql.files.openCostInBytes", str(min(SCAN_BYTES // 32, conf.filesOpenCostInBytes())))
    parts = max(GROUPING_PARTS, conf.numShufflePartitions())
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(parts))


def use_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC.

    Hours of day, dates and the timestamp to wall-clock casts in the models
    are all UTC; a session zone elsewhere would shift every bucket.
    """
    bound_tasks(spark)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # An object that repeats a key is valid JSON; its last value counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Give a session setting another value for what is defined or started inside."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Free the disk that a statement's shuffled rows take as soon as the statement ends.

    Otherwise they stay until the driver happens to collect its garbage, and a
    job of many steps holds those of all steps at once.  For results that are
    written and then read from there; it holds for tables defined inside.
    """
    with setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        yield


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).
    When neither is set, a local session gets a private folder, registered as
    the checkpoint dir.  On a cluster that is an error: executors would each
    write to a disk of their own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="dockline-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/dockline-work/{label}-{uuid.uuid4().hex[:12]}"
