"""Helpers to compare a Spark result with rows computed another way."""

from __future__ import annotations

import datetime
import math
import time
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ["station_snapshot", "weather_hourly", "station_payloads", "weather_payloads"]


def duckdb_frame(data_dir: str, sql: str, tables=RAW_TABLES) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with the raw tables registered as views."""
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm_value(v):
    """One cell as a comparable Python value."""
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (bool, np.bool_)):
        return int(v)
    if isinstance(v, (float, np.floating)):
        return None if math.isnan(v) else round(float(v), 6)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, (datetime.datetime, datetime.date, np.datetime64, pd.Timestamp)):
        t = pd.Timestamp(v)
        if t.tzinfo is not None:
            t = t.tz_convert("UTC").tz_localize(None)
        return t.isoformat()
    return v


def normalized_rows(pdf: pd.DataFrame, columns) -> list[tuple]:
    """Rows as sorted tuples: NULLs as None, times as naive UTC text, floats rounded."""
    rows = [tuple(_norm_value(v) for v in rec) for rec in pdf[list(columns)].itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def shuffled_files(spark: SparkSession, besides: set[Path] = frozenset()) -> set[Path]:
    """Files of shuffled rows on this session's disk; those beyond ``besides`` get a few seconds to go, as Spark frees them on the side."""
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    for _ in range(20):
        found = {path for folder in folders for path in Path(folder).glob("*/shuffle_*.data")} - besides
        if not found or not besides:
            break
        time.sleep(0.25)
    return found


def spark_frame(df: DataFrame) -> pd.DataFrame:
    return df.toPandas()


def assert_same_rows(actual: DataFrame, expected: pd.DataFrame, columns=None) -> None:
    """The Spark result equals ``expected`` as a multiset of rows (floats to 1e-6)."""
    cols = list(columns or actual.columns)
    got = spark_frame(actual)
    assert list(got.columns) == list(actual.columns)
    a = normalized_rows(got, cols)
    e = normalized_rows(expected, cols)
    assert len(a) == len(e), f"row count {len(a)} != expected {len(e)}"
    for ra, re_ in zip(a, e):
        assert ra == re_, f"first differing row:\n  got      {ra}\n  expected {re_}"
