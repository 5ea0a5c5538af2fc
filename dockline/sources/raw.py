"""Scans of the raw tables with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockline import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet dataset) under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table by name with its declared schema (no inference)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def station_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The append log of loaded station readings."""
    return read_table(spark, data_dir, "station_snapshot")


def weather_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The append log of loaded hourly weather."""
    return read_table(spark, data_dir, "weather_hourly")


def station_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed station feed responses."""
    return read_table(spark, data_dir, "station_payloads")


def station_payload_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier landed station feed responses, with late re-fetches."""
    return read_table(spark, data_dir, "station_payload_archive")


def weather_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed weather responses."""
    return read_table(spark, data_dir, "weather_payloads")
