"""Scalar helpers: rounding, ratios, calendar fields and timestamp parsing."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from dockline.functions import scalars as S


def one(spark, col, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(col).collect()]


def test_percentage_rounds_like_numeric(spark):
    got = one(spark, S.calculate_percentage("n", "d"), [(23, 80), (1, 0), (1, None), (2, 3), (1, 8)], "n int, d int")
    assert got == [28.8, None, None, 66.7, 12.5]


def test_round_half_away_negative_and_large(spark):
    got = one(spark, S.round_half_away("x", 1), [(-0.25,), (0.05,), (1234.25,), (None,)], "x double")
    assert got == [-0.3, 0.1, 1234.3, None]


def test_a_query_with_percentages_is_short_enough_to_compile(spark):
    df = spark.range(9).selectExpr("id % 5 as n", "id % 7 as d").select(S.calculate_percentage("n", "d"))
    debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    stages = debug.codegenStringSeq(df._jdf.queryExecution().executedPlan())
    # The JVM only interprets methods of more than 8000 bytes.
    assert max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())) < 8000


def test_safe_divide(spark):
    got = one(spark, S.safe_divide("n", "d"), [(1, 0), (1, None), (None, 2), (3, 4)], "n int, d int")
    assert got == [0.0, 0.0, None, 0.75]


def test_calendar_fields(spark):
    df = spark.createDataFrame([(datetime(2024, 12, 30),), (datetime(2024, 1, 7),)], "d timestamp_ntz")
    rows = df.select(S.day_of_week("d"), S.day_name("d"), S.iso_week("d"), F.year("d")).collect()
    assert [tuple(r) for r in rows] == [(1, "Monday", 1, 2024), (0, "Sunday", 1, 2024)]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-01-01T10:00:00+02:00", datetime(2024, 1, 1, 8, 0)),
        ("2024-01-01T10:00:00Z", datetime(2024, 1, 1, 10, 0)),
        ("2024-01-01T10:00Z", datetime(2024, 1, 1, 10, 0)),
        ("2024-01-01T10:00:00.5", datetime(2024, 1, 1, 10, 0, 0, 500000)),
        ("2024", None),
        ("yesterday", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_iso_utc(spark, text, expected):
    got = one(spark, S.parse_iso_utc("s").cast("timestamp_ntz"), [(text,)], "s string")
    assert got == [expected]


def test_parse_wallclock_discards_offset(spark):
    got = one(spark, S.parse_wallclock("s").cast("timestamp_ntz"), [("2024-01-01T10:00+02:00",), ("not-a-time",)], "s string")
    assert got == [datetime(2024, 1, 1, 10, 0), None]


def test_truncate_to_hour(spark):
    got = one(spark, S.truncate_to_hour("t"), [(datetime(2024, 1, 1, 8, 59, 59),)], "t timestamp_ntz")
    assert got == [datetime(2024, 1, 1, 8, 0)]
