"""Shredding landed feed responses into rows.

A landed response is one row ``(poll_id, ..., fetched_at, payload)`` whose
``payload`` is the JSON text as fetched.  Each payload is parsed once into a
VARIANT with ``try_parse_json`` (NULL for text that is not JSON), and fields
are read from it with ``try_variant_get``, which gives NULL for a missing
key or a value of the wrong type instead of failing the batch.  Parsing is a
map-only step; the same response landing twice under one ``poll_id`` yields
identical rows, removed by key after the parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockline.functions.scalars import parse_iso_utc, parse_wallclock, station_capacity

DEFAULT_SOURCE = "citybikes"


def _get(v: Column | str, path: str, type_name: str) -> Column:
    col = F.col(v) if isinstance(v, str) else v
    return F.try_variant_get(col, path, type_name)


def _parsed(payloads: DataFrame, *keep: str) -> DataFrame:
    # The parser stops after the first value.  Put in brackets, text with anything after it is no JSON or has two elements.
    elements = _get(F.expr("try_parse_json('[' || payload || ']')"), "$", "array<variant>")
    return payloads.select(*keep, F.when(F.size(elements) == 1, F.get(elements, F.lit(0))).alias("v"))


# --- station feed -------------------------------------------------------


def parsed_station_payloads(payloads: DataFrame) -> DataFrame:
    """Each landed response with its payload parsed once (``v`` is NULL for text that is not JSON)."""
    return _parsed(payloads, "poll_id", "feed_id", "fetched_at")


def elements_of(parsed: DataFrame, distinct: bool = True) -> DataFrame:
    """Station elements of parsed responses (see ``station_elements``).

    ``distinct=False`` keeps the copies a response landed twice produces;
    a keyed upsert collapses them anyway, which saves a shuffle.
    """
    rows = parsed.select(
        "poll_id",
        "feed_id",
        "fetched_at",
        F.coalesce(parse_iso_utc(_get("v", "$.network.updated_at", "string")), F.col("fetched_at")).alias(
            "snapshot_ts_utc"
        ),
        F.posexplode(_get("v", "$.network.stations", "array<variant>")).alias("pos", "e"),
    )
    e = F.col("e")
    out = rows.select(
        "poll_id",
        "feed_id",
        "fetched_at",
        F.col("pos").cast("int").alias("pos"),
        _get(e, "$.id", "string").alias("station_id"),
        "snapshot_ts_utc",
        _get(e, "$.free_bikes", "int").alias("free_bikes"),
        _get(e, "$.empty_slots", "int").alias("empty_slots"),
        _get(e, "$.name", "string").alias("name"),
        _get(e, "$.latitude", "double").alias("lat"),
        _get(e, "$.longitude", "double").alias("lon"),
        _get(e, "$.extra.slots", "int").alias("slots"),
    )
    return out.dropDuplicates(["poll_id", "pos"]) if distinct else out


def station_elements(payloads: DataFrame) -> DataFrame:
    """One row per station element of every valid response, copies removed.

    Columns: poll_id, feed_id, fetched_at, pos, station_id, snapshot_ts_utc,
    free_bikes, empty_slots, name, lat, lon, slots.  ``snapshot_ts_utc`` is
    the network's update time converted to UTC, or ``fetched_at`` when that
    is missing or unreadable.  ``station_id`` is the element's id as text
    (a number as its digits), NULL when absent.
    """
    return elements_of(parsed_station_payloads(payloads))


def parse_station_payloads(payloads: DataFrame) -> DataFrame:
    """Station readings of every valid response, keyed by (poll_id, pos)."""
    return station_elements(payloads).select(
        "poll_id", "pos", "station_id", "snapshot_ts_utc", "free_bikes", "empty_slots", "name", "lat", "lon"
    )


def resolved_capacity(slots: Column, free_bikes: Column, empty_slots: Column) -> Column:
    """Declared slots when known, else bikes plus free docks when both are known."""
    return F.coalesce(slots, station_capacity(free_bikes, empty_slots)).cast("int")


def resolve_station_capacity(payloads: DataFrame) -> DataFrame:
    """Each station element's dock capacity: declared slots, else bikes + free docks."""
    el = station_elements(payloads)
    return el.select(
        "poll_id",
        "pos",
        "station_id",
        resolved_capacity(F.col("slots"), F.col("free_bikes"), F.col("empty_slots")).alias("capacity"),
    )


def preview_station_payload(payloads: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` station elements of every valid response, in array order."""
    el = station_elements(payloads).where(F.col("pos") < n)
    return el.select(
        "poll_id",
        "pos",
        "station_id",
        "name",
        "free_bikes",
        "empty_slots",
        resolved_capacity(F.col("slots"), F.col("free_bikes"), F.col("empty_slots")).alias("capacity"),
    )


def rejects_of(parsed: DataFrame, elements: DataFrame) -> DataFrame:
    """Rejects from parsed responses and their (not necessarily distinct) elements."""
    bad_json = parsed.where(F.col("v").isNull()).select(
        "poll_id",
        F.lit(None).cast("int").alias("pos"),
        "feed_id",
        "fetched_at",
        F.lit("invalid_json").alias("reason"),
    )
    no_id = elements.where(F.col("station_id").isNull()).select(
        "poll_id", "pos", "feed_id", "fetched_at", F.lit("missing_id").alias("reason")
    )
    return bad_json.unionByName(no_id).dropDuplicates(["poll_id", "pos"])


def station_payload_rejects(payloads: DataFrame) -> DataFrame:
    """Responses that are not JSON, and station elements without an id.

    Columns: poll_id, pos (NULL for a whole response), feed_id, fetched_at,
    reason ('invalid_json' or 'missing_id').  Rejects are few, so removing
    copies after filtering is cheap.
    """
    parsed = parsed_station_payloads(payloads)
    return rejects_of(parsed, elements_of(parsed, distinct=False))


def station_payload_summary(payloads: DataFrame) -> DataFrame:
    """Per response: whether it is JSON, its feed time (no fallback) and station count."""
    p = _parsed(payloads, "poll_id", "feed_id", "fetched_at")
    v = F.col("v")
    return p.select(
        "poll_id",
        "feed_id",
        "fetched_at",
        v.isNotNull().alias("valid_json"),
        parse_iso_utc(_get(v, "$.network.updated_at", "string")).alias("updated_at"),
        F.coalesce(F.size(_get(v, "$.network.stations", "array<variant>")), F.lit(0)).cast("int").alias(
            "n_stations"
        ),
    ).dropDuplicates(["poll_id"])


def check_station_capacity(payloads: DataFrame) -> DataFrame:
    """Station elements whose declared slots differ from bikes plus free docks."""
    el = station_elements(payloads)
    s, b, d = F.col("slots"), F.col("free_bikes"), F.col("empty_slots")
    bad = s.isNotNull() & b.isNotNull() & d.isNotNull() & (s != F.try_add(b, d))
    return el.where(bad).select("poll_id", "pos", "station_id", "slots", "free_bikes", "empty_slots")


# --- weather feed -------------------------------------------------------

# Payload arrays of an hourly weather response, each with its column name.
WEATHER_ARRAYS = [
    ("time", "ts_text"),
    ("temperature_2m", "temp_c"),
    ("precipitation", "precip_mm"),
    ("wind_speed_10m", "wind_mps"),
    ("relative_humidity_2m", "rel_humidity_pct"),
    ("pressure_msl", "pressure_hpa"),
    ("cloud_cover", "cloud_cover_pct"),
]


def weather_points(payloads: DataFrame) -> DataFrame:
    """Zipped hourly points of every valid response, positions kept, copies removed.

    The seven arrays are aligned by position and cut to the shortest, so a
    missing array gives no points.  Numbers are read as doubles (a fraction
    in an integer field would otherwise void the array) and humidity and
    cloud cover are truncated toward zero afterwards.
    """
    p = _parsed(payloads, "poll_id", "fetched_at")
    arrays = [
        _get("v", f"$.hourly.{key}", "array<string>" if key == "time" else "array<double>").alias(name)
        for key, name in WEATHER_ARRAYS
    ]
    p = p.select("poll_id", "fetched_at", *arrays)
    names = [name for _, name in WEATHER_ARRAYS]
    n = F.least(*[F.coalesce(F.size(c), F.lit(0)) for c in names])
    zipped = F.slice(F.arrays_zip(*[F.col(c) for c in names]), 1, n)
    points = p.select("poll_id", "fetched_at", F.posexplode(zipped).alias("pos", "z"))
    z = F.col("z")
    return points.select(
        "poll_id",
        "fetched_at",
        F.col("pos").cast("int").alias("pos"),
        parse_wallclock(z["ts_text"]).alias("ts_utc"),
        z["temp_c"].alias("temp_c"),
        z["precip_mm"].alias("precip_mm"),
        z["wind_mps"].alias("wind_mps"),
        z["rel_humidity_pct"].try_cast("int").alias("rel_humidity_pct"),
        z["pressure_hpa"].alias("pressure_hpa"),
        z["cloud_cover_pct"].try_cast("int").alias("cloud_cover_pct"),
    ).dropDuplicates(["poll_id", "pos"])


def parse_weather_payloads(payloads: DataFrame) -> DataFrame:
    """One typed row per hourly point with a readable time, keyed by (poll_id, pos)."""
    return (
        weather_points(payloads)
        .where(F.col("ts_utc").isNotNull())
        .select(
            "poll_id",
            "pos",
            "ts_utc",
            "temp_c",
            "precip_mm",
            "wind_mps",
            "rel_humidity_pct",
            "pressure_hpa",
            "cloud_cover_pct",
        )
    )


def preview_weather_payload(payloads: DataFrame, n: int = 5) -> DataFrame:
    """Parsed weather rows at array positions below ``n``."""
    return parse_weather_payloads(payloads).where(F.col("pos") < n)


def weather_payload_summary(payloads: DataFrame) -> DataFrame:
    """Per response: whether it is JSON and the length of its time array (0 if absent)."""
    p = _parsed(payloads, "poll_id", "fetched_at")
    v = F.col("v")
    return p.select(
        "poll_id",
        "fetched_at",
        v.isNotNull().alias("valid_json"),
        F.coalesce(F.size(_get(v, "$.hourly.time", "array<variant>")), F.lit(0)).cast("int").alias("n_points"),
    ).dropDuplicates(["poll_id"])
