"""Plain-SQL statements of the payload shredders, used to test them.

Queries run over ``station_payloads`` and ``weather_payloads`` registered as
views, in the SQL dialect of DuckDB (its JSON functions).
"""

ISO_SHAPE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$"
ZONE_SUFFIX = r"(Z|[+-]\d{2}(:?\d{2})?)$"


def iso_utc(expr: str) -> str:
    """ISO text as a UTC instant: offsets converted, none means UTC."""
    s = f"trim({expr})"
    return (
        f"CASE WHEN regexp_matches({s}, '{ISO_SHAPE}') THEN "
        f"CASE WHEN regexp_matches({s}, '{ZONE_SUFFIX}') THEN TRY_CAST({s} AS TIMESTAMPTZ) "
        f"ELSE TRY_CAST({s} AS TIMESTAMP) AT TIME ZONE 'UTC' END END"
    )


def wallclock_utc(expr: str) -> str:
    """ISO text read as a wall clock labelled UTC, offset discarded."""
    s = f"trim({expr})"
    return (
        f"CASE WHEN regexp_matches({s}, '{ISO_SHAPE}') THEN "
        f"TRY_CAST(regexp_replace({s}, '{ZONE_SUFFIX}', '') AS TIMESTAMP) AT TIME ZONE 'UTC' END"
    )


STATION_ELEMENTS_CTE = f"""
p AS (SELECT DISTINCT poll_id, feed_id, fetched_at, payload FROM station_payloads),
ok AS (SELECT * FROM p WHERE json_valid(payload)),
el AS (
    SELECT poll_id, feed_id, fetched_at, payload,
           json_extract_string(payload, '$.network.updated_at') AS upd,
           unnest(range(CAST(coalesce(json_array_length(payload, '$.network.stations'), 0) AS BIGINT))) AS pos
    FROM ok
),
e AS (
    SELECT poll_id, feed_id, fetched_at, CAST(pos AS INTEGER) AS pos, upd,
           json_extract(payload, '$.network.stations[' || pos || ']') AS j
    FROM el
),
elements AS (
    SELECT poll_id, feed_id, fetched_at, pos,
           json_extract_string(j, '$.id') AS station_id,
           coalesce({iso_utc('upd')}, fetched_at) AS snapshot_ts_utc,
           TRY_CAST(json_extract_string(j, '$.free_bikes') AS INTEGER) AS free_bikes,
           TRY_CAST(json_extract_string(j, '$.empty_slots') AS INTEGER) AS empty_slots,
           json_extract_string(j, '$.name') AS name,
           TRY_CAST(json_extract_string(j, '$.latitude') AS DOUBLE) AS lat,
           TRY_CAST(json_extract_string(j, '$.longitude') AS DOUBLE) AS lon,
           TRY_CAST(json_extract_string(j, '$.extra.slots') AS INTEGER) AS slots
    FROM e
)"""

PARSE_STATION_PAYLOADS_SQL = (
    "WITH "
    + STATION_ELEMENTS_CTE
    + """
SELECT poll_id, pos, station_id, snapshot_ts_utc, free_bikes, empty_slots, name, lat, lon FROM elements"""
)

RESOLVE_STATION_CAPACITY_SQL = (
    "WITH "
    + STATION_ELEMENTS_CTE
    + """
SELECT poll_id, pos, station_id, coalesce(slots, free_bikes + empty_slots)::INTEGER AS capacity FROM elements"""
)

PREVIEW_STATION_PAYLOAD_SQL = (
    "WITH "
    + STATION_ELEMENTS_CTE
    + """
SELECT poll_id, pos, station_id, name, free_bikes, empty_slots,
       coalesce(slots, free_bikes + empty_slots)::INTEGER AS capacity
FROM elements WHERE pos < 5"""
)

STATION_PAYLOAD_REJECTS_SQL = (
    "WITH "
    + STATION_ELEMENTS_CTE
    + """
SELECT poll_id, CAST(NULL AS INTEGER) AS pos, feed_id, fetched_at, 'invalid_json' AS reason
FROM p WHERE NOT json_valid(payload)
UNION ALL
SELECT poll_id, pos, feed_id, fetched_at, 'missing_id' AS reason FROM elements WHERE station_id IS NULL"""
)

STATION_PAYLOAD_SUMMARY_SQL = f"""
WITH p AS (SELECT DISTINCT poll_id, feed_id, fetched_at, payload FROM station_payloads)
SELECT poll_id, feed_id, fetched_at, json_valid(payload) AS valid_json,
       CASE WHEN json_valid(payload) THEN {iso_utc("json_extract_string(payload, '$.network.updated_at')")} END
           AS updated_at,
       CASE WHEN json_valid(payload)
            THEN coalesce(json_array_length(payload, '$.network.stations'), 0) ELSE 0 END::INTEGER AS n_stations
FROM p"""

CHECK_STATION_CAPACITY_SQL = (
    "WITH "
    + STATION_ELEMENTS_CTE
    + """
SELECT poll_id, pos, station_id, slots, free_bikes, empty_slots FROM elements
WHERE slots IS NOT NULL AND free_bikes IS NOT NULL AND empty_slots IS NOT NULL
  AND slots <> free_bikes + empty_slots"""
)

WEATHER_KEYS = [
    "temperature_2m",
    "precipitation",
    "wind_speed_10m",
    "relative_humidity_2m",
    "pressure_msl",
    "cloud_cover",
]

_lens = ", ".join(
    f"coalesce(json_array_length(payload, '$.hourly.{k}'), 0)" for k in ["time", *WEATHER_KEYS]
)

WEATHER_POINTS_CTE = f"""
p AS (SELECT DISTINCT poll_id, fetched_at, payload FROM weather_payloads),
ok AS (SELECT * FROM p WHERE json_valid(payload)),
idx AS (
    SELECT poll_id, fetched_at, payload, unnest(range(CAST(least({_lens}) AS BIGINT))) AS i FROM ok
),
points AS (
    SELECT poll_id, CAST(i AS INTEGER) AS pos,
           {wallclock_utc("json_extract_string(payload, '$.hourly.time[' || i || ']')")} AS ts_utc,
           TRY_CAST(json_extract_string(payload, '$.hourly.temperature_2m[' || i || ']') AS DOUBLE) AS temp_c,
           TRY_CAST(json_extract_string(payload, '$.hourly.precipitation[' || i || ']') AS DOUBLE) AS precip_mm,
           TRY_CAST(json_extract_string(payload, '$.hourly.wind_speed_10m[' || i || ']') AS DOUBLE) AS wind_mps,
           TRY_CAST(trunc(TRY_CAST(json_extract_string(payload, '$.hourly.relative_humidity_2m[' || i || ']')
                                   AS DOUBLE)) AS INTEGER) AS rel_humidity_pct,
           TRY_CAST(json_extract_string(payload, '$.hourly.pressure_msl[' || i || ']') AS DOUBLE) AS pressure_hpa,
           TRY_CAST(trunc(TRY_CAST(json_extract_string(payload, '$.hourly.cloud_cover[' || i || ']')
                                   AS DOUBLE)) AS INTEGER) AS cloud_cover_pct,
           fetched_at
    FROM idx
)"""

PARSE_WEATHER_PAYLOADS_SQL = (
    "WITH "
    + WEATHER_POINTS_CTE
    + """
SELECT poll_id, pos, ts_utc, temp_c, precip_mm, wind_mps, rel_humidity_pct, pressure_hpa, cloud_cover_pct
FROM points WHERE ts_utc IS NOT NULL"""
)

PREVIEW_WEATHER_PAYLOAD_SQL = (
    "WITH "
    + WEATHER_POINTS_CTE
    + """
SELECT poll_id, pos, ts_utc, temp_c, precip_mm, wind_mps, rel_humidity_pct, pressure_hpa, cloud_cover_pct
FROM points WHERE ts_utc IS NOT NULL AND pos < 5"""
)

WEATHER_PAYLOAD_SUMMARY_SQL = """
WITH p AS (SELECT DISTINCT poll_id, fetched_at, payload FROM weather_payloads)
SELECT poll_id, fetched_at, json_valid(payload) AS valid_json,
       CASE WHEN json_valid(payload) THEN coalesce(json_array_length(payload, '$.hourly.time'), 0)
            ELSE 0 END::INTEGER AS n_points
FROM p"""
