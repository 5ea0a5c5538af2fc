"""Plain pandas versions of jobs whose result has no SQL statement.

They follow the job descriptions literally (loops over runs, per-row
logic) and are only usable on small inputs.
"""

from __future__ import annotations

import pandas as pd


def _naive_utc(s: pd.Series) -> pd.Series:
    s = pd.to_datetime(s)
    if getattr(s.dt, "tz", None) is not None:
        s = s.dt.tz_convert("UTC").dt.tz_localize(None)
    return s


def _eq(a, b) -> bool:
    if pd.isna(a) and pd.isna(b):
        return True
    if pd.isna(a) or pd.isna(b):
        return False
    return a == b


def snapshot_history(log: pd.DataFrame) -> pd.DataFrame:
    """Type-2 history from one snapshot run per midnight, applied one run at a time."""
    log = log[log["station_id"] != "None"].copy()
    log["loaded_at_utc"] = _naive_utc(log["loaded_at_utc"])
    log["snapshot_ts_utc"] = _naive_utc(log["snapshot_ts_utc"])
    first = log["loaded_at_utc"].min().normalize() + pd.Timedelta(days=1)
    last = log["loaded_at_utc"].max().normalize() + pd.Timedelta(days=1)
    versions: list[dict] = []
    open_idx: dict[str, int] = {}
    for r in pd.date_range(first, last, freq="D"):
        seen = log[log["loaded_at_utc"] < r].sort_values("loaded_at_utc")
        readings = seen.groupby(["station_id", "snapshot_ts_utc"], as_index=False).tail(1).copy()
        readings["capacity"] = readings["free_bikes"] + readings["empty_slots"]
        known = readings[readings["capacity"].notna()].sort_values("snapshot_ts_utc")
        latest = known.groupby("station_id", as_index=False).tail(1)
        for row in latest.itertuples(index=False):
            cur = {
                "station_id": row.station_id,
                "name": row.name,
                "capacity": int(row.capacity),
                "latitude": row.lat,
                "longitude": row.lon,
                "updated_at": row.snapshot_ts_utc,
                "valid_from": r,
                "valid_to": None,
            }
            i = open_idx.get(row.station_id)
            if i is not None:
                o = versions[i]
                if all(_eq(o[c], cur[c]) for c in ["capacity", "name", "latitude", "longitude"]):
                    continue
                o["valid_to"] = r
            open_idx[row.station_id] = len(versions)
            versions.append(cur)
    return pd.DataFrame(
        versions,
        columns=["station_id", "name", "capacity", "latitude", "longitude", "updated_at", "valid_from", "valid_to"],
    )
