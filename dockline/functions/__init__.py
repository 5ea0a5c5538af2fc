"""Column helpers shared by the models: time buckets, rounding and ratios."""

from dockline.functions.scalars import (
    calculate_percentage,
    day_name,
    day_of_week,
    iso_week,
    parse_iso_utc,
    parse_wallclock,
    round_half_away,
    safe_divide,
    to_wallclock,
    truncate_to_hour,
)

__all__ = [
    "calculate_percentage",
    "day_name",
    "day_of_week",
    "iso_week",
    "parse_iso_utc",
    "parse_wallclock",
    "round_half_away",
    "safe_divide",
    "to_wallclock",
    "truncate_to_hour",
]
