"""Scalar column functions.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_wallclock(c: ColumnOrName) -> Column:
    """A zoned timestamp as its UTC wall clock (``timestamp_ntz``).

    Assumes the session zone is UTC (see ``dockline.session.use_utc``).
    """
    return _col(c).cast("timestamp_ntz")


def truncate_to_hour(c: ColumnOrName) -> Column:
    """Floor a timestamp to its hour, returned as a UTC wall clock."""
    return F.date_trunc("hour", _col(c)).cast("timestamp_ntz")


# Decimal exponents covered when a double is first taken to 15 significant
# digits; values outside 1e-9 .. 1e18 are rounded directly.
_EXPONENTS = range(-9, 18)


def _to_15_digits(x: Column) -> Column:
    """A double taken to 15 significant digits, as a decimal(38, 18).

    Percentages and means are reported as a double converted to a
    15-digit decimal and then rounded, so the half-away rounding sees 28.75
    for 23 / 80 * 100 where the binary double is 28.749999999999996.  ``round`` needs a literal scale, so the
    scale is chosen by magnitude.
    """
    a = F.abs(x)
    expr = None
    for e in _EXPONENTS:
        branch = F.round(x, 14 - e)
        cond = (a >= F.lit(10.0**e)) & (a < F.lit(10.0 ** (e + 1)))
        expr = F.when(cond, branch) if expr is None else expr.when(cond, branch)
    expr = expr.otherwise(x)
    return expr.try_cast("decimal(38,18)")


def round_half_away(c: ColumnOrName, places: int = 1) -> Column:
    """Round to ``places`` decimals, half away from zero, returning a double.

    The value is first taken to 15 significant digits, then rounded as a
    decimal (decimal ``round`` is half-up, i.e. away from zero).
    """
    x = _col(c).cast("double")
    # In a lambda, as the branches would make the code generated for a whole query too long for the JVM to compile.
    return F.get(F.transform(F.array(x), lambda value: F.round(_to_15_digits(value), places).cast("double")), F.lit(0))


def calculate_percentage(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int = 1
) -> Column:
    """``numerator / denominator * 100`` rounded; NULL when the denominator is 0 or NULL."""
    n = _col(numerator).cast("double")
    d = _col(denominator).cast("double")
    ratio = F.when(d != 0, n / d)
    return round_half_away(ratio * 100, places)


def safe_divide(
    numerator: ColumnOrName, denominator: ColumnOrName, default: float = 0.0
) -> Column:
    """``default`` when the denominator is 0 or NULL, else ``n / d`` (NULL n stays NULL)."""
    n = _col(numerator).cast("double")
    d = _col(denominator).cast("double")
    return F.when(d.isNull() | (d == 0), F.lit(default).cast("double")).otherwise(n / d)


def day_of_week(c: ColumnOrName) -> Column:
    """Weekday number with Sunday = 0 through Saturday = 6."""
    return (F.dayofweek(_col(c)) - 1).cast("int")


def day_name(c: ColumnOrName) -> Column:
    """Full English weekday name (Sunday ... Saturday)."""
    return F.date_format(_col(c), "EEEE")


def iso_week(c: ColumnOrName) -> Column:
    """ISO-8601 week number (weeks start on Monday)."""
    return F.weekofyear(_col(c)).cast("int")


# Accepted shapes of feed timestamps: a date, a 'T', hours and minutes, then
# optional seconds, fraction and zone.
_ISO_SHAPE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$"
_ZONE_SUFFIX = r"(Z|[+-]\d{2}(:?\d{2})?)$"


def parse_iso_utc(c: ColumnOrName) -> Column:
    """ISO-8601 text as a UTC instant; a ``Z`` or offset is converted, none means UTC.

    Text of any other shape, empty text and impossible dates give NULL.
    Spark's cast rejects ``HH:mmZ`` without seconds, so that form gets ``:00``
    inserted before the cast.
    """
    s = F.trim(_col(c))
    with_secs = F.regexp_replace(s, r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2})(Z|[+-].*)?$", "$1:00$2")
    fixed = F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(Z|[+-].*)?$"), with_secs).otherwise(s)
    return F.when(s.rlike(_ISO_SHAPE), fixed.try_cast("timestamp"))


def parse_wallclock(c: ColumnOrName) -> Column:
    """ISO-8601 text read as a wall clock labelled UTC; any offset is discarded."""
    s = F.trim(_col(c))
    bare = F.regexp_replace(s, _ZONE_SUFFIX, "")
    ok = s.rlike(_ISO_SHAPE)
    return F.when(ok, bare.try_cast("timestamp_ntz").cast("timestamp"))


def ntz_literal(value) -> Column:
    """A naive UTC ``datetime`` (or ISO text) as a ``timestamp_ntz`` literal."""
    text = value if isinstance(value, str) else value.isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


def ts_literal(value) -> Column:
    """A naive UTC ``datetime`` (or ISO text) as a zoned ``timestamp`` literal."""
    text = value if isinstance(value, str) else value.isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz").cast("timestamp")


def station_capacity(free_bikes: ColumnOrName, empty_slots: ColumnOrName) -> Column:
    """Dock capacity as bikes plus free docks, NULL when either is unknown."""
    return F.try_add(_col(free_bikes), _col(empty_slots)).cast("int")
