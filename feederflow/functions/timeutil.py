"""UTC time arithmetic that does not depend on the session time zone.

Windows, intervals and calendar days are computed from microseconds since
the Unix epoch, so results are the same whatever ``spark.sql.session.timeZone``
the caller's session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def floor_div(col: Column, divisor: int) -> Column:
    """Integer floor division of a long column by a positive constant."""
    return F.call_function("div", col - F.pmod(col, F.lit(divisor)), F.lit(divisor))


def time_bucket_start(ts: Column | str, width_seconds: int) -> Column:
    """Start of the epoch-aligned interval of ``width_seconds`` holding ``ts``."""
    micros = F.unix_micros(_c(ts))
    width = width_seconds * MICROS_PER_SECOND
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(floor_div(F.unix_micros(_c(ts)), MICROS_PER_DAY).cast("int"))


def utc_day_start(d: Column | str) -> Column:
    """Timestamp of 00:00 UTC on a date."""
    return F.timestamp_seconds(F.unix_date(_c(d)).cast("long") * F.lit(86_400))


def whole_seconds(ts: Column | str) -> Column:
    """Seconds since the epoch, truncated toward the past."""
    return floor_div(F.unix_micros(_c(ts)), MICROS_PER_SECOND)


def period_start(ts: Column | str, grain: str) -> Column:
    """UTC start of the day, Monday-based week or month holding ``ts``."""
    d = utc_date(ts)
    if grain == "day":
        start = d
    elif grain == "week":
        # dayofweek: Sunday = 1 .. Saturday = 7; days since Monday = (dow + 5) % 7
        start = F.date_sub(d, F.pmod(F.dayofweek(d) + F.lit(5), F.lit(7)).cast("int"))
    elif grain == "month":
        start = F.trunc(d, "month")
    else:
        raise ValueError(f"grain must be 'day', 'week' or 'month', not {grain!r}")
    return utc_day_start(start)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds with microsecond precision, as double."""
    diff = F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))
    return diff.cast("double") / F.lit(float(MICROS_PER_SECOND))
