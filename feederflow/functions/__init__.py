"""Column-level helpers shared by all operators: exact rounding, UTC time
arithmetic and breaker event identifiers."""

from feederflow.functions.rounding import (
    as_decimal,
    ratio_half_up,
    round_half_up,
)
from feederflow.functions.timeutil import (
    floor_div,
    period_start,
    time_bucket_start,
    utc_date,
    utc_day_start,
    whole_seconds,
)

__all__ = [
    "as_decimal",
    "ratio_half_up",
    "round_half_up",
    "floor_div",
    "period_start",
    "time_bucket_start",
    "utc_date",
    "utc_day_start",
    "whole_seconds",
]
