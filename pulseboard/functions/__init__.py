"""Column-level helpers: time bucketing, rounding and text formatting."""

from pulseboard.functions.numeric import (
    deviation_pct,
    round_half_even,
    safe_ratio,
)
from pulseboard.functions.text import fixed_or_na, whole_number
from pulseboard.functions.time import (
    DAY_MICROS,
    bucket_start,
    floor_instant,
    instant,
    utc_date,
)

__all__ = [
    "DAY_MICROS",
    "bucket_start",
    "deviation_pct",
    "fixed_or_na",
    "floor_instant",
    "instant",
    "round_half_even",
    "safe_ratio",
    "utc_date",
    "whole_number",
]
