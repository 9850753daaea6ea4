"""Text formatting helpers for report and alert messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulseboard.functions.numeric import round_half_even
from pulseboard.functions.time import DAY_MICROS, MINUTE_MICROS, utc_date


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def formatted(pattern: str, value: Column) -> Column:
    """``value`` in a ``format_string`` pattern; NULL stays NULL instead of reading ``null``."""
    return F.when(value.isNotNull(), F.format_string(pattern, value))


def whole_number(c: str | Column) -> Column:
    """A count as digits without separators (``1234``), NULL stays NULL."""
    return formatted("%d", F.rint(_col(c)).cast("long"))


def fixed_or_na(c: str | Column, places: int, na: str = "n/a") -> Column:
    """A number with ``places`` decimals after half-even rounding, or ``na``.

    Rounding first keeps Java's half-up ``%f`` from disagreeing with the
    half-even value shown elsewhere.
    """
    rounded = round_half_even(c, places)
    return F.coalesce(formatted(f"%.{places}f", rounded), F.lit(na))


def whole_percent(c: str | Column) -> Column:
    """A share as a whole percent with a sign, such as ``'37%'``."""
    return formatted("%d%%", F.rint(_col(c) * F.lit(100.0)).cast("long"))


def utc_minute(c: str | Column) -> Column:
    """A timestamp as ``YYYY-MM-DD HH:mm`` in UTC, whatever the session time zone."""
    ts = _col(c)
    of_day = F.pmod(F.unix_micros(ts), F.lit(DAY_MICROS))
    minutes = (of_day / F.lit(MINUTE_MICROS)).cast("long")
    return F.format_string(
        "%s %02d:%02d",
        F.date_format(utc_date(ts), "yyyy-MM-dd"),
        (minutes / 60).cast("int"),
        F.pmod(minutes, F.lit(60)).cast("int"),
    )
