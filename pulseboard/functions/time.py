"""Time helpers.

Event times are Spark ``TIMESTAMP`` instants. Buckets and dates are derived
with integer arithmetic on epoch microseconds, so results are UTC whatever
the session time zone is, and the expressions stay inside whole-stage
codegen. Range filters are always written on the raw time column so that
they reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MICROS = 60 * 1_000_000
DAY_MICROS = 24 * 60 * MINUTE_MICROS


def instant(value: str | datetime | date) -> datetime:
    """Parse an evaluation instant into an aware UTC ``datetime``.

    Strings are read as UTC wall-clock time (``'2026-10-19 19:20:00'``, an
    optional trailing ``'UTC'`` or ISO offset is accepted). Naive datetimes
    are taken as UTC. A ``date`` means its midnight.
    """
    if isinstance(value, datetime):
        dt = value
    elif isinstance(value, date):
        dt = datetime(value.year, value.month, value.day)
    else:
        text = str(value).strip()
        if text.upper().endswith("UTC"):
            text = text[:-3].strip()
        dt = datetime.fromisoformat(text.replace("Z", "+00:00"))
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def floor_instant(value: datetime, minutes: int) -> datetime:
    """Floor an aware instant to a multiple of ``minutes`` since the epoch."""
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    step = timedelta(minutes=minutes)
    return epoch + ((value - epoch) // step) * step


def day_start(value: datetime) -> datetime:
    """Midnight UTC of the instant's date."""
    return floor_instant(value, 24 * 60)


def bucket_start(col: str | Column, minutes: int = 15) -> Column:
    """Start of the ``minutes``-wide bucket holding each timestamp (UTC)."""
    c = F.col(col) if isinstance(col, str) else col
    micros = F.unix_micros(c)
    width = F.lit(minutes * MINUTE_MICROS)
    return F.timestamp_micros(micros - F.pmod(micros, width))


def utc_date(col: str | Column) -> Column:
    """Calendar date (UTC) of each timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    micros = F.unix_micros(c)
    days = (micros - F.pmod(micros, F.lit(DAY_MICROS))) / F.lit(DAY_MICROS)
    return F.date_from_unix_date(days.cast("int"))


#: What loaders call a column that the caller declares to be the UTC date of ``time``.
PARTITION_DATE = "utc_event_date"


def in_period(df, start: datetime | None, end: datetime | None, col: str = "time"):
    """Rows of ``df`` with ``start <= time < end``.

    The predicate is on the raw time column, so it reaches the Parquet scan.
    When the table was loaded with a declared date column (the UTC date of
    ``time``, as the ingest jobs write it), the matching date range is added too, so whole partitions outside the period are never
    listed or read.
    """
    out = df.where(time_range(col, start, end))
    if PARTITION_DATE in df.columns:
        d = F.col(PARTITION_DATE)
        if start is not None:
            out = out.where(d >= F.lit(start.astimezone(timezone.utc).date()))
        if end is not None:
            last = (end - timedelta(microseconds=1)).astimezone(timezone.utc).date()
            out = out.where(d <= F.lit(last))
    return out


def time_range(col: str | Column, start: datetime | None, end: datetime | None) -> Column:
    """Predicate ``start <= col < end`` with either side optional."""
    c = F.col(col) if isinstance(col, str) else col
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= F.lit(start))
    if end is not None:
        cond = cond & (c < F.lit(end))
    return cond
