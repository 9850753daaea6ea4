"""Evaluation periods derived from an explicit ``as_of`` instant.

Every report and alert takes ``as_of`` instead of reading the clock, so a run
can be reproduced. ``D`` is the UTC date of ``as_of`` and ``T`` is ``as_of``
floored to the bucket width.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pulseboard.functions.time import day_start, floor_instant, instant


@dataclass(frozen=True)
class Period:
    """A half-open interval ``[start, end)`` of instants."""

    start: datetime
    end: datetime


def report_day(as_of) -> date:
    """``D``: the UTC date of the evaluation instant."""
    return instant(as_of).date()


def report_week(as_of, days: int = 7) -> Period:
    """The last ``days`` complete days before ``D``: ``[D - days, D)``."""
    d0 = day_start(instant(as_of))
    return Period(d0 - timedelta(days=days), d0)


def tick(as_of, bucket_minutes: int = 15) -> datetime:
    """``T``: the evaluation instant floored to the bucket width."""
    return floor_instant(instant(as_of), bucket_minutes)


def alert_window(as_of, bucket_minutes: int = 15, lookback_minutes: int = 1440) -> Period:
    """The closed buckets of the lookback before ``T``: ``[T - lookback, T)``."""
    t = tick(as_of, bucket_minutes)
    return Period(t - timedelta(minutes=lookback_minutes), t)


def run_id_for_day(as_of) -> str:
    """Run id of a daily report: ``D`` as ``YYYY-MM-DD``."""
    return report_day(as_of).isoformat()


def run_id_for_tick(as_of, bucket_minutes: int = 15) -> str:
    """Run id of an alert run: ``T`` as ``YYYY-MM-DD HH:mm`` (UTC)."""
    return tick(as_of, bucket_minutes).strftime("%Y-%m-%d %H:%M")
