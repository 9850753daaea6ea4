"""Quick looks at a result: its first or last rows by a key.

Both plan as a top-k (``TakeOrderedAndProject``): each task keeps its own
best ``n`` rows and only those reach the final merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.operators.buckets import FEED_BUCKET_METRICS_SQL
from pulseboard.operators.users import RETENTION_COHORTS_SQL


def series_head(df: DataFrame, keys: Sequence[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows ordered by ``keys``."""
    return df.orderBy(*keys).limit(n)


def series_tail(df: DataFrame, keys: Sequence[str], n: int = 10) -> DataFrame:
    """The last ``n`` rows by ``keys``, returned in ascending order."""
    return df.orderBy(*[F.desc(k) for k in keys]).limit(n).orderBy(*keys)


# Reference SQL (DuckDB).

SERIES_HEAD_SQL = f"""
SELECT * FROM ({RETENTION_COHORTS_SQL}) ORDER BY start_day, day LIMIT 10
"""

SERIES_TAIL_SQL = f"""
SELECT * FROM ({FEED_BUCKET_METRICS_SQL}) ORDER BY bucket DESC LIMIT 10
"""
