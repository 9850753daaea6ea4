"""Exact active users of days, weeks and months from one kept summary of each day.

A day's users are kept as bitmaps: one bit per user, 32,768 neighbouring user ids to a
bitmap. Bitmaps of several days merge by OR, so any period is answered without the raw
actions. Ids that are numbered in order of sign-up fill their bitmaps well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.time import utc_date

SUMMARY = "product string, date date, os string, channel string, ids long, users binary"
PERIODS = ("day", "week", "month")


def daily_audiences(events: DataFrame, product: str) -> DataFrame:
    """The users of each date, platform and channel of one product, as bitmaps."""
    rows = events.where("user_id IS NOT NULL").select(
        utc_date("time").alias("date"), "os", F.col("source").alias("channel"),
        F.bitmap_bucket_number("user_id").alias("ids"), F.bitmap_bit_position("user_id").alias("bit"),
    )
    found = rows.groupBy("date", "os", "channel", "ids").agg(F.bitmap_construct_agg("bit").alias("users"))
    return found.select(F.lit(product).alias("product"), "date", "os", "channel", "ids", "users")


def period_audiences(summaries: DataFrame) -> DataFrame:
    """Distinct users of every day, week and month from the daily summaries alone.

    Each product stands for itself, and both together for ``app``. Per period there is a
    row for each pair of platform and channel, for each of them alone, and for everything
    (``all_os``, ``all_channels``). Periods are merged first, totals from what is left.
    """
    periods = F.array(*[
        F.struct(F.lit(p).alias("period"), F.trunc("date", p).alias("period_start") if p != "day" else F.col("date").alias("period_start"))
        for p in PERIODS
    ])
    rows = summaries.select(F.explode(F.array("product", F.lit("app"))).alias("product"), "date", "os", "channel", "ids", "users")
    rows = rows.select("product", F.inline(periods), "os", "channel", "ids", "users")
    own = ["product", "period", "period_start", "ids"]
    merged = rows.groupBy(*own, "os", "channel").agg(F.bitmap_or_agg("users").alias("users"))
    sets = [[*own, "os", "channel"], [*own, "os"], [*own, "channel"], own]
    whole = merged.groupingSets([[F.col(c) for c in s] for s in sets], *own, "os", "channel").agg(
        F.grouping("os").cast("boolean").alias("all_os"), F.grouping("channel").cast("boolean").alias("all_channels"),
        F.bitmap_count(F.bitmap_or_agg("users")).alias("users"),
    )
    keys = ["product", "period", "period_start", "all_os", "os", "all_channels", "channel"]
    return whole.groupBy(*keys).agg(F.sum("users").alias("users"))


# Reference SQL (DuckDB), from the raw actions.

PERIOD_AUDIENCES_SQL = """
WITH e AS (
  SELECT 'feed' AS product, user_id, timezone('UTC', time) AS t, os, source AS channel FROM feed_actions
  UNION ALL SELECT 'messenger', user_id, timezone('UTC', time), os, source FROM message_actions),
a AS (SELECT * FROM e UNION ALL SELECT 'app', user_id, t, os, channel FROM e),
p AS (
  SELECT a.*, period, CAST(date_trunc(period, t) AS DATE) AS period_start
  FROM a, (SELECT unnest(['day', 'week', 'month']) AS period) WHERE user_id IS NOT NULL)
SELECT product, period, period_start, grouping(os) = 1 AS all_os, os, grouping(channel) = 1 AS all_channels, channel,
       count(DISTINCT user_id) AS users
FROM p GROUP BY GROUPING SETS (
  (product, period, period_start, os, channel), (product, period, period_start, os),
  (product, period, period_start, channel), (product, period, period_start))
"""
