"""Intraday (15-minute) feed and messenger metrics and the long alert series.

A bucket is the event time floored to its 15-minute start (UTC). A bucket
appears when it holds at least one row, even if every row lacks a user.
Intraday counts only count rows with a non-null user, and CTR is rounded
half to even to three places before any statistic is taken from it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.numeric import round_half_even, safe_ratio
from pulseboard.functions.time import MINUTE_MICROS, bucket_start, in_period
from pulseboard.operators.daily import LIKE, VIEW
from pulseboard.operators.periods import alert_window

FEED_METRICS = ("active_users", "likes", "views", "ctr")
MESSENGER_METRICS = ("active_users", "messages_sent")


def feed_buckets(feed: DataFrame, by: Sequence[str] = (), bucket_minutes: int = 15) -> DataFrame:
    """Per bucket (and ``by``): active_users, likes, views and rounded ctr."""
    has_user = F.col("user_id").isNotNull()
    return (
        feed.select(bucket_start("time", bucket_minutes).alias("bucket"), "user_id", "action", *by)
        .groupBy("bucket", *by)
        .agg(
            F.count_distinct("user_id").alias("active_users"),
            F.count_if(has_user & (F.col("action") == LIKE)).alias("likes"),
            F.count_if(has_user & (F.col("action") == VIEW)).alias("views"),
        )
        .withColumn("ctr", round_half_even(safe_ratio("likes", "views"), 3))
        .select("bucket", *by, *FEED_METRICS)
    )


def messenger_buckets(
    messages: DataFrame, by: Sequence[str] = (), bucket_minutes: int = 15
) -> DataFrame:
    """Per bucket (and ``by``): distinct senders and messages sent."""
    return (
        messages.select(bucket_start("time", bucket_minutes).alias("bucket"), "user_id", *by)
        .groupBy("bucket", *by)
        .agg(
            F.count_distinct("user_id").alias("active_users"),
            F.count("user_id").alias("messages_sent"),
        )
        .select("bucket", *by, *MESSENGER_METRICS)
    )


def _in_window(df: DataFrame, as_of, bucket_minutes: int, lookback_minutes: int) -> DataFrame:
    w = alert_window(as_of, bucket_minutes, lookback_minutes)
    return in_period(df, w.start, w.end)


def feed_bucket_metrics(
    feed: DataFrame, as_of, bucket_minutes: int = 15, lookback_minutes: int = 1440
) -> DataFrame:
    """Feed bucket metrics over the closed buckets of the last 24 hours before ``as_of``."""
    return feed_buckets(_in_window(feed, as_of, bucket_minutes, lookback_minutes), (), bucket_minutes)


def messenger_bucket_metrics(
    messages: DataFrame, as_of, bucket_minutes: int = 15, lookback_minutes: int = 1440
) -> DataFrame:
    """Messenger bucket metrics over the closed buckets of the last 24 hours."""
    return messenger_buckets(
        _in_window(messages, as_of, bucket_minutes, lookback_minutes), (), bucket_minutes
    )


def feed_bucket_by_segment(
    feed: DataFrame,
    as_of,
    by: Sequence[str] = ("os",),
    bucket_minutes: int = 15,
    lookback_minutes: int = 1440,
) -> DataFrame:
    """Feed bucket metrics of the last 24 closed hours split by ``by`` (platform)."""
    return feed_buckets(_in_window(feed, as_of, bucket_minutes, lookback_minutes), by, bucket_minutes)


def messenger_bucket_by_segment(
    messages: DataFrame,
    as_of,
    by: Sequence[str] = ("os",),
    bucket_minutes: int = 15,
    lookback_minutes: int = 1440,
) -> DataFrame:
    """Messenger bucket metrics of the last 24 closed hours split by ``by``."""
    return messenger_buckets(
        _in_window(messages, as_of, bucket_minutes, lookback_minutes), by, bucket_minutes
    )


def to_series(
    buckets: DataFrame, source: str, metrics: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Long form ``(source, metric, [by], bucket, value)`` of a wide bucket table.

    NULL values (an undefined CTR) stay as rows, so the bucket still counts
    as present for its series.
    """
    wide = buckets.select("bucket", *by, *[F.col(m).cast("double").alias(m) for m in metrics])
    return wide.unpivot(["bucket", *by], list(metrics), "metric", "value").select(
        F.lit(source).alias("source"), "metric", *by, "bucket", "value"
    )


def alert_series(
    feed_bucket_table: DataFrame, messenger_bucket_table: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """The six monitored series stacked: feed and messenger bucket metrics, long."""
    return to_series(feed_bucket_table, "feed", FEED_METRICS, by).unionByName(
        to_series(messenger_bucket_table, "messenger", MESSENGER_METRICS, by)
    )


def silent_buckets(events: DataFrame, source: str, bucket_minutes: int = 15) -> DataFrame:
    """Maximal runs of empty buckets strictly between the first and last non-empty one.

    Events are first reduced to their distinct non-empty buckets, a set
    bounded by the calendar (96 a day) rather than by the data volume; the
    ordered window then runs over those bucket starts only.
    """
    width = bucket_minutes * MINUTE_MICROS
    present = events.select(F.unix_micros(bucket_start("time", bucket_minutes)).alias("b")).distinct()
    nxt = present.withColumn(
        "next_b", F.lead("b").over(Window.partitionBy(F.lit(source)).orderBy("b"))
    )
    return nxt.where(F.col("next_b") - F.col("b") > F.lit(width)).select(
        F.lit(source).alias("source"),
        F.timestamp_micros(F.col("b") + F.lit(width)).alias("gap_start"),
        F.timestamp_micros("next_b").alias("gap_end"),
        ((F.col("next_b") - F.col("b")) / F.lit(width) - 1).cast("long").alias("buckets"),
    )


# Reference SQL (DuckDB). Buckets are UTC wall-clock 15-minute starts; the
# alert window is [T - 24 hours, T) with T the evaluation instant floored.

FEED_BUCKET_HISTORY_SQL = """
SELECT time_bucket(INTERVAL 15 MINUTE, timezone('UTC', time)) AS bucket,
       count(DISTINCT user_id) AS active_users,
       count(user_id) FILTER (WHERE action = 'like') AS likes,
       count(user_id) FILTER (WHERE action = 'view') AS views,
       round_even(CAST(count(user_id) FILTER (WHERE action = 'like') AS DOUBLE)
                  / nullif(count(user_id) FILTER (WHERE action = 'view'), 0), 3) AS ctr
FROM feed_actions
GROUP BY 1
"""

MESSENGER_BUCKET_HISTORY_SQL = """
SELECT time_bucket(INTERVAL 15 MINUTE, timezone('UTC', time)) AS bucket,
       count(DISTINCT user_id) AS active_users,
       count(user_id) AS messages_sent
FROM message_actions
GROUP BY 1
"""

FEED_BUCKET_METRICS_SQL = """
SELECT time_bucket(INTERVAL 15 MINUTE, timezone('UTC', time)) AS bucket,
       count(DISTINCT user_id) AS active_users,
       count(user_id) FILTER (WHERE action = 'like') AS likes,
       count(user_id) FILTER (WHERE action = 'view') AS views,
       round_even(CAST(count(user_id) FILTER (WHERE action = 'like') AS DOUBLE)
                  / nullif(count(user_id) FILTER (WHERE action = 'view'), 0), 3) AS ctr
FROM feed_actions
WHERE timezone('UTC', time) >= time_bucket(INTERVAL 15 MINUTE, TIMESTAMP '{as_of}') - INTERVAL 24 HOUR
  AND timezone('UTC', time) < time_bucket(INTERVAL 15 MINUTE, TIMESTAMP '{as_of}')
GROUP BY 1
"""

MESSENGER_BUCKET_METRICS_SQL = """
SELECT time_bucket(INTERVAL 15 MINUTE, timezone('UTC', time)) AS bucket,
       count(DISTINCT user_id) AS active_users,
       count(user_id) AS messages_sent
FROM message_actions
WHERE timezone('UTC', time) >= time_bucket(INTERVAL 15 MINUTE, TIMESTAMP '{as_of}') - INTERVAL 24 HOUR
  AND timezone('UTC', time) < time_bucket(INTERVAL 15 MINUTE, TIMESTAMP '{as_of}')
GROUP BY 1
"""

FEED_BUCKET_BY_SEGMENT_SQL = """
SELECT time_bucket(INTERVAL 15 MINUTE, timezone('UTC', time)) AS bucket, os,
       count(DISTINCT user_id) AS active_users,
       count(user_id) FILTER (WHERE action = 'like') AS likes,
       count(user_id) FILTER (WHERE action = 'view') AS views,
       round_even(CAST(count(user_id) FILTER (WHERE action = 'like') AS DOUBLE)
                  / nullif(count(user_id) FILTER (WHERE action = 'view'), 0), 3) AS ctr
FROM feed_actions
WHERE timezone('UTC', time) >= time_bucket(INTERVAL 15 MINUTE, TIMESTAMP '{as_of}') - INTERVAL 24 HOUR
  AND timezone('UTC', time) < time_bucket(INTERVAL 15 MINUTE, TIMESTAMP '{as_of}')
GROUP BY 1, 2
"""


def _long_sql(feed_sql: str, messenger_sql: str) -> str:
    return f"""
WITH fb AS ({feed_sql}), mb AS ({messenger_sql})
SELECT 'feed' AS source, 'active_users' AS metric, bucket, CAST(active_users AS DOUBLE) AS value FROM fb
UNION ALL SELECT 'feed', 'likes', bucket, CAST(likes AS DOUBLE) FROM fb
UNION ALL SELECT 'feed', 'views', bucket, CAST(views AS DOUBLE) FROM fb
UNION ALL SELECT 'feed', 'ctr', bucket, ctr FROM fb
UNION ALL SELECT 'messenger', 'active_users', bucket, CAST(active_users AS DOUBLE) FROM mb
UNION ALL SELECT 'messenger', 'messages_sent', bucket, CAST(messages_sent AS DOUBLE) FROM mb
"""


ALERT_SERIES_SQL = _long_sql(FEED_BUCKET_METRICS_SQL, MESSENGER_BUCKET_METRICS_SQL)
ALERT_SERIES_HISTORY_SQL = _long_sql(FEED_BUCKET_HISTORY_SQL, MESSENGER_BUCKET_HISTORY_SQL)

SILENT_BUCKETS_SQL = """
WITH present AS (
  SELECT DISTINCT 'feed' AS source, time_bucket(INTERVAL 15 MINUTE, timezone('UTC', time)) AS b
  FROM feed_actions
  UNION
  SELECT DISTINCT 'messenger', time_bucket(INTERVAL 15 MINUTE, timezone('UTC', time))
  FROM message_actions),
nxt AS (
  SELECT source, b, lead(b) OVER (PARTITION BY source ORDER BY b) AS next_b FROM present)
SELECT source, b + INTERVAL 15 MINUTE AS gap_start, next_b AS gap_end,
       CAST(epoch(next_b - b) / 900 - 1 AS BIGINT) AS buckets
FROM nxt WHERE next_b > b + INTERVAL 15 MINUTE
"""
