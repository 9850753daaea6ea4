"""Daily feed and messenger metrics and the feed-to-messenger audience ratio.

Semantics kept throughout:

* Active means any event: DAU counts distinct non-null ``user_id`` whatever
  the action. Messenger users are senders only.
* Views and likes count rows whose ``action`` is exactly ``'view'`` or
  ``'like'`` (no trimming or case folding), repeated rows each time and rows
  with a NULL user too. CTR is likes over views, unrounded, NULL without views.
* Messages sent counts rows with a non-null sender.
* Days without rows are absent, not zero.

Every aggregate is a single ``groupBy`` whose partial (map-side) stage
collapses repeated keys before the shuffle, so a hot user or day costs one
row per task rather than one row per event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.numeric import round_half_even, safe_ratio
from pulseboard.functions.time import in_period, utc_date
from pulseboard.operators.periods import report_week

VIEW = "view"
LIKE = "like"


def feed_daily(feed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per date (and ``by`` columns, grouped as stored): dau, views, likes, ctr."""
    return (
        feed.select(utc_date("time").alias("date"), "user_id", "action", *by)
        .groupBy("date", *by)
        .agg(
            F.count_distinct("user_id").alias("dau"),
            F.count_if(F.col("action") == VIEW).alias("views"),
            F.count_if(F.col("action") == LIKE).alias("likes"),
        )
        .withColumn("ctr", safe_ratio("likes", "views"))
    )


def feed_daily_metrics(feed: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Daily feed metrics for the ``days`` complete days before ``as_of``'s date."""
    week = report_week(as_of, days)
    return feed_daily(in_period(feed, week.start, week.end))


def feed_daily_history(feed: DataFrame) -> DataFrame:
    """Daily feed metrics for every date in the table."""
    return feed_daily(feed)


def feed_daily_by_segment(feed: DataFrame, by: Sequence[str] = ("os", "source")) -> DataFrame:
    """Daily feed metrics split by platform and acquisition source."""
    return feed_daily(feed, by).select("date", *by, "dau", "views", "likes", "ctr")


def messenger_daily(messages: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per date: messages sent, distinct senders and distinct receivers."""
    return (
        messages.select(utc_date("time").alias("date"), "user_id", "receiver_id", *by)
        .groupBy("date", *by)
        .agg(
            F.count("user_id").alias("messages_sent"),
            F.count_distinct("user_id").alias("senders"),
            F.count_distinct("receiver_id").alias("receivers"),
        )
    )


def messenger_daily_metrics(messages: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Daily messenger metrics for the report week before ``as_of``'s date."""
    week = report_week(as_of, days)
    return messenger_daily(in_period(messages, week.start, week.end))


def messenger_daily_history(messages: DataFrame) -> DataFrame:
    """Daily messenger metrics for every date in the table."""
    return messenger_daily(messages)


def messenger_daily_by_segment(
    messages: DataFrame, by: Sequence[str] = ("os", "source")
) -> DataFrame:
    """Daily messenger metrics split by sender platform and acquisition source."""
    return messenger_daily(messages, by).select(
        "date", *by, "messages_sent", "senders", "receivers"
    )


def _daily_users(df: DataFrame, name: str) -> DataFrame:
    return (
        df.select(utc_date("time").alias("date"), "user_id")
        .groupBy("date")
        .agg(F.count_distinct("user_id").alias(name))
    )


def _ratio(feed_users: DataFrame, messenger_users: DataFrame, broadcast: bool) -> DataFrame:
    right = F.broadcast(messenger_users) if broadcast else messenger_users
    return feed_users.join(right, "date", "inner").withColumn(
        "ratio", round_half_even(safe_ratio("feed_users", "messenger_users"), 2)
    )


def audience_ratio(feed: DataFrame, messages: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Feed DAU over messenger senders per date of the report week.

    Dates missing on either side are dropped (inner join). Each side is a
    per-date aggregate of at most ``days`` rows, so the messenger side is
    broadcast.
    """
    week = report_week(as_of, days)
    f = _daily_users(in_period(feed, week.start, week.end), "feed_users")
    m = _daily_users(in_period(messages, week.start, week.end), "messenger_users")
    return _ratio(f, m, broadcast=True).select("date", "feed_users", "messenger_users", "ratio")


def audience_ratio_history(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Feed DAU over messenger senders for every date present in both tables.

    Both sides hold one row per calendar date; adaptive execution picks the
    join strategy from their measured size.
    """
    f = _daily_users(feed, "feed_users")
    m = _daily_users(messages, "messenger_users")
    return _ratio(f, m, broadcast=False).select("date", "feed_users", "messenger_users", "ratio")


def audience_overlap_daily(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per date: users of both products, of the feed only and of the messenger only.

    Both sides are stacked and grouped once by (date, user): one shuffle
    instead of two distinct aggregates and a join.
    """
    sides = feed.select(
        utc_date("time").alias("date"), "user_id", F.lit(True).alias("f"), F.lit(False).alias("m")
    ).unionByName(
        messages.select(
            utc_date("time").alias("date"),
            "user_id",
            F.lit(False).alias("f"),
            F.lit(True).alias("m"),
        )
    )
    per_user = (
        sides.where(F.col("user_id").isNotNull())
        .groupBy("date", "user_id")
        .agg(F.max("f").alias("f"), F.max("m").alias("m"))
    )
    return (
        per_user.groupBy("date")
        .agg(
            F.count_if(F.col("f") & F.col("m")).alias("both"),
            F.count_if(F.col("f") & ~F.col("m")).alias("feed_only"),
            F.count_if(~F.col("f") & F.col("m")).alias("messenger_only"),
        )
        .withColumn(
            "ratio",
            round_half_even(
                safe_ratio(
                    F.col("both") + F.col("feed_only"), F.col("both") + F.col("messenger_only")
                ),
                2,
            ),
        )
    )


# Reference SQL (DuckDB). Times are read as UTC wall clock.

FEED_DAILY_HISTORY_SQL = """
SELECT CAST(timezone('UTC', time) AS DATE) AS date,
       count(DISTINCT user_id) AS dau,
       count(*) FILTER (WHERE action = 'view') AS views,
       count(*) FILTER (WHERE action = 'like') AS likes,
       CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
FROM feed_actions
GROUP BY 1
"""

FEED_DAILY_METRICS_SQL = """
SELECT CAST(timezone('UTC', time) AS DATE) AS date,
       count(DISTINCT user_id) AS dau,
       count(*) FILTER (WHERE action = 'view') AS views,
       count(*) FILTER (WHERE action = 'like') AS likes,
       CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
FROM feed_actions
WHERE timezone('UTC', time) >= CAST(TIMESTAMP '{as_of}' AS DATE) - INTERVAL 7 DAY
  AND timezone('UTC', time) < CAST(TIMESTAMP '{as_of}' AS DATE)
GROUP BY 1
"""

FEED_DAILY_BY_SEGMENT_SQL = """
SELECT CAST(timezone('UTC', time) AS DATE) AS date, os, source,
       count(DISTINCT user_id) AS dau,
       count(*) FILTER (WHERE action = 'view') AS views,
       count(*) FILTER (WHERE action = 'like') AS likes,
       CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
FROM feed_actions
GROUP BY 1, 2, 3
"""

MESSENGER_DAILY_HISTORY_SQL = """
SELECT CAST(timezone('UTC', time) AS DATE) AS date,
       count(user_id) AS messages_sent,
       count(DISTINCT user_id) AS senders,
       count(DISTINCT reciever_id) AS receivers
FROM message_actions
GROUP BY 1
"""

MESSENGER_DAILY_METRICS_SQL = """
SELECT CAST(timezone('UTC', time) AS DATE) AS date,
       count(user_id) AS messages_sent,
       count(DISTINCT user_id) AS senders,
       count(DISTINCT reciever_id) AS receivers
FROM message_actions
WHERE timezone('UTC', time) >= CAST(TIMESTAMP '{as_of}' AS DATE) - INTERVAL 7 DAY
  AND timezone('UTC', time) < CAST(TIMESTAMP '{as_of}' AS DATE)
GROUP BY 1
"""

MESSENGER_DAILY_BY_SEGMENT_SQL = """
SELECT CAST(timezone('UTC', time) AS DATE) AS date, os, source,
       count(user_id) AS messages_sent,
       count(DISTINCT user_id) AS senders,
       count(DISTINCT reciever_id) AS receivers
FROM message_actions
GROUP BY 1, 2, 3
"""

AUDIENCE_RATIO_SQL = """
WITH f AS (
  SELECT CAST(timezone('UTC', time) AS DATE) AS date, count(DISTINCT user_id) AS feed_users
  FROM feed_actions
  WHERE timezone('UTC', time) >= CAST(TIMESTAMP '{as_of}' AS DATE) - INTERVAL 7 DAY
    AND timezone('UTC', time) < CAST(TIMESTAMP '{as_of}' AS DATE)
  GROUP BY 1),
m AS (
  SELECT CAST(timezone('UTC', time) AS DATE) AS date, count(DISTINCT user_id) AS messenger_users
  FROM message_actions
  WHERE timezone('UTC', time) >= CAST(TIMESTAMP '{as_of}' AS DATE) - INTERVAL 7 DAY
    AND timezone('UTC', time) < CAST(TIMESTAMP '{as_of}' AS DATE)
  GROUP BY 1)
SELECT date, feed_users, messenger_users,
       round_even(CAST(feed_users AS DOUBLE) / nullif(messenger_users, 0), 2) AS ratio
FROM f JOIN m USING (date)
"""

AUDIENCE_RATIO_HISTORY_SQL = """
WITH f AS (
  SELECT CAST(timezone('UTC', time) AS DATE) AS date, count(DISTINCT user_id) AS feed_users
  FROM feed_actions GROUP BY 1),
m AS (
  SELECT CAST(timezone('UTC', time) AS DATE) AS date, count(DISTINCT user_id) AS messenger_users
  FROM message_actions GROUP BY 1)
SELECT date, feed_users, messenger_users,
       round_even(CAST(feed_users AS DOUBLE) / nullif(messenger_users, 0), 2) AS ratio
FROM f JOIN m USING (date)
"""

AUDIENCE_OVERLAP_DAILY_SQL = """
WITH f AS (
  SELECT DISTINCT CAST(timezone('UTC', time) AS DATE) AS date, user_id
  FROM feed_actions WHERE user_id IS NOT NULL),
m AS (
  SELECT DISTINCT CAST(timezone('UTC', time) AS DATE) AS date, user_id
  FROM message_actions WHERE user_id IS NOT NULL),
u AS (
  SELECT coalesce(f.date, m.date) AS date,
         f.user_id IS NOT NULL AS in_feed, m.user_id IS NOT NULL AS in_messenger
  FROM f FULL OUTER JOIN m ON f.date = m.date AND f.user_id = m.user_id)
SELECT date,
       count(*) FILTER (WHERE in_feed AND in_messenger) AS both,
       count(*) FILTER (WHERE in_feed AND NOT in_messenger) AS feed_only,
       count(*) FILTER (WHERE in_messenger AND NOT in_feed) AS messenger_only,
       round_even(CAST(count(*) FILTER (WHERE in_feed) AS DOUBLE)
                  / nullif(count(*) FILTER (WHERE in_messenger), 0), 2) AS ratio
FROM u GROUP BY date
"""
