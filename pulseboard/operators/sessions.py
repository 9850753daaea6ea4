"""Visits to the app, over feed and messenger together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.time import MINUTE_MICROS, utc_date


def app_sessions(feed: DataFrame, messages: DataFrame, idle_minutes: int = 30) -> DataFrame:
    """One row per session: a user's actions with no pause longer than ``idle_minutes``.

    Actions within one half of that time always belong together, so they are counted first.
    However busy a user is, at most one row per such stretch of the calendar is left to sort.
    """
    def of(events: DataFrame, name: str) -> DataFrame:
        return events.where("user_id IS NOT NULL").select("user_id", F.unix_micros("time").alias("at"), F.lit(name).alias("product"))

    idle = idle_minutes * MINUTE_MICROS
    actions = of(feed, "feed").unionByName(of(messages, "messenger"))
    stretches = actions.groupBy("user_id", F.expr(f"at - pmod(at, {idle // 2})").alias("stretch")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"),
        F.count_if(F.col("product") == "feed").alias("feed"), F.count_if(F.col("product") == "messenger").alias("messenger"),
    )
    own = Window.partitionBy("user_id").orderBy("stretch")
    begins = F.coalesce(F.col("first") - F.lag("last").over(own) > idle, F.lit(True))
    numbered = stretches.withColumn("begins", begins).withColumn("session", F.count_if("begins").over(own))
    return numbered.groupBy("user_id", "session").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("feed").alias("feed"), F.sum("messenger").alias("messenger")
    )


def app_sessions_daily(feed: DataFrame, messages: DataFrame, idle_minutes: int = 30) -> DataFrame:
    """Per date on which sessions start: their number, users, products, actions and mean length."""
    sessions = app_sessions(feed, messages, idle_minutes)
    return sessions.groupBy(utc_date(F.timestamp_micros("first")).alias("date")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("user_id").alias("users"),
        F.count_if(F.expr("messenger = 0")).alias("feed_only"), F.count_if(F.expr("feed = 0")).alias("messenger_only"),
        F.count_if(F.expr("feed > 0 AND messenger > 0")).alias("both"), F.sum(F.expr("feed + messenger")).alias("actions"),
        (F.avg(F.expr("last - first")) / MINUTE_MICROS).alias("avg_minutes"),
    )


# Reference SQL (DuckDB), action by action.

APP_SESSIONS_DAILY_SQL = """
WITH a AS (
  SELECT user_id, timezone('UTC', time) AS t, 1 AS f FROM feed_actions WHERE user_id IS NOT NULL
  UNION ALL SELECT user_id, timezone('UTC', time), 0 FROM message_actions WHERE user_id IS NOT NULL),
b AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY user_id ORDER BY t) > INTERVAL 30 MINUTE, true) AS n FROM a),
c AS (SELECT *, count(*) FILTER (WHERE n) OVER (PARTITION BY user_id ORDER BY t) AS s FROM b),
d AS (SELECT user_id, min(t) AS a, max(t) AS z, sum(f) AS f, count(*) AS k FROM c GROUP BY user_id, s)
SELECT CAST(a AS DATE) AS date, count(*) AS sessions, count(DISTINCT user_id) AS users, count(*) FILTER (WHERE f = k) AS feed_only,
       count(*) FILTER (WHERE f = 0) AS messenger_only, count(*) FILTER (WHERE f > 0 AND f < k) AS both,
       sum(k) AS actions, avg(epoch_us(z) - epoch_us(a)) / 60000000 AS avg_minutes
FROM d GROUP BY 1
"""
