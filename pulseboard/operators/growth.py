"""Weekly growth of the whole app: new, staying, returning and lost users.

A user is active in a week with any feed action or a sent message. Each user's
weeks are reduced to distinct rows first, so the later steps work on one row per
user and week, however busy a user is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.time import utc_date

KINDS = ("new_users", "stayed", "came_back", "lost")


def user_weeks(events: DataFrame) -> DataFrame:
    """Distinct (user_id, Monday of an active week)."""
    monday = F.next_day(F.date_sub(utc_date("time"), 7), "Mon")
    return events.where(F.col("user_id").isNotNull()).select("user_id", monday.alias("week")).distinct()


def app_growth_weekly(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per week from the first to the last with an active user, empty weeks included."""
    weeks = user_weeks(feed.select("user_id", "time").unionByName(messages.select("user_id", "time")))
    own = Window.partitionBy("user_id").orderBy("week")
    before, after = F.lag("week").over(own), F.lead("week").over(own)
    came = F.when(before.isNull(), "new_users").when(before == F.date_sub("week", 7), "stayed").otherwise("came_back")
    next_week = F.date_add("week", 7)
    left = F.when(after.isNull() | (after > next_week), next_week)
    moves = weeks.select(F.struct("week", came.alias("kind")).alias("came"), left.alias("left")).select(
        F.explode(F.array("came", F.struct(F.col("left").alias("week"), F.lit("lost").alias("kind")))).alias("move")
    ).select("move.*").where("week IS NOT NULL")
    counts = moves.groupBy("week").agg(*[F.count_if(F.col("kind") == kind).alias(kind) for kind in KINDS])
    active = (F.col("new_users") + F.col("stayed") + F.col("came_back")).alias("active_users")
    # Nobody can be lost before the first active week; those lost after the last have no row.
    last = F.max(F.when(F.col("new_users") + F.col("stayed") + F.col("came_back") > 0, F.col("week")))
    calendar = counts.agg(F.min("week").alias("first"), last.alias("last")).where("first IS NOT NULL").select(
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 7 DAYS"))).alias("week")
    )
    return calendar.join(counts, "week", "left").na.fill(0, list(KINDS)).select("week", active, *KINDS)


# Reference SQL (DuckDB), week by week with sets of users.

APP_GROWTH_WEEKLY_SQL = """
WITH a AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', timezone('UTC', time)) AS DATE) AS week
  FROM (SELECT user_id, time FROM feed_actions UNION ALL SELECT user_id, time FROM message_actions)
  WHERE user_id IS NOT NULL),
w AS (SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week FROM a),
f AS (SELECT user_id, min(week) AS first FROM a GROUP BY user_id),
n AS (
  SELECT a.week, count(*) AS active_users, count(*) FILTER (WHERE a.week = f.first) AS new_users,
         count(p.user_id) AS stayed,
         count(*) FILTER (WHERE a.week > f.first AND p.user_id IS NULL) AS came_back
  FROM a JOIN f USING (user_id) LEFT JOIN a p ON p.user_id = a.user_id AND p.week = a.week - INTERVAL 7 DAY
  GROUP BY a.week),
l AS (
  SELECT CAST(a.week + INTERVAL 7 DAY AS DATE) AS week, count(*) AS lost
  FROM a LEFT JOIN a s ON s.user_id = a.user_id AND s.week = a.week + INTERVAL 7 DAY
  WHERE s.user_id IS NULL GROUP BY 1)
SELECT week, coalesce(active_users, 0) AS active_users, coalesce(new_users, 0) AS new_users,
       coalesce(stayed, 0) AS stayed, coalesce(came_back, 0) AS came_back, coalesce(lost, 0) AS lost
FROM w LEFT JOIN n USING (week) LEFT JOIN l USING (week)
"""
