"""How long users stay before they leave, with recent users counted fairly.

A user who was active lately may still be there, so their stay so far is only a minimum.
The Kaplan-Meier estimate uses it for the days it covers and no longer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.time import utc_date


def user_lifetimes(feed: DataFrame, away_days: int = 15) -> DataFrame:
    """Per acquisition channel and day of stay: users at risk, users who left, and survival.

    A user's channel is that of their earliest row with one. Users have left if their last
    date is ``away_days`` or more before the table's last. Busy users collapse to one row a
    task before the shuffle. The windows run over a channel's days of stay, one row each,
    so the calendar bounds them.
    """
    known = F.when(F.col("source").isNotNull(), F.struct("time", "source"))
    people = feed.where("user_id IS NOT NULL").groupBy("user_id").agg(
        utc_date(F.min("time")).alias("first"), utc_date(F.max("time")).alias("last"), F.min(known)["source"].alias("channel")
    )
    now = feed.agg(utc_date(F.max("time")).alias("now"))  # one row
    stays = people.join(F.broadcast(now)).select(
        "channel", F.datediff("last", "first").cast("long").alias("day_n"), (F.datediff("now", "last") >= away_days).alias("has_left")
    )
    ended = stays.groupBy("channel", "day_n").agg(F.count(F.lit(1)).alias("users"), F.count_if("has_left").alias("left_users"))
    # A day on which no stay ended has its own row: each stay fills the days since the one before.
    by_day = Window.partitionBy("channel").orderBy("day_n")
    since = F.coalesce(F.lag("day_n").over(by_day) + 1, F.lit(0).cast("long"))
    at_risk = F.sum("users").over(Window.partitionBy("channel").orderBy(F.desc("day_n")))
    days = ended.select("channel", F.col("day_n").alias("end"), "left_users", at_risk.alias("at_risk"), since.alias("since")).select(
        "channel", F.explode(F.sequence("since", "end")).alias("day_n"), "end", "left_users", "at_risk"
    )
    left = F.when(F.col("day_n") == F.col("end"), F.col("left_users")).otherwise(0)
    days = days.select("channel", "day_n", "at_risk", left.alias("left_users"))
    stay = F.product(1 - F.col("left_users") / F.col("at_risk")).over(by_day)
    return days.select("channel", "day_n", "at_risk", "left_users", stay.alias("survival"))


# Reference SQL (DuckDB): every day's users counted anew, the estimate as a running product.

USER_LIFETIMES_SQL = """
WITH f AS (SELECT user_id, timezone('UTC', time) AS t, source FROM feed_actions),
u AS (
  SELECT user_id, CAST(min(t) AS DATE) AS a, CAST(max(t) AS DATE) AS z,
         (SELECT s.source FROM f s WHERE s.user_id = f.user_id AND s.source IS NOT NULL ORDER BY s.t, s.source LIMIT 1) AS channel
  FROM f WHERE user_id IS NOT NULL GROUP BY user_id),
s AS (SELECT channel, z - a AS stay, (SELECT CAST(max(t) AS DATE) FROM f) - z >= 15 AS gone FROM u),
d AS (SELECT channel, unnest(range(max(stay) + 1)) AS day_n FROM s GROUP BY channel),
r AS (
  SELECT d.channel, d.day_n, count(*) AS at_risk, count(*) FILTER (WHERE s.gone AND s.stay = d.day_n) AS left_users
  FROM d JOIN s ON s.channel IS NOT DISTINCT FROM d.channel AND s.stay >= d.day_n GROUP BY ALL)
SELECT channel, day_n, at_risk, left_users,
       product(1 - left_users / at_risk) OVER (PARTITION BY channel ORDER BY day_n) AS survival
FROM r
"""
