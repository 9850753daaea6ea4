"""The most viewed posts of each week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.numeric import safe_ratio
from pulseboard.operators.daily import LIKE, VIEW
from pulseboard.operators.mix import monday


def top_posts_weekly(feed: DataFrame, n: int = 10) -> DataFrame:
    """Each week's ``n`` posts with the most views; of equal ones the smaller post_id leads.

    Spark keeps the best ``n`` of each task before it shuffles them. Different viewers are
    counted for the chosen posts alone.
    """
    rows = feed.where("post_id IS NOT NULL").select(monday().alias("week"), "post_id", "user_id", "action")
    counts = rows.groupBy("week", "post_id").agg(
        F.count_if(F.col("action") == VIEW).alias("views"), F.count_if(F.col("action") == LIKE).alias("likes")
    ).where("views > 0")
    place = F.row_number().over(Window.partitionBy("week").orderBy(F.desc("views"), "post_id"))
    top = counts.withColumn("rank", place).where(F.col("rank") <= n)
    viewed = rows.where(F.col("action") == VIEW).join(top.select("week", "post_id"), ["week", "post_id"], "left_semi")
    viewers = viewed.groupBy("week", "post_id").agg(F.count_distinct("user_id").alias("viewers"))
    return top.join(viewers, ["week", "post_id"]).select(
        "week", "rank", "post_id", "views", "likes", safe_ratio("likes", "views").alias("ctr"), "viewers"
    )


# Reference SQL (DuckDB).

TOP_POSTS_WEEKLY_SQL = """
WITH p AS (
  SELECT CAST(date_trunc('week', timezone('UTC', time)) AS DATE) AS week, post_id,
         count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes,
         count(DISTINCT user_id) FILTER (WHERE action = 'view') AS viewers
  FROM feed_actions WHERE post_id IS NOT NULL GROUP BY ALL HAVING views > 0)
SELECT week, row_number() OVER (PARTITION BY week ORDER BY views DESC, post_id) AS rank, post_id, views, likes,
       likes / views AS ctr, viewers
FROM p QUALIFY rank <= 10
"""
