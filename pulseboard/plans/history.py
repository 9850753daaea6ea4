"""The app's daily history, kept current as batches of actions arrive.

Each batch is reduced to small tables of its own, under its own name, so a batch that is
delivered again replaces only itself and the order of the batches doesn't matter:

    feed_days/batch=.../date=...      one row per user: views and likes
    message_days/batch=.../date=...   one row per sender and receiver: messages
    first_days/batch=...              first days that the batch brought or moved back
    feed_history/date=...             daily metrics over all batches
    message_history/date=...

After a batch only the dates that it brought rows for are computed again.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions.numeric import safe_ratio
from pulseboard.functions.time import utc_date
from pulseboard.operators.daily import FEED_DAILY_HISTORY_SQL, LIKE, MESSENGER_DAILY_HISTORY_SQL, VIEW
from pulseboard.operators.users import first_seen
from pulseboard.sources.sinks import run_folder, write_partitions
from pulseboard.sources.tables import FEED_SPEC, MESSAGE_SPEC, conform

FEED_DAYS = "user_id long, views long, likes long, batch string, date date"
MESSAGE_DAYS = "user_id long, receiver_id long, messages long, batch string, date date"
FEED_HISTORY = "dau long, views long, likes long, ctr double, date date"
MESSAGE_HISTORY = "messages_sent long, senders long, receivers long, date date"
FIRST_DAYS = "user_id long, first_day date"


def _replace_batch(df: DataFrame, path: str, batch: str, by: Sequence[str] = ()) -> None:
    """Writes a batch's rows; each date's go to one file, or to several if it is a large date."""
    own = (df.hint("rebalance", *by) if by else df).write.mode("overwrite").option("partitionOverwriteMode", "static")
    own.partitionBy(*by).parquet(run_folder(path, batch=batch))


def _touched(spark: SparkSession, out: str, name: str, schema: str, batch: str) -> DataFrame:
    """Rows of all batches for the dates that ``batch`` has rows for."""
    days = spark.read.schema(schema).parquet(os.path.join(out, name))
    dates = [r["date"] for r in days.where(F.col("batch") == batch).select("date").distinct().collect()]
    return days.where(F.col("date").isin(dates))  # a list of dates prunes folders; bounded by the calendar


def update_history(spark: SparkSession, feed: DataFrame, messages: DataFrame, batch: str, out: str) -> DataFrame:
    """Adds one batch of feed and message actions and returns the history after it.

    Rows of any date may come in any batch, and equal rows all count. A batch keeps its
    name and rows when it is delivered again; that leaves the history as it is.
    """
    feed, messages = conform(feed, FEED_SPEC), conform(messages, MESSAGE_SPEC)
    users = feed.groupBy(utc_date("time").alias("date"), "user_id").agg(
        F.count_if(F.col("action") == VIEW).alias("views"), F.count_if(F.col("action") == LIKE).alias("likes")
    )
    pairs = messages.groupBy(utc_date("time").alias("date"), "user_id", "receiver_id").agg(
        F.count("user_id").alias("messages")
    )
    _replace_batch(users, os.path.join(out, "feed_days"), batch, ["date"])
    _replace_batch(pairs, os.path.join(out, "message_days"), batch, ["date"])
    _replace_batch(_earlier_days(spark, first_seen(feed), batch, out), os.path.join(out, "first_days"), batch)
    feed_days = _touched(spark, out, "feed_days", FEED_DAYS, batch).groupBy("date").agg(
        F.count_distinct("user_id").alias("dau"), F.sum("views").alias("views"), F.sum("likes").alias("likes")
    ).withColumn("ctr", safe_ratio("likes", "views"))
    message_days = _touched(spark, out, "message_days", MESSAGE_DAYS, batch).groupBy("date").agg(
        F.sum("messages").alias("messages_sent"),
        F.count_distinct("user_id").alias("senders"), F.count_distinct("receiver_id").alias("receivers"),
    )
    write_partitions(feed_days, os.path.join(out, "feed_history"), ["date"])
    write_partitions(message_days, os.path.join(out, "message_history"), ["date"])
    return read_history(spark, out)


def _earlier_days(spark: SparkSession, found: DataFrame, batch: str, out: str) -> DataFrame:
    """First days in ``batch`` that no other batch knows, so that users aren't kept again with every batch."""
    path = os.path.join(out, "first_days")
    spark.createDataFrame([], FIRST_DAYS).write.mode("append").parquet(run_folder(path, batch=batch))  # a first batch finds a table
    others = spark.read.schema(f"{FIRST_DAYS}, batch string").parquet(path).where(F.col("batch") != batch)
    known = others.groupBy("user_id").agg(F.min("first_day").alias("known"))
    return found.join(known, "user_id", "left").where("known IS NULL OR first_day < known").drop("known")


def first_days(spark: SparkSession, out: str) -> DataFrame:
    """Each user's first day over all batches so far; few users stand in more than one."""
    found = spark.read.schema(FIRST_DAYS).parquet(os.path.join(out, "first_days"))
    return found.groupBy("user_id").agg(F.min("first_day").alias("first_day"))


def read_history(spark: SparkSession, out: str) -> DataFrame:
    """One row per date with a feed or message row; the other side's columns are NULL."""
    new = first_days(spark, out).groupBy(F.col("first_day").alias("date")).agg(F.count(F.lit(1)).alias("new_users"))
    feed = spark.read.schema(FEED_HISTORY).parquet(os.path.join(out, "feed_history"))
    feed = feed.join(new, "date", "left").na.fill(0, ["new_users"])
    messages = spark.read.schema(MESSAGE_HISTORY).parquet(os.path.join(out, "message_history"))
    return feed.join(messages, "date", "full").select(
        "date", "dau", "views", "likes", "ctr", "new_users", "messages_sent", "senders", "receivers"
    )


# Reference SQL (DuckDB): one load of the whole tables.

HISTORY_SQL = f"""
WITH n AS (
  SELECT date, count(*) AS new_users
  FROM (SELECT min(CAST(timezone('UTC', time) AS DATE)) AS date FROM feed_actions
        WHERE user_id IS NOT NULL GROUP BY user_id)
  GROUP BY date)
SELECT date, dau, views, likes, ctr, CASE WHEN dau IS NOT NULL THEN coalesce(new_users, 0) END AS new_users,
       messages_sent, senders, receivers
FROM ({FEED_DAILY_HISTORY_SQL}) FULL JOIN ({MESSENGER_DAILY_HISTORY_SQL}) USING (date) LEFT JOIN n USING (date)
"""
