"""Daily and bucket metrics with approximate distinct counts.

For dashboards over very large histories, exact distinct counts need a
shuffle of every distinct (key, user) pair. HyperLogLog sketches are merged
map-side instead, so only one small sketch per key and task is shuffled.
The DataSketches HLL sketch (``hll_sketch_agg``) keeps a list of hashed
coupons while a key has few users, so small counts are practically exact,
and with ``lg_k = 14`` (16,384 slots) its relative standard error is about
0.8% at any size: a 5% error is beyond six standard errors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.time import bucket_start, utc_date
from pulseboard.operators.daily import LIKE, VIEW

LG_K = 14


def distinct_estimate(col: str, lg_k: int = LG_K) -> F.Column:
    """Estimated number of distinct non-null values, as a double."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_feed_daily(feed: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Per date: estimated DAU and exact view and like counts."""
    return (
        feed.select(utc_date("time").alias("date"), "user_id", "action")
        .groupBy("date")
        .agg(
            distinct_estimate("user_id", lg_k).alias("dau_estimate"),
            F.count_if(F.col("action") == VIEW).alias("views"),
            F.count_if(F.col("action") == LIKE).alias("likes"),
        )
    )


def approx_messenger_daily(messages: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Per date: exact messages sent, estimated senders and receivers."""
    return (
        messages.select(utc_date("time").alias("date"), "user_id", "receiver_id")
        .groupBy("date")
        .agg(
            F.count("user_id").alias("messages_sent"),
            distinct_estimate("user_id", lg_k).alias("senders_estimate"),
            distinct_estimate("receiver_id", lg_k).alias("receivers_estimate"),
        )
    )


def approx_bucket_active_users(
    feed: DataFrame, messages: DataFrame, bucket_minutes: int = 15, lg_k: int = LG_K
) -> DataFrame:
    """Estimated distinct active users per bucket for both sources."""
    def per_bucket(df: DataFrame, source: str) -> DataFrame:
        return (
            df.select(bucket_start("time", bucket_minutes).alias("bucket"), "user_id")
            .groupBy("bucket")
            .agg(distinct_estimate("user_id", lg_k).alias("active_users_estimate"))
            .select(F.lit(source).alias("source"), "bucket", "active_users_estimate")
        )

    return per_bucket(feed, "feed").unionByName(per_bucket(messages, "messenger"))
