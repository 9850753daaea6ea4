"""What moved when a monitor fired: its metric by platform and acquisition channel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.time import MINUTE_MICROS
from pulseboard.operators import anomaly, buckets

PAIR = ("os", "channel")


def monitor_alerts(series: DataFrame, monitors: DataFrame, bucket_minutes: int = 15) -> DataFrame:
    """Fresh anomalies of each monitor over all history, with its own band width and window.

    ``buckets`` counts the window's buckets in which the source has any row. A window
    shorter than a bucket holds no closed bucket, so its monitor never fires.
    """
    own = monitors.where(F.col("lookback_minutes") >= bucket_minutes).select(
        "monitor_id", "source", "metric", "k", "lookback_minutes"
    )
    watched = series.join(own, ["source", "metric"])
    stats = anomaly.backtest_stats(watched, own.columns, bucket_minutes, F.col("lookback_minutes"))
    return anomaly.band(stats, F.col("k")).where("is_anomaly AND NOT is_stale")


def segment_series(feed: DataFrame, messages: DataFrame, bucket_minutes: int = 15) -> DataFrame:
    """The monitored series split by platform and channel, both as stored."""
    return buckets.alert_series(
        buckets.feed_buckets(feed.withColumnRenamed("source", "channel"), PAIR, bucket_minutes),
        buckets.messenger_buckets(messages.withColumnRenamed("source", "channel"), PAIR, bucket_minutes),
        PAIR,
    )


def alert_causes(alerts: DataFrame, segments: DataFrame, bucket_minutes: int = 15) -> DataFrame:
    """Per alert and pair of its window: the metric in the alert's bucket and its usual value.

    Counts are 0 where a pair has no rows, so they add up to the alert's value and mean.
    A ratio is averaged over the buckets where it is defined.
    """
    step, tick = bucket_minutes * MINUTE_MICROS, F.unix_micros("tick")
    start = tick - F.col("lookback_minutes") * MINUTE_MICROS
    slots = alerts.select(
        "monitor_id", "tick", "source", "metric", "buckets", F.col("bucket").alias("fired"),
        F.explode(F.sequence(tick - step, start, F.lit(-step))).alias("slot"),
    ).withColumn("bucket", F.timestamp_micros("slot"))
    ratio = F.col("metric") == "ctr"
    found = slots.join(segments, ["source", "metric", "bucket"]).groupBy(
        "monitor_id", "tick", "source", "metric", "buckets", *PAIR
    ).agg(
        F.max(F.when(F.col("bucket") == F.col("fired"), F.col("value"))).alias("now"),
        F.sum("value").alias("total"), F.avg("value").alias("average"),
    )
    return found.select(
        "monitor_id", "tick", "source", "metric", *PAIR,
        F.when(ratio, F.col("now")).otherwise(F.coalesce("now", F.lit(0.0))).alias("value"),
        F.when(ratio, F.col("average")).otherwise(F.col("total") / F.col("buckets")).alias("usual"),
    )
