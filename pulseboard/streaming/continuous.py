"""Continuous metrics and alert checks with Structured Streaming.

Each action table is read as its own stream with its own event-time
watermark (``delay`` behind the greatest time seen), so one source never
holds back the other. Exact distinct users are kept without
``count_distinct`` (which streams reject) by chaining two aggregations:
first sets of users by window and share of the users, then by window. The three-sigma check is a third
aggregation over a 24-hour window sliding every 15 minutes on the closed
bucket rows; its window end is the tick. Every stage runs in append mode, so
a window is emitted exactly once, after the watermark passes its end, and
its state is dropped then: state is bounded by the delay plus the window
length, not by history.

Sinks are Parquet folders with their own checkpoint; the file sink's commit
log makes each micro-batch land exactly once, so a stopped query restarts
from its checkpoint without losing or repeating rows.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions.numeric import clean_double, deviation_pct, round_half_even, safe_ratio
from pulseboard.functions.time import utc_date
from pulseboard.operators import anomaly
from pulseboard.operators.anomaly import SIGMA_BACKTEST_SQL
from pulseboard.operators.buckets import ALERT_SERIES_HISTORY_SQL, FEED_METRICS, MESSENGER_METRICS
from pulseboard.operators.daily import FEED_DAILY_HISTORY_SQL, LIKE, VIEW
from pulseboard.operators.points import POINTS_BACKTEST_SQL
from pulseboard.sources.tables import TableSpec, conform

DELAY = "30 minutes"
#: The users of a window are kept in so many sets, which tasks can share.
USER_SHARES = 32
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(spark: SparkSession, path: str, spec: TableSpec, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder (or file) as a stream, conformed to ``spec``.

    The stream schema is taken from the files' footers once, at start. ``path`` may lie in any
    store that Spark reads.
    """
    table = spark.read.parquet(path)
    reader = spark.readStream.schema(table.schema)
    place = os.path.normpath(re.sub(r"^[\w.+-]+:/+", "/", path)).lstrip("./")
    if [unquote(file).endswith(f"/{place}") for file in table.inputFiles()] == [True]:
        # A stream over one file: name it by a one-alternative glob, since a
        # plain path is taken as the folder to discover files in.
        folder, name = os.path.split(path)
        path = os.path.join(folder, "{" + name + "}")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return conform(reader.parquet(path), spec)


def _user_sets(events: DataFrame, delay: str, duration: str, *totals: Column) -> DataFrame:
    """The ``totals`` and the number of ``users`` of each window, by shares of its users.

    All rows of a user fall in one share, so the shares' figures add up to the window's. A share
    keeps its users as one set: state takes eight bytes for a user, not a row with its key.
    """
    return (
        events.withWatermark("time", delay)
        .groupBy(F.window("time", duration).alias("window"), F.pmod(F.xxhash64("user_id"), F.lit(USER_SHARES)).alias("share"))
        .agg(F.collect_set("user_id").alias("users"), *totals)
        .withColumn("users", F.size("users"))
    )


def feed_bucket_stream(feed: DataFrame, delay: str = DELAY, bucket_minutes: int = 15) -> DataFrame:
    """Wide feed bucket metrics, emitted once per closed bucket."""
    has_user = F.col("user_id").isNotNull()
    shares = _user_sets(
        feed, delay, f"{bucket_minutes} minutes",
        F.count_if(has_user & (F.col("action") == LIKE)).alias("likes"),
        F.count_if(has_user & (F.col("action") == VIEW)).alias("views"),
    )
    return (
        shares.groupBy("window")
        .agg(F.sum("users").alias("active_users"), F.sum("likes").alias("likes"), F.sum("views").alias("views"))
        .withColumn("ctr", round_half_even(safe_ratio("likes", "views"), 3))
        .withColumn("bucket", F.col("window.start"))
    )


def messenger_bucket_stream(messages: DataFrame, delay: str = DELAY, bucket_minutes: int = 15) -> DataFrame:
    """Wide messenger bucket metrics, emitted once per closed bucket."""
    shares = _user_sets(messages, delay, f"{bucket_minutes} minutes", F.count("user_id").alias("messages"))
    return (
        shares.groupBy("window")
        .agg(F.sum("users").alias("active_users"), F.sum("messages").alias("messages_sent"))
        .withColumn("bucket", F.col("window.start"))
    )


def _long(wide: DataFrame, source: str, metrics: Sequence[str]) -> DataFrame:
    cast = wide.select("window", "bucket", *[F.col(m).cast("double").alias(m) for m in metrics])
    return cast.unpivot(["window", "bucket"], list(metrics), "metric", "value").select(
        "window", F.lit(source).alias("source"), "metric", "bucket", "value"
    )


def bucket_series_stream(events: DataFrame, source: str, delay: str = DELAY, bucket_minutes: int = 15) -> DataFrame:
    """Long ``(window, source, metric, bucket, value)`` rows of one source's stream."""
    if source == "feed":
        return _long(feed_bucket_stream(events, delay, bucket_minutes), "feed", FEED_METRICS)
    return _long(messenger_bucket_stream(events, delay, bucket_minutes), "messenger", MESSENGER_METRICS)


def _sliding_checks(df: DataFrame, time_col: str, keys: Sequence[str], k: float, bucket_minutes: int, lookback_minutes: int) -> DataFrame:
    win = F.window(time_col, f"{lookback_minutes} minutes", f"{bucket_minutes} minutes")
    stats = df.groupBy(win.alias("w"), *keys).agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        *anomaly.latest_point(),
    )
    stale = F.col("bucket") < F.col("tick") - F.expr(f"INTERVAL {bucket_minutes} MINUTES")
    out = (
        stats.withColumn("tick", F.col("w.end"))
        .withColumn("deviation_pct", deviation_pct("value", "mean"))
        .withColumn("is_stale", stale)
    )
    return anomaly.band(out, k)


def sigma_check_stream(
    events: DataFrame, source: str, k: float = 3.0, delay: str = DELAY,
    bucket_minutes: int = 15, lookback_minutes: int = 1440,
) -> DataFrame:
    """The three-sigma check of one source's series at every closed tick."""
    series = bucket_series_stream(events, source, delay, bucket_minutes)
    checks = _sliding_checks(series, "window", ["source", "metric"], k, bucket_minutes, lookback_minutes)
    return checks.select(
        "tick", "source", "metric", "n", "bucket", "value", "mean", "std", "deviation_pct",
        "lower", "upper", "is_anomaly", "is_stale",
    )


def points_sigma_check_stream(
    metric_points: DataFrame, k: float = 3.0, delay: str = DELAY,
    bucket_minutes: int = 15, lookback_minutes: int = 1440,
) -> DataFrame:
    """The three-sigma check of every segmented series at every closed tick.

    Repeated points are dropped within the watermark; the deduplication key
    includes the event time, so its state is evicted with the watermark.
    """
    pts = (
        metric_points.withWatermark("bucket", delay)
        .dropDuplicates(["series_id", "bucket"])
        .select("series_id", "bucket", clean_double("value").alias("value"))
    )
    checks = _sliding_checks(pts, "bucket", ["series_id"], k, bucket_minutes, lookback_minutes)
    return checks.select(
        "tick", "series_id", "n", "bucket", "value", "mean", "std", "deviation_pct",
        "is_anomaly", "is_stale",
    )


def feed_daily_stream(feed: DataFrame, delay: str = DELAY) -> DataFrame:
    """Daily feed metrics (exact DAU), emitted once per closed UTC day."""
    shares = _user_sets(
        feed, delay, "1 day",
        F.count_if(F.col("action") == VIEW).alias("views"),
        F.count_if(F.col("action") == LIKE).alias("likes"),
    )
    return (
        shares.groupBy("window")
        .agg(F.sum("users").alias("dau"), F.sum("views").alias("views"), F.sum("likes").alias("likes"))
        .select(utc_date(F.col("window.start")).alias("date"), "dau", "views", "likes")
        .withColumn("ctr", safe_ratio("likes", "views"))
    )


def run_to_parquet(
    df: DataFrame,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    name: str | None = None,
    state_partitions: int | None = None,
    partition_by: Sequence[str] = (),
):
    """Append a stream to a Parquet folder; process what is available and stop.

    With ``available_now`` the query drains the input (including the
    no-data batch that closes windows behind the final watermark) and
    returns; rerun it with the same checkpoint to pick up new files.

    ``state_partitions`` sets how many partitions the stateful stages use
    when the checkpoint is new (the count is then fixed in the checkpoint);
    the default is the cluster's parallelism. State lies in RocksDB on the
    executors' disks with bounded memory, so that a replay of all history
    fits. The session's settings are restored once the query has started or,
    if drained, returned.
    """
    spark = df.sparkSession
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    settings = dict(STATE_STORE)
    if available_now:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions or spark.sparkContext.defaultParallelism)
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        query = writer.start(out)
        if available_now:
            query.awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    return query


def partitions_for(spark: SparkSession, path: str, rows: int = 1_000_000) -> int:
    """State partitions for a stream over all of a Parquet table: about ``rows`` of its rows in each.

    The rows are counted from the files' footers. There are at least as many as tasks run at once.
    """
    return max(spark.sparkContext.defaultParallelism, -(-spark.read.parquet(path).count() // rows))


def stream_folders(base: str, name: str) -> tuple[str, str]:
    """Output and checkpoint folders of one named stream under ``base``."""
    return os.path.join(base, name, "data"), os.path.join(base, name, "checkpoint")



# Reference SQL (DuckDB): what a drained stream holds. W is each table's
# greatest time minus the 30-minute delay; a bucket, day or tick is final
# once its end is at or before W.

_LIMITS_SQL = """
SELECT 'feed' AS source, max(timezone('UTC', time)) - INTERVAL 30 MINUTE AS w FROM feed_actions
UNION ALL
SELECT 'messenger', max(timezone('UTC', time)) - INTERVAL 30 MINUTE FROM message_actions
"""

STREAM_BUCKET_METRICS_SQL = f"""
SELECT s.source, s.metric, s.bucket, s.value
FROM ({ALERT_SERIES_HISTORY_SQL}) s JOIN ({_LIMITS_SQL}) l USING (source)
WHERE s.bucket + INTERVAL 15 MINUTE <= l.w
"""

STREAM_SIGMA_CHECK_SQL = f"""
SELECT b.* FROM ({SIGMA_BACKTEST_SQL}) b JOIN ({_LIMITS_SQL}) l USING (source)
WHERE b.tick <= l.w
"""

ALERT_STREAM_JOB_SQL = f"""
SELECT tick, source, metric, bucket, value, mean, std, deviation_pct
FROM ({STREAM_SIGMA_CHECK_SQL}) WHERE is_anomaly AND NOT is_stale
"""

STREAM_POINTS_SIGMA_CHECK_SQL = f"""
SELECT * FROM ({POINTS_BACKTEST_SQL})
WHERE tick <= (SELECT max(timezone('UTC', bucket)) - INTERVAL 30 MINUTE FROM metric_points)
"""

STREAM_FEED_DAILY_METRICS_SQL = f"""
SELECT * FROM ({FEED_DAILY_HISTORY_SQL})
WHERE date + INTERVAL 1 DAY <= (SELECT max(timezone('UTC', time)) - INTERVAL 30 MINUTE FROM feed_actions)
"""
