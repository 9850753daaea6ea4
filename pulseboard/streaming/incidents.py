"""Incidents: alerts and silences of all sources that belong together, as they happen.

Both action tables are read by one stream. Each micro-batch is reduced to summaries of its
15-minute buckets, with the users as bitmaps, which merge exactly with those of earlier
batches, so no row comes too late. Then the alerts that the new rows can have changed are
tested again, and the list of incidents is written anew. It names an incident from its
first sign on, and a source that has fallen silent while the other goes on.

Everything is kept by batch number: a batch that runs again after a stop replaces what it
had written, so nothing is lost or repeated.
"""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.functions.numeric import round_half_even, safe_ratio
from pulseboard.functions.time import MINUTE_MICROS, bucket_start, day_start, instant
from pulseboard.operators import anomaly, buckets
from pulseboard.operators.buckets import SILENT_BUCKETS_SQL
from pulseboard.operators.daily import LIKE, VIEW
from pulseboard.plans.jobs import ALERT_BACKFILL_JOB_SQL

SUMMARY = "source string, bucket timestamp, latest timestamp, ids long, users binary, actions long, likes long, views long, batch long"
ALERTS = "source string, metric string, bucket timestamp, tick timestamp"
INCIDENTS = "start_time timestamp, end_time timestamp, signs array<string>, alerts long"


def summaries(events: DataFrame, bucket_minutes: int = 15) -> DataFrame:
    """What one batch adds to each bucket: users of 32,768 neighbouring ids a row, and counts."""
    has_user = F.col("user_id").isNotNull()
    return events.select(
        "source", bucket_start("time", bucket_minutes).alias("bucket"), "time", "user_id", "action",
        F.bitmap_bucket_number("user_id").alias("ids"), F.bitmap_bit_position("user_id").alias("bit"),
    ).groupBy("source", "bucket", "ids").agg(
        F.max("time").alias("latest"), F.bitmap_construct_agg("bit").alias("users"), F.count("user_id").alias("actions"),
        F.count_if(has_user & (F.col("action") == LIKE)).alias("likes"), F.count_if(has_user & (F.col("action") == VIEW)).alias("views"),
    )


def series_of(kept: DataFrame) -> DataFrame:
    """The monitored series from the summaries of any batches."""
    users = kept.groupBy("source", "bucket", "ids").agg(
        F.bitmap_count(F.bitmap_or_agg("users")).alias("users"), *[F.sum(c).alias(c) for c in ("actions", "likes", "views")]
    )
    wide = users.groupBy("source", "bucket").agg(
        F.sum("users").alias("active_users"), F.sum("actions").alias("messages_sent"), F.sum("likes").alias("likes"), F.sum("views").alias("views")
    ).withColumn("ctr", round_half_even(safe_ratio("likes", "views"), 3))
    return buckets.alert_series(wide.where("source = 'feed'"), wide.where("source = 'messenger'"))


def silences(kept: DataFrame, bucket_minutes: int, delay: timedelta) -> DataFrame:
    """Empty stretches of each source, also one that lasts while another source goes on."""
    now = kept.agg(F.max("latest")).first()[0]
    present = kept.select("source", F.col("bucket").alias("time"))
    closed = bucket_start(F.lit(now) - F.lit(delay), bucket_minutes)
    going_on = present.groupBy("source").agg(F.max("time").alias("last")).select(
        "source", (F.col("last") + F.expr(f"INTERVAL {bucket_minutes} MINUTES")).alias("gap_start"), closed.alias("gap_end")
    ).where("gap_end > gap_start")
    found = going_on
    for source in ("feed", "messenger"):
        over = buckets.silent_buckets(present.where(F.col("source") == source), source, bucket_minutes)
        found = found.unionByName(over.select("source", "gap_start", "gap_end"))
    return found


def incidents(alerts: DataFrame, silent: DataFrame, apart_minutes: int = 60) -> DataFrame:
    """Signs that overlap or lie at most ``apart_minutes`` apart, one row for each chain of them.

    One ordered window takes all signs: a few a day at most, whatever the tables hold.
    """
    signs = alerts.select(F.concat_ws("/", "source", "metric").alias("sign"), F.col("bucket").alias("a"), F.col("tick").alias("z"), F.lit(1).alias("alert"))
    signs = signs.unionByName(
        silent.select(F.concat("source", F.lit("/silent")).alias("sign"), F.col("gap_start").alias("a"), F.col("gap_end").alias("z"), F.lit(0).alias("alert"))
    )
    order = Window.partitionBy(F.lit(0)).orderBy("a", "z", "sign")
    reached = F.max(F.unix_micros("z")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.unix_micros("a") - reached > apart_minutes * MINUTE_MICROS, F.lit(True))
    numbered = signs.withColumn("begins", begins).withColumn("incident", F.count_if("begins").over(order))
    return numbered.groupBy("incident").agg(
        F.min("a").alias("start_time"), F.max("z").alias("end_time"),
        F.array_sort(F.collect_set("sign")).alias("signs"), F.sum("alert").cast("long").alias("alerts"),
    ).drop("incident")


class IncidentLog:
    """The summaries, alerts and incidents kept under ``base``."""

    def __init__(self, spark: SparkSession, base: str, bucket_minutes: int = 15, delay_minutes: int = 30):
        self.spark, self.base = spark, base
        self.bucket_minutes, self.delay = bucket_minutes, timedelta(minutes=delay_minutes)
        spark.createDataFrame([], SUMMARY).write.mode("append").partitionBy("batch").parquet(self.folder("summaries"))

    def folder(self, name: str, batch: int | None = None) -> str:
        return os.path.join(self.base, name) if batch is None else os.path.join(self.base, name, f"batch={batch}")

    def take_in(self, events: DataFrame, batch: int) -> None:
        """Adds one micro-batch of actions and brings the incidents up to date."""
        new = self.folder("summaries", batch)
        summaries(events, self.bucket_minutes).write.mode("overwrite").parquet(new)
        kept = self.spark.read.schema(SUMMARY).parquet(self.folder("summaries")).where(F.col("batch") <= batch)
        # Alerts change from the first new row on; those closed since the last batch are new.
        touched = kept.where(F.col("batch") == batch).agg(F.min("bucket")).first()[0]
        known = kept.where(F.col("batch") < batch).groupBy("source").agg(F.max("bucket").alias("last")).agg(F.min("last")).first()[0]
        alerts = self.spark.read.schema(ALERTS).parquet(self.folder("alerts", batch - 1)) if batch else self.spark.createDataFrame([], ALERTS)
        if touched is not None:
            since = day_start(instant(min(touched, known or touched).astimezone())) - timedelta(days=1)
            fresh = self.fresh_alerts(kept, since)
            alerts = alerts.where(F.col("tick") <= F.lit(since)).unionByName(fresh)
        alerts.write.mode("overwrite").parquet(self.folder("alerts", batch))
        alerts = self.spark.read.schema(ALERTS).parquet(self.folder("alerts", batch))
        found = incidents(alerts, silences(kept, self.bucket_minutes, self.delay))
        found.write.mode("overwrite").parquet(self.folder("incidents", batch))

    def fresh_alerts(self, kept: DataFrame, since) -> DataFrame:
        """Anomalies at closed ticks after ``since``; a source's rows may come ``delay`` late."""
        series = series_of(kept.where(F.col("bucket") >= F.lit(since - timedelta(days=1))))
        closed = kept.groupBy("source").agg((F.max("latest") - F.lit(self.delay)).alias("closed"))  # one row a source
        checks = anomaly.sigma_backtest(series, bucket_minutes=self.bucket_minutes)
        fresh = checks.where(F.col("is_anomaly") & ~F.col("is_stale") & (F.col("tick") > F.lit(since)))
        return fresh.join(F.broadcast(closed), "source").where("tick <= closed").select("source", "metric", "bucket", "tick")

    def incidents(self) -> DataFrame:
        """All incidents as of the last batch, ongoing ones included."""
        path = self.folder("incidents")
        kept = self.spark.read.schema(f"{INCIDENTS}, batch long").parquet(path)
        last = kept.inputFiles() and max(int(file.split("/batch=")[1].split("/")[0]) for file in kept.inputFiles())
        return kept.where(F.col("batch") == last).drop("batch")


def incident_stream(feed: DataFrame, messages: DataFrame, log: IncidentLog) -> None:
    """Takes in what both streams have now; run it again with the same log for more."""
    rows = feed.select(F.lit("feed").alias("source"), "time", "user_id", "action").unionByName(
        messages.select(F.lit("messenger").alias("source"), "time", "user_id", F.lit(None).cast("string").alias("action"))
    )
    query = rows.writeStream.foreachBatch(log.take_in).option("checkpointLocation", log.folder("checkpoint"))
    query.trigger(availableNow=True).start().awaitTermination()


# Reference SQL (DuckDB) over the whole tables, for incidents that are over.

INCIDENTS_SQL = f"""
WITH s AS (
  SELECT source || '/' || metric AS sign, bucket AS a, tick AS z, 1 AS alert FROM ({ALERT_BACKFILL_JOB_SQL})
  UNION ALL SELECT source || '/silent', gap_start, gap_end, 0 FROM ({SILENT_BUCKETS_SQL})),
b AS (
  SELECT *, coalesce(a > max(z) OVER (ORDER BY a, z, sign ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + INTERVAL 60 MINUTE, true) AS n
  FROM s),
c AS (SELECT *, count(*) FILTER (WHERE n) OVER (ORDER BY a, z, sign ROWS UNBOUNDED PRECEDING) AS i FROM b)
SELECT min(a) AS start_time, max(z) AS end_time, list_sort(list_distinct(list(sign))) AS signs, CAST(sum(alert) AS BIGINT) AS alerts
FROM c GROUP BY i
HAVING end_time <= (
  SELECT min(t) - INTERVAL 150 MINUTE FROM (
    SELECT max(timezone('UTC', time)) AS t FROM feed_actions UNION ALL SELECT max(timezone('UTC', time)) FROM message_actions))
"""
