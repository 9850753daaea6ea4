"""A live board of the current day beside the same stretch of the day a week before.

Both action tables are landed by streams that keep no state: the columns the board needs,
by date, each row exactly once also after a restart. No row is too late. The board is a
query over two dates of the landed rows, so it shows the day before it has closed.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions.numeric import safe_ratio
from pulseboard.functions.time import floor_instant, instant, utc_date
from pulseboard.operators.daily import feed_daily, messenger_daily
from pulseboard.streaming.continuous import run_to_parquet, stream_folders

SOURCES = {
    "feed": ("user_id long, action string, time timestamp, date date", ("dau", "views", "likes", "ctr")),
    "messenger": (
        "user_id long, receiver_id long, time timestamp, date date", ("messages_sent", "senders", "receivers")
    ),
}


def land(events: DataFrame, source: str, base: str) -> None:
    """Takes in what the stream has now; run it again with the same ``base`` for more."""
    columns = [c.split()[0] for c in SOURCES[source][0].split(", ")]
    data, checkpoint = stream_folders(base, source)
    run_to_parquet(events.withColumn("date", utc_date("time")).select(columns), data, checkpoint, partition_by=["date"])


def landed(spark: SparkSession, source: str, base: str) -> DataFrame:
    return spark.read.schema(SOURCES[source][0]).parquet(stream_folders(base, source)[0])


def _latest(rows: DataFrame):
    """The greatest time, read from the latest date alone."""
    date = rows.agg(F.max("date")).first()[0]
    return date and rows.where(F.col("date") == date).agg(F.max(F.unix_micros("time"))).first()[0]


def _known(metric: str, name: str) -> Column:
    """A metric of a day; counts are 0 where the day has no rows."""
    value = F.col(f"{metric}_{name}")
    return value if metric == "ctr" else F.coalesce(value, F.lit(0.0))


def today_board(spark: SparkSession, base: str, bucket_minutes: int = 15) -> DataFrame:
    """Seven rows: each metric of the latest date so far, and a week before up to the same time.

    Without any rows at all the board is empty.
    """
    rows = {source: landed(spark, source, base) for source in SOURCES}
    latest = max((_latest(r) or 0 for r in rows.values()), default=0)
    now = instant("1970-01-01") + timedelta(microseconds=latest)
    end = floor_instant(now, bucket_minutes) + timedelta(minutes=bucket_minutes - 7 * 24 * 60)
    today, week_before = now.date(), now.date() - timedelta(days=7)
    board = None
    for source, (_, metrics) in SOURCES.items():
        two_days = rows[source].where(
            (F.col("date") == F.lit(today)) | ((F.col("date") == F.lit(week_before)) & (F.col("time") < F.lit(end)))
        )
        daily = (feed_daily if source == "feed" else messenger_daily)(two_days)
        # A global aggregate gives its row also for days without any.
        both = daily.agg(*[
            F.max(F.when(F.col("date") == F.lit(date), F.col(m))).cast("double").alias(f"{m}_{name}")
            for m in metrics for name, date in (("value", today), ("before", week_before))
        ])
        cells = F.array(*[
            F.struct(F.lit(m).alias("metric"), _known(m, "value").alias("value"), _known(m, "before").alias("week_before"))
            for m in metrics
        ])
        part = both.select(F.explode(cells).alias("c")).select(
            F.lit(source).alias("source"), "c.metric", F.lit(today).alias("date"), "c.value", "c.week_before",
            safe_ratio("c.value", "c.week_before").alias("ratio"),
        )
        board = part if board is None else board.unionByName(part)
    return board.where(F.lit(latest > 0))


# Reference SQL (DuckDB) over the whole tables.

TODAY_BOARD_SQL = """
WITH f AS (SELECT user_id, action, timezone('UTC', time) AS time FROM feed_actions),
m AS (SELECT user_id, reciever_id, timezone('UTC', time) AS time FROM message_actions),
n AS (SELECT max(time) AS now FROM (SELECT time FROM f UNION ALL SELECT time FROM m)),
p AS (
  SELECT 'value' AS part, date_trunc('day', now) AS a, date_trunc('day', now) + INTERVAL 1 DAY AS b FROM n
  UNION ALL
  SELECT 'before', date_trunc('day', now) - INTERVAL 7 DAY,
         time_bucket(INTERVAL 15 MINUTE, now) + INTERVAL 15 MINUTE - INTERVAL 7 DAY FROM n),
c AS (
  SELECT part, 'feed' AS source, count(DISTINCT user_id) AS dau,
         count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes
  FROM p LEFT JOIN f ON time >= a AND time < b GROUP BY part),
d AS (
  SELECT part, count(user_id) AS sent, count(DISTINCT user_id) AS senders, count(DISTINCT reciever_id) AS receivers
  FROM p LEFT JOIN m ON time >= a AND time < b GROUP BY part),
l AS (
  SELECT part, source, 'dau' AS metric, CAST(dau AS DOUBLE) AS x FROM c
  UNION ALL SELECT part, source, 'views', views FROM c
  UNION ALL SELECT part, source, 'likes', likes FROM c
  UNION ALL SELECT part, source, 'ctr', likes / nullif(CAST(views AS DOUBLE), 0) FROM c
  UNION ALL SELECT part, 'messenger', 'messages_sent', sent FROM d
  UNION ALL SELECT part, 'messenger', 'senders', senders FROM d
  UNION ALL SELECT part, 'messenger', 'receivers', receivers FROM d)
SELECT v.source, v.metric, CAST((SELECT now FROM n) AS DATE) AS date, v.x AS value, w.x AS week_before,
       v.x / nullif(w.x, 0) AS ratio
FROM l v JOIN l w ON w.source = v.source AND w.metric = v.metric AND w.part = 'before'
WHERE v.part = 'value'
"""
