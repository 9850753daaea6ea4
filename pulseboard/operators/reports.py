"""Report text and chart data built from the metric tables.

Charts are not drawn here: each chart becomes the long table a charting tool
needs, and each chat message becomes a text column, so delivery can be done
by any tool reading the written tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.numeric import round_half_even
from pulseboard.functions.text import fixed_or_na, formatted, utc_minute, whole_number
from pulseboard.operators.anomaly import SIGMA_CHECK_SQL
from pulseboard.operators.buckets import ALERT_SERIES_SQL
from pulseboard.operators.daily import FEED_DAILY_METRICS_SQL, MESSENGER_DAILY_METRICS_SQL
from pulseboard.operators.periods import report_day

FEED_TREND_METRICS = ("dau", "views", "likes", "ctr")

# Display labels of the messenger chart, by metric column.
MESSENGER_LABELS = {
    "messages_sent": "Messages sent",
    "senders": "Senders",
    "receivers": "Receivers",
}

# Metrics whose values are ratios; every other metric is a count.
RATIO_METRICS = ("ctr",)


def feed_daily_summary(daily: DataFrame, as_of) -> DataFrame:
    """Yesterday's feed metrics as one five-line message.

    ``daily`` is the output of ``feed_daily_metrics``. No row when ``D - 1``
    has no feed rows.
    """
    yday = F.date_sub(F.lit(report_day(as_of)), 1)
    row = daily.where(F.col("date") == yday).withColumn("ctr", round_half_even("ctr", 2))
    text = F.concat_ws(
        "\n",
        F.concat(F.lit("Feed metrics for "), F.date_format("date", "yyyy-MM-dd")),
        F.concat(F.lit("DAU: "), whole_number("dau")),
        F.concat(F.lit("Views: "), whole_number("views")),
        F.concat(F.lit("Likes: "), whole_number("likes")),
        F.concat(F.lit("CTR: "), fixed_or_na("ctr", 2)),
    )
    return row.select("date", "dau", "views", "likes", "ctr", text.alias("text"))


def feed_weekly_trend(daily: DataFrame, metrics: Sequence[str] = FEED_TREND_METRICS) -> DataFrame:
    """Long data behind the four-panel weekly trend: one row per (date, metric).

    The period bounds come from a window partitioned by metric; every metric
    has the same dates, one row per day of the report period.
    """
    wide = daily.select("date", *[F.col(m).cast("double").alias(m) for m in metrics])
    long = wide.unpivot(["date"], list(metrics), "metric", "value")
    w = Window.partitionBy("metric")
    return long.select(
        "date",
        "metric",
        "value",
        F.min("date").over(w).alias("period_start"),
        F.max("date").over(w).alias("period_end"),
    )


def messenger_daily_long(daily: DataFrame, labels: Mapping[str, str] = MESSENGER_LABELS) -> DataFrame:
    """Labelled long series of the messenger metrics for a grouped bar chart."""
    renamed = daily.select("date", *[F.col(c).cast("long").alias(lbl) for c, lbl in labels.items()])
    return renamed.unpivot(["date"], list(labels.values()), "metric", "value").select(
        "date", "metric", F.col("value").cast("long").alias("value")
    )


def value_text(metric: str = "metric", value: str = "value") -> F.Column:
    """A metric value for a message: ratios with three decimals, counts whole."""
    return F.when(F.col(metric).isin(*RATIO_METRICS), fixed_or_na(value, 3)).otherwise(
        F.coalesce(whole_number(value), F.lit("n/a"))
    )


def alert_messages(checks: DataFrame, monitors: DataFrame) -> DataFrame:
    """One alert text per anomalous series, with its label and dashboard link.

    ``monitors`` is the monitor configuration, one row per monitored metric,
    so it is broadcast to the checks. A series without a monitor falls back
    to its metric name as label.
    """
    fired = checks.where("is_anomaly")
    conf = F.broadcast(monitors.select("source", "metric", "label", "link"))
    joined = fired.join(conf, ["source", "metric"], "left").withColumn(
        "label", F.coalesce("label", "metric")
    )
    deviation = F.coalesce(formatted("%+.2f%%", F.col("deviation_pct")), F.lit("n/a"))
    text = F.concat(
        F.col("label"),
        F.lit(" ("),
        F.col("source"),
        F.lit(") is "),
        value_text(),
        F.lit(", "),
        deviation,
        F.lit(" from its 24-hour mean, at "),
        utc_minute("bucket"),
        F.lit(" UTC."),
        F.when(F.col("link").isNotNull(), F.concat(F.lit(" Dashboard: "), F.col("link"))).otherwise(
            F.lit("")
        ),
    )
    return joined.select(
        "source", "metric", "bucket", "label", "value", "deviation_pct", "link", text.alias("text")
    )


def alert_digest(checks: DataFrame, monitors: DataFrame) -> DataFrame:
    """One message per tick with a line for each metric that fired.

    ``checks`` holds test rows with their ``tick``. Of several monitors of a metric, the one
    with the lowest monitor_id gives label and link.
    """
    first = monitors.groupBy("source", "metric").agg(F.min(F.struct("monitor_id", "label", "link")).alias("monitor"))
    line = F.concat(
        F.coalesce("monitor.label", "metric"), F.lit(" ("), F.col("source"), F.lit("): "), value_text(), F.lit(", "),
        F.coalesce(formatted("%+.2f%%", F.col("deviation_pct")), F.lit("n/a")),
        F.coalesce(F.concat(F.lit(" "), F.col("monitor.link")), F.lit("")),
    )
    fired = checks.where("is_anomaly").join(first, ["source", "metric"], "left").select(
        "tick", F.struct(F.concat_ws("/", "source", "metric").alias("series"), line.alias("line")).alias("fired")
    )
    runs = fired.groupBy("tick").agg(F.array_sort(F.collect_list("fired")).alias("fired"))
    return runs.select(
        "tick", utc_minute("tick").alias("run_id"), F.col("fired.series").alias("fired"),
        F.array_join("fired.line", "\n").alias("text"),
    )


def alert_context(series: DataFrame, checks: DataFrame, keys: Sequence[str] = ("source", "metric")) -> DataFrame:
    """The window's series rows of every metric that fired, as chart data."""
    fired = checks.where("is_anomaly").select(*keys)
    return series.join(fired, list(keys), "left_semi").select(*keys, "bucket", "value")


def points_alert_messages(checks: DataFrame) -> DataFrame:
    """One alert text per anomalous segmented series.

    A NULL segment reads ``all``.
    """
    fired = checks.where("is_anomaly")
    deviation = F.coalesce(formatted("%+.2f%%", F.col("deviation_pct")), F.lit("n/a"))
    text = F.concat(
        F.col("source"),
        F.lit(" "),
        F.col("metric"),
        F.lit(" ["),
        F.coalesce(F.col("segment"), F.lit("all")),
        F.lit("] is "),
        value_text(),
        F.lit(", "),
        deviation,
        F.lit(" from its 24-hour mean, at "),
        utc_minute("bucket"),
        F.lit(" UTC."),
    )
    return fired.select(
        "series_id", "source", "metric", "segment", "bucket", "value", "deviation_pct",
        text.alias("text"),
    )


# Reference SQL (DuckDB) of the report tables, built on the daily queries.


FEED_DAILY_SUMMARY_SQL = f"""
WITH d AS ({FEED_DAILY_METRICS_SQL})
SELECT date, dau, views, likes, round_even(ctr, 2) AS ctr,
       'Feed metrics for ' || strftime(date, '%Y-%m-%d') || chr(10)
       || 'DAU: ' || dau || chr(10) || 'Views: ' || views || chr(10) || 'Likes: ' || likes || chr(10)
       || 'CTR: ' || coalesce(printf('%.2f', round_even(ctr, 2)), 'n/a') AS text
FROM d WHERE date = CAST(TIMESTAMP '{{as_of}}' AS DATE) - INTERVAL 1 DAY
"""

FEED_WEEKLY_TREND_SQL = f"""
WITH d AS ({FEED_DAILY_METRICS_SQL}),
l AS (
  SELECT date, 'dau' AS metric, CAST(dau AS DOUBLE) AS value FROM d
  UNION ALL SELECT date, 'views', CAST(views AS DOUBLE) FROM d
  UNION ALL SELECT date, 'likes', CAST(likes AS DOUBLE) FROM d
  UNION ALL SELECT date, 'ctr', ctr FROM d)
SELECT date, metric, value,
       (SELECT min(date) FROM d) AS period_start, (SELECT max(date) FROM d) AS period_end
FROM l
"""

MESSENGER_DAILY_LONG_SQL = f"""
WITH d AS ({MESSENGER_DAILY_METRICS_SQL})
SELECT date, 'Messages sent' AS metric, messages_sent AS value FROM d
UNION ALL SELECT date, 'Senders', senders FROM d
UNION ALL SELECT date, 'Receivers', receivers FROM d
"""

ALERT_CONTEXT_SQL = f"""
WITH c AS ({SIGMA_CHECK_SQL})
SELECT s.source, s.metric, s.bucket, s.value FROM ({ALERT_SERIES_SQL}) s
WHERE EXISTS (SELECT 1 FROM c WHERE c.is_anomaly AND c.source = s.source AND c.metric = s.metric)
"""
