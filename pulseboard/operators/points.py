"""Alert checks over the segmented metric feed (``metric_points``).

A point is a distinct ``(series_id, bucket)``; repeated rows of a point are
exact copies and count once. NULL and NaN values are missing. Source, metric
and segment are attributes of a series, so the statistics are grouped by
``series_id`` alone and each attribute is the series' latest non-null value (a
stray NULL on some rows does not split a series). Long segment strings never
ride through the tick copies of the backtest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.numeric import clean_double
from pulseboard.functions.time import DAY_MICROS, MINUTE_MICROS
from pulseboard.operators import anomaly

KEYS = ("series_id",)
ATTRS = ("source", "metric", "segment")


def tasks_for(points: DataFrame, rows: int = 100_000) -> int:
    """Tasks for a whole table with about ``rows`` of its rows in each; Parquet files tell their number."""
    return max(points.sparkSession.sparkContext.defaultParallelism, -(-points.count() // rows))


def clean_points(points: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per point with NaN turned into NULL.

    ``dropDuplicates`` on (series_id, bucket) keeps its map-side partial
    stage; the key includes the bucket, so a hot series still spreads.
    Filter the period before calling this: a filter above the
    de-duplication is not pushed through it to the scan.

    Points take few bytes in Parquet, so one task can scan very many, and its
    partial stage would hold them all. For whole tables, ``partitions`` spreads
    the rows first.
    """
    if partitions:
        points = points.repartition(partitions, "series_id", "bucket")
    return points.dropDuplicates(["series_id", "bucket"]).withColumn("value", clean_double("value"))


def series_attributes(points: DataFrame) -> DataFrame:
    """One row per series: source, metric and segment, each from the latest point that has it.

    The distinct attribute rows come first (a hash aggregate with a map-side
    stage); only those few rows per series are then reduced to one.
    """
    distinct = points.groupBy("series_id", *ATTRS).agg(F.max("bucket").alias("seen"))
    latest = [F.max(F.when(F.col(a).isNotNull(), F.struct("seen", a)))[a].alias(a) for a in ATTRS]
    return distinct.groupBy("series_id").agg(*latest)


def points_profile(points: DataFrame, as_of, bucket_minutes: int = 15, lookback_minutes: int = 1440) -> DataFrame:
    """Per series: n, mean, std and latest point over the last 24 hours."""
    window = anomaly.within(points, as_of, bucket_minutes, lookback_minutes)
    prof = anomaly.metric_profile(
        clean_points(window).select("series_id", "bucket", "value"), as_of, KEYS,
        bucket_minutes, lookback_minutes, series_attributes(window),
    )
    return prof.select(
        "series_id", *ATTRS, "n", "mean", "std", "bucket", "value", "deviation_pct"
    )


def points_sigma_check(
    points: DataFrame, as_of, k: float = 3.0, bucket_minutes: int = 15, lookback_minutes: int = 1440
) -> DataFrame:
    """Three-sigma test of every series' latest point against its own 24-hour baseline.

    Within one lookback window a series has at most ``lookback / step``
    points, so grouping by the series and its attributes is bounded.
    """
    window = anomaly.within(points, as_of, bucket_minutes, lookback_minutes)
    checks = anomaly.sigma_check(
        clean_points(window).select("series_id", "bucket", "value"), as_of, KEYS, k,
        bucket_minutes, lookback_minutes, attributes=series_attributes(window),
    )
    return checks.select(
        "series_id", *ATTRS, "n", "bucket", "value", "mean", "std", "deviation_pct",
        "lower", "upper", "is_anomaly", "is_stale",
    )


def points_histogram(
    points: DataFrame, as_of, bins: int = 10, bucket_minutes: int = 15, lookback_minutes: int = 1440
) -> DataFrame:
    """Ten-bin value distribution of every series over the last 24 hours."""
    window = anomaly.within(points, as_of, bucket_minutes, lookback_minutes)
    return anomaly.metric_histogram(
        clean_points(window), as_of, KEYS, bins, bucket_minutes, lookback_minutes
    )


def points_backtest_stats(points: DataFrame, bucket_minutes: int = 15, lookback_minutes: int = 1440) -> DataFrame:
    partitions = tasks_for(points)
    return anomaly.backtest_stats(
        clean_points(points.select("series_id", "bucket", "value"), partitions),
        KEYS, bucket_minutes, lookback_minutes, partitions,
    )


def points_backtest(
    points: DataFrame, k: float = 3.0, bucket_minutes: int = 15, lookback_minutes: int = 1440
) -> DataFrame:
    """The three-sigma check of every series at every 15-minute tick of history."""
    stats = points_backtest_stats(points, bucket_minutes, lookback_minutes)
    return anomaly.band(stats, k).select(
        "tick", "series_id", "n", "bucket", "value", "mean", "std", "deviation_pct",
        "is_anomaly", "is_stale",
    )


def points_alert_counts(points: DataFrame, k: float = 3.0) -> DataFrame:
    """Per series: ticks, fresh alerts and stale alerts over all history."""
    counts = anomaly.alert_counts(points_backtest(points, k), KEYS)
    return counts.join(series_attributes(points), "series_id", "inner").select(
        "series_id", *ATTRS, "ticks", "alerts", "stale_alerts"
    )


def points_k_sweep(points: DataFrame, ks: Sequence[float] = anomaly.K_SWEEP) -> DataFrame:
    """Fresh alert counts per series for each band width ``k``."""
    return anomaly.k_sweep(points_backtest_stats(points), KEYS, ks)


def points_seasonal_backtest(
    points: DataFrame, k: float = 3.0, days: int = 7, least: int = 3, bucket_minutes: int = 15
) -> DataFrame:
    """Every point tested against the same time of day on the ``days`` days before.

    A point is tested at the tick that closes its bucket. With fewer than ``least``
    earlier values there is no band. One shuffle by series and time of day serves both the
    removal of copies and the window, which then holds one row a day.
    """
    at = F.unix_micros("bucket")
    rows = points.select("series_id", "bucket", clean_double("value").alias("value"), F.pmod(at, F.lit(DAY_MICROS)).alias("slot"))
    rows = rows.repartition("series_id", "slot").dropDuplicates(["series_id", "slot", "bucket"]).withColumn("at", at)
    before = Window.partitionBy("series_id", "slot").orderBy("at").rangeBetween(-days * DAY_MICROS, -1)
    rows = rows.withColumn("n", F.count("value").over(before))
    for name, stat in (("mean", F.avg("value")), ("std", F.stddev_samp("value"))):
        rows = rows.withColumn(name, F.when(F.col("n") >= least, stat.over(before)))
    away = F.col("value") - F.col("mean")
    return rows.select(
        F.timestamp_micros(F.col("at") + bucket_minutes * MINUTE_MICROS).alias("tick"),
        "series_id", "bucket", "value", "n", "mean", "std",
        (F.try_divide(away, F.col("mean")) * 100).alias("deviation_pct"),
        F.coalesce(F.abs(away) > k * F.col("std") + 1e-9, F.lit(False)).alias("is_anomaly"),
    )


def points_alert_context(
    points: DataFrame, checks: DataFrame, as_of, bucket_minutes: int = 15, lookback_minutes: int = 1440
) -> DataFrame:
    """The window's points of every series that fired, as chart data."""
    fired = checks.where("is_anomaly").select("series_id")
    window = anomaly.within(clean_points(points), as_of, bucket_minutes, lookback_minutes)
    return window.join(fired, "series_id", "left_semi").select("series_id", "bucket", "value")


# Reference SQL (DuckDB). Points are distinct rows (repeats are exact
# copies) with NaN read as missing.

POINTS_SQL = """
SELECT series_id, max(source) AS source, max(metric) AS metric, max(segment) AS segment,
       timezone('UTC', bucket) AS bucket,
       max(CASE WHEN isnan(value) THEN NULL ELSE value END) AS value
FROM metric_points GROUP BY series_id, bucket
"""

POINTS_WINDOW_SQL = f"""
SELECT * FROM ({POINTS_SQL})
WHERE bucket >= time_bucket(INTERVAL 15 MINUTE, TIMESTAMP '{{as_of}}') - INTERVAL 24 HOUR
  AND bucket < time_bucket(INTERVAL 15 MINUTE, TIMESTAMP '{{as_of}}')
"""

_ATTRS = "source, metric, segment"

POINTS_PROFILE_SQL = anomaly.profile_sql(POINTS_WINDOW_SQL, "series_id", _ATTRS)
POINTS_SIGMA_CHECK_SQL = anomaly.check_sql(POINTS_WINDOW_SQL, "series_id", carry=_ATTRS)
POINTS_HISTOGRAM_SQL = anomaly.histogram_sql(POINTS_WINDOW_SQL, "series_id")
POINTS_BACKTEST_SQL = f"""
SELECT tick, series_id, n, bucket, value, mean, std, deviation_pct, is_anomaly, is_stale
FROM ({anomaly.backtest_sql(POINTS_SQL, "series_id")})
"""
POINTS_ALERT_COUNTS_SQL = f"""
WITH c AS ({anomaly.alert_counts_sql(POINTS_SQL, "series_id")}),
a AS (SELECT series_id, max(source) AS source, max(metric) AS metric, max(segment) AS segment
      FROM metric_points GROUP BY series_id)
SELECT series_id, source, metric, segment, ticks, alerts, stale_alerts FROM c JOIN a USING (series_id)
"""
POINTS_K_SWEEP_SQL = anomaly.k_sweep_sql(POINTS_SQL, "series_id")
POINTS_ALERT_CONTEXT_SQL = f"""
WITH c AS ({POINTS_SIGMA_CHECK_SQL})
SELECT series_id, bucket, value FROM ({POINTS_WINDOW_SQL})
WHERE series_id IN (SELECT series_id FROM c WHERE is_anomaly)
"""

POINTS_SEASONAL_BACKTEST_SQL = f"""
WITH p AS ({POINTS_SQL}),
s AS (
  SELECT p.series_id, p.bucket, any_value(p.value) AS value, count(b.value) AS n,
         CASE WHEN count(b.value) >= 3 THEN avg(b.value) END AS mean,
         CASE WHEN count(b.value) >= 3 THEN stddev_samp(b.value) END AS std
  FROM p CROSS JOIN range(1, 8) d(day)
  LEFT JOIN p b ON b.series_id = p.series_id AND b.bucket = p.bucket - to_days(CAST(d.day AS INTEGER))
  GROUP BY p.series_id, p.bucket)
SELECT bucket + INTERVAL 15 MINUTE AS tick, series_id, bucket, value, n, mean, std,
       (value - mean) / nullif(mean, 0) * 100 AS deviation_pct,
       coalesce(abs(value - mean) > 3 * std + 1e-9, false) AS is_anomaly
FROM s
"""
