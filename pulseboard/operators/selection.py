"""The same-time-of-day check at one tick, and one long table of all series for studies.

``seasonal_check`` compares a series' latest bucket with the same bucket on each of the
previous seven days, for metrics whose daily cycle makes the rolling band too wide.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.numeric import deviation_pct
from pulseboard.functions.time import MINUTE_MICROS
from pulseboard.operators import anomaly
from pulseboard.operators.buckets import ALERT_SERIES_SQL
from pulseboard.operators.periods import alert_window, tick
from pulseboard.operators.points import clean_points

SEASON_DAYS = 7
MIN_SEASON_POINTS = 3

_SERIES_8D_SQL = (
    ALERT_SERIES_SQL.replace("- INTERVAL 24 HOUR", "- INTERVAL 8 DAY")
)


def study_series(monitored: DataFrame, metric_points: DataFrame | None = None) -> DataFrame:
    """Common long form ``(series, source, metric, segment, bucket, value)``."""
    mon = monitored.select(
        F.concat_ws("/", "source", "metric").alias("series"), "source", "metric",
        F.lit(None).cast("string").alias("segment"), "bucket", "value",
    )
    if metric_points is None:
        return mon
    pts = clean_points(metric_points).select(
        F.concat(F.lit("points/"), F.col("series_id").cast("string")).alias("series"),
        "source", "metric", "segment", "bucket", "value",
    )
    return mon.unionByName(pts)


def seasonal_check(
    series: DataFrame,
    as_of,
    keys: Sequence[str] = anomaly.DEFAULT_KEYS,
    k: float = 3.0,
    days: int = SEASON_DAYS,
    min_points: int = MIN_SEASON_POINTS,
    bucket_minutes: int = 15,
    lookback_minutes: int = 1440,
) -> DataFrame:
    """Test each series' latest closed bucket against the same slot on previous days.

    The tested point is the one ``sigma_check`` tests (the latest bucket of
    the last 24 closed hours, NULL value included). Its baseline is the
    non-null values at exactly 1 to ``days`` days earlier; with fewer than
    ``min_points`` of them there is no band and no alert. ``series`` must
    cover ``days`` days before the window; older rows are ignored.
    """
    w = alert_window(as_of, bucket_minutes, lookback_minutes)
    t = tick(as_of, bucket_minutes)
    latest = (
        series.where((F.col("bucket") >= F.lit(w.start)) & (F.col("bucket") < F.lit(w.end)))
        .groupBy(*keys)
        .agg(*anomaly.latest_point())
    )
    day = 24 * 60 * MINUTE_MICROS
    slots = latest.select(
        *keys, "bucket", "value",
        F.explode(F.sequence(F.lit(1), F.lit(days))).alias("d"),
    ).withColumn("slot", F.timestamp_micros(F.unix_micros("bucket") - F.col("d") * F.lit(day)))
    earlier = series.where(F.col("value").isNotNull()).select(
        *[F.col(c).alias(f"_{c}") for c in keys],
        F.col("bucket").alias("_slot"),
        F.col("value").alias("past_value"),
    )
    cond = slots["slot"] == earlier["_slot"]
    for c in keys:
        cond = cond & slots[c].eqNullSafe(earlier[f"_{c}"])
    base = (
        slots.join(earlier, cond, "left")
        .groupBy(*keys)
        .agg(
            F.first("bucket").alias("bucket"),
            F.first("value").alias("value"),
            F.count("past_value").alias("n"),
            F.avg("past_value").alias("mean"),
            F.stddev_samp("past_value").alias("std"),
        )
    )
    enough = F.col("n") >= F.lit(min_points)
    base = base.withColumn("mean", F.when(enough, F.col("mean"))).withColumn(
        "std", F.when(enough, F.col("std"))
    )
    stale = F.col("bucket") < F.lit(t) - F.expr(f"INTERVAL {bucket_minutes} MINUTES")
    return (
        anomaly.band(base.withColumn("deviation_pct", deviation_pct("value", "mean")), k)
        .withColumn("is_stale", stale)
        .select(
            *keys, "bucket", "value", "n", "mean", "std", "deviation_pct", "lower", "upper",
            "is_anomaly", "is_stale",
        )
    )


# Reference SQL (DuckDB) of the seasonal check on the monitored series.

SEASONAL_SIGMA_CHECK_SQL = f"""
WITH series AS ({_SERIES_8D_SQL}),
latest AS (
  SELECT source, metric, max(bucket) AS bucket, arg_max_null(value, bucket) AS value
  FROM series
  WHERE bucket >= time_bucket(INTERVAL 15 MINUTE, TIMESTAMP '{{as_of}}') - INTERVAL 24 HOUR
  GROUP BY source, metric),
base AS (
  SELECT l.source, l.metric, count(s.value) AS n, avg(s.value) AS mean, stddev_samp(s.value) AS std
  FROM latest l LEFT JOIN series s
    ON s.source = l.source AND s.metric = l.metric AND s.value IS NOT NULL
   AND s.bucket IN (l.bucket - INTERVAL 1 DAY, l.bucket - INTERVAL 2 DAY, l.bucket - INTERVAL 3 DAY,
                    l.bucket - INTERVAL 4 DAY, l.bucket - INTERVAL 5 DAY, l.bucket - INTERVAL 6 DAY,
                    l.bucket - INTERVAL 7 DAY)
  GROUP BY l.source, l.metric),
b AS (
  SELECT l.source, l.metric, l.bucket, l.value, base.n,
         CASE WHEN base.n >= 3 THEN base.mean END AS mean,
         CASE WHEN base.n >= 3 THEN base.std END AS std
  FROM latest l JOIN base USING (source, metric))
SELECT source, metric, bucket, value, n, mean, std,
       round_even((value - mean) / nullif(mean, 0) * 100, 2) AS deviation_pct,
       mean - 3.0 * std AS lower, mean + 3.0 * std AS upper,
       coalesce(value > mean + 3.0 * std OR value < mean - 3.0 * std, false) AS is_anomaly,
       bucket < time_bucket(INTERVAL 15 MINUTE, TIMESTAMP '{{as_of}}') - INTERVAL 15 MINUTE AS is_stale
FROM b
"""
