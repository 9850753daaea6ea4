"""Three-sigma alert checks over long metric series.

A *series* is a long table with grouping ``keys`` (by default
``source, metric``), a ``bucket`` timestamp and a double ``value``. For each
series and evaluation tick ``T`` the baseline is every bucket in
``[T - lookback, T)``:

* ``n`` counts non-null values; ``mean`` and the sample ``std`` (divisor
  n - 1, NULL below two values) skip NULLs.
* The tested point is the latest bucket present, even when its value is
  NULL, and it is part of its own baseline. With the sample deviation this
  caps the z-score at ``(n - 1) / sqrt(n)``, so ten points or fewer never fire.
* ``is_anomaly`` is the strict two-sided band test ``value > mean + k*std`` or
  ``value < mean - k*std``, false when the value or std is NULL.
* ``is_stale`` marks a latest bucket older than the last closed bucket.

One ``groupBy`` computes every series at once. The backtest evaluates every
tick of history in a single batch, from running moments that merge (see
``moments``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.numeric import deviation_pct
from pulseboard.operators.buckets import ALERT_SERIES_HISTORY_SQL, ALERT_SERIES_SQL
from pulseboard.operators.moments import sliding_moments
from pulseboard.operators.periods import alert_window, tick

DEFAULT_KEYS = ("source", "metric")
K_SWEEP = (2.0, 2.5, 3.0, 3.5, 4.0)


def _stats(grouped_by: Sequence[str | Column], df: DataFrame) -> DataFrame:
    return df.groupBy(*grouped_by).agg(
        F.count("value").alias("n"),
        F.count(F.lit(1)).alias("buckets"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        *latest_point(),
    )


def latest_point() -> list[Column]:
    """The newest bucket and its value, NULL values included.

    ``max_by`` keeps the value of the row with the greatest bucket even when
    that value is NULL; buckets are unique within a series and window, so
    the pick is deterministic. Both buffers are fixed-width, which keeps the
    aggregate hash-based (a struct ``max`` would force a sort).
    """
    return [F.max("bucket").alias("bucket"), F.max_by("value", "bucket").alias("value")]


def _finish(stats: DataFrame) -> DataFrame:
    return stats.withColumn("deviation_pct", deviation_pct("value", "mean"))


def within(series: DataFrame, as_of, bucket_minutes: int = 15, lookback_minutes: int = 1440) -> DataFrame:
    """Rows of ``series`` whose bucket lies in ``[T - lookback, T)``."""
    w = alert_window(as_of, bucket_minutes, lookback_minutes)
    return series.where((F.col("bucket") >= F.lit(w.start)) & (F.col("bucket") < F.lit(w.end)))


def metric_profile(
    series: DataFrame,
    as_of,
    keys: Sequence[str] = DEFAULT_KEYS,
    bucket_minutes: int = 15,
    lookback_minutes: int = 1440,
    attributes: DataFrame | None = None,
) -> DataFrame:
    """Per series: n, mean, std and the latest point with its percent deviation.

    ``attributes`` optionally holds one row per series (``keys`` plus
    descriptive columns such as a segment); they are joined to the profile
    after aggregation, so the statistics group by the keys alone.
    """
    stats = _finish(_stats(keys, within(series, as_of, bucket_minutes, lookback_minutes)))
    extra: list[str] = []
    if attributes is not None:
        extra = [c for c in attributes.columns if c not in keys]
        stats = stats.join(attributes, list(keys), "left")
    return stats.select(*keys, *extra, "n", "mean", "std", "bucket", "value", "deviation_pct")


def band(df: DataFrame, k: float | Column = 3.0) -> DataFrame:
    """Add ``lower``, ``upper`` and the strict ``is_anomaly`` test to profile rows."""
    kk = k if isinstance(k, Column) else F.lit(float(k))
    out = df.withColumn("lower", F.col("mean") - kk * F.col("std")).withColumn(
        "upper", F.col("mean") + kk * F.col("std")
    )
    hit = (F.col("value") > F.col("upper")) | (F.col("value") < F.col("lower"))
    return out.withColumn("is_anomaly", F.coalesce(hit, F.lit(False)))


def sigma_check(
    series: DataFrame,
    as_of,
    keys: Sequence[str] = DEFAULT_KEYS,
    k: float = 3.0,
    bucket_minutes: int = 15,
    lookback_minutes: int = 1440,
    thresholds: DataFrame | None = None,
    attributes: DataFrame | None = None,
) -> DataFrame:
    """Three-sigma test of each series' latest bucket against its own baseline.

    ``thresholds`` optionally gives a per-series band width: a configuration
    table with some of ``keys`` and a ``k`` column (for example the monitor
    table). Series without an entry use ``k``.
    ``attributes`` is passed to ``metric_profile``.
    """
    t = tick(as_of, bucket_minutes)
    prof = metric_profile(series, as_of, keys, bucket_minutes, lookback_minutes, attributes)
    extra = [c for c in attributes.columns if c not in keys] if attributes is not None else []
    width: float | Column = k
    if thresholds is not None:
        on = [c for c in (*keys, *extra) if c in thresholds.columns]
        conf = thresholds.select(*on, F.col("k").cast("double").alias("_k"))
        prof = prof.join(conf, on, "left")
        width = F.coalesce(F.col("_k"), F.lit(float(k)))
    stale_before = F.lit(t) - F.expr(f"INTERVAL {bucket_minutes} MINUTES")
    return (
        band(prof, width)
        .withColumn("is_stale", F.col("bucket") < stale_before)
        .select(
            *keys, *extra, "n", "bucket", "value", "mean", "std", "deviation_pct",
            "lower", "upper", "is_anomaly", "is_stale",
        )
    )


def backtest_stats(
    series: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    bucket_minutes: int = 15,
    lookback_minutes: int | Column = 1440,
    partitions: int | None = None,
) -> DataFrame:
    """Profile of every series at every tick of history, with ``is_stale``."""
    stats = sliding_moments(series, keys, bucket_minutes, lookback_minutes, partitions)
    stale = F.col("bucket") < F.col("tick") - F.expr(f"INTERVAL {bucket_minutes} MINUTES")
    return _finish(stats).withColumn("is_stale", stale)


def sigma_backtest(
    series: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    k: float | Column = 3.0,
    bucket_minutes: int = 15,
    lookback_minutes: int = 1440,
) -> DataFrame:
    """The three-sigma check at every tick of history, as a scheduled job would see it."""
    return band(backtest_stats(series, keys, bucket_minutes, lookback_minutes), k).select(
        "tick", *keys, "n", "bucket", "value", "mean", "std", "deviation_pct",
        "lower", "upper", "is_anomaly", "is_stale",
    )


def alert_counts(backtest: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Per series: ticks evaluated, fresh alerts and stale repeats."""
    return backtest.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count_if(F.col("is_anomaly") & ~F.col("is_stale")).alias("alerts"),
        F.count_if(F.col("is_anomaly") & F.col("is_stale")).alias("stale_alerts"),
    )


def k_sweep(stats: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, ks: Sequence[float] = K_SWEEP) -> DataFrame:
    """Fresh alert counts per series for several band widths, in one aggregate.

    ``stats`` are backtest rows (``value``, ``mean``, ``std``, ``is_stale``).
    The test for each ``k`` is the same strict band as ``band``.
    """
    def fresh_hit(k: float) -> Column:
        kk = F.lit(float(k))
        hit = (F.col("value") > F.col("mean") + kk * F.col("std")) | (
            F.col("value") < F.col("mean") - kk * F.col("std")
        )
        return F.coalesce(hit, F.lit(False)) & ~F.col("is_stale")

    agg = stats.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("ticks"),
        *[F.count_if(fresh_hit(k)).alias(f"alerts_{i}") for i, k in enumerate(ks)],
    )
    rows = F.array(
        *[
            F.struct(F.lit(float(k)).alias("k"), F.col(f"alerts_{i}").alias("alerts"))
            for i, k in enumerate(ks)
        ]
    )
    return agg.select(*keys, "ticks", F.explode(rows).alias("r")).select(
        "r.k", *keys, "ticks", "r.alerts"
    )


def metric_histogram(
    series: DataFrame,
    as_of,
    keys: Sequence[str] = DEFAULT_KEYS,
    bins: int = 10,
    bucket_minutes: int = 15,
    lookback_minutes: int = 1440,
) -> DataFrame:
    """Equal-width histogram of each series' non-null values in the window.

    Bins run from the minimum to the maximum (widened by 0.5 on each side
    for a constant series); bin ``b`` covers ``[lower, upper)`` and the last
    bin also holds the maximum. All bins are returned, empty ones with 0.
    The min/max window is partitioned by series, whose rows in one lookback
    window are bounded by ``lookback / step``.
    """
    vals = within(series, as_of, bucket_minutes, lookback_minutes).where(F.col("value").isNotNull())
    w = Window.partitionBy(*keys)
    lo0, hi0 = F.min("value").over(w), F.max("value").over(w)
    ranged = vals.withColumn("lo0", lo0).withColumn("hi0", hi0)
    const = F.col("lo0") == F.col("hi0")
    ranged = ranged.withColumn("lo", F.when(const, F.col("lo0") - 0.5).otherwise(F.col("lo0")))
    ranged = ranged.withColumn("hi", F.when(const, F.col("hi0") + 0.5).otherwise(F.col("hi0")))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))

    def edge(i: Column) -> Column:
        return F.col("lo") + i * width

    idx = F.floor((F.col("value") - F.col("lo")) / width).cast("int")
    ranged = ranged.withColumn("i", F.least(F.greatest(idx, F.lit(0)), F.lit(bins - 1)))
    ranged = ranged.withColumn(
        "i",
        F.when(F.col("value") < edge(F.col("i")), F.col("i") - 1)
        .when((F.col("i") < bins - 1) & (F.col("value") >= edge(F.col("i") + 1)), F.col("i") + 1)
        .otherwise(F.col("i")),
    )
    counts = ranged.groupBy(*keys).agg(
        F.first("lo").alias("lo"),
        F.first("hi").alias("hi"),
        *[F.count_if(F.col("i") == b).alias(f"c{b}") for b in range(bins)],
    )
    w_ = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    cells = F.array(
        *[
            F.struct(
                F.lit(b + 1).alias("bin"),
                (F.col("lo") + F.lit(b) * w_).alias("lower"),
                (F.col("lo") + F.lit(b + 1) * w_).alias("upper"),
                F.col(f"c{b}").alias("count"),
            )
            for b in range(bins)
        ]
    )
    return counts.select(*keys, F.explode(cells).alias("c")).select(
        *keys, "c.bin", "c.lower", "c.upper", "c.count"
    )


# Reference SQL (DuckDB) over a series CTE ``series(source, metric, bucket,
# value)``. The latest point keeps a NULL value (``arg_max_null``). The
# backtest is written as a brute-force range join of every 15-minute tick
# of history with the buckets of its window.


def profile_sql(series_sql: str, keys: str = "source, metric", carry: str = "") -> str:
    """Per-series profile at ``{as_of}`` of the given series SQL."""
    carried = "".join(f"arg_max({c.strip()}, bucket) AS {c.strip()}, " for c in carry.split(",") if c.strip())
    keys_out = keys + "".join(f", {c.strip()}" for c in carry.split(",") if c.strip())
    return f"""
WITH series AS ({series_sql}),
s AS (
  SELECT {keys}, {carried}count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
         max(bucket) AS bucket, arg_max_null(value, bucket) AS value
  FROM series GROUP BY {keys})
SELECT {keys_out}, n, mean, std, bucket, value,
       round_even((value - mean) / nullif(mean, 0) * 100, 2) AS deviation_pct
FROM s
"""


def check_sql(series_sql: str, keys: str = "source, metric", k: float = 3.0, carry: str = "") -> str:
    """Three-sigma check at ``{as_of}`` of the given series SQL."""
    keys_out = keys + "".join(f", {c.strip()}" for c in carry.split(",") if c.strip())
    return f"""
WITH p AS ({profile_sql(series_sql, keys, carry)})
SELECT {keys_out}, n, bucket, value, mean, std, deviation_pct,
       mean - {k} * std AS lower, mean + {k} * std AS upper,
       coalesce(value > mean + {k} * std OR value < mean - {k} * std, false) AS is_anomaly,
       bucket < time_bucket(INTERVAL 15 MINUTE, TIMESTAMP '{{as_of}}') - INTERVAL 15 MINUTE AS is_stale
FROM p
"""


def histogram_sql(series_sql: str, keys: str = "source, metric") -> str:
    """Ten equal-width bins per series; each value falls in the one bin whose range holds it."""
    return f"""
WITH v AS (SELECT * FROM ({series_sql}) WHERE value IS NOT NULL),
r AS (
  SELECT {keys},
         CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
         CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
  FROM v GROUP BY {keys}),
bins AS (
  SELECT r.*, CAST(b AS INTEGER) AS bin,
         lo + (b - 1) * ((hi - lo) / 10.0) AS lower, lo + b * ((hi - lo) / 10.0) AS upper
  FROM r, range(1, 11) t(b))
SELECT {', '.join('bins.' + k.strip() for k in keys.split(','))}, bin, lower, upper,
       count(v.value) AS count
FROM bins LEFT JOIN v
  ON {' AND '.join(f'v.{k.strip()} IS NOT DISTINCT FROM bins.{k.strip()}' for k in keys.split(','))}
 AND v.value >= bins.lower AND (bins.bin = 10 OR v.value < bins.upper)
GROUP BY ALL
"""


def backtest_sql(series_sql: str, keys: str = "source, metric", k: float = 3.0) -> str:
    """The check at every tick whose 24-hour window holds a bucket of the series."""
    return f"""
WITH series AS ({series_sql}),
span AS (SELECT min(bucket) AS lo, max(bucket) AS hi FROM series),
ticks AS (
  SELECT unnest(generate_series(lo + INTERVAL 15 MINUTE, hi + INTERVAL 24 HOUR, INTERVAL 15 MINUTE)) AS tick
  FROM span),
w AS (
  SELECT t.tick, s.* FROM ticks t JOIN series s
    ON s.bucket >= t.tick - INTERVAL 24 HOUR AND s.bucket < t.tick),
p AS (
  SELECT tick, {keys}, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
         max(bucket) AS bucket, arg_max_null(value, bucket) AS value
  FROM w GROUP BY tick, {keys})
SELECT tick, {keys}, n, bucket, value, mean, std,
       round_even((value - mean) / nullif(mean, 0) * 100, 2) AS deviation_pct,
       mean - {k} * std AS lower, mean + {k} * std AS upper,
       coalesce(value > mean + {k} * std OR value < mean - {k} * std, false) AS is_anomaly,
       bucket < tick - INTERVAL 15 MINUTE AS is_stale
FROM p
"""


def k_sweep_sql(series_sql: str, keys: str = "source, metric") -> str:
    """Fresh alert counts of the backtest for each band width."""
    return f"""
WITH b AS ({backtest_sql(series_sql, keys)}),
ks AS (SELECT unnest([2.0, 2.5, 3.0, 3.5, 4.0]) AS k)
SELECT ks.k, {keys}, count(*) AS ticks,
       count(*) FILTER (WHERE NOT is_stale AND coalesce(value > mean + ks.k * std OR value < mean - ks.k * std, false)) AS alerts
FROM b, ks GROUP BY ks.k, {keys}
"""


def alert_counts_sql(series_sql: str, keys: str = "source, metric") -> str:
    return f"""
WITH b AS ({backtest_sql(series_sql, keys)})
SELECT {keys}, count(*) AS ticks,
       count(*) FILTER (WHERE is_anomaly AND NOT is_stale) AS alerts,
       count(*) FILTER (WHERE is_anomaly AND is_stale) AS stale_alerts
FROM b GROUP BY {keys}
"""


METRIC_PROFILE_SQL = profile_sql(ALERT_SERIES_SQL)
SIGMA_CHECK_SQL = check_sql(ALERT_SERIES_SQL)
METRIC_HISTOGRAM_SQL = histogram_sql(ALERT_SERIES_SQL)
SIGMA_BACKTEST_SQL = backtest_sql(ALERT_SERIES_HISTORY_SQL)
ALERT_COUNTS_SQL = alert_counts_sql(ALERT_SERIES_HISTORY_SQL)
SIGMA_K_SWEEP_SQL = k_sweep_sql(ALERT_SERIES_HISTORY_SQL)
