"""Lasting shifts: instants at which a metric moved to a new level and stayed there.

The 24-hour band soon takes a new level for normal. Here the mean of the week after each
instant is compared with that of the week before, and the instant of the greatest change
within a week on either side is the shift. Whole weeks level out the daily and weekly cycle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.text import formatted, utc_minute
from pulseboard.functions.time import DAY_MICROS, MINUTE_MICROS
from pulseboard.operators.anomaly import DEFAULT_KEYS
from pulseboard.operators.buckets import ALERT_SERIES_HISTORY_SQL
from pulseboard.operators.moments import sliding_moments
from pulseboard.operators.reports import value_text

#: Changes that differ by less are equal; means are sums of doubles in any order.
EQUAL = 1e-9


def lasting_shifts(
    series: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, days: int = 7, least: float = 0.1, bucket_minutes: int = 15
) -> DataFrame:
    """One row per series and lasting change of its mean by the share ``least`` or more.

    An instant needs ``days`` days of history on both sides. Rises and falls are compared
    among themselves; of equal changes the first counts. NULL values are left out, as are
    instants without a mean on either side or after a mean of zero. The last step takes one
    ordered window per series, whose rows are bounded by the calendar.
    """
    reach, step = days * DAY_MICROS, bucket_minutes * MINUTE_MICROS
    means = sliding_moments(series, keys, bucket_minutes, days * 24 * 60).withColumn("at", F.unix_micros("tick"))
    nothing = F.lit(None).cast("double")
    sides = F.array(
        F.struct(F.col("at").alias("t"), F.col("mean").alias("before"), nothing.alias("after")),
        F.struct((F.col("at") - reach).alias("t"), nothing.alias("before"), F.col("mean").alias("after")),
    )
    instants = means.select(*keys, F.inline(sides)).groupBy(*keys, "t").agg(F.max("before").alias("before"), F.max("after").alias("after"))
    span = series.groupBy(*keys).agg(F.min(F.unix_micros("bucket")).alias("first"), F.max(F.unix_micros("bucket")).alias("last"))
    changes = (
        instants.where("before <> 0 AND after IS NOT NULL").join(span, list(keys))
        .where((F.col("t") - reach >= F.col("first")) & (F.col("t") + reach <= F.col("last") + step))
        .withColumn("change", F.expr("after / before - 1")).withColumn("size", F.abs("change")).where(F.col("size") >= least - 3 * EQUAL)
    )
    same_way = Window.partitionBy(*keys, F.signum("change")).orderBy("t")
    earlier = F.coalesce(F.max("size").over(same_way.rangeBetween(-reach, -1)), F.lit(0.0))
    later = F.coalesce(F.max("size").over(same_way.rangeBetween(1, reach)), F.lit(0.0))
    size = F.col("size")
    peaks = changes.withColumn("peak", (size >= least - EQUAL) & (size > earlier + EQUAL) & (size >= later - EQUAL))
    return peaks.where("peak").select(*keys, F.timestamp_micros("t").alias("shift_time"), "before", "after", "change")


def shift_messages(shifts: DataFrame) -> DataFrame:
    """One text per shift with the metric, its new level and the change."""
    text = F.concat(
        F.col("source"), F.lit(" "), F.col("metric"), F.lit(" has moved to a new level of "), value_text(value="after"),
        F.lit(" per 15 minutes, "), formatted("%+.1f%%", F.col("change") * 100), F.lit(" from the week before, since "),
        utc_minute("shift_time"), F.lit(" UTC."),
    )
    return shifts.select("source", "metric", "shift_time", text.alias("text"))


# Reference SQL (DuckDB): both means of every instant by a range join, and no greater change near it.

LASTING_SHIFTS_SQL = f"""
WITH s AS ({ALERT_SERIES_HISTORY_SQL}),
t AS (
  SELECT source, metric, unnest(generate_series(
    min(bucket) + INTERVAL 7 DAY, max(bucket) + INTERVAL 15 MINUTE - INTERVAL 7 DAY, INTERVAL 15 MINUTE)) AS t
  FROM s GROUP BY source, metric),
m AS (
  SELECT t.source, t.metric, t.t, avg(value) FILTER (WHERE bucket < t.t) AS before,
         avg(value) FILTER (WHERE bucket >= t.t) AS after
  FROM t JOIN s ON s.source = t.source AND s.metric = t.metric
   AND s.bucket >= t.t - INTERVAL 7 DAY AND s.bucket < t.t + INTERVAL 7 DAY
  GROUP BY ALL),
c AS (SELECT *, after / before - 1 AS change FROM m WHERE before <> 0 AND after IS NOT NULL)
SELECT source, metric, t AS shift_time, before, after, change FROM c
WHERE abs(change) >= 0.1 - 1e-9 AND NOT EXISTS (
  SELECT 1 FROM c o WHERE o.source = c.source AND o.metric = c.metric AND sign(o.change) = sign(c.change)
   AND ((o.t >= c.t - INTERVAL 7 DAY AND o.t < c.t AND abs(o.change) >= abs(c.change) - 1e-9)
     OR (o.t > c.t AND o.t <= c.t + INTERVAL 7 DAY AND abs(o.change) > abs(c.change) + 1e-9)))
"""
