"""The monitored metrics checked separately for each client platform.

The feed and messenger bucket metrics of the alert window are computed per
platform value as stored (case and spaces kept, NULL its own group), stacked
into series keyed by (source, metric, os), and run through the same
three-sigma check as the unsplit series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pulseboard.operators import anomaly, buckets


def segment_sigma_check(
    feed: DataFrame, messages: DataFrame, as_of, by: Sequence[str] = ("os",), k: float = 3.0
) -> DataFrame:
    """Three-sigma check of the six monitored metrics per platform."""
    by = list(by)
    series = buckets.alert_series(
        buckets.feed_bucket_by_segment(feed, as_of, by),
        buckets.messenger_bucket_by_segment(messages, as_of, by),
        by,
    )
    return anomaly.sigma_check(series, as_of, ["source", "metric", *by], k).select(
        "source", "metric", *by, "n", "bucket", "value", "mean", "std", "deviation_pct",
        "is_anomaly", "is_stale",
    )


# Reference SQL (DuckDB).

_MESSENGER_BY_OS_SQL = """
SELECT time_bucket(INTERVAL 15 MINUTE, timezone('UTC', time)) AS bucket, os,
       count(DISTINCT user_id) AS active_users, count(user_id) AS messages_sent
FROM message_actions
WHERE timezone('UTC', time) >= time_bucket(INTERVAL 15 MINUTE, TIMESTAMP '{as_of}') - INTERVAL 24 HOUR
  AND timezone('UTC', time) < time_bucket(INTERVAL 15 MINUTE, TIMESTAMP '{as_of}')
GROUP BY 1, 2
"""

_SERIES_BY_OS_SQL = f"""
WITH fb AS ({buckets.FEED_BUCKET_BY_SEGMENT_SQL}), mb AS ({_MESSENGER_BY_OS_SQL})
SELECT 'feed' AS source, 'active_users' AS metric, os, bucket, CAST(active_users AS DOUBLE) AS value FROM fb
UNION ALL SELECT 'feed', 'likes', os, bucket, CAST(likes AS DOUBLE) FROM fb
UNION ALL SELECT 'feed', 'views', os, bucket, CAST(views AS DOUBLE) FROM fb
UNION ALL SELECT 'feed', 'ctr', os, bucket, ctr FROM fb
UNION ALL SELECT 'messenger', 'active_users', os, bucket, CAST(active_users AS DOUBLE) FROM mb
UNION ALL SELECT 'messenger', 'messages_sent', os, bucket, CAST(messages_sent AS DOUBLE) FROM mb
"""

SEGMENT_SIGMA_CHECK_SQL = f"""
SELECT source, metric, os, n, bucket, value, mean, std, deviation_pct, is_anomaly, is_stale
FROM ({anomaly.check_sql(_SERIES_BY_OS_SQL, "source, metric, os")})
"""
