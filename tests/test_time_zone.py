"""Dates, buckets and texts are UTC whatever the session time zone is."""

import os

import pytest

from pulseboard.plans import on_tables

QUERIES = [
    "feed_daily_metrics", "feed_daily_summary", "retention_cohorts", "feed_bucket_metrics",
    "sigma_check", "alert_messages", "feed_daily_history", "first_seen_users",
    "stream_feed_daily_metrics", "points_alert_job", "silent_buckets",
]


@pytest.mark.parametrize("name", QUERIES)
def test_same_result_in_another_session_time_zone(spark, data_root, name):
    folder = os.path.join(data_root, "sf0.001")
    fn = getattr(on_tables, name)
    utc = sorted(map(tuple, fn(spark, folder).toPandas().astype(str).itertuples(index=False)))
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    try:
        other = fn(spark, folder).toPandas()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    # Timestamps come back in the session zone; compare them as UTC instants.
    for c in other.columns:
        if str(other[c].dtype).startswith("datetime64"):
            other[c] = other[c].dt.tz_localize("Pacific/Chatham").dt.tz_convert("UTC").dt.tz_localize(None)
    got = sorted(map(tuple, other.astype(str).itertuples(index=False)))
    assert got == utc
