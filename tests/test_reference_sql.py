"""Each query equals its DuckDB reference SQL on the sample tables.

The ``odd`` tables hold nulls, repeated rows and repeated keys; ``sf0.001``
is the smallest regular sample.
"""

import os

import pytest

from pulseboard.functions.sql import bind
from pulseboard.operators import (
    anomaly,
    audiences,
    buckets,
    daily,
    growth,
    lifetimes,
    mix,
    peek,
    points,
    posts,
    reports,
    segments,
    selection,
    sessions,
    shifts,
    sketches,
    users,
)
from pulseboard.plans import jobs, on_tables
from pulseboard.sources import ingest
from pulseboard.streaming import continuous, today
from tests.helpers import assert_same, duck

R = on_tables.REPORT_AS_OF
A = on_tables.ALERT_AS_OF

CASES = [
    (on_tables.feed_daily_metrics, bind(daily.FEED_DAILY_METRICS_SQL, as_of=R)),
    (on_tables.feed_daily_summary, bind(reports.FEED_DAILY_SUMMARY_SQL, as_of=R)),
    (on_tables.feed_weekly_trend, bind(reports.FEED_WEEKLY_TREND_SQL, as_of=R)),
    (on_tables.messenger_daily_metrics, bind(daily.MESSENGER_DAILY_METRICS_SQL, as_of=R)),
    (on_tables.messenger_daily_long, bind(reports.MESSENGER_DAILY_LONG_SQL, as_of=R)),
    (on_tables.retention_cohorts, bind(users.RETENTION_COHORTS_SQL, as_of=R)),
    (on_tables.retention_rates, bind(users.RETENTION_RATES_SQL, as_of=R)),
    (on_tables.retention_matrix, bind(users.RETENTION_MATRIX_SQL, as_of=R)),
    (on_tables.audience_ratio, bind(daily.AUDIENCE_RATIO_SQL, as_of=R)),
    (on_tables.series_head, bind(peek.SERIES_HEAD_SQL, as_of=R)),
    (on_tables.feed_daily_history, daily.FEED_DAILY_HISTORY_SQL),
    (on_tables.messenger_daily_history, daily.MESSENGER_DAILY_HISTORY_SQL),
    (on_tables.audience_ratio_history, daily.AUDIENCE_RATIO_HISTORY_SQL),
    (on_tables.audience_overlap_daily, daily.AUDIENCE_OVERLAP_DAILY_SQL),
    (on_tables.feed_daily_by_segment, daily.FEED_DAILY_BY_SEGMENT_SQL),
    (on_tables.messenger_daily_by_segment, daily.MESSENGER_DAILY_BY_SEGMENT_SQL),
    (on_tables.feed_bucket_history, buckets.FEED_BUCKET_HISTORY_SQL),
    (on_tables.messenger_bucket_history, buckets.MESSENGER_BUCKET_HISTORY_SQL),
    (on_tables.alert_series_history, buckets.ALERT_SERIES_HISTORY_SQL),
    (on_tables.retention_all_cohorts, users.RETENTION_ALL_COHORTS_SQL),
    (on_tables.first_seen_users, users.FIRST_SEEN_USERS_SQL),
    (on_tables.new_users_daily, users.NEW_USERS_DAILY_SQL),
    (on_tables.user_active_days, users.USER_ACTIVE_DAYS_SQL),
    (on_tables.stickiness_daily, users.STICKINESS_DAILY_SQL),
    (on_tables.silent_buckets, buckets.SILENT_BUCKETS_SQL),
    (on_tables.app_sessions_daily, sessions.APP_SESSIONS_DAILY_SQL),
    (on_tables.top_posts_weekly, posts.TOP_POSTS_WEEKLY_SQL),
    (on_tables.user_lifetime_by_channel, lifetimes.USER_LIFETIMES_SQL),
    (on_tables.audience_periods_job, audiences.PERIOD_AUDIENCES_SQL),
    (on_tables.shared_audience_job, sketches.SHARED_AUDIENCES_SQL),
    (on_tables.ctr_change_job, mix.CTR_CHANGES_SQL),
    (on_tables.lasting_shift_job, shifts.LASTING_SHIFTS_SQL),
    (on_tables.feed_bucket_metrics, bind(buckets.FEED_BUCKET_METRICS_SQL, as_of=A)),
    (on_tables.messenger_bucket_metrics, bind(buckets.MESSENGER_BUCKET_METRICS_SQL, as_of=A)),
    (on_tables.feed_bucket_by_segment, bind(buckets.FEED_BUCKET_BY_SEGMENT_SQL, as_of=A)),
    (on_tables.series_tail, bind(peek.SERIES_TAIL_SQL, as_of=A)),
    (on_tables.alert_series, bind(buckets.ALERT_SERIES_SQL, as_of=A)),
    (on_tables.metric_profile, bind(anomaly.METRIC_PROFILE_SQL, as_of=A)),
    (on_tables.metric_histogram, bind(anomaly.METRIC_HISTOGRAM_SQL, as_of=A)),
    (on_tables.sigma_check, bind(anomaly.SIGMA_CHECK_SQL, as_of=A)),
    (on_tables.alert_context, bind(reports.ALERT_CONTEXT_SQL, as_of=A)),
    (on_tables.segment_sigma_check, bind(segments.SEGMENT_SIGMA_CHECK_SQL, as_of=A)),
    (on_tables.seasonal_sigma_check, bind(selection.SEASONAL_SIGMA_CHECK_SQL, as_of=A)),
    (on_tables.sigma_backtest, anomaly.SIGMA_BACKTEST_SQL),
    (on_tables.alert_counts, anomaly.ALERT_COUNTS_SQL),
    (on_tables.sigma_k_sweep, anomaly.SIGMA_K_SWEEP_SQL),
    (on_tables.points_profile, bind(points.POINTS_PROFILE_SQL, as_of=A)),
    (on_tables.points_histogram, bind(points.POINTS_HISTOGRAM_SQL, as_of=A)),
    (on_tables.points_sigma_check, bind(points.POINTS_SIGMA_CHECK_SQL, as_of=A)),
    (on_tables.points_alert_context, bind(points.POINTS_ALERT_CONTEXT_SQL, as_of=A)),
    (on_tables.points_backtest, points.POINTS_BACKTEST_SQL),
    (on_tables.points_alert_counts, points.POINTS_ALERT_COUNTS_SQL),
    (on_tables.points_k_sweep, points.POINTS_K_SWEEP_SQL),
    (on_tables.feed_report_job, bind(jobs.FEED_REPORT_JOB_SQL, as_of=R)),
    (on_tables.app_report_job, bind(jobs.APP_REPORT_JOB_SQL, as_of=R)),
    (on_tables.alert_backfill_job, jobs.ALERT_BACKFILL_JOB_SQL),
    (
        on_tables.report_tables_write,
        bind(jobs.REPORT_TABLES_WRITE_SQL, as_of=R, as_of_next=on_tables.NEXT_REPORT_AS_OF),
    ),
    (on_tables.feed_actions_ingest, ingest.FEED_ACTIONS_INGEST_SQL),
    (on_tables.message_actions_ingest, ingest.MESSAGE_ACTIONS_INGEST_SQL),
    (on_tables.stream_bucket_metrics, continuous.STREAM_BUCKET_METRICS_SQL),
    (on_tables.stream_sigma_check, continuous.STREAM_SIGMA_CHECK_SQL),
    (on_tables.alert_stream_job, continuous.ALERT_STREAM_JOB_SQL),
    (on_tables.stream_points_sigma_check, continuous.STREAM_POINTS_SIGMA_CHECK_SQL),
    (on_tables.stream_feed_daily_metrics, continuous.STREAM_FEED_DAILY_METRICS_SQL),
    (on_tables.app_growth_weekly, growth.APP_GROWTH_WEEKLY_SQL),
    (on_tables.points_seasonal_backtest, points.POINTS_SEASONAL_BACKTEST_SQL),
    (on_tables.live_today_job, today.TODAY_BOARD_SQL),
]

IDS = [fn.__name__ for fn, _ in CASES]


@pytest.mark.parametrize("sample", ["odd", "sf0.001"])
@pytest.mark.parametrize("fn,sql", CASES, ids=IDS)
def test_query_matches_reference_sql(spark, data_root, sample, fn, sql):
    folder = os.path.join(data_root, sample)
    assert_same(fn(spark, folder), duck(folder).execute(sql).df())
