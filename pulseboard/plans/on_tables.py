"""Run each query over a folder of Parquet tables.

Every function here takes a session and a folder holding
``feed_actions.parquet``, ``message_actions.parquet``,
``metric_points.parquet`` and ``monitors.parquet``, and returns the query's
DataFrame. Reports default to a daily run at ``REPORT_AS_OF`` and alerts to
a 15-minute run at ``ALERT_AS_OF``; pass ``as_of`` to evaluate another
instant. Queries that write (jobs, sinks, streams) write under a new folder
in the session's shared checkpoint folder and return what they wrote, read
back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.operators import (
    anomaly,
    approx,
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
    sessions,
    sketches,
    users,
)
from pulseboard.operators.detectors import candidate_bands, study_detectors
from pulseboard.operators.selection import seasonal_check, study_series
from pulseboard.plans import jobs
from pulseboard.session import fresh_dir
from pulseboard.sources import ingest
from pulseboard.sources.sinks import read_table, written
from pulseboard.sources.tables import FEED_SPEC, MESSAGE_SPEC, POINT_SPEC, Tables
from pulseboard.streaming import continuous as stream
from pulseboard.streaming import incidents, today

# Default evaluation instants (UTC): a daily report run and an alert run.
REPORT_AS_OF = "2026-10-20 10:58:00"
ALERT_AS_OF = "2026-10-19 19:20:00"
# Second runs of the rerun checks: a later alert tick and the next week's report.
LATER_ALERT_AS_OF = "2026-10-24 14:05:00"
NEXT_REPORT_AS_OF = "2026-10-27 10:58:00"


# Daily report queries


def feed_daily_metrics(spark: SparkSession, folder: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Feed DAU, views, likes and CTR per date of the report week (the seven days before as_of's date)."""
    return daily.feed_daily_metrics(Tables(spark, folder).feed(), as_of)


def feed_daily_summary(spark: SparkSession, folder: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Yesterday's feed metrics as the five-line report message; no row when yesterday is empty."""
    return reports.feed_daily_summary(feed_daily_metrics(spark, folder, as_of), as_of)


def feed_weekly_trend(spark: SparkSession, folder: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Long data (date, metric, value) behind the four-panel weekly feed trend chart."""
    return reports.feed_weekly_trend(feed_daily_metrics(spark, folder, as_of))


def messenger_daily_metrics(spark: SparkSession, folder: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Messages sent, distinct senders and distinct receivers per date of the report week."""
    return daily.messenger_daily_metrics(Tables(spark, folder).messages(), as_of)


def messenger_daily_long(spark: SparkSession, folder: str, as_of=REPORT_AS_OF) -> DataFrame:
    """The week's messenger metrics as labelled long rows for a grouped bar chart."""
    return reports.messenger_daily_long(messenger_daily_metrics(spark, folder, as_of))


def retention_cohorts(spark: SparkSession, folder: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Active users of each of the 15 most recent first-seen cohorts on each later day."""
    return users.retention_cohorts(Tables(spark, folder).feed(), as_of)


def retention_rates(spark: SparkSession, folder: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Share of each recent cohort active on each day offset, with a percent label."""
    return users.retention_rates(retention_cohorts(spark, folder, as_of))


def retention_matrix(spark: SparkSession, folder: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Cohort retention as a heatmap matrix: one row per cohort, columns d0 to d15."""
    return users.retention_matrix(retention_rates(spark, folder, as_of))


def audience_ratio(spark: SparkSession, folder: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Feed DAU over messenger senders per date of the week present on both sides."""
    t = Tables(spark, folder)
    return daily.audience_ratio(t.feed(), t.messages(), as_of)


def series_head(spark: SparkSession, folder: str, as_of=REPORT_AS_OF, n: int = 10) -> DataFrame:
    """The first rows of the retention cohort table, for a quick look at the oldest cohorts."""
    return peek.series_head(retention_cohorts(spark, folder, as_of), ["start_day", "day"], n)


# Whole-history tables


def feed_daily_history(spark: SparkSession, folder: str) -> DataFrame:
    """Feed DAU, views, likes and CTR for every date in the table."""
    return daily.feed_daily_history(Tables(spark, folder).feed())


def messenger_daily_history(spark: SparkSession, folder: str) -> DataFrame:
    """Messages sent, senders and receivers for every date in the table."""
    return daily.messenger_daily_history(Tables(spark, folder).messages())


def audience_ratio_history(spark: SparkSession, folder: str) -> DataFrame:
    """Feed DAU over messenger senders for every date present in both tables."""
    t = Tables(spark, folder)
    return daily.audience_ratio_history(t.feed(), t.messages())


def audience_overlap_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per date, users of both products, of the feed only and of the messenger only."""
    t = Tables(spark, folder)
    return daily.audience_overlap_daily(t.feed(), t.messages())


def feed_daily_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Daily feed metrics split by platform and acquisition source, as stored."""
    return daily.feed_daily_by_segment(Tables(spark, folder).feed())


def messenger_daily_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Daily messenger metrics split by sender platform and acquisition source."""
    return daily.messenger_daily_by_segment(Tables(spark, folder).messages())


def feed_bucket_history(spark: SparkSession, folder: str) -> DataFrame:
    """Feed active users, likes, views and rounded CTR for every 15-minute bucket."""
    return buckets.feed_buckets(Tables(spark, folder).feed())


def messenger_bucket_history(spark: SparkSession, folder: str) -> DataFrame:
    """Messenger senders and messages sent for every 15-minute bucket."""
    return buckets.messenger_buckets(Tables(spark, folder).messages())


def alert_series_history(spark: SparkSession, folder: str) -> DataFrame:
    """The six monitored series over all history in one long table."""
    t = Tables(spark, folder)
    return jobs.alert_series_history(t.feed(), t.messages())


def retention_all_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Retention of every first-seen cohort on every later day, whole history."""
    return users.retention_all_cohorts(Tables(spark, folder).feed())


def first_seen_users(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's first and last active day, active days and action count."""
    return users.first_seen_users(Tables(spark, folder).feed())


def new_users_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per date, active feed users split into new and returning."""
    return users.new_users_daily(Tables(spark, folder).feed())


def stickiness_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per date, DAU over the users active in the trailing seven days."""
    return users.stickiness_daily(Tables(spark, folder).feed())


def user_active_days(spark: SparkSession, folder: str) -> DataFrame:
    """One row per user and date with actions, views and likes."""
    return users.user_active_days(Tables(spark, folder).feed())


def silent_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of empty 15-minute buckets per source: outages the sigma test cannot see."""
    t = Tables(spark, folder)
    return buckets.silent_buckets(t.feed(), "feed").unionByName(
        buckets.silent_buckets(t.messages(), "messenger")
    )


def approx_feed_daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Daily feed metrics with a sketch-estimated DAU, for very large histories."""
    return approx.approx_feed_daily(Tables(spark, folder).feed())


def approx_messenger_daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Daily messenger metrics with sketch-estimated senders and receivers."""
    return approx.approx_messenger_daily(Tables(spark, folder).messages())


def approx_bucket_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-estimated active users per 15-minute bucket for both sources."""
    t = Tables(spark, folder)
    return approx.approx_bucket_active_users(t.feed(), t.messages())


# Alert queries at one tick


def feed_bucket_metrics(spark: SparkSession, folder: str, as_of=ALERT_AS_OF) -> DataFrame:
    """Feed bucket metrics over the last 24 closed hours: the alert run's feed input."""
    return buckets.feed_bucket_metrics(Tables(spark, folder).feed(), as_of)


def messenger_bucket_metrics(spark: SparkSession, folder: str, as_of=ALERT_AS_OF) -> DataFrame:
    """Messenger bucket metrics over the last 24 closed hours."""
    return buckets.messenger_bucket_metrics(Tables(spark, folder).messages(), as_of)


def feed_bucket_by_segment(spark: SparkSession, folder: str, as_of=ALERT_AS_OF) -> DataFrame:
    """Feed bucket metrics of the alert window split by platform."""
    return buckets.feed_bucket_by_segment(Tables(spark, folder).feed(), as_of)


def series_tail(spark: SparkSession, folder: str, as_of=ALERT_AS_OF, n: int = 10) -> DataFrame:
    """The ten latest buckets of the alert window's feed metrics."""
    return peek.series_tail(feed_bucket_metrics(spark, folder, as_of), ["bucket"], n)


def alert_series(spark: SparkSession, folder: str, as_of=ALERT_AS_OF) -> DataFrame:
    """The six monitored series of the alert window in one long table."""
    t = Tables(spark, folder)
    return buckets.alert_series(
        buckets.feed_bucket_metrics(t.feed(), as_of),
        buckets.messenger_bucket_metrics(t.messages(), as_of),
    )


def metric_profile(spark: SparkSession, folder: str, as_of=ALERT_AS_OF) -> DataFrame:
    """Per monitored series: count, mean, spread and the latest point's deviation."""
    return anomaly.metric_profile(alert_series(spark, folder, as_of), as_of)


def metric_histogram(spark: SparkSession, folder: str, as_of=ALERT_AS_OF) -> DataFrame:
    """Ten-bin value distribution of each monitored series in the alert window."""
    return anomaly.metric_histogram(alert_series(spark, folder, as_of), as_of)


def sigma_check(spark: SparkSession, folder: str, as_of=ALERT_AS_OF) -> DataFrame:
    """Three-sigma test of each monitored series' latest bucket against its 24-hour baseline."""
    return anomaly.sigma_check(alert_series(spark, folder, as_of), as_of)


def alert_messages(spark: SparkSession, folder: str, as_of=ALERT_AS_OF) -> DataFrame:
    """One alert text per anomalous series, with its label and dashboard link."""
    return reports.alert_messages(sigma_check(spark, folder, as_of), Tables(spark, folder).monitors())


def alert_context(spark: SparkSession, folder: str, as_of=ALERT_AS_OF) -> DataFrame:
    """The alert window's rows of every series that fired, as chart data."""
    series = alert_series(spark, folder, as_of)
    return reports.alert_context(series, anomaly.sigma_check(series, as_of))


def segment_sigma_check(spark: SparkSession, folder: str, as_of=ALERT_AS_OF) -> DataFrame:
    """The three-sigma test of the six monitored metrics per client platform."""
    t = Tables(spark, folder)
    return segments.segment_sigma_check(t.feed(), t.messages(), as_of)


def seasonal_sigma_check(spark: SparkSession, folder: str, as_of=ALERT_AS_OF) -> DataFrame:
    """The latest bucket of each monitored series against the same slot on the previous week."""
    t = Tables(spark, folder)
    eight_days = 8 * 1440
    series = buckets.alert_series(
        buckets.feed_bucket_metrics(t.feed(), as_of, lookback_minutes=eight_days),
        buckets.messenger_bucket_metrics(t.messages(), as_of, lookback_minutes=eight_days),
    )
    return seasonal_check(series, as_of)


def app_growth_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """New, staying, returning and lost users of the whole app per week."""
    t = Tables(spark, folder)
    return growth.app_growth_weekly(t.feed(), t.messages())


def app_sessions_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Visits to the app per day: how many, how long, and which products they touch."""
    t = Tables(spark, folder)
    return sessions.app_sessions_daily(t.feed(), t.messages())


def top_posts_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most viewed posts of each week."""
    return posts.top_posts_weekly(Tables(spark, folder).feed())


def user_lifetime_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """How long feed users stay, per acquisition channel, as a survival estimate."""
    return lifetimes.user_lifetimes(Tables(spark, folder).feed())


def ctr_change_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each week's change in click-through rate, split by segment into mix and rate."""
    return mix.ctr_changes(Tables(spark, folder).feed())


# Backtests over all history


def sigma_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """The three-sigma check at every 15-minute tick of history, in one batch."""
    return anomaly.sigma_backtest(alert_series_history(spark, folder))


def alert_digest(spark: SparkSession, folder: str) -> DataFrame:
    """One combined message for each tick of history at which any metric fired."""
    return reports.alert_digest(sigma_backtest(spark, folder), Tables(spark, folder).monitors())


def alert_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per monitored series, fresh and stale alerts over all history."""
    return anomaly.alert_counts(sigma_backtest(spark, folder))


def sigma_k_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Fresh alerts per monitored series for band widths 2 to 4."""
    return anomaly.k_sweep(anomaly.backtest_stats(alert_series_history(spark, folder)))


# Segmented metric points


def points_profile(spark: SparkSession, folder: str, as_of=ALERT_AS_OF) -> DataFrame:
    """Per segmented series: count, mean, spread and latest point over the alert window."""
    return points.points_profile(Tables(spark, folder).points(), as_of)


def points_histogram(spark: SparkSession, folder: str, as_of=ALERT_AS_OF) -> DataFrame:
    """Ten-bin value distribution of every segmented series in the alert window."""
    return points.points_histogram(Tables(spark, folder).points(), as_of)


def points_sigma_check(spark: SparkSession, folder: str, as_of=ALERT_AS_OF) -> DataFrame:
    """Three-sigma test of every segmented series' latest point."""
    return points.points_sigma_check(Tables(spark, folder).points(), as_of)


def points_alert_context(spark: SparkSession, folder: str, as_of=ALERT_AS_OF) -> DataFrame:
    """The alert window's points of every segmented series that fired."""
    pts = Tables(spark, folder).points()
    return points.points_alert_context(pts, points.points_sigma_check(pts, as_of), as_of)


def points_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """The three-sigma check of every segmented series at every tick of history."""
    return points.points_backtest(Tables(spark, folder).points())


def points_seasonal_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Every segmented point against the same time of day on the seven days before."""
    return points.points_seasonal_backtest(Tables(spark, folder).points())


def points_alert_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per segmented series, fresh and stale alerts over all history."""
    return points.points_alert_counts(Tables(spark, folder).points())


def points_k_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Fresh alerts per segmented series for band widths 2 to 4."""
    return points.points_k_sweep(Tables(spark, folder).points())


def anomaly_method_selection(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Try every detector on every series' history and choose the one that catches most.

    Series are the monitored ones (``source/metric``) and every segmented one
    (``points/series_id``). They are written first, since the study reads them several times.
    """
    t = Tables(spark, folder)
    path = out or fresh_dir(spark, "method_study")
    series = written(study_series(jobs.alert_series_history(t.feed(), t.messages()), t.points()), path)
    study = study_detectors(candidate_bands(series, keys=["series"]), ["series"])
    about = series.groupBy("series").agg(*[F.max(c).alias(c) for c in ("source", "metric", "segment")])
    return study.join(about, "series").select("series", "source", "metric", "segment", "method", "k", "buckets", "alerts", "catches", "chosen")


# Jobs and sinks


def feed_report_job(spark: SparkSession, folder: str, as_of=REPORT_AS_OF, out: str | None = None) -> DataFrame:
    """Run the daily feed report: write week metrics, trend data and the summary message."""
    out = out or fresh_dir(spark, "feed_report")
    return jobs.run_feed_report(spark, Tables(spark, folder).feed(), as_of, out)


def app_report_job(spark: SparkSession, folder: str, as_of=REPORT_AS_OF, out: str | None = None) -> DataFrame:
    """Run the daily app report: write messenger, retention and audience chart data."""
    t = Tables(spark, folder)
    out = out or fresh_dir(spark, "app_report")
    return jobs.run_app_report(spark, t.feed(), t.messages(), as_of, out)


def alert_job(spark: SparkSession, folder: str, as_of=ALERT_AS_OF, out: str | None = None) -> DataFrame:
    """Run one 15-minute alert tick: write series, checks, context and alert messages."""
    t = Tables(spark, folder)
    out = out or fresh_dir(spark, "alerts")
    return jobs.run_alerts(spark, t.feed(), t.messages(), t.monitors(), as_of, out)


def alert_backfill_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Replay the alert schedule over all history and write every fresh anomaly."""
    t = Tables(spark, folder)
    out = out or fresh_dir(spark, "alert_backfill")
    return jobs.run_alert_backfill(spark, t.feed(), t.messages(), out)


def alert_causes_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """For every alert of the monitors' history, the platforms and channels that moved."""
    t = Tables(spark, folder)
    return jobs.run_alert_causes(spark, t.feed(), t.messages(), t.monitors(), out or fresh_dir(spark, "alert_causes"))


def fitted_alert_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Choose a detector per monitored metric and judge every bucket of history with it."""
    t = Tables(spark, folder)
    return jobs.run_fitted_alerts(spark, t.feed(), t.messages(), out or fresh_dir(spark, "fitted_alerts"))


def lasting_shift_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """When monitored metrics moved to a lasting new level, and by how much."""
    t = Tables(spark, folder)
    return jobs.run_lasting_shifts(spark, t.feed(), t.messages(), out or fresh_dir(spark, "lasting_shifts"))


def audience_periods_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Active users of every day, week and month from kept daily summaries."""
    t = Tables(spark, folder)
    return jobs.run_audience_periods(spark, t.feed(), t.messages(), out or fresh_dir(spark, "audiences"))


def shared_audience_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Users that any two days within four weeks have in common, from kept daily sketches."""
    t = Tables(spark, folder)
    return sketches.shared_audiences(jobs.keep_daily_sketches(spark, t.feed(), t.messages(), out or fresh_dir(spark, "sketches")))


def user_activity_quantiles_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Actions per user and day over every day, week and month, from kept daily sketches."""
    t = Tables(spark, folder)
    return sketches.activity_quantiles(jobs.keep_daily_sketches(spark, t.feed(), t.messages(), out or fresh_dir(spark, "sketches")))


def points_alert_job(spark: SparkSession, folder: str, as_of=ALERT_AS_OF, out: str | None = None) -> DataFrame:
    """Run one alert tick over every segmented series and write its alerts."""
    t = Tables(spark, folder)
    out = out or fresh_dir(spark, "points_alerts")
    return jobs.run_points_alerts(spark, t.points(), t.monitors(), as_of, out)


def outbox_write(spark: SparkSession, folder: str) -> DataFrame:
    """Alert runs at one tick twice and at a later tick, into one outbox; read back."""
    out = fresh_dir(spark, "outbox_write")
    for as_of in (ALERT_AS_OF, ALERT_AS_OF, LATER_ALERT_AS_OF):
        alert_job(spark, folder, as_of, out)
    return read_table(spark, os.path.join(out, "outbox"), jobs.OUTBOX)


def report_tables_write(spark: SparkSession, folder: str) -> DataFrame:
    """Feed report runs for one day twice and for the next week; daily table read back."""
    out = fresh_dir(spark, "report_tables_write")
    for as_of in (REPORT_AS_OF, REPORT_AS_OF, NEXT_REPORT_AS_OF):
        feed_report_job(spark, folder, as_of, out)
    return read_table(spark, os.path.join(out, "daily_metrics"), jobs.DAILY_METRICS)


def feed_actions_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Validate the raw feed files and write them partitioned by event date."""
    out = out or fresh_dir(spark, "feed_ingest")
    ingest.ingest_feed_actions(spark, os.path.join(folder, "feed_actions.parquet"), out)
    return read_table(spark, out, ingest.FEED_TABLE)


def message_actions_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Validate the raw message files, rename the recipient column, write by date."""
    out = out or fresh_dir(spark, "message_ingest")
    ingest.ingest_message_actions(spark, os.path.join(folder, "message_actions.parquet"), out)
    return read_table(spark, out, ingest.MESSAGE_TABLE)


# Streams


def _drain(spark: SparkSession, df: DataFrame, base: str, name: str, table: str) -> DataFrame:
    """The output of a stream over all of ``table``, a Parquet path."""
    data, checkpoint = stream.stream_folders(base, name)
    stream.run_to_parquet(df, data, checkpoint, state_partitions=stream.partitions_for(spark, table))
    return spark.read.schema(df.schema).parquet(data)


def _streams(spark: SparkSession, folder: str):
    t = Tables(spark, folder)
    return (
        stream.read_stream(spark, t.path("feed_actions"), FEED_SPEC),
        stream.read_stream(spark, t.path("message_actions"), MESSAGE_SPEC),
    )


def stream_bucket_metrics(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Bucket metrics of both sources kept by two checkpointed streams."""
    base = base or fresh_dir(spark, "stream_bucket_metrics")
    t = Tables(spark, folder)
    feed, messages = _streams(spark, folder)
    cols = ["source", "metric", "bucket", "value"]
    f = _drain(spark, stream.bucket_series_stream(feed, "feed").select(*cols), base, "feed", t.path("feed_actions"))
    m = _drain(spark, stream.bucket_series_stream(messages, "messenger").select(*cols), base, "messenger", t.path("message_actions"))
    return f.unionByName(m)


def stream_sigma_check(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """The three-sigma check at every closed tick, kept by two checkpointed streams."""
    base = base or fresh_dir(spark, "stream_sigma_check")
    t = Tables(spark, folder)
    feed, messages = _streams(spark, folder)
    f = _drain(spark, stream.sigma_check_stream(feed, "feed"), base, "feed", t.path("feed_actions"))
    m = _drain(spark, stream.sigma_check_stream(messages, "messenger"), base, "messenger", t.path("message_actions"))
    return f.unionByName(m)


def alert_stream_job(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Continuous alerting: append each closed tick's fresh anomalies, per source."""
    base = base or fresh_dir(spark, "alert_stream")
    t = Tables(spark, folder)
    feed, messages = _streams(spark, folder)
    cols = ["tick", "source", "metric", "bucket", "value", "mean", "std", "deviation_pct"]

    def fresh(df: DataFrame) -> DataFrame:
        return df.where(F.col("is_anomaly") & ~F.col("is_stale")).select(*cols)

    f = _drain(spark, fresh(stream.sigma_check_stream(feed, "feed")), base, "feed", t.path("feed_actions"))
    m = _drain(spark, fresh(stream.sigma_check_stream(messages, "messenger")), base, "messenger", t.path("message_actions"))
    return f.unionByName(m)


def stream_points_sigma_check(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """The three-sigma check of every segmented series from the points stream."""
    base = base or fresh_dir(spark, "stream_points")
    path = Tables(spark, folder).path("metric_points")
    return _drain(spark, stream.points_sigma_check_stream(stream.read_stream(spark, path, POINT_SPEC)), base, "points", path)


def stream_feed_daily_metrics(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Daily feed metrics kept current by a checkpointed stream."""
    base = base or fresh_dir(spark, "stream_feed_daily")
    t = Tables(spark, folder)
    feed, _ = _streams(spark, folder)
    return _drain(spark, stream.feed_daily_stream(feed), base, "feed_daily", t.path("feed_actions"))


def live_today_job(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Today's feed and messenger figures so far, beside the same stretch a week before."""
    base = base or fresh_dir(spark, "live_today")
    for source, events in zip(("feed", "messenger"), _streams(spark, folder), strict=True):
        today.land(events, source, base)
    return today.today_board(spark, base)


def incident_stream_job(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Alerts and silences grouped into incidents by one stream over both action tables."""
    log = incidents.IncidentLog(spark, base or fresh_dir(spark, "incidents"))
    incidents.incident_stream(*_streams(spark, folder), log)
    return log.incidents()
