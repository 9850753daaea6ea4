"""Report and alert jobs: load, compute, write report tables and the outbox.

Each job takes its input DataFrames (conformed here, so a bad input fails
before any work), an explicit ``as_of`` and an output folder. Outputs are
partitioned by run id, and a rerun or retry replaces its own run's folder, also
by an empty result, and nothing else. Intermediate results
used more than once are written first and read back, which cuts the lineage:
a lost executor re-reads a small written table instead of recomputing the
scan.

Output layout under ``out``::

    daily_metrics/run_id=...      feed report: daily metrics of the week
    weekly_trend/run_id=...       feed report: trend chart data
    messenger/run_id=...          app report: messenger chart data
    retention/run_id=...          app report: retention matrix
    audience/run_id=...           app report: audience ratio
    alert_series/run_id=...       alert run: the six series of the window
    sigma_checks/run_id=...       alert run: one check row per series
    alert_context/run_id=...      alert run: chart data of fired series
    outbox/job=.../run_id=...     messages to deliver, one per (job, run)
    anomaly_history/tick_date=... backfill: every fresh anomaly
    points_checks/run_id=...      segmented alert run: check rows
    points_outbox/job=.../run_id=...
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard.functions.time import utc_date
from pulseboard.operators import anomaly, audiences, buckets, causes, daily, detectors, points, reports, shifts, sketches, users
from pulseboard.operators.periods import run_id_for_day, run_id_for_tick
from pulseboard.sources.sinks import read_table, write_partitions, write_run, written
from pulseboard.sources.tables import FEED_SPEC, MESSAGE_SPEC, MONITOR_SPEC, POINT_SPEC, conform

S, L, D, TS, DT, B = (
    T.StringType(), T.LongType(), T.DoubleType(), T.TimestampType(), T.DateType(), T.BooleanType()
)


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


OUTBOX = _schema(("job", S), ("run_id", S), ("source", S), ("metric", S), ("text", S))
DAILY_METRICS = _schema(
    ("run_id", S), ("date", DT), ("dau", L), ("views", L), ("likes", L), ("ctr", D)
)
WEEKLY_TREND = _schema(
    ("run_id", S), ("date", DT), ("metric", S), ("value", D), ("period_start", DT), ("period_end", DT)
)
MESSENGER_LONG = _schema(("run_id", S), ("date", DT), ("metric", S), ("value", L))
RETENTION = _schema(("run_id", S), ("start_day", DT), *[(f"d{n}", D) for n in range(16)])
AUDIENCE = _schema(
    ("run_id", S), ("date", DT), ("feed_users", L), ("messenger_users", L), ("ratio", D)
)
SERIES = _schema(("run_id", S), ("source", S), ("metric", S), ("bucket", TS), ("value", D))
CHECKS = _schema(
    ("run_id", S), ("source", S), ("metric", S), ("n", L), ("bucket", TS), ("value", D),
    ("mean", D), ("std", D), ("deviation_pct", D), ("lower", D), ("upper", D),
    ("is_anomaly", B), ("is_stale", B),
)
CONTEXT = _schema(("run_id", S), ("source", S), ("metric", S), ("bucket", TS), ("value", D))
ANOMALIES = _schema(
    ("tick", TS), ("source", S), ("metric", S), ("bucket", TS), ("value", D), ("mean", D),
    ("std", D), ("deviation_pct", D), ("tick_date", DT),
)
POINT_CHECKS = _schema(
    ("run_id", S), ("series_id", L), ("source", S), ("metric", S), ("segment", S), ("n", L),
    ("bucket", TS), ("value", D), ("mean", D), ("std", D), ("deviation_pct", D),
    ("lower", D), ("upper", D), ("is_anomaly", B), ("is_stale", B),
)
POINT_OUTBOX = _schema(
    ("job", S), ("run_id", S), ("series_id", L), ("source", S), ("metric", S), ("segment", S),
    ("bucket", TS), ("value", D), ("deviation_pct", D), ("text", S),
)


def _write_run(df: DataFrame, out: str, name: str, schema: T.StructType, run_id: str, job: str | None = None) -> DataFrame:
    """Write one run's rows of a table and return them read back."""
    run = {"job": job, "run_id": run_id} if job else {"run_id": run_id}
    return write_run(df, os.path.join(out, name), schema, **run)


def run_feed_report(spark: SparkSession, feed: DataFrame, as_of, out: str) -> DataFrame:
    """Daily feed report: week metrics, trend data and one summary message.

    Returns the run's outbox rows ``(job, run_id, text)``.
    """
    feed = conform(feed, FEED_SPEC)
    run_id = run_id_for_day(as_of)
    week = _write_run(daily.feed_daily_metrics(feed, as_of), out, "daily_metrics", DAILY_METRICS, run_id)
    week = week.drop("run_id")
    _write_run(reports.feed_weekly_trend(week), out, "weekly_trend", WEEKLY_TREND, run_id)
    summary = reports.feed_daily_summary(week, as_of).select(
        F.lit("feed").alias("source"), F.lit("daily_summary").alias("metric"), "text"
    )
    sent = _write_run(summary, out, "outbox", OUTBOX, run_id, job="feed_report")
    return sent.select("job", "run_id", "text")


def run_app_report(
    spark: SparkSession, feed: DataFrame, messages: DataFrame, as_of, out: str,
    first_seen: DataFrame | None = None,
) -> DataFrame:
    """Daily app report: messenger chart data, retention matrix, audience ratio.

    With ``first_seen`` (a table kept by ``run_first_seen_update`` through
    ``D``), retention reads only the last 16 days of events instead of all
    history. Returns one row per written part with the number of rows written.
    """
    feed = conform(feed, FEED_SPEC)
    messages = conform(messages, MESSAGE_SPEC)
    run_id = run_id_for_day(as_of)
    if first_seen is None:
        cohorts = users.retention_cohorts(feed, as_of)
    else:
        cohorts = users.retention_cohorts_from_first_seen(first_seen, feed, as_of)
    parts = {
        "messenger": (
            reports.messenger_daily_long(daily.messenger_daily_metrics(messages, as_of)),
            MESSENGER_LONG,
        ),
        "retention": (
            users.retention_matrix(users.retention_rates(cohorts)),
            RETENTION,
        ),
        "audience": (daily.audience_ratio(feed, messages, as_of), AUDIENCE),
    }
    counts = None
    for part, (df, schema) in parts.items():
        back = _write_run(df, out, part, schema, run_id)
        row = back.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit("app_report").alias("job"), F.lit(run_id).alias("run_id"),
            F.lit(part).alias("part"), "rows",
        )
        counts = row if counts is None else counts.unionByName(row)
    return counts


FIRST_SEEN = _schema(("user_id", L), ("first_day", DT))


def run_first_seen_update(
    spark: SparkSession, feed: DataFrame, out: str, previous: str | None = None,
) -> DataFrame:
    """Write each user's first day.

    Without ``previous``, ``feed`` is all history. With the path of the previous
    snapshot, ``feed`` is every row that has arrived since, whatever its date, so a
    late row moves its user's first day back. Each snapshot is a new folder, ``out``,
    so a failed run never damages the table it reads from. Returns the snapshot read back.
    """
    feed = conform(feed, FEED_SPEC)
    if previous is None:
        table = users.first_seen(feed)
    else:
        table = users.extend_first_seen(read_table(spark, previous, FIRST_SEEN), feed)
    table.write.mode("errorifexists").parquet(out)
    return read_table(spark, out, FIRST_SEEN)


def run_alerts(
    spark: SparkSession, feed: DataFrame, messages: DataFrame, monitors: DataFrame, as_of, out: str,
    bucket_minutes: int = 15, lookback_minutes: int = 1440,
) -> DataFrame:
    """One alert run: series of the last 24 closed hours, checks, context and messages.

    Band widths come from the monitor table. Returns this run's outbox rows.
    """
    feed = conform(feed, FEED_SPEC)
    messages = conform(messages, MESSAGE_SPEC)
    monitors = conform(monitors, MONITOR_SPEC)
    run_id = run_id_for_tick(as_of, bucket_minutes)
    series = buckets.alert_series(
        buckets.feed_bucket_metrics(feed, as_of, bucket_minutes, lookback_minutes),
        buckets.messenger_bucket_metrics(messages, as_of, bucket_minutes, lookback_minutes),
    )
    series = _write_run(series, out, "alert_series", SERIES, run_id).drop("run_id")
    checks = anomaly.sigma_check(
        series, as_of, bucket_minutes=bucket_minutes, lookback_minutes=lookback_minutes,
        thresholds=monitors,
    )
    checks = _write_run(checks, out, "sigma_checks", CHECKS, run_id).drop("run_id")
    _write_run(reports.alert_context(series, checks), out, "alert_context", CONTEXT, run_id)
    texts = reports.alert_messages(checks, monitors).select("source", "metric", "text")
    return _write_run(texts, out, "outbox", OUTBOX, run_id, job="alerts")


def alert_series_history(feed: DataFrame, messages: DataFrame, bucket_minutes: int = 15) -> DataFrame:
    """The six monitored series over all history, long."""
    return buckets.alert_series(
        buckets.feed_buckets(feed, (), bucket_minutes),
        buckets.messenger_buckets(messages, (), bucket_minutes),
    )


def run_alert_backfill(
    spark: SparkSession, feed: DataFrame, messages: DataFrame, out: str, k: float = 3.0,
    bucket_minutes: int = 15, lookback_minutes: int = 1440,
) -> DataFrame:
    """Replay the alert schedule over all history; write every fresh anomaly by tick date."""
    feed = conform(feed, FEED_SPEC)
    messages = conform(messages, MESSAGE_SPEC)
    series = alert_series_history(feed, messages, bucket_minutes)
    fresh = anomaly.sigma_backtest(series, k=k, bucket_minutes=bucket_minutes, lookback_minutes=lookback_minutes)
    fresh = fresh.where(F.col("is_anomaly") & ~F.col("is_stale")).select(
        "tick", "source", "metric", "bucket", "value", "mean", "std", "deviation_pct",
        utc_date("tick").alias("tick_date"),
    )
    path = os.path.join(out, "anomaly_history")
    fresh.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("tick_date").parquet(path)
    return read_table(spark, path, ANOMALIES).drop("tick_date")


def run_alert_causes(
    spark: SparkSession, feed: DataFrame, messages: DataFrame, monitors: DataFrame, out: str, bucket_minutes: int = 15
) -> DataFrame:
    """For every alert of the monitors' history: what moved, by platform and channel.

    The bucket metrics, whole and split, are written first, since later steps read them again.
    """
    feed, messages = conform(feed, FEED_SPEC), conform(messages, MESSAGE_SPEC)
    series = written(alert_series_history(feed, messages, bucket_minutes), os.path.join(out, "series"))
    segments = written(causes.segment_series(feed, messages, bucket_minutes), os.path.join(out, "segments"))
    alerts = causes.monitor_alerts(series, conform(monitors, MONITOR_SPEC), bucket_minutes)
    alerts = written(alerts, os.path.join(out, "alerts"))
    return written(causes.alert_causes(alerts, segments, bucket_minutes), os.path.join(out, "causes"))


def run_fitted_alerts(spark: SparkSession, feed: DataFrame, messages: DataFrame, out: str) -> DataFrame:
    """Choose a detector for each monitored metric and judge all its history with it.

    Writes the study with the choices (``detectors``), every judged bucket (``checks``) and
    one text per anomaly (``messages``); returns the judged buckets.
    """
    series = written(
        alert_series_history(conform(feed, FEED_SPEC), conform(messages, MESSAGE_SPEC)), os.path.join(out, "series")
    )
    bands = written(detectors.candidate_bands(series), os.path.join(out, "bands"))
    study = written(detectors.study_detectors(bands), os.path.join(out, "detectors"))
    checks = written(detectors.fitted_checks(bands, study), os.path.join(out, "checks"))
    written(detectors.fitted_alert_messages(checks), os.path.join(out, "messages"))
    return checks


def run_lasting_shifts(spark: SparkSession, feed: DataFrame, messages: DataFrame, out: str) -> DataFrame:
    """Find the lasting shifts of the monitored series; write them and one text for each."""
    series = written(
        alert_series_history(conform(feed, FEED_SPEC), conform(messages, MESSAGE_SPEC)), os.path.join(out, "series")
    )
    found = written(shifts.lasting_shifts(series), os.path.join(out, "shifts"))
    written(shifts.shift_messages(found), os.path.join(out, "messages"))
    return found


def run_audience_periods(spark: SparkSession, feed: DataFrame, messages: DataFrame, out: str) -> DataFrame:
    """Keep each day's users as a summary, replacing the dates given, and answer all periods from it.

    Late rows of a date need that date's whole input again.
    """
    path = os.path.join(out, "daily_audiences")
    days = audiences.daily_audiences(conform(feed, FEED_SPEC), "feed").unionByName(
        audiences.daily_audiences(conform(messages, MESSAGE_SPEC), "messenger")
    )
    write_partitions(days.repartition("date"), path, ["date"])
    return audiences.period_audiences(spark.read.schema(audiences.SUMMARY).parquet(path))


def keep_daily_sketches(spark: SparkSession, feed: DataFrame, messages: DataFrame, out: str) -> DataFrame:
    """Replace the summaries of the dates given, and return those of all dates kept so far.

    ``sketches.shared_audiences`` and ``sketches.activity_quantiles`` answer from them. Late
    rows of a date need that date's whole input again.
    """
    path = os.path.join(out, "daily_sketches")
    days = sketches.daily_sketches(conform(feed, FEED_SPEC), "feed").unionByName(
        sketches.daily_sketches(conform(messages, MESSAGE_SPEC), "messenger")
    )
    write_partitions(days, path, ["product", "date"])
    return spark.read.schema(sketches.SUMMARY).parquet(path)


def run_points_alerts(
    spark: SparkSession, metric_points: DataFrame, monitors: DataFrame, as_of, out: str,
    k: float = 3.0, bucket_minutes: int = 15, lookback_minutes: int = 1440,
) -> DataFrame:
    """One alert run over every segmented series; returns this run's alert rows.

    A series whose (source, metric) has a monitor uses its band width.
    """
    pts = conform(metric_points, POINT_SPEC)
    monitors = conform(monitors, MONITOR_SPEC)
    run_id = run_id_for_tick(as_of, bucket_minutes)
    window = anomaly.within(pts, as_of, bucket_minutes, lookback_minutes)
    checks = anomaly.sigma_check(
        points.clean_points(window).select("series_id", "bucket", "value"), as_of, points.KEYS, k,
        bucket_minutes, lookback_minutes, thresholds=monitors,
        attributes=points.series_attributes(window),
    ).select(*[f.name for f in POINT_CHECKS.fields if f.name != "run_id"])
    checks = _write_run(checks, out, "points_checks", POINT_CHECKS, run_id).drop("run_id")
    alerts = reports.points_alert_messages(checks)
    return _write_run(alerts, out, "points_outbox", POINT_OUTBOX, run_id, job="points_alerts")


# Reference SQL (DuckDB) of what the jobs return. The second report run of
# the rerun check is ``{as_of_next}``.

_RUN_DAY = "strftime(CAST(TIMESTAMP '{as_of}' AS DATE), '%Y-%m-%d')"

FEED_REPORT_JOB_SQL = f"""
SELECT 'feed_report' AS job, {_RUN_DAY} AS run_id, text FROM ({reports.FEED_DAILY_SUMMARY_SQL})
"""

APP_REPORT_JOB_SQL = f"""
SELECT 'app_report' AS job, {_RUN_DAY} AS run_id, 'messenger' AS part,
       (SELECT count(*) FROM ({reports.MESSENGER_DAILY_LONG_SQL})) AS rows
UNION ALL
SELECT 'app_report', {_RUN_DAY}, 'retention', (SELECT count(*) FROM ({users.RETENTION_MATRIX_SQL}))
UNION ALL
SELECT 'app_report', {_RUN_DAY}, 'audience', (SELECT count(*) FROM ({daily.AUDIENCE_RATIO_SQL}))
"""

ALERT_BACKFILL_JOB_SQL = f"""
SELECT tick, source, metric, bucket, value, mean, std, deviation_pct
FROM ({anomaly.SIGMA_BACKTEST_SQL}) WHERE is_anomaly AND NOT is_stale
"""

REPORT_TABLES_WRITE_SQL = f"""
SELECT {_RUN_DAY} AS run_id, * FROM ({daily.FEED_DAILY_METRICS_SQL})
UNION ALL
SELECT {_RUN_DAY.replace("{as_of}", "{as_of_next}")}, *
FROM ({daily.FEED_DAILY_METRICS_SQL.replace("{as_of}", "{as_of_next}")})
"""
