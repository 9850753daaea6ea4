"""Jobs write idempotently, and bad inputs fail before anything is written."""

import os

import pytest
from pyspark.sql import functions as F

from pulseboard.plans import jobs, on_tables
from pulseboard.sources import ingest
from pulseboard.sources.sinks import read_table
from pulseboard.sources.tables import SchemaError, Tables


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_feed_report_rerun_replaces_its_run(spark, folder, scratch):
    t = Tables(spark, folder)
    first = jobs.run_feed_report(spark, t.feed(), on_tables.REPORT_AS_OF, scratch).collect()
    again = jobs.run_feed_report(spark, t.feed(), on_tables.REPORT_AS_OF, scratch).collect()
    jobs.run_feed_report(spark, t.feed(), on_tables.NEXT_REPORT_AS_OF, scratch)
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    outbox = read_table(spark, os.path.join(scratch, "outbox"), jobs.OUTBOX)
    assert outbox.groupBy("job", "run_id").count().where("count > 1").count() == 0
    assert outbox.select("run_id").distinct().count() == 2
    week = read_table(spark, os.path.join(scratch, "daily_metrics"), jobs.DAILY_METRICS)
    expected = on_tables.feed_daily_metrics(spark, folder).count()
    assert week.where(F.col("run_id") == "2026-10-20").count() == expected


def test_alert_reruns_leave_other_runs(spark, folder, scratch):
    t = Tables(spark, folder)
    args = (t.feed(), t.messages(), t.monitors())
    a = jobs.run_alerts(spark, *args, on_tables.ALERT_AS_OF, scratch).collect()
    jobs.run_alerts(spark, *args, on_tables.LATER_ALERT_AS_OF, scratch)
    b = jobs.run_alerts(spark, *args, on_tables.ALERT_AS_OF, scratch).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    checks = read_table(spark, os.path.join(scratch, "sigma_checks"), jobs.CHECKS)
    assert sorted(r.run_id for r in checks.select("run_id").distinct().collect()) == [
        "2026-10-19 19:15",
        "2026-10-24 14:00",
    ]
    assert checks.groupBy("run_id", "source", "metric").count().where("count > 1").count() == 0


def test_alert_job_uses_monitor_band_width(spark, folder, scratch):
    t = Tables(spark, folder)
    wide = t.monitors().withColumn("k", F.lit(100.0))
    out = jobs.run_alerts(spark, t.feed(), t.messages(), wide, on_tables.ALERT_AS_OF, scratch)
    assert out.count() == 0


def test_missing_required_column_fails_before_writing(spark, folder, scratch):
    bad = spark.read.parquet(os.path.join(folder, "feed_actions.parquet")).drop("action")
    src = os.path.join(scratch, "raw")
    bad.write.parquet(src)
    out = os.path.join(scratch, "table")
    with pytest.raises(SchemaError, match="action"):
        ingest.ingest_feed_actions(spark, src, out)
    assert not os.path.exists(out)


def test_unusable_type_fails(spark, folder, scratch):
    bad = spark.read.parquet(os.path.join(folder, "message_actions.parquet")).withColumn(
        "time", F.col("time").cast("string")
    )
    with pytest.raises(SchemaError, match="time"):
        jobs.run_alerts(spark, Tables(spark, folder).feed(), bad, Tables(spark, folder).monitors(),
                        on_tables.ALERT_AS_OF, scratch)


def test_ingest_rewrite_replaces_dates(spark, folder, scratch):
    src = os.path.join(folder, "message_actions.parquet")
    ingest.ingest_message_actions(spark, src, scratch)
    ingest.ingest_message_actions(spark, src, scratch)
    back = read_table(spark, scratch, ingest.MESSAGE_TABLE)
    raw = spark.read.parquet(src)
    assert back.count() == raw.count()
    assert "receiver_id" in back.columns and "reciever_id" not in back.columns


def test_backfill_rerun_leaves_history_unchanged(spark, folder, scratch):
    t = Tables(spark, folder)
    first = sorted(map(tuple, jobs.run_alert_backfill(spark, t.feed(), t.messages(), scratch).collect()))
    second = sorted(map(tuple, jobs.run_alert_backfill(spark, t.feed(), t.messages(), scratch).collect()))
    assert first == second
    dates = os.listdir(os.path.join(scratch, "anomaly_history"))
    assert all(d.startswith("tick_date=") or d.startswith("_") or d.startswith(".") for d in dates)


def test_command_line_prints_a_query(folder):
    import subprocess
    import sys

    out = subprocess.run(
        [sys.executable, "-m", "pulseboard", "feed_daily_metrics", folder, "--show", "3"],
        capture_output=True, text=True, timeout=300,
        cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))),
    )
    assert out.returncode == 0, out.stderr[-2000:]
    assert "dau" in out.stdout and "ctr" in out.stdout


def test_json_source_with_declared_schema(spark, folder, scratch):
    from pulseboard.operators import daily
    from pulseboard.sources.tables import FEED_SPEC, load_feed

    src = os.path.join(scratch, "feed_json")
    spark.read.parquet(os.path.join(folder, "feed_actions.parquet")).write.json(src)
    feed = load_feed(spark, src, fmt="json", schema=FEED_SPEC.schema)
    got = sorted(map(tuple, daily.feed_daily_history(feed).collect()))
    assert got == sorted(map(tuple, on_tables.feed_daily_history(spark, folder).collect()))


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_incremental_first_seen_matches_full_history(spark, data_root, sample, scratch):
    from pulseboard.operators import users

    folder = os.path.join(data_root, sample)
    t = Tables(spark, folder)
    early = os.path.join(scratch, "first_seen_early")
    full = os.path.join(scratch, "first_seen_full")
    later = os.path.join(scratch, "first_seen_later")
    # Two deliveries that both hold rows of all dates: the second one is full of late rows.
    first_delivery = F.pmod(F.hash("user_id", "time"), F.lit(2)) == 0
    jobs.run_first_seen_update(spark, t.feed().where(first_delivery), early)
    inc = jobs.run_first_seen_update(spark, t.feed().where(~first_delivery), later, previous=early)
    whole = jobs.run_first_seen_update(spark, t.feed(), full)
    assert sorted(map(tuple, inc.collect())) == sorted(map(tuple, whole.collect()))

    fast = users.retention_cohorts_from_first_seen(inc, t.feed(), on_tables.REPORT_AS_OF)
    slow = users.retention_cohorts(t.feed(), on_tables.REPORT_AS_OF)
    assert sorted(map(tuple, fast.collect())) == sorted(map(tuple, slow.collect()))


def test_app_report_with_first_seen_reads_recent_events_only(spark, folder, scratch):
    from pulseboard.operators import users

    t = Tables(spark, folder)
    fs = jobs.run_first_seen_update(spark, t.feed(), os.path.join(scratch, "fs"))
    a = jobs.run_app_report(spark, t.feed(), t.messages(), on_tables.REPORT_AS_OF, os.path.join(scratch, "a"))
    b = jobs.run_app_report(
        spark, t.feed(), t.messages(), on_tables.REPORT_AS_OF, os.path.join(scratch, "b"), first_seen=fs
    )
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    ra = read_table(spark, os.path.join(scratch, "a", "retention"), jobs.RETENTION)
    rb = read_table(spark, os.path.join(scratch, "b", "retention"), jobs.RETENTION)
    assert sorted(map(tuple, ra.collect())) == sorted(map(tuple, rb.collect()))
    p = users.retention_cohorts_from_first_seen(fs, t.feed(), on_tables.REPORT_AS_OF)
    plan = p._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(time,2026-10-05" in plan
