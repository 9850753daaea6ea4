"""Late rows stay, reruns replace their run, and messages read right."""

import datetime as dt
import os

from pyspark.sql import functions as F

from pulseboard.functions.text import fixed_or_na
from pulseboard.operators import daily, reports
from pulseboard.plans import jobs
from pulseboard.sources import ingest
from pulseboard.sources.tables import FEED_SPEC, conform


def feed(spark, *times):
    rows = [(i, 1, "view", dt.datetime.fromisoformat(t).replace(tzinfo=dt.timezone.utc), "iOS", "ads") for i, t in enumerate(times)]
    return spark.createDataFrame(rows, FEED_SPEC.schema)


def test_a_batch_with_a_late_row_keeps_the_days_rows(spark, scratch):
    out = os.path.join(scratch, "feed")
    for batch, rows in {"1": feed(spark, *["2026-10-01 10:00:00"] * 5), "2": feed(spark, "2026-10-01 11:00:00", "2026-10-02 09:00:00")}.items():
        src = os.path.join(scratch, f"raw-{batch}")
        rows.write.parquet(src)
        for _ in range(2):  # a repeated delivery changes nothing
            ingest.ingest_feed_actions(spark, src, out, batch=batch)
    counts = spark.read.parquet(out).groupBy("event_date").count().orderBy("event_date").collect()
    assert [r["count"] for r in counts] == [6, 1]


def test_a_date_column_counts_only_when_declared(spark):
    rows = feed(spark, "2026-10-19 23:30:00").withColumn("event_date", F.lit("2026-10-20").cast("date"))
    got = daily.feed_daily_metrics(conform(rows, FEED_SPEC), "2026-10-20 10:58:00").collect()
    assert [str(r["date"]) for r in got] == ["2026-10-19"]


def test_times_without_a_zone_are_utc(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = feed(spark, "2026-10-19 00:30:00").withColumn("time", F.expr("timestamp_ntz'2026-10-19 00:30:00.123456'"))
        micros = conform(rows, FEED_SPEC).select(F.unix_micros("time")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert micros == int(dt.datetime(2026, 10, 19, 0, 30, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000 + 123_456


def test_an_empty_rerun_leaves_no_rows_of_the_run(spark, scratch):
    rows = spark.createDataFrame([("feed", "views", "made-up alert")], "source string, metric string, text string")
    for run_id in ("2026-10-19 19:20", "2026-10-19 19:35"):
        assert jobs._write_run(rows, scratch, "outbox", jobs.OUTBOX, run_id, job="alerts").count() == 1
    assert jobs._write_run(rows.limit(0), scratch, "outbox", jobs.OUTBOX, "2026-10-19 19:20", job="alerts").count() == 0
    left = spark.read.schema(jobs.OUTBOX).parquet(os.path.join(scratch, "outbox")).collect()
    assert [(r["job"], r["run_id"]) for r in left] == [("alerts", "2026-10-19 19:35")]


def test_missing_and_large_values_read_right(spark):
    row = spark.range(1).select(fixed_or_na(F.lit(None).cast("double"), 2).alias("x")).first()
    assert row["x"] == "n/a"
    checks = spark.createDataFrame(
        [(1, "feed", "views", None, dt.datetime(2026, 10, 19), 12345678.0, None, True)],
        "series_id long, source string, metric string, segment string, bucket timestamp, value double, deviation_pct double, is_anomaly boolean",
    )
    assert " is 12345678, n/a from" in reports.points_alert_messages(checks).first()["text"]
