"""Approximate distinct counts stay within 5% of the exact counts on every row."""

import os

import pytest
from pyspark.sql import functions as F

from pulseboard.plans import on_tables


@pytest.mark.parametrize("sample", ["odd", "sf0.01"])
def test_approx_daily_within_five_percent(spark, data_root, sample):
    folder = os.path.join(data_root, sample)
    approx = on_tables.approx_feed_daily_metrics(spark, folder).select(
        "date", "dau_estimate", F.col("views").alias("a_views"), F.col("likes").alias("a_likes")
    )
    exact = on_tables.feed_daily_history(spark, folder)
    joined = approx.join(exact, "date", "full_outer")
    assert joined.where(F.col("dau").isNull() | F.col("dau_estimate").isNull()).count() == 0
    bad = joined.where(F.abs(F.col("dau_estimate") - F.col("dau")) > 0.05 * F.col("dau"))
    assert bad.count() == 0
    differ = (F.col("a_views") != F.col("views")) | (F.col("a_likes") != F.col("likes"))
    assert joined.where(differ).count() == 0


@pytest.mark.parametrize("sample", ["odd", "sf0.01"])
def test_approx_messenger_within_five_percent(spark, data_root, sample):
    folder = os.path.join(data_root, sample)
    a = on_tables.approx_messenger_daily_metrics(spark, folder).withColumnRenamed(
        "messages_sent", "approx_messages"
    )
    e = on_tables.messenger_daily_history(spark, folder)
    j = a.join(e, "date")
    assert j.count() == e.count() == a.count()
    assert j.where(F.col("messages_sent") != F.col("approx_messages")).count() == 0
    for est, ex in (("senders_estimate", "senders"), ("receivers_estimate", "receivers")):
        assert j.where(F.abs(F.col(est) - F.col(ex)) > 0.05 * F.col(ex)).count() == 0


def test_approx_buckets_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "odd")
    a = on_tables.approx_bucket_active_users(spark, folder)
    f = on_tables.feed_bucket_history(spark, folder).select(
        F.lit("feed").alias("source"), "bucket", "active_users"
    )
    m = on_tables.messenger_bucket_history(spark, folder).select(
        F.lit("messenger").alias("source"), "bucket", "active_users"
    )
    e = f.unionByName(m)
    j = a.join(e, ["source", "bucket"], "full_outer")
    assert j.where(F.col("active_users").isNull() | F.col("active_users_estimate").isNull()).count() == 0
    assert j.where(F.abs(F.col("active_users_estimate") - F.col("active_users")) > 0.05 * F.col("active_users")).count() == 0


def test_points_alert_text_names_segment_value_and_deviation(spark, data_root):
    out = on_tables.points_alert_job(spark, os.path.join(data_root, "sf0.01")).collect()
    for r in out:
        assert r.source in r.text and r.metric in r.text
        assert (r.segment or "all") in r.text
        assert f"{r.deviation_pct:.2f}%" in r.text
        assert str(r.value) in r.text or f"{r.value:.0f}" in r.text


def test_alert_text_names_label_value_deviation_and_link(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    for r in on_tables.alert_messages(spark, folder).collect():
        assert r.label in r.text and r.source in r.text
        shown = f"{r.value:.3f}" if r.metric == "ctr" else f"{r.value:.0f}"
        assert shown in r.text
        assert f"{r.deviation_pct:.2f}%" in r.text
        assert r.link is None or r.link in r.text
