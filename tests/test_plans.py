"""Plan shape: filters reach the scan, columns are pruned, no Python runs per row."""

import os

import pytest

from pulseboard.plans import on_tables


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_filter_is_pushed_and_columns_pruned(spark, folder):
    p = plan(on_tables.feed_daily_metrics(spark, folder))
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time" in p
    assert "post_id" not in p.split("ReadSchema:")[1].split("\n")[0]


def test_alert_window_is_pushed(spark, folder):
    p = plan(on_tables.sigma_check(spark, folder))
    assert p.count("GreaterThanOrEqual(time") == 2


def test_retention_scans_the_feed_once(spark, folder):
    p = plan(on_tables.retention_cohorts(spark, folder))
    assert p.count("FileScan parquet") == 1


@pytest.mark.parametrize(
    "name",
    ["feed_daily_history", "sigma_backtest", "points_backtest", "retention_all_cohorts",
     "audience_overlap_daily", "metric_histogram", "anomaly_method_selection"],
)
def test_no_python_in_plans(spark, folder, name):
    p = plan(getattr(on_tables, name)(spark, folder))
    assert "EvalPython" not in p and "PythonUDF" not in p and "FlatMapGroupsInPandas" not in p


def test_ingested_table_prunes_date_partitions(spark, folder, scratch):
    from pulseboard.sources import ingest
    from pulseboard.sources.tables import Tables

    feed_dir = os.path.join(scratch, "feed")
    ingest.ingest_feed_actions(spark, os.path.join(folder, "feed_actions.parquet"), feed_dir)
    t = Tables(spark, folder, paths={"feed_actions": feed_dir}, utc_date="event_date")
    from pulseboard.operators import buckets, daily

    p = plan(buckets.feed_bucket_metrics(t.feed(), on_tables.ALERT_AS_OF))
    assert "PartitionFilters: [isnotnull(event_date" in p and "event_date#" in p
    assert "2026-10-18" in p and "2026-10-19" in p
    same = daily.feed_daily_metrics(t.feed(), on_tables.REPORT_AS_OF).orderBy("date").collect()
    base = on_tables.feed_daily_metrics(spark, folder).orderBy("date").collect()
    assert same == base


@pytest.mark.parametrize("name", ["sigma_backtest", "points_backtest", "sigma_check", "feed_bucket_history"])
def test_backtests_aggregate_by_hash(spark, folder, name):
    p = plan(getattr(on_tables, name)(spark, folder))
    assert "SortAggregate" not in p and "HashAggregate" in p


@pytest.mark.parametrize(
    "name", ["points_histogram", "points_profile", "points_sigma_check", "points_alert_context"]
)
def test_points_window_reaches_the_scan(spark, folder, name):
    p = plan(getattr(on_tables, name)(spark, folder))
    assert "PushedFilters: [IsNotNull(bucket), GreaterThanOrEqual(bucket" in p
