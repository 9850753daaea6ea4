"""Sliding moments, lasting shifts and the parts of a change, on small series made up for the test."""

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulseboard.operators.mix import ctr_changes
from pulseboard.operators import points
from pulseboard.operators.moments import sliding_moments
from pulseboard.operators.shifts import lasting_shifts, shift_messages
from tests.helpers import FEED_SCHEMA, SERIES_SCHEMA, utc

START = utc("2026-01-05 00:00:00")


@pytest.mark.parametrize("lookback", [15, 100, 1440])
def test_moments_equal_those_of_all_points_in_the_window(spark, lookback):
    rng = random.Random(lookback)
    slots = sorted(rng.sample(range(400), 150))
    points = [(slot * 15, rng.choice([None, 0.1, rng.random() * 1e6])) for slot in slots]
    rows = [("feed", "views", START + timedelta(minutes=at), value) for at, value in points]
    got = sliding_moments(spark.createDataFrame(rows, SERIES_SCHEMA), ["source", "metric"], 15, lookback)
    got = {r["tick"].astimezone(START.tzinfo): r for r in got.collect()}
    expected = 0
    for tick in range(15, 400 * 15 + lookback + 15, 15):
        window = [(at, v) for at, v in points if tick - lookback <= at < tick]
        row = got.get(START + timedelta(minutes=tick))
        assert (row is None) == (not window)
        if window:
            expected += 1
            values = [v for _, v in window if v is not None]
            assert (row["n"], row["buckets"], row["value"]) == (len(values), len(window), window[-1][1])
            assert row["mean"] == (pytest.approx(np.mean(values), rel=1e-9) if values else None)
            assert row["std"] == (pytest.approx(np.std(values, ddof=1), rel=1e-9, abs=1e-9) if len(values) > 1 else None)
    assert len(got) == expected


def test_a_lasting_drop_is_dated_and_noise_is_not(spark):
    rng = np.random.default_rng(3)
    drop = 14 * 96 + 37
    rows = []
    for slot in range(28 * 96):
        daily = 1000 + 300 * np.sin(slot / 96 * 2 * np.pi)
        at = START + timedelta(minutes=15 * slot)
        rows.append(("feed", "likes", at, float(daily * (0.8 if slot >= drop else 1) * rng.normal(1, 0.05))))
        rows.append(("feed", "views", at, float(daily * rng.normal(1, 0.05))))
    shifts = lasting_shifts(spark.createDataFrame(rows, SERIES_SCHEMA))
    found = shifts.collect()
    assert [r["metric"] for r in found] == ["likes"]
    assert abs(found[0]["shift_time"].astimezone(START.tzinfo) - (START + timedelta(minutes=15 * drop))) <= timedelta(hours=1)
    assert found[0]["change"] == pytest.approx(-0.2, abs=0.01)
    text = shift_messages(shifts).first()["text"]
    assert "feed likes" in text and "%" in text and f"{found[0]['after']:.0f}" in text


def test_parts_add_up_and_the_planted_cause_is_greatest(spark):
    """iOS users from ads like half as much in the second week; everyone else as before."""
    rows = []
    for week in (0, 1):
        for os, source, views, likes in [("iOS", "ads", 40, 20 - 10 * week), ("iOS", None, 30, 6), ("Android", "ads", 50 + 5 * week, 10 + week)]:
            at = START + timedelta(days=7 * week, hours=3)
            rows += [(1, 1, "view", at, os, source)] * views + [(1, 1, "like", at, os, source)] * likes
    found = ctr_changes(spark.createDataFrame(rows, FEED_SCHEMA))
    total, change = found.agg(F.sum(F.expr("mix + rate")), F.first("ctr_change")).first()
    assert total == pytest.approx(change, abs=1e-8) and found.count() == 3
    first = found.orderBy(F.desc(F.abs(F.expr("mix + rate")))).first()
    assert (first["os"], first["source"]) == ("iOS", "ads") and abs(first["rate"]) > abs(first["mix"])


def test_points_spread_over_more_tasks_as_their_number_grows(spark):
    table = spark.range(600).selectExpr(
        "id % 3 AS series_id", "timestamp_seconds(id DIV 6 * 900) AS bucket", "double(id DIV 6 % 7 + id % 3) AS value"
    )  # each point twice
    few = points.tasks_for(table)
    tasks = points.tasks_for(table, rows=table.count() // (3 * few))
    assert tasks >= 3 * few
    assert points.clean_points(table, tasks).rdd.getNumPartitions() == tasks
    series = points.clean_points(table).select("series_id", "bucket", "value")
    spread = sliding_moments(series, ["series_id"], partitions=tasks)
    assert spread.rdd.getNumPartitions() == tasks  # ticks are not shuffled again
    assert sorted(map(str, spread.collect())) == sorted(map(str, sliding_moments(series, ["series_id"]).collect()))


def test_tasks_of_a_whole_points_table_hold_a_hundred_thousand_rows(spark):
    rows = 200_000 * spark.sparkContext.defaultParallelism
    assert points.tasks_for(spark.range(rows)) == rows // 100_000
