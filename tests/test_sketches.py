"""Kept daily sketches against exact counts."""

import os

import numpy as np
from pyspark.sql import functions as F

from pulseboard.operators import sketches
from pulseboard.plans import jobs, on_tables
from tests.helpers import assert_same, duck, feed_rows, message_rows


def visits(spark, days):
    """A feed table in which every (date, users) pair is one action of each user."""
    rows = [(d, F.sequence(F.lit(a), F.lit(b - 1))) for d, a, b in days]
    parts = [spark.range(1).select(F.explode(s).alias("user_id"), F.timestamp_seconds(F.unix_date(F.lit(d).cast("date")) * 86400 + 5).alias("time")) for d, s in rows]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def test_shared_users_of_large_days_are_within_their_error(spark):
    days = [(f"2026-10-{d:02}", 900 * d, 900 * d + 20_000) for d in range(1, 21)]
    got = sketches.shared_audiences(sketches.daily_sketches(visits(spark, days), "feed", lg_users=10), lg_users=10).collect()
    assert len(got) == 20 * 19 // 2
    off = [abs(r.shared_users - max(0, 20_000 - 900 * (r.later_date - r.date).days)) / r.error for r in got]
    assert np.mean(np.array(off) <= 1) > 0.85 and max(off) < 3
    assert all(0 < r.error < 2500 for r in got)


def test_activity_quantiles_are_within_the_rank_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    con = duck(folder)
    got = [r for r in on_tables.user_activity_quantiles_job(spark, folder).collect() if r.product == "feed"]
    assert {r.period for r in got} == {"day", "week", "month"}
    for r in got:
        n = con.execute(
            f"""SELECT count(*) AS n FROM feed_actions WHERE user_id IS NOT NULL
            AND date_trunc('{r.period}', timezone('UTC', time)) = DATE '{r.period_start}'
            GROUP BY user_id, CAST(timezone('UTC', time) AS DATE)"""
        ).df()["n"].to_numpy()
        slack = 2 * sketches.RANK_ERROR
        assert r.user_days == len(n) and abs(r.single - np.mean(n <= 1)) <= slack
        for rank, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert np.mean(n < value) - slack <= rank <= np.mean(n <= value) + slack


def test_days_are_replaced_and_others_kept(spark, scratch):
    feed = feed_rows(spark, [(1, "view", "2026-10-01 10:00"), (2, "view", "2026-10-01 11:00"), (None, "view", "2026-10-01 12:00")])
    later = feed_rows(spark, [(2, "view", "2026-10-02 10:00"), (2, "like", "2026-10-02 10:00"), (3, "view", "2026-10-02 23:59")])
    chats = message_rows(spark, [(1, 5, "2026-10-02 08:00")])
    jobs.keep_daily_sketches(spark, feed, chats.limit(0), scratch)
    for _ in range(2):
        kept = jobs.keep_daily_sketches(spark, later, chats, scratch)
    got = {(r.product, r.date.day, r.later_product, r.later_date.day): r.shared_users for r in sketches.shared_audiences(kept).collect()}
    assert got == {("feed", 1, "feed", 2): 1, ("feed", 1, "messenger", 2): 1, ("feed", 2, "messenger", 2): 0}
    days = {(r.product, r.period_start.day): (r.user_days, r.p50, r.p99, r.single) for r in sketches.activity_quantiles(kept).where("period = 'day'").collect()}
    assert days == {("feed", 1): (2, 1, 1, 1.0), ("feed", 2): (2, 1, 2, 0.5), ("messenger", 2): (1, 1, 1, 1.0)}


def test_shared_users_of_small_days_are_exact(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    assert_same(on_tables.shared_audience_job(spark, folder), duck(folder).execute(sketches.SHARED_AUDIENCES_SQL).df())
