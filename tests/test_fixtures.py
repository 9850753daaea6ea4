"""Hand-built inputs for the boundary, three-sigma, rounding and bin rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pulseboard.functions.numeric import round_half_even
from pulseboard.operators import anomaly, buckets, daily, users
from pulseboard.sources.tables import FEED_SPEC, MESSAGE_SPEC, conform
from tests.helpers import SERIES_SCHEMA, assert_same, feed_rows, message_rows, utc

AS_OF = "2024-01-10 10:58:00"

FEED = [
    (1, "view", "2023-12-25 09:00:00"),  # first seen a day before the oldest cohort
    (2, "view", "2023-12-26 00:00:00"),  # oldest cohort
    (2, "view", "2024-01-02 23:59:59"),  # just before the week
    (1, "view", "2024-01-03 00:00:00"),  # first instant of the week; a returning user
    (1, "like", "2024-01-05 12:00:00"),  # a day without views
    (3, "view", "2024-01-08 10:00:00"),
    (3, "like", "2024-01-08 10:01:00"),
    (4, "view", "2024-01-08 11:00:00"),
    (3, "view", "2024-01-09 12:00:00"),
    (3, "view", "2024-01-09 12:00:00"),  # a repeated row counts
    (3, "like", "2024-01-09 12:15:00"),  # on a bucket edge; a bucket without views
    (5, "view", "2024-01-09 23:59:59"),  # last second of the week
    (4, "view", "2024-01-10 00:00:00"),  # today: in retention, not in the week
    (6, "view", "2024-01-10 10:50:00"),  # in the open bucket; new today
    (4, "view", "2024-01-11 09:00:00"),  # after as_of; ignored everywhere
]

MESSAGES = [
    (7, 3, "2024-01-07 09:00:00"),  # a day without feed events
    (3, 4, "2024-01-08 10:00:00"),
    (3, 5, "2024-01-08 10:05:00"),  # same sender, second receiver
    (3, 4, "2024-01-09 12:00:00"),
    (4, 3, "2024-01-09 12:01:00"),
    (7, 3, "2024-01-09 12:14:59"),  # last second of a bucket
]


@pytest.fixture()
def feed(spark):
    return conform(feed_rows(spark, FEED), FEED_SPEC)


@pytest.fixture()
def messages(spark):
    return conform(message_rows(spark, MESSAGES), MESSAGE_SPEC)


def d(s):
    return dt.date.fromisoformat(s)


def t(s):
    return dt.datetime.fromisoformat(s)


def test_feed_daily_week_bounds(feed):
    got = sorted(tuple(r) for r in daily.feed_daily_metrics(feed, AS_OF).collect())
    assert got == [
        (d("2024-01-03"), 1, 1, 0, 0.0),
        (d("2024-01-05"), 1, 0, 1, None),
        (d("2024-01-08"), 2, 2, 1, 0.5),
        (d("2024-01-09"), 2, 3, 1, 1 / 3),
    ]


def test_messenger_daily(messages):
    got = sorted(tuple(r) for r in daily.messenger_daily_metrics(messages, AS_OF).collect())
    assert got == [(d("2024-01-07"), 1, 1, 1), (d("2024-01-08"), 2, 1, 2), (d("2024-01-09"), 3, 3, 2)]


def test_audience_ratio_drops_one_sided_days(feed, messages):
    got = sorted((r.date, r.ratio) for r in daily.audience_ratio(feed, messages, AS_OF).collect())
    assert got == [(d("2024-01-08"), 2.0), (d("2024-01-09"), 0.67)]


def test_retention_uses_all_history_and_today(feed):
    cohorts = users.retention_cohorts(feed, AS_OF)
    got = sorted(
        (r.start_day, r.day_n, r.retention) for r in users.retention_rates(cohorts).collect()
    )
    assert got == [
        (d("2023-12-26"), 0, 1.0),
        (d("2023-12-26"), 7, 1.0),
        (d("2024-01-08"), 0, 1.0),
        (d("2024-01-08"), 1, 0.5),
        (d("2024-01-08"), 2, 0.5),
        (d("2024-01-09"), 0, 1.0),
    ]
    users_ = {(r.start_day, r.day_n): r.users for r in cohorts.collect()}
    assert users_[(d("2024-01-08"), 0)] == 2


def test_retention_matrix_has_all_offsets(feed):
    m = users.retention_matrix(users.retention_rates(users.retention_cohorts(feed, AS_OF)))
    assert m.columns == ["start_day"] + [f"d{n}" for n in range(16)]
    row = {r.start_day: r for r in m.collect()}[d("2024-01-08")]
    assert (row.d0, row.d1, row.d2, row.d3) == (1.0, 0.5, 0.5, None)


def test_feed_buckets_window(feed):
    got = sorted(
        (r.bucket, r.active_users, r.likes, r.views)
        for r in buckets.feed_bucket_metrics(feed, AS_OF).collect()
    )
    assert got == [
        (t("2024-01-09 12:00"), 1, 0, 2),
        (t("2024-01-09 12:15"), 1, 1, 0),
        (t("2024-01-09 23:45"), 1, 0, 1),
        (t("2024-01-10 00:00"), 1, 0, 1),
    ]


def test_messenger_buckets_window(messages):
    got = [tuple(r) for r in buckets.messenger_bucket_metrics(messages, AS_OF).collect()]
    assert got == [(t("2024-01-09 12:00"), 3, 3)]


def test_null_users_count_daily_but_not_intraday(spark):
    # Rows without a user: the daily view count includes them, the intraday one does not.
    feed = conform(
        feed_rows(spark, [(None, "view", "2024-01-09 12:00:00"), (1, "view", "2024-01-09 12:01:00")]),
        FEED_SPEC,
    )
    day = daily.feed_daily_metrics(feed, AS_OF).collect()[0]
    assert (day.dau, day.views) == (1, 2)
    b = buckets.feed_bucket_metrics(feed, AS_OF).collect()[0]
    assert (b.active_users, b.views) == (1, 1)


def test_bucket_of_only_null_users_still_appears(spark):
    feed = conform(feed_rows(spark, [(None, "view", "2024-01-09 12:00:00")]), FEED_SPEC)
    b = buckets.feed_bucket_metrics(feed, AS_OF).collect()
    assert [(r.active_users, r.likes, r.views, r.ctr) for r in b] == [(0, 0, 0, None)]


def test_malformed_actions_are_neither_views_nor_likes(spark):
    # Variants of the action text made up for the test.
    rows = [(1, a, "2024-01-09 12:00:00") for a in ["view", " view", "View", "vіew", "", "LIKE", "like"]]
    day = daily.feed_daily_metrics(conform(feed_rows(spark, rows), FEED_SPEC), AS_OF).collect()[0]
    assert (day.views, day.likes) == (1, 1)


BASE = [95.0, 105.0] * 47 + [100.0]


def _series(spark, values, end="2024-01-10 10:45:00"):
    last = utc(end) - dt.timedelta(minutes=15)
    n = len(values)
    data = [("s", "m", last - dt.timedelta(minutes=15 * (n - 1 - i)), v) for i, v in enumerate(values)]
    return spark.createDataFrame(data, SERIES_SCHEMA)


@pytest.mark.parametrize(
    "values,mean,std,dev,fires",
    [
        (BASE + [116.0], 100.166667, 5.234836, 15.81, True),
        (BASE + [115.5], 100.161458, 5.219142, 15.31, False),
        (BASE + [84.0], 99.833333, 5.234836, -15.86, True),
        ([10.0] * 9 + [1000.0], 109.0, 313.065488, 817.43, False),
        ([10.0] * 10 + [1000.0], 100.0, 298.496231, 900.0, True),
        ([5.0] * 96, 5.0, 0.0, 0.0, False),
        ([5.0], 5.0, None, 0.0, False),
        ([0.0] * 96, 0.0, 0.0, None, False),
        (BASE + [None], 100.0, 5.0, None, False),
    ],
    ids=["above", "inside", "below", "ten-points", "eleven-points", "constant", "single", "zero-mean", "null-latest"],
)
def test_sigma_band(spark, values, mean, std, dev, fires):
    row = anomaly.sigma_check(_series(spark, values), AS_OF).collect()[0]
    assert row.n == len([v for v in values if v is not None])
    assert row.mean == pytest.approx(mean, abs=1e-6)
    assert (row.std is None) if std is None else row.std == pytest.approx(std, abs=1e-6)
    assert row.deviation_pct == (None if dev is None else pytest.approx(dev, abs=1e-9))
    assert row.is_anomaly is fires
    assert row.is_stale is False


def test_stale_latest_bucket(spark):
    row = anomaly.sigma_check(_series(spark, [1.0, 2.0], end="2024-01-10 10:15:00"), AS_OF).collect()[0]
    assert row.is_stale is True


def test_backtest_tick_equals_check_at_that_instant(spark):
    series = _series(spark, BASE + [116.0])
    tick = utc("2024-01-10 10:45:00")
    bt = anomaly.sigma_backtest(series).where(F.col("tick") == F.lit(tick)).drop("tick")
    assert bt.count() == 1
    assert_same(bt, anomaly.sigma_check(series, "2024-01-10 10:45:00").toPandas())


@pytest.mark.parametrize(
    "num,den,places,expected", [(1, 8, 2, 0.12), (23, 40, 2, 0.57), (1, 16, 3, 0.062)]
)
def test_round_half_even(spark, num, den, places, expected):
    got = spark.range(1).select(round_half_even(F.lit(num / den), places).alias("r")).first().r
    assert got == expected


def test_histogram_bins(spark):
    values = [0.0, 1.0, 2.0, 5.0, 10.0, 10.0, None]
    rows = anomaly.metric_histogram(_series(spark, values), AS_OF).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [1, 1, 1, 0, 0, 1, 0, 0, 0, 2]
    assert rows[0].lower == 0.0 and rows[-1].upper == 10.0


def test_histogram_constant_series(spark):
    rows = anomaly.metric_histogram(_series(spark, [1.0, 1.0, 1.0]), AS_OF).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [0, 0, 0, 0, 0, 3, 0, 0, 0, 0]
    assert rows[0].lower == 0.5 and rows[-1].upper == pytest.approx(1.5)


def test_null_users_take_no_part_in_retention(spark):
    # The same activity with and without rows lacking a user.
    base = [(3, "view", "2024-01-08 10:00:00"), (3, "view", "2024-01-09 10:00:00")]
    nulls = [(None, "view", "2024-01-07 10:00:00"), (None, "like", "2024-01-08 11:00:00")]
    a = users.retention_cohorts(conform(feed_rows(spark, base), FEED_SPEC), AS_OF)
    b = users.retention_cohorts(conform(feed_rows(spark, base + nulls), FEED_SPEC), AS_OF)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert sorted((r.start_day, r.day_n, r.users) for r in b.collect()) == [
        (d("2024-01-08"), 0, 1),
        (d("2024-01-08"), 1, 1),
    ]


def _daily_pattern(spark, days, last_value, end="2024-01-10 10:45:00"):
    """A series with a bucket every 15 minutes whose value depends on the time of day."""
    last = utc(end) - dt.timedelta(minutes=15)
    n = days * 96
    rows = []
    for i in range(n):
        b = last - dt.timedelta(minutes=15 * (n - 1 - i))
        slot = (b.hour * 4 + b.minute // 15)
        day = (last - b).days
        rows.append(("s", "m", b, float(100 + slot + (day % 3))))
    rows[-1] = ("s", "m", last, last_value)
    return spark.createDataFrame(rows, SERIES_SCHEMA)


def test_seasonal_check_compares_the_same_slot(spark):
    from pulseboard.operators.selection import seasonal_check

    # The last bucket is 10:30; earlier 10:30 values are 142 + (d % 3) for d = 1..7.
    normal = seasonal_check(_daily_pattern(spark, 8, 143.0), AS_OF).collect()[0]
    assert normal.n == 7 and normal.is_anomaly is False
    spike = seasonal_check(_daily_pattern(spark, 8, 160.0), AS_OF).collect()[0]
    assert spike.is_anomaly is True and spike.bucket == t("2024-01-10 10:30")
    short = seasonal_check(_daily_pattern(spark, 3, 160.0), AS_OF).collect()[0]
    assert short.n == 2 and short.mean is None and short.is_anomaly is False
