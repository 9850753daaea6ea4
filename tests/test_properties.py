"""Properties over generated inputs: invariants that hold for any data."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pulseboard.operators import anomaly, daily, users
from pulseboard.sources.tables import FEED_SPEC, MESSAGE_SPEC, conform
from tests.helpers import SERIES_SCHEMA, feed_rows, message_rows

START = dt.datetime(2024, 1, 1)
AS_OF = "2024-01-20 10:58:00"

events = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(1, 12)),
        st.sampled_from(["view", "like", " view", "LIKE", ""]),
        st.integers(0, 19 * 24 * 60),
    ),
    min_size=1,
    max_size=60,
)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _feed(spark, evs):
    rows = [(u, a, (START + dt.timedelta(minutes=m)).isoformat(sep=" ")) for u, a, m in evs]
    return conform(feed_rows(spark, rows), FEED_SPEC)


@SETTINGS
@given(evs=events)
def test_retention_day0_is_one_and_rates_in_range(spark, evs):
    rates = users.retention_rates(users.retention_cohorts(_feed(spark, evs), AS_OF)).collect()
    for r in rates:
        assert 0 < r.retention <= 1
        if r.day_n == 0:
            assert r.retention == 1.0


@SETTINGS
@given(evs=events, parts=st.integers(1, 7))
def test_results_do_not_depend_on_partitioning(spark, evs, parts):
    feed = _feed(spark, evs)
    shuffled = feed.repartition(parts)
    for fn in (daily.feed_daily_history, users.first_seen_users, users.new_users_daily):
        assert sorted(map(tuple, fn(feed).collect())) == sorted(map(tuple, fn(shuffled).collect()))


@SETTINGS
@given(
    msgs=st.lists(
        st.tuples(st.one_of(st.none(), st.integers(1, 9)), st.one_of(st.none(), st.integers(1, 9)),
                  st.integers(0, 10 * 24 * 60)),
        min_size=1, max_size=40,
    )
)
def test_senders_never_exceed_messages(spark, msgs):
    rows = [(u, r, (START + dt.timedelta(minutes=m)).isoformat(sep=" ")) for u, r, m in msgs]
    m = conform(message_rows(spark, rows), MESSAGE_SPEC)
    for r in daily.messenger_daily_history(m).collect():
        assert r.senders <= r.messages_sent


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False)), min_size=1, max_size=96))
def test_histogram_counts_sum_to_n(spark, values):
    end = dt.datetime(2024, 1, 20, 10, 30, tzinfo=dt.timezone.utc)
    data = [("s", "m", end - dt.timedelta(minutes=15 * i), v) for i, v in enumerate(values)]
    series = spark.createDataFrame(data, SERIES_SCHEMA)
    hist = anomaly.metric_histogram(series, AS_OF)
    n = len([v for v in values if v is not None])
    total = hist.agg(F.sum("count")).first()[0]
    assert (total or 0) == n
    assert hist.count() == (10 if n else 0)
