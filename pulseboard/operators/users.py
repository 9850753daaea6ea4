"""Per-user activity: first-seen dates, cohort retention and new users.

Everything here starts from one aggregate: the set of active dates of each
user (``collect_set`` with a map-side partial stage, one shuffle keyed by
user). A set holds at most one entry per calendar day of history, so its size
is bounded by the span of the table, not by how many events a user has; a
bot with millions of events still carries one short array. ``array_min``
gives the first-seen day, and ``explode`` turns the sets back into
(user, day) rows for the cohort counts. This reads the events once instead
of joining two separate scans.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.numeric import safe_ratio
from pulseboard.functions.text import whole_percent
from pulseboard.functions.time import in_period, instant, utc_date
from pulseboard.operators.daily import LIKE, VIEW
from pulseboard.operators.periods import report_day


def user_day_sets(feed: DataFrame) -> DataFrame:
    """``(user_id, days, start_day)``: each user's active dates and first date."""
    return (
        feed.where(F.col("user_id").isNotNull())
        .select("user_id", utc_date("time").alias("date"))
        .distinct()  # a hash aggregate collapses the events before days are collected
        .groupBy("user_id")
        .agg(F.collect_list("date").alias("days"))
        .withColumn("start_day", F.array_min("days"))
    )


def _cohort_days(sets: DataFrame) -> DataFrame:
    return sets.select("start_day", F.explode("days").alias("day")).withColumn(
        "day_n", F.datediff("day", "start_day").cast("long")
    )


def retention_cohorts(feed: DataFrame, as_of, cohorts: int = 15) -> DataFrame:
    """Active users of each recent first-seen cohort on each later day.

    First-seen uses all history before ``as_of``; cohorts are start days
    ``D - cohorts`` to ``D - 1``; activity on the partial day ``D`` counts.
    """
    d = report_day(as_of)
    sets = user_day_sets(in_period(feed, None, instant(as_of)))
    recent = sets.where(
        (F.col("start_day") >= F.date_sub(F.lit(d), cohorts)) & (F.col("start_day") < F.lit(d))
    )
    return (
        _cohort_days(recent)
        .groupBy("start_day", "day", "day_n")
        .agg(F.count(F.lit(1)).alias("users"))
        .select("start_day", "day", "day_n", "users")
    )


def _with_day0(cohort_counts: DataFrame, name: str) -> DataFrame:
    by_cohort = Window.partitionBy("start_day")
    return cohort_counts.withColumn(
        name, F.max(F.when(F.col("day_n") == 0, F.col("users"))).over(by_cohort)
    )


def retention_rates(cohorts: DataFrame) -> DataFrame:
    """Share of each cohort active on day n, with a whole-percent label.

    The window is partitioned by cohort; each partition holds at most one row
    per day offset.
    """
    return (
        _with_day0(cohorts, "cohort_size")
        .withColumn("retention", safe_ratio("users", "cohort_size"))
        .select("start_day", "day_n", "retention", whole_percent("retention").alias("label"))
    )


def retention_matrix(rates: DataFrame, max_offset: int = 15) -> DataFrame:
    """Cohorts by day offset: one row per cohort, columns ``d0 .. d{max_offset}``.

    The offsets are passed to ``pivot`` explicitly, so no job is spent
    discovering them and every column exists; missing cells are NULL.
    """
    offsets = list(range(max_offset + 1))
    wide = rates.groupBy("start_day").pivot("day_n", offsets).agg(F.first("retention"))
    return wide.select(
        "start_day", *[F.col(str(n)).cast("double").alias(f"d{n}") for n in offsets]
    )


def retention_all_cohorts(feed: DataFrame) -> DataFrame:
    """Retention of every first-seen cohort on every later day, whole history."""
    counts = (
        _cohort_days(user_day_sets(feed))
        .groupBy("start_day", "day_n")
        .agg(F.count(F.lit(1)).alias("users"))
    )
    return (
        _with_day0(counts, "cohort_size")
        .withColumn("retention", safe_ratio("users", "cohort_size"))
        .select("start_day", "day_n", "users", "cohort_size", "retention")
    )


def first_seen_users(feed: DataFrame) -> DataFrame:
    """Per user: first and last active date, active days and action count."""
    return (
        feed.where(F.col("user_id").isNotNull())
        .select("user_id", utc_date("time").alias("date"))
        .groupBy("user_id")
        .agg(
            F.min("date").alias("first_day"),
            F.max("date").alias("last_day"),
            F.count_distinct("date").alias("active_days"),
            F.count(F.lit(1)).alias("actions"),
        )
    )


def new_users_daily(feed: DataFrame) -> DataFrame:
    """Per date: active users, how many were new that day and how many returned."""
    days = user_day_sets(feed).select("start_day", F.explode("days").alias("date"))
    return (
        days.groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("active_users"),
            F.count_if(F.col("date") == F.col("start_day")).alias("new_users"),
        )
        .withColumn("returning_users", F.col("active_users") - F.col("new_users"))
    )


def user_active_days(feed: DataFrame) -> DataFrame:
    """One row per (user, date) with all actions, views and likes counted."""
    return (
        feed.where(F.col("user_id").isNotNull())
        .select("user_id", utc_date("time").alias("date"), "action")
        .groupBy("user_id", "date")
        .agg(
            F.count(F.lit(1)).alias("actions"),
            F.count_if(F.col("action") == VIEW).alias("views"),
            F.count_if(F.col("action") == LIKE).alias("likes"),
        )
    )


def stickiness_daily(feed: DataFrame, days: int = 7) -> DataFrame:
    """Per date: DAU, users active in the trailing ``days`` days, and their ratio.

    Each distinct (user, date) is copied to the ``days`` dates whose
    trailing window holds it, then counted per date once per user: a fixed
    fan-out of ``days`` copies instead of a sliding distinct count, with
    every shuffle keyed by (date, user). Only dates with feed rows appear;
    near the start of the table the window holds fewer days.
    """
    user_days = (
        feed.where(F.col("user_id").isNotNull())
        .select("user_id", utc_date("time").alias("date"))
        .distinct()
    )
    dau = user_days.groupBy("date").agg(F.count(F.lit(1)).alias("dau"))
    covered = user_days.select(
        "user_id", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("k"), "date"
    ).select("user_id", F.date_add("date", F.col("k")).alias("date"))
    wau = covered.distinct().groupBy("date").agg(F.count(F.lit(1)).alias("wau"))
    return (
        dau.join(wau, "date", "inner")
        .withColumn("stickiness", safe_ratio("dau", "wau"))
        .select("date", "dau", "wau", "stickiness")
    )


def first_seen(feed: DataFrame) -> DataFrame:
    """``(user_id, first_day)``: each user's earliest active date in ``feed``."""
    return (
        feed.where(F.col("user_id").isNotNull())
        .select("user_id", utc_date("time").alias("date"))
        .groupBy("user_id")
        .agg(F.min("date").alias("first_day"))
    )


def extend_first_seen(previous: DataFrame, recent_feed: DataFrame) -> DataFrame:
    """A first-seen table updated with newer events.

    ``previous`` is an earlier ``(user_id, first_day)`` table and
    ``recent_feed`` the events since (re-read a few days back to take in late
    rows). Taking the minimum is idempotent, so overlapping periods are safe.
    The work is one aggregate over the user table and the recent events,
    never over all history.
    """
    return (
        previous.select("user_id", "first_day")
        .unionByName(first_seen(recent_feed))
        .groupBy("user_id")
        .agg(F.min("first_day").alias("first_day"))
    )


def retention_cohorts_from_first_seen(
    first_seen_table: DataFrame, feed: DataFrame, as_of, cohorts: int = 15
) -> DataFrame:
    """``retention_cohorts`` from a maintained first-seen table.

    Equal to ``retention_cohorts`` when ``first_seen_table`` covers every
    event before ``D``; events are read only from ``D - cohorts`` to
    ``as_of``. Cohort users (first seen in the last ``cohorts`` days) are
    joined to the distinct (user, day) rows of that period on the user.
    """
    d = report_day(as_of)
    start = datetime.combine(d - timedelta(days=cohorts), datetime.min.time(), timezone.utc)
    recent = first_seen_table.where(
        (F.col("first_day") >= F.date_sub(F.lit(d), cohorts)) & (F.col("first_day") < F.lit(d))
    ).select("user_id", F.col("first_day").alias("start_day"))
    active = (
        in_period(feed, start, instant(as_of))
        .where(F.col("user_id").isNotNull())
        .select("user_id", utc_date("time").alias("day"))
        .distinct()
    )
    return (
        recent.join(active, "user_id", "inner")
        .groupBy("start_day", "day")
        .agg(F.count(F.lit(1)).alias("users"))
        .select("start_day", "day", F.datediff("day", "start_day").cast("long").alias("day_n"), "users")
    )


# Reference SQL (DuckDB), written in join form: first-seen dates from one
# scan, active days from another, joined on the user.

RETENTION_COHORTS_SQL = """
WITH events AS (
  SELECT user_id, CAST(timezone('UTC', time) AS DATE) AS day
  FROM feed_actions
  WHERE user_id IS NOT NULL AND timezone('UTC', time) < TIMESTAMP '{as_of}'),
first_seen AS (
  SELECT user_id, min(day) AS start_day FROM events GROUP BY user_id
  HAVING min(day) >= CAST(TIMESTAMP '{as_of}' AS DATE) - INTERVAL 15 DAY
     AND min(day) < CAST(TIMESTAMP '{as_of}' AS DATE)),
active AS (SELECT DISTINCT user_id, day FROM events)
SELECT CAST(start_day AS DATE) AS start_day, day,
       CAST(datediff('day', start_day, day) AS BIGINT) AS day_n,
       count(*) AS users
FROM first_seen JOIN active USING (user_id)
GROUP BY 1, 2, 3
"""

RETENTION_RATES_SQL = f"""
WITH c AS ({RETENTION_COHORTS_SQL})
SELECT c.start_day, c.day_n,
       CAST(c.users AS DOUBLE) / z.users AS retention,
       CAST(CAST(round_even(CAST(c.users AS DOUBLE) / z.users * 100, 0) AS BIGINT) AS VARCHAR) || '%' AS label
FROM c JOIN c AS z ON z.start_day = c.start_day AND z.day_n = 0
"""

RETENTION_MATRIX_SQL = f"""
WITH r AS ({RETENTION_RATES_SQL})
SELECT start_day,
""" + ",\n".join(
    f"       max(retention) FILTER (WHERE day_n = {n}) AS d{n}" for n in range(16)
) + """
FROM r GROUP BY start_day
"""

RETENTION_ALL_COHORTS_SQL = """
WITH events AS (
  SELECT user_id, CAST(timezone('UTC', time) AS DATE) AS day
  FROM feed_actions WHERE user_id IS NOT NULL),
first_seen AS (SELECT user_id, min(day) AS start_day FROM events GROUP BY user_id),
active AS (SELECT DISTINCT user_id, day FROM events),
cells AS (
  SELECT start_day, CAST(datediff('day', start_day, day) AS BIGINT) AS day_n, count(*) AS users
  FROM first_seen JOIN active USING (user_id) GROUP BY 1, 2),
sizes AS (SELECT start_day, count(*) AS cohort_size FROM first_seen GROUP BY 1)
SELECT start_day, day_n, users, cohort_size, CAST(users AS DOUBLE) / cohort_size AS retention
FROM cells JOIN sizes USING (start_day)
"""

FIRST_SEEN_USERS_SQL = """
SELECT user_id,
       min(CAST(timezone('UTC', time) AS DATE)) AS first_day,
       max(CAST(timezone('UTC', time) AS DATE)) AS last_day,
       count(DISTINCT CAST(timezone('UTC', time) AS DATE)) AS active_days,
       count(*) AS actions
FROM feed_actions WHERE user_id IS NOT NULL
GROUP BY user_id
"""

NEW_USERS_DAILY_SQL = """
WITH events AS (
  SELECT DISTINCT user_id, CAST(timezone('UTC', time) AS DATE) AS date
  FROM feed_actions WHERE user_id IS NOT NULL),
first_seen AS (SELECT user_id, min(date) AS first_day FROM events GROUP BY user_id)
SELECT date, count(*) AS active_users,
       count(*) FILTER (WHERE date = first_day) AS new_users,
       count(*) FILTER (WHERE date <> first_day) AS returning_users
FROM events JOIN first_seen USING (user_id)
GROUP BY date
"""

USER_ACTIVE_DAYS_SQL = """
SELECT user_id, CAST(timezone('UTC', time) AS DATE) AS date,
       count(*) AS actions,
       count(*) FILTER (WHERE action = 'view') AS views,
       count(*) FILTER (WHERE action = 'like') AS likes
FROM feed_actions WHERE user_id IS NOT NULL
GROUP BY 1, 2
"""

STICKINESS_DAILY_SQL = """
WITH ud AS (
  SELECT DISTINCT user_id, CAST(timezone('UTC', time) AS DATE) AS date
  FROM feed_actions WHERE user_id IS NOT NULL),
days AS (SELECT DISTINCT date FROM ud)
SELECT d.date,
       (SELECT count(*) FROM ud WHERE ud.date = d.date) AS dau,
       (SELECT count(DISTINCT user_id) FROM ud
         WHERE ud.date > d.date - INTERVAL 7 DAY AND ud.date <= d.date) AS wau,
       CAST((SELECT count(*) FROM ud WHERE ud.date = d.date) AS DOUBLE)
         / (SELECT count(DISTINCT user_id) FROM ud
             WHERE ud.date > d.date - INTERVAL 7 DAY AND ud.date <= d.date) AS stickiness
FROM days d
"""
