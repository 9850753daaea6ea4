"""Shared users of any two days, and how active users are, from one small summary of each day.

A day's summary holds two sketches. The theta sketch keeps the users whose hashed id lies
below a limit, the same users on every day, so two days can be intersected. It is exact up to
``2 ** LG_USERS`` users. The KLL sketch keeps a sample of the numbers of actions per user,
whose ranks are right within ``RANK_ERROR``; sketches of several days merge without losing that.
Summaries grow with the calendar and not with the users, and never need the raw actions again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.time import utc_date
from pulseboard.operators.audiences import PERIODS

SUMMARY = "product string, date date, users binary, actions binary"
LG_USERS = 14
ACTIONS_K = 1000
RANK_ERROR = 0.005  # of the KLL sketch with this k, for 99 in 100 quantiles


def daily_sketches(events: DataFrame, product: str, lg_users: int = LG_USERS, actions_k: int = ACTIONS_K) -> DataFrame:
    """One row per date with users: sketches of who they are and of how many actions each took.

    Rows without a user or a time are left out. A user's actions are counted first, so a very
    active account is one row per day from there on.
    """
    days = events.where("user_id IS NOT NULL AND time IS NOT NULL").groupBy(utc_date("time").alias("date"), "user_id")
    found = days.agg(F.count("*").alias("n")).groupBy("date").agg(
        F.theta_sketch_agg("user_id", lg_users).alias("users"), F.kll_sketch_agg_bigint("n", actions_k).alias("actions")
    )
    return found.select(F.lit(product).alias("product"), "date", "users", "actions")


def shared_audiences(summaries: DataFrame, days: int = 28, lg_users: int = LG_USERS) -> DataFrame:
    """Users of each day who also came on a later day up to ``days`` after it, to either product.

    Two products on the same day make one row, named in alphabetical order. ``shared_users``
    is off by more than ``error`` in one of twenty rows; days with up to ``2 ** lg_users``
    users have no error. Pairs of days without shared users have a row too.
    """
    own = summaries.select("product", "date", "users", F.theta_sketch_estimate("users").alias("n_users"))
    later = own.select(*(F.col(c).alias(f"later_{c}") for c in own.columns))
    gaps = own.withColumn("later_date", F.explode(F.sequence("date", F.date_add("date", days))))
    pairs = gaps.join(later, "later_date").where("date < later_date OR product < later_product")
    shared = F.theta_sketch_estimate(F.theta_intersection("users", "later_users"))
    # Both sketches keep a user with this chance, so shared users are counted in a sample of it.
    kept = F.least(F.lit(1.0), F.lit(2.0**lg_users) / F.greatest("n_users", "later_n_users"))
    return pairs.select(
        "product", "date", "later_product", "later_date", F.col("n_users").alias("users"),
        F.col("later_n_users").alias("later_users"), shared.alias("shared_users"), kept.alias("kept"),
    ).select(
        "product", "date", "later_product", "later_date", "users", "later_users", "shared_users",
        (2 * F.sqrt(F.greatest("shared_users", F.lit(1)) * (1 - F.col("kept")) / F.col("kept"))).alias("error"),
    )


def activity_quantiles(summaries: DataFrame, ranks: Sequence[float] = (0.5, 0.9, 0.99)) -> DataFrame:
    """How many actions users take on a day they come, over each day, week and month.

    ``user_days`` counts every user once for each of their days. ``p50``, ``p90`` and ``p99``
    are the numbers of actions that this share of user days doesn't exceed, and ``single`` is the
    share of user days with one action only. All are right within ``RANK_ERROR`` of the rank.
    """
    periods = F.array(*[
        F.struct(F.lit(p).alias("period"), F.to_date(F.date_trunc(p, "date")).alias("period_start")) for p in PERIODS
    ])
    merged = summaries.select("product", F.inline(periods), "actions").groupBy("product", "period", "period_start").agg(
        F.kll_merge_agg_bigint("actions").alias("actions")
    )
    return merged.select(
        "product", "period", "period_start", F.kll_sketch_get_n_bigint("actions").alias("user_days"),
        *(F.kll_sketch_get_quantile_bigint("actions", F.lit(r)).alias(f"p{100 * r:.0f}") for r in ranks),
        F.kll_sketch_get_rank_bigint("actions", F.lit(1).cast("long")).alias("single"),
    )


# Reference SQL (DuckDB), from the raw actions, for days whose sketches are exact.

SHARED_AUDIENCES_SQL = """
WITH e AS (
  SELECT DISTINCT 'feed' AS product, user_id, CAST(timezone('UTC', time) AS DATE) AS date
  FROM feed_actions WHERE user_id IS NOT NULL AND time IS NOT NULL
  UNION ALL SELECT DISTINCT 'messenger', user_id, CAST(timezone('UTC', time) AS DATE)
  FROM message_actions WHERE user_id IS NOT NULL AND time IS NOT NULL),
d AS (SELECT product, date, count(*) AS users FROM e GROUP BY ALL),
s AS (
  SELECT a.product, a.date, b.product AS later_product, b.date AS later_date, count(*) AS shared_users
  FROM e a JOIN e b USING (user_id) WHERE b.date BETWEEN a.date AND a.date + 28 GROUP BY ALL)
SELECT a.product, a.date, b.product AS later_product, b.date AS later_date, a.users, b.users AS later_users,
       coalesce(shared_users, 0) AS shared_users, 0.0 AS error
FROM d a JOIN d b ON b.date BETWEEN a.date AND a.date + 28 AND (a.date < b.date OR a.product < b.product)
LEFT JOIN s ON (s.product, s.date, s.later_product, s.later_date) = (a.product, a.date, b.product, b.date)
"""
