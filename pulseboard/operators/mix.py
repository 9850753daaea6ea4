"""Why the click-through rate changed from week to week: another audience, or other habits.

The rate of a week is the mean of its segments' rates, weighted by their share of views. A
change splits exactly into what came from shifted shares (``mix``) and what came from
segments liking more or less (``rate``), segment by segment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.numeric import round_half_even
from pulseboard.functions.time import utc_date
from pulseboard.operators.daily import LIKE, VIEW


def monday(time: str = "time") -> Column:
    """The Monday (UTC) of each timestamp's week."""
    return F.trunc(utc_date(time), "week")


def ctr_changes(feed: DataFrame, by: Sequence[str] = ("os", "source")) -> DataFrame:
    """Per week and segment its part in the change since the week before.

    Both weeks need views. A segment is a combination of ``by`` as stored, NULL included,
    with a view or like in either week. One that has no views in a week is taken to keep
    its rate of the other week, so its coming or going counts as mix.
    """
    counts = (
        feed.select(monday().alias("week"), "action", *by).groupBy("week", *by)
        .agg(F.count_if(F.col("action") == VIEW).alias("v"), F.count_if(F.col("action") == LIKE).alias("l"))
        .where("v > 0 OR l > 0")
    )

    def beside_next_week(rows: DataFrame, *keys: str) -> DataFrame:
        """Counts of each week (v1, l1) with those of the week before (v0, l0)."""
        none = F.lit(0).cast("long")
        pair = F.array(
            F.struct("week", F.col("v").alias("v1"), F.col("l").alias("l1"), none.alias("v0"), none.alias("l0")),
            F.struct(F.date_add("week", 7).alias("week"), none.alias("v1"), none.alias("l1"), F.col("v").alias("v0"), F.col("l").alias("l0")),
        )
        return rows.select(*keys, F.inline(pair)).groupBy("week", *keys).agg(*[F.sum(c).alias(c) for c in ("v1", "l1", "v0", "l0")])

    whole = beside_next_week(counts.groupBy("week").agg(F.sum("v").alias("v"), F.sum("l").alias("l")))
    whole = whole.where("v1 > 0 AND v0 > 0").select(
        "week", F.col("v1").alias("V1"), F.col("v0").alias("V0"), F.expr("l1 / v1").alias("R1"), F.expr("l0 / v0").alias("R0")
    ).toDF("week", "all1", "all0", "ctr1", "ctr0")
    r1 = F.expr("CASE WHEN v1 > 0 THEN l1 / v1 WHEN v0 > 0 THEN l0 / v0 ELSE ctr1 END")
    r0 = F.expr("CASE WHEN v0 > 0 THEN l0 / v0 WHEN v1 > 0 THEN l1 / v1 ELSE ctr0 END")
    usual = (F.col("ctr1") + F.col("ctr0")) / 2
    share = F.expr("v1 / all1 - v0 / all0")
    mix = share * ((r1 + r0) / 2 - usual)
    rate = F.expr("l1 / all1 - l0 / all0") - share * usual - mix
    # One row per week of history, so the join needs no shuffle of the segments.
    return beside_next_week(counts, *by).join(whole, "week").select(
        "week", *by, round_half_even(mix, 9).alias("mix"), round_half_even(rate, 9).alias("rate"),
        round_half_even(F.expr("ctr1 - ctr0"), 9).alias("ctr_change"),
    )


# Reference SQL (DuckDB), from both weeks' counts side by side.

CTR_CHANGES_SQL = """
WITH a AS (
  SELECT CAST(date_trunc('week', timezone('UTC', time)) AS DATE) AS week, os, source,
         count(*) FILTER (WHERE action = 'view') AS v, count(*) FILTER (WHERE action = 'like') AS l
  FROM feed_actions GROUP BY ALL HAVING v + l > 0),
w AS (SELECT week, sum(v) AS v, sum(l) AS l FROM a GROUP BY week HAVING sum(v) > 0),
p AS (
  SELECT n.week, b.week AS last, n.v AS vn, b.v AS vb, n.l / n.v AS rn, b.l / b.v AS rb
  FROM w n JOIN w b ON b.week = n.week - INTERVAL 7 DAY),
g AS (
  SELECT p.*, s.os, s.source, coalesce(n.v, 0) AS v1, coalesce(n.l, 0) AS l1, coalesce(b.v, 0) AS v0, coalesce(b.l, 0) AS l0
  FROM p JOIN (SELECT DISTINCT os, source FROM a) s ON true
  LEFT JOIN a n ON n.week = p.week AND n.os IS NOT DISTINCT FROM s.os AND n.source IS NOT DISTINCT FROM s.source
  LEFT JOIN a b ON b.week = p.last AND b.os IS NOT DISTINCT FROM s.os AND b.source IS NOT DISTINCT FROM s.source
  WHERE n.week IS NOT NULL OR b.week IS NOT NULL),
r AS (
  SELECT *, coalesce(l1 / nullif(v1, 0), l0 / nullif(v0, 0), rn) AS r1, coalesce(l0 / nullif(v0, 0), l1 / nullif(v1, 0), rb) AS r0,
         v1 / vn - v0 / vb AS ds FROM g),
m AS (SELECT *, ds * ((r1 + r0) / 2 - (rn + rb) / 2) AS mix FROM r)
SELECT week, os, source, round_even(mix, 9) AS mix,
       round_even(l1 / vn - l0 / vb - ds * (rn + rb) / 2 - mix, 9) AS rate, round_even(rn - rb, 9) AS ctr_change
FROM m
"""
