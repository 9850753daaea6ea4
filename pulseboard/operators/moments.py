"""Count, mean and deviation of a sliding window at every tick, from parts that merge.

Time is cut into blocks as long as the window. A window then always consists of the end of
one block and the start of the next. Running moments (count, sum, squared deviations from
the mean) are kept from each block's start and towards its end, so every tick merges two
parts instead of adding up all points of its window. Blocks are also the unit of work: one
long or dense series spreads over many tasks. A block's rows go to that block and the next,
where they meet all that they merge with, so ticks are made last and never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.time import MINUTE_MICROS


def _ticks(after: Column, until: Column, step: int) -> Column:
    """The multiples of ``step`` later than ``after``, up to ``until``."""
    first, last = after - F.pmod(after, F.lit(step)) + step, until - F.pmod(until, F.lit(step))
    return F.when(first <= last, F.sequence(first, last, F.lit(step)))


def _moments(frame, own: Column) -> Column:
    """Running moments of the rows for which ``own`` holds."""
    value = F.when(own, F.col("value"))
    n = F.count(value).over(frame)
    return F.struct(
        F.count_if(own).over(frame).alias("buckets"), n.alias("n"),
        F.coalesce(F.sum(value).over(frame), F.lit(0.0)).alias("total"),
        F.coalesce(F.var_pop(value).over(frame) * n, F.lit(0.0)).alias("squares"),
    )


def sliding_moments(
    series: DataFrame, keys: Sequence[str], bucket_minutes: int = 15, lookback_minutes: int | Column = 1440,
    partitions: int | None = None,
) -> DataFrame:
    """Per series and tick: buckets, n, mean, sample std, and the latest bucket with its value.

    A tick is a multiple of ``bucket_minutes`` whose window ``[tick - lookback, tick)``
    holds a row. ``series`` has ``keys``, bucket and value, with a bucket at most once per
    series; NULL values count in ``buckets`` alone. ``lookback_minutes`` may be a column
    that is the same on all rows of a series. ``partitions`` says over how many tasks the
    blocks are spread; the default is the session's.
    """
    step = bucket_minutes * MINUTE_MICROS
    rows = series.select(
        *keys, F.col("value").cast("double").alias("value"), F.unix_micros("bucket").alias("at"),
        (F.lit(lookback_minutes).cast("long") * MINUTE_MICROS).alias("span"),
    )
    # A row enters the windows of its own block at ``place`` and leaves those of the next there.
    rows = rows.withColumn("newer", F.explode(F.array(F.lit(True), F.lit(False))))
    rows = rows.withColumn("place", F.when(F.col("newer"), F.col("at")).otherwise(F.col("at") + F.col("span")))
    rows = rows.withColumn("block_end", F.expr("place - pmod(place, span) + span"))
    if partitions:
        rows = rows.repartition(partitions, *keys, "block_end")
    block = Window.partitionBy(*keys, "block_end")
    forward, backward = block.orderBy("place", "newer"), block.orderBy(F.desc("place"), F.desc("newer"))
    so_far, to_end = (order.rowsBetween(Window.unboundedPreceding, 0) for order in (forward, backward))
    newer, older, latest = F.col("newer"), ~F.col("newer"), F.struct("at", "value")
    rows = rows.withColumn("leaving", _moments(to_end, older))
    rows = rows.withColumn("last_left", F.first(F.when(older, latest), ignorenulls=True).over(to_end))
    rows = rows.withColumn("entered", _moments(so_far, newer))
    place, end = F.col("place"), F.col("block_end")

    def part(after: Column, until: Column, entered: Column, leaving: Column, last: Column) -> Column:
        return F.struct(
            _ticks(after, until, step).alias("ticks"), entered.alias("a"), leaving.alias("b"), last.alias("last")
        )

    following = F.struct("leaving", "last_left")
    after = F.lead(following).over(forward)
    last_entered = F.last(F.when(newer, latest), ignorenulls=True).over(so_far)
    none = F.struct(*[F.lit(0).cast(t).alias(c) for c, t in (("buckets", "long"), ("n", "long"), ("total", "double"), ("squares", "double"))])
    from_here = part(
        place, F.coalesce(F.lead("place").over(forward), end), F.col("entered"), F.coalesce(after["leaving"], none),
        F.coalesce(last_entered, after["last_left"]),
    )
    first = F.lag("place").over(forward).isNull()
    until_here = part(F.when(first, end - F.col("span")), place, none, F.col("leaving"), F.col("last_left"))
    parts = rows.select(*keys, from_here.alias("from_here"), until_here.alias("until_here"))
    parts = parts.select(*keys, F.inline(F.array("from_here", "until_here"))).where("a.buckets + b.buckets > 0")
    n, apart = F.expr("a.n + b.n"), F.expr("a.total / a.n - b.total / b.n")
    between = F.when(F.expr("a.n > 0 AND b.n > 0"), apart * apart * F.expr("a.n * b.n / (a.n + b.n)")).otherwise(0.0)
    merged = parts.select(
        "ticks", *keys, n.alias("n"), F.expr("a.buckets + b.buckets").alias("buckets"),
        F.when(n > 0, F.expr("(a.total + b.total) / (a.n + b.n)")).alias("mean"),
        F.when(n > 1, F.sqrt((F.expr("a.squares + b.squares") + between) / (n - 1))).alias("std"),
        F.timestamp_micros("last.at").alias("bucket"), F.col("last.value").alias("value"),
    )
    return merged.select(F.explode("ticks").alias("tick"), *[c for c in merged.columns if c != "ticks"]).withColumn(
        "tick", F.timestamp_micros("tick")
    )
