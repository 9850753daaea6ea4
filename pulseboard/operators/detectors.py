"""Choosing and running the anomaly detector that suits each metric.

Every candidate gives each bucket a band from that bucket and earlier ones:

* ``rolling_24h``: mean and deviation of the last 24 hours, the standard check.
* ``same_time_share``, ``same_time_root``: the mean of the same time of day on the
  seven days before, give or take the series' usual distance from it. That distance is
  pooled over the week before, as a share of the level (ratios, large counts) or of its
  square root (small counts, which scatter more at night). Until there is enough history,
  the standard band applies.

The study counts each candidate's alerts, and how often its band would catch a fall to
half the value or a rise to twice the value. The candidate that catches most wins, among
those that alert no more often than the standard check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.text import fixed_or_na, formatted, utc_minute
from pulseboard.functions.time import DAY_MICROS
from pulseboard.operators import anomaly
from pulseboard.operators.reports import value_text

KEYS = anomaly.DEFAULT_KEYS
WIDTHS = tuple(quarters / 4 for quarters in range(10, 25))
SCALES = {"same_time_share": 1.0, "same_time_root": 0.5}


def candidate_bands(
    series: DataFrame, widths: Sequence[float] = WIDTHS, days: int = 7, least: int = 3, keys: Sequence[str] = KEYS
) -> DataFrame:
    """Each non-null value of each series with the band of every candidate.

    The windows hold the rows of one series and time of day, or of one series and week.
    """
    standard = anomaly.sigma_backtest(series, keys).where("NOT is_stale AND value IS NOT NULL")
    rows = standard.select(*keys, "bucket", "value", "lower", "upper").withColumn("at", F.unix_micros("bucket"))
    week = (-days * DAY_MICROS, -1)
    same_time = Window.partitionBy(*keys, F.pmod("at", F.lit(DAY_MICROS))).orderBy("at").rangeBetween(*week)
    rows = rows.withColumn("level", F.when(F.count("value").over(same_time) >= least, F.avg("value").over(same_time)))
    units = {m: F.when(F.col("level") > 0, F.pow("level", F.lit(power))) for m, power in SCALES.items()}
    away = {m: ((F.col("value") - F.col("level")) / unit) ** 2 for m, unit in units.items()}
    rows = means_before(rows.withColumns(away), list(away), keys, days * DAY_MICROS, least=96)
    options = [_option("rolling_24h", 3.0, F.col("lower"), F.col("upper"))]
    for method, unit in units.items():
        rows = rows.withColumn(method, F.sqrt(method) * unit)
        for k in widths:
            reach = k * F.col(method)
            options.append(_option(
                method, k, F.coalesce(F.col("level") - reach, "lower"), F.coalesce(F.col("level") + reach, "upper")
            ))
    return rows.select(*keys, "bucket", "value", F.explode(F.array(*options)).alias("o")).select(
        *keys, "bucket", "value", "o.*"
    )


def means_before(rows: DataFrame, columns: Sequence[str], keys: Sequence[str], span: int, least: int) -> DataFrame:
    """``rows`` with each of ``columns`` replaced by its mean over the ``span`` before the row's ``at``.

    It is NULL with fewer than ``least`` values. Time is cut into blocks of that span. Each row
    goes to its block and the next, so that running sums from the start and towards the end of a
    block make up every mean, instead of all values of each span.
    """
    both = rows.withColumn("newer", F.explode(F.array(F.lit(True), F.lit(False))))
    both = both.withColumn("place", F.when(F.col("newer"), F.col("at")).otherwise(F.col("at") + span))
    block = Window.partitionBy(*keys, F.expr(f"place - pmod(place, {span})"))
    entered = block.orderBy("place").rangeBetween(Window.unboundedPreceding, -1)
    leaving = block.orderBy(F.desc("place")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    means = {}
    for c in columns:
        a, b = F.when(F.col("newer"), F.col(c)), F.when(~F.col("newer"), F.col(c))
        n = F.count(a).over(entered) + F.count(b).over(leaving)
        total = F.coalesce(F.sum(a).over(entered), F.lit(0.0)) + F.coalesce(F.sum(b).over(leaving), F.lit(0.0))
        means[c] = F.when(n >= least, total / n)
    return both.withColumns(means).where("newer").drop("newer", "place")


def _option(method: str, k: float, lower: Column, upper: Column) -> Column:
    return F.struct(F.lit(method).alias("method"), F.lit(k).alias("k"), lower.alias("lower"), upper.alias("upper"))


def outside(value: Column) -> Column:
    """Whether a value lies outside its band; false without a band."""
    return F.coalesce((value < F.col("lower")) | (value > F.col("upper")), F.lit(False))


def study_detectors(bands: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per series, method and width: alerts and catches over all history, and the choice."""
    value = F.col("value")
    tried = bands.groupBy(*keys, "method", "k").agg(
        F.count(F.lit(1)).alias("buckets"), F.count_if(outside(value)).alias("alerts"),
        (F.count_if(outside(value / 2)) + F.count_if(outside(value * 2))).alias("catches"),
    )
    series = Window.partitionBy(*keys)  # one row per candidate
    allowed = F.max(F.when(F.col("method") == "rolling_24h", F.col("alerts"))).over(series)
    rank = F.struct((F.col("alerts") <= allowed).alias("fits"), "catches", (-F.col("alerts")).alias("calm"), "method", "k")
    return tried.withColumn("rank", rank).withColumn("chosen", F.col("rank") == F.max("rank").over(series)).drop("rank")


def fitted_checks(bands: DataFrame, study: DataFrame) -> DataFrame:
    """Every bucket judged by its series' chosen detector."""
    chosen = study.where("chosen").select(*KEYS, "method", "k")
    return bands.join(chosen, [*KEYS, "method", "k"]).select(
        *KEYS, "bucket", "value", "method", "lower", "upper", outside(F.col("value")).alias("is_anomaly")
    )


def fitted_alert_messages(checks: DataFrame) -> DataFrame:
    """One text per anomaly: metric, value, deviation from the band's middle, and the band."""
    middle = (F.col("lower") + F.col("upper")) / 2
    deviation = F.try_divide(F.col("value") - middle, middle) * 100
    text = F.concat(
        F.col("source"), F.lit(" "), F.col("metric"), F.lit(" is "), value_text(), F.lit(", "),
        F.coalesce(formatted("%+.2f%%", deviation), F.lit("n/a")), F.lit(" from its usual value, at "),
        utc_minute("bucket"), F.lit(" UTC (expected "), fixed_or_na("lower", 3), F.lit(" to "),
        fixed_or_na("upper", 3), F.lit(")."),
    )
    return checks.where("is_anomaly").select(*KEYS, "bucket", "value", deviation.alias("deviation_pct"), text.alias("text"))
