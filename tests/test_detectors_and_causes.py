"""Fitted detectors on a cyclic series, and the digests and causes of alerts."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from pulseboard.operators import detectors
from pulseboard.plans import on_tables
from tests.helpers import SERIES_SCHEMA, utc


def test_a_cyclic_series_gets_a_detector_that_catches_more(spark):
    start, burst = utc("2026-09-01 00:00:00"), 12 * 96 + 20
    rows = []
    for i in range(15 * 96):  # made-up activity with a daily cycle, some noise and one burst
        value = (1000 + 800 * math.sin(2 * math.pi * i / 96)) * (1 + 0.03 * math.sin(i * i))
        rows.append(("feed", "views", start + dt.timedelta(minutes=15 * i), value * (3 if i == burst else 1)))
    bands = detectors.candidate_bands(spark.createDataFrame(rows, SERIES_SCHEMA))
    study = detectors.study_detectors(bands)
    chosen = study.where("chosen").collect()
    standard = study.where("method = 'rolling_24h'").first()
    assert len(chosen) == 1 and chosen[0]["method"].startswith("same_time")
    assert chosen[0]["alerts"] <= standard["alerts"] and chosen[0]["catches"] > standard["catches"]
    checks = detectors.fitted_checks(bands, study)
    assert checks.count() == len(rows)
    fired = detectors.fitted_alert_messages(checks).collect()
    assert rows[burst][2].replace(tzinfo=None) in [r["bucket"] for r in fired]
    assert all(r["text"].startswith("feed views is ") for r in fired)


def test_digest_has_one_line_for_each_fired_series(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    fired = {}
    for r in on_tables.sigma_backtest(spark, folder).where("is_anomaly").collect():
        fired.setdefault(r["tick"], []).append(f"{r['source']}/{r['metric']}")
    digests = on_tables.alert_digest(spark, folder).collect()
    assert {r["tick"]: r["fired"] for r in digests} == {tick: sorted(names) for tick, names in fired.items()}
    assert all(len(r["text"].split("\n")) == len(r["fired"]) for r in digests)


def test_causes_add_up_to_the_alert(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    causes = on_tables.alert_causes_job(spark, folder).where(F.col("metric").isin("views", "likes", "messages_sent"))
    sums = causes.groupBy("tick", "source", "metric").agg(F.sum("value").alias("now"), F.sum("usual").alias("usual"))
    alerts = on_tables.sigma_backtest(spark, folder).where("is_anomaly AND NOT is_stale")
    both = alerts.join(sums, ["tick", "source", "metric"]).collect()
    assert both
    assert all(math.isclose(r["value"], r["now"]) and math.isclose(r["mean"], r["usual"]) for r in both)


def test_every_series_gets_one_detector_no_noisier_than_the_standard_band(spark, data_root):
    study = on_tables.anomaly_method_selection(spark, os.path.join(data_root, "sf0.001")).toPandas()
    for series, tried in study.groupby("series"):
        chosen, standard = tried[tried["chosen"]], tried[tried["method"] == "rolling_24h"]
        assert len(chosen) == len(standard) == 1, series
        assert chosen["alerts"].item() <= standard["alerts"].item() and chosen["catches"].item() >= standard["catches"].item()
    assert "feed/views" in set(study["series"]) and study["series"].str.startswith("points/").any()


def test_fitted_alerts_catch_no_less_than_the_standard_band(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    fitted = on_tables.fitted_alert_job(spark, folder)
    standard = on_tables.sigma_backtest(spark, folder).where("NOT is_stale AND value IS NOT NULL")

    def counts(bands):
        def outside(value):
            return F.count_if(F.coalesce(F.expr(f"{value} < lower OR {value} > upper"), F.lit(False)))

        found = bands.groupBy("source", "metric").agg(outside("value"), outside("value / 2") + outside("value * 2"), F.count("value"))
        return {(r[0], r[1]): tuple(r[2:]) for r in found.collect()}

    own, usual = counts(fitted), counts(standard)
    assert own.keys() == usual.keys()
    for key, (alerts, catches, values) in own.items():
        assert alerts <= usual[key][0] and catches >= usual[key][1] and values == usual[key][2], key


def test_outbox_holds_each_run_once(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    outbox = on_tables.outbox_write(spark, folder)
    expected = {("2026-10-19 19:15", r["source"], r["metric"]) for r in on_tables.alert_messages(spark, folder).collect()}
    later = on_tables.alert_messages(spark, folder, on_tables.LATER_ALERT_AS_OF).collect()
    expected |= {("2026-10-24 14:00", r["source"], r["metric"]) for r in later}
    got = [(r["run_id"], r["source"], r["metric"]) for r in outbox.collect()]
    assert len(got) == len(set(got)) and {g[1:] for g in got} == {e[1:] for e in expected} and len(got) == len(expected)


def test_means_before_equal_those_of_all_values_in_the_span(spark):
    values = [(s, at, None if at % 5 == 0 else float(at * at % 17)) for s in (1, 2) for at in range(s, 60, s + 1)]
    rows = spark.createDataFrame(values, "series int, at long, x double")
    got = detectors.means_before(rows, ["x"], ["series"], span=10, least=3)
    for series, at, mean in got.select("series", "at", "x").collect():
        known = [x for s, a, x in values if s == series and at - 10 <= a < at and x is not None]
        assert mean == (pytest.approx(sum(known) / len(known)) if len(known) >= 3 else None)
    assert got.count() == len(values)
