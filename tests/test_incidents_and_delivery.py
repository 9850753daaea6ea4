"""Incidents over several batches, and deliveries to a chat made up for the test."""

import os

import pytest
from pyspark.sql import functions as F

from pulseboard.plans import on_tables
from pulseboard.sources.tables import FEED_SPEC, MESSAGE_SPEC
from pulseboard.streaming.continuous import read_stream
from pulseboard.streaming.delivery import Outbox, deliver
from pulseboard.streaming.incidents import INCIDENTS_SQL, IncidentLog, incident_stream
from tests.helpers import duck, feed_rows, message_rows


def in_utc(found):
    return found.selectExpr("unix_micros(start_time)", "unix_micros(end_time)", "signs", "alerts").collect()


def micros(folder):
    return duck(folder).execute(f"SELECT epoch_us(start_time), epoch_us(end_time), signs, alerts FROM ({INCIDENTS_SQL})").fetchall()


def test_incidents_that_are_over_equal_the_reference(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = {(r[0], r[1], tuple(r[2]), r[3]) for r in in_utc(on_tables.incident_stream_job(spark, folder))}
    assert {(a, z, tuple(signs), alerts) for a, z, signs, alerts in micros(folder)} <= got


def test_incidents_are_the_same_however_the_rows_come_in(spark, data_root, scratch):
    """Half of the rows come first, then the rest with late ones among them; a last run adds nothing."""
    folder = os.path.join(data_root, "odd")
    log = IncidentLog(spark, os.path.join(scratch, "log"))
    for part in (0, 1):
        for name in ("feed_actions", "message_actions"):
            rows = spark.read.parquet(f"{folder}/{name}.parquet")
            late = (F.pmod(F.xxhash64(*rows.columns), F.lit(50)) == 0) | (F.col("time") >= F.lit("2026-10-20").cast("timestamp"))
            rows.where(late if part else ~late).write.mode("append").parquet(os.path.join(scratch, name))
        for _ in range(1 + part):
            streams = [read_stream(spark, os.path.join(scratch, s.name), s) for s in (FEED_SPEC, MESSAGE_SPEC)]
            incident_stream(*streams, log)
    assert sorted(map(str, in_utc(log.incidents()))) == sorted(map(str, in_utc(on_tables.incident_stream_job(spark, folder))))


def test_a_silent_source_is_seen_while_the_other_goes_on(spark, scratch):
    log = IncidentLog(spark, scratch)
    feed = feed_rows(spark, [(1, "view", f"2026-01-05 {h:02d}:{m:02d}:00") for h in range(6) for m in (0, 15, 30, 45)])
    messages = message_rows(spark, [(1, 2, f"2026-01-05 {h:02d}:{m:02d}:00") for h in range(3) for m in (0, 15, 30, 45)])
    rows = feed.select(F.lit("feed").alias("source"), "time", "user_id", "action").unionByName(
        messages.select(F.lit("messenger").alias("source"), "time", "user_id", F.lit(None).cast("string").alias("action"))
    )
    log.take_in(rows, 0)
    found = log.incidents().collect()
    assert [r["signs"] for r in found] == [["messenger/silent"]] and found[0]["alerts"] == 0


class Chat:
    """Takes everything but messages that begin with "no", and counts in files what it took."""

    def __init__(self, path):
        self.path = path

    def holds(self, ids):
        return set(ids) & set(os.listdir(self.path))

    def send(self, message_id, text):
        if not text.startswith("no"):
            with open(os.path.join(self.path, message_id), "a") as file:
                file.write(text)
        return not text.startswith("no")


def test_a_stop_before_noting_sends_nothing_twice(spark, scratch):
    os.makedirs(os.path.join(scratch, "chat"))
    chat, outbox = Chat(os.path.join(scratch, "chat")), Outbox(spark, scratch)
    messages = spark.createDataFrame([("a", "hello"), ("b", "no thanks"), ("c", "bye")], "id string, text string")
    note, outbox.note = outbox.note, lambda replies: 1 / 0
    with pytest.raises(ZeroDivisionError):
        outbox.append(messages.where("id = 'a'").withColumn("attempt", F.lit(1)), "claimed")
        chat.send("a", "hello")
        deliver(messages, outbox, chat, os.path.join(scratch, "replies"))
    outbox.note = note
    for _ in range(2):
        deliver(messages, outbox, chat, os.path.join(scratch, "replies"))
        assert sorted(map(tuple, outbox.states().collect())) == [("a", "sent", 1), ("b", "failed", 3), ("c", "sent", 1)]
    assert open(os.path.join(chat.path, "a")).read() == "hello"
