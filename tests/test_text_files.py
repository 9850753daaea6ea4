"""Text exports come back unchanged, and one bad file stops the load."""

import os

import pytest

from pulseboard.sources.tables import SchemaError
from pulseboard.sources.text_files import ingest_text_actions

FEED = '{"user_id":1,"post_id":2,"action":"view","time":"2026-10-19 23:30:00.123456","os":"","source":null}\n'
HEAD = "user_id,reciever_id,time,os,source\n"
# Made-up texts with quotes, commas and line breaks.
MESSAGES = HEAD + '1,2,2026-10-19 00:30:00," i""OS"", \\ \nx",\n,3,2026-10-20 00:00:00,"",ads \n'


def exports(base, **files):
    for name, text in files.items():
        folder, file = name.split("_")
        os.makedirs(f"{base}/{folder}", exist_ok=True)
        with open(f"{base}/{folder}/{file}.txt", "w", newline="") as f:
            f.write(text)
    return f"{base}/feed", f"{base}/messages", f"{base}/out"


def test_text_comes_back_unchanged_in_any_time_zone(spark, scratch):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = ingest_text_actions(spark, *exports(scratch, feed_a=FEED, messages_a=MESSAGES))
        got = {(r["kind"], r["user_id"]): r for r in rows.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert {key: str(r["event_date"]) for key, r in got.items()} == {
        ("feed", 1): "2026-10-19", ("messenger", 1): "2026-10-19", ("messenger", None): "2026-10-20",
    }
    texts = {key: (r["os"], r["source"]) for key, r in got.items()}
    assert texts == {
        ("feed", 1): ("", None), ("messenger", 1): (' i"OS", \\ \nx', None), ("messenger", None): ("", "ads "),
    }


@pytest.mark.parametrize("bad", [
    {"feed_b": FEED.replace('"action"', '"deed"')}, {"messages_b": MESSAGES.replace("reciever_id", "to")},
])
def test_one_file_without_a_required_column_fails_before_writing(spark, scratch, bad):
    feed, messages, out = exports(scratch, feed_a=FEED, messages_a=MESSAGES, **bad)
    with pytest.raises(SchemaError, match="lacks"):
        ingest_text_actions(spark, feed, messages, out)
    assert not os.path.exists(out)


def test_small_files_are_not_packed_into_large_tasks(spark, scratch):
    many = {f"feed_{i}": FEED for i in range(5 * spark.sparkContext.defaultParallelism)}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    rows = ingest_text_actions(spark, *exports(scratch, **many, messages_a=MESSAGES), task_bytes=1000)
    assert len(rows.where("kind = 'feed'").inputFiles()) >= len(many) and rows.where("kind = 'feed'").count() == len(many)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before
