"""Exported feed and message actions from JSON and CSV text files, in one typed table.

Feed actions come as JSON lines, messages as CSV with a header and doubled quotes. Times
are UTC text without a zone. Text comes back unchanged; in CSV, an unquoted empty field is
NULL and a quoted one is empty text. Since a quoted text may hold line breaks, Spark reads
each CSV file in one task, so large exports should come in many files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions.time import utc_date
from pulseboard.sources.sinks import write_partitions
from pulseboard.sources.tables import FEED_SPEC, MESSAGE_SPEC, SchemaError, conform

FEED_EXPORT = "user_id long, post_id long, action string, time timestamp_ntz, os string, source string"
MESSAGE_EXPORT = "user_id long, reciever_id long, time timestamp_ntz, os string, source string"
ACTIONS = (
    "kind string, user_id long, post_id long, receiver_id long, action string, time timestamp, os string, "
    "source string, event_date date"
)
#: ``nullValue`` is no possible text, so that quoted empty text isn't read as NULL.
CSV = {
    "header": True, "multiLine": True, "quote": '"', "escape": '"', "lineSep": "\n", "nullValue": "\0NULL",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "maxCharsPerColumn": -1,
}


def check_files(lines: DataFrame, names: Column, required: Sequence[str]) -> None:
    """Raises ``SchemaError`` if any file has rows but lacks a required column.

    ``names`` gives the columns that a line declares, or NULL.
    """
    found = lines.select("file", names.alias("names")).groupBy("file").agg(
        *[F.coalesce(F.bool_or(F.array_contains("names", c)), F.lit(False)).alias(c) for c in required]
    )
    bad = found.where(" OR ".join(f"NOT {c}" for c in required)).first()
    if bad:
        raise SchemaError(f"{bad['file']} lacks " + ", ".join(c for c in required if not bad[c]))


def read_text_actions(spark: SparkSession, feed: str, messages: str) -> DataFrame:
    """All rows of the exports as one table, after each file's columns are checked."""
    line = F.col("value")
    lines = spark.read.text(feed).select("value", F.col("_metadata.file_path").alias("file"))
    check_files(lines, F.json_object_keys(line), ["user_id", "time", "action"])
    heads = spark.read.text(messages, lineSep="\n").select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
    ).where("start = 0").withColumn("nth", F.monotonically_increasing_id())
    heads = heads.groupBy("file").agg(F.min(F.struct("nth", "value"))["value"].alias("value"))
    header = F.split(F.regexp_replace(line, '[\\uFEFF"\\r]', ""), ",")
    check_files(heads, header, ["user_id", "time", "reciever_id"])
    feed_rows = spark.read.schema(FEED_EXPORT).json(feed, mode="FAILFAST")
    message_rows = spark.read.schema(MESSAGE_EXPORT).options(**CSV).csv(messages, mode="FAILFAST", enforceSchema=False)
    parts = [
        conform(feed_rows, FEED_SPEC).withColumn("kind", F.lit("feed")),
        conform(message_rows, MESSAGE_SPEC).withColumn("kind", F.lit("messenger")),
    ]
    both = parts[0].unionByName(parts[1], allowMissingColumns=True).withColumn("event_date", utc_date("time"))
    return both.select([c.split()[0] for c in ACTIONS.split(", ")])


def ingest_text_actions(spark: SparkSession, feed: str, messages: str, out: str, task_bytes: int = 16_000_000) -> DataFrame:
    """Writes the exports' rows as one table by event date and returns it as read back.

    Each task sorts its rows by date. It reads about ``task_bytes`` of text files, one file at
    least, so that they fit in memory.
    """
    rows, setting = read_text_actions(spark, feed, messages), "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(task_bytes))
    try:
        write_partitions(rows, out, ["event_date"])
    finally:
        spark.conf.set(setting, before)
    return spark.read.schema(ACTIONS).parquet(out)


# Reference SQL (DuckDB): what the two tables hold, row by row.

TEXT_ACTIONS_SQL = """
SELECT 'feed' AS kind, user_id, post_id, NULL AS receiver_id, action, timezone('UTC', time) AS time, os, source,
       CAST(timezone('UTC', time) AS DATE) AS event_date
FROM feed_actions
UNION ALL
SELECT 'messenger', user_id, NULL, reciever_id, NULL, timezone('UTC', time), os, source,
       CAST(timezone('UTC', time) AS DATE)
FROM message_actions
"""
