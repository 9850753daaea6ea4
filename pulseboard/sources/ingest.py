"""Ingest raw action files into date-partitioned tables.

The columns of every Parquet file and the types of the whole input are checked before
anything is computed, so a file that lacks a required column, or an unusable type, fails
the job with nothing written. Rows are kept exactly as they arrive, repeats and
dirty values included; the metrics decide what counts. A full load replaces the
event dates present in the input. Files that arrive bit by bit are written with a
``batch`` name: a batch has its own folder and replaces only itself, so late rows
join the earlier ones of their date. Text formats need a declared ``schema``. No shuffle is added before the write: input
files are roughly time-ordered, so each task touches few dates, and a hot
date is written by many tasks in parallel instead of one.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pulseboard.functions.time import utc_date
from pulseboard.sources.sinks import run_folder, write_partitions
from pulseboard.sources.tables import FEED_SPEC, MESSAGE_SPEC, SchemaError, TableSpec, conform, read_source

FEED_TABLE = T.StructType(FEED_SPEC.schema.fields + [T.StructField("event_date", T.DateType(), True)])
MESSAGE_TABLE = T.StructType(
    MESSAGE_SPEC.schema.fields + [T.StructField("event_date", T.DateType(), True)]
)


def check_parquet_files(raw: DataFrame, spec: TableSpec) -> None:
    """Raises ``SchemaError`` if any file of ``raw`` lacks a required column of its own.

    Spark takes the columns of all files from one of them and fills the others with NULL.
    The files' footers are read in tasks, many files each.
    """
    in_folders = {name.split("=")[0] for file in raw.inputFiles() for name in file.split("/")[:-1] if "=" in name}
    required = {c.name: {c.name, *c.source_names} for c in spec.columns if c.required and c.name not in in_folders}

    def lacking(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file in batch["file"]:
                system, path = fs.FileSystem.from_uri(file)
                names = set(pq.read_schema(path, filesystem=system).names)
                missing = [name for name, known in required.items() if not names & known]
                if missing:
                    yield pd.DataFrame({"file": [file], "missing": [", ".join(missing)]})

    files = raw.sparkSession.createDataFrame([(file,) for file in raw.inputFiles()], "file string")
    bad = files.repartition(max(1, len(raw.inputFiles()) // 100)).mapInPandas(lacking, "file string, missing string").first()
    if bad:
        raise SchemaError(f"{spec.name}: {bad['file']} lacks {bad['missing']}")


def _ingest(raw: DataFrame, spec: TableSpec, out: str, fmt: str, batch: str | None, src_fmt: str) -> DataFrame:
    table = conform(raw, spec)
    if src_fmt == "parquet":
        check_parquet_files(raw, spec)
    dated = table.withColumn("event_date", utc_date("time"))
    if batch is None:
        write_partitions(dated, out, ["event_date"], fmt)
    else:
        own = dated.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "static")
        own.partitionBy("event_date").save(run_folder(out, batch=batch))
    return dated


def ingest_feed_actions(
    spark: SparkSession, src: str, out: str, src_fmt: str = "parquet", fmt: str = "parquet",
    schema: T.StructType | None = None, batch: str | None = None, **options,
) -> DataFrame:
    """Validate raw feed files and write them partitioned by ``event_date``."""
    return _ingest(read_source(spark, src, src_fmt, schema, **options), FEED_SPEC, out, fmt, batch, src_fmt)


def ingest_message_actions(
    spark: SparkSession, src: str, out: str, src_fmt: str = "parquet", fmt: str = "parquet",
    schema: T.StructType | None = None, batch: str | None = None, **options,
) -> DataFrame:
    """Validate raw message files, map ``reciever_id`` to ``receiver_id``, write by date."""
    return _ingest(read_source(spark, src, src_fmt, schema, **options), MESSAGE_SPEC, out, fmt, batch, src_fmt)


# Reference SQL (DuckDB): the rows come back unchanged, with their date.

FEED_ACTIONS_INGEST_SQL = """
SELECT user_id, post_id, action, timezone('UTC', time) AS time, os, source,
       CAST(timezone('UTC', time) AS DATE) AS event_date
FROM feed_actions
"""

MESSAGE_ACTIONS_INGEST_SQL = """
SELECT user_id, reciever_id AS receiver_id, timezone('UTC', time) AS time, os, source,
       CAST(timezone('UTC', time) AS DATE) AS event_date
FROM message_actions
"""
