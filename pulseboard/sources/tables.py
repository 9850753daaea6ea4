"""Declared input schemas and loaders for the four product tables.

Each table has a spec: its columns, the Spark type each is conformed to, the
source types accepted for it, and which columns are required. A column that
the caller declares to be the UTC date of ``time`` (``event_date`` in what the
ingest jobs write) is kept, so period filters can prune partitions. ``conform``
checks a DataFrame against a spec once, at the source, and returns it with
canonical names and types, so every operator downstream can address columns
by name. It only reads the schema, so a bad input fails before any job runs.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard.functions.time import PARTITION_DATE

INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
NUMERIC = INTEGRAL + (T.FloatType, T.DoubleType, T.DecimalType)
TEXT = (T.StringType, T.CharType, T.VarcharType)
INSTANT = (T.TimestampType, T.TimestampNTZType)


class SchemaError(ValueError):
    """An input lacks a required column or has one of an unusable type."""


@dataclass(frozen=True)
class Column:
    name: str
    spark_type: T.DataType
    accepted: tuple
    required: bool = False
    source_names: tuple = ()


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple = field(default_factory=tuple)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.spark_type, True) for c in self.columns])


FEED_SPEC = TableSpec(
    "feed_actions",
    (
        Column("user_id", T.LongType(), INTEGRAL, required=True),
        Column("post_id", T.LongType(), INTEGRAL),
        Column("action", T.StringType(), TEXT, required=True),
        Column("time", T.TimestampType(), INSTANT, required=True),
        Column("os", T.StringType(), TEXT),
        Column("source", T.StringType(), TEXT),
    ),
)

# The message source spells the recipient column "reciever_id"; the library
# calls it receiver_id and accepts either spelling on input.
MESSAGE_SPEC = TableSpec(
    "message_actions",
    (
        Column("user_id", T.LongType(), INTEGRAL, required=True),
        Column("receiver_id", T.LongType(), INTEGRAL, required=True, source_names=("reciever_id",)),
        Column("time", T.TimestampType(), INSTANT, required=True),
        Column("os", T.StringType(), TEXT),
        Column("source", T.StringType(), TEXT),
    ),
)

POINT_SPEC = TableSpec(
    "metric_points",
    (
        Column("series_id", T.LongType(), INTEGRAL, required=True),
        Column("source", T.StringType(), TEXT, required=True),
        Column("metric", T.StringType(), TEXT, required=True),
        Column("segment", T.StringType(), TEXT),
        Column("bucket", T.TimestampType(), INSTANT, required=True),
        Column("value", T.DoubleType(), NUMERIC, required=True),
    ),
)

MONITOR_SPEC = TableSpec(
    "monitors",
    (
        Column("monitor_id", T.LongType(), INTEGRAL, required=True),
        Column("source", T.StringType(), TEXT, required=True),
        Column("metric", T.StringType(), TEXT, required=True),
        Column("label", T.StringType(), TEXT, required=True),
        Column("k", T.DoubleType(), NUMERIC, required=True),
        Column("lookback_minutes", T.LongType(), INTEGRAL, required=True),
        Column("link", T.StringType(), TEXT),
    ),
)


def utc_instant(name: str, kind: T.DataType) -> F.Column:
    """A time column as an instant; times without a zone are UTC in any session."""
    if isinstance(kind, T.TimestampNTZType):
        return F.concat(F.col(f"`{name}`").cast("string"), F.lit("Z")).cast("timestamp")
    return F.col(f"`{name}`")


def conform(df: DataFrame, spec: TableSpec, utc_date: str | None = None) -> DataFrame:
    """Check ``df`` against ``spec`` and project it to the canonical schema.

    Raises ``SchemaError`` when a required column is missing or a present
    column has a type outside the accepted set. Optional columns that are
    absent become typed NULL columns. ``utc_date`` declares a column that holds
    the UTC date of ``time``. Only the schema is inspected.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    exprs = []
    for col in spec.columns:
        names = (col.name,) + col.source_names
        found = next((n for n in names if n in fields), None)
        if found is None:
            if col.required:
                problems.append(f"missing required column {col.name!r}")
            exprs.append(F.lit(None).cast(col.spark_type).alias(col.name))
            continue
        if not isinstance(fields[found], col.accepted):
            problems.append(
                f"column {found!r} has type {fields[found].simpleString()}, "
                f"expected {col.spark_type.simpleString()}"
            )
            continue
        exprs.append(utc_instant(found, fields[found]).cast(col.spark_type).alias(col.name))
    for name in {utc_date, PARTITION_DATE} & fields.keys():
        exprs.append(F.col(f"`{name}`").cast("date").alias(PARTITION_DATE))
    if problems:
        raise SchemaError(f"{spec.name}: " + "; ".join(problems))
    return df.select(*exprs)


def read_source(
    spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | None = None, **options
) -> DataFrame:
    """Read a table from a path or a catalog name.

    ``fmt="table"`` reads a catalog table by name; any other format goes
    through ``spark.read.format(fmt)`` with the given options (for example
    ``fmt="jdbc"`` with ``url`` and ``dbtable``). Text formats such as CSV
    and JSON carry no types, so pass ``schema`` (for example a spec's
    ``schema``) instead of inferring one.
    """
    if fmt == "table":
        return spark.table(path)
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load() if fmt == "jdbc" else reader.load(path)


def load_feed(
    spark: SparkSession, path: str, fmt: str = "parquet", schema=None, utc_date: str | None = None, **options
) -> DataFrame:
    return conform(read_source(spark, path, fmt, schema, **options), FEED_SPEC, utc_date)


def load_messages(
    spark: SparkSession, path: str, fmt: str = "parquet", schema=None, utc_date: str | None = None, **options
) -> DataFrame:
    return conform(read_source(spark, path, fmt, schema, **options), MESSAGE_SPEC, utc_date)


def load_points(spark: SparkSession, path: str, fmt: str = "parquet", schema=None, **options) -> DataFrame:
    return conform(read_source(spark, path, fmt, schema, **options), POINT_SPEC)


def load_monitors(spark: SparkSession, path: str, fmt: str = "parquet", schema=None, **options) -> DataFrame:
    return conform(read_source(spark, path, fmt, schema, **options), MONITOR_SPEC)


@dataclass
class Tables:
    """The product tables of one folder, loaded lazily.

    Each table is ``<folder>/<name>.parquet`` (a file or a folder of files,
    possibly partitioned by date) unless ``paths`` names another location for
    it. ``utc_date`` names the column of the action tables that holds the UTC date
    of ``time``, if they have one.
    """

    spark: SparkSession
    folder: str
    paths: dict = field(default_factory=dict)
    utc_date: str | None = None

    def path(self, name: str) -> str:
        return self.paths.get(name) or os.path.join(self.folder, f"{name}.parquet")

    def feed(self) -> DataFrame:
        return load_feed(self.spark, self.path("feed_actions"), utc_date=self.utc_date)

    def messages(self) -> DataFrame:
        return load_messages(self.spark, self.path("message_actions"), utc_date=self.utc_date)

    def points(self) -> DataFrame:
        return load_points(self.spark, self.path("metric_points"))

    def monitors(self) -> DataFrame:
        return load_monitors(self.spark, self.path("monitors"))
