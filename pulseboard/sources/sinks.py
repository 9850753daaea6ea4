"""Idempotent table sinks.

Report tables, alert checks and the outbox are written with dynamic
partition overwrite: a rerun of a run id replaces exactly that run's
partition and leaves every other run untouched, so retries never deliver a
message twice. Reads go through an explicit schema, so partition values such
as ``2026-10-20`` stay strings instead of being inferred as dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet") -> None:
    """Write ``df`` replacing only the partitions it contains."""
    (
        df.write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .save(path)
    )


def run_folder(path: str, **run: str) -> str:
    """The folder of one run in a table partitioned by job and run id, named as Spark names it."""
    def escaped(value: str) -> str:
        return "".join(f"%{ord(c):02X}" if c in "\"#%'*/:=?\\{[]^" or ord(c) < 32 else c for c in value)

    return "/".join([path, *(f"{name}={escaped(value)}" for name, value in run.items())])


def write_run(df: DataFrame, path: str, schema: T.StructType, fmt: str = "parquet", **run: str) -> DataFrame:
    """Replace one run's rows, also by none, and return them as read from its folder alone."""
    own = T.StructType([f for f in schema.fields if f.name not in run])
    folder = run_folder(path, **run)
    df.select(*own.names).write.format(fmt).mode("overwrite").save(folder)
    return with_columns_first(read_table(df.sparkSession, folder, own, fmt), **run).select(*schema.names)


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a written table with its declared schema, in that column order."""
    df = spark.read.format(fmt).schema(schema).load(path)
    return df.select(*[F.col(f.name) for f in schema.fields])


def with_columns_first(df: DataFrame, **literals) -> DataFrame:
    """Prefix ``df`` with literal string columns such as ``job`` and ``run_id``."""
    return df.select(*[F.lit(v).cast("string").alias(k) for k, v in literals.items()], "*")


def written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written as a whole table, in place of an earlier one, and read back."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
