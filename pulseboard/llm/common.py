"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from pulseboard.session import fresh_dir


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(spark: SparkSession, df: DataFrame, name: str, *folders: str) -> DataFrame:
    """``df`` written as a table in the session's shared folder and read back.

    ``folders`` are columns of which each value gets its own folder.

    Later steps then start from files that outlive a lost executor.
    """
    path = fresh_dir(spark, name)
    df.write.partitionBy(*folders).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def by_size(texts: list[str], limit: int = 1_000_000) -> Iterator[slice]:
    """Runs of consecutive texts of about ``limit`` characters, one text at least."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))
