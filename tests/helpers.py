"""Comparing Spark results with DuckDB reference SQL, and building small inputs."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd
from pyspark.sql import types as T

TABLES = ("feed_actions", "message_actions", "metric_points", "monitors")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _value(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = (v.tz_localize(None) if v.tzinfo else v).to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, float) and v.is_integer() and abs(v) < 2**53:
        return int(v)
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(_value(v) for v in r) for r in df.itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def close(a, b, col: str = "") -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        # A percent rounded to two places may differ by one unit at an exact
        # tie, where two engines' double sums differ in the last bit.
        tol = 0.0100001 if col == "deviation_pct" else 1e-9
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=tol)
    return a == b


def assert_same(spark_df, expected: pd.DataFrame) -> None:
    cols = spark_df.columns
    got = rows(spark_df.toPandas())
    exp = rows(expected[cols])
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    for g, e in zip(got, exp):
        assert all(close(x, y, c) for x, y, c in zip(g, e, cols)), f"{g} != {e}"


def utc(s: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(s).replace(tzinfo=datetime.timezone.utc)


FEED_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("os", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("reciever_id", T.LongType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("os", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)

SERIES_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("bucket", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
    ]
)


def feed_rows(spark, rows_):
    """(user_id, action, time) tuples as a feed table."""
    data = [(u, 1, a, utc(t), "iOS", "ads") for u, a, t in rows_]
    return spark.createDataFrame(data, FEED_SCHEMA)


def message_rows(spark, rows_):
    """(user_id, receiver_id, time) tuples as a message table."""
    data = [(u, r, utc(t), "iOS", "ads") for u, r, t in rows_]
    return spark.createDataFrame(data, MESSAGE_SCHEMA)
