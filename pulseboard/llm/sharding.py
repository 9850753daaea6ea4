"""Shards along a Hilbert curve, so that each shard covers few values of each column.

Every dimension is cut at its quantiles into equally full steps, the steps are the
coordinates of a cell, and the curve visits the cells so that neighbours on it are
neighbours in space. Runs of the curve become shards, whose files then have narrow
minimum and maximum values in all dimensions at once.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.llm.common import written


def text_quantiles(spark: SparkSession, rows: DataFrame, name: str, steps: int) -> list[str]:
    """The values at which a text column passes each of its ``steps`` equal shares of rows.

    Whole values are compared. A row stands for each distinct value, however frequent.
    """
    values = rows.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("value")).agg(F.count("*").alias("n"))
    values = written(spark, values.repartitionByRange("value").withColumn("run", F.spark_partition_id()), "text-values")
    before = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = values.groupBy("run").agg(F.sum("n").alias("own")).select(
        "run", F.coalesce(F.sum("own").over(before), F.lit(0)).alias("before"), F.sum("own").over(Window.partitionBy()).alias("total")
    )
    reached = F.col("before") + F.sum("n").over(Window.partitionBy("run").orderBy("value"))
    passing = values.join(F.broadcast(runs), "run").withColumn("reached", reached)
    passing = passing.where(F.expr(f"reached * {steps} div total > (reached - n) * {steps} div total"))
    return [r["value"] for r in passing.select("value").collect()]  # at most one for each step


def with_hilbert_index(df: DataFrame, coordinates: list[Column], bits: int) -> DataFrame:
    """Adds ``curve``, the place on the curve of a cell with coordinates of ``bits`` bits each."""
    n, zero = len(coordinates), F.lit(0).cast("long")

    def steps(levels: range) -> Column:
        """Every axis at every level, with the mask of the bits below the level."""
        return F.array(*(
            F.struct(F.lit(level).alias("level"), F.lit(axis).alias("axis"), F.lit((1 << level) - 1).cast("long").alias("below"))
            for level in levels for axis in range(n)
        ))

    def turn(x: Column, step: Column) -> Column:
        """Turns the cells below a level: mirrors the first axis, or swaps it with another."""
        own, first = F.get(x, step["axis"]), F.get(x, F.lit(0))
        is_set = F.getbit(own, step["level"]) == 1
        mirror = F.when(is_set, step["below"]).otherwise(zero)
        swap = F.when(is_set, zero).otherwise(own.bitwiseXOR(first).bitwiseAND(step["below"]))
        return F.transform(x, lambda v, i: (
            F.when(i == 0, v.bitwiseXOR(swap).bitwiseXOR(mirror)).when(i == step["axis"], v.bitwiseXOR(swap)).otherwise(v)
        ))

    turned = F.aggregate(steps(range(bits - 1, 0, -1)), F.array(*(c.cast("long") for c in coordinates)), turn)
    gray = F.transform("_x", lambda _, i: F.aggregate(F.slice("_x", F.lit(1), i + 1), zero, Column.bitwiseXOR))
    flip = F.aggregate(steps(range(1, bits)), zero, lambda t, s: (
        F.when((s["axis"] == 0) & (F.getbit(F.get("_gray", F.lit(n - 1)), s["level"]) == 1), t.bitwiseXOR(s["below"])).otherwise(t)
    ))
    curve = F.aggregate(steps(range(bits - 1, -1, -1)), zero, lambda h, s: (
        h * 2 + F.getbit(F.get("_gray", s["axis"]).bitwiseXOR(F.col("_flip")), s["level"])
    ))
    return (
        df.withColumn("_x", turned).withColumn("_gray", gray).withColumn("_flip", flip)
        .withColumn("curve", curve).drop("_x", "_gray", "_flip")
    )


def hilbert_shards(
    spark: SparkSession,
    docs: DataFrame,
    shards: int = 24,
    law: str = "rows",
    dimensions: tuple[str, ...] = ("lang", "source", "size"),
    bits: int = 5,
    piece_bytes: int = 64_000_000,
) -> DataFrame:
    """Writes all documents into ``shards`` runs of the curve, and returns them as read back.

    With the law ``rows`` the shards' row counts differ by one at most, with ``bytes``
    their sizes are nearly equal. ``dimensions`` are columns of ``docs``, or size: the
    text's UTF-8 bytes plus 8. Each is cut into at most 2 ** ``bits`` steps.
    Nulls come first in every dimension; a null text has size 8 and the checksum of an
    empty one. Rows that are alike in all dimensions lie in order of doc_id, and
    repeated rows each get a slot. ``docs`` is read twice and has to give the same rows.

    Returns shard, slot (the row's place in its shard from 0) and document, the whole row.
    Each shard is a folder of files with about ``piece_bytes`` of text.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    kinds = dict(docs.withColumn("size", size).dtypes)
    texts = {f"_{i}" for i, d in enumerate(dimensions) if kinds[d] == "string"}
    keyed = docs.select(
        F.struct("*").alias("document"), "doc_id", size.alias("size"), text_checksum("text").alias("text_crc32"),
        *((size if d == "size" else F.col(d)).cast("string" if f"_{i}" in texts else "double").alias(f"_{i}") for i, d in enumerate(dimensions)),
    )
    rows = written(spark, keyed.drop("document"), "shard-keys")

    names = [f"_{i}" for i in range(len(dimensions))]
    quantiles = [i / 2**bits for i in range(1, 2**bits)]
    numbers = [F.percentile_approx(c, quantiles, 10_000).alias(c) for c in names if c not in texts]
    cuts: dict[str, list[Any]] = rows.agg(*numbers).first().asDict() if numbers else {}
    cuts |= {c: text_quantiles(spark, rows, c, 2**bits) for c in texts}
    steps = [
        F.coalesce(sum(((F.col(c) > cut).cast("int") for cut in sorted(set(cuts[c] or []))), F.lit(0)), F.lit(0))
        for c in names
    ]
    order = ["curve", "doc_id", "size", "text_crc32"]
    placed = written(
        spark,
        with_hilbert_index(rows, steps, bits).select(order).repartitionByRange(*order).withColumn("run", F.spark_partition_id()),
        "shard-runs",
    )

    weight = F.lit(1) if law == "rows" else F.col("size")
    before = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    runs = placed.groupBy("run").agg(F.count("*").alias("n"), F.sum(weight).alias("weight"), F.sum("size").alias("bytes")).select(
        "run",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"),
        F.coalesce(F.sum("weight").over(before), F.lit(0)).alias("weight_before"),
        F.sum("weight").over(everything).alias("total"),
        F.ceil(F.sum("n").over(everything) * piece_bytes / F.sum("bytes").over(everything)).alias("piece_rows"),
    )
    in_run = Window.partitionBy("run").orderBy(*order)
    so_far = in_run.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dealt = (
        placed.withColumns({"nth": F.count("*").over(so_far), "first": F.rank().over(in_run), "reached": F.sum(weight).over(so_far)})
        .join(F.broadcast(runs), "run")
        .withColumns({c: F.col("rows_before") + F.col(c) - 1 for c in ("nth", "first")})
        .withColumn("shard", F.expr(f"int((weight_before + reached - {'1' if law == 'rows' else 'size'}) * {shards} div total)"))
    )
    dealt = written(spark, dealt.select(F.struct(order).alias("key"), "shard", "nth", "first", "piece_rows"), "shard-places")
    starts = dealt.groupBy("shard").agg(F.min("nth").alias("first"))
    # Pieces of the curve, a few for each shard. Each begins with the first row of its key.
    pieces = written(spark, dealt.where("nth % piece_rows = 0").select("first", "key").distinct(), "shard-pieces")

    def last(items: str, begun: Callable[[Column], Column]) -> Column:
        return F.array_max(F.filter(items, begun))

    own = Window.partitionBy("piece").orderBy("key")
    filled = (
        with_hilbert_index(keyed, steps, bits).select("document", F.struct(order).alias("key"))
        .crossJoin(F.broadcast(pieces.agg(F.collect_list(F.struct("first", "key")).alias("pieces"))))
        .select("document", "key", last("pieces", lambda piece: piece["key"] <= F.col("key"))["first"].alias("piece"))
        .repartition(max(1, pieces.count()), "piece")
        .select("document", (F.col("piece") + F.row_number().over(own) - 1).alias("nth"))
        .crossJoin(F.broadcast(starts.agg(F.collect_list(F.struct("first", "shard")).alias("starts"))))
        .withColumn("start", last("starts", lambda start: start["first"] <= F.col("nth")))
        .select("start.shard", (F.col("nth") - F.col("start.first")).alias("slot"), "document")
    )
    return written(spark, filled, "shards", "shard")


def text_checksum(text: Column | str) -> Column:
    return F.crc32(F.encode(F.coalesce(text, F.lit("")), "utf-8"))


def shard_places(filled: DataFrame, law: str) -> DataFrame:
    """doc_id, size, text_crc32, law, shard and slot of every document in written shards."""
    text = F.col("document.text")
    return filled.select(
        "document.doc_id", (F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8).alias("size"),
        text_checksum(text).alias("text_crc32"), F.lit(law).alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
