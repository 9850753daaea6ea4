"""Connected components of link tables, in tasks and over the whole table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.common import written


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n - 1 with links a-b, the smallest node that each one reaches."""
    lowest = np.arange(n)
    while len(a):
        np.minimum.at(lowest, np.maximum(lowest[a], lowest[b]), np.minimum(lowest[a], lowest[b]))
        while (lowest != lowest[lowest]).any():
            lowest = lowest[lowest]
        open_links = lowest[a] != lowest[b]
        a, b = a[open_links], b[open_links]
    return lowest


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The component of every id in ``links`` (a, b): id and component_id, its smallest id.

    Each round hooks every node to its smallest neighbour, shortens the chains of hooks,
    and contracts the links to what still joins different components. All joins read
    written tables, so Spark can split the partition of a node with very many links.
    """
    links = written(spark, links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    found = links.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("component_id", F.col("id"))
    found = written(spark, found, "components")
    while not links.isEmpty():
        hooks = written(spark, links.groupBy("a").agg(F.min("b").alias("b")), "hooks")
        for _ in range(2):
            further = hooks.select(F.col("a").alias("b"), F.col("b").alias("next"))
            hooks = written(spark, hooks.join(further, "b", "left").select("a", F.coalesce("next", "b").alias("b")), "hooks")
        to = hooks.select(F.col("a").alias("from"), F.col("b").alias("to"))
        found = written(
            spark,
            found.join(to, F.col("component_id") == F.col("from"), "left")
            .select("id", F.coalesce("to", "component_id").alias("component_id")),
            "components",
        )
        half = written(
            spark, links.join(to, F.col("a") == F.col("from"), "left").select(F.coalesce("to", "a").alias("a"), "b"), "links"
        )
        moved = half.join(to, F.col("b") == F.col("from"), "left").select("a", F.coalesce("to", "b").alias("b"))
        moved = moved.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        links = written(spark, moved, "links")
    return found
