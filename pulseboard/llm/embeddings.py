"""Near-duplicate vectors: spherical k-means cells and blocked cosine products.

Every vector lives in the cell of its nearest centre and visits the other cells in
which a vector within the threshold may live. Cosines are computed there, many vectors at
a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.common import written
from pulseboard.llm.components import components, local_components


def scaled(x: np.ndarray) -> np.ndarray:
    """The rows as unit vectors in double precision."""
    x = x / np.abs(x).max(axis=1, keepdims=True).astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def units(vectors: pd.Series) -> np.ndarray:
    return scaled(np.stack(vectors.to_numpy()))


def cell_centres(vectors: DataFrame, n: int, per_cell: int, most_cells: int, sample_rows: int) -> np.ndarray:
    """Spherical k-means centres, fitted on about ``sample_rows`` vectors at most."""
    k = min(most_cells, n // per_cell)
    if k < 2:
        first = vectors.first()
        return units(pd.Series([np.array(first["embedding"])])) if first else np.zeros((0, 0))
    sample = vectors.sample(min(1.0, sample_rows / n), seed=7) if n > sample_rows else vectors
    points = sample.select(array_to_vector(F.col("embedding").cast("array<double>")).alias("features"))
    model = KMeans(k=k, distanceMeasure="cosine", maxIter=8, initMode="random", seed=7).fit(points)
    return units(pd.Series(model.clusterCenters()))


class Cell:
    """The vectors at home in one part of a cell, with which others are compared."""

    def __init__(self, threshold: float, size: int):
        self.threshold = threshold
        self.ids, self.copies = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        self.vectors, self.short = np.zeros((0, size)), np.zeros((0, size), dtype=np.float32)
        self.error = (size + 4) * float(np.finfo(np.float32).eps)  # of a cosine in single precision, at most

    def close(self, x: np.ndarray, stop: int) -> np.ndarray:
        """Which vectors of ``x`` reach the threshold with which of the first ``stop`` at home.

        Single precision decides where it can, double precision the rest.
        """
        cosines = x.astype(np.float32) @ self.short[:stop].T
        close = cosines >= self.threshold + self.error
        row, col = np.nonzero(~close & (cosines >= self.threshold - self.error))
        for at in range(0, len(row), 10_000):
            r, c = row[at : at + 10_000], col[at : at + 10_000]
            close[r, c] = (x[r] * self.vectors[c]).sum(axis=1) >= self.threshold
        return close

    def compare(self, ids: np.ndarray, copies: np.ndarray, x: np.ndarray, home: bool, pairs: int = 4_000_000) -> Iterator[pa.RecordBatch]:
        """Links (a, b, n) of some vectors with those at home, which they join first if ``home``.

        ``b`` is the smallest id that ``a`` reaches by them, ``n`` the copies that ``a`` is linked with.
        About ``pairs`` pairs are compared at a time.
        """
        before = len(self.ids)
        if home:
            self.ids, self.copies = np.r_[self.ids, ids], np.r_[self.copies, copies]
            self.vectors, self.short = np.vstack([self.vectors, x]), np.vstack([self.short, x.astype(np.float32)])
        step = max(1, pairs // max(1, len(self.ids)))
        for at in range(0, len(ids), step):
            some = slice(at, at + step)
            stop = before + min(at + step, len(ids)) if home else before
            close = self.close(x[some], stop)
            if home:  # each pair of vectors that live here once
                close &= np.arange(stop) < np.arange(before + at, stop)[:, None]
            if not close.any():
                continue
            row, col = np.nonzero(close)
            nodes = np.unique(np.r_[ids[some][close.any(axis=1)], self.ids[:stop][close.any(axis=0)]])
            a, b = np.searchsorted(nodes, ids[some])[row], np.searchsorted(nodes, self.ids[:stop])[col]
            links = np.zeros(len(nodes), dtype=np.int64)
            np.add.at(links, a, self.copies[col])
            np.add.at(links, b, copies[some][row])
            yield pa.record_batch({"a": nodes, "b": nodes[local_components(len(nodes), a, b)], "n": links})


def visitor(a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
    """Whether ``a`` visits ``b``: one of any two different numbers does, and each visits about half of the others."""
    return (a != b) & ((a > b) ^ ((a + b) % 2 == 1))


def vector_links(
    spark: SparkSession,
    vectors: DataFrame,
    threshold: float,
    per_cell: int = 400,
    most_cells: int = 32,
    sample_rows: int = 200_000,
    home_bytes: int = 32_000_000,
) -> DataFrame:
    """Links between distinct vectors: a, b and n, copies that a was found linked with.

    ``vectors`` has id, embedding (all of one length) and copies. A vector visits every cell
    in which a neighbour at ``threshold`` may live: one whose centre that neighbour could be
    nearer to, and whose farthest vector is near enough. So no link is missed. Of two cells
    one visits the other. A vector is sent to at most half the cells, whose number is bounded,
    so what is sent grows with the input until cells hold more than ``home_bytes`` of vectors
    and are dealt into parts. A task holds the vectors of one part and a batch of visitors.
    """
    n = vectors.count()
    centres = cell_centres(vectors, n, per_cell, most_cells, sample_rows)
    sine = np.sqrt(1 - threshold**2)  # of the angle between neighbours
    size = centres.shape[1]

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            near = [part @ centres.T for part in np.array_split(units(batch["embedding"]), len(batch) // 2000 + 1)]
            cells, cosines = (np.concatenate([f(part, axis=1) for part in near]) for f in (np.argmax, np.max))
            yield batch.assign(cell=cells.astype(np.int32), cosine=cosines)

    kind = dict(vectors.dtypes)["embedding"]
    columns = f"id long, embedding {kind}, copies long, cell int, cosine double"
    settled = written(spark, vectors.select("id", "embedding", "copies").mapInPandas(settle, columns), "cells")
    crowd = max(1, home_bytes // max(1, size * 8))
    parts, farthest = np.ones(max(1, len(centres)), dtype=int), np.ones(max(1, len(centres)))
    for cell, in_cell, cosine in settled.groupBy("cell").agg(F.count("*"), F.min("cosine")).collect():
        parts[cell], farthest[cell] = -(-in_cell // crowd), cosine
    reached = np.cos(np.minimum(np.pi, np.arccos(np.clip(farthest, -1, 1)) + np.arccos(threshold))) - 1e-9
    number = np.float32 if kind == "array<float>" else np.float64
    width = size * np.dtype(number).itemsize

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apart = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))
        for batch in batches:
            ids, copies, cell = (batch[c].to_numpy() for c in ("id", "copies", "cell"))
            data = batch["embedding"].flatten().to_numpy().astype(number).reshape(len(ids), size)
            near = scaled(data) @ centres.T
            visits = near >= near[np.arange(len(ids)), cell][:, None] - sine * apart[cell] - 1e-9
            visits &= (near >= reached) & visitor(cell[:, None], np.arange(len(centres)))
            own = ids % parts[cell]
            for to in range(len(centres)):
                lives = cell == to
                for part in range(parts[to]):
                    for home, chosen in ((True, lives & (own == part)), (False, visits[:, to] | (lives & visitor(own, part)))):
                        if rows := int(chosen.sum()):
                            stops = pa.py_buffer(np.arange(rows + 1, dtype=np.int32) * np.int32(width))
                            packed = pa.Array.from_buffers(pa.binary(), rows, [None, stops, pa.py_buffer(data[chosen].tobytes())])
                            yield pa.record_batch({
                                "cell": np.full(rows, to, np.int32), "part": np.full(rows, part, np.int32), "home": pa.array([home] * rows),
                                "id": ids[chosen], "copies": copies[chosen], "vector": packed,
                            })

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, cell = None, Cell(threshold, size)
        for batch in batches:
            place = np.stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("cell", "part", "home")], axis=1)
            ids, copies = batch["id"].to_numpy(), batch["copies"].to_numpy()
            x = scaled(np.frombuffer(b"".join(batch["vector"].to_pylist()), number).reshape(len(ids), size))
            starts = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]).any(axis=1)])
            for some in map(slice, starts, [*starts[1:], len(ids)]):
                to, part, home = place[some.start].tolist()
                if (to, part) != here:
                    here, cell = (to, part), Cell(threshold, size)
                yield from cell.compare(ids[some], copies[some], x[some], bool(home))

    sent = settled.mapInArrow(visit, "cell int, part int, home boolean, id long, copies long, vector binary")
    sent = sent.repartition(4 * int(parts.sum()), "cell", "part").sortWithinPartitions("cell", "part", F.desc("home"))
    return written(spark, sent.mapInArrow(compare, "a long, b long, n long"), "vector-links")


def duplicate_vectors(spark: SparkSession, embeddings: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Near duplicates among all vectors by cosine, one kept of each group.

    Returns vec_id, n_links (other vectors at ``threshold`` or above), component_id (the
    smallest vec_id reachable) and kept. Vectors of each length are compared with each
    other. Vectors that are null, zero, or hold a null or non-finite component link with
    nothing and are kept. Equal vectors are compared once. Every row
    counts as a vector, also one that repeats a vec_id; no rows give none.
    """
    rows = embeddings.select("vec_id", "embedding").withColumn("usable", F.coalesce(
        F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
        & F.exists("embedding", lambda v: v != 0)
        & F.col("vec_id").isNotNull(),
        F.lit(False),
    ))
    usable = rows.filter("usable").select("vec_id", "embedding")
    distinct = usable.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    # A key for each distinct vector, since different ones may share a vec_id.
    distinct = written(spark, distinct.withColumn("id", F.monotonically_increasing_id()), "vectors")
    length = F.size("embedding")
    links = spark.createDataFrame([], "a long, b long, n long")
    for size, _ in distinct.groupBy(length).count().filter("count > 1").collect():
        links = links.unionByName(vector_links(spark, distinct.filter(length == size), threshold))
    groups = written(
        spark, distinct.select("id", "vec_id").join(components(spark, links.select("a", "b")), "id", "left")
        .withColumn("component", F.coalesce("component_id", "id")), "vector-groups",
    )
    smallest = groups.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    found = (
        distinct.select("id", "embedding", "copies").join(groups.select("id", "component").join(smallest, "component"), "id")
        .join(links.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n")), "id", "left")
        .select("embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    )
    alone = rows.filter("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return usable.join(found, "embedding").select("vec_id", "n_links", "component_id").unionByName(alone).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )
