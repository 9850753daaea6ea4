"""Near duplicates by SimHash, found with a join of binary tries.

Two fingerprints within ``distance`` bits agree on at least one of ``distance + 1``
blocks of bits. For each block, the fingerprints that share its value form the trie
below that prefix. A self-join walks pairs of its nodes down together, counts the bits
in which their prefixes differ, and leaves a pair as soon as the count passes the
distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pulseboard.llm.common import written
from pulseboard.llm.components import components, local_components


def fingerprint(text: str, shingle: int) -> int:
    """The majority of each bit over the hashes of all word shingles, repeats included."""
    words = text.encode().lower().split()  # of bytes: A-Z, and ASCII white space
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False)) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, runs, repeat(42)), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[i : i + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id and its fingerprint as a signed 64-bit number; a null text counts as empty."""

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text.as_py(), shingle) for text in batch["text"]], dtype=np.uint64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "print": prints.view(np.int64)})

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(take, "doc_id long, print long")


def trie_links(tries: np.ndarray, home: np.ndarray, prints: np.ndarray, distance: int, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked fingerprints within each trie, of which one at least is at home there.

    The rows are sorted by trie, then visitors first, then by fingerprint; ``top`` is
    the highest bit in which fingerprints of a trie can differ.
    """
    starts = np.flatnonzero(np.r_[True, (tries[1:] != tries[:-1]) | (home[1:] != home[:-1])])
    stops = np.r_[starts[1:], len(tries)]
    own = np.flatnonzero(home[starts])
    guests = own[(own > 0)]
    guests = guests[(tries[starts[guests - 1]] == tries[starts[guests]])]
    # A node is a range of rows. Pairs of nodes: first and last row of one, of the other, bits that differ.
    pairs = np.r_[
        np.c_[starts[own], stops[own], starts[own], stops[own], np.zeros(len(own), int)],
        np.c_[starts[guests - 1], stops[guests - 1], starts[guests], stops[guests], np.zeros(len(guests), int)],
    ]
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for bit in range(top, -2, -1):
        a, a_end, b, b_end, bits = pairs.T
        rows = (a_end - a) * (b_end - b)
        small = rows <= (64 if bit >= 0 else rows.max(initial=0))
        if small.any():
            n = rows[small]
            nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            width = np.repeat((b_end - b)[small], n)
            x, y = np.repeat(a[small], n) + nth // width, np.repeat(b[small], n) + nth % width
            near = (np.bitwise_count(prints[x] ^ prints[y]) <= distance) & ~(home[x] & (x >= y))
            found.append((x[near], y[near]))
        if small.all():
            break
        a, a_end, b, b_end, bits = pairs[~small].T
        zeros = np.r_[0, np.cumsum((prints >> np.uint64(bit)) & np.uint64(1) == 0)]
        a_mid, b_mid = a + zeros[a_end] - zeros[a], b + zeros[b_end] - zeros[b]
        same = (a == b) & (a_end == b_end)  # of a node with itself, one of the crossed pairs is enough
        pairs = np.r_[
            np.c_[a, a_mid, b, b_mid, bits],
            np.c_[a_mid, a_end, b_mid, b_end, bits],
            np.c_[a, a_mid, b_mid, b_end, bits + 1],
            np.c_[a_mid, a_end, b, b_mid, bits + 1][~same],
        ]
        pairs = pairs[(pairs[:, 0] < pairs[:, 1]) & (pairs[:, 2] < pairs[:, 3]) & (pairs[:, 4] <= distance)]
    return tuple(np.concatenate(x) if x else np.zeros(0, int) for x in (zip(*found, strict=True) if found else ((), ())))


def close_prints(spark: SparkSession, prints: DataFrame, distance: int, crowd: int = 1000, rows: int = 8000) -> DataFrame:
    """Links (a, b) that join all ids whose distinct fingerprints lie within ``distance`` bits.

    ``prints`` has id and print. Of each trie only the links that connect it are returned,
    not all pairs. Tries of more than ``crowd`` fingerprints are dealt into parts; a
    fingerprint is at home in one part and visits those before it, so each pair meets once.
    """
    blocks = distance + 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    narrowest = min(b - a for a, b in zip(edges, edges[1:], strict=False))

    def turned(bits: int) -> F.Column:
        """The fingerprint turned left, so that a block's bits lead."""
        return F.shiftleft("print", bits).bitwiseOR(F.shiftrightunsigned("print", 64 - bits)) if bits else F.col("print")

    copies = prints.select("id", F.explode(F.array(*(
        F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(turned(a), 64 - (b - a)).alias("prefix"), turned(a).alias("print"))
        for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False))
    ))).alias("c")).select("id", "c.*")
    sizes = copies.groupBy("block", "prefix").count()
    shared = written(spark, sizes.filter("count > 1").withColumn("parts", F.ceil(F.col("count") / crowd).cast("int")), "tries")
    tasks = int(shared.agg(F.coalesce(F.sum(F.col("count") * (F.col("parts") + 1) / 2), F.lit(0))).first()[0]) // rows + 1
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    dealt = (
        written(spark, copies, "prints").join(shared, ["block", "prefix"])
        .withColumn("own", part)
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("own"))))
        .select("id", "print", (F.col("part") == F.col("own")).alias("home"), F.xxhash64("block", "prefix", "part").alias("trie"))
        .withColumn("task", F.pmod("trie", F.lit(tasks)))
    )

    def join(group: pd.DataFrame) -> pd.DataFrame:
        group = group.assign(print=group["print"].to_numpy().view(np.uint64)).sort_values(["trie", "home", "print"])
        ids = group["id"].to_numpy()
        a, b = trie_links(
            group["trie"].to_numpy(), group["home"].to_numpy(), group["print"].to_numpy(), distance, 63 - narrowest
        )
        reached = local_components(len(ids), a, b)
        linked = reached != np.arange(len(ids))
        return pd.DataFrame({"a": ids[linked], "b": ids[reached[linked]]})

    return dealt.groupBy("task").applyInPandas(join, "a long, b long")


def simhash_groups(spark: SparkSession, docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """The group of near duplicates of every document.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id
    reachable over fingerprints that differ in ``distance`` bits at most. Texts without
    a word have fingerprint zero and link like others; null texts count as empty. Rows
    that repeat a doc_id each give a row; a null doc_id is in no group (null).
    """
    prints = written(spark, fingerprints(docs, shingle), "fingerprints")
    distinct = written(spark, prints.groupBy("print").agg(F.min("doc_id").alias("id")).filter("id is not null"), "distinct-prints")
    joined = components(spark, close_prints(spark, distinct, distance))
    groups = written(spark, distinct.join(joined, "id", "left").select("print", F.coalesce("component_id", "id").alias("component_id")), "groups")
    return prints.join(groups, "print", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )
