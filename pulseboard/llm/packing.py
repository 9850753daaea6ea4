"""Best-fit packing of documents into fixed-length training sequences.

A grouping genetic algorithm works on blocks of documents. Its genes are whole
sequences: a crossover injects the best-filled sequences of one packing into
another, drops the sequences that would repeat a document, and puts the
documents displaced by that where they fit best. Several islands evolve each
block apart; between epochs each island's best packing also migrates to the next
island. A block is done as soon as a packing needs no more sequences than its
tokens do.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.common import by_size, written
from pulseboard.llm.tokens import encoder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Ids travel through pandas as text, which keeps them whole beside a null.
GENES = f"block long, island int, {PIECES.replace('doc_id long', 'doc_id string')}, bin long, offset long, n_bins long, done boolean"


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int) -> DataFrame:
    """One row per piece of at most ``size`` ids of each document with its end id.

    Only documents longer than ``size`` are cut; all their pieces but the first are full. A
    null text counts as empty and gives the end id alone; columns beside doc_id and text
    are left out.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = encoder(tokenizer), np.uint32(end_id).tobytes()
        for batch in batches:
            texts, rows = batch["text"].tolist(), []
            doc_ids = [doc_id and int(doc_id) for doc_id in batch["doc_id"]]
            for part in by_size(texts):
                for doc_id, ids in zip(doc_ids[part], encode(texts[part]), strict=True):
                    ids += end
                    stops = range((len(ids) // 4 - 1) % size + 1, len(ids) // 4 + 1, size)
                    start = 0
                    for piece, stop in enumerate(stops):
                        rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                        start = stop
            found = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"], dtype=object)
            yield found.astype("Int64")

    return docs.select(F.col("doc_id").cast("string"), F.coalesce("text", F.lit("")).alias("text")).mapInPandas(cut, PIECES)


class Packings:
    """Packings of one block: lists of sequences, each a list of positions in ``lengths``."""

    def __init__(self, lengths: np.ndarray, size: int, seed: int):
        self.lengths, self.size = lengths.tolist(), size
        self.least = -(-int(lengths.sum()) // size)
        self.random = np.random.default_rng(seed)

    def best_fit(self, sequences: list[list[int]], items: list[int]) -> list[list[int]]:
        """Adds each item to the sequence with the least room that still holds it."""
        with_room: dict[int, list[int]] = {}
        rooms = 0  # bit r is set if a sequence has room r
        for i, sequence in enumerate(sequences):
            room = self.size - sum(self.lengths[x] for x in sequence)
            with_room.setdefault(room, []).append(i)
            rooms |= 1 << room
        for item in items:
            length = self.lengths[item]
            if fits := rooms >> length:
                room = length + (fits & -fits).bit_length() - 1
                i = with_room[room].pop()
                if not with_room[room]:
                    rooms ^= 1 << room
                sequences[i].append(item)
            else:
                room, i = self.size, len(sequences)
                sequences.append([item])
            with_room.setdefault(room - length, []).append(i)
            rooms |= 1 << room - length
        return sequences

    def first(self, blur: float) -> list[list[int]]:
        """A packing of all items, longest first but for random changes of their order."""
        blurred = np.array(self.lengths) * (1 + blur * self.random.random(len(self.lengths)))
        return self.best_fit([], np.argsort(-blurred, kind="stable").tolist())

    def fill(self, sequence: list[int]) -> int:
        return sum(self.lengths[x] for x in sequence)

    def score(self, packing: list[list[int]]) -> tuple[int, float]:
        """Fewer sequences first, then fuller ones beside emptier ones."""
        return len(packing), -sum(self.fill(s) ** 2 for s in packing)

    def cross(self, into: list[list[int]], other: list[list[int]]) -> list[list[int]]:
        ranked = sorted(other, key=self.fill, reverse=True)
        injected = ranked[: max(1, int(len(ranked) * self.random.uniform(0.3, 0.9)))]
        taken = {x for s in injected for x in s}
        kept = [s for s in into if taken.isdisjoint(s)]
        placed = taken.union(*kept)
        displaced = [x for s in into for x in s if x not in placed]
        displaced.sort(key=self.lengths.__getitem__, reverse=True)
        return self.best_fit([list(s) for s in injected + kept], displaced)

    def evolve(self, population: list[list[list[int]]], people: int, generations: int) -> list[list[int]]:
        while len(population) < people and min(map(len, population), default=self.least + 1) > self.least:
            population.append(self.first(0.05 if population else 0.0))
        population.sort(key=self.score)
        for _ in range(generations):
            if len(population[0]) <= self.least:
                break
            a, b = self.random.choice(len(population), 2, replace=False)
            population = sorted([*population, self.cross(population[a], population[b])], key=self.score)[:people]
        return population[0]


def best_fit_packing(
    spark: SparkSession,
    pieces: DataFrame,
    size: int = 2048,
    block: int = 8192,
    islands: int = 3,
    epochs: int = 3,
    people: int = 6,
    generations: int = 20,
) -> DataFrame:
    """Puts every piece into a sequence of at most ``size`` ids.

    ``pieces`` is what ``token_pieces`` returns; the result adds sequence_id and
    offset (the piece's first place there, gapless from 0). Full pieces are sequences
    of their own. The others are dealt by a hash into blocks of about ``block``
    pieces, so no task holds more, however large the table is. Pieces that repeat an
    id and number each get a place, and no pieces give no sequences.
    """
    columns = [*pieces.columns, "sequence_id", "offset"]
    full = pieces.filter(F.col("length") == size).withColumns({
        "sequence_id": 2 * F.monotonically_increasing_id() + 1, "offset": F.lit(0).cast("long"),
    })
    rest = pieces.filter(F.col("length") < size).withColumn("doc_id", F.col("doc_id").cast("string"))
    blocks = rest.count() // block + 1

    def island(rows: pd.DataFrame) -> pd.DataFrame:
        """The best packing of one block on one island, from those that came there."""
        seed = int(rows["block"].iloc[0]) * 1009 + int(rows["island"].iloc[0])
        rows = rows.sort_values(["origin", "doc_id", "piece", "length", "ids_crc32", "bin"], kind="stable")
        came = [r.reset_index(drop=True) for _, r in rows.groupby("origin")]
        items = came[0].drop(columns=["origin", "bin"])
        packings = Packings(items["length"].to_numpy(), size, seed)
        known = [[s.tolist() for s in r.groupby("bin").indices.values()] for r in came if r["bin"].iloc[0] >= 0]
        best = packings.evolve(known, people, generations)
        out = items.iloc[[x for s in best for x in s]].reset_index(drop=True)
        out["bin"] = np.repeat(np.arange(len(best)), [len(s) for s in best])
        out["offset"] = out.groupby("bin")["length"].cumsum() - out["length"]
        return out.assign(n_bins=len(best), done=len(best) <= packings.least)

    population = rest.select(
        F.pmod(F.xxhash64("doc_id", "piece", "length", "ids_crc32"), F.lit(blocks)).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"),
        *pieces.columns, F.lit(-1).cast("long").alias("bin"), F.lit(0).alias("origin"),
    )
    packed = full.select(columns)
    for epoch in range(1, epochs + 1):
        found = written(spark, population.groupBy("block", "island").applyInPandas(island, GENES), "packing")
        elite = found.groupBy("block").agg(
            F.min(F.struct("n_bins", "island"))["island"].alias("elite"),
            (F.max("done") | F.lit(epoch == epochs)).alias("settled"),
        )
        found = found.join(elite, "block")
        chosen = found.filter("settled and island = elite")
        sequence = 2 * (F.col("block") * 2**32 + F.col("bin"))
        packed = packed.unionByName(chosen.withColumns({
            "sequence_id": sequence.cast("long"), "doc_id": F.col("doc_id").cast("long"),
        }).select(columns))
        going_on = found.filter("not settled")
        if going_on.isEmpty():
            break
        home = F.struct("island", F.lit(0).alias("origin"))
        next_one = F.struct(((F.col("island") + 1) % islands).alias("island"), F.lit(1).alias("origin"))
        population = going_on.withColumn("to", F.explode(F.array(home, next_one))).select(
            "block", "to.island", *pieces.columns, "bin", "to.origin"
        )
    return packed
