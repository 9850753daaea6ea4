"""Benchmark passages in documents, copied or paraphrased, by latent semantic retrieval.

Documents are read as overlapping passages of words. A randomised singular value
decomposition of their TF-IDF weights, fitted on all of them, gives a latent
space in which passages with related words are close. Benchmark items look up passages
there by cosine, long items part by part; passages without some of an item's rarest words,
or with too few of its words around them to reach the overlap, are left out beforehand.
What is found is a leak if the words around it follow the item in its order (longest
common subsequence) and hold its answer, the item's last words. Where they repeat nearly
all that comes before the answer, it is a leak without the answer too.

Texts are split into words once. What follows works on word numbers, many documents at
a time.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.common import by_size, written

WORD = re.compile(r"\w+")
PASSAGE, STEP = 32, 16  # words; an item of up to 17 words lies whole in a passage
LEAKS = "doc_id long, item_id long, cosine double, overlap double, first_word long"
TYPES = {"doc_id": pa.int64(), "item_id": pa.int64(), "cosine": pa.float64(), "overlap": pa.float64(), "first_word": pa.int64()}


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def parts_of(item: list) -> list[list]:
    """The item in equal parts of about a passage's length."""
    n = max(1, round(len(item) / PASSAGE))
    return [item[len(item) * i // n : len(item) * (i + 1) // n] for i in range(n)]


def blocks(items: Iterable[Row], size: int) -> Iterator[list[Row]]:
    """Runs of items with ``size`` parts, or a few more for a long last item."""
    some, n = [], 0
    for item in items:
        some.append(item)
        n += len(parts_of(words_of(item["text"])))
        if n >= size:
            yield some
            some, n = [], 0
    if some:
        yield some


def common_subsequence(item: list[int], words: list[int]) -> int:
    """Length of the longest common subsequence, with one bit for each word of the item."""
    places: dict[int, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    full = row = (1 << len(item)) - 1
    for word in words:
        if here := places.get(word, 0) & row:
            row = (row + here | row - here) & full
    return len(item) - row.bit_count()


def numbered(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """doc_id and the numbers of all words of the text, -1 for those not in ``vocabulary``."""
    ids = {word: i for i, word in enumerate(vocabulary)}

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for part in by_size(texts):
                words = [np.fromiter(map(ids.get, words_of(text), repeat(-1)), dtype=np.int32) for text in texts[part]]
                stops = np.cumsum([0, *map(len, words)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(stops), pa.array(np.concatenate(words)))
                yield pa.record_batch({"doc_id": batch["doc_id"][part], "words": lists})

    return docs.mapInArrow(number, "doc_id long, words array<int>")


class Passages:
    """The passages of some documents, numbered through, with the distinct words in each.

    ``passage`` and ``word`` are the pairs, sorted by passage.
    """

    def __init__(self, doc_ids: list[int | None], words: np.ndarray, stops: np.ndarray):
        self.doc_ids, self.words, self.stops = doc_ids, words, stops
        self.steps = np.maximum(1, -(-np.diff(stops) // STEP)).astype(np.int64)
        self.first = np.cumsum(self.steps) - self.steps
        self.total = int(np.maximum(1, self.steps - 1).sum())

    def pairs(self, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct pairs of a passage and a word, renumbered by ``number`` (-1 drops it)."""
        words = number[self.words]
        at = np.flatnonzero(words >= 0)
        doc = np.repeat(np.arange(len(self.steps)), np.diff(self.stops))[at]
        inside = (at - self.stops[doc]) // STEP
        step, word = self.first[doc] + inside, words[at]
        begins = (inside < self.steps[doc] - 1) | (inside == 0)  # the last step begins no passage
        follows = inside > 0
        both = np.r_[step[begins] << 32 | word[begins], step[follows] - 1 << 32 | word[follows]]
        both.sort()
        both = both[np.r_[True, both[1:] != both[:-1]]] if len(both) else both
        return both >> 32, both & 0xFFFFFFFF

    def around(self, passage: int, reach: int) -> tuple[int, int, list[int]]:
        """A passage's document, and the words of the passage and ``reach`` words on each side."""
        doc = int(np.searchsorted(self.first, passage, side="right")) - 1
        place = (passage - int(self.first[doc])) * STEP
        begin, stop = int(self.stops[doc]), int(self.stops[doc + 1])
        first = max(0, place - reach)
        return doc, first, self.words[begin + first : min(stop, begin + place + PASSAGE + reach)].tolist()

    def shared_around(self, passages: np.ndarray, counts: np.ndarray, reach: int, cells: int = 1 << 21) -> np.ndarray:
        """How many words of an item stand around each passage, repeats included.

        ``counts`` says how often the item holds each word, with a last place for unknown ones.
        No order of words can share more.
        """
        places = np.arange(-reach, PASSAGE + reach)
        size = max(1, cells // len(places))
        totals = [np.zeros(0, dtype=np.int64)]
        for some in np.split(passages, range(size, len(passages), size)):
            doc = np.searchsorted(self.first, some, side="right") - 1
            at = (self.stops[doc] + (some - self.first[doc]) * STEP)[:, None] + places
            outside = (at < self.stops[doc][:, None]) | (at >= self.stops[doc + 1][:, None])
            words = np.where(outside, -1, self.words[np.clip(at, 0, max(0, len(self.words) - 1))])
            words.sort(axis=1)
            # A word counts unless the item's share of it has gone by already.
            before = np.arange(len(places)) - counts[words]
            totals.append(((before < 0) | (np.take_along_axis(words, np.maximum(before, 0), axis=1) != words)).sum(axis=1))
        return np.concatenate(totals)


def passages_of(batches: Iterable[pa.RecordBatch], limit: int = 500_000) -> Iterator[Passages]:
    """The passages of runs of documents with about ``limit`` words."""
    for batch in batches:
        lists, doc_ids = batch["words"], batch["doc_id"].to_pylist()
        stops, words = lists.offsets.to_numpy().astype(np.int64), lists.values.to_numpy()
        start = 0
        while start < len(doc_ids):
            stop = max(start + 1, int(np.searchsorted(stops, stops[start] + limit, side="right")) - 1)
            run = stops[start : stop + 1]
            yield Passages(doc_ids[start:stop], words[run[0] : run[-1]], run - run[0])
            start = stop


def passage_counts(docs: DataFrame, n_words: int) -> tuple[np.ndarray, int]:
    """In how many passages of the corpus each word stands, and the number of passages."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen, same = 0, np.zeros(n_words, dtype=np.int64), np.r_[np.arange(n_words), -1]
        for some in passages_of(batches):
            total += some.total
            seen += np.bincount(some.pairs(same)[1], minlength=n_words)
        used = np.flatnonzero(seen)
        yield pa.record_batch({"word": pa.array(np.r_[-1, used], pa.int32()), "n": pa.array(np.r_[total, seen[used]])})

    # One row per word of the benchmark's block at most.
    found = dict(docs.mapInArrow(count, "word int, n long").groupBy("word").agg(F.sum("n")).collect())
    return np.array([found.get(i, 0) for i in range(n_words)]), found.get(-1, 0)


class Space:
    """TF-IDF vectors over the items' rarest words."""

    def __init__(self, items: list[list[int]], counts: np.ndarray, passages: int, terms: int):
        rarest = [sorted(set(words), key=lambda w: (counts[w], w))[:terms] for words in items]
        used = np.array(sorted({w for words in rarest for w in words}), dtype=np.int64)
        self.number = np.full(len(counts) + 1, -1)  # the last place is that of unknown words
        self.number[used] = np.arange(len(used))
        self.weights = np.log((passages + 1) / (counts[used] + 0.5))
        self.items = np.zeros((len(items), len(used)))
        for row, words in zip(self.items, rarest, strict=True):
            own = self.number[words]
            row[own] = self.weights[own]
        self.items /= np.maximum(np.linalg.norm(self.items, axis=1, keepdims=True), 1e-12)
        term, self.item_of = np.nonzero(self.items.T)
        self.n_items = np.bincount(term, minlength=len(used))
        self.first_item = np.cumsum(self.n_items) - self.n_items

    def vectors(self, passage: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words that stand in any of the passages, and the passages' unit vectors over these."""
        row = np.cumsum(np.r_[False, passage[1:] != passage[:-1]])
        words, column = np.unique(word, return_inverse=True)
        found = np.zeros((row[-1] + 1, len(words)), dtype=np.float32)
        found[row, column] = self.weights[word]
        return words, found / np.linalg.norm(found, axis=1, keepdims=True)

    def sharing(self, passage: np.ndarray, word: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The pairs of a passage and an item that share ``least`` words or more, by passage."""
        n = self.n_items[word]
        entry = np.repeat(np.arange(len(word)), n)
        nth = np.arange(len(entry)) - np.repeat(np.cumsum(n) - n, n)
        pairs, shared = np.unique(passage[entry] << 32 | self.item_of[self.first_item[word[entry]] + nth], return_counts=True)
        pairs = pairs[shared >= least]
        return pairs >> 32, pairs & 0xFFFFFFFF


def slices(passage: np.ndarray, size: int = 32) -> Iterator[slice]:
    """Runs of the sorted ``passage`` with up to ``size`` different ones."""
    starts = np.flatnonzero(np.r_[True, passage[1:] != passage[:-1]])[::size] if len(passage) else []
    return map(slice, starts, [*starts[1:], len(passage)])


def latent_basis(docs: DataFrame, space: Space, least: int, extra: int = 8) -> np.ndarray:
    """An orthonormal basis of the corpus' leading directions around the items.

    One step of a randomised subspace iteration: every passage with ``least`` of the
    space's words is projected on the start vectors (the items and ``extra`` random ones)
    and adds itself times that projection.
    """
    noise = np.random.default_rng(5).normal(size=(extra, len(space.weights)))
    start = np.vstack([space.items, noise]).T.astype(np.float32)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(start.shape)
        for some in passages_of(batches):
            passage, word = some.pairs(space.number)
            enough = np.bincount(passage)[passage] >= least
            passage, word = passage[enough], word[enough]
            for part in slices(passage):
                own, vectors = space.vectors(passage[part], word[part])
                total[own] += vectors.T @ (vectors @ start[own])
        used = np.flatnonzero(total.any(axis=1))
        rows = pa.ListArray.from_arrays(
            pa.array(np.arange(len(used) + 1) * total.shape[1], pa.int32()), pa.array(total[used].ravel())
        )
        yield pa.record_batch({"word": pa.array(used, pa.int64()), "row": rows})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        sums = rows.groupby("word")["row"].agg(lambda x: np.sum(np.stack(x.to_numpy()), axis=0))
        return sums.reset_index()

    schema = "word long, row array<double>"
    sums = docs.mapInArrow(project, schema).groupBy((F.col("word") % 64).alias("_group")).applyInPandas(add, schema)
    image = 1e-6 * start.astype(float)  # keeps the items' own directions where the corpus has nothing like them
    for word, row in sums.collect():  # one row per word of the items at most
        image[word] += row
    basis, size, _ = np.linalg.svd(image, full_matrices=False)
    return basis[:, size > 1e-12 * size.max(initial=0)]


def leaks_of_block(
    spark: SparkSession, docs: DataFrame, block: list[Row], terms: int, least: int, cosine: float, overlap: float, answer: int,
    copy: float,
) -> DataFrame:
    texts = [words_of(item["text"]) for item in block]
    vocabulary = sorted({word for words in texts for word in words})
    ids = {word: i for i, word in enumerate(vocabulary)}
    items = [[ids[word] for word in words] for words in texts]
    docs = written(spark, numbered(docs, vocabulary), "word-numbers")
    parts = [(j, part) for j, item in enumerate(items) for part in parts_of(item)]
    owner = [j for j, _ in parts]
    counts, passages = passage_counts(docs, len(vocabulary))
    space = Space([part for _, part in parts], counts, passages, terms)
    basis = latent_basis(docs, space, least)
    queries = space.items @ basis
    queries /= np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1e-12)
    basis, queries = basis.astype(np.float32), queries.astype(np.float32)
    item_ids = [item["item_id"] for item in block]
    held = [np.bincount(item, minlength=len(vocabulary) + 1) for item in items]
    part_owner = np.array(owner)

    def overlap_with(item: list[int], around: list[int]) -> float:
        """The share of the item that the words repeat in order; 0 if it is a paraphrase without its answer."""
        ending, question = Counter(item[-answer:]), item[:-answer]
        if 2 * (ending & Counter(around)).total() < ending.total():
            if not question or common_subsequence(question, around) < copy * len(question):
                return 0.0
        return common_subsequence(item, around) / len(item)

    def enough_around(some: Passages, found: np.ndarray, part: np.ndarray) -> np.ndarray:
        """Which pairs of a passage and a part can reach the overlap at all."""
        enough, item = np.zeros(len(found), dtype=bool), part_owner[part]
        for j in np.unique(item):
            own = np.flatnonzero(item == j)
            enough[own] = some.shared_around(found[own], held[j], len(items[j])) / len(items[j]) >= overlap
        return enough

    def near(some: Passages) -> Iterator[tuple[int, int, float]]:
        """Passages and parts of items that share enough words and are close in the latent space."""
        passage, word = some.pairs(space.number)
        found, item = space.sharing(passage, word, least)
        enough = enough_around(some, found, item)
        found, item = found[enough], item[enough]
        candidates = np.isin(passage, found)
        passage, word = passage[candidates], word[candidates]
        for part in slices(passage):
            own, vectors = space.vectors(passage[part], word[part])
            latent = vectors @ basis[own]
            latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)
            numbers = np.unique(passage[part])
            pairs = slice(np.searchsorted(found, numbers[0]), np.searchsorted(found, numbers[-1], side="right"))
            cosines = (latent[np.searchsorted(numbers, found[pairs])] * queries[item[pairs]]).sum(axis=1)
            close = cosines >= cosine
            yield from zip(found[pairs][close].tolist(), item[pairs][close].tolist(), cosines[close].tolist(), strict=True)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in passages_of(batches):
            best: dict[tuple[int, int], tuple[float, float, int]] = {}
            for passage, part, c in near(some):
                j = owner[part]
                doc, first, around = some.around(passage, len(items[j]))
                share = overlap_with(items[j], around)
                if share >= overlap and (share, c) > best.get((doc, j), (0, 0))[:2]:
                    best[doc, j] = share, c, first
            rows = [(some.doc_ids[doc], item_ids[j], c, share, first) for (doc, j), (share, c, first) in best.items()]
            columns = zip(*rows, strict=True) if rows else [[]] * len(TYPES)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, TYPES.values(), strict=True)], names=list(TYPES))

    return docs.mapInArrow(search, LEAKS)


def benchmark_leaks(
    spark: SparkSession,
    docs: DataFrame,
    benchmark: DataFrame,
    terms: int = 16,
    least: int = 3,
    cosine: float = 0.4,
    overlap: float = 0.7,
    answer: int = 5,
    copy: float = 0.85,
    block: int = 256,
) -> DataFrame:
    """Every document and benchmark item of which it holds a copy or paraphrase.

    Returns doc_id, item_id, cosine (in the latent space), overlap (the share of the
    item's words that the document repeats in order) and first_word, from where on it was
    found. The last ``answer`` words of an item may be missing if the document repeats at
    least ``copy`` of those before. Passages and items are compared by the ``terms`` rarest words of each part
    of an item, of which a passage needs ``least``. Items are worked off in blocks of ``block`` parts, each
    against all documents, so memory doesn't grow with the benchmark. Word counts, the latent
    space and the search cover all documents. Null texts count as empty;
    items with fewer than ``least`` distinct words match nothing. Repeated documents and
    items each give their rows.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    items = (r for r in benchmark.select("item_id", "text").toLocalIterator() if len(set(words_of(r["text"] or ""))) >= least)
    found = spark.createDataFrame([], LEAKS)
    for some in blocks(items, block):
        found = found.unionByName(leaks_of_block(spark, docs, some, terms, least, cosine, overlap, answer, copy))
    return written(spark, found, "leaks")
