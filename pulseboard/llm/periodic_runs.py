"""Stretches of a text that repeat themselves over and over, found on a grammar of its words.

Re-Pair turns the word numbers of many texts into one grammar: pairs of neighbours that
occur often become symbols, again and again, until every text is one symbol. A repetition
lies wholly in one half of a symbol or crosses the middle, so each symbol's middle is
searched once, wherever and however often the symbol stands in the texts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.common import by_size

LEAST, REPEATS = 6, 4
Run = tuple[int, int, int]  # first word, word after the last, period


def long_enough(start: int, end: int, period: int) -> bool:
    return end - start >= max(LEAST, REPEATS * period)


class RunFinder:
    """Finds the runs of several texts, given as one array of word numbers.

    ``text`` says to which text each word belongs; a text's words stand together.
    """

    def __init__(self, words: np.ndarray, text: np.ndarray):
        self.words, n = words, len(words)
        self.next_symbol = int(words.max(initial=-1)) + 1
        room = self.next_symbol + n
        self.size, self.start = np.ones(room, dtype=np.int64), np.zeros(room, dtype=np.int64)
        self.runs: dict[int, list[Run]] = {}  # by symbol, counted from its first word
        self.with_runs = np.zeros(room, dtype=bool)
        pair = np.where(text[:-1] == text[1:], words[:-1] << 32 | words[1:], -1 - np.arange(max(n - 1, 0)))
        #: The places of every pair of words, each pair's together in ascending order.
        self.places = np.argsort(pair, kind="stable")
        ordered = pair[self.places]
        group = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if n > 1 else np.zeros(0, dtype=np.int64)
        self.groups = np.r_[group, len(pair)]
        self.rank = np.empty(len(pair), dtype=np.int64)
        self.rank[self.places] = np.arange(len(pair))
        self.symbols, self.at, self.text = words.copy(), np.arange(n), text

    def find(self) -> dict[int, list[Run]]:
        """The runs of each text that has any, by start and period, counted from its first word."""
        while self.replace(self.frequent_pairs()):
            pass
        while self.replace(self.all_pairs()):
            pass
        return {
            text: sorted(self.runs[symbol], key=lambda run: (run[0], run[2]))
            for text, symbol in zip(self.text.tolist(), self.symbols.tolist(), strict=True) if self.with_runs[symbol]
        }

    def frequent_pairs(self) -> np.ndarray:
        """Where a repeated pair is more frequent than those that overlap it."""
        pair = self.symbols[:-1] << 32 | self.symbols[1:]
        kind = ((pair.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)
        inside = self.text[:-1] == self.text[1:]
        often = np.bincount(kind[inside], minlength=1 << 20)[kind]
        weight = np.where(inside & (often > 1), often << 20 | kind, 0)
        padded = np.r_[0, weight, 0]
        here = np.flatnonzero((weight > 0) & (weight >= padded[:-2]) & (weight >= padded[2:]))
        if len(here) > 1:  # of equal pairs that overlap, as in "a a a", every second one
            stretch = np.cumsum(np.r_[True, np.diff(here) != 1])
            here = here[(np.arange(len(here)) - np.searchsorted(stretch, stretch)) % 2 == 0]
        return here

    def all_pairs(self) -> np.ndarray:
        """Every second place of each text."""
        place = np.arange(len(self.text)) - np.searchsorted(self.text, self.text)
        return np.flatnonzero((self.text[:-1] == self.text[1:]) & (place[:-1] % 2 == 0))

    def replace(self, here: np.ndarray) -> bool:
        """Makes a symbol of each distinct pair at the given places and puts it there."""
        if not len(here):
            return False
        pairs, first, which = np.unique(self.symbols[here] << 32 | self.symbols[here + 1], return_index=True, return_inverse=True)
        left, right = pairs >> 32, pairs & 0xFFFFFFFF
        new = self.next_symbol + np.arange(len(pairs))
        self.next_symbol += len(pairs)
        self.start[new], self.size[new] = self.at[here[first]], self.size[left] + self.size[right]
        self.search(new, left, right)
        self.symbols[here] = new[which]
        stays = np.ones(len(self.symbols), dtype=bool)
        stays[here + 1] = False
        self.symbols, self.at, self.text = self.symbols[stays], self.at[stays], self.text[stays]
        return True

    def search(self, new: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
        """The runs of new symbols: those of their halves and those across the middle.

        The two words at the middle of a run stand in it at least three times, so most
        symbols need no closer look.
        """
        start, end = self.start[new], self.start[new] + self.size[new]
        rank = self.rank[start + self.size[left] - 1]
        group = np.searchsorted(self.groups, rank, side="right")
        low, high = self.groups[group - 1], self.groups[group] - 1
        near = 0
        for step in (-2, -1, 1, 2):
            place = self.places[np.clip(rank + step, low, high)]
            near = near + ((rank + step >= low) & (rank + step <= high) & (place >= start) & (place + 1 < end))
        crossed = (near >= 2) & (end - start >= LEAST)
        for i in np.flatnonzero(crossed | self.with_runs[left] | self.with_runs[right]).tolist():
            a, b, half = int(start[i]), int(end[i]), int(self.size[left[i]])
            across = self.across(a, a + half, b, self.places[low[i] : high[i] + 1]) if crossed[i] else []
            inner = self.runs.get(int(left[i]), []) + [(s + half, e + half, p) for s, e, p in self.runs.get(int(right[i]), [])]
            runs = across + [r for r in inner if not any(r[2] == p and s <= r[0] and r[1] <= e for s, e, p in across)]
            if runs:
                self.runs[int(new[i])], self.with_runs[new[i]] = runs, True

    def across(self, start: int, middle: int, end: int, places: np.ndarray) -> list[Run]:
        """Runs within ``start`` to ``end`` that cross ``middle``, counted from ``start``.

        On one side of the middle such a run goes on for two periods or more. Candidates
        for the period are the distances to the other places of the pair at the middle.
        """
        low, high = np.searchsorted(places, [start, end - 1])
        away = places[low:high] - (middle - 1)
        period, side = np.abs(away), np.sign(away)
        fits = (period > 0) & (period * REPEATS <= end - start) & (middle + 2 * away <= end) & (middle + 2 * away >= start)
        period, side = period[fits], side[fits]
        base = np.where(side > 0, middle, middle - 2 * period)
        for part in range(5):  # a few words first
            probe = base + np.minimum(period * part // 4, period - 1)
            same = self.words[probe] == self.words[probe + period]
            period, side, base = period[same], side[same], base[same]
        order = np.argsort(period, kind="stable")
        period, base = period[order], base[order]
        found: dict[tuple[int, int], int] = {}
        while len(period):
            p, b = int(period[0]), int(base[0])
            after = self.agree(b, b + p, end - b - p)
            keep = np.arange(len(period)) > 0
            if after >= p:
                first = b - self.agree_before(b, b + p, b - start)
                last = b + p + after
                if first < middle < last and long_enough(first, last, p):
                    found.setdefault((first - start, last - start), p)
                    keep &= (period % p != 0) | (base < first) | (base + 2 * period > last)
            period, base = period[keep], base[keep]
        return [(s, e, p) for (s, e), p in found.items()]

    def agree(self, a: int, b: int, most: int) -> int:
        """How many words from ``a`` on equal those from ``b`` on."""
        done, step = 0, 32
        while done < most:
            step = min(2 * step, most - done)
            differ = self.words[a + done : a + done + step] != self.words[b + done : b + done + step]
            if differ.any():
                return done + int(differ.argmax())
            done += step
        return most

    def agree_before(self, a: int, b: int, most: int) -> int:
        """How many words before ``a`` equal those before ``b``."""
        done, step = 0, 32
        while done < most:
            step = min(2 * step, most - done)
            differ = self.words[a - done - step : a - done] != self.words[b - done - step : b - done]
            if differ.any():
                return done + int(differ[::-1].argmax())
            done += step
        return most


def runs_of(texts: list[list[bytes]]) -> dict[int, list[Run]]:
    """The runs of every text that has any, by the text's place in the list."""
    numbers = defaultdict(count().__next__)
    sizes = [len(words) for words in texts]
    words = np.fromiter((numbers[word] for text in texts for word in text), dtype=np.int64, count=sum(sizes))
    return RunFinder(words, np.repeat(np.arange(len(texts)), sizes)).find()


def collapsed(words: list[bytes], runs: list[Run]) -> bytes:
    """The text with each run cut down to its first period."""
    if runs:
        kept = np.ones(len(words), dtype=bool)
        for start, end, period in runs:
            kept[start + period : end] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return b" ".join(words)


RUNS = "array<struct<start: long, length: long, period: long>>"


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of every whole text, and the text with each run cut down to one period.

    Words stand between ASCII white space and are numbered from 0. A run is a stretch in
    which words a period apart are equal; it has the smallest such period, at least four
    periods and six words, and no neighbouring word goes on with it. Returns doc_id, runs
    (by start, then period) and collapsed (the words kept, joined by one space). A null
    text counts as empty and has no runs. Every row gives one row, repeated and null ids
    included; other columns are left out.
    """
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in by_size(texts):
                words = [text.split() for text in texts[part]]
                found = runs_of(words)
                runs = [[(s, e - s, p) for s, e, p in found.get(i, [])] for i in range(len(words))]
                kept = pa.array([collapsed(w, found.get(i, [])) for i, w in enumerate(words)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[part], pa.array(runs, kind), kept.cast(pa.string())], ["doc_id", "runs", "collapsed"]
                )

    text = F.coalesce("text", F.lit("")).cast("binary")  # bytes split at ASCII white space alone
    return docs.select(F.col("doc_id").cast("long"), text.alias("text")).mapInArrow(find, f"doc_id long, runs {RUNS}, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """Per text of ``periodic_runs``: the number of runs, the most repeated one, and digests.

    That run has the greatest length by period; of several, the earliest and then the
    shortest period counts. Without runs its four columns are null. ``runs_sha256`` is
    taken of a line ``start,length,period`` for each run.
    """
    line = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    lines = F.when(F.size("runs") > 0, F.concat(F.array_join(line, "\n"), F.lit("\n"))).otherwise("")
    more = "r.length * b.period > b.length * r.period"  # runs come by start and period, so the first of equals stays
    top = F.expr(f"aggregate(runs, runs[0], (b, r) -> if({more}, r, b))")
    return found.withColumn("top", F.when(F.size("runs") > 0, top)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.floor(F.col("top.length") * 1000 / F.col("top.period")).cast("long").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
