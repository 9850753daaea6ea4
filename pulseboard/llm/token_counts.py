"""Token counts of texts by byte-pair merging over arrays of pre-tokens.

All distinct pre-tokens of a batch lie in one flat array of symbols. Each round
looks up the rank of every neighbouring pair, takes the lowest rank of each
pre-token and merges that pair wherever it stands in it, for all pre-tokens at
once. What is left when no pair has a rank are the tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.common import by_size
from pulseboard.llm.tokens import BYTE_LEVEL, WORD_START, byte_symbols

PRE_TOKEN = regex.compile(BYTE_LEVEL)
NO_RANK = np.iinfo(np.int64).max


class MergeCounter:
    """Counts tokens with the merges of a byte-level ``tokenizers`` file."""

    def __init__(self, path: str, room: int = 24_000_000):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        plain = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        split = spec["pre_tokenizer"] or {}
        if spec["normalizer"] or spec["model"].get("end_of_word_suffix") or any(split.get(k, v) != v for k, v in plain.items()):
            raise ValueError(f"{path} cleans up or splits texts in a way of its own")
        vocab = spec["model"]["vocab"]
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) or "(?!)")
        self.of_byte = np.zeros(256, dtype=np.int64)
        for byte, symbol in byte_symbols().items():
            self.of_byte[byte] = vocab[symbol]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], dtype=np.int64)
        self.room = self.left = room
        self.words: dict[str, int] = {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], NO_RANK)

    def symbols_left(self, pre_tokens: list[bytes]) -> np.ndarray:
        """How many symbols each non-empty pre-token keeps after all merges."""
        counts = np.fromiter(map(len, pre_tokens), dtype=np.int64, count=len(pre_tokens))
        row = np.repeat(np.arange(len(pre_tokens)), counts)
        symbol = self.of_byte[np.frombuffer(b"".join(pre_tokens), dtype=np.uint8)]
        while len(symbol) > 1:
            rank = np.full(len(symbol), NO_RANK)
            same = row[1:] == row[:-1]
            rank[:-1][same] = self.rank(symbol[:-1][same], symbol[1:][same])
            starts = np.flatnonzero(np.r_[True, ~same])
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(row)]))
            here = np.flatnonzero((rank == lowest) & (rank != NO_RANK))
            if len(here) > 1:  # of overlapping places, as in "aaa", every second one merges
                run = np.cumsum(np.r_[True, np.diff(here) != 1])
                first = np.searchsorted(run, run)
                here = here[(np.arange(len(here)) - first) % 2 == 0]
            symbol[here] = self.merged[rank[here]]
            counts -= np.bincount(row[here], minlength=len(counts))
            stays = lowest != NO_RANK  # rows without a pair are done
            stays[here + 1] = False
            row, symbol = row[stays], symbol[stays]
        return counts

    def count_words(self, words: list[str]) -> np.ndarray:
        split = [[p.encode() for p in PRE_TOKEN.findall(word)] for word in words]
        distinct = list(set(chain.from_iterable(split)))
        left = dict(zip(distinct, self.symbols_left(distinct).tolist(), strict=True))
        return np.array([sum(map(left.__getitem__, parts)) for parts in split], dtype=np.int64)

    def __call__(self, texts: list[str]) -> list[int]:
        if self.left < 0:
            self.words, self.left = {}, self.room
        found, pieces, owner = [0] * len(texts), [], []
        for i, text in enumerate(texts):
            parts = self.special.split(text)
            found[i] = len(parts) - 1
            for part in parts:
                head, *rest = WORD_START.split(part)
                pieces.append([head, *[f" {word}" for word in rest]])
                owner.append(i)
        new = list(set(chain.from_iterable(pieces)).difference(self.words))
        for word, n in zip(new, self.count_words(new).tolist(), strict=True):
            self.words[word] = n
            self.left -= 2 * len(word) + 8
        for i, parts in zip(owner, pieces, strict=True):
            found[i] += sum(map(self.words.__getitem__, parts))
        return found


@lru_cache(maxsize=1)
def counter(path: str) -> MergeCounter:
    """The worker's counter, kept from task to task."""
    return MergeCounter(path)


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """UTF-8 bytes and tokens of every text, and whether the tokens pass ``limit``.

    ``tokenizer`` is a byte-level BPE file of the ``tokenizers`` library that every
    executor can open. A special token's string in a text counts as one token, as
    it does there by default. A null text counts as empty: no bytes, no tokens.
    Every row gives one row, repeated and null ids included; other columns are
    left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(tokenizer)
        for batch in batches:
            texts = batch["text"].to_pylist()
            n = np.array([c for part in by_size(texts) for c in tokens(texts[part])], dtype=np.int64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"], "n_tokens": n, "over_limit": n > limit})

    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
