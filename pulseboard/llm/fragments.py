"""Byte-pair encoding of texts cut where no token can reach across.

Merging only ever builds tokens of the vocabulary. Two neighbouring bytes that stand
side by side in none of them therefore never merge, and a word can be cut between them:
its fragments are encoded one by one and put together again. Distinct words and
fragments are encoded once.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise
from operator import add

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from pulseboard.llm.common import by_size
from pulseboard.llm.tokens import WORD_START, WordSplitter, byte_symbols

#: Bytes that a remembered word takes beside its characters.
ENTRY = 280


class FragmentCodec:
    """Encodes and decodes with a byte-level BPE file of the ``tokenizers`` library.

    ``room`` bounds the memory for words and fragments in bytes, as estimated; beyond it
    the memory starts anew.
    """

    def __init__(self, path: str, room: int = 300_000_000):
        tokenizer = Tokenizer.from_file(path)
        spec = json.loads(tokenizer.to_str())
        model, decoder = spec["model"], spec["decoder"]
        if model["type"] != "BPE" or model.get("continuing_subword_prefix") or model.get("ignore_merges"):
            raise ValueError("only plain BPE vocabularies can be cut into fragments")
        if decoder and decoder["type"] != "ByteLevel":
            raise ValueError(f"unknown decoder: {decoder}")
        end = model.get("end_of_word_suffix") or ""
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.encode_last = tokenizer.model.tokenize
        self.encode_inner = BPE(vocab=model["vocab"], merges=merges).tokenize if end else self.encode_last
        #: All pairs of bytes that stand side by side in a token.
        self.joined = {a + b for token in model["vocab"] for a, b in pairwise(token.removesuffix(end))}
        self.split = WordSplitter(spec)
        #: A word keeps the space before it only where the split does.
        self.lead = " " if self.split(" a") != self.split("a") else ""
        self.symbols = byte_symbols()  # a byte's number is that of its Latin-1 character
        self.bytes = {ord(symbol): byte for byte, symbol in self.symbols.items()} if decoder else None
        self.between = "" if decoder else " "
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.find_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")" if self.special else "(?!)")
        self.room = self.left = room
        self.fragments: dict[tuple[str, bool], tuple[bytes, str]] = {}
        self.words: dict[str, tuple[bytes, str]] = {}

    def cut(self, part: str) -> list[str]:
        """The fragments of one part of a word, written in byte symbols."""
        cuts = [i for i in range(1, len(part)) if part[i - 1 : i + 1] not in self.joined]
        return [part[a:b] for a, b in pairwise([0, *cuts, len(part)])]

    def tokens(self, symbols: str, last: bool = True) -> tuple[bytes, str]:
        """Ids (32-bit) and token texts of what no merge can leave."""
        tokens = (self.encode_last if last else self.encode_inner)(symbols)
        return array("I", [t.id for t in tokens]).tobytes(), self.between.join([t.value for t in tokens])

    def fragment(self, symbols: str, last: bool = False) -> tuple[bytes, str]:
        known = self.fragments.get((symbols, last))
        if known is None:
            known = self.fragments[symbols, last] = self.tokens(symbols, last)
            self.left -= ENTRY + len(symbols) + len(known[0]) + len(known[1])
        return known

    def word(self, word: str) -> tuple[bytes, str]:
        """Ids and decoded text of what stands between two starts of words."""
        found = []
        letters = word.isascii() and word.isalpha()
        for part in [word.lower() if self.split.lowers else word] if letters else self.split(word):
            latin = part if part.isascii() else part.encode().decode("latin-1")
            symbols = part if letters else latin.translate(self.symbols)
            if self.joined.issuperset(map(add, symbols, symbols[1:])):
                found.append(self.tokens(symbols))
            else:
                *inner, last = self.cut(symbols)
                found += map(self.fragment, inner)
                found.append(self.fragment(last, True))
        if len(found) == 1 and not self.bytes:
            return found[0]
        text = self.between.join([text for _, text in found])
        if self.bytes:
            text = text.translate(self.bytes).encode("latin-1").decode(errors="replace")
        return b"".join([ids for ids, _ in found]), text

    def __call__(self, texts: list[str]) -> tuple[list[bytes], list[str]]:
        """Ids and decoded text of every text."""
        if self.left < 0:
            self.fragments, self.words, self.left = {}, {}, self.room
        split = []
        for text in texts:
            pieces = self.find_special.split(text)
            words = []
            for i, piece in enumerate(pieces):
                if i % 2:
                    words.append(piece)
                else:
                    head, *rest = WORD_START.split(piece)
                    words += [head, *([f" {word}" for word in rest] if self.lead else rest)]
            split.append(words)
        for word in set(chain.from_iterable(split)).difference(self.words):
            special = self.special.get(word)
            known = self.word(word) if special is None else (array("I", [special]).tobytes(), word)
            self.words[word] = known
            self.left -= ENTRY + len(word) + len(known[0]) + len(known[1])
        coded = [[self.words[word] for word in words] for words in split]
        return (
            [b"".join([ids for ids, _ in words]) for words in coded],
            [self.between.join([text for ids, text in words if ids]) for words in coded],
        )


@lru_cache(maxsize=1)
def codec(path: str) -> FragmentCodec:
    """The worker's codec, kept from task to task."""
    return FragmentCodec(path)


def encoded_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids of every whole text, and the text that they decode to.

    Returns doc_id, ids (array of int) and decoded, as the library gives them without
    added special tokens, truncation and padding; a special token's string in a text is
    that token. A null text counts as empty and gives no ids. Every row gives one row,
    repeated and null ids included; other columns are left out.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = codec(tokenizer)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in by_size(texts):
                ids, decoded = code(texts[part])
                ends = np.cumsum([0, *[len(i) // 4 for i in ids]], dtype=np.int32)
                flat = pa.array(np.frombuffer(b"".join(ids), dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[part], pa.ListArray.from_arrays(ends, flat), pa.array(decoded, pa.string())],
                    ["doc_id", "ids", "decoded"],
                )

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(encode, "doc_id long, ids array<int>, decoded string")


def encoded_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per text of ``encoded_texts``: the number of ids, and digests of ids and decoded text."""
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded_texts(docs, tokenizer).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
