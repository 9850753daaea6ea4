"""Token ids of whole texts, each distinct word encoded once per worker."""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from codecs import charmap_decode
from collections.abc import Callable
from functools import lru_cache, partial

import regex
from tokenizers import Tokenizer

#: A single space before a visible character starts a new word for every tokenizer
#: that splits at white space, so what stands between such places encodes alone.
WORD_START = re.compile(r" (?=\S)")
#: Without such a space, a text can be cut at every space, which is quicker.
LOOSE_SPACE = re.compile(r" (?!\S)")


#: How byte-level vocabularies split a text by default.
BYTE_LEVEL = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)


def byte_symbols() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(others)}


def lower(word: str) -> str:
    """Lower case character by character, whatever stands beside it."""
    return word.lower() if word.isascii() else "".join(map(str.lower, word))


class WordSplitter:
    """What a tokenizer file does with a word before merging: its clean-up and its split."""

    def __init__(self, spec: dict):
        normalizer, splitter = spec.get("normalizer"), spec["pre_tokenizer"]
        steps = (normalizer or {}).get("normalizers", [normalizer] if normalizer else [])
        parts = splitter.get("pretokenizers", [splitter])
        self.clean_up = []
        for step in steps:
            if step["type"] in ("NFC", "NFD", "NFKC", "NFKD"):
                self.clean_up.append(partial(unicodedata.normalize, step["type"]))
            elif step["type"] == "Lowercase":
                self.clean_up.append(lower)
            elif step != {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
                raise ValueError(f"unknown clean-up: {step}")
        if parts[-1]["type"] != "ByteLevel" or parts[-1]["add_prefix_space"] or len(parts) > 2:
            raise ValueError(f"unknown split: {splitter}")
        pattern = BYTE_LEVEL
        if len(parts) == 2:
            if (parts[0]["behavior"], parts[0]["invert"], parts[1]["use_regex"]) != ("Removed", True, False):
                raise ValueError(f"unknown split: {splitter}")
            pattern = parts[0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}")
        self.find = regex.compile(pattern).findall
        #: What stays of the space before a word that is one part: letters always are.
        self.space = self(" a")[0][:-1]
        self.lowers = self("A") == ["a"]

    def letters(self, word: str) -> str:
        """The only part of a space and the ASCII letters of ``word``."""
        return self.space + (word.lower() if self.lowers else word)

    def __call__(self, word: str) -> list[str]:
        for step in self.clean_up:
            word = step(word)
        return self.find(word)


class Remembered(dict):
    """The results of a function of one argument, each found at its first use."""

    def __init__(self, find: Callable[[str], bytes]):
        super().__init__()
        self.find = find

    def __missing__(self, key: str) -> bytes:
        found = self[key] = self.find(key)
        return found


class TextEncoder:
    """Encodes texts with a byte-level ``tokenizers`` file, remembering the ids of words.

    The ids equal those of the library for the whole text, without added special
    tokens, truncation or padding. The library's model merges each distinct part of a
    word once; texts that contain a special token's string go to the library whole.
    ``room`` bounds the memory for words, in bytes of text and ids; beyond it the
    memory starts anew.
    """

    def __init__(self, path: str, room: int = 40_000_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merge = self.tokenizer.model.tokenize
        self.split = WordSplitter(json.loads(self.tokenizer.to_str()))
        self.symbols = "".join(map(byte_symbols().__getitem__, range(256)))
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.room = self.left = room
        self.words = Remembered(self.spaced_ids)
        self.parts: dict[str, bytes] = {}

    def part_ids(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            tokens = self.merge(charmap_decode(part.encode(), "strict", self.symbols)[0])
            ids = self.parts[part] = array("I", [t.id for t in tokens]).tobytes()
            self.left -= len(part) + len(ids)
        return ids

    def word_ids(self, word: str) -> bytes:
        return b"".join(map(self.part_ids, self.split(word)))

    def spaced_ids(self, word: str) -> bytes:
        """The ids of a space and ``word``."""
        letters = word.isascii() and word.isalpha()
        ids = self.part_ids(self.split.letters(word)) if letters else self.word_ids(f" {word}")
        self.left -= len(word) + len(ids)
        return ids

    def whole_ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def text_ids(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return self.whole_ids(text)
        head, *words = WORD_START.split(text) if LOOSE_SPACE.search(text) else text.split(" ")
        return self.word_ids(head) + b"".join(map(self.words.__getitem__, words))

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if self.left < 0:
            self.words.clear()
            self.parts.clear()
            self.left = self.room
        return list(map(self.text_ids, texts))


@lru_cache(maxsize=1)
def encoder(path: str) -> TextEncoder:
    """The worker's encoder, kept from task to task."""
    return TextEncoder(path)
