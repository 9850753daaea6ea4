"""Ids found word by word equal those of the whole text."""

import os

import pytest

from pulseboard.llm.tokens import TextEncoder

TEXTS = [
    "", " ", "  ", "one", " one", "one ", "one two  three", "one \n two\n three", "tab \t end", "no break   space",
    "Été, l'été.  Über 12 345!", "it's we'll <|endoftext|> on", "one two three one two", "control \x85 and \x1c\x1d marks",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("room", [1, 1_000_000])
def test_ids_of_texts_with_any_spaces(name, room):
    encode = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name), room)
    for _ in range(2):
        assert encode(TEXTS) == [encode.whole_ids(text) for text in TEXTS]
