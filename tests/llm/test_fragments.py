"""Encoding by fragments equals the tokenizers library on odd texts."""

import hashlib
import os

import pytest
from tokenizers import Tokenizer

from pulseboard.llm.fragments import FragmentCodec, encoded_digests, encoded_texts

TEXTS = [
    None, "", " ", "a", "a  b\n\n c", "<|endoftext|> x  <|endoftext|>", "it's 'super ''s", "é漢字 ² 23² x", "🙂🙂 🙂",
    "ab" * 3000, "x " * 5000, "ΟΔΟΣ İI", "qzxjq wvvkzq 12ab34", "é ́a",
]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_and_decoded_text_equal_the_librarys(spark, name):
    library = Tokenizer.from_file(path(name))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids int").repartition(3)
    got = {r["doc_id"]: (r["ids"], r["decoded"]) for r in encoded_texts(docs, path(name)).collect()}
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i] == (ids, library.decode(ids, skip_special_tokens=False)), text


def test_words_are_cut_only_where_no_token_reaches_across():
    codec = FragmentCodec(path("word_bpe_49k.json"))
    vocabulary = [token.removesuffix("</w>") for token in Tokenizer.from_file(path("word_bpe_49k.json")).get_vocab()]
    word = "qzxjqthe"
    assert "".join(codec.cut(word)) == word and len(codec.cut(word)) > 1
    for a, b in zip(codec.cut(word), codec.cut(word)[1:]):
        assert not any(a[-1] + b[0] in token for token in vocabulary)


def test_repeated_and_missing_ids_keep_their_rows_and_an_empty_table_has_none(spark):
    docs = spark.createDataFrame([(2**53 + 1, "a b"), (None, None), (2**53 + 1, "a b")], "doc_id long, text string")
    got = encoded_digests(docs, path("word_bpe_49k.json")).collect()
    assert sorted((r["doc_id"] or 0, r["n_tokens"]) for r in got) == [(0, 0), (2**53 + 1, 2), (2**53 + 1, 2)]
    assert {r["ids_sha256"] for r in got if not r["n_tokens"]} == {hashlib.sha256(b"").hexdigest()}
    assert encoded_digests(docs.limit(0), path("word_bpe_49k.json")).count() == 0
