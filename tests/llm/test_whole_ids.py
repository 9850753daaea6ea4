"""Ids stay whole beside missing ones, and rows that share an id stay apart."""

import os

import pytest

import corpus_pipeline
from pulseboard.llm import embeddings, licenses, packing, sequence_files, simhash, token_counts

BIG = 2**53 + 1


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(BIG, "a b c d"), (None, "e f g h"), (None, None), (BIG, "other words")]
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ids(df):
    return sorted((r["doc_id"] for r in df.collect()), key=lambda i: (i is None, i))


def test_a_null_id_changes_no_other(spark, docs, scratch):
    whole = [BIG, BIG, None, None]
    pieces = packing.token_pieces(docs, tokenizer("byte_bpe_50k.json"), 0, 2048)
    assert ids(pieces) == ids(packing.best_fit_packing(spark, pieces)) == whole
    assert ids(simhash.simhash_groups(spark, docs)) == whole
    assert ids(token_counts.token_counts(docs, tokenizer("byte_bpe_50k.json"))) == whole
    files = sequence_files.write_sequences(spark, docs, tokenizer("word_bpe_49k.json"), 2, scratch)
    assert ids(sequence_files.read_documents(files)) == whole


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError):
        token_counts.MergeCounter(tokenizer("word_bpe_49k.json"))


def test_labels_belong_to_rows(spark):
    notice = " ".join(next(text for label, text in licenses.TEMPLATES if label.startswith("gpl")).split())
    rows = spark.createDataFrame([(1, notice), (1, "plain words"), (None, notice), (None, "plain words")], "doc_id long, text string")
    got = licenses.license_scan(spark, rows).select("doc_id", "labels").collect()
    assert sorted((r["doc_id"] or 0, bool(r["labels"])) for r in got) == [(0, False), (0, True), (1, False), (1, True)]
    assert licenses.license_scan(spark, rows.limit(0)).count() == 0


def test_vectors_that_share_an_id_link_apart(spark):
    rows = spark.createDataFrame([(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.01]), (3, [1.0, 0.02])], "vec_id long, embedding array<float>")
    got = sorted((r["vec_id"], r["n_links"], r["component_id"]) for r in embeddings.duplicate_vectors(spark, rows).collect())
    assert got == [(1, 0, 1), (1, 2, 1), (2, 2, 1), (3, 2, 1)]
    assert embeddings.duplicate_vectors(spark, rows.limit(0)).count() == 0


def test_pipeline_keeps_columns_named_like_its_own(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("*", "'mine' AS row_key", "doc_id AS score", "'x' AS predicted")
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert 0 < kept.where("row_key = 'mine' AND score = doc_id AND predicted = 'x'").count() == kept.count()
