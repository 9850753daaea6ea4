"""The training-data operators over a folder of Parquet tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pulseboard.llm.common import read, written
from pulseboard.llm.decontamination import benchmark_leaks
from pulseboard.llm.embeddings import duplicate_vectors
from pulseboard.llm.fragments import encoded_digests
from pulseboard.llm.licenses import license_scan
from pulseboard.llm.packing import best_fit_packing, token_pieces
from pulseboard.llm.quality import quality_scores
from pulseboard.llm.sequence_files import read_documents, write_sequences
from pulseboard.llm.sharding import hilbert_shards, shard_places
from pulseboard.llm.simhash import simhash_groups
from pulseboard.llm.token_counts import token_counts
from pulseboard.session import fresh_dir


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in training sequences of 2048 byte-level BPE ids."""
    docs = read(spark, folder, "documents")
    pieces = written(spark, token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0, size=2048), "pieces")
    return best_fit_packing(spark, pieces, size=2048)


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as read back from the Arrow files of the corpus' token ids."""
    docs = read(spark, folder, "documents")
    files = write_sequences(spark, docs, tokenizer_file("word_bpe_49k.json"), 2, fresh_dir(spark, "sequences"))
    return read_documents(files)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, with those beyond 1024 tokens marked."""
    return token_counts(read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), limit=1024)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """24 shards of equally many documents, each narrow in language, source and size."""
    return shard_places(hilbert_shards(spark, read(spark, folder, "documents"), shards=24, law="rows"), "rows")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word SimHash differs in two bits at most."""
    return simhash_groups(spark, read(spark, folder, "documents"), shingle=3, distance=2)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return duplicate_vectors(spark, read(spark, folder, "embeddings"), threshold=0.95)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan(spark, read(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    return quality_scores(spark, docs, labels).select("doc_id", "held_out", "score", "predicted")


def documents_with_benchmark_text(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return benchmark_leaks(spark, read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    return encoded_digests(read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
