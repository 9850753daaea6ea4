"""The corpus pipeline: documents to packed training sequences, stage by stage.

Each stage reads what the one before has written, so a lost executor or a restart costs
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.common import read, written
from pulseboard.llm.decontamination import benchmark_leaks
from pulseboard.llm.on_tables import tokenizer_file
from pulseboard.llm.packing import best_fit_packing, token_pieces
from pulseboard.llm.quality import quality_scores
from pulseboard.llm.simhash import simhash_groups


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents whose predicted quality is 1.

    The scores are written before they are compared, so that each is computed once.
    """
    scored = written(spark, quality_scores(spark, numbered(docs), read(spark, sf_dir, "labels")), "scored-documents")
    return named(scored.filter("predicted = 1"), docs)


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with numbers for the names of all columns but doc_id and text, so that none clashes."""
    return docs.toDF(*[name if name in ("doc_id", "text") else f"_{i}" for i, name in enumerate(docs.columns)])


def named(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """``numbered`` documents with the columns of ``docs`` again."""
    return rows.select(numbered(docs).columns).toDF(*docs.columns)


def keyed(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``numbered`` documents with a unique ``row_key``, since a doc_id can be missing or stand on several rows."""
    return written(spark, numbered(docs).withColumn("row_key", F.monotonically_increasing_id()), "keyed-documents")


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates: that with the smallest doc_id."""
    rows = keyed(spark, docs)
    groups = simhash_groups(spark, rows.select(F.col("row_key").alias("doc_id"), "text"), shingle=3, distance=2)
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    kept = (
        groups.select(F.col("doc_id").alias("row_key"), "component_id")
        .join(rows.select("row_key", "doc_id"), "row_key")
        .groupBy("component_id").agg(F.min_by("row_key", first).alias("row_key"))
    )
    return named(rows.join(kept, "row_key", "left_semi"), docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes the documents that hold a benchmark item."""
    rows = keyed(spark, docs)
    leaks = benchmark_leaks(spark, rows.select(F.col("row_key").alias("doc_id"), "text"), read(spark, sf_dir, "benchmark"))
    return named(rows.join(leaks.select(F.col("doc_id").alias("row_key")), "row_key", "left_anti"), docs)


def best_fit_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents' token ids into sequences of 2048."""
    pieces = token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0, size=2048)
    return best_fit_packing(spark, written(spark, pieces, "pieces"), size=2048)


STAGES = [
    ("quality classifier", quality_classifier),
    ("SimHash near-dedup", simhash_near_dedup),
    ("benchmark decontamination", benchmark_decontamination),
    ("best-fit packing", best_fit_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
