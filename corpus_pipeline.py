"""Cleans and tokenises a document collection for language-model training.

``documents`` pass through the stages in order.  Each stage works on all that
the one before it kept, and its result is written to shared storage and read
back, so a lost executor never sends the run back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventscope.llm import (byte_bpe, decontamination, exact_dedup, near_dedup,
                            toxicity)
from eventscope.sources.sinks import save_table
from eventscope.sources.tables import table_path


def reject_toxic(spark: SparkSession, docs: DataFrame,
                 sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    return toxicity.drop_toxic(
        spark, docs, spark.read.parquet(table_path(sf_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame,
                      sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_copies(spark, docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame,
                     sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most five-word shingles."""
    return near_dedup.drop_near_copies(spark, docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame,
                        sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of ``benchmark``."""
    return decontamination.drop_contaminated(
        spark, docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def encode_texts(spark: SparkSession, docs: DataFrame,
                 sf_dir: str) -> DataFrame:
    """Token ids of every text, and the text that they decode to."""
    return byte_bpe.encode_and_decode(docs, byte_bpe.load_ranks(spark))


STAGES = [
    ("toxicity", reject_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_text),
    ("byte_bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the encoded texts."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = save_table(spark, stage(spark, docs, sf_dir),
                          f"corpus_{name}")
    return docs
