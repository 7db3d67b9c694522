"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns documents
with the same columns; the last returns the packed pieces. Every stage's result is
written to the shared work folder, so a later failure does not repeat it. Stages that
read texts in Python have the session send them in small batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import exact_dedup, near_dedup, packing, quality_rules, source_mixing
from tidemark.llm.tables import stored
from tidemark.session import send_small_batches
from tidemark.sources.tables import read_parquet_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass every quality rule."""
    send_small_batches(spark)
    return quality_rules.keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.keep_one(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    send_small_batches(spark)
    return near_dedup.keep_one(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in the proportions of the mix, each as often as it is drawn."""
    return source_mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of tokenised documents in sequences of up to 2048 tokens."""
    send_small_batches(spark)
    return packing.pack(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``sf_dir``."""
    docs = read_parquet_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
