"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and works on all documents that the stage
before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlint.llm.exact_dedup import remove_exact_copies
from ledgerlint.llm.mixing import QUALITY_TARGETS, mix, quality_labels, take_copies
from ledgerlint.llm.near_dedup import without_near_copies
from ledgerlint.llm.packing import pack_documents
from ledgerlint.llm.storage import saved
from ledgerlint.llm.toxicity import THRESHOLD, learn, toxicity
from ledgerlint.llm.words import vocabulary_file


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity grammar, learned from ``labels``, doesn't reject."""
    lexicon = learn(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity(lexicon) < THRESHOLD)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return remove_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: five-word shingles, similarity 0.8 or more."""
    return without_near_copies(docs, percent=80)


def mix_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """As many copies of each document as bring good and poor text to their target shares."""
    labels = quality_labels(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return take_copies(docs, mix(docs, labels, QUALITY_TARGETS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in training sequences of at most 4096 tokens."""
    return pack_documents(docs, vocabulary_file(), end_id=2)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_copies),
    ("near dedup", remove_near_copies),
    ("mixing", mix_quality),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, sf_dir)
