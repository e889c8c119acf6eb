"""Turns raw documents into packed training sequences.

Each stage works on all that the one before kept: poor texts go, exact copies go, one document
of each near-copy group stays, secrets are masked, and the rest is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerframe.llm.common import table, word_tokenizer
from tickerframe.llm.exact_copies import drop_copies
from tickerframe.llm.packing import pack_texts
from tickerframe.llm.quality_model import keep_good
from tickerframe.llm.secret_scan import mask_secrets
from tickerframe.llm.simhash import drop_near_copies
from tickerframe.session import written


def quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    return keep_good(docs, table(spark, tables, "labels"))


def exact_dedup(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one document of each set of equal texts."""
    return drop_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return drop_near_copies(docs)


def secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Masks credentials in the texts."""
    return mask_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Places every document's token pieces in sequences of at most 2048 tokens."""
    return pack_texts(docs, word_tokenizer())


STAGES = [
    ("quality", quality),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages on ``documents``; each result is stored and read again by the next stage."""
    docs = table(spark, tables, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, tables), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, tables)
