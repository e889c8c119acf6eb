"""Small helpers that the corpus operators share."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The white space that separates words: blank, tab, line feed, vertical tab, form feed, return.
#: ``bytes.split()`` splits on the same six characters.
SPACE = " \t\n\x0b\x0c\r"


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def set_apart(df: DataFrame, names: Iterable[str]) -> tuple[DataFrame, dict[str, str]]:
    """``df`` with the columns called like one of ``names`` renamed, and the old name of each renamed one.

    Lets an operator add columns of those names without touching the caller's; ``put_back`` undoes it.
    """
    wanted = {n.lower() for n in names}
    old = {}
    for c in df.columns:
        if c.lower() in wanted:
            new = free_name(df, f"_own_{c}")
            df, old[new] = df.withColumnRenamed(c, new), c
    return df, old


def put_back(df: DataFrame, columns: list[str], old: dict[str, str]) -> DataFrame:
    """The ``columns`` that the caller had, under their own names."""
    new = {c: n for n, c in old.items()}
    return df.select([F.col(new.get(c, c)).alias(c) for c in columns])


def without_space(text: Column) -> Column:
    """The text with every white-space character deleted; null counts as empty."""
    out = F.coalesce(text, F.lit(""))
    for c in SPACE:
        out = F.replace(out, F.lit(c), F.lit(""))
    return out


def fold(doc_id: Column, parts: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``parts``; a null id is in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts, F.lit(0))


def word_tokenizer() -> str:
    """The tokenizer file that jobs use unless told otherwise, in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn: Column, most: int) -> DataFrame:
    """Up to ``most`` texts of each label (text, label) among the labelled rows that ``learn`` admits."""
    known = labels.where(F.col(label).isin(0, 1) & learn).select("doc_id", F.col(label).cast("int").alias("label"))
    order = F.xxhash64("doc_id", "label")
    chosen = known.where("label = 0").orderBy(order).limit(most).union(
        known.where("label = 1").orderBy(order).limit(most)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")
