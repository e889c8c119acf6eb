"""Near-duplicates by SimHash: documents whose 64-bit fingerprints differ in few bits.

Two fingerprints that differ in at most two bits agree, up to one bit, on one of their halves.
So every distinct fingerprint is indexed under each half with one bit blanked out, and an
equality join on these variants finds all candidates, which are then verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tickerframe.llm.common import free_name, table
from tickerframe.llm.components import connected_components
from tickerframe.session import written

MAX_BITS = 2


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text as a signed 64-bit number.

    Words are lower-cased (A-Z) and joined to overlapping runs of ``shingle`` words; a shorter
    text is one run. A bit is set if more than half of the runs' XXH64 values (seed 42) set it.
    A text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    spans = list(zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True))
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for at in range(0, n, 65_536):
        hashes = np.array([digest(joined[a:b], 42) for a, b in spans[at : at + 65_536]], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


@F.pandas_udf(LongType())
def fingerprints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield pd.Series([fingerprint(t) for t in batch], dtype="int64")


def fingerprint_links(prints: DataFrame, direct: int = 4) -> DataFrame:
    """Links (a, b) that connect all fingerprints ``fp`` of ``prints`` with at most two other bits.

    ``prints`` holds distinct fingerprints. Variants shared by up to ``direct`` fingerprints are
    joined pair by pair. Crowded ones, where pairs would grow with the square, are linked
    through points instead: two fingerprints are at most two bits apart exactly if some point is
    within one bit of both, and at most 65 fingerprints can be that near to a point.
    """
    part = F.when(F.col("i") < 32, F.shiftrightunsigned("fp", 32)).otherwise(F.col("fp").bitwiseAND(0xFFFFFFFF))
    blank = F.expr("~shiftleft(1L, i % 32)")
    variant = part.bitwiseAND(blank).bitwiseOR(F.expr("shiftleft(cast(i AS bigint), 32)"))
    shared = (
        prints.select("fp", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("i"))
        .select("fp", variant.alias("variant"))
        .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("variant")))
        .where("n > 1")
    )
    shared = written(shared, "simhash-variants")
    few = shared.where(F.col("n") <= direct).select("variant", "fp")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS
    pairs = (
        few.withColumnRenamed("fp", "a").join(few.withColumnRenamed("fp", "b"), "variant").where("a < b").where(near)
    )
    crowd = shared.where(F.col("n") > direct).select("fp").distinct()
    flips = [F.col("fp")] + [F.expr(f"fp ^ shiftleft(1L, {i})") for i in range(64)]
    points = (
        crowd.select("fp", F.explode(F.array(*flips)).alias("point"))
        .groupBy("point")
        .agg(F.min("fp").alias("a"), F.collect_set("fp").alias("all"))
        .where(F.size("all") > 1)
        .select("a", F.explode("all").alias("b"))
        .where("a <> b")
    )
    return pairs.select("a", "b").union(points).distinct()


def print_components(prints: DataFrame) -> DataFrame:
    """(``fp``, ``component_id``) for each distinct fingerprint of ``prints`` (``id``, ``fp``)."""
    least = prints.groupBy("fp").agg(F.min("id").alias("id"))
    roots = connected_components(fingerprint_links(least.select("fp")))
    linked = least.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "root", F.coalesce("root", "fp")
    )
    components = linked.groupBy("root").agg(F.min("id").alias("component_id"))
    return linked.join(components, "root").select("fp", "component_id")


def near_copies(df: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(``key``, ``fp``, ``component_id``) for each row of ``df``.

    ``component_id`` is the smallest key among all rows that can be reached over links of at
    most two differing bits, the row itself included; null keys never win, and a component of
    null keys only has a null id. Texts without words share fingerprint 0 and are linked alike.
    """
    prints = written(df.select(F.col(key).alias("id"), fingerprints(F.col(text)).alias("fp")), "simhash-prints")
    return prints.join(print_components(prints), "fp").select(F.col("id").alias(key), "fp", "component_id")


def drop_near_copies(df: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``df`` with one document of each near-copy component: the one with the smallest key.

    Rows without a key stay only where their whole component has none. Rows that repeat the
    key of the one that stays, within its component, stay with it. Null and empty texts are near
    copies of one another. Texts of any length count whole. The rows are stored once with their
    fingerprints, so that no fingerprint is computed twice.
    """
    fp, winner = free_name(df, "_fp"), free_name(df, "_winner")
    marked = written(df.withColumn(fp, fingerprints(F.col(text))), "simhash-rows")
    stays = print_components(marked.select(F.col(key).alias("id"), F.col(fp).alias("fp"))).select(
        F.col("fp").alias(winner), "component_id"
    )
    return marked.join(
        stays, (marked[fp] == stays[winner]) & marked[key].eqNullSafe(stays["component_id"]), "left_semi"
    ).select(df.columns)


def document_near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's fingerprint and the near-copy component it belongs to."""
    found = near_copies(table(spark, tables, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
