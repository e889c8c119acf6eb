"""Importance resampling: draws the documents that look most like a target collection.

Runs of words are hashed into a fixed number of buckets. A bucket's gain says how much more
frequent it is in the target than in the documents; a document's weight is the mean gain of its
features, read from one array. Gumbel noise turns the weights into random keys, so that taking
the greatest keys is drawing without replacement in proportion to the weights.

The cutoff key is found by weighted median of medians. Every block of keys reports its median
and size; the median of these medians, weighted by size, has at least a quarter of the keys on
each side, so each round discards a fixed share until few enough keys are left to read the
cutoff off. Only the winners are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerframe.llm.common import free_name, table
from tickerframe.session import written

#: Lower-cases A-Z and turns every other ASCII character but digits and letters into a blank.
TO_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
PART = 1 << 20
SCORE_TYPE = "n_words long, n_features long, weight long"


def word_parts(text: str | None) -> Iterator[list[bytes]]:
    """The words of a whole text in lists that each cover about a megabyte."""
    data = (text or "").encode("utf-8", "replace").translate(TO_WORDS)
    at = 0
    while at < len(data):
        end = data.find(b" ", at + PART)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


def feature_buckets(text: str | None, longest: int, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each part of a text: its number of words, and the bucket of every run of words that ends there."""
    before: list[bytes] = []
    for words in word_parts(text):
        found = [crc32(w) for w in words]
        row = before + words
        for n in range(2, longest + 1):
            first = max(0, len(before) - n + 1)
            found += [crc32(b" ".join(row[i : i + n])) for i in range(first, len(row) - n + 1)]
        before = row[len(row) - longest + 1 :] if longest > 1 else []
        yield len(words), np.array(found, dtype=np.int64) % buckets


def bucket_counts(df: DataFrame, text: str, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket; every task sends one row a bucket at most."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for value in batch.iloc[:, 0]:
                for _, part in feature_buckets(value, longest, buckets):
                    total += np.bincount(part, minlength=buckets)
        at = np.nonzero(total)[0]
        yield pd.DataFrame({"bucket": at, "n": total[at]})

    parts = df.select(text).mapInPandas(count, "bucket long, n long")
    out = np.zeros(buckets, dtype=np.int64)
    for bucket, n in parts.groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the log of how much likelier each bucket is in the target, rounded down."""
    n = float(len(source))
    ratio = (target + 1.0) * (source.sum() + n) / ((source + 1.0) * (target.sum() + n))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def mean_gain(gains: np.ndarray, text: Column, longest: int, spark: SparkSession) -> Column:
    """A struct column: words, features and the mean gain of the features, rounded down (0 without any)."""
    shared = spark.sparkContext.broadcast(gains)

    @F.pandas_udf(SCORE_TYPE)
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            out = np.zeros((len(batch), 3), dtype=np.int64)
            for i, value in enumerate(batch):
                for n, part in feature_buckets(value, longest, len(shared.value)):
                    out[i] += n, len(part), shared.value[part].sum()
            out[:, 2] //= np.maximum(out[:, 1], 1)
            yield pd.DataFrame(out, columns=["n_words", "n_features", "weight"])

    return score(text)


def select_greatest(keys: DataFrame, order: list[str], n: int, few: int = 20_000, blocks: int = 1024) -> DataFrame:
    """The ``n`` first rows of ``keys`` in the ascending order of the columns ``order``.

    The order must tell all rows apart. Weighted median of medians: at most ``blocks`` medians
    and, at the end, ``few`` keys reach the driver. Candidates are written anew each round, and
    since their number falls by a fixed share, so does the work.
    """
    if n <= 0:
        return keys.limit(0)
    key = F.struct(*order)
    left = keys.select(*order, F.pmod(F.xxhash64(*order), F.lit(blocks)).alias("block"))
    total, need = left.count(), n
    if need >= total:
        return keys

    def literal(row) -> Column:
        return F.struct(*[F.lit(row[c]).cast(left.schema[c].dataType).alias(c) for c in order])

    while total > few:
        inside = Window.partitionBy("block")
        middle = left.withColumns({
            "at": F.row_number().over(inside.orderBy(*order)), "size": F.count(F.lit(1)).over(inside)
        }).where("at = floor((size + 1) / 2)")
        medians = middle.select(key.alias("k"), "size").orderBy("k").collect()
        reach = np.cumsum([m["size"] for m in medians])
        pivot = literal(medians[int(np.searchsorted(reach, total / 2))]["k"])
        upto = left.where(key <= pivot).count()
        if upto >= need:
            left = written(left.where(key <= pivot), "resample-candidates")
            total = upto
        else:
            left = written(left.where(key > pivot), "resample-candidates")
            total, need = total - upto, need - upto
    cutoff = left.select(key.alias("k")).orderBy("k").collect()[need - 1]["k"]
    return keys.where(key <= literal(cutoff))


def ranked(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """``df`` with the place of each row in the ascending order of the columns ``order``, from 1.

    Ranges of the order are sorted apart; a range's places start after the rows of those before.
    """
    place = F.monotonically_increasing_id()
    rows = written(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(name, place), "resample-ranges")
    part = F.shiftright(name, 33)
    sizes = rows.groupBy(part.alias("part")).count()
    before = F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("part", F.coalesce(before, F.lit(0)).alias("start"))  # one row a partition
    inner = F.col(name).bitwiseAND((1 << 33) - 1)
    return rows.join(F.broadcast(starts), part == F.col("part")).withColumn(name, F.col("start") + inner + 1).drop("part", "start")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    text: str = "text",
    key: str = "doc_id",
    keep: list[str] | None = None,
    longest: int = 1,
    buckets: int = 10_000,
    least_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Every document with its ``n_features``, ``weight``, ``score`` and ``rank`` in the draw.

    ``percent`` of the documents with at least ``least_words`` words are drawn; ``rank`` counts
    them from 1, greatest score first, ties by ``key`` (nulls last), and is null for the others.
    Both tables have a column ``text``. Features are all runs of up to ``longest`` words. A null
    or empty text has no features and weight 0; long texts count whole; a null key hashes like an
    empty one, and rows that share a key get the same noise, and places of their own. An empty
    target or table works. The columns ``keep`` (default: all) come back as they were, but input
    columns that have the name of a result are replaced.
    """
    spark = docs.sparkSession
    gains = bucket_gains(bucket_counts(docs, text, longest, buckets), bucket_counts(target, text, longest, buckets))
    results = ("n_features", "weight", "score", "rank")
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in results]
    found, row, words, null_key, minus = (free_name(docs, x) for x in ("_found", "_row", "_words", "_null", "_minus"))
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    uniform = (noise.cast("double") + 0.5) / 4294967296.0
    scored = docs.withColumn(found, mean_gain(gains, F.col(text), longest, spark)).withColumn(row, F.monotonically_increasing_id())
    columns = [*kept, row] if key in kept else [*kept, F.col(key), row]
    scored = scored.select(
        *columns,
        F.col(found)["n_words"].alias(words), F.col(found)["n_features"].alias("n_features"),
        F.col(found)["weight"].alias("weight"),
        (F.col(found)["weight"] + F.floor(-1000 * F.log(-F.log(uniform)))).alias("score"),
    )
    scored = written(scored, "resample-scores")
    order = [minus, null_key, key, row]
    keys = scored.where(F.col(words) >= least_words).select(
        (-F.col("score")).alias(minus), F.col(key).isNull().alias(null_key), key, row
    )
    winners = ranked(select_greatest(keys, order, keys.count() * percent // 100), order, "rank").select(row, "rank")
    return scored.join(winners, row, "left").select(*kept, *results)


def document_draw(spark: SparkSession, tables: str) -> DataFrame:
    """The tenth of the documents that is drawn for its likeness to the benchmark, and all scores."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    return resample(docs, table(spark, tables, "benchmark"), keep=["doc_id"])
