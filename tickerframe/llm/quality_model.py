"""Quality classifier: averaged vectors of hashed words and character n-grams.

Every word and every character 3- to 5-gram inside a word has a learned vector, and so has the
repetition of a word; a text is the mean of its vectors, and a softmax layer gives the probability of each label. Training is
stochastic gradient descent in numpy over a bounded sample of labelled texts. Since the output
is linear in the mean, scoring needs one learned weight for each hashed feature.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from tickerframe.llm.common import fold, labelled_sample, table

BITS = 17
POWERS = np.array([pow(1_000_003, k, 1 << 32) for k in range(64)], dtype=np.uint32)
CHUNK = 1 << 20
BLANK = re.compile(rb"[\x00-\x20]")
AGAIN = 1  # stands for a word that repeats the one before it, whatever the word


def features(text: str | None) -> Iterator[np.ndarray]:
    """Hashed features of a whole text, in parts that end between words."""
    data = b" " + (text or "").encode("utf-8", "replace") + b" "
    at, last = 0, None
    while at < len(data) - 1:
        end = BLANK.search(data, min(at + CHUNK, len(data) - 1)).start()
        raw = np.frombuffer(data, dtype=np.uint8)[at : end + 1]
        at = end  # the blank also begins the next part
        blank = raw <= 32
        code = np.where(blank, np.uint8(32), raw).astype(np.uint32)
        begins = ~blank & np.concatenate([[True], blank[:-1]])
        starts = np.nonzero(begins)[0]
        if len(starts) == 0:
            continue
        place = np.arange(len(raw)) - np.concatenate([[0], starts])[np.cumsum(begins)]
        word = np.add.reduceat(np.where(blank, np.uint32(0), code * POWERS[place & 63]), starts, dtype=np.uint32)
        before = word[:-1] if last is None else np.append(last, word[:-1])
        again = word[len(word) - len(before) :]
        again, last = again[again == before], word[-1]
        found = [word, np.full(len(again), AGAIN, dtype=np.uint32)]
        for n in (3, 4, 5):
            if len(code) < n:
                break
            gram, inner = code[: len(code) - n + 1].copy(), blank[1 : len(code) - n + 2].copy()
            for k in range(1, n):
                gram = gram * np.uint32(1_000_003) + code[k : len(code) - n + 1 + k]
                if 1 < k < n - 1:
                    inner |= blank[k : len(code) - n + 1 + k]
            found.append(gram[~inner] + np.uint32(n))
        hashed = np.concatenate(found) * np.uint32(2_654_435_769)
        yield (hashed >> np.uint32(32 - BITS)).astype(np.int32)


@F.pandas_udf(BinaryType())
def packed_features(texts: pd.Series) -> pd.Series:
    """Per text, its distinct features and their shares, as int32 and float32 bytes."""

    def pack(text: str | None) -> bytes:
        counts = np.zeros(1 << BITS, dtype=np.float32)
        for part in features(text):
            counts += np.bincount(part, minlength=1 << BITS)
        at = np.nonzero(counts)[0]
        return at.astype("<i4").tobytes() + (counts[at] / max(1, counts.sum())).astype("<f4").tobytes()

    return texts.map(pack, na_action=None).astype(object)


def train(rows: list[tuple[bytes, int]], size: int = 8, epochs: int = 6, rate: float = 40.0) -> tuple[np.ndarray, float]:
    """The weight of each feature and the bias, for the log-odds of label 1."""
    rng = np.random.default_rng(5)
    vectors = rng.normal(0, 0.1, (1 << BITS, size)).astype(np.float32)
    out, bias = rng.normal(0, 0.1, (size, 2)).astype(np.float32), np.zeros(2, dtype=np.float32)
    texts = [(np.frombuffer(b, "<i4", len(b) // 8), np.frombuffer(b, "<f4", offset=len(b) // 2), y) for b, y in rows]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(texts)):
            at, share, label = texts[i]
            mean = share @ vectors[at]
            logits = mean @ out + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[label] -= 1
            back = out @ error
            out -= 0.05 * step / rate * np.outer(mean, error)
            bias -= 0.05 * step / rate * error
            vectors[at] -= step * np.outer(share, back)
    return vectors @ (out[:, 1] - out[:, 0]), float(bias[1] - bias[0])


def score_quality(docs: DataFrame, labels: DataFrame, learn: Column, text: str = "text", most: int = 2000) -> Column:
    """A column for ``docs``: the probability (0 to 1) that a text is of good quality.

    Learns from at most ``most`` labelled texts of each label; without both labels every score
    is 0.5. Texts without words get the score of the bias alone; long texts count whole.
    """
    sample = labelled_sample(docs, labels, "quality", learn, most).orderBy("doc_id")
    rows = [(bytes(r[0]), r[1]) for r in sample.select(packed_features("text"), "label").collect()]
    if len({y for _, y in rows}) < 2:
        return F.lit(0.5)
    weights, bias = train(rows)
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float64))

    @F.pandas_udf(DoubleType())
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        def one(value: str | None) -> float:
            total = n = 0
            for part in features(value):
                total += shared.value[part].sum()
                n += len(part)
            return float(1 / (1 + np.exp(-(bias + total / max(1, n)))))

        for batch in texts:
            yield pd.Series([one(x) for x in batch], dtype="float64")

    return score(text)


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose quality score reaches ``least``, learned from the labelled ones."""
    return docs.where(score_quality(docs, labels, F.lit(True)) >= least)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labelled ones."""
    docs = table(spark, tables, "documents")
    score = score_quality(docs, table(spark, tables, "labels"), fold(F.col("doc_id"), 5) != 0)
    return docs.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int")
    )
