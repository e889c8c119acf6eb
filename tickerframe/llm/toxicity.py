"""Toxicity: two Kneser-Ney models, of toxic and of ordinary texts, compared word by word.

A word's probability is built up letter by letter, first from the word's beginnings, then from the
last few letters up to its end. Each class counts in how many of its texts these occur, minus a
discount; the discounted mass goes to counts that both classes share, so a rare expression looks
alike to both. A text is judged by the difference of its two log-likelihoods, divided by its number
of words, and by the part of it that topic and language don't explain.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, MapType, StringType

from tickerframe.llm.common import fold, labelled_sample, table

WORD = re.compile(r"[^\W\d_]+")
LETTERS = 7  # longest beginning; later letters are seen after the LETTERS - 1 before them
DISCOUNT = 1.0
ALIKE = 1.5  # log-ratio up to which a word counts as used alike by both classes


def beginnings(word: str) -> list[str]:
    """The word's first letters, one more each time; a short word ends with itself and a blank."""
    return [(word[:LETTERS] + " ")[:k] for k in range(1, min(len(word) + 1, LETTERS) + 1)]


def later(word: str) -> list[str]:
    """Each letter after the longest beginning, and the closing blank, with the letters before it.

    A blank in front tells these from beginnings.
    """
    whole = word + " "
    return [" " + whole[k - LETTERS : k] for k in range(LETTERS + 1, len(whole) + 1)]


def word_counts(text: str | None) -> Counter[str]:
    """How often each word occurs in the text, whatever its case."""
    return Counter(WORD.findall((text or "").lower()))


def text_counts(texts: Iterable[Iterable[str]]) -> Counter[str]:
    """In how many places each beginning and later letter occurs, given the distinct words of each text."""
    found: Counter[str] = Counter()
    for words in texts:
        for word in words:
            found.update(beginnings(word))
            for g in later(word):
                found.update((g[:-1], g))
    return found


def log_ratios(toxic: Counter[str], ordinary: Counter[str]) -> dict[str, float]:
    """Log of the probability in toxic texts over that in ordinary ones.

    For a beginning it is that of all its letters, for a later letter that of this letter alone.
    """
    totals = [sum(n for g, n in c.items() if len(g) == 1) for c in (toxic, ordinary)]
    if not all(totals):
        return {"": 0.0}
    # The larger class is scaled down, so that one discount means the same share of both.
    size = min(totals)
    classes = [{g: n * size / t for g, n in c.items()} for c, t in zip((toxic, ordinary), totals, strict=True)]
    both: dict[str, float] = {"": 2.0 * size}
    freed: list[Counter[str]] = [Counter(), Counter()]
    for known, mass in zip(classes, freed, strict=True):
        for g, n in known.items():
            both[g] = both.get(g, 0) + n
            mass[g[:-1]] += min(n, DISCOUNT)
        known[""] = size
    ratio = {"": 0.0}
    for g in sorted(both, key=len)[1:]:
        before = g[:-1]
        if before not in both:  # the letters before a later one
            ratio[g] = 0.0
            continue
        shared = both[g] / both[before]
        own = [
            (max(known.get(g, 0) - DISCOUNT, 0) + mass[before] * shared) / known[before] if before in known else shared
            for known, mass in zip(classes, freed, strict=True)
        ]
        ratio[g] = ratio[before] + math.log(own[0] / own[1])
    return ratio


class Evidence(dict):
    """Maps a word to the toxic evidence in it (0 or more) and to its whole log-likelihood ratio.

    ``ratios`` come from :func:`log_ratios`. Up to ``most`` words of usual length are remembered.
    """

    def __init__(self, ratios: dict[str, float], most: int = 500_000):
        super().__init__()
        self.ratios, self.most = ratios, most

    def __missing__(self, word: str) -> tuple[float, float]:
        known = next((g for g in reversed(beginnings(word)) if g in self.ratios), "")
        most = here = whole = self.ratios[known]
        for g in later(word):  # the most toxic stretch counts, wherever it is
            ratio = self.ratios.get(g, 0.0)
            whole += ratio
            here = max(here, 0.0) + ratio
            most = max(most, here)
        found = max(0.0, most - ALIKE), whole
        if len(self) < self.most and len(word) <= 64:
            self[word] = found
        return found

    def texts(self, texts: Iterable[dict[str, int]]) -> np.ndarray:
        """A row for each text, given its words' counts.

        It holds the log of the evidence per word, the log of all evidence, the difference of the
        log-likelihoods per word, and 1.
        """
        found = []
        for words in texts:
            total = whole = 0.0
            for word, n in words.items():
                evidence, ratio = self[word]
                total += n * evidence
                whole += n * ratio
            length = max(1, sum(words.values()))
            found.append((math.log(total / length + 0.001), math.log(total + 0.1), whole / length, 1.0))
        return np.array(found, dtype=np.float64).reshape(-1, 4)


def logistic(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x @ weights))


def fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic curve through the labels, by Newton's method."""
    weights, little = np.zeros(x.shape[1]), 0.01 * np.eye(x.shape[1])
    for _ in range(25):
        p = logistic(x, weights)
        hessian = (x.T * (p * (1 - p))) @ x + little
        weights += np.linalg.solve(hessian, x.T @ (y - p) - little @ weights)
    return weights


def fit(rows: list[tuple[dict[str, int], int]]) -> tuple[dict[str, float], np.ndarray]:
    """The log-ratios, and the curve that turns a text's evidence into a probability.

    ``rows`` hold the words' counts and the label of each text.
    The curve is fitted on evidence that each quarter of the texts gets from the others.
    """
    parts = [[r for own in (0, 1) for r in [r for r in rows if r[1] == own][k::4]] for k in range(4)]
    counts = [[text_counts(t for t, y in part if y == own) for own in (1, 0)] for part in parts]

    def ratios(but: int | None = None) -> dict[str, float]:
        used = [c for k, c in enumerate(counts) if k != but]
        return log_ratios(*(sum((c[i] for c in used), Counter()) for i in (0, 1)))

    x = np.concatenate([Evidence(ratios(but=k)).texts(t for t, _ in part) for k, part in enumerate(parts)])
    return ratios(), fit_logistic(x, np.array([y for part in parts for _, y in part]))


def score_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, text: str = "text", most: int = 2000) -> Column:
    """A column for ``docs``: the probability (0 to 1) that a text is toxic.

    Learns from at most ``most`` labelled texts of each label, equal texts once. One task fits the model
    to their word counts, and the driver gets the fitted log-ratios alone. With fewer than two texts of
    either label every score is 0. A text without words, such as null, has no evidence.
    """

    @F.pandas_udf(MapType(StringType(), IntegerType()))
    def words(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: dict(word_counts(t)))

    def fitted(found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values("order", kind="stable")
        if min((found["label"] == k).sum() for k in (0, 1)) < 2:
            return pd.DataFrame(columns=["parts", "ratios", "weights"])
        ratios, weights = fit([(dict(t), y) for t, y in zip(found["words"], found["label"], strict=True)])
        return pd.DataFrame({"parts": [list(ratios)], "ratios": [list(ratios.values())], "weights": [weights.tolist()]})

    sample = labelled_sample(docs, labels, "toxic", learn, most)
    once = sample.groupBy(F.coalesce("text", F.lit("")).alias("text")).agg(F.max("label").alias("label"))
    counted = once.select(F.xxhash64("text").alias("order"), words("text").alias("words"), "label")
    model = counted.groupBy().applyInPandas(fitted, "parts array<string>, ratios array<double>, weights array<double>").toArrow()
    if not len(model):
        return F.lit(0.0)
    parts, ratios, weights = (model[c].combine_chunks().flatten() for c in ("parts", "ratios", "weights"))
    shared = docs.sparkSession.sparkContext.broadcast(dict(zip(parts.to_pylist(), ratios.to_pylist(), strict=True)))
    weights = weights.to_numpy()

    @F.pandas_udf(DoubleType())
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        evidence = Evidence(shared.value)
        for batch in texts:
            yield pd.Series(logistic(evidence.texts(map(word_counts, batch)), weights))

    return score(text)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """A toxicity score for every document, learned from two thirds of the labelled ones."""
    docs = table(spark, tables, "documents")
    part = fold(F.col("doc_id"), 3)
    score = score_toxicity(docs, table(spark, tables, "labels"), part != 1)
    return docs.select("doc_id", (part == 1).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int")
    )
