"""Languages of texts, word by word: a linear-chain conditional random field.

Every word gets a score for each language from its beginnings and endings, its letter n-grams and
whether it is in a language's lexicon; learned transition scores say how likely the language is
to change from one word to the next. Forward-backward then gives each word's probabilities in its
context, so texts that switch between languages are labelled part by part. A document's language
is the one that most of its words are expected to be in.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerframe.llm.common import fold, table

WORD = re.compile(r"[^\W\d_]+")
BITS = 17
PART = 1 << 20
PASSAGES, PASSAGE_WORDS, PASSAGE_CHARS = 4, 12, 400
SEQUENCE = 3 * PASSAGE_WORDS


def word_parts(text: str | None) -> Iterator[list[str]]:
    """The lower-cased words (runs of letters) of a whole text, about a megabyte at a time."""
    at, text = 0, text or ""
    while at < len(text):
        end = text.find(" ", at + PART)
        end = len(text) if end < 0 else end
        yield [w for w in WORD.findall(text[at:end].lower()) if w[0].isalpha() or any(map(str.isalpha, w))]
        at = end


@dataclass
class Model:
    """Weights of hashed features by language, transition scores, and each lexicon word's languages."""

    langs: list[str]
    weights: np.ndarray
    change: np.ndarray
    lexicon: dict[str, tuple[int, ...]]


def feature_rows(words: list[str], lexicon: dict[str, tuple[int, ...]]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all words in one array, a word's side by side, and where each word's begin.

    A word has a feature for every run of 1 to 3 of its letters, for its first 1 to 3 and last 1 to
    4 letters, and for each lexicon that it is in.
    """
    letters = np.frombuffer("".join(words).encode("utf-32-le", "replace"), dtype=np.uint32)
    size = np.array([len(w) for w in words])
    start = np.cumsum(size) - size
    owner = np.repeat(np.arange(len(words)), size)
    left = start[owner] + size[owner] - np.arange(len(letters))  # letters of the word from here on
    listed = [(i, k) for i, w in enumerate(words) for k in lexicon.get(w, ())]
    owners, found = [np.array([i for i, _ in listed], dtype=np.int64)], [np.array([k for _, k in listed], dtype=np.uint32)]
    run = np.zeros(len(letters), dtype=np.uint32)
    for n in (1, 2, 3, 4):
        run[: len(letters) - n + 1] = run[: len(letters) - n + 1] * np.uint32(1_000_003) + letters[n - 1 :]
        whole = np.nonzero(left >= n)[0]
        first, last = whole[whole == start[owner[whole]]], whole[left[whole] == n]
        for kind, at in ((1, whole), (2, first), (3, last)):
            if n < 4 or kind == 3:
                owners.append(owner[at])
                found.append(run[at] + np.uint32(1_000_000_007 * (3 * n + kind) % 2**32))
    owned = np.concatenate(owners)
    order = np.argsort(owned, kind="stable")
    hashed = np.concatenate(found)[order] * np.uint32(2_654_435_769)
    return (hashed >> np.uint32(32 - BITS)).astype(np.int32), np.searchsorted(owned[order], np.arange(len(words)))


def forward_backward(fit: np.ndarray, move: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages of word sequences that lie one after the other in ``fit``.

    ``fit`` and ``move`` hold exponentiated scores of words and of changes. Every message is
    scaled to a sum of 1. All sequences advance together, the longest first, so one step handles
    a word of each.
    """
    first = np.cumsum(lengths) - lengths
    order = np.argsort(-lengths, kind="stable")
    first, lengths = first[order], lengths[order]
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(longest), side="left")  # sequences with a word t
    ahead, back = np.empty_like(fit), np.ones_like(fit)
    for t in range(longest):
        at = first[: active[t]] + t
        state = fit[at] if t == 0 else (state[: active[t]] @ move) * fit[at]
        state /= state.sum(axis=1, keepdims=True)
        ahead[at] = state
    for t in range(longest - 2, -1, -1):
        at = first[: active[t + 1]] + t
        state = (fit[at + 1] * back[at + 1]) @ move.T
        back[at] = state / state.sum(axis=1, keepdims=True)
    return ahead, back


def exponentiated(scores: np.ndarray) -> np.ndarray:
    return np.exp(scores - scores.max(axis=-1, keepdims=True))


def word_probabilities(scores: np.ndarray, change: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each word's probability of each language, given its whole sequence."""
    ahead, back = forward_backward(exponentiated(scores), np.exp(change), lengths)
    ahead *= back
    ahead /= ahead.sum(axis=1, keepdims=True)
    return ahead


def train(passages: list[tuple[str, str]], epochs: int = 8, rate: float = 0.3, size: int = 32) -> Model:
    """Learns from passages (language, words joined by blanks).

    The passages follow each other in random order, so the sequences that are cut from them
    change their language in between, and the transitions learn how rare a change is.
    """
    langs = sorted({lang for lang, _ in passages})
    number = {lang: k for k, lang in enumerate(langs)}
    seen = defaultdict(Counter)
    for lang, words in passages:
        for w in set(words.split()):
            seen[w][number[lang]] += 1
    lexicon = {w: tuple(sorted(k for k, n in c.items() if n > 2)) for w, c in seen.items() if max(c.values()) > 2}
    model = Model(langs, np.zeros((1 << BITS, len(langs)), dtype=np.float32), np.zeros((len(langs), len(langs)), dtype=np.float32), lexicon)
    vocabulary = {w: i for i, w in enumerate(seen)}
    features, starts = feature_rows(list(vocabulary), lexicon)
    counts = np.diff(np.append(starts, len(features)))
    rng = np.random.default_rng(3)
    past, past_change = np.full(model.weights.shape, 1e-6, dtype=np.float32), np.full(model.change.shape, 1e-6, dtype=np.float32)
    for _ in range(epochs):
        stream = [(vocabulary[w], number[passages[i][0]]) for i in rng.permutation(len(passages)) for w in passages[i][1].split()]
        ids, labels = np.array(stream).T
        for at in range(0, len(ids), size * SEQUENCE):
            word, label = ids[at : at + size * SEQUENCE], labels[at : at + size * SEQUENCE]
            n = counts[word]
            spot = np.repeat(starts[word] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            used = features[spot]
            scores = np.add.reduceat(model.weights[used], np.cumsum(n) - n)
            ends = np.arange(SEQUENCE, len(word) + SEQUENCE, SEQUENCE).clip(max=len(word))
            lengths = np.diff(np.append(0, ends))
            fit, move = exponentiated(scores), np.exp(model.change)
            ahead, back = forward_backward(fit, move, lengths)
            error = ahead * back
            error /= error.sum(axis=1, keepdims=True)
            after = np.setdiff1d(np.arange(1, len(word)), ends)  # words with another before them
            if len(after):
                pair = ahead[after - 1][:, :, None] * move * (fit[after] * back[after])[:, None, :]
                step = (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
                np.add.at(step, (label[after - 1], label[after]), -1)
                past_change += step**2
                model.change -= rate * step / np.sqrt(past_change)
            error[np.arange(len(word)), label] -= 1
            distinct, inverse = np.unique(used, return_inverse=True)
            slope = np.zeros((len(distinct), len(langs)), dtype=np.float32)
            np.add.at(slope, inverse, np.repeat(error, n, axis=0))
            past[distinct] += slope**2
            model.weights[distinct] -= rate * slope / np.sqrt(past[distinct])
    return model


def learning_passages(
    docs: DataFrame, lang: str, learn: Column, most: int, most_langs: int, text: str = "text", key: str = "doc_id"
) -> list[tuple[str, str]]:
    """(language, words) of short passages from about ``most`` documents of each language.

    Documents are chosen by the hash of their key, passages from all over their texts. Only the
    passages reach the driver, so neither the table nor its longest text decides their size.
    """
    rows = docs.where(learn & F.col(lang).isNotNull())
    sizes = rows.groupBy(lang).count().orderBy(F.desc("count"), lang).limit(most_langs).collect()
    if not sizes:
        return []
    share = F.create_map(*[F.lit(x) for name, n in sizes for x in (name, min(1.0, most / n))])
    drawn = F.pmod(F.xxhash64(F.lit("passages"), key), F.lit(1 << 20)) / (1 << 20)

    @F.pandas_udf("array<string>")
    def passages(texts: pd.Series) -> pd.Series:
        def cut(value: str | None) -> list[str]:
            words = [w for part in word_parts(value) for w in part]
            spots = {crc32(b"%d %d" % (k, len(words))) % max(1, len(words) - PASSAGE_WORDS) for k in range(PASSAGES)}
            found = [" ".join(words[i : i + PASSAGE_WORDS])[:PASSAGE_CHARS] for i in sorted(spots)]
            return [x for x in found if x]

        return texts.map(cut, na_action=None)

    chosen = rows.where(drawn < F.element_at(share, F.col(lang)))
    found = chosen.select(F.col(lang).alias("lang"), F.explode(passages(text)).alias("words"))
    return sorted((r.lang, r.words) for r in found.collect())


class Tagger:
    """Applies a model. Scores of words that it has met are kept until they take up about ``room`` bytes."""

    def __init__(self, model: Model, room: int = 1 << 26) -> None:
        self.model, self.room = model, room
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.scores = np.zeros((0, len(self.model.langs)), dtype=np.float32)
        self.held = 0

    def numbered(self, words: list[str]) -> np.ndarray:
        numbers = self.numbers
        return np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int32)

    def score_new(self) -> None:
        new = list(self.numbers)[len(self.scores) :]
        if new:
            features, starts = feature_rows(new, self.model.lexicon)
            self.scores = np.concatenate([self.scores, np.add.reduceat(self.model.weights[features], starts)])
            self.held += sum(map(len, new)) + 200 * len(new)

    def probabilities(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """For each text, its words' language probabilities; short texts are worked on together."""
        group, lengths, total = [], [], 0
        for i, text in enumerate(texts):
            parts = [self.numbered(p) for p in word_parts(text)]
            group += parts
            lengths.append(sum(map(len, parts)))
            total += lengths[-1]
            if total > 500_000 or i == len(texts) - 1:
                self.score_new()
                scores = self.scores[np.concatenate([np.zeros(0, dtype=np.int32), *group])]
                found = word_probabilities(scores, self.model.change, np.array(lengths)) if total else scores
                yield from np.split(found, np.cumsum(lengths)[:-1])
                group, lengths, total = [], [], 0
                if self.held > self.room:
                    self.forget()


def predict_language(model: Model, text: Column, spark: SparkSession) -> Column:
    """A struct column: ``lang``, its share ``score`` of the words, and the ``shares`` of all languages found.

    A text that is null or has no letter is ``und`` with score 0, and so is every text if the
    model has learned nothing.
    """
    if not model.langs:
        return F.struct(
            F.lit("und").alias("lang"), F.lit(0.0).alias("score"), F.create_map().cast("map<string, double>").alias("shares")
        )
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, shares map<string, double>")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        langs, tagger = shared.value.langs, Tagger(shared.value)
        for texts in batches:
            out = []
            for words in tagger.probabilities(texts.tolist()):
                if len(words) == 0:
                    out.append(("und", 0.0, {}))
                    continue
                share = words.mean(axis=0, dtype=np.float64)
                best = int(share.argmax())
                out.append((langs[best], min(1.0, float(share[best])), {k: float(x) for k, x in zip(langs, share) if x > 0.001}))
            yield pd.DataFrame(out, columns=["lang", "score", "shares"])

    return predict(text)


def language_runs(model: Model, text: str | None) -> list[tuple[str, int]]:
    """The runs of words in one language, in order: (language, number of words)."""
    runs: list[tuple[str, int]] = []
    for words in Tagger(model).probabilities([text]):
        for k in words.argmax(axis=1):
            lang = model.langs[k]
            runs[-1:] = [(lang, runs[-1][1] + 1)] if runs and runs[-1][0] == lang else [*runs[-1:], (lang, 1)]
    return runs


def fit_languages(
    docs: DataFrame, learn: Column | None = None, lang: str = "lang", most: int = 1000, most_langs: int = 100
) -> Model:
    """Learns from about ``most`` documents of each of the ``most_langs`` most frequent languages.

    ``learn`` says which rows may be used. Rows without a language or a letter teach nothing.
    """
    found = learning_passages(docs, lang, F.lit(True) if learn is None else learn, most, most_langs)
    return train(found) if found else Model([], np.zeros((1 << BITS, 0), np.float32), np.zeros((0, 0), np.float32), {})


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = table(spark, tables, "documents")
    part = fold(F.col("doc_id"), 4)
    found = predict_language(fit_languages(docs, part != 2), F.col("text"), spark)
    return docs.select("doc_id", (part == 2).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )
