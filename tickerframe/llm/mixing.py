"""Language-model scores by logistic mixing of context bit predictors.

A text is coded word by word, and a word bit by bit. Six predictors know how often a bit was 1
after the same last bytes of the word (none to twelve). A gate picks the weights that mix their
predictions, by how much the longest known context has been seen, and a last table corrects the
mix where it is off. Counts come from the whole corpus. What these predictors give a word depends on
the word alone, so each distinct word is coded once.

One more predictor knows the preceding word. At each bit it is mixed in by how often that word was
followed by the bits so far, against a fixed number of sightings for the other predictors. Over the bits
of a word these mixes multiply to (c + prior * p) / (C + prior): p is the word's probability by the other
predictors, c how often it followed the preceding word, and C how often anything did. So whole words are
counted after each other, and no pair has to be coded bit by bit.

Short contexts are few and broadcast. Long ones grow with the corpus: the places in words are dealt
out by their last five bytes, so whoever codes a place holds all counts of its long contexts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerframe.llm.common import fold, table
from tickerframe.session import written

SHORT = (0, 1, 2, 3)  # bytes before the coded one that the broadcast predictors look at
LONG = (5, 12)  # and those whose counts stay where their contexts are coded
REACH = (*SHORT, *LONG)
SLOTS = 20  # each short predictor has 2 ** SLOTS counters
END = b""  # stands for the end of a text, which counts as a token
PRIOR = 100.0  # sightings after a word that weigh as much as the bit predictors
LEVELS = 4
STEPS = np.linspace(-8, 8, 33)
SHIFTS = np.arange(8, dtype=np.uint8)
PLACE = np.dtype([("whole", "<u8"), ("recent", "<u8"), ("n", "<i8")])


def squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def split_words(text: bytes | None) -> list[bytes]:
    """The words of a text, A-Z lower-cased, and its end."""
    return [*(text or b"").lower().split(), END]


def scattered(x: np.ndarray) -> np.ndarray:
    """64-bit numbers whose upper bits depend on all bits of ``x``."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def places(words: list[bytes], n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct places in all words, and for each byte of the words its word and its place.

    A place is a byte after up to twelve others: ``whole`` is a hash of all of them, ``recent``
    holds how many of the last five are in the word, these, and the byte itself. ``n`` is how
    often it occurs. A word ends with a blank and a text's end is a line feed, neither of which
    is in a word, so the code is free of prefixes.
    """
    coded = [w + b" " if w else b"\n" for w in words]
    data = np.frombuffer(b"".join(coded), dtype=np.uint8).astype(np.uint64)
    sizes = np.array([len(w) for w in coded], dtype=np.int64)
    word = np.repeat(np.arange(len(words)), sizes)
    at = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    whole, recent = data + np.uint64(1), data | (np.minimum(at, LONG[0]).astype(np.uint64) << np.uint64(48))
    for back in range(1, LONG[1] + 1):
        earlier = np.zeros_like(data)
        earlier[back:] = data[:-back]
        inside = at >= back
        whole += np.where(inside, (earlier + np.uint64(1)) * np.uint64(pow(0x9E3779B97F4A7C15, back, 1 << 64)), np.uint64(0))
        if back <= LONG[0]:
            recent |= np.where(inside, earlier << np.uint64(8 * back), np.uint64(0))
    _, first, place = np.unique(whole, return_index=True, return_inverse=True)
    found = np.empty(len(first), dtype=PLACE)
    found["whole"], found["recent"] = whole[first], recent[first]
    found["n"] = np.bincount(place, weights=n[word], minlength=len(first))
    return found, word, place


def short_slots(recent: np.ndarray) -> np.ndarray:
    """The counter of each short predictor for the eight bits of each place."""
    byte, size = recent & np.uint64(255), recent >> np.uint64(48)
    node = (np.uint64(256) | byte)[:, None] >> (np.uint64(8) - SHIFTS)
    slots = np.empty((len(SHORT), len(recent), 8), dtype=np.int64)
    for k, reach in enumerate(SHORT):
        context = (recent >> np.uint64(8)) & np.uint64((1 << 8 * reach) - 1)
        context |= np.minimum(size, np.uint64(reach)) << np.uint64(24)
        slots[k] = (scattered((context[:, None] << np.uint64(8)) | node) >> np.uint64(64 - SLOTS)).astype(np.int64) + (k << SLOTS)
    return slots


def long_counts(context: np.ndarray, byte: np.ndarray, n: np.ndarray) -> np.ndarray:
    """How often each of a place's eight bits was 0 and 1 after the same context and upper bits."""
    order = np.lexsort((byte, context))
    byte, n, fresh = byte[order], n[order], np.diff(context[order]) != 0
    out = np.empty((2, len(n), 8), dtype=np.float32)
    for k in range(8):
        starts = np.flatnonzero(np.concatenate([[True], fresh | (np.diff(byte >> np.uint64(8 - k)) != 0)]))
        ones = np.add.reduceat(n * ((byte >> np.uint64(7 - k)) & np.uint64(1)).astype(np.float64), starts)
        sizes = np.diff(starts, append=len(n))
        out[0, order, k] = np.repeat(np.add.reduceat(n, starts) - ones, sizes)
        out[1, order, k] = np.repeat(ones, sizes)
    return out


class BitMixer:
    """Codes places that share their long contexts with no others; ``short`` has the counts of short ones."""

    def __init__(self, short: np.ndarray, found: np.ndarray):
        self.short, self.found = short, found
        byte, n = found["recent"] & np.uint64(255), found["n"].astype(np.float64)
        contexts = (found["recent"] >> np.uint64(8), found["whole"] - byte)
        self.long = [long_counts(context, byte, n) for context in contexts]
        gates = (len(REACH) + 1) * LEVELS
        self.weights = np.full((gates, len(REACH)), 0.3)
        self.refined = np.tile(squash(STEPS), (gates, 1))

    def _bits(self, at: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """The bits of some places, and how often each predictor saw a 0 and a 1 there."""
        recent = self.found["recent"][at]
        value = ((recent[:, None] >> (np.uint64(7) - SHIFTS)) & np.uint64(1)).astype(np.float32)
        counts = np.concatenate([self.short[:, short_slots(recent)], np.stack([x[:, at] for x in self.long], axis=1)], axis=1)
        return value.reshape(-1), counts.reshape(2, len(REACH), -1)

    @staticmethod
    def _rated(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of a 1, and the gate: how many contexts are known and how often the longest was seen."""
        total = counts[0] + counts[1]
        known = (total > 0).sum(axis=0)
        longest = np.take_along_axis(total, np.maximum(known - 1, 0)[None], axis=0)[0]
        level = np.minimum(np.log2(longest + 1) / 2, LEVELS - 1).astype(np.int64)
        return np.log((counts[1] + np.float32(0.05)) / (counts[0] + np.float32(0.05))), known * LEVELS + level

    def _mix(self, odds: np.ndarray, gate: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The mixed log-odds and their place between two steps of the correction."""
        mix = sum(x * self.weights[gate, k] for k, x in enumerate(odds))
        at = np.clip((mix + 8) * 2, 0, len(STEPS) - 1.001)
        return mix, at.astype(np.int64), at % 1

    def learn(self, size: int = 8192) -> None:
        """Fits weights and correction to all counted places, each bit predicted from the counts without it.

        Newton steps on one part of the places after another, over the curvature of all parts so far.
        """
        gates, steps = self.refined.shape
        n, whole = self.found["n"], self.found["whole"] - (self.found["recent"] & np.uint64(255))
        counted = np.flatnonzero(n)
        counted = counted[np.argsort(scattered(whole[counted]))]  # what may follow a context is in one part
        curve = np.tile(10 * np.eye(len(REACH)), (gates, 1, 1))
        seen = np.full(self.refined.shape, 20.0)
        hits = self.refined * seen
        for at in np.array_split(counted, max(8, len(counted) // size)):
            y, counts = self._bits(at)
            times = np.repeat(n[at], 8).astype(np.float64)
            odds, gate = self._rated(np.maximum(counts - np.stack([1 - y, y])[:, None], 0))
            one = squash(self._mix(odds, gate)[0])
            slope, error = times * one * (1 - one), times * (y - one)
            for i, x in enumerate(odds):
                for k in range(i + 1):
                    part = np.bincount(gate, weights=slope * x * odds[k], minlength=gates)
                    curve[:, i, k] += part
                    curve[:, k, i] += part * (i != k)
            change = np.stack([np.bincount(gate, weights=error * x, minlength=gates) for x in odds], axis=1)
            self.weights += np.clip(np.linalg.solve(curve, change[:, :, None])[:, :, 0], -0.2, 0.2)
            _, step, share = self._mix(odds, gate)
            for near, part in ((step, (1 - share) * times), (step + 1, share * times)):
                for sums, x in ((seen, part), (hits, part * y)):
                    sums += np.bincount(gate * steps + near, weights=x, minlength=gates * steps).reshape(gates, steps)
        self.refined = hits / seen

    def ones(self, at: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """The bits of some places and the probability that each is 1."""
        value, counts = self._bits(at)
        odds, gate = self._rated(counts)
        mix, step, share = self._mix(odds, gate)
        fixed = self.refined[gate, step] * (1 - share) + self.refined[gate, step + 1] * share
        return value, np.clip((squash(mix) + fixed) / 2, 1e-6, 1 - 1e-6)

    def scores(self, size: int = 8192) -> np.ndarray:
        """The log10 probability of each place's byte."""
        out = np.empty(len(self.found))
        for at in range(0, len(out), size):
            value, one = self.ones(slice(at, at + size))
            out[at : at + size] = np.log10(np.where(value == 1, one, 1 - one)).reshape(-1, 8).sum(axis=1)
        return out


def word_counts(docs: DataFrame, learn: Column, text: str = "text", most: int = 400_000) -> DataFrame:
    """(word, n): every word of all texts and how often it occurs in those that ``learn`` admits."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], names=["word", "n"]
            )

        for batch in batches:
            for value, counted in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = split_words(value)
                if counted:
                    found.update(words)
                else:
                    found.update(dict.fromkeys(words, 0))
                if len(found) > most:
                    yield flush()
                    found.clear()
        yield flush()

    rows = docs.select(F.col(text).cast("binary"), F.coalesce(learn, F.lit(False)))
    return rows.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def short_counts(words: DataFrame) -> np.ndarray:
    """How often each short predictor's counters were followed by a 0 and by a 1."""
    size = len(SHORT) << SLOTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(2 * size)
        for batch in batches:
            found, _, _ = places(batch.column(0).to_pylist(), batch.column(1).to_numpy(zero_copy_only=False))
            # Places that differ only further back share their short contexts.
            recent, own = np.unique(found["recent"] & np.uint64(0xFFFF0000FFFFFFFF), return_inverse=True)
            n = np.repeat(np.bincount(own, weights=found["n"]), 8)
            value = ((recent[:, None] >> (np.uint64(7) - SHIFTS)) & np.uint64(1)).astype(np.int64).reshape(-1)
            for slots in short_slots(recent):
                np.add.at(sums, value * size + slots.reshape(-1), n)
        sums = sums.reshape(2, size)
        at = np.flatnonzero(sums.any(axis=0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(at), *(pa.array(x[at].astype(np.int64)) for x in sums)], names=["slot", "zeros", "ones"]
        )

    sums = (
        words.where("n > 0").mapInArrow(count, "slot long, zeros long, ones long")
        .groupBy("slot").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"))
        .select(F.col("slot").cast("int"), F.col("zeros").cast("float"), F.col("ones").cast("float")).toArrow()
    )
    out, at = np.zeros((2, size), dtype=np.float32), sums["slot"].to_numpy()
    out[0, at], out[1, at] = sums["zeros"].to_numpy(), sums["ones"].to_numpy()
    return out


def dealt(found: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The places in order of their bucket, which their last five bytes decide, and where each bucket starts."""
    bucket = (scattered(found["recent"] >> np.uint64(8)) >> np.uint64(33)).astype(np.int64) % buckets
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1))


def word_costs(words: DataFrame, distinct: int, size: int = 100_000) -> DataFrame:
    """(word, n, cost): the log10 probability of each word by the mixed bit predictors.

    Blocks of words send their places to buckets, whose number follows that of the words. A bucket
    gets all places with its contexts, tunes the mix on them and returns what each one costs.
    """
    shared, buckets = words.sparkSession.sparkContext.broadcast(short_counts(words)), distinct // size + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = TaskContext.get().partitionId() << 32, []

        def packed() -> pa.RecordBatch:
            whole = pa.Table.from_batches(held).combine_chunks()
            ends = pa.array([0, len(whole)], pa.int32())
            lists = [pa.ListArray.from_arrays(ends, whole.column(k).combine_chunks()) for k in (0, 1)]
            return pa.RecordBatch.from_arrays([pa.array([block]), *lists], names=["block", "words", "n"])

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= size:
                yield packed()
                block, held = block + 1, []
        if held:
            yield packed()

    def block_places(words: pa.Array, n: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return places(words.to_pylist(), n.to_numpy(zero_copy_only=False))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                found, _, _ = block_places(batch.column(1)[i].values, batch.column(2)[i].values)
                order, starts = dealt(found, buckets)
                parts = [found[order[a:b]].tobytes() for a, b in zip(starts, starts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column(0)[i].as_py()] * buckets), pa.array(range(buckets), pa.int32()), pa.array(parts, pa.binary())],
                    names=["block", "bucket", "places"],
                )

    def code(group: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x, dtype=PLACE) for x in group["places"].to_pylist()]
        every = np.concatenate(parts)
        _, first, own = np.unique(every["whole"], return_index=True, return_inverse=True)
        found = every[first]
        found["n"] = np.bincount(own, weights=every["n"], minlength=len(first))
        model = BitMixer(shared.value, found)
        model.learn()
        costs = np.split(model.scores().astype(np.float32)[own], np.cumsum([len(x) for x in parts])[:-1])
        return pa.table({"block": group["block"], "bucket": group["bucket"], "costs": pa.array([x.tobytes() for x in costs], pa.binary())})

    def gather(block: pa.Table, answers: pa.Table) -> pa.Table:
        words, n = (block[k].combine_chunks().flatten() for k in ("words", "n"))
        found, word, place = block_places(words, n)
        order, _ = dealt(found, buckets)
        costs = np.empty(len(found))
        costs[order] = np.frombuffer(b"".join(answers.sort_by("bucket")["costs"].to_pylist()), dtype=np.float32)
        return pa.table({"word": words, "n": n, "cost": np.bincount(word, weights=costs[place], minlength=len(words))})

    blocks = written(words.mapInArrow(pack, "block long, words array<binary>, n array<long>"), "corpus-word-blocks")
    answers = (
        blocks.mapInArrow(send, "block long, bucket int, places binary")
        .groupBy("bucket").applyInArrow(code, "block long, bucket int, costs binary")
    )
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(gather, "word binary, n long, cost double")


def text_pairs(texts: list[bytes | None]) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of some texts and, by text and word, each text's pairs of neighbours.

    A pair is a text, a word, the one before it and how often the text has them. The first word follows an end.
    """
    split = [split_words(x) for x in texts]
    coded = pa.array([w for words in split for w in words], pa.binary()).dictionary_encode()
    names, word = coded.dictionary.to_pylist(), coded.indices.to_numpy().astype(np.int64)
    owner = np.repeat(np.arange(len(split)), [len(words) for words in split])
    # The last token is an end, so it can stand before the first one.
    pairs, n = np.unique((owner * len(names) + word) * len(names) + np.roll(word, 1), return_counts=True)
    rest, before = np.divmod(pairs, len(names))
    owner, word = np.divmod(rest, len(names))
    return names, owner, word, before, n


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(blake2b(w, digest_size=8).digest() for w in words), dtype=np.uint64)


def in_buckets(codes: np.ndarray, buckets: int) -> np.ndarray:
    return (scattered(codes) >> np.uint64(33)).astype(np.int64) % buckets


def gains(cost: np.ndarray, others: np.ndarray, prior: float) -> np.ndarray:
    """What ``others`` sightings after the same word add to the log10 probability ``cost`` of a word."""
    alone = cost * math.log(10) + math.log(prior)
    return (np.logaddexp(np.log(others), alone) - alone) / math.log(10)


def score_texts(
    docs: DataFrame, learn: Column, text: str = "text", key: str = "doc_id", share: int = 1 << 20,
    prior: float = PRIOR, size: int = 1 << 23,
) -> DataFrame:
    """For each row: ``key``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Scores are log10 probabilities of the whole text: ``base_score`` of its words on their own
    (smoothed counts), ``score`` by the mixed bit predictors and the preceding words. Counts and mixing
    weights are learned from all texts that ``learn`` admits; what followed a word in a text itself does
    not speak for that text. A null or empty text has one token, its end.

    Words that make up at least one in ``share`` of all tokens, at most ``share`` many, are
    broadcast. Pairs of words meet in buckets of about ``size`` bytes of text, those of a rarer word
    together with what it costs, and each bucket returns its part of the texts' scores.
    """
    context = docs.sparkSession.sparkContext
    words = written(word_counts(docs, learn, text), "corpus-words")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.when(F.col("n") > 0, 1))).first()
    coded = written(word_costs(words, words.count()), "corpus-word-costs")
    is_frequent = F.col("n") * share >= max(total, 1)
    often = coded.where(is_frequent).toArrow()
    frequent = context.broadcast((
        {w: i for i, w in enumerate(often["word"].to_pylist())}, often["n"].to_numpy(), often["cost"].to_numpy(),
    ))
    buckets = (docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) // size + 1

    def word_sums(n: np.ndarray, cost: np.ndarray, times: np.ndarray, learned: np.ndarray) -> list[np.ndarray]:
        """Known tokens, base score and score of words that a text has ``times`` times, without their pairs' gains."""
        base = np.log10((n + 0.1) / (total + 0.1 * (distinct + 1)))
        followed = np.log10((n - times * learned) / prior + 1)
        return [times * (n > 0), times * base, times * (cost - followed)]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each block of texts its keys and the sums of frequent words, and its pairs by bucket."""
        index, counts, costs = frequent.value
        block = TaskContext.get().partitionId() << 32
        for whole in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(whole.column(0)), 0).to_numpy().astype(np.int64) + 256)
            starts = np.flatnonzero(np.diff(sizes // (1 << 22), prepend=-1))
            for start, end in zip(starts, [*starts[1:], len(whole)], strict=True):
                batch = whole.slice(start, end - start)
                learned = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
                names, owner, word, before, n = text_pairs(batch.column(0).to_pylist())
                place = np.array([index.get(w, -1) for w in names])
                rare = np.flatnonzero(place < 0)
                code = place.astype(np.uint64) << np.uint64(32)
                code[rare] = word_hashes([names[i] for i in rare])
                check = np.array([crc32(w) for w in names], dtype=np.uint32)

                first = np.flatnonzero(np.diff(owner * len(names) + word, prepend=-1))
                times, at, own = np.add.reduceat(n, first), place[word[first]], owner[first]
                sums = np.zeros((4, len(batch)))
                sums[0] = np.bincount(owner, weights=n, minlength=len(batch))
                here = at >= 0
                parts = word_sums(counts[at[here]], costs[at[here]], times[here], learned[own[here]])
                sums[1:] = [np.bincount(own[here], weights=x, minlength=len(batch)) for x in parts]

                is_rare = place[word] < 0
                pair = code[word] | np.where(is_rare, 0, check[before]).astype(np.uint64)
                bucket = in_buckets(pair, buckets)
                order = np.argsort((bucket * 2 + is_rare).astype(np.min_scalar_type(2 * buckets)), kind="stable")
                limits = np.searchsorted(bucket[order], np.arange(buckets + 1))
                columns = (pair, owner.astype(np.uint16), np.where(learned[owner], n, -n).astype(np.int32))
                sent = [[x[order[a:b]].tobytes() for a, b in zip(limits, limits[1:])] for x in columns]
                after = [check[before[o[is_rare[o]]]].tobytes() for o in (order[a:b] for a, b in zip(limits, limits[1:]))]
                home = int(in_buckets(np.array([block], dtype=np.uint64), buckets)[0])
                keys = pa.array([0] * (home + 1) + [len(batch)] * (buckets - home), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([block] * buckets), pa.array(range(buckets), pa.int32()),
                        pa.ListArray.from_arrays(keys, batch.column(2)),
                        pa.array([sums.tobytes() if i == home else None for i in range(buckets)], pa.binary()),
                        *(pa.array(x, pa.binary()) for x in (*sent, after)),
                    ],
                    names=["block", "bucket", "keys", "sums", "pairs", "texts", "n", "after"],
                )
                block += 1

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = word_hashes(batch.column(0).to_pylist())
            columns = [pa.array(in_buckets(codes, buckets).astype(np.int32)), pa.array(codes.view(np.int64))]
            yield pa.RecordBatch.from_arrays([*columns, *batch.columns[1:]], names=["bucket", "code", "n", "cost"])

    def meet(sent: pa.Table, rarer: pa.Table) -> pa.Table:
        """Each block's part of its texts' scores: gains of pairs, and the sums of rarer words."""
        kinds = {"pairs": np.uint64, "texts": np.uint16, "n": np.int32, "after": np.uint32}
        parts = {k: [np.frombuffer(x, dtype=kind) for x in sent[k].to_pylist()] for k, kind in kinds.items()}
        sizes = np.array([len(x) for x in parts["pairs"]])
        pair, n, after = (np.concatenate(parts[k]) for k in ("pairs", "n", "after"))
        text = np.concatenate(parts["texts"]) + np.repeat(np.arange(len(sizes)) << 16, sizes)
        ends = np.cumsum(sizes)
        is_rare = np.zeros(len(pair), dtype=bool)
        for end, x in zip(ends, parts["after"], strict=True):
            is_rare[end - len(x) : end] = True
        learned, times = n > 0, np.abs(n)

        # Rarer words: what each costs, and the sums of a text's pairs that end with it, which are neighbours.
        codes = rarer["code"].to_numpy().view(np.uint64)
        order = np.argsort(codes)
        at = order[np.searchsorted(codes[order], pair[is_rare])]
        count, cost = rarer["n"].to_numpy()[at], rarer["cost"].to_numpy()[at]
        own = text[is_rare]
        first = np.flatnonzero((np.diff(own, prepend=-1) != 0) | (np.diff(at, prepend=-1) != 0))
        sums = np.zeros((3, 0))
        if len(first):
            sums = np.stack(word_sums(count[first], cost[first], np.add.reduceat(times[is_rare], first), learned[is_rare][first]))

        every = np.empty(len(pair))
        every[is_rare], every[~is_rare] = cost, frequent.value[2][(pair[~is_rare] >> np.uint64(32)).astype(np.int64)]
        pair[is_rare] = scattered(pair[is_rare] + after) | np.uint64(1 << 63)
        _, place = np.unique(pair, return_inverse=True)
        others = np.bincount(place, weights=times * learned)[place] - times * learned if len(pair) else every
        seen = np.flatnonzero(others > 0)
        gained = times[seen] * gains(every[seen], others[seen], prior)

        def by_text(own: np.ndarray, *values: np.ndarray) -> tuple[list[bytes], ...]:
            """For each row of ``sent``, its texts among ``own`` and the sums of their values."""
            starts = np.flatnonzero(np.diff(own, prepend=-1))
            limits = np.searchsorted(own[starts], np.arange(len(sizes) + 1) << 16)
            columns = [own[starts].astype(np.uint16), *(np.add.reduceat(x, starts) if len(starts) else x for x in values)]
            return tuple([x[a:b].tobytes() for a, b in zip(limits, limits[1:])] for x in columns)

        # A row's frequent words come before its rarer ones, so its texts have to be put in order.
        order = np.argsort(text[seen], kind="stable")
        found = (
            *by_text(text[seen][order], gained[order].astype(np.float32)),
            *by_text(own[first], sums[0].astype(np.int64), sums[1], sums[2].astype(np.float32)),
        )
        names = ("paired", "gains", "rare", "known", "base", "cost")
        return pa.table(
            {k: sent[k] for k in ("block", "keys", "sums")} | {k: pa.array(x, pa.binary()) for k, x in zip(names, found, strict=True)}
        )

    def gather(parts: pa.Table) -> pa.Table:
        home = parts.filter(pc.is_valid(parts["sums"]))
        keys = home["keys"].combine_chunks().flatten()
        sums = np.frombuffer(home["sums"][0].as_py(), dtype=np.float64).reshape(4, -1).copy()

        def joined(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(b"".join(parts[name].to_pylist()), dtype=kind)

        paired, rare = joined("paired", np.uint16), joined("rare", np.uint16)
        for i, own, values in (
            (3, paired, joined("gains", np.float32)), (1, rare, joined("known", np.int64)),
            (2, rare, joined("base", np.float64)), (3, rare, joined("cost", np.float32)),
        ):
            sums[i] += np.bincount(own, weights=values, minlength=len(keys))
        tokens, known = sums[:2].round().astype(np.int64)
        return pa.table({"key": keys, "n_tokens": tokens, "n_known": known, "base_score": sums[2], "score": sums[3]})

    kind = docs.schema[key].dataType.simpleString()
    binaries = ", ".join(f"{x} binary" for x in ("sums", "pairs", "texts", "n", "after"))
    sent = docs.select(F.col(text).cast("binary"), F.coalesce(learn, F.lit(False)), F.col(key)).mapInArrow(
        send, f"block long, bucket int, keys array<{kind}>, {binaries}"
    )
    rarer = coded.where(~is_frequent).mapInArrow(hashed, "bucket int, code long, n long, cost double")
    binaries = ", ".join(f"{x} binary" for x in ("sums", "paired", "gains", "rare", "known", "base", "cost"))
    met = sent.groupBy("bucket").cogroup(rarer.groupBy("bucket")).applyInArrow(meet, f"block long, keys array<{kind}>, {binaries}")
    scored = met.groupBy("block").applyInArrow(
        gather, f"key {kind}, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.select(
        F.col("key").alias(key), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score"
    )


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Language-model scores of every document, learned from nine tenths of them."""
    docs, part = table(spark, tables, "documents"), fold(F.col("doc_id"), 10)
    return score_texts(docs, part != 0).withColumn("held_out", part == 0)
