"""Importance resampling against brute force. All texts are made up for the tests."""

import hashlib
import math
import re
import zlib
from collections import Counter

from tickerframe.llm import importance

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id long, text string, rank string, block string, _row string, at string"
TARGET = ["solve the equation for x", "Prove the Theorem: été 42", None, ""]
LONG = " ".join(f"word{i % 991}" for i in range(200_000))  # more than one part
ODD = [None, "", "...", "short text", "ÉTÉ Été x_y", LONG] + ["solve the theorem " * 8] * 5
TEXTS = ODD + [" ".join(f"{'solve' if i % 7 == 0 else 'w'}{(i * k) % 97}" for k in range(15 + i % 20)) for i in range(300)]


def features(text, longest):
    words = WORDS.findall((text or "").translate(LOWER))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(x.encode()) % 500 for x in runs]


def expected(rows, longest):
    found = {i: features(t, longest) for i, t in rows}
    source, target = Counter(), Counter()
    for _, f in found.values():
        source.update(f)
    for t in TARGET:
        target.update(features(t, longest)[1])
    s, t = source.total() + 500, target.total() + 500
    gains = [math.floor(1000 * math.log((target[b] + 1) * s / ((source[b] + 1) * t))) for b in range(500)]
    out = {}
    for i, (n, f) in found.items():
        weight = sum(gains[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [n, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))]
    long_enough = sorted((i for i in out if out[i][0] >= 20), key=lambda i: (-out[i][3], i))
    drawn = {i: k for k, i in enumerate(long_enough[: len(long_enough) * 10 // 100], 1)}
    return {i: (*x[1:], drawn.get(i)) for i, x in out.items()}


def test_draw_matches_brute_force(spark):
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    rows = list(enumerate(TEXTS))
    docs = spark.createDataFrame([(*r, "a", "b", "c", "d") for r in rows], SCHEMA).repartition(5)
    for longest in (1, 2):
        got = importance.resample(docs, target, longest=longest, buckets=500).collect()
        assert {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in got} == expected(rows, longest)
    assert {(r.block, r._row, r.at) for r in got} == {("b", "c", "d")}


def test_draw_takes_missing_and_repeated_ids_and_empty_tables(spark):
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    text = "solve the equation " * 10
    docs = spark.createDataFrame([(None, text)] * 3 + [(7, text)] * 17, "doc_id long, text string")
    got = importance.resample(docs, target, percent=50).collect()
    assert len(got) == 20 and sorted(r.rank for r in got if r.rank) == list(range(1, 11))
    assert importance.resample(docs.limit(0), target).count() == 0
    assert importance.resample(docs, target.limit(0)).count() == 20


def test_selection_over_many_rounds(spark):
    keys = spark.range(20_000).selectExpr("id", "IF(id % 3 = 0, 5, hash(id) % 50) AS a")
    order = sorted((r.a, r.id) for r in keys.collect())
    for n in (0, 6_000, 20_000):
        got = importance.select_greatest(keys, ["a", "id"], n, few=400, blocks=16).collect()
        assert sorted((r.a, r.id) for r in got) == order[:n]
