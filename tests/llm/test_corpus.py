"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, credentials and labels in this module are made up for the tests.
"""

import hashlib
import itertools
import math
import os
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tickerframe.llm import (
    exact_copies,
    mixing,
    packing,
    quality_model,
    quality_rules,
    secret_scan,
    sentence_pieces,
    sharding,
    simhash,
    toxicity,
)
from tickerframe.llm.common import word_tokenizer
from tickerframe.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, kept string, shard string, word string, fp string, spans string"
LONG = " ".join(f"w{i % 977} x{i}" for i in range(30_000))
ODD = [None, "", " \n\t", "Ça va, été? 😀 ▁ x", "same text", "same  text", "same text", LONG, "a b c", "A B C", "|||| ####"]


def documents(spark, texts, ids=None):
    """Documents with columns whose names clash with those the operators add."""
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, *["x"] * 6) for i, t in zip(ids, texts, strict=True)], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    return documents(spark, ODD, [*range(len(ODD) - 2), None, 3]).checkpoint()


@pytest.fixture(scope="module")
def docs(spark, sf0001):
    return spark.read.parquet(os.path.join(sf0001, "documents.parquet"))


def test_shards_are_even_gapless_and_complete(spark, odd, docs):
    for df in (odd, docs, docs.limit(0), docs.limit(3)):
        got = sharding.shard_rows(df, ["doc_id"], shards=4, rows_per_block=50).toPandas()
        sizes = got.groupby("shard").size().reindex(range(4), fill_value=0)
        assert len(got) == df.count() and sizes.max() - sizes.min() <= 1
        assert all(sorted(part.slot) == list(range(len(part))) for _, part in got.groupby("shard"))


def test_hypergeometric_draws_follow_the_law():
    rng = np.random.default_rng(1)
    drawn = Counter(sharding.draw_hypergeometric(rng, 5, 7, 4) for _ in range(20_000))
    for k in range(5):
        expected = math.comb(5, k) * math.comb(7, 4 - k) / math.comb(12, 4)
        assert drawn[k] / 20_000 == pytest.approx(expected, abs=0.012)


def test_lanes_of_a_shard_follow_the_law(spark):
    """How many rows of a block lie in a stretch of a shard varies as in a uniform shuffle."""
    ids = spark.range(40_000).withColumnRenamed("id", "doc_id")
    rows = sharding.shard_rows(ids, ["doc_id"], shards=4, rows_per_block=1000).where("shard = 0")
    block = F.pmod(F.xxhash64(F.lit(17), "doc_id"), F.lit(64))
    counts = rows.groupBy(block.alias("b"), F.floor(F.col("slot") / 1000).alias("s")).count().toPandas()["count"]
    assert counts.sum() == 10_000
    assert np.sqrt(((counts - 10_000 / 640) ** 2).sum() / 640) == pytest.approx(np.sqrt(10_000 / 640), rel=0.15)


def test_equal_texts_match_sql(spark, odd, sf0001):
    got = {r.doc_id: r for r in exact_copies.document_copies(spark, sf0001).collect()}
    duckdb.sql(f"CREATE OR REPLACE VIEW documents AS SELECT * FROM '{sf0001}/documents.parquet'")
    rows = duckdb.sql(exact_copies.DOCUMENT_COPIES_SQL).fetchall()
    assert {i: tuple(r) for i, r in got.items()} == {r[0]: r for r in rows}
    marked = exact_copies.mark_copies(odd).toPandas()
    assert len(marked) == len(ODD) and marked.groupby("text_sha256").kept.sum().eq(1).all()
    assert sorted(exact_copies.drop_copies(odd).toPandas().text.fillna("").str.len())[-1] == len(LONG)


def test_frequent_copies_take_the_broadcast_path(spark):
    texts = ["hot  one"] * 3 + ["hot one"] * 300 + ["cold"]
    got = exact_copies.mark_copies(documents(spark, texts)).toPandas().set_index("doc_id").sort_index()
    assert got.kept.sum() == 2 and got.kept[0] and set(got.keep_id.iloc[:303]) == {0} and set(got.group_size.iloc[:303]) == {303}


def slow_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_brute_force(docs):
    for text in ODD[:7] + ODD[8:] + [r.text for r in docs.limit(20).collect()]:
        assert simhash.fingerprint(text) % 2**64 == slow_fingerprint(text)


def test_links_connect_what_all_pairs_connect(spark):
    rng = np.random.default_rng(4)
    prints = set()
    for centre in rng.integers(-(2**62), 2**62, 30).tolist():
        for _ in range(12):
            flipped = centre
            for b in rng.integers(0, 63, 2).tolist():
                flipped ^= 1 << b
            prints.add(flipped)
    prints = sorted(prints)
    near = [(a, b) for a, b in itertools.combinations(prints, 2) if (a ^ b).bit_count() <= 2]
    root = {p: p for p in prints}
    for a, b in near * 12:
        root[a] = root[b] = min(root[a], root[b])
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fp long"))
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert {p: found.get(p, p) for p in prints} == root


def test_one_near_copy_of_each_group_stays(spark, odd):
    base = " ".join(f"word{i}" for i in range(400))
    got = simhash.drop_near_copies(documents(spark, [base, base + " end", "other text entirely", base]))
    assert {r.doc_id for r in got.collect()} == {0, 2}
    ids = simhash.near_copies(odd).toPandas()
    assert len(ids) == len(ODD) and simhash.near_copies(odd.limit(0)).count() == 0


def slow_rules(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = Counter(zip(words, words[1:], words[2:]))
    again = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(again), failed


def test_word_statistics_match_brute_force(odd, docs):
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    for df in (odd, docs):
        texts = {(r.doc_id, r.text): r.text for r in df.collect()}
        got = quality_rules.apply_rules(df.withColumn("body", F.col("text"))).collect()
        assert len(got) == df.count()
        for r in got:
            assert tuple(r[n] for n in names) == slow_rules(texts[r.doc_id, r.body])
            assert not (r.base_failed and r.kept)


def test_rule_order_changes_no_verdict(docs):
    for text in [r.text for r in docs.limit(60).collect()]:
        verdicts = {any(quality_rules.RULES[n](quality_rules.Profile(text)) for n in order)
                    for order in (list(quality_rules.RULES), list(quality_rules.RULES)[::-1])}
        assert len(verdicts) == 1


SECRETS = [
    'é password = "hunter2hunter" and api_key:abcdefgh', "token=abc SECRET: 'xyzxyz1'", "AKIA" + "B7" * 9 + " AKIAshort",
    "deadbeef" * 4, None, "", "passwd=abcdef passwd=ghijkl", "ghp_" + "a1" * 20, "-----BEGIN RSA PRIVATE KEY-----",
]


def slow_spans(text):
    found = []
    for order, rule in enumerate(secret_scan.RULES):
        found += [(m.start(), order, m.end(), rule.kind) for m in re.finditer(rule.regex, text or "")
                  if len(m.group(rule.group)) >= rule.least]
    return sorted(found)


def test_secret_spans_match_plain_search(spark, odd, docs):
    for df in (documents(spark, SECRETS), odd, docs):
        got = secret_scan.find_secrets(df).collect()
        assert len(got) == df.count() and all([tuple(s) for s in r.secrets] == slow_spans(r.text) for r in got)


def test_masked_texts_hold_no_secret(spark):
    got = [r.text for r in secret_scan.mask_secrets(documents(spark, SECRETS)).orderBy("doc_id").collect()]
    assert got[0] == 'é [secret]" and [secret]' and got[6] == "[secret] [secret]" and got[4] is None
    assert not any(slow_spans(t) for t in got)


def test_thousands_of_secrets_in_one_text_are_masked(spark):
    # Made-up passwords, in a text with gaps of all lengths.
    gaps = [" é\n😀" * max(1, i % 400 if i % 50 == 0 else 1) for i in range(3000)]
    text = "".join(f"{gap}password=secret{i}" for i, gap in enumerate(gaps)) + " end"
    got = secret_scan.mask_secrets(documents(spark, [text])).collect()[0].text
    assert got == "".join(f"{gap}[secret]" for gap in gaps) + " end"
    assert [tuple(s) for s in secret_scan.find_secrets(documents(spark, [text])).collect()[0].secrets] == slow_spans(text)


def test_pieces_cover_texts_and_sequences_are_full(spark, odd, docs):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(word_tokenizer())
    whole.encode_special_tokens = True
    for df in (odd, docs, docs.limit(0)):
        got = packing.pack_texts(df, word_tokenizer()).toPandas()
        expected = Counter()
        for r in df.collect():
            ids = np.array([*whole.encode(r.text or "", add_special_tokens=False).ids, 0], dtype="<u4")
            for piece, at in enumerate(range(0, len(ids), 2048)):
                part = ids[at : at + 2048]
                expected[r.doc_id, piece, at, len(part), zlib.crc32(part.tobytes())] += 1
        ids = [None if np.isnan(i) else int(i) for i in got.doc_id.astype(float)]
        assert Counter(zip(ids, got.piece, got.start, got.length, got.ids_crc32, strict=True)) == expected
        for _, part in got.sort_values("offset").groupby("sequence_id"):
            assert (part.length.cumsum() - part.length == part.offset).all() and part.length.sum() <= 2048


def test_genetic_packing_is_near_the_least_possible():
    sizes = np.random.default_rng(2).integers(1, 900, 1000)
    bins = packing.evolve(sizes, [], 2048, seed=1)
    assert np.bincount(bins, weights=sizes).max() <= 2048
    assert bins.max() + 1 <= -(-sizes.sum() // 2048) + 1


def test_crossovers_save_sequences():
    sizes = np.random.default_rng(0).integers(400, 900, 1500)
    before, after = (packing.evolve(sizes, [], 2048, seed=1, children=n) for n in (0, 24))
    assert np.bincount(after, weights=sizes).max() <= 2048 and len(after) == len(sizes)
    assert after.max() < before.max() - 8


def test_blocks_share_their_open_sequences(spark):
    sizes = np.random.default_rng(3).integers(1, 700, 2000).tolist()
    pieces = spark.createDataFrame(list(enumerate(sizes)), "id long, length long")
    got = packing.pack(pieces, ["id"], items=100).toPandas()
    assert len(got) == 2000 and got.groupby("sequence_id").length.sum().max() <= 2048
    assert got.sequence_id.nunique() <= -(-sum(sizes) // 2048) + 4  # 20 blocks alone leave about 10 more


def test_pieces_restore_every_text_and_score_best(spark, odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    back = sentence_pieces.decode_texts(sentence_pieces.encode_texts(odd, path), path)
    order = lambda df: sorted((r.text is None, r.text or "") for r in df.collect())
    assert order(back) == order(odd)
    scored = {"▁": (-3.0, 0), "a": (-2.0, 1), "b": (-2.5, 2), "ab": (-3.0, 3), "▁a": (-4.0, 4), "ba": (-1.0, 5), "▁ab": (-9.0, 6)}
    pieces = sentence_pieces.Pieces(scored, list(range(100, 356)))
    score = {i: s for s, i in scored.values()}
    words = [" " + "".join(x) for n in range(5) for x in itertools.product("ab", repeat=n)]

    def best(word):
        return max((scored[word[:k]][0] + best(word[k:]) for k in range(1, len(word) + 1) if word[:k] in scored), default=0 if not word else -99)

    for word, ids in pieces.segment(words).items():
        assert sum(score[i] for i in np.frombuffer(ids, "<i4").tolist()) == pytest.approx(best(word.replace(" ", "▁")))


def test_no_more_pieces_than_the_vocabulary_gives_by_merging(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    by_merging = SentencePieceProcessor(model_file=path)
    texts = [" ".join(r.text.split()) for r in docs.where("text IS NOT NULL").collect()]
    pieces = sentence_pieces.Pieces.load(path)
    found = pieces.segment({w for t in texts for w in sentence_pieces.WORD.findall(" " + t)})
    own = sum(len(found[w]) // 4 for t in texts for w in sentence_pieces.WORD.findall(" " + t))
    assert own <= sum(map(len, by_merging.encode(texts)))


def test_held_out_quality_and_toxicity(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    labels = {r.doc_id: r for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    for job, label in ((quality_model.document_quality, "quality"), (toxicity.document_toxicity, "toxic")):
        rows = [r for r in job(spark, tables).collect() if r.doc_id in labels and labels[r.doc_id][label] is not None]
        assert all(0 <= r.score <= 1 for r in rows)
        held = [r for r in rows if r.held_out]
        assert sum(r.predicted == labels[r.doc_id][label] for r in held) >= 0.9 * len(held)


def test_later_letters_of_long_words_count():
    # Made-up words: those of both classes begin alike and differ after the seventh letter.
    starts = ["haupt", "neben", "unter", "ober"]
    toxic = [f"{a}stations{b}grolk" for a in starts for b in starts] * 3
    ordinary = [f"{a}stations{b}garten" for a in starts for b in starts] * 3
    evidence = toxicity.Evidence(toxicity.log_ratios(*(toxicity.text_counts([w] for w in x) for x in (toxic, ordinary))))
    assert evidence["hinterstationshauptgrolk"][0] > 0 == evidence["hinterstationshauptgarten"][0]
    # Per word, the likelihoods of a text differ by the same amount however often it is repeated.
    once, twice = evidence.texts([{toxic[0]: 1, ordinary[1]: 2}, {toxic[0]: 2, ordinary[1]: 4}])[:, 2]
    assert once == pytest.approx(twice) and evidence[toxic[0]][1] > 0 > evidence[ordinary[0]][1]


def test_toxicity_is_fitted_in_a_task(spark, monkeypatch, tmp_path):
    fit = toxicity.fit

    def noted(rows):
        (tmp_path / "process").write_text(str(os.getpid()))
        return fit(rows)

    monkeypatch.setattr(toxicity, "fit", noted)
    docs = documents(spark, [f"{w} w{i} lorem" for i in range(12) for w in ("grolk", "garten")])  # made-up words
    labels = docs.selectExpr("doc_id", "int(text LIKE 'grolk%') AS toxic")
    got = [r[0] for r in docs.orderBy("doc_id").select(toxicity.score_toxicity(docs, labels, F.lit(True))).collect()]
    assert min(got[::2]) > max(got[1::2])
    assert int((tmp_path / "process").read_text()) != os.getpid()


def test_classifiers_take_odd_rows_and_missing_labels(spark, odd):
    labels = spark.createDataFrame([(0, 1, 1), (3, 0, 0), (4, 1, 0), (5, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    for some in (labels, labels.limit(0)):
        for score in (quality_model.score_quality(odd, some, F.lit(True)), toxicity.score_toxicity(odd, some, F.lit(True))):
            assert all(0 <= r[0] <= 1 for r in odd.select(score.alias("s")).collect())


def test_base_scores_match_brute_force(spark, odd, docs):
    for df in (odd, docs):
        learn = F.coalesce(F.col("doc_id") % 5 != 0, F.lit(False))
        rows = [(r.doc_id, mixing.split_words((r.text or "").encode())) for r in df.collect()]
        counts = Counter(w for i, words in rows if i is not None and i % 5 for w in words)
        total, distinct = sum(counts.values()), len(counts)
        expected = sorted(
            (len(words), sum(counts[w] > 0 for w in words), sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words))
            for _, words in rows
        )
        got = mixing.score_texts(df, learn, share=50).collect()
        assert np.allclose(sorted((r.n_tokens, r.n_known, r.base_score) for r in got), expected)
        assert all(r.score < 0 and r.train_tokens == total for r in got)


@pytest.mark.parametrize("share", [1 << 20, 20])
def test_scores_know_the_preceding_word(spark, share):
    """Each word has the probability that the others' counts after the preceding word give it."""
    texts = ["the red fox ran", "the red fox sat", "fox the ran red", "the red fox ran", "the the the red", None, "a new fox"]  # made up
    df = spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "doc_id long, text string")
    learn = F.col("doc_id") != 3
    words = mixing.word_counts(df, learn)
    cost = {r.word: (r.n, r.cost) for r in mixing.word_costs(words, words.count()).collect()}
    split = [mixing.split_words((x or "").encode()) for x in texts]
    pairs = [Counter(zip([mixing.END, *x], x)) for x in split]
    expected = []
    for i, own in enumerate(split):
        score, learned = 0.0, i != 3
        for before, word in zip([mixing.END, *own], own):
            seen = sum(p[before, word] for j, p in enumerate(pairs) if j not in (3, i))
            after = cost[before][0] - learned * own.count(before)
            score += math.log10((seen + mixing.PRIOR * 10 ** cost[word][1]) / (after + mixing.PRIOR))
        expected.append(score)
    got = [r.score for r in mixing.score_texts(df, learn, share=share, size=20).orderBy("doc_id").collect()]
    assert np.allclose(got, expected, rtol=1e-4)
    assert got[3] > got[2] + 0.1  # the same words in another order


def mixer(words, n):
    """A model of the words' places, and the place of each of their bytes."""
    found, _, place = mixing.places(words, np.array(n))
    short = np.zeros((2, len(mixing.SHORT) << mixing.SLOTS), dtype=np.float32)
    ones = (found["recent"][:, None] >> (np.uint64(7) - mixing.SHIFTS)) & np.uint64(1)
    for slots in mixing.short_slots(found["recent"]):
        np.add.at(short, (ones.astype(int), slots), found["n"][:, None])
    return mixing.BitMixer(short, found), place


def test_mixed_predictions_are_a_code():
    """All bytes that may come next have probabilities that add up to 1, and seen words cost less."""
    words = [b"alpha", b"beta", b"alphabet", mixing.END]
    other, after = [b"alphabet", b"qzwxkvjy"], [b"al" + bytes([b]) for b in range(256)]
    model, place = mixer([*words, *other, *after], [30] * 4 + [0] * 258)
    model.learn()
    costs = model.scores()[place]
    seen, unseen = costs[-1024 - 18 : -1024].reshape(2, 9).sum(axis=1)
    assert seen > unseen + 3
    value, one = model.ones(place[-1024:].reshape(256, 4)[:, 2])
    assert np.where(value == 1, one, 1 - one).reshape(256, 8).prod(axis=1).sum() == pytest.approx(1.0)


def test_long_contexts_keep_their_own_counts():
    """However many contexts there are, none shares its counts with another."""
    rng = np.random.default_rng(5)
    words = list({bytes(w) for w in rng.integers(97, 123, (40_000, 9), dtype=np.uint8)})
    n = rng.integers(1, 9, len(words))
    model, place = mixer(words, n)
    expected = Counter()
    for word, times in zip(words, n.tolist(), strict=True):
        for at, byte in enumerate(word + b" "):
            for k in range(8):
                expected[word[:at], (256 | byte) >> (8 - k), byte >> (7 - k) & 1] += times
    assert len(expected) > 1 << 18
    for i, own in enumerate(place.reshape(len(words), 10)[:500]):
        for at, byte in enumerate(words[i] + b" "):
            for k in range(8):
                node = (256 | byte) >> (8 - k)
                assert model.long[1][:, own[at], k].tolist() == [expected[words[i][:at], node, bit] for bit in (0, 1)]


def test_every_counted_place_tunes_the_mix(monkeypatch):
    words = [b"w%d" % i for i in range(20_000)]
    model, _ = mixer([*words, b"unseen"], [1] * len(words) + [0])
    used, bits = [], model._bits
    monkeypatch.setattr(model, "_bits", lambda at: used.append(at) or bits(at))
    model.learn()
    assert sorted(np.concatenate(used)) == np.flatnonzero(model.found["n"]).tolist()


def test_pipeline_keeps_clean_texts_and_drops_copies(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, sf0001).checkpoint()
        assert kept.columns == docs.columns, name
    assert 0 < kept.count() < docs.count()
    squeezed = [hashlib.md5(re.sub(r"[\x20\x09-\x0D]", "", r.text).encode()).digest() for r in kept.collect()]
    assert len(set(squeezed)) == len(squeezed)
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, sf0001)
    assert packed.select("doc_id").distinct().count() == kept.count()


def test_quality_features_do_not_depend_on_the_parts_of_a_text(monkeypatch):
    text = "the the cat sat on on the extraordinarily long mat \n été été " * 40
    whole = np.sort(np.concatenate(list(quality_model.features(text))))
    for size in (1, 7, 100, 1000):
        monkeypatch.setattr(quality_model, "CHUNK", size)
        parts = list(quality_model.features(text))
        assert len(parts) > 1 and np.array_equal(np.sort(np.concatenate(parts)), whole)


def test_columns_of_the_caller_come_back_unchanged(spark):
    # The key in the text is made up.
    rows = [(1, "a b", "mine", 7, "own"), (2, "a  b", "mine", 8, "own"), (3, "password = hunter22 x", "mine", 9, "own"), (4, None, "mine", 1, "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string, group_size long, secrets string")
    kept = sorted(map(tuple, exact_copies.drop_copies(docs).collect()))
    assert kept == [rows[1], rows[2], rows[3]]
    masked = {r.doc_id: r for r in secret_scan.mask_secrets(docs).collect()}
    assert masked[3].text == "[secret] x" and {r.secrets for r in masked.values()} == {"own"} and tuple(masked[4]) == rows[3]
    pieces = spark.createDataFrame([(i, 500 + i, -i) for i in range(20)], "id long, length long, _block long")
    packed = packing.pack(pieces, ["id"], capacity=2048).collect()
    assert {r.id: r._block for r in packed} == {i: -i for i in range(20)}


def test_more_frequent_texts_than_one_broadcast_held_before(spark):
    copies = spark.range(24_000).selectExpr("id AS doc_id", "concat('text ', id % 600) AS text")
    got = exact_copies.mark_copies(copies)
    assert got.where("kept").count() == 600 and got.where("group_size <> 40 OR keep_id <> doc_id % 600").count() == 0
