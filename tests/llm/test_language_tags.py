"""Language tags against brute force and held-out accuracy. Texts that tests add are made up."""

import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerframe.llm import language_tags as tags

ENGLISH = "the house is on the hill and the water runs down to the sea where the old men are waiting for their boats"
GERMAN = "das haus steht auf dem berg und das wasser fliesst hinunter zum meer wo die alten auf ihre boote warten"


@pytest.fixture(scope="module")
def model():
    def cut(text, k):
        return " ".join((text.split() * 2)[k : k + 12])

    return tags.train([(lang, cut(text, k)) for lang, text in (("en", ENGLISH), ("de", GERMAN)) for k in range(20)] * 5)


def test_word_probabilities_match_a_sum_over_all_label_sequences():
    rng = np.random.default_rng(0)
    scores, change = rng.normal(size=(9, 3)), rng.normal(size=(3, 3))
    got = tags.word_probabilities(scores, change, np.array([4, 0, 1, 4]))
    for first, n in ((0, 4), (4, 1), (5, 4)):
        expected = np.zeros((n, 3))
        for labels in itertools.product(range(3), repeat=n):
            total = sum(scores[first + i, k] for i, k in enumerate(labels))
            total += sum(change[a, b] for a, b in itertools.pairwise(labels))
            expected[range(n), labels] += np.exp(total)
        assert np.allclose(got[first : first + n], expected / expected.sum(axis=1, keepdims=True))


def test_mixed_text_is_labelled_part_by_part(model):
    runs = tags.language_runs(model, "the water runs down to the sea. das wasser fliesst hinunter zum meer, the old men are waiting")
    assert runs == [("en", 7), ("de", 6), ("en", 5)]
    assert tags.language_runs(model, None) == []


def test_odd_texts(spark, model):
    texts = [None, "", "42 ... ² 😀", ENGLISH, ENGLISH, GERMAN, (GERMAN + " ") * 12_000, f"{ENGLISH} {GERMAN}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "found long, text string")
    out = docs.withColumn("tag", tags.predict_language(model, F.col("text"), spark)).orderBy("found").collect()
    assert [r.tag.lang for r in out[:7]] == ["und"] * 3 + ["en", "en", "de", "de"]
    assert all(0 <= r.tag.score <= 1 for r in out) and sum(out[7].tag.shares.values()) == pytest.approx(1, abs=0.01)
    assert docs.limit(0).select(tags.predict_language(model, F.col("text"), spark)).count() == 0


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, ENGLISH, None), (None, None, "en")], "doc_id long, text string, lang string")
    untaught = tags.fit_languages(docs)
    assert docs.select(tags.predict_language(untaught, F.col("text"), spark)["lang"]).distinct().collect()[0][0] == "und"


def test_held_out_documents(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).select("doc_id", "lang")
    got = tags.document_languages(spark, sf0001).where("held_out").join(docs, "doc_id").where("lang IS NOT NULL")
    right = got.where("lang_pred = lang").count()
    assert right >= 0.95 * got.count() > 0
