"""Language and quality models: held-out accuracy on built text, and odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from stationframe.llm.language_id import has_letters, train_language_model, with_language
from stationframe.llm.quality import quality_scores, size_difference, train_quality_model
from tests.llm.helpers import DOCUMENT_SCHEMA

SYLLABLES = {
    "en": ["the", "ing", "tion", "and", "wh", "ed "],
    "de": ["der", "ung", "keit", "sch", "ein", "ü "],
    "fr": ["eau", "que", "les", "é ", "ment", "oi"],
    "es": ["ción", "ando", "los", "ll", "ñ ", "que"],
    "xx": ["zzu", "kwa", "mbo ", "ngi", "uku", "la"],
}


def sentence(rng, lang, n=60):
    return " ".join(rng.choice(SYLLABLES[lang]) + rng.choice(SYLLABLES[lang]) for _ in range(n))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(3)
    rows = [
        (i, sentence(rng, lang), lang, None, None)
        for i, lang in enumerate(lang for lang in SYLLABLES for _ in range(60))
    ]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA).repartition(3)


def test_languages_of_unseen_text(spark, labelled):
    rng = random.Random(4)
    model = train_language_model(labelled)
    unseen = [(i, sentence(rng, lang), lang) for i, lang in enumerate([*SYLLABLES] * 20)]
    odd = [(900, None, "und"), (901, "", "und"), (902, "123 -- !", "und"), (903, None, "und")]
    docs = spark.createDataFrame([*unseen, *odd], "doc_id long, text string, lang_pred string")
    expected = {r.doc_id: r.lang_pred for r in docs.collect()}
    got = with_language(docs, model).collect()
    right = sum(r.lang_pred == expected[r.doc_id] for r in got)
    assert right >= 0.97 * len(expected)
    assert all((r.lang_pred, r.lang_score) == ("und", 0.0) for r in got if r.doc_id >= 900)
    assert all(0 <= r.lang_score <= 1 for r in got)
    assert with_language(docs.where("false"), model).collect() == []


def test_one_language_and_none(labelled):
    only = labelled.where("lang = 'en'")
    assert with_language(only, train_language_model(only)).where("lang_pred <> 'en'").count() == 0
    with pytest.raises(ValueError, match="no labelled text"):
        train_language_model(labelled.withColumn("lang", F.lit(None).cast("string")))


def test_copies_of_a_text_teach_once(labelled):
    copied = labelled.where("doc_id in (0, 60)").withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(40)))).drop("n")
    once, often = train_language_model(labelled), train_language_model(labelled.union(copied))
    for pair, (weights, bias) in once.pairs.items():
        assert (often.pairs[pair][0] == weights).all() and often.pairs[pair][1] == bias


def test_letters():
    assert has_letters("1é") and has_letters("中")
    assert not has_letters("1_ -") and not has_letters(None)


def test_quality_of_unseen_text(spark):
    rng = random.Random(6)

    def row(i, good):
        text = sentence(rng, "en", 80)
        return i, text if good else "!! ".join(text.upper().split(" ")), int(good)

    seen = spark.createDataFrame([row(i, i % 3 > 0) for i in range(600)], "doc_id long, text string, quality int")
    model = train_quality_model(seen)
    unseen = [row(i, i % 3 > 0) for i in range(1000, 1150)]
    docs = spark.createDataFrame([*unseen, (1, None, 9), (2, "", 9)], "doc_id long, text string, score int")
    label = {i: quality for i, _, quality in unseen}
    scores = {r.doc_id: r.score for r in quality_scores(docs, model).collect()}
    assert sum((scores[i] >= 0.5) == bool(q) for i, q in label.items()) >= 0.97 * len(label)
    assert scores[1] == scores[2] and 0 <= scores[1] <= 1
    assert quality_scores(docs.where("false"), model).collect() == []
    with pytest.raises(ValueError, match="both qualities"):
        train_quality_model(seen.where("quality = 1"))


def test_long_text_is_compared_throughout(spark):
    good, bad = b"the quick brown fox " * 50, b"JUNK!! SPAM?? " * 50
    start = "the quick brown fox " * 200
    assert size_difference(start, good, bad) > size_difference(start + "JUNK!! SPAM?? " * 2000, good, bad)


def test_dictionaries_learn_from_all_over_long_texts(spark):
    rng = random.Random(9)
    kinds = {1: "xx", 0: "de"}
    rows = [(sentence(rng, "en", 1400) + sentence(rng, kinds[i % 2], 3000), i % 2) for i in range(160)]
    model = train_quality_model(spark.createDataFrame(rows, "text string, quality int"))
    for _ in range(20):
        assert size_difference(sentence(rng, "xx"), model.good, model.bad) > 0.02
        assert size_difference(sentence(rng, "de"), model.good, model.bad) < -0.02
