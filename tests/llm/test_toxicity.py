"""Toxicity scores: held-out accuracy on built text, thresholds and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from stationframe.llm.storage import labelled_rows, with_likely_keys
from stationframe.llm.toxicity import (
    LANGUAGES, _parameter_rows, _unpacked, best_threshold, text_language, toxicity_scores, train_toxicity_model, word_buckets,
)

# Made-up words that stand for insults in two languages.
INSULTS = {"en": ["zorbling", "grumpf", "snarvle"], "de": ["quatzkopp", "dummwix", "schnorfel"]}
COMMON = {"en": "the of and to is that it for".split(), "de": "der die und das ist nicht mit ein".split()}


def text(rng, lang, toxic, n=None):
    found = [rng.choice(COMMON[lang]) if rng.random() < 0.5 else f"w{rng.randrange(3000)}" for _ in range(n or rng.randrange(20, 90))]
    for _ in range(toxic * rng.randrange(1, 3)):
        found[rng.randrange(len(found))] = rng.choice(INSULTS[lang]) + rng.choice(["", "!", ","])
    return " ".join(found)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    rows = [(text(rng, lang, i % 4 == 0), int(i % 4 == 0), "other") for lang in INSULTS for i in range(400)]
    rows += rows[:50] + [(None, 1, ""), ("", 0, ""), ("no label", None, ""), ("wrong label", 7, "")]
    return train_toxicity_model(spark.createDataFrame(rows, "text string, toxic int, label string"))


def test_unseen_text(spark, model):
    rng = random.Random(3)
    rows = [(i, text(rng, lang, i % 2), i % 2, lang) for i, lang in enumerate(["en", "en", "de", "de"] * 50)]
    rows += [(500, text(rng, "en", 0, 200_000) + " zorbling", 1, "en"), (501, text(rng, "en", 0, 1000), 0, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int, language string")
    got = {r.doc_id: r for r in toxicity_scores(docs, model).collect()}
    assert sum((got[i].score >= 0.3) == bool(toxic) for i, _, toxic, _ in rows) >= 0.97 * len(rows)
    assert got[500].score >= 0.3
    assert all(got[i].language == lang for i, _, _, lang in rows)


def test_odd_rows(spark, model):
    rows = [(None, None), (1, ""), (2, "!!"), (3, "zorbling"), (3, "zorbling")]
    got = toxicity_scores(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    scores = sorted((r.doc_id or 0, r.score) for r in got)
    assert scores[0][1] == scores[1][1] == scores[2][1] < 0.3 <= scores[3][1] == scores[4][1] <= 1
    assert toxicity_scores(spark.createDataFrame([], "doc_id long, text string"), model).collect() == []


def test_one_label_or_few_texts(spark):
    with pytest.raises(ValueError, match="both kinds"):
        train_toxicity_model(spark.createDataFrame([("a", 1)], "text string, toxic int"))
    few = train_toxicity_model(spark.createDataFrame([("a bad", 1), ("a good", 0)], "text string, toxic int"))
    docs = spark.createDataFrame([(1, "a bad")], "doc_id long, text string")
    assert 0 <= toxicity_scores(docs, few).first().score <= 1


def test_threshold_lies_between_the_labels():
    x, toxic = np.array([0.0, 1.0, 2.0, 6.0, 7.0]), np.array([0, 0, 0, 1, 1])
    assert best_threshold(x, toxic, np.ones(5)) == 4.0
    assert best_threshold(x, 1 - toxic, np.ones(5)) < 0


def test_language_of_text():
    assert LANGUAGES[text_language(word_buckets("der Hund und die Katze"))] == "de"
    assert LANGUAGES[text_language(word_buckets(None))] == "other"


def test_every_labelled_text_teaches(spark):
    """More texts than one task learns from: words of nine texts each are known, and insults found."""
    rng = random.Random(4)
    rows = [(f"rare{i % 1000} {text(rng, 'en', i % 10 == 0, 8)}", int(i % 10 == 0)) for i in range(9000)]
    model = train_toxicity_model(spark.createDataFrame(rows, "text string, toxic int"))
    rare = np.concatenate([word_buckets(f"rare{i}") for i in range(1000)])
    assert np.isin(rare, model.network.buckets).mean() >= 0.98
    unseen = [(i, text(rng, "en", i % 2, 30)) for i in range(200)]
    got = toxicity_scores(spark.createDataFrame(unseen, "doc_id long, text string"), model).collect()
    assert sum((r.score >= 0.3) == bool(r.doc_id % 2) for r in got) >= 190


def test_unlabelled_texts_stay_where_they_are(spark):
    """All texts with a label are kept before the join, hardly any others, and none is lost in it."""
    texts = spark.range(-2000, 18000).selectExpr("if(id = 5, null, id) doc_id", "concat('t', id) text").repartition(3)
    labels = spark.range(-2000, 30000, 20).selectExpr("id doc_id", "id % 3 toxic").union(spark.sql("select null, 1L"))
    kept = {r.doc_id for r in with_likely_keys(texts, labels, "doc_id").collect()}
    assert kept >= set(range(-2000, 18000, 20)) and len(kept) < 1010
    assert labelled_rows(texts, labels, "doc_id").count() == 1000
    strings = [x.selectExpr("cast(doc_id as string) doc_id") for x in (texts, labels)]
    assert labelled_rows(*strings, "doc_id").count() == 1000


def test_parameter_changes_take_few_bytes():
    rows, changes = np.arange(1 << 14) * 64 + 3, np.random.default_rng(1).normal(0, 1, (1 << 14, 9)) * 10.0 ** np.arange(-4, 5)
    packed = _parameter_rows(3, rows, changes).iloc[0]
    assert len(packed["rows"]) + len(packed["data"]) <= 20 * len(rows)
    got = _unpacked(3, packed["rows"], packed["data"])
    assert (got[0] == rows).all()
    np.testing.assert_allclose(got[1], changes, rtol=0.004)
