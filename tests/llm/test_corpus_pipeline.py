"""Every stage of the corpus pipeline on odd rows, and the whole pipeline on a small corpus."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES as ALL_STAGES
from corpus_pipeline import drop_benchmark_leaks, drop_exact_copies, drop_near_copies, identify_language, run
from tests.llm.helpers import DOCUMENT_SCHEMA

STAGES = [drop_exact_copies, drop_near_copies]
WORDS = "one two three four five six seven eight nine ten"


def left_after(spark, stage, rows):
    docs = spark.createDataFrame([(i, t, "en", None, len(t)) for i, t in rows], DOCUMENT_SCHEMA)
    left = stage(spark, docs.repartition(3), "")
    assert left.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in left.collect()), key=str)


@pytest.mark.parametrize("stage", STAGES)
def test_documents_without_id_stay(spark, stage):
    rows = [(None, "a text of its own"), (None, "some other words here"), (1, WORDS)]
    assert left_after(spark, stage, rows) == sorted(rows, key=str)


@pytest.mark.parametrize("stage", STAGES)
def test_one_copy_stays_when_some_have_no_id(spark, stage):
    rows = [(None, WORDS + "  "), (None, WORDS), (5, WORDS), (3, WORDS)]
    assert len(left_after(spark, stage, rows)) == 1
    assert left_after(spark, stage, rows[1:]) == [(3, WORDS)]


@pytest.mark.parametrize("stage", STAGES)
def test_one_copy_stays_when_ids_repeat(spark, stage):
    other = "this text has an id that a dropped copy bears too"
    assert left_after(spark, stage, [(7, WORDS)] * 3 + [(3, WORDS), (7, other)]) == [(3, WORDS), (7, other)]
    assert left_after(spark, stage, [(7, WORDS)] * 3) == [(7, WORDS)]


LEAK = "which of these seven rivers flows north through the old town before it meets the sea"
WORD_LISTS = {
    "en": "the weather was fine and we walked along this river until it became dark there",
    "de": "das Wetter war gut und wir gingen am Fluss entlang bis es dort dunkel wurde",
}


@pytest.fixture()
def corpus(spark, scratch):
    """A folder with a few documents of each kind and one benchmark item."""
    rng = random.Random(5)
    texts = [
        (" ".join(rng.choices(words.split(), k=40)), lang) for _ in range(30) for lang, words in WORD_LISTS.items()
    ]
    texts += [(texts[0][0] + "  ", None), ("123 456", "en"), ("", "en"), (None, None), (f"so {LEAK} then", "en")]
    rows = [(i, text, lang, None, len(text or "")) for i, (text, lang) in enumerate(texts)]
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, LEAK)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_whole_pipeline(spark, corpus):
    packed = run(spark, corpus).collect()
    # The copy with more characters stays; texts without letters and the leak go.
    assert {r.doc_id for r in packed} == set(range(1, 61))
    places = sorted((r.sequence_id, r.offset, r.length) for r in packed)
    for (sequence, offset, length), after in zip(places, places[1:], strict=False):
        assert after[:2] == (sequence, offset + length) or after[1] == 0


CLASHING = ["row_key", "lang_pred", "lang_score", "benchmark_items", "other_column_0", "a.b"]


@pytest.mark.parametrize("stage", [identify_language, drop_exact_copies, drop_near_copies, drop_benchmark_leaks])
def test_columns_of_any_name_stay_as_they_are(spark, corpus, stage):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    extra = docs.select("*", *(F.concat(F.lit(c), "doc_id").alias(c) for c in CLASHING))
    left = stage(spark, extra, corpus)
    assert left.schema.names == extra.schema.names
    rows = left.collect()
    assert rows and all(r[c] == f"{c}{r.doc_id}" for r in rows for c in CLASHING)


@pytest.mark.parametrize("stage", [stage for _, stage in ALL_STAGES])
def test_empty_table(spark, corpus, stage):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    assert stage(spark, docs.where("false"), corpus).collect() == []


def test_no_language_can_be_learnt(spark):
    rows = [(1, "123", "en", None, 3), (2, "some words", None, None, 10)]
    left = identify_language(spark, spark.createDataFrame(rows, DOCUMENT_SCHEMA), "")
    assert [(r.doc_id, r.lang) for r in left.collect()] == [(2, None)]
