"""Long input stays quick, and odd input keeps its layout and meaning."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationframe.llm.decontamination import tile_coverage
from stationframe.llm.html_text import page_text
from stationframe.llm.language_id import has_letters, train_language_model, with_language
from stationframe.llm.quality import quality_scores, train_quality_model
from tests.llm.helpers import DOCUMENT_SCHEMA


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<pre><span>def</span> f():\n    <span>return</span> 1</pre>", "def f():\n    return 1"),
        ("<pre>a <b>b</b>\n c</pre>", "a b\n c"),
        ("<p>x</p><pre>\nx   y\n\n\tz\n</pre><p>end  here", "x\n\nx   y\n\n\tz\n\nend here"),
        ("<pre>a<br>  b</pre>", "a\n  b"),
        ("<svg><title>t</title><text>Label</text><path/></svg>", "Label"),
        ("<table><tr><td colspan=2>ab<td>c<tr><td>d<td>e<td>f</table>", "ab     c\nd   e  f"),
        ("<table><tr><td rowspan=2>a<td>b<tr><td>c</table>", "a  b\n   c"),
        ("<table><tr><td colspan=x rowspan=-1>a<td>b</table>", "a  b"),
    ],
)
def test_layout(html, text):
    assert page_text(html) == text


def test_many_paragraphs_take_seconds():
    start = time.process_time()
    assert page_text("<div><p>one</p>" * 100_000).count("one") == 100_000
    assert time.process_time() - start < 30


def plain_tiling(item, doc, least=5):
    """Greedy tiling that tries every width and place."""
    item, doc, covered = list(item), list(doc), 0
    for width in range(min(len(item), len(doc)), least - 1, -1):
        for i in range(len(item) - width + 1):
            for j in range(len(doc) - width + 1):
                if None not in item[i : i + width] and item[i : i + width] == doc[j : j + width]:
                    item[i : i + width], doc[j : j + width] = [None] * width, [-1] * width
                    covered += width
                    break
    return covered


def test_tiling_matches_a_plain_version():
    rng = random.Random(1)
    for _ in range(150):
        words = rng.choice([2, 3, 30])
        item = [rng.randrange(1, words) for _ in range(rng.randrange(5, 40))]
        cut = rng.randrange(len(item))
        doc = item[cut:] + [rng.randrange(1, words) for _ in range(rng.randrange(20))] + item[:cut]
        assert tile_coverage(np.array(item), np.array(doc)) == plain_tiling(item, doc)
    assert tile_coverage(np.array([1, 2]), np.array([1, 2])) == 0


def test_long_items_take_seconds():
    rng = np.random.default_rng(2)
    item = rng.integers(1, 5000, 10_000)
    pieces = np.split(item, np.sort(rng.choice(10_000, 200, replace=False)))
    doc = np.concatenate([np.append(pieces[i], 0) for i in rng.permutation(len(pieces))])
    start = time.process_time()
    assert tile_coverage(item, doc) > 9_000
    assert time.process_time() - start < 30


def test_languages_without_letters(spark):
    assert not has_letters("½ ² 12") and has_letters("½a")
    rows = [(i, text, lang, None, None) for i, (text, lang) in enumerate(
        [("der Hund und das Haus", "de"), ("the dog and the house", "en"), ("½ ² 12", "nl"), ("--", "sv")] * 20
    )]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    found = {r.text: r.lang_pred for r in with_language(docs, train_language_model(docs)).collect()}
    assert found["½ ² 12"] == found["--"] == "und"
    assert found["der Hund und das Haus"] == "de"


@pytest.mark.parametrize("n", [2, 10, 40])
def test_few_quality_labels(spark, n):
    rows = [(i, f"good text {i}" if i % 2 else f"BAD!! {i}", i % 2) for i in range(n)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scores = quality_scores(labelled.union(labelled), train_quality_model(labelled))
    assert scores.where(F.col("score").between(0, 1)).count() == 2 * n
