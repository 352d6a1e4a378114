"""Benchmark tiling, secret spans and page text on built rows.

All credentials below are made up for these tests.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from stationframe.llm.decontamination import tile_coverage, with_benchmark_items
from stationframe.llm.html_text import page_text, visible_text
from stationframe.llm.secret_scan import least_evidence, secrets
from tests.llm.helpers import documents

PASSAGE = [f"word{i}" for i in range(40)]


def text_of(words):
    return " ".join(words)


def test_reordered_passages_are_found(spark):
    rng = random.Random(2)
    noise = [f"noise{i}" for i in range(300)]
    texts = [
        text_of(noise[:50] + PASSAGE + noise[50:]),
        text_of(PASSAGE[20:] + noise[:90] + PASSAGE[:20]).upper() + "!",
        text_of(PASSAGE[:20] + noise),
        text_of(rng.sample(PASSAGE, 40)),
        text_of(PASSAGE[:20] * 5),
        None,
        "",
        text_of(noise * 200 + PASSAGE),
    ]
    items = spark.createDataFrame(
        [(7, text_of(PASSAGE)), (8, "too short"), (9, None), (None, text_of(noise)), (10, text_of(PASSAGE) + ".")],
        "item_id int, text string",
    )
    for block_chars in (16_000_000, 100):
        got = with_benchmark_items(documents(spark, texts), items, block_chars=block_chars).collect()
        assert {r.doc_id: r.benchmark_items for r in got} == {
            i: [7, 10] if i in (0, 1, 7) else [] for i in range(len(texts))
        }
    empty = with_benchmark_items(documents(spark, texts), items.where("false")).collect()
    assert all(r.benchmark_items == [] for r in empty)


def test_short_items_and_scripts_without_spaces_are_found(spark):
    rows = [(1, "春眠不觉晓,处处闻啼鸟"), (2, "Blue whale"), (3, "ตัวอย่างข้อความ"), (4, "..."), (5, "blue whale!")]
    items = spark.createDataFrame(rows, "item_id int, text string")
    texts = ["他说春眠不觉晓,处处闻啼鸟。", "a blue, whale", "whale blue", "นี่คือตัวอย่างข้อความยาว", "春天", "...", None]
    got = with_benchmark_items(documents(spark, texts), items).collect()
    assert {r.doc_id: r.benchmark_items for r in got} == {0: [1], 1: [2, 5], 2: [], 3: [3], 4: [], 5: [], 6: []}


def test_tiles_do_not_overlap():
    item = np.arange(1, 21)
    assert tile_coverage(item, item) == 20
    assert tile_coverage(item, np.concatenate([item[10:], [0], item[:10]])) == 20
    assert tile_coverage(item, np.concatenate([item[:12], [0], item[8:16]])) == 12
    assert tile_coverage(np.tile(item[:5], 2), item[:5]) == 5
    assert tile_coverage(item, item[:4]) == 0


FORMATS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def known_spans(text):
    found = [
        (m.start(), rank, f"{kind}:{m.start()}:{m.end()}")
        for rank, (kind, (pattern, group, least)) in enumerate(FORMATS.items())
        for m in re.finditer(pattern, text or "")
        if len(m[group]) >= least
    ]
    return ",".join(span for *_, span in sorted(found))


def test_known_secrets_match_plain_search(spark):
    rng = random.Random(1)
    key, digest = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2
    parts = ["password=", "Token : '", "api_key\"=", "secret", "abc", "hunter22", key, digest, " ", "é", "😀", "AKIA", "=", "\n"]
    texts = [None, "", digest * 3000, *("".join(rng.choices(parts, k=12)) for _ in range(300))]
    got = {r.doc_id: r for r in secrets(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert got[i].known == known_spans(text)
        assert got[i].n_hex == got[i].known.count("hex:")
        assert set(filter(None, got[i].known.split(","))) <= set(got[i].spans.split(","))


def test_very_many_matches_and_very_long_tokens(spark):
    digest, n = "0123456789abcdef" * 2, 30_000
    rng = random.Random(4)
    blob = "".join(rng.choices("ABCDEFGHabcdefgh01234567", k=200_000))
    many = f"é {digest}\n" * n
    got = {r.doc_id: r for r in secrets(documents(spark, [many, blob])).collect()}
    assert got[0].n_hex == n and got[0].known == known_spans(many)
    assert got[1].known == ""


def test_random_tokens_are_told_from_words(spark):
    rng = random.Random(8)
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    keys = ["".join(rng.choices(alphabet, k=40)) for _ in range(40)]
    words = ["donaudampfschifffahrtsgesellschaft", "getElementByIdentifierAndClassName", "a" * 40, "1234567890" * 4]
    texts = [f"see {k} here" for k in keys] + [f"see {w} here" for w in words]
    got = {r.doc_id: r.n_random for r in secrets(documents(spark, texts)).collect()}
    assert sum(got[i] for i in range(40)) >= 38
    assert [got[i] for i in range(40, 44)] == [0, 0, 0, 0]
    assert secrets(documents(spark, texts).where("false")).collect() == []


def test_false_discovery_threshold():
    assert least_evidence({}) == 101
    assert least_evidence({-5: 1000, 3: 10}) == 101
    assert least_evidence({-5: 1000, 12: 10, 40: 1}) == 12


PAGES = [
    ("<p>One<p>Two <b>bold</b>\n text<br>next", "One\n\nTwo bold text\nnext"),
    ("<title>No</title><body>Yes<script>x</script><div hidden>no</div><p style='DISPLAY : none'>no</p>", "Yes"),
    ("<ul><li>a<li>b<ol><li>c<li>d</ol><li>e</ul>after", "- a\n- b\n  1. c\n  2. d\n- e\n\nafter"),
    ("<table><tr><th>Name<th>N<tr><td>Longer<td>1</table>", "Name    N\nLonger  1"),
    ("a &amp; b&nbsp;<img alt='pic'>", "a & b\xa0pic"),
    ("<pre>x  y\n  z</pre>", "x  y\n  z"),
    ("</div></p>text<td>cell", "textcell"),
    ("<html><head><title>T</title><h1>News</h1><p>Text</html>", "News\n\nText"),
    ("<head><meta charset=utf-8>\n<style>x</style>\n Text <b>on</b>", "Text on"),
    ("<p><svg class='i'/> Hello <math/>you</p>", "Hello you"),
    ("<svg><path d=''/><image/></svg>after", "after"),
    ("<math><mi>x</mi><mspace/><mo>=</mo><mn>1</mn><annotation>x=1</annotation></math>", "x=1"),
    ("", ""),
    (None, ""),
]


@pytest.mark.parametrize(("html", "text"), PAGES)
def test_page_layout(html, text):
    assert page_text(html) == text


def test_very_deep_and_very_long_pages(spark):
    deep = "<div>" * 20_000 + "end"
    pages = spark.createDataFrame([(1, deep, "x"), (2, "<p>w</p>" * 20_000, "x"), (None, None, None)], "page_id long, html string, text string")
    got = {r.page_id: r.text for r in visible_text(pages).collect()}
    assert got[1] == "end" and got[2].count("w") == 20_000 and got[None] == ""
    assert visible_text(pages.where("false")).collect() == []
