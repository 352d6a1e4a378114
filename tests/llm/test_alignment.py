"""Token alignment against a walk over both token lists, and odd texts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import product

import pytest

from stationframe.llm import alignment
from stationframe.llm.alignment import Aligner, aligned_tokens, piece_bytes, read_piece_model, vocabulary_bytes
from stationframe.llm.tokens import read_tokenizer
from tests.llm.helpers import documents

ODD = [
    None, "", "a  b", "\n\nx ", " lead", "trail ", "tab\tx", "\n", " ", "a\n\nb\n c", "▁x", "é́ “q” 中文 🎉 x",
    "<s> <|endoftext|> </s>", "one", "x" * 70_000,
]


@pytest.fixture(scope="module")
def models():
    return read_tokenizer(), read_piece_model()


def words(rng, n):
    return " ".join(rng.choice(["the", "anea", "Straße", "don't", "x=1", "über,", "9.5", "\nnew"]) + rng.choice("asd") for _ in range(n))


def groups_of(tokenizer, pieces, spelled, text):
    """Groups of a text as pairs of id lists, found by walking to each common end."""
    if not text:
        return []
    a, b = tokenizer.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
    whole = (" " + text).encode()
    if any(b"".join(s[i] for i in ids) != whole for s, ids in zip(spelled, (a, b), strict=True)):
        return []
    found, end_a, end_b, own_a, own_b = [], 0, 0, [], []
    while a or b:
        if end_a <= end_b:
            own_a.append(a.pop(0))
            end_a += len(spelled[0][own_a[-1]])
        else:
            own_b.append(b.pop(0))
            end_b += len(spelled[1][own_b[-1]])
        if end_a == end_b:
            found.append((own_a, own_b))
            own_a, own_b = [], []
    return found


def expected(models, texts):
    aligner = Aligner(*models)
    tokenizer, pieces = aligner.encoder.tokenizer, aligner.pieces.model
    spelled = vocabulary_bytes(aligner.encoder), piece_bytes(pieces)
    groups = [groups_of(tokenizer, pieces, spelled, t) for t in texts]
    links = [Counter(p for a, b in g for p in product(a, b)) for g in groups]
    docs = Counter(p for own in links for p in own)
    best = defaultdict(int)
    for (a, _), n in docs.items():
        best[a] = max(best[a], n)
    for g, own in zip(groups, links, strict=True):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        yield (
            sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), sum(own.values()),
            sum(n for p, n in own.items() if docs[p] == best[p[0]]),
            sum(n * docs[p] for p, n in own.items()),
            sha256(text.encode()).hexdigest() if g else "",
        )


@pytest.mark.parametrize("sent_pairs", [0, 1_000_000])
def test_matches_a_walk(spark, models, monkeypatch, sent_pairs):
    monkeypatch.setattr(alignment, "SENT_PAIRS", sent_pairs)
    rng = random.Random(8)
    texts = ODD[:-1] + [words(rng, rng.randrange(1, 60)) for _ in range(60)]
    texts += texts[-3:]
    got = {r.doc_id: tuple(r)[1:] for r in aligned_tokens(documents(spark, texts), *models).collect()}
    assert got == dict(enumerate(expected(models, texts)))


def test_long_text_missing_ids_and_clashing_columns(spark, models):
    rows = [(None, ODD[-1], 1, 2), (None, "the end", 1, 2), (3, "the end", 1, 2), (3, "the end", 1, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row long, pairs long")
    got = sorted((r.doc_id or 0, r.n_links, r.count_sum) for r in aligned_tokens(docs, *models).collect())
    assert [g[0] for g in got] == [0, 0, 3, 3]
    assert got[2] == got[3] and got[2][2] == 3 * got[2][1]
    assert aligned_tokens(docs.where("false"), *models).collect() == []
