"""Removal of repeated strings against a search for every window."""

from __future__ import annotations

import random

import numpy as np
import pytest

from stationframe.llm.repeated_text import RUN_SCHEMA, _settled, seed_runs, shorter_runs, without_repeats
from tests.llm.helpers import documents


def expected(texts, length):
    seen, found = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - length + 1):
            window = data[p : p + length]
            if window in seen:
                gone[p : p + length] = b"\1" * length
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        found[i] = (len(data), sum(gone), spans, kept)
    return found


def built_texts():
    rng = random.Random(9)
    words = ["alpha", "beta", "γάμμα", "delta", "e", "zeta\n", "eta."]

    def prose(n):
        return " ".join(rng.choice(words) + str(rng.randrange(50)) for _ in range(n))

    passage, other = prose(60), prose(40)
    texts = [None, "", "short", "short", prose(80), passage, "x" * 99, "x" * 100, "x" * 101, "ab" * 300]
    for _ in range(12):
        texts.append(prose(rng.randrange(30)) + passage[rng.randrange(200) :] + prose(5) + other + prose(3))
        texts.append(passage[: rng.randrange(100, 400)] + other[rng.randrange(100) :])
    return [*texts, texts[12], texts[12] + "tail", other + other + passage + other]


@pytest.mark.parametrize(("stretch", "length"), [(1 << 19, 100), (150, 100), (1 << 19, 80)])
def test_matches_search_for_every_window(spark, stretch, length):
    texts = built_texts()
    got = without_repeats(documents(spark, texts), length, stretch=stretch).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == expected(texts, length)


def test_null_and_repeated_ids_and_empty_tables(spark):
    text = "some text that is long enough to repeat " * 3
    rows = [(None, text, 1), (4, text, 1), (4, text, 1), (5, text, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, seed int")
    got = sorted((r.doc_id or 0, r.n_removed) for r in without_repeats(docs).collect())
    assert got[0] == (0, 0) and got[1] == got[2] and got[3] == (5, 120)
    assert without_repeats(docs.where("false")).collect() == []
    different = docs.union(spark.createDataFrame([(5, text[:101], 1)], docs.schema))
    assert sorted((r.doc_id or 0, r.n_removed) for r in without_repeats(different).collect())[3:] == [(5, 0), (5, 0)]
    with pytest.raises(ValueError, match="length"):
        without_repeats(docs, 10)


def test_windows_that_share_one_of_two_hashes_are_not_repeats(spark):
    rows = [(1, 5, 70, 0, 0, 0), (2, 5, 71, 0, 0, 0), (3, 6, 71, 0, 0, 0), (4, 6, 71, 9, 0, 0)]
    settled = {r.doc_id: r.repeated for r in _settled(spark.createDataFrame(rows, RUN_SCHEMA)).collect()}
    assert {i for i, repeated in settled.items() if repeated} == {4}


def test_single_windows_have_two_independent_hashes():
    data = np.random.default_rng(3).integers(0, 256, 400, np.uint8)
    runs = seed_runs(data, 100)
    single = shorter_runs(data, 100, 1, runs.first, runs.more, runs.within)
    assert len(single.core) == 301 and not single.more.any()
    assert not np.isin(single.core, single.content).any()
    assert len(set(single.core)) == len(set(single.content)) == 301
