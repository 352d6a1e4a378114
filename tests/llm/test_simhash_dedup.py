"""SimHash fingerprints, Golay-code keys and components against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from stationframe.llm import simhash_dedup
from stationframe.llm.components import connected_components
from stationframe.llm.simhash_dedup import fingerprint, golay_keys, near_duplicates
from tests.llm.helpers import documents


def slow_fingerprint(text: str, width: int) -> int:
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text).split() if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


@pytest.mark.parametrize("text", ["", " \n", "One", "one TWO", "a b c d a b c", "Ä ä É x y z " * 9])
def test_fingerprint_matches_definition(text):
    assert fingerprint(text, 3) == slow_fingerprint(text, 3)


def test_fingerprints_within_two_bits_share_a_key():
    rng = random.Random(5)
    base = np.array([rng.getrandbits(64) for _ in range(40)], np.uint64)
    one = np.array([1 << i for i in range(64)], np.uint64)
    near = np.concatenate([[b ^ x ^ y for x in one for y in one] for b in base[:4]])
    rows, keys = golay_keys(np.concatenate([base, near]))
    by_row = {}
    for row, key in zip(rows.tolist(), keys.tolist(), strict=True):
        assert key not in by_row.setdefault(row, set())
        by_row[row].add(key)
    for i in range(len(near)):
        assert by_row[40 + i] & by_row[i // 4096]


@pytest.mark.parametrize(("paired", "bits"), [(32, 2), (1, 2), (1, 1), (32, 1), (32, 0)])
def test_components_match_brute_force(spark, monkeypatch, paired, bits):
    monkeypatch.setattr(simhash_dedup, "PAIRED_KEY_SIZE", paired)
    rng = random.Random(7)
    words = [f"w{i}" for i in range(30)]
    texts = [None, "", " ", "one", "One"]
    for _ in range(12):
        base = rng.choices(words, k=120)
        texts.append(" ".join(base))
        for _ in range(5):
            base[rng.randrange(120)] = "changed"
            texts.append(" ".join(base))
    prints = {i: fingerprint(t, 3) for i, t in enumerate(texts)}
    label = smallest_reachable(
        list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= bits
    )
    got = near_duplicates(documents(spark, texts), 3, bits).collect()
    assert {r.doc_id: r.component_id for r in got} == label
    assert {r.doc_id: int(r.fingerprint, 16) for r in got} == prints


def test_components_of_a_chain_a_star_and_a_loop(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(1000, 1100)]
    links = spark.createDataFrame([*chain, *star, (5, 5), (9, 8), (8, 9)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in (7, *range(1000, 1100))} | {8: 8, 9: 8}


def test_empty_table_and_bad_distance(spark):
    empty = documents(spark, ["a"]).where("false")
    assert near_duplicates(empty).collect() == []
    with pytest.raises(ValueError, match="max_bits"):
        near_duplicates(empty, max_bits=3)
