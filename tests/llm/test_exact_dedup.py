"""Exact duplicates against a grouping in plain Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from stationframe.llm.exact_dedup import exact_duplicates
from tests.llm.helpers import documents

TEXTS = [
    "a b c", "abc", " a\tb\nc\x0b\x0c\r ", "A b c", None, "", "  ", "é e", "éé", "é é",
    "a b c", "x" * 300_000, "x " * 150_000 + "x" * 150_000, " abc",
]


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        text = text or ""
        groups["".join(c for c in text if c not in " \t\n\x0b\x0c\r")].append((-len(text), doc_id))
    found = set()
    for content, members in groups.items():
        keep = min(members)[1]
        sha = hashlib.sha256(content.encode()).hexdigest()
        found |= {(i, keep, len(members), i == keep, sha) for _, i in members}
    return found


def test_groups_match_plain_grouping(spark):
    got = exact_duplicates(documents(spark, TEXTS))
    assert {tuple(r) for r in got.collect()} == expected(enumerate(TEXTS))


def test_colliding_digests_are_told_apart(spark):
    got = exact_duplicates(documents(spark, TEXTS), digest=lambda c: F.md5(F.substring(c, 1, 1)))
    assert {tuple(r) for r in got.collect()} == expected(enumerate(TEXTS))


def test_null_and_repeated_ids_and_clashing_columns(spark):
    rows = [(None, "ab", 1), (3, "a b", 2), (3, "a b", 2), (4, "c", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest int").withColumn("content", F.lit(1))
    got = sorted((r.doc_id or -1, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs).collect())
    assert got == [(-1, 3, 3, False), (3, 3, 3, True), (3, 3, 3, True), (4, 4, 1, True)]


def test_empty_table(spark):
    assert exact_duplicates(documents(spark, ["a"]).where("false")).collect() == []
