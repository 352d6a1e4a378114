"""Encoding, packing and the token store against the tokenizer itself and exact round trips."""

from __future__ import annotations

import random
import tempfile
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationframe.llm.packing import cut_pieces, packed_documents, plan_sequences
from stationframe.llm.token_store import (
    from_planes,
    read_token_documents,
    to_planes,
    write_token_chunks,
)
from stationframe.llm.tokens import TextEncoder, read_tokenizer
from tests.llm.helpers import documents

TOKENIZER = read_tokenizer()
ENCODER = TextEncoder(TOKENIZER)
TEXTS = [None, "", "a", "Hello, world.\n\nNext  line's end \n", "word " * 5000, "x" * 9000, "a", "中文 é e"]
PARTS = st.sampled_from(
    [" ", " ", "\n", "a", "Word", "é", "'s", "'", "12", ".", "$$", "  ", "\t", "-", " ", "中", "<|endoftext|>"]
)


@settings(max_examples=500, deadline=None)
@given(st.lists(PARTS, max_size=14).map("".join))
def test_ids_are_those_of_the_whole_text(text):
    assert ENCODER.encode(text) == ENCODER.encode_whole(text)


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 50), max_size=25))
def test_plan_fills_each_sequence_without_gap_or_overlap(counts):
    used, placed = defaultdict(list), defaultdict(set)
    for run, last in runs_with_ends(plan_sequences(counts, 60), counts):
        for rank in range(run.first_rank, last):
            nth = rank - run.first_rank
            at = run.offset + nth % run.per_sequence * run.length
            used[run.first_sequence + nth // run.per_sequence].append((at, run.length))
            placed[run.length].add(rank)
    assert {n: len(r) for n, r in placed.items()} == counts
    for pieces in used.values():
        end = 0
        for at, length in sorted(pieces):
            assert at == end
            end += length
        assert end <= 60
    assert len(used) <= first_fit_decreasing(counts, 60) + 1


def runs_with_ends(runs, counts):
    runs = sorted(runs)
    for i, run in enumerate(runs):
        more = i + 1 < len(runs) and runs[i + 1].length == run.length
        yield run, runs[i + 1].first_rank if more else counts[run.length]


def first_fit_decreasing(counts, capacity):
    bins = []
    for length in sorted((n for n, c in counts.items() for _ in range(c)), reverse=True):
        for i, used in enumerate(bins):
            if used + length <= capacity:
                bins[i] += length
                break
        else:
            bins.append(length)
    return len(bins)


def test_only_the_first_piece_is_short():
    assert cut_pieces(b"\0" * 4 * 10, 4) == [(0, 2), (2, 4), (6, 4)]
    assert cut_pieces(b"\0" * 4 * 8, 4) == [(0, 4), (4, 4)]
    assert cut_pieces(b"\0" * 4, 4) == [(0, 1)]


def test_packed_pieces_rebuild_every_document(spark):
    rows = packed_documents(documents(spark, TEXTS), TOKENIZER).collect()
    sequences = defaultdict(list)
    for r in rows:
        ids = ENCODER.encode_whole(TEXTS[r.doc_id] or "") + b"\0\0\0\0"
        assert r.ids_crc32 == crc32(ids[4 * r.start : 4 * (r.start + r.length)])
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(TEXTS):
        pieces = sorted((r.piece, r.start, r.length) for r in rows if r.doc_id == i)
        n = len(ENCODER.encode_whole(text or "")) // 4 + 1
        assert [p for p, _, _ in pieces] == list(range(len(pieces)))
        assert [(s, length) for _, s, length in pieces] == cut_pieces(b"\0" * 4 * n, 2048)
    for pieces in sequences.values():
        ends = [at + n for at, n in sorted(pieces)]
        assert [at for at, _ in sorted(pieces)] == [0, *ends[:-1]]
        assert ends[-1] <= 2048


@pytest.mark.parametrize("n", [0, 1, 7, 8, 9, 1000])
def test_planes_round_trip(n):
    ids = np.array([random.Random(n).getrandbits(32) for _ in range(n)], "<u4").tobytes()
    assert from_planes(to_planes(ids, block_ids=8)) == ids


def test_store_returns_every_document_in_order(spark):
    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/store"
    write_token_chunks(documents(spark, TEXTS), path, TOKENIZER)
    start, expected = 0, []
    for i, text in enumerate(TEXTS):
        ids = ENCODER.encode_whole(text or "") + b"\2\0\0\0"
        expected.append((i, start, len(ids) // 4, crc32(ids)))
        start += len(ids) // 4
    assert sorted(tuple(r) for r in read_token_documents(spark, path).collect()) == expected


def test_null_and_repeated_ids_and_empty_tables(spark):
    rows = [(None, "a", 1), (2, "b", 1), (2, "b", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_token_chunks(docs, f"{path}/some", TOKENIZER)
    write_token_chunks(docs.where("false"), f"{path}/none", TOKENIZER)
    assert [r.start for r in read_token_documents(spark, f"{path}/some").orderBy("start").collect()] == [0, 2, 4]
    assert read_token_documents(spark, f"{path}/none").collect() == []
    assert packed_documents(docs, TOKENIZER).count() == 3
    assert packed_documents(docs.where("false"), TOKENIZER).collect() == []
