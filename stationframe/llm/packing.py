"""Best-fit packing of tokenised documents into sequences of fixed capacity."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationframe.llm.storage import materialize
from stationframe.llm.tokens import release_encoder, text_encoder

ID_BYTES = 4
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "task_rank"]
# Room for the rank of a piece among those of its length, in a sort key that starts with the length.
RANKS = 1 << 48


class Run(NamedTuple):
    """Pieces of one length, in rank order, that go to consecutive sequences."""

    length: int
    first_rank: int
    first_sequence: int
    per_sequence: int
    offset: int


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Run]:
    """Where the pieces of each length go, given how many there are of each.

    Pieces above a third of the capacity fit at most twice in a sequence: from the
    longest down, each is matched with the longest other one that still fits. The
    shorter pieces follow, longest first, each into the tightest gap that holds it, and
    new sequences open when none does. Equal lengths are placed together, so the work
    and the number of runs depend on the capacity, not on the number of documents.
    """
    runs: list[Run] = []
    left = {n: c for n, c in counts.items() if c}
    placed = dict.fromkeys(left, 0)
    gaps: list[int] = []
    open_at: dict[int, list[tuple[int, int]]] = {}
    sequences = 0

    def put(length: int, first: int, n: int, per: int, gap: int) -> None:
        """Place ``per`` pieces in each of ``n`` sequences that have ``gap`` left."""
        runs.append(Run(length, placed[length], first, per, capacity - gap))
        placed[length] += n * per
        left[length] -= n * per

    def keep_open(gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in open_at:
                insort(gaps, gap)
            open_at.setdefault(gap, []).append((first, n))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        longest = large[-1]
        gap = capacity - longest
        fits = bisect_left(large, gap + 1) - 1
        partner = large[fits] if fits >= 0 else None
        if partner == longest:
            n = left[longest] // 2
            if n:
                put(longest, sequences, n, 2, capacity)
                keep_open(gap - longest, sequences, n)
            else:
                partner = large[fits - 1] if fits else None
        if partner != longest:
            n = min(left[longest], left[partner]) if partner else left[longest]
            put(longest, sequences, n, 1, capacity)
            if partner:
                put(partner, sequences, n, 1, gap)
            keep_open(gap - (partner or 0), sequences, n)
        sequences += n
        large = [x for x in large if left[x]]

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                per = capacity // length
                n = max(1, left[length] // per)
                keep_open(capacity, sequences, n)
                sequences += n
                continue
            gap = gaps[at]
            first, n = open_at[gap].pop()
            if not open_at[gap]:
                del open_at[gap], gaps[at]
            per = min(gap // length, left[length])
            used = min(n, left[length] // per)
            put(length, first, used, per, gap)
            keep_open(gap - per * length, first, used)
            keep_open(gap, first + used, n - used)
    return runs


def cut_pieces(ids: bytes, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document: full ones, but for a shorter first."""
    n = len(ids) // ID_BYTES
    starts = range(-(-n % capacity), n, capacity)
    return [(max(0, s), min(n, s + capacity) - max(0, s)) for s in starts]


def packed_documents(
    docs: DataFrame,
    tokenizer_json: str,
    capacity: int = 2048,
    separator: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` tokens as best-fit finds.

    A document is its token ids and the id ``separator``. Only documents longer than a
    sequence are cut. Returns a row per piece: ``doc_id``, ``piece`` (from 0), ``start``
    (the document's ids before it), ``length``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit integers), ``sequence_id`` and ``offset``.

    Empty and NULL texts are the separator alone. Rows with a NULL or repeated id are
    packed like any other. Other columns are ignored, whatever their names. An empty table
    gives an empty result. Only the number of pieces of each length reaches the driver.
    """
    end = np.array([separator], "<u4").tobytes()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(tokenizer_json)
        task = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encoder.encode(text) + end
                for i, (start, length) in enumerate(cut_pieces(ids, capacity)):
                    part = ids[start * ID_BYTES : (start + length) * ID_BYTES]
                    rows.append((doc_id, i, start, length, crc32(part), task, seen[length]))
                    seen[length] += 1
            yield pd.DataFrame(rows, columns=PIECE_COLUMNS).astype({"doc_id": "Int64"})
        # Later stages run in the same Python processes and need the memory.
        del encoder
        release_encoder()

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            length = batch["length"].to_numpy()
            rank = (batch.pop("before") + batch.pop("task_rank")).to_numpy()
            run = table[np.searchsorted(keys, length * RANKS + rank, "right") - 1]
            nth = rank - run[:, 1]
            batch["sequence_id"] = run[:, 2] + nth // run[:, 3]
            batch["offset"] = run[:, 4] + nth % run[:, 3] * length
            yield batch

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    cut = materialize(
        texts.mapInPandas(pieces, f"{PIECE_SCHEMA}, task int, task_rank long"), "pieces"
    )
    # A piece's rank among all of its length: the earlier tasks' pieces, then its own task's.
    tasks = cut.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task")
    ranks = materialize(
        tasks.withColumn("before", F.sum("n").over(earlier) - F.col("n")), "piece-ranks"
    )
    counts = {r["length"]: r["n"] for r in ranks.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = sorted(plan_sequences(counts, capacity)) or [Run(0, 0, 0, 1, 0)]
    table = np.array(runs, np.int64)
    keys = table[:, 0] * RANKS + table[:, 1]
    return (
        cut.join(ranks.drop("n"), ["length", "task"])
        .select(*PIECE_COLUMNS[:5], "task_rank", "before")
        .mapInPandas(place, f"{PIECE_SCHEMA}, sequence_id long, offset long")
    )
