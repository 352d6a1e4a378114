"""Benchmark decontamination by greedy string tiling."""

from __future__ import annotations

import re
import string
from collections import defaultdict, deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationframe.llm.storage import materialize

MIN_TILE_WORDS = 5
MIN_COVERAGE = 0.8
# Benchmark text, in characters, that is held in memory at a time.
BLOCK_CHARS = 16_000_000
MULTIPLIER = 0x9E3779B97F4A7C15
PUNCTUATION_TO_SPACE = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
# Letters of scripts written without spaces: Thai, Lao, Tibetan, Burmese, Khmer, Tai, kana and Han.
UNSPACED = re.compile(
    "[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u1950-\u19ff\u1a20-\u1aaf\u3040-\u30ff\u31f0-\u31ff"
    "\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]"
)


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words of a text; ASCII punctuation parts words like white space.

    In scripts written without spaces, every character is a word.
    """
    lowered = (text or "").lower()
    if not lowered.isascii():
        lowered = UNSPACED.sub(r" \g<0> ", lowered)
    return lowered.encode("utf-8", "surrogatepass").translate(PUNCTUATION_TO_SPACE).split()


def window_hashes(numbers: np.ndarray, width: int) -> np.ndarray:
    """Karp-Rabin hashes, modulo 2^64, of every run of ``width`` word numbers."""
    n = len(numbers) - width + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total = total * np.uint64(MULTIPLIER) + numbers[i : i + n].astype(np.uint64)
    return total


def _powers(base: int, n: int) -> np.ndarray:
    """Powers 0 to ``n`` of ``base``, modulo 2^64."""
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


class Windows:
    """Karp-Rabin hashes of a text's runs of words, of any width, while parts of it get marked."""

    def __init__(self, numbers: np.ndarray):
        n = len(numbers)
        self.numbers, self.free = numbers, np.ones(n, bool)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(numbers.astype(np.uint64) * _powers(MULTIPLIER, n)[:n], out=self.sums[1:])
        # Multiplying by the inverse moves every run to the same place, where equal runs hash alike.
        self.back = _powers(pow(MULTIPLIER, -1, 1 << 64), n)

    def unmarked(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the runs of ``width`` words without a marked one."""
        marked = np.concatenate([[0], np.cumsum(~self.free)])
        starts = np.flatnonzero(marked[width:] == marked[:-width])
        return starts, (self.sums[starts + width] - self.sums[starts]) * self.back[starts]


def longest_shared(a: Windows, b: Windows, least: int, most: int) -> int:
    """Width of the longest unmarked run that both texts share, between the bounds; 0 if there is none."""
    found = 0
    while least <= most:
        width = (least + most) // 2
        if np.isin(a.unmarked(width)[1], b.unmarked(width)[1]).any():
            found, least = width, width + 1
        else:
            most = width - 1
    return found


def tile_coverage(item: np.ndarray, doc: np.ndarray, min_tile: int = MIN_TILE_WORDS) -> int:
    """Words of ``item`` covered by greedy string tiling with ``doc``, both as word numbers.

    The longest runs that both texts share are marked first, and marked words take part in
    no other match; this goes on down to runs of ``min_tile`` words. Pieces of a passage
    therefore count in any order, and each at most once.
    """
    a, b = Windows(item), Windows(doc)
    covered, width = 0, min(len(item), len(doc)) + 1
    while width := longest_shared(a, b, min_tile, width - 1):
        starts, hashes = b.unmarked(width)
        wanted = a.unmarked(width)
        places: dict[int, deque[int]] = defaultdict(deque)
        shared = np.isin(hashes, wanted[1])
        for start, hashed in zip(starts[shared].tolist(), hashes[shared].tolist(), strict=True):
            places[hashed].append(start)
        for i, hashed in zip(*(x.tolist() for x in wanted), strict=True):
            at = places.get(hashed)
            if not at or not a.free[i : i + width].all():
                continue
            # A run that another tile has reached stays out of use.
            while at and not b.free[at[0] : at[0] + width].all():
                at.popleft()
            if at and np.array_equal(item[i : i + width], doc[at[0] : at[0] + width]):
                start = at.popleft()
                a.free[i : i + width] = b.free[start : start + width] = False
                covered += width
    return covered


class Benchmark(NamedTuple):
    """A block of benchmark items as word numbers, and the items behind each seed hash.

    Items shorter than a tile are kept apart: their ids, by number of words and by the words.
    """

    vocabulary: dict[bytes, int]
    items: list[tuple[int, np.ndarray]]
    seeds: np.ndarray
    items_of_seed: dict[int, list[int]]
    short_items: dict[int, dict[tuple[int, ...], list[int]]]


def prepare_benchmark(rows: list[tuple[int, str | None]]) -> Benchmark:
    """Number the words of benchmark items and index every run of ``MIN_TILE_WORDS`` words."""
    vocabulary: dict[bytes, int] = {}
    items, items_of_seed = [], defaultdict(list)
    short_items: dict[int, dict[tuple[int, ...], list[int]]] = {}
    for item_id, text in rows:
        numbers = np.array([vocabulary.setdefault(w, len(vocabulary) + 1) for w in words_of(text)], np.int64)
        if len(numbers) < MIN_TILE_WORDS:
            if len(numbers):
                alike = short_items.setdefault(len(numbers), {})
                alike.setdefault(tuple(numbers.tolist()), []).append(item_id)
            continue
        for seed in set(window_hashes(numbers, MIN_TILE_WORDS).tolist()):
            items_of_seed[seed].append(len(items))
        items.append((item_id, numbers))
    seeds = np.array(sorted(items_of_seed), np.uint64)
    return Benchmark(vocabulary, items, seeds, dict(items_of_seed), short_items)


def contained_items(benchmark: Benchmark, text: str | None, min_coverage: float) -> list[int]:
    """Ids of the benchmark items of which ``text`` covers at least ``min_coverage``.

    Items shorter than a tile must occur as a whole.
    """
    vocabulary = benchmark.vocabulary
    numbers = np.array([vocabulary.get(w, 0) for w in words_of(text)], np.int64)
    hashes = window_hashes(numbers, MIN_TILE_WORDS)
    at = np.searchsorted(benchmark.seeds, hashes)
    at[at == len(benchmark.seeds)] = 0
    hits = np.nonzero(benchmark.seeds[at] == hashes)[0] if len(benchmark.seeds) else at[:0]
    places: dict[int, list[int]] = defaultdict(list)
    for hit in hits.tolist():
        for i in benchmark.items_of_seed[int(hashes[hit])]:
            places[i].append(hit)
    found = []
    for width, ids in benchmark.short_items.items():
        words = numbers.tolist()
        for run in set(zip(*(words[k:] for k in range(width)), strict=False)):
            found += ids.get(run, ())
    for i, starts in places.items():
        item_id, item = benchmark.items[i]
        # Only words in a shared seed can be tiled; a 0 parts runs that are not neighbours.
        shared = np.zeros(len(numbers) + 1, bool)
        for k in range(MIN_TILE_WORDS):
            shared[np.array(starts) + k] = True
        near = np.nonzero(shared)[0]
        if len(near) < min_coverage * len(item):
            continue
        breaks = np.nonzero(np.diff(near) > 1)[0] + 1
        doc = np.insert(numbers[near], breaks, 0)
        if tile_coverage(item, doc) >= min_coverage * len(item):
            found.append(item_id)
    return sorted(found)


def _finder(benchmark: Benchmark, min_coverage: float) -> Callable[[Column], Column]:
    @F.pandas_udf("array<long>")
    def contained(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: contained_items(benchmark, t, min_coverage))

    return contained


def with_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = MIN_COVERAGE,
    text_col: str = "text",
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add ``benchmark_items``: the sorted ids of the benchmark items that a text contains.

    An item counts if greedy string tiling with tiles of five words or more covers
    ``min_coverage`` of its words, in any order. Case and ASCII punctuation do not count.
    Characters of scripts without spaces are words. An item with fewer than five words
    counts if the text contains all of them in a row.

    The benchmark (``item_id``, ``text``) is compared with all documents in blocks of about
    ``block_chars`` characters; one block suits a usual benchmark, and then the documents
    are neither shuffled nor written. Items without words, NULL texts among them, are never
    found; NULL documents contain nothing. Repeated items are each listed.
    All other columns of ``docs`` are kept.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where(
        "item_id is not null and text is not null"
    )
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = max(1, -(-total // block_chars))
    found = docs.withColumn("benchmark_items", F.array().cast("array<long>"))
    for block in range(n_blocks):
        in_block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        prepared = prepare_benchmark([tuple(r) for r in items.where(in_block).collect()])
        both = F.concat("benchmark_items", _finder(prepared, min_coverage)(F.col(text_col)))
        found = found.withColumn("benchmark_items", F.sort_array(both))
        if block < n_blocks - 1:
            found = materialize(found, "partly-decontaminated")
    return found
