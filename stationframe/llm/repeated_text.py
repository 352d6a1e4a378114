"""Removal of long byte strings that occurred before, anywhere in a collection of texts."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationframe.llm.storage import materialize

# Bytes of the short strings by which long ones are found.
SEED_BYTES = 40
# Odd bases of two independent hashes. Strings count as equal if both agree.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
# Windows that share a seed are compared all together first, then in runs of these sizes.
RUN_SIZES = (8, 1)
# Windows handled together; places within a stretch must fit in POSITION_BITS.
STRETCH, POSITION_BITS = 1 << 19, 20


@lru_cache(maxsize=len(BASES))
def _tables(base: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number per byte value, and the powers of the base and of its inverse."""
    values = np.random.default_rng(base).integers(0, 1 << 64, 256, np.uint64)
    up = np.full(STRETCH + 4096, base, np.uint64)
    down = np.full(STRETCH + 4096, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return values, np.cumprod(up), np.cumprod(down)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Hashes:
    """Rolling hashes of all substrings of a stretch of bytes."""

    def __init__(self, data: np.ndarray, base: int = BASES[0]):
        values, up, self.down = _tables(base)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * up[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the bytes from each ``start`` up to ``end``."""
        return _mixed((self.sums[end] - self.sums[start]) * self.down[start])


class Runs(NamedTuple):
    """Runs of consecutive windows around a common seed, as arrays with an item for each run.

    ``core`` hashes bytes that all windows of the run contain, and ``content`` all bytes under
    them, with another base. Equal windows lie in runs with equal cores. Runs with equal cores and
    contents hold the same windows, and no two windows of a run are equal. A run of one window
    has two independent hashes of it, 128 bits together. A run has ``more`` windows after its
    ``first``, and its seed starts ``within`` bytes after that one.
    """

    core: np.ndarray
    content: np.ndarray
    first: np.ndarray
    more: np.ndarray
    within: np.ndarray


RUN_SCHEMA = "doc_id long, core long, content long, first int, more int, within int"


def seed_runs(data: np.ndarray, length: int) -> Runs:
    """All windows of ``length`` bytes, in runs that share their least seed.

    The least seed of a window depends on its bytes alone, so equal windows have equal
    seeds, at the same place within them.
    """
    hashes = Hashes(data)
    starts = np.arange(len(data) - SEED_BYTES + 1)
    seeds = hashes.of(starts, starts + SEED_BYTES)
    low = np.uint64((1 << POSITION_BITS) - 1)
    least = (seeds & ~low) | starts.astype(np.uint64)
    left, width = length - SEED_BYTES + 1, 1
    while width < left:
        step = min(width, left - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    place = (least & low).astype(np.int64)
    first = np.concatenate([[0], np.nonzero(np.diff(place))[0] + 1])
    last = np.append(first[1:], len(place)) - 1
    within = place[first] - first
    content = _mixed(Hashes(data, BASES[1]).of(first, last + length) + within.astype(np.uint64))
    return Runs(seeds[place[first]], content, first, last - first, within)


def shorter_runs(
    data: np.ndarray, length: int, size: int, first: np.ndarray, more: np.ndarray, within: np.ndarray
) -> Runs:
    """Cut runs where the distance to their seed is a multiple of ``size``.

    Windows at the same distance from equal seeds come into the same run, and the ``size``
    windows of a run have all but ``size`` - 1 bytes in common.
    """
    hashes = Hashes(data)
    nearest = (within - more) // size
    n = within // size - nearest + 1
    of = np.repeat(np.arange(len(n)), n)
    distance = size * (nearest[of] + np.arange(len(of)) - (np.cumsum(n) - n)[of])
    seed = (first + within)[of]
    end = seed - distance
    begin = np.maximum(first[of], end - size + 1)
    last = np.minimum((first + more)[of], end)
    core = _mixed(hashes.of(end, end - size + 1 + length) + distance.astype(np.uint64))
    content = _mixed(Hashes(data, BASES[1]).of(begin, last + length) + (seed - begin).astype(np.uint64))
    return Runs(core, content, begin, last - begin, seed - begin)


def merged_spans(first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal spans that overlapping or touching spans cover."""
    order = np.argsort(first, kind="stable")
    first, end = first[order], np.maximum.accumulate(end[order])
    parted = np.nonzero(first[1:] > end[:-1])[0]
    return first[np.append(0, parted + 1)], end[np.append(parted, len(end) - 1)]


def _stretches(data: np.ndarray, length: int, stretch: int) -> Iterator[tuple[int, np.ndarray]]:
    """Parts of a text that together hold every window once, with the place of each."""
    for at in range(0, len(data) - length + 1, stretch):
        yield at, data[at : at + stretch + length - 1]


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def _frame(found: list[tuple[int, int, Runs]]) -> pd.DataFrame:
    """Runs of several stretches, each with its document and place, as rows of ``RUN_SCHEMA``."""
    columns = [np.concatenate(x) for x in zip(*(runs for _, _, runs in found), strict=True)]
    rows = dict(zip(Runs._fields, columns, strict=True))
    sizes = [len(runs.first) for *_, runs in found]
    doc_ids, places = np.array([x[:2] for x in found], np.int64).T
    return pd.DataFrame(
        {
            "doc_id": np.repeat(doc_ids, sizes),
            "core": rows["core"].view(np.int64),
            "content": rows["content"].view(np.int64),
            "first": (rows["first"] + np.repeat(places, sizes)).astype(np.int32),
            "more": rows["more"].astype(np.int32),
            "within": rows["within"].astype(np.int32),
        }
    )


def _frames(parts: Iterator[tuple[int, int, Runs]], rows: int = 1 << 18) -> Iterator[pd.DataFrame]:
    """Join small parts into frames of about ``rows`` rows."""
    held, n = [], 0
    for part in parts:
        held.append(part)
        n += len(part[2].first)
        if n >= rows:
            yield _frame(held)
            held, n = [], 0
    if held:
        yield _frame(held)


def _all_runs(texts: DataFrame, length: int, stretch: int) -> DataFrame:
    """The runs of every text by seed."""

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, int, Runs]]:
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                for at, part in _stretches(_bytes(text), length, stretch):
                    yield doc_id, at, seed_runs(part, length)

    return texts.mapInPandas(lambda batches: _frames(runs(batches)), RUN_SCHEMA)


def _cut_runs(texts: DataFrame, settled: DataFrame, length: int, size: int, stretch: int) -> DataFrame:
    """The ``open`` runs of every text, cut to runs of at most ``size`` windows."""

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, int, Runs]]:
        for batch in batches:
            for doc_id, text, first, more, within in batch.itertuples(index=False):
                for at, part in _stretches(_bytes(text), length, stretch):
                    here = (first >= at) & (first < at + stretch)
                    places = [x[here].astype(np.int64) for x in (first - at, more, within)]
                    yield doc_id, at, shorter_runs(part, length, size, *places)

    unsettled = settled.where(F.size("open") > 0).select("doc_id", "open")
    return (
        texts.join(unsettled, "doc_id")
        .select("doc_id", "text", "open.first", "open.more", "open.within")
        .mapInPandas(lambda batches: _frames(runs(batches)), RUN_SCHEMA)
    )


def _settled(runs: DataFrame) -> DataFrame:
    """Per document, the runs that repeat an earlier one and those that are still ``open``.

    A run whose content occurred before is ``repeated`` as a whole. The first run of its content
    stays open if other contents have the same core, since some of its windows may
    be among theirs. All other runs hold no repeated window and are left out.
    """
    place = F.struct("doc_id", "first")
    contents = materialize(
        runs.groupBy("core", "content").agg(F.min(place).alias("earliest"), F.count("*").alias("n")),
        "run-contents",
    )
    mixed = contents.groupBy("core").agg((F.count("*") > 1).alias("mixed"))
    shared = materialize(
        contents.join(mixed, "core").where("mixed or n > 1").select("core", "content", "earliest", "mixed"),
        "shared-contents",
    )
    again = place > F.col("earliest")
    return materialize(
        runs.join(shared, ["core", "content"])
        .where(again | F.col("mixed"))
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.when(again, F.struct("first", "more"))).alias("repeated"),
            F.collect_list(F.when(~again, F.struct("first", "more", "within"))).alias("open"),
        ),
        "settled-runs",
    )


def without_repeats(
    docs: DataFrame,
    length: int = 100,
    id_col: str = "doc_id",
    text_col: str = "text",
    stretch: int = STRETCH,
) -> DataFrame:
    """Remove every byte under a string of ``length`` bytes that also starts earlier.

    Earlier means in a text with a smaller id, or before in the same text. Texts are UTF-8
    bytes, and strings are judged on the input, not on what is left of it. Returns a row per
    input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept``, the remaining bytes.

    Texts shorter than ``length``, empty and NULL ones stay whole. So do texts without an id
    and different texts that share one; they take no part. Repeated rows are treated alike.
    Other columns are ignored, whatever their names. An empty table gives an empty result.

    Only windows whose least seed occurs more than once can repeat. Runs of windows with
    the same bytes are settled by two hashes; where runs with a common seed differ, shorter
    ones are compared, and single windows last. Hot passages are reduced to their first
    place on every task before they are shuffled.
    """
    if length < 2 * SEED_BYTES:
        raise ValueError(f"length must be at least {2 * SEED_BYTES}, not {length}")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    content = F.xxhash64(F.coalesce("text", F.lit("")))
    ambiguous = materialize(
        texts.groupBy("doc_id")
        .agg(F.min(content).alias("low"), F.max(content).alias("high"))
        .where("low <> high")
        .select("doc_id"),
        "ambiguous-ids",
    )
    all_runs = _all_runs(
        texts.where("doc_id is not null").join(ambiguous, "doc_id", "left_anti"), length, stretch
    )
    seeds = materialize(
        all_runs.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core"), "shared-seeds"
    )
    runs = materialize(all_runs.join(seeds, "core", "left_semi"), "seed-runs")
    settled = _settled(runs)
    repeated = settled.select("doc_id", "repeated")
    for size in RUN_SIZES:
        runs = materialize(_cut_runs(texts, settled, length, size, stretch), "shorter-runs")
        settled = _settled(runs)
        repeated = repeated.union(settled.select("doc_id", "repeated"))

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [merged_spans(a, a + n + length) for a, n in zip(batch["first"], batch["more"], strict=True)]
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "begins": [s[0] for s in spans], "ends": [s[1] for s in spans]}
            )

    removed = materialize(
        repeated.where(F.size("repeated") > 0)
        .groupBy("doc_id")
        .agg(F.flatten(F.collect_list("repeated")).alias("runs"))
        .select("doc_id", "runs.first", "runs.more")
        .mapInPandas(merge, "doc_id long, begins array<int>, ends array<int>"),
        "repeated-spans",
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, begins, ends in batch.itertuples(index=False):
                data = _bytes(text).tobytes()
                if begins is None:
                    rows.append((doc_id, len(data), 0, 0, data))
                    continue
                kept = b"".join(data[a:b] for a, b in zip([0, *ends], [*begins, len(data)], strict=True))
                rows.append((doc_id, len(data), len(data) - len(kept), len(begins), kept))
            columns = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
            yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    return texts.join(removed, "doc_id", "left").mapInPandas(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
